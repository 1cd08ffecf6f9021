"""Reports over the enriched flight table.

Every report aggregates before it joins a directory, so joins see one row per group rather than one
per flight, and every directory join is a size-checked broadcast. Group-wise top-k uses
``row_number`` over the aggregated counts, which Spark executes with a window group limit.

Each report takes an optional ``by`` list of extra grouping columns. With ``by=("snapshot_ts",)`` a
backfill computes a report for every snapshot time in one job instead of one job per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import is_known_code
from skytrace.functions.lookups import CONTINENT_LABELS, broadcast_if_small


def _ranked(df: DataFrame, by: Sequence[str], partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*by, *partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def _top(df: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows of an ordered ranking (a preview of its head), or all of it."""
    return df if limit is None else df.limit(limit)


def most_active_airline(enriched: DataFrame, airlines: DataFrame, by: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Flights per airline code with the directory name, whole ranking, most flights first.

    'N/A' codes are dropped. Each count pairs with every directory row carrying its code, so a
    shared code yields one row per airline, each with the full count; unknown codes drop out.
    ``limit`` keeps only the head of the ranking (for example 5 rows for a preview).
    """
    counts = (
        enriched.where(F.col("airline_iata") != "N/A")
        .groupBy(*by, "airline_iata")
        .agg(F.count(F.lit(1)).alias("number_of_flights"))
    )
    names = broadcast_if_small(airlines.select("Code", "Name"))
    return _top(
        counts.join(names, counts["airline_iata"] == names["Code"], "inner")
        .select(*by, "Name", "number_of_flights")
        .orderBy(*by, F.desc("number_of_flights"), F.asc("Name")),
        limit,
    )


def _regional(enriched: DataFrame) -> DataFrame:
    return enriched.where(
        F.col("origin_continent").isNotNull() & (F.col("origin_continent") == F.col("destination_continent"))
    )


def top_regional_airline_per_continent(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per continent, the airline code with most flights starting and ending on it.

    Ties go to the smallest code; 'N/A' and '' are ordinary codes.
    """
    counts = _regional(enriched).groupBy(*by, "origin_continent", "airline_iata").agg(
        F.count(F.lit(1)).alias("number_of_flights")
    )
    top = _ranked(counts, by, ["origin_continent"], [F.desc("number_of_flights"), F.asc("airline_iata")], "_rn")
    return (
        top.where(F.col("_rn") == 1)
        .select(*by, "origin_continent", "airline_iata", "number_of_flights")
        .orderBy(*by, "origin_continent")
    )


def longest_ongoing_flight(enriched: DataFrame, airlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The flight with the greatest scheduled duration, with its airline name if known.

    NULL durations rank last; ties go to the smallest id, then the smallest name (NULL last). The
    winning flight is found first (a top-1 over flights), and only then joined to the directory.
    """
    order = [F.desc_nulls_last("estimated_flight_duration"), F.asc("id")]
    cols = ["id", "estimated_flight_duration", "airline_iata", "origin_airport_country_name", "destination_airport_country_name"]
    if by:
        top = _ranked(enriched.select(*by, *cols), by, [], order, "_rn").where(F.col("_rn") == 1).drop("_rn")
    else:
        top = enriched.select(*cols).orderBy(*order).limit(1)
    names = broadcast_if_small(airlines.select("Code", "Name"))
    paired = top.join(names, top["airline_iata"] == names["Code"], "left")
    out = ["id", "estimated_flight_duration", "Name", "origin_airport_country_name", "destination_airport_country_name"]
    best = _ranked(paired, by, [], [F.asc_nulls_last("Name")], "_rn")
    return best.where(F.col("_rn") == 1).select(*by, *out)


def average_flight_duration_per_continent(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean positive scheduled duration of flights within one continent; NULL if none is positive."""
    dep = F.col("time_details.scheduled.departure")
    arr = F.col("time_details.scheduled.arrival")
    return (
        _regional(enriched)
        .groupBy(*by, "origin_continent")
        .agg(F.avg(F.when(arr > dep, arr - dep)).alias("average_flight_duration"))
    )


def most_active_aircraft_manufacturer(enriched: DataFrame, by: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Flights per manufacturer ('N/A' excluded), whole ranking, ties by manufacturer.

    ``limit`` keeps only the head of the ranking."""
    return _top(
        enriched.where(F.col("aircraft_manufacturer") != "N/A")
        .groupBy(*by, "aircraft_manufacturer")
        .agg(F.count(F.lit(1)).alias("number_of_flights"))
        .orderBy(*by, F.desc("number_of_flights"), F.asc("aircraft_manufacturer")),
        limit,
    )


def top3_aircrafts_per_country(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The three most flown models per registration country; ranks 1-3 without gaps, ties by model."""
    counts = (
        enriched.where(F.col("aircraft_country").isNotNull())
        .groupBy(*by, "aircraft_country", "aircraft_model")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = _ranked(counts, by, ["aircraft_country"], [F.desc("count"), F.asc("aircraft_model")])
    return ranked.where(F.col("rank") <= 3).select(
        *by, "aircraft_country", "aircraft_model", "count", F.col("rank").cast("int")
    )


def airport_traffic(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures and arrivals per airport code, counted in one aggregation over both flight ends."""
    ends = enriched.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("origin_airport_iata").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("destination_airport_iata").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("_e"),
    ).select(*by, "_e.*")
    return (
        ends.where(F.col("code").isNotNull())
        .groupBy(*by, "code")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )


def airport_with_max_diff_departure_arrival(
    enriched: DataFrame,
    airports: DataFrame,
    by: Sequence[str] = (),
    include_arrival_only: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Per airport: departures, arrivals and their absolute difference, largest difference first.

    Codes are paired with every directory row of that iata; codes absent from the directory drop.
    By default only codes with departures are kept; ``include_arrival_only`` keeps arrival-only
    codes too. ``limit`` keeps only the head of the ranking.
    """
    traffic = airport_traffic(enriched, by)
    if not include_arrival_only:
        traffic = traffic.where(F.col("departures") > 0)
    names = broadcast_if_small(airports.select("iata", "name"))
    return _top(
        traffic.join(names, traffic["code"] == names["iata"], "inner")
        .select(
            *by,
            "name",
            "departures",
            "arrivals",
            F.abs(F.col("departures") - F.col("arrivals")).alias("diff"),
        )
        .orderBy(*by, F.desc("diff"), F.asc_nulls_last("name")),
        limit,
    )


def airport_balance_with_arrival_only(enriched: DataFrame, airports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The airport balance, also keeping airports that only receive flights."""
    return airport_with_max_diff_departure_arrival(enriched, airports, by, include_arrival_only=True)


REPORTS = (
    "most_active_airline",
    "top_regional_airline_per_continent",
    "longest_ongoing_flight",
    "average_flight_duration_per_continent",
    "most_active_aircraft_manufacturer",
    "top3_aircrafts_per_country",
    "airport_with_max_diff_departure_arrival",
)


def seven_reports(enriched: DataFrame, airlines: DataFrame, airports: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The seven published reports, by name, over one enriched table."""
    return {
        "most_active_airline": most_active_airline(enriched, airlines, by),
        "top_regional_airline_per_continent": top_regional_airline_per_continent(enriched, by),
        "longest_ongoing_flight": longest_ongoing_flight(enriched, airlines, by),
        "average_flight_duration_per_continent": average_flight_duration_per_continent(enriched, by),
        "most_active_aircraft_manufacturer": most_active_aircraft_manufacturer(enriched, by),
        "top3_aircrafts_per_country": top3_aircrafts_per_country(enriched, by),
        "airport_with_max_diff_departure_arrival": airport_with_max_diff_departure_arrival(enriched, airports, by),
    }


# ---------------------------------------------------------------------------------------------
# Route and network analytics over enriched flights.


def _routes(enriched: DataFrame) -> DataFrame:
    return enriched.where(is_known_code(F.col("origin_airport_iata")) & is_known_code(F.col("destination_airport_iata")))


def route_counts(enriched: DataFrame) -> DataFrame:
    """Flights per ordered (origin, destination) route with both codes known."""
    return _routes(enriched).groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count(F.lit(1)).alias("number_of_flights")
    )


def busiest_routes(enriched: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` routes by flights, ties by origin then destination, ranked 1..top without gaps.

    The top-k runs as a bounded ``TakeOrderedAndProject`` over the route counts; the rank is then
    numbered over at most ``top`` rows.
    """
    order = [F.desc("number_of_flights"), F.asc("origin_airport_iata"), F.asc("destination_airport_iata")]
    best = route_counts(enriched).orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def heavy_hitter_routes(enriched: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of the flights in scope, with their flight counts.

    Counts come from a combining aggregation (each task pre-aggregates its routes), so the estimate
    is exact. The scope total is a scalar subquery over the same route counts; Spark plans it as a
    one-value subquery (no join) and reuses the route-count exchange for it.
    """
    counts = route_counts(enriched)
    total = counts.agg(F.sum("number_of_flights")).scalar()
    return counts.where(F.col("number_of_flights") >= F.lit(share) * total).select(
        "origin_airport_iata", "destination_airport_iata", F.col("number_of_flights").alias("estimated_flights")
    )


def continent_flow_matrix(enriched: DataFrame) -> DataFrame:
    """Flights by origin continent (rows) and destination continent (one column per label)."""
    labels = sorted(CONTINENT_LABELS.values())
    names = {label: label.lower().replace(" ", "_") for label in labels}
    scoped = enriched.where(F.col("origin_continent").isNotNull() & F.col("destination_continent").isNotNull())
    pivot = scoped.groupBy("origin_continent").pivot("destination_continent", labels).agg(F.count(F.lit(1)))
    return pivot.select(
        "origin_continent", *[F.coalesce(F.col(label), F.lit(0)).cast("bigint").alias(names[label]) for label in labels]
    )


def domestic_share_per_airline(enriched: DataFrame) -> DataFrame:
    """Per airline code: flights, flights within one country code ('' excluded), and their share."""
    o, d = F.col("origin_airport_country_code"), F.col("destination_airport_country_code")
    domestic = (o == d) & (o != "")
    return (
        enriched.groupBy("airline_iata")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(domestic.cast("bigint")).alias("domestic_flights"))
        .withColumn("domestic_share", F.col("domestic_flights") / F.col("flights"))
    )


def departure_hour_profile(enriched: DataFrame) -> DataFrame:
    """Scheduled departures per origin code and UTC hour of day (independent of session time zone)."""
    dep = F.col("time_details.scheduled.departure")
    return (
        enriched.where(dep.isNotNull() & F.col("origin_airport_iata").isNotNull())
        .groupBy("origin_airport_iata", F.floor(F.pmod(dep, F.lit(86400)) / 3600).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def longest_flight_by_distance(enriched_with_distance: DataFrame) -> DataFrame:
    """The enriched flight with the greatest route distance, ties by smallest id."""
    return (
        enriched_with_distance.where(F.col("distance_km").isNotNull())
        .orderBy(F.desc("distance_km"), F.asc("id"))
        .limit(1)
        .select("id", "distance_km", "estimated_flight_duration", "origin_airport_country_name", "destination_airport_country_name")
    )


def approx_duration_quantiles_per_continent(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive regional durations, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per task, so no continent's values are ever
    gathered in one place; rank error is at most 1/``accuracy`` of the count.
    """
    dep = F.col("time_details.scheduled.departure")
    arr = F.col("time_details.scheduled.arrival")
    scoped = _regional(enriched).where(arr > dep).withColumn("_d", arr - dep)
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    return (
        scoped.groupBy("origin_continent")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "origin_continent",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def stratified_flight_sample(enriched: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of enriched flights within each origin continent.

    Each flight is kept when a 64-bit hash of (seed, id) falls below ``fraction`` of the hash range,
    so the decision depends only on the flight and the seed, never on partitioning or row order.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return enriched.where(u < F.lit(fraction)).select("id", "origin_continent")


def duration_regression(enriched_with_distance: DataFrame) -> DataFrame:
    """Ordinary least squares of scheduled duration on route distance, in one aggregation pass.

    Uses Spark's numerically stable co-moment aggregates: slope = cov(x, y) / var(x),
    intercept = mean(y) - slope * mean(x), r2 = corr(x, y)^2 (exact for a one-variable fit).
    """
    x, y = F.col("distance_km"), F.col("estimated_flight_duration").cast("double")
    rows = enriched_with_distance.where((F.col("estimated_flight_duration") > 0) & x.isNotNull())
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.corr(x, y).alias("_r"),
    )
    slope = F.col("_cov") / F.col("_var")
    return stats.select(
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        (F.col("_r") * F.col("_r")).alias("r2"),
        "n",
    )
