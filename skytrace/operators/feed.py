"""Analytics and hygiene over the raw position feed.

The feed is the largest table and carries skew by design (one airline code holds about a tenth of
the rows, one hub about a tenth of departures). The operators here therefore

- count distinct values through Spark's two-phase distinct aggregation, which first groups on
  (key, value) so a hot key is spread over many tasks before its final, pre-combined merge;
- join only against size-checked broadcasts of small derived tables (the snapshot calendar, the
  per-type speed statistics), never window over a hot key;
- de-duplicate identical deliveries with a single hash aggregation when a result is defined over
  distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import is_known_code, tail_number
from skytrace.functions.lookups import Geography, broadcast_if_small
from skytrace.schemas import POSITIONS


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def delay_seconds(received: Column, snapshot: Column) -> Column:
    """Whole seconds between a snapshot time and the row's landing (floor of the exact difference)."""
    return F.floor((_micros(received) - _micros(snapshot)) / F.lit(1_000_000)).cast("bigint")


def fleet_size_per_airline(positions: DataFrame) -> DataFrame:
    """Per airline code (known codes only): distinct tail numbers and distinct flights seen."""
    return (
        positions.where(is_known_code(F.col("airline_iata")))
        .groupBy("airline_iata")
        .agg(
            F.count_distinct(tail_number(F.col("registration"))).alias("aircraft"),
            F.count_distinct("flight_id").alias("flights"),
        )
    )


def approx_distinct_aircraft_per_airline(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline code: HyperLogLog++ estimate of distinct tail numbers (1% relative std. error).

    Each task keeps a fixed-size sketch per airline and sketches merge in the final aggregate, so
    memory does not grow with the number of aircraft.
    """
    return (
        positions.where(is_known_code(F.col("airline_iata")))
        .groupBy("airline_iata")
        .agg(F.approx_count_distinct(tail_number(F.col("registration")), rsd).cast("bigint").alias("aircraft_estimate"))
    )


def aircraft_utilisation(positions: DataFrame) -> DataFrame:
    """Per tail number: flights, airborne (flight, snapshot) pairs, first and last snapshot seen."""
    t = positions.select(
        tail_number(F.col("registration")).alias("tail_number"), "flight_id", "snapshot_ts", "on_ground"
    ).where(F.col("tail_number").isNotNull())
    airborne = F.when(F.col("on_ground") == 0, F.struct("flight_id", "snapshot_ts"))
    return t.groupBy("tail_number").agg(
        F.count_distinct("flight_id").alias("flights"),
        F.count_distinct(airborne).alias("airborne_snapshots"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def airline_activity_by_day(positions: DataFrame) -> DataFrame:
    """Distinct flights per (UTC day of snapshot_ts, airline code as stored; NULL is a group)."""
    return positions.groupBy(utc_date(F.col("snapshot_ts")).alias("day"), "airline_iata").agg(
        F.count_distinct("flight_id").alias("flights")
    )


def late_position_report(positions: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per snapshot over distinct rows: rows, rows landing more than an hour late, and worst delay."""
    d = positions.dropDuplicates()
    exact = (_micros(F.col("received_at")) - _micros(F.col("snapshot_ts"))) / F.lit(1_000_000.0)
    return d.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((exact > late_after_seconds).cast("bigint")).alias("late_rows"),
        F.max(delay_seconds(F.col("received_at"), F.col("snapshot_ts"))).alias("max_delay_seconds"),
    )


def column_null_profile(positions: DataFrame) -> DataFrame:
    """NULLs, empty strings and 'N/A' sentinels per column of the feed, in one scan.

    All 63 counters are computed by one global aggregation (partial per task), then unpivoted
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in POSITIONS.fields:
        c = F.col(f.name)
        aggs.append(F.sum(c.isNull().cast("bigint")).alias(f"{f.name}__nulls"))
        if f.dataType.typeName() == "string":
            aggs.append(F.sum((c == "").cast("bigint")).alias(f"{f.name}__empties"))
            aggs.append(F.sum((c == "N/A").cast("bigint")).alias(f"{f.name}__sentinels"))
    totals = positions.agg(*aggs)
    rows = []
    for f in POSITIONS.fields:
        text = f.dataType.typeName() == "string"
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_total").alias("total_rows"),
                F.coalesce(F.col(f"{f.name}__nulls"), F.lit(0)).cast("bigint").alias("nulls"),
                (F.coalesce(F.col(f"{f.name}__empties"), F.lit(0)) if text else F.lit(0)).cast("bigint").alias("empties"),
                (F.coalesce(F.col(f"{f.name}__sentinels"), F.lit(0)) if text else F.lit(0)).cast("bigint").alias("sentinels"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def position_issue(latitude: Column, longitude: Column) -> Column:
    """First failed validity check of a position, or NULL when the position is valid."""
    return (
        F.when(latitude.isNull() | longitude.isNull(), "missing_coordinates")
        .when((latitude < -90) | (latitude > 90), "latitude_out_of_range")
        .when((longitude < -180) | (longitude > 180), "longitude_out_of_range")
        .when((latitude == 0) & (longitude == 0), "null_island")
    )


def classify_positions(positions: DataFrame) -> DataFrame:
    """Distinct feed rows with a ``reason`` column (NULL for valid rows)."""
    return positions.dropDuplicates().withColumn("reason", position_issue(F.col("latitude"), F.col("longitude")))


def quarantine_bad_positions(positions: DataFrame) -> DataFrame:
    """Distinct feed rows with impossible coordinates, with the first failed check as reason."""
    return (
        classify_positions(positions)
        .where(F.col("reason").isNotNull())
        .select("flight_id", "snapshot_ts", "received_at", "latitude", "longitude", "reason")
    )


def snapshot_calendar(positions: DataFrame) -> DataFrame:
    """Distinct snapshot times with their order: ``snapshot_ts, seq, prev_ts, next_ts``.

    The calendar has one row per snapshot time (a few hundred per week of feed), so numbering it in
    one ordered window is cheap; the distinct scan before it pre-aggregates in every task.
    """
    w = Window.orderBy("snapshot_ts")
    return (
        positions.select("snapshot_ts")
        .distinct()
        .select(
            "snapshot_ts",
            F.row_number().over(w).alias("seq"),
            F.lag("snapshot_ts").over(w).alias("prev_ts"),
            F.lead("snapshot_ts").over(w).alias("next_ts"),
        )
    )


def snapshot_diff(positions: DataFrame) -> DataFrame:
    """Per snapshot: flights visible, flights newly appeared and flights gone since the previous one.

    Presence pairs (flight, snapshot) are numbered per flight with ``lag``/``lead``; a flight
    appears at a snapshot when its own previous snapshot is not the calendar's previous one, and
    disappears at the calendar's next snapshot when its own next snapshot is not that one. Each pair
    emits both contributions, so one aggregation after one window pass produces all three counts.
    """
    cal = broadcast_if_small(snapshot_calendar(positions))
    # Hashing the pairs by flight once serves both the de-duplication and the per-flight window; a
    # flight has at most one pair per snapshot time, so no flight can overload a task.
    pairs = positions.select("flight_id", "snapshot_ts").repartition("flight_id").distinct()
    w = Window.partitionBy("flight_id").orderBy("snapshot_ts")
    seen = (
        pairs.withColumn("_own_prev", F.lag("snapshot_ts").over(w))
        .withColumn("_own_next", F.lead("snapshot_ts").over(w))
        .join(cal, "snapshot_ts")
    )
    appeared = (F.col("_own_prev").isNull() | (F.col("_own_prev") != F.col("prev_ts"))).cast("bigint")
    leaves = F.col("next_ts").isNotNull() & (F.col("_own_next").isNull() | (F.col("_own_next") != F.col("next_ts")))
    contributions = seen.select(
        F.explode(
            F.array(
                F.struct(F.col("snapshot_ts").alias("ts"), F.lit(1).cast("bigint").alias("f"), appeared.alias("a"), F.lit(0).cast("bigint").alias("d")),
                F.struct(F.when(leaves, F.col("next_ts")).alias("ts"), F.lit(0).cast("bigint").alias("f"), F.lit(0).cast("bigint").alias("a"), F.lit(1).cast("bigint").alias("d")),
            )
        ).alias("_c")
    ).select("_c.*")
    counts = (
        contributions.where(F.col("ts").isNotNull())
        .groupBy(F.col("ts").alias("snapshot_ts"))
        .agg(F.sum("f").alias("flights"), F.sum("a").alias("appeared"), F.sum("d").alias("disappeared"))
    )
    return cal.select("snapshot_ts").join(counts, "snapshot_ts", "left").select(
        "snapshot_ts",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("appeared", F.lit(0)).cast("bigint").alias("appeared"),
        F.coalesce("disappeared", F.lit(0)).cast("bigint").alias("disappeared"),
    )


def flight_lifespans(positions: DataFrame) -> DataFrame:
    """Per flight: first and last snapshot, snapshots seen, minutes observed and missed snapshots.

    ``gaps`` counts calendar snapshots strictly between first and last in which the flight has no
    row: (calendar positions spanned) minus (snapshots seen), using the calendar's sequence numbers.
    """
    cal = broadcast_if_small(snapshot_calendar(positions).select("snapshot_ts", "seq"))
    spans = positions.groupBy("flight_id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count_distinct("snapshot_ts").alias("snapshots"),
    )
    first = cal.select(F.col("snapshot_ts").alias("first_seen"), F.col("seq").alias("_first_seq"))
    last = cal.select(F.col("snapshot_ts").alias("last_seen"), F.col("seq").alias("_last_seq"))
    minutes = F.floor((_micros(F.col("last_seen")) - _micros(F.col("first_seen"))) / F.lit(60_000_000)).cast("bigint")
    return (
        spans.join(first, "first_seen")
        .join(last, "last_seen")
        .select(
            "flight_id",
            "first_seen",
            "last_seen",
            F.col("snapshots").cast("bigint"),
            minutes.alias("observed_minutes"),
            (F.col("_last_seq") - F.col("_first_seq") + 1 - F.col("snapshots")).cast("bigint").alias("gaps"),
        )
    )


def unknown_airport_codes(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport codes of the feed absent from the directory, with distinct flights per role."""
    ends = positions.select(
        "flight_id",
        F.explode(
            F.array(
                F.struct(F.col("origin_airport_iata").alias("airport_iata"), F.lit(True).alias("_origin")),
                F.struct(F.col("destination_airport_iata").alias("airport_iata"), F.lit(False).alias("_origin")),
            )
        ).alias("_e"),
    ).select("flight_id", "_e.*")
    known = broadcast_if_small(airports.select(F.col("iata").alias("airport_iata")).where(F.col("airport_iata").isNotNull()).distinct())
    unknown = ends.where(is_known_code(F.col("airport_iata"))).join(known, "airport_iata", "left_anti")
    return unknown.groupBy("airport_iata").agg(
        F.count_distinct(F.when(F.col("_origin"), F.col("flight_id"))).alias("as_origin"),
        F.count_distinct(F.when(~F.col("_origin"), F.col("flight_id"))).alias("as_destination"),
    )


def unresolved_registrations(positions: DataFrame, geo: Geography) -> DataFrame:
    """Registrations of the feed (as stored) that no nationality mark prefixes, with distinct flights."""
    regs = (
        positions.where(F.col("registration").isNotNull() & (F.col("registration") != ""))
        .groupBy("registration")
        .agg(F.count_distinct("flight_id").alias("flights"))
    )
    matched = geo.registration_country(regs, "registration", "_country")
    return matched.where(F.col("_country").isNull()).select("registration", "flights")


def position_speed_anomalies(positions: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Distinct airborne positions whose ground speed lies over ``threshold`` standard deviations
    from the mean of their aircraft type (population statistics; types with zero spread excluded).

    Statistics are one aggregate per type, broadcast back after a size check, so a dominant type
    never lands in a single task.
    """
    fit = positions.where(
        (F.col("on_ground") == 0) & F.col("ground_speed").isNotNull() & F.col("aircraft_code").isNotNull()
    ).dropDuplicates()
    stats = fit.groupBy("aircraft_code").agg(
        F.avg("ground_speed").alias("_mean"), F.stddev_pop("ground_speed").alias("_std")
    ).where(F.col("_std") > 0)
    z = (F.col("ground_speed") - F.col("_mean")) / F.col("_std")
    return (
        fit.join(broadcast_if_small(stats), "aircraft_code")
        .select("flight_id", "snapshot_ts", "aircraft_code", "ground_speed", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )
