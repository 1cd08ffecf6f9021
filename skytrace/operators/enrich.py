"""Turn attached flights into the enriched flight record that every report reads.

Enrichment is a chain of native expressions plus broadcast lookups over the attached rows:

- the payload is parsed once into a VARIANT and typed fields are taken from it by JSON kind;
- the manufacturer is the model text before its first space;
- country names are corrected through the alias table and labelled with a continent through the
  country table (one broadcast join per end against a single resolver table);
- the scheduled duration is arrival minus departure;
- the registration country comes from the longest matching nationality mark.

Nothing here shuffles: the lookups are broadcast and every other step is a projection, so the whole
enrichment runs inside the stage that produced the attached rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions import json as J
from skytrace.functions.geo import haversine_km, is_known_code, manufacturer
from skytrace.functions.lookups import Geography
from skytrace.schemas import ENRICHED_COLUMNS

_SCHED_DEP = "$.time_details.scheduled.departure"
_SCHED_ARR = "$.time_details.scheduled.arrival"

# Columns of the drop_incomplete test: a NULL in any of them removes the flight.
REQUIRED_COLUMNS = (
    "airline_iata",
    "origin_airport_country_code",
    "destination_airport_country_code",
    "aircraft_manufacturer",
)


# Feed columns that enrichment takes from each flight's latest position, next to flight_id.
FEED_FIELDS = ("airline_iata", "latitude", "longitude", "registration", "origin_airport_iata", "destination_airport_iata")

# Typed payload fields used by enrichment and the route analytics: output name -> (path, kind).
PAYLOAD_FIELDS = {
    "origin_airport_country_code": ("$.origin_airport_country_code", "string"),
    "destination_airport_country_code": ("$.destination_airport_country_code", "string"),
    "raw_origin_country_name": ("$.origin_airport_country_name", "string"),
    "raw_destination_country_name": ("$.destination_airport_country_name", "string"),
    "origin_airport_latitude": ("$.origin_airport_latitude", "number"),
    "origin_airport_longitude": ("$.origin_airport_longitude", "number"),
    "destination_airport_latitude": ("$.destination_airport_latitude", "number"),
    "destination_airport_longitude": ("$.destination_airport_longitude", "number"),
    "aircraft_model": ("$.aircraft_model", "string"),
    "sched_departure": (_SCHED_DEP, "integer"),
    "sched_arrival": (_SCHED_ARR, "integer"),
    "real_departure": ("$.time_details.real.departure", "integer"),
}


def payload_fields(attached: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed payload fields of each attached flight, next to its latest-position fields.

    Strings, integers and numbers are only taken when the JSON kind matches; anything else is NULL.
    Feed columns that ``attached`` lacks are left out of this and every later step, so a job that needs
    few of them reads only those. ``carry`` names extra input columns to keep (for example ``snapshot_ts`` in a backfill).
    """
    keep = ["flight_id", *(c for c in FEED_FIELDS if c in attached.columns), *carry]
    parsed = attached.select(*keep, J.parse_once(F.col("payload")).alias("_v"))
    return J.typed_fields(parsed, "_v", PAYLOAD_FIELDS, keep)


def duration(departure: Column, arrival: Column) -> Column:
    """Scheduled duration in seconds; NULL if either end is NULL; zero and negative values kept."""
    return arrival - departure


def enrich_fields(fields: DataFrame, geo: Geography) -> DataFrame:
    """Add the derived enrichment columns to ``payload_fields`` output."""
    df = fields.withColumn("aircraft_manufacturer", manufacturer(F.col("aircraft_model")))
    df = geo.resolve_country(df, "raw_origin_country_name", "origin")
    df = geo.resolve_country(df, "raw_destination_country_name", "destination")
    if "registration" in df.columns:
        df = geo.registration_country(df, "registration", "aircraft_country")
    return df.withColumn("estimated_flight_duration", duration(F.col("sched_departure"), F.col("sched_arrival")))


def enriched_record(enriched_fields: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the enriched columns that the input allows, in their fixed order, from ``enrich_fields`` output.

    They are twenty if the flights were attached with all of ``FEED_FIELDS``.
    """
    cols = {
        "id": F.col("flight_id"),
        "time_details": F.struct(
            F.struct(F.col("sched_departure").alias("departure"), F.col("sched_arrival").alias("arrival")).alias(
                "scheduled"
            )
        ),
        "origin_airport_country_name": F.col("origin_name"),
        "destination_airport_country_name": F.col("destination_name"),
    }
    have = {*cols, *enriched_fields.columns}
    return enriched_fields.select(*[cols.get(c, F.col(c)).alias(c) for c in ENRICHED_COLUMNS if c in have], *carry)


def project_enriched(attached: DataFrame, geo: Geography, carry: Sequence[str] = ()) -> DataFrame:
    """The twenty-column enriched record of every attached flight, before the completeness filter."""
    return enriched_record(enrich_fields(payload_fields(attached, carry), geo), carry)


def drop_incomplete(enriched: DataFrame) -> DataFrame:
    """Keep rows with an airline, both country codes and a manufacturer; only NULL removes a row."""
    return enriched.dropna(how="any", subset=list(REQUIRED_COLUMNS))


def enrich_flights(attached: DataFrame, geo: Geography, carry: Sequence[str] = ()) -> DataFrame:
    """Enriched flights: ``project_enriched`` rows that pass ``drop_incomplete``."""
    return drop_incomplete(project_enriched(attached, geo, carry))


def aircraft_manufacturer(attached: DataFrame) -> DataFrame:
    """Per attached flight: the payload's aircraft model and the manufacturer derived from it."""
    f = payload_fields(attached)
    return f.select("flight_id", "aircraft_model", manufacturer(F.col("aircraft_model")).alias("aircraft_manufacturer"))


def correct_country_name(attached: DataFrame, geo: Geography) -> DataFrame:
    """Per attached flight: both end country names with known raw spellings rewritten."""
    f = payload_fields(attached)
    f = geo.resolve_country(f, "raw_origin_country_name", "origin")
    f = geo.resolve_country(f, "raw_destination_country_name", "destination")
    return f.select(
        "flight_id",
        F.col("origin_name").alias("origin_airport_country_name"),
        F.col("destination_name").alias("destination_airport_country_name"),
    )


def country_to_continent(attached: DataFrame, geo: Geography) -> DataFrame:
    """Per attached flight: the continent label of each end's corrected country, or NULL."""
    f = payload_fields(attached)
    f = geo.resolve_country(f, "raw_origin_country_name", "origin")
    f = geo.resolve_country(f, "raw_destination_country_name", "destination")
    return f.select("flight_id", "origin_continent", "destination_continent")


def flight_duration(attached: DataFrame) -> DataFrame:
    """Per attached flight: scheduled departure and arrival (JSON integers) and their difference."""
    f = payload_fields(attached)
    return f.select(
        "flight_id",
        "sched_departure",
        "sched_arrival",
        duration(F.col("sched_departure"), F.col("sched_arrival")).alias("estimated_flight_duration"),
    )


def registration_country(attached: DataFrame, geo: Geography) -> DataFrame:
    """Per attached flight: its registration and the country of the longest matching mark."""
    return geo.registration_country(attached.select("flight_id", "registration"), "registration", "aircraft_country")


def route_distance(attached: DataFrame) -> DataFrame:
    """Per attached flight: great-circle distance between the payload's airport coordinates."""
    f = payload_fields(attached)
    return f.select(
        "flight_id",
        "origin_airport_iata",
        "destination_airport_iata",
        haversine_km(
            F.col("origin_airport_latitude"),
            F.col("origin_airport_longitude"),
            F.col("destination_airport_latitude"),
            F.col("destination_airport_longitude"),
        ).alias("distance_km"),
    )


def enriched_with_distance(attached: DataFrame, geo: Geography) -> DataFrame:
    """Enriched flights with their route distance, computed from the same row (no join needed)."""
    fields = enrich_fields(payload_fields(attached), geo)
    dist = haversine_km(
        F.col("origin_airport_latitude"),
        F.col("origin_airport_longitude"),
        F.col("destination_airport_latitude"),
        F.col("destination_airport_longitude"),
    )
    return drop_incomplete(enriched_record(fields.withColumn("distance_km", dist), carry=("distance_km",)))


def departure_delay_per_airline(attached: DataFrame) -> DataFrame:
    """Per airline code: flights with both scheduled and real departure, mean delay, share over 15 min."""
    f = payload_fields(attached).where(
        F.col("sched_departure").isNotNull() & F.col("real_departure").isNotNull() & F.col("airline_iata").isNotNull()
    )
    delay = F.col("real_departure") - F.col("sched_departure")
    return f.groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.avg((delay > 900).cast("double")).alias("late_share"),
    )


def _trail_points(attached: DataFrame) -> DataFrame:
    v = J.parse_object(F.col("payload"))
    return attached.select("flight_id", F.try_variant_get(v, "$.trail", "array<variant>").alias("_trail"))


def _point(e: Column) -> dict[str, Column]:
    return {
        "lat": J.as_number(e, "$.lat"),
        "lng": J.as_number(e, "$.lng"),
        "alt": J.as_integer(e, "$.alt"),
        "spd": J.as_integer(e, "$.spd"),
        "ts": J.as_integer(e, "$.ts"),
        "hd": J.as_integer(e, "$.hd"),
    }


def explode_flight_trails(attached: DataFrame) -> DataFrame:
    """One row per trail point of each attached flight's payload (index 0 is the newest point).

    Elements that are not objects give a row of NULL fields; empty or missing trails give no rows.
    """
    exploded = _trail_points(attached).select("flight_id", F.posexplode("_trail").alias("point_index", "_e"))
    p = _point(F.col("_e"))
    return exploded.select(
        "flight_id", F.col("point_index").cast("int"), *[p[k].alias(k) for k in ("lat", "lng", "alt", "spd", "ts", "hd")]
    )


def trail_distance_flown(attached: DataFrame) -> DataFrame:
    """Per attached flight: usable trail points and the great-circle length of the trail in km.

    Points need lat, lng and ts; they are ordered by ts, then by descending index, and consecutive
    distances are summed. Each trail is processed inside its own row with higher-order functions, so
    no shuffle or window is needed however many points a flight has.
    """
    t = _trail_points(attached)

    def to_point(e: Column, i: Column) -> Column:
        p = _point(e)
        return F.struct(p["ts"].alias("ts"), (-i).alias("neg_index"), p["lat"].alias("lat"), p["lng"].alias("lng"))

    pts = F.filter(
        F.transform(F.coalesce(F.col("_trail"), F.array().cast("array<variant>")), to_point),
        lambda p: p["lat"].isNotNull() & p["lng"].isNotNull() & p["ts"].isNotNull(),
    )
    ordered = F.array_sort(pts)
    n = F.size(ordered)
    legs = F.zip_with(
        F.slice(ordered, 1, F.greatest(n - 1, F.lit(1))),
        F.slice(ordered, 2, F.greatest(n - 1, F.lit(1))),
        lambda a, b: haversine_km(a["lat"], a["lng"], b["lat"], b["lng"]),
    )
    flown = F.when(n >= 2, F.aggregate(legs, F.lit(0.0), lambda acc, d: acc + d)).otherwise(F.lit(0.0))
    return t.select("flight_id", n.cast("bigint").alias("points"), flown.alias("flown_km"))


def route_delay_profile(attached: DataFrame) -> DataFrame:
    """Per route (known origin and destination codes): flights with both scheduled and real
    departure, mean departure delay in seconds and the share more than fifteen minutes late."""
    known = is_known_code(F.col("origin_airport_iata")) & is_known_code(F.col("destination_airport_iata"))
    f = payload_fields(attached).where(known & F.col("sched_departure").isNotNull() & F.col("real_departure").isNotNull())
    delay = F.col("real_departure") - F.col("sched_departure")
    return f.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.avg((delay > 900).cast("double")).alias("late_share"),
    )


def payload_freshness(attached: DataFrame, details: DataFrame) -> DataFrame:
    """Per attached flight: how old its chosen payload is relative to its latest position.

    ``lag_seconds`` = latest snapshot_ts - fetched_at of the chosen payload (negative when the
    payload was fetched after the snapshot). The fetch time comes from a join on ``fetch_id``,
    which is unique per fetch (copies of a fetch are identical).
    """
    fetched = details.select("fetch_id", "fetched_at").dropDuplicates(["fetch_id"])
    lag = F.floor((F.unix_micros("snapshot_ts") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint")
    return attached.select("flight_id", "snapshot_ts", "fetch_id").join(fetched, "fetch_id").select(
        "flight_id", "snapshot_ts", "fetched_at", lag.alias("lag_seconds")
    )
