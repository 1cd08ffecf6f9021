"""Operators that read a flight's or an aircraft's records along time.

Positions are matched with what was known when they were taken, records are completed from older
ones, estimates are compared with what came later, and an aircraft's flights are put in a chain. All of them
group by flight or tail number, whose records are bounded by how long a flight or an aircraft is
followed; the sweep over an airline's flights, which has no such bound, is split by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import json as J
from skytrace.functions.geo import haversine_km, is_known_code, manufacturer, tail_number
from skytrace.operators.details import latest_positions, usable
from skytrace.operators.enrich import REQUIRED_COLUMNS, explode_flight_trails, payload_fields
from skytrace.operators.feed import position_issue
from skytrace.schemas import POSITION_COLUMNS

# Payload fields given to each position: output name -> (path, kind).
HISTORY_FIELDS = {
    "aircraft_model": ("$.aircraft_model", "string"),
    "scheduled_departure": ("$.time_details.scheduled.departure", "integer"),
    "scheduled_arrival": ("$.time_details.scheduled.arrival", "integer"),
    "real_departure": ("$.time_details.real.departure", "integer"),
    "real_arrival": ("$.time_details.real.arrival", "integer"),
    "estimated_arrival": ("$.time_details.estimated.arrival", "integer"),
}
MASTER_COLUMNS = [
    "icao_24bit",
    "registration",
    "aircraft_code",
    "number",
    "callsign",
    "airline_iata",
    "airline_icao",
    "origin_airport_iata",
    "destination_airport_iata",
]
SECONDS_PER_DAY = 86_400


def _usable_fields(details: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed payload fields of each usable fetch, next to flight_id, fetched_at and fetch_id."""
    keep = ["flight_id", "fetched_at", "fetch_id"]
    parsed = details.where(usable(details)).select(*keep, J.parse_once(F.col("payload")).alias("_v"))
    return J.typed_fields(parsed, "_v", fields, keep)


def known_payloads(details: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed fields of each usable fetch and ``_until``, when the flight's next usable fetch replaces it."""
    order = Window.partitionBy("flight_id").orderBy("fetched_at", "fetch_id")
    return _usable_fields(details, fields).withColumn("_until", F.lead("fetched_at").over(order))


def positions_as_of(positions: DataFrame, known: DataFrame) -> DataFrame:
    """Every distinct position with the columns of the ``known_payloads`` row that held at its snapshot time.

    At most one interval covers a snapshot time, so the as-of lookup is a join on flight_id with a range.
    Fetches made later never change a row. Positions without an earlier fetch stay.
    """
    known = known.withColumnsRenamed({"flight_id": "_flight", "fetched_at": "_from"})
    # One exchange by flight serves both the de-duplication and the join.
    feed = positions.repartition("flight_id").distinct()
    covers = (F.col("_from") <= F.col("snapshot_ts")) & (F.col("_until").isNull() | (F.col("snapshot_ts") < F.col("_until")))
    return feed.join(known, (F.col("flight_id") == F.col("_flight")) & covers, "left").drop("_flight", "_from", "_until")


def enrich_position_history(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Every distinct position with the payload that was the flight's newest at its snapshot time.

    Payloads are parsed before the join, once per fetch.
    """
    joined = positions_as_of(positions.select(*POSITION_COLUMNS), known_payloads(details, HISTORY_FIELDS))
    return joined.select(*POSITION_COLUMNS, "fetch_id", *HISTORY_FIELDS)


def consolidate_flights(positions: DataFrame) -> DataFrame:
    """One master record per flight, each column with its own newest known value.

    Known is what is not NULL, '' or 'N/A'. Values that tie on snapshot and landing time are settled by the
    greatest one. One aggregation over partial maxima: a flight sends one candidate per column and task.
    """

    def newest_known(name: str) -> Column:
        candidate = F.struct("snapshot_ts", "received_at", name)
        return F.max(F.when(is_known_code(F.col(name)), candidate))[name].alias(name)

    return positions.groupBy("flight_id").agg(*map(newest_known, MASTER_COLUMNS))


def arrival_estimate_error(details: DataFrame) -> DataFrame:
    """Error of estimated arrivals by whole hours before the real arrival.

    Every usable payload with an estimate counts, not only a flight's newest one. The real arrival is that
    of the newest payload that has one; estimates fetched after it are left out. Errors are in seconds,
    positive if the estimate was too late.
    """
    times = {name: HISTORY_FIELDS[f"{name}_arrival"] for name in ("real", "estimated")}
    fetches = _usable_fields(details, times).repartition("flight_id").distinct()
    newest = F.max(F.when(F.col("real").isNotNull(), F.struct("fetched_at", "fetch_id", "real"))).over(Window.partitionBy("flight_id"))
    lead = newest["real"] * 1_000_000 - F.unix_micros("fetched_at")
    errors = fetches.select("flight_id", lead.alias("lead"), (F.col("estimated") - newest["real"]).alias("error"))
    errors = errors.where((F.col("lead") > 0) & F.col("error").isNotNull())
    return errors.groupBy(F.expr("lead DIV 3600000000").alias("lead_hours")).agg(
        F.count("*").alias("estimates"),
        F.count_distinct("flight_id").alias("flights"),
        F.avg("error").alias("mean_error_seconds"),
        F.avg(F.abs("error")).alias("mean_absolute_error_seconds"),
    )


def aircraft_rotations(attached: DataFrame) -> DataFrame:
    """Each aircraft's flights in schedule order, with the turnaround to the next one.

    ``connects`` tells whether the next flight leaves from the airport where this one ends; it is NULL if
    either code is unknown. Flights without a tail number or a schedule are left out.
    """
    flights = payload_fields(attached).withColumn("tail_number", tail_number(F.col("registration")))
    flights = flights.where("tail_number is not null and sched_departure is not null and sched_arrival is not null")
    order = Window.partitionBy("tail_number").orderBy("sched_departure", "flight_id")
    after = lambda name: F.lead(name).over(order)
    here, there = F.col("destination_airport_iata"), F.col("_next_origin")
    chained = flights.select(
        "flight_id",
        "tail_number",
        F.row_number().over(order).cast("bigint").alias("leg"),
        after("flight_id").alias("next_flight_id"),
        (after("sched_departure") - F.col("sched_arrival")).alias("turnaround_seconds"),
        "destination_airport_iata",
        after("origin_airport_iata").alias("_next_origin"),
    )
    connects = F.when(is_known_code(here) & is_known_code(there), here == there)
    return chained.select("flight_id", "tail_number", "leg", "next_flight_id", "turnaround_seconds", connects.alias("connects"))


def peak_flights_aloft(enriched: DataFrame) -> DataFrame:
    """Per airline code, the greatest number of flights aloft at one moment, since when and how long.

    A sweep line: each flight adds one at its scheduled departure and takes one off at its arrival. Changes
    are first summed per second, which tasks do before the shuffle. The running sum is then taken per airline and day, on
    top of the sum of all days before; so a busy airline is spread over as many tasks as it has days.
    """
    flights = enriched.where((F.col("estimated_flight_duration") > 0) & (F.col("airline_iata") != "N/A"))
    ends = F.array(
        F.struct(F.col("time_details.scheduled.departure").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("time_details.scheduled.arrival").alias("at"), F.lit(-1).alias("change")),
    )
    changes = flights.select("airline_iata", F.inline(ends)).groupBy("airline_iata", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("day", F.floor(F.col("at") / SECONDS_PER_DAY))
    days = changes.groupBy("airline_iata", "day").agg(F.sum("change").alias("_sum"), F.min("at").alias("_first"))
    by_day = Window.partitionBy("airline_iata").orderBy("day")
    days = days.select(
        "airline_iata", "day", (F.sum("_sum").over(by_day) - F.col("_sum")).alias("_before"), F.lead("_first").over(by_day).alias("_next_day")
    )
    within = Window.partitionBy("airline_iata", "day").orderBy("at")
    levels = changes.join(days, ["airline_iata", "day"]).select(
        "airline_iata",
        "at",
        (F.col("_before") + F.sum("change").over(within)).alias("level"),
        (F.coalesce(F.lead("at").over(within), "_next_day") - F.col("at")).alias("seconds"),
    )
    stretches = levels.groupBy("airline_iata", "level").agg(F.min("at").alias("start"), F.sum("seconds").alias("seconds"))
    peaks = stretches.groupBy("airline_iata").agg(F.max(F.struct("level", "start", "seconds")).alias("peak"))
    return peaks.select(
        "airline_iata",
        F.col("peak.level").alias("peak_flights"),
        F.col("peak.start").alias("peak_start"),
        F.col("peak.seconds").alias("peak_seconds"),
    )


def flight_tracks(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Each flight's complete track in time order, with the great-circle distance flown so far.

    Points come from the feed and from the trails of all usable payloads, since each fetch knows only the
    trail up to its time. Points without a time or with impossible coordinates are left out. Of points at
    the same second one stays: the feed's before a trail's, then the least coordinates and altitude.
    """
    feed = positions.select(
        "flight_id", F.col("position_epoch").alias("point_time"), F.lit("feed").alias("source"), "latitude", "longitude", F.col("altitude").cast("bigint")
    )
    trails = explode_flight_trails(details.where(usable(details)).select("flight_id", "payload"))
    trails = trails.select("flight_id", "ts", F.lit("trail"), "lat", "lng", "alt")
    points = feed.union(trails).where(F.col("point_time").isNotNull() & position_issue(F.col("latitude"), F.col("longitude")).isNull())
    order = F.struct("source", "latitude", "longitude", F.col("altitude").isNull().alias("unknown"), "altitude")
    # One exchange by flight serves both the choice of points and the window.
    chosen = points.repartition("flight_id").groupBy("flight_id", "point_time").agg(F.min(order).alias("p")).select("flight_id", "point_time", "p.*")
    track = Window.partitionBy("flight_id").orderBy("point_time")
    leg = haversine_km(F.lag("latitude").over(track), F.lag("longitude").over(track), F.col("latitude"), F.col("longitude"))
    chosen = chosen.withColumn("leg", F.coalesce(leg, F.lit(0.0)))
    return chosen.select("flight_id", "point_time", "latitude", "longitude", "altitude", "source", F.sum("leg").over(track).alias("flown_km"))


def flight_outcomes(positions: DataFrame, details: DataFrame) -> DataFrame:
    """What became of every flight of the feed: enriched, or the stage that lost it.

    ``missing`` names the columns for which the completeness filter drops an ``incomplete`` flight; it is
    empty for all others.
    """
    newest = F.max_by("payload", F.when(usable(details), F.struct("fetched_at", "fetch_id")))
    fetches = details.groupBy("flight_id").agg(F.max(F.col("http_status") == 200).alias("_succeeded"), newest.alias("payload"))
    fetches = fetches.withColumns({"_fetched": F.lit(True), "_succeeded": F.coalesce("_succeeded", F.lit(False)), "_usable": F.col("payload").isNotNull()})
    latest = latest_positions(positions.select("flight_id", "snapshot_ts", "received_at", "airline_iata"))
    fields = payload_fields(latest.join(fetches, "flight_id", "left"), ("_fetched", "_succeeded", "_usable"))
    fields = fields.withColumn("aircraft_manufacturer", manufacturer(F.col("aircraft_model")))
    missing = F.array_compact(F.array(*(F.when(F.col(name).isNull(), name) for name in sorted(REQUIRED_COLUMNS))))
    outcome = (
        F.when(F.col("_fetched").isNull(), "never_fetched")
        .when(~F.col("_succeeded"), "fetch_failed")
        .when(~F.col("_usable"), "unusable_payload")
        .when(F.size(missing) > 0, "incomplete")
        .otherwise("enriched")
    )
    judged = fields.select("flight_id", outcome.alias("outcome"), missing.alias("missing"))
    return judged.withColumn("missing", F.when(F.col("outcome") == "incomplete", F.col("missing")).otherwise(F.array().cast("array<string>")))
