"""Predicted landing times of airborne flights.

Each position is judged by the best evidence known at its snapshot time: the arrival its payload estimates,
else the distance left to the destination, else the schedule. For each kind of evidence a straight line
from it to the time left is fitted on flights whose real arrival is known. Flights are dealt into folds and
a fold is predicted by lines fitted on the others, so no flight is predicted by what was learned from it
and the error measured over all of them is that on unseen flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import haversine_km
from skytrace.operators.feed import position_issue
from skytrace.operators.timelines import HISTORY_FIELDS, known_payloads, positions_as_of

FOLDS = 5
#: A line is used if it was fitted on at least this many positions.
LEAST_POSITIONS = 50
#: No flight is in the air for longer; larger times left are errors in the data.
LONGEST_FLIGHT_SECONDS = 36 * 3600
#: Seconds a kilometre takes at cruising speed, for use until a line can be fitted.
CRUISE_PACE = 4.5
CASE_FIELDS = {
    **{name: HISTORY_FIELDS[name] for name in ("scheduled_arrival", "real_arrival", "estimated_arrival")},
    "to_latitude": ("$.destination_airport_latitude", "number"),
    "to_longitude": ("$.destination_airport_longitude", "number"),
}


def arrival_cases(positions: DataFrame, details: DataFrame) -> DataFrame:
    """One row per airborne flight and snapshot with a scheduled arrival, with its evidence.

    ``evidence`` names its kind and ``amount`` holds it, in seconds or kilometres. A payload that already
    tells the real arrival gives no estimate, since that may be the same number. ``landed_at`` is the
    flight's real arrival as its newest payload tells it, for learning and measuring only.
    """
    newest = F.max(F.when(F.col("real_arrival").isNotNull(), F.struct("fetched_at", "fetch_id", "real_arrival")))
    known = known_payloads(details, CASE_FIELDS).withColumn("landed_at", newest.over(Window.partitionBy("flight_id"))["real_arrival"])
    feed = positions.where("on_ground = 0").select("flight_id", "snapshot_ts", "received_at", "latitude", "longitude")
    cases = positions_as_of(feed, known).where("scheduled_arrival is not null")
    # Rows of one flight and snapshot share their payload; the one that landed last has the position.
    payload = ["scheduled_arrival", "real_arrival", "estimated_arrival", "to_latitude", "to_longitude", "landed_at"]
    cases = cases.groupBy("flight_id", "snapshot_ts").agg(F.max(F.struct("received_at", "latitude", "longitude", *payload)).alias("c"))
    cases = cases.select("flight_id", "snapshot_ts", "c.*", (F.unix_micros("snapshot_ts") / 1e6).alias("now"))
    here, there = ("latitude", "longitude"), ("to_latitude", "to_longitude")
    placed = position_issue(*map(F.col, here)).isNull() & position_issue(*map(F.col, there)).isNull()
    estimate = F.when(F.col("real_arrival").isNull(), F.col("estimated_arrival").cast("double") - F.col("now"))
    evidence = F.coalesce(
        *(
            F.when(amount.isNotNull(), F.struct(F.lit(kind).alias("evidence"), amount.alias("amount")))
            for kind, amount in (
                ("estimate", F.when(F.abs(estimate) <= LONGEST_FLIGHT_SECONDS, estimate)),
                ("distance", F.when(placed, haversine_km(*map(F.col, (*here, *there))))),
                ("schedule", F.col("scheduled_arrival").cast("double") - F.col("now")),
            )
        )
    )
    return cases.select("flight_id", "snapshot_ts", "now", "scheduled_arrival", "landed_at", F.inline(F.array(evidence)))


def fitted_lines(cases: DataFrame) -> DataFrame:
    """Per fold and kind of evidence, the line fitted on the flights of all other folds."""
    left = F.col("landed_at").cast("double") - F.col("now")
    known = cases.select("evidence", "amount", left.alias("left"), _fold().alias("own"))
    known = known.where((F.col("left") > 0) & (F.col("left") <= LONGEST_FLIGHT_SECONDS) & (F.abs("amount") <= LONGEST_FLIGHT_SECONDS))
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda fold: fold != F.col("own"))
    lines = known.select("evidence", "amount", "left", F.explode(others).alias("fold")).groupBy("fold", "evidence")
    lines = lines.agg(F.count("*").alias("n"), F.regr_slope("left", "amount").alias("slope"), F.regr_intercept("left", "amount").alias("intercept"))
    return lines.where((F.col("n") >= LEAST_POSITIONS) & F.col("slope").isNotNull()).drop("n")


def _fold() -> F.Column:
    return F.pmod(F.xxhash64("flight_id"), F.lit(FOLDS)).cast("int")


def predict_arrivals(cases: DataFrame) -> DataFrame:
    """The cases with ``predicted_arrival``, in epoch seconds and always later than the snapshot.

    ``cases`` is read twice and best stored. The lines are at most three per fold, so they are broadcast. Without
    enough flights to learn from, estimates and schedules are taken as they are and distances at cruising speed.
    """
    cases = cases.withColumn("fold", _fold())
    judged = cases.join(F.broadcast(fitted_lines(cases)), ["fold", "evidence"], "left")
    plain = F.when(F.col("evidence") == "distance", CRUISE_PACE).otherwise(1.0)
    left = F.coalesce("slope", plain) * F.col("amount") + F.coalesce("intercept", F.lit(0.0))
    left = F.greatest(F.lit(1.0), F.least(left, F.lit(float(LONGEST_FLIGHT_SECONDS))))
    predicted = F.floor(F.col("now") + left).cast("bigint")
    return judged.select("flight_id", "snapshot_ts", "evidence", "scheduled_arrival", "landed_at", predicted.alias("predicted_arrival"))


def prediction_error(predicted: DataFrame) -> DataFrame:
    """Mean absolute error in seconds by kind of evidence, next to that of the schedule.

    Covers positions taken before their flight's real arrival; none of these flights was learned from
    for its own prediction.
    """
    off = lambda name: F.avg(F.abs(F.col(name).cast("double") - F.col("landed_at"))).alias(f"{name}_error")
    later = predicted.where(F.col("landed_at") > F.unix_micros("snapshot_ts") / 1e6)
    return later.groupBy("evidence").agg(
        F.count("*").alias("positions"), F.count_distinct("flight_id").alias("flights"), off("predicted_arrival"), off("scheduled_arrival")
    )
