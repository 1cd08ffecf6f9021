"""Keyed tables kept up to date by batches: newer positions replace older ones.

Each batch is reduced to one row per key and written as plain Parquet into a folder of its own. Readers take
all batches and reduce them once more. Both use the same reduction, whose result does not depend on the
order of rows and does not change if a row comes twice (maxima, minima and set unions). So late batches
need no care, and a batch that is replayed after a failure simply overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators.feed import utc_date
from skytrace.schemas import POSITION_COLUMNS
from skytrace.sources.snapshots import _Files

Reduction = Callable[[DataFrame], DataFrame]


def write_batch(rows: DataFrame, path: str, batch: int | str, reduced: Reduction) -> None:
    """Write one batch, reduced per key, in place of any earlier run of the same batch."""
    reduced(rows).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, reduced: Reduction, only: DataFrame | None = None) -> DataFrame | None:
    """The table as of all batches written so far, or None before the first one.

    ``only`` may hold keys; rows of all others are then left out before the reduction.
    """
    if not _Files(spark).exists(path):
        return None
    rows = spark.read.parquet(path).drop("batch")
    return reduced(rows if only is None else rows.join(only, only.columns, "left_semi"))


# --- the current-flights table ------------------------------------------------------------------

CURRENT_COLUMNS = [
    "flight_id",
    "snapshot_ts",
    "received_at",
    "latitude",
    "longitude",
    "altitude",
    "ground_speed",
    "on_ground",
    "origin_airport_iata",
    "destination_airport_iata",
    "airline_iata",
    "registration",
]


def current_flights_state(batch: DataFrame) -> DataFrame:
    """A batch of positions in the table's shape, one row per position.

    ``latest`` holds the whole row, led by snapshot_ts and received_at, so ties resolve the same way as in
    the batch reduction of the feed.
    """
    rest = [c for c in batch.columns if c not in ("snapshot_ts", "received_at")]
    latest = F.struct("snapshot_ts", "received_at", *rest)
    return batch.select("flight_id", latest.alias("latest"), F.col("snapshot_ts").alias("first_seen"), F.array("snapshot_ts").alias("snapshots"))


def combine_current_flights(rows: DataFrame) -> DataFrame:
    """Reduce state rows per flight: the newer position wins, first sighting and snapshot set merge.

    A row's snapshot set holds the flight's distinct snapshot times, so it is bounded by how long a
    flight stays in the feed, not by the size of the feed.
    """
    return rows.groupBy("flight_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.array_distinct(F.flatten(F.collect_set("snapshots"))).alias("snapshots"),
    )


def current_flights_view(state: DataFrame) -> DataFrame:
    """The published shape: latest position columns, first sighting and snapshots seen."""
    cols = [F.col(f"latest.{c}") for c in CURRENT_COLUMNS]
    return state.select(*cols, "first_seen", F.size("snapshots").cast("bigint").alias("snapshots_seen"))


def upsert_current_flights(spark: SparkSession, positions: DataFrame, table_path: str) -> DataFrame:
    """Merge the feed into the current-flights table one landing day (UTC date of received_at) at a time.

    A late row for an older snapshot never replaces a newer one, and merging a day again changes nothing.
    """
    days = sorted(r[0] for r in positions.select(utc_date(F.col("received_at")).alias("d")).distinct().collect())
    feed = positions.select(*POSITION_COLUMNS)
    for day in days:
        start, end = (F.lit(f"{d.isoformat()} 00:00:00Z").cast("timestamp") for d in (day, day + timedelta(days=1)))
        batch = feed.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        write_batch(current_flights_state(batch), table_path, day.isoformat(), combine_current_flights)
    state = read_batches(spark, table_path, combine_current_flights)
    return current_flights_view(current_flights_state(feed.where(F.lit(False))) if state is None else state)
