"""Session-level helpers: shared work folders and run timestamps.

Jobs that write (snapshots, merge tables, stream checkpoints, iteration checkpoints) put their files
under the cluster's shared checkpoint folder, read from the session's ``spark.checkpoint.dir``
setting, so every executor can reach them and lineage can be cut with written tables.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job under the shared folder."""
    return f"{shared_root(spark)}/skytrace/{purpose}-{uuid.uuid4().hex[:12]}"


def run_timestamp(now: datetime | None = None) -> datetime:
    """One UTC run timestamp, truncated to whole seconds, for every write of a run."""
    now = now or datetime.now(UTC)
    return now.astimezone(UTC).replace(microsecond=0, tzinfo=None)
