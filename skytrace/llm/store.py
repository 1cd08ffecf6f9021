"""Table access shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skytrace.session import new_work_folder
from skytrace.sources.snapshots import _Files
from skytrace.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes in this block when it ends, but for those to ``keep``.

    Frames that read a deleted table can no longer be used, so the block must store what it is for.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            _Files(spark).delete(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, table))


def stored(frame: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage, so a lost executor never recomputes earlier steps, and lets Spark delete
    the shuffle files of the finished step at once.
    """
    spark = frame.sparkSession
    path = new_work_folder(spark, purpose)
    if not keep and _passing.get() is not None:
        _passing.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
