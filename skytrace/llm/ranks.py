"""Positions of rows in a global order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.store import stored

#: Bits of a row's number within its task; the task's number stands above them.
_ROW_BITS = 33


def matched(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, null equal to null; the result has the keys once."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    return left.join(right, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how).drop(*(f"_{key}" for key in keys))


def ranked(frame: DataFrame, groups: list[str], order: list[str], purpose: str = "ranks") -> DataFrame:
    """Add ``rank``, from 0, of each row within its group in the given order, and ``ranks``, the group's rows.

    Rows are dealt to tasks by ranges of (groups, order), so a group of any size is spread. Each task
    numbers its own rows, and only the number of rows of each group in each task is added up. Rows that
    are equal in all these columns get ranks in any order. ``frame`` is read twice, so it should be a
    stored table.
    """
    keys = [*groups, *order]
    placed = frame.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, purpose).withColumn("_task", F.shiftright("_at", _ROW_BITS))
    runs = placed.groupBy(*groups, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups)
    before = F.sum("_rows").over(group.orderBy("_task")) - F.col("_rows")
    runs = runs.select(*groups, "_task", (F.col("_first") - before).alias("_start"), F.sum("_rows").over(group).alias("ranks"))
    return matched(placed, runs, [*groups, "_task"]).select(*frame.columns, (F.col("_at") - F.col("_start")).alias("rank"), "ranks")
