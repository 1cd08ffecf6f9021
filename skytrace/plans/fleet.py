"""Distinct aircraft over any period of days, from small daily summaries.

Distinct counts of days cannot be added up, since an aircraft flies on many days. So each airline and day
keeps a HyperLogLog sketch of its tail numbers, a few kilobytes at most. Sketches of several days unite
into that of the period, and no question ever reads the feed again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.geo import is_known_code, tail_number
from skytrace.operators.feed import utc_date

# Base-2 logarithm of a sketch's registers; 14 gives a standard error below one percent.
SKETCH_SIZE = 14
SUMMARY = "airline_iata string, aircraft binary, day date"


def write_daily_summaries(positions: DataFrame, folder: str, days: list[date] | None = None) -> None:
    """Write one sketch per airline code and UTC day of ``snapshot_ts``, in one folder per day.

    When late rows have landed, call it again with the whole feed and the ``days`` they belong to: only those
    days are read and replaced. Rows without a known airline code or a tail number are left out.
    """
    rows = positions.select("airline_iata", tail_number(F.col("registration")).alias("tail"), utc_date(F.col("snapshot_ts")).alias("day"))
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    rows = rows.where(is_known_code(F.col("airline_iata")) & F.col("tail").isNotNull())
    summaries = rows.groupBy("airline_iata", "day").agg(F.hll_sketch_agg("tail", F.lit(SKETCH_SIZE)).alias("aircraft"))
    writer = summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(folder)


def every_period(spark: SparkSession, folder: str) -> DataFrame:
    """(first_day, last_day) of every period that starts and ends on a summarised day."""
    days = spark.read.schema(SUMMARY).parquet(folder).select("day").distinct()
    listed = days.agg(F.array_sort(F.collect_list("day")).alias("days"))
    starts = listed.select("days", F.explode("days").alias("first_day"))
    return starts.select("first_day", F.explode(F.filter("days", lambda day: day >= F.col("first_day"))).alias("last_day"))


def distinct_aircraft(spark: SparkSession, folder: str, periods: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per airline in each of ``periods`` (first_day, last_day), both days included."""
    days = periods.distinct().select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    united = days.join(spark.read.schema(SUMMARY).parquet(folder), "day").groupBy("airline_iata", "first_day", "last_day")
    return united.agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft_estimate"))
