"""Round trips through the dated snapshot store. Report rows are made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skytrace.operators.details import dedupe_positions
from skytrace.sources import snapshots as S
from skytrace.sources.tables import read_positions, scan_flights
from tests.conftest import data_dir

R1, R2, R3 = datetime(2026, 3, 9, 6, 0, 0), datetime(2026, 3, 9, 18, 30, 0), datetime(2026, 3, 10, 7, 0, 0)


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_parquet_round_trip_and_overwrite_refusal(spark, work_dir):
    rows = dedupe_positions(read_positions(spark, data_dir("sf0.001")))
    w = S.write_snapshot(rows, work_dir, "ingest", "Flights", R1)
    assert w.path.endswith("/ingest/Flights/snapshot_date=2026-03-09/snapshot_id=20260309060000")
    assert w.row_count == rows.count()
    back = S.read_snapshot(spark, work_dir, "ingest", "Flights", R1)
    assert back.columns == rows.columns
    assert _multiset(back) == _multiset(rows)
    with pytest.raises(FileExistsError):
        S.write_snapshot(rows.limit(1), work_dir, "ingest", "Flights", R1)
    assert S.read_snapshot(spark, work_dir, "ingest", "Flights", R1).count() == w.row_count
    with pytest.raises(ValueError):
        S.write_snapshot(rows, work_dir, "ingest", "Flights", R2, fmt="orc")
    assert not S.snapshot_exists(spark, work_dir, "ingest", "Flights", R2)
    with pytest.raises(FileNotFoundError):
        S.read_snapshot(spark, work_dir, "ingest", "Flights", "20260101000000")


def test_csv_dialect_round_trip(spark, work_dir):
    # Made-up names exercising commas, quotes, line breaks, empty text, NULL and non-ASCII letters.
    rows = [("Øgarol, \"Cargo\"", 3), ("", 2), (None, 1), ("Line\nbreak", 4), ("Maréka Jet", 5)]
    df = spark.createDataFrame(rows, "Name string, number_of_flights bigint")
    w = S.write_snapshot(df, work_dir, "result", "most_active_airline", R1, fmt="csv")
    assert w.row_count == 5
    back = S.read_snapshot(spark, work_dir, "result", "most_active_airline", R1, schema="Name string, number_of_flights bigint", fmt="csv")
    assert _multiset(back) == _multiset(df)
    text = spark.read.text(w.path).collect()
    assert text[0].value == "Name,number_of_flights"
    lines = {r.value for r in text}
    assert '"",2' in lines and ",1" in lines
    nested = spark.createDataFrame([(["a"],)], "tags array<string>")
    with pytest.raises(ValueError):
        S.write_snapshot(nested, work_dir, "result", "bad", R1, fmt="csv")


def test_read_day_reads_only_that_day(spark, work_dir):
    pos = read_positions(spark, data_dir("sf0.001"))
    times = [r[0] for r in pos.select("snapshot_ts").distinct().orderBy("snapshot_ts").limit(3).collect()]
    for s, r in zip(times, (R1, R2, R3)):
        S.write_snapshot(scan_flights(pos, s), work_dir, "ingest", "Flights", r)
    day = S.read_day(spark, work_dir, "ingest", "Flights", date(2026, 3, 9))
    assert dict(day.dtypes)["snapshot_id"] == "string" and dict(day.dtypes)["snapshot_date"] == "date"
    want = scan_flights(pos, times[0]).unionByName(scan_flights(pos, times[1]))
    assert _multiset(day.drop("snapshot_date", "snapshot_id")) == _multiset(want)
    assert {r.snapshot_id for r in day.select("snapshot_id").distinct().collect()} == {"20260309060000", "20260309183000"}
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "snapshot_date=2026-03-10" not in plan
    assert S.read_day(spark, work_dir, "ingest", "Flights", date(2026, 3, 11)).count() == 0
    one = S.read_snapshot(spark, work_dir, "ingest", "Flights", R2)
    assert _multiset(one) == _multiset(scan_flights(pos, times[1]))
    assert "snapshot_id" not in one.columns


def test_read_day_csv_types_rows_by_schema(spark, work_dir):
    df = spark.createDataFrame([("Alpha", 4), ("Lima", 3)], "Name string, number_of_flights bigint")
    for r in (R1, R2, R3):
        S.write_snapshot(df, work_dir, "result", "most_active_airline", r, fmt="csv")
    day = S.read_day(spark, work_dir, "result", "most_active_airline", "2026-03-09", schema="Name string, number_of_flights bigint", fmt="csv")
    assert day.count() == 4
    assert dict(day.dtypes)["number_of_flights"] == "bigint"
    assert day.where(F.col("snapshot_date") != F.lit("2026-03-09").cast("date")).count() == 0


def test_failed_write_leaves_no_snapshot(spark, work_dir):
    # A cast that fails at run time under ANSI mode makes the write job fail part-way.
    rows = spark.range(1000).select(F.when(F.col("id") == 999, F.lit("x")).otherwise(F.col("id").cast("string")).cast("int").alias("v"))
    with pytest.raises(Exception):
        S.write_snapshot(rows, work_dir, "ingest", "Broken", R1)
    assert not S.snapshot_exists(spark, work_dir, "ingest", "Broken", R1)
    assert S._Files(spark).list_names(f"{work_dir}/ingest/Broken/_staging") == []
    with pytest.raises(FileNotFoundError):
        S.read_snapshot(spark, work_dir, "ingest", "Broken", R1)
