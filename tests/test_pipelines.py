"""End-to-end jobs: resumable runs, replay, merges and backfill."""

import os
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from skytrace.plans import  merge, queries
from skytrace.schemas import ENRICHED
from skytrace.sources import snapshots as S
from skytrace.sources.tables import read_positions
from tests.builders import  payload, positions
from tests.conftest import data_dir

R1, R2 = datetime(2026, 3, 9, 6, 0, 0), datetime(2026, 3, 9, 7, 0, 0)


def test_upsert_is_idempotent_and_matches_latest_positions(spark, work_dir):
    folder = data_dir("sf0.001")
    pos = read_positions(spark, folder)
    final = merge.upsert_current_flights(spark, pos, f"{work_dir}/u")
    latest = queries.latest_position_per_flight(spark, folder)
    assert final.count() == latest.count()
    joined = final.join(latest.select("flight_id", F.col("received_at").alias("r")), "flight_id")
    assert joined.where(F.col("received_at") != F.col("r")).count() == 0


def test_batches_in_any_order_and_replayed_give_the_same_table(spark, work_dir):
    pos = read_positions(spark, data_dir("sf0.001"))
    days = sorted(r[0] for r in pos.select(F.to_date("received_at").alias("d")).distinct().collect())
    table, reduced = f"{work_dir}/k", merge.combine_current_flights
    assert merge.read_batches(spark, table, reduced) is None
    for day in [*reversed(days), days[0], days[-1]]:
        merge.write_batch(merge.current_flights_state(pos.where(F.to_date("received_at") == F.lit(day))), table, day.isoformat(), reduced)
    once = merge.current_flights_view(reduced(merge.current_flights_state(pos)))
    got = merge.current_flights_view(merge.read_batches(spark, table, reduced))
    assert got.exceptAll(once).isEmpty() and once.exceptAll(got).isEmpty()
    some = pos.select("flight_id").distinct().limit(3)
    assert merge.read_batches(spark, table, reduced, some).count() == 3
