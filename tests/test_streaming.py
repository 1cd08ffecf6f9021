"""Streaming jobs stopped and restarted part-way give the same final tables.

The feed is re-landed by the test as several files in landing order so the stream sees it in
micro-batches; the rows are those of the smallest data folder.
"""

import os
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrace.plans import queries
from skytrace.schemas import DETAILS
from skytrace.sources.tables import read_details, read_positions
from skytrace.streaming import jobs
from tests.builders import T0, details, geography, payload, position, positions
from tests.conftest import data_dir


def _land_in_parts(spark, work_dir, parts=4, first=None):
    """Land the feed as ``parts`` files in landing order; only the first ``first`` now if given."""
    src = data_dir("sf0.001")
    landed = f"{work_dir}/landed"
    pos = read_positions(spark, src).withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))

    def land(i):
        pos.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(f"{landed}/flight_positions.parquet")

    for i in range(1, (first or parts) + 1):
        land(i)
    read_details(spark, src).coalesce(1).write.parquet(f"{landed}/flight_details.parquet")
    for name in ("countries", "country_aliases", "registration_marks"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{landed}/{name}.parquet")
    rest = [lambda i=i: land(i) for i in range((first or parts) + 1, parts + 1)]
    return landed, rest


def _stream_rows(spark, landed):
    from skytrace.schemas import POSITIONS

    return spark.read.schema(POSITIONS).parquet(f"{landed}/flight_positions.parquet")


def test_ingest_stream_restarts_without_loss_or_duplicates(spark, work_dir):
    landed, rest = _land_in_parts(spark, work_dir, parts=4, first=2)
    paths = jobs.StreamPaths.under(f"{work_dir}/ingest")
    jobs.ingest_positions(spark, landed, paths).awaitTermination()
    half = jobs.ingested_positions(spark, paths).count()
    for land in rest:
        land()
    jobs.ingest_positions(spark, landed, paths).awaitTermination()
    got = jobs.ingested_positions(spark, paths)
    want = _stream_rows(spark, landed).distinct()
    assert 0 < half < want.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_detail_state_keeps_the_newest_usable_payload(spark, work_dir):
    # Fetches made up for the test: (fetch_id, flight, minute, status, payload), landed in two parts.
    first = [
        (4, "a", 30, 200, '{"v": 4}'),
        (5, "a", 40, 503, None),
        (6, "b", 10, 200, '{"v": '),
        (7, "c", 10, 200, '{"v": 7}'),
    ]
    second = [
        (1, "a", 10, 200, '{"v": 1}'),
        (8, "c", 10, 200, '{"v": 8}'),
        (8, "c", 10, 200, '{"v": 8}'),
        (9, "c", 50, 200, '{"v": '),
    ]
    landed, table = f"{work_dir}/fetches", f"{work_dir}/detail-state"
    for part in (first, second):
        rows = [(n, flight, T0 + timedelta(minutes=at), 1, status, body) for n, flight, at, status, body in part]
        spark.createDataFrame(rows, DETAILS).coalesce(1).write.mode("append").parquet(f"{landed}/flight_details.parquet")
        jobs.detail_state(spark, landed, table, f"{table}-checkpoint").awaitTermination()
    got = {(r.flight_id, r.fetch_id, r.payload) for r in jobs.detail_state_result(spark, table).collect()}
    assert got == {("a", 4, '{"v": 4}'), ("c", 8, '{"v": 8}')}


def test_settled_windows_are_final_counts(spark, work_dir):
    landed, rest = _land_in_parts(spark, work_dir, parts=4, first=2)
    paths = jobs.StreamPaths.under(f"{work_dir}/records")
    jobs.airline_counts_windowed(spark, landed, paths).awaitTermination()
    settled = jobs.airline_counts_windowed_result(spark, paths, settled_only=True).collect()
    open_too = jobs.airline_counts_windowed_result(spark, paths).count()
    for land in rest:
        land()
    jobs.airline_counts_windowed(spark, landed, paths).awaitTermination()
    exact = {(r.window_start, r.airline_iata): r.flights for r in jobs.airline_counts_windowed_result(spark, paths).collect()}
    assert 0 < len(settled) < open_too, "some windows settle before the input ends, the last ones do not"
    keys = [(r.window_start, r.airline_iata) for r in settled]
    assert len(keys) == len(set(keys))
    for r in settled:
        assert exact[(r.window_start, r.airline_iata)] == r.flights


def test_files_out_of_landing_order_lose_no_rows(spark, work_dir):
    src, landed = data_dir("sf0.001"), f"{work_dir}/backwards"
    positions, fetches = read_positions(spark, src), read_details(spark, src)
    streams = [jobs.ingest_positions, jobs.late_rows, jobs.airline_counts_windowed, jobs.fetch_monitor]
    paths = [jobs.StreamPaths.under(f"{work_dir}/backwards-{start.__name__}") for start in streams]
    for part in (2, 1):
        for name, rows, landing in (("flight_positions", positions, "received_at"), ("flight_details", fetches, "fetched_at")):
            dealt = rows.withColumn("_part", F.ntile(2).over(Window.orderBy(landing))).where(F.col("_part") == part)
            dealt.drop("_part").coalesce(1).write.mode("append").parquet(f"{landed}/{name}.parquet")
        for start, path in zip(streams, paths):
            start(spark, landed, path).awaitTermination()

    late = F.unix_micros("received_at") - F.unix_micros("snapshot_ts") > 6 * 3600 * 1_000_000
    hour, quarter = F.date_trunc("hour", "snapshot_ts"), F.window("fetched_at", "15 minutes").start
    wanted = [
        (jobs.ingested_positions(spark, paths[0]), positions.distinct()),
        (
            jobs.late_rows_result(spark, paths[1]).drop("delay_seconds"),
            positions.distinct().where(late).select("flight_id", "snapshot_ts", "received_at"),
        ),
        (
            jobs.airline_counts_windowed_result(spark, paths[2]),
            positions.where(~late).groupBy(hour, "airline_iata").agg(F.count_distinct("flight_id")),
        ),
        (
            jobs.fetch_monitor_result(spark, paths[3]),
            fetches.groupBy(quarter, "http_status").agg(F.count_distinct("fetch_id"), F.count_distinct("flight_id")),
        ),
    ]
    for got, want in wanted:
        assert not got.isEmpty()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_enrichment_does_not_cache_its_batches(spark, work_dir, monkeypatch):
    # Two made-up flights, one of them without a payload.
    positions(spark, [position("a"), position("b")]).write.parquet(f"{work_dir}/flight_positions.parquet")
    details(spark, [(1, "a", T0, 1, 200, payload()), (2, "b", T0, 1, 200, "{")]).write.parquet(f"{work_dir}/flight_details.parquet")

    def refuse(*_):
        raise AssertionError("a batch can be larger than the memory of the cluster")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    streams = jobs.EnrichmentStreams(spark, work_dir, f"{work_dir}/enrich", geography(spark))
    streams.start().awaitTermination()
    assert [r.id for r in streams.result().collect()] == ["a"]
    assert [(r.flight_id, r.reason) for r in streams.quarantined().collect()] == [("b", "invalid_json")]
