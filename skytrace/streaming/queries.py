"""Streaming jobs run over a data folder until its tables are consumed, returning their final tables.

Each call uses a fresh work folder under the shared checkpoint directory for its sink and checkpoint,
runs with an available-now trigger (every file present is processed, then the query stops), and
returns the job's result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.plans.queries import _geo
from skytrace.session import new_work_folder
from skytrace.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Land the position feed as a stream without duplicate deliveries."""
    paths = jobs.StreamPaths.under(new_work_folder(spark, "stream-ingest"))
    _run(jobs.ingest_positions(spark, root, paths))
    return jobs.ingested_positions(spark, paths)


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct position rows that landed beyond six hours of lateness."""
    paths = jobs.StreamPaths.under(new_work_folder(spark, "stream-late"))
    _run(jobs.late_rows(spark, root, paths))
    return jobs.late_rows_result(spark, paths)


def stream_airline_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights per hourly window and airline code, from the stream."""
    paths = jobs.StreamPaths.under(new_work_folder(spark, "stream-airlines"))
    _run(jobs.airline_counts_windowed(spark, root, paths))
    return jobs.airline_counts_windowed_result(spark, paths)


def stream_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Distinct airborne flights per hourly window and origin airport."""
    paths = jobs.StreamPaths.under(new_work_folder(spark, "stream-airports"))
    _run(jobs.airport_traffic(spark, root, paths))
    return jobs.airport_traffic_result(spark, paths)


def stream_fetch_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Detail fetches and flights per fifteen-minute window and HTTP status."""
    paths = jobs.StreamPaths.under(new_work_folder(spark, "stream-fetches"))
    _run(jobs.fetch_monitor(spark, root, paths))
    return jobs.fetch_monitor_result(spark, paths)


def stream_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's newest position, kept up to date as rows land."""
    folder = new_work_folder(spark, "stream-latest")
    _run(jobs.latest_state(spark, root, f"{folder}/table", f"{folder}/checkpoint"))
    return jobs.latest_state_result(spark, f"{folder}/table")


def stream_detail_state(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's newest usable detail payload, kept up to date as fetches land."""
    folder = new_work_folder(spark, "stream-details")
    _run(jobs.detail_state(spark, root, f"{folder}/table", f"{folder}/checkpoint"))
    return jobs.detail_state_result(spark, f"{folder}/table")


def stream_enrich_flights(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights maintained continuously from both streams."""
    streams = jobs.EnrichmentStreams(spark, root, new_work_folder(spark, "stream-enrich"), _geo(spark, root))
    _run(streams.start())
    return streams.result()


def stream_emergency_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per flight and emergency code, with its first and last snapshot."""
    folder = new_work_folder(spark, "stream-emergencies")
    alerts, sightings = jobs.StreamPaths.under(f"{folder}/alerts"), jobs.StreamPaths.under(f"{folder}/sightings")
    _run(jobs.emergency_alerts(spark, root, alerts))
    _run(jobs.emergency_sightings(spark, root, sightings))
    return jobs.emergency_alerts_result(spark, alerts, sightings)
