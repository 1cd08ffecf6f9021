"""Physical plans: no Python evaluation, filters reach the scan, columns are pruned."""

import re

from skytrace.plans import queries
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python_udfs(spark):
    plan = _plan(queries.project_enriched(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_snapshot_filter_reaches_the_scan(spark):
    plan = _plan(queries.scan_flights(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(snapshot_ts), EqualTo(snapshot_ts" in plan


def test_feed_analytics_read_only_needed_columns(spark):
    plan = _plan(queries.fleet_size_per_airline(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<flight_id:string,registration:string,airline_iata:string>" in plan


def test_reports_read_only_the_feed_columns_they_use(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # else the schemas are cut in the plan's text
    order = {"flight_id", "snapshot_ts", "received_at"}
    for query, columns in (
        (queries.most_active_airline, order | {"airline_iata"}),
        (queries.busiest_routes, order | {"airline_iata", "origin_airport_iata", "destination_airport_iata"}),
        (queries.detect_type_drift, {"flight_id"}),
        (queries.flight_duration, {"flight_id"}),
    ):
        scans = re.findall(r"flight_positions\.parquet\].*?ReadSchema: struct<(.*?)>\n", _plan(query(spark, data_dir("sf0.001"))))
        assert [{field.split(":")[0] for field in scan.split(",")} for scan in scans] == [columns]
