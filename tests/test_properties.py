"""Laws that hold whatever the data: partitions of the flights, idempotence, partition-independence."""

from pyspark.sql import functions as F

from skytrace.functions.lookups import Geography
from skytrace.operators import details, enrich, reports
from skytrace.sources.tables import read_details, read_positions, read_table
from tests.conftest import data_dir


def _inputs(spark, scale="odd"):
    folder = data_dir(scale)
    geo = Geography.of(
        read_table(spark, folder, "countries"),
        read_table(spark, folder, "country_aliases"),
        read_table(spark, folder, "registration_marks"),
    )
    return read_positions(spark, folder), read_details(spark, folder), geo


def test_attached_and_missing_flights_partition_the_feed(spark):
    pos, det, _ = _inputs(spark)
    attached = {r.flight_id for r in details.attach_flight_details(pos, det).select("flight_id").collect()}
    missing = {r.flight_id for r in details.flights_without_details(pos, det).select("flight_id").collect()}
    everyone = {r.flight_id for r in pos.select("flight_id").distinct().collect()}
    assert attached.isdisjoint(missing) and attached | missing == everyone


def test_name_correction_is_idempotent(spark):
    pos, det, geo = _inputs(spark)
    once = enrich.correct_country_name(details.attach_flight_details(pos, det), geo)
    again = geo.resolve_country(once, "origin_airport_country_name", "o")
    again = geo.resolve_country(again, "destination_airport_country_name", "d")
    changed = again.where(
        ~F.col("o_name").eqNullSafe(F.col("origin_airport_country_name"))
        | ~F.col("d_name").eqNullSafe(F.col("destination_airport_country_name"))
    )
    assert changed.count() == 0


def test_enrichment_preserves_rows_and_results_ignore_partitioning(spark):
    pos, det, geo = _inputs(spark)
    attached = details.attach_flight_details(pos, det)
    assert enrich.project_enriched(attached, geo).count() == attached.count()
    a = reports.most_active_aircraft_manufacturer(enrich.enrich_flights(attached, geo)).collect()
    shuffled = details.attach_flight_details(pos.repartition(7), det.repartition(3))
    b = reports.most_active_aircraft_manufacturer(enrich.enrich_flights(shuffled, geo)).collect()
    assert a == b
