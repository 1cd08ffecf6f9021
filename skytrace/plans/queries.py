"""Named queries: each takes a session and a data folder and returns a lazy DataFrame.

These are the jobs a data team schedules. Each reads the landed tables of ``root`` with declared
schemas and applies the operators of ``skytrace.operators``; none collects data to the driver beyond
scalars (a snapshot time, a threshold) and the lengths of the registration marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.lookups import Geography
from skytrace.operators import arrivals, audits, details, enrich, feed, nearest, reports, timelines
from skytrace.sources import tables


ROUTE = ("origin_airport_iata", "destination_airport_iata")


def _geo(spark: SparkSession, root: str) -> Geography:
    return Geography.of(
        tables.read_table(spark, root, "countries"),
        tables.read_table(spark, root, "country_aliases"),
        tables.read_table(spark, root, "registration_marks"),
    )


def _attached(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Attached flights with their payload and, of the feed, only ``flight_id`` and the given columns."""
    order = ("snapshot_ts", "received_at") if columns else ()
    positions = tables.read_positions(spark, root).select("flight_id", *order, *(c for c in columns if c not in order))
    return details.attach_flight_details(positions, tables.read_details(spark, root))


def _enriched(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Enriched flights; of the feed's columns only the airline code and the given ones."""
    return enrich.enrich_flights(_attached(spark, root, "airline_iata", *columns), _geo(spark, root))


def busiest_snapshot_time(spark: SparkSession, root: str):
    """The snapshot time with the most position rows, the newest among ties.

    Single-snapshot jobs run on it: the feed's first and last snapshots of a window are sparse,
    while the busiest one exercises the full volume of a snapshot.
    """
    counts = tables.read_positions(spark, root).groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.desc("snapshot_ts")).first()["snapshot_ts"]


# --- sources ------------------------------------------------------------------------------------


def scan_flights(spark: SparkSession, root: str) -> DataFrame:
    """The busiest position snapshot of the feed, duplicates removed."""
    return tables.scan_flights(tables.read_positions(spark, root), busiest_snapshot_time(spark, root))


def scan_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport directory: every row and repeat, all seven fields as stored text."""
    return tables.scan_airports(spark, root)


def scan_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The airline directory as landed, shared, empty and missing codes kept."""
    return tables.scan_airlines(spark, root)


# --- feed hygiene and details ------------------------------------------------------------------


def latest_position_per_flight(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's newest position (greatest snapshot_ts, then received_at)."""
    return details.latest_positions(tables.read_positions(spark, root))


def attach_flight_details(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's latest position with its newest usable detail payload."""
    return details.attach_flight_details(tables.read_positions(spark, root), tables.read_details(spark, root))


def flights_without_details(spark: SparkSession, root: str) -> DataFrame:
    """Flights with no usable payload, with their fetch count and last status."""
    return details.flights_without_details(tables.read_positions(spark, root), tables.read_details(spark, root))


def detect_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload keys seen with more than one JSON kind."""
    return details.detect_type_drift(_attached(spark, root))


def fetch_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flights per number of failed fetches before their first success."""
    return details.fetch_retry_summary(tables.read_details(spark, root))


# --- enrichment --------------------------------------------------------------------------------


def aircraft_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Each attached flight's aircraft model and manufacturer."""
    return enrich.aircraft_manufacturer(_attached(spark, root))


def correct_country_name(spark: SparkSession, root: str) -> DataFrame:
    """Each attached flight's end country names with raw spellings corrected."""
    return enrich.correct_country_name(_attached(spark, root), _geo(spark, root))


def country_to_continent(spark: SparkSession, root: str) -> DataFrame:
    """Each attached flight's origin and destination continent labels."""
    return enrich.country_to_continent(_attached(spark, root), _geo(spark, root))


def flight_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each attached flight's scheduled departure, arrival and duration."""
    return enrich.flight_duration(_attached(spark, root))


def registration_country(spark: SparkSession, root: str) -> DataFrame:
    """Each attached flight's registration and its country of registration."""
    return enrich.registration_country(_attached(spark, root, "registration"), _geo(spark, root))


def project_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The twenty-column enriched record of every attached flight."""
    return enrich.project_enriched(_attached(spark, root, *enrich.FEED_FIELDS), _geo(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights kept by the completeness filter, with the checked columns."""
    kept = enrich.drop_incomplete(enrich.project_enriched(_attached(spark, root, "airline_iata"), _geo(spark, root)))
    return kept.select("id", *enrich.REQUIRED_COLUMNS)


def route_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance between each attached flight's airports."""
    return enrich.route_distance(_attached(spark, root, *ROUTE))


def departure_delay_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay and late share per airline code."""
    return enrich.departure_delay_per_airline(_attached(spark, root, "airline_iata"))


def explode_flight_trails(spark: SparkSession, root: str) -> DataFrame:
    """One row per trail point of each attached flight's payload."""
    return enrich.explode_flight_trails(_attached(spark, root))


def trail_distance_flown(spark: SparkSession, root: str) -> DataFrame:
    """Trail points and distance flown along the trail per attached flight."""
    return enrich.trail_distance_flown(_attached(spark, root))


# --- audits ------------------------------------------------------------------------------------


def nonstandard_countries(spark: SparkSession, root: str) -> DataFrame:
    """Corrected country names the country table cannot resolve."""
    return audits.nonstandard_countries(_attached(spark, root), _geo(spark, root))


def countries_missing_continent(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flight ends without a continent, per end and country."""
    return audits.countries_missing_continent(_enriched(spark, root))


def country_code_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Flight ends whose payload country code disagrees with the named country."""
    return audits.country_code_mismatch(_attached(spark, root), _geo(spark, root))


def airport_directory_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing or repeated codes, bad coordinates and unknown countries in airports."""
    return audits.airport_directory_audit(tables.scan_airports(spark, root), _geo(spark, root))


def airline_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Airline codes carried by more than one directory row."""
    return audits.airline_code_conflicts(tables.scan_airlines(spark, root))


def unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Feed airport codes absent from the airport directory."""
    return feed.unknown_airport_codes(tables.read_positions(spark, root), tables.scan_airports(spark, root))


def unresolved_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Feed registrations that no nationality mark prefixes."""
    return feed.unresolved_registrations(tables.read_positions(spark, root), _geo(spark, root))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, empty strings and 'N/A' sentinels per feed column."""
    return feed.column_null_profile(tables.read_positions(spark, root))


def late_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: distinct rows, rows landing over an hour late, worst delay."""
    return feed.late_position_report(tables.read_positions(spark, root))


# --- the seven reports -------------------------------------------------------------------------


def most_active_airline(spark: SparkSession, root: str) -> DataFrame:
    """Airlines ranked by enriched flights, with their directory names."""
    return reports.most_active_airline(_enriched(spark, root), tables.scan_airlines(spark, root))


def top_regional_airline_per_continent(spark: SparkSession, root: str) -> DataFrame:
    """Per continent, the airline with most flights within it."""
    return reports.top_regional_airline_per_continent(_enriched(spark, root))


def longest_ongoing_flight(spark: SparkSession, root: str) -> DataFrame:
    """The enriched flight with the longest scheduled duration."""
    return reports.longest_ongoing_flight(_enriched(spark, root), tables.scan_airlines(spark, root))


def average_flight_duration_per_continent(spark: SparkSession, root: str) -> DataFrame:
    """Mean positive duration of flights within each continent."""
    return reports.average_flight_duration_per_continent(_enriched(spark, root))


def most_active_aircraft_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturers ranked by enriched flights."""
    return reports.most_active_aircraft_manufacturer(_enriched(spark, root))


def top3_aircrafts_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The three most flown models per registration country."""
    return reports.top3_aircrafts_per_country(_enriched(spark, root, "registration"))


def airport_with_max_diff_departure_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Airports by absolute difference of departures and arrivals."""
    return reports.airport_with_max_diff_departure_arrival(_enriched(spark, root, *ROUTE), tables.scan_airports(spark, root))


def airport_balance_with_arrival_only(spark: SparkSession, root: str) -> DataFrame:
    """The airport balance, keeping arrival-only airports too."""
    return reports.airport_balance_with_arrival_only(_enriched(spark, root, *ROUTE), tables.scan_airports(spark, root))


# --- further analytics over enriched flights ---------------------------------------------------


def busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    """The twenty routes with the most enriched flights."""
    return reports.busiest_routes(_enriched(spark, root, *ROUTE))


def continent_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights by origin and destination continent."""
    return reports.continent_flow_matrix(_enriched(spark, root))


def domestic_share_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code, flights within one country and their share."""
    return reports.domestic_share_per_airline(_enriched(spark, root))


def departure_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled departures per origin airport and UTC hour."""
    return reports.departure_hour_profile(_enriched(spark, root, "origin_airport_iata"))


def longest_flight_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """The enriched flight with the longest great-circle route."""
    return reports.longest_flight_by_distance(enrich.enriched_with_distance(_attached(spark, root, "airline_iata"), _geo(spark, root)))


def duration_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of scheduled duration on route distance."""
    return reports.duration_regression(enrich.enriched_with_distance(_attached(spark, root, "airline_iata"), _geo(spark, root)))


def approx_duration_quantiles_per_continent(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of regional durations."""
    return reports.approx_duration_quantiles_per_continent(_enriched(spark, root))


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least one percent of enriched flights."""
    return reports.heavy_hitter_routes(_enriched(spark, root, *ROUTE))


def stratified_flight_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible ten-percent sample of enriched flights per continent."""
    return reports.stratified_flight_sample(_enriched(spark, root))


# --- feed analytics ----------------------------------------------------------------------------


def fleet_size_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft and flights per airline code in the feed."""
    return feed.fleet_size_per_airline(tables.read_positions(spark, root))


def approx_distinct_aircraft_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per airline code."""
    return feed.approx_distinct_aircraft_per_airline(tables.read_positions(spark, root))


def aircraft_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per tail number: flights, airborne snapshots, first and last seen."""
    return feed.aircraft_utilisation(tables.read_positions(spark, root))


def airline_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights per UTC day and airline code."""
    return feed.airline_activity_by_day(tables.read_positions(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: flights visible, appeared and disappeared."""
    return feed.snapshot_diff(tables.read_positions(spark, root))


def flight_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """Per flight: first and last sighting, snapshots, minutes and gaps."""
    return feed.flight_lifespans(tables.read_positions(spark, root))


def position_speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Airborne positions with extreme ground speed for their type."""
    return feed.position_speed_anomalies(tables.read_positions(spark, root))


# --- route network -----------------------------------------------------------------------------


def route_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected networks of airports joined by flown routes."""
    from skytrace.operators import graph

    return graph.connected_components(graph.route_edges(_enriched(spark, root, *ROUTE)))


def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of airports in the route network weighted by flights."""
    from skytrace.operators import graph

    return graph.pagerank(graph.route_edges(_enriched(spark, root, *ROUTE)))


def min_hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    """Fewest legs from the busiest departure airport to each airport."""
    from skytrace.operators import graph

    return graph.min_hops_from_hub(graph.route_edges(_enriched(spark, root, *ROUTE)))


# --- writes, pipelines and merges --------------------------------------------------------------
# Each job writes into a fresh folder under the shared checkpoint directory, stamped with the
# current UTC time as its run timestamp, and returns what it wrote.


def _store(spark: SparkSession, purpose: str) -> str:
    from skytrace.session import new_work_folder

    return new_work_folder(spark, purpose)


def write_snapshot_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated feed as a new Parquet snapshot; returns its path and row count."""
    from skytrace.session import run_timestamp
    from skytrace.sources.snapshots import write_snapshot

    feed = details.dedupe_positions(tables.read_positions(spark, root))
    w = write_snapshot(feed, _store(spark, "store"), "ingest", "Flights", run_timestamp())
    return spark.createDataFrame([(w.path, w.row_count)], "path string, row_count bigint")


def write_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the airline ranking as a new CSV snapshot with a header; returns path and row count."""
    from skytrace.session import run_timestamp
    from skytrace.sources.snapshots import write_snapshot

    w = write_snapshot(most_active_airline(spark, root), _store(spark, "store"), "result", "most_active_airline", run_timestamp(), fmt="csv")
    return spark.createDataFrame([(w.path, w.row_count)], "path string, row_count bigint")


def upsert_current_flights(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed, one landing day at a time, into a fresh current-flights table."""
    from skytrace.plans import merge

    return merge.upsert_current_flights(spark, tables.read_positions(spark, root), _store(spark, "current-flights"))


def harmonize_types(spark: SparkSession, root: str) -> DataFrame:
    """Chosen payloads with one column per top-level key; drifting keys as text."""
    return details.harmonize_types(_attached(spark, root))


def route_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Departure delays per route, to find routes that run late whatever the airline."""
    return enrich.route_delay_profile(_attached(spark, root, *ROUTE))


def payload_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age of each flight's chosen payload at its latest position, to see how stale enrichment is."""
    return enrich.payload_freshness(_attached(spark, root, "snapshot_ts"), tables.read_details(spark, root))


# --- timelines and nearest matches ---------------------------------------------------------------


def enrich_position_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct position with the flight details known at its snapshot time."""
    return timelines.enrich_position_history(tables.read_positions(spark, root), tables.read_details(spark, root))


def consolidate_flights(spark: SparkSession, root: str) -> DataFrame:
    """One master record per flight from the newest known value of each column."""
    return timelines.consolidate_flights(tables.read_positions(spark, root))


def arrival_estimate_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of estimated arrivals by hours ahead of landing."""
    return timelines.arrival_estimate_error(tables.read_details(spark, root))


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's flights in schedule order, with turnarounds and breaks."""
    return timelines.aircraft_rotations(_attached(spark, root, "registration", *ROUTE))


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's complete track from feed and payload trails, with the distance flown so far."""
    return timelines.flight_tracks(tables.read_positions(spark, root), tables.read_details(spark, root))


def flight_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every flight of the feed, whether it was enriched or where it was lost."""
    return timelines.flight_outcomes(tables.read_positions(spark, root), tables.read_details(spark, root))


def peak_flights_aloft(spark: SparkSession, root: str) -> DataFrame:
    """The most flights each airline has in the air at once."""
    return timelines.peak_flights_aloft(_enriched(spark, root))


def nearest_airport(spark: SparkSession, root: str) -> DataFrame:
    """The airport nearest to every valid position, whatever codes it carries."""
    return nearest.nearest_airport(tables.read_positions(spark, root), tables.scan_airports(spark, root))


def suggest_country_names(spark: SparkSession, root: str) -> DataFrame:
    """The closest standard name for every country spelling that the lookup lacks."""
    return nearest.suggest_country_names(_attached(spark, root), _geo(spark, root))


def distinct_aircraft_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per airline for every period of days in the feed.

    Writes the daily summaries to a fresh folder and answers all periods from them."""
    from skytrace.plans import fleet

    summaries = _store(spark, "fleet-days")
    fleet.write_daily_summaries(tables.read_positions(spark, root), summaries)
    return fleet.distinct_aircraft(spark, summaries, fleet.every_period(spark, summaries))
