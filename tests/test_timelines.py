"""Operators along time and nearest matches, on rows made up for the tests."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.geo import haversine_km
from skytrace.operators import details as D
from skytrace.operators import audits, enrich, nearest, timelines
from skytrace.plans import fleet
from skytrace.streaming import jobs
from tests.builders import T0, details, geography, payload, position, positions

MINUTE, EPOCH = timedelta(minutes=1), 1_772_452_800  # EPOCH is T0 in epoch seconds


def schedule(departure, arrival, **times):
    return payload(time_details={"scheduled": {"departure": departure, "arrival": arrival}, **times})


def test_positions_get_only_what_was_known_at_their_time(spark):
    rows = [position("a", T0 + n * MINUTE) for n in (0, 10, 20, 30)]
    feed = positions(spark, [*rows, rows[1], position("b")])
    fetches = [
        (1, "a", T0 + 10 * MINUTE, 1, 200, payload(aircraft_model="Old")),
        (2, "a", T0 + 20 * MINUTE, 1, 200, payload(aircraft_model="Tie")),
        (3, "a", T0 + 20 * MINUTE, 1, 200, payload(aircraft_model=None)),
        (3, "a", T0 + 20 * MINUTE, 1, 200, payload(aircraft_model=None)),
        (4, "a", T0 + 25 * MINUTE, 1, 503, None),
        (5, "a", T0 + 31 * MINUTE, 1, 200, payload(aircraft_model="Later")),
    ]
    got = timelines.enrich_position_history(feed, details(spark, fetches)).orderBy("flight_id", "snapshot_ts").collect()
    assert [(r.flight_id, r.fetch_id, r.aircraft_model) for r in got] == [
        ("a", None, None), ("a", 1, "Old"), ("a", 3, None), ("a", 3, None), ("b", None, None)
    ]


def test_master_record_takes_each_column_from_its_newest_known_value(spark):
    rows = [
        position("a", T0, airline_iata="AF", number="1", callsign="old"),
        position("a", T0 + MINUTE, airline_iata="N/A", number="", callsign="new"),
        position("a", T0 - MINUTE, T0 + 99 * MINUTE, airline_iata="LATE", number=None, callsign=None, registration="X"),
        position("b", airline_iata="", registration=None),
    ]
    got = {r.flight_id: r for r in timelines.consolidate_flights(positions(spark, rows)).collect()}
    assert (got["a"].airline_iata, got["a"].number, got["a"].callsign, got["a"].registration) == ("AF", "1", "new", "F-ABCD")
    assert got["b"].airline_iata is None and got["b"].registration is None


def test_every_estimate_is_compared_with_the_later_arrival(spark):
    landed = EPOCH + 3 * 3600
    estimate = lambda error: schedule(1, 2, estimated={"arrival": landed + error})
    fetches = [
        (1, "a", T0, 1, 200, estimate(600)),
        (2, "a", T0 + 30 * MINUTE, 1, 200, estimate(-60)),
        (2, "a", T0 + 30 * MINUTE, 1, 200, estimate(-60)),
        (3, "a", T0 + 200 * MINUTE, 1, 200, schedule(1, 2, real={"arrival": landed}, estimated={"arrival": landed})),
        (4, "b", T0, 1, 200, estimate(0)),
    ]
    got = timelines.arrival_estimate_error(details(spark, fetches)).collect()
    assert {tuple(r) for r in got} == {(3, 1, 1, 600.0, 600.0), (2, 1, 1, -60.0, 60.0)}


def test_rotations_chain_an_aircraft_across_flights(spark):
    ends = lambda a, b: {"origin_airport_iata": a, "destination_airport_iata": b}
    feed = positions(spark, [
        position("c", registration=" f-abcd\t", **ends("NCE", "CDG")),
        position("a", registration="F-ABCD", **ends("CDG", "LHR")),
        position("b", registration="F-ABCD", **ends("LHR", "N/A")),
        position("d", registration="F-ABCD", **ends("CDG", "JFK")),
        position("e", registration=" "),
    ])
    times = {"a": (0, 100), "b": (200, 300), "c": (250, 400), "d": (500, 900), "e": (0, 1)}
    fetches = [(n, f, T0, 1, 200, schedule(*times[f])) for n, f in enumerate(times)]
    got = timelines.aircraft_rotations(D.attach_flight_details(feed, details(spark, fetches))).orderBy("leg").collect()
    assert [tuple(r) for r in got] == [
        ("a", "F-ABCD", 1, "b", 100, True),
        ("b", "F-ABCD", 2, "c", -50, None),
        ("c", "F-ABCD", 3, "d", 100, True),
        ("d", "F-ABCD", 4, None, None, None),
    ]


def test_peak_matches_a_count_at_every_moment(spark):
    draw = random.Random(5)
    times = {f"f{n}": (start := draw.randrange(0, 300_000, 500), start + draw.randrange(500, 90_000, 500)) for n in range(60)}
    feed = positions(spark, [position(f, airline_iata="AF" if n % 3 else "") for n, f in enumerate(times)])
    fetches = [(n, f, T0, 1, 200, schedule(*times[f])) for n, f in enumerate(times)]
    enriched = enrich.enrich_flights(D.attach_flight_details(feed, details(spark, fetches)), geography(spark))
    got = {r.airline_iata: tuple(r)[1:] for r in timelines.peak_flights_aloft(enriched).collect()}
    for code in ("AF", ""):
        own = [t for n, t in enumerate(times.values()) if ("AF" if n % 3 else "") == code]
        aloft = {at: sum(a <= at < b for a, b in own) for at in range(0, 400_000, 500)}
        top = max(aloft.values())
        assert got[code] == (top, min(at for at in aloft if aloft[at] == top), 500 * sum(n == top for n in aloft.values()))


def test_tracks_merge_feed_and_trails(spark):
    point = lambda ts, lat, lng, alt=5: {"lat": lat, "lng": lng, "alt": alt, "ts": ts}
    at = lambda ts, lat, lon, **kw: position("a", latitude=lat, longitude=lon, position_epoch=ts, altitude=1, **kw)
    feed = positions(spark, [at(20, 0.0, 2.0), at(20, 0.0, 2.0), at(None, 0.0, 9.0), at(40, 95.0, 0.0), at(30, 0.0, 3.0)])
    trails = [[point(10, 0.0, 1.0), point(20, 1.0, 1.0)], [point(10, 0.0, 1.0, None), point(50, 0, 1.0)]]
    fetches = [(n, "a", T0, 1, 200, payload(trail=trail)) for n, trail in enumerate(trails)] + [(9, "b", T0, 1, 200, payload(trail=[point(1, 1.0, 1.0)]))]
    got = timelines.flight_tracks(feed, details(spark, fetches)).orderBy("flight_id", "point_time").collect()
    degree = 6371.0 * 3.141592653589793 / 180
    assert [(r.flight_id, r.point_time, r.source, r.altitude, round(r.flown_km / degree, 6)) for r in got] == [
        ("a", 10, "trail", 5, 0), ("a", 20, "feed", 1, 1), ("a", 30, "feed", 1, 2), ("a", 50, "trail", 5, 4), ("b", 1, "trail", 5, 0)
    ]


def test_distance_is_unknown_without_coordinates(spark):
    row = spark.range(1).select(*(haversine_km(*(F.lit(x).cast("double") for x in at)).alias(name) for name, at in {"a": (1, None, 2, 3), "b": (0, 0, 0, 180)}.items())).first()
    assert row.a is None and abs(row.b - 6371.0 * 3.141592653589793) < 1e-6


def test_every_flight_has_one_outcome(spark):
    feed = positions(spark, [position(f, airline_iata=None if f == "e" else "AF") for f in "abcdef"])
    fetches = [
        (1, "b", T0, 1, 503, None),
        (2, "c", T0, 1, 200, '{"cut": '),
        (3, "d", T0, 1, 200, payload()),
        (4, "d", T0, 2, 503, None),
        (5, "e", T0, 1, 200, payload(aircraft_model=None, origin_airport_country_code=7)),
        (6, "f", T0, 1, 200, payload(aircraft_model="N/A")),
    ]
    got = {r.flight_id: (r.outcome, r.missing) for r in timelines.flight_outcomes(feed, details(spark, fetches)).collect()}
    lost = ["aircraft_manufacturer", "airline_iata", "origin_airport_country_code"]
    assert got == {
        "a": ("never_fetched", []), "b": ("fetch_failed", []), "c": ("unusable_payload", []),
        "d": ("enriched", []), "e": ("incomplete", lost), "f": ("enriched", []),
    }


def test_audits_of_countries(spark):
    ends = lambda a, b: payload(origin_airport_country_name=a, destination_airport_country_name=b)
    names = [("Reunion", "Atlantis"), ("atlantis", "Antarctica"), ("Atlantis", None), ("France", "Germany")]
    feed = positions(spark, [position(f"f{n}") for n in range(len(names))])
    attached = D.attach_flight_details(feed, details(spark, [(n, f"f{n}", T0, 1, 200, ends(*pair)) for n, pair in enumerate(names)]))
    geo = geography(spark)
    assert {r.country_name for r in audits.nonstandard_countries(attached, geo).collect()} == {"Atlantis", "atlantis", None}
    got = audits.countries_missing_continent(enrich.enrich_flights(attached, geo)).collect()
    assert {tuple(r) for r in got} == {
        ("origin", "atlantis", 1), ("origin", "Atlantis", 1), ("destination", "Atlantis", 1), ("destination", "Antarctica", 1), ("destination", None, 1)
    }


def test_nearest_airport_at_the_date_line_and_poles(spark):
    places = [("AAA", "0", "180"), ("BBB", "0", "-170"), ("CCC", "89.5", "10"), ("DDD", "-60", "0"), ("", "5", "5"), ("EEE", "5,5", "5"), ("AAB", "0", "-180")]
    airports = spark.createDataFrame([(lat, lon, None, None, None, code, None) for code, lat, lon in places], schemas.AIRPORTS)
    at = {"a": (0.0, -179.0), "b": (0.0, -174.0), "c": (90.0, -170.0), "d": (-90.0, 55.0), "e": (1.0, 180.0), "f": (1.0, -180.0), "g": (91.0, 0.0)}
    feed = positions(spark, [position(f, latitude=lat, longitude=lon) for f, (lat, lon) in at.items()])
    got = {r.flight_id: r for r in nearest.nearest_airport(feed, airports).collect()}
    assert {f: r.airport_iata for f, r in got.items()} == {"a": "AAA", "b": "BBB", "c": "CCC", "d": "DDD", "e": "AAA", "f": "AAA"}
    assert got["e"].distance_km == got["f"].distance_km and abs(got["a"].distance_km - 111.19) < 0.01
    assert {r.airport_iata for r in nearest.nearest_airport(feed, airports.limit(0)).collect()} == {None}


def test_country_suggestions_ignore_case_accents_and_order(spark):
    names = ["REUNION", "Kong, Hong", "Germny", "Frnce", "France", "Reunion", None]
    feed = positions(spark, [position(f"f{n}") for n in range(len(names))])
    fetches = [(n, f"f{n}", T0, 1, 200, payload(origin_airport_country_name=name, destination_airport_country_name=name)) for n, name in enumerate(names)]
    got = nearest.suggest_country_names(D.attach_flight_details(feed, details(spark, fetches)), geography(spark)).collect()
    assert {tuple(r) for r in got} == {
        ("REUNION", 1, None, "Réunion", 0),
        ("Kong, Hong", 1, None, "Hong Kong", 0),
        ("Germny", 1, None, "Germany", 1),
        ("Frnce", 1, None, "France", 1),
        ("Reunion", 1, "Réunion", "Réunion", 0),
    }


def test_daily_summaries_unite_and_renew_only_their_days(spark, work_dir):
    day = timedelta(days=1)
    rows = [position(f"f{n}", T0 + n % 4 * day, registration=f" t{n % 90}", airline_iata="AF" if n % 3 else "N/A") for n in range(2_000)]
    feed = positions(spark, rows)
    fleet.write_daily_summaries(feed, work_dir)
    late = feed.union(positions(spark, [position("late", T0, registration=f"L{n}") for n in range(50)]))
    ask = lambda: {(r.first_day.day, r.last_day.day): r.aircraft_estimate for r in fleet.distinct_aircraft(spark, work_dir, fleet.every_period(spark, work_dir)).collect()}
    before = ask()
    fleet.write_daily_summaries(late, work_dir, [date(2026, 3, 2)])
    after = ask()
    assert len(before) == len(after) == 10
    exact = lambda first, last: len({r["registration"] for r in rows if r["airline_iata"] == "AF" and first <= r["snapshot_ts"].day <= last})
    assert all(abs(count - exact(*days)) <= 0.05 * exact(*days) + 1 for days, count in before.items())
    assert all(abs(after[days] - count - 50 * (days[0] == 2)) <= 4 * (days[0] == 2) for days, count in before.items())


def test_each_alert_is_raised_once_across_restarts(spark, work_dir):
    landed, first, second = f"{work_dir}/in", jobs.StreamPaths.under(f"{work_dir}/a"), jobs.StreamPaths.under(f"{work_dir}/s")
    parts = [
        [position("a", squawk="7700"), position("a", squawk="7700"), position("b", squawk="1200")],
        [position("a", T0 - MINUTE, T0 + 99 * MINUTE, squawk="7700"), position("a", squawk="7500"), position("c", squawk=None)],
    ]
    for n, part in enumerate(parts, 1):
        positions(spark, part).coalesce(1).write.mode("append").parquet(f"{landed}/flight_positions.parquet")
        for _ in range(2):
            jobs.emergency_alerts(spark, landed, first).awaitTermination()
            jobs.emergency_sightings(spark, landed, second).awaitTermination()
        assert jobs.raised_alerts(spark, first).count() == n
    got = {(r.flight_id, r.squawk): (r.first_seen, r.last_seen, r.snapshots) for r in jobs.emergency_alerts_result(spark, first, second).collect()}
    assert got == {("a", "7700"): (T0 - MINUTE, T0, 2), ("a", "7500"): (T0, T0, 1)}
