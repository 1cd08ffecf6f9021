"""Hand-built flights that pin the enrichment rules. All rows are made up for the tests."""

from datetime import timedelta

from pyspark.sql import functions as F

from skytrace.functions import json as J
from skytrace.operators import details, enrich
from tests.builders import T0, details as mk_details, geography, payload, position, positions


def _attached(spark, specs):
    """specs: list of (flight_id, position overrides, payload text)."""
    pos = positions(spark, [position(fid, **kw) for fid, kw, _ in specs])
    det = mk_details(spark, [(i, fid, T0, 1, 200, p) for i, (fid, _, p) in enumerate(specs)])
    return details.attach_flight_details(pos, det)


def test_manufacturer_is_text_before_first_space(spark):
    specs = [
        ("a", {}, payload(aircraft_model="Borek 7M8")),
        ("b", {}, payload(aircraft_model=" Borek 7M8")),
        ("c", {}, payload(aircraft_model="aerion a20")),
        ("d", {}, payload(aircraft_model="N/A")),
        ("e", {}, payload(aircraft_model=None)),
        ("f", {}, payload(aircraft_model=42)),
        ("g", {}, payload(aircraft_model="Øgarol")),
    ]
    got = {r.flight_id: (r.aircraft_model, r.aircraft_manufacturer) for r in enrich.aircraft_manufacturer(_attached(spark, specs)).collect()}
    assert got == {
        "a": ("Borek 7M8", "Borek"),
        "b": (" Borek 7M8", ""),
        "c": ("aerion a20", "aerion"),
        "d": ("N/A", "N/A"),
        "e": (None, None),
        "f": (None, None),
        "g": ("Øgarol", "Øgarol"),
    }


def test_country_names_are_corrected_exactly_and_labelled(spark):
    geo = geography(spark)
    specs = [
        ("a", {}, payload(destination_airport_country_name="Reunion")),
        ("b", {}, payload(destination_airport_country_name="reunion")),
        ("c", {}, payload(destination_airport_country_name="Reunion ")),
        ("d", {}, payload(origin_airport_country_name="Antarctica", destination_airport_country_name="Atlantis")),
        ("e", {}, payload(origin_airport_country_name=None, destination_airport_country_name="Australia")),
    ]
    att = _attached(spark, specs)
    names = {r.flight_id: (r.origin_airport_country_name, r.destination_airport_country_name) for r in enrich.correct_country_name(att, geo).collect()}
    assert names["a"] == ("France", "Réunion")
    assert names["b"] == ("France", "reunion")
    assert names["c"] == ("France", "Reunion ")
    conts = {r.flight_id: (r.origin_continent, r.destination_continent) for r in enrich.country_to_continent(att, geo).collect()}
    assert conts == {
        "a": ("Europe", "Africa"),
        "b": ("Europe", None),
        "c": ("Europe", None),
        "d": (None, None),
        "e": (None, "Australia"),
    }
    again = enrich.correct_country_name(att, geo)
    assert sorted(again.collect()) == sorted(enrich.correct_country_name(att, geo).collect())


def test_longest_registration_mark_wins(spark):
    geo = geography(spark)
    specs = [
        ("a", {"registration": "B-HNA"}, payload()),
        ("b", {"registration": "B-2EX4"}, payload()),
        ("c", {"registration": "b-hna"}, payload()),
        ("d", {"registration": ""}, payload()),
        ("e", {"registration": None}, payload()),
        ("f", {"registration": "VH-OQA"}, payload()),
        ("g", {"registration": "??"}, payload()),
    ]
    got = {r.flight_id: r.aircraft_country for r in enrich.registration_country(_attached(spark, specs), geo).collect()}
    assert got == {"a": "Hong Kong", "b": "China", "c": None, "d": None, "e": None, "f": "Australia", "g": None}


def test_duration_takes_only_json_integers_and_keeps_non_positive(spark):
    def sched(dep, arr):
        return payload(time_details={"scheduled": {"departure": dep, "arrival": arr}})

    specs = [
        ("a", {}, sched(1000, 4600)),
        ("b", {}, sched(5000, 4000)),
        ("c", {}, sched(1000, 1000)),
        ("d", {}, sched(None, 9000)),
        ("e", {}, sched("1000", 4600)),
        ("f", {}, sched(1000.5, 4600)),
        ("g", {}, payload(time_details=None)),
    ]
    got = {r.flight_id: r.estimated_flight_duration for r in enrich.flight_duration(_attached(spark, specs)).collect()}
    assert got == {"a": 3600, "b": -1000, "c": 0, "d": None, "e": None, "f": None, "g": None}


def test_only_null_removes_incomplete_rows(spark):
    geo = geography(spark)
    specs = [
        ("keep_na", {"airline_iata": "N/A"}, payload()),
        ("keep_empty", {"airline_iata": ""}, payload(origin_airport_country_code="")),
        ("drop_airline", {"airline_iata": None}, payload()),
        ("drop_code", {}, payload(destination_airport_country_code=None)),
        ("drop_model", {}, payload(aircraft_model=None)),
        ("keep_no_continent", {}, payload(origin_airport_country_name="Atlantis")),
    ]
    kept = {r.id for r in enrich.enrich_flights(_attached(spark, specs), geo).collect()}
    assert kept == {"keep_na", "keep_empty", "keep_no_continent"}


def test_usable_payload_must_be_a_json_object(spark):
    pos = positions(spark, [position(f) for f in "abcdefg"])
    det = mk_details(
        spark,
        [
            (1, "a", T0, 1, 200, payload()),
            (2, "b", T0, 1, 200, payload()[:40]),  # truncated on purpose
            (3, "c", T0, 1, 200, "[1, 2]"),
            (4, "d", T0, 1, 200, None),
            (5, "e", T0, 1, 503, None),
            (6, "f", T0, 1, 200, "  " + payload()),
            (7, "zz", T0, 1, 200, payload()),
            (8, "g", T0, 1, 200, payload()),
            (9, "g", T0 + timedelta(minutes=5), 2, 200, payload()[:10]),  # newer but truncated
        ],
    )
    for fetches in (det, details.judge_fetches(det)):
        attached = {r.flight_id: r.fetch_id for r in details.attach_flight_details(pos, fetches).collect()}
        assert attached == {"a": 1, "f": 6, "g": 8}
        missing = {r.flight_id: (r.fetch_attempts, r.last_http_status) for r in details.flights_without_details(pos, fetches).collect()}
        assert missing == {"b": (1, 200), "c": (1, 200), "d": (1, 200), "e": (1, 503)}
        quarantined = {r.fetch_id: r.reason for r in details.quarantine_bad_payloads(pos, fetches).collect()}
        assert quarantined == {2: "invalid_json", 3: "invalid_json", 4: "null_payload", 7: "unknown_flight", 9: "invalid_json"}


def test_latest_position_prefers_newest_snapshot_even_if_landed_late(spark):
    late = T0 - timedelta(hours=1)
    rows = [
        position("a", snapshot=T0, received=T0 + timedelta(seconds=5), latitude=1.0),
        position("a", snapshot=T0 + timedelta(minutes=30), received=T0 + timedelta(days=1), latitude=2.0),
        position("a", snapshot=late, received=T0 + timedelta(days=2), latitude=3.0),
        position("b", snapshot=T0, received=T0, latitude=5.0),
        position("b", snapshot=T0, received=T0, latitude=5.0),
    ]
    got = {r.flight_id: r.latitude for r in details.latest_positions(positions(spark, rows)).collect()}
    assert got == {"a": 2.0, "b": 5.0}


def test_type_drift_kinds(spark):
    import json

    specs = [
        ("a", {}, json.dumps({"alt": 100, "speed": 1, "gate": "B2", "tail": "F-A", "ok": True})),
        ("b", {}, json.dumps({"alt": "N/A", "speed": 1.5, "gate": None, "tail": "F-B", "ok": False})),
        ("c", {}, json.dumps({"alt": 300, "speed": 2, "gate": "C1", "nested": {"x": 1}})),
        ("d", {}, json.dumps({"alt": [1], "nested": [1]})),
    ]
    got = {r.key: r.kinds for r in details.detect_type_drift(_attached(spark, specs)).collect()}
    assert got == {
        "alt": ["array", "integer", "string"],
        "speed": ["float", "integer"],
        "gate": ["null", "string"],
        "nested": ["array", "object"],
    }


def test_trail_distance_matches_a_brute_force_sum(spark):
    import math

    trail = [
        {"lat": 48.0, "lng": 2.0, "ts": 300},
        {"lat": 47.0, "lng": 1.0, "ts": 200},
        {"lat": "x", "lng": 1.0, "ts": 250},
        {"lat": 46.0, "lng": 0.5, "ts": 100},
        "not an object",
        {"lat": 45.0, "lng": 0.0, "ts": 100},
    ]
    specs = [("a", {}, payload(trail=trail)), ("b", {}, payload(trail=[])), ("c", {}, payload(trail=None))]
    att = _attached(spark, specs)
    got = {r.flight_id: (r.points, r.flown_km) for r in enrich.trail_distance_flown(att).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, x)))

    pts = [(100, -5, 45.0, 0.0), (100, -3, 46.0, 0.5), (200, -1, 47.0, 1.0), (300, 0, 48.0, 2.0)]
    want = sum(hav(a[2:], b[2:]) for a, b in zip(pts, pts[1:]))
    assert got["a"][0] == 4 and abs(got["a"][1] - want) < 1e-9
    assert got["b"] == (0, 0.0) and got["c"] == (0, 0.0)
    exploded = enrich.explode_flight_trails(att).where(F.col("flight_id") == "a").orderBy("point_index").collect()
    assert [r.point_index for r in exploded] == [0, 1, 2, 3, 4, 5]
    assert exploded[4].lat is None and exploded[4].ts is None
    assert exploded[2].lat is None and exploded[2].lng == 1.0


def test_harmonize_types_turns_drifting_keys_into_text(spark):
    import json

    specs = [
        ("a", {}, json.dumps({"alt": 100, "speed": 1, "gate": "B2", "tail": "F-A", "ok": True})),
        ("b", {}, json.dumps({"alt": "N/A", "speed": 1.5, "gate": None, "tail": "F-B", "ok": False})),
        ("c", {}, json.dumps({"alt": 300, "speed": 2, "gate": "C1", "ok": True})),
    ]
    att = _attached(spark, specs)
    got = {r.flight_id: r for r in details.harmonize_types(att).collect()}
    assert [got[k].payload_alt for k in "abc"] == ["100", "N/A", "300"]
    assert [got[k].payload_speed for k in "abc"] == ["1", "1.5", "2"]
    assert [got[k].payload_gate for k in "abc"] == ["B2", None, "C1"]
    assert [got[k].payload_tail for k in "abc"] == ["F-A", "F-B", None]
    assert [got[k].payload_ok for k in "abc"] == [True, False, True]
    as_text = {r.flight_id: r.payload_gate for r in details.harmonize_types(att, null_as_text=True).collect()}
    assert as_text["b"] == "None"
    types = dict(details.harmonize_types(att).dtypes)
    assert types["payload_tail"] == "string" and types["payload_ok"] == "boolean" and types["payload_alt"] == "string"


def test_harmonize_types_names_every_key_apart(spark):
    specs = [("a", {}, '{"flight_id": "x", "it\'s": 1, "Gate": "B2", "gate": "C3"}')]
    got = details.harmonize_types(_attached(spark, specs)).collect()[0].asDict()
    assert got == {"flight_id": "a", "payload_flight_id": "x", "payload_it's": 1, "payload_Gate": "B2", "payload_gate_2": "C3"}


def test_text_after_the_object_makes_a_payload_unusable(spark):
    from skytrace.functions.json import is_json_object

    texts = ['{"a": 1}', ' {"a": {"b": 2}} \n', '{"a": 1} x', '{"a": 1} {"b": 2}', "{}", "", None]
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    assert [r.ok for r in rows.select("n", is_json_object(F.col("text")).alias("ok")).orderBy("n").collect()] == [True, True, False, False, True, False, False]


def test_payload_with_anything_after_its_object_is_unusable(spark):
    # Texts made up so that they complete an enclosing object or array.
    texts = ['{"a":1}', ' {"a":{"b":[1,"}"]}}\n', '{"a":1},"w":{}', '{"a":1}},{"v":{"b":1}', '{"a":1},{"b":1}', '{"a":1}],[{"b":1}', '{"a":1} {}', "{}", '{"a":1', "[{}]", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    good = rows.where(J.is_json_object(F.col("text"))).select("n").collect()
    assert {r.n for r in good} == {0, 1, 7}
