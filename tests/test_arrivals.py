"""Arrival predictions, on flights made up for the tests."""

from datetime import timedelta

from skytrace.operators import arrivals
from skytrace.sources import snapshots as S
from skytrace.sources.tables import read_details, read_positions
from tests.builders import T0, details, payload, position, positions

EPOCH, HOUR = 1_772_452_800, 3600  # EPOCH is T0 in epoch seconds


def fetch(n, flight, arrival, at=T0, **times):
    return (n, flight, at, 1, 200, payload(time_details={"scheduled": {"departure": EPOCH, "arrival": arrival}, **times}))


def predicted(spark, feed, fetches):
    cases = arrivals.arrival_cases(positions(spark, feed), details(spark, fetches))
    return {r.flight_id: r for r in arrivals.predict_arrivals(cases).collect()}


def test_without_flights_to_learn_from_the_evidence_is_taken_as_it_is(spark):
    nowhere = {"latitude": None, "longitude": None}
    feed = [
        position("estimated"),
        position("placed"),
        position("placed", latitude=11.0, received=T0 + timedelta(hours=9)),
        position("scheduled", **nowhere),
        position("overdue", **nowhere),
        position("parked", on_ground=1),
        position("unscheduled"),
        position("never-fetched"),
    ]
    fetches = [
        fetch(1, "estimated", EPOCH + HOUR, estimated={"arrival": EPOCH + 2 * HOUR}),
        fetch(2, "placed", EPOCH + HOUR),
        fetch(3, "scheduled", EPOCH + HOUR),
        fetch(4, "overdue", EPOCH - HOUR),
        fetch(5, "parked", EPOCH + HOUR),
        fetch(6, "unscheduled", None),
        fetch(7, "scheduled", EPOCH + 5 * HOUR, at=T0 + timedelta(minutes=1)),
    ]
    got = predicted(spark, feed, fetches)
    assert set(got) == {"estimated", "placed", "scheduled", "overdue"}
    assert got["estimated"].predicted_arrival == EPOCH + 2 * HOUR
    assert got["scheduled"].predicted_arrival == EPOCH + HOUR
    assert got["overdue"].predicted_arrival == EPOCH + 1
    assert got["placed"].evidence == "distance"


def test_a_flight_is_predicted_from_others_and_never_from_its_own_arrival(spark):
    # All flights land 10 minutes after their estimate; the payload of "x" gives its arrival away.
    feed = [position(f"f{n}") for n in range(200)] + [position("x", latitude=None)]
    fetches = []
    for n in range(200):
        estimate = EPOCH + HOUR + 60 * n
        fetches.append(fetch(2 * n, f"f{n}", EPOCH + HOUR, estimated={"arrival": estimate}))
        fetches.append(fetch(2 * n + 1, f"f{n}", EPOCH + HOUR, at=T0 + timedelta(days=1), real={"arrival": estimate + 600}))
    runs = []
    for landed in (EPOCH + 2 * HOUR, EPOCH + 7 * HOUR):
        own = fetch(999, "x", EPOCH + HOUR, real={"arrival": landed}, estimated={"arrival": landed})
        other = fetch(1001, "f7", EPOCH + HOUR, at=T0 + timedelta(days=2), real={"arrival": landed})
        runs.append(predicted(spark, feed, [*fetches, own, other]))
    assert abs(runs[0]["f9"].predicted_arrival - (EPOCH + HOUR + 60 * 9 + 600)) < 300
    assert [r["x"].predicted_arrival for r in runs] == [EPOCH + HOUR] * 2
    assert runs[0]["f7"].predicted_arrival == runs[1]["f7"].predicted_arrival
