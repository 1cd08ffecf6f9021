"""Approximate and sampled queries stay within their stated error bounds."""

import math
from skytrace.plans import queries
from tests.conftest import data_dir


def test_distinct_aircraft_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r.airline_iata: r.aircraft for r in queries.fleet_size_per_airline(spark, folder).collect()}
    est = {r.airline_iata: r.aircraft_estimate for r in queries.approx_distinct_aircraft_per_airline(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert 0 <= est[k] and abs(est[k] - v) <= 0.05 * v + 1
