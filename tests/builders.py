"""Small hand-built tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from skytrace import schemas

T0 = datetime(2026, 3, 2, 12, 0, 0)


def position(flight_id, snapshot=T0, received=None, **kw):
    row = {c: None for c in schemas.POSITION_COLUMNS}
    row.update(flight_id=flight_id, snapshot_ts=snapshot, received_at=received or snapshot + timedelta(seconds=5))
    row.update(latitude=10.0, longitude=20.0, on_ground=0, registration="F-ABCD", airline_iata="AF")
    row.update(kw)
    return row


def positions(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r[c] for c in schemas.POSITION_COLUMNS) for r in rows], schemas.POSITIONS)


def payload(**kw) -> str:
    body = {
        "aircraft_model": "Airbus A320",
        "origin_airport_country_name": "France",
        "origin_airport_country_code": "FR",
        "destination_airport_country_name": "Germany",
        "destination_airport_country_code": "DE",
        "origin_airport_latitude": 49.0,
        "origin_airport_longitude": 2.5,
        "destination_airport_latitude": 50.0,
        "destination_airport_longitude": 8.5,
        "time_details": {"scheduled": {"departure": 1000, "arrival": 4600}, "real": {"departure": 1300}},
        "trail": [],
    }
    body.update(kw)
    return json.dumps(body)


def details(spark: SparkSession, rows):
    """rows: (fetch_id, flight_id, fetched_at, attempt, http_status, payload)"""
    return spark.createDataFrame(rows, schemas.DETAILS)


def geography(spark: SparkSession):
    """A small made-up geography: countries, alias spellings and nested registration marks."""
    from skytrace.functions.lookups import Geography

    countries = spark.createDataFrame(
        [
            ("France", "FR", "EU"),
            ("Germany", "DE", "EU"),
            ("Réunion", "RE", "AF"),
            ("Australia", "AU", "OC"),
            ("Hong Kong", "HK", "AS"),
            ("China", "CN", "AS"),
            ("Antarctica", "AQ", "AN"),
        ],
        schemas.COUNTRIES,
    )
    aliases = spark.createDataFrame([("Reunion", "Réunion")], schemas.COUNTRY_ALIASES)
    marks = spark.createDataFrame(
        [("F-", "France"), ("D-", "Germany"), ("B-", "China"), ("B-H", "Hong Kong"), ("VH-", "Australia")],
        schemas.REGISTRATION_MARKS,
    )
    return Geography.of(countries, aliases, marks)
