"""Declared schemas of the input tables and of the enriched flight record.

Inputs are always read with these schemas so that no job depends on schema inference, and so that a
drifting upstream type fails loudly at the scan instead of silently changing a report.
"""

from pyspark.sql import types as T

POSITIONS = T.StructType(
    [
        T.StructField("flight_id", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("icao_24bit", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("heading", T.IntegerType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("ground_speed", T.IntegerType()),
        T.StructField("vertical_speed", T.IntegerType()),
        T.StructField("on_ground", T.IntegerType()),
        T.StructField("squawk", T.StringType()),
        T.StructField("aircraft_code", T.StringType()),
        T.StructField("registration", T.StringType()),
        T.StructField("position_epoch", T.LongType()),
        T.StructField("origin_airport_iata", T.StringType()),
        T.StructField("destination_airport_iata", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("airline_iata", T.StringType()),
        T.StructField("airline_icao", T.StringType()),
        T.StructField("callsign", T.StringType()),
    ]
)
POSITION_COLUMNS = [f.name for f in POSITIONS.fields]

DETAILS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

AIRPORTS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("latitude", "longitude", "altitude", "name", "icao", "iata", "country")]
)
AIRLINES = T.StructType([T.StructField(n, T.StringType()) for n in ("Name", "Code", "ICAO")])
COUNTRIES = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "alpha2", "continent_code")])
COUNTRY_ALIASES = T.StructType([T.StructField(n, T.StringType()) for n in ("raw_name", "name")])
REGISTRATION_MARKS = T.StructType([T.StructField(n, T.StringType()) for n in ("prefix", "country")])

TIME_DETAILS = T.StructType(
    [
        T.StructField(
            "scheduled",
            T.StructType([T.StructField("departure", T.LongType()), T.StructField("arrival", T.LongType())]),
        )
    ]
)

# The attached flight: the latest position plus the chosen detail payload.
ATTACHED = T.StructType(POSITIONS.fields + [T.StructField("fetch_id", T.LongType()), T.StructField("payload", T.StringType())])

ENRICHED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("airline_iata", T.StringType()),
        T.StructField("origin_airport_country_code", T.StringType()),
        T.StructField("destination_airport_country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("destination_airport_latitude", T.DoubleType()),
        T.StructField("destination_airport_longitude", T.DoubleType()),
        T.StructField("aircraft_manufacturer", T.StringType()),
        T.StructField("aircraft_model", T.StringType()),
        T.StructField("registration", T.StringType()),
        T.StructField("time_details", TIME_DETAILS),
        T.StructField("origin_airport_iata", T.StringType()),
        T.StructField("destination_airport_iata", T.StringType()),
        T.StructField("origin_airport_country_name", T.StringType()),
        T.StructField("destination_airport_country_name", T.StringType()),
        T.StructField("origin_continent", T.StringType()),
        T.StructField("destination_continent", T.StringType()),
        T.StructField("estimated_flight_duration", T.LongType()),
        T.StructField("aircraft_country", T.StringType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# Declared schemas of the seven published reports, used to read their CSV snapshots back.
REPORT_SCHEMAS = {
    "most_active_airline": "Name string, number_of_flights bigint",
    "top_regional_airline_per_continent": "origin_continent string, airline_iata string, number_of_flights bigint",
    "longest_ongoing_flight": (
        "id string, estimated_flight_duration bigint, Name string, "
        "origin_airport_country_name string, destination_airport_country_name string"
    ),
    "average_flight_duration_per_continent": "origin_continent string, average_flight_duration double",
    "most_active_aircraft_manufacturer": "aircraft_manufacturer string, number_of_flights bigint",
    "top3_aircrafts_per_country": "aircraft_country string, aircraft_model string, count bigint, rank int",
    "airport_with_max_diff_departure_arrival": "name string, departures bigint, arrivals bigint, diff bigint",
}
