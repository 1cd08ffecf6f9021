"""Data-quality audits of the lookups, the directories and the payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.lookups import Geography, broadcast_if_small
from skytrace.operators.enrich import payload_fields


def nonstandard_countries(attached: DataFrame, geo: Geography) -> DataFrame:
    """Distinct corrected country names, both ends pooled, that the country table cannot resolve.

    Scope is every attached flight, before the completeness filter. NULL is one such name.
    """
    f = payload_fields(attached)
    f = geo.resolve_country(f, "raw_origin_country_name", "origin")
    f = geo.resolve_country(f, "raw_destination_country_name", "destination")
    ends = f.select(
        F.explode(
            F.array(
                F.struct(F.col("origin_name").alias("country_name"), F.col("origin_known").alias("known")),
                F.struct(F.col("destination_name").alias("country_name"), F.col("destination_known").alias("known")),
            )
        ).alias("_e")
    ).select("_e.*")
    return ends.where(~F.col("known")).select("country_name").distinct()


def countries_missing_continent(enriched: DataFrame) -> DataFrame:
    """Per flight end with no continent: (role, corrected country name) and the number of such ends."""
    ends = enriched.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("origin").alias("role"),
                    F.col("origin_airport_country_name").alias("country_name"),
                    F.col("origin_continent").alias("continent"),
                ),
                F.struct(
                    F.lit("destination").alias("role"),
                    F.col("destination_airport_country_name").alias("country_name"),
                    F.col("destination_continent").alias("continent"),
                ),
            )
        ).alias("_e")
    ).select("_e.*")
    return (
        ends.where(F.col("continent").isNull())
        .groupBy("role", "country_name")
        .agg(F.count(F.lit(1)).alias("number_of_flights"))
    )


def country_code_mismatch(attached: DataFrame, geo: Geography) -> DataFrame:
    """Flight ends whose payload country code disagrees with the code of the named country.

    An end mismatches when the corrected name is a known country and the payload code is NULL or
    differs from that country's alpha2 exactly. Counted per (role, country, payload code).
    """
    f = payload_fields(attached)
    f = geo.resolve_country(f, "raw_origin_country_name", "origin")
    f = geo.resolve_country(f, "raw_destination_country_name", "destination")
    ends = f.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("origin").alias("role"),
                    F.col("origin_name").alias("country_name"),
                    F.col("origin_airport_country_code").alias("payload_code"),
                    F.col("origin_alpha2").alias("expected_code"),
                ),
                F.struct(
                    F.lit("destination").alias("role"),
                    F.col("destination_name").alias("country_name"),
                    F.col("destination_airport_country_code").alias("payload_code"),
                    F.col("destination_alpha2").alias("expected_code"),
                ),
            )
        ).alias("_e")
    ).select("_e.*")
    mismatched = ends.where(
        F.col("expected_code").isNotNull()
        & (F.col("payload_code").isNull() | (F.col("payload_code") != F.col("expected_code")))
    )
    return mismatched.groupBy("role", "country_name", "payload_code", "expected_code").agg(
        F.count(F.lit(1)).alias("number_of_flights")
    )


def is_plain_decimal(text: F.Column, bound: float) -> F.Column:
    """Whether a text is a plain decimal number of at most ``bound``, with either sign."""
    ok = text.isNotNull() & text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    value = text.try_cast("double")
    return ok & (F.abs(value) <= bound)


def airport_directory_audit(airports: DataFrame, geo: Geography) -> DataFrame:
    """Issues in the airport directory, one row per distinct (iata, name, issue).

    Issues: repeated_row, missing_iata, duplicate_iata (a non-empty iata on two or more distinct
    rows), bad_latitude, bad_longitude (not a plain decimal within range) and unknown_country
    (neither a country name nor a known alias spelling). Values are compared as stored.
    """
    cols = airports.columns
    row_counts = airports.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    iata_rows = (
        row_counts.where(F.col("iata").isNotNull() & (F.col("iata") != ""))
        .groupBy("iata")
        .agg(F.count(F.lit(1)).alias("_rows_with_iata"))
    )
    names = (
        geo.countries.select(F.col("name").alias("_country"))
        .unionByName(geo.country_aliases.select(F.col("raw_name").alias("_country")))
        .distinct()
        .withColumn("_known_country", F.lit(True))
    )
    r = row_counts.join(iata_rows, "iata", "left").join(
        broadcast_if_small(names), F.col("country") == F.col("_country"), "left"
    )
    issues = F.array(
        F.when(F.col("_copies") > 1, F.lit("repeated_row")),
        F.when(F.col("iata").isNull() | (F.col("iata") == ""), F.lit("missing_iata")),
        F.when(F.coalesce(F.col("_rows_with_iata"), F.lit(0)) >= 2, F.lit("duplicate_iata")),
        F.when(~is_plain_decimal(F.col("latitude"), 90.0), F.lit("bad_latitude")),
        F.when(~is_plain_decimal(F.col("longitude"), 180.0), F.lit("bad_longitude")),
        F.when(F.col("_known_country").isNull(), F.lit("unknown_country")),
    )
    return (
        r.select("iata", "name", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .distinct()
    )


def airline_code_conflicts(airlines: DataFrame) -> DataFrame:
    """Airline codes on two or more directory rows (repeats included), with their distinct names."""
    return (
        airlines.where(F.col("Code").isNotNull() & (F.col("Code") != ""))
        .groupBy("Code")
        .agg(F.count(F.lit(1)).alias("airline_rows"), F.array_sort(F.collect_set("Name")).alias("names"))
        .where(F.col("airline_rows") >= 2)
    )
