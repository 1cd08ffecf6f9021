"""Readers for the landed tables.

A data folder holds one Parquet table per dataset, named ``<table>.parquet`` (a file or a folder of
part files). Every reader applies a declared schema, so scans never infer types and Catalyst can push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "flight_positions": schemas.POSITIONS,
    "flight_details": schemas.DETAILS,
    "airports": schemas.AIRPORTS,
    "airlines": schemas.AIRLINES,
    "countries": schemas.COUNTRIES,
    "country_aliases": schemas.COUNTRY_ALIASES,
    "registration_marks": schemas.REGISTRATION_MARKS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_positions")


def read_details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_details")


def scan_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport directory, every row and repeat kept, all seven fields as nullable text."""
    return read_table(spark, root, "airports")


def scan_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The airline directory as landed: shared, empty and missing codes stay on their rows."""
    return read_table(spark, root, "airlines")


def at_snapshot(positions: DataFrame, snapshot_ts) -> Column:
    """Predicate selecting the rows of one snapshot time (pushed into the Parquet scan)."""
    return F.col("snapshot_ts") == F.lit(snapshot_ts).cast("timestamp")


def scan_flights(positions: DataFrame, snapshot_ts) -> DataFrame:
    """The position snapshot taken at ``snapshot_ts``, with duplicate deliveries removed.

    A row belongs to a snapshot by its ``snapshot_ts`` whatever its ``received_at``, so late rows
    count. The filter sits below the de-duplication, so only that snapshot's rows are shuffled.
    """
    return positions.where(at_snapshot(positions, snapshot_ts)).dropDuplicates()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream with its declared schema.

    A table stored as a single file is streamed from its folder with a file-name filter, because file
    streams watch folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    if "://" not in path or path.startswith("file:"):
        return os.path.isfile(path.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


@dataclass
class FlightTables:
    """The seven landed tables of one data folder, read lazily with declared schemas."""

    positions: DataFrame
    details: DataFrame
    airports: DataFrame
    airlines: DataFrame
    countries: DataFrame
    country_aliases: DataFrame
    registration_marks: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "FlightTables":
        return cls(
            positions=read_table(spark, root, "flight_positions"),
            details=read_table(spark, root, "flight_details"),
            airports=read_table(spark, root, "airports"),
            airlines=read_table(spark, root, "airlines"),
            countries=read_table(spark, root, "countries"),
            country_aliases=read_table(spark, root, "country_aliases"),
            registration_marks=read_table(spark, root, "registration_marks"),
        )
