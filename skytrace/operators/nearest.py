"""Nearest matches without an exact key: the airport next to a position, the standard name of a spelling."""

from __future__ import annotations

import unicodedata
from math import pi

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skytrace.functions.geo import EARTH_RADIUS_KM, haversine_km, is_known_code
from skytrace.functions.lookups import Geography
from skytrace.operators.audits import is_plain_decimal
from skytrace.operators.enrich import payload_fields
from skytrace.operators.feed import position_issue

# Side of a grid cell in degrees, from coarse to fine; each divides the one before.
CELL_DEGREES = (30, 6, 1)
# Distances closer than this many decimals of a kilometre count as equal.
DISTANCE_DECIMALS = 9
# Standard names compared with a spelling in one task.
NAMES_PER_BLOCK = 1_000


# --- airports -------------------------------------------------------------------------------------


def _on_sphere(latitude: Column, longitude: Column) -> dict[str, Column]:
    """One pair of coordinates for each place: longitude -180 is 180, and a pole has longitude 0."""
    longitude = F.when(F.abs(latitude) == 90, 0.0).when(longitude == -180, 180.0).otherwise(longitude)
    return {"_lat": latitude, "_lon": longitude}


def _cell(degrees: int, latitude: Column, longitude: Column) -> Column:
    """The number of the grid cell that holds a place."""
    row = F.least(F.floor((latitude + 90) / degrees), F.lit(180 // degrees - 1))
    column = F.least(F.floor((longitude + 180) / degrees), F.lit(360 // degrees - 1))
    return (row * (360 // degrees) + column).cast("int")


def airports_near_cells(cells: DataFrame, airports: DataFrame) -> DataFrame:
    """(cell, near): for each of the finest ``cells`` (_lat, _lon of a place in it) the airports that can be nearest.

    An airport can only be nearest somewhere in a cell if it is at most a cell's diameter further from the cell's centre than
    the centre's own nearest airport. The grid is refined in steps, and a cell looks only at the airports that
    its coarser cell has left.
    """
    left = airports.withColumn("_upper", F.lit(0))
    upper = F.lit(0)
    for degrees in CELL_DEGREES:
        cell = _cell(degrees, F.col("_lat"), F.col("_lon"))
        here = cells.select(cell.alias("cell"), upper.alias("_upper")).distinct()
        across = 360 // degrees
        middle_lat = (F.floor(F.col("cell") / across) + 0.5) * degrees - 90
        middle_lon = (F.col("cell") % across + 0.5) * degrees - 180
        found = here.join(left, "_upper").withColumn("_far", haversine_km(middle_lat, middle_lon, F.col("_lat"), F.col("_lon")))
        closest = found.groupBy("cell").agg(F.min("_far").alias("_closest"))
        diameter = 2 * EARTH_RADIUS_KM * pi / 180 * degrees
        found = found.join(closest, "cell").where(F.col("_far") <= F.col("_closest") + diameter)
        left = found.select(F.col("cell").alias("_upper"), "iata", "_lat", "_lon")
        upper = cell
    return left.groupBy(F.col("_upper").alias("cell")).agg(F.collect_list(F.struct("iata", "_lat", "_lon")).alias("near"))


def nearest_airport(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """The nearest airport of each distinct valid position, and its distance in km.

    Positions join the few airports that can be nearest in their grid cell; the cells are at most
    64,800, so that side is broadcast. Airports need a known code and plain decimal coordinates. Equal distances go
    to the least code. Without any such airport both result columns are NULL.
    """
    good = is_known_code(F.col("iata")) & is_plain_decimal(F.col("latitude"), 90.0) & is_plain_decimal(F.col("longitude"), 180.0)
    places = _on_sphere(F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    airports = airports.where(good).select("iata", *(place.alias(name) for name, place in places.items())).distinct()
    keys = ["flight_id", "snapshot_ts", "latitude", "longitude"]
    valid = positions.where(position_issue(F.col("latitude"), F.col("longitude")).isNull()).select(*keys).distinct()
    valid = valid.withColumns(_on_sphere(F.col("latitude"), F.col("longitude")))
    valid = valid.withColumn("cell", _cell(CELL_DEGREES[-1], F.col("_lat"), F.col("_lon")))
    cells = valid.groupBy("cell").agg(F.first("_lat").alias("_lat"), F.first("_lon").alias("_lon"))
    joined = valid.join(F.broadcast(airports_near_cells(cells, airports)), "cell", "left")

    def measured(airport: Column) -> Column:
        distance = haversine_km(F.col("_lat"), F.col("_lon"), airport["_lat"], airport["_lon"])
        return F.struct(F.round(distance, DISTANCE_DECIMALS).alias("rounded"), airport["iata"].alias("iata"), distance.alias("distance"))

    joined = joined.withColumn("best", F.array_min(F.transform("near", measured)))
    return joined.select(*keys, F.col("best.iata").alias("airport_iata"), F.col("best.distance").alias("distance_km"))


# --- country names --------------------------------------------------------------------------------


def comparable_name(name: str) -> str:
    """A name in lower case without accents, its words sorted."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join(sorted(plain.replace(",", " ").split()))


@F.arrow_udf(StringType())
def _comparable(names: pa.Array) -> pa.Array:
    return pa.array([None if name is None else comparable_name(name) for name in names.to_pylist()], pa.string())


def suggest_country_names(attached: DataFrame, geo: Geography) -> DataFrame:
    """For each country spelling that the lookup lacks, the standard name at the least edit distance.

    Spellings are reduced to distinct ones before anything is compared, so the work depends on how many there
    are and not on the flights. Standard names are packed into blocks; a spelling meets each block once and walks
    through it, skipping every name whose length alone makes it worse than the best so far.
    """
    fields = payload_fields(attached).select(F.array_distinct(F.array("raw_origin_country_name", "raw_destination_country_name")).alias("names"))
    spelled = fields.select(F.explode("names").alias("raw_name")).where("raw_name is not null")
    spelled = spelled.groupBy("raw_name").agg(F.count("*").alias("flights"))
    names = geo.countries.select("name")
    spelled = spelled.join(names, spelled["raw_name"] == names["name"], "left_anti")
    aliases = geo.country_aliases.select("raw_name", F.col("name").alias("alias_name"))
    # Compared forms are made once for each distinct spelling, before anything filters on them.
    spelled = spelled.join(aliases, "raw_name", "left").withColumn("form", _comparable("raw_name"))

    blocks = -(-names.count() // NAMES_PER_BLOCK)
    block = F.pmod(F.xxhash64("name"), F.lit(max(blocks, 1))).cast("int")
    standard = names.select("name", _comparable("name").alias("form"), block.alias("block"))
    standard = standard.groupBy("block").agg(F.collect_list(F.struct("name", "form")).alias("standard"))
    asked = spelled.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))

    def closer(best: Column, name: Column) -> Column:
        distance = F.levenshtein(F.col("form"), name["form"])
        hopeless = F.abs(F.length(F.col("form")) - F.length(name["form"])) > best["distance"]
        return F.when(hopeless, best).otherwise(F.least(best, F.struct(distance.alias("distance"), name["name"].alias("name"))))

    none = F.struct(F.lit(1 << 30).alias("distance"), F.lit(None).cast("string").alias("name"))
    met = asked.join(standard, "block", "left").withColumn("best", F.aggregate("standard", none, closer))
    found = met.groupBy("raw_name").agg(F.first("flights").alias("flights"), F.first("alias_name").alias("alias_name"), F.min("best").alias("best"))
    return found.select("raw_name", "flights", "alias_name", F.col("best.name").alias("suggested_name"), F.col("best.distance").alias("distance"))
