"""Lookup tables that enrichment joins against, and the size check that guards every broadcast.

The geography tables (countries, spelling aliases, registration marks) are caller-supplied
DataFrames. They are small directories and applied as broadcast joins after a check of their size,
or as ordinary shuffle joins beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Continent codes and the labels the reports use for them. Oceania is labelled "Australia" and
# Antarctica ("AN") has no label, so it resolves to NULL.
CONTINENT_LABELS = {
    "NA": "North America",
    "SA": "South America",
    "AS": "Asia",
    "OC": "Australia",
    "AF": "Africa",
    "EU": "Europe",
}

# Largest lookup table that is shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 200_000


def continent_label(code: Column) -> Column:
    """Continent label of a continent code; NULL for NULL or any code without a label."""
    mapping = F.create_map(*[F.lit(x) for kv in CONTINENT_LABELS.items() for x in kv])
    return F.try_element_at(mapping, code)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``limit``.

    Otherwise the DataFrame is returned unmarked, and Spark plans a shuffle join (or AQE converts it
    at run time from real sizes).
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


@dataclass
class Geography:
    """The country, alias and registration-mark directories, with their sizes checked once.

    Directories within ``BROADCAST_MAX_ROWS`` are applied with broadcast joins, larger ones with
    shuffle joins.
    """

    countries: DataFrame
    country_aliases: DataFrame
    registration_marks: DataFrame
    small: bool = True

    @classmethod
    def of(cls, countries: DataFrame, country_aliases: DataFrame, registration_marks: DataFrame) -> "Geography":
        sizes = countries.select(F.lit(0).alias("t")).unionByName(country_aliases.select(F.lit(1).alias("t"))).unionByName(
            registration_marks.select(F.lit(2).alias("t"))
        ).groupBy("t").count().collect()
        largest = max([r["count"] for r in sizes], default=0)
        return cls(countries, country_aliases, registration_marks, largest <= BROADCAST_MAX_ROWS // 2)

    def _hint(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def resolver(self) -> DataFrame:
        """One row per raw country spelling that the lookups know.

        Columns: ``raw`` (the spelling as sent), ``corrected`` (the alias target, or the spelling
        itself when it is already a standard name), ``alpha2`` and ``continent`` (NULL when the
        corrected name is not a country or has no labelled continent) and ``known`` (the corrected
        name is a row of ``countries``). Keys are unique: alias spellings take precedence.
        """
        aliases = self.country_aliases.select(F.col("raw_name").alias("raw"), F.col("name").alias("corrected"))
        standard = (
            self.countries.select(F.col("name").alias("raw"))
            .join(aliases.select("raw"), "raw", "left_anti")
            .select("raw", F.col("raw").alias("corrected"))
        )
        names = self.countries.select(
            F.col("name").alias("corrected"),
            "alpha2",
            continent_label(F.col("continent_code")).alias("continent"),
            F.lit(True).alias("known"),
        )
        return (
            aliases.unionByName(standard)
            .join(names, "corrected", "left")
            .select("raw", "corrected", "alpha2", "continent", F.coalesce("known", F.lit(False)).alias("known"))
        )

    def resolve_country(self, df: DataFrame, raw_col: str, prefix: str) -> DataFrame:
        """Resolve the raw country spelling in ``raw_col``; adds ``<prefix>_name`` (the corrected
        spelling, or the raw value when no alias applies), ``<prefix>_alpha2``,
        ``<prefix>_continent`` and ``<prefix>_known``. Row count is preserved."""
        r = self.resolver().select(
            F.col("raw").alias(f"_{prefix}_raw"),
            F.col("corrected").alias(f"_{prefix}_corrected"),
            F.col("alpha2").alias(f"{prefix}_alpha2"),
            F.col("continent").alias(f"{prefix}_continent"),
            F.col("known").alias(f"_{prefix}_known"),
        )
        joined = df.join(self._hint(r), F.col(raw_col) == F.col(f"_{prefix}_raw"), "left")
        return joined.withColumn(f"{prefix}_name", F.coalesce(F.col(f"_{prefix}_corrected"), F.col(raw_col))).withColumn(
            f"{prefix}_known", F.coalesce(F.col(f"_{prefix}_known"), F.lit(False))
        ).drop(f"_{prefix}_raw", f"_{prefix}_corrected", f"_{prefix}_known")

    def mark_lengths(self) -> list[int]:
        """Distinct lengths of the registration prefixes (a handful of small integers)."""
        rows = (
            self.registration_marks.select(F.length("prefix").alias("n"))
            .where(F.col("n") > 0)
            .distinct()
            .collect()
        )
        return sorted((r["n"] for r in rows), reverse=True)

    def registration_country(self, df: DataFrame, reg_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the country of the longest registration mark that prefixes ``reg_col``.

        Comparison is exact (case-sensitive, no trimming) and the suffix is not validated. For each
        distinct prefix length n, longest first, the first n characters are looked up among the
        marks of that length (a broadcast equi-join on ``substring(reg, 1, n) = prefix``); the longest match wins. No step shuffles the flights.
        """
        lengths = self.mark_lengths()
        found = []
        for n in lengths:
            marks = self.registration_marks.where(F.length("prefix") == n).select(
                F.col("prefix").alias(f"_mark{n}"), F.col("country").alias(f"_country{n}")
            )
            df = df.join(self._hint(marks), F.substring(F.col(reg_col), 1, n) == F.col(f"_mark{n}"), "left")
            found.append(F.col(f"_country{n}"))
        result = F.coalesce(*found) if found else F.lit(None).cast("string")
        return df.withColumn(out_col, result).drop(*[f"_mark{n}" for n in lengths], *[f"_country{n}" for n in lengths])
