"""Fixity audit of web archives: Merkle trees over records and byte ranges.

Two replicas of the same archives are compared without moving their contents. Every record is hashed
where it is read. Records in the same 64 KiB of an archive make a leaf range; sixteen neighbouring
ranges make the next larger one, up to a root for each archive. A range's hash covers its parts in
order. Roots are compared first, and from each level only the parts of ranges that differ are looked
at, down to the damaged records.

Hot archives need no care: ranges are bounded, so an archive of any size is hashed by many tasks.

Results on odd input: a null record or url reads as empty; an archive or record that only one replica
has is reported as missing from the other; repeated copies of a record at one offset are hashed
together, so an extra copy is reported as changed; equal or empty replicas give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.store import stored

RANGE_BYTES = 1 << 16
FAN_OUT = 16


def warc_record(url: Column, html: Column) -> Column:
    """A page as the bytes of a WARC/1.1 resource record."""
    body = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def hashed_records(records: DataFrame) -> DataFrame:
    """(archive, offset, hash, bytes) of the records (archive, offset, record); copies are one entry."""
    own = records.select("archive", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"), F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("bytes"))
    copies = own.groupBy("archive", "offset").agg(F.min("hash").alias("hash"), F.max("hash").alias("last"), F.count("*").alias("copies"), F.max("bytes").alias("bytes"))
    several = F.sha2(F.concat_ws("/", "hash", "last", "copies"), 256)
    return copies.select("archive", "offset", F.when(F.col("copies") > 1, several).otherwise(F.col("hash")).alias("hash"), "bytes")


def range_level(parts: DataFrame, span: int) -> DataFrame:
    """Hashes of the ranges of ``span`` bytes over smaller parts (archive, offset, hash)."""
    ranges = parts.groupBy("archive", F.floor(F.col("offset") / span).alias("range"))
    ordered = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    joined = F.concat_ws(" ", F.transform(ordered, lambda part: F.concat_ws(":", part["offset"], part["hash"])))
    return ranges.agg(F.sha2(joined, 256).alias("hash")).select("archive", (F.col("range") * span).alias("offset"), "hash")


def tree(records: DataFrame) -> list[DataFrame]:
    """The levels of all archives' trees, records first and roots last; each is stored once."""
    levels = [stored(hashed_records(records), "records")]
    end = levels[0].agg(F.max("offset")).first()[0] or 0
    span = RANGE_BYTES
    levels.append(stored(range_level(levels[0], span), "ranges"))
    while span <= end:
        span *= FAN_OUT
        levels.append(stored(range_level(levels[-1], span), "ranges"))
    return levels


def differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Parts whose hashes differ or that one side lacks: archive, offset, both hashes."""
    keys = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in ("archive", "offset")]
    both = one.alias("a").join(other.alias("b"), keys, "full_outer").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
    at = [F.coalesce(f"a.{name}", f"b.{name}").alias(name) for name in ("archive", "offset")]
    return both.select(*at, F.col("a.hash").alias("hash"), F.col("b.hash").alias("replica_hash"))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The damaged records: archive, offset, both hashes, and what is wrong with the replica."""
    trees = [tree(records), tree(replica)]
    height = max(map(len, trees))
    for levels in trees:  # a replica cut short has a lower tree; its root covers the same range
        while len(levels) < height:
            levels.append(range_level(levels[-1], RANGE_BYTES * FAN_OUT ** (len(levels) - 1)))
    wrong = differing(trees[0][-1], trees[1][-1])
    for depth in range(height - 2, -1, -1):
        span = RANGE_BYTES * FAN_OUT**depth
        ranges = stored(wrong.select(F.col("archive").alias("_archive"), F.col("offset").alias("_range")), "damage")
        inside = F.col("archive").eqNullSafe(F.col("_archive")) & (F.floor(F.col("offset") / span) * span == F.col("_range"))
        wrong = differing(*(levels[depth].join(ranges, inside, "left_semi").select("archive", "offset", "hash") for levels in trees))
    state = F.when(F.col("hash").isNull(), "added").when(F.col("replica_hash").isNull(), "missing").otherwise("changed")
    return wrong.withColumn("damage", state)
