"""Quartile bucket digests: short fingerprints of texts that can be compared with each other.

Every run of three bytes is hashed into one of 256 buckets. A digest holds, for each bucket, in which
quartile of all buckets its count lies, and the text's length on a logarithmic scale. Two digests
differ by the sum of their quartile steps plus a bounded length step; likeness is one less that
difference over the largest possible one.

The comparison with the next document, by descending doc_id, deals documents into ranges of ids. Only
the first document of each range is sent twice, also to the range before, so no range and no task holds
more than its share.

Results on odd input: null text reads as empty, and texts under three bytes have only zero steps and
their length; equal texts have equal digests; rows with equal ids are ordered by text, and null ids
come last; a single document is followed by itself; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.store import read

BUCKETS = 256
#: Largest length step. Each step is half a power of two, so no text that a column can hold exceeds it.
LENGTH_STEPS = 64
#: Ranges of ids that documents are dealt into for each shuffle partition.
RANGES_PER_PARTITION = 2
RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def steps(text: bytes) -> np.ndarray:
    """The quartile, 0 to 3, of each bucket, and the length step at the end."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triplets = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = sum((counts > ordered[BUCKETS * part // 4 - 1]).astype(np.uint8) for part in (1, 2, 3))
    return np.append(quartiles, round(2 * math.log2(len(text) + 1))).astype(np.uint8)


def written(digest: np.ndarray) -> str:
    """A digest as hex: the length step, then four buckets to a byte."""
    quads = digest[:BUCKETS].reshape(-1, 4) << np.array([6, 4, 2, 0], np.uint8)
    return f"{digest[-1]:02x}" + quads.sum(1, dtype=np.uint8).tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0, as far apart as digests can be, to 1, equal."""
    apart = np.abs(one.astype(np.int16) - other)
    return 1 - float(apart.sum()) / (3 * BUCKETS + LENGTH_STEPS)


def _compared(rows: Iterator[dict]) -> Iterator[tuple]:
    """A result row for each document of the sorted ranges; the row after it is the next document."""
    own = None
    for row in rows:
        text = row["text"] or ""
        digest = steps(text.encode())
        if own is not None and own[0]["part"] == row["part"]:
            yield _result(*own, text, digest)
        own = None if row["border"] else (row, text, digest)


def _result(row: dict, text: str, digest: np.ndarray, next_text: str, next_digest: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = (text[: len(text) - half] + next_text[:half]).encode()
    changed = steps(edited)
    return row["doc_id"], len(text), hashlib.sha256(edited).hexdigest(), written(digest), written(changed), likeness(digest, changed), likeness(digest, next_digest)


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Digests of every text, of its edited text, and their likeness to each other and to the next."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    cuts = keyed.agg(F.percentile_approx("key", [n / parts for n in range(1, parts)], 100 * parts)).first()[0] or []
    splits = [-math.inf, *sorted({float(cut) for cut in cuts} or {0.0}), math.inf]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(keyed.withColumn("place", F.col("key").cast("double")))
    heads = [tuple(row) for row in ranged.groupBy("part").agg(F.max("key")).orderBy(F.desc("part")).collect()]
    # The first document of a range also follows the last one of the range above, the very first the last.
    borders = [(key, heads[n - 1][0]) for n, (_, key) in enumerate(heads)]
    borders = spark.createDataFrame(borders, "key long, above double")
    copies = F.array(F.struct("part", F.lit(False).alias("border")), F.struct(F.col("above").alias("part"), F.lit(True).alias("border")))
    dealt = ranged.join(F.broadcast(borders), "key", "left").select(
        "doc_id", "text", "key", F.explode(F.when(F.col("above").isNull(), F.slice(copies, 1, 1)).otherwise(copies)).alias("at")
    )
    dealt = dealt.select("doc_id", "text", "key", "at.*").repartition("part")
    dealt = dealt.sortWithinPartitions("part", "border", F.desc("key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for first in range(0, batch.num_rows, 500) for row in batch.slice(first, 500).to_pylist())
        found = []
        for row in _compared(rows):
            found.append(row)
            if len(found) == 5000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    return dealt.select("doc_id", "text", "part", "border").mapInArrow(run, RESULT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    types = [kinds[field.split()[1]] for field in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest comparison for every document."""
    return compared_with_next(read(spark, folder, "documents"))
