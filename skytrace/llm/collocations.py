"""Collocations: phrases of two or three words that occur together far more often than by chance.

Words are ranked by frequency, and a word's rank is its address. Pairs of ranked words fall into square tiles of
the address space. A tile with many pairs is counted densely, by one bincount over its cells; the pairs of all
other tiles, and those with a word beyond the ranks, are sorted and counted as coordinates. Frequent pairs
are then ranked like words, and counting (pair, word) in the same way gives the phrases of three words.

A phrase can only be frequent if its parts are. So each pass drops what contains a part known to be rare. The
frequent parts are shipped to the tasks as bits in a table of fixed size: on a very large corpus it drops
less, and the counts stay exact. Tasks send partial counts, which Spark adds up. Words and phrases are told
apart by 64-bit hashes, which include the language.

Results on odd input: null text has no words; a null language reads as ``und``; equal rows count each;
languages without frequent phrases are missing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from skytrace.llm.store import read, stored
from skytrace.llm.textblocks import row_groups, utf8_rows

LEAST_COUNT = 10
#: A phrase is dropped if a longer one has this share of its occurrences, in percent.
COVERED_PERCENT = 50
PHRASES = 2_000
#: Words and phrases with an address, and addresses along a tile's side. A tile is dense from this many pairs.
RANKED, TILE, DENSE_PAIRS = 1 << 16, 256, 4_096
#: Bits of the table that tells frequent parts, and of one block of it.
TABLE_BITS, BLOCK_BITS = 27, 16
#: Pairs that a task gathers before it counts them, and bytes of text split at once.
PAIRS_AT_ONCE, BYTES_AT_ONCE = 1 << 22, 1 << 23

_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = 1
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each occurrence as an index into them, and whether the next one follows in the same piece."""
    data, offsets = utf8_rows(texts)
    kinds = _KINDS[data]
    inside = kinds == 0
    first = np.ones(len(data), bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & inside)
    # Pieces end at punctuation marks and with the text.
    pieces = np.cumsum(kinds == 2, dtype=np.int64)[starts] + np.searchsorted(offsets, starts, side="right") * (len(data) + 1)
    letters = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, len(letters)) if len(starts) else np.zeros(1, np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.append(pieces[1:] == pieces[:-1], False)[: len(starts)]


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    out = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(31))


def signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


class Frequent:
    """What is known of the frequent words, or phrases, by their keys: the ranked ones, and bits for all."""

    def __init__(self, top: np.ndarray, bits: np.ndarray):
        self.order = np.argsort(top).astype(np.int64)
        self.top, self.sorted, self.bits = top, top[self.order], bits

    @classmethod
    def of(cls, table: DataFrame) -> Frequent:
        """Gather the frequent keys of ``table`` (key, count): at most RANKED keys and TABLE_BITS bits reach the driver."""
        top = table.orderBy(F.desc("count"), "key").limit(RANKED).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
        place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
        places = table.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND((1 << BLOCK_BITS) - 1).alias("place"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks: dict[int, np.ndarray] = {}
            for batch in batches:
                block, place = (column.to_numpy() for column in batch.columns)
                for number in np.unique(block).tolist():
                    blocks.setdefault(number, np.zeros(1 << BLOCK_BITS, bool))[place[block == number]] = True
            packed = [np.packbits(bits, bitorder="little").tobytes() for bits in blocks.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array(packed, pa.binary())], ["block", "bits"])

        bits = np.zeros(1 << TABLE_BITS - 3, np.uint8)
        size = 1 << BLOCK_BITS - 3
        for row in places.repartition("block").mapInArrow(run, "block long, bits binary").toLocalIterator():
            bits[row.block * size : (row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
        return cls(top, bits)

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that are certainly not frequent."""
        place = keys >> np.uint64(64 - TABLE_BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def address(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.sorted):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)


def _counted(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair with its count, by sorting."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    return first[starts], second[starts], np.diff(np.append(starts, len(first)))


def count_tiles(first: np.ndarray, second: np.ndarray, firsts: Frequent, seconds: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of keys with its count: dense tiles by direct address, all others by sorting."""
    row, column = firsts.address(first), seconds.address(second)
    across = RANKED // TILE
    tile = np.where((row >= 0) & (column >= 0), row // TILE * across + column // TILE, across * across)
    sizes = np.bincount(tile, minlength=across * across + 1)
    dense = np.flatnonzero(sizes[:-1] >= DENSE_PAIRS)
    is_dense = np.zeros(len(sizes), bool)
    is_dense[dense] = True
    mask = is_dense[tile]
    out = [_counted(first[~mask], second[~mask])]
    cell, tile = row[mask] % TILE * TILE + column[mask] % TILE, tile[mask]
    cell = cell[np.argsort(tile, kind="stable")]
    for number, cells in zip(dense.tolist(), np.split(cell, np.cumsum(sizes[dense])[:-1])):
        counts = np.bincount(cells, minlength=TILE * TILE)
        found = np.flatnonzero(counts)
        out.append((firsts.top[number // across * TILE + found // TILE], seconds.top[number % across * TILE + found % TILE], counts[found]))
    return tuple(np.concatenate(part) for part in zip(*out))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of (lang, text) batches, by language and in blocks of bounded size."""
    for batch in batches:
        langs, texts = batch.column(0), batch.column(1)
        for lang in pc.unique(langs).to_pylist():
            own = texts.filter(pc.equal(langs, lang))
            for start, end in row_groups(utf8_rows(own)[1], BYTES_AT_ONCE):
                yield lang, own.slice(start, end - start)


def _keys(lang: str, words: pa.Array) -> np.ndarray:
    head = lang.encode() + b"\t"
    return np.fromiter((xxh64_intdigest(head + word) for word in words.to_pylist()), np.uint64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, key, count) of all words of ``docs`` (lang, text); the null word has the language's total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _texts(batches):
            words, at, _ = split_words(texts)
            counts = np.append(np.bincount(at, minlength=len(words)), len(at))
            spelled = pa.concat_arrays([words.cast(pa.binary()), pa.nulls(1, pa.binary())]).cast(pa.string())
            keys = signed(np.append(_keys(lang, words), np.uint64(0)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), spelled, keys, pa.array(counts)], ["lang", "word", "key", "count"])

    counted = docs.mapInArrow(run, "lang string, word string, key long, count long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("count").alias("count"))


def phrase_counts(docs: DataFrame, words: Frequent, pairs: Frequent | None = None) -> DataFrame:
    """(first, second, count) by key: pairs of words or, given the frequent ``pairs``, pairs with the word after them."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def adjacent(texts: pa.Array, lang: str) -> tuple[np.ndarray, np.ndarray]:
        words, pairs = shared.value
        spelled, at, follows = split_words(texts)
        keys = _keys(lang, spelled)
        follows[:-1] &= words.maybe(keys)[at[:-1]] & words.maybe(keys)[at[1:]]
        start, keys = np.flatnonzero(follows), keys[at]
        if pairs is None:
            return keys[start], keys[start + 1]
        joint = mixed(keys[start], keys[start + 1])
        known = pairs.maybe(joint)
        both = np.flatnonzero(known[:-1] & known[1:] & (start[1:] == start[:-1] + 1))
        return joint[both], keys[start[both] + 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value

        def counted(parts: list) -> pa.RecordBatch:
            first, second, count = count_tiles(*(np.concatenate(part) for part in zip(*parts)), pairs or words, words)
            return pa.RecordBatch.from_arrays([signed(first), signed(second), pa.array(count)], ["first", "second", "count"])

        parts, held = [], 0
        for lang, texts in _texts(batches):
            parts.append(adjacent(texts, lang))
            held += len(parts[-1][0])
            if held >= PAIRS_AT_ONCE:
                yield counted(parts)
                parts, held = [], 0
        if held:
            yield counted(parts)

    counted = docs.mapInArrow(run, "first long, second long, count long")
    return counted.groupBy("first", "second").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT)


@F.arrow_udf(LongType())
def joint_key(first: pa.Array, second: pa.Array) -> pa.Array:
    """The key of a phrase from those of its first part and its last word."""
    return signed(mixed(*(column.to_numpy(zero_copy_only=False).view(np.uint64) for column in (first, second))))


def _named(table: DataFrame, key: str, names: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    """Look up a key of phrases in a table of words or pairs, taking over some of its columns under new names."""

    def look_up(phrases: DataFrame) -> DataFrame:
        return phrases.join(table.select(F.col("key").alias(key), *(F.col(old).alias(new) for old, new in names.items())), key)

    return look_up


def _score(left: str, right: str) -> str:
    exact = lambda name: f"CAST({name} AS DECIMAL(15, 0))"
    return f"CAST(1000000 * ({exact('a')} * {exact('a')}) DIV ({exact(left)} * {exact(right)}) AS BIGINT)"


def collocations(docs: DataFrame, phrases: int = PHRASES) -> DataFrame:
    """Each language's best phrases: (lang, rank, phrase, a, l, r, n, score) from ``docs`` (lang, text).

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, and ``n`` all words of the language. The score
    is a * a / (l * r) in millionths.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(docs).where((F.col("count") >= LEAST_COUNT) | F.col("word").isNull()), "words")
    totals, words = words.where("word is null").select("lang", F.col("count").alias("n")), words.where("word is not null")
    frequent = Frequent.of(words)
    pairs = stored(phrase_counts(docs, frequent).withColumn("key", joint_key("first", "second")), "word-pairs")
    triples = phrase_counts(docs, frequent, Frequent.of(pairs)).select(F.col("first").alias("pair"), F.col("second").alias("third"), F.col("count").alias("a"))

    pairs = pairs.withColumnRenamed("count", "a")
    pairs = pairs.transform(_named(words, "first", {"lang": "lang", "word": "head", "count": "l"}))
    pairs = pairs.transform(_named(words, "second", {"word": "tail", "count": "r"}))
    pairs = stored(pairs.select("key", "second", "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a", "l", "r"), "named-pairs")

    triples = triples.transform(_named(pairs, "pair", {"lang": "lang", "phrase": "head", "second": "second", "a": "l2", "l": "l1"}))
    triples = triples.transform(_named(words, "third", {"word": "tail", "count": "r2"}))
    triples = triples.withColumn("last_pair", joint_key("second", "third")).transform(_named(pairs, "last_pair", {"a": "r1"}))
    triples = triples.withColumns({"score1": F.expr(_score("l1", "r1")), "score2": F.expr(_score("l2", "r2"))})
    triples = stored(triples, "word-triples")
    weakest = lambda name: F.when(F.col("score1") <= F.col("score2"), F.col(f"{name}1")).otherwise(F.col(f"{name}2")).alias(name)
    longer = triples.select(F.explode(F.array("pair", "last_pair")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longest"))
    covered = 100 * F.coalesce("longest", F.lit(0)) >= COVERED_PERCENT * F.col("a")
    pairs = pairs.join(longer, "key", "left").where(~covered).select("lang", "phrase", "a", "l", "r", F.expr(_score("l", "r")).alias("score"))
    found = pairs.unionByName(triples.select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a", weakest("l"), weakest("r"), weakest("score")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(read(spark, folder, "documents"))
