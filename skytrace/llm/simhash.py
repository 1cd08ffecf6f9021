"""SimHash fingerprints and near-duplicate groups found by a binary trie self-join.

Each text becomes a 64-bit fingerprint: bit i is set if it is set in over half of the hashes of the
text's word shingles. Documents link when their fingerprints differ in at most four bits, and a
group is everything reachable over links.

The self-join walks pairs of trie nodes together, adds up the bits in which their paths differ and
drops a pair as soon as its error budget is spent. Budgets are tightened by counting: of two halves
one differs in at most two bits, and of the three blocks of that half one does not differ at all. So
there are six tries, each with another block on top. A pair's path in the right trie starts without
any error over the first block, which makes that block a shuffle key: every subtree below it lies in
one task, and each fingerprint is sent six times whatever the size of the corpus.

Results on odd input: null text reads as empty; texts without words have fingerprint zero and link
like any other; equal texts share a fingerprint and so a group; a null doc_id keeps its row, and is
never chosen as a group's id unless the group has no other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytrace.llm.components import components
from skytrace.llm.store import read, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Lengths of the three blocks of each half of a fingerprint.
BLOCKS = (11, 11, 10)
#: Node pairs expanded at once, and fingerprints searched at once.
FRONTIER, SUBTREES = 1 << 19, 1 << 16


def text_fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    spans = list(zip(starts[: len(ends) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(spans), 1 << 14):
        part = spans[first : first + (1 << 14)]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(spans)).view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed long with the same bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            bits = [text_fingerprint(text.as_py() or b"", words_per_shingle) for text in texts]
            bits = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), bits], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


class Groups:
    """Connected groups of 0 .. size - 1; holds one label for each member, however many links come."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label[:] = label[label]


def trie_links(keys: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Group label of each of the sorted distinct 64-bit ``keys``, linked within the error budgets.

    ``budgets[d]`` is the number of differing bits allowed among the first d + 1. A trie node is a
    range of the sorted keys; ``zeros[d]`` tells where a range splits at bit d. Node pairs wait on a
    stack in pieces of bounded size, and a pair of single keys is settled at once by its last bits.
    """
    groups, size = Groups(len(keys)), len(keys)
    zeros = [np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - d)) & np.uint64(1) == 0)]) for d in range(64)]
    stack = [(0, *(np.array([x]) for x in (0, size, 0, size, 0)))] if size > 1 else []
    while stack:
        depth, a, a_end, b, b_end, spent = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(depth, *(x[part] for x in (a, a_end, b, b_end, spent))) for part in (slice(half), slice(half, None))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            differ, fits = keys[x] ^ keys[y], np.ones(len(x), bool)
            for end in np.flatnonzero(np.diff(budgets, append=-1)):
                fits &= np.bitwise_count(differ >> np.uint64(63 - end)) <= budgets[end]
            groups.link(x[fits], y[fits])
            a, a_end, b, b_end, spent = (x[~single] for x in (a, a_end, b, b_end, spent))
        if not len(a) or depth == 64:
            continue
        below = zeros[depth]
        a_mid, b_mid, same = a + below[a_end] - below[a], b + below[b_end] - below[b], a == b
        pairs = [
            (a, a_mid, b, b_mid, spent),
            (a_mid, a_end, b_mid, b_end, spent),
            (a, a_mid, b_mid, b_end, spent + 1),
            *([tuple(x[~same] for x in (a_mid, a_end, b, b_mid, spent + 1))] if not same.all() else []),
        ]
        a, a_end, b, b_end, spent = (np.concatenate(x) for x in zip(*pairs))
        alone = (a == b) & (a_end - a == 1)
        live = (a_end > a) & (b_end > b) & (spent <= budgets[depth]) & ~alone
        stack.append((depth + 1, *(x[live] for x in (a, a_end, b, b_end, spent))))
    return groups.label


def _rotated(fingerprint: Column, left: int) -> Column:
    return fingerprint if not left else F.shiftleft(fingerprint, left).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - left))


def _views(fingerprint: Column) -> Column:
    """The six tries' keys: the half with few errors first, and in it the block without any."""
    views = []
    for half in (0, 32):
        turned = _rotated(fingerprint, half)
        upper, lower = F.shiftrightunsigned(turned, 32), turned.bitwiseAND(F.lit(0xFFFFFFFF))
        for block in range(3):
            left = sum(BLOCKS[:block])
            upper_turned = F.shiftleft(upper, left).bitwiseOR(F.shiftrightunsigned(upper, 32 - left)).bitwiseAND(F.lit(0xFFFFFFFF))
            views.append(F.struct(F.lit(len(views)).alias("view"), F.lit(BLOCKS[block]).alias("top"), F.shiftleft(upper_turned, 32).bitwiseOR(lower).alias("key")))
    return F.array(*views)


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits``, at most six for each.

    ``fingerprints`` has one row per distinct value. A group of n fingerprints close to each other
    gives n links in a trie, not one for each pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches if batch.num_rows]
        if not parts:
            return
        view, top, key, value = (np.concatenate(x) for x in zip(*parts))
        key = key.view(np.uint64)
        for v in np.unique(view):
            at = np.flatnonzero(view == v)
            at = at[np.argsort(key[at], kind="stable")]
            keys, clear = key[at], int(top[at[0]])
            budgets = np.full(64, max_bits)
            budgets[:32], budgets[:clear] = max_bits // 2, 0
            subtree = keys >> np.uint64(64 - clear)
            edges = np.append(np.flatnonzero(np.diff(subtree, prepend=subtree[0] + np.uint64(1))), len(keys))
            first = 0
            while first < len(edges) - 1:  # whole subtrees, as many as fit
                last = max(first + 1, int(np.searchsorted(edges, edges[first] + SUBTREES, side="right")) - 1)
                part = at[edges[first] : edges[last]]
                label = trie_links(key[part], budgets)
                far = label != np.arange(len(part))
                yield pa.RecordBatch.from_arrays([pa.array(value[part[far]]), pa.array(value[part[label[far]]])], ["a", "b"])
                first = last

    views = fingerprints.select("fingerprint", F.explode(_views(F.col("fingerprint"))).alias("v")).select("v.*", "fingerprint")
    subtree = F.expr("shiftrightunsigned(key, 64 - top)")
    return views.repartition("view", subtree).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; the id is the group's smallest doc_id."""
    prints = stored(with_fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    rooted = stored(rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Rows that repeat a document stay once; rows that share an id but not a text stay or go together.
    """
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    kept = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as hex, and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
