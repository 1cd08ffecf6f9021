"""Removal of long repeated passages, found by sorting suffixes.

A byte goes if a string of 100 bytes that covers it also starts earlier: in a document with a smaller
id, or before in the same one. Strings never cross documents, and all of them are judged on the input.

Sorting all suffixes of a corpus would move each text a hundred times. Most suffixes are settled before
that. Every string of 100 bytes picks an anchor, the 48 bytes in it with the least hash, so equal strings
pick equal anchors. Neighbouring strings with one anchor form a block.

1. Blocks whose anchor occurs once hold nothing repeated.
2. Of blocks with equal bytes, all but the first are repeated whole.
3. What is left are the edges of repeated passages, where an anchor occurs in different blocks. Their
   suffixes are sorted, deep-shallow, in the tasks that hold the texts: multikey quicksort orders them
   by their first bytes, eight at a time, and blind tries order the groups that still agree. Each task
   passes on the first suffix of every distinct string, and the firsts of all tasks are compared by hash.

Equal blocks within a task are told apart there. So a passage in a third of all documents costs one row
for each task, and nothing is collected for one anchor. Strings in different tasks are compared by 64-bit hashes.

Results on odd input: null text reads as empty and null doc_ids come first; rows with equal ids are
ordered by a hash of their text; equal rows are one document and get equal results; texts under 100
bytes stay whole; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skytrace.llm.store import read, stored
from skytrace.llm.textblocks import row_groups, utf8_rows

LENGTH = 100
ANCHOR = 48
#: Bytes that multikey quicksort compares before blind tries take over.
SHALLOW = 32
#: Strings hashed, and bytes of text sorted, at once.
STRINGS, SORTED_BYTES = 1 << 19, 1 << 23

_POSITION = np.uint64((1 << 20) - 1)


def _words(data: np.ndarray, first: int, count: int) -> np.ndarray:
    """The eight bytes at each position from ``first`` on, as integers; ``data`` is padded."""
    return np.ndarray((count,), "<u8", data, first, (1,))


def _hashes(data: np.ndarray, first: int, count: int) -> np.ndarray:
    """A hash of the ANCHOR bytes at each position from ``first`` on, joined from hashes of 8, 16 and 32 bytes."""

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = left * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out += right
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
        return out

    eight = _words(data, first, count + ANCHOR - 8)
    sixteen = joined(eight[:-8], eight[8:])
    return joined(joined(sixteen[:count], sixteen[16 : 16 + count]), sixteen[32 : 32 + count])


def anchored_blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of strings with one anchor: the anchor's hash, the first string's start, their number.

    ``data`` holds the texts one after the other, ``offsets`` where they begin and end.
    """
    size, width = int(offsets[-1]), LENGTH - ANCHOR + 1
    data = np.concatenate([data, np.zeros(ANCHOR + 8, np.uint8)])
    hashes, starts, counts = [], [], []
    for first in range(0, max(0, size - LENGTH + 1), STRINGS):
        count = min(STRINGS, size - LENGTH + 1 - first)
        spots = count + width - 1
        mixed = _hashes(data, first, spots)
        # The position in the low bits makes the leftmost of equal hashes the least.
        ranked = np.full(-(-spots // width) * width + width, ~np.uint64(0))
        ranked[:spots] = mixed & ~_POSITION | np.arange(spots, dtype=np.uint64)
        rows = ranked.reshape(-1, width)
        onward = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(back[:count], onward[width - 1 : width - 1 + count]) & _POSITION).astype(np.int64)
        low, high = np.searchsorted(offsets, [first, first + count + LENGTH])
        for end in offsets[low:high].tolist():  # strings across the end of a text
            anchor[max(0, end - LENGTH + 1 - first) : max(0, end - first)] = -1
        begin = np.flatnonzero(np.diff(anchor, prepend=-2))
        length = np.diff(begin, append=count)
        inside = anchor[begin] >= 0
        hashes.append(mixed[anchor[begin[inside]]])
        starts.append(begin[inside] + first)
        counts.append(length[inside])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(counts)


class BlindTrie:
    """Suffixes ordered by their bytes from ``depth`` to LENGTH; only branching bytes are stored.

    A node is [depth, children by byte]; a leaf is the list of suffixes whose strings are equal.
    """

    def __init__(self, text: bytes, depth: int):
        self.text, self.depth, self.root = text, depth, None

    def add(self, suffix: int) -> list[int]:
        """Insert a suffix and return its leaf."""
        text, node = self.text, self.root
        if node is None:
            self.root = (-1, [suffix])
            return self.root[1]
        while node[0] >= 0:  # blindly, to any leaf that can show where the suffix leaves the trie
            node = node[1].get(text[suffix + node[0]]) or next(iter(node[1].values()))
        leaf = node[1]
        own, other = text[suffix : suffix + LENGTH], text[leaf[0] : leaf[0] + LENGTH]
        if own == other:
            leaf.append(suffix)
            return leaf
        split = next(at for at in range(self.depth, LENGTH) if own[at] != other[at])
        parent, node = None, self.root
        while 0 <= node[0] < split:
            parent, node = node, node[1][own[node[0]]]
        new = (-1, [suffix])
        if node[0] == split:
            node[1][own[split]] = new
            return new[1]
        branch = (split, {other[split]: node, own[split]: new})
        if parent is None:
            self.root = branch
        else:
            parent[1][own[parent[0]]] = branch
        return new[1]

    def leaves(self) -> Iterator[list[int]]:
        """Groups of suffixes with equal strings, in the strings' order."""
        waiting = [self.root] if self.root else []
        while waiting:
            depth, below = waiting.pop()
            if depth < 0:
                yield below
            else:
                waiting += [below[byte] for byte in sorted(below, reverse=True)]


def multikey_quicksort(data: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first SHALLOW bytes, and where each group that agrees in them begins.

    Every unsorted part is split three ways around its middle key, the eight bytes at the part's depth. The
    part with equal keys goes on eight bytes deeper. All parts are split at once, so numpy does each step.
    """
    words = np.ndarray((len(data),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), 0, (1,))
    ordered, begins = np.empty_like(suffixes), np.zeros(len(suffixes), bool)
    # Parts by where they begin in the result, their sizes and depths; ``rows`` holds their suffixes in turn.
    rows, home, size, depth = suffixes, np.zeros(1, np.int64), np.array([len(suffixes)]), np.zeros(1, np.int64)
    while len(rows):
        key = words[rows + np.repeat(depth, size)].byteswap()
        start = np.cumsum(size) - size
        ends = np.stack([key[start], key[start + size // 2], key[start + size - 1]])
        middle = np.repeat(np.sort(ends, axis=0)[1], size)
        sides = [np.flatnonzero(side) for side in (key < middle, key == middle, key > middle)]
        counts = np.stack([np.diff(np.searchsorted(side, np.append(start, len(rows)))) for side in sides], axis=1)
        before = np.cumsum(counts, axis=1) - counts
        split = np.empty_like(rows)
        for n, side in enumerate(sides):
            first = np.cumsum(counts[:, n]) - counts[:, n]
            split[np.arange(len(side)) + np.repeat(start + before[:, n] - first, counts[:, n])] = rows[side]
        home, depth, size = (home[:, None] + before).ravel(), (depth[:, None] + np.array([0, 8, 0])).ravel(), counts.ravel()
        done = (size <= 1) | (depth >= SHALLOW)
        begins[home[done & (size > 0)]] = True
        settled = np.repeat(done, size)
        place = np.arange(len(rows)) + np.repeat(home - np.cumsum(size) + size, size)
        ordered[place[settled]] = split[settled]
        rows, home, size, depth = split[~settled], home[~done], size[~done], depth[~done]
    return ordered, np.flatnonzero(begins)


def equal_strings(data: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, Iterator[list[int]]]:
    """Deep-shallow sorting: suffixes told apart by their first bytes, and groups with equal strings."""
    text = data.tobytes()
    ordered, begins = multikey_quicksort(data, suffixes)
    edges = np.append(begins, len(ordered))
    alone = np.diff(edges) == 1

    def deep() -> Iterator[list[int]]:
        for first, last in zip(edges[:-1][~alone].tolist(), edges[1:][~alone].tolist()):
            trie = BlindTrie(text, SHALLOW)
            for suffix in ordered[first:last].tolist():
                trie.add(suffix)
            yield from trie.leaves()

    return ordered[edges[:-1][alone]], deep()


def _keys() -> list[Column]:
    """``doc``, the id in order, and ``twin``, which tells rows with equal ids apart by their text."""
    text = F.coalesce("text", F.lit(""))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.pmod(F.xxhash64(text), F.lit(1 << 30)).alias("twin")]


def later_copies(content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which blocks have an equal one among these that starts earlier."""
    order = np.argsort(content, kind="stable")
    same = content[order][1:] == content[order][:-1]
    copies = order[np.append(same, False) | np.append(False, same)] if len(same) else order[:0]
    later = np.zeros(len(content), bool)
    if len(copies):
        copies = copies[np.lexsort((place[copies], doc[copies], content[copies]))]
        starts = np.flatnonzero(np.append(True, content[copies][1:] != content[copies][:-1]))
        first = copies[np.repeat(starts, np.diff(starts, append=len(copies)))]
        later[copies] = (doc[copies] != doc[first]) | (place[copies] != place[first])
    return later


def _blocks(keyed: DataFrame) -> DataFrame:
    """All blocks: anchor, content (hashes), doc, place (twin and start), the number of strings, and
    ``later``: whether this task has an equal block that starts earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch["text"])
            doc, twin = (batch[name].to_numpy() for name in ("doc", "twin"))
            for first, last in row_groups(offsets, SORTED_BYTES):
                part, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                anchor, start, count = anchored_blocks(part, ends)
                raw = part.tobytes()
                spans = zip(start.tolist(), (start + count + LENGTH - 1).tolist())
                content = np.fromiter((xxh3_64_intdigest(raw[a:b]) for a, b in spans), np.uint64, len(start))
                row = np.searchsorted(ends, start, side="right") - 1
                place = twin[first + row] << 32 | start - ends[row]
                later = later_copies(content, doc[first + row], place)
                columns = anchor.view(np.int64), content.view(np.int64), doc[first + row], place, count.astype(np.int32), later
                names = ["anchor", "content", "doc", "place", "strings", "later"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return keyed.mapInArrow(run, "anchor long, content long, doc long, place long, strings int, later boolean")


def _edge_strings(texts: DataFrame) -> DataFrame:
    """Strings at the edges of repeated passages: hash, place, and whether this task has an earlier one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch["text"])
            doc, twin = (batch[name].to_numpy() for name in ("doc", "twin"))
            edges = batch["edges"].to_pylist()
            for first, last in row_groups(offsets, SORTED_BYTES):
                part, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                # Equal rows are one document: only one of them is sorted, or its copy would count as a later one.
                once = dict(zip(zip(doc[first:last].tolist(), twin[first:last].tolist()), range(last - first))).values()
                runs = [(ends[n] + run["start"], run["strings"]) for n in once for run in edges[first + n]]
                suffixes = np.concatenate([np.arange(a, a + n) for a, n in runs])
                raw = part.tobytes()
                rank = np.empty(last - first, np.int64)
                rank[np.lexsort((twin[first:last], doc[first:last]))] = np.arange(last - first)
                alone, groups = equal_strings(part, suffixes)
                chosen = alone.tolist()
                hashes, known = [xxh3_64_intdigest(raw[at : at + LENGTH]) for at in chosen], [False] * len(chosen)
                for equal in groups:
                    if len(equal) > 1:
                        rows = np.searchsorted(ends, equal, side="right") - 1
                        equal = [equal[n] for n in np.lexsort((equal, rank[rows]))]
                    hashes += [xxh3_64_intdigest(raw[equal[0] : equal[0] + LENGTH])] * len(equal)
                    known += [False, *[True] * (len(equal) - 1)]
                    chosen += equal
                chosen = np.array(chosen, np.int64)
                row = np.searchsorted(ends, chosen, side="right") - 1
                doc_of, place, known = doc[first + row], twin[first + row] << 32 | chosen - ends[row], np.array(known)
                # Copies that are settled here need no partner; their place spreads them over all tasks.
                strings = np.where(known, doc_of * 0x5851F42D4C957F2D ^ place * 0x14057B7EF767814F, np.array(hashes, np.uint64).view(np.int64))
                columns = strings, doc_of, place, known
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "doc", "place", "known"])

    return texts.select("doc", "twin", "text", "edges").mapInArrow(run, "string long, doc long, place long, known boolean")


def _per_document(runs: DataFrame, name: str) -> DataFrame:
    """Runs of strings (doc, place, strings) as one array for each document; equal rows give each run once."""
    start = F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).alias("start")
    return runs.groupBy("doc", F.shiftright("place", 32).alias("twin")).agg(F.collect_set(F.struct(start, "strings")).alias(name))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Keyed texts with ``repeats``, the runs (start, strings) of strings that also start earlier."""
    keyed = docs.select(*_keys(), F.coalesce("text", F.lit("")).alias("text"))
    anchors = _blocks(keyed).groupBy("anchor").agg(F.count("*").alias("blocks"), F.min("content").alias("least"), F.max("content").alias("most"))
    anchors = stored(anchors.where("blocks > 1").select("anchor", (F.col("least") != F.col("most")).alias("edge")), "anchors")
    # Later copies are settled where they are found; their place spreads them over all tasks of the join.
    spread = F.when(F.col("later"), F.xxhash64("doc", "place")).otherwise(F.col("anchor"))
    shared = _blocks(keyed).withColumn("anchor", spread).join(anchors, "anchor", "left").where("later or edge is not null")
    hashes = [F.when(~F.col("later"), F.col(name)).alias(name) for name in ("anchor", "content")]
    shared = stored(shared.select(*hashes, "doc", "place", "strings", "later", "edge"), "shared-blocks")
    unsettled, settled = shared.where("not later"), shared.where("later").select("doc", "place", "strings")
    firsts = unsettled.groupBy("anchor", "content").agg(F.min(F.struct("doc", "place")).alias("first"))
    judged = unsettled.join(firsts, ["anchor", "content"]).withColumn("repeated", F.struct("doc", "place") > F.col("first"))
    judged = stored(judged.where("repeated or edge").select("doc", "place", "strings", "repeated"), "judged-blocks")

    edges = _per_document(judged.where("not repeated"), "edges")
    strings = _edge_strings(keyed.join(edges, ["doc", "twin"]))
    # Each task passes on one row for a string, so no string has more rows here than there are tasks.
    first = F.min(F.struct("doc", "place")).over(Window.partitionBy("string"))
    found = strings.withColumn("first", first).where(F.col("known") | (F.struct("doc", "place") > F.col("first")))
    runs = judged.where("repeated").select("doc", "place", "strings").union(settled).union(found.select("doc", "place", F.lit(1)))
    return keyed.join(stored(_per_document(runs, "repeats"), "repeats"), ["doc", "twin"], "left")


def removed_spans(runs: list[dict]) -> list[tuple[int, int]]:
    """The maximal removed spans (start, end) of a text, from runs of repeated strings."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((run["start"], run["start"] + run["strings"] - 1 + LENGTH) for run in runs):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """What is left of a text without the spans."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; bytes that no longer form a character go.

    All other columns stay as they are, and texts without repeats are untouched.
    """

    @F.arrow_udf("string")
    def shortened(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.binary()).to_pylist(), repeats.to_pylist())
        return pa.array([cut(t, removed_spans(r)).decode(errors="ignore") if r else t.decode() for t, r in pairs], pa.string())

    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("own"), *_keys())
    found = repeated_strings(docs).where("repeats is not null").select("doc", "twin", "repeats").dropDuplicates(["doc", "twin"])
    joined = rows.join(found, ["doc", "twin"], "left")
    text = F.when(F.col("repeats").isNull(), F.col("own.text")).otherwise(shortened(F.coalesce("own.text", F.lit("")), "repeats"))
    return joined.select(*(text.alias(name) if name == "text" else F.col(f"own.`{name}`") for name in docs.columns))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch[name].to_pylist() for name in ("doc", "text", "repeats"))):
                text = text.encode()
                spans = removed_spans(runs or [])
                doc = None if doc == -(1 << 63) else doc
                rows.append((doc, len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(cut(text, spans)).hexdigest()))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.string()]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    texts = repeated_strings(read(spark, folder, "documents")).select("doc", "text", "repeats")
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
