"""Packing documents into training windows by multiway differencing.

Every document is tokenised, closed with an end token and cut: first into whole windows, which need
no packing, then its rest into pieces of at most a quarter window. Pieces are dealt into groups of a
few hundred windows, tiny pieces in bundles. In a group, Karmarkar-Karp differencing starts with one partial partition for
each piece and keeps merging the two with the largest imbalance, fullest parts with emptiest, until
one near-equal partition is left. Should its fullest window exceed the capacity, the group is
partitioned again with one window more.

Results on odd input: null text reads as empty and gives one piece with the end token alone; repeated
rows and repeated or null doc_ids are packed row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.store import read, stored

WINDOW_TOKENS = 2048
END_TOKEN = 1
#: Windows that one group of pieces fills.
GROUP_WINDOWS = 256
#: A window has room for this many bundles of tiny pieces.
BUNDLES = 32
#: Where the window count starts, against the fewest that could hold a group's tokens.
HEADROOM = 1 + 1 / 128
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers, and the longest word it remembers.
KNOWN_WORDS, KNOWN_LENGTH = 600_000, 40
#: ASCII punctuation, less the apostrophe, which can belong to a contraction.
PUNCTUATION = string.punctuation.replace("'", "")
#: Letters whose lower case depends on what stands around them, or is more than one letter.
CONTEXT_LETTERS = {"\u03a3", "\u0130"}
#: How a byte-level vocabulary spells bytes without a visible Latin-1 character: from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Little-endian token ids by word, tokenised when a word is first looked up.

    Made for byte-level tokenizers that lower-case and never join across blanks. Words of letters,
    with punctuation around them, go to the tokenizer's merge model directly: their normal form is the
    lower-cased word, and letters and punctuation never share a token. All other words take the
    tokenizer's whole path.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        letters = word.strip(PUNCTUATION)
        if not letters.isalpha() or "<|" in word or not letters.isascii() and (
            CONTEXT_LETTERS & set(letters) or not unicodedata.is_normalized("NFC", letters)
        ):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif len(letters) == len(word):
            ids = self.part_ids(word.lower())
        else:
            before, _, after = word.partition(letters)
            ids = b"".join([self.part_ids(part) for part in (before, letters.lower(), after) if part])
        if len(word) <= KNOWN_LENGTH:
            self[word] = ids
        return ids

    def part_ids(self, part: str) -> bytes:
        """Ids of a lower-case run of letters or of punctuation."""
        ids = self.parts.get(part)
        if ids is None:
            symbols = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = np.array([token.id for token in self.model.tokenize(symbols)], "<u4").tobytes()
            if len(part) <= KNOWN_LENGTH:
                self.parts[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens."""
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.parts.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The word table of this Python worker, which keeps what it knows from task to task."""
    return WordIds(path)


def cuts(tokens: int, window: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole windows, then even parts of the rest."""
    whole = tokens // window * window
    rest = tokens - whole
    parts = -(-rest // (window // 4))
    edges = [whole + rest * i // parts for i in range(parts + 1)] if parts else []
    return [(start, window) for start in range(0, whole, window)] + [(a, b - a) for a, b in zip(edges, edges[1:])]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """The pieces of every document with the CRC-32 of their little-endian 32-bit token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        end = np.array([END_TOKEN], "<u4")
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    tokens = np.concatenate([words.encode(text or ""), end])
                    rows += [(doc_id, a, n, zlib.crc32(tokens[a : a + n]), len(tokens)) for a, n in cuts(len(tokens), window)]
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def differencing(lengths: np.ndarray, parts: int) -> np.ndarray:
    """The part, 0 to parts - 1, of each length, by multiway Karmarkar-Karp differencing."""
    # A partial partition is its sums, ascending and less the smallest; merges remember where parts went.
    sums = [np.append(np.zeros(parts - 1, np.int64), n) for n in lengths]
    heap = [(-int(n), i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]
        order = np.argsort(joined, kind="stable")
        joined = joined[order]
        merges.append((a, b, order))
        sums[a] = sums[b] = None
        sums.append(joined - joined[0])
        heapq.heappush(heap, (-int(joined[-1] - joined[0]), len(sums) - 1))
    places = {len(sums) - 1: np.arange(parts)}
    for merged in range(len(merges) - 1, -1, -1):
        a, b, order = merges[merged]
        own = np.empty(parts, np.int64)
        own[order] = places.pop(len(lengths) + merged)
        places[a], places[b] = own, own[::-1]
    return np.array([places[i][-1] for i in range(len(lengths))], np.int64)


def bundles(lengths: np.ndarray, size: int) -> np.ndarray:
    """The bundle of each piece: those under ``size`` tokens share bundles of about that size, others have their own."""
    tiny = lengths < size
    bundle = np.empty(len(lengths), np.int64)
    bundle[tiny] = (np.cumsum(lengths[tiny]) - 1) // size
    bundle[~tiny] = bundle[tiny].max(initial=-1) + 1 + np.arange((~tiny).sum())
    return bundle


def fill_windows(lengths: np.ndarray, window: int) -> np.ndarray:
    """The window of each piece: as few near-equal windows as differencing fits under the capacity.

    Tiny pieces are bundled first, so the number of partial partitions depends on the tokens alone.
    """
    bundle = bundles(lengths, window // BUNDLES)
    lengths = np.bincount(bundle, lengths).astype(np.int64)
    total = int(lengths.sum())
    count = max(1, -(-total // window), int(total * HEADROOM) // window)
    while True:
        part = differencing(lengths, count)
        if np.bincount(part, lengths).max() <= window:
            return part[bundle]
        count += 1


def pack(pieces: DataFrame, window: int = WINDOW_TOKENS, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces; other columns stay."""
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (window * group_windows)))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids_crc32")])
        length = group["length"].to_numpy()
        short = length < window
        sequence = np.zeros(len(length), np.int64)
        if short.any():
            sequence[short] = fill_windows(length[short], window)
        sequence[~short] = sequence[short].max(initial=-1) + 1 + np.arange((~short).sum())
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.diff(sequence[order], prepend=-1) != 0
        offset = np.empty_like(before)
        offset[order] = before - before[first][np.cumsum(first) - 1]
        sequence += group["pack_group"][0].as_py() << 32
        group = group.drop_columns("pack_group")
        return group.append_column("offset", pa.array(offset)).append_column("sequence_id", pa.array(sequence))

    # The row number spreads a document's pieces, and rows with equal ids, over all groups.
    rows = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return rows.groupBy("pack_group").applyInArrow(run, f"{fields}, offset long, sequence_id long")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents; the tokenizer file defaults to the one in the folder TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack(stored(tokenised_pieces(docs, path), "pieces"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows."""
    return packed_documents(read(spark, folder, "documents"))
