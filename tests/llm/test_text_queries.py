"""The text queries as they are run over a data folder, against plain rewrites of what they return."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from skytrace.llm import digest, mixing, packing, pages, quality, quality_rules, repeats, simhash, toxicity
from skytrace.llm.store import passing_tables, stored
from skytrace.sources.snapshots import _Files
from tests.conftest import data_dir

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def by_id(frame):
    rows = frame.collect()
    found = {row[0]: row for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "least"),
    [(quality.quality_scores, "quality", 4, 2, 0.7), (toxicity.toxicity_scores, "toxic", 5, 0, 0.5)],
)
def test_scores_of_held_out_documents(spark, query, label, folds, held_out, least):
    rows = by_id(query(spark, data_dir("sf0.01")))
    for n, row in rows.items():
        assert row.held_out == (zlib.crc32(str(n).encode()) % folds == held_out)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least)
    marks = pq.read_table(f"{data_dir('sf0.01')}/labels.parquet").to_pylist()
    judged = [(rows[m["doc_id"]].predicted, m[label]) for m in marks if m[label] is not None and m["doc_id"] in rows and rows[m["doc_id"]].held_out]
    assert len(judged) > 20 and sum(a == b for a, b in judged) >= 0.9 * len(judged)


def test_fingerprints_match_a_plain_majority(spark, folder, texts):
    rows = by_id(simhash.simhash_groups(spark, folder))
    assert rows.keys() == texts.keys()
    for n, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert rows[n].fingerprint == f"{bits:016x}" and rows[n].component_id <= n


def test_repeat_removal_matches_a_set_of_strings(spark, folder, texts):
    rows, seen = by_id(repeats.repeat_removal(spark, folder)), set()
    for n in sorted(texts):
        data = texts[n].encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
        wanted = (n, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
        assert tuple(rows[n]) == wanted


def test_quality_counts_match_plain_counts(spark, folder, texts):
    rows = by_id(quality_rules.quality_verdicts(spark, folder))
    for n, text in texts.items():
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        wanted = (n, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert tuple(rows[n])[:7] == wanted and not (failed and rows[n].kept)


def test_digests_windows_and_pages_cover_every_row(spark, folder, texts):
    digests = by_id(digest.document_digests(spark, folder))
    alike = {}
    for n, text in texts.items():
        assert digests[n].n_chars == len(text) and 0 <= digests[n].near_edited <= 1
        assert alike.setdefault(text, digests[n].fingerprint) == digests[n].fingerprint
    pieces = packing.packed_windows(spark, folder).collect()
    assert {p.doc_id for p in pieces} == texts.keys()
    tokens = sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert sum(p.length for p in pieces) == tokens
    assert len({p.sequence_id for p in pieces}) * packing.WINDOW_TOKENS <= 1.03 * tokens + packing.WINDOW_TOKENS
    for page in pages.page_texts(spark, folder).collect():
        assert page.n_chars == len(page.text) and page.text == page.text.strip()
    mixed = by_id(mixing.mixed_sources(spark, folder))
    assert mixed.keys() == texts.keys() and all(row.epochs >= 0 for row in mixed.values())


def test_many_tiny_pieces_fill_their_windows():
    lengths = np.array([2, 3, 2, 90, 500] * 20_000 + [1] * 100_000)[::3]
    for part in (lengths[:40], lengths[lengths < 4]):
        window = packing.fill_windows(part, 2048)
        filled = np.bincount(window, part)
        assert filled.max() <= 2048 and len(filled) <= 1 + 1.03 * part.sum() / 2048


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, folder, texts, monkeypatch):
    kept = []

    def watched(stage):
        def run(spark, docs, sf_dir):
            kept.append(docs)
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder)
    assert all(docs.columns == kept[0].columns for docs in kept)
    calm, distinct = ({r.doc_id for r in docs.select("doc_id").collect()} for docs in kept[1:3])
    assert distinct < calm < texts.keys()
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= distinct
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") > packing.WINDOW_TOKENS).count() == 0


def test_passing_tables_go_and_kept_ones_stay(spark):
    with passing_tables(spark):
        passing = stored(spark.range(3), "passing")
        kept = stored(passing, "kept", keep=True)
        folder = passing.inputFiles()[0].rsplit("/", 1)[0]
    assert kept.count() == 3 and not _Files(spark).exists(folder)
