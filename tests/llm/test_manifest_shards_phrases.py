"""Manifest, shards and phrases against brute force on small rows. All texts are made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytrace.llm import collocations, manifest, shards
from skytrace.llm.ranks import ranked

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, size int, rank int"
DRAW = random.Random(8)
WORDS = [*"abcdefghij", "É", "New", "york", "x\x0by"]


def sentence(words):
    return "".join(DRAW.choice(WORDS) + DRAW.choice([" ", " ", " ", "\t", ", ", ".", "\n"]) for _ in range(words))


ROWS = [(n, sentence(60), DRAW.choice(["en", "de", None, ""]), "s" if n % 5 else None, n if n % 7 else None, 1, 2) for n in range(150)]
ROWS += [(200 + n, "copied text", "en", "s", 1, 1, 2) for n in range(40)]
ROWS += [(300, None, "en", None, None, None, None), (301, "", "fr", "s", 0, 0, 0), (302, "New york " * 4_000, "en", "s", 1, 1, 1)]
ODD = [*ROWS, ROWS[0], ROWS[0], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The rows as a documents table; its extra columns clash with names that the operators use."""
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(ODD, SHAPE).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], SHAPE).write.parquet(f"{path}/empty/documents.parquet")
    return path


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """The top over some leaves and each leaf's siblings, as (digit, hash)."""
    siblings, groups = [[] for _ in hashes], [[n] for n in range(len(hashes))]
    while len(hashes) > 1:
        runs = [hashes[n : n + 2] for n in range(0, len(hashes), 2)]
        for n, group in enumerate(groups):
            other = runs[n // 2][1 - n % 2] if len(runs[n // 2]) > 1 else ""
            for leaf in group:
                siblings[leaf].append((n % 2, other))
        groups = [sum(groups[n : n + 2], []) for n in range(0, len(groups), 2)]
        hashes = [sha(*run) for run in runs]
    return hashes[0], siblings


@pytest.mark.parametrize("levels", [3, 10])
def test_manifest_matches_brute_force(spark, folder, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)  # small blocks, so that trees have several
    text = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row, more=0: sha(*map(text, (row[0], row[3], row[2], row[4] if row[4] is None else row[4] + more, row[1])))
    trees = defaultdict(list)
    for row in ODD:
        trees[row[2]].append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {}
    for lang in langs:
        trees[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        tops[lang] = tree([leaf(row) for row in trees[lang]])
    root, above = tree([tops[lang][0] for lang in langs])
    expected = Counter()
    for lang, upper in zip(langs, above):
        for row, steps in zip(trees[lang], tops[lang][1]):
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = leaf(row, altered)
            for digit, other in steps + upper:
                folded = sha(other, folded) if digit else sha(folded, other)
            proof = sha(*(other for _, other in steps + upper))
            expected[row[0], leaf(row), tops[lang][0], root, proof, folded, folded == root] += 1
    got = Counter(tuple(row) for row in manifest.audited_manifest(spark, folder).collect())
    assert got == expected and {row[-1] for row in got} == {True, False}


def test_shards_are_even_and_keep_copies_together(spark, folder):
    got = shards.document_shards(spark, folder).collect()
    texts = Counter((row[0], len((row[1] or "").encode()) + 1, zlib.crc32((row[1] or "").encode())) for row in ODD)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == texts
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[n]) for n in range(16)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # 40 copies need four shards of 12 or 13 documents.
    assert len({r.shard for r in got if (r.doc_id or 0) in range(200, 240)}) <= 5
    assert len({r.shard for r in got if r.doc_id == 0}) == 1


def test_ranks_match_sorting(spark):
    rows = [(DRAW.choice(["a", "b", None]), DRAW.randrange(50), n) for n in range(500)]
    got = ranked(spark.createDataFrame(rows, "g string, o int, n int").repartition(7), ["g"], ["o", "n"]).collect()
    for group in ("a", "b", None):
        own = sorted((r.o, r.n) for r in got if r.g == group)
        assert [(r.o, r.n) for r in sorted((r for r in got if r.g == group), key=lambda r: r.rank)] == own
        assert {r.ranks for r in got if r.g == group} == {len(own)}


def phrases(rows):
    """All candidates by language, scored by their weakest cut."""
    counts, best = defaultdict(Counter), {}
    for row in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if row[2] is None else row[2]].update(tuple(words[n : n + size]) for n in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= 10}
        hidden = {part for phrase, a in frequent.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * found[part]}
        scored = []
        for phrase in frequent.keys() - hidden:
            a, cuts = found[phrase], [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            l, r = min(cuts, key=lambda cut: 1_000_000 * a * a // (cut[0] * cut[1]))
            scored.append((-(1_000_000 * a * a // (l * r)), -a, " ".join(phrase), l, r))
        total = sum(a for phrase, a in found.items() if len(phrase) == 1)
        best[lang] = [(lang, n, phrase, -a, l, r, total, -score) for n, (score, a, phrase, l, r) in enumerate(sorted(scored), 1)]
    return {row for own in best.values() for row in own}


@pytest.mark.parametrize("known", [1 << 16, 8])
def test_phrases_match_brute_force(spark, folder, monkeypatch, known):
    monkeypatch.setattr(collocations, "RANKED", known)  # with few addresses most words are counted by sorting
    monkeypatch.setattr(collocations, "TILE", min(known, 256))
    got = {tuple(row) for row in collocations.document_collocations(spark, folder).collect()}
    assert got == phrases(ODD) and len(got) > 50


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    draw = np.random.default_rng(2)
    keys = draw.integers(0, 1 << 63, 2_000, np.uint64)
    known = collocations.Frequent(keys[:1_500], np.zeros(0, np.uint8))
    first, second = (keys[np.minimum(draw.geometric(0.01, 50_000), 1_999)] for _ in range(2))
    expected = Counter(zip(first.tolist(), second.tolist()))
    for least in (1, 200, 1 << 30):
        monkeypatch.setattr(collocations, "DENSE_PAIRS", least)
        a, b, count = collocations.count_tiles(first, second, known, known)
        assert dict(zip(zip(a.tolist(), b.tolist()), count.tolist())) == expected and len(a) == len(expected)


def test_empty_tables(spark, folder):
    for query in (manifest.audited_manifest, shards.document_shards, collocations.document_collocations):
        assert query(spark, f"{folder}/empty").count() == 0
