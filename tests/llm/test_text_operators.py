"""Text operators against brute force on small rows. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import digest, fixity, mixing, packing, pages, quality, quality_rules, repeats, simhash, toxicity

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, domain string"
DRAW = random.Random(3)
WORDS = ["".join(DRAW.choice("abcdeéß") for _ in range(DRAW.randint(2, 9))) for _ in range(400)]


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, a near copy, a shared passage, odd and long texts; one column name clashes with a result."""
    passage, base = prose(40, 1), prose(300, 2)
    own = [base, base, base.replace(WORDS[0], WORDS[1]), prose(30, 4) + " " + passage, prose(50, 5) + " " + passage + " " + prose(9, 6)]
    return [*own, None, "", " \n ", "one two", "na " * 400, prose(20_000, 7), (passage + "\n") * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "en" if n % 2 else None, f"s{n % 3}", None, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SHAPE).cache()


@pytest.fixture(scope="module")
def odd(docs):
    """Null ids and repeated rows."""
    return docs.union(docs.where("doc_id < 2")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    root = {n: n for n in got}
    for _ in got:
        for a in got:
            for b in got:
                if bin((got[a][0] ^ got[b][0]) & (1 << 64) - 1).count("1") <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {n: c for n, (_, c) in got.items()} == root
    assert got[0][1] == got[1][1] == 0 and got[5] == got[6] == got[7] and got[5][0] == 0


def test_trie_join_finds_every_link():
    draw = np.random.default_rng(1)
    near = draw.integers(0, 1 << 63, 40, np.uint64)[:, None] ^ (np.uint64(1) << draw.integers(0, 64, (40, 30), np.uint64))
    keys = np.unique(near.ravel())
    label = simhash.trie_links(keys, np.full(64, 4))
    expected = simhash.Groups(len(keys))
    a, b = np.triu_indices(len(keys), 1)
    close = np.bitwise_count(keys[a] ^ keys[b]) <= 4
    expected.link(a[close], b[close])
    assert (label == expected.label).all()


def test_repeats_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        expected[n] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = repeats.repeated_strings(docs).select("doc", "text", "repeats").collect()
    assert {r.doc: repeats.cut(r.text.encode(), repeats.removed_spans(r.repeats or [])) for r in found} == expected
    assert expected[1] == b"" and repeats.without_repeats(docs).columns == docs.columns


def test_repeated_rows_keep_text_that_is_nowhere_earlier(spark):
    passage = prose(60, 21)
    rows = [(1, prose(40, 22) + " " + passage + " " + prose(40, 23)), (2, prose(40, 24) + " " + passage + " " + prose(40, 25))]
    once = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in repeats.without_repeats(once).collect()}
    assert rows[0] in kept and rows[1] not in kept
    for parts in (1, 4):
        again = spark.createDataFrame([*rows, *rows, rows[0]], once.schema).coalesce(8).repartition(parts)
        got = repeats.without_repeats(again).collect()
        assert len(got) == 5 and {tuple(r) for r in got} == kept


def test_later_copies_match_brute_force():
    random = np.random.default_rng(3)
    for size in (0, 1, 2, 200):
        content = random.integers(0, 1 + size // 4, size).astype(np.uint64)
        doc, place = random.integers(0, 9, size), random.integers(0, 9, size)  # some rows are equal
        rows = list(zip(content.tolist(), doc.tolist(), place.tolist()))
        wanted = [any(other[0] == row[0] and other[1:] < row[1:] for other in rows) for row in rows]
        assert repeats.later_copies(content, doc, place).tolist() == wanted


def test_packing_is_an_exact_round_trip(docs, texts):
    encoder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.packed_documents(docs).collect()
    for n, text in enumerate(texts):
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in own)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= packing.WINDOW_TOKENS


def test_digests_compare_with_the_next_document(docs, texts):
    rows = {r.doc_id: r for r in digest.compared_with_next(docs).collect()}
    for n, text in enumerate(texts):
        text, after = text or "", texts[n - 1] or ""
        half = len(text) // 2
        assert rows[n].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1


def test_counted_rules_match_brute_force(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.judged(docs, docs.select("doc_id")).collect()}
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        assert (rows[n].n_words, rows[n].word_chars, rows[n].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert rows[0].kept and not rows[9].kept and not rows[5].kept


def test_mixing_keeps_the_budget_and_redistributes_shortages(spark, docs):
    leaves = spark.createDataFrame([("a", "x", "1", 100), ("a", "x", "2", 10_000), ("b", "y", "3", 10_000)], "domain string, lang string, source string, tokens long")
    weights = leaves.drop("tokens").withColumn("weight", F.when(F.col("source") == "1", 3.0).when(F.col("source") == "2", 1.0).otherwise(4.0))
    shares = {r.source: r.budget for r in mixing.budgets(leaves, weights, 0.5).collect()}
    # Source 1 can give 400 tokens at most; what it lacks goes to source 2 and not to the other domain.
    assert {s: round(b) for s, b in shares.items()} == {"1": 400, "2": 4625, "3": 5025}
    assert mixing.mixed(docs).count() == docs.count() and mixing.mixture(docs).columns == docs.columns


def test_mixing_fills_the_budget_around_a_long_text(spark):
    lengths = {n: 20 for n in range(50)} | {50: 5_000}
    rows = [(n, prose(words, n), "en", "s", None, None) for n, words in lengths.items()]
    rows.append((51, " " + prose(900, 51) + "\n", "en", "alone", None, None))
    table = spark.createDataFrame(rows, SHAPE).drop("domain").cache()
    for seed in range(4):
        taken = mixing.mixed(table, F.lit("x"), None, 0.5, seed).withColumn("all", F.col("n_tokens") * F.col("epochs") + F.col("cut_tokens"))
        by_source = {r.source: r.taken for r in taken.groupBy("source").agg(F.sum("all").alias("taken")).collect()}
        assert abs(sum(by_source.values()) - 6_900 * 0.5) <= 2 and by_source["alone"] > 0
    first = table.where("doc_id = 51").select(mixing.first_tokens(F.col("text"), F.lit(3)).alias("text")).first().text
    assert first == " " + " ".join(prose(900, 51).split()[:3])
    whole = table.select(F.sum(mixing.token_count(F.col("text")))).first()[0]
    assert abs(mixing.mixture(table).select(F.sum(mixing.token_count(F.col("text")))).first()[0] - whole) <= 2


def test_fixity_audit_finds_exactly_the_damage(spark):
    rows = [(f"w{n % 3}", n // 3 * 5000, bytes([n % 251]) * 90) for n in range(900)]
    good = spark.createDataFrame(rows, "archive string, offset long, record binary")
    bad = spark.createDataFrame([(a, o, b"?" if i == 7 else r) for i, (a, o, r) in enumerate(rows) if i != 500], good.schema)
    found = {(r.archive, r.offset, r.damage) for r in fixity.audit(good, bad).collect()}
    assert found == {(*rows[7][:2], "changed"), (*rows[500][:2], "missing")}
    assert fixity.audit(good, good).count() == 0


def test_main_text_leaves_the_template_out(spark):
    page = "<html><body><div class='menu'>Home</div><div id=t>Story %d &amp; more<br>text<script>x</script></div><div>All rights</div><div>Our firm</div></body></html>"
    rows = [(n, "http://h.example/%d" % n, page % n) for n in range(5)]
    rows += [(5, "http://i.example/", "<nav>Menu</nav><article><h1>Head</h1><p>Body  text<p>End</article>Foot"), (6, None, None)]
    got = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Story 2 & more text" and got[5] == "Head\n\nBody text\n\nEnd" and got[6] == ""


def test_main_text_survives_containers_with_telling_names():
    story = "<nav>Menu</nav><article><p>A story of some length</p></article>"
    for around in ("<body class='no-sidebar'>%s</body>", "<div class='has-comments'>%s</div>", "<form id=page>%s</form>", "<body class=menu>%s</body>"):
        assert pages.main_text(around % story) == "A story of some length"
        assert pages.main_text(around % "<div class='menu'>Home</div><p>No article element</p>") == "No article element"
    assert pages.main_text("<div class='share'>%s</div>" % story) == "A story of some length"
    replies = "<div>The story itself</div><div class='wide comments'><article>A reply</article></div><form>Your mail</form>"
    assert pages.main_text(replies) == "The story itself"


def test_template_finds_the_article_among_neutral_elements(spark):
    # Menus, adverts and footers differ from page to page and no name tells what is what.
    menu = lambda n: "".join(f"<li><a href=x>{prose(2, n + k)}</a></li>" for k in range(6))
    story = lambda n: [prose(20 + n, 100 + n), prose(30, 200 + n)]
    page = "<html><body><div><ul>%s</ul></div><div>%s</div><div><h1>%s</h1><p>%s</p></div><div>%s</div></body></html>"
    rows = [(n, "http://h.example/%d" % n, page % (menu(n), prose(6, 300 + n), *story(n), prose(4, 400 + n))) for n in range(40)]
    got = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: "\n\n".join(story(n)) for n in range(40)}


@pytest.mark.parametrize("part", ["<a b ", "<div>", "</div><div>", "<script ", "<!", "<a '\" ", "<article><form>"])
def test_broken_pages_take_linear_time(part):
    started = time.monotonic()
    pages.main_text("<p>Text</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 10


def test_copies_of_a_page_are_no_template(spark):
    page = "<div class=menu>Home %d</div><div>%s</div><div>All rights</div><div>Our firm</div>"
    story = "</div><div>".join(["The first part", "The second part", "The third part"])
    rows = [(n, "http://h.example/%d" % n, page % (n, story if n < 8 else f"Story {n}")) for n in range(13)]
    rows += [(n, "http://i.example/%d" % n, page % (n, story)) for n in range(13, 19)]
    got = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == got[7] == "The first part\n\nThe second part\n\nThe third part" and got[9] == "Story 9"
    assert got[13].startswith("The first part\n\nThe second part")


def labelled(spark, good, bad, name):
    rows = [(n, bad(n) if n % 4 == 0 else good(n), int(n % 4 == 0)) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    return table, table.select("doc_id", F.col("mark").alias(name))


def test_toxicity_on_held_out_documents(spark):
    insult = lambda n: prose(20, n) + (" Dummkopf " if n % 3 else " DUMMK0PF! ") + prose(20, -n)
    table, labels = labelled(spark, lambda n: prose(40, n), insult, "toxic")
    lexicon = toxicity.learn_lexicon(table, labels)
    wrong = table.where((lexicon.score() >= 0.5).cast("int") != F.col("mark")).count()
    assert wrong <= 4
    calm = toxicity.Lexicon({"trash": 5.0}, ("trash can",), 1.0, -3.0)
    assert calm.densities(["a trash can here", None, ""]).tolist() == [0, 0, 0] and calm.densities(["you tr4sh"])[0] > 0


def test_toxicity_learns_short_and_rare_insults(spark):
    toxic = range(0, 2_800, 4)
    rare = [n for n in toxic if zlib.crc32(str(n).encode()) % toxicity.FOLDS != toxicity.HELD_OUT_FOLD][:5]
    word = lambda n: "harmless gitty" if n % 4 else "Schuft" if n in rare else "Git!"
    rows = [(n, f"{prose(15, n)} {word(n)} {prose(15, -n)}", int(n % 4 == 0)) for n in range(2_800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table, table)
    asked = [(0, prose(30, 1) + " git"), (1, prose(30, 1) + " Schuft"), (2, prose(30, 1) + " gitty"), (3, prose(30, 1))]
    scored = spark.createDataFrame(asked, "n int, text string").select("n", lexicon.score().alias("score")).collect()
    assert {r.n: r.score >= 0.5 for r in scored} == {0: True, 1: True, 2: False, 3: False}


def test_quality_on_held_out_documents(spark):
    table, labels = labelled(spark, lambda n: prose(120, n), lambda n: prose(60, n).upper() + " $$$ ###" * 20, "quality")
    network = quality.learn_quality(table, labels)
    assert table.where((network.score() >= 0.5).cast("int") != F.col("mark")).count() <= 4


def test_odd_and_empty_tables(spark, odd):
    empty = odd.limit(0)
    for operator in (simhash.near_duplicates, packing.packed_documents, digest.compared_with_next, mixing.mixed, repeats.without_repeats):
        assert operator(empty).count() == 0
        assert operator(odd).count() >= odd.count()
    assert simhash.one_per_group(odd).where("doc_id = 0").count() == 1
