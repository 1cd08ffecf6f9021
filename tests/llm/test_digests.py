"""Quartile bucket digests against a plain rewrite, and scores of empty tables."""

import random
from collections import Counter

import numpy as np

from skytrace.llm import digest, toxicity


def plain_steps(text: bytes) -> list[int]:
    """For each bucket, how many of the three quartile bounds its count exceeds."""
    counts = Counter((int.from_bytes(text[n : n + 3], "little") * 2654435761 % 2**32) >> 24 for n in range(len(text) - 2))
    ordered = sorted(counts[bucket] for bucket in range(256))
    return [sum(counts[bucket] > ordered[bound] for bound in (63, 127, 191)) for bucket in range(256)]


def test_steps_equal_a_plain_count():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 50, 3_000):
        text = bytes(rng.choices(b"abcdefgh \n\xc3\xa9", k=size))
        got = digest.steps(text)
        assert list(got[:256]) == plain_steps(text)
        assert len(digest.written(got)) == 2 + 128


def test_length_step_grows_with_every_doubling():
    sizes = [int(digest.steps(b"x" * (1 << n))[-1]) for n in (4, 10, 16, 17, 20, 24)]
    assert sizes == [8, 20, 32, 34, 40, 48]
    assert digest.likeness(digest.steps(b""), digest.steps(b"")) == 1
    farthest = np.append(np.full(256, 3, np.uint8), np.uint8(digest.LENGTH_STEPS))
    assert digest.likeness(np.zeros(257, np.uint8), farthest) == 0


def test_toxicity_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "you utter fool"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert {r.score for r in docs.select(lexicon.score().alias("score")).collect()} == {0.0}
    assert toxicity.learn_lexicon(docs.limit(0), labels).weights == {}
    assert toxicity.clean_documents(docs, lexicon).count() == 3
