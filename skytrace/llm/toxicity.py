"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded before matching: case and accents go, letters of other scripts that look Latin and
digits or signs that stand for letters become those letters, and everything between words becomes one
blank. Lexicon entries are word stems, and whole words too short for a stem, with the log-odds of toxic against clean documents that contain
them, learned from a bounded sample of labelled documents. An entry inside an exception phrase does
not count. The sum of weights for each thousand words is turned into a probability by a logistic
curve fitted on the same sample.

Results on odd input: null and empty texts, and texts without words, score as texts without any
match; equal texts score alike; without labels of both kinds every text scores 0.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.labelled import fold, training_sample
from skytrace.llm.store import read, stored

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 12_000
FOLDS, HELD_OUT_FOLD = 5, 0
TOXIC_SCORE = 0.5
#: Lengths of stems, and what an entry needs: toxic documents and log-odds.
STEM_LETTERS = range(4, 11)
LEAST_DOCUMENTS = 4
LEAST_WEIGHT = 3.0
#: A stem grows by a letter while it keeps this share of its toxic documents.
KEPT_SHARE = 0.9
LEXICON_ENTRIES = 20_000
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pond scum", "clown fish", "class clown")

#: Cyrillic and Greek letters that look like Latin ones, digits and signs that stand for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁһӏ" "αβεικνορτυχ" "013457@$", "abekmhopctyxijsdhl" "abeiknoptux" "oieastas"))


class Folding(dict):
    """Character table for str.translate: what each character becomes; filled on first use."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code).lower())
        letters = "".join(LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        # l, i and 1 are one letter here, as each is written for the others.
        self[code] = letters.replace("l", "i") if letters.isalpha() else "" if plain and not letters else " "
        return self[code]


FOLDING = Folding()


def entries(word: str) -> list[str]:
    """The lexicon entries a folded word can match: its stems, or a short word closed by a blank."""
    return [word[:n] for n in STEM_LETTERS if n <= len(word)] or [word + " "]


def folded(text: str) -> list[str]:
    """The words of a text as the lexicon spells them."""
    return text.translate(FOLDING).split()


@dataclass
class Lexicon:
    """Stem weights, exception phrases and the logistic curve over weight per thousand words."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 0.0
    intercept: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """An automaton over stems at word starts (weight, length) and whole phrases (0, length)."""
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            pattern = f" {' '.join(folded(phrase))} "
            found.add_word(pattern, (0.0, len(pattern)))
        for stem, weight in self.weights.items():
            found.add_word(" " + stem, (weight, len(stem) + 1))
        found.make_automaton()
        return found

    def densities(self, texts: Iterable[str | None]) -> np.ndarray:
        """Log of one plus the weight per thousand words of each text."""
        automaton, out = self.automaton(), []
        for text in texts:
            words = folded(text or "")
            if automaton is None or not words:
                out.append(0.0)
                continue
            hits, excepted = [], []
            for end, (weight, length) in automaton.iter(f" {' '.join(words)} "):
                (hits if weight else excepted).append((end - length + 1, end, weight))
            total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in excepted))
            out.append(1000 * total / len(words))
        return np.log1p(out)

    def score(self) -> Column:
        """The toxicity of the column ``text``, from 0 to 1."""
        lexicon = self

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            values = lexicon.slope * lexicon.densities(texts.to_pylist()) + lexicon.intercept
            return pa.array(1 / (1 + np.exp(-values)) if lexicon.weights else np.zeros(len(texts)))

        return toxicity("text")


def _stem_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each stem begins a word, or each short word occurs, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = set(folded(text or ""))
                counts[label].update({entry for word in words for entry in entries(word)})
        stems = [stem for stem in counts[1] if counts[1][stem] or counts[0][stem]]
        clean_only = [stem for stem in counts[0] if stem not in counts[1]]
        stems += clean_only
        columns = [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in (counts[1], counts[0]))]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "clean"])

    return sample.mapInArrow(run, "stem string, toxic long, clean long")


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a small penalty that keeps separable data finite."""
    features, fit = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        curve = features.T @ (features * (p * (1 - p))[:, None]) + ridge * np.eye(2)
        fit += np.clip(np.linalg.solve(curve, features.T @ (y - p) - ridge * fit), -2, 2)
    return float(fit[0]), float(fit[1])


def chosen_stems(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """One weight for each family of stems: the shortest that qualifies, grown while nothing is lost.

    So an insult keeps its full spelling instead of a beginning that harmless words share.
    """
    weights: dict[str, float] = {}
    longer: dict[str, list[str]] = {}
    for stem in found:
        longer.setdefault(stem[:-1], []).append(stem)
    for stem in sorted(found, key=lambda stem: (len(stem), stem)):
        if any(stem[:n] in found for n in STEM_LETTERS if n < len(stem)):
            continue
        while grown := [x for x in longer.get(stem, []) if found[x][0] >= KEPT_SHARE * found[stem][0]]:
            stem = grown[0]
        weights[stem] = found[stem][1]
    return weights


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn weights and curve from ``labels.toxic``, leaving out the held-out fold."""
    # Stored first, so that the documents are read once and by all tasks; the sample itself is small.
    sample = stored(training_sample(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD, TRAINING_DOCUMENTS), "toxicity-sample").coalesce(8)
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, exceptions)
    rate = lambda column, size: F.log((F.sum(column) + 0.5) / (size + 1))
    found = _stem_counts(sample).groupBy("stem").agg(F.sum("toxic").alias("toxic"), (rate("toxic", sizes[1]) - rate("clean", sizes[0])).alias("weight"))
    found = found.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_WEIGHT))
    rows = found.orderBy(F.desc("weight"), "stem").limit(LEXICON_ENTRIES).collect()
    weights = chosen_stems({row["stem"]: (row["toxic"], row["weight"]) for row in rows})
    lexicon = Lexicon(weights, exceptions)

    @F.arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        return pa.array(lexicon.densities(texts.to_pylist()))

    points = np.array(sample.select(density("text"), "label").collect(), float)
    lexicon.slope, lexicon.intercept = _logistic(points[:, 0], points[:, 1])
    return lexicon


def clean_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents that do not score as toxic, with all their columns."""
    return docs.where(lexicon.score() < TOXIC_SCORE)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    lexicon = learn_lexicon(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), lexicon.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
