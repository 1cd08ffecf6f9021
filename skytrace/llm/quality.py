"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Every passage of the whole text is
encoded from its letters, signs, word lengths and repeated phrases. Gated attention weighs the
passages, and the score is that of their weighted sum. The small network is trained on a bounded
sample of labelled documents; its parameters are a few kilobytes and go to every task.

Results on odd input: null and empty texts, and texts without words, are one empty passage; equal
texts score alike; without labels of both kinds every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.labelled import fold, training_sample
from skytrace.llm.store import read

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 3_000
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_SCORE = 0.7
PASSAGE_WORDS = 50
PHRASE_WORDS = 4
ENCODED, ATTENTION = 24, 8
STEPS, RATE = 200, 0.02

#: Byte classes: capitals, small letters, digits, white space, bytes of other letters, control
#: characters, and each sign by itself.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, 5, np.int64)
_CLASS[ord("A") : ord("Z") + 1], _CLASS[ord("a") : ord("z") + 1], _CLASS[ord("0") : ord("9") + 1] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]], _CLASS[128:], _CLASS[_SIGNS] = 3, 4, 6 + np.arange(len(_SIGNS))
CLASSES = 6 + len(_SIGNS)
FEATURES = CLASSES + 3


def passage_features(text: bytes) -> np.ndarray:
    """One row for each passage of a UTF-8 text: byte shares, word length and repetition."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    data = np.frombuffer(text, np.uint8)
    kind = _CLASS[data]
    blank = kind == 3
    begins = ~blank & np.concatenate([[True], blank[:-1]])
    passage = np.maximum(np.cumsum(begins) - 1, 0) // PASSAGE_WORDS
    count = int(passage[-1]) + 1
    shares = np.bincount(passage * CLASSES + kind, minlength=count * CLASSES).reshape(count, CLASSES).astype(np.float32)
    size = shares.sum(1)
    # Signs are rare, so their square roots tell passages apart better than plain shares.
    out = np.zeros((count, FEATURES), np.float32)
    out[:, :CLASSES] = np.sqrt(shares / size[:, None])
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    member = np.arange(len(words)) // PASSAGE_WORDS
    held = np.bincount(member, minlength=count)
    out[:, CLASSES] = size / held / 10
    out[:, CLASSES + 1] = np.bincount(member[1:], hashes[1:] == hashes[:-1], count) / held
    if len(words) > PHRASE_WORDS:
        phrases = np.zeros(len(words) - PHRASE_WORDS + 1, np.int64)
        for n in range(PHRASE_WORDS):
            phrases = phrases * 1_000_003 + hashes[n : n + len(phrases)]
        seen = np.ones(len(phrases), bool)
        seen[np.unique(phrases, return_index=True)[1]] = False
        out[:, CLASSES + 2] = np.bincount(member[: len(phrases)], seen, count) / held
    return out


@dataclass
class Network:
    """The encoder, the gated attention and the final weights, with the features' mean and spread."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for standardised passages; ``bags`` holds where each document's passages begin."""
        w = self.weights
        sizes = np.diff(bags, append=len(x))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        seen, gate = np.tanh(h @ w["see"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = (seen * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, bags), sizes))
        share = raw / np.repeat(np.add.reduceat(raw, bags), sizes)
        bag = np.add.reduceat(h * share[:, None], bags)
        score = 1 / (1 + np.exp(-(bag @ w["score"] + w["score_bias"][0])))
        return {"h": h, "seen": seen, "gate": gate, "share": share, "bag": bag, "score": score, "sizes": sizes}

    def gradients(self, x: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, bags)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["score"], f["sizes"], axis=0)
        to_share = (to_bag * f["h"]).sum(1)
        mean_share = np.repeat(np.add.reduceat(to_share * f["share"], bags), f["sizes"])
        to_raw = f["share"] * (to_share - mean_share)
        to_seen = to_raw[:, None] * w["attend"] * f["gate"] * (1 - f["seen"] ** 2)
        to_gate = to_raw[:, None] * w["attend"] * f["seen"] * f["gate"] * (1 - f["gate"])
        to_h = to_bag * f["share"][:, None] + to_seen @ w["see"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {
            "encode": x.T @ to_h, "encode_bias": to_h.sum(0), "see": f["h"].T @ to_seen, "gate": f["h"].T @ to_gate,
            "attend": (f["seen"] * f["gate"]).T @ to_raw, "score": f["bag"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The quality of each text."""
        passages = [passage_features(text) for text in texts]
        bags = np.cumsum([0, *map(len, passages)])[:-1]
        return self.forward((np.concatenate(passages) - self.mean) / self.spread, bags)["score"]

    def score(self) -> Column:
        """The quality of the column ``text``, from 0 to 1."""
        network = self

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            texts, out = texts.cast(pa.binary()).fill_null(b""), []
            for first in range(0, len(texts), 64):
                out.append(network.scores(texts.slice(first, 64).to_pylist()))
            return pa.array(np.concatenate(out) if out else np.zeros(0))

        return quality("text")


def train(passages: list[np.ndarray], labels: np.ndarray) -> Network:
    """Fit the network by Adam with a fixed seed, a small weight decay and all documents in each step."""
    x = np.concatenate(passages)
    bags = np.cumsum([0, *map(len, passages)])[:-1]
    mean, spread = x.mean(0), x.std(0) + 0.01
    x = (x - mean) / spread
    draw = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, ENCODED), "encode_bias": (ENCODED,), "see": (ENCODED, ATTENTION), "gate": (ENCODED, ATTENTION), "attend": (ATTENTION,), "score": (ENCODED,), "score_bias": (1,)}
    weights = {name: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    network = Network(mean, spread, weights)
    first, second = ({name: np.zeros(shape, np.float32) for name, shape in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for name, slope in network.gradients(x, bags, labels).items():
            slope = slope + 1e-4 * weights[name]
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope**2 - second[name])
            weights[name] -= RATE * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Train on ``labels.quality`` outside the held-out fold; None without labels of both kinds."""
    sample = training_sample(docs, labels, "quality", FOLDS, HELD_OUT_FOLD, TRAINING_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [passage_features(text or b"").tobytes() for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(passages, pa.binary()), batch["label"]], ["passages", "label"])

    rows = sample.mapInArrow(run, "passages binary, label int").toArrow().sort_by([("label", "ascending"), ("passages", "ascending")])
    marks = rows["label"].to_numpy()
    if len(set(marks.tolist())) < 2:
        return None
    passages = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["passages"].to_pylist()]
    return train(passages, marks.astype(np.float32))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network trained outside the held-out fold."""
    docs = read(spark, folder, "documents")
    network = learn_quality(docs, read(spark, folder, "labels"))
    score = network.score() if network else F.lit(0.5)
    scored = docs.select("doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
