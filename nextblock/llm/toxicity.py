"""Toxicity scores from confirmed toxic examples and unlabelled text.

Most toxic text carries no label, so text without one cannot count as clean.
The classifier minimises the non-negative positive-unlabelled risk: the loss of
unlabelled text as clean, less what its toxic share (the class prior) adds to
it, and never below zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7)  # letters; word families share a beginning
MAX_FEATURES = 1000
THRESHOLD = 0.7


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [crc32(word.encode()), *(crc32(f"{word[:n]}-".encode()) for n in PREFIXES if len(word) >= n)]


def text_features(text: str | None) -> np.ndarray:
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.array([f for w in words for f in word_features(w)], np.int64))


class ToxicWords:
    """Weights of word features, and the shift and scale that put the decision at the threshold."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float, cut: float = 0.0):
        self.weights = dict(zip(features.tolist(), weights.tolist()))
        self.bias, self.cut = bias, cut
        self._seen: dict[str, tuple[int, ...]] = {}

    def logit(self, text: str | None) -> float:
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            known = self._seen.get(word)
            if known is None:
                if len(self._seen) > 300_000:
                    self._seen.clear()
                known = self._seen[word] = tuple(f for f in word_features(word) if f in self.weights)
            found.update(known)
        return self.bias + sum(self.weights[f] for f in sorted(found))

    def score(self, text: str | None) -> float:
        z = self.logit(text) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _select(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Features that are much more common in toxic than in unlabelled text, by a signed G statistic."""
    p, n_p = np.unique(np.concatenate(positive), return_counts=True)
    u, n_u = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(u, p), len(u) - 1)
    other = np.where(u[at] == p, n_u[at], 0)
    a, b = (n_p + 0.1) / (len(positive) + 1), (other + 0.5) / (len(unlabelled) + 1)
    gain = np.where((n_p >= 2) & (a > 2 * b), n_p * np.log(a / b), 0)
    best = np.argsort(-gain, kind="stable")[:MAX_FEATURES]
    return np.sort(p[best[gain[best] > 2]])


def _matrix(texts: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    x = np.zeros((len(texts), len(features)), np.float32)
    for row, found in zip(x, texts):
        row[np.isin(features, found, assume_unique=True)] = 1
    return x


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.05,
          decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, weights and bias with the least non-negative PU risk (logistic loss, Adam)."""
    features = _select(positive, unlabelled)
    p, u = _matrix(positive, features), _matrix(unlabelled, features)
    w = np.zeros(len(features) + 1, np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    with_bias = lambda x: np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    p, u = with_bias(p), with_bias(u)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        toxic = prior * ((sigmoid(zp) - 1) @ p) / len(p)
        clean = (sigmoid(zu) @ u) / len(u) - prior * (sigmoid(zp) @ p) / len(p)
        risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        # A negative clean risk means overfitting: step back from it instead.
        slope = (toxic + clean if risk >= 0 else -clean) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = (w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return features, w[:-1], float(w[-1])


def _logits(texts: list[np.ndarray], model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    features, weights, bias = model
    return _matrix(texts, features) @ weights + bias


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicWords:
    """Model with the cut of the highest F1, on texts left out of training.

    F1 needs no clean examples: it is 2 * prior * recall / (prior + share called toxic).
    """
    zp, zu = np.zeros(len(positive)), np.zeros(len(unlabelled))
    folds = 3 if min(len(positive), len(unlabelled)) >= 6 else 1
    for k in range(folds):
        rest = lambda x: [t for i, t in enumerate(x) if i % folds != k or folds == 1]
        model = train(rest(positive), rest(unlabelled), prior)
        zp[k::folds], zu[k::folds] = _logits(positive[k::folds], model), _logits(unlabelled[k::folds], model)
    cuts = np.unique(zp)
    worth = [(zp >= c).mean() / (prior + (zu >= c).mean()) for c in cuts]
    best = int(np.argmax(worth))
    # half way to the next lower score, so that the cut does not rest on one text
    below = np.concatenate([zp, zu])
    below = below[below < cuts[best]]
    features, weights, bias = train(positive, unlabelled, prior)
    return ToxicWords(features, weights, bias, float((cuts[best] + below.max()) / 2 if len(below) else cuts[best] - 1))


def _featurise(texts: DataFrame) -> list[np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([text_features(t.as_py()) for t in batch.column(0)], pa.list_(pa.int64()))], ["f"])

    table = texts.select("text").mapInArrow(run, "f array<long>").toArrow()
    return [np.asarray(x.values) for x in table.column("f")]


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn, max_positive: int = 2_000, max_unlabelled: int = 6_000) -> ToxicWords | None:
    """Train on at most about ``max_positive`` toxic and ``max_unlabelled`` other documents, picked by a hash of their id.

    ``may_learn`` is a condition on doc_id: labels and texts of other rows are
    never looked at.  Returns None without a toxic example.
    """
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000))
    known = labels.where(may_learn & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic")).first()
    if not counts["toxic"]:
        return None
    marked = known.where((F.col("toxic") == 1) & (draw < int(1_000_000 * min(1.0, max_positive / counts["toxic"]))))
    marked = F.broadcast(marked.select(F.col("doc_id").alias("marked")))
    positive = _featurise(docs.join(marked, F.col("doc_id") == F.col("marked")).sort("doc_id"))
    pool = docs.where(may_learn)
    rows = pool.count()
    unlabelled = _featurise(pool.where(draw < int(1_000_000 * min(1.0, max_unlabelled / max(rows, 1)))).sort("doc_id"))
    if not positive or not unlabelled:
        return None
    return fit(positive, unlabelled, prior=min(0.5, counts["toxic"] / counts["rows"]))


def held_out(doc_id) -> "F.Column":
    """A third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of at least 0.7) for every row of ``docs``.

    The score depends on the text alone; a NULL or empty text gets the score
    of a text without any telling word.  Without toxic examples all scores are 0.
    """
    model = learn_toxicity(docs.select("doc_id", "text"), labels, ~held_out(F.col("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) if model else 0.0 for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
