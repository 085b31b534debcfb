"""Quality scores learned from trusted good documents and unlabelled web text.

Bad pages are rarely labelled, and nobody can list all ways to be bad.  The
classifier learns from documents that are known to be good, and from web text
that may be either.  It minimises the non-negative positive-unlabelled risk;
the share of good text in the web, which the risk needs, is estimated too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.3
# Bounds of the bins of each statistic, as shares of web text.  What is wrong with a page shows in the tails.
QUANTILES = (0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.94, 0.97, 0.99)
MARKS = "#*$%&|<>{}[]\\^~_=+@"  # hardly used in prose
STOPS = ".,;:!?"
OTHER, LOWER, CAPITAL, MARK, STOP = range(5)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character of the basic plane."""
    kind = [MARK if c in MARKS else STOP if c in STOPS else CAPITAL if c.isupper() else LOWER if c.isalpha() else OTHER
            for c in map(chr, range(1 << 16))]
    return np.array(kind, np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """Statistics of the whole text that tell prose from lists, menus, shouting and repetition."""
    text = text or ""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    points = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), (1 << 16) - 1)
    _, lower, capitals, marks, stops = np.bincount(_kinds()[points], minlength=5).tolist()
    return [
        np.log1p(len(words)),
        (size - n + 1) / n,  # mean word length
        marks / n,
        stops / n,
        (lower + capitals) / size,
        capitals / max(lower + capitals, 1),
        sum(map(eq, words, words[1:])) / n,  # stammering
        len(counts) / n**0.8,  # vocabulary, about independent of length
        max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        sum(line.rstrip().endswith((".", "!", "?", '"', ":")) for line in lines) / max(len(lines), 1),
        len(words) / max(len(lines), 1) ** 0.5,
    ]


@dataclass
class QualityModel:
    """Weights of binned statistics: ``edges`` per statistic, then one weight for every edge passed."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        passed = statistics[:, :, None] > self.edges[None]
        return np.concatenate([passed.reshape(len(statistics), -1), np.ones((len(statistics), 1))], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of each row of statistics to be good."""
        return _sigmoid(self.inputs(statistics) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def minimise_risk(good: np.ndarray, web: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 5e-4) -> np.ndarray:
    """Weights with the least non-negative unbiased risk under the logistic loss.

    Web text counts as bad, less the share ``prior`` of it that is good.  Where
    that difference falls below zero the model has begun to learn single texts
    by heart, and the step goes the other way.
    """
    w = np.zeros(good.shape[1])
    speed, size = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        as_good, as_web = good @ w, web @ w
        bad_risk = np.logaddexp(0, as_web).mean() - prior * np.logaddexp(0, as_good).mean()
        bad_slope = web.T @ _sigmoid(as_web) / len(web) - prior * good.T @ _sigmoid(as_good) / len(good)
        good_slope = prior * good.T @ (_sigmoid(as_good) - 1) / len(good)
        slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + decay * np.append(w[:-1], 0)
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        w = w - rate * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, web: np.ndarray, least: float = 0.05) -> float:
    """Share of good text in the web, from scores of both that no model was trained on.

    Above any score the web holds at least ``prior`` times the good texts'
    share.  Where only good texts lie, the ratio of the two shares is the prior;
    an allowance for chance keeps thin tails from deciding.
    """
    cuts = np.quantile(good, np.linspace(0, 0.99, 100))
    above_good = np.array([(good >= c).mean() for c in cuts])
    above_web = np.array([(web >= c).mean() for c in cuts])
    chance = np.sqrt(np.log(20) / 2 / len(good)) + np.sqrt(np.log(20) / 2 / len(web))
    best = int(np.argmin((above_web + chance) / above_good))
    return float(np.clip(above_web[best] / above_good[best], least, 0.98))


def least_error_cut(good: np.ndarray, web: np.ndarray, prior: float) -> float:
    """The score between good and bad texts with the least non-negative unbiased share of errors.

    Where a range of scores does equally well, up to one text in a hundred of
    the rarer kind, its middle is taken.
    """
    cuts = np.unique(np.concatenate([good, web]))
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[0] - 1)
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    passed = 1 - np.searchsorted(np.sort(web), cuts) / len(web)
    errors = prior * lost + np.maximum(passed - prior * (1 - lost), 0)
    near = cuts[errors <= errors.min() + 0.01 * min(prior, 1 - prior)]
    return float((near.min() + near.max()) / 2)


def _cross_scores(good: np.ndarray, web: np.ndarray, prior: float, folds: int) -> tuple[np.ndarray, np.ndarray]:
    """Linear scores of all texts, each from a model that was trained without it."""
    scores_good, scores_web = np.zeros(len(good)), np.zeros(len(web))
    for k in range(folds):
        out_good, out_web = np.arange(len(good)) % folds == k, np.arange(len(web)) % folds == k
        w = minimise_risk(good[~out_good], web[~out_web], prior)
        scores_good[out_good], scores_web[out_web] = good[out_good] @ w, web[out_web] @ w
    return scores_good, scores_web


def fit(good: np.ndarray, web: np.ndarray, folds: int = 3) -> QualityModel:
    """Model from the statistics of good and of web texts.

    The prior and the cut between good and bad come from scores across folds;
    the cut is put at the threshold.
    """
    edges = np.quantile(web, QUANTILES, axis=0).T
    blank = QualityModel(edges, np.zeros(0), 0.5)
    x, u = blank.inputs(good), blank.inputs(web)
    if min(len(x), len(u)) < folds:
        return QualityModel(edges, minimise_risk(x, u, 0.5), 0.5)
    prior = estimate_prior(*_cross_scores(x, u, 0.5, folds))
    weights = minimise_risk(x, u, prior)
    weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - least_error_cut(*_cross_scores(x, u, prior, folds), prior)
    return QualityModel(edges, weights, prior)


def _table(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), len(text_statistics("")))


def _statistics(texts: DataFrame) -> np.ndarray:
    """Statistics of all texts in the order of their doc_id, for a model that is the same in every run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "s"])

    rows = texts.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "text").mapInArrow(run, "doc_id long, s array<double>").toArrow()
    return _table([s for _, s in sorted(zip(rows["doc_id"].to_pylist(), rows["s"].to_pylist()))])


def learn_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, max_good: int = 4_000, max_web: int = 12_000) -> QualityModel | None:
    """Learn from about ``max_good`` documents labelled good and ``max_web`` others, picked by a hash of their id.

    ``may_learn`` is a condition on doc_id; labels and texts of other rows are
    never looked at.  Only good labels count, bad ones are not used.  Returns
    None without a good example.
    """
    draw = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000))
    good = labels.where(may_learn).groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    share = lambda wanted, rows: int(1_000_000 * min(1.0, wanted / max(rows, 1)))
    picked = F.broadcast(good.where(draw < share(max_good, good.count())))
    pool = docs.where(may_learn).select("doc_id", "text")
    x = _statistics(pool.join(picked, "doc_id", "left_semi"))
    u = _statistics(pool.where(draw >= 1_000_000 - share(max_web, pool.count())))
    return fit(x, u) if len(x) and len(u) else None


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of at least 0.3) for every row of ``docs``.

    The score depends on the text alone, so repeated texts score alike; a NULL
    text scores like an empty one.  Other columns are ignored.  Without a good
    example all scores are 0.5.  No documents give no rows.
    """
    model = learn_quality(docs, labels, ~held_out(F.col("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _table([text_statistics(t.as_py()) for t in batch.column(2)])
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
