"""Quality rules: a decision list of threshold conjunctions, learned from labelled documents.

Sequential covering: a rule grows condition by condition towards rejected
documents, is pruned on documents that it did not grow on, and what it covers
is set aside before the next rule.  Spark counts the labelled statistics; only
counts per feature and threshold reach the driver.  The result is an ordered
CASE expression, which filters any number of documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words
THRESHOLDS = 32  # per feature

FEATURES = ["n_words", "word_length", "symbols_per_word", "capitals", "dup_lines", "repeated_words"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _tail(items: Column) -> Column:
    return F.slice(items, F.lit(2), F.greatest(F.size(items), F.lit(1)))


def _covered_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more, from the hashes of all windows in order.

    Equal windows are neighbours once sorted by hash; their places, sorted
    again, cover ``WINDOW`` words each, less where the next one starts sooner.
    """
    placed = F.sort_array(F.zip_with(windows, F.sequence(F.lit(1), F.size(windows)), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<int>")
    starts = _let(placed, lambda s: F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        s, _tail(s), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))))))
    return _let(starts, lambda s: F.aggregate(
        F.zip_with(s, _tail(s), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, words: total + words))


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in an 8-word window that occurs twice or more, first occurrence included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW)))))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered_words(w))))


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules look at.  A NULL text counts as empty."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(full, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(full, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )

    return _let(F.array_remove(F.split(full, SPACE), ""), counts)


def _features(stats: Column) -> dict[str, Column]:
    """Sizes and rates by which rules decide, comparable between short and long texts."""
    words = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return {
        "n_words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "capitals": stats["n_capitals"] / F.greatest(stats["word_chars"], F.lit(1)),
        "dup_lines": stats["n_dup_lines"] / words,
        "repeated_words": stats["n_repeat_words"] / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least ``bound`` (or below it)."""

    feature: str
    at_least: bool
    bound: float

    def holds(self, value: Column) -> Column:
        return value >= F.lit(self.bound) if self.at_least else value < F.lit(self.bound)


Rule = list[Condition]


def _all(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.holds(values[c.feature])
    return out


def _bins(bounds: dict[str, list[float]]) -> Column:
    """How many of its bounds each feature reaches."""

    def reached(feature: str) -> Column:
        steps = F.array(*map(F.lit, bounds[feature])).cast("array<double>")
        return F.size(F.filter(steps, lambda bound: bound <= F.col(feature)))

    return F.array(*[F.struct(F.lit(f).alias("feature"), reached(f).alias("bin")) for f in FEATURES])


def _grow(rows: DataFrame, bounds: dict[str, list[float]], max_conditions: int, least: int) -> Rule:
    """Add the condition with the highest information gain until only rejected documents are left."""
    values = {f: F.col(f) for f in FEATURES}
    rule: Rule = []
    while len(rule) < max_conditions:
        counted = (rows.where(_all(rule, values)).select("bad", F.explode("bins").alias("x")).groupBy("x.feature", "x.bin")
                   .agg(F.sum("bad").alias("bad"), F.count("*").alias("rows")).collect())
        table = {f: {r["bin"]: (r["bad"], r["rows"]) for r in counted if r["feature"] == f} for f in FEATURES}
        bad, rows_now = (sum(x[i] for x in table[FEATURES[0]].values()) for i in (0, 1))
        if not bad or bad == rows_now:
            break
        best = (0.0, None)
        for f in FEATURES:
            for i, bound in enumerate(bounds[f]):
                above = [x for b, x in table[f].items() if b > i]
                up_bad, up = sum(x[0] for x in above), sum(x[1] for x in above)
                for at_least, p, n in ((True, up_bad, up), (False, bad - up_bad, rows_now - up)):
                    if p >= least and n < rows_now:
                        best = max(best, (p * (log2(p / n) - log2(bad / rows_now)), Condition(f, at_least, bound)),
                                   key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The start of ``rule`` that is worth most on unseen documents, with the rejected and all rows it covers."""
    values = {f: F.col(f) for f in FEATURES}
    sums = []
    for n in range(1, len(rule) + 1):
        covers = _all(rule[:n], values).cast("int")
        sums += [F.sum(covers * F.col("bad")).alias(f"bad_{n}"), F.sum(covers).alias(f"rows_{n}")]
    got = rows.agg(*sums).first()
    found = [((2 * (got[f"bad_{n}"] or 0) - (got[f"rows_{n}"] or 0)) / max(got[f"rows_{n}"] or 0, 1), -n) for n in range(1, len(rule) + 1)]
    n = -max(found)[1]
    return rule[:n], got[f"bad_{n}"] or 0, got[f"rows_{n}"] or 0


def learn_rules(docs: DataFrame, labels: DataFrame, scratch: Scratch, max_rows: int = 10_000, max_rules: int = 8,
                max_conditions: int = 3, min_precision: float = 0.9) -> list[Rule]:
    """An ordered decision list that rejects documents like those labelled ``quality = 0``.

    At most about ``max_rows`` labelled documents, picked by a hash of their
    id, are learned from.  A rule stays only if ``min_precision`` of what it
    covers among unseen documents is to be rejected.  Labels that are NULL are
    ignored, of several labels the lowest counts, and without labels the list
    is empty.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    known = scratch.keep(known)
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    stats = (docs.select("doc_id", "text").join(F.broadcast(picked.withColumnRenamed("doc_id", "labelled")), F.col("doc_id") == F.col("labelled"))
             .select("doc_id", F.col("bad").cast("int").alias("bad"), text_statistics(F.col("text")).alias("stats")))
    stats = scratch.keep(stats)
    features = stats.select("bad", (F.pmod(F.xxhash64(F.lit("prune"), "doc_id"), F.lit(3)) == 0).alias("unseen"),
                            *[c.alias(f) for f, c in _features(F.col("stats")).items()]).coalesce(4)
    steps = F.array(*[F.lit(i / (THRESHOLDS + 1)) for i in range(1, THRESHOLDS + 1)])
    cuts = features.agg(*[F.percentile_approx(F.when(F.col("bad") == bad, F.col(f)), steps, F.lit(10_000)).alias(f"{f}_{bad}")
                          for f in FEATURES for bad in (0, 1)]).first()
    bounds = {f: sorted({*(cuts[f"{f}_0"] or []), *(cuts[f"{f}_1"] or [])}) for f in FEATURES}
    rules: list[Rule] = []
    left = scratch.keep(features.withColumn("bins", _bins(bounds)))
    while len(rules) < max_rules:
        rule = _grow(left.where("NOT unseen"), bounds, max_conditions, least=3)
        if not rule:
            break
        rule, bad, covered = _prune(left.where("unseen"), rule)
        if not covered or bad < min_precision * covered:
            break
        rules.append(rule)
        left = left.where(~_all(rule, {f: F.col(f) for f in FEATURES}))
    return rules


def rejecting_rule(stats: Column, rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a document with ``stats``, NULL if none does."""
    values = _features(stats)
    verdict = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, start=1))):
        verdict = F.when(_all(rule, values), F.lit(n)).otherwise(verdict)
    return verdict


def base_failed(stats: Column) -> Column:
    """Too short, or mostly made of repeated passages."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document.  ``kept`` is false if a base limit or a learned rule rejects it."""
    rules = learn_rules(docs, labels, Scratch(docs.sparkSession, "quality-rules"))
    s = F.col("s")
    return (docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
            .select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
                    base_failed(s).alias("base_failed"), rejecting_rule(s, rules).alias("rule"))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and the learned rules."""
    rules = learn_rules(docs, labels, Scratch(docs.sparkSession, "quality-rules"))
    s = F.col("s")
    return (docs.select(F.struct("*").alias("doc"), text_statistics(F.col("text")).alias("s"))
            .where(~base_failed(s) & rejecting_rule(s, rules).isNull()).select("doc.*"))
