"""Chat transcripts from reply trees.

Each message names the message it replies to.  The best branches of a tree, by
the mean score from root to leaf, become one training text each.  Paths are
found by pointer doubling: after k self-joins every message knows its ancestor
2^k steps up, so a thread of a thousand turns takes ten joins of narrow rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape_markers(text: Column) -> Column:
    """Break every ``<|`` with a backslash; runs of backslashes already there get one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape_markers(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape_markers(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _climb(nodes: DataFrame, scratch: Scratch) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and summed score of every message from its root, and the ancestor tables by power of two.

    No message lies deeper than its tree has messages, so after k joins only trees of more than 2^k take part.
    """
    size = F.count("*").over(Window.partitionBy("tree_id"))
    state = scratch.keep(nodes.select("node_id", F.col("parent_id").alias("up"), F.col("score").alias("total"), F.lit(1).alias("depth"), size.alias("size")))
    levels, done = [], []
    while True:
        reach = 2 ** len(levels)
        done.append(state.where(F.col("size") <= reach))
        state = state.where(F.col("size") > reach)
        climbing = state.where("up IS NOT NULL")
        if climbing.isEmpty():
            done.append(state)
            break
        levels.append(climbing.select("node_id", "up"))
        above = state.select(F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("steps"))
        state = scratch.keep(state.where("up IS NULL").unionByName(climbing.join(above, "up").select(
            "node_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("steps")).alias("depth"), "size")))
    return reduce(DataFrame.unionByName, done).where("up IS NULL").drop("size"), levels


def best_branches(nodes: DataFrame, scratch: Scratch, top: int) -> DataFrame:
    """Messages of the ``top`` branches per tree: leaf, tree_id, node_id and place from the root."""
    climbed, levels = _climb(nodes, scratch)
    parents = nodes.where("parent_id IS NOT NULL").select(F.col("parent_id").alias("node_id"))
    leaves = (nodes.select("tree_id", "node_id").join(parents, "node_id", "left_anti").join(climbed, "node_id")
              .select("tree_id", F.col("node_id").alias("leaf"), "depth", (F.col("total") / F.col("depth")).alias("mean")))
    # The best of each slice first, so that a tree with very many leaves is not ranked in one task.
    order = [F.desc("mean"), F.asc("leaf")]
    sliced = Window.partitionBy("tree_id", F.pmod(F.xxhash64("leaf"), F.lit(256))).orderBy(*order)
    whole = Window.partitionBy("tree_id").orderBy(*order)
    best = (leaves.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= top))
    path = scratch.keep(best.select("tree_id", "leaf", "rank", F.col("leaf").alias("node_id"), F.col("depth").alias("place")))
    for power in reversed(range(len(levels))):
        higher = path.join(levels[power], "node_id").select("tree_id", "leaf", "rank", F.col("up").alias("node_id"), (F.col("place") - 2**power).alias("place"))
        path = path.unionByName(scratch.keep(higher))
    return path


def format_conversations(nodes: DataFrame, top: int = 1, learn_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: tree_id, rank, formatted text, and the spans that a model learns from.

    ``nodes`` has tree_id (never NULL), node_id (unique), parent_id (NULL at a
    root), role, text and score (NULL counts as 0).  ``loss_spans`` are start (from 0) and
    length in code points of the texts of ``learn_role``.  Control strings in
    roles and texts are escaped; ``read_turns`` and ``loss_text`` undo that.  A
    NULL role or text is empty.  Messages whose parents are missing or form a
    circle have no root and are left out.
    """
    scratch = Scratch(nodes.sparkSession, "chat")
    slim = scratch.keep(nodes.select("tree_id", "node_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")))
    path = best_branches(slim, scratch, top)
    head = F.concat(F.lit(TURN_START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = path.join(nodes.select("tree_id", "node_id", head.alias("head"), escape_markers(F.coalesce("text", F.lit(""))).alias("body"),
                                   F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn")), ["tree_id", "node_id"])
    before = Window.partitionBy("tree_id", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + F.lit(len(TURN_END) + 1)
    placed = turns.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head"))
    rows = placed.groupBy("tree_id", "leaf").agg(
        F.first("rank").alias("rank"),
        F.sort_array(F.collect_list(F.struct("place", "start", "learn", "head", "body"))).alias("turns"))
    return rows.select(
        "tree_id", "rank",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].cast("int").alias("start"), F.char_length(t["body"]).alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The role and text of each turn of a formatted conversation, unescaped."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def read(turn: Column) -> Column:
        line = F.instr(turn, "\n")
        return F.struct(
            _unescape_role(F.substr(turn, F.lit(len(TURN_START) + 1), line - (len(TURN_START) + 1))).alias("role"),
            unescape_markers(F.substr(turn, line + 1)).alias("text"))

    return F.transform(turns, read)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape_markers(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def threads_as_trees(messages: DataFrame) -> DataFrame:
    """Reply trees of linear conversations: each message answers the one before it.

    ``messages`` has conv_id, turn, role and text; ``tree_id`` is a struct of
    conv_id, which may be NULL.  Messages without a turn come last; equal turns
    follow each other by role, then by the beginning of the text and its hash.
    Repeated rows are turns of their own.
    """
    # The order needs no whole text, so that plans which look at the trees alone don't move any.
    keyed = messages.select(F.struct("conv_id").alias("tree_id"), "turn", "role", "text",
                            F.substring("text", 1, 32).alias("begins"), F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("tree_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "begins", "hash")])
    name = F.coalesce(F.col("tree_id.conv_id").cast("string"), F.lit("none"))
    return keyed.withColumn("nth", F.row_number().over(order)).select(
        "tree_id", F.concat_ws(":", name, "nth").alias("node_id"),
        F.when(F.col("nth") > 1, F.concat_ws(":", name, F.col("nth") - 1)).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (of the text a model learns from)
    and formatted_chars.
    """
    read = format_conversations(threads_as_trees(messages)).select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    script = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(script, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
