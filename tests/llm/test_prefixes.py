"""The prefix tree against a plain-Python version."""

from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from nextblock.llm.prefixes import medians, prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # the last column clashes with the result's


def expected(messages):
    convs = defaultdict(list)
    for conv_id, turn, role, text, _ in messages:
        convs[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        turns = tuple(t[1:] for t in sorted(convs[c]))
        ends[turns].append(str(c))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    rows = []
    for node, convs_here in members.items():
        branch = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        rows.append((
            convs_here[0], len(node), members[node[:-1]][0] if node else None, len(convs_here),
            sum(len(m) == len(node) + 1 for m in branch), sum(m not in parents for m in branch),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in branch if m), sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations():
    """All conversations of up to three turns over three texts, many copies of one, and odd rows."""
    rows = []
    for i, texts in enumerate(t for n in (1, 2, 3) for t in product(["yes", "no", "né 🙂"], repeat=n)):
        rows += [(i * 7 % 40, d, "user" if d % 2 == 0 else "assistant", t, "x") for d, t in enumerate(texts)]
    rows += [(c, d, "user", t, "x") for c in range(1000, 14000, 37) for d, t in enumerate(["yes", "the same"])]
    rows += [(90, None, None, None, None), (91, 0, "", "", "x"), (92, 5, "user", "yes", "x"), (92, 5, "user", "yes", "x"),
             (93, 1, "use", "ryes", "x"), (-4, 0, "user", "yes", "x")]
    rows += [(94, d, "user", "long", "x") for d in range(300)]
    return rows


@pytest.mark.parametrize("block_turns", [1, 5, 200_000])
def test_nodes_equal_those_of_a_plain_version(spark, block_turns):
    rows = made_up_conversations()
    trie = prefix_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA)), block_turns)
    assert sorted(map(tuple, trie.collect())) == expected(rows)


def test_no_conversations_and_conversations_without_turns(spark):
    empty = turn_sequences(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(empty).count() == 0
    turnless = spark.createDataFrame([(5, []), (3, [])], empty.schema)
    assert [tuple(r) for r in prefix_trie(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,5").hexdigest())]


def test_medians_visit_every_place_once():
    assert sorted(medians(10)) == list(range(10)) and next(medians(10)) == 5
