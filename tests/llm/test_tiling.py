"""Greedy string tiling against its definition."""

import random

import pytest

from nextblock.llm import tiling


def greedy_tiling(item, text, shortest):
    """Mark the longest run of free, equal words until none is long enough."""
    free_item, free_text, tiles = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for p in range(len(item)):
            for a in range(len(text)):
                n = 0
                while p + n < len(item) and a + n < len(text) and item[p + n] == text[a + n] and free_item[p + n] and free_text[a + n]:
                    n += 1
                best = min(best, (-n, p, a - p))
        n, p, offset = -best[0], *best[1:]
        if n < shortest:
            return len(item) - sum(free_item), tiles
        free_item[p:p + n] = free_text[p + offset:p + offset + n] = [False] * n
        tiles += 1


@pytest.mark.parametrize("pairs", [3, 2_000_000])
def test_tiles_equal_the_definition(monkeypatch, pairs):
    monkeypatch.setattr(tiling, "PAIRS", pairs)
    draw = random.Random(pairs)
    for _ in range(150):
        words = "abc"[:draw.randint(1, 3)]
        items = [[draw.choice(words) for _ in range(draw.randint(3, 14))] for _ in range(3)]
        text = [draw.choice(words) for _ in range(draw.randint(3, 25))]
        found = {i: (n, tiles) for i, n, tiles in tiling.Items([(i, " ".join(t)) for i, t in enumerate(items)], 3).found_in(" ".join(text))}
        expected = {i: greedy_tiling(item, text, 3) for i, item in enumerate(items)}
        assert found == {i: e for i, e in expected.items() if e[1]}


def test_a_long_text_of_one_word():
    items = tiling.Items([(7, "so " * 200), (8, "so " * 30 + "what is this")], 4)
    assert list(items.found_in("So, " * 100_000)) == [(0, 200, 1), (1, 30, 1)]
