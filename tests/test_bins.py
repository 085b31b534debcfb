"""Histogram bins and labels against pandas.cut."""

import pandas as pd
import pytest

from nextblock.functions.bins import bin_edges, interval_labels
from nextblock.operators.dashboard import histogram


@pytest.mark.parametrize("values", [
    list(range(11)), [5, 5], [0, 0], [0.1, 0.25, 0.3, 7.77, 2.16, 11.68, 20.0], [98.75, 1500.25, 300.5, 720.0],
    [-3.5, 2.0, 2.0, 0.0],
])
def test_matches_pandas_cut(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = histogram(df, "v").collect()
    cut = pd.cut(pd.Series(values, dtype=float), bins=10)
    counts = cut.value_counts(sort=False)
    assert [r.tx_count for r in got] == list(counts.values)
    assert [r.label for r in got] == [str(i) for i in counts.index]


def test_edge_cases_of_the_rule():
    lo, hi, edges, shown = bin_edges(5.0, 5.0, 10)
    assert (lo, hi) == (4.995, 5.005) and shown[0] == lo
    lo, hi, edges, shown = bin_edges(0.0, 0.0, 10)
    assert (lo, hi) == (-0.001, 0.001)
    *_, shown = bin_edges(0.0, 10.0, 10)
    assert interval_labels(shown)[0] == "(-0.01, 1.0]"


def test_empty_input_gives_no_rows(spark):
    assert histogram(spark.createDataFrame([], "v double"), "v").count() == 0
