"""Per-feed state function of the streaming tip-change detector.

The function runs in Python workers.  It only needs pandas, and the module
registers itself to be shipped by value, so workers do not need this package
installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIP_OUTPUT = "poll_id long, feed string, polled_at timestamp_ntz, tip_height long"
TIP_STATE = "height long, polled_at_us long"


def tip_change_state(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit a feed's polls whose height differs from the last known one, and remember it.

    Polls of a micro-batch are taken in (polled_at, poll_id) order; failed
    polls (NULL height) and polls older than the remembered one are skipped.
    The state is ``(height, polled_at in microseconds)``.
    """
    feed = key[0]
    parts = [b for b in batches if len(b)]
    if not parts:
        yield pd.DataFrame(columns=["poll_id", "feed", "polled_at", "tip_height"])
        return
    pdf = pd.concat(parts, ignore_index=True)
    height, at_us = state.get if state.exists else (None, None)
    pdf = pdf[pdf["tip_height"].notna()].copy()
    pdf["_us"] = pdf["polled_at"].astype("datetime64[us]").astype("int64")
    pdf = pdf.sort_values(["_us", "poll_id"], kind="mergesort")
    out = []
    for poll_id, polled_at, tip, us in zip(pdf["poll_id"], pdf["polled_at"], pdf["tip_height"], pdf["_us"]):
        if at_us is not None and us < at_us:
            continue
        h = int(tip)
        if height is None or h != height:
            out.append((int(poll_id), feed, polled_at, h))
        height, at_us = h, int(us)
    if height is not None:
        state.update((height, at_us))
    yield pd.DataFrame(out, columns=["poll_id", "feed", "polled_at", "tip_height"])
