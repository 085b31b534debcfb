"""The flagship summary against a plain-Python reading of the landed lines."""

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from nextblock.plans.models import Feeds

KIND = "projected-block-transactions"


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(repr(v) if isinstance(v, float) else v)
        r = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except (InvalidOperation, ValueError):
        return None
    return r if -2**63 <= r < 2**63 else None


def as_float(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return f


def slot(t, i):
    return t[i] if isinstance(t, list) and i < len(t) else None


def brute_summary(path):
    df = pd.read_parquet(path)
    df = df[df.source_file.str.startswith("stream/")]
    best = {}
    for r in df.itertuples():
        text = bytes(r.line).decode("utf-8", "replace")
        if not text.strip():
            continue
        try:
            rec = json.loads(text)
        except ValueError:
            continue
        p = rec.get("payload") if isinstance(rec, dict) else None
        p = p.get(KIND) if isinstance(p, dict) else None
        p = p if isinstance(p, dict) else {}
        seq, idx = as_int(p.get("sequence")), as_int(p.get("index"))
        if seq is None:
            continue
        order = (r.loaded_at, r.source_file, r.line_no)
        if (seq, idx) not in best or order > best[(seq, idx)][0]:
            best[(seq, idx)] = (order, p.get("delta"))
    rows = []
    for (seq, _), ((loaded_at, _, _), delta) in best.items():
        if not isinstance(delta, dict):
            continue
        for kind in ("added", "changed", "removed"):
            arr = delta.get(kind)
            if not isinstance(arr, list):
                continue
            for t in arr:
                priced = kind != "removed"
                rows.append((seq, loaded_at, as_int(slot(t, 1)) if priced else None,
                             as_float(slot(t, 2)) if priced else None, as_int(slot(t, 3)) if priced else None,
                             as_float(slot(t, 4)) if priced else None, as_int(slot(t, 6)) if priced else None))
    f = pd.DataFrame(rows, columns=["sequence", "ingested_at", "fee", "vsize", "value", "fee_rate", "ts"])
    g = f.groupby("sequence")
    return pd.DataFrame({
        "last_seen_at": g.ingested_at.max(), "tx_count": g.size(),
        "total_fee": g.fee.sum(min_count=1), "total_vsize": g.vsize.sum(min_count=1),
        "total_value": g.value.sum(min_count=1), "avg_fee_rate": g.fee_rate.mean(),
        "first": g.ts.min(), "last": g.ts.max(),
    })


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = brute_summary(os.path.join(d, "landed_lines.parquet"))
    got = Feeds.from_folder(spark, d).summary.toPandas().set_index("sequence")
    assert set(got.index) == set(want.index)
    for seq, w in want.iterrows():
        g = got.loc[seq]
        assert g.tx_count == w.tx_count and pd.Timestamp(g.last_seen_at) == pd.Timestamp(w.last_seen_at)
        for a, b in [(g.total_fee, w.total_fee), (g.total_value, w.total_value),
                     (g.first_tx_unix_timestamp, w["first"]), (g.last_tx_unix_timestamp, w["last"])]:
            assert (pd.isna(a) and pd.isna(b)) or int(a) == int(b), seq
        for a, b in [(g.total_vsize, w.total_vsize), (g.avg_fee_rate, w.avg_fee_rate)]:
            assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), seq
