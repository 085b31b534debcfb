"""Quality scores: the risk's parts on made-up numbers, and documents held out from learning."""

import numpy as np
from pyspark.sql import functions as F

from nextblock.llm.webquality import estimate_prior, fit, least_error_cut, score_quality, text_statistics


def test_share_of_good_text_is_found_without_bad_examples():
    draw = np.random.default_rng(1)
    for prior in (0.3, 0.6, 0.9):
        web = np.concatenate([draw.normal(3, 1, int(5000 * prior)), draw.normal(-3, 1, int(5000 * (1 - prior)))])
        good = draw.normal(3, 1, 3000)
        assert abs(estimate_prior(good, web) - prior) < 0.05
        assert -2 < least_error_cut(good, web, prior) < 2


def test_a_model_separates_what_only_unlabelled_text_holds():
    draw = np.random.default_rng(2)
    good, bad = draw.normal(0, 1, (5000, 3)), draw.normal(0, 1, (1500, 3)) + [0, 6, 0]
    model = fit(good[:2000], np.concatenate([good[2000:4000], bad[:1000]]))
    assert (model.score(good[4000:]) >= 0.3).mean() > 0.95 and (model.score(bad[1000:]) >= 0.3).mean() < 0.1


def test_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scores = score_quality(docs, labels)
    seen = scores.join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in seen}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    labels = spark.createDataFrame([(1, 1), (1, None), (2, None)], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "Some text.", "x"), (1, "Some text.", "x"), (2, None, None), (3, "", "x"), (None, "word " * 200_000, "x")], schema)
    rows = score_quality(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert len({r.score for r in rows if r.doc_id in (2, 3)}) == 1
    assert score_quality(docs.limit(0), labels).count() == 0
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert all(map(np.isfinite, text_statistics("\ud800 \x00")))
