"""Metric rules on made-up scored labels, exact rounding, and binned AUC accuracy."""

import math
import random

import pytest
from impressa.operators import metrics as m

SCHEMA = "model_name string, y_true int, y_proba double"


def _scores(spark, labels, probs, name="m"):
    """Made-up scored labels for one model."""
    return spark.createDataFrame([(name, y, p) for y, p in zip(labels, probs)], SCHEMA)


def test_tied_example(spark):
    r = m.metrics_report(_scores(spark, [0, 0, 1, 1], [0.2, 0.5, 0.5, 0.9])).first()
    assert r.accuracy == 0.75 and r.precision == pytest.approx(2 / 3) and r.recall == 1.0 and r.f1 == 0.8
    assert r.roc_auc == 0.875 and round(r.log_loss, 6) == 0.4287


def test_perfect_scores(spark):
    r = m.metrics_report(_scores(spark, [0, 0, 1, 1], [0.01, 0.02, 0.98, 0.99])).first()
    assert (r.accuracy, r.precision, r.recall, r.f1, r.roc_auc) == (1.0, 1.0, 1.0, 1.0, 1.0)
    assert round(r.log_loss, 7) == 0.0151265


def test_no_predicted_click_and_single_class(spark):
    r = m.metrics_report(_scores(spark, [0, 1, 1], [0.1, 0.2, 0.3])).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    one = m.metrics_report(_scores(spark, [0, 0], [0.0, 1.0])).first()
    assert one.roc_auc is None and math.isfinite(one.log_loss)


def test_null_rows_are_skipped_and_counted(spark):
    df = spark.createDataFrame([("m", 1, 0.7), ("m", None, 0.1), ("m", 0, None), ("m", 2, 0.6)], SCHEMA)
    c = m.confusion_counts(df).first()
    assert (c.tp, c.fp, c.tn, c.fn, c.skipped) == (1, 1, 0, 0, 2)


def test_exact_auc_matches_pairwise_count(spark):
    rng = random.Random(0)
    labels = [rng.randint(0, 1) for _ in range(300)]
    probs = [round(rng.random(), 2) for _ in range(300)]
    pos = [p for y, p in zip(labels, probs) if y == 1]
    neg = [p for y, p in zip(labels, probs) if y != 1]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    got = m.roc_auc(_scores(spark, labels, probs)).first().roc_auc
    assert got == pytest.approx(want, abs=1e-12)


def test_binned_auc_close_to_exact(spark, data_root):
    from impressa.sources.tables import model_scores_in

    scores = model_scores_in(spark, f"{data_root}/sf0.01")
    exact = {r.model_name: r.roc_auc for r in m.roc_auc(scores).collect()}
    for r in m.binned_roc_auc(scores).collect():
        assert r.bins_used <= 1000
        assert abs(r.roc_auc - exact[r.model_name]) <= 0.005


def test_thresholds_in_one_pass(spark):
    rows = m.metrics_at_thresholds(_scores(spark, [0, 1, 1], [0.15, 0.25, 0.45]), thresholds=(0.2, 0.5)).collect()
    got = {r.threshold: (r.accuracy, r.recall) for r in rows}
    assert got == {0.2: (1.0, 1.0), 0.5: (pytest.approx(1 / 3), 0.0)}


def test_select_best_prefers_earliest_on_ties(spark):
    df = spark.createDataFrame([("a", 2, 0.6), ("b", 1, 0.6), ("c", 3, None)], "model_name string, position int, roc_auc double")
    best = [r.model_name for r in m.select_best(df).where("is_best").collect()]
    assert best == ["b"]


def test_binned_auc_with_concentrated_scores_and_rare_positives(spark):
    # Made-up scores squeezed into [0.1, 0.11] with 2% positives: bins must follow
    # each class's own distribution to stay within the error bound.
    rng = random.Random(11)
    rows = []
    for _ in range(20000):
        y = 1 if rng.random() < 0.02 else 0
        p = 0.1 + 0.01 * (rng.random() ** (0.7 if y else 1.0))
        rows.append(("m", y, round(p, 6)))
    df = spark.createDataFrame(rows, SCHEMA)
    exact = m.roc_auc(df).first().roc_auc
    binned = m.binned_roc_auc(df).first()
    assert binned.bins_used <= 1000
    assert abs(binned.roc_auc - exact) <= 0.005
