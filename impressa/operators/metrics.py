"""Exact evaluation of logged click probabilities, as grouped aggregates.

Every metric is computed per group (by default per model) from one scan:
confusion counts and log loss in a single hash aggregate, ROC-AUC from the
count of negatives ranked below each distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressa.operators.ranking import count_beyond
from impressa.schema import FLOAT64_EPS


def usable(scores: DataFrame, label: str = "y_true", score: str = "y_proba") -> DataFrame:
    """Rows with both a label and a score."""
    return scores.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def predicted_click(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is at least the threshold (a score equal to it is a click)."""
    return (score >= F.lit(threshold)).cast("int")


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(
    scores: DataFrame,
    group_by: Sequence[str] = ("model_name",),
    threshold: float = 0.5,
    label: str = "y_true",
    score: str = "y_proba",
) -> DataFrame:
    """tp, fp, tn, fn among usable rows and ``skipped`` rows missing a label or score.

    A positive is a row whose label equals 1; any other label is a negative.
    """
    ok = F.col(label).isNotNull() & F.col(score).isNotNull()
    pos = F.col(label) == 1
    pred = F.col(score) >= F.lit(threshold)
    return scores.groupBy(*group_by).agg(
        F.count_if(ok & pred & pos).alias("tp"),
        F.count_if(ok & pred & ~pos).alias("fp"),
        F.count_if(ok & ~pred & ~pos).alias("tn"),
        F.count_if(ok & ~pred & pos).alias("fn"),
        F.count_if(~ok).alias("skipped"),
    )


def threshold_metric_columns(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, Column]:
    """accuracy, precision, recall and f1 of the click class, each 0 when undefined."""
    tp_, fp_, tn_, fn_ = (F.col(c) for c in (tp, fp, tn, fn))
    n = tp_ + fp_ + tn_ + fn_
    return {
        "accuracy": _safe_ratio(tp_ + tn_, n),
        "precision": _safe_ratio(tp_, tp_ + fp_),
        "recall": _safe_ratio(tp_, tp_ + fn_),
        "f1": _safe_ratio(2 * tp_, 2 * tp_ + fp_ + fn_),
    }


def _log_loss_term(label: Column, score: Column) -> Column:
    p = F.least(F.greatest(score, F.lit(FLOAT64_EPS)), F.lit(1.0 - FLOAT64_EPS))
    return F.when(label == 1, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))


def threshold_and_loss(
    scores: DataFrame,
    group_by: Sequence[str] = ("model_name",),
    threshold: float = 0.5,
    label: str = "y_true",
    score: str = "y_proba",
) -> DataFrame:
    """Confusion counts and mean log loss per group over usable rows, in one aggregate."""
    rows = usable(scores, label, score)
    pos = F.col(label) == 1
    pred = F.col(score) >= F.lit(threshold)
    return rows.groupBy(*group_by).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
        F.avg(_log_loss_term(F.col(label), F.col(score))).alias("log_loss"),
    )


def log_loss(
    scores: DataFrame, group_by: Sequence[str] = ("model_name",), label="y_true", score="y_proba"
) -> DataFrame:
    """Mean binary cross-entropy (natural log) with scores clipped to [eps, 1 - eps]."""
    rows = usable(scores, label, score)
    return rows.groupBy(*group_by).agg(F.avg(_log_loss_term(F.col(label), F.col(score))).alias("log_loss"))


def _score_counts(scores: DataFrame, group_by, label, score) -> DataFrame:
    rows = usable(scores, label, score)
    pos = (F.col(label) == 1).cast("long")
    return rows.groupBy(*group_by, score).agg(
        F.sum(pos).alias("__pos"), F.sum(F.lit(1) - pos).alias("__neg")
    )


def roc_auc(
    scores: DataFrame,
    group_by: Sequence[str] = ("model_name",),
    label: str = "y_true",
    score: str = "y_proba",
) -> DataFrame:
    """Exact ROC-AUC per group: pairs ranked correctly count 1, tied pairs 1/2.

    Scores are first reduced to (group, score, positives, negatives); each
    distinct score then learns how many negatives rank strictly below it
    through running totals over ranges. NULL when a group lacks a class.
    """
    return _auc_from_ranked(_ranked_counts(scores, group_by, label, score), group_by)


def _ranked_counts(scores: DataFrame, group_by, label, score) -> DataFrame:
    counts = _score_counts(scores, group_by, label, score)
    return count_beyond(counts, score, weight="__neg", partition_by=group_by, descending=False, out="__neg_below")


def _auc_from_ranked(ranked: DataFrame, group_by, *extra: Column) -> DataFrame:
    """ROC-AUC per group from counts per score; ``extra`` aggregates are appended."""
    agg = ranked.groupBy(*group_by).agg(
        F.sum(F.col("__pos").cast("double") * (F.col("__neg_below").cast("double") + F.col("__neg") / 2.0)).alias("__num"),
        F.sum("__pos").alias("__p"),
        F.sum("__neg").alias("__n"),
        *extra,
    )
    return agg.select(
        *group_by,
        F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__num") / (F.col("__p").cast("double") * F.col("__n"))).alias(
            "roc_auc"
        ),
        *agg.columns[len(group_by) + 3 :],
    )


def binned_roc_auc(
    scores: DataFrame,
    group_by: Sequence[str] = ("model_name",),
    label: str = "y_true",
    score: str = "y_proba",
    max_thresholds: int = 1000,
) -> DataFrame:
    """ROC-AUC from at most ``max_thresholds`` score bins per group, without sorting rows.

    Bin edges are approximate quantiles of the positives' and of the
    negatives' scores, so no open bin holds more than about
    1 / (max_thresholds / 4) of either class; pairs inside one bin count as
    ties, which bounds the error by half that share. Scores equal to an edge
    form a bin of their own, so heavily tied scores are exact. One pass finds
    the edges and one counts, whatever the number of groups.
    Returns roc_auc and bins_used per group.
    """
    rows = usable(scores, label, score)
    per_class = max(2, (max_thresholds - 1) // 4)
    pcts = [i / per_class for i in range(1, per_class)]
    per_label = rows.groupBy(*group_by, (F.col(label) == 1).alias("__is_pos")).agg(F.percentile_approx(F.col(score), pcts, 40 * per_class).alias("__q"))
    edges = per_label.groupBy(*[F.col(c).alias(f"__e_{c}") for c in group_by]).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("__q")))).alias("__edges"))
    same_group = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__e_{c}")) for c in group_by])
    # Edges at or below the score, by halving steps; a step past the last edge compares with NULL.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range((2 * per_class).bit_length()))])
    at_or_below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get("__edges", n + step - 1) <= F.col(score), n + step).otherwise(n))
    binned = rows.join(edges, same_group).withColumn("__n", at_or_below)
    on_edge = F.coalesce(F.get("__edges", F.col("__n") - 1) == F.col(score), F.lit(False))
    pos = (F.col(label) == 1).cast("long")
    bins = binned.groupBy(*group_by, (2 * F.col("__n") - on_edge.cast("int")).alias("__bin")).agg(F.sum(pos).alias("__pos"), F.sum(1 - pos).alias("__neg"))
    below = Window.partitionBy(*group_by).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bins.withColumn("__neg_below", F.coalesce(F.sum("__neg").over(below), F.lit(0)))
    return _auc_from_ranked(ranked, group_by, F.count("*").cast("int").alias("bins_used"))


METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", "log_loss")


def metrics_report(
    scores: DataFrame,
    group_by: Sequence[str] = ("model_name",),
    threshold: float = 0.5,
    label: str = "y_true",
    score: str = "y_proba",
) -> DataFrame:
    """accuracy, precision, recall, f1, roc_auc and log_loss per group with a usable row.

    The scores are read once: clicks and other rows per group and distinct score give all six.
    """
    p, clicks, others = F.col(score), F.col("__pos"), F.col("__neg")
    clicked = p >= F.lit(threshold)
    loss = clicks * _log_loss_term(F.lit(1), p) + others * _log_loss_term(F.lit(0), p)
    none = F.lit(0)
    totals = [
        F.sum(F.when(clicked, clicks).otherwise(none)).alias("tp"),
        F.sum(F.when(clicked, others).otherwise(none)).alias("fp"),
        F.sum(F.when(clicked, none).otherwise(others)).alias("tn"),
        F.sum(F.when(clicked, none).otherwise(clicks)).alias("fn"),
        (F.sum(loss) / F.sum(clicks + others)).alias("log_loss"),
    ]
    report = _auc_from_ranked(_ranked_counts(scores, group_by, label, score), group_by, *totals)
    return report.withColumns(threshold_metric_columns()).select(*group_by, *METRIC_NAMES)


def metrics_by_slice(scores: DataFrame, attributes: DataFrame, key: str, dimensions: Sequence[str], group_by: Sequence[str] = ("model_name",)) -> DataFrame:
    """How well each group's scores fit within every value of every dimension.

    ``attributes`` has one row per ``key`` with the ``dimensions`` as columns;
    scores without one count under NULL. Returns the group, dimension, value,
    scored, mean_predicted, observed_ctr, roc_auc and log_loss.
    """
    slices = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    rows = usable(scores).join(attributes, key, "left").select(*group_by, "y_true", "y_proba", slices)
    groups = [*group_by, "dimension", "value"]
    p, clicks, others = F.col("y_proba"), F.col("__pos"), F.col("__neg")
    n = F.sum(clicks + others)
    totals = [
        n.alias("scored"),
        (F.sum(p * (clicks + others)) / n).alias("mean_predicted"),
        (F.sum(clicks) / n).alias("observed_ctr"),
        (F.sum(clicks * _log_loss_term(F.lit(1), p) + others * _log_loss_term(F.lit(0), p)) / n).alias("log_loss"),
    ]
    report = _auc_from_ranked(_ranked_counts(rows, groups, "y_true", "y_proba"), groups, *totals)
    return report.select(*groups, "scored", "mean_predicted", "observed_ctr", "roc_auc", "log_loss")


def metrics_at_thresholds(
    scores: DataFrame,
    thresholds: Sequence[float] = (0.1, 0.2, 0.3, 0.4, 0.5),
    group_by: Sequence[str] = ("model_name",),
    label: str = "y_true",
    score: str = "y_proba",
) -> DataFrame:
    """Threshold metrics at several thresholds from one aggregate (no join, no explode of rows)."""
    rows = usable(scores, label, score)
    pos = F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col(score) >= F.lit(float(t))
        aggs += [
            F.count_if(pred & pos).alias(f"tp_{i}"),
            F.count_if(pred & ~pos).alias(f"fp_{i}"),
            F.count_if(~pred & ~pos).alias(f"tn_{i}"),
            F.count_if(~pred & pos).alias(f"fn_{i}"),
        ]
    wide = rows.groupBy(*group_by).agg(*aggs)
    per_threshold = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp_{i}").alias("tp"),
                F.col(f"fp_{i}").alias("fp"),
                F.col(f"tn_{i}").alias("tn"),
                F.col(f"fn_{i}").alias("fn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = wide.select(*group_by, F.inline(per_threshold))
    return long.withColumns(threshold_metric_columns()).select(
        *group_by, "threshold", "accuracy", "precision", "recall", "f1"
    )


def select_best(report: DataFrame, position: str = "position", metric: str = "roc_auc") -> DataFrame:
    """Flag the best row: greatest metric, smallest position among equals; NULL never wins.

    The report holds one row per candidate (a handful), so the winner is
    found with a global window over that small table.
    """
    order = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(position).asc())
    return report.withColumn(
        "is_best", (F.row_number().over(order) == 1) & F.col(metric).isNotNull()
    )


def calibration(scores: DataFrame, bands: int = 20) -> DataFrame:
    """Rows, mean predicted and observed click rate per model and score band.

    A score belongs to the band k with k / bands <= score < (k + 1) / bands, and
    a score of 1 to the last one. Rows without a label or with a score outside
    [0, 1] are left out.
    """
    p = F.col("y_proba")
    near = F.floor(p * bands)
    # The product may round across an edge, so the edges themselves decide.
    band = F.when(p < near / F.lit(float(bands)), near - 1).when(p >= (near + 1) / F.lit(float(bands)), near + 1).otherwise(near)
    rows = scores.where(F.col("y_true").isNotNull() & p.between(0.0, 1.0))
    return rows.groupBy("model_name", F.least(band, F.lit(bands - 1)).cast("int").alias("band")).agg(
        F.count("*").alias("scored"), F.avg("y_proba").alias("mean_predicted"), F.avg(F.when(F.col("y_true") == 1, 1.0).otherwise(0.0)).alias("observed_ctr")
    )
