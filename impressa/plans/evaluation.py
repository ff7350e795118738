"""Evaluation reports over logged model predictions (the model_scores table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.numeric import round_half_even
from impressa.operators import metrics as m
from impressa.session import scratch_dir
from impressa.sources.tables import candidates_in, impressions_in, model_scores_in

# Usable rows and confusion counts per model at threshold 0.5.
_COUNTS_SQL = """
WITH usable AS (SELECT * FROM model_scores WHERE y_true IS NOT NULL AND y_proba IS NOT NULL),
counts AS (
  SELECT model_name,
         count(*) FILTER (WHERE y_proba >= 0.5 AND y_true = 1) AS tp,
         count(*) FILTER (WHERE y_proba >= 0.5 AND y_true <> 1) AS fp,
         count(*) FILTER (WHERE y_proba < 0.5 AND y_true <> 1) AS tn,
         count(*) FILTER (WHERE y_proba < 0.5 AND y_true = 1) AS fn
  FROM usable GROUP BY model_name)
"""

ACCURACY_BY_MODEL_SQL = _COUNTS_SQL + "SELECT model_name, (tp + tn) / (tp + fp + tn + fn) AS accuracy FROM counts"

PRECISION_BY_MODEL_SQL = _COUNTS_SQL + """
SELECT model_name, CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision FROM counts
"""

RECALL_BY_MODEL_SQL = _COUNTS_SQL + """
SELECT model_name, CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall FROM counts
"""

F1_BY_MODEL_SQL = _COUNTS_SQL + """
SELECT model_name, CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM counts
"""

CONFUSION_COUNTS_BY_MODEL_SQL = """
SELECT model_name,
       count(*) FILTER (WHERE ok AND y_proba >= 0.5 AND y_true = 1) AS tp,
       count(*) FILTER (WHERE ok AND y_proba >= 0.5 AND y_true <> 1) AS fp,
       count(*) FILTER (WHERE ok AND y_proba < 0.5 AND y_true <> 1) AS tn,
       count(*) FILTER (WHERE ok AND y_proba < 0.5 AND y_true = 1) AS fn,
       count(*) FILTER (WHERE NOT ok) AS skipped
FROM (SELECT *, y_true IS NOT NULL AND y_proba IS NOT NULL AS ok FROM model_scores)
GROUP BY model_name
"""

# Exact AUC: for each positive, negatives scored below it plus half the tied ones.
_AUC_SQL = """
, per_score AS (
  SELECT model_name, y_proba,
         sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN y_true = 1 THEN 0 ELSE 1 END) AS neg
  FROM usable GROUP BY model_name, y_proba),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY y_proba
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score),
auc AS (
  SELECT model_name,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2e0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM ranked GROUP BY model_name)
"""

ROC_AUC_BY_MODEL_SQL = _COUNTS_SQL + _AUC_SQL + "SELECT model_name, roc_auc FROM auc"

_LOSS_SQL = """
, loss AS (
  SELECT model_name,
         avg(CASE WHEN y_true = 1 THEN -ln(least(greatest(y_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                  ELSE -ln(1 - least(greatest(y_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) END) AS log_loss
  FROM usable GROUP BY model_name)
"""

LOG_LOSS_BY_MODEL_SQL = _COUNTS_SQL + _LOSS_SQL + "SELECT model_name, log_loss FROM loss"

MODEL_METRICS_REPORT_SQL = _COUNTS_SQL + _AUC_SQL + _LOSS_SQL + """
SELECT c.model_name,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       a.roc_auc, l.log_loss
FROM counts c JOIN auc a USING (model_name) JOIN loss l USING (model_name)
"""

SELECT_BEST_MODEL_SQL = _COUNTS_SQL + _AUC_SQL + _LOSS_SQL + """
, report AS (
  SELECT k.position, c.model_name,
         (tp + tn) / (tp + fp + tn + fn) AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
         a.roc_auc, l.log_loss
  FROM candidates k JOIN counts c ON c.model_name = k.model_name
  JOIN auc a ON a.model_name = k.model_name JOIN loss l ON l.model_name = k.model_name
  WHERE k.is_tree_candidate)
SELECT *, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, position) = 1 AND roc_auc IS NOT NULL AS is_best
FROM report
"""

METRICS_AT_THRESHOLDS_SQL = """
WITH usable AS (SELECT * FROM model_scores WHERE y_true IS NOT NULL AND y_proba IS NOT NULL),
t AS (SELECT unnest([0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0]) AS threshold),
counts AS (
  SELECT model_name, threshold,
         count(*) FILTER (WHERE y_proba >= threshold AND y_true = 1) AS tp,
         count(*) FILTER (WHERE y_proba >= threshold AND y_true <> 1) AS fp,
         count(*) FILTER (WHERE y_proba < threshold AND y_true <> 1) AS tn,
         count(*) FILTER (WHERE y_proba < threshold AND y_true = 1) AS fn
  FROM usable, t GROUP BY model_name, threshold)
SELECT model_name, threshold,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM counts
"""

THRESHOLD_PREDICTIONS_SQL = """
SELECT model_name, impression_id, y_true, y_proba, CAST(y_proba >= 0.5 AS INTEGER) AS predicted
FROM model_scores
"""

CALIBRATION_BY_MODEL_SQL = """
WITH usable AS (
  SELECT *, CAST(least(floor(y_proba * 20), 19) AS INTEGER) AS near FROM model_scores
  WHERE y_true IS NOT NULL AND y_proba BETWEEN 0 AND 1),
banded AS (
  SELECT *, CASE WHEN y_proba < near / 20e0 THEN near - 1
                 WHEN near < 19 AND y_proba >= (near + 1) / 20e0 THEN near + 1 ELSE near END AS band FROM usable)
SELECT model_name, band, count(*) AS scored, avg(y_proba) AS mean_predicted,
       avg(CASE WHEN y_true = 1 THEN 1e0 ELSE 0e0 END) AS observed_ctr
FROM banded GROUP BY model_name, band
"""


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.metrics_report(model_scores_in(spark, data_dir))


def _threshold_only(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    counts = m.confusion_counts(m.usable(model_scores_in(spark, data_dir)))
    return counts.select("model_name", m.threshold_metric_columns()[metric].alias(metric))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model's logged predictions at threshold 0.5."""
    return _threshold_only(spark, data_dir, "accuracy")


def precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-class precision of each model at threshold 0.5."""
    return _threshold_only(spark, data_dir, "precision")


def recall_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-class recall of each model at threshold 0.5."""
    return _threshold_only(spark, data_dir, "recall")


def f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-class F1 score of each model at threshold 0.5."""
    return _threshold_only(spark, data_dir, "f1")


def confusion_counts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn and skipped rows per model at threshold 0.5."""
    return m.confusion_counts(model_scores_in(spark, data_dir))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per model, ties counted half."""
    return m.roc_auc(model_scores_in(spark, data_dir))


def log_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss per model with clipped probabilities."""
    return m.log_loss(model_scores_in(spark, data_dir))


def binned_roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per model from at most 1000 score bins."""
    return m.binned_roc_auc(model_scores_in(spark, data_dir))


def metrics_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics per model at 0.1, 0.2, 0.3, 0.4 and 0.5."""
    return m.metrics_at_thresholds(model_scores_in(spark, data_dir))


def calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted against observed click rate per model in 20 score bands of equal width."""
    return m.calibration(model_scores_in(spark, data_dir), bands=20)


SLICE_DIMENSIONS = ("device_type", "os_version", "region", "ad_category", "content_type")

MODEL_METRICS_BY_SLICE_SQL = f"""
WITH latest AS (SELECT impression_id, max(logged_at) AS logged_at FROM impressions GROUP BY impression_id),
attributes AS (
  SELECT impression_id, {", ".join(f"min({d}) AS {d}" for d in SLICE_DIMENSIONS)}
  FROM impressions JOIN latest USING (impression_id, logged_at) GROUP BY impression_id),
joined AS (
  SELECT model_name, y_true = 1 AS clicked, y_proba, a.*
  FROM model_scores s LEFT JOIN attributes a ON s.impression_id = a.impression_id
  WHERE y_true IS NOT NULL AND y_proba IS NOT NULL),
sliced AS (
  {" UNION ALL ".join(f"SELECT model_name, '{d}' AS dimension, {d} AS value, clicked, y_proba FROM joined" for d in SLICE_DIMENSIONS)}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_name, dimension, value ORDER BY y_proba)
            + (count(*) OVER (PARTITION BY model_name, dimension, value, y_proba) - 1) / 2e0 AS middle_rank,
         least(greatest(y_proba, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS p
  FROM sliced)
SELECT model_name, dimension, value, count(*) AS scored, avg(y_proba) AS mean_predicted, avg(clicked::INT) AS observed_ctr,
       CASE WHEN bool_or(clicked) AND NOT bool_and(clicked)
            THEN (sum(middle_rank) FILTER (WHERE clicked) - count(*) FILTER (WHERE clicked) * (count(*) FILTER (WHERE clicked) + 1) / 2e0)
                 / (count(*) FILTER (WHERE clicked)::DOUBLE * count(*) FILTER (WHERE NOT clicked)) END AS roc_auc,
       avg(CASE WHEN clicked THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss
FROM ranked GROUP BY model_name, dimension, value
"""


def shown_to(log: DataFrame, dimensions: tuple[str, ...] = SLICE_DIMENSIONS) -> DataFrame:
    """What the log says last about each impression: per dimension, the smallest string logged at its latest time."""
    smallest = F.struct(*[F.min(d).alias(d) for d in dimensions]).alias("row")
    versions = log.groupBy("impression_id", "logged_at").agg(smallest)
    return versions.groupBy("impression_id").agg(F.max_by("row", "logged_at").alias("row")).select("impression_id", "row.*")


def model_metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which audiences and ads does each model fail?"""
    return m.metrics_by_slice(model_scores_in(spark, data_dir), shown_to(impressions_in(spark, data_dir)), "impression_id", SLICE_DIMENSIONS)


def threshold_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Logged probabilities turned into 0/1 click predictions."""
    df = model_scores_in(spark, data_dir)
    return df.select(
        "model_name", "impression_id", "y_true", "y_proba",
        m.predicted_click(F.col("y_proba"), threshold).alias("predicted"),
    )


def round_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged probabilities rounded to six decimals (exact binary value, ties to even)."""
    df = model_scores_in(spark, data_dir)
    return df.select("model_name", "impression_id", round_half_even(F.col("y_proba"), 6).alias("click_probability"))


def model_metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All six metrics per model, also written as JSON records to ``out_dir`` (a fresh folder if not given)."""
    path = out_dir or scratch_dir(spark, "metrics-report")
    report = _report(spark, data_dir)
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def select_best_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree candidates' metrics from logged predictions, flagging the held-out winner.

    Fails when no candidate has a ROC-AUC. Writes one JSON record
    holding best_model and every candidate's metrics to ``out_dir`` (a fresh
    folder if not given). Candidates without scores have NULL metrics.
    """
    candidates = candidates_in(spark, data_dir).where(F.col("is_tree_candidate")).select("model_name", "position")
    scores = model_scores_in(spark, data_dir).join(F.broadcast(candidates.select("model_name")), "model_name", "left_semi")
    report = candidates.join(m.metrics_report(scores), "model_name", "left")
    columns = ["position", "model_name", "accuracy", "precision", "recall", "f1", "roc_auc", "log_loss", "is_best"]
    # One row per candidate: small enough to compute once and keep.
    rows = m.select_best(report).select(*columns).collect()
    if not any(r["is_best"] for r in rows):
        raise ValueError("no tree candidate has a ROC-AUC; cannot pick a best model")
    flagged = spark.createDataFrame(
        rows,
        "position int, model_name string, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, log_loss double, is_best boolean",
    )
    record = flagged.agg(
        F.max(F.when(F.col("is_best"), F.col("model_name"))).alias("best_model"),
        F.collect_list(F.struct(*[c for c in flagged.columns if c != "is_best"])).alias("results"),
    )
    record.coalesce(1).write.mode("overwrite").json(out_dir or scratch_dir(spark, "best-model"))
    return flagged
