"""Click-model training jobs: split, encode, fit candidates, compare, save the winner.

``run_tree_training`` is the tree job's entry point: it persists one
stratified split for every candidate, fits the encoding on the training rows
only, fits each tree candidate in position order, evaluates all of them on
the same held-out rows and saves the winner (with its encoding, column lists
and name) next to, not inside, the metrics folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators import metrics as m
from impressa.operators.cleaning import clean
from impressa.operators.encoding import (
    encoded_columns,
    fit_network_encoding,
    fit_onehot_encoding,
    fit_tree_encoding,
)
from impressa.operators.features import add_row_features
from impressa.operators.forest import fit_forest, input_codes
from impressa.operators.split import stratified_split
from impressa.operators.trees import (
    assemble_model,
    click_label,
    load_model,
    model_exists,
    rows_per_input,
    save_model,
    splittable_inputs,
    tree_estimator,
)
from impressa.plans.sql import with_featured
from impressa.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from impressa.session import checkpoint_root, ensure_checkpoint_dir, file_states, path_exists, scratch_dir, table_path
from impressa.sources.tables import candidate_settings, impressions_in


# Featured training rows and, per categorical column, its sorted labels with NULL last.
_ENCODING_BASE_SQL = with_featured(""", rows AS (SELECT * FROM featured WHERE session_length_log IS NOT NULL),
labels AS (
  SELECT
    CASE WHEN bool_or(device_type IS NULL) THEN list_append(list_sort(list_distinct(list(device_type))), NULL)
         ELSE list_sort(list_distinct(list(device_type))) END AS l1,
    CASE WHEN bool_or(os_version IS NULL) THEN list_append(list_sort(list_distinct(list(os_version))), NULL)
         ELSE list_sort(list_distinct(list(os_version))) END AS l2,
    CASE WHEN bool_or(region IS NULL) THEN list_append(list_sort(list_distinct(list(region))), NULL)
         ELSE list_sort(list_distinct(list(region))) END AS l3,
    CASE WHEN bool_or(ad_category IS NULL) THEN list_append(list_sort(list_distinct(list(ad_category))), NULL)
         ELSE list_sort(list_distinct(list(ad_category))) END AS l4,
    CASE WHEN bool_or(content_type IS NULL) THEN list_append(list_sort(list_distinct(list(content_type))), NULL)
         ELSE list_sort(list_distinct(list(content_type))) END AS l5
  FROM rows),
blocks AS (
  SELECT rows.*,
    list_concat(
      list_transform(l1, lambda v: CASE WHEN v IS NOT DISTINCT FROM device_type THEN 1e0 ELSE 0e0 END),
      list_transform(l2, lambda v: CASE WHEN v IS NOT DISTINCT FROM os_version THEN 1e0 ELSE 0e0 END),
      list_transform(l3, lambda v: CASE WHEN v IS NOT DISTINCT FROM region THEN 1e0 ELSE 0e0 END),
      list_transform(l4, lambda v: CASE WHEN v IS NOT DISTINCT FROM ad_category THEN 1e0 ELSE 0e0 END),
      list_transform(l5, lambda v: CASE WHEN v IS NOT DISTINCT FROM content_type THEN 1e0 ELSE 0e0 END)) AS encoded
  FROM rows, labels)
""")

ONE_HOT_CATEGORIES_SQL = _ENCODING_BASE_SQL + "SELECT impression_id, encoded FROM blocks"

TREE_FEATURE_VECTORS_SQL = _ENCODING_BASE_SQL + """
SELECT impression_id,
       list_concat(encoded, [CAST(hour_of_day AS DOUBLE), CAST(day_of_week AS DOUBLE), historical_ctr,
                             session_length_log, CAST(is_peak_hour AS DOUBLE), CAST(is_weekend AS DOUBLE),
                             CAST(device_tier AS DOUBLE)]) AS features,
       clicked
FROM blocks
"""


def _standardized(col: str) -> str:
    return (
        f"(CAST({col} AS DOUBLE) - avg({col}) OVER ()) / "
        f"CASE WHEN coalesce(stddev_pop({col}) OVER (), 0) = 0 THEN 1e0 ELSE stddev_pop({col}) OVER () END"
    )


STANDARDIZED_NETWORK_INPUTS_SQL = _ENCODING_BASE_SQL + f"""
SELECT impression_id,
       list_concat(encoded, [{", ".join(_standardized(c) for c in NUMERIC_COLUMNS)}]) AS features,
       clicked
FROM blocks
"""


def training_rows(featured: DataFrame) -> DataFrame:
    """Featured rows usable by the classifiers: session_length_log must be present."""
    return featured.where(F.col("session_length_log").isNotNull())


def stored_training_rows(spark: SparkSession, features_path: str) -> DataFrame:
    """Training rows from the row features that the ETL stored; nothing is cleaned or derived again."""
    return training_rows(spark.read.parquet(features_path))


def split_sizes(split: DataFrame) -> dict[str, int]:
    """Rows per part of a split."""
    return dict(split.groupBy("split").count().collect())


def featured_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(add_row_features(clean(impressions_in(spark, data_dir))))


def persisted_split(
    spark: SparkSession, rows: DataFrame, folder: str, seed: int = 42, test_share: float = 0.2
) -> DataFrame:
    """Split once and store it, so every candidate trains and tests on the same rows."""
    split = stratified_split(rows, seed=seed, test_share=test_share)
    # The split moves no rows, so a table of few large files would leave most cores idle in every fit.
    cores = spark.sparkContext.defaultParallelism
    if split.rdd.getNumPartitions() < cores:
        split = split.repartition(cores)
    split.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


@dataclass
class TreeTrainingResult:
    metrics: DataFrame
    best_model: str
    model_path: str
    metrics_path: str
    model: PipelineModel


def _test_scores(model, test: DataFrame, name: str) -> DataFrame:
    scored = model.transform(test)
    return scored.select(
        F.lit(name).alias("model_name"),
        "impression_id",
        F.col("clicked").alias("y_true"),
        F.col("click_probability").alias("y_proba"),
    )


def train_tree_candidates(spark: SparkSession, split: DataFrame, candidates: list[dict]) -> tuple[dict, DataFrame]:
    """Fit every tree candidate on the training rows of a stored ``split``.

    Returns the fitted models by name, and the held-out scores of all candidates
    (model_name, impression_id, y_true, y_proba).
    """
    ensure_checkpoint_dir(spark)
    train = click_label(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    encoding = fit_tree_encoding(train)
    rows = encoding.transform(train)
    row_counts = rows_per_input(rows, encoding=encoding)
    # Single trees read the same vectors several times; keep them (recomputable
    # from the stored split if an executor is lost) for the duration of the fits.
    encoded_train = rows.select("features", "__label").persist(StorageLevel.MEMORY_AND_DISK)
    fitted, scores = {}, []
    try:
        for setting in candidates:
            name = setting["model_name"]
            inputs = splittable_inputs(setting, row_counts)
            estimator = tree_estimator(setting)
            if setting["family"] == "forest":
                regressor = fit_forest(rows, input_codes(encoding, inputs, rows), estimator, len(inputs.getIndices()))
            else:
                regressor = estimator.fit(inputs.transform(encoded_train))
            model = assemble_model(encoding, inputs, regressor, name)
            fitted[name] = model
            scores.append(_test_scores(model, test, name))
    finally:
        encoded_train.unpersist()
    all_scores = scores[0]
    for s in scores[1:]:
        all_scores = all_scores.unionByName(s)
    return fitted, all_scores


def run_tree_training(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    candidates: list[dict],
    seed: int = 42,
    test_share: float = 0.2,
    split: DataFrame | None = None,
) -> TreeTrainingResult:
    """Tree job entry point: the row features that the ETL stored at ``features_path`` to a saved winner under ``model_dir``.

    ``split`` may pass those rows already split, to compare with other models on the same ones.
    Writes ``model_dir/model`` (the winner), ``model_dir/metrics`` (one JSON
    record: best_model and every candidate's metrics) and
    ``model_dir/test_scores`` (held-out predictions of every candidate).
    """
    tree_candidates = [c for c in candidates if c.get("is_tree_candidate")]
    tree_candidates.sort(key=lambda c: c["position"])
    if split is None:
        split = persisted_split(spark, stored_training_rows(spark, features_path), f"{model_dir}/work/split", seed, test_share)
    fitted, scores = train_tree_candidates(spark, split, tree_candidates)
    scores.write.mode("overwrite").parquet(f"{model_dir}/test_scores")
    logged = spark.read.parquet(f"{model_dir}/test_scores")
    positions = spark.createDataFrame(
        [(c["model_name"], int(c["position"])) for c in tree_candidates], "model_name string, position int"
    )
    report = m.metrics_report(logged).join(F.broadcast(positions), "model_name")
    flagged = m.select_best(report).orderBy("position").collect()
    best = [r["model_name"] for r in flagged if r["is_best"]]
    if not best:
        raise ValueError("no tree candidate has a ROC-AUC; cannot pick a best model")
    winner = best[0]
    save_model(spark, fitted[winner], winner, f"{model_dir}/model")
    metrics_rows = [
        (r["model_name"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"], r["log_loss"], bool(r["is_best"]))
        for r in flagged
    ]
    metrics = spark.createDataFrame(
        metrics_rows,
        "model_name string, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, log_loss double, is_best boolean",
    )
    record = metrics.agg(
        F.lit(winner).alias("best_model"),
        F.collect_list(F.struct(*[c for c in metrics.columns if c != "is_best"])).alias("results"),
    )
    record.coalesce(1).write.mode("overwrite").json(f"{model_dir}/metrics")
    return TreeTrainingResult(metrics, winner, f"{model_dir}/model", f"{model_dir}/metrics", fitted[winner])


def learning_curve(
    spark: SparkSession,
    features_path: str,
    candidates: list[dict],
    test_shares: tuple[float, ...] = (0.2, 0.5, 0.8),
    seed: int = 42,
) -> DataFrame:
    """Held-out quality of every tree candidate at several test shares.

    Trains on the row features that the ETL stored at ``features_path``. A
    quality that still rises as the test share falls says that more training
    rows would help. Returns test_share, model_name, train_rows, test_rows,
    roc_auc and log_loss.
    """
    rows = stored_training_rows(spark, features_path)
    chosen = [c for c in candidates if c["is_tree_candidate"]]
    points = []
    for share in test_shares:
        work_dir = scratch_dir(spark, "learning-curve")
        split = persisted_split(spark, rows, f"{work_dir}/split", seed, share)
        _, scores = train_tree_candidates(spark, split, chosen)
        scores.write.parquet(f"{work_dir}/test_scores")
        sizes = split_sizes(split)
        names = spark.createDataFrame(
            [(share, c["model_name"], sizes.get("train", 0), sizes.get("test", 0)) for c in chosen],
            "test_share double, model_name string, train_rows long, test_rows long",
        )
        report = m.metrics_report(spark.read.parquet(f"{work_dir}/test_scores"))
        points.append(names.join(report.select("model_name", "roc_auc", "log_loss"), "model_name", "left").select(*names.columns, "roc_auc", "log_loss"))
    return reduce(DataFrame.unionByName, points)


# Bumped whenever stored models change shape, so older stores are not reused.
MODEL_STORE_VERSION = "6"


def _data_key(spark: SparkSession, data_dir: str) -> str:
    """Names the input files (path, size, time of change) and the candidate settings. Files are listed, not read."""
    settings = sorted(map(repr, candidate_settings(spark, data_dir)))
    files = file_states(spark, table_path(data_dir, "impressions"))
    return hashlib.sha1(repr((MODEL_STORE_VERSION, files, settings)).encode()).hexdigest()[:16]


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Where jobs store models of a data folder: new input files or settings have a new place."""
    return f"{checkpoint_root(spark)}/impressa/models/{_data_key(spark, data_dir)}"


def tree_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the tree job stores its model for a data folder."""
    return f"{models_root(spark, data_dir)}/trees"


def ensure_row_features(spark: SparkSession, data_dir: str) -> str:
    """Path of the row features of a data folder's impressions, stored first when they aren't."""
    path = f"{models_root(spark, data_dir)}/row_features"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        add_row_features(clean(impressions_in(spark, data_dir))).write.mode("overwrite").parquet(path)
    return path


def ensure_tree_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved best tree model for ``data_dir``, training it first when none is saved."""
    model_dir = tree_model_dir(spark, data_dir)
    if not model_exists(spark, f"{model_dir}/model"):
        run_tree_training(spark, ensure_row_features(spark, data_dir), model_dir, candidate_settings(spark, data_dir))
    return f"{model_dir}/model"


# ---------------------------------------------------------------- reports


def train_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tree job on the data folder: one metrics row per tree candidate with is_best."""
    result = run_tree_training(
        spark,
        ensure_row_features(spark, data_dir),
        tree_model_dir(spark, data_dir),
        candidate_settings(spark, data_dir),
    )
    return result.metrics


def candidate(spark: SparkSession, data_dir: str, name: str) -> dict:
    """Settings of the candidate called ``name``."""
    found = [c for c in candidate_settings(spark, data_dir) if c["model_name"] == name]
    if not found:
        raise ValueError(f"no candidate {name!r}")
    return found[0]


def _candidate_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = stored_training_rows(spark, ensure_row_features(spark, data_dir))
    split = persisted_split(spark, rows, scratch_dir(spark, f"train-{name}"))
    _, scores = train_tree_candidates(spark, split, [candidate(spark, data_dir, name)])
    return scores.select("impression_id", F.col("y_true").alias("clicked"), F.col("y_proba").alias("click_probability"))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out click probabilities of the decision-tree candidate."""
    return _candidate_scores(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out click probabilities of the random-forest candidate."""
    return _candidate_scores(spark, data_dir, "random_forest")


def tree_click_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned, featured impression scored by the saved best tree model."""
    model, _ = load_model(spark, ensure_tree_model(spark, data_dir))
    rows = featured_training_rows(spark, data_dir)
    return model.transform(rows).select("impression_id", "click_probability", "model_used")


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the best tree model as the tree job fitted it, and as it is loaded from where the job saved it.

    The loaded model must report the same name and column lists; both models score the same rows in one pass.
    """
    features = ensure_row_features(spark, data_dir)
    fitted = run_tree_training(spark, features, scratch_dir(spark, "roundtrip"), candidate_settings(spark, data_dir))
    model = fitted.model
    reloaded, meta = load_model(spark, fitted.model_path)
    expected = {"model_name": fitted.best_model, "categorical_cols": list(CATEGORICAL_COLUMNS), "numeric_cols": list(NUMERIC_COLUMNS)}
    if meta != expected:
        raise AssertionError(f"the loaded model's description differs: {meta} instead of {expected}")
    rows = stored_training_rows(spark, features)
    before = model.transform(rows).select(
        "impression_id", F.col("click_probability").alias("score_before"), *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS
    )
    return reloaded.transform(before).select(
        "impression_id", "score_before", F.col("click_probability").alias("score_after")
    )


def stratified_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """impression_id, clicked and 'train' / 'test' for every featured training row."""
    rows = featured_training_rows(spark, data_dir)
    return stratified_split(rows).select("impression_id", "clicked", "split")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks of the five categorical columns, categories learned from the rows."""
    rows = featured_training_rows(spark, data_dir)
    return encoded_columns(fit_onehot_encoding(rows), rows, ["impression_id"], "encoded", "encoded")


def tree_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree inputs: one-hot blocks then seven unscaled numerics."""
    rows = featured_training_rows(spark, data_dir)
    enc = fit_tree_encoding(rows)
    return enc.transform(rows).select("impression_id", vector_to_array(F.col("features")).alias("features"), "clicked")


def standardized_network_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network inputs: one-hot blocks then seven numerics standardized by population deviation."""
    rows = featured_training_rows(spark, data_dir)
    enc = fit_network_encoding(rows)
    return enc.transform(rows).select("impression_id", vector_to_array(F.col("features")).alias("features"), "clicked")
