"""Typed readers for the Parquet tables the jobs consume.

Every reader declares its schema, so no job pays for schema inference and a
column missing from the files reads as NULL instead of shifting types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impressa.schema import (
    CANDIDATE_SCHEMA,
    EXPORT_LINE_SCHEMA,
    IMPRESSION_SCHEMA,
    MODEL_SCORE_SCHEMA,
    SCORE_REQUEST_SCHEMA,
)
from impressa.session import table_path


def read_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Raw impressions (one row per ad shown) with the declared impression schema."""
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(path)


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Held-out predictions logged by models: model_name, impression_id, y_true, y_proba."""
    return spark.read.schema(MODEL_SCORE_SCHEMA).parquet(path)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scoring requests as delivered: request_id, sent_at, received_at, JSON body."""
    return spark.read.schema(SCORE_REQUEST_SCHEMA).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of impression CSV exports: export_file, line_no, line."""
    return spark.read.schema(EXPORT_LINE_SCHEMA).parquet(path)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """The candidate models that the training jobs compare, with their settings."""
    return spark.read.schema(CANDIDATE_SCHEMA).parquet(path)


def impressions_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_impressions(spark, table_path(data_dir, "impressions"))


def model_scores_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_scores(spark, table_path(data_dir, "model_scores"))


def score_requests_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_requests(spark, table_path(data_dir, "score_requests"))


def export_lines_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(data_dir, "impression_exports"))


def candidates_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_candidates(spark, table_path(data_dir, "candidates"))


def request_outcomes_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of scoring requests, one row per report; a click may be reported late."""
    return spark.read.schema("request_id long, clicked int").parquet(table_path(data_dir, "request_outcomes"))


def stored_segments_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of each user, as the segmentation job stored it."""
    return spark.read.schema("user_id long, segment int").parquet(table_path(data_dir, "stored_segments"))


def category_views_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine ad categories that users have seen, one row per view."""
    return spark.read.schema("user_id long, fine_category string").parquet(table_path(data_dir, "category_views"))


def candidate_settings(spark: SparkSession, data_dir: str) -> list[dict]:
    """The candidates table as a list of dicts in position order.

    The table holds one row per model the jobs compare (a handful), so it is
    read to the driver to configure estimators.
    """
    rows = candidates_in(spark, data_dir).orderBy("position").collect()
    return [r.asDict() for r in rows]
