"""Cleaning reports: each cleaning rule alone and all of them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impressa.operators import cleaning
from impressa.plans.sql import CLEAN_IMPRESSIONS_SQL
from impressa.sources.tables import impressions_in

DROP_INCOMPLETE_SQL = """
SELECT * FROM impressions
WHERE user_id IS NOT NULL AND device_type IS NOT NULL AND hour_of_day IS NOT NULL
  AND day_of_week IS NOT NULL AND ad_category IS NOT NULL AND historical_ctr IS NOT NULL
  AND NOT isnan(historical_ctr) AND clicked IS NOT NULL
"""

VALID_HOURS_SQL = "SELECT * FROM impressions WHERE hour_of_day BETWEEN 0 AND 23"

VALID_CTR_SQL = (
    "SELECT * FROM impressions WHERE historical_ctr BETWEEN 0 AND 1 AND NOT isnan(historical_ctr)"
)

CAPPED_SESSION_SQL = """
SELECT * REPLACE (CASE WHEN session_length_sec IS NULL OR isnan(session_length_sec) THEN 5e3
                       ELSE least(session_length_sec, 5e3) END AS session_length_sec)
FROM impressions
"""

CLEAN_SQL = CLEAN_IMPRESSIONS_SQL


def drop_incomplete_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with every field the ETL requires present."""
    return cleaning.drop_incomplete(impressions_in(spark, data_dir))


def filter_valid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions whose hour of day lies in 0..23."""
    return cleaning.filter_valid_hours(impressions_in(spark, data_dir))


def filter_valid_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions whose historical click rate lies in [0, 1]."""
    return cleaning.filter_valid_ctr(impressions_in(spark, data_dir))


def cap_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression with its session length capped at 5000 s (missing -> 5000)."""
    return cleaning.cap_session_length(impressions_in(spark, data_dir))


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions after all of the ETL's cleaning rules."""
    return cleaning.clean(impressions_in(spark, data_dir))
