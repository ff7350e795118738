"""Scoring-request reports: validation with quarantine, and typed request features."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from impressa.operators.requests import rejected_requests, request_features as features_of, validate_requests
from impressa.session import scratch_dir
from impressa.sources.tables import score_requests_in

# Per-field checks in DuckDB's JSON functions.
_PARSED_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS body
  FROM score_requests),
o AS (
  SELECT request_id, received_at, coalesce(json_type(body) = 'OBJECT', false) AS is_obj,
         CASE WHEN coalesce(json_type(body) = 'OBJECT', false) THEN body END AS body
  FROM r),
t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(body, '$.device_type') END AS t1,
    CASE WHEN is_obj THEN json_type(body, '$.os_version') END AS t2,
    CASE WHEN is_obj THEN json_type(body, '$.region') END AS t3,
    CASE WHEN is_obj THEN json_type(body, '$.ad_category') END AS t4,
    CASE WHEN is_obj THEN json_type(body, '$.content_type') END AS t5,
    CASE WHEN is_obj THEN json_type(body, '$.hour_of_day') END AS t6,
    CASE WHEN is_obj THEN json_type(body, '$.day_of_week') END AS t7,
    CASE WHEN is_obj THEN json_type(body, '$.historical_ctr') END AS t8,
    CASE WHEN is_obj THEN json_type(body, '$.session_length_sec') END AS t9
  FROM o),
v AS (
  SELECT *,
    CASE WHEN t1 = 'VARCHAR' THEN json_extract_string(body, '$.device_type') END AS device_type,
    CASE WHEN t2 = 'VARCHAR' THEN json_extract_string(body, '$.os_version') END AS os_version,
    CASE WHEN t3 = 'VARCHAR' THEN json_extract_string(body, '$.region') END AS region,
    CASE WHEN t4 = 'VARCHAR' THEN json_extract_string(body, '$.ad_category') END AS ad_category,
    CASE WHEN t5 = 'VARCHAR' THEN json_extract_string(body, '$.content_type') END AS content_type,
    CASE WHEN t6 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(body, '$.hour_of_day') AS DOUBLE)
         WHEN t6 = 'VARCHAR' AND regexp_matches(trim(json_extract_string(body, '$.hour_of_day')), '^[+-]?[0-9]+$')
           THEN TRY_CAST(trim(json_extract_string(body, '$.hour_of_day')) AS DOUBLE) END AS h,
    CASE WHEN t7 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(body, '$.day_of_week') AS DOUBLE)
         WHEN t7 = 'VARCHAR' AND regexp_matches(trim(json_extract_string(body, '$.day_of_week')), '^[+-]?[0-9]+$')
           THEN TRY_CAST(trim(json_extract_string(body, '$.day_of_week')) AS DOUBLE) END AS d,
    CASE WHEN t8 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(body, '$.historical_ctr') AS DOUBLE)
         WHEN t8 = 'VARCHAR' AND (regexp_matches(trim(json_extract_string(body, '$.historical_ctr')), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                  OR lower(trim(json_extract_string(body, '$.historical_ctr'))) IN ('nan', '+nan', '-nan', 'inf', '+inf', 'infinity', '+infinity', '-inf', '-infinity'))
           THEN TRY_CAST(trim(json_extract_string(body, '$.historical_ctr')) AS DOUBLE) END AS c,
    CASE WHEN t9 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(body, '$.session_length_sec') AS DOUBLE)
         WHEN t9 = 'VARCHAR' AND (regexp_matches(trim(json_extract_string(body, '$.session_length_sec')), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                  OR lower(trim(json_extract_string(body, '$.session_length_sec'))) IN ('nan', '+nan', '-nan', 'inf', '+inf', 'infinity', '+infinity', '-inf', '-infinity'))
           THEN TRY_CAST(trim(json_extract_string(body, '$.session_length_sec')) AS DOUBLE) END AS s
  FROM t),
checked AS (
  SELECT *,
    CASE WHEN h = floor(h) AND h BETWEEN 0 AND 23 THEN CAST(h AS INTEGER) END AS hour_of_day,
    CASE WHEN d = floor(d) AND d BETWEEN 0 AND 6 THEN CAST(d AS INTEGER) END AS day_of_week,
    CASE WHEN c BETWEEN 0 AND 1 AND NOT isnan(c) THEN c END AS historical_ctr,
    CASE WHEN s >= 0 AND NOT isnan(s) THEN s END AS session_length_sec
  FROM v),
parsed AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN ['body']
         ELSE list_filter([
           CASE WHEN device_type IS NULL THEN 'device_type' END,
           CASE WHEN os_version IS NULL THEN 'os_version' END,
           CASE WHEN region IS NULL THEN 'region' END,
           CASE WHEN ad_category IS NULL THEN 'ad_category' END,
           CASE WHEN content_type IS NULL THEN 'content_type' END,
           CASE WHEN hour_of_day IS NULL THEN 'hour_of_day' END,
           CASE WHEN day_of_week IS NULL THEN 'day_of_week' END,
           CASE WHEN historical_ctr IS NULL THEN 'historical_ctr' END,
           CASE WHEN session_length_sec IS NULL THEN 'session_length_sec' END], lambda x: x IS NOT NULL) END AS errors
  FROM checked)
"""

VALIDATE_SCORE_REQUESTS_SQL = _PARSED_REQUESTS_SQL + """
SELECT request_id, received_at, len(errors) = 0 AS accepted, errors FROM parsed
"""

REQUEST_FEATURES_SQL = _PARSED_REQUESTS_SQL + """
SELECT request_id, received_at, device_type, os_version, region, ad_category, content_type,
       hour_of_day, day_of_week, historical_ctr, session_length_sec,
       CAST(hour_of_day IN (8, 9, 18, 19, 20, 21) AS INTEGER) AS is_peak_hour,
       CAST(day_of_week IN (5, 6) AS INTEGER) AS is_weekend,
       CASE WHEN device_type IN ('flagship_android', 'ios') THEN 3
            WHEN device_type = 'mid_android' THEN 2 ELSE 1 END AS device_tier,
       ln(1 + session_length_sec) AS session_length_log
FROM parsed WHERE len(errors) = 0
"""


def validate_score_requests(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every delivery flagged accepted or rejected with its failing fields.

    Rejected deliveries, with their raw body, are written to a quarantine
    table (``quarantine_dir``, or a fresh folder under the checkpoint folder).
    """
    folder = scratch_dir(spark, "validation")
    validated = validate_requests(score_requests_in(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Bodies are parsed once: both outputs are written from the kept rows.
        rejected_requests(validated).write.mode("overwrite").parquet(quarantine_dir or f"{folder}/quarantine")
        validated.select("request_id", "received_at", "accepted", "errors").write.mode("overwrite").parquet(
            f"{folder}/flags"
        )
    finally:
        validated.unpersist()
    return spark.read.parquet(f"{folder}/flags")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests as typed model-input rows with row features (session not capped)."""
    return features_of(validate_requests(score_requests_in(spark, data_dir)))
