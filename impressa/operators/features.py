"""Row features appended to cleaned impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions.features import click_propensity, row_feature_columns
from impressa.functions.numeric import standard_normal_from_hash, uniform_from_hash
from impressa.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, TARGET_COLUMN


def add_row_features(df: DataFrame) -> DataFrame:
    """Append is_peak_hour, is_weekend, device_tier and session_length_log, keeping every column."""
    return df.withColumns(row_feature_columns())


def model_inputs(df: DataFrame) -> DataFrame:
    """Project featured rows to the classifier inputs and target, in their fixed order."""
    return df.select(*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, TARGET_COLUMN)


def with_propensity(df: DataFrame, out: str = "propensity") -> DataFrame:
    """Append the rule-based click propensity (before noise)."""
    return df.withColumn(
        out,
        click_propensity(
            F.col("hour_of_day"),
            F.col("day_of_week"),
            F.col("device_type"),
            F.col("ad_category"),
            F.col("historical_ctr"),
            F.col("session_length_sec"),
            F.col("content_type"),
        ),
    )


def relabel(
    df: DataFrame,
    seed: int = 42,
    noise_sd: float = 0.02,
    low: float = 0.005,
    high: float = 0.95,
) -> DataFrame:
    """Draw fresh click labels from the propensity plus seeded normal noise.

    q = clip(propensity + N(0, noise_sd), low, high); clicked = 1 when a
    uniform draw is strictly below q. Draws are hashed from the seed and the
    row's own values, so they do not depend on partitioning, and equal rows
    get equal labels.
    """
    featured = with_propensity(df)
    row = [F.col(c) for c in df.columns]
    noise = standard_normal_from_hash(seed, "noise", *row)
    q = F.least(F.greatest(F.col("propensity") + F.lit(noise_sd) * noise, F.lit(low)), F.lit(high))
    u = uniform_from_hash(seed, "label", *row)
    return featured.withColumn("clicked", (u < q).cast("int"))
