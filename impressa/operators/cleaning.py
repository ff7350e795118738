"""Cleaning rules of the impression ETL.

Each rule is one filter or one projection; ``clean`` applies all of them as a
single filter and a single projection, which Catalyst pushes into the scan.
Only the columns a rule reads need to exist, so partial tables (such as CSV
exports without some columns) clean the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.schema import REQUIRED_COLUMNS, SESSION_CAP_SEC


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def completeness_condition(df: DataFrame, required=REQUIRED_COLUMNS) -> Column:
    """True when every required column present in ``df`` is non-NULL (and not NaN for doubles)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for name in required:
        if name not in types:
            continue
        conds.append(F.col(name).isNotNull())
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            conds.append(~F.isnan(F.col(name)))
    return _all(conds)


def valid_hour_condition() -> Column:
    return F.col("hour_of_day").between(0, 23)


def valid_ctr_condition() -> Column:
    # NaN compares above every number in Spark, so it fails the upper bound.
    return F.col("historical_ctr").between(F.lit(0.0), F.lit(1.0))


def capped_session(col: Column, cap: float = SESSION_CAP_SEC) -> Column:
    """min(value, cap), with NULL and NaN becoming the cap; no lower bound."""
    return F.when(col.isNull() | F.isnan(col), F.lit(cap)).otherwise(F.least(col, F.lit(cap)))


def drop_incomplete(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing any required field; nothing else is checked."""
    return df.where(completeness_condition(df, required))


def filter_valid_hours(df: DataFrame) -> DataFrame:
    """Keep rows with 0 <= hour_of_day <= 23; a NULL hour is dropped."""
    return df.where(valid_hour_condition())


def filter_valid_ctr(df: DataFrame) -> DataFrame:
    """Keep rows with 0 <= historical_ctr <= 1; NULL and NaN are dropped."""
    return df.where(valid_ctr_condition())


def cap_session_length(df: DataFrame, cap: float = SESSION_CAP_SEC) -> DataFrame:
    """Cap session_length_sec at ``cap``, filling NULL and NaN with the cap.

    A table without the column gets it, filled with the cap, as the ETL does
    for exports that lack it.
    """
    if "session_length_sec" not in df.columns:
        return df.withColumn("session_length_sec", F.lit(cap))
    return df.withColumn("session_length_sec", capped_session(F.col("session_length_sec"), cap))


def clean(df: DataFrame, cap: float = SESSION_CAP_SEC) -> DataFrame:
    """All cleaning rules: complete rows, valid hour and click rate, capped session.

    day_of_week and clicked are not range-checked, category strings are kept
    as they are and nothing is deduplicated: the ETL's rules, no more.
    """
    cond = completeness_condition(df)
    if "hour_of_day" in df.columns:
        cond = cond & valid_hour_condition()
    if "historical_ctr" in df.columns:
        cond = cond & valid_ctr_condition()
    return cap_session_length(df.where(cond), cap)
