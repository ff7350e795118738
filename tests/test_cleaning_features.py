"""Cleaning rules and row features on small hand-made rows, including odd values."""

import math

import pytest
from pyspark.sql import functions as F

from impressa.operators.cleaning import cap_session_length, clean, drop_incomplete, filter_valid_ctr, filter_valid_hours
from impressa.operators.features import add_row_features, relabel, with_propensity

ETL_SCHEMA = (
    "user_id bigint, device_type string, hour_of_day int, day_of_week int, ad_category string, "
    "content_type string, historical_ctr double, session_length_sec double, clicked int"
)


def _impressions(spark, **changes):
    """A made-up impression, and one copy per changed column value."""
    base = dict(user_id=71, device_type="flagship_android", hour_of_day=19, day_of_week=5, ad_category="travel",
                content_type="story", historical_ctr=0.27, session_length_sec=812.0, clicked=0)
    rows = [base, *({**base, column: value} for column, values in changes.items() for value in values)]
    names = [f.split()[0] for f in ETL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ETL_SCHEMA)


def test_cleaning_drops_each_kind_of_bad_row_and_features_follow(spark):
    df = _impressions(spark, user_id=[None], hour_of_day=[24, -1, None], historical_ctr=[1.2, -0.1], session_length_sec=[7300.0])
    rows = add_row_features(clean(df)).orderBy("session_length_sec").collect()
    assert [r.session_length_sec for r in rows] == [812.0, 5000.0]
    assert [round(r.session_length_log, 9) for r in rows] == [round(math.log1p(x), 9) for x in (812.0, 5000.0)]
    assert {(r.is_weekend, r.device_tier) for r in rows} == {(1, 3)}


def test_bounds_are_kept_and_everything_else_dropped(spark):
    hours = spark.createDataFrame([(h,) for h in (-1, 0, 23, 24, None)], "hour_of_day int")
    assert sorted(r[0] for r in filter_valid_hours(hours).collect()) == [0, 23]
    ctrs = spark.createDataFrame([(c,) for c in (-0.01, 0.0, 1.0, 1.01, float("nan"), None)], "historical_ctr double")
    assert sorted(r[0] for r in filter_valid_ctr(ctrs).collect()) == [0.0, 1.0]


def test_required_fields_and_nan_ctr(spark):
    rows = _impressions(spark, historical_ctr=[float("nan")], session_length_sec=[None])
    assert drop_incomplete(rows).count() == 2


def test_flags_pass_null_through(spark):
    df = spark.createDataFrame([(None, None, None), (8, 5, "ios"), (7, 7, "ios")], "hour_of_day int, day_of_week int, device_type string")
    got = [(r.is_peak_hour, r.is_weekend) for r in add_row_features(df.withColumn("session_length_sec", F.lit(1.0))).collect()]
    assert got == [(None, None), (1, 1), (0, 0)]


def test_propensity_formula(spark):
    df = spark.createDataFrame(
        [(19, 5, "ios", "gaming", 0.1, 120.0, "lockscreen"), (3, 1, "iOS", "Gaming", 0.0, 9000.0, "video")],
        "hour_of_day int, day_of_week int, device_type string, ad_category string, historical_ctr double, "
        "session_length_sec double, content_type string",
    )
    got = [r.propensity for r in with_propensity(df).collect()]
    assert got[0] == pytest.approx(0.05 + 0.06 + 0.02 + 0.05 + 0.03 + 0.05 + 0.02 + 0.02)
    assert got[1] == pytest.approx(0.05 + 0.05)


def test_relabel_is_deterministic_and_near_propensity(spark, data_root):
    from impressa.sources.tables import impressions_in

    base = clean(impressions_in(spark, f"{data_root}/sf0.01"))
    a = relabel(base, seed=42).select("impression_id", "propensity", "clicked")
    b = relabel(base.repartition(7), seed=42).select("impression_id", "propensity", "clicked")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = relabel(base, seed=42).agg(F.avg("clicked"), F.avg("propensity"), F.count("*")).first()
    rate, p, n = stats
    assert abs(rate - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.002
