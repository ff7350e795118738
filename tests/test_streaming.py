"""Streams equal their batch jobs, and a restart neither loses nor repeats rows."""

import shutil

from impressa.operators.cleaning import clean
from impressa.operators.features import add_row_features
from impressa.sources.tables import impressions_in
from impressa.streaming.profiles import current_profiles, snapshot_profiles, start_profile_stream
from impressa.streaming.row_features import start_row_feature_stream


def _split_log(spark, data_root, folder):
    df = impressions_in(spark, f"{data_root}/sf0.001").orderBy("logged_at")
    first, second = df.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{folder}/part1")
    second.write.parquet(f"{folder}/part2")
    return df


def test_row_feature_stream_survives_restart(spark, data_root, tmp_path):
    staging = str(tmp_path / "staging")
    src = str(tmp_path / "src")
    df = _split_log(spark, data_root, staging)
    shutil.copytree(f"{staging}/part1", src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_row_feature_stream(spark, src, out, ckpt, available_now=True).awaitTermination()
    for f in (tmp_path / "staging" / "part2").glob("*.parquet"):
        shutil.copy(f, f"{src}/more-{f.name}")
    start_row_feature_stream(spark, src, out, ckpt, available_now=True).awaitTermination()
    start_row_feature_stream(spark, src, out, ckpt, available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    want = add_row_features(clean(df))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_profile_stream_survives_restart(spark, data_root, tmp_path):
    from impressa.operators.profiles import build_user_profiles

    staging = str(tmp_path / "staging")
    src = str(tmp_path / "src")
    df = _split_log(spark, data_root, staging)
    shutil.copytree(f"{staging}/part1", src)
    updates, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    start_profile_stream(spark, src, updates, ckpt, available_now=True).awaitTermination()
    snapshot = str(tmp_path / "snapshot")
    snapshot_profiles(spark, updates, snapshot)
    for f in (tmp_path / "staging" / "part2").glob("*.parquet"):
        shutil.copy(f, f"{src}/more-{f.name}")
    start_profile_stream(spark, src, updates, ckpt, available_now=True).awaitTermination()
    got = {r.user_id: r for r in current_profiles(spark, updates).collect()}
    merged = {r.user_id: r for r in current_profiles(spark, updates, snapshot).collect()}
    assert merged == got
    want = {r.user_id: r for r in build_user_profiles(add_row_features(clean(df))).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.impression_count == w.impression_count
        assert g.distinct_categories_seen == w.distinct_categories_seen
        assert abs(g.avg_session_length - w.avg_session_length) <= 1e-9 * max(1.0, abs(w.avg_session_length))


def test_labels_survive_restart_and_late_clicks(spark, tmp_path):
    """Made-up requests and outcomes: one outcome comes before its request, one click long after a 0."""
    from impressa.streaming.labels import current_labels, start_label_streams

    def arrive(part, requests, outcomes):
        rows = spark.createDataFrame([(i, None, at, "{}") for i, at in requests], "request_id long, sent_at string, received_at string, body string")
        rows.selectExpr("request_id", "cast(sent_at as timestamp_ntz) sent_at", "cast(received_at as timestamp_ntz) received_at", "body").coalesce(1).write.mode("append").parquet(f"{tmp_path}/requests")
        spark.createDataFrame(outcomes, "request_id long, clicked int").coalesce(1).write.mode("append").parquet(f"{tmp_path}/outcomes")
        for query in start_label_streams(spark, f"{tmp_path}/requests", f"{tmp_path}/outcomes", f"{tmp_path}/labels", available_now=True):
            query.awaitTermination()
        return {r.request_id: (r.received_at.day, r.clicked) for r in current_labels(spark, f"{tmp_path}/labels").collect()}

    first = arrive(1, [(1, "2026-03-05"), (2, "2026-03-05"), (1, "2026-03-06")], [(1, 0), (3, 1), (9, 1), (2, None)])
    assert first == {1: (5, 0), 2: (5, None)}
    assert arrive(2, [(3, "2026-03-07"), (2, "2026-03-04")], [(1, 1), (3, 0), (1, 0)]) == {1: (5, 1), 2: (4, None), 3: (7, 1)}
