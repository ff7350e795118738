"""Running per-user engagement profiles over an impression stream.

A streaming aggregation keeps, per user, the sums behind every measure
(click-rate and session sums, counts, peak-hour count) and the set of ad
categories seen, in the state store of the checkpoint. Each micro-batch's
changed users are written under their batch id (overwriting on replay, so a
restart never counts a row twice); the current profile table is the latest
version of each user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from impressa.operators.cleaning import clean
from impressa.operators.features import add_row_features
from impressa.operators.profiles import PROFILE_COLUMNS
from impressa.session import path_exists, scratch_dir
from impressa.streaming.sources import impression_stream, stream_location


def running_profile_state(featured: DataFrame) -> DataFrame:
    """Per-user running sums and category set (a streaming-safe aggregation)."""
    return featured.groupBy("user_id").agg(
        F.sum("historical_ctr").alias("ctr_sum"),
        F.sum(F.col("clicked").cast("long")).alias("click_sum"),
        F.sum("session_length_sec").alias("session_sum"),
        F.count(F.lit(1)).alias("impression_count"),
        F.sum(F.col("is_peak_hour").cast("long")).alias("peak_sum"),
        F.collect_set("ad_category").alias("categories"),
    )


def profiles_from_state(state: DataFrame) -> DataFrame:
    """Profile measures from the running sums."""
    n = F.col("impression_count")
    return state.select(
        "user_id",
        (F.col("ctr_sum") / n).alias("avg_historical_ctr"),
        (F.col("click_sum") / n).alias("observed_ctr"),
        (F.col("session_sum") / n).alias("avg_session_length"),
        "impression_count",
        F.size("categories").cast("long").alias("distinct_categories_seen"),
        (F.col("peak_sum") / n).alias("peak_hour_ratio"),
    )


def start_profile_stream(
    spark: SparkSession,
    source_path: str,
    updates_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start keeping profiles current; changed users land in ``updates_path/batch_id=<n>``."""
    featured = add_row_features(clean(impression_stream(spark, source_path, max_files_per_trigger, file_glob)))
    state = running_profile_state(featured)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        profiles_from_state(batch).write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("user_id").agg(
        F.max_by(F.struct(*[c for c in PROFILE_COLUMNS if c != "user_id"]), F.col("batch_id")).alias("p"),
        F.max("batch_id").alias("batch_id"),
    )
    return latest.select("user_id", "p.*", "batch_id")


def current_profiles(spark: SparkSession, updates_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The latest profile of every user.

    Without a snapshot, every written batch is read. With one (see
    ``snapshot_profiles``), only batches newer than the snapshot are read
    (the batch_id folders are pruned) and merged over it.
    """
    updates = spark.read.parquet(updates_path)
    if snapshot_path is None:
        return _latest(updates).drop("batch_id")
    snapshot = spark.read.parquet(snapshot_path)
    last = snapshot.agg(F.max("batch_id")).first()[0]
    newer = updates if last is None else updates.where(F.col("batch_id") > F.lit(last))
    return _latest(snapshot.unionByName(newer.select(*snapshot.columns))).drop("batch_id")


def snapshot_profiles(spark: SparkSession, updates_path: str, snapshot_path: str, previous: str | None = None) -> int:
    """Write the current profiles, with the batch each came from, as a new snapshot table.

    ``previous`` is an earlier snapshot to start from. Returns the number of
    profiles written. Older batch folders stay in place; readers that pass
    the snapshot to ``current_profiles`` no longer scan them.
    """
    updates = spark.read.parquet(updates_path)
    if previous is None:
        versions = updates
    else:
        prior = spark.read.parquet(previous)
        last = prior.agg(F.max("batch_id")).first()[0]
        newer = updates if last is None else updates.where(F.col("batch_id") > F.lit(last))
        versions = prior.unionByName(newer.select(*prior.columns))
    latest = _latest(versions)
    latest.write.mode("overwrite").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path).count()


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile stream over the impressions log until caught up; return current profiles."""
    folder = scratch_dir(spark, "stream-profiles")
    source, file_glob = stream_location(spark, f"{data_dir.rstrip('/')}/impressions.parquet")
    query = start_profile_stream(
        spark,
        source,
        f"{folder}/updates",
        f"{folder}/checkpoint",
        available_now=True,
        file_glob=file_glob,
    )
    query.awaitTermination()
    if not path_exists(spark, f"{folder}/updates"):  # no micro-batch ran
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return current_profiles(spark, f"{folder}/updates")


PROFILE_SCHEMA = (
    "user_id bigint, avg_historical_ctr double, observed_ctr double, avg_session_length double, "
    "impression_count bigint, distinct_categories_seen bigint, peak_hour_ratio double"
)
