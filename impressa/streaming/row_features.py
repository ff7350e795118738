"""Continuous cleaning and featuring of impression logs into an append-only table.

Each row is handled alone (no state, window or watermark), so late rows are
treated like any other. The file sink and the checkpoint together make the
output exactly-once: after a stop and restart, no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from impressa.operators.cleaning import clean
from impressa.operators.features import add_row_features
from impressa.session import path_exists, scratch_dir
from impressa.schema import IMPRESSION_SCHEMA
from impressa.streaming.sources import impression_stream, stream_location


def start_row_feature_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start appending featured clean rows of new impression files to ``output_path``."""
    featured = add_row_features(clean(impression_stream(spark, source_path, max_files_per_trigger, file_glob)))
    writer = featured.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output_path)


def stream_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row-feature stream over the impressions log until caught up; return the table."""
    folder = scratch_dir(spark, "stream-row-features")
    source, file_glob = stream_location(spark, f"{data_dir.rstrip('/')}/impressions.parquet")
    query = start_row_feature_stream(
        spark,
        source,
        f"{folder}/table",
        f"{folder}/checkpoint",
        available_now=True,
        file_glob=file_glob,
    )
    query.awaitTermination()
    if not path_exists(spark, f"{folder}/table"):  # no micro-batch ran: the table is empty
        return add_row_features(clean(spark.createDataFrame([], IMPRESSION_SCHEMA)))
    return spark.read.parquet(f"{folder}/table")
