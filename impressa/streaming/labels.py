"""Labels of scoring requests, kept current while requests and outcomes arrive in streams of their own.

Every micro-batch writes what it says about each request under its batch id
(overwriting on replay): when the request was first received, or whether its ad
was clicked. Both are an earliest or greatest value, so the label table doesn't
depend on order, batches, repeats or how late an outcome is, and no state grows
in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from impressa.plans.scoring import request_labels
from impressa.session import path_exists, scratch_dir
from impressa.streaming.sources import outcome_stream, request_stream, stream_location

REQUEST_LABELS_SQL = """
SELECT r.request_id, min(r.received_at) AS received_at, max(o.clicked) AS clicked
FROM score_requests r
LEFT JOIN (SELECT request_id, max(CASE WHEN clicked = 1 THEN 1 WHEN clicked IS NOT NULL THEN 0 END) AS clicked
           FROM request_outcomes GROUP BY request_id) o ON o.request_id = r.request_id
GROUP BY r.request_id
"""


def first_deliveries(requests: DataFrame) -> DataFrame:
    return requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))


def start_label_stream(stream: DataFrame, summarise, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append what ``summarise`` says of each micro-batch to ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """request_id, received_at (first delivery) and clicked (NULL if unknown) of every request so far."""
    parts = []
    for name, schema in (("requests", "request_id long, received_at timestamp_ntz"), ("outcomes", "request_id long, clicked int")):
        path = f"{folder}/{name}"
        parts.append(spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema))
    requests, outcomes = parts
    return first_deliveries(requests).join(request_labels(outcomes), "request_id", "left")


def start_label_streams(spark: SparkSession, requests_path: str, outcomes_path: str, folder: str, available_now: bool = False) -> list[StreamingQuery]:
    """Start both streams; their tables and checkpoints lie below ``folder``. Start again there to go on."""
    source, glob = stream_location(spark, requests_path)
    requests = start_label_stream(request_stream(spark, source, file_glob=glob), first_deliveries, f"{folder}/requests", f"{folder}/checkpoints/requests", available_now)
    source, glob = stream_location(spark, outcomes_path)
    outcomes = start_label_stream(outcome_stream(spark, source, file_glob=glob), request_labels, f"{folder}/outcomes", f"{folder}/checkpoints/outcomes", available_now)
    return [requests, outcomes]


def label_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams until they have caught up; return the label of every request."""
    folder, data = scratch_dir(spark, "stream-labels"), data_dir.rstrip("/")
    for query in start_label_streams(spark, f"{data}/score_requests.parquet", f"{data}/request_outcomes.parquet", folder, available_now=True):
        query.awaitTermination()
    return current_labels(spark, folder)
