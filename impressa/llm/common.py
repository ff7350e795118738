"""Shared pieces: table access, stored intermediate results, word patterns."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.session import scratch_dir, table_path

#: ASCII white space; every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts lineage, survives lost executors, and gives the optimizer the true
    size, so a later join broadcasts the table only when it is small.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a stored table of narrow rows in joins, if it has ``max_rows`` at most.

    Without the hint, the other side may be shuffled by the join's key before
    Spark notices how small this one is; a hot key then fills one task.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def words(text: Column) -> Column:
    """Words of a text in order; NULL counts as empty."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def unit_hash(*cols: Column, seed: int) -> Column:
    """A reproducible draw in [0, 1) from the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def slices(batch, text_col: str, max_chars: int = 1_000_000):
    """Cut an Arrow batch into runs of rows whose texts add up to about ``max_chars``.

    Bounds what a Python task holds at once, whatever the batch size; a longer
    text is a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(sizes.searchsorted(before + max_chars)))
        yield batch.slice(start, end - start)
        start = end


def task_number(level: int) -> int:
    """First of the numbers that a task may give out in round ``level`` of a job; no other task has them."""
    return level << 58 | TaskContext.get().partitionId() << 34


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start : start + length]``."""
    ends = lengths.cumsum()
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]
