"""Global ranks and running totals without moving a table to one partition.

``Window.orderBy`` with no partitioning sorts the whole table in one task.
``count_beyond`` deals the rows to tasks by ranges of the ordering value
instead, ranks each range by its own window, and adds the totals of the ranges
before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressa.session import stored

_VALUE = "__rank_value"
_INDEX = "__rank_index"
_CODE = "__rank_code"

#: Rows that one task ranks, where the caller says how many there are.
ROWS_PER_RANGE = 500_000


def quantile_splits(
    df: DataFrame, value: Column, buckets: int, extra: Sequence[Column] = ()
) -> tuple[list[float], list]:
    """Sorted distinct approximate quantiles of ``value`` at steps of 1 / buckets.

    Also returns the values of any ``extra`` aggregate columns, computed in
    the same pass over ``df``.
    """
    pcts = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(value, pcts, 10 * buckets).alias("q"), *extra).first()
    qs = row[0] or []
    splits = sorted({float(q) for q in qs if q is not None and not math.isnan(q) and not math.isinf(q)})
    return splits, list(row[1:])


def bucket_code(df: DataFrame, value: Column, splits: list[float]) -> DataFrame:
    """Add an integer bucket code that increases with the value.

    Even codes are buckets holding exactly one of the split values; odd codes
    are the open ranges between them. NaN goes to the top code.
    """
    if not splits:
        splits = [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol=_VALUE,
        outputCol=_INDEX,
        handleInvalid="keep",
    )
    split_array = F.array(*[F.lit(s) for s in splits])
    with_index = bucketizer.transform(df.withColumn(_VALUE, value.cast("double")))
    idx = F.col(_INDEX).cast("int")
    on_split = F.coalesce(
        (idx >= 1) & (idx <= len(splits)) & (F.try_element_at(split_array, idx) == F.col(_VALUE)),
        F.lit(False),
    )
    code = idx * 2 + F.when(on_split, F.lit(0)).otherwise(F.lit(1))
    return with_index.withColumn(_CODE, F.when(F.col(_VALUE).isNotNull(), code)).drop(_INDEX)


def count_beyond(
    df: DataFrame,
    order: str | Sequence[str],
    *,
    weight: str | None = None,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    out: str = "beyond",
    rows: int = 0,
) -> DataFrame:
    """For each row, the total weight of rows in its partition that come strictly before it.

    The order is by the columns ``order``, descending by default: with weight 1,
    ``beyond`` is the number of rows with a greater value, so ``rank() - 1``
    without a global sort. Rows whose first order column is NULL get NULL and
    don't count.

    Rows are dealt to as many ranges as the session has shuffle partitions, or
    fewer. With the number of ``rows`` given, a large table gets more ranges
    instead, each a task of its own, so a task's memory doesn't grow with the
    table. One small row per range is summed up for the offsets. Equal rows share a range: count them first where one
    value may be a large share of the table.
    """
    keys, parts = ([order] if isinstance(order, str) else list(order)), list(partition_by)
    counted = F.lit(1) if weight is None else F.col(weight)
    directed = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    dealt = df.withColumn("__weight", F.when(F.col(keys[0]).isNotNull(), counted).otherwise(0))
    # Stored, since the number of a range must not change between the two readings.
    ranges = -(-rows // ROWS_PER_RANGE)
    is_large = ranges > df.sparkSession.sparkContext.defaultParallelism
    dealt = stored(dealt.repartitionByRange(*([ranges] if is_large else []), *parts, *directed).withColumn("__range", F.spark_partition_id()), "ranges")

    earlier = Window.partitionBy(*parts).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*parts, "__range").agg(F.sum("__weight").alias("__total"))
    offsets = totals.select(
        *[F.col(p).alias(f"__of_{p}") for p in parts], F.col("__range").alias("__of"), F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset")
    )
    within = F.sum("__weight").over(Window.partitionBy(*parts, "__range").orderBy(*directed))
    equal = F.sum("__weight").over(Window.partitionBy(*parts, "__range", *keys))
    same = F.col("__range") == F.col("__of")
    for p in parts:
        same &= F.col(p).eqNullSafe(F.col(f"__of_{p}"))
    beyond = F.when(F.col(keys[0]).isNotNull(), F.col("__offset") + F.col("__within"))
    if is_large:
        dealt = dealt.repartitionById(ranges, F.col("__range"))
    return dealt.withColumn("__within", within - equal).join(offsets, same).select(*df.columns, beyond.alias(out))
