"""Seeded, stratified train/test split with exact class quotas.

The test set has ceil(share * n) rows, divided among the strata (label
values) in proportion, the remainder going to the largest fractional parts.
Which rows are test is decided by a seeded hash of each row's values, so the
split does not depend on partitioning or row order, and identical rows are
interchangeable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.operators.ranking import count_beyond
from impressa.session import stored


def stratum_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per stratum: floor of the proportional share plus largest remainders."""
    n = sum(counts.values())
    n_test = math.ceil(test_share * n)
    exact = {k: test_share * c for k, c in counts.items()}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    remainder = n_test - sum(quotas.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), str(k)))
    for k in order[:remainder]:
        quotas[k] += 1
    return quotas


def _cuts(keys: DataFrame, label: str, quotas: dict) -> list[tuple]:
    """(stratum, bits dropped, last test value, copies): which row hashes of each stratum are test rows.

    Finds the quota-th smallest hash by its leading bits, a few more in each
    pass, over counts per value of those bits. ``copies`` is not zero where only
    so many of the rows with that very hash are test rows.
    """
    found, searched = [], {k: (None, q) for k, q in quotas.items() if q > 0}  # leading bits so far, rows still wanted
    before = 64
    for shift in (52, 40, 28, 16, 4, 0):
        inside = F.lit(False)
        for k, (bits, _) in searched.items():
            inside |= F.col(label).eqNullSafe(F.lit(k)) & (F.lit(True) if bits is None else F.shiftright("hash", before) == bits)
        counts = keys.where(inside).groupBy(label, F.shiftright("hash", shift).alias("bits")).count().orderBy("bits").collect()
        for k, (_, wanted) in list(searched.items()):
            for _, bits, n in (r for r in counts if r[0] == k):
                if wanted <= n:
                    if wanted == n or not shift:
                        found.append((k, shift, bits, wanted if wanted < n else 0))
                        del searched[k]
                    else:
                        searched[k] = (bits, wanted)
                    break
                wanted -= n
        if not searched:
            break
        before = shift
    return found


def stratified_split(
    df: DataFrame,
    label: str = "clicked",
    test_share: float = 0.2,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Add ``out`` = 'train' or 'test' to every row.

    The test rows of a stratum are those with the smallest seeded hashes of all
    their values, as many as its quota. Only the hashes are stored and counted
    to find where the quota ends; the rows themselves are neither shuffled nor
    sorted. Identical rows are interchangeable: if the quota ends among the
    copies of a row, any of them become test rows.
    """
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    keys = stored(df.select(label, row_hash.alias("hash")), "split-hashes")
    strata = {r[0]: int(r[1]) for r in keys.groupBy(label).count().collect()}
    if not strata:
        return df.withColumn(out, F.lit("train"))
    is_test, is_cut = F.lit(False), F.lit(False)
    cuts = _cuts(keys, label, stratum_quotas(strata, test_share))
    for k, shift, last, copies in cuts:
        own = F.col(label).eqNullSafe(F.lit(k))
        if copies:
            is_test |= own & (F.col("__hash") < last)
            is_cut |= own & (F.col("__hash") == last)
        else:
            is_test |= own & (F.shiftright("__hash", shift) <= last)
    hashed = df.withColumn("__hash", row_hash)
    parts = {True: "test", False: "train"}
    if not any(copies for *_, copies in cuts):
        return hashed.select(*df.columns, F.when(is_test, parts[True]).otherwise(parts[False]).alias(out))
    whole = hashed.where(~is_cut).select(*df.columns, F.when(is_test, parts[True]).otherwise(parts[False]).alias(out))
    quota = F.coalesce(*[F.when(F.col(label).eqNullSafe(F.lit(k)), copies) for k, _, _, copies in cuts])
    numbered = count_beyond(hashed.where(is_cut).withColumn("__copy", F.monotonically_increasing_id()), "__copy", partition_by=[label], descending=False, out="__before")
    return whole.unionByName(numbered.select(*df.columns, F.when(F.col("__before") < quota, parts[True]).otherwise(parts[False]).alias(out)))
