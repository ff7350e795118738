"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.common import stored


def _star(pairs: DataFrame, small: bool) -> DataFrame:
    """Tie each node's larger (or, if ``small``, smaller) neighbours to its smallest one.

    Minima combine before the shuffle, and the join back may split a node that
    has very many neighbours.
    """
    turned = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = pairs.where("b < a").unionByName(turned.where("b < a")) if small else pairs.unionByName(turned)
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = sides.join(least, "a")
    out = joined.select(F.col("b").alias("a"), F.col("root").alias("b")) if small else joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if small:
        out = out.unionByName(least.select("a", F.col("root").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node in ``pairs`` (a, b); the root is the component's smallest node.

    The number of steps grows with the logarithm of the component size, and
    each step's pairs are written to the shared checkpoint folder.
    """
    pairs = stored(pairs.where("a <> b").distinct(), "links")
    seen = None
    while True:
        pairs = stored(_star(_star(pairs, small=False), small=True), "links")
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
