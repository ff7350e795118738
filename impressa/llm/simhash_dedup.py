"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A random code gives every fingerprint bit a vector of radius + 1 bits. For each
non-zero vector v, one table keeps the fingerprint bits whose vectors have an
odd inner product with v. Any ``radius`` bits leave some v orthogonal to all of
theirs, so two fingerprints that differ in at most these bits agree on all that
v's table keeps: every pair within the radius meets in some table.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import read_table, slices, stored
from impressa.llm.components import connected_components

#: Buckets up to this size are compared in memory; larger ones are dealt out again by more bits.
MAX_BUCKET = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote of the hashes of all word shingles, one vote per bit."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64, len(words) - k + 1)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part : part + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of each row; fp holds the 64 bits as a signed long."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                fps = np.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def covering_masks(radius: int, seed: int = 5) -> list[int]:
    """Bits that each table keeps, as signed 64-bit masks."""
    codes = np.random.default_rng(seed).integers(0, 1 << (radius + 1), 64, dtype=np.int64)
    masks = [np.packbits(np.bitwise_count(codes & v) % 2 == 1, bitorder="little").view(np.int64)[0] for v in range(1, 1 << (radius + 1))]
    return [int(m) for m in masks]


def star_links(fps: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect what lies within ``radius`` of each other, one per fingerprint at most."""
    a, b, left = [], [], fps.view(np.uint64)  # bits are counted in the absolute value of signed numbers
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = [root]
        while len(front) and len(left):
            hit = np.zeros(len(left), bool)
            for f in front:
                hit |= np.bitwise_count(left ^ f) <= radius
            front, left = left[hit], left[~hit]
            a += [int(root.view(np.int64))] * len(front)
            b += front.view(np.int64).tolist()
    return a, b


def _bucket_links(rows: DataFrame, radius: int) -> DataFrame:
    """Links within each bucket; rows of buckets too large to compare come back as they are.

    ``rows`` has key, free (bits on which the bucket may differ), fp.
    """

    def run(batches):
        # Rows arrive sorted by key. ``held`` keeps the rows of one bucket, up to the bound.
        key, free, held, large = None, np.int64(0), np.empty(0, np.int64), False
        out = lambda a, b, keys, frees: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, keys, frees)], ["a", "b", "key", "free"])
        for batch in batches:
            keys, frees, fps = (batch.column(c).to_numpy() for c in ("key", "free", "fp"))
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            a, b = [], []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if keys[start] != key:
                    if len(held) > 1:
                        x, y = star_links(held, radius)
                        a, b = a + x, b + y
                    key, free, held, large = keys[start], frees[start], np.empty(0, np.int64), False
                held = np.concatenate([held, fps[start:end]]) if len(held) else fps[start:end]
                if large or len(held) > MAX_BUCKET and int(free.view(np.uint64)).bit_count() > 12:
                    yield out([None] * len(held), held, [key] * len(held), [free] * len(held))
                    held, large = np.empty(0, np.int64), True
            yield out(a, b, [None] * len(a), [None] * len(a))
        if len(held) > 1:
            a, b = star_links(held, radius)
            yield out(a, b, [None] * len(a), [None] * len(a))

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, key long, free long")


def near_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) within ``radius`` bits.

    A bucket that holds too many fingerprints is dealt out again: its free bits
    are cut into radius + 1 parts, and a pair within the radius agrees on one of
    them. Fingerprints are distinct, so buckets run out of free bits in the end.
    """
    tables = F.explode(F.array(*[F.lit(m) for m in covering_masks(radius)])).alias("mask")
    rows = fps.select("fp", tables).select(F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"), F.bitwise_not("mask").alias("free"), "fp")
    links = None
    while True:
        found = stored(_bucket_links(rows, radius), "fingerprint-links")
        here = found.where("a is not null").select("a", "b")
        links = here if links is None else links.unionByName(here)
        large = found.where("a is null")
        if large.isEmpty():
            return links

        def parts(free: int) -> list[int]:
            bits = [i for i in range(64) if free >> i & 1]
            masks = (sum(1 << i for i in bits[p :: radius + 1]) for p in range(radius + 1))
            return [m - (1 << 64) if m >> 63 else m for m in masks]

        frees = [r.free for r in large.select("free").distinct().collect()]  # one per table and part, a small number
        dealt = found.sparkSession.createDataFrame([(f, p) for f in frees for p in parts(f)], "free long, part long")
        rows = large.select("key", "free", F.col("b").alias("fp")).join(F.broadcast(dealt), "free").select(
            F.xxhash64("key", "part", F.col("fp").bitwiseAND(F.col("part"))).alias("key"),
            F.col("free").bitwiseAND(F.bitwise_not("part")).alias("free"),
            "fp",
        )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) per row: groups of documents tied by fingerprints within ``max_bits``.

    ``component_id`` is the smallest id that can be reached over such ties.
    Texts shorter than a shingle are one shingle; NULL, empty and blank texts
    have fingerprint zero and are tied like any other. Rows may repeat; a NULL
    id is a member of its group but never names it unless all ids are NULL.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(named.join(ids, "root").select("fp", "component_id"), "fingerprint-components")
    return rows.join(components, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Ids should be unique: rows that repeat the id that stays all stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("extra_id")).distinct()
    return docs.join(stored(extra, "near-duplicates"), docs.doc_id.eqNullSafe(F.col("extra_id")), "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
