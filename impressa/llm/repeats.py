"""Find passages that occur twice, over sequences of words or bytes.

Every window of ``window`` tokens is named after the smallest hash among its
short token groups, its anchor. Neighbouring windows mostly share an anchor and
form a run, so a text has far fewer runs than windows. Equal windows have equal
anchors: a run whose anchor occurs nowhere else can't hold a repeat, and runs
with equal content are settled without looking at their windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.llm.common import slices, stored

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class Sequence:
    """Hashes of any stretch of a token sequence, from running sums."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        powers = np.full(n + 1, BASE, np.uint64)
        inverse = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = inverse.cumprod(dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), (tokens * powers.cumprod(dtype=np.uint64)[:n]).cumsum(dtype=np.uint64)])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def groups(self, size: int) -> np.ndarray:
        """Hash of the ``size`` tokens from each position on."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def joined_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and the bounds of each text."""
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def byte_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = joined_bytes(texts)
    return BYTE_VALUES[data], bounds


def word_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, whatever white space lies between; bounds count words."""
    data, bounds = joined_bytes([t + b" " for t in texts])
    inside = ~BLANK[data]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = change[::2], change[1::2]
    return Sequence(BYTE_VALUES[data]).stretch(starts, ends), np.searchsorted(starts, bounds)


def anchor_runs(tokens: np.ndarray, bounds: np.ndarray, window: int, group: int):
    """Runs of windows with one anchor: text number, anchor, content hash, first and last start within the text."""
    if len(tokens) < window:
        return (np.empty(0, np.int64),) * 5
    sequence = Sequence(tokens)
    hashes = sequence.groups(group)
    least, width, reach = hashes, 1, window - group + 1
    while width * 2 <= reach:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < reach:
        least = np.minimum(least[: -(reach - width)], least[reach - width :])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    whole = np.arange(len(least)) + window <= bounds[text + 1]
    # The leftmost smallest hash is the anchor, so a window that starts with it ends the run.
    edge = np.ones(len(least) + 1, bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]) | ~whole[1:] | ~whole[:-1]
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[whole[first]], last[whole[first]]
    at = bounds[text[first]]
    return text[first], least[first].view(np.int64), sequence.stretch(first, last + window).view(np.int64), first - at, last - at


def _encoded(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def with_versions(docs: DataFrame) -> DataFrame:
    """doc_id, version, text. Rows that share an id but not the text differ by ``version``.

    It is a hash of the text, so every later read of ``docs`` finds the same. In
    a table without repeated ids it stays 0, as hashes hardly compress and would
    go through every shuffle.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    unique = rows.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty()
    return rows.select("doc_id", (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("version"), "text")


def runs_of(docs: DataFrame, tokens: Callable, window: int, group: int) -> DataFrame:
    """Runs of all texts: doc_id, version, anchor, content, first, last.

    Rows with a NULL id have no place in the order of documents, so they have no runs.
    """

    def find(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, *columns = anchor_runs(*tokens(_encoded(part.column("text"))), window, group)
                ids, versions = (part.column(c).take(pa.array(text)) for c in ("doc_id", "version"))
                anchor, content, first, last = columns
                yield pa.RecordBatch.from_arrays([ids, versions, pa.array(anchor), pa.array(content), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["doc_id", "version", "anchor", "content", "first", "last"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(find, "doc_id long, version long, anchor long, content long, first int, last int")


def repeated_runs(docs: DataFrame, tokens: Callable, window: int, group: int, within: bool) -> tuple[DataFrame, DataFrame]:
    """Split the runs that may hold repeats into settled and open ones.

    ``docs`` comes from ``with_versions``.
    Settled: (doc_id, version, first, last), runs with an equal run earlier on; all
    their windows are repeats. Open: other runs whose anchor also names runs of
    other content (doc_id, version, anchor, first, last, rivals); some of their
    windows may be repeats. ``within`` counts earlier runs of the same document,
    and those of its versions with a smaller number.
    """
    place = F.struct("doc_id", "version", "first") if within else F.col("doc_id")
    runs = runs_of(docs, tokens, window, group)
    # Stored, so that the joins by anchor aren't tied to an aggregate's shuffle and may split a very common anchor.
    again = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    runs = stored(runs.join(again, "anchor", "left_semi"), "repeated-runs")
    heads = stored(runs.groupBy("anchor", "content").agg(F.min(place).alias("head")), "run-heads")
    later = place > F.col("head")
    rivals = stored(heads.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1"), "anchor-rivals")
    judged = runs.join(heads, ["anchor", "content"])
    return judged.where(later).select("doc_id", "version", "first", "last"), judged.where(~later).join(rivals, "anchor").select("doc_id", "version", "anchor", "first", "last", "rivals")


def repeated_windows(windows: DataFrame, within: bool) -> DataFrame:
    """(doc_id, version, first, last) of each window (doc_id, version, at, hash) that equals an earlier one.

    The earliest place of each hash is a minimum that combines before the
    shuffle, so a passage that stands in every document is no hot group.
    """
    place = F.struct("doc_id", "version", "at") if within else F.col("doc_id")
    heads = windows.groupBy("hash").agg(F.min(place).alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(heads, "hash").where(place > F.col("head")).select("doc_id", "version", F.col("at").alias("first"), F.col("at").alias("last"))


def covered(spans: DataFrame, *more: str, name: str = "spans") -> DataFrame:
    """All spans of each text in one array, for one cut of it; rows that are wholly equal share theirs."""
    return spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct(*more, "first", "last")).alias(name))


def with_texts(docs: DataFrame, per_text: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` and the columns of ``per_text``, merged at every size since both grow with the documents."""
    right = per_text.withColumnsRenamed({"doc_id": "span_id", "version": "span_version"}).hint("merge")
    same = (F.col("doc_id") == F.col("span_id")) & (F.col("version") == F.col("span_version"))
    return docs.join(right, same, how).drop("span_id", "span_version")


def flags(size: int, spans, window: int) -> np.ndarray:
    """Which of ``size`` tokens lie in a window that starts within one of the spans."""
    depth = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        first, last = spans.field("first").to_numpy(), spans.field("last").to_numpy()
        np.add.at(depth, first, 1)
        np.add.at(depth, np.minimum(last + window, size), -1)
    return depth.cumsum()[:size] > 0


def open_stretches(batch: pa.RecordBatch, row: int) -> pa.StructArray:
    value = batch.column("spans")[row]
    return value.values if value.is_valid else None
