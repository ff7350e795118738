"""Remove byte strings that already occur earlier in the corpus, with suffix arrays.

Only stretches that may hold a repeat and aren't plain copies of an earlier
stretch reach the suffix arrays. They are dealt to tasks by a shared anchor, so
equal strings meet, and each task sorts them in shards of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import read_table, slices, stored
from impressa.llm.repeats import (
    BYTE_VALUES,
    Sequence,
    byte_tokens,
    covered,
    flags,
    open_stretches,
    repeated_runs,
    repeated_windows,
    with_texts,
    with_versions,
)
from impressa.llm.suffix_array import common_prefixes, suffix_array

#: Bytes per suffix array.
SHARD_BYTES = 1 << 18
#: Anchors with more distinct contexts than this are compared by window hashes instead.
MAX_RIVALS = 20_000


def _pieces(docs: DataFrame, open_runs: DataFrame, window: int) -> DataFrame:
    """(anchor, rivals, doc_id, version, at, piece): the bytes of each open run."""

    def cut(batches):
        for batch in batches:
            columns = {c: [] for c in ("anchor", "rivals", "doc_id", "version", "at", "piece")}
            for row, (doc_id, version, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist())):
                for run in batch.column("runs")[row].as_py():
                    columns["anchor"].append(run["anchor"])
                    columns["rivals"].append(run["rivals"])
                    columns["doc_id"].append(doc_id)
                    columns["version"].append(version)
                    columns["at"].append(run["first"])
                    columns["piece"].append(text[run["first"] : run["last"] + window])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], list(columns))

    runs = covered(open_runs, "anchor", "rivals", name="runs")
    return with_texts(docs, runs, "inner").mapInArrow(cut, "anchor long, rivals long, doc_id long, version long, at int, piece binary")


class Shard:
    """Pieces in order of their place, and which of their windows an earlier piece or shard has."""

    def __init__(self, anchors: np.ndarray, pieces: list[bytes], window: int):
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        starts = lengths.cumsum() - lengths
        self.piece = np.repeat(np.arange(len(pieces)), lengths)
        self.offset = np.arange(len(data)) - starts[self.piece]
        self.whole = self.offset + window <= lengths[self.piece]
        order = suffix_array(data)
        shared = common_prefixes(data, order, starts)
        # Suffixes that share a whole window stand together; windows across two pieces don't count.
        string = np.empty(len(data), np.int64)
        string[order] = (shared < window).cumsum()
        places = np.flatnonzero(self.whole)
        first = np.zeros(len(data) + 1, np.int64)
        first[string[places[::-1]]] = places[::-1]  # the leftmost place is written last
        self.repeated = self.whole.copy()
        self.repeated[first[string[places]]] = False
        self.data, self.anchors = data, anchors

    def merge(self, anchor: int, seen: np.ndarray, window: int) -> np.ndarray:
        """Mark windows of ``anchor`` found by binary search among those of earlier shards; return all of them, sorted."""
        new = np.flatnonzero(self.whole & ~self.repeated & (self.anchors[self.piece] == anchor))
        hashes = Sequence(BYTE_VALUES[self.data]).stretch(new, new + window)
        if len(seen):
            self.repeated[new[seen[np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)] == hashes]] = True
        return np.union1d(seen, hashes)

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, first and last offset of each unbroken row of repeated windows."""
        hit = np.concatenate([[False], self.repeated, [False]])
        begins = np.concatenate([[True], self.offset == 0, [True]])
        first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | begins[1:-1]))
        last = np.flatnonzero(hit[1:-1] & (~hit[2:] | begins[2:]))
        return self.piece[first], self.offset[first], self.offset[last]


def _once(batches):
    """Sorted pieces without those that stand at the same place as the one before: they come from wholly equal rows."""
    before = None
    for batch in batches:
        if batch.num_rows:
            places = np.column_stack([batch.column(c).to_numpy() for c in ("anchor", "doc_id", "version", "at")])
            new = np.ones(len(places), bool)
            new[1:] = (places[1:] != places[:-1]).any(axis=1)
            new[0] = before is None or (places[0] != before).any()
            before = places[-1]
            yield batch if new.all() else batch.filter(pa.array(new))


def _sorted_repeats(pieces: DataFrame, window: int) -> DataFrame:
    """Repeated windows among the pieces, by one suffix array per shard and merging between shards."""

    def find(batches):
        anchor, seen = None, np.empty(0, np.uint64)  # the anchor that the last shard ended with

        def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal anchor, seen
            table = pa.Table.from_batches(rows)
            anchors = table.column("anchor").to_numpy()
            shard = Shard(anchors, table.column("piece").to_pylist(), window)
            if anchors[0] == anchor:
                seen = shard.merge(anchor, seen, window)
            if anchors[-1] != anchor:
                anchor = anchors[-1]
                seen = shard.merge(anchor, np.empty(0, np.uint64), window)
            piece, first, last = shard.spans()
            at = table.column("at").to_numpy()[piece]
            ids, versions = (pa.array(table.column(c).to_numpy()[piece]) for c in ("doc_id", "version"))
            return pa.RecordBatch.from_arrays([ids, versions, pa.array(at + first, pa.int32()), pa.array(at + last, pa.int32())], ["doc_id", "version", "first", "last"])

        held, size = [], 0
        for batch in _once(batches):
            for part in slices(batch, "piece", SHARD_BYTES):
                held.append(part)
                size += part.column("piece").nbytes
                if size >= SHARD_BYTES:
                    yield settle(held)
                    held, size = [], 0
        if held:
            yield settle(held)

    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "at")
    return dealt.select("anchor", "doc_id", "version", "at", "piece").mapInArrow(find, "doc_id long, version long, first int, last int")


def _piece_windows(pieces: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, at, hash) of every window of the pieces."""

    def find(batches):
        for batch in batches:
            for part in slices(batch, "piece"):
                tokens, bounds = byte_tokens(part.column("piece").to_pylist())
                counts = np.diff(bounds) - window + 1
                piece = np.repeat(np.arange(len(counts)), counts)
                offset = np.arange(len(piece)) - (counts.cumsum() - counts)[piece]
                start = bounds[piece] + offset
                hashes = Sequence(tokens).stretch(start, start + window)
                at = part.column("at").to_numpy()[piece] + offset
                ids, versions = (part.column(c).take(pa.array(piece)) for c in ("doc_id", "version"))
                yield pa.RecordBatch.from_arrays([ids, versions, pa.array(at, pa.int32()), pa.array(hashes.view(np.int64))], ["doc_id", "version", "at", "hash"])

    return pieces.select("doc_id", "version", "at", "piece").mapInArrow(find, "doc_id long, version long, at int, hash long")


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one. Strings are judged on the texts as given, and never cross documents.
    Returns doc_id, n_bytes, n_removed, n_spans (unbroken cuts) and ``kept``,
    the remaining bytes as binary, since a cut may split a character. NULL and
    empty texts have no bytes. Rows that repeat an id are versions of one
    document: a string that several have stays in one of them, and wholly equal
    rows are cut alike. Rows with a NULL id are never cut. Other columns are
    ignored.
    """
    docs = with_versions(docs)
    settled, open_runs = repeated_runs(docs, byte_tokens, window, group=24, within=True)
    pieces = stored(_pieces(docs, open_runs, window), "open-pieces")
    few, many = F.col("rivals") <= MAX_RIVALS, F.col("rivals") > MAX_RIVALS
    found = _sorted_repeats(pieces.where(few), window).unionByName(repeated_windows(_piece_windows(pieces.where(many), window), within=True))
    spans = stored(settled.unionByName(found), "repeated-bytes")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    text, cuts = text or b"", open_stretches(part, row)
                    if cuts is None:
                        out.append((len(text), 0, 0, text))
                        continue
                    gone = flags(len(text), cuts, window)
                    out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), types))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_texts(docs, covered(spans)).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, with a digest of what stays."""
    cut = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
