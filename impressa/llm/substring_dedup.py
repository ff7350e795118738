"""Remove passages of words that already stand in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import read_table, slices, stored
from impressa.llm.repeats import Sequence, covered, flags, open_stretches, repeated_runs, repeated_windows, with_texts, with_versions, word_tokens


def _window_hashes(docs: DataFrame, open_runs: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, at, hash) of every window in the open runs."""

    def find(batches):
        for batch in batches:
            for row, (doc_id, version, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text")))):
                spans = open_stretches(batch, row)
                starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(spans.field("first").to_pylist(), spans.field("last").to_pylist())])
                tokens, _ = word_tokens([text.encode()])
                hashes = Sequence(tokens).stretch(starts, starts + window)
                ids, versions = (pa.array(np.full(len(starts), v, np.int64)) for v in (doc_id, version))
                yield pa.RecordBatch.from_arrays([ids, versions, pa.array(starts, pa.int32()), pa.array(hashes.view(np.int64))], ["doc_id", "version", "at", "hash"])

    return with_texts(docs, covered(open_runs), "inner").mapInArrow(find, "doc_id long, version long, at int, hash long")


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut every word that lies in ``window`` words which also start in a document with a smaller id.

    Returns doc_id, n_words, n_removed and ``text``: the words that stay,
    joined by single spaces. Repeats are judged on the texts as given, so the
    smallest id keeps a passage. NULL, empty and short texts lose nothing.
    Rows that repeat an id are versions of one document: each is cut by its own
    text, and none because of another. Other columns are ignored;
    rows with a NULL id are never cut.
    """
    docs = with_versions(docs)
    settled, open_runs = repeated_runs(docs, word_tokens, window, group=3, within=False)
    windows = stored(_window_hashes(docs, open_runs, window), "open-windows")
    spans = stored(settled.unionByName(repeated_windows(windows, within=False)), "repeated-passages")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, n_removed, texts = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    words = (text or "").encode().split()
                    gone = flags(len(words), open_stretches(part, row), window)
                    n_words.append(len(words))
                    n_removed.append(int(gone.sum()))
                    texts.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if n_removed[-1] else b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return with_texts(docs, covered(spans)).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, with a digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
