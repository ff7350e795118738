"""SentencePiece encoding and decoding with a table of distinct chunks.

If no piece of the vocabulary runs across the start of a marked word, a text's
ids are the ids of its marked words in order. Each distinct marked word is then
segmented once, and the texts are put together from the table by position.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.llm.common import ragged_take, read_table, slices

MARK = "▁"
#: Spaces that begin a word, and the word.
CHUNK = re.compile(" +[^ ]*")
#: The table starts anew beyond so many chunks; it only saves work.
MAX_CHUNKS = 400_000


class ChunkTable:
    """Ids and decoded text of each distinct chunk seen so far in a task."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.splits = not any(MARK in piece.lstrip(MARK) for piece in pieces) and self._keeps_text()
        self.clear()

    def _keeps_text(self) -> bool:
        # A model that rewrites characters or drops spaces may look beyond a word.
        probe = "  Aﬁ Ａ b \n c  "
        return self.model.decode(self.model.encode(probe)) == probe

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.decoded: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def chunks(self, text: str) -> list[str]:
        if not text:
            return []
        # The model puts one space before every text, and reads the mark as a space.
        return CHUNK.findall(" " + text.replace(MARK, " ")) if self.splits else [" " + text]

    def add(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.index]
        if not new:
            return
        ids = self.model.encode([c[1:] for c in new], num_threads=1)
        # A chunk that is one lone space encodes as no text would; its id is that of the mark.
        ids = [i if c != " " else [self.model.piece_to_id(MARK)] for c, i in zip(new, ids)]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.decoded += [" " + d for d in self.model.decode(ids)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.concatenate([self.starts, len(self.ids) + lengths.cumsum() - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter((x for i in ids for x in i), np.int32, int(lengths.sum()))])

    def run(self, texts: list[str | None]) -> tuple[pa.Array, list[str]]:
        """Ids and decoded text of each text."""
        if len(self.index) > MAX_CHUNKS:
            self.clear()
        chunks = [self.chunks(t or "") for t in texts]
        self.add(set().union(*chunks))
        codes = [np.fromiter(map(self.index.__getitem__, c), np.int64, len(c)) for c in chunks]
        flat = np.concatenate(codes) if codes else np.empty(0, np.int64)
        ids = ragged_take(self.ids, self.starts[flat], self.lengths[flat])
        sizes = [int(self.lengths[c].sum()) for c in codes]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        decoded = ["".join(map(self.decoded.__getitem__, c.tolist()))[1:] for c in codes]
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), decoded


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Append ``ids`` (array<int>) and ``decoded`` (the text those ids give back).

    Equals the library's ``encode`` without begin and end ids, and its
    ``decode``. NULL and empty texts have no ids and decode to an empty text.
    Columns called ids or decoded are replaced; all rows stay, repeated ones too.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop("ids", "decoded")
    names = kept.columns

    def encode(batches):
        table = ChunkTable(model.value)
        for batch in batches:
            for part in slices(batch, text_col):
                ids, decoded = table.run(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, ids, pa.array(decoded, pa.string())], [*names, "ids", "decoded"])

    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return kept.mapInArrow(encode, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), default_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
