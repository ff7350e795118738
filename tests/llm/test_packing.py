"""Packing of tokenised documents: whole results on odd rows, and optimal packings of small sets."""

import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from impressa.llm.packing import complete_bins, default_tokenizer, pack_documents
from impressa.llm.word_tokens import WordTokens

# Made-up texts that a tokenizer may treat in unexpected ways.
TEXTS = [
    None, "", " \n\t", "it's, don't!a", "<|endoftext|>x a<|startoftext|>", "a<|END oftext|>", "É é á. ΑΣ Σ. İ ß ẞ \x1c!\x1c a\x85b \xa0 ﬁ Ａ",
    "hi...  there!? 12,345.6 x;y", "aaaa aaaaa\x01b \x01 c", "日本語、テスト。", "👍🏽👍 ok!", "x" * 3000, "Ünï-cödé…! “q”", "word " * 9000,
]


@pytest.fixture(scope="module")
def table():
    with open(default_tokenizer(), "rb") as f:
        return WordTokens(f.read())


def test_word_table_equals_the_library(table):
    ids, sizes = table.encode(pa.array(TEXTS))
    got = [part.tolist() for part in np.split(ids, sizes.cumsum()[:-1])]
    assert got == [e.ids for e in table.tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def fewest_bins(lengths, capacity):
    @cache
    def best(left, room):
        options = [best(left[:i] + left[i + 1 :], room - n) if n <= room else 1 + best(left[:i] + left[i + 1 :], capacity - n) for i, n in enumerate(left)]
        return min(options, default=0)

    return 1 + best(tuple(lengths), capacity)


def test_small_sets_are_packed_into_the_fewest_bins():
    draw = random.Random(5)
    for _ in range(150):
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 8))]
        bins = complete_bins(lengths, 20)
        assert sorted(n for b in bins for n in b) == sorted(lengths) and max(map(sum, bins)) <= 20
        assert len(bins) == fewest_bins(lengths, 20)


def test_every_piece_has_a_place(spark, table):
    # Repeated and missing ids, and a column named as one of the results.
    rows = [(None if i == 3 else i // 2, text, "x") for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(5)
    got = pack_documents(docs, default_tokenizer(), capacity=256).collect()
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*table.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(str(doc_id), n, a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for n, a in enumerate(range(0, len(ids), 256))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= -(-sum(r.length for r in got) // 256) + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []


def test_other_vocabularies_are_encoded_by_the_library_alone():
    with open(os.path.join(os.path.dirname(default_tokenizer()), "byte_bpe_50k.json"), "rb") as f:
        assert WordTokens(f.read()).merges is None
