"""Token ids of texts under a byte-pair vocabulary whose tokens never cross white space.

Each distinct word between white space is encoded once per task; a text's ids
are those of its words in order.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa

from impressa.llm.common import ragged_take

#: Words of Latin letters, with one mark behind them at most. Splitting, composing and lower-casing can't surprise here.
PLAIN = re.compile("([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
#: Ends a word in the merge table; no plain word has it.
END = "\x01"
#: The table starts anew beyond so many words; it only saves work.
MAX_WORDS = 600_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}


class WordTokens:
    """Encodes texts as the tokenizers library does with the given vocabulary file."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        content = json.loads(definition)
        self.special = [t["content"].encode() for t in content["added_tokens"]]
        self.merges = self._merge_table(content["model"])
        self.clear()

    def _merge_table(self, model: dict):
        """A faster encoder for plain words, if the vocabulary's numbers follow the order of its merges."""
        import tiktoken

        suffix, vocab = model.get("end_of_word_suffix"), model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = [vocab[a + b] for a, b in pairs]
        if not suffix or order != sorted(order):
            return None
        letters = _byte_letters()
        ranks = {}
        for token, number in vocab.items():
            stem = token.removesuffix(suffix)
            if all(c in letters for c in stem) and number <= order[-1]:
                ranks[bytes(letters[c] for c in stem) + (END.encode() if stem != token else b"")] = number
        # The mark needs a number of its own until it joins the letter before it.
        control = ranks.pop(END.encode(), None)
        ranks[END.encode()] = order[-1] + 1 if control is None else control
        self.ends = np.zeros(order[-1] + 2, bool)
        self.ends[[n for t, n in ranks.items() if t.endswith(END.encode())]] = True
        return tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def _by_library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[bytes]) -> None:
        """Encode new words and append them to the table."""
        plain, others = [], []
        for word in words:
            found = PLAIN.fullmatch(word.decode()) if self.merges else None
            if found:
                plain.append((word, found[1].lower(), found[2]))
            else:
                others.append(word)
        # A mark behind a word is a token of its own.
        ids = np.array(self.merges.encode_ordinary("".join(f"{w}{END}{m}{END}" if m else w + END for _, w, m in plain)), np.uint32) if plain else np.empty(0, np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1 if plain else np.empty(0, np.int64)
        ends = ends[np.cumsum([1 + bool(m) for *_, m in plain], dtype=np.int64) - 1] if plain else ends
        rest = self._by_library([w.decode() for w in others])
        lengths = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, rest), np.int64, len(rest))]).astype(np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + lengths.cumsum() - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids, *rest])
        self.index.update(zip([*(w for w, *_ in plain), *others], range(len(self.index), len(self.index) + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has. NULL has none."""
        if len(self.index) > MAX_WORDS:
            self.clear()
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        # Names of special tokens may run across what splits words; such texts go to the library whole.
        whole = {n: None for n, t in enumerate(raw) if any(s in t for s in self.special)}
        words = [[] if n in whole else t.split() for n, t in enumerate(raw)]
        self._add(list(set().union(*words) - self.index.keys()))
        codes = np.fromiter((self.index[w] for text in words for w in text), np.int64, sum(map(len, words)))
        counts = self.lengths[codes]
        ids = ragged_take(self.ids, self.starts[codes], counts)
        ends = np.concatenate([[0], counts.cumsum()])[np.cumsum([len(w) for w in words], dtype=np.int64)]
        sizes = np.diff(ends, prepend=0)
        if whole:
            parts = np.split(ids, ends[:-1])
            for n, found in zip(whole, self._by_library([raw[n].decode() for n in whole])):
                parts[n], sizes[n] = found, len(found)
            ids = np.concatenate(parts)
        return ids, sizes
