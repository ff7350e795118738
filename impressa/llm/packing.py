"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces. Short pieces are packed by
bin completion: take the longest piece left, list the fillings of the room
beside it that no other filling dominates, and search over them, giving up a
branch when its empty places show that it can't beat the best packing known.
Best-fit decreasing supplies the first packing to beat.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from impressa.llm.common import read_table, slices, stored, task_number
from impressa.llm.word_tokens import WordTokens

#: Pieces packed together, and how many of the emptiest sequences are opened again for the next pieces.
GROUP, REOPENED = 4096, 32
#: Search steps per group beyond one straight descent, and fillings looked at per step.
EFFORT, FILLINGS = 400, 24
#: Open pieces that one task packs in the later rounds.
ROUND_ROWS = 50_000


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    rooms: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(length)
        if room > length:
            insort(rooms, (room - length, number))
    return bins


def _dominates(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    """Whether the members of ``b`` fit into places as large as those of ``a``, so that ``a`` is never worse."""
    rooms = list(a)
    for length in b:
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            return False
        rooms[at] -= length
    return True


def fillings(lengths: list[int], room: int, waste: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the ascending ``lengths``, fullest first.

    Those that leave more than ``waste`` empty are left out. One length that
    fits exactly dominates every other filling.
    """
    top = bisect_right(lengths, room)
    if not top:
        return [()] if room <= waste else []
    if lengths[top - 1] == room:
        return [(room,)]
    found: dict[tuple[int, ...], int] = {}
    least = lengths[0]
    # Each entry: members so far (descending), room left, end of the lengths still allowed.
    stack = [((), room, top)]
    exact = steps = 0
    while stack and exact < FILLINGS and steps < 40 * FILLINGS:
        members, left, end = stack.pop()
        steps += 1
        end = min(end, bisect_right(lengths, left))
        if not end or left < least:
            if left <= waste:
                found[members] = left
                exact += left == 0
            continue
        # The longest that fits comes last onto the stack, so it is tried first; beside it the next shorter ones.
        last, nexts = 0, []
        for at in range(end - 1, max(-1, end - 1 - FILLINGS), -1):
            if lengths[at] != last:
                last = lengths[at]
                nexts.append(((*members, last), left - last, at))
        place = bisect_left(lengths, left - lengths[end - 1], 0, end)
        if place < end - 1 and members == ():
            # A pair that fills the room exactly, if there is one for some longer member.
            nexts += [((a, left - a), 0, 0) for a in _halves(lengths, left, end)]
        stack.extend(reversed(nexts))
    best = sorted(found, key=lambda f: (found[f], len(f)))[:FILLINGS]
    return [f for i, f in enumerate(best) if not any(_dominates(g, f) for g in best[:i])]


def _halves(lengths: list[int], total: int, end: int) -> list[int]:
    """Longer members of the pairs of different places in ``lengths[:end]`` that add up to ``total``."""
    low, high, found = 0, end - 1, []
    while low < high and len(found) < 4:
        pair = lengths[low] + lengths[high]
        if pair == total:
            found.append(lengths[high])
        low, high = (low + 1, high) if pair < total else (low, high - 1) if pair > total else (low + 1, high - 1)
    return found


def complete_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (each at most ``capacity``) into few bins by branch and bound.

    The search ends when a packing reaches the lower bound, or after ``EFFORT``
    steps back; the best packing found until then counts.
    """
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    bound = -(-total // capacity)
    if len(best) <= bound:
        return best
    left = sorted(lengths)
    path: list[tuple[list[tuple[int, ...]], tuple[int, ...], int]] = []  # other fillings, bin, waste before it
    waste = back = 0
    while True:
        allowed = (len(best) - 1) * capacity - total - waste
        options: list[tuple[int, ...]] = []
        if left and allowed >= 0:
            longest = left.pop()
            options = [(longest, *f) for f in fillings(left, capacity - longest, allowed)]
            left.append(longest)
        elif not left and len(path) < len(best):
            best = [list(chosen) for _, chosen, _ in path]
            if len(best) <= bound:
                return best
        while not options:
            if not path or back == EFFORT:
                return best
            back += 1
            options, chosen, waste = path.pop()
            for length in chosen:
                insort(left, length)
        chosen, *others = options
        path.append((others, chosen, waste))
        for length in chosen:
            del left[bisect_left(left, length)]
        waste += capacity - sum(chosen)


class Packer:
    """Places a stream of pieces; holds at most about ``GROUP`` of them at a time."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: list[tuple] = []

    def place(self, members: list[tuple]) -> list[tuple]:
        """Rows (*piece, sequence id, offset) of one sequence; a piece ends with its length."""
        rows, offset = [], 0
        for piece in members:
            rows.append((*piece, self.next_id, offset))
            offset += piece[-1]
        self.next_id += 1
        return rows

    def add(self, pieces: list[tuple]) -> list[tuple]:
        rows = []
        for piece in pieces:
            if piece[-1] >= self.capacity:
                rows += self.place([piece])
            else:
                self.waiting.append(piece)
                if len(self.waiting) >= GROUP:
                    rows += self.pack(REOPENED)
        return rows

    def pack(self, reopened: int) -> list[tuple]:
        """Pack what waits; the members of the ``reopened`` emptiest sequences wait on."""
        by_length: dict[int, list[tuple]] = {}
        for piece in self.waiting:
            by_length.setdefault(piece[-1], []).append(piece)
        bins = sorted(complete_bins([p[-1] for p in self.waiting], self.capacity), key=sum)
        bins = [[by_length[length].pop() for length in b] for b in bins]
        # Pieces so long that nothing joined them may fill every open sequence; at least half the group must go.
        while reopened and sum(map(len, bins[:reopened])) > GROUP // 2:
            reopened -= 1
        self.waiting = [piece for b in bins[:reopened] for piece in b]
        return [row for b in bins[reopened:] for row in self.place(b)]


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 7
    types = [id_type, pa.int32(), *[pa.int64()] * 5]
    names = ["doc_id", "piece", "start", "ids_crc32", "length", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and ``end_id``; NULL and empty texts
    are that one id. Only documents longer than a sequence are cut. Returns one
    row per piece: doc_id, piece (from 0), start (tokens before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id, and its
    offset there. Rows that repeat an id or a text are packed like any other;
    NULL ids stay NULL; other columns are ignored; an empty table gives an empty
    result.

    Tasks pack what they read, without a shuffle. The emptiest sequences of each
    task are opened again and packed together in further rounds, until one task
    holds the rest, so that the number of tasks doesn't cost sequences.
    """
    with open(tokenizer_path, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    slim = docs.select("doc_id", "text")
    fields = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, piece int, start long, ids_crc32 long, length long, sequence_id long, offset long"

    def first_round(batches):
        table, packer = WordTokens(tokenizer.value), Packer(capacity, task_number(0))
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in slices(batch, "text"):
                ids, sizes = table.encode(part.column("text"))
                rows, at = [], 0
                for doc_id, size in zip(part.column("doc_id").to_pylist(), sizes.tolist()):
                    own = np.append(ids[at : at + size], np.uint32(end_id)).astype("<u4")
                    at += size
                    rows += packer.add(
                        [(doc_id, n, start, zlib.crc32(own[start : start + capacity]), min(capacity, len(own) - start)) for n, start in enumerate(range(0, len(own), capacity))]
                    )
                yield _batch(rows, id_type)
        if packer.waiting:
            yield _batch(packer.pack(REOPENED), id_type)
            yield _batch([(*piece, None, None) for piece in packer.waiting], id_type)

    placed = stored(slim.mapInArrow(first_round, fields), "packed")
    done = [placed.where("sequence_id IS NOT NULL")]
    level = 0
    while True:
        level += 1
        waiting = placed.where("sequence_id IS NULL")
        tasks = -(-waiting.count() // ROUND_ROWS)
        last = tasks <= 1

        def next_round(batches, level=level, last=last):
            packer, id_type = Packer(capacity, task_number(level)), None
            for batch in batches:
                id_type = batch.schema.field("doc_id").type
                columns = [batch.column(c).to_pylist() for c in ("doc_id", "piece", "start", "ids_crc32", "length")]
                yield _batch(packer.add(list(zip(*columns))), id_type)
            if packer.waiting:
                yield _batch(packer.pack(0 if last else REOPENED), id_type)
                yield _batch([(*piece, None, None) for piece in packer.waiting], id_type)

        placed = stored(waiting.coalesce(max(tasks, 1)).mapInArrow(next_round, fields), "packed")
        done.append(placed.where("sequence_id IS NOT NULL"))
        if last:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
