"""Prefix tree of conversations: which beginnings are shared, by how many, and what sharing them saves.

Each distinct conversation is a path of turn digests. Sorted paths are cut into
shards, and a shard's part of the tree is written as balanced parentheses: where
a node closes delimits its subtree, so leaves, members and savings are
differences of running totals. Nodes on a shard's first and last path, its
spines, may go on in the neighbouring shards. They are left open, and the
spines of all shards are merged the same way until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.common import WORD, ragged_take, stored, task_number
from impressa.llm.parentheses import Parentheses

#: Turns per shard, about, and paths at least.
SHARD_TURNS, SHARD_PATHS = 250_000, 16
#: Conversation ids that are packed into one row for the digests of a node's ids.
IDS_PER_ROW = 1024
NOBODY = np.iinfo(np.int64).max


@dataclass
class Paths:
    """Paths in order, with what is known of each node on them. Arrays have one entry per path and depth, from 0 on.

    ``members``, ``leaves``, ``saved`` and ``children`` count what hangs at a
    node besides the nodes on the paths; ``least`` is the smallest id below it.
    """

    turns: np.ndarray  # of each path
    digests: np.ndarray  # 16 bytes per turn, as two numbers
    words: np.ndarray
    members: np.ndarray
    least: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray
    children: np.ndarray
    ends: np.ndarray  # digest of the ids that end here, or None
    names: np.ndarray  # digest of the path to here, or None where it was not needed yet

    def shared_turns(self) -> np.ndarray:
        """How many turns each path has in common with the one before; -1 for the first."""
        both = np.minimum(self.turns[1:], self.turns[:-1])
        starts = self.turns.cumsum() - self.turns
        differ = np.flatnonzero((ragged_take(self.digests, starts[1:], both) != ragged_take(self.digests, starts[:-1], both)).any(1))
        begin = both.cumsum() - both
        first = np.append(differ, both.sum())[np.searchsorted(differ, begin)]
        return np.append(-1, np.minimum(first - begin, both))


def _range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of ``values[start:end]`` for each pair."""
    width, out, reach = 1, np.empty(len(start), np.int64), end - start
    while len(start):
        now = (reach >= width) & (reach < 2 * width)
        out[now] = np.minimum(values[start[now]], values[end[now] - width])
        if len(values) <= width:
            return out
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return out


def merge_shard(paths: Paths, whole: bool) -> tuple[dict[str, np.ndarray], Paths | None]:
    """Nodes that are complete, and the shard's spines with what hangs at them.

    With ``whole`` there are no neighbours, so every node is complete.
    """
    sizes = paths.turns + 1
    path = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(path)) - np.repeat(sizes.cumsum() - sizes, sizes)
    first_seen = np.flatnonzero(depth > paths.shared_turns()[path])
    depths, nodes = depth[first_seen], len(first_seen)
    # The node at some depth of a path is the latest one that began there.
    key = depths * len(sizes) + path[first_seen]
    order = key.argsort()
    node = order[np.searchsorted(key[order], depth * len(sizes) + path, "right") - 1]
    parent = np.where(depths > 0, node[first_seen - 1], 0)
    child = np.flatnonzero(depths > 0)

    def gathered(values: np.ndarray) -> np.ndarray:
        out = np.zeros(nodes, np.int64)
        np.add.at(out, node, values)
        return out

    open_ = np.zeros(nodes, bool)
    if not whole:
        open_[node[(path == 0) | (path == len(sizes) - 1)]] = True
    children = gathered(paths.children)
    np.add.at(children, parent[child[~open_[child]]], 1)

    tree = Parentheses(depths)
    close = tree.find_close()
    start = np.arange(nodes)
    end = start + (close - tree.opens + 1) // 2

    def below(values: np.ndarray) -> np.ndarray:
        totals = np.append(0, values.cumsum())
        return totals[end] - totals[start]

    leaf = np.zeros(len(tree.bits), np.int64)
    leaf[tree.opens] = tree.leaf_pairs() & (children == 0) & ~open_
    rank = leaf.cumsum()
    members = below(gathered(paths.members))
    leaves = rank[close] - rank[tree.opens] + leaf[tree.opens] + below(gathered(paths.leaves))
    words = paths.words[first_seen]
    saved = below(gathered(paths.saved) + np.where(open_, 0, (members - 1) * words))
    least = np.full(nodes, NOBODY)
    np.minimum.at(least, node, paths.least)
    least = _range_minima(least, start, end)
    ends, names = np.full(nodes, None), paths.names[first_seen]
    known = np.flatnonzero([e is not None for e in paths.ends])
    ends[node[known]] = paths.ends[known]

    if whole:
        spines = None
    else:
        inner = child[open_[child]]
        # What a spine's next node already counts must not count twice.
        own = [total.copy() for total in (members, leaves, saved)]
        for values, total in zip(own, (members, leaves, saved)):
            np.subtract.at(values, parent[inner], total[inner])
        at = np.flatnonzero((path == 0) | (path == len(sizes) - 1))
        again = np.zeros(len(at), bool)
        again[np.unique(node[at], return_index=True)[1]] = True
        again = ~again
        ids, two = node[at], slice(None) if len(sizes) == 1 else [0, -1]
        turns = paths.turns[two]
        digests = paths.digests if len(sizes) == 1 else np.concatenate([paths.digests[: turns[0]], paths.digests[len(paths.digests) - turns[-1] :]])
        counts = [np.where(again, 0, values[ids]) for values in (*own, children)]
        spines = Paths(turns, digests, words[ids], counts[0], least[ids], counts[1], counts[2], counts[3], np.where(again, None, ends[ids]), _names(turns, digests, paths.names[at]))
        names[ids] = spines.names

    done = np.flatnonzero(~open_)
    hangs = open_[parent[done]] & (depths[done] > 0)
    up = parent[done]
    complete = {
        "conv_id": least[done],
        "depth": depths[done],
        "parent_conv_id": np.where(hangs | (depths[done] == 0), NOBODY, least[up]),
        "n_convs": members[done],
        "n_children": children[done],
        "n_leaves": leaves[done],
        "saved_tokens": saved[done],
        "ends": ends[done],
        "name": names[done],
        "parent_name": np.where(hangs, names[up], None),
    }
    return complete, spines


def _names(turns: np.ndarray, digests: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A digest of the path to each depth."""
    if len(known) and known[0] is not None:
        return known
    out, at = [], 0
    for count in turns.tolist():
        running = hashlib.md5(usedforsecurity=False)
        out.append(running.digest())
        for turn in digests[at : at + count]:
            running.update(turn.tobytes())
            out.append(running.copy().digest())
        at += count
    return np.array([*out, None], object)[:-1]


PER_DEPTH = {f.name: "binary" if f.name == "names" else "string" if f.name == "ends" else "long" for f in fields(Paths)[2:]}
SPINE = "path binary, " + ", ".join(f"{name} array<{kind}>" for name, kind in PER_DEPTH.items())
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, name binary, parent_name binary"
OUT = f"shard long, node struct<{NODE.replace(' ', ': ').replace(',:', ',')}>, spine struct<{SPINE.replace(' ', ': ').replace(',:', ',')}>"
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _digests(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(column.to_pylist())
    return np.array([len(p) // 16 for p in column.to_pylist()], np.int64), np.frombuffer(joined, np.int64).reshape(-1, 2)


def _output(shard: int, complete: dict[str, np.ndarray], spines: Paths | None):
    """Arrow batches of complete nodes and of spines."""
    nodes = {}
    for name, kind in (f.split(" ") for f in NODE.split(", ")):
        values = complete[name]
        nodes[name] = pa.array(values, ARROW[kind], mask=values == NOBODY) if kind == "long" else pa.array(values.tolist(), ARROW[kind])
    count = len(complete["depth"])
    spine_type = pa.struct([("path", pa.binary()), *((n, pa.list_(ARROW[k])) for n, k in PER_DEPTH.items())])
    node_column = pa.StructArray.from_arrays(list(nodes.values()), list(nodes))
    for at in range(0, count, 50_000):
        part = node_column.slice(at, 50_000)
        yield pa.RecordBatch.from_arrays([pa.array([shard] * len(part), pa.int64()), part, pa.nulls(len(part), spine_type)], ["shard", "node", "spine"])
    if spines:
        ends = np.append(0, (spines.turns + 1).cumsum()).astype(np.int32)
        cut = np.append(0, spines.turns.cumsum())
        columns = [pa.array([spines.digests[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())]
        columns += [pa.ListArray.from_arrays(ends, pa.array(getattr(spines, n).tolist(), ARROW[k])) for n, k in PER_DEPTH.items()]
        column = pa.StructArray.from_arrays(columns, ["path", *PER_DEPTH])
        yield pa.RecordBatch.from_arrays([pa.array([shard] * len(column), pa.int64()), pa.nulls(len(column), node_column.type), column], ["shard", "node", "spine"])


def _conversation_paths(batches):
    """Distinct conversations in order, each with a digest of its ids; their rows hold ids in ascending parts."""
    last, rows = None, []

    def closed():
        path, words, members, least, running = last
        return path, words, members, least, running.hexdigest()

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "members", "least", "ids"))):
            path, words, members, least, ids = row
            if last and last[0] == path:
                last[2] += members
                last[3] = min(last[3], least)
                last[4].update(b"," + ids.encode())
            else:
                if last:
                    rows.append(closed())
                last = [path, words, members, least, hashlib.sha256(ids.encode())]
        yield from rows
        rows = []
    if last:
        yield closed()


def _first_shards(batches):
    """Shards of the distinct conversations."""
    held, turns, shard = [], 0, task_number(0)

    def merged(whole=False):
        sizes, digests = _digests(pa.array([h[0] for h in held], pa.binary()))
        depths = int((sizes + 1).sum())
        last = (sizes + 1).cumsum() - 1
        arrays = {n: np.zeros(depths, np.int64) for n in ("members", "leaves", "saved", "children")}
        arrays["members"][last] = [h[2] for h in held]
        least, ends = np.full(depths, NOBODY), np.full(depths, None)
        least[last], ends[last] = [h[3] for h in held], [h[4] for h in held]
        words = np.fromiter((w for h in held for w in (0, *h[1])), np.int64, depths)
        return _output(shard, *merge_shard(Paths(sizes, digests, words, least=least, ends=ends, names=np.full(depths, None), **arrays), whole))

    for path in _conversation_paths(batches):
        held.append(path)
        turns += len(path[1]) + 1
        if turns >= SHARD_TURNS and len(held) >= SHARD_PATHS:
            yield from merged()
            held, turns, shard = [], 0, shard + 1
    if held:
        yield from merged()


def _next_shards(level: int, whole: bool):
    """Shards of the spines that the round before left open."""

    def run(batches):
        held, turns, shard = [], 0, task_number(level)

        def merged():
            table = pa.Table.from_batches(held).combine_chunks()
            sizes, digests = _digests(table.column("path").combine_chunks())
            arrays = {n: table.column(n).combine_chunks().flatten() for n in PER_DEPTH}
            arrays = {n: a.to_numpy() if pa.types.is_integer(a.type) else np.array([*a.to_pylist(), None], object)[:-1] for n, a in arrays.items()}
            return _output(shard, *merge_shard(Paths(sizes, digests, **arrays), whole))

        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_PATHS):
                held.append(batch.slice(at, SHARD_PATHS))
                turns += sum(map(len, held[-1].column("words")))
                if turns >= SHARD_TURNS and held[0].num_rows == SHARD_PATHS and not whole:
                    yield from merged()
                    held, turns, shard = [], 0, shard + 1
        if held:
            yield from merged()

    return run


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Distinct conversations as paths of turn digests, with their words per turn and their ids in parts.

    Texts are digested where they are read; only digests and word counts move.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))).alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t.digest), "")).alias("path"), F.transform("turns", lambda t: t.words).alias("words")
    )
    if conv_ids is not None:
        silent = conv_ids.select("conv_id").distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
        paths = paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<long>").alias("words")))
    # Very many copies of one conversation are a row per range of ids.
    return paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part")).agg(
        F.first("words").alias("words"),
        F.count("*").alias("members"),
        F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_ids`` (conv_id) may add conversations without any turn. A node is a
    sequence of first turns, from the root of none on; its members are the
    conversations that begin with it. Returns conv_id (smallest member), depth,
    parent_conv_id (the parent's; NULL for the root), n_convs, n_children,
    n_leaves (childless nodes below or at it), saved_tokens (words that storing
    each node below or at it once saves), and ends_sha256 (digest of the ids of
    the members that end there, ascending, joined by commas).

    Turns are read by number, NULL first; turns with one number in the order of
    their digests. NULL roles and texts count as empty. Ids must not be NULL.
    Other columns are ignored; an empty table gives an empty result. One
    conversation's digests have to fit in a task.
    """
    paths = stored(conversation_paths(turns, conv_ids), "conversation-paths")
    ordered = paths.repartitionByRange("path").sortWithinPartitions("path", "part").drop("part")
    level, rounds = 0, [stored(ordered.mapInArrow(_first_shards, OUT), "trie-shards")]
    while True:
        level += 1
        spines = rounds[-1].where("spine IS NOT NULL").select("spine.*")
        count, turns_left = spines.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
        # Shards of many paths each leave fewer spines every round, however long the conversations are.
        shards = min(turns_left // SHARD_TURNS, count // SHARD_PATHS)
        whole = shards <= 1
        spines = (spines.coalesce(1) if whole else spines.repartitionByRange(shards, "path")).sortWithinPartitions("path")
        rounds.append(stored(spines.mapInArrow(_next_shards(level, whole), OUT), "trie-shards"))
        if whole:
            break
    nodes = rounds[0]
    for more in rounds[1:]:
        nodes = nodes.unionByName(more)
    nodes = nodes.where("node IS NOT NULL").select("shard", "node.*")
    # Nodes that hang at a spine learn their parent's id now. Each shard asks once per parent, so the root is no hot key.
    hanging = nodes.where("parent_name IS NOT NULL")
    asked = hanging.select("shard", "parent_name").distinct()
    known = stored(asked.join(nodes.where("name IS NOT NULL").select(F.col("name").alias("parent_name"), F.col("conv_id").alias("found")), "parent_name"), "trie-parents")
    resolved = hanging.join(known, ["shard", "parent_name"]).withColumn("parent_conv_id", F.col("found")).drop("found")
    return nodes.where("parent_name IS NULL").unionByName(resolved).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
