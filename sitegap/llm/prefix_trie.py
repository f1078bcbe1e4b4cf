"""The tree of shared conversation beginnings, from double-array tries.

Conversations that begin with the same turns can share the work on them, from storage to cached
model states.  Every distinct beginning is a node of a tree.  Conversations are sorted by their
turns and cut into shards, so a shard holds one stretch of the tree; only the nodes on the border
between two shards lie in both.  A shard packs its stretch into a double array and walks it for
the numbers of each node.  Every number adds up over shards, so border nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitegap.llm.text import Workspace

#: About so many distinct conversations, and so many turns, are in a shard.
SHARD_PATHS, SHARD_TURNS = 50_000, 500_000
#: Slots of the double array that are looked at together for a node with several children, at most.
TRIED = 1 << 16


class DoubleArrayTrie:
    """A trie over dense turn ids: the child of node s by turn c is slot BASE[s] + c, if CHECK[there] is s.

    Built from sorted paths; ``codes`` holds their ids one after the other, ``starts`` and
    ``lengths`` where each path lies.  The root is slot 0.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.alphabet = int(codes.max(initial=0)) + 1
        self.base = np.full(self.alphabet + 1, -self.alphabet, np.int64)  # so low that a leaf has no child
        self.check = np.full(self.alphabet + 1, -1, np.int64)
        self.check[0], self._first_free = 0, 1
        at, paths, depth = np.zeros(len(lengths), np.int64), np.flatnonzero(lengths > 0), 0
        while len(paths):
            turn, parent = codes[starts[paths] + depth], at[paths]
            new = np.r_[True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])]
            self._add(parent[new], turn[new])
            at[paths] = self.child(parent, turn)
            depth += 1
            paths = paths[lengths[paths] > depth]

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The slot that each turn leads to from its node; -1 where it leads nowhere."""
        slot = self.base[nodes] + turns
        there = (slot > 0) & (slot < len(self.check))
        return np.where(there & (self.check[np.where(there, slot, 0)] == nodes), slot, -1)

    def _reserve(self, slots: int) -> None:
        if slots > len(self.check):
            more = slots - len(self.check) + len(self.check) // 2
            self.base = np.r_[self.base, np.full(more, -self.alphabet, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]

    def _free(self, start: int, n: int) -> np.ndarray:
        """The next ``n`` free slots from ``start`` on."""
        free = np.flatnonzero(self.check[start:start + 4 * n] < 0)[:n]
        if len(free) < n:
            free = np.flatnonzero(self.check[start:] < 0)[:n]
        if len(free) < n:
            self._reserve(max(start, len(self.check)) + n)
            free = np.flatnonzero(self.check[start:] < 0)[:n]
        return free + start

    def _add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give the children of one level their slots; those of one parent stand together."""
        bounds = np.r_[np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]), len(parents)]
        alone = np.diff(bounds) == 1
        for start, end in zip(bounds[:-1][~alone], bounds[1:][~alone]):
            family, lowest, tried, tries = turns[start:end], turns[start:end].min(), self._first_free, 4
            while True:
                first = self._free(tried, max(1, min(tries, TRIED // len(family))))
                tried, tries = int(first[-1]) + 1, tries * 4
                self._reserve(tried + self.alphabet)
                fits = (self.check[first[:, None] - lowest + family] < 0).all(1)
                if fits.any():
                    break
            self.base[parents[start]] = first[fits.argmax()] - lowest
            self.check[self.base[parents[start]] + family] = parents[start]
        single = bounds[:-1][alone]
        if len(single):
            slots = self._free(self._first_free, len(single))
            self.base[parents[single]], self.check[slots] = slots - turns[single], parents[single]
        self._first_free = int(self._free(self._first_free, 1)[0])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, the hash of each turn (role and text) in order, and the UTF-8 size of each text.

    A missing role or text is empty.  Turns without a number come first; those with equal numbers
    are in a fixed order.  ``conversations`` may name further ones, which have no turns.  Rows
    without a conv_id belong to no conversation.  Two turns pass for one with a chance of 2^-64.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("hash"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.hash").alias("path"), F.col("t.size").alias("sizes")))


def _digest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path: its first conv_id, the number of conversations, and a digest of their ids.

    Rows come sorted by path and conv_id; only the running digest of one path is held."""
    schema = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    key, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        keys, ids, done = np.stack([c.to_numpy() for c in batch.columns[:2]], 1), batch.column(2).to_numpy(), []
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)][:len(keys)])
        for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
            if n and tuple(keys[start]) == key:
                digest.update(b",")
            else:
                done += [(first, n, digest.hexdigest())] if n else []
                key, first, n, digest = tuple(keys[start]), int(ids[start]), 0, hashlib.sha256()
            digest.update(",".join(map(str, ids[start:end].tolist())).encode())
            n += int(end - start)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (first, n, digest.hexdigest())))] if n else [], schema)


def _border_keys(path: np.ndarray) -> list[str]:
    """A 128-bit name for each beginning of a path, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.hexdigest()]
    for turn in path:
        running.update(turn.tobytes())
        keys.append(running.hexdigest())
    return keys


NODES = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, key string, parent_key string, parent_conv_id long")


def _shard_nodes(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard with the numbers that this shard adds to them.

    The first row may be the last path of the shard before, with n = 0.  Nodes on it have been
    counted there as nodes, so here they only add conversations.
    """
    path, sizes = (rows[c].combine_chunks() for c in ("path", "sizes"))
    lengths = path.value_lengths().to_numpy().astype(np.int64)
    starts, turns, sizes = np.cumsum(lengths) - lengths, path.flatten().to_numpy(), sizes.flatten().to_numpy()
    n, ids = rows["n"].to_numpy(), rows["conv_id"].to_numpy()
    # Dense ids, in the order in which turns appear level by level, keep siblings close together.
    by_level = np.argsort(np.arange(len(turns)) - np.repeat(starts, lengths), kind="stable")
    _, first, same = np.unique(turns[by_level], return_index=True, return_inverse=True)
    codes = np.empty(len(turns), np.int64)
    codes[by_level] = np.argsort(np.argsort(first))[same]
    trie = DoubleArrayTrie(codes, starts, lengths)

    slots = len(trie.check)
    convs, weight, depths = np.zeros((3, slots), np.int64)
    smallest = np.full(slots, 2**63 - 1)
    at, going, depth, levels = np.zeros(len(n), np.int64), np.arange(len(n)), 0, []
    while len(going):
        np.add.at(convs, at[going], n[going])
        np.minimum.at(smallest, at[going][n[going] > 0], ids[going][n[going] > 0])
        levels.append(np.unique(at[going]))
        depths[levels[-1]] = depth
        going = going[lengths[going] > depth]
        inner = starts[going] + depth
        at[going] = trie.child(at[going], codes[inner])
        weight[at[going]] = sizes[inner]
        depth += 1

    def nodes_of(row: int) -> list[int]:
        slot = [0]
        for code in codes[starts[row]:starts[row] + lengths[row]]:
            slot.append(int(trie.child(np.array(slot[-1:]), np.array([code]))[0]))
        return slot

    # Borders: the path before this shard, if there is one, and the last path in it.
    borders = {row: nodes_of(row) for row in {len(n) - 1, *np.flatnonzero(n[:1] == 0).tolist()}}
    known = [] if n[0] else borders[0]
    new = convs > 0
    new[known] = False
    children = np.bincount(trie.check[1:][new[1:]], minlength=slots)
    has_child = np.bincount(trie.check[1:][convs[1:] > 0], minlength=slots) > 0
    leaves = (new & ~has_child).astype(np.int64)
    if known and has_child[known[-1]]:
        leaves[known[-1]] = -1  # it was the last of its shard and seemed to have no child
    saved = weight * (convs - new)
    for level in levels[:0:-1]:
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    keys = np.full(slots, None, object)
    for row, nodes in borders.items():
        keys[nodes] = _border_keys(turns[starts[row]:starts[row] + lengths[row]])
    ends = np.full(slots, None, object)
    ends[at[n > 0]] = rows["ends_sha256"].to_numpy()[n > 0]
    here = np.flatnonzero(convs > 0)
    parent = np.where(here > 0, trie.check[here], 0)
    shared = np.array([k is not None for k in keys[parent]], bool)
    return pa.RecordBatch.from_arrays(
        [pa.array(smallest[here]), pa.array(depths[here]), pa.array(convs[here]), pa.array(children[here]),
         pa.array(leaves[here]), pa.array(saved[here]), pa.array(ends[here], pa.string()), pa.array(keys[here], pa.string()),
         pa.array(np.where(here > 0, keys[parent], None), pa.string()), pa.array(smallest[parent], mask=shared)],
        [c.split()[0] for c in NODES.split(", ")])


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard and path; one shard is held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]][:len(shards)])
        for start, end in zip(starts, np.r_[starts[1:], len(shards)]):
            if held and held[-1].column("shard")[0].as_py() != shards[start]:
                yield _shard_nodes(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield _shard_nodes(pa.Table.from_batches(held))


def prefix_tree(turns: DataFrame, work: Workspace, conversations: DataFrame | None = None,
                shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest conversation with this beginning, depth its number of turns, and
    parent_conv_id that of the beginning one turn shorter.  n_convs counts conversations,
    n_children longer beginnings by one turn, n_leaves those in the subtree that nothing follows.
    saved_tokens sums, over the subtree, the bytes of each last text that need not be stored again.
    ends_sha256 digests the ids of the conversations that end here, in order.  Without
    conversations there are no rows.

    Equal conversations are counted first and then stand for one path; their ids pass through one
    task in order, as one digest needs, but are not held.  The turns of a single conversation lie
    in one row, 12 bytes each.
    """
    convs = work.store(conversation_paths(turns, conversations), "paths")
    copies = (convs.select(F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b"), "conv_id")
              .repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(_digest_copies, "conv_id long, n long, ends_sha256 string"))
    paths = work.store(copies.join(convs, "conv_id"), "distinct")
    n, n_turns = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("path")), F.lit(0))).first()
    shards = 1 + max(n // shard_paths, n_turns // SHARD_TURNS)
    paths = work.store(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "shards")
    # One row per shard: the last path before it.
    last = paths.groupBy("shard").agg(F.max(F.struct("path", "sizes")).alias("last"))
    before = (last.select("shard", F.lag("last").over(Window.orderBy("shard")).alias("last")).where("last is not null")
              .select(F.lit(0).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n"),
                      F.lit(None).cast("string").alias("ends_sha256"), "last.path", "last.sizes", "shard"))
    nodes = work.store(paths.unionByName(before).repartition("shard").sortWithinPartitions("shard", "path")
                       .mapInArrow(_tries, NODES), "nodes")
    border = work.store(nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")), "border")
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("__parent"))
    return (nodes.where("key is null").unionByName(border, allowMissingColumns=True).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "__parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
