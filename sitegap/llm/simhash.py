"""SimHash near-duplicate groups through deletion-variant signatures.

Two 64-bit fingerprints with at most 3 differing bits agree, in one of their two halves, but
for one bit at most.  Every fingerprint is therefore indexed under both halves with each single
bit blanked out in turn (64 keys); fingerprints that meet under a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import Workspace, lower_words, table

SHINGLE, MAX_BITS, SEED = 3, 3, 42
HALF = 32
#: A key with more fingerprints than this is split by finer keys.
CROWD = 4096


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is 1 if set in over half of the shingles' XXH64 values; 0 for a text without words."""
    tokens = lower_words(text)
    if not tokens:
        return 0
    joined, ends, at = b" ".join(tokens), [], -1
    for token in tokens:
        at += len(token) + 1
        ends.append(at)
    digest = xxhash.xxh64_intdigest
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The SimHash of each text as a signed long; null texts have no words, so 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return simhash.asNondeterministic()(text)


def _keys(values: np.ndarray, bits: int) -> np.ndarray:
    """For the low and the next ``bits`` bits: each with every single bit blanked out in turn.

    A key names its half and the blanked bit above the bits themselves, so keys of different
    kinds never meet.  The result has a row for each value and 2 * ``bits`` columns.
    """
    at, mask = np.arange(bits, dtype=np.uint64), np.uint64(2**bits - 1)
    halves = np.stack([values & mask, (values >> np.uint64(bits)) & mask], 1)
    label = (np.arange(2, dtype=np.uint64)[:, None] * np.uint64(bits) + at) << np.uint64(bits)
    return ((halves[:, :, None] & ~(np.uint64(1) << at)) | label).reshape(len(values), 2 * bits)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in range(0, len(batch), 4096):
            fps = batch.fp.to_numpy()[part:part + 4096]
            yield pd.DataFrame({"key": _keys(fps.view(np.uint64), HALF).reshape(-1).view(np.int64),
                                "fp": np.repeat(fps, 2 * HALF)})


def _index_again(key: int, fps: np.ndarray) -> pd.DataFrame:
    """Finer keys for a crowded key: the same variants of the half that the key leaves free.

    Up to 3 bits differ in the free half, so one of its quarters differs by one bit at most.
    """
    values = fps.view(np.uint64)
    free = values >> np.uint64(HALF) if (key >> HALF) < HALF else values & np.uint64(2**HALF - 1)
    finer = _keys(free, HALF // 2).reshape(-1) ^ np.uint64(xxhash.xxh64_intdigest(str(key)))
    return pd.DataFrame({"a": finer.view(np.int64), "b": np.repeat(fps, HALF), "crowded": True})


def _stars(fps: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Join what links of at most ``max_bits`` connect: (fingerprint, smallest of its group)."""
    left, found = np.unique(fps), []
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = np.bitwise_count(left.view(np.uint64) ^ np.array(queue.pop()).view(np.uint64)) <= max_bits
            if near.any():
                queue.extend(left[near])
                found.extend((x, root) for x in left[near])
                left = left[~near]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64").assign(crowded=False)


def _link(max_bits: int, crowd: float):
    """Compare the fingerprints under each key; rows come sorted by key.

    A key with more than ``crowd`` fingerprints is not gathered: its rows leave with finer keys.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, crowded = pd.DataFrame({"key": [], "fp": []}, dtype="int64"), None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch])
            keys, fps = rows.key.to_numpy(), rows.fp.to_numpy()
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends, out = np.r_[starts[1:], len(keys)], []
            held = rows.iloc[:0]
            for s, e in zip(starts, ends):
                if keys[s] == crowded or e - s > crowd:
                    crowded = keys[s]
                    out.append(_index_again(int(crowded), fps[s:e]))
                elif e == len(keys) and batch is not None:
                    held = rows.iloc[s:]
                elif e - s > 1:
                    out.append(_stars(fps[s:e], max_bits))
            if out:
                yield pd.concat(out)

    return link


def linked_fingerprints(prints: DataFrame, work: Workspace, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all pairs within ``max_bits``.

    Copies share one fingerprint and are compared once.  Under a key, a group that hangs
    together gives one link for each member, not one for each pair.
    """
    if max_bits > 3:
        raise ValueError("two halves guarantee links of up to 3 bits")
    schema = "a long, b long, crowded boolean"
    index = prints.select("fp").mapInPandas(_index, "key long, fp long")
    first = work.store(index.repartition("key").sortWithinPartitions("key")
                       .mapInPandas(_link(max_bits, crowd), schema), "links")
    finer = first.where("crowded").select(F.col("a").alias("key"), F.col("b").alias("fp"))
    second = (finer.repartition("key").sortWithinPartitions("key")
              .mapInPandas(_link(max_bits, float("inf")), schema))
    return first.where("not crowded").union(second).select("a", "b").distinct()


def connected(links: DataFrame, work: Workspace) -> DataFrame:
    """Map each linked node ``a`` to the smallest node ``b`` it can reach; the smallest have no row.

    Alternates two steps until nothing changes: hand the larger neighbours of each node to its
    smallest neighbour, then the smaller ones.  Every chain at least halves in a round.  The
    minima are stored before they are joined, so that a node with very many neighbours is
    split over tasks.
    """
    links = work.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "round0")
    state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
    for step in range(1, 100):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = work.store(_hand_over(both, work, f"large{step}").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), f"half{step}")
        smaller = _hand_over(links, work, f"small{step}")
        links = work.store(smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                           .select("e.*").where("a != b").distinct(), f"round{step}")
        before, state = state, links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == before:
            return links
    raise RuntimeError("the links did not settle")


def _hand_over(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add to every link (a, b) the smallest of a and its neighbours."""
    least = work.store(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), name)
    return links.join(least, "a")


def group_near_duplicates(prints: DataFrame, work: Workspace, max_bits: int = MAX_BITS) -> DataFrame:
    """Add component_id, the smallest doc_id that links reach, to rows of doc_id and ``fp``.

    Rows without a doc_id take part in links; a group of such rows only has a null component.
    """
    distinct = work.store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected(linked_fingerprints(distinct, work, max_bits), work)
    rooted = work.store(distinct.join(roots.select(F.col("a").alias("fp"), F.col("b").alias("root")), "fp", "left")
                        .withColumn("root", F.coalesce("root", "fp")), "rooted")
    groups = work.store(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    members = work.store(rooted.join(groups, "root").select("fp", "component_id"), "members")
    return prints.join(members, "fp")


def distinct_documents(docs: DataFrame, work: Workspace, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group.

    Of rows that repeat this doc_id one stays.  Rows without a doc_id stay as they are.
    """
    prints = work.store(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "prints")
    keep = (group_near_duplicates(prints, work, max_bits).where("doc_id = component_id")
            .select("doc_id").distinct())
    named = docs.join(work.store(keep, "keep"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash and the near-duplicate group of every document."""
    work = Workspace(spark, "near-duplicates")
    docs = table(spark, data_dir, "documents")
    prints = work.store(docs.select("doc_id", fingerprint(F.col("text")).alias("fp")), "prints")
    return group_near_duplicates(prints, work).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
