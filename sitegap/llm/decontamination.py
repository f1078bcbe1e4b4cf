"""Benchmark decontamination by winnowing.

Documents and benchmark items are hashed in word k-grams.  Of every W neighbouring hashes the
smallest is a fingerprint, so any shared span of K + W - 1 = 10 words has a fingerprint in
common.  Shared fingerprints are then extended, word by word, to the whole shared span, and
spans of 10 words or more count.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import plain_words, table

WINDOW, K = 10, 5
W = WINDOW - K + 1
#: Benchmark text that is matched at once; more of it is matched in further blocks.
BLOCK_BYTES = 16 << 20

MARK_SHIFT = np.uint64(64 - 22)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REPORT = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def gram_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n word numbers."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for i in range(n if len(out) else 0):
        out = (out ^ ids[i:i + len(out)]) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the rightmost smallest hash in each window of W; of fewer, of all."""
    if not len(hashes):
        return np.array([], np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], min(W, len(hashes)))
    return np.unique(len(hashes) - 1 - (views.argmin(1) + np.arange(len(views))))


class BenchmarkIndex:
    """Fingerprints of benchmark items, and the items' words for extending a hit.

    Items of fewer than 10 words are whole windows of their own: they are looked up by the hash
    of all their words.  Words that no item has get the number 0, which never matches.
    """

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.items, short, found = [], [], {}, {}
        for name, text in items:
            tokens = plain_words(text)
            if not tokens:
                continue
            ids = np.array([self.numbers.setdefault(t, len(self.numbers) + 1) for t in tokens], np.uint64)
            at = len(self.ids)
            self.ids.append(ids)
            self.items.append(name)
            if len(ids) < WINDOW:
                short.setdefault(len(ids), {}).setdefault(int(gram_hashes(ids, len(ids))[0]), []).append(at)
            else:
                hashes = gram_hashes(ids, K)
                for q in winnow(hashes):
                    found.setdefault(int(hashes[q]), []).append((at, int(q)))
        self.prints, self.known = found, _marks(found)
        self.short = [(n, by, _marks(by)) for n, by in sorted(short.items())]

    def spans(self, tokens: list[bytes]) -> list[tuple[int, int, str]]:
        """Start and end word of every shared span of 10 words, or of a whole shorter item."""
        ids = np.fromiter(map(self.numbers.get, tokens, repeat(0)), np.uint64, len(tokens))
        found, hashes = [], gram_hashes(ids, K)
        done: dict[tuple[int, int], int] = {}  # by item and offset: where its last span ended
        maybe = self.known[hashes >> MARK_SHIFT]
        for p in np.intersect1d(winnow(hashes), np.flatnonzero(maybe)) if maybe.any() else ():
            for item, q in self.prints.get(int(hashes[p]), ()):
                if done.get((item, p - q), -1) > p:
                    continue
                own = self.ids[item]
                first = max(0, p - q)
                n = min(len(ids) - first, len(own) - (first - p + q))
                same = ids[first:first + n] == own[first - p + q:first - p + q + n]
                breaks = np.flatnonzero(~same) + first
                start = int(breaks[breaks <= p][-1]) + 1 if (breaks <= p).any() else first
                end = int(breaks[breaks > p][0]) if (breaks > p).any() else first + n
                done[item, p - q] = end
                if end - start >= WINDOW:
                    found.append((start, end, self.items[item]))
        for n, by, known in self.short:
            hashes = gram_hashes(ids, n)
            for p in np.flatnonzero(known[hashes >> MARK_SHIFT]):
                found += [(int(p), int(p) + n, self.items[i]) for i in by.get(int(hashes[p]), ())
                          if (ids[p:p + n] == self.ids[i]).all()]
        return found


def _marks(hashes: dict) -> np.ndarray:
    """A table over the hashes' top bits that tells most foreign hashes apart without a lookup."""
    marks = np.zeros(1 << 22, bool)
    marks[np.fromiter(hashes, np.uint64, len(hashes)) >> MARK_SHIFT] = True
    return marks


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def contamination(text: Column, blocks: list) -> Column:
    """For each text: its words, the hit ones, their spans and the benchmark items found.

    ``blocks`` comes from :func:`benchmark_blocks`.  Null texts have no words; null and empty
    items match nothing.
    """
    built: dict[int, BenchmarkIndex] = {}  # the index of the latest block only

    def index(i: int) -> BenchmarkIndex:
        if i not in built:
            built.clear()
            built[i] = BenchmarkIndex(blocks[i].value)
        return built[i]

    @F.arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        counts, found = [0] * len(texts), [[] for _ in texts]
        for i in range(len(blocks)):
            for row, text in enumerate(texts):
                tokens = plain_words(text.as_py())
                counts[row] = len(tokens)
                found[row] += index(i).spans(tokens)
        rows = []
        for n, hits in zip(counts, found):
            spans = merge_spans([h[:2] for h in hits])
            rows.append({"n_words": n, "n_hit": sum(e - s for s, e in spans),
                         "spans": [{"start": s, "end": e} for s, e in spans], "items": sorted({h[2] for h in hits})})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(span)),
                                         ("items", pa.list_(pa.string()))]))

    return report.asNondeterministic()(text)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list:
    """Send the benchmark to the executors in blocks of at most about ``block_bytes`` each.

    The size is counted first; each block crosses the driver on its own, and tasks index one
    block at a time.  Rows that repeat an item are sent once.  Items without an id count
    as one whose id is empty.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    send = benchmark.sparkSession.sparkContext.broadcast
    return [send([tuple(r) for r in items.where(block == i).collect()]) for i in range(n)]


def clean_of_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with a benchmark item."""
    checked = docs.withColumn("__hits", contamination(F.col("text"), benchmark_blocks(benchmark)))
    return checked.where("__hits.n_hit = 0").drop("__hits")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    hits = contamination(F.col("text"), benchmark_blocks(items))
    return docs.select("doc_id", hits.alias("h")).select(
        "doc_id", "h.n_words", "h.n_hit", F.size("h.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("h.items", ","), 256).alias("items_sha256"), (F.col("h.n_hit") > 0).alias("contaminated"))
