"""Scoring texts with a log-frequency Bloom filter of n-gram counts.

An n-gram that occurs c times is entered 1 + floor(log2 c) times, each time with its level;
probing level after level until one is missing gives its count to a factor of two.  The filter
takes a few bits per entry and no n-gram text.  It grows with the entries, in parts that workers
read one after the other.  Bigram counts are smoothed with the counts of their last word.

Words are known by 64-bit keys, computed for whole batches of texts at once.  Among a billion
different words, two share a key with a probability of about 3 %.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import ASCII_LOWER, Workspace, share_of_ids, table

#: Bits for each entry, of which PROBES are set, all in one 64-bit word: about 1 in 60 missing n-grams seems to be there.
ENTRY_BITS, PROBES = 12, 4
#: An n-gram's shard is given by the top bits of its key.
SHARD_BITS = 12
#: Size of the filter's parts.  A worker holds one at a time.
PART_BYTES = 64 << 20
#: Words whose exact counts all workers hold; the counts of all others are joined.
FREQUENT_WORDS = 200_000
#: Share of a bigram's own frequency in its smoothed probability; the rest is the last word's.
BIGRAM_SHARE = 0.3
#: Tokens counted at once, and bytes of text cut into words at once.
CHUNK_TOKENS, BLOCK_BYTES = 1 << 22, 1 << 21

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: The end of a text counts as a word, with a key of its own.
END = np.uint64(0x2545F4914F6CDD1D)
_LOWER = np.frombuffer(ASCII_LOWER, np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: A random number for each byte at each of 64 places; a word's key is the sum of its bytes' numbers.
_BYTE_KEYS = np.random.Generator(np.random.PCG64(42)).integers(0, 2**64, 64 * 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-case words of all texts, each text followed by END, and where each text begins."""
    texts = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    stored = texts.buffers()[2]
    data = _LOWER[np.frombuffer(stored, np.uint8)[bounds[0]:bounds[-1]]] if stored else np.array([], np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    keys = np.empty(len(at), np.uint64)
    step = BLOCK_BYTES // 8
    for i in range(0, len(at), step):
        own = at[i:i + step]
        end = at[i + step] if i + step < len(at) else len(data)
        place = np.arange(own[0], end) - np.repeat(own, np.diff(own, append=end))
        numbers = _BYTE_KEYS[(place & 63) << 8 | data[own[0]:end]]
        numbers *= inside[own[0]:end] * ((place >> 6 << 1) + 1).astype(np.uint64)
        keys[i:i + step] = np.add.reduceat(numbers, own - own[0])
    ends = np.searchsorted(at, bounds)
    return np.insert(_mix(keys), ends[1:], END), ends[:-1] + np.arange(len(texts))


def bigram_keys(words: np.ndarray) -> np.ndarray:
    """A key for each word and the one before it; a text begins after an end."""
    return _mix(np.r_[END, words[:-1]][:len(words)] * _A + words)


def _token_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`token_keys` for runs of texts of about BLOCK_BYTES each."""
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(texts)]
    for first, end in zip(cuts, cuts[1:]):
        if end > first:
            yield token_keys(texts.slice(first, end - first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of bigrams, added up for about CHUNK_TOKENS at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> Iterator[pa.RecordBatch]:
        for is_word, keys in zip((True, False), zip(*held)):
            grams, n = np.unique(np.concatenate(keys), return_counts=True)
            for i in range(0, len(grams), 1 << 16):
                part = grams[i:i + (1 << 16)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(np.full(len(part), is_word)), pa.array(n[i:i + (1 << 16)])], ["gram", "is_word", "n"])

    for batch in batches:
        for words, starts in _token_blocks(batch.column(0)):
            held.append((words, bigram_keys(words)))
            if sum(len(w) for w, _ in held) >= CHUNK_TOKENS:
                yield from counted()
                held = []
    yield from counted()


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each word and each bigram occurs: gram (its key), is_word, n and its shard.

    Tasks add up their own counts first, so a frequent n-gram costs one row a chunk.
    """
    return (texts.select("text").mapInArrow(_count, "gram long, is_word boolean, n long")
            .withColumn("shard", F.shiftrightunsigned("gram", 64 - SHARD_BITS).cast("int")).repartition("shard")
            .groupBy("shard", "gram", "is_word").agg(F.sum("n").alias("n")))


class CountFilter:
    """A Bloom filter over (n-gram, level).  An n-gram's bits all lie in one shard, shards in parts."""

    def __init__(self, parts: list[Broadcast], part_shards: int, shard_words: int):
        self.parts, self.part_shards, self.shard_words = parts, part_shards, shard_words

    @staticmethod
    def places(keys: np.ndarray, level: int, shard_words: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit word of its shard that holds an entry, and the entry's bits there."""
        x = _mix(keys + np.uint64(level * int(_A) % 2**64))
        bits = np.uint64(1) << (x & np.uint64(63))
        for probe in range(1, PROBES):
            bits |= np.uint64(1) << (x >> np.uint64(6 * probe) & np.uint64(63))
        return ((x >> np.uint64(32)) * np.uint64(shard_words) >> np.uint64(32)).astype(np.int64), bits

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """floor(log2 count) of each n-gram; -1 for those that are missing."""
        found, shards = np.full(len(keys), -1, np.int8), (keys >> np.uint64(64 - SHARD_BITS)).astype(np.int32)
        for i, part in enumerate(self.parts):
            mine = np.flatnonzero(shards // self.part_shards == i) if len(self.parts) > 1 else np.arange(len(keys))
            stored = self._bits(part) if len(mine) else None
            for first in range(0, len(mine), 1 << 18):
                left, level = mine[first:first + (1 << 18)], 0
                while len(left):
                    level += 1
                    at, bits = self.places(keys[left], level, self.shard_words)
                    at += (shards[left] - i * self.part_shards) * np.int64(self.shard_words)
                    left = left[stored[at] & bits == bits]
                    found[left] = level - 1
        return found

    def _bits(self, part: Broadcast) -> np.ndarray:
        """A part's bits.  ``value`` would keep every part in memory, so only a single one is read by it."""
        path = getattr(part, "_path", None)
        return part.value if len(self.parts) == 1 or path is None else part.load_from_path(path)


def build_filter(grams: DataFrame, part_bytes: int = PART_BYTES) -> CountFilter:
    """The filter for stored rows of ``gram`` (a key) and ``n``.

    Its shards are filled by the tasks that read them; the driver passes on one part at a time.
    """
    level = (F.floor(F.log2("n") + 1e-9) + 1).cast("int")
    entries = grams.agg(F.coalesce(F.sum(level), F.lit(0))).first()[0]
    shard_words = max(8, math.ceil(entries * ENTRY_BITS / 64 / 2**SHARD_BITS))
    part_shards = min(1 << SHARD_BITS, max(1, part_bytes // (shard_words * 8)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[int, int] = {}
        filled = np.zeros((0, shard_words), np.uint64)
        for batch in batches:
            keys, levels = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            shards, own = np.unique(keys >> np.uint64(64 - SHARD_BITS), return_inverse=True)
            rows = np.array([places.setdefault(int(s), len(places)) for s in shards], np.int64)
            if len(places) > len(filled):
                filled = np.r_[filled, np.zeros((len(places), shard_words), np.uint64)]
            start = rows[own] * shard_words if len(rows) else rows
            for k in range(1, int(levels.max(initial=0)) + 1):
                entered = levels >= k
                at, bits = CountFilter.places(keys[entered], k, shard_words)
                np.bitwise_or.at(filled.reshape(-1), start[entered] + at, bits)
        for shard, row in places.items():
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([filled[row].tobytes()], pa.binary())], ["shard", "bits"])

    stored = Workspace(grams.sparkSession, "count-filter").store(
        grams.select("gram", level.alias("level")).mapInArrow(fill, "shard long, bits binary"), "shards")
    sent = []
    for first in range(0, 1 << SHARD_BITS, part_shards):
        bits = np.zeros((part_shards, shard_words), np.uint64)
        for row in stored.where(F.col("shard").between(first, first + part_shards - 1)).toLocalIterator():
            bits[row["shard"] - first] |= np.frombuffer(row["bits"], np.uint64)
        sent.append(grams.sparkSession.sparkContext.broadcast(bits.reshape(-1)))
    return CountFilter(sent, part_shards, shard_words)


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and counts of all words above the lowest frequency band that keeps them within ``most``."""
    band = F.floor(F.log2("n") * 16)
    least, total = math.inf, 0
    for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["band"]
    rows = counts.where(band >= least).select("gram", "n").collect() if least < math.inf else []
    keys, n = np.array([r["gram"] for r in rows], np.int64).view(np.uint64), np.array([r["n"] for r in rows], np.int64)
    order = np.argsort(keys)
    return keys[order], n[order]


SCORES = "struct<n_tokens:bigint,score:double,known:bigint,logs:double,rare:array<bigint>>"


def _scores(filter_: CountFilter, frequent: Broadcast, total: int, distinct: int):
    """Scores a text; words whose exact count the workers don't hold are handed back as ``rare``."""

    def exact_counts(words: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for all others."""
        keys, n = frequent.value
        if not len(keys):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
        return np.where(keys[at] == words, n[at], 0)

    def log_probabilities(words: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """log10 P(word | word before) for the words of whole texts."""
        rare = np.flatnonzero(exact == 0)
        found = filter_.levels(np.r_[words[rare], bigram_keys(words)])  # at once, as each call reads all parts
        level, pair = found[:len(rare)].astype(float), found[len(rare):].astype(float)
        # A count lies between 2^level and 2^(level + 1) - 1; those of level 0 are 1.  The low end above
        # the line and the high end below it keep the sum over all words under 1.
        own, most = exact.astype(float), exact.astype(float)
        own[rare] = np.where(level > 0, 2.0**level / math.log(2), level + 1)
        most[rare] = 2.0**(level + 1) - 1
        before = np.r_[most[-1:], most[:-1]]  # a text begins after an end, and the last word is one
        together = np.where((pair >= 0) & (before > 0), np.minimum(2.0**pair, before) / np.maximum(before, 1), 0)
        return np.log10(BIGRAM_SHARE * together + (1 - BIGRAM_SHARE) * (own + 1) / (total + distinct + 1))

    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        blocks = list(_token_blocks(texts))
        sizes = [len(words) for words, _ in blocks]
        words = np.concatenate([w for w, _ in blocks] or [np.array([], np.uint64)])
        starts = np.concatenate([s + at for (_, s), at in zip(blocks, np.cumsum([0, *sizes]))] or [np.array([], np.int64)])
        exact = exact_counts(words)
        rare = exact == 0
        n_tokens = np.diff(starts, append=len(words))
        n_rare = np.add.reduceat(rare, starts, dtype=np.int64) if len(starts) else starts
        sums = [np.add.reduceat(x, starts) if len(starts) else x for x in (log_probabilities(words, exact), np.log10(exact + 1))]
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens), pa.array(sums[0]), pa.array(n_tokens - n_rare), pa.array(sums[1]),
             pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_rare)].astype(np.int32)), pa.array(words[rare].view(np.int64)))],
            ["n_tokens", "score", "known", "logs", "rare"])

    return score.asNondeterministic()


def score_texts(docs: DataFrame, training: DataFrame, work: Workspace) -> DataFrame:
    """Score each text under a model of the training texts.  Both have a column ``text``.

    Returns the other columns of ``docs`` and n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (unigrams with one added to each exact count) and score, in log10;
    columns of these names are replaced.  Null texts are empty: they consist of their end.
    """
    grams = work.store(count_grams(training), "grams")
    counts = grams.where("is_word").select("gram", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(counts, FREQUENT_WORDS))
    scored = work.store(
        docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
        .withColumn("__s", _scores(build_filter(grams), frequent, total, distinct)(F.col("text"))).drop("text")
        .withColumn("__row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("__row", F.explode("__s.rare").alias("gram")).join(counts, "gram")
            .groupBy("__row").agg(F.count("*").alias("__known"), F.sum(F.log10(F.col("n") + 1)).alias("__logs")))
    unit = math.log10(total + distinct + 1)
    return (scored.join(rare, "__row", "left")
            .withColumns({"n_tokens": F.col("__s.n_tokens"),
                          "n_known": F.col("__s.known") + F.coalesce("__known", F.lit(0)),
                          "train_tokens": F.lit(total).cast("long"),
                          "base_score": F.col("__s.logs") + F.coalesce("__logs", F.lit(0.0)) - F.col("__s.n_tokens") * unit,
                          "score": F.col("__s.score")})
            .drop("__row", "__s", "__known", "__logs"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = share_of_ids("doc_id", 7) == 2
    scored = score_texts(docs, docs.where(~held_out), Workspace(spark, "language-model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
