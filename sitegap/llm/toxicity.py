"""Finding toxic passages as maximum-scoring segments.

Every word has log-odds of standing in a toxic rather than a clean text.  Their priors are
Dirichlet: a word leans on its stem, the first letters, and a stem on all words.  One linear
scan finds all passages whose summed log-odds are maximal.  How high the best passage of a clean
text gets by chance follows an extreme-value distribution; measured against it, passages give
the text its probability of being toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import plain_words, share_of_ids, table

#: Training reads about so many labelled texts at most; a fifth of them set the chance level.
MAX_LABELLED = 40_000
#: Words and stems are counted in a table of this fixed size.
SLOTS = 1 << 20
STEM_LETTERS = 4
#: How many counts a stem weighs for its words, and all words for a stem.  This and ``COST`` gave the
#: lowest log loss when one half of the labelled texts for learning was scored by the other.
PRIOR = 3.0
#: What each word costs a passage, so that a passage ends where toxic words do.
COST = 2.0
#: A passage is reported when fewer clean texts than this share have one as strong.
SIGNIFICANT = 0.01
#: The steepest chance level: in a small sample no clean text may have any passage at all.
MAX_RATE = 2.5
EULER = 0.5772156649
REPORT = "struct<score:double,passages:array<struct<start:int,end:int,log_odds:double>>>"


def slots(word: bytes) -> tuple[int, int]:
    """The table places of a word and of its stem."""
    stem = word[:4 * STEM_LETTERS].decode(errors="ignore")[:STEM_LETTERS].encode()
    return xxhash.xxh32_intdigest(word) % SLOTS, xxhash.xxh32_intdigest(stem, 1) % SLOTS


def segments(gains: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in one pass.

    Each holds no better segment and is held by none.  Only words that gain start or end one.
    """
    after = np.cumsum(gains)
    # Sum before, sum after, start, end, and the nearest earlier one with a lower sum before it.
    found: list[tuple[float, float, int, int, int]] = []
    for i in np.flatnonzero(gains > 0):
        low, high, start = float(after[i] - gains[i]), float(after[i]), int(i)
        j = len(found) - 1
        while j >= 0 and found[j][0] >= low:
            j = found[j][4]
        while j >= 0 and found[j][1] < high:
            low, _, start, _, before = found[j]
            del found[j:]
            j = before
        found.append((low, high, start, int(i) + 1, j))
    return [(s, e, high - low) for low, high, s, e, _ in found]


class PassageFinder:
    """Word log-odds and the chance level of a clean text's best passage."""

    def __init__(self, toxic: np.ndarray, clean: np.ndarray, rate: float = 1.0, log_k: float = 0.0,
                 share: float = 0.1, mean_excess: float = 10.0):
        self.toxic, self.clean = toxic, clean
        self.rate, self.log_k, self.share, self.mean_excess = rate, log_k, share, mean_excess
        # The same number of toxic and clean words would give every word log-odds of 0.
        self.overall = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        self.known: dict[bytes, float] = {}

    def gain(self, word: bytes) -> float:
        own, stem = slots(word)
        p = self.overall
        for slot in (stem, own):
            p = (self.toxic[slot] + PRIOR * p) / (self.toxic[slot] + self.clean[slot] + PRIOR)
        return math.log(p / (1 - p) * (1 - self.overall) / self.overall) - COST

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        words, known = plain_words(text), self.known
        if len(known) > 500_000:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.gain(word)
        gains = np.fromiter(map(known.__getitem__, words), float, len(words))
        gains[1:][(gains[1:] == gains[:-1]) & (gains[1:] > 0)] = -COST  # a word repeated at once gains nothing
        return len(words), segments(gains)

    def excess(self, n: int, found: list[tuple[int, int, float]]) -> float:
        """By how much passages beat chance: exp(-excess) of clean texts have such a best passage."""
        level = self.log_k + math.log(n + 1)
        beaten = sorted((self.rate * s - level for *_, s in found), reverse=True)
        return beaten[0] + sum(x for x in beaten[1:] if x > 0) if beaten else -level

    def probability(self, excess: float) -> float:
        """Chance's exponential tail against toxic texts, whose excess spreads around its mean."""
        log_odds = math.log(self.share / (1 - self.share)) + excess - max(0, excess) / self.mean_excess - math.log(self.mean_excess)
        return 1 / (1 + math.exp(-max(-500.0, log_odds)))

    def calibrate(self, n: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> None:
        """Fit rate and level to clean texts of n words by the moments of their best passages."""
        clean = ~toxic
        if clean.any():
            self.rate = MAX_RATE
            for _ in range(20 if best[clean].std() > 0 else 0):
                rest = best[clean] - np.log(n[clean] + 1) / self.rate
                self.rate = min(MAX_RATE, math.pi / math.sqrt(6 * max(rest.var(), 1e-6)))
            self.log_k = float((self.rate * best[clean] - np.log(n[clean] + 1)).mean()) - EULER
        self.share = float(np.clip(toxic.mean() if len(toxic) else 0.1, 0.001, 0.5))
        if toxic.any():
            self.mean_excess = max(2.0, float((self.rate * best[toxic] - self.log_k - np.log(n[toxic] + 1)).mean()))


def train(docs: DataFrame, labels: DataFrame) -> PassageFinder:
    """Learn from texts with a label ``toxic`` of 0 or 1.

    The sample is bounded, so its ids can be sent to all tasks.  Four fifths give the log-odds,
    the rest the chance level: words that were never counted must not look surprising.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    chosen = labels.where(draw < share).withColumn("level", draw >= 0.8 * share)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "level")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                # Once per text: a text that repeats a word says no more about it.
                at = {slot for word in set(plain_words(text.as_py())) for slot in slots(word)}
                sums[toxic.as_py(), list(at)] += 1
        used = np.flatnonzero(sums.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, sums[1, used], sums[0, used])], ["slot", "toxic", "clean"])

    table_ = (rows.where("not level").select("text", "toxic").mapInArrow(count, "slot long, toxic long, clean long")
              .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    toxic, clean = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    toxic[table_.slot], clean[table_.slot] = table_.toxic, table_.clean
    finder = PassageFinder(toxic, clean)
    weights = docs.sparkSession.sparkContext.broadcast((toxic, clean))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PassageFinder(*weights.value)
        for batch in batches:
            found = [own.passages(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array([max((s for *_, s in f), default=0.0) for _, f in found], pa.float64()),
                 batch.column(1)], ["n", "best", "toxic"])

    level = rows.where("level").select("text", "toxic").mapInArrow(best, "n long, best double, toxic int").toPandas()
    finder.calibrate(level.n.to_numpy(float), level.best.to_numpy(float), level.toxic.to_numpy() == 1)
    return finder


def toxicity(text: Column, finder: PassageFinder, spark: SparkSession) -> Column:
    """The probability that each text is toxic, and its significant passages in word positions.

    Null and empty texts have no passage and the lowest probability.
    """
    model = spark.sparkContext.broadcast(
        (finder.toxic, finder.clean, finder.rate, finder.log_k, finder.share, finder.mean_excess))

    @F.arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        own, rows = PassageFinder(*model.value), []
        for text in texts:
            n, found = own.passages(text.as_py())
            rows.append({"score": own.probability(own.excess(n, found)),
                         "passages": [{"start": s, "end": e, "log_odds": x} for s, e, x in found
                                      if math.exp(-own.excess(n, [(s, e, x)])) < SIGNIFICANT]})
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return report.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = share_of_ids("doc_id", 3) == 1
    finder = train(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    found = toxicity(F.col("text"), finder, spark)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"),
        F.size("t.passages").alias("n_passages"))
