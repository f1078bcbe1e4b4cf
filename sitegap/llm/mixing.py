"""Mixing sources to target weights by Pareto order sampling.

Every source gets a word budget.  A source whose budget exceeds its size first gives whole
copies of all its documents; the rest of the budget is a sample without replacement.  For it,
each document has random odds u / (1 - u), divided by its inclusion odds, and the documents
with the smallest quotients are taken; one that doesn't fit the rest of the budget is skipped.
At the end, one more document may fill the remainder best.

A document's inclusion odds p / (1 - p) are log1p(words) times a factor of its source, the one at
which the expected words meet the budget.  So longer documents are somewhat likelier, and the
budget buys coherent text before fragments.  The factor is the same for all documents that are
ranked together and cannot change their order, so the quotients leave it out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegap.llm.text import Workspace, table, word_count

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Ranks are cut into so many slices a level; after LEVELS levels a slice holds single documents
#: of any corpus below about SLICES ** LEVELS documents a source.
SLICES, LEVELS = 1024, 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source with its size and word target.

    ``weights`` go to the sources in code-point order, repeating, the null source last.  The
    targets share the size of all sources by weight, but stop at ``max_repeats`` times a
    source's size; the excess goes to the others by weight.  That fixes one level L with
    target = min(cap, weight * L): sources reach their caps in the order of cap / weight, so
    L follows from running sums in that order, as the largest level that its own source can
    still take.  The input here is one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    level = F.try_divide(
        F.col("total") - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target")))


def _with_ranks(docs: DataFrame, goal: DataFrame, size: str, seed: int) -> DataFrame:
    """Add each document's whole copies and its rank, from 0 to 1, for the rest of the budget."""
    goal = goal.select(F.col("source").alias("__s"), F.col("source_size").alias("__source_size"),
                       F.col("target").alias("__target"))
    words = F.col(size)
    u = (F.pmod(F.xxhash64("doc_id", "source", words, F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    quotient = u / (1 - u) / F.log1p(words)
    return (docs.join(goal, F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
            .withColumn("__whole", _whole_copies(F.col("__target"), F.col("__source_size")))
            .withColumn("__rank", F.when(words > 0, quotient / (1 + quotient))))


def _whole_copies(target: Column, source_size: Column) -> Column:
    return F.coalesce(F.floor(F.try_divide(target, source_size.cast("double")) + 1e-9), F.lit(0))


def sample_to_targets(docs: DataFrame, work: Workspace, size: str = "size", seed: int = 17, **targets) -> DataFrame:
    """Add source_size, target and ``copies`` (0 to ``max_repeats``) to documents with a ``size`` column.

    The order depends only on doc_id, source, size and ``seed``, so reruns agree and repeated
    rows are taken together.  Documents without words take part in whole copies only.  Columns
    of these three names are replaced.  The place where a budget runs out is found by
    summing sizes over slices of the ranks, then over slices of that slice: no task ever gathers
    the documents of a source.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = docs.select("doc_id", "source", F.col(size).alias("size"))
    goal = work.store(source_targets(sizes, **targets), "targets")
    ranked = work.store(_with_ranks(sizes, goal, "size", seed).select(
        "source", "size", F.col("__rank").alias("rank")), "ranks")
    # Documents that fit are taken up to the first that does not; from there on a new round goes
    # through those that fit what is left.  A round takes ranks from `first` to `low` up to size `fits`.
    left = F.col("target") - _whole_copies(F.col("target"), F.col("source_size")) * F.col("source_size")
    cuts = goal.select("source", F.lit(0.0).alias("first"), left.alias("fits"))
    rounds: list[DataFrame] = []
    while True:
        cuts = cuts.select("source", "first", "fits", F.col("first").alias("low"), F.lit(1.0).alias("width"), F.col("fits").alias("left"))
        for step in range(LEVELS):
            cuts = work.store(_narrow(ranked, cuts), f"cuts{len(rounds)}_{step}")
        if cuts.isEmpty():
            break
        rounds.append(cuts)
        cuts = cuts.select("source", (F.col("low") + F.col("width")).alias("first"), F.col("left").alias("fits"))
    if not rounds:
        rounds.append(cuts)
    taken_in = work.store(reduce(DataFrame.unionAll, rounds).groupBy(F.col("source").alias("__s")).agg(
        F.collect_list(F.struct("first", "low", "fits")).alias("__rounds"), F.min("left").alias("left")), "rounds")

    def taken(rank: Column, words: Column) -> Column:
        return F.coalesce(F.exists("__rounds", lambda r: (rank >= r["first"]) & (rank < r["low"]) & (words <= r["fits"])), F.lit(False))

    # What is left is less than any other document, but one may come closer to it than none.
    gap = F.abs(F.col("size") - F.col("left"))
    fits = (ranked.join(taken_in, F.col("source").eqNullSafe(F.col("__s")))
            .where(~taken(F.col("rank"), F.col("size")) & (gap < F.col("left")))
            .groupBy(F.col("__s").alias("__f")).agg(F.min_by("rank", F.struct(gap, "rank")).alias("__fit")))
    chosen = work.store(taken_in.join(fits, F.col("__s").eqNullSafe(F.col("__f")), "left").select("__s", "__rounds", "__fit"), "cuts")
    extra = taken(F.col("__rank"), F.col(size)) | F.coalesce(F.col("__rank") == F.col("__fit"), F.lit(False))
    return (_with_ranks(docs, goal, size, seed).join(chosen, F.col("source").eqNullSafe(F.col("__s")), "left")
            .withColumn("copies", (F.col("__whole") + extra.cast("int")).cast("int"))
            .withColumnsRenamed({"__source_size": "source_size", "__target": "target"})
            .drop("__s", "__rounds", "__fit", "__whole", "__rank"))


def _narrow(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """Find, in each source's current range of ranks, the slice in which its budget runs out.

    Only documents of at most ``fits`` words count.  A source without any in its first range is
    done and left out; one whose documents all fit ends after its range.
    """
    at = cuts.withColumnRenamed("source", "__s")
    keys = ["source", "first", "fits", "low", "width", "left"]
    slices = (ranked.join(at, F.col("source").eqNullSafe(F.col("__s")))
              .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + F.col("width")) & (F.col("size") <= F.col("fits")))
              .withColumn("slice", F.floor((F.col("rank") - F.col("low")) / F.col("width") * SLICES))
              .groupBy(*keys, "slice").agg(F.sum("size").alias("slice_words")))
    before = Window.partitionBy("source").orderBy("slice")
    cut = (slices.withColumn("through", F.sum("slice_words").over(before))
           .withColumn("short", F.col("through") <= F.col("left"))
           .groupBy(*keys)
           .agg(F.min_by(F.struct("slice", "slice_words", "through"), F.struct("short", "slice")).alias("cut"),
                F.min("short").alias("all_taken"), F.max("through").alias("all_words")))
    # A range of width 0 stands for a source whose documents have all been gone through.
    narrowed = cut.select(
        "source", "first", "fits",
        F.when(F.col("all_taken"), F.col("low") + F.col("width"))
        .otherwise(F.col("low") + F.col("cut.slice") * F.col("width") / SLICES).alias("low"),
        F.when(F.col("all_taken"), F.lit(0.0)).otherwise(F.col("width") / SLICES).alias("width"),
        (F.col("left") - F.when(F.col("all_taken"), F.col("all_words"))
         .otherwise(F.col("cut.through") - F.col("cut.slice_words"))).alias("left"))
    return narrowed.unionAll(cuts.where("width = 0").select(narrowed.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix with source weights 1, 2, 3, repeating."""
    work = Workspace(spark, "source-mix")
    docs = work.store(table(spark, data_dir, "documents")
                      .select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return (sample_to_targets(docs, work)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
