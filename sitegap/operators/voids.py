"""Cuisines that a neighbourhood lacks altogether."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegap.operators.insights import ALL, cuisine_options
from sitegap.operators.markets import markets_from_partials
from sitegap.operators.scoring import attach_rent, match_stats, weighted_score, with_factors


def cells_from_partials(partials: DataFrame) -> DataFrame:
    """Reviews and most frequent postal code (lowest on a tie) of each cell, all cuisines together."""
    codes = partials.groupBy("cell_id", "postal_code").agg(F.sum("n").alias("n"), F.sum("review_sum").alias("reviews"))
    code = F.when(F.col("postal_code").isNotNull(), F.struct((-F.col("n")).alias("fewest"), "postal_code"))
    return (codes.groupBy("cell_id").agg(F.sum("reviews").alias("total_reviews"), F.min(code).alias("code"))
            .select("cell_id", "total_reviews", F.col("code.postal_code").alias("dominant_zip")))


def unserved_markets(partials: DataFrame, rents: DataFrame) -> DataFrame:
    """Score the pairs of an occupied cell and an offered cuisine that no listing serves.

    ``partials`` is the stored table of :func:`sitegap.operators.markets.market_partials`.  At most
    forty cuisines are offered, so there are at most forty rows a cell.  Cells without a known rent
    get the one that existing markets are given."""
    markets = markets_from_partials(partials)
    offered = [r.cuisine_type for r in cuisine_options(markets).collect() if r.cuisine_type != ALL]
    usual_rent = match_stats(attach_rent(markets, rents)).select("imputed_rent")
    cells = attach_rent(cells_from_partials(partials).withColumn("competitor_count", F.lit(0).cast("bigint")), rents)
    priced = (cells.crossJoin(F.broadcast(usual_rent))
              .withColumn("rent_index", F.coalesce("rent_index", "imputed_rent")).drop("imputed_rent"))
    pairs = priced.withColumn("cuisine_type", F.explode(F.array(*map(F.lit, offered)).cast("array<string>")))
    unserved = pairs.join(markets.select("cell_id", "cuisine_type"), ["cell_id", "cuisine_type"], "left_anti")
    return with_factors(unserved).select("cell_id", "cuisine_type", "total_reviews", "dominant_zip", "rent_index",
                                         weighted_score().alias("void_score"))


def recommend_cuisines(markets: DataFrame, store) -> DataFrame:
    """Rank the offered cuisines that a cell lacks by how often they occur beside those it has.

    The likeness of two cuisines is the number of cells with both, divided by the geometric mean of
    the cells with either; ``fit`` is the mean likeness to the cuisines of the cell, 0 if it has none.
    Cells with the same offered cuisines are worked out once.  ``store(frame, name)`` writes a table
    and reads it back."""
    offered = F.array(*[F.lit(r.cuisine_type) for r in cuisine_options(markets).collect() if r.cuisine_type != ALL]).cast("array<string>")
    own = F.when(F.array_contains(offered, F.col("cuisine_type")), F.col("cuisine_type"))
    cells = store(markets.groupBy("cell_id").agg(F.array_sort(F.collect_set(own)).alias("has")), "cells")
    kinds = store(cells.groupBy("has").agg(F.count("*").alias("cells")), "kinds")
    both = (kinds.withColumn("a", F.explode("has")).withColumn("b", F.explode("has"))
            .groupBy("a", "b").agg(F.sum("cells").alias("n")))
    alone = both.where("a = b")
    likeness = (both.join(alone.select("a", F.col("n").alias("n_a")), "a").join(alone.select("b", F.col("n").alias("n_b")), "b")
                .select(F.col("a").alias("cuisine_type"), F.col("b").alias("beside"),
                        (F.col("n") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("likeness")))
    gaps = (kinds.withColumn("cuisine_type", F.explode(F.array_except(offered, "has")))
            .select("has", "cuisine_type", F.explode_outer("has").alias("beside")))
    fits = (gaps.join(likeness, ["cuisine_type", "beside"], "left").groupBy("has", "cuisine_type")
            .agg(F.round(F.avg(F.coalesce("likeness", F.lit(0.0))), 6).alias("fit")))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("fit")).alias("unfit"), "cuisine_type")))
    ranked = fits.groupBy("has").agg(best_first.alias("gaps"))
    return (cells.join(ranked, "has").select("cell_id", F.posexplode("gaps").alias("at", "gap"))
            .select("cell_id", "gap.cuisine_type", F.abs("gap.unfit").alias("fit"), (F.col("at") + 1).alias("rank")))
