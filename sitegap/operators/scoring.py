"""Rent join, imputation and the weighted min-max opportunity ("void") score.

Every whole-table statistic (median rent, factor bounds) is one global aggregate whose
single row is broadcast back with a cross join, so the plan stays lazy and nothing is
collected to the driver.  The markets subtree appears on both sides of that join; Spark
reuses its shuffle exchange instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegap.functions.columns import rent_join_key
from sitegap.sources.schemas import SCORE_COLUMNS

DEFAULT_WEIGHTS = (0.4, 0.3, 0.3)  # supply gap, low rent, demand


def attach_rent(markets: DataFrame, rents: DataFrame) -> DataFrame:
    """Left join on the five-character key of dominant_zip; adds join_key and rent_index.

    ``rents`` has one row per zip_code (see ``rent_by_zip``), so market rows never
    multiply.  The rent side is tiny; Spark broadcasts it when its measured size is under
    the broadcast threshold and falls back to a shuffle join otherwise."""
    keyed = markets.withColumn("join_key", rent_join_key(F.col("dominant_zip")))
    r = rents.select(F.col("zip_code").alias("join_key"), F.col("rent_index"))
    return keyed.join(r, "join_key", "left")


def match_stats(joined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one for each value of ``by``: markets, matched markets, exact discrete median of matched rents and the
    bounds of every score input."""
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_markets"),
        F.count("rent_index").alias("matched_markets"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rent_index)").alias("imputed_rent"),
        F.min("rent_index").alias("rent_min"), F.max("rent_index").alias("rent_max"),
        F.min("competitor_count").alias("count_min"), F.max("competitor_count").alias("count_max"),
        F.min("total_reviews").alias("demand_min"), F.max("total_reviews").alias("demand_max"),
    )


def minmax(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0.5 when all inputs are null or hi = lo; null for a lone null."""
    return (F.when(hi.isNull(), F.lit(0.5)).when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo)))


def with_factors(joined: DataFrame, impute: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds supply_gap, demand, the three scaled factors and the imputed rent.

    With ``by``, rows with equal values there are a table of their own, with its own bounds."""
    j = joined.join(F.broadcast(match_stats(joined, by)), list(by)) if by else joined.crossJoin(F.broadcast(match_stats(joined)))
    rent = F.coalesce(F.col("rent_index"), F.col("imputed_rent")) if impute else F.col("rent_index")
    gap = F.lit(1.0) / (F.col("competitor_count") + 1)
    # Bounds of 1 / (n + 1) come from the bounds of n; the imputed rent lies inside the
    # matched range, so the matched bounds are the bounds after imputation.
    gap_lo = F.lit(1.0) / (F.col("count_max") + 1)
    gap_hi = F.lit(1.0) / (F.col("count_min") + 1)
    demand = F.col("total_reviews").cast("double")
    return j.select(
        *[c for c in joined.columns if c != "rent_index"], rent.alias("rent_index"),
        gap.alias("supply_gap"), demand.alias("demand"),
        minmax(gap, gap_lo, gap_hi).alias("supply_factor"),
        (F.lit(1.0) - minmax(rent, F.col("rent_min"), F.col("rent_max"))).alias("cost_factor"),
        minmax(demand, F.col("demand_min").cast("double"), F.col("demand_max").cast("double")).alias("demand_factor"),
    )


def weighted_score(weights=DEFAULT_WEIGHTS) -> Column:
    ws, wc, wd = (float(w) for w in weights)
    total = (F.lit(ws) * F.col("supply_factor") + F.lit(wc) * F.col("cost_factor")
             + F.lit(wd) * F.col("demand_factor"))
    return F.round(total * 100, 2)


def score_priced(joined: DataFrame, weights=DEFAULT_WEIGHTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Scores of markets that carry their rent, in export column order after ``by``.

    Markets with equal values in ``by`` are scored on their own."""
    return with_factors(joined, by=by).withColumn("void_score", weighted_score(weights)).select(*by, *SCORE_COLUMNS)


def score_markets(markets: DataFrame, rents: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Scored markets in export column order; one row per market, scores in [0, 100]."""
    return score_priced(attach_rent(markets, rents), weights)


def score_factors(markets: DataFrame, rents: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    f = with_factors(attach_rent(markets, rents))
    return f.select("cell_id", "cuisine_type", "supply_gap", "demand", "rent_index", "supply_factor",
                    "cost_factor", "demand_factor", weighted_score(weights).alias("void_score"))


def rent_match_rate(joined: DataFrame) -> DataFrame:
    s = joined.agg(F.count(F.lit(1)).alias("total_markets"), F.count("rent_index").alias("matched_markets"))
    pct = F.when(F.col("total_markets") > 0, F.col("matched_markets") * 100.0 / F.col("total_markets")).otherwise(0.0)
    return s.select("total_markets", "matched_markets", pct.alias("match_pct"), (pct < 50).alias("low_match"))


def unmatched_postal_codes(joined: DataFrame) -> DataFrame:
    return (joined.where(F.col("rent_index").isNull()).groupBy("join_key")
            .agg(F.count(F.lit(1)).alias("markets"), F.sum("competitor_count").alias("places")))


def fill_score_defaults(joined: DataFrame) -> DataFrame:
    return joined.select("cell_id", "cuisine_type",
                         F.coalesce(F.col("competitor_count"), F.lit(0).cast("bigint")).alias("competitor_count"),
                         F.coalesce(F.col("rent_index"), F.lit(0.0)).alias("rent_index"))


def approx_imputed_rent(joined: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median (bounded-memory sketch) of the matched market rents."""
    return joined.agg(F.count("rent_index").alias("matched_markets"),
                      F.percentile_approx("rent_index", 0.5, accuracy).alias("imputed_rent"))
