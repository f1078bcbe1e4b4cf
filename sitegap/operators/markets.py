"""Market aggregation: clean rows binned into H3 cells and grouped per (cell, cuisine)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegap.functions.h3cells import with_h3_cell
from sitegap.operators.places import with_cuisine

DEFAULT_RESOLUTION = 8


def assign_cells(df: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """business_id and the H3 cell of its coordinates (null when unusable), one row per row."""
    return with_h3_cell(df.select("business_id", "latitude", "longitude"), resolution=resolution).select(
        "business_id", "cell_id")


def indexed_rows(clean: DataFrame, resolution: int = DEFAULT_RESOLUTION, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows with cell_id and cuisine_type; ``keep`` names more columns to carry along.

    Clean rows have usable coordinates, so every row gets a cell."""
    cols = ["latitude", "longitude", "stars", "review_count", "categories", "postal_code", *keep]
    return with_cuisine(with_h3_cell(clean.select(*cols), resolution=resolution))


def market_aggregates(rows: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("competitor_count"),
        F.round(F.avg("stars"), 2).alias("avg_rating"),
        F.sum("review_count").alias("total_reviews"),
        F.mode("postal_code", True).alias("dominant_zip"),
        F.round(F.avg("latitude"), 6).alias("latitude"),
        F.round(F.avg("longitude"), 6).alias("longitude"),
    ]


def build_markets(clean: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """One row per (cell_id, cuisine_type) with competitor count, mean rating, demand,
    modal postal code (lowest on a tie) and mean coordinates.

    A single hash aggregation: partial aggregates are built map-side, so a hot cell or
    postal code costs one row per partition in the shuffle, not one per listing."""
    return aggregate_markets(indexed_rows(clean, resolution))


def aggregate_markets(rows: DataFrame) -> DataFrame:
    """Market rows from listings that already carry cell_id and cuisine_type."""
    return rows.groupBy("cell_id", "cuisine_type").agg(*market_aggregates(rows))


def market_partials(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Additive running totals per (cell, cuisine, postal code) and ``by``; the postal code is in
    the key so that the modal code can be found."""
    return rows.groupBy(*by, "cell_id", "cuisine_type", "postal_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("star_sum"), F.count("stars").alias("star_n"),
        F.sum("review_count").alias("review_sum"), F.count("review_count").alias("review_n"),
        F.sum("latitude").alias("lat_sum"), F.sum("longitude").alias("lng_sum"))


def markets_from_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Markets from rows of :func:`market_partials`, apart for each value of ``by``."""
    key = [*by, "cell_id", "cuisine_type"]
    sums = ["n", "star_sum", "star_n", "review_sum", "review_n", "lat_sum", "lng_sum"]
    per_code = partials.groupBy(*key, "postal_code").agg(*[F.sum(c).alias(c) for c in sums])
    # Modal postal code: most rows, lowest code on a tie (nulls never win).
    modal = F.min(F.when(F.col("postal_code").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("postal_code").alias("z"))))
    j = per_code.groupBy(*key).agg(modal.alias("m"), *[F.sum(c).alias(c) for c in sums]).withColumnRenamed("n", "competitor_count")
    return j.select(
        *key, "competitor_count",
        F.round(F.col("star_sum") / F.when(F.col("star_n") > 0, F.col("star_n")), 2).alias("avg_rating"),
        F.when(F.col("review_n") > 0, F.col("review_sum")).alias("total_reviews"),
        F.col("m.z").alias("dominant_zip"),
        F.round(F.col("lat_sum") / F.col("competitor_count"), 6).alias("latitude"),
        F.round(F.col("lng_sum") / F.col("competitor_count"), 6).alias("longitude"))


def distinct_cells(clean: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    rows = indexed_rows(clean, resolution)
    return rows.agg(F.count_distinct("cell_id").alias("cells"))


def approx_distinct_cells(clean: DataFrame, resolution: int = DEFAULT_RESOLUTION, lg_k: int = 14) -> DataFrame:
    """Mergeable HLL sketch estimate: exact while the sketch is in its list/set mode (small
    counts) and about 1% relative error beyond."""
    rows = indexed_rows(clean, resolution)
    return rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg("cell_id", lg_k)).alias("cells"))


def cell_totals(clean: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Per cell: listings, distinct cuisines, summed reviews and mean rating."""
    rows = indexed_rows(clean, resolution)
    per_market = rows.groupBy("cell_id", "cuisine_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_count").alias("reviews"),
        F.sum("stars").alias("star_sum"), F.count("stars").alias("star_n"))
    return per_market.groupBy("cell_id").agg(
        F.sum("n").alias("restaurants"), F.count(F.lit(1)).alias("cuisines"),
        F.sum("reviews").alias("total_reviews"),
        F.round(F.sum("star_sum") / F.sum("star_n"), 2).alias("avg_rating"))


def listings_per_point(clean: DataFrame) -> DataFrame:
    """How many listings of a cuisine stand at the same coordinates."""
    return (with_cuisine(clean.select("latitude", "longitude", "categories"))
            .groupBy("latitude", "longitude", "cuisine_type").agg(F.count(F.lit(1)).alias("listings")))


def resolution_sweep(points: DataFrame, resolutions=(7, 8, 9)) -> DataFrame:
    """Cells, markets and busiest market per resolution, from :func:`listings_per_point`.

    One branch per resolution, unioned.  The branches read ``points`` again, so store it first."""
    branches = []
    for r in resolutions:
        cells = with_h3_cell(points, resolution=r).select(F.lit(r).alias("resolution"), "cell_id", "cuisine_type",
                                                          "listings")
        branches.append(cells)
    stacked = branches[0]
    for b in branches[1:]:
        stacked = stacked.unionByName(b)
    markets = stacked.groupBy("resolution", "cell_id", "cuisine_type").agg(F.sum("listings").alias("n"))
    per_cell = markets.groupBy("resolution", "cell_id").agg(F.count(F.lit(1)).alias("m"), F.max("n").alias("mx"))
    return per_cell.groupBy("resolution").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("m").alias("markets"), F.max("mx").alias("max_competitors"))


def competition_summary(markets: DataFrame) -> DataFrame:
    return markets.agg(
        F.count(F.lit(1)).alias("markets"),
        F.round(F.avg("competitor_count"), 1).alias("avg_competitors"),
        F.max("competitor_count").alias("max_competitors"),
        F.round(F.avg("avg_rating"), 2).alias("overall_avg_rating"),
    )
