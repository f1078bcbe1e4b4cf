"""Markets and the ground around them: listings per area, and competitors in the next cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegap.functions.h3cells import with_h3_cell
from sitegap.functions.h3shapes import cell_area_km2, cell_neighbours
from sitegap.operators.markets import DEFAULT_RESOLUTION, market_aggregates
from sitegap.operators.scoring import attach_rent, weighted_score, with_factors


def competitor_density(points: DataFrame, resolutions: tuple[int, ...] = (7, 8, 9)) -> DataFrame:
    """Listings per square kilometre of every occupied cell, at each resolution.

    ``points`` is the stored table of :func:`sitegap.operators.markets.listings_per_point`.  Every
    cell counts with its own area: cells of one resolution differ by up to a factor of two."""
    def at(resolution: int) -> DataFrame:
        cells = (with_h3_cell(points, resolution=resolution).groupBy("cell_id")
                 .agg(F.sum("listings").alias("listings"), F.min(F.struct("latitude", "longitude")).alias("inside")))
        area = cell_area_km2(F.col("inside.latitude"), F.col("inside.longitude"), resolution)
        return cells.select(F.lit(resolution).cast("int").alias("resolution"), "cell_id", "listings", area.alias("area_km2"))

    return (reduce(DataFrame.unionAll, map(at, resolutions))
            .withColumn("listings_per_km2", F.col("listings") / F.col("area_km2")))


def located_markets(rows: DataFrame) -> DataFrame:
    """Markets from listings that carry cell_id and cuisine_type, with the place of one of them.

    The mean position of a market's listings may be rounded out of its cell; ``inside`` never is."""
    return rows.groupBy("cell_id", "cuisine_type").agg(
        *market_aggregates(rows), F.min(F.struct("latitude", "longitude")).alias("inside"))


def nearby_competitors(markets: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Add the competitors of the same cuisine in the neighbouring cells to :func:`located_markets`.

    Every market hands its count to the cells around it, where counts of one cuisine add up."""
    cells = markets.groupBy("cell_id").agg(F.min("inside").alias("p")).select("cell_id", "p.*")
    around = (markets.select("cell_id", "cuisine_type", "competitor_count").join(cell_neighbours(cells, resolution), "cell_id")
              .groupBy(F.col("neighbour_id").alias("cell_id"), "cuisine_type")
              .agg(F.sum("competitor_count").alias("nearby_competitors")))
    return (markets.join(around, ["cell_id", "cuisine_type"], "left")
            .withColumn("nearby_competitors", F.coalesce("nearby_competitors", F.lit(0).cast("bigint"))))


def catchment_scores(markets: DataFrame, rents: DataFrame) -> DataFrame:
    """Score markets as usual, and again with the competitors of :func:`nearby_competitors` counted in.

    Rent, its imputation and reviews stay the market's own; the bounds are those of the new counts."""
    scored = with_factors(attach_rent(markets, rents)).withColumn("void_score", weighted_score())
    widened = scored.select("cell_id", "cuisine_type", F.col("competitor_count").alias("own_competitors"), "nearby_competitors",
                            (F.col("competitor_count") + F.col("nearby_competitors")).alias("competitor_count"),
                            "total_reviews", "rent_index", "void_score")
    return (with_factors(widened).withColumn("catchment_score", weighted_score())
            .select("cell_id", "cuisine_type", F.col("own_competitors").alias("competitor_count"), "nearby_competitors",
                    "void_score", "catchment_score"))
