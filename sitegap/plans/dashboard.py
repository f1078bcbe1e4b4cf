"""Everything the dashboard shows, prepared from the stored scores for every cuisine choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegap.operators import insights
from sitegap.plans.scoring import read_stored
from sitegap.sources import schemas


def best_by_choice(scores: DataFrame, choices: DataFrame, min_reviews: int, k: int) -> DataFrame:
    """The k best markets of each choice, ranked; the choice 'All' takes every market."""
    enough = scores.where(F.col("total_reviews") >= min_reviews)
    own = enough.join(F.broadcast(choices.where(F.col("choice") != insights.ALL)),
                      F.col("cuisine_type") == F.col("choice"))
    both = own.unionByName(enough.withColumn("choice", F.lit(insights.ALL)))
    order = Window.partitionBy("choice").orderBy(*insights.ranked(both))
    return both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def sweet_spots(points: DataFrame) -> DataFrame:
    """The opportunity chart of every choice, with the points of low rent and low competition marked."""
    limits = points.groupBy("choice").agg(F.median("rent_index").alias("rent_median"),
                                          F.median("competitor_count").alias("competitors_median"))
    inside = ((F.col("rent_index") <= F.col("rent_median"))
              & (F.col("competitor_count") <= F.col("competitors_median")))
    return points.join(limits, "choice").select(
        "choice", "cell_id", "cuisine_type", "rent_index", "competitor_count", "total_reviews", "void_score",
        "rent_median", "competitors_median", F.coalesce(inside, F.lit(False)).alias("in_sweet_spot"))


def publish_dashboard(spark: SparkSession, scores_path: str, lookup: DataFrame, out: str, min_reviews: int = 100,
                      k: int = 5, chart_points: int = 2000) -> DataFrame:
    """Writes ``best_markets``, ``opportunity_chart``, ``saturated_cuisines`` and ``review_range``
    under ``out``, a new folder, and returns the best markets."""
    scores = read_stored(spark, scores_path, schemas.SCORES)
    choices = insights.cuisine_options(scores).select(F.col("cuisine_type").alias("choice")).distinct()
    best = insights.with_location(best_by_choice(scores, choices, min_reviews, k), "dominant_zip", lookup)
    best.select("choice", "rank", "void_score", "location", "dominant_zip", "cuisine_type", "competitor_count",
                "rent_index", "total_reviews", "avg_rating").write.parquet(f"{out}/best_markets")
    sweet_spots(best_by_choice(scores, choices, min_reviews, chart_points)).write.parquet(f"{out}/opportunity_chart")
    insights.saturated_cuisines(scores).write.parquet(f"{out}/saturated_cuisines")
    insights.review_threshold_range(scores).write.parquet(f"{out}/review_range")
    return spark.read.parquet(f"{out}/best_markets")
