"""Dashboard and report operators over scored markets.

Rankings use one ordering everywhere: void_score descending with nulls last, then cell_id,
then cuisine_type.  Top-k cuts are ``orderBy().limit()`` (a bounded top-k, not a full sort);
top-k per group uses a ranked window filter, which Spark turns into a partial
per-partition group limit before the shuffle, so a hot group ships at most k rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegap.functions.columns import NON_CUISINE_LABELS, desc_nulls_last_order, digits_only_zip
from sitegap.operators.ranking import global_rank
from sitegap.operators.scoring import weighted_score
from sitegap.sources.schemas import SCORE_COLUMNS

ALL = "All"
RANK_ORDER = ("void_score", "cell_id", "cuisine_type")


def ranked(df: DataFrame) -> list:
    return desc_nulls_last_order(*RANK_ORDER)


def top_markets(scores: DataFrame, k: int) -> DataFrame:
    return scores.orderBy(*ranked(scores)).limit(k)


def dashboard_filter(scores: DataFrame, min_reviews: int = 100, cuisine: str = ALL) -> DataFrame:
    out = scores.where(F.col("total_reviews") >= F.lit(min_reviews))
    if cuisine != ALL:
        out = out.where(F.col("cuisine_type") == F.lit(cuisine))
    return out


def location_labels(lookup: DataFrame) -> DataFrame:
    """'City, ST' per US postal code with at least one place entry (first entry wins)."""
    first = F.get(F.col("places"), 0)
    return (lookup.where((F.col("country") == "US") & (F.size("places") > 0))
            .select("zip_code", F.concat(first["place_name"], F.lit(", "), first["state_abbreviation"]).alias("label")))


def with_location(df: DataFrame, code_col: str, lookup: DataFrame, out: str = "location") -> DataFrame:
    """Adds the readable location of a postal-code column, 'Unknown' when it does not resolve."""
    labels = location_labels(lookup).withColumnRenamed("zip_code", "__loc_key")
    keyed = df.withColumn("__loc_key", digits_only_zip(F.col(code_col)))
    j = keyed.join(labels, "__loc_key", "left")
    return j.withColumn(out, F.coalesce(F.col("label"), F.lit("Unknown"))).drop("__loc_key", "label")


def zip_location(places: DataFrame, lookup: DataFrame) -> DataFrame:
    codes = places.where(F.col("postal_code").isNotNull()).select("postal_code").distinct()
    return with_location(codes, "postal_code", lookup).select("postal_code", "location")


def dashboard_report(scores: DataFrame, lookup: DataFrame, min_reviews: int = 100, cuisine: str = ALL,
                     k: int = 5) -> DataFrame:
    top = top_markets(dashboard_filter(scores, min_reviews, cuisine), k)
    # The window runs over at most k rows left by the limit.
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*ranked(top))).cast("int"))
    located = with_location(numbered, "dominant_zip", lookup)
    return located.select("rank", "void_score", "location", "dominant_zip", "cuisine_type", "competitor_count",
                          "rent_index", "total_reviews", "avg_rating")


def opportunity_matrix(scores: DataFrame, min_reviews: int = 100, cuisine: str = ALL, k: int = 2000) -> DataFrame:
    top = top_markets(dashboard_filter(scores, min_reviews, cuisine), k)
    return top.select("cell_id", "cuisine_type", "rent_index", "competitor_count", "total_reviews", "void_score")


def sweet_spot(matrix: DataFrame) -> DataFrame:
    """Flags points with rent between its minimum and median and competition at or below
    its median (interpolated medians over the chart's rows)."""
    stats = matrix.agg(F.min("rent_index").alias("rent_low"), F.median("rent_index").alias("rent_median"),
                       F.median("competitor_count").alias("competitors_median"))
    j = matrix.crossJoin(F.broadcast(stats))
    inside = (F.col("rent_index").between(F.col("rent_low"), F.col("rent_median"))
              & (F.col("competitor_count") >= 0) & (F.col("competitor_count") <= F.col("competitors_median")))
    return j.select("cell_id", "cuisine_type", "rent_index", "competitor_count", "rent_low", "rent_median",
                    F.col("competitors_median").cast("double").alias("competitors_median"),
                    F.coalesce(inside, F.lit(False)).alias("in_sweet_spot"))


def exclude_non_cuisines(scores: DataFrame, labels=NON_CUISINE_LABELS) -> DataFrame:
    return scores.where(~F.col("cuisine_type").isin(*labels))


def cuisine_options(scores: DataFrame, n: int = 40) -> DataFrame:
    counts = exclude_non_cuisines(scores).groupBy("cuisine_type").agg(F.count(F.lit(1)).alias("markets"))
    top = counts.orderBy(F.col("markets").desc(), F.col("cuisine_type").asc()).limit(n)
    numbered = top.select(F.row_number().over(Window.orderBy("cuisine_type")).cast("int").alias("position"),
                          "cuisine_type")
    spark = scores.sparkSession
    first = spark.createDataFrame([(0, ALL)], "position int, cuisine_type string")
    return first.unionByName(numbered)


def saturated_cuisines(scores: DataFrame, n: int = 10) -> DataFrame:
    sums = scores.groupBy("cuisine_type").agg(F.sum("competitor_count").alias("total_competitors"))
    return sums.orderBy(F.col("total_competitors").desc(), F.col("cuisine_type").asc()).limit(n)


def review_threshold_range(scores: DataFrame, default_value: int = 100) -> DataFrame:
    upper = F.coalesce(F.floor(F.max("total_reviews") * F.lit(0.1)), F.lit(0)).cast("bigint")
    return scores.agg(F.lit(0).cast("bigint").alias("lower"), upper.alias("upper"),
                      F.lit(default_value).cast("bigint").alias("default_value"))


def best_market_per_cuisine(scores: DataFrame) -> DataFrame:
    """The first market per cuisine under the ranking order, as a min over an order key:
    a plain partial aggregation, so a cuisine with millions of markets is not sorted."""
    key = F.struct(F.col("void_score").isNull().alias("nulls_last"), (-F.col("void_score")).alias("neg_score"),
                   F.col("cell_id").alias("cell"), F.struct(*[F.col(c) for c in SCORE_COLUMNS]).alias("row"))
    best = scores.groupBy("cuisine_type").agg(F.min(key).alias("best"))
    return best.select(*[F.col(f"best.row.{c}").alias(c) for c in SCORE_COLUMNS])


def top_markets_per_city(scores: DataFrame, lookup: DataFrame, k: int = 3) -> DataFrame:
    located = with_location(scores, "dominant_zip", lookup)
    w = Window.partitionBy("location").orderBy(*ranked(located))
    top = located.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("location", F.col("rank").cast("int").alias("rank"), "cell_id", "cuisine_type", "void_score",
                      "dominant_zip")


def weight_sensitivity(factors: DataFrame, weights=((0.4, 0.3, 0.3), (0.6, 0.2, 0.2), (0.2, 0.4, 0.4))) -> DataFrame:
    """Scores and ranks of every market under each weighting.  Ranks come from a
    range-partitioned sort plus per-partition offsets, never a single-task window."""
    sets = [factors.select(F.lit(i).cast("int").alias("weight_set"), "cell_id", "cuisine_type",
                           weighted_score(w).alias("void_score"))
            for i, w in enumerate(weights, start=1)]
    scored = sets[0]
    for s in sets[1:]:
        scored = scored.unionByName(s)
    return global_rank(scored, ["weight_set"], ranked(scored), "rank").select(
        "weight_set", "cell_id", "cuisine_type", "void_score", "rank")


BANDS = [("0-20", 0.0, 20.0), ("20-40", 20.0, 40.0), ("40-60", 40.0, 60.0), ("60-80", 60.0, 80.0),
         ("80-100", 80.0, None)]


def score_band(score: Column) -> Column:
    """The name of a score's band; ``none`` for null."""
    band = F.when(score.isNull(), "none")
    for name, lo, hi in BANDS:
        band = band.when((score >= lo) & (score < hi), name) if hi is not None else band.when(score >= lo, name)
    return band


def score_band_counts(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy(score_band(F.col("void_score")).alias("band")).agg(F.count(F.lit(1)).alias("markets"))
    all_bands = scores.sparkSession.createDataFrame([(b[0],) for b in BANDS], "band string")
    j = all_bands.join(counts, "band", "full_outer")
    return j.select("band", F.coalesce(F.col("markets"), F.lit(0).cast("bigint")).alias("markets"))


def score_summary(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.round(F.min("void_score"), 1).alias("min_score"),
        F.round(F.avg("void_score"), 1).alias("mean_score"),
        F.round(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY void_score)"), 1).alias("median_score"),
        F.round(F.max("void_score"), 1).alias("max_score"),
    )


def approx_score_summary(scores: DataFrame, accuracy: int = 100000) -> DataFrame:
    return scores.agg(
        F.round(F.min("void_score"), 1).alias("min_score"),
        F.round(F.avg("void_score"), 1).alias("mean_score"),
        F.round(F.percentile_approx("void_score", 0.5, accuracy), 1).alias("median_score"),
        F.round(F.max("void_score"), 1).alias("max_score"),
    )


def top_with_rank(scores: DataFrame, k: int) -> DataFrame:
    top = top_markets(scores, k)
    return top.select(F.row_number().over(Window.orderBy(*ranked(top))).cast("int").alias("rank"), *SCORE_COLUMNS)


# Reference SQL (DuckDB dialect) over ``places`` and ``postal_lookup``.
ZIP_LOCATION_SQL = """
WITH codes AS (
  SELECT DISTINCT postal_code, regexp_replace(postal_code, '^\\s+|\\s+$', '', 'g') AS t
  FROM places WHERE postal_code IS NOT NULL
), keyed AS (
  SELECT postal_code,
         CASE WHEN regexp_full_match(t, '[0-9]+') THEN
              CASE WHEN length(CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) >= 5
                   THEN CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END
                   ELSE lpad(CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END, 5, '0') END
         END AS k
  FROM codes
), labels AS (
  SELECT zip_code, places[1].place_name || ', ' || places[1].state_abbreviation AS label
  FROM postal_lookup WHERE country = 'US' AND len(places) > 0
)
SELECT postal_code, coalesce(label, 'Unknown') AS location
FROM keyed LEFT JOIN labels ON keyed.k = labels.zip_code
"""
