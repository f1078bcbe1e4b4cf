"""Cleaning and data-quality operators over raw business listings."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegap.functions.columns import is_restaurant, primary_cuisine, usable_coordinates
from sitegap.functions.h3cells import with_h3_cell
from sitegap.sources.schemas import ANALYSIS_COLUMNS


def keep_mask(df: DataFrame) -> tuple:
    cat = is_restaurant(F.col("categories"))
    coords = usable_coordinates(F.col("latitude"), F.col("longitude"))
    return cat, coords


def clean_places(places: DataFrame) -> DataFrame:
    """Restaurant rows (case-sensitive 'Restaurants' in categories) with usable coordinates,
    projected to the ten analysis columns.  Repeats are kept: every row is one competitor."""
    cat, coords = keep_mask(places)
    return places.where(cat & coords).select(*ANALYSIS_COLUMNS)


def quarantine_places(places: DataFrame) -> DataFrame:
    """Rows the cleaning rejects, each with the first failing reason."""
    cat, coords = keep_mask(places)
    reason = (F.when(F.col("categories").isNull(), "no_categories")
              .when(~F.col("categories").contains("Restaurants"), "not_restaurant")
              .otherwise("bad_coordinates"))
    return (places.where(~(cat & coords))
            .select("business_id", "categories", "latitude", "longitude", reason.alias("reason")))


def with_cuisine(df: DataFrame) -> DataFrame:
    return df.withColumn("cuisine_type", primary_cuisine(F.col("categories")))


def cleaning_funnel(places: DataFrame, resolution: int = 8) -> DataFrame:
    """One row: raw, in-category, valid-coordinate and indexed counts with the drops between."""
    cat, coords = keep_mask(places)
    staged = places.select(cat.alias("in_cat"), (cat & coords).alias("valid"), "latitude", "longitude")
    staged = with_h3_cell(staged.where("in_cat"), resolution=resolution).select(
        "valid", F.col("cell_id").isNotNull().alias("indexed"))
    cat_counts = staged.agg(F.count(F.lit(1)).alias("category_rows"),
                            F.count_if("valid").alias("valid_rows"),
                            F.count_if(F.col("valid") & F.col("indexed")).alias("indexed_rows"))
    raw = places.agg(F.count(F.lit(1)).alias("raw_rows"))
    j = raw.crossJoin(cat_counts)
    pct = F.when(F.col("raw_rows") > 0, F.round(F.col("category_rows") * 100.0 / F.col("raw_rows"), 1))
    return j.select(
        "raw_rows", "category_rows", pct.alias("category_pct"), "valid_rows", "indexed_rows",
        (F.col("raw_rows") - F.col("category_rows")).alias("dropped_category"),
        (F.col("category_rows") - F.col("valid_rows")).alias("dropped_coordinates"),
        (F.col("valid_rows") - F.col("indexed_rows")).alias("dropped_unindexed"),
    )


def places_quality_profile(places: DataFrame) -> DataFrame:
    """One row per check: count of affected rows, total rows and percentage."""
    checks: list[tuple[str, F.Column]] = []
    for f in places.schema.fields:
        checks.append((f"{f.name}.null", F.col(f.name).isNull()))
    for f in places.schema.fields:
        if isinstance(f.dataType, T.StringType):
            checks.append((f"{f.name}.blank", F.col(f.name).rlike(r"^\s*$")))
    lat, lng = F.col("latitude"), F.col("longitude")
    checks += [
        ("coordinates.zero", (lat == 0) | (lng == 0)),
        ("coordinates.nan", F.isnan(lat) | F.isnan(lng)),
        ("coordinates.out_of_range", (~F.isnan(lat) & ((lat < -90) | (lat > 90)))
         | (~F.isnan(lng) & ((lng < -180) | (lng > 180)))),
        ("postal_code.not_five_digits", F.col("postal_code").isNotNull() & ~F.col("postal_code").rlike(r"^[0-9]{5}\z")),
        ("categories.no_restaurants", F.col("categories").isNotNull() & ~F.col("categories").contains("Restaurants")),
    ]
    counts = places.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, (_, c) in enumerate(checks)])
    distinct_rows = places.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    distinct_ids = places.select("business_id").distinct().agg(F.count(F.lit(1)).alias("distinct_ids"))
    wide = counts.crossJoin(distinct_rows).crossJoin(distinct_ids)
    entries = [F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("count")) for i, (name, _) in enumerate(checks)]
    entries += [F.struct(F.lit("rows.repeated").alias("check"), (F.col("rows") - F.col("distinct_rows")).alias("count")),
                F.struct(F.lit("business_id.repeated").alias("check"), (F.col("rows") - F.col("distinct_ids")).alias("count"))]
    long = wide.select("rows", F.explode(F.array(*entries)).alias("e"))
    return long.select(F.col("e.check").alias("check"), F.col("e.count").alias("count"), "rows",
                       F.when(F.col("rows") > 0, F.col("e.count") * 100.0 / F.col("rows")).alias("pct"))


def duplicate_listings(places: DataFrame) -> DataFrame:
    """Listing ids on more than one row, with their row and distinct-version counts.

    Rows are first collapsed per full row (map-side), so a hot id never ships all its
    repeats through one task."""
    versions = places.groupBy(*places.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("business_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return (per_id.where(F.col("rows") > 1)
            .select("business_id", "rows", "versions", (F.col("versions") == 1).alias("identical")))


def distinct_places(places: DataFrame) -> DataFrame:
    """Each distinct full row once (nulls equal nulls, NaN equals NaN)."""
    return places.distinct()


def preview_places(clean: DataFrame, n: int = 3) -> DataFrame:
    """The n cleaned rows with the smallest business_id (a top-n, not a full sort)."""
    return clean.orderBy("business_id").limit(n)


def top_cuisines(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n cuisines with the most clean rows, ties by name."""
    counts = with_cuisine(clean).groupBy("cuisine_type").agg(F.count(F.lit(1)).alias("place_count"))
    return counts.orderBy(F.col("place_count").desc(), F.col("cuisine_type").asc()).limit(n)


# Reference SQL (DuckDB dialect) over a table named ``places``, used to test the operators.
CLEAN_PLACES_SQL = """
SELECT business_id, name, latitude, longitude, stars, review_count, categories, postal_code, city, state
FROM places
WHERE categories IS NOT NULL AND contains(categories, 'Restaurants')
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude <> 0 AND longitude <> 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

QUARANTINE_PLACES_SQL = """
SELECT business_id, categories, latitude, longitude,
       CASE WHEN categories IS NULL THEN 'no_categories'
            WHEN NOT contains(categories, 'Restaurants') THEN 'not_restaurant'
            ELSE 'bad_coordinates' END AS reason
FROM places
WHERE NOT (categories IS NOT NULL AND contains(categories, 'Restaurants')
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude <> 0 AND longitude <> 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
"""

PRIMARY_CUISINE_SQL = """
SELECT business_id, categories,
       coalesce(list_filter(string_split(categories, ', '), lambda t: t NOT IN ('Restaurants', 'Food'))[1],
                'General') AS cuisine_type
FROM places
"""

TOP_CUISINES_SQL = """
SELECT cuisine_type, count(*) AS place_count
FROM (SELECT coalesce(list_filter(string_split(categories, ', '), lambda t: t NOT IN ('Restaurants', 'Food'))[1],
                      'General') AS cuisine_type
      FROM places
      WHERE categories IS NOT NULL AND contains(categories, 'Restaurants')
        AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
        AND latitude <> 0 AND longitude <> 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) c
GROUP BY cuisine_type
ORDER BY place_count DESC, cuisine_type
LIMIT 10
"""

DUPLICATE_LISTINGS_SQL = """
SELECT business_id, sum(n)::BIGINT AS rows, count(*) AS versions, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM places GROUP BY ALL) v
GROUP BY business_id
HAVING sum(n) > 1
"""
