"""Applying the listing change feed to the listings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGED_COLUMNS = ["business_id", "name", "city", "state", "postal_code", "latitude", "longitude", "stars",
                  "review_count", "is_open", "categories"]
RECORD_FIELDS = [c for c in MERGED_COLUMNS if c != "business_id"]


def change_order_key() -> Column:
    """Struct whose maximum is a listing's latest change: changed_at, then ingested_at, then
    change_id.  Copies of one change are equal, so re-deliveries cannot change the maximum."""
    return F.struct("changed_at", "ingested_at", "change_id", "op", "record")


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per business_id with its latest change (a max aggregate: partial,
    map-side, safe for listings that change very often)."""
    return (changes.groupBy("business_id").agg(F.max(change_order_key()).alias("c"))
            .select("business_id", F.col("c.changed_at").alias("changed_at"),
                    F.col("c.ingested_at").alias("ingested_at"), F.col("c.change_id").alias("change_id"),
                    F.col("c.op").alias("op"), F.col("c.record").alias("record")))


def upsert_rows(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("op") == "upsert").select(
        "business_id", *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS])


def newer_changes(changes: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The latest change of each listing, without those that ``applied`` has already."""
    latest = latest_changes(changes)
    if applied is None:
        return latest
    order = ["changed_at", "ingested_at", "change_id"]
    known = applied.select("business_id", F.struct(*order).alias("applied"))
    return (latest.join(known, "business_id", "left")
            .where(F.col("applied").isNull() | (F.struct(*order) > F.col("applied"))).drop("applied"))


def merge_place_changes(places: DataFrame, changes: DataFrame) -> DataFrame:
    """Untouched listings keep all their rows; a changed listing has one row from its
    latest upsert, or none after a delete."""
    return apply_latest(places, latest_changes(changes))


def apply_latest(places: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`merge_place_changes` for changes of which only each listing's latest is left."""
    untouched = places.select(*MERGED_COLUMNS).join(latest.select("business_id"), "business_id", "left_anti")
    return untouched.unionByName(upsert_rows(latest))


def listing_history(changes: DataFrame) -> DataFrame:
    """One row per state a listing has had, with the time from and until which it held.

    Of changes with the same ``changed_at`` only the last to arrive counts; a delete ends the
    state before it and starts none."""
    last = (changes.groupBy("business_id", "changed_at")
            .agg(F.max(F.struct("ingested_at", "change_id", "op", "record")).alias("c")))
    following = F.lead("changed_at").over(Window.partitionBy("business_id").orderBy("changed_at"))
    return (last.withColumn("valid_to", following).where(F.col("c.op") == "upsert")
            .select("business_id", F.col("changed_at").alias("valid_from"), "valid_to",
                    *[F.col(f"c.record.{f}").alias(f) for f in RECORD_FIELDS]))


# Reference SQL (DuckDB dialect) over ``places`` and ``place_changes``.
LISTING_HISTORY_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id, changed_at
                                 ORDER BY ingested_at DESC, change_id DESC) AS rn
    FROM place_changes) r
  WHERE rn = 1
), timed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY business_id ORDER BY changed_at) AS valid_to FROM kept
)
SELECT business_id, changed_at AS valid_from, valid_to, record.name, record.city, record.state, record.postal_code,
       record.latitude, record.longitude, record.stars, record.review_count, record.is_open, record.categories
FROM timed WHERE op = 'upsert'
"""

MERGED_PLACES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY changed_at DESC, ingested_at DESC, change_id DESC) AS rn
    FROM place_changes) r
  WHERE rn = 1
)
SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, review_count, is_open, categories
FROM places p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.business_id = p.business_id)
UNION ALL
SELECT business_id, record.name, record.city, record.state, record.postal_code, record.latitude, record.longitude,
       record.stars, record.review_count, record.is_open, record.categories
FROM latest WHERE op = 'upsert'
"""
