"""Rent index operators: snapshot of one month, long history, profile, repeated codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegap.functions.columns import zip_from_number
from sitegap.sources.tables import month_columns


def choose_period(rent_wide: DataFrame, period: str | None = None, source: str = "rent file") -> str:
    """The given month column, else the greatest rent_YYYY_MM_DD name (text order)."""
    months = month_columns(rent_wide.columns)
    if period is not None:
        if period not in rent_wide.columns:
            raise ValueError(f"{source}: period column {period!r} does not exist")
        return period
    if not months:
        raise ValueError(f"{source}: no month column of the form rent_YYYY_MM_DD")
    return months[-1]


def rent_snapshot(rent_wide: DataFrame, period: str | None = None, source: str = "rent file") -> DataFrame:
    """zip_code, state_name, rent_index for rows with a positive rent in the chosen month."""
    col = choose_period(rent_wide, period, source)
    rent = F.col(f"`{col}`").cast("double")
    zip_code = zip_from_number(F.col("region_name"))
    return (rent_wide.select(zip_code.alias("zip_code"), F.col("state_name"), rent.alias("rent_index"))
            .where(F.col("zip_code").isNotNull() & F.col("rent_index").isNotNull()
                   & ~F.isnan("rent_index") & (F.col("rent_index") > 0)))


def rent_by_zip(snapshot: DataFrame) -> DataFrame:
    """One rent per postal code: repeated codes are averaged so the join cannot fan out."""
    return snapshot.groupBy("zip_code").agg(F.avg("rent_index").alias("rent_index"))


def period_date(name: F.Column) -> F.Column:
    return F.to_date(F.substring(name, 6, 10), "yyyy_MM_dd")


def rent_history_long(rent_wide: DataFrame) -> DataFrame:
    """One row per (region row, month) with a non-null value."""
    months = month_columns(rent_wide.columns)
    entries = [F.struct(F.lit(m).alias("m"), F.col(f"`{m}`").cast("double").alias("v")) for m in months]
    long = rent_wide.select("region_id", zip_from_number(F.col("region_name")).alias("zip_code"),
                            F.explode(F.array(*entries)).alias("e"))
    return long.where(F.col("e.v").isNotNull()).select(
        "region_id", "zip_code", period_date(F.col("e.m")).alias("period"), F.col("e.v").alias("rent"))


def rent_profile(rent_wide: DataFrame, period: str | None = None, source: str = "rent file") -> DataFrame:
    months = month_columns(rent_wide.columns)
    snap = rent_snapshot(rent_wide, period, source)
    raw = rent_wide.agg(F.count(F.lit(1)).alias("raw_rows"))
    valid = snap.agg(F.count(F.lit(1)).alias("valid_rows"), F.min("rent_index").alias("min_rent"),
                     F.round(F.avg("rent_index"), 0).alias("mean_rent"), F.max("rent_index").alias("max_rent"))
    return raw.crossJoin(valid).select(
        "raw_rows", "valid_rows", (F.col("raw_rows") - F.col("valid_rows")).alias("dropped_rows"),
        F.lit(len(rent_wide.columns)).cast("int").alias("column_count"),
        period_date(F.lit(months[0])).alias("first_period"), period_date(F.lit(months[-1])).alias("last_period"),
        "min_rent", "mean_rent", "max_rent")


def duplicate_rent_codes(snapshot: DataFrame) -> DataFrame:
    return (snapshot.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("rent_index").alias("min_rent"),
        F.max("rent_index").alias("max_rent"), F.avg("rent_index").alias("mean_rent"))
        .where(F.col("rows") > 1))


# Reference SQL (DuckDB dialect) over ``rent_wide`` whose latest month is rent_2026_10_31.
RENT_SNAPSHOT_SQL = """
SELECT CASE WHEN length(CAST(region_name AS VARCHAR)) >= 5 THEN CAST(region_name AS VARCHAR)
            ELSE lpad(CAST(region_name AS VARCHAR), 5, '0') END AS zip_code,
       state_name, rent_2026_10_31 AS rent_index
FROM rent_wide
WHERE region_name IS NOT NULL AND rent_2026_10_31 IS NOT NULL AND NOT isnan(rent_2026_10_31)
  AND rent_2026_10_31 > 0
"""

DUPLICATE_RENT_CODES_SQL = """
SELECT zip_code, count(*) AS rows, min(rent_index) AS min_rent, max(rent_index) AS max_rent,
       avg(rent_index) AS mean_rent
FROM (""" + RENT_SNAPSHOT_SQL + """) s
GROUP BY zip_code
HAVING count(*) > 1
"""
