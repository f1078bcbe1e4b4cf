"""The usual range of rents, from stored summaries that are renewed cuisine by cuisine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LEVELS = {"low_rent": 0.25, "median_rent": 0.5, "high_rent": 0.75}
SUMMARY = "cuisine_type string, rent double, markets bigint, version int"


def read_summaries(spark, path: str) -> DataFrame | None:
    """The latest summary of each cuisine under ``path``; None before the first."""
    try:
        stored = spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException:
        return None
    latest = stored.groupBy(F.col("cuisine_type").alias("c")).agg(F.max("version").alias("v"))
    return stored.join(latest, F.col("cuisine_type").eqNullSafe(F.col("c")) & (F.col("version") == F.col("v"))).drop("c", "v")


def renew_summaries(path: str, priced: DataFrame, changed: DataFrame | None = None) -> DataFrame:
    """Store how many markets of each cuisine have which rent, and return all summaries.

    ``priced`` holds markets with cuisine_type and rent_index (null: left out).  With ``changed``, a table of cuisine_type
    values, only markets of these cuisines are read and only their summaries are renewed.  Rents come
    from postal codes, so a summary never has more rows than there are codes.  New summaries are added
    beside the old ones, so a run that stops halfway changes nothing."""
    before = read_summaries(priced.sparkSession, path)
    version = 0 if before is None else (before.agg(F.max("version")).first()[0] or 0) + 1
    markets = priced.where("rent_index is not null").select("cuisine_type", F.col("rent_index").alias("rent"))
    if changed is not None:
        # A cuisine that lost its last market gets an empty summary.
        markets = changed.select("cuisine_type").distinct().join(markets, "cuisine_type", "left")
    summaries = markets.groupBy("cuisine_type", "rent").agg(F.count("rent").alias("markets"))
    summaries.withColumn("version", F.lit(version)).write.mode("append").parquet(path)
    return read_summaries(priced.sparkSession, path)


def rent_levels(summaries: DataFrame) -> DataFrame:
    """Quartiles of the rents of each cuisine's markets, and of all markets in a row without a cuisine.

    All are exact: the lowest rent that at least the given share of markets does not exceed."""
    own = summaries.where("markets > 0").select(F.lit(False).alias("all"), "cuisine_type", "rent", "markets")
    total = own.groupBy("rent").agg(F.sum("markets").alias("markets")).select(
        F.lit(True).alias("all"), F.lit(None).cast("string").alias("cuisine_type"), "rent", "markets")
    group = Window.partitionBy("all", "cuisine_type")
    ranked = own.unionAll(total).withColumns({"through": F.sum("markets").over(group.orderBy("rent")),
                                              "total": F.sum("markets").over(group)})
    return ranked.groupBy("all", "cuisine_type").agg(
        F.max("total").alias("markets"),
        *[F.min(F.when(F.col("through") >= share * F.col("total"), F.col("rent"))).alias(n) for n, share in LEVELS.items()]).drop("all")
