"""How markets develop: rising rents and scores before and after a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegap.functions.columns import rent_join_key
from sitegap.operators.ranking import global_rank


def rent_trends(history: DataFrame) -> DataFrame:
    """Per postal code, the months with a rent and the slope of their least-squares line in USD a month.

    ``history`` has ``zip_code``, ``period`` and ``rent``.  Months are numbered by the calendar,
    so a gap counts as time passed."""
    usable = history.where((F.col("rent") > 0) & (F.col("rent") < float("inf")) & ~F.isnan("rent"))
    month = F.year("period") * 12 + F.month("period")
    monthly = usable.groupBy("zip_code", month.alias("month")).agg(F.avg("rent").alias("rent"))
    return monthly.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("months"),
        F.when(F.count(F.lit(1)) > 1, F.round(F.regr_slope("rent", "month"), 4)).alias("trend"))


def market_trends(markets: DataFrame, history: DataFrame) -> DataFrame:
    """Every market with the rent trend of its postal code; rank 1 rises fastest."""
    trends = rent_trends(history).withColumnRenamed("zip_code", "join_key")
    joined = (markets.select("cell_id", "cuisine_type", "dominant_zip",
                             rent_join_key(F.col("dominant_zip")).alias("join_key"))
              .join(trends, "join_key", "left")
              .select("cell_id", "cuisine_type", "dominant_zip",
                      F.coalesce("months", F.lit(0).cast("bigint")).alias("months"), "trend"))
    return global_rank(joined, [], [F.col("trend").desc_nulls_last(), F.col("cell_id").asc(),
                                    F.col("cuisine_type").asc()])


def score_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every market of two scored tables: new, gone or kept, and by how much its score moved."""
    keys = ["cell_id", "cuisine_type"]

    def side(scores, name):
        return scores.select(*keys, F.col("competitor_count").alias(f"competitors_{name}"),
                             F.col("void_score").alias(f"score_{name}"), F.lit(True).alias(f"in_{name}"))

    status = F.when(F.col("in_before").isNull(), "new").when(F.col("in_after").isNull(), "gone").otherwise("kept")
    return side(before, "before").join(side(after, "after"), keys, "full_outer").select(
        *keys, status.alias("status"), "competitors_before", "competitors_after", "score_before", "score_after",
        F.round(F.col("score_after") - F.col("score_before"), 2).alias("score_change"))
