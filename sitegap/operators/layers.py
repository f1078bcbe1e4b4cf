"""Map-layer columns: score colour ramp and rent bar height."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegap.operators.insights import ALL
from sitegap.sources.schemas import SCORE_COLUMNS

ALPHA = 200
MAX_ELEVATION = 100000.0


def _with_colors(df: DataFrame) -> DataFrame:
    bounds = F.broadcast(df.agg(F.min("void_score").alias("__lo"), F.max("void_score").alias("__hi")))
    j = df.crossJoin(bounds)
    s, lo, hi = F.col("void_score"), F.col("__lo"), F.col("__hi")
    t = F.when(hi == lo, F.lit(0.0)).otherwise((s - lo) / (hi - lo))
    low_u = t / 0.5
    high_u = (t - 0.5) / 0.5
    # Red (220, 50, 50) blends to yellow (255, 200, 50) below the middle, then yellow to
    # green (0, 200, 100); channels are truncated to integers.
    r = F.when(t < 0.5, F.lit(220.0) + F.lit(35.0) * low_u).otherwise(F.lit(255.0) * (F.lit(1.0) - high_u))
    g = F.when(t < 0.5, F.lit(50.0) + F.lit(150.0) * low_u).otherwise(F.lit(200.0))
    b = F.when(t < 0.5, F.lit(50.0)).otherwise(F.lit(50.0) + F.lit(50.0) * high_u)

    def trunc(c):
        return F.when(s.isNotNull(), F.floor(c).cast("int"))

    return j.select(*df.columns, trunc(r).alias("color_r"), trunc(g).alias("color_g"), trunc(b).alias("color_b"),
                    F.lit(ALPHA).cast("int").alias("color_a"))


def _with_elevation(df: DataFrame) -> DataFrame:
    top = F.broadcast(df.agg(F.max("rent_index").alias("__max_rent")))
    j = df.crossJoin(top)
    m = F.col("__max_rent")
    elev = F.when(F.col("rent_index").isNull() | m.isNull() | (m == 0), F.lit(0.0)).otherwise(
        F.col("rent_index") / m * F.lit(MAX_ELEVATION))
    return j.select(*df.columns, elev.alias("elevation"))


def score_colors(scores: DataFrame) -> DataFrame:
    return _with_colors(scores).select("cell_id", "cuisine_type", "void_score", "color_r", "color_g", "color_b",
                                       "color_a")


def rent_elevation(scores: DataFrame) -> DataFrame:
    return _with_elevation(scores).select("cell_id", "cuisine_type", "rent_index", "elevation")


def map_layer(scores: DataFrame, cuisine: str = ALL) -> DataFrame:
    """Scores with colour and height computed over all rows, then narrowed to a cuisine."""
    layer = _with_elevation(_with_colors(scores.select(*SCORE_COLUMNS)))
    if cuisine != ALL:
        layer = layer.where(F.col("cuisine_type") == F.lit(cuisine))
    return layer
