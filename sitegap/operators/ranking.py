"""Distributed dense row numbering (1..n) under a total order, optionally per group.

``row_number()`` over a window with no partition keys moves every row into one task.
Instead the rows are range-partitioned on (group, order), each partition numbers its own
rows, and a table of per-partition counts gives every partition its starting offset inside
its group.  The partitioned rows are stored with their partition number first, so that both
steps see the same cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegap.plans.workspace import run_dir


def global_rank(df: DataFrame, groups: list[str], order: list[Column], out: str = "rank") -> DataFrame:
    keys = [F.col(g).asc() for g in groups] + list(order)
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    path = run_dir(df.sparkSession, "global_rank")
    df.repartitionByRange(int(parts), *keys).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    sorted_df = df.sparkSession.read.parquet(path)
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part", *groups).orderBy(*keys)))
    counts = sorted_df.groupBy("__part", *groups).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.sum("__n").over(Window.partitionBy(*groups).orderBy("__part")
                          .rowsBetween(Window.unboundedPreceding, -1)) if groups else
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", *groups, F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    ranked = local.join(offsets, ["__part", *groups])
    return ranked.withColumn(out, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__part", "__local", "__offset")
