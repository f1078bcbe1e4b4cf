"""Readers for the raw inputs, each with a declared schema.

Parquet is the storage format between stages; listings can also be read from JSON Lines
(the format of the public business dump) and the rent index from CSV.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegap.sources import schemas

MONTH_COLUMN = re.compile(r"^rent_[0-9]{4}_[0-9]{2}_[0-9]{2}$")
PUBLISHED_MONTH = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")
#: Headings of the rent index as published, in the order of ``schemas.RENT_FIXED``.
PUBLISHED_HEADINGS = ["RegionID", "SizeRank", "RegionName", "RegionType", "StateName", "State", "City", "Metro",
                      "CountyName"]


def read_places(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Business listings with the declared ``PLACES`` schema (JSON Lines or Parquet)."""
    reader = spark.read.schema(schemas.PLACES)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_place_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PLACE_CHANGES).parquet(path)


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ARCHIVE_LINES).parquet(path)


def read_postal_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POSTAL_LOOKUP).parquet(path)


def month_columns(columns: list[str]) -> list[str]:
    """Names of the form rent_YYYY_MM_DD, in text order (file order does not matter)."""
    return sorted(c for c in columns if MONTH_COLUMN.match(c))


def column_name(heading: str) -> str:
    """Our name for a heading of the published rent file; other headings stay as they are."""
    names = dict(zip(PUBLISHED_HEADINGS, schemas.RENT_FIXED.fieldNames()))
    return names.get(heading, PUBLISHED_MONTH.sub(r"rent_\1_\2_\3", heading))


def read_rent_wide(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The wide monthly rent file: declared fixed columns plus one DOUBLE per month column.

    Only the header (file footer for Parquet, first line for CSV) is inspected to find the
    month columns; no data is read to infer types.  Raises ``ValueError`` naming the file
    when it has no month column.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).option("escape", '"').csv(path).columns
        header = [column_name(c) for c in header]
        raw = spark.read.option("header", True).option("escape", '"').schema(
            T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)
        fixed = {f.name: f.dataType for f in schemas.RENT_FIXED.fields}
        cols = [F.col(f"`{c}`").try_cast(fixed.get(c, T.DoubleType() if MONTH_COLUMN.match(c) else T.StringType())).alias(c)
                for c in header]
        df = raw.select(*cols)
    else:
        file_schema = spark.read.parquet(path).schema
        fixed = {f.name: f for f in schemas.RENT_FIXED.fields}
        fields = []
        for f in file_schema.fields:
            if f.name in fixed:
                fields.append(fixed[f.name])
            elif MONTH_COLUMN.match(f.name):
                fields.append(T.StructField(f.name, T.DoubleType()))
            else:
                fields.append(f)
        df = spark.read.schema(T.StructType(fields)).parquet(path)
    if not month_columns(df.columns):
        raise ValueError(f"{path}: no month column of the form rent_YYYY_MM_DD")
    return df
