"""From the files as delivered: archived listings and the published rent file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegap.operators import layers
from sitegap.plans.reports import report
from sitegap.plans.scoring import run_scoring
from sitegap.sources import archives as ar
from sitegap.sources.tables import read_places


def extract_new_archives(spark: SparkSession, lines: DataFrame, out: str, member: str = ar.BUSINESS_MEMBER) -> DataFrame:
    """Adds the member's lines of archives that ``out`` does not hold yet, and returns all lines there.

    Archives without the member are named in the table ``missing``; the first ones are reported, too."""
    ar.extract_member(lines.limit(0), member).write.mode("ignore").parquet(f"{out}/lines")
    done = spark.read.parquet(f"{out}/lines").select("archive_id").distinct()
    lines = lines.join(done, "archive_id", "left_anti")
    missing = ar.archives_without(lines, member)
    for row in missing.limit(20).collect():
        report("archive %s has no member %s", row.archive_path, member, warn=True)
    missing.write.mode("append").parquet(f"{out}/missing")
    ar.extract_member(lines, member).write.mode("append").parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


def store_parsed(spark: SparkSession, extracted: DataFrame, out: str) -> DataFrame:
    """Stores every line with what was wrong in it; returns the lines that are listings.

    ``lines`` keeps the flags of wrongly typed fields, ``quarantine`` the lines that are no
    complete JSON object."""
    ar.parse_lines(extracted).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    lines.where("not parsed").select("archive_id", "line_no", "line").write.parquet(f"{out}/quarantine")
    return lines.where("parsed").select(*ar.PARSED_COLUMNS)


def score_deliveries(spark: SparkSession, lines: DataFrame, rent_csv: str, out: str) -> DataFrame:
    """Takes the listings out of the archives, stores them as JSON Lines and scores every market.

    ``out`` is a new folder; it also gets the scores CSV and the map layer."""
    extracted = extract_new_archives(spark, lines, f"{out}/archives")
    listings = store_parsed(spark, extracted, f"{out}/parsed").drop("archive_id", "line_no")
    listings.write.json(f"{out}/listings")
    scores = run_scoring(spark, f"{out}/listings", rent_csv, f"{out}/scoring", rent_format="csv",
                         places=read_places(spark, f"{out}/listings", "json"))
    layers.map_layer(scores).write.parquet(f"{out}/map_layer")
    return scores
