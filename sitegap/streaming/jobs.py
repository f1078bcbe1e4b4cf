"""Structured Streaming jobs over the change feed, appended listings and archive lines.

Each job reads its table as a file stream.  What it maintains is a stored table with one row
per key (:class:`CurrentTable`): a batch adds its rows to the version that the batch before it
left, so a batch repeated after a failure counts once, and neither storage nor work grows with
the number of batches.  Output that is only appended to goes through Spark's file sink or into
one folder per batch.  Started again with the same folder, a job goes on where it stopped.  The
functions taking ``(spark, data_dir)`` run until all available input is consumed and return
the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.functions.columns import is_restaurant, usable_coordinates
from sitegap.functions.h3cells import with_h3_cell
from sitegap.operators.changes import RECORD_FIELDS, latest_changes
from sitegap.operators.markets import aggregate_markets, indexed_rows, market_partials, markets_from_partials
from sitegap.operators.places import clean_places, with_cuisine
from sitegap.operators.scoring import score_markets
from sitegap.plans.scoring import rents_from_wide
from sitegap.plans.workspace import run_dir
from sitegap.sources import archives as ar
from sitegap.sources import schemas
from sitegap.sources.current_table import CurrentTable
from sitegap.sources.tables import read_places, read_rent_wide

LISTING_COLUMNS = ["cell_id", "cuisine_type", "postal_code", "stars", "review_count", "latitude", "longitude"]


# ---- plumbing --------------------------------------------------------------------------

def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over one table: a Parquet file, or a folder to which files are added."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # File streams take a single file only through a pattern; this one matches just the path itself.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch output: a replay of batch N rewrites folder batch_id=N."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def with_previous(table: CurrentTable, batch_id: int, rows: DataFrame) -> DataFrame:
    """A batch's rows together with those stored before that batch."""
    stored = table.read(before=batch_id)
    return rows if stored is None else stored.unionByName(rows)


def run_until_consumed(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restart resumes from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _path(d: str, table: str) -> str:
    return f"{d.rstrip('/')}/{table}.parquet"


# ---- change feed ---------------------------------------------------------------------

def stream_current_places_to(spark: SparkSession, changes_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keeps each listing's latest change.  Re-delivered and older changes cannot move a maximum,
    so neither the order of arrival nor repeats matter."""
    latest = CurrentTable(spark, f"{out}/latest_changes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest.replace(latest_changes(with_previous(latest, batch_id, latest_changes(batch))), batch_id)

    changes = file_stream(spark, changes_path, schemas.PLACE_CHANGES, max_files)
    run_until_consumed(changes.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    stored = latest.read()
    if stored is None:
        stored = latest_changes(spark.createDataFrame([], schemas.PLACE_CHANGES))
    return stored.where(F.col("op") == "upsert").select(
        "business_id", "changed_at", *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS])


def stream_current_places(spark: SparkSession, d: str) -> DataFrame:
    return stream_current_places_to(spark, _path(d, "place_changes"), run_dir(spark, "stream_current_places"))


def dedup_change_feed_to(spark: SparkSession, changes_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Each change_id passed on once; the state store remembers every id seen."""
    changes = file_stream(spark, changes_path, schemas.PLACE_CHANGES, max_files)
    deduped = changes.dropDuplicates(["change_id"])
    writer = deduped.writeStream.format("parquet").option("path", f"{out}/changes").outputMode("append")
    run_until_consumed(writer, f"{out}/checkpoint")
    return spark.read.schema(schemas.PLACE_CHANGES).parquet(f"{out}/changes")


def dedup_change_feed(spark: SparkSession, d: str) -> DataFrame:
    return dedup_change_feed_to(spark, _path(d, "place_changes"), run_dir(spark, "dedup_change_feed"))


def classify_lateness(changes: DataFrame, lateness: dt.timedelta) -> DataFrame:
    day = F.to_date("changed_at")
    closes = F.to_timestamp_ntz(F.date_add(day, 1)) + F.lit(lateness)
    return changes.select("change_id", "op", "changed_at", "ingested_at", day.alias("day"),
                          closes.alias("closes_at"), (F.col("ingested_at") < closes).alias("on_time"))


def daily_change_counts_to(spark: SparkSession, changes_path: str, out: str,
                           lateness: dt.timedelta = dt.timedelta(days=2), max_files: int | None = None,
                           disorder: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """On-time and late changes per (day, op).

    A change is late when it arrived after its day's end plus ``lateness``.  A day closes when
    the stream has seen arrivals ``disorder`` beyond that; its counts are then written once to
    ``closed_days``.  ``late_changes`` holds the late changes, and those on time that the stream
    delivers only after their day has closed (the returned counts include them)."""
    counts = CurrentTable(spark, f"{out}/counts")

    def closed(by: dt.datetime):
        return F.to_timestamp_ntz(F.date_add("day", 1)) + F.lit(lateness + disorder) <= F.lit(by).cast("timestamp_ntz")

    def seen_until(table: DataFrame | None) -> dt.datetime:
        seen = table.agg(F.max("seen_until")).first()[0] if table is not None else None
        return seen or dt.datetime(1900, 1, 1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = seen_until(counts.read(before=batch_id))
        write_batch(batch.where(~F.col("on_time") | closed(before)), f"{out}/late_changes", batch_id)
        added = batch.groupBy("day", "op").agg(F.count_if("on_time").alias("changes"),
                                               F.count_if(~F.col("on_time")).alias("late_changes"),
                                               F.max("ingested_at").alias("seen_until"))
        current = counts.replace(with_previous(counts, batch_id, added).groupBy("day", "op").agg(
            F.sum("changes").alias("changes"), F.sum("late_changes").alias("late_changes"),
            F.max("seen_until").alias("seen_until")), batch_id)
        batch.unpersist()
        write_batch(current.where(closed(seen_until(current)) & ~closed(before)).select("day", "op", "changes"),
                    f"{out}/closed_days", batch_id)

    changes = file_stream(spark, changes_path, schemas.PLACE_CHANGES, max_files).dropDuplicates(["change_id"])
    run_until_consumed(classify_lateness(changes, lateness).writeStream.foreachBatch(sink), f"{out}/checkpoint")
    stored = counts.read()
    if stored is None:
        return spark.createDataFrame([], "day date, op string, changes bigint, late_changes bigint")
    return stored.drop("seen_until")


def daily_change_counts(spark: SparkSession, d: str) -> DataFrame:
    return daily_change_counts_to(spark, _path(d, "place_changes"), run_dir(spark, "daily_change_counts"))


def changed_listings(latest: DataFrame) -> DataFrame:
    """Latest changes with the listing they leave as ``row``: binned, or null when it no longer counts."""
    counts = ((F.col("op") == "upsert") & is_restaurant(F.col("record.categories"))
              & usable_coordinates(F.col("record.latitude"), F.col("record.longitude")))
    flat = latest.select("business_id", "changed_at", "ingested_at", "change_id",
                         F.coalesce(counts, F.lit(False)).alias("counts"), "record.*")
    return with_cuisine(with_h3_cell(flat)).select(
        "business_id", "changed_at", "ingested_at", "change_id",
        F.when(F.col("counts"), F.struct(*LISTING_COLUMNS)).alias("row"))


def stream_scores_refresh_to(spark: SparkSession, places_path: str, changes_path: str, rent_path: str, out: str,
                             max_files: int | None = None) -> DataFrame:
    """Rescore all markets after every batch of changes: one new extreme shifts every score.

    The listings are cleaned and binned once, when the job first starts; a batch bins only the
    listings that it changes."""
    base, changed = CurrentTable(spark, f"{out}/listings"), CurrentTable(spark, f"{out}/changed_listings")
    markets, scores = CurrentTable(spark, f"{out}/markets"), CurrentTable(spark, f"{out}/scores")
    rents = rents_from_wide(read_rent_wide(spark, rent_path), None, rent_path)
    if base.latest() is None:
        listings = clean_places(read_places(spark, places_path))
        base.replace(with_cuisine(with_h3_cell(listings)).select("business_id", *LISTING_COLUMNS))

    def rescore(changes: DataFrame | None, version: int) -> None:
        rows = base.read()
        if changes is not None:
            rows = (rows.join(changes.select("business_id"), "business_id", "left_anti").select(*LISTING_COLUMNS)
                    .unionByName(changes.where("row is not null").select("row.*")))
        scores.replace(score_markets(markets.replace(aggregate_markets(rows), version), rents), version)

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = with_previous(changed, batch_id, changed_listings(latest_changes(batch)))
        newest = known.groupBy("business_id").agg(
            F.max(F.struct("changed_at", "ingested_at", "change_id", "row")).alias("c")).select("business_id", "c.*")
        rescore(changed.replace(newest, batch_id), batch_id)

    if scores.latest() is None:
        rescore(None, -1)
    changes = file_stream(spark, changes_path, schemas.PLACE_CHANGES, max_files)
    run_until_consumed(changes.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return scores.read()


def stream_scores_refresh(spark: SparkSession, d: str) -> DataFrame:
    return stream_scores_refresh_to(spark, _path(d, "places"), _path(d, "place_changes"), _path(d, "rent_wide"),
                                    run_dir(spark, "stream_scores_refresh"))


# ---- appended listings ------------------------------------------------------------------

def stream_market_metrics_to(spark: SparkSession, places_path: str, out: str, max_files: int | None = None) -> DataFrame:
    totals, markets = CurrentTable(spark, f"{out}/totals"), CurrentTable(spark, f"{out}/markets")
    sums = ["n", "star_sum", "star_n", "review_sum", "review_n", "lat_sum", "lng_sum"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        current = totals.replace(
            with_previous(totals, batch_id, market_partials(batch)).groupBy("cell_id", "cuisine_type", "postal_code")
            .agg(*[F.sum(c).alias(c) for c in sums]), batch_id)
        markets.replace(markets_from_partials(current), batch_id)

    listings = indexed_rows(clean_places(file_stream(spark, places_path, schemas.PLACES, max_files)))
    run_until_consumed(listings.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    stored = markets.read()
    return spark.createDataFrame([], schemas.MARKETS) if stored is None else stored


def stream_market_metrics(spark: SparkSession, d: str) -> DataFrame:
    return stream_market_metrics_to(spark, _path(d, "places"), run_dir(spark, "stream_market_metrics"))


# ---- archives ---------------------------------------------------------------------------

def stream_archive_ingest_to(spark: SparkSession, lines_path: str, out: str, member: str = ar.BUSINESS_MEMBER,
                             max_files: int | None = None) -> DataFrame:
    """Parses every business line once, when it lands, whatever order lines and archives come in.

    The stored table ``lines`` is split by ``parsed``: the part ``parsed=false`` is the quarantine.
    An archive's first member of that name may land after a later one, so the member that counts
    is chosen on reading."""
    delivered = (file_stream(spark, lines_path, schemas.ARCHIVE_LINES, max_files)
                 .where(ar.basename(F.col("member_name")) == F.lit(member))
                 .dropDuplicates(["archive_id", "member_index", "line_no"]))
    parsed = ar.parse_lines(delivered, keep=("member_index",))
    run_until_consumed(parsed.writeStream.format("parquet").partitionBy("parsed").option("path", f"{out}/lines"),
                       f"{out}/checkpoint")
    lines = spark.read.schema(parsed.schema).parquet(f"{out}/lines")
    chosen = lines.groupBy("archive_id").agg(F.min("member_index").alias("member_index"))
    return (lines.where("parsed").join(chosen, ["archive_id", "member_index"], "left_semi")
            .select(*ar.PARSED_COLUMNS))


def stream_archive_ingest(spark: SparkSession, d: str) -> DataFrame:
    return stream_archive_ingest_to(spark, _path(d, "archive_lines"), run_dir(spark, "stream_archive_ingest"))
