import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitegap.operators.changes import listing_history, merge_place_changes
from sitegap.operators.markets import build_markets
from sitegap.operators.places import clean_places
from sitegap.plans import jobs
from sitegap.sources import archives as ar
from sitegap.sources.current_table import CurrentTable
from sitegap.sources.schemas import PLACE_CHANGES
from sitegap.sources.tables import read_archive_lines, read_place_changes, read_places
from sitegap.streaming import jobs as sj

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _rec(name, lat=40.0, lng=-75.0):
    # Made-up listing state for the test.
    return (name, lat, lng, 4.0, 10, 1, "Restaurants, Pizza", "19107", "Town", "PA")


def test_merge_rules(spark):
    places = spark.createDataFrame(
        [("a", "A", "Town", "PA", "19107", 40.0, -75.0, 4.0, 10, 1, "Restaurants"),
         ("a", "A", "Town", "PA", "19107", 40.0, -75.0, 4.0, 10, 1, "Restaurants"),
         ("b", "B", "Town", "PA", "19107", 40.0, -75.0, 4.0, 10, 1, "Restaurants"),
         ("c", "C", "Town", "PA", "19107", 40.0, -75.0, 4.0, 10, 1, "Restaurants")],
        "business_id string, name string, city string, state string, postal_code string, latitude double, "
        "longitude double, stars double, review_count bigint, is_open bigint, categories string")
    ch = spark.createDataFrame([
        (1, "b", "upsert", T0, T0, "api", _rec("B1")),
        (2, "b", "upsert", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=9), "api", _rec("B2")),
        (2, "b", "upsert", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=9), "api", _rec("B2")),
        (3, "c", "delete", T0, T0, "bulk", None),
        (4, "d", "upsert", T0, T0, "owner_portal", _rec("D")),
        (5, "d", "upsert", T0, T0, "owner_portal", _rec("D-later-id")),
    ], PLACE_CHANGES)
    rows = {(r.business_id, r.name) for r in merge_place_changes(places, ch).collect()}
    assert merge_place_changes(places, ch).count() == 4
    assert rows == {("a", "A"), ("b", "B2"), ("d", "D-later-id")}


def _split(src, folder, parts):
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = max(1, (table.num_rows + parts - 1) // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_stream_results_match_batch_and_survive_restart(spark, odd_dir, scratch):
    feed = _split(f"{odd_dir}/place_changes.parquet", f"{scratch}/changes", 5)
    out = f"{scratch}/current"
    # Two small-batch runs on one checkpoint: the second resumes and finds nothing new.
    first = sj.stream_current_places_to(spark, feed, out, max_files=2).collect()
    again = sj.stream_current_places_to(spark, feed, out, max_files=2).collect()
    changes = read_place_changes(spark, f"{odd_dir}/place_changes.parquet")
    batch = merge_place_changes(spark.createDataFrame([], read_places(spark, f"{odd_dir}/places.parquet").schema),
                                changes)
    def key(r):
        return (r.business_id, r.name, r.postal_code)

    assert sorted(map(key, first)) == sorted(map(key, batch.collect())) == sorted(map(key, again))

    deduped = sj.dedup_change_feed_to(spark, feed, f"{scratch}/dedup", max_files=2)
    assert deduped.count() == changes.select("change_id").distinct().count()


def test_stream_market_metrics_equals_batch(spark, odd_dir, scratch):
    src = _split(f"{odd_dir}/places.parquet", f"{scratch}/places", 4)
    streamed = sj.stream_market_metrics_to(spark, src, f"{scratch}/mm", max_files=1)
    batch = build_markets(clean_places(read_places(spark, f"{odd_dir}/places.parquet")))
    cols = ["cell_id", "cuisine_type", "competitor_count", "avg_rating", "total_reviews", "dominant_zip"]
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=repr)


def test_stream_archive_ingest_equals_batch(spark, odd_dir, scratch):
    src = _split(f"{odd_dir}/archive_lines.parquet", f"{scratch}/lines", 3)
    streamed = sj.stream_archive_ingest_to(spark, src, f"{scratch}/arch", max_files=1)
    batch = ar.parse_business_lines(ar.extract_member(read_archive_lines(spark, f"{odd_dir}/archive_lines.parquet")))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_daily_counts_cover_every_change(spark, odd_dir, scratch):
    feed = _split(f"{odd_dir}/place_changes.parquet", f"{scratch}/feed", 3)
    counts = sj.daily_change_counts_to(spark, feed, f"{scratch}/daily", max_files=1)
    total = counts.agg(F.sum(F.col("changes") + F.col("late_changes"))).first()[0]
    assert total == read_place_changes(spark, f"{odd_dir}/place_changes.parquet").select("change_id").distinct().count()


def _add_files(src, folder, parts, which):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in which:
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def _rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_streams_stop_and_go_on_with_one_row_per_key(spark, odd_dir, scratch):
    """Half of the files, a stop, then the rest: stored tables have each key once."""
    places, feed = f"{odd_dir}/places.parquet", f"{odd_dir}/place_changes.parquet"
    lines = f"{odd_dir}/archive_lines.parquet"
    for files in ([0, 3], [1, 2]):
        _add_files(places, f"{scratch}/places", 4, files)
        _add_files(feed, f"{scratch}/feed", 4, files)
        _add_files(lines, f"{scratch}/lines", 4, files)
        markets = sj.stream_market_metrics_to(spark, f"{scratch}/places", f"{scratch}/m", max_files=1)
        scores = sj.stream_scores_refresh_to(spark, places, f"{scratch}/feed", f"{odd_dir}/rent_wide.parquet",
                                             f"{scratch}/s", max_files=1)
        parsed = sj.stream_archive_ingest_to(spark, f"{scratch}/lines", f"{scratch}/a", max_files=1)
    stored = CurrentTable(spark, f"{scratch}/m/markets").read()
    assert stored.count() == stored.select("cell_id", "cuisine_type").distinct().count() == markets.count()
    cols = ["cell_id", "cuisine_type", "competitor_count", "avg_rating", "total_reviews", "dominant_zip"]
    assert _rows(markets, *cols) == _rows(build_markets(clean_places(read_places(spark, places))), *cols)
    cols += ["rent_index", "void_score"]
    assert _rows(scores, *cols) == _rows(jobs.rescore_after_changes(spark, odd_dir), *cols)
    batch = ar.parse_business_lines(ar.extract_member(read_archive_lines(spark, lines)))
    assert _rows(parsed, *parsed.columns) == _rows(batch, *parsed.columns)
    kept = spark.read.parquet(f"{scratch}/a/lines")
    assert kept.count() == kept.select("archive_id", "member_index", "line_no").distinct().count()


def test_closed_days_are_written_once_and_stay(spark, scratch):
    def change(i, day, arrived):
        at = dt.datetime(2025, 3, day)
        return (i, "a", "upsert", at, dt.datetime(2025, 3, arrived, 1), "api", None)

    # Day 1 closes on day 5 (two days of lateness, one of disorder); changes 4 and 5 come after that.
    batches = [[change(1, 1, 1), change(2, 1, 2)], [change(3, 4, 6)], [change(4, 1, 3), change(5, 1, 9)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PLACE_CHANGES).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        counts = sj.daily_change_counts_to(spark, f"{scratch}/feed", f"{scratch}/out")
    closed = spark.read.parquet(f"{scratch}/out/closed_days")
    assert [(r.day.day, r.changes) for r in closed.orderBy("day").collect()] == [(1, 2), (4, 1)]
    assert _rows(spark.read.parquet(f"{scratch}/out/late_changes"), "change_id") == [(4,), (5,)]
    assert {(r.day.day, r.changes, r.late_changes) for r in counts.collect()} == {(1, 3, 1), (4, 1, 0)}


def test_merging_the_same_changes_again_writes_nothing(spark, odd_dir, scratch):
    places = read_places(spark, f"{odd_dir}/places.parquet")
    changes = read_place_changes(spark, f"{odd_dir}/place_changes.parquet")
    early = changes.where(F.col("change_id") % 2 == 0)
    jobs.merge_changes_into(spark, scratch, early, places)
    merged = jobs.merge_changes_into(spark, scratch, changes, places)
    version = CurrentTable(spark, f"{scratch}/places").latest()
    again = jobs.merge_changes_into(spark, scratch, changes, places)
    assert CurrentTable(spark, f"{scratch}/places").latest() == version and version.version == 1
    want = merge_place_changes(places, changes)
    # As text, since coordinates may be NaN.
    assert repr(_rows(merged, *want.columns)) == repr(_rows(again, *want.columns)) == repr(_rows(want, *want.columns))


def test_listing_history_follows_every_state(spark):
    hour = dt.timedelta(hours=1)
    feed = spark.createDataFrame([
        (1, "a", "upsert", T0, T0, "api", _rec("A1")), (1, "a", "upsert", T0, T0, "api", _rec("A1")),
        (2, "a", "upsert", T0, T0 + hour, "api", _rec("A1-corrected")),
        (3, "a", "delete", T0 + hour, T0 + hour, "api", None),
        (4, "a", "upsert", T0 + 2 * hour, T0 + 2 * hour, "api", None)], PLACE_CHANGES)
    assert _rows(listing_history(feed), "business_id", "valid_from", "valid_to", "name") == [
        ("a", T0, T0 + hour, "A1-corrected"), ("a", T0 + 2 * hour, None, None)]
