"""Cell shapes, catchments and scores of past months."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitegap.functions.h3cells import PENTAGONS, cell_name, with_h3_cell
from sitegap.functions.h3shapes import EARTH_RADIUS_KM, cell_area_km2, cell_neighbours
from sitegap.operators import backfill
from sitegap.operators.changes import merge_place_changes
from sitegap.operators.markets import markets_from_partials
from sitegap.operators.places import clean_places
from sitegap.plans import jobs
from sitegap.plans.scoring import score_from_inputs


@pytest.fixture(scope="module")
def whole_earth(spark):
    """Every cell of two coarse resolutions, each with a point inside."""
    points = np.random.default_rng(4).normal(size=(40_000, 3))
    x, y, z = (points / np.linalg.norm(points, axis=1, keepdims=True)).T
    rows = np.degrees(np.stack([np.arcsin(z), np.arctan2(y, x)], 1)).tolist()
    points = spark.createDataFrame(rows, "latitude double, longitude double")
    return {r: spark.createDataFrame(with_h3_cell(points, resolution=r).toPandas().drop_duplicates("cell_id")) for r in (0, 1)}


@pytest.mark.parametrize("resolution,cells,pentagon_km2", [(0, 122, 2562182.162955496), (1, 842, 328434.586246469)])
def test_cells_cover_the_earth(whole_earth, resolution, cells, pentagon_km2):
    area = cell_area_km2(F.col("latitude"), F.col("longitude"), resolution)
    areas = {r.cell_id: r.a for r in whole_earth[resolution].select("cell_id", area.alias("a")).collect()}
    assert len(areas) == cells and sum(areas.values()) == pytest.approx(4 * np.pi * EARTH_RADIUS_KM**2, rel=1e-12)
    for base in PENTAGONS:  # the published area
        assert areas[cell_name(base, resolution)] == pytest.approx(pentagon_km2, rel=1e-8)


@pytest.mark.parametrize("resolution", [0, 1])
def test_neighbours_are_mutual(whole_earth, resolution):
    pairs = [tuple(r) for r in cell_neighbours(whole_earth[resolution], resolution).collect()]
    assert len(set(pairs)) == len(pairs) and all((b, a) in set(pairs) and a != b for a, b in pairs)
    pentagons = {cell_name(base, resolution) for base in PENTAGONS}
    assert Counter(Counter(a for a, _ in pairs).values()) == {6: whole_earth[resolution].count() - 12, 5: 12}
    assert {a for a, n in Counter(a for a, _ in pairs).items() if n == 5} == pentagons


def test_catchments_add_the_next_cells(spark, sf001):
    got = {(r.cell_id, r.cuisine_type): r for r in jobs.catchment_scores(spark, sf001).collect()}
    scores = {(r.cell_id, r.cuisine_type): r for r in jobs.score_markets(spark, sf001).collect()}
    assert {k: (r.competitor_count, r.void_score) for k, r in got.items()} == \
        {k: (r.competitor_count, r.void_score) for k, r in scores.items()}
    places = with_h3_cell(clean_places(spark.read.parquet(f"{sf001}/places.parquet"))).toPandas().drop_duplicates("cell_id")
    around = {}
    for r in cell_neighbours(spark.createDataFrame(places[["cell_id", "latitude", "longitude"]]), 8).collect():
        around.setdefault(r.cell_id, []).append(r.neighbour_id)
    for (cell, cuisine), r in got.items():
        assert r.nearby_competitors == sum(scores[c, cuisine].competitor_count for c in around[cell] if (c, cuisine) in scores)
    counts = {k: r.competitor_count + r.nearby_competitors for k, r in got.items()}
    assert sum(r.nearby_competitors for r in got.values()) > 0
    gap, rent, demand = ({k: f(k) for k in got} for f in (
        lambda k: 1 / (counts[k] + 1), lambda k: scores[k].rent_index, lambda k: scores[k].total_reviews))

    def scaled(values, k):
        known = [v for v in values.values() if v is not None]
        return (values[k] - min(known)) / (max(known) - min(known))

    for k in list(got)[:50]:
        if demand[k] is not None:
            expected = 100 * (0.4 * scaled(gap, k) + 0.3 * (1 - scaled(rent, k)) + 0.3 * scaled(demand, k))
            assert got[k].catchment_score == pytest.approx(expected, abs=0.0051)


def test_density_counts_every_listing_once(spark, sf001):
    rows = jobs.competitor_density(spark, sf001).toPandas()
    clean = clean_places(spark.read.parquet(f"{sf001}/places.parquet")).count()
    assert (rows.groupby("resolution").listings.sum() == clean).all() and set(rows.resolution) == {7, 8, 9}
    assert not rows.duplicated(["resolution", "cell_id"]).any() and (rows.area_km2 > 0).all()
    assert (rows.listings_per_km2 == rows.listings / rows.area_km2).all()
    assert rows[rows.resolution == 8].area_km2.between(0.4, 0.95).all()


def test_monthly_scores_equal_merging_and_scoring_each_month(spark, sf001):
    places, changes, rents = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("places", "place_changes", "rent_wide"))
    monthly = jobs.backfill_monthly_scores(spark, sf001)
    months = sorted(r.period for r in monthly.select("period").distinct().collect())
    assert len(months) == 22
    for month in (months[0], months[9], months[-1]):
        until = dt.datetime.combine(month, dt.time()) + dt.timedelta(days=1)
        merged = merge_place_changes(places, changes.where(F.col("changed_at") < F.lit(until).cast("timestamp_ntz")))
        expected = score_from_inputs(merged, rents, f"rent_{month:%Y_%m_%d}")
        got = monthly.where(F.col("period") == F.lit(month)).drop("period")
        key = ["cell_id", "cuisine_type"]
        expected, got = (f.toPandas().sort_values(key).reset_index(drop=True) for f in (expected, got))
        assert len(got) == len(expected) > 0
        for column in got.columns:
            if got[column].dtype == float:
                assert np.allclose(got[column], expected[column], rtol=1e-12, equal_nan=True), column
            else:
                assert got[column].fillna("").tolist() == expected[column].fillna("").tolist(), column


def test_months_of_a_market_are_added_up_where_it_is(spark, sf001):
    places, changes = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("places", "place_changes"))
    months = {2025 * 12 + m: dt.date(2025, m, 28) for m in range(1, 13)}
    totals = backfill.monthly_partials(backfill.listing_versions(places, changes), months)
    plan = markets_from_partials(totals, ("period",))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cell_id" in plan and "hashpartitioning(period" not in plan


def test_a_market_costs_one_row_for_each_time_it_changes(spark):
    months = {24300 + m: dt.date(2025, m, 28) for m in (1, 2, 3, 5, 6, 7)}  # the rents lack month 4
    spans = [(0, 24303, "1", 4.0), (24306, backfill.NO_MONTH, "1", 4.0), (0, backfill.NO_MONTH, "2", 2.0), (24304, 24305, "2", 1.0)]
    versions = spark.createDataFrame(
        [(*span, lat, -80.0, 10, "Thai, Restaurants") for span, lat in zip(spans, (40.0, 40.0, 41.0, 41.0))],
        "since int, until int, postal_code string, stars double, latitude double, longitude double, review_count long, categories string")
    markets = markets_from_partials(backfill.monthly_partials(versions, months), ("period", "last"))
    assert sorted((r.dominant_zip, r.period.month, r.last.month, r.avg_rating) for r in markets.collect()) == [
        ("1", 1, 2, 4.0), ("1", 6, 7, 4.0), ("2", 1, 7, 2.0)]
    rents = spark.createDataFrame([("00001", {months[24301]: 5.0, months[24306]: 7.0})], "zip_code string, rent_index map<date, double>")
    scores = backfill.score_months(markets, rents, months)
    assert sorted((r.dominant_zip, r.period.month, r.rent_index) for r in scores.collect()) == [
        ("1", 1, 5.0), ("1", 2, None), ("1", 6, 7.0), ("1", 7, None),
        ("2", 1, 5.0), ("2", 2, None), ("2", 3, None), ("2", 5, None), ("2", 6, 7.0), ("2", 7, None)]


def test_markets_that_change_are_cut_at_each_change(spark):
    months = {24300 + m: dt.date(2025, m, 28) for m in range(1, 7)}
    spans = [(0, backfill.NO_MONTH), (24303, 24305), (24304, backfill.NO_MONTH)]
    versions = spark.createDataFrame(
        [(*span, "1", 4.0, 40.0, -80.0, 10, "Thai, Restaurants") for span in spans],
        "since int, until int, postal_code string, stars double, latitude double, longitude double, review_count long, categories string")
    markets = markets_from_partials(backfill.monthly_partials(versions, months), ("period", "last"))
    assert sorted((r.period.month, r.last.month, r.competitor_count) for r in markets.collect()) == [
        (1, 2, 1), (3, 3, 2), (4, 4, 3), (5, 6, 2)]


def test_markets_are_added_up_without_a_join(spark):
    totals = spark.createDataFrame(
        [("c", "Thai", code, n, 4.0 * n, n, 10 * n, n, 1.0 * n, 2.0 * n) for code, n in (("2", 2), ("1", 2), (None, 5))],
        "cell_id string, cuisine_type string, postal_code string, n long, star_sum double, star_n long, review_sum long, "
        "review_n long, lat_sum double, lng_sum double")
    markets = markets_from_partials(totals)
    assert "Join" not in markets._jdf.queryExecution().executedPlan().toString()
    assert list(map(tuple, markets.collect())) == [("c", "Thai", 9, 4.0, 90, "1", 1.0, 2.0)]


def test_without_changes_there_are_no_months(spark, sf001, scratch):
    for name in ("places", "rent_wide"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(5).write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf001}/place_changes.parquet").limit(0).write.parquet(f"{scratch}/place_changes.parquet")
    assert jobs.backfill_monthly_scores(spark, scratch).count() == 0
    assert jobs.backtest_scores(spark, scratch).count() == 0


def test_backtest_follows_markets(spark):
    day = dt.date
    rows = [(day(2024, 1, 31), "a", "Thai", 10.0, 2, 5), (day(2024, 1, 31), "b", "Thai", 15.0, 1, None),
            (day(2024, 1, 31), "c", "Thai", None, 4, 1), (day(2025, 1, 31), "a", "Thai", 90.0, 3, 50),
            (day(2025, 1, 31), "new", "Thai", 10.0, 7, 7), (day(2024, 2, 29), "a", "Thai", 10.0, 2, 5)]
    monthly = spark.createDataFrame(rows, "period date, cell_id string, cuisine_type string, void_score double, "
                                          "competitor_count long, total_reviews long")
    columns = ["period", "band", "markets", "surviving", "competitors_before", "competitors_after", "reviews_before", "reviews_after"]
    assert sorted(map(tuple, backfill.backtest_scores(monthly).select(columns).collect())) == [
        (day(2024, 1, 31), "0-20", 2, 1, 3, 3, 5, 50), (day(2024, 1, 31), "none", 1, 0, 4, 0, 1, 0)]


def test_backtest_moves_monthly_scores_once(spark, scratch):
    spark.range(1000).selectExpr(
        "add_months(date'2024-01-31', int(id % 20)) as period", "string(id div 20) as cell_id", "'Thai' as cuisine_type",
        "double(id % 100) as void_score", "id as competitor_count", "id as total_reviews").write.parquet(f"{scratch}/scores")
    plan = backfill.backtest_scores(spark.read.parquet(f"{scratch}/scores"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(cell_id") == 1 and "LeftOuter" not in plan
