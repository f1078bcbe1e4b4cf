"""Reports, summaries and map layers on small hand-worked tables."""

from __future__ import annotations

import json

import pytest

from sitegap.operators import insights, layers, markets, places, scoring
from sitegap.plans import jobs
from sitegap.sources import archives, schemas

SCORED = [("c1", "Thai", 4, 1000.0, 80.0, "19107"), ("c2", "Thai", 1, 2000.0, 60.0, "19107"), ("c3", "Pizza", 7, None, 40.0, "02134"),
          ("c4", "Pizza", 2, 500.0, 60.0, None), ("c5", "Vegan", 1, 1500.0, 20.0, "19107"), ("c6", "Vegan", 3, 1500.0, None, "19107")]
LOOKUP = [("19107", "US", [("Philadelphia", "PA")]), ("02134", "US", [("Boston", "MA")])]


@pytest.fixture()
def scores(spark):
    names = ("cell_id", "cuisine_type", "competitor_count", "rent_index", "void_score", "dominant_zip")
    return spark.createDataFrame([dict(zip(names, row)) for row in SCORED], schemas.SCORES)


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "zip_code string, country string, places array<struct<place_name string, state_abbreviation string>>")


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=str)


def test_map_layer_scales_over_all_markets_before_narrowing(scores):
    layer = layers.map_layer(scores, "Thai")
    assert layer.columns[:len(schemas.SCORE_COLUMNS)] == schemas.SCORE_COLUMNS
    # Scores run from 20 to 80, so 80 is full green and 60 a third of the way there from yellow; 2000 is the top rent.
    assert rows(layer, "cell_id", "color_r", "color_g", "color_b", "color_a", "elevation") == [
        ("c1", 0, 200, 100, 200, 50000.0), ("c2", 170, 200, 66, 200, 100000.0)]
    assert rows(layers.map_layer(scores).where("cell_id in ('c3', 'c6')"), "cell_id", "color_r", "elevation") == [
        ("c3", 243, 0.0), ("c6", None, 75000.0)]


def test_competition_summary(spark):
    frame = spark.createDataFrame([(4, 3.0), (1, 4.5), (2, None)], "competitor_count long, avg_rating double")
    assert rows(markets.competition_summary(frame)) == [(3, 2.3, 4, 3.75)]
    assert rows(markets.competition_summary(frame.limit(0))) == [(0, None, None, None)]


def test_missing_rents_and_their_codes(spark):
    joined = spark.createDataFrame(
        [("c1", "Thai", 4, 1000.0, "19107"), ("c2", "Thai", None, None, "99999"), ("c3", "Thai", 2, None, "99999"), ("c4", "Thai", 5, None, None),
         ("c5", "Thai", 1, 3000.0, "19106"), ("c6", "Thai", 1, 1200.0, "19105")],
        "cell_id string, cuisine_type string, competitor_count long, rent_index double, join_key string")
    assert rows(scoring.fill_score_defaults(joined), "cell_id", "competitor_count", "rent_index") == [
        ("c1", 4, 1000.0), ("c2", 0, 0.0), ("c3", 2, 0.0), ("c4", 5, 0.0), ("c5", 1, 3000.0), ("c6", 1, 1200.0)]
    assert rows(scoring.unmatched_postal_codes(joined)) == [("99999", 2, 2), (None, 1, 5)]
    assert rows(scoring.approx_imputed_rent(joined)) == [(3, 1200.0)]


def test_score_summary_and_best_of_each_city(scores, lookup):
    assert rows(insights.approx_score_summary(scores)) == [(20.0, 52.0, 60.0, 80.0)]
    assert rows(insights.top_markets_per_city(scores, lookup, 2), "location", "rank", "cell_id") == [
        ("Boston, MA", 1, "c3"), ("Philadelphia, PA", 1, "c1"), ("Philadelphia, PA", 2, "c2"), ("Unknown", 1, "c4")]
    # Equal scores go by cell, and a market without a score comes last.
    assert [r.cell_id for r in insights.top_with_rank(scores, 50).orderBy("rank").collect()] == ["c1", "c2", "c4", "c3", "c5", "c6"]


def test_weightings_change_the_ranks(spark):
    factors = spark.createDataFrame([("a", "Thai", 1.0, 0.0, 0.5), ("b", "Thai", 0.0, 1.0, 0.5), ("c", "Thai", 0.0, 0.0, 0.0)],
                                    "cell_id string, cuisine_type string, supply_factor double, cost_factor double, demand_factor double")
    got = insights.weight_sensitivity(factors, ((0.4, 0.3, 0.3), (0.2, 0.4, 0.4)))
    assert rows(got, "weight_set", "rank", "cell_id", "void_score") == [
        (1, 1, "a", 55.0), (1, 2, "b", 45.0), (1, 3, "c", 0.0), (2, 1, "b", 60.0), (2, 2, "a", 40.0), (2, 3, "c", 0.0)]


def test_cells_add_up_and_previews_start_with_the_lowest_id(spark):
    clean = spark.createDataFrame(
        [("b3", 39.95, -75.16, 4.0, 10, "Restaurants, Thai", "19107"), ("b1", 39.95, -75.16, None, None, "Restaurants, Pizza", "19107"),
         ("b2", 39.95, -75.16, 3.0, 5, "Thai", None), ("b4", 10.0, 20.0, None, None, "Thai", None)],
        "business_id string, latitude double, longitude double, stars double, review_count long, categories string, postal_code string")
    assert rows(markets.cell_totals(clean), "restaurants", "cuisines", "total_reviews", "avg_rating") == [(1, 1, None, None), (3, 2, 15, 3.5)]
    assert [r.business_id for r in places.preview_places(clean, 3).collect()] == ["b1", "b2", "b3"]


def test_inventory_names_archives_without_listings(spark):
    member = f"dataset/{archives.BUSINESS_MEMBER}"
    lines = [(1, "a.tar", 0, "tips.json", 1), (1, "a.tar", 1, member, 1), (1, "a.tar", 1, member, 2), (1, "a.tar", 1, member, 2), (2, "b.tar", 0, member + ".bak", 1)]
    frame = spark.createDataFrame(lines, "archive_id long, archive_path string, member_index int, member_name string, line_no long")
    assert rows(archives.member_inventory(frame)) == [(1, "a.tar", 2, 4, member, 2, True), (2, "b.tar", 1, 1, None, 0, False)]


@pytest.fixture()
def tables(spark, scratch):
    """Four made-up restaurants in two cities, with rents of two months."""
    listing = lambda i, city, lat, reviews, code: json.dumps(
        {"business_id": i, "name": i, "city": city, "state": "PA", "postal_code": code, "latitude": lat, "longitude": -75.16, "stars": 4.0,
         "review_count": reviews, "is_open": 1, "categories": "Restaurants, Thai"})
    made = [listing("a", "Philadelphia", 39.95, 10, "19107"), listing("b", " philadelphia ", 39.99, 30, "19106"),
            listing("c", "Boston", 42.36, 900, "02134"), listing("d", "philadelphia", 39.99, 30, "19106")]
    spark.createDataFrame([(m,) for m in made], "j string").selectExpr(f"from_json(j, '{schemas.PLACES.simpleString()}') p").select("p.*").write.parquet(f"{scratch}/places.parquet")
    spark.createDataFrame([(19107, "PA", 1000.0, 2000.0), (19106, "PA", 2000.0, 1000.0), (2134, "MA", 5000.0, 5000.0)],
                          "region_name long, state_name string, rent_2024_06_30 double, rent_2024_07_31 double").write.parquet(f"{scratch}/rent_wide.parquet")
    return scratch


def test_one_city_and_one_month_are_scored_alone(spark, tables):
    # Within Philadelphia: 19107 has one rival less but the higher rent and fewer reviews in July.
    wanted = [(1, 2000.0, 40.0), (2, 1000.0, 60.0)]
    assert rows(jobs.city_market_scores(spark, tables), "competitor_count", "rent_index", "void_score") == wanted
    assert rows(jobs.city_market_scores(spark, tables, "PHILADELPHIA"), "competitor_count", "rent_index", "void_score") == wanted
    assert [r[:2] for r in rows(jobs.score_markets_at_period(spark, tables, "rent_2024_06_30"), "competitor_count", "rent_index")] == [
        (1, 1000.0), (1, 5000.0), (2, 2000.0)]
    full = rows(jobs.score_markets(spark, tables))
    assert len(full) == 3 and rows(jobs.resume_scoring_from_markets(spark, tables, 2)) == rows(jobs.resume_scoring_from_markets(spark, tables)) == full
    exported = jobs.top50_export(spark, tables, 2)
    assert [r["rank"] for r in exported.orderBy("rank").collect()] == [1, 2]
