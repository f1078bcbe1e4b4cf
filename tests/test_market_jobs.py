"""Small, hand-worked tables for the jobs around the scores."""

import datetime as dt

import pytest

from sitegap.operators import insights, markets as mk, places as pl, rent as rt
from sitegap.operators.trends import market_trends, score_movements
from sitegap.operators.voids import unserved_markets
from sitegap.plans.dashboard import publish_dashboard
from sitegap.plans.deliveries import extract_new_archives, score_deliveries
from sitegap.plans.jobs import rent_from_csv
from sitegap.sources import schemas
from sitegap.sources.tables import read_places, read_rent_wide

RENT_CSV = '''RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName,2024-01-31,2024-03-31,2024-02-29
1,1,02134,zip,MA,MA,Boston,"Boston, MA",Suffolk,1000,1300.5,1100
2,2,19107,zip,PA,PA,Town,,County,900,,950
3,3,19106,zip,PA,PA,"The ""Old"" Town",,County,900,n/a,950
'''


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _scores(spark, rows):
    """Scored markets from (cell, cuisine, competitors, reviews, rent, score)."""
    return spark.createDataFrame([(c, q, n, 4.0, reviews, rent, score, 1.0, 1.0, "19107")
                                  for c, q, n, reviews, rent, score in rows], schemas.SCORES)


@pytest.fixture()
def rent_csv(scratch):
    with open(f"{scratch}/rent.csv", "w", encoding="utf-8") as f:
        f.write(RENT_CSV)
    return f"{scratch}/rent.csv"


def test_published_rent_file(spark, rent_csv):
    assert _rows(rent_from_csv(spark, rent_csv)) == [("02134", "MA", 1300.5)]
    assert _rows(rent_from_csv(spark, rent_csv, "2024-01-31")) == [
        ("02134", "MA", 1000.0), ("19106", "PA", 900.0), ("19107", "PA", 900.0)]
    assert [r.city for r in read_rent_wide(spark, rent_csv, "csv").orderBy("region_id").collect()][2] == 'The "Old" Town'


def test_rent_file_without_months_is_named(spark, scratch):
    with open(f"{scratch}/no_months.csv", "w", encoding="utf-8") as f:
        f.write("RegionID,RegionName\n1,2134\n")
    with pytest.raises(ValueError, match="no_months.csv"):
        rent_from_csv(spark, f"{scratch}/no_months.csv")


def test_json_lines_listings(spark, scratch):
    with open(f"{scratch}/places.json", "w", encoding="utf-8") as f:
        f.write('{"business_id":"a","name":"Café","latitude":40.5,"longitude":-75,"review_count":3,"extra":1}\n')
    row = read_places(spark, f"{scratch}/places.json", "json").first()
    assert (row.business_id, row.name, row.latitude, row.longitude, row.review_count, row.stars) == (
        "a", "Café", 40.5, -75.0, 3, None)


def test_market_trend_counts_gaps_as_time(spark):
    def rent(code, month, value):
        return code, dt.date(2024, month, 28), value

    history = spark.createDataFrame([
        rent("02134", 1, 100.0), rent("02134", 1, 300.0), rent("02134", 3, 220.0), rent("02134", 4, 0.0),
        rent("19107", 1, 50.0), rent("19107", 2, float("nan"))], "zip_code string, period date, rent double")
    markets = spark.createDataFrame([("c1", "Pizza", None), ("c2", "Pizza", "19107"), ("c3", "Thai", "2134"),
                                     ("c3", "Pizza", "02134")], "cell_id string, cuisine_type string, dominant_zip string")
    assert _rows(market_trends(markets, history)) == [
        ("c1", "Pizza", None, 0, None, 3), ("c2", "Pizza", "19107", 1, None, 4),
        ("c3", "Pizza", "02134", 2, 10.0, 1), ("c3", "Thai", "2134", 2, 10.0, 2)]


def test_score_movements(spark):
    before = _scores(spark, [("c1", "Pizza", 1, 5, 9.0, 50.0), ("c2", "Pizza", 2, 5, 9.0, None)])
    after = _scores(spark, [("c1", "Pizza", 3, 5, 9.0, 40.25), ("c3", "Thai", 1, 5, 9.0, 10.0)])
    assert _rows(score_movements(before, after)) == [
        ("c1", "Pizza", "kept", 1, 3, 50.0, 40.25, -9.75), ("c2", "Pizza", "gone", 2, None, None, None, None),
        ("c3", "Thai", "new", None, 1, None, 10.0, None)]


def test_unserved_markets(spark):
    def listing(cell, cuisine, code, reviews):
        return cell, cuisine, code, 4.0, reviews, 1.0, 1.0

    rows = spark.createDataFrame(
        [listing("c1", "Pizza", "19107", 10), listing("c1", "Pizza", "19106", 5), listing("c1", "Shopping", "19106", None),
         listing("c2", "Thai", "02134", 115), listing("c3", "Thai", None, None), listing("c3", "Pizza", None, None)],
        "cell_id string, cuisine_type string, postal_code string, stars double, review_count long, latitude double, "
        "longitude double")
    rents = spark.createDataFrame([("19106", 1000.0), ("02134", 3000.0)], "zip_code string, rent_index double")
    # Supply is 0.5 everywhere; the cheap area has the fewest reviews.
    assert _rows(unserved_markets(mk.market_partials(rows), rents)) == [
        ("c1", "Thai", 15, "19106", 1000.0, 50.0), ("c2", "Pizza", 115, "02134", 3000.0, 50.0)]


def test_dashboard_of_every_choice(spark, scratch):
    scores = _scores(spark, [("c1", "Pizza", 1, 500, 10.0, 90.0), ("c2", "Pizza", 5, 500, 30.0, 80.0),
                             ("c3", "Thai", 2, 100, 20.0, 85.0), ("c4", "Thai", 2, 99, 20.0, 99.0),
                             ("c5", "Shopping", 2, 2000, 20.0, 95.0)])
    scores.write.parquet(f"{scratch}/scores")
    lookup = spark.createDataFrame([("19107", "US", [("Town", "Penn", "PA", 1.0, 1.0)])], schemas.POSTAL_LOOKUP)
    best = publish_dashboard(spark, f"{scratch}/scores", lookup, f"{scratch}/dashboard", k=2)
    assert _rows(best.select("choice", "rank", "cuisine_type", "void_score", "location")) == [
        ("All", 1, "Shopping", 95.0, "Town, PA"), ("All", 2, "Pizza", 90.0, "Town, PA"),
        ("Pizza", 1, "Pizza", 90.0, "Town, PA"), ("Pizza", 2, "Pizza", 80.0, "Town, PA"),
        ("Thai", 1, "Thai", 85.0, "Town, PA")]
    whole = insights.dashboard_report(scores, lookup, k=2)
    assert _rows(best.where("choice = 'All'").select(*whole.columns)) == _rows(whole)
    chart = spark.read.parquet(f"{scratch}/dashboard/opportunity_chart").where("choice = 'Pizza'")
    assert _rows(chart.select("cell_id", "in_sweet_spot")) == [("c1", True), ("c2", False)]
    assert _rows(spark.read.parquet(f"{scratch}/dashboard/review_range")) == [(0, 200, 100)]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        publish_dashboard(spark, f"{scratch}/nowhere", lookup, f"{scratch}/other")


def test_deliveries_from_archives_to_scores(spark, scratch, rent_csv):
    # Made-up deliveries: one line comes twice, one is broken, the second archive lacks the member.
    pizza = ('{"business_id":"a","categories":"Restaurants, Pizza","latitude":40.5,"longitude":-75.1,'
             '"stars":"n/a","review_count":7,"postal_code":"02134"}')
    member = "x/open_dataset_business.json"
    lines = spark.createDataFrame([(1, 1, "one.tar", 0, member, 1, pizza), (2, 1, "one.tar", 0, member, 1, pizza),
                                   (3, 1, "one.tar", 0, member, 2, pizza), (4, 1, "one.tar", 0, member, 3, "{"),
                                   (5, 2, "two.tar", 0, "x/tips.json", 1, pizza)], schemas.ARCHIVE_LINES)
    scores = score_deliveries(spark, lines, rent_csv, f"{scratch}/run")
    assert _rows(scores.select("cuisine_type", "competitor_count", "avg_rating", "total_reviews", "rent_index")) == [
        ("Pizza", 2, None, 14, 1300.5)]
    assert _rows(spark.read.parquet(f"{scratch}/run/parsed/quarantine")) == [(1, 3, "{")]
    assert [r.archive_path for r in spark.read.parquet(f"{scratch}/run/archives/missing").collect()] == ["two.tar"]
    # Later, a third archive: only its lines are added.
    later = lines.unionByName(spark.createDataFrame([(6, 3, "three.tar", 0, member, 1, pizza)], schemas.ARCHIVE_LINES))
    assert extract_new_archives(spark, later, f"{scratch}/run/archives").count() == 4


def test_reports_over_scores(spark):
    scores = _scores(spark, [("c1", "Pizza", 3, 500, 10.0, 90.0), ("c2", "Pizza", 5, 105, 30.0, 80.0),
                             ("c3", "Thai", 2, 100, 20.0, 20.0), ("c4", "Thai", 9, 99, 20.0, None),
                             ("c5", "Shopping", 2, 2009, 20.0, 19.99)])
    assert _rows(insights.review_threshold_range(scores)) == [(0, 200, 100)]
    assert [tuple(r) for r in insights.cuisine_options(scores).orderBy("position").collect()] == [
        (0, "All"), (1, "Pizza"), (2, "Thai")]
    assert [tuple(r) for r in insights.saturated_cuisines(scores, 2).collect()] == [("Thai", 11), ("Pizza", 8)]
    assert _rows(insights.best_market_per_cuisine(scores).select("cell_id")) == [("c1",), ("c3",), ("c5",)]
    assert _rows(insights.score_band_counts(scores)) == [
        ("0-20", 1), ("20-40", 1), ("40-60", 0), ("60-80", 0), ("80-100", 2), ("none", 1)]
    spots = insights.sweet_spot(insights.opportunity_matrix(scores))
    assert _rows(spots.where("in_sweet_spot").select("cell_id")) == [("c3",), ("c5",)]


def test_listing_and_rent_profiles(spark):
    places = spark.createDataFrame(
        [("a", None, 0.0, 1.0, "19107\n"), ("a", None, 0.0, 1.0, "19107\n"), ("b", " ", 95.0, float("nan"), "19107")],
        "business_id string, categories string, latitude double, longitude double, postal_code string")
    counts = {r.check: r["count"] for r in pl.places_quality_profile(places).collect()}
    assert {k: counts[k] for k in ("categories.null", "categories.blank", "coordinates.zero", "coordinates.nan",
                                   "coordinates.out_of_range", "postal_code.not_five_digits", "rows.repeated",
                                   "business_id.repeated")} == {
        "categories.null": 2, "categories.blank": 1, "coordinates.zero": 2, "coordinates.nan": 1,
        "coordinates.out_of_range": 1, "postal_code.not_five_digits": 2, "rows.repeated": 1, "business_id.repeated": 1}
    wide = spark.createDataFrame([(1, 2134, "MA", 10.0, 5.0), (2, 19107, "PA", None, 6.0)],
                                 "region_id long, region_name long, state_name string, rent_2024_02_29 double, "
                                 "rent_2024_01_31 double")
    assert _rows(rt.rent_profile(wide)) == [
        (2, 1, 1, 5, dt.date(2024, 1, 31), dt.date(2024, 2, 29), 10.0, 10.0, 10.0)]
    assert _rows(rt.rent_history_long(wide)) == [
        (1, "02134", dt.date(2024, 1, 31), 5.0), (1, "02134", dt.date(2024, 2, 29), 10.0),
        (2, "19107", dt.date(2024, 1, 31), 6.0)]
