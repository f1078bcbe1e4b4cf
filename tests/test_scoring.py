"""Hand-worked example: twelve listings in four given cells and five rents give five scores."""

from pyspark.sql import functions as F

from sitegap.operators import insights, layers
from sitegap.operators.markets import aggregate_markets
from sitegap.operators.places import clean_places, with_cuisine
from sitegap.operators.rent import rent_by_zip, rent_snapshot
from sitegap.operators.scoring import attach_rent, rent_match_rate, score_factors, score_markets

PLACES = [
    ("b1", "A", 40.000, -75.000, 4.0, 100, "Restaurants, Pizza", "19107"),
    ("b2", "A", 40.001, -75.001, 3.5, 50, "Pizza, Food, Restaurants", "19107"),
    ("b3", "A", 40.002, -75.002, 5.0, 60, "Food, Restaurants, Pizza, Bars", "19106"),
    ("b4", "A", 40.001, -75.000, 4.5, 410, "Mexican, Restaurants", "19106"),
    ("b5", "B", 42.350, -71.130, 3.0, 10, "Food, Restaurants", "02134"),
    ("b6", "C", 53.540, -113.490, 4.0, 110, "Nightlife, Restaurants", "T5J 3S4"),
    ("b7", "D", 29.950, -90.070, 2.5, 30, "Pop-Up Restaurants", "70130"),
    ("b8", "A", 40.000, -75.000, 4.0, 9, "Shopping", "19107"),
    ("b9", "A", 40.000, -75.000, 4.0, 9, None, "19107"),
    ("b10", "A", 40.000, -75.000, 4.0, 9, "restaurants, Pizza", "19107"),
    ("b11", "A", None, -75.000, 4.0, 9, "Restaurants, Pizza", "19107"),
    ("b12", "A", 40.000, 0.0, 4.0, 9, "Restaurants, Pizza", "19107"),
]
SCHEMA = ("business_id string, cell_id string, latitude double, longitude double, stars double, "
          "review_count bigint, categories string, postal_code string")
RENT = [(19107, "PA", 2000.0, 1950.0), (19106, "PA", 1000.0, 990.0), (2134, "MA", 3000.0, 2900.0),
        (70130, "LA", None, 1700.0), (63103, "MO", 0.0, 1500.0)]


def _inputs(spark):
    places = spark.createDataFrame(PLACES, SCHEMA).withColumn("name", F.lit("x")).withColumn(
        "city", F.lit("c")).withColumn("state", F.lit("s"))
    cells = places.select("business_id", "cell_id")
    clean = clean_places(places).join(cells, "business_id")
    markets = aggregate_markets(with_cuisine(clean))
    rent_wide = spark.createDataFrame(RENT, "region_name bigint, state_name string, rent_2024_02_29 double, "
                                            "rent_2024_01_31 double")
    return markets, rent_by_zip(rent_snapshot(rent_wide))


def test_golden_scores(spark):
    markets, rents = _inputs(spark)
    got = {(r.cell_id, r.cuisine_type): r for r in score_markets(markets, rents).collect()}
    expected = {("A", "Mexican"): (1, 1000.0, 100.0), ("C", "Nightlife"): (1, 2000.0, 62.5),
                ("D", "Pop-Up Restaurants"): (1, 2000.0, 56.5), ("B", "General"): (1, 3000.0, 40.0),
                ("A", "Pizza"): (3, 2000.0, 30.0)}
    assert set(got) == set(expected)
    for key, (n, rent, score) in expected.items():
        assert (got[key].competitor_count, got[key].rent_index, got[key].void_score) == (n, rent, score)
    pizza = got[("A", "Pizza")]
    assert (pizza.avg_rating, pizza.total_reviews, pizza.dominant_zip) == (4.17, 210, "19107")
    assert (pizza.latitude, pizza.longitude) == (40.001, -75.001)
    assert got[("B", "General")].dominant_zip == "02134"


def test_golden_colors_heights_and_match_rate(spark):
    markets, rents = _inputs(spark)
    scores = score_markets(markets, rents)
    colors = {(r.cell_id, r.cuisine_type): (r.color_r, r.color_g, r.color_b, r.color_a)
              for r in layers.score_colors(scores).collect()}
    assert colors[("A", "Mexican")] == (0, 200, 100, 200)
    assert colors[("C", "Nightlife")] == (252, 189, 50, 200)
    assert colors[("D", "Pop-Up Restaurants")] == (246, 163, 50, 200)
    assert colors[("B", "General")] == (230, 92, 50, 200)
    assert colors[("A", "Pizza")] == (220, 50, 50, 200)
    heights = {r.rent_index: r.elevation for r in layers.rent_elevation(scores).collect()}
    assert abs(heights[1000.0] - 33333.333) < 0.01 and heights[3000.0] == 100000.0
    rate = rent_match_rate(attach_rent(markets, rents)).first()
    assert (rate.total_markets, rate.matched_markets, rate.match_pct, rate.low_match) == (5, 3, 60.0, False)


def test_factors_in_unit_range_and_consistent(spark):
    markets, rents = _inputs(spark)
    for r in score_factors(markets, rents).collect():
        for f in (r.supply_factor, r.cost_factor, r.demand_factor):
            assert 0.0 <= f <= 1.0
        assert r.void_score == round((0.4 * r.supply_factor + 0.3 * r.cost_factor + 0.3 * r.demand_factor) * 100, 2)


def test_no_rent_match_and_constant_table(spark):
    markets, _ = _inputs(spark)
    empty_rents = spark.createDataFrame([], "zip_code string, rent_index double")
    rows = score_markets(markets.where("cuisine_type = 'Mexican'"), empty_rents).collect()
    assert len(rows) == 1 and rows[0].rent_index is None and rows[0].void_score == 50.0
    colors = layers.score_colors(score_markets(markets.where("cuisine_type = 'Mexican'"), empty_rents)).first()
    assert (colors.color_r, colors.color_g, colors.color_b) == (220, 50, 50)
    assert score_markets(markets.limit(0), empty_rents).count() == 0


def test_dashboard_ties_and_bands(spark):
    markets, rents = _inputs(spark)
    scores = score_markets(markets, rents)
    top = insights.top_markets(scores, 2).collect()
    assert [(r.cell_id, r.cuisine_type) for r in top] == [("A", "Mexican"), ("C", "Nightlife")]
    bands = {r.band: r.markets for r in insights.score_band_counts(scores).collect()}
    assert bands == {"0-20": 0, "20-40": 1, "40-60": 2, "60-80": 1, "80-100": 1}
    summary = insights.score_summary(scores).first()
    assert (summary.min_score, summary.median_score, summary.max_score) == (30.0, 56.5, 100.0)
