"""Ready-made jobs over a folder of input tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``places.parquet``,
``rent_wide.parquet``, ``postal_lookup.parquet``, ``place_changes.parquet`` and
``archive_lines.parquet``, and returns a DataFrame.  Jobs that must store tables write them
under a fresh folder of the checkpoint root (see :mod:`sitegap.plans.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sitegap.operators import areas, backfill, changes as ch, identity, rent_levels as levels
from sitegap.operators import insights, layers, markets as mk, places as pl, rent as rt, scoring as sc, trends, voids
from sitegap.operators import nearest as near
from sitegap.plans import dashboard, deliveries
from sitegap.plans.reports import report
from sitegap.plans.scoring import markets_from_places, read_stored, report_best, rents_from_wide, run_scoring
from sitegap.plans.workspace import run_dir
from sitegap.sources import archives as ar
from sitegap.sources import schemas, scores_csv
from sitegap.sources.current_table import CurrentTable
from sitegap.sources.tables import (column_name, read_archive_lines, read_place_changes, read_places, read_postal_lookup,
                                    read_rent_wide)

EXAMPLE_PERIOD = "rent_2024_06_30"


def _p(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _places(spark, d):
    return read_places(spark, _p(d, "places"))


def _rent_wide(spark, d):
    return read_rent_wide(spark, _p(d, "rent_wide"))


def _lookup(spark, d):
    return read_postal_lookup(spark, _p(d, "postal_lookup"))


def _clean(spark, d):
    return pl.clean_places(_places(spark, d))


def _stored_markets(spark, places):
    """Markets of the listings, stored first: scoring reads them several times."""
    path = f"{run_dir(spark, 'markets')}/markets"
    markets_from_places(places).write.parquet(path)
    return read_stored(spark, path, schemas.MARKETS)


def _store(spark, job):
    """Writes tables of one run of a job, by name, and reads them back."""
    out = run_dir(spark, job)

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{out}/{name}")

    return store


def _markets(spark, d):
    return _stored_markets(spark, _places(spark, d))


def _rents(spark, d):
    return rents_from_wide(_rent_wide(spark, d), None, _p(d, "rent_wide"))


def _joined(spark, d):
    return sc.attach_rent(_markets(spark, d), _rents(spark, d))


def _scores(spark, d):
    """Scored markets for the reports that read them."""
    return sc.score_markets(_markets(spark, d), _rents(spark, d))


# ---- listings -------------------------------------------------------------------------

def clean_places(spark: SparkSession, d: str) -> DataFrame:
    """Stores the clean listings and reports how many rows each test leaves, counted on the way."""
    path, seen = f"{run_dir(spark, 'clean_places')}/places", Observation()
    places = _places(spark, d).select(*schemas.ANALYSIS_COLUMNS)
    category, coordinates = pl.keep_mask(places)
    counted = places.observe(seen, F.count(F.lit(1)).alias("raw"), F.count_if(category).alias("category"),
                             F.count_if(category & coordinates).alias("valid"))
    pl.clean_places(counted).write.parquet(path)
    report("listings: %(raw)s rows, %(category)s restaurants, %(valid)s of them with usable coordinates", seen.get)
    return spark.read.parquet(path)


def quarantine_places(spark: SparkSession, d: str) -> DataFrame:
    """Writes accepted and rejected rows to separate tables and returns the rejected ones."""
    out = run_dir(spark, "quarantine_places")
    places = _places(spark, d)
    pl.clean_places(places).write.parquet(f"{out}/accepted")
    pl.quarantine_places(places).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def assign_cells(spark: SparkSession, d: str) -> DataFrame:
    return mk.assign_cells(_places(spark, d))


def primary_cuisine(spark: SparkSession, d: str) -> DataFrame:
    return pl.with_cuisine(_places(spark, d).select("business_id", "categories"))


def cleaning_funnel(spark: SparkSession, d: str) -> DataFrame:
    return pl.cleaning_funnel(_places(spark, d))


def places_quality_profile(spark: SparkSession, d: str) -> DataFrame:
    return pl.places_quality_profile(_places(spark, d))


def duplicate_listings(spark: SparkSession, d: str) -> DataFrame:
    return pl.duplicate_listings(_places(spark, d))


def distinct_places(spark: SparkSession, d: str) -> DataFrame:
    return pl.distinct_places(_places(spark, d))


def preview_places(spark: SparkSession, d: str) -> DataFrame:
    return pl.preview_places(_clean(spark, d))


def top_cuisines(spark: SparkSession, d: str) -> DataFrame:
    return pl.top_cuisines(_clean(spark, d))


def zip_location(spark: SparkSession, d: str) -> DataFrame:
    return insights.zip_location(_places(spark, d), _lookup(spark, d))


# ---- markets --------------------------------------------------------------------------

def build_markets(spark: SparkSession, d: str) -> DataFrame:
    """Stores the markets table (phase 1 of the scoring job) and returns it."""
    out = run_dir(spark, "build_markets")
    return run_scoring(spark, _p(d, "places"), _p(d, "rent_wide"), out, start_phase=1, stop_after=1)


def distinct_cells(spark: SparkSession, d: str) -> DataFrame:
    return mk.distinct_cells(_clean(spark, d))


def approx_distinct_cells(spark: SparkSession, d: str) -> DataFrame:
    return mk.approx_distinct_cells(_clean(spark, d))


def cell_totals(spark: SparkSession, d: str) -> DataFrame:
    return mk.cell_totals(_clean(spark, d))


def resolution_sweep(spark: SparkSession, d: str) -> DataFrame:
    """Bins each distinct place and cuisine once per resolution, not every listing."""
    path = f"{run_dir(spark, 'resolution_sweep')}/places"
    mk.listings_per_point(_clean(spark, d)).write.parquet(path)
    return mk.resolution_sweep(spark.read.parquet(path))


def competitor_density(spark: SparkSession, d: str) -> DataFrame:
    """Bins each distinct place and cuisine once per resolution, and measures every occupied cell."""
    path = f"{run_dir(spark, 'competitor_density')}/places"
    mk.listings_per_point(_clean(spark, d)).write.parquet(path)
    return areas.competitor_density(spark.read.parquet(path))


def competition_summary(spark: SparkSession, d: str) -> DataFrame:
    return mk.competition_summary(mk.build_markets(_clean(spark, d)))


# ---- rent ----------------------------------------------------------------------------

def _stored_snapshot(spark, rent_wide, period, source):
    """Stores the rents of one month and reports how many rows had one."""
    path, raw, valid = f"{run_dir(spark, 'rent_snapshot')}/rents", Observation(), Observation()
    period, rows = rt.choose_period(rent_wide, period, source), F.count(F.lit(1)).alias("rows")
    counted = rent_wide.select("region_name", "state_name", period).observe(raw, rows)
    rt.rent_snapshot(counted, period, source).observe(valid, rows).write.parquet(path)
    total, kept = raw.get["rows"], valid.get["rows"]
    report("rents of %s: %s rows, %s valid, %s dropped", period, total, kept, total - kept)
    return spark.read.parquet(path)


def load_rent_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return _stored_snapshot(spark, _rent_wide(spark, d), None, _p(d, "rent_wide"))


def rent_from_csv(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Rents of one month (a heading such as 2024-06-30; by default the latest) from the published CSV."""
    return _stored_snapshot(spark, read_rent_wide(spark, path, "csv"), month and column_name(month), path)


def market_trend(spark: SparkSession, d: str) -> DataFrame:
    """Markets ranked by how fast the rent of their postal code rises."""
    return trends.market_trends(_markets(spark, d), rt.rent_history_long(_rent_wide(spark, d)))


def rent_history_long(spark: SparkSession, d: str) -> DataFrame:
    return rt.rent_history_long(_rent_wide(spark, d))


def rent_profile(spark: SparkSession, d: str) -> DataFrame:
    return rt.rent_profile(_rent_wide(spark, d), None, _p(d, "rent_wide"))


def duplicate_rent_codes(spark: SparkSession, d: str) -> DataFrame:
    return rt.duplicate_rent_codes(rt.rent_snapshot(_rent_wide(spark, d), None, _p(d, "rent_wide")))


def rent_match_rate(spark: SparkSession, d: str) -> DataFrame:
    return sc.rent_match_rate(_joined(spark, d))


def unmatched_postal_codes(spark: SparkSession, d: str) -> DataFrame:
    return sc.unmatched_postal_codes(_joined(spark, d))


def fill_score_defaults(spark: SparkSession, d: str) -> DataFrame:
    return sc.fill_score_defaults(_joined(spark, d))


def approx_imputed_rent(spark: SparkSession, d: str) -> DataFrame:
    return sc.approx_imputed_rent(_joined(spark, d))


# ---- scoring -------------------------------------------------------------------------

def score_markets(spark: SparkSession, d: str) -> DataFrame:
    """The full job: stores markets, scores and the CSV export; returns the scored table."""
    out = run_dir(spark, "score_markets")
    return run_scoring(spark, _p(d, "places"), _p(d, "rent_wide"), out)


def resume_scoring_from_markets(spark: SparkSession, d: str, start_phase: int = 1) -> DataFrame:
    """Runs phase 1 and stops; goes on in the same folder from ``start_phase`` (2 reads the stored markets)."""
    out = run_dir(spark, "resume_scoring")
    run_scoring(spark, _p(d, "places"), _p(d, "rent_wide"), out, start_phase=1, stop_after=1)
    return run_scoring(spark, _p(d, "places"), _p(d, "rent_wide"), out, start_phase=start_phase)


def score_factors(spark: SparkSession, d: str) -> DataFrame:
    return sc.score_factors(_markets(spark, d), _rents(spark, d))


def score_markets_at_period(spark: SparkSession, d: str, period: str = EXAMPLE_PERIOD) -> DataFrame:
    return sc.score_markets(_markets(spark, d), rents_from_wide(_rent_wide(spark, d), period))


def city_market_scores(spark: SparkSession, d: str, city: str | None = None) -> DataFrame:
    """Scores one city's listings alone.  Without a city, the city with the most listings."""
    places = _places(spark, d)
    norm = F.lower(F.regexp_replace(F.col("city"), r"^\s+|\s+$", ""))
    if city is None:
        top = (places.where(F.col("city").isNotNull()).groupBy(norm.alias("c")).count()
               .orderBy(F.col("count").desc(), F.col("c")).first())
        city = top.c if top else ""
    subset = places.where(norm == F.lit(city.strip().lower()))
    return sc.score_markets(_stored_markets(spark, subset), _rents(spark, d))


def catchment_scores(spark: SparkSession, d: str) -> DataFrame:
    """Scores with and without the competitors just across the border of each cell."""
    out = run_dir(spark, "catchment_scores")
    areas.located_markets(mk.indexed_rows(_clean(spark, d))).write.parquet(f"{out}/markets")
    areas.nearby_competitors(spark.read.parquet(f"{out}/markets")).write.parquet(f"{out}/catchments")
    return areas.catchment_scores(spark.read.parquet(f"{out}/catchments"), _rents(spark, d))


def backfill_monthly_scores(spark: SparkSession, d: str) -> DataFrame:
    """Stores the scores of every month in which listings have changed, and returns them all.

    Listings are brought together with the months they count in once, not merged again for each."""
    out, rent_wide = run_dir(spark, "backfill"), _rent_wide(spark, d)
    changes = read_place_changes(spark, _p(d, "place_changes"))
    first, last = changes.agg(*[backfill.month_number(f("changed_at")) for f in (F.min, F.max)]).first()
    months = {m: end for m, end in backfill.month_ends(rent_wide).items() if first and first <= m <= last}
    if not months:
        return spark.createDataFrame([], StructType([StructField("period", DateType()), *schemas.SCORES]))
    versions = backfill.listing_versions(_places(spark, d), changes)
    mk.markets_from_partials(backfill.monthly_partials(versions, months), ("period", "last")).write.parquet(f"{out}/markets")
    backfill.monthly_rents(rent_wide, months).write.parquet(f"{out}/rents")
    markets, rents = (spark.read.parquet(f"{out}/{table}") for table in ("markets", "rents"))
    backfill.score_months(markets, rents, months).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def backtest_scores(spark: SparkSession, d: str) -> DataFrame:
    """Whether markets with high scores kept their restaurants and gained demand within a year."""
    return backfill.backtest_scores(backfill_monthly_scores(spark, d))


def nearest_competitor(spark: SparkSession, d: str) -> DataFrame:
    """How far every restaurant is from the nearest other one of its cuisine."""
    return near.nearest_competitor(_clean(spark, d), _store(spark, "nearest_competitor"))


def locate_markets(spark: SparkSession, d: str, max_km: float = 25.0) -> DataFrame:
    """Locations of all markets; those without a known postal code get a neighbour's."""
    return near.locate_markets(_markets(spark, d), _lookup(spark, d), _store(spark, "locate_markets"), max_km)


def unserved_markets(spark: SparkSession, d: str) -> DataFrame:
    """Cuisines that an area lacks altogether, scored by its demand and rent."""
    path = f"{run_dir(spark, 'unserved_markets')}/totals"
    mk.market_partials(mk.indexed_rows(_clean(spark, d))).write.parquet(path)
    return voids.unserved_markets(spark.read.parquet(path), _rents(spark, d))


def recommend_cuisines(spark: SparkSession, d: str) -> DataFrame:
    """The cuisines that every area lacks, by how often they occur beside those it has."""
    return voids.recommend_cuisines(_markets(spark, d), _store(spark, "recommend_cuisines"))


def resolve_restaurants(spark: SparkSession, d: str) -> DataFrame:
    """Which listings are the same restaurant under several ids."""
    return identity.resolve_restaurants(_clean(spark, d), _store(spark, "resolve_restaurants"))


def rent_levels_by_cuisine(spark: SparkSession, d: str) -> DataFrame:
    """Quartiles of the rents of each cuisine's markets and of all markets, from stored summaries."""
    priced = sc.attach_rent(_markets(spark, d), _rents(spark, d))
    return levels.rent_levels(levels.renew_summaries(f"{run_dir(spark, 'rent_levels')}/summaries", priced))


def weight_sensitivity(spark: SparkSession, d: str) -> DataFrame:
    return insights.weight_sensitivity(sc.score_factors(_markets(spark, d), _rents(spark, d)))


# ---- reports over scores --------------------------------------------------------------

def top_zones(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    return insights.top_markets(_scores(spark, d), k)


def dashboard_report(spark: SparkSession, d: str) -> DataFrame:
    return insights.dashboard_report(_scores(spark, d), _lookup(spark, d))


def publish_dashboard(spark: SparkSession, d: str) -> DataFrame:
    """Scores once, then prepares the dashboard of every cuisine choice from the stored scores."""
    out = run_dir(spark, "publish_dashboard")
    run_scoring(spark, _p(d, "places"), _p(d, "rent_wide"), out, stop_after=2)
    return dashboard.publish_dashboard(spark, f"{out}/scores", _lookup(spark, d), f"{out}/dashboard")


def opportunity_matrix(spark: SparkSession, d: str) -> DataFrame:
    return insights.opportunity_matrix(_scores(spark, d))


def sweet_spot(spark: SparkSession, d: str) -> DataFrame:
    return insights.sweet_spot(insights.opportunity_matrix(_scores(spark, d)))


def exclude_non_cuisines(spark: SparkSession, d: str) -> DataFrame:
    return insights.exclude_non_cuisines(_scores(spark, d))


def cuisine_options(spark: SparkSession, d: str) -> DataFrame:
    return insights.cuisine_options(mk.build_markets(_clean(spark, d)))


def saturated_cuisines(spark: SparkSession, d: str) -> DataFrame:
    return insights.saturated_cuisines(mk.build_markets(_clean(spark, d)))


def review_threshold_range(spark: SparkSession, d: str) -> DataFrame:
    return insights.review_threshold_range(mk.build_markets(_clean(spark, d)))


def best_market_per_cuisine(spark: SparkSession, d: str) -> DataFrame:
    return insights.best_market_per_cuisine(_scores(spark, d))


def top_markets_per_city(spark: SparkSession, d: str) -> DataFrame:
    return insights.top_markets_per_city(_scores(spark, d), _lookup(spark, d))


def score_band_counts(spark: SparkSession, d: str) -> DataFrame:
    return insights.score_band_counts(_scores(spark, d))


def score_summary(spark: SparkSession, d: str) -> DataFrame:
    return insights.score_summary(_scores(spark, d))


def approx_score_summary(spark: SparkSession, d: str) -> DataFrame:
    return insights.approx_score_summary(_scores(spark, d))


def score_colors(spark: SparkSession, d: str) -> DataFrame:
    return layers.score_colors(_scores(spark, d))


def rent_elevation(spark: SparkSession, d: str) -> DataFrame:
    return layers.rent_elevation(_scores(spark, d))


def build_map_layer(spark: SparkSession, d: str, cuisine: str = insights.ALL) -> DataFrame:
    """Writes the layer table for a map renderer and returns it."""
    out = run_dir(spark, "map_layer")
    layers.map_layer(_scores(spark, d), cuisine).write.parquet(f"{out}/layer")
    return spark.read.parquet(f"{out}/layer")


# ---- files -----------------------------------------------------------------------------

def export_scores_csv(spark: SparkSession, d: str) -> DataFrame:
    """Writes the scores CSV and returns its rows as the strings in the file."""
    out = run_dir(spark, "export_scores_csv")
    _scores(spark, d).write.parquet(f"{out}/scores")
    scores = read_stored(spark, f"{out}/scores", schemas.SCORES)
    scores_csv.export_scores_csv(scores, f"{out}/scores_csv")
    report_best(scores)
    return scores_csv.read_scores_text(spark, f"{out}/scores_csv")


def scan_scores_csv(spark: SparkSession, d: str) -> DataFrame:
    out = run_dir(spark, "scan_scores_csv")
    scores_csv.export_scores_csv(_scores(spark, d), f"{out}/scores_csv")
    return scores_csv.scan_scores_csv(spark, f"{out}/scores_csv")


def top50_export(spark: SparkSession, d: str, k: int = 50) -> DataFrame:
    out = run_dir(spark, "top50_export")
    ranked = insights.top_with_rank(_scores(spark, d), k)
    ranked.write.parquet(f"{out}/top")
    stored = spark.read.parquet(f"{out}/top")
    scores_csv.export_ranked_csv(stored.withColumnRenamed("cell_id", "h3_index"), f"{out}/top_csv")
    return stored


# ---- change feed ---------------------------------------------------------------------

def merge_changes_into(spark: SparkSession, out: str, changes: DataFrame, places: DataFrame) -> DataFrame:
    """Bring the listings stored under ``out`` up to date with the change feed.

    The first run starts from ``places``.  ``out`` also keeps each listing's last applied change,
    so a later run applies only newer ones, and one without any writes nothing."""
    listings, applied = CurrentTable(spark, f"{out}/places"), CurrentTable(spark, f"{out}/last_change")
    current, known = listings.read(), applied.read()
    new = ch.newer_changes(changes, known).persist()
    if current is None or not new.isEmpty():
        current = listings.replace(ch.apply_latest(places if current is None else current, new))
        applied.replace(new if known is None else
                        known.join(new.select("business_id"), "business_id", "left_anti").unionByName(new))
    new.unpersist()
    return current


def merge_place_changes(spark: SparkSession, d: str) -> DataFrame:
    return merge_changes_into(spark, run_dir(spark, "merge_place_changes"),
                              read_place_changes(spark, _p(d, "place_changes")), _places(spark, d))


def listing_history(spark: SparkSession, d: str) -> DataFrame:
    """Every state each listing has had, with its time of validity."""
    return ch.listing_history(read_place_changes(spark, _p(d, "place_changes")))


def rescore_after_changes(spark: SparkSession, d: str) -> DataFrame:
    merged = merge_place_changes(spark, d)
    out = run_dir(spark, "rescore_after_changes")
    sc.score_markets(_stored_markets(spark, merged), _rents(spark, d)).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def score_movements(spark: SparkSession, d: str) -> DataFrame:
    """How each market's score and competition moved by the change feed."""
    return trends.score_movements(_scores(spark, d), rescore_after_changes(spark, d))


# ---- archives ------------------------------------------------------------------------

def _lines(spark, d):
    return read_archive_lines(spark, _p(d, "archive_lines"))


def extract_business_member(spark: SparkSession, d: str) -> DataFrame:
    return deliveries.extract_new_archives(spark, _lines(spark, d), run_dir(spark, "extract_business_member"))


def parse_business_lines(spark: SparkSession, d: str) -> DataFrame:
    return deliveries.store_parsed(spark, ar.extract_member(_lines(spark, d)), run_dir(spark, "parse_business_lines"))


def archive_member_inventory(spark: SparkSession, d: str) -> DataFrame:
    return ar.member_inventory(_lines(spark, d))
