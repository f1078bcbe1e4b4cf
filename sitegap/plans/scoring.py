"""The batch scoring job, in restartable phases.

Phase 1 cleans listings and aggregates markets, storing the markets table.  Phase 2 reads
the stored markets and the rent index, joins, imputes and scores, storing the scored
table.  Phase 3 exports the scores as one CSV file.  Each phase overwrites its own output,
so rerunning a phase leaves the same content, and a later phase starts from the stored
output of the one before (a missing output is an error naming it).  Writing the markets
table also cuts the lineage: scoring never re-reads raw listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from sitegap.operators.insights import top_markets
from sitegap.operators.markets import DEFAULT_RESOLUTION, build_markets
from sitegap.operators.places import clean_places
from sitegap.operators.rent import rent_by_zip, rent_snapshot
from sitegap.operators.scoring import DEFAULT_WEIGHTS, attach_rent, rent_match_rate, score_markets
from sitegap.plans.reports import report
from sitegap.sources import schemas
from sitegap.sources.scores_csv import export_scores_csv
from sitegap.sources.tables import read_places, read_rent_wide


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.inputFiles()
        return df
    except AnalysisException as e:
        raise FileNotFoundError(f"stored phase output is missing: {path}") from e


def markets_from_places(places: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    return build_markets(clean_places(places), resolution)


def rents_from_wide(rent_wide: DataFrame, period: str | None = None, source: str = "rent file") -> DataFrame:
    return rent_by_zip(rent_snapshot(rent_wide, period, source))


def score_from_inputs(places: DataFrame, rent_wide: DataFrame, period: str | None = None,
                      resolution: int = DEFAULT_RESOLUTION, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The whole scoring as one lazy plan (no stored phases)."""
    return score_markets(markets_from_places(places, resolution), rents_from_wide(rent_wide, period), weights)


def report_best(scores: DataFrame, k: int = 5) -> None:
    for row in top_markets(scores, k).collect():
        report("best markets: %s in %s, score %s", row.cuisine_type, row.cell_id, row.void_score)


def run_scoring(spark: SparkSession, places_path: str, rent_path: str, out_dir: str, start_phase: int = 1,
                stop_after: int = 3, period: str | None = None, resolution: int = DEFAULT_RESOLUTION,
                weights=DEFAULT_WEIGHTS, places: DataFrame | None = None, rent_format: str = "parquet") -> DataFrame:
    """Run phases ``start_phase..stop_after`` and return the stored scored table."""
    markets_path, scores_path, export_path = f"{out_dir}/markets", f"{out_dir}/scores", f"{out_dir}/export"
    if start_phase <= 1 <= stop_after:
        src = places if places is not None else read_places(spark, places_path)
        markets_from_places(src, resolution).write.mode("overwrite").parquet(markets_path)
    if start_phase <= 2 <= stop_after:
        markets = read_stored(spark, markets_path, schemas.MARKETS)
        rents = rents_from_wide(read_rent_wide(spark, rent_path, rent_format), period, rent_path)
        rate = rent_match_rate(attach_rent(markets, rents)).first()
        report("rent match: %s of %s markets (%.1f%%)%s", rate.matched_markets, rate.total_markets, rate.match_pct,
               ", below 50%" if rate.low_match else "", warn=rate.low_match)
        score_markets(markets, rents, weights).write.mode("overwrite").parquet(scores_path)
    if start_phase <= 3 <= stop_after:
        scores = read_stored(spark, scores_path, schemas.SCORES)
        export_scores_csv(scores, export_path)
        report_best(scores)
    if stop_after < 2:
        return read_stored(spark, markets_path, schemas.MARKETS)
    return read_stored(spark, scores_path, schemas.SCORES)
