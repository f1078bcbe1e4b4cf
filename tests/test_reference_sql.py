"""Queries against the DuckDB reference SQL kept beside each operator, at sf0.01 and on the
odd table copy (nulls, repeated rows, repeated keys)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sitegap.operators import changes, insights, places, rent
from sitegap.plans import jobs
from sitegap.sources import archives

CASES = [
    ("clean_places", places.CLEAN_PLACES_SQL),
    ("quarantine_places", places.QUARANTINE_PLACES_SQL),
    ("primary_cuisine", places.PRIMARY_CUISINE_SQL),
    ("top_cuisines", places.TOP_CUISINES_SQL),
    ("duplicate_listings", places.DUPLICATE_LISTINGS_SQL),
    ("load_rent_snapshot", rent.RENT_SNAPSHOT_SQL),
    ("duplicate_rent_codes", rent.DUPLICATE_RENT_CODES_SQL),
    ("zip_location", insights.ZIP_LOCATION_SQL),
    ("merge_place_changes", changes.MERGED_PLACES_SQL),
    ("listing_history", changes.LISTING_HISTORY_SQL),
    ("extract_business_member", archives.BUSINESS_MEMBER_LINES_SQL),
]
TABLES = ["places", "rent_wide", "postal_lookup", "place_changes", "archive_lines"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = _rows(con.sql(sql).fetchall())
    got = _rows(tuple(r) for r in getattr(jobs, name)(spark, d).collect())
    assert len(got) == len(want)
    assert got == want
