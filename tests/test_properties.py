import os

from sitegap.operators import markets as mk
from sitegap.operators import places as pl
from sitegap.sources.tables import read_places


def test_clean_and_quarantine_partition_the_input(spark, odd_dir):
    places = read_places(spark, os.path.join(odd_dir, "places.parquet"))
    clean, rejected = pl.clean_places(places), pl.quarantine_places(places)
    assert clean.count() + rejected.count() == places.count()
    funnel = pl.cleaning_funnel(places).first()
    assert funnel.valid_rows == clean.count() == funnel.indexed_rows


def test_sweep_cells_grow_with_resolution_and_sketch_is_exact_when_small(spark, data_root):
    clean = pl.clean_places(read_places(spark, os.path.join(data_root, "sf0.001", "places.parquet")))
    sweep = {r.resolution: r for r in mk.resolution_sweep(mk.listings_per_point(clean)).collect()}
    assert sweep[7].cells <= sweep[8].cells <= sweep[9].cells
    exact = mk.distinct_cells(clean).first().cells
    assert sweep[8].cells == exact
    assert mk.approx_distinct_cells(clean).first().cells == exact
    markets = mk.build_markets(clean)
    assert markets.agg({"competitor_count": "sum"}).first()[0] == clean.count()
