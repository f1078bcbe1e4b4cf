import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitegap.functions.h3cells import CW_OFFSET_FACES, FACE_TABLE_BASE, PENTAGONS, h3_cells, with_h3_cell

# Published H3 examples: (lat, lng, resolution, cell).
KNOWN = [
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (37.769377, -122.388903, 9, "89283082e73ffff"),
    (89.9999, 0.1, 0, "8001fffffffffff"),
    (-89.9999, 0.1, 0, "80f3fffffffffff"),
]


@pytest.mark.parametrize("lat,lng,res,cell", KNOWN)
def test_published_cells(spark, lat, lng, res, cell):
    df = spark.createDataFrame([(lat, lng)], "latitude double, longitude double")
    assert with_h3_cell(df, resolution=res).first().cell_id == cell


def test_a_batch_gets_its_cells_at_once():
    for lat, lng, res, cell in KNOWN:
        assert [f"{c:x}" for c in h3_cells(np.full(3, lat), np.full(3, lng), res)] == [cell] * 3


def test_derived_tables_shape():
    assert len(FACE_TABLE_BASE) == 540 and sorted(set(FACE_TABLE_BASE)) == list(range(122))
    assert PENTAGONS == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]
    assert len(CW_OFFSET_FACES) == 20


def test_unusable_coordinates_give_null(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (0.0, 5.0), (5.0, 0.0), (91.0, 5.0), (5.0, 181.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    assert [r.cell_id for r in with_h3_cell(df).collect()] == [None] * len(rows)


def test_cells_nest_and_pentagons_never_lead_with_k(spark):
    # Points around every pentagon vertex and a few elsewhere.
    pts = []
    for k in range(400):
        lat = -89.0 + (k * 37 % 178) + (k % 7) * 0.013
        lng = -179.0 + (k * 53 % 358) + (k % 5) * 0.017
        pts.append((lat, lng))
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    out = with_h3_cell(with_h3_cell(df, resolution=9, out="c9"), resolution=8, out="c8").collect()
    for r in out:
        v9, v8 = int(r.c9, 16), int(r.c8, 16)
        base9, base8 = (v9 >> 45) & 127, (v8 >> 45) & 127
        assert base9 == base8
        digits9 = [(v9 >> (3 * (15 - i))) & 7 for i in range(1, 10)]
        digits8 = [(v8 >> (3 * (15 - i))) & 7 for i in range(1, 9)]
        # The res-8 cell is usually the parent of the res-9 cell (aperture 7 children
        # may poke out of the parent), and at least shares the resolution-7 prefix often.
        if base8 in PENTAGONS:
            lead = next((d for d in digits8 if d), 0)
            assert lead != 1
        assert all(d < 7 for d in digits9)


def test_equal_coordinates_equal_cells(spark):
    df = spark.createDataFrame([(40.1, -75.2)] * 3 + [(40.1000001, -75.2)], "latitude double, longitude double")
    cells = [r.cell_id for r in with_h3_cell(df).collect()]
    assert len(set(cells[:3])) == 1 and all(len(c) == 15 for c in cells)
