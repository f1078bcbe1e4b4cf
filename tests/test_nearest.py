"""Nearest rivals and borrowed locations against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sitegap.functions.h3shapes import EARTH_RADIUS_KM, unit_vectors
from sitegap.operators.nearest import locate_markets, nearest_competitor

PLACE = "business_id string, categories string, latitude double, longitude double"


def store_in(spark, folder):
    def store(frame, name):
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")
    return store


def distances_m(a, b):
    chord = np.linalg.norm(unit_vectors(*a.T)[:, None] - unit_vectors(*b.T)[None], axis=-1)
    return 2000 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))


def test_nearest_competitor_equals_all_pairs(spark, scratch):
    rng = np.random.default_rng(8)
    rows = [(f"b{i % 150:03}", ("Thai", "Pizza", "Vegan")[i % 3 - i % 7 // 6], *(c + rng.normal(size=2) * s).round(4).tolist())
            for i, (c, s) in enumerate([((40.0, -75.0), 0.01)] * 150 + [((40.0, -75.0), 3.0)] * 60 + [((-17.0, 179.99), 0.02)] * 30)]
    # Made up: one spot with many restaurants, the far side of the date line, a lone cuisine listed twice, repeats.
    rows += [(f"s{i}", "Thai", 40.0, -75.0) for i in range(100)] + [("z", "Thai", -17.0, -179.999), ("one", "Rare", 1.0, 1.0), ("one", "Rare", 2.0, 2.0)]
    rows += [("pole1", "Ice", 89.9, 10.0), ("pole2", "Ice", -89.9, 10.0)] + rows[:20]
    rows = [(i, c, lat, (lng + 180) % 360 - 180) for i, c, lat, lng in rows]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in nearest_competitor(spark.createDataFrame(rows, PLACE), store_in(spark, scratch))
           .select("business_id", "cuisine_type", "latitude", "longitude", "competitor_id", "distance_m").collect()}
    assert set(got) == set(rows)
    for cuisine in {r[1] for r in rows}:
        own = sorted({r for r in rows if r[1] == cuisine})
        between = distances_m(*[np.array([r[2:] for r in own])] * 2)
        for row, metres in zip(own, between):
            rivals = [(m, r[0]) for m, r in zip(metres, own) if r[0] != row[0]]
            rival, distance = got[row]
            if not rivals:
                assert (rival, distance) == (None, None)
            else:
                assert distance == pytest.approx(min(rivals)[0], rel=1e-6, abs=1e-6)
                assert rival in {name for m, name in rivals if m <= min(rivals)[0] * (1 + 1e-9) + 1e-9}
                if distance == 0:
                    assert rival == min(name for m, name in rivals if m == 0)


def test_markets_borrow_the_nearest_known_location(spark, scratch):
    markets = spark.createDataFrame(
        [("a", "Thai", "19107", 40.0, -75.0), ("b", "Thai", "99999", 40.01, -75.0), ("c", "Thai", None, 40.02, -75.0),
         ("d", "Vegan", "02134", 40.03, -75.0), ("e", "Thai", "", 50.0, -75.0), ("f", "Thai", None, 40.01, -75.0)],
        "cell_id string, cuisine_type string, dominant_zip string, latitude double, longitude double")
    lookup = spark.createDataFrame(
        [("19107", "US", [("Philadelphia", "PA")]), ("02134", "US", [("Boston", "MA")])],
        "zip_code string, country string, places array<struct<place_name string, state_abbreviation string>>")
    got = {r.cell_id: (r.location, r.distance_km and round(r.distance_km, 2)) for r in
           locate_markets(markets, lookup, store_in(spark, scratch)).collect()}
    assert got == {"a": ("Philadelphia, PA", 0), "b": ("Philadelphia, PA", 1.11), "c": ("Boston, MA", 1.11),
                   "d": ("Boston, MA", 0), "e": ("Unknown", None), "f": ("Philadelphia, PA", 1.11)}


def test_sparse_places_skip_the_small_circles_of_dense_ones(spark, scratch):
    rng = np.random.default_rng(9)
    town = [(f"t{i}", "Thai", *(40 + rng.normal(size=2) * 0.0005).tolist()) for i in range(1500)]
    farms = [(f"f{i}", "Thai", -30 + i // 20 * 0.05, 20 + i % 20 * 0.05) for i in range(400)]
    stored, store = {}, store_in(spark, scratch)

    def counted(frame, name):
        table = store(frame, name)
        stored[name] = table.count()
        return table

    found = nearest_competitor(spark.createDataFrame(town + farms, PLACE), counted)
    assert found.where("distance_m is null").count() == 0
    assert sum(n for name, n in stored.items() if name.startswith("step")) < 1.5 * len(town + farms)
