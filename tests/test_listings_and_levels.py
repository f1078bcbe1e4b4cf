"""Restaurants under several ids, recommended cuisines and rent levels against plain Python."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from sitegap.functions.h3shapes import EARTH_RADIUS_KM, unit_vectors
from sitegap.operators.identity import connected, name_parts, resolve_restaurants, similar_names
from sitegap.operators.rent_levels import rent_levels, renew_summaries
from sitegap.operators.voids import recommend_cuisines


@pytest.fixture()
def store(spark, scratch):
    def write(frame, name):
        frame.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")
    return write


def components(names, links):
    root = {n: n for n in names}
    for _ in names:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_names_are_compared_without_case_and_punctuation():
    assert name_parts("Joe's  PIZZA!") == name_parts("ＪＯＥＳ pizza") == ["esp", "izz", "joe", "oes", "piz", "spi", "zza"]
    assert name_parts("Á1") == ["á1"] and name_parts(" -! ") == name_parts(None) == []


def test_same_restaurants_equal_all_pairs(spark, store):
    rng = random.Random(5)
    # Made-up names with small changes, crowded on a few blocks; one chain of equal names along a street.
    names = ["Golden Dragon Palace", "Golden Dragon Palace 2", "golden dragon  palace!", "Joe's Pizza", "Joes Pizzeria", "Thai", "thai.", "", "?!"]
    rows = [(f"b{rng.randrange(160):03}", rng.choice(names), 40 + round(rng.uniform(0, 0.008), 6), -75 + round(rng.uniform(0, 0.008), 6)) for _ in range(200)]
    rows += [(f"c{i:02}", "Kiosk", 41.0, -75 + i * 0.001) for i in range(30)] + [(f"s{i}", "Stand", 42.0, -75.0) for i in range(50)]
    rows += [("d1", "Edge", 10.0, 179.9999), ("d2", "Edge", 10.0, -179.9999)] + rows[:9]
    got = {r.business_id: (r.restaurant_id, r.listings) for r in resolve_restaurants(
        spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double"), store).collect()}
    links = []
    at = unit_vectors(*np.array([r[2:] for r in rows]).T)
    for (i, a), (j, b) in combinations(enumerate(rows), 2):
        parts = set(name_parts(a[1])), set(name_parts(b[1]))
        metres = 2000 * EARTH_RADIUS_KM * math.asin(np.linalg.norm(at[i] - at[j]) / 2)
        if a[0] != b[0] and all(parts) and metres <= 100 and len(parts[0] & parts[1]) >= 0.7 * len(parts[0] | parts[1]):
            links.append((a[0], b[0]))
    root = components({r[0] for r in rows}, links)
    sizes = defaultdict(int)
    for r in root.values():
        sizes[r] += 1
    assert got == {name: (r, sizes[r]) for name, r in root.items()}
    assert got["c29"] == ("c00", 30) and got["d2"] == ("d1", 2)


def test_names_are_compared_once_an_area(spark, store):
    cores = ["goldendragon", "goldendragon2", "goldendragons", "thai", "tha", "joespizza", "joespizzas"]
    rows = [(area, core) for area in (1, 2) for core in cores if area == 1 or "dragon" not in core] + [(3, "thai")]
    alike = {(a, b) for a in cores for b in cores if a < b
             and len(set(name_parts(a)) & set(name_parts(b))) >= 0.7 * len(set(name_parts(a)) | set(name_parts(b)))}
    got = sorted(map(tuple, similar_names(spark.createDataFrame(rows, "area int, core string"), store).collect()))
    assert got == sorted((area, a, b) for area in (1, 2) for a, b in alike if {(area, a), (area, b)} <= set(rows))


def test_connected_names_get_their_lowest(spark, store):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    got = {r.a: r.root for r in connected(spark.createDataFrame(links, "a long, b long"), store).collect()}
    root = components({n for link in links for n in link}, links)
    assert got == {n: r for n, r in root.items() if n != r}


def test_recommended_cuisines_equal_plain_counts(spark, store):
    rng = random.Random(7)
    has = {f"cell{i}": set(rng.sample(["Thai", "Pizza", "Vegan", "Sushi", "Tacos"], rng.randint(1, 5))) for i in range(40)} | {"none": {"Hotels"}}
    markets = spark.createDataFrame([(c, k) for c, ks in has.items() for k in ks], "cell_id string, cuisine_type string")
    offered = {k for ks in has.values() for k in ks} - {"Hotels"}
    together = lambda *ks: sum(set(ks) <= own for own in has.values())
    wanted = {}
    for cell, own in has.items():
        own = own & offered
        fits = {k: round(sum(together(k, o) / math.sqrt(together(k) * together(o)) for o in own) / max(len(own), 1), 6) for k in offered - own}
        for rank, k in enumerate(sorted(fits, key=lambda k: (-fits[k], k)), 1):
            wanted[cell, k] = (pytest.approx(fits[k], abs=2e-6), rank)
    assert {(r.cell_id, r.cuisine_type): (r.fit, r["rank"]) for r in recommend_cuisines(markets, store).collect()} == wanted


def test_rent_levels_renew_only_changed_cuisines(spark, scratch):
    rng = random.Random(8)
    schema = "cuisine_type string, rent_index double"
    rows = [(k, rng.choice([None, 900.0, 1100.0, 1500.5, 2000.0])) for k in ("Thai", "Pizza", "Vegan") for _ in range(rng.randint(5, 30))]

    def check(summaries, rows):
        wanted = {}
        for key in {None, *(k for k, _ in rows)}:
            rents = sorted(r for k, r in rows if r is not None and key in (None, k))
            if rents:
                wanted[key] = (len(rents), *(rents[math.ceil(q * len(rents)) - 1] for q in (0.25, 0.5, 0.75)))
        assert {r[0]: tuple(r)[1:] for r in rent_levels(summaries).collect()} == wanted

    path = f"{scratch}/summaries"
    check(renew_summaries(path, spark.createDataFrame(rows, schema)), rows)
    later = [r for r in rows if r[0] == "Pizza"] + [("Thai", 700.0), ("Bagels", 800.0)]
    changed = spark.createDataFrame([("Thai",), ("Vegan",), ("Bagels",)], "cuisine_type string")
    # Pizza's markets are not given this time: its stored summary stays.
    summaries = renew_summaries(path, spark.createDataFrame(later[-2:], schema), changed)
    check(summaries, later)
    assert {r.cuisine_type: r.version for r in summaries.collect()} == {"Pizza": 0, "Thai": 1, "Vegan": 1, "Bagels": 1}
    check(renew_summaries(f"{scratch}/empty", spark.createDataFrame([], schema)), [])
