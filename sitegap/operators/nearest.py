"""Nearest neighbours on the sphere, without comparing all pairs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegap.functions.h3shapes import EARTH_RADIUS_KM
from sitegap.operators.insights import with_location
from sitegap.operators.places import with_cuisine

#: Search radii in metres: each step looks this many times further than the one before.
FIRST_RADIUS, WIDEN = 2.0, 8
#: In each area the search begins with the largest radius whose cubes hold at most so many targets each.
#: Areas are the cubes of this step, about 33 km wide.
CROWD, AREA_STEP = 64, 4
AXES = ("x", "y", "z")


def positions(frame: DataFrame) -> DataFrame:
    """Add the point on the unit sphere as __x, __y and __z."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return frame.withColumns({"__x": F.cos(lat) * F.cos(lng), "__y": F.cos(lat) * F.sin(lng), "__z": F.sin(lat)})


def cube(radius: float) -> dict[str, Column]:
    """The cube that a point lies in; cubes are two radii wide."""
    return {f"__c{a}": F.floor(F.col(f"__{a}") / (2 * radius)) for a in AXES}


def cubes_touched(frame: DataFrame, size: float, radius: float) -> DataFrame:
    """One row for each cube of :func:`cube` (``size``) that has points within ``radius``, which is at most the cube's width."""
    for a in AXES:
        ends = [F.floor((F.col(f"__{a}") + d) / (2 * size)) for d in (-radius, radius)]
        frame = frame.withColumn(f"__c{a}", F.explode(F.array_distinct(F.array(*ends))))
    return frame


def nearest(points: DataFrame, targets: DataFrame, store, group: tuple[str, ...] = (), within_m: float = math.inf) -> DataFrame:
    """The nearest target of every point: columns ``target`` and ``distance_m`` (great circle).

    Both tables have latitude, longitude, a ``name`` and the columns ``group``, which must be equal; a
    point never gets a target of its own name, and the lowest name on a tie.  Points without a target
    within ``within_m`` are left out.  ``store(frame, name)`` writes a table and reads it back.

    The search goes in widening circles.  In each area it begins with circles that suit the densest
    place there, so that most points find their target at once; the others look again, further out."""
    targets = store(positions(targets.select("latitude", "longitude", F.col("name").alias("target"), *group)), "targets")
    limit = min(within_m / 1000 / EARTH_RADIUS_KM, math.pi)
    radii = [FIRST_RADIUS / 1000 / EARTH_RADIUS_KM]
    while radii[-1] < min(limit, 2):
        radii.append(min(radii[-1] * WIDEN, 2.0))
    widest = min(AREA_STEP, len(radii) - 1)
    area = cube(2 * radii[widest])
    cubes = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), *cube(2 * r).values()) for i, r in enumerate(radii[:widest + 1])]))
    crowds = targets.select(*group, *[c.alias(n) for n, c in area.items()], cubes.alias("c")).groupBy(*group, *area, "c").count()
    starts = (crowds.groupBy(*group, *area, "c.i").agg(F.max("count").alias("most"))
              .groupBy(*group, *area).agg(F.max(F.when(F.col("most") <= CROWD, F.col("i")).otherwise(0)).alias("start")))
    points = store(positions(points).withColumns(area).join(starts, [*group, *area], "left").drop(*area)
                   .withColumns({"__row": F.monotonically_increasing_id(), "start": F.coalesce("start", F.lit(widest))}), "points")
    first, final = points.agg(F.min("start"), F.max("start")).first()
    left, found = points.where(F.col("start") == first), []
    for step, radius in list(enumerate(radii))[first if first is not None else -1:]:
        chord = F.sqrt(reduce(Column.__add__, [(F.col(f"p.__{a}") - F.col(f"t.__{a}")) ** 2 for a in AXES]))
        last = step == len(radii) - 1
        looking = cubes_touched(left.select("__row", "name", *group, *[f"__{a}" for a in AXES]), 2 * radius, radius)
        near = (looking.alias("p").join(targets.drop("latitude", "longitude").withColumns(cube(2 * radius)).alias("t"), [*group, *area])
                .where("p.name != t.target").where(F.lit(last) | (chord <= radius))
                .groupBy("__row").agg(F.min(F.struct(chord.alias("chord"), "target")).alias("near")))
        checked = store(left.join(near, "__row", "left"), f"step{step}")
        found.append(checked.where("near is not null"))
        left = checked.where("near is null").drop("near").unionByName(points.where(F.col("start") == step + 1))
        if last or (step >= final and left.isEmpty()):
            break
    distance = 2 * EARTH_RADIUS_KM * 1000 * F.asin(F.least(F.col("near.chord") / 2, F.lit(1.0)))
    return (reduce(DataFrame.unionAll, found).withColumns({"target": F.col("near.target"), "distance_m": distance})
            .where(F.col("distance_m") <= within_m).drop("near", "start", "__row", *[f"__{a}" for a in AXES]))


def nearest_competitor(clean: DataFrame, store) -> DataFrame:
    """The nearest listing of the same cuisine and another business_id, for each place of a restaurant.

    Restaurants at the same spot are each other's nearest, so only those alone at theirs search;
    two restaurants of every spot are enough as targets."""
    spot = ["cuisine_type", "latitude", "longitude"]
    rows = store(with_cuisine(clean).select("business_id", *spot).distinct(), "restaurants")
    first_two = F.row_number().over(Window.partitionBy(*spot).orderBy("business_id"))
    spots = store(rows.withColumn("n", first_two).where("n <= 2").groupBy(*spot)
                  .agg(F.min("business_id").alias("first"), F.max("business_id").alias("second")), "spots")
    rivals = spots.groupBy("cuisine_type").agg((F.min("first") != F.max("second")).alias("rivals")).where("rivals")
    alone = spots.where("first = second").join(rivals, "cuisine_type", "left_semi").withColumnRenamed("first", "name")
    targets = spots.select(*spot, F.explode(F.array_distinct(F.array("first", "second"))).alias("name"))
    found = nearest(alone.select("name", *spot), targets, store, ("cuisine_type",)).drop("name")
    shared = F.col("first") != F.col("second")
    other = F.when(F.col("business_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return (rows.join(spots, spot).join(found, spot, "left")
            .select("business_id", *spot, F.when(shared, other).otherwise(F.col("target")).alias("competitor_id"),
                    F.when(shared, 0.0).otherwise(F.col("distance_m")).alias("distance_m")))


def locate_markets(markets: DataFrame, lookup: DataFrame, store, max_km: float = 25.0) -> DataFrame:
    """Each market with a readable location: its postal code's, or that of the nearest market that has one.

    Locations taken from a neighbour are not passed on.  Farther than ``max_km`` away there is none:
    the location stays 'Unknown' and distance_km is null."""
    columns = ["cell_id", "cuisine_type", "dominant_zip", "location", "distance_km"]
    located = store(with_location(markets.select("cell_id", "cuisine_type", "dominant_zip", "latitude", "longitude"),
                                  "dominant_zip", lookup), "located")
    named = located.withColumn("name", F.struct("cell_id", "cuisine_type", "location"))
    known, unknown = named.where("location != 'Unknown'"), named.where("location = 'Unknown'")
    found = nearest(unknown.select("name", "latitude", "longitude"), known, store, within_m=max_km * 1000)
    near = found.select("name.cell_id", "name.cuisine_type", F.col("target.location").alias("near"),
                        (F.col("distance_m") / 1000).alias("distance_km"))
    return (known.withColumn("distance_km", F.lit(0.0)).select(columns)
            .unionAll(unknown.join(near, ["cell_id", "cuisine_type"], "left")
                      .withColumn("location", F.coalesce("near", "location")).select(columns)))
