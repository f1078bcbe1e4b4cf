"""Restaurants that are listed under several ids."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from sitegap.functions.h3shapes import EARTH_RADIUS_KM
from sitegap.operators.nearest import AXES, cube, cubes_touched, positions

#: Two listings are one restaurant if they are this near each other and share this much of their names.
WITHIN_M, LIKENESS_PCT = 100.0, 70
#: Names are compared within cubes twice this wide, on a sphere of radius 1: about 64 km.
AREA = 0.005


def name_core(name: str | None) -> str:
    """A name's letters, marks and numbers, without case."""
    plain = unicodedata.normalize("NFKC", name or "").lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] in "LMN")


def name_parts(name: str | None) -> list[str]:
    """The distinct runs of three characters of a name's core."""
    core = name_core(name)
    return sorted({core[i:i + 3] for i in range(max(1, len(core) - 2))} - {""})


@F.arrow_udf(StringType())
def _cores(names: pa.Array) -> pa.Array:
    return pa.array([name_core(n.as_py()) for n in names], pa.string())


@F.arrow_udf(ArrayType(LongType()))
def _parts(names: pa.Array) -> pa.Array:
    """Each part as one number, of 21 bits a character: numbers are compared faster."""
    return pa.array([[reduce(lambda n, c: n << 21 | ord(c), part, 0) for part in name_parts(name.as_py())] for name in names],
                    pa.list_(pa.int64()))


def _least_shared(parts: Column) -> Column:
    """Of two names as alike as LIKENESS_PCT, each shares at least so many of its parts."""
    return F.ceil(F.size(parts) * LIKENESS_PCT / F.lit(100))


def similar_names(names: DataFrame, store) -> DataFrame:
    """Pairs ``core`` < ``other`` of names that are alike, for each ``area`` that has both.

    ``names`` has the distinct pairs of area and core.  Names alike enough have one of their first
    parts in common, whatever the order of the parts; with the rarest first, few others share one."""
    parts = store(names.select("core").distinct().withColumn("parts", _parts("core")), "parts")
    each = parts.select("core", F.explode("parts").alias("part"))
    ranked = (each.join(each.groupBy("part").agg(F.count("*").alias("n")), "part")
              .groupBy("core").agg(F.sort_array(F.collect_list(F.struct("n", "part")))["part"].alias("parts")))
    first = F.slice("parts", F.lit(1), (F.size("parts") - _least_shared(F.col("parts")) + 1).cast("int"))
    keyed = store(names.join(ranked, "core").withColumn("part", F.explode(first)), "names")
    shared = F.size(F.array_intersect("p.parts", "t.parts"))
    return store(keyed.alias("p").join(keyed.alias("t"), ["area", "part"]).where("p.core < t.core")
                 .where(100 * F.least(F.size("p.parts"), F.size("t.parts")) >= LIKENESS_PCT * F.greatest(F.size("p.parts"), F.size("t.parts")))
                 .where(100 * shared >= LIKENESS_PCT * (F.size("p.parts") + F.size("t.parts") - shared))
                 .select("area", "p.core", F.col("t.core").alias("other")).distinct(), "similar")


def connected(links: DataFrame, store) -> DataFrame:
    """Columns ``a`` and ``root``: every linked name but the lowest of its component, and that lowest one.

    ``links`` has the columns a and b.  Each round ties all higher neighbours of a name to its lowest
    one, then does the same with the lower neighbours, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain."""
    links, seen, step = store(links.where("a != b").select("a", "b"), "links"), None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.withColumnRenamed("b", "root")
        seen, step = state, step + 1
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        higher = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = store(higher.distinct(), f"higher{step}")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        lower = links.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = store(lower.where("a != b").distinct(), f"lower{step}")


def resolve_restaurants(clean: DataFrame, store) -> DataFrame:
    """The restaurant behind every business_id: its lowest id, and how many ids it has.

    Listings match if they lie within WITHIN_M metres and share LIKENESS_PCT per cent of their name
    parts; matches carry over.  Names without a letter or number match nothing.

    Names are compared once for each wide area, not for every two listings.  A listing then looks for
    those of a similar name in the cubes around it.  Listings of equal names that lie in one small cube
    are near enough without a comparison, so a crowd of them costs one link each.
    ``store(frame, name)`` writes a table and reads it back."""
    radius = WITHIN_M / 1000 / EARTH_RADIUS_KM
    rows = store(clean.select("business_id", "latitude", "longitude", _cores("name").alias("core")).distinct(), "rows")
    # The diagonal of a cube whose sides are twice this wide is just under the radius.
    small = lambda side="": F.struct(*[F.floor(F.col(f"{side}__{a}") / (2 * radius * 0.288)) for a in AXES])
    named = positions(rows.where("core != ''"))
    crowds = named.groupBy("core", small().alias("small")).agg(F.min("business_id").alias("b"), F.max("business_id").alias("last"))
    same = (named.select("core", small().alias("small"), F.col("business_id").alias("a"))
            .join(crowds.where("b != last"), ["core", "small"]).select("a", "b"))
    spots = store(named.groupBy("core", *[f"__{a}" for a in AXES]).agg(F.min("business_id").alias("id")), "spots")
    around = cubes_touched(spots.select("core", *[f"__{a}" for a in AXES]), AREA, radius)
    similar = similar_names(around.select("core", F.struct(*cube(AREA)).alias("area")).distinct(), store)
    alike = spots.withColumns(cube(AREA)).withColumn("area", F.struct(*cube(AREA))).join(similar, ["area", "core"])
    looking = cubes_touched(spots.withColumn("other", F.col("core")).unionByName(alike.drop("area", *cube(AREA))), 2 * radius, radius)
    chord = F.sqrt(reduce(Column.__add__, [(F.col(f"p.__{a}") - F.col(f"t.__{a}")) ** 2 for a in AXES]))
    near = (looking.alias("p").join(spots.withColumns(cube(2 * radius)).withColumn("other", F.col("core")).alias("t"),
                                    ["other", *cube(radius)])
            .where((F.col("p.core") != F.col("t.core")) | ((F.col("p.id") < F.col("t.id")) & (small("p.") != small("t."))))
            .where(2 * F.asin(chord / 2) <= radius)
            .select(F.greatest("t.id", "p.id").alias("a"), F.least("t.id", "p.id").alias("b")))
    roots = connected(same.unionAll(near).distinct(), store).withColumnRenamed("a", "business_id")
    found = (rows.select("business_id").distinct().join(roots, "business_id", "left")
             .select("business_id", F.coalesce("root", "business_id").alias("restaurant_id")))
    return found.join(found.groupBy("restaurant_id").agg(F.count("*").alias("listings")), "restaurant_id").select(
        "business_id", "restaurant_id", "listings")
