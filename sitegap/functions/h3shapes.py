"""Areas and neighbours of H3 cells.

A cell is a hexagon on a flat face of an icosahedron.  Where it reaches over the face's edge, it
goes on in the plane of the next face, turned so that the two planes lie side by side; straight
lines on a face are great-circle arcs on the sphere.  A cell is given by the coordinates of any
point inside it.  Plane positions are complex numbers
in units of the resolution-0 grid, with the face's i axis as real axis.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegap.functions.h3cells import (CLASS_III_ROTATION, FACE_CENTERS, FACE_I_AXIS_AZIMUTH, PENTAGONS,
                                       RES0_GNOMONIC_UNIT, cell_name, with_h3_cell)

# These functions travel to the executors by value: no copy has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_KM = 6371.007180918475
THIRD_TURN = np.exp(2j * np.pi / 3)
#: A face is the triangle with corners 2, 2 * THIRD_TURN, ...; each edge lies at distance 1 in these directions.
EDGES = np.exp(1j * np.pi / 3) * THIRD_TURN ** np.arange(3)
#: Directions from a cell's centre to its neighbours, and to its corners.
SIDES = np.exp(1j * np.pi / 3 * np.arange(6))
CORNERS = SIDES * np.exp(1j * np.pi / 6) / math.sqrt(3)


def unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Points on the unit sphere for coordinates in degrees."""
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], -1)


def _face_frames() -> np.ndarray:
    """For each face its centre and the sphere's directions there of the plane's two axes."""
    lat, lng = np.array(FACE_CENTERS).T
    north = np.stack([-np.sin(lat) * np.cos(lng), -np.sin(lat) * np.sin(lng), np.cos(lat)], -1)
    east = np.stack([-np.sin(lng), np.cos(lng), 0 * lng], -1)
    turn = np.array(FACE_I_AXIS_AZIMUTH)[:, None]
    return np.stack([unit_vectors(np.degrees(lat), np.degrees(lng)), np.cos(turn) * north + np.sin(turn) * east,
                     np.sin(turn) * north - np.cos(turn) * east], 1)


FRAMES = _face_frames()


def _on_sphere(face: np.ndarray, at: np.ndarray) -> np.ndarray:
    centre, real, imaginary = np.moveaxis(FRAMES[face], -2, 0)
    point = centre + RES0_GNOMONIC_UNIT * (at.real[..., None] * real + at.imag[..., None] * imaginary)
    return point / np.linalg.norm(point, axis=-1, keepdims=True)


def _next_faces() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over each edge of each face: the next face, and the turn and shift that carry positions there."""
    corners = 2 * THIRD_TURN ** np.arange(3)
    points = _on_sphere(np.arange(20)[:, None], np.tile(corners, (20, 1)))
    other, turn, shift = np.zeros((20, 3), int), np.zeros((20, 3), complex), np.zeros((20, 3), complex)
    for face in range(20):
        for edge in range(3):
            ends = [edge, (edge + 1) % 3]
            near = np.linalg.norm(points[:, :, None] - points[face, ends], axis=-1) < 1e-6
            other[face, edge] = next(f for f in range(20) if f != face and near[f].any(0).all())
            start, end = corners[near[other[face, edge]].argmax(0)]
            turn[face, edge] = (end - start) / (corners[ends[1]] - corners[ends[0]])
            shift[face, edge] = start - turn[face, edge] * corners[ends[0]]
    return other, turn, shift


NEXT_FACE, NEXT_TURN, NEXT_SHIFT = _next_faces()


def _go(face: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Go straight from ``start`` to ``end``, over edges where they come.

    Returns the face where the way ends and the turn and shift from the first face's plane to its
    own, and the points on the sphere where the way crosses edges (two, repeated if there are fewer)."""
    face, start, end = face.copy(), start.copy(), end.copy()
    turn, shift, crossings = np.ones_like(end), np.zeros_like(end), []
    for _ in range(2):
        there, here = (np.real(p[..., None] * np.conj(EDGES)) for p in (end, start))
        out = there > 1 + 1e-9
        part = np.where(out, (1 - here) / np.where(out, there - here, 1), np.inf)
        edge, over = part.argmin(-1), out.any(-1)
        start = np.where(over, start + np.clip(np.where(over, part.min(-1), 0), 0, 1) * (end - start), start)
        crossings.append(_on_sphere(face, start))
        a, b = np.where(over, NEXT_TURN[face, edge], 1), np.where(over, NEXT_SHIFT[face, edge], 0)
        start, end, turn, shift = a * start + b, a * end + b, a * turn, a * shift + b
        face = np.where(over, NEXT_FACE[face, edge], face)
    return face, turn, shift, crossings


def _hexagons(lat: np.ndarray, lng: np.ndarray, resolution: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, complex]:
    """The face and position of each point, the centre of its hexagon, and the grid's unit."""
    points = unit_vectors(lat, lng)
    face = (points @ FRAMES[:, 0].T).argmax(-1)
    centre, real, imaginary = np.moveaxis(FRAMES[face], -2, 0)
    flat = points / (points * centre).sum(-1, keepdims=True) / RES0_GNOMONIC_UNIT
    at = (flat * real).sum(-1) + 1j * (flat * imaginary).sum(-1)
    unit = 7 ** (-resolution / 2) * np.exp(1j * CLASS_III_ROTATION * (resolution % 2))
    b = np.floor((at / unit).imag / (math.sqrt(3) / 2))
    a = np.floor((at / unit).real + (at / unit).imag / math.sqrt(3))
    around = np.stack([a + i + (b + j) * THIRD_TURN for i in (0, 1) for j in (0, 1)], -1) * unit
    return face, at, np.take_along_axis(around, np.abs(around - at[:, None]).argmin(-1)[:, None], -1)[:, 0], unit


def _is_pentagon(centre: np.ndarray) -> np.ndarray:
    """Pentagons lie around the faces' corners."""
    return np.abs(centre[:, None] - 2 * THIRD_TURN ** np.arange(3)).min(-1) < 1e-9


def _polygon_area(corners: np.ndarray) -> np.ndarray:
    """Area on the unit sphere within great-circle arcs; corners run along the second last axis."""
    base, steps = corners[:, :1], corners - corners[:, :1]
    a, b = steps[:, 1:-1], steps[:, 2:]
    volume = (base * np.cross(a, b)).sum(-1)
    return np.abs(2 * np.arctan2(volume, 4 - ((a**2).sum(-1) + (b**2).sum(-1) + ((a - b)**2).sum(-1)) / 2).sum(-1))


def cell_areas_km2(lat: np.ndarray, lng: np.ndarray, resolution: int) -> np.ndarray:
    """The area of the cell around each point, within its own boundary on the sphere."""
    face, at, centre, unit = _hexagons(lat, lng, resolution)
    corner, starts = centre[:, None] + CORNERS * unit, np.repeat(at[:, None], 6, 1)
    faces = np.repeat(face[:, None], 6, 1)
    there, turn, shift, _ = _go(faces, starts, corner)
    own = turn * corner + shift
    _, _, _, crossings = _go(there, own, turn * np.roll(corner, -1, 1) + shift)
    outline = np.stack([_on_sphere(there, own), *crossings], 2).reshape(len(at), -1, 3)
    area = _polygon_area(outline)
    for i in np.flatnonzero(_is_pentagon(centre)):
        # All five faces that meet at its centre hold an equal part, a sixth of the flat hexagon.
        inward = -centre[i] / abs(centre[i])
        spread = np.angle(corner[i] - centre[i]) - np.angle(inward)
        spread = (spread + np.pi) % (2 * np.pi) - np.pi
        angles = np.sort(np.r_[spread[np.abs(spread) < np.pi / 6 - 1e-9], -np.pi / 6, np.pi / 6])
        from_side = (angles + np.angle(inward) - np.angle(unit) + np.pi / 6) % (np.pi / 3) - np.pi / 6
        part = centre[i] + np.r_[0, abs(unit) / 2 / np.cos(from_side) * np.exp(1j * angles)] * inward
        area[i] = 5 * _polygon_area(_on_sphere(np.full(len(part), face[i]), part)[None])[0]
    return area * EARTH_RADIUS_KM**2


def neighbour_points(lat: np.ndarray, lng: np.ndarray, resolution: int) -> np.ndarray:
    """Coordinates in degrees inside the six neighbours of the cell around each point.

    A pentagon's are not a number: its neighbours are the cells that have it as theirs."""
    face, at, centre, unit = _hexagons(lat, lng, resolution)
    beside = centre[:, None] + SIDES * unit
    there, turn, shift, _ = _go(np.repeat(face[:, None], 6, 1), np.repeat(at[:, None], 6, 1), beside)
    x, y, z = np.moveaxis(_on_sphere(there, turn * beside + shift), -1, 0)
    found = np.degrees(np.stack([np.arcsin(np.clip(z, -1, 1)), np.arctan2(y, x)], -1))
    found[_is_pentagon(centre)] = np.nan
    return found


def cell_area_km2(latitude: Column, longitude: Column, resolution: int) -> Column:
    """The area of the cell around a point, on a sphere of EARTH_RADIUS_KM."""

    @F.arrow_udf("double")
    def area(lat: pa.Array, lng: pa.Array) -> pa.Array:
        return pa.array(cell_areas_km2(lat.to_numpy(), lng.to_numpy(), resolution))

    return area(latitude, longitude)


def cell_neighbours(cells: DataFrame, resolution: int) -> DataFrame:
    """Pairs (cell_id, neighbour_id) of cells that share an edge, for each row of ``cells``.

    Takes a cell_id with the latitude and longitude of a point in it.  A pentagon's pairs come from
    its neighbours, as far as these are in ``cells``; other cells have six."""

    @F.arrow_udf("array<struct<latitude:double,longitude:double>>")
    def beside(lat: pa.Array, lng: pa.Array) -> pa.Array:
        points = neighbour_points(lat.to_numpy(), lng.to_numpy(), resolution).reshape(-1, 2)
        return pa.ListArray.from_arrays(pa.array(range(0, len(points) + 1, 6), pa.int32()), pa.StructArray.from_arrays(
            list(map(pa.array, points.T.copy())), ["latitude", "longitude"]))

    points = cells.select("cell_id", F.explode(beside(F.col("latitude"), F.col("longitude"))).alias("p")).select("cell_id", "p.*")
    # A point on the equator or the zero meridian has a coordinate of 0, which counts as missing.
    points = points.withColumns({c: F.when(F.col(c) == 0, 1e-9).otherwise(F.col(c)) for c in ("latitude", "longitude")})
    pairs = (with_h3_cell(points, resolution=resolution, out="neighbour_id")
             .select("cell_id", F.explode(F.array_compact(F.array("neighbour_id"))).alias("neighbour_id")))
    pentagons = [cell_name(base, resolution) for base in PENTAGONS]
    turned = pairs.where(F.col("neighbour_id").isin(pentagons)).select(F.col("neighbour_id").alias("cell_id"), F.col("cell_id").alias("neighbour_id"))
    return pairs.unionAll(turned)
