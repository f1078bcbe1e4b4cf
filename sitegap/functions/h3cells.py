"""H3 cell ids of coordinates.

The H3 grid projects the sphere onto an icosahedron, lays an aperture-7 hexagonal grid on
each face with a gnomonic projection, and names a cell by its resolution-0 "base cell"
(0-121) plus one base-7 digit per finer resolution.  This module computes
``latLngToCell`` for whole batches of rows: the floating-point part (face choice, gnomonic
projection, hex rounding) and the integer part (walking up the aperture-7 hierarchy,
base-cell lookup, pentagon rotations) are array operations.  As Spark expressions they fill
methods too long for the JVM to compile, which takes many times longer.

Only the published grid orientation is stated as data (face centres and the azimuth of
each face's i axis, plus the home face of each northern base cell).  Everything else --
base-cell numbering, the southern half of the base-cell table, the 20 x 3 x 3 x 3
face-to-base-cell table and its rotations -- is derived from that geometry when the module
is imported.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# These functions travel to the executors by value: no copy has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Centres of the 20 icosahedron faces as (latitude, longitude) in radians, face 0 to 19,
# as published with the H3 grid.
FACE_CENTERS = [
    (0.803582649718989942, 1.248397419617396099),
    (1.307747883455638156, 2.536945009877921159),
    (1.054751253523952054, -1.347517358900396623),
    (0.600191595538186799, -0.450603909469755746),
    (0.491715428198773866, 0.401988202911306943),
    (0.172745327415618701, 1.678146885280433686),
    (0.605929321571350690, 2.953923329812411617),
    (0.427370518328979641, -1.888876200336285401),
    (-0.079066118549212831, -0.733429513380867741),
    (-0.230961644455383637, 0.506495587332349035),
    (0.079066118549212831, 2.408163140208925497),
    (0.230961644455383637, -2.635097066257444203),
    (-0.172745327415618701, -1.463445768309359553),
    (-0.605929321571350690, -0.187669323777381622),
    (-0.427370518328979641, 1.252716453253507838),
    (-0.600191595538186799, 2.690988744120037492),
    (-0.491715428198773866, -2.739604450678486295),
    (-0.803582649718989942, -1.893195233972397139),
    (-1.307747883455638156, -0.604647643711872080),
    (-1.054751253523952054, 1.794075294689396615),
]

# Azimuth (radians, clockwise from north) of each face's class II i axis, face 0 to 19.
FACE_I_AXIS_AZIMUTH = [
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055, 0.430469363979999913,
    6.130269123335111400, 2.692877706530642877, 2.982963003477243874, 3.532912002790141181,
    3.494305004259568154, 3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535, 2.711123289609793325,
    3.294508837434268316, 3.804819692245439833, 3.664438879055192436, 2.361378999196363184,
]

# Home (face, (i, j, k)) of base cells 0 to 60, the northern half.  Base cell b and
# 121 - b are antipodal, and so are their home positions (see _derive_tables).
NORTH_BASE_CELL_HOMES = [
    (1, (1, 0, 0)), (2, (1, 1, 0)), (1, (0, 0, 0)), (2, (1, 0, 0)), (0, (2, 0, 0)),
    (1, (1, 1, 0)), (1, (0, 0, 1)), (2, (0, 0, 0)), (0, (1, 0, 0)), (2, (0, 1, 0)),
    (1, (0, 1, 0)), (1, (0, 1, 1)), (3, (1, 0, 0)), (3, (1, 1, 0)), (11, (2, 0, 0)),
    (4, (1, 0, 0)), (0, (0, 0, 0)), (6, (0, 1, 0)), (0, (0, 0, 1)), (2, (0, 1, 1)),
    (7, (0, 0, 1)), (2, (0, 0, 1)), (0, (1, 1, 0)), (6, (0, 0, 1)), (10, (2, 0, 0)),
    (6, (0, 0, 0)), (3, (0, 0, 0)), (11, (1, 0, 0)), (4, (1, 1, 0)), (3, (0, 1, 0)),
    (0, (0, 1, 1)), (4, (0, 0, 0)), (5, (0, 1, 0)), (0, (0, 1, 0)), (7, (0, 1, 0)),
    (11, (1, 1, 0)), (7, (0, 0, 0)), (10, (1, 0, 0)), (12, (2, 0, 0)), (6, (1, 0, 1)),
    (7, (1, 0, 1)), (4, (0, 0, 1)), (3, (0, 0, 1)), (3, (0, 1, 1)), (4, (0, 1, 0)),
    (6, (1, 0, 0)), (11, (0, 0, 0)), (8, (0, 0, 1)), (5, (0, 0, 1)), (14, (2, 0, 0)),
    (5, (0, 0, 0)), (12, (1, 0, 0)), (10, (1, 1, 0)), (4, (0, 1, 1)), (12, (1, 1, 0)),
    (7, (1, 0, 0)), (11, (0, 1, 0)), (10, (0, 0, 0)), (13, (2, 0, 0)), (10, (0, 0, 1)),
    (11, (0, 0, 1)),
]

RES0_GNOMONIC_UNIT = 0.38196601125010500003  # gnomonic length of one resolution-0 unit
CLASS_III_ROTATION = 0.333473172251832115336090755351601070065900389  # asin(sqrt(3/28))
SQRT7 = 2.6457513110645905905016157536392604257102
TWO_PI = 6.28318530717958647692528676655900576839433
MAX_RESOLUTION = 15

# Digits: 0 centre, 1 K, 2 J, 3 JK, 4 I, 5 IK, 6 IJ (digit = 4i + 2j + k of the unit vector).
_CCW = {0: 0, 1: 5, 5: 4, 4: 6, 6: 2, 2: 3, 3: 1}


# ----------------------------------------------------------------------------------------
# Scalar geometry, used only to derive the lookup tables at import time.
# ----------------------------------------------------------------------------------------

def _pos_angle(a: float) -> float:
    t = a + TWO_PI if a < 0 else a
    return t - TWO_PI if a >= TWO_PI else t


def _azimuth(p1, p2) -> float:
    return math.atan2(
        math.cos(p2[0]) * math.sin(p2[1] - p1[1]),
        math.cos(p1[0]) * math.sin(p2[0]) - math.sin(p1[0]) * math.cos(p2[0]) * math.cos(p2[1] - p1[1]),
    )


def _walk(p, az: float, dist: float):
    """Point reached from p after dist radians along azimuth az."""
    if dist < 1e-16:
        return p
    lat = math.asin(max(-1.0, min(1.0, math.sin(p[0]) * math.cos(dist)
                                   + math.cos(p[0]) * math.sin(dist) * math.cos(az))))
    if abs(abs(lat) - math.pi / 2) < 1e-16:
        return (math.copysign(math.pi / 2, lat), 0.0)
    sin_lng = math.sin(az) * math.sin(dist) / math.cos(lat)
    cos_lng = (math.cos(dist) - math.sin(p[0]) * math.sin(lat)) / math.cos(p[0]) / math.cos(lat)
    lng = p[1] + math.atan2(sin_lng, cos_lng)
    return (lat, (lng + math.pi) % TWO_PI - math.pi)


def _unit(p):
    return (math.cos(p[0]) * math.cos(p[1]), math.cos(p[0]) * math.sin(p[1]), math.sin(p[0]))


def _angle(p, q) -> float:
    u, v = _unit(p), _unit(q)
    return math.acos(max(-1.0, min(1.0, sum(a * b for a, b in zip(u, v)))))


def _res0_point(face: int, ijk) -> tuple:
    """Sphere point of a resolution-0 hex position on a face (inverse gnomonic)."""
    a, b = ijk[0] - ijk[2], ijk[1] - ijk[2]
    x, y = a - 0.5 * b, b * math.sqrt(3) / 2
    r = math.hypot(x, y)
    if r < 1e-16:
        return FACE_CENTERS[face]
    theta = _pos_angle(FACE_I_AXIS_AZIMUTH[face] - math.atan2(y, x))
    return _walk(FACE_CENTERS[face], theta, math.atan(r * RES0_GNOMONIC_UNIT))


def _i_axis_azimuth_at(p, face: int) -> float:
    """Azimuth at p of the direction of the face's i axis in its gnomonic plane."""
    d = _angle(FACE_CENTERS[face], p)
    theta = _pos_angle(FACE_I_AXIS_AZIMUTH[face] - _pos_angle(_azimuth(FACE_CENTERS[face], p)))
    r = math.tan(d) / RES0_GNOMONIC_UNIT if d > 1e-16 else 0.0
    x, y = r * math.cos(theta) + 1e-6, r * math.sin(theta)
    q = _walk(FACE_CENTERS[face], _pos_angle(FACE_I_AXIS_AZIMUTH[face] - math.atan2(y, x)),
              math.atan(math.hypot(x, y) * RES0_GNOMONIC_UNIT))
    return _azimuth(p, q)


def _derive_tables():
    on_face = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 1, 1), (1, 0, 1),
               (2, 0, 0), (0, 2, 0), (0, 0, 2)]
    # Every resolution-0 cell centre lies on some face at one of these positions: the
    # face centre, three interior cells, three edge midpoints and three vertices.
    centres = []
    for f in range(20):
        for ijk in on_face:
            p = _res0_point(f, ijk)
            for c in centres:
                if _angle(c["p"], p) < 1e-6:
                    c["on"].append((f, ijk))
                    break
            else:
                centres.append({"p": p, "on": [(f, ijk)]})
    # Base cells are numbered from north to south by the latitude of their centre.
    centres.sort(key=lambda c: -c["p"][0])
    assert len(centres) == 122
    pentagons = [b for b, c in enumerate(centres) if len(c["on"]) == 5]
    assert pentagons == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117], pentagons

    # The antipode of face f; the antipodal map keeps i and swaps the j and k axes.
    antipode = {}
    for f, g in itertools.product(range(20), repeat=2):
        if abs(FACE_CENTERS[f][0] + FACE_CENTERS[g][0]) < 1e-12 and \
                abs(math.cos(FACE_CENTERS[f][1] - FACE_CENTERS[g][1]) + 1) < 1e-9:
            antipode[f] = g
    home = dict(enumerate(NORTH_BASE_CELL_HOMES))
    for b in range(61, 122):
        f, (i, j, k) = home[121 - b]
        home[b] = (antipode[f], (i, k, j))
    for b in range(122):
        assert home[b] in centres[b]["on"], (b, home[b])

    # A pentagon's five faces, counted counter-clockwise from its home face, take the home
    # frame's sectors JK, IK, I, IJ, J (the K sector is deleted).  A face sees its own
    # corner of the pentagon in direction JK, IK or IJ when the vertex is at its i, j or k
    # position.  Faces holding the vertex at j are the "clockwise offset" faces.
    ring = [5, 4, 6, 2, 3]
    sector_of_step = [3, 5, 4, 6, 2]
    own_sector = {(2, 0, 0): 3, (0, 2, 0): 5, (0, 0, 2): 6}
    pent_rotation, cw_offset = {}, set()
    for b in pentagons:
        g = home[b][0]
        vertex = centres[b]["p"]
        az = {f: _azimuth(vertex, FACE_CENTERS[f]) for f, _ in centres[b]["on"]}
        for f, pos in centres[b]["on"]:
            step = round(((az[g] - az[f]) % TWO_PI) / (TWO_PI / 5)) % 5
            pent_rotation[(b, f)] = (ring.index(sector_of_step[step]) - ring.index(own_sector[pos])) % 5
            if pos == (0, 2, 0):
                cw_offset.add((b, f))

    # Face table: for each face and resolution-0 (i, j, k) in 0..2, the base cell there and
    # the number of 60-degree counter-clockwise turns from the face's frame to the base
    # cell's home frame (the angle between the two i axes at the cell centre).
    base_of, rot_of = [], []
    for f, i, j, k in itertools.product(range(20), range(3), range(3), range(3)):
        p = _res0_point(f, (i, j, k))
        b = min(range(122), key=lambda n: _angle(centres[n]["p"], p))
        if b in pentagons:
            rot = pent_rotation[(b, f)]
        else:
            centre = centres[b]["p"]
            diff = math.degrees(_i_axis_azimuth_at(centre, home[b][0]) - _i_axis_azimuth_at(centre, f)) % 360
            rot = round(diff / 60) % 6
        base_of.append(b)
        rot_of.append(rot)
    return pentagons, cw_offset, base_of, rot_of


PENTAGONS, CW_OFFSET_FACES, FACE_TABLE_BASE, FACE_TABLE_ROT = _derive_tables()


def _rotate(d: int, n: int) -> int:
    for _ in range(n % 6):
        d = _CCW[d]
    return d


def _total_rotation(kind: int, lead: int, n: int) -> int:
    """Counter-clockwise turns applied to every digit: kind 0 hexagon, 1 pentagon, 2 pentagon
    seen from a clockwise-offset face; lead is the first non-zero digit in the face frame."""
    if kind == 0:
        return n % 6
    total = 0
    if lead == 1:  # leave the deleted K sub-sequence
        total = 5 if kind == 2 else 1
        lead = _rotate(lead, total)
    for _ in range(n):
        lead = _CCW[lead]
        total += 1
        if lead == 1:
            lead = _CCW[lead]
            total += 1
    return total % 6


_TOTAL_ROTATION = [_total_rotation(kind, lead, n) for kind in range(3) for lead in range(7) for n in range(6)]
_DIGIT_ROTATED = [_rotate(d, n) for n in range(6) for d in range(7)]
_IS_PENTAGON = [1 if b in PENTAGONS else 0 for b in range(122)]
_CW_FLAG = [1 if (b, f) in CW_OFFSET_FACES else 0 for b in range(122) for f in range(20)]


# ----------------------------------------------------------------------------------------
# Cells of coordinates
# ----------------------------------------------------------------------------------------

def usable_coordinates(lat: Column, lng: Column) -> Column:
    """True when both coordinates are present, not NaN, not 0 and inside the valid ranges."""
    return (lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
            & (lat != 0) & (lng != 0) & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0))


def _normalized(i: np.ndarray, j: np.ndarray, k: np.ndarray):
    m = np.minimum(np.minimum(i, j), k)
    return i - m, j - m, k - m


def cell_name(base: int, resolution: int) -> str:
    """The id of the cell at the centre of a base cell: all its digits are 0."""
    unused = 2 ** (3 * (MAX_RESOLUTION - resolution)) - 1
    return f"{(1 << 59) | (resolution << 52) | (base << 45) | unused:x}"


def h3_cells(lat: np.ndarray, lng: np.ndarray, resolution: int) -> np.ndarray:
    """The H3 cells, as 64-bit numbers, of usable coordinates in degrees."""
    lat, lng = np.radians(lat), np.radians(lng)
    point = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])
    # Nearest face centre (smallest squared chord), lowest face on a tie.
    chords = np.stack([sum((p - c) ** 2 for p, c in zip(point, _unit(centre))) for centre in FACE_CENTERS])
    face = chords.argmin(0)
    face_lat, face_lng = np.array(FACE_CENTERS)[face].T
    azimuth = np.arctan2(np.cos(lat) * np.sin(lng - face_lng), np.cos(face_lat) * np.sin(lat)
                         - np.sin(face_lat) * np.cos(lat) * np.cos(lng - face_lng))
    # Gnomonic projection onto the face plane, in units of the resolution's hex spacing.
    theta = np.array(FACE_I_AXIS_AZIMUTH)[face] - azimuth - (CLASS_III_ROTATION if resolution % 2 else 0.0)
    rho = np.tan(np.arccos(1 - chords.min(0) / 2)) / RES0_GNOMONIC_UNIT * SQRT7 ** resolution
    # Nearest hex centre: cube rounding in a 60-degree axis pair (i, i + j).
    s = rho * np.sin(theta) / (math.sqrt(3) / 2)
    u = -(rho * np.cos(theta) + s / 2)
    q = -u - s
    near_q, near_s, near_u = (np.floor(v + 0.5) for v in (q, s, u))
    off_q, off_s, off_u = np.abs(near_q - q), np.abs(near_s - s), np.abs(near_u - u)
    worst_q = (off_q > off_s) & (off_q > off_u)
    q = np.where(worst_q, -near_s - near_u, near_q).astype(np.int64)
    s = np.where(~worst_q & (off_s > off_u), -near_q - near_u, near_s).astype(np.int64)
    i, j, k = _normalized(q + s, s, 0 * s)
    # Walk up the aperture-7 hierarchy, recording the digit of each resolution.
    digits, lead = {}, 0 * s
    for r in range(resolution, 0, -1):
        a, b = i - k, j - k
        up = (3 * a - b, a + 2 * b) if r % 2 else (2 * a + b, 3 * b - a)
        pi, pj, pk = _normalized(*[np.rint(v / 7).astype(np.int64) for v in up], 0 * s)
        centre = (3 * pi + pj, 3 * pj + pk, pi + 3 * pk) if r % 2 else (3 * pi + pk, pi + 3 * pj, pj + 3 * pk)
        # Child minus the centre child of its parent, normalized, is a unit vector: the digit.
        di, dj, dk = _normalized(i - centre[0], j - centre[1], k - centre[2])
        digits[r] = 4 * di + 2 * dj + dk
        lead = np.where(digits[r] != 0, digits[r], lead)
        i, j, k = pi, pj, pk
    # Base cell and rotation into the base cell's home frame.
    at = face * 27 + i * 9 + j * 3 + k
    base = np.array(FACE_TABLE_BASE, np.int64)[at]
    kind = np.array(_IS_PENTAGON)[base] * (1 + np.array(_CW_FLAG)[base * 20 + face])
    turns = np.array(_TOTAL_ROTATION)[kind * 42 + lead * 6 + np.array(FACE_TABLE_ROT)[at]]
    cells = int(cell_name(0, resolution), 16) + (base << 45)
    for r, digit in digits.items():
        cells += np.array(_DIGIT_ROTATED, np.int64)[turns * 7 + digit] << (3 * (MAX_RESOLUTION - r))
    return cells


def with_h3_cell(df: DataFrame, lat: str = "latitude", lng: str = "longitude",
                 resolution: int = 8, out: str = "cell_id") -> DataFrame:
    """Add ``out``: the H3 cell (15-digit lower-case hex) containing (lat, lng) in degrees.

    The cell is null when a coordinate is null, NaN, exactly 0 or out of range."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"H3 resolution must be within 0..15, got {resolution}")

    @F.arrow_udf(LongType())
    def cells(lats: pa.Array, lngs: pa.Array) -> pa.Array:
        lats, lngs = (a.to_numpy(zero_copy_only=False) for a in (lats, lngs))
        usable = (np.abs(lats) <= 90) & (np.abs(lngs) <= 180) & (lats != 0) & (lngs != 0)
        found = np.zeros(len(lats), np.int64)
        found[usable] = h3_cells(lats[usable], lngs[usable], resolution)
        return pa.array(found, mask=~usable)

    keep = [f"`{c}`" for c in df.columns if c != out]
    at = [F.col(f"`{c}`").cast("double") for c in (lat, lng)]
    return df.select(*keep, F.lower(F.hex(cells(*at))).alias(out))
