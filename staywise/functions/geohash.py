"""Geohash cells as native Spark expressions.

A geohash of precision ``p`` interleaves ``ceil(5p/2)`` longitude bits with
``floor(5p/2)`` latitude bits, longitude first, and spells every five bits with
the 32-character geohash alphabet. Instead of a per-row Python codec, a point is
turned into two integer grid indices with ``floor`` and then corrected against
the exact cell edges, so the result equals the textbook bisection encoder bit
for bit. Everything is built from ``floor``, shifts and ``substr`` and therefore
runs inside whole-stage codegen.

Aggregations group on the integer indices and only spell the string once per
cell; parents at coarser precisions are plain right shifts of the indices.
Arguments are column names or SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .casts import sql_of

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
DEFAULT_PRECISION = 7


def lon_bits(precision: int) -> int:
    return (5 * precision + 1) // 2


def lat_bits(precision: int) -> int:
    return (5 * precision) // 2


def _wrapped_lon_sql(lon: str) -> str:
    v = sql_of(lon)
    return f"(CASE WHEN {v} >= -180D AND {v} < 180D THEN {v} ELSE pmod({v} + 180D, 360D) - 180D END)"


def encodable_sql(lat: str, lon: str) -> str:
    la, lo = sql_of(lat), sql_of(lon)
    return (
        f"coalesce({la} >= -90D AND {la} < 90D AND NOT isnan({la}) "
        f"AND abs({lo}) <= 1.7976931348623157E308D AND NOT isnan({lo}), false)"
    )


def is_encodable(lat: str, lon: str) -> Column:
    """True when a point has a geohash: both finite and -90 <= latitude < 90."""
    return F.expr(encodable_sql(lat, lon))


def _grid_index_sql(v: str, origin: float, span: float, bits: int) -> str:
    """Exact bisection index of ``v`` in [origin, origin + span) split into 2**bits cells.

    ``floor`` gives the index up to one unit of rounding error; comparing with
    the cell's own edges (exact dyadic values in double) fixes it.
    """
    top = (1 << bits) - 1
    width = span / (1 << bits)
    guess = f"least(greatest(floor(({v} - ({origin!r}D)) / {span!r}D * {float(1 << bits)!r}D), 0), {top})"
    lower = f"(({origin!r}D) + CAST({guess} AS DOUBLE) * {width!r}D)"
    fixed = (
        f"CASE WHEN {v} < {lower} THEN {guess} - 1 "
        f"WHEN {v} >= {lower} + {width!r}D THEN {guess} + 1 ELSE {guess} END"
    )
    return f"CAST(least(greatest({fixed}, 0), {top}) AS BIGINT)"


def index_guess_sql(v: str, origin: float, span: float, bits: int) -> str:
    """First step of ``_grid_index_sql``: the floor estimate, possibly off by one."""
    return f"floor(({sql_of(v)} - ({origin!r}D)) / {span!r}D * {float(1 << bits)!r}D)"


def index_fix_sql(v: str, guess: str, origin: float, span: float, bits: int) -> str:
    """Second step: correct a floor estimate against the cell's exact edges and clamp."""
    top = (1 << bits) - 1
    width = span / (1 << bits)
    vv, g = sql_of(v), sql_of(guess)
    lower = f"(({origin!r}D) + CAST({g} AS DOUBLE) * {width!r}D)"
    fixed = f"CASE WHEN {vv} < {lower} THEN {g} - 1 WHEN {vv} >= {lower} + {width!r}D THEN {g} + 1 ELSE {g} END"
    return f"CAST(least(greatest({fixed}, 0), {top}) AS BIGINT)"


def wrapped_longitude(lon: str) -> Column:
    return F.expr(_wrapped_lon_sql(lon))


def cell_x_sql(lon: str, precision: int = DEFAULT_PRECISION) -> str:
    return _grid_index_sql(_wrapped_lon_sql(lon), -180.0, 360.0, lon_bits(precision))


def cell_y_sql(lat: str, precision: int = DEFAULT_PRECISION) -> str:
    return _grid_index_sql(sql_of(lat), -90.0, 180.0, lat_bits(precision))


def cell_x(lon: str, precision: int = DEFAULT_PRECISION) -> Column:
    """Longitude index of the cell; NULL handling is left to ``is_encodable``."""
    return F.expr(cell_x_sql(lon, precision))


def cell_y(lat: str, precision: int = DEFAULT_PRECISION) -> Column:
    return F.expr(cell_y_sql(lat, precision))


def parent_index(index: str, bits: int, parent_bits: int) -> Column:
    """Index of the enclosing cell at a coarser precision (a right shift)."""
    return F.expr(f"shiftright({sql_of(index)}, {bits - parent_bits})")


def spell_sql(x: str, y: str, precision: int = DEFAULT_PRECISION) -> str:
    """Geohash text of cell indices ``(x, y)``.

    Each character is built straight from its five source bits: bit ``k`` from
    the top is a longitude bit when ``k`` is even and a latitude bit when odd.
    """
    xs, ys = sql_of(x), sql_of(y)
    bx, by = lon_bits(precision), lat_bits(precision)
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            k = 5 * c + j
            src, pos = (xs, bx - 1 - k // 2) if k % 2 == 0 else (ys, by - 1 - k // 2)
            terms.append(f"shiftleft(shiftright({src}, {pos}) & 1, {4 - j})")
        digit = " | ".join(terms)
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST(({digit}) + 1 AS INT), 1)")
    return "concat(" + ", ".join(chars) + ")"


def spell(x: str, y: str, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash string of cell indices ``(x, y)`` at ``precision``."""
    return F.expr(spell_sql(x, y, precision))


def centre_latitude(y: str, precision: int = DEFAULT_PRECISION) -> Column:
    size = 180.0 / (1 << lat_bits(precision))
    return F.expr(f"-90D + (CAST({sql_of(y)} AS DOUBLE) + 0.5D) * {size!r}D")


def centre_longitude(x: str, precision: int = DEFAULT_PRECISION) -> Column:
    size = 360.0 / (1 << lon_bits(precision))
    return F.expr(f"-180D + (CAST({sql_of(x)} AS DOUBLE) + 0.5D) * {size!r}D")
