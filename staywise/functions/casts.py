"""Lenient text-to-value casts for raw CSV-shaped columns.

Raw dumps carry every value as text. These helpers turn text into typed
columns the way the cleaning jobs need: junk becomes NULL instead of failing
the job, and the result does not depend on the session's ANSI setting.

Arguments are column names or SQL expression text. Each helper returns one
Catalyst expression built from SQL text in a single call, so it stays inside
whole-stage codegen, pushes no Python into the plan and keeps plan building
cheap even for wide tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text, optionally with a fractional part that is truncated toward zero.
INTEGER_TEXT = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
# Decimal text with an optional exponent; rejects NaN, Infinity and type suffixes.
NUMBER_TEXT = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
DOUBLE_MAX = "1.7976931348623157E308D"
FLOAT_MAX = "3.4028234663852886E38D"

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def sql_of(c: str) -> str:
    """SQL text for a column name (quoted) or an expression (kept as is)."""
    return f"`{c}`" if _IDENT.fullmatch(c) else f"({c})"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null_sql(c: str) -> str:
    return f"nullif({sql_of(c)}, '')"


def blank_to_null(c: str) -> Column:
    """An empty string counts as a missing value; everything else is kept exactly."""
    return F.expr(blank_to_null_sql(c))


def lenient_int_sql(c: str, type_name: str = "int") -> str:
    s = f"trim({sql_of(c)})"
    whole = (
        f"concat(regexp_extract({s}, '^([+-]?)', 1), "
        f"coalesce(nullif(regexp_extract({s}, '^[+-]?([0-9]*)', 1), ''), '0'))"
    )
    return f"CASE WHEN {s} RLIKE '{INTEGER_TEXT}' THEN try_cast({whole} AS {type_name}) END"


def lenient_int(c: str, type_name: str = "int") -> Column:
    """Integer text (surrounding blanks allowed) to ``type_name``.

    ``'95.0'`` and ``'12.7'`` truncate toward zero; ``''``, ``'$85'``, ``'1,000'``,
    ``'many'`` and values out of range give NULL.
    """
    return F.expr(lenient_int_sql(c, type_name))


def lenient_double_sql(c: str) -> str:
    s = f"trim({sql_of(c)})"
    return (
        f"CASE WHEN {s} RLIKE '{NUMBER_TEXT}' AND abs(try_cast({s} AS DOUBLE)) <= {DOUBLE_MAX} "
        f"THEN try_cast({s} AS DOUBLE) END"
    )


def lenient_double(c: str) -> Column:
    """Numeric text to a finite double; empty, non-numeric, NaN or infinite text gives NULL."""
    return F.expr(lenient_double_sql(c))


def float32_double(c: str) -> Column:
    """Numeric text rounded to the nearest 32-bit float, then widened to double.

    Event coordinates are stored at float precision; widening back keeps later
    arithmetic in double. Values beyond the float range give NULL.
    """
    v = f"CAST(try_cast({lenient_double_sql(c)} AS FLOAT) AS DOUBLE)"
    return F.expr(f"CASE WHEN abs({v}) <= {FLOAT_MAX} THEN {v} END")


def hour_of_day(c: Column | str, half_days: bool = False) -> Column:
    """Hour of ``HH:mm`` or ``HH:mm:ss``, or of ``hh:mm:ss AM`` or ``PM`` with ``half_days``; NULL for any other text."""
    text = F.trim(col_of(c))
    if not half_days:
        hour = F.regexp_extract(text, r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z", 1)
        return F.nullif(hour, F.lit("")).cast("int")
    shape = r"^(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"
    hour = F.nullif(F.regexp_extract(text, shape, 1), F.lit("")).cast("int") % 12
    return hour + F.when(text.endswith("PM"), 12).otherwise(0)


def shaped_date(c: str, fmt: str, prefix: int = 10, fmt_is_column: bool = False) -> Column:
    """Parse the first ``prefix`` characters of ``c`` with a date pattern.

    ``fmt`` is a literal pattern, or SQL text for a per-row pattern when
    ``fmt_is_column``. An impossible date such as ``02/30/2018`` gives NULL
    rather than an error.
    """
    pattern = sql_of(fmt) if fmt_is_column else "'" + fmt.replace("'", "''") + "'"
    return F.expr(f"try_to_date(substring({sql_of(c)}, 1, {int(prefix)}), {pattern})")
