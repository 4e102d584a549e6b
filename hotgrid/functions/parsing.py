"""Parsing of the raw text fields into typed columns.

All functions return Column expressions built from Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM. Each parser reports a
status ('ok', 'null' or 'malformed') next to its value so that callers can either
drop or quarantine bad rows; a parsed value is null unless its status is 'ok'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction). No exponent, no NaN or Infinity, ASCII minus only.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Text spelling a non-finite double.
NON_FINITE_PATTERN = r"^[+-]?(?i:nan|inf|infinity)\z"
# Exactly 'yyyy-MM-dd HH:mm:ss', nothing before or after.
TIME_SHAPE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

OK, NULL, MALFORMED = "ok", "null", "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_parens(text: Column | str) -> Column:
    """Remove every '(' and ')' and keep everything else, spaces included."""
    return F.translate(_col(text), "()", "")


def _fields(text: Column, n: int) -> list[Column]:
    parts = F.split(text, ",")
    return [F.trim(F.get(parts, i)) for i in range(n)]


def is_decimal(field: Column) -> Column:
    """True when ``field`` is a decimal number (NUMBER_PATTERN) that fits a finite double."""
    return field.rlike(NUMBER_PATTERN) & (F.abs(field.try_cast("double")) < float("inf"))


def _time_shape(text: Column) -> Column:
    """True for exactly 'dddd-dd-dd dd:dd:dd' (TIME_SHAPE_PATTERN)."""
    return text.rlike(TIME_SHAPE_PATTERN)


def _status(text: Column, ok: Column) -> Column:
    return F.when(text.isNull(), F.lit(NULL)).when(ok, F.lit(OK)).otherwise(F.lit(MALFORMED))


# --- points -------------------------------------------------------------------

def point_ok(text: Column | str) -> Column:
    """True when the text is '(lon,lat[,...])' with two finite decimal numbers."""
    lon, lat = _fields(strip_parens(_col(text)), 2)
    return F.coalesce(is_decimal(lon) & is_decimal(lat), F.lit(False))


def point_status(text: Column | str) -> Column:
    text = _col(text)
    return _status(text, point_ok(text))


def point_lon(text: Column | str) -> Column:
    text = _col(text)
    lon, _ = _fields(strip_parens(text), 2)
    return F.when(point_ok(text), lon.try_cast("double"))


def point_lat(text: Column | str) -> Column:
    text = _col(text)
    _, lat = _fields(strip_parens(text), 2)
    return F.when(point_ok(text), lat.try_cast("double"))


def point_reason(text: Column | str) -> Column:
    """'ok', 'null', 'non_finite' (a NaN or Infinity coordinate) or 'malformed'."""
    text = _col(text)
    lon, lat = _fields(strip_parens(text), 2)
    non_finite = F.coalesce(lon.rlike(NON_FINITE_PATTERN) | lat.rlike(NON_FINITE_PATTERN), F.lit(False))
    return (
        F.when(text.isNull(), F.lit(NULL))
        .when(point_ok(text), F.lit(OK))
        .when(non_finite, F.lit("non_finite"))
        .otherwise(F.lit(MALFORMED))
    )


# --- times --------------------------------------------------------------------

def parse_time(text: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a 'yyyy-MM-dd HH:mm:ss' text; null otherwise.

    The shape is checked first because a bare cast accepts '2009' or a 'T'
    separator; the cast then rejects dates and hours that do not exist.
    """
    text = _col(text)
    return F.when(_time_shape(text), text.try_cast("timestamp_ntz"))


def time_status(text: Column | str) -> Column:
    text = _col(text)
    return _status(text, parse_time(text).isNotNull())


def time_reason(text: Column | str) -> Column:
    """'ok', 'null', 'bad_date' (right shape, impossible value) or 'malformed'."""
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit(NULL))
        .when(parse_time(text).isNotNull(), F.lit(OK))
        .when(F.coalesce(_time_shape(text), F.lit(False)), F.lit("bad_date"))
        .otherwise(F.lit(MALFORMED))
    )


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp read as UTC.

    Independent of the session time zone, unlike a cast to TIMESTAMP.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


# --- rectangles -----------------------------------------------------------------

def _rect_fields(text: Column) -> list[Column]:
    return _fields(text, 4)


def rectangle_ok(text: Column | str) -> Column:
    """True when the first four comma-separated fields are finite decimal numbers."""
    fields = _rect_fields(_col(text))
    ok = is_decimal(fields[0])
    for f in fields[1:]:
        ok = ok & is_decimal(f)
    return F.coalesce(ok, F.lit(False))


def rectangle_status(text: Column | str) -> Column:
    text = _col(text)
    return _status(text, rectangle_ok(text))


def rectangle_bounds(text: Column | str) -> dict[str, Column]:
    """min_x, min_y, max_x, max_y of a zone text with its corners in any order.

    All four numbers are validated first: least/greatest would skip a null.
    """
    text = _col(text)
    ok = rectangle_ok(text)
    x1, y1, x2, y2 = (f.try_cast("double") for f in _rect_fields(text))
    return {
        "min_x": F.when(ok, F.least(x1, x2)),
        "min_y": F.when(ok, F.least(y1, y2)),
        "max_x": F.when(ok, F.greatest(x1, x2)),
        "max_y": F.when(ok, F.greatest(y1, y2)),
    }
