"""Column expressions shared by the models.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  The SQL variants return text for use in persistent views,
which must be defined by SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-place money as stored in the models; overflow at 10^16 is an error.
MONEY_TYPE = "decimal(18,2)"
# A wall-clock time, yyyy-MM-dd HH:mm:ss, with nothing before or after it. No braces:
# the pattern goes into SQL text that is formatted once more.
WALL_CLOCK_FORM = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_cast_sql(expr: str, target: str, what: str, form: str | None = None) -> str:
    """SQL cast that fails the query, whatever the ANSI setting, on bad input.

    ``try_cast`` yields NULL for input that does not convert; a NULL from a
    non-NULL input is turned into an error so that bad values never become
    silent NULLs.  Text that does not match the pattern ``form`` is bad input too.
    """
    converted = f"try_cast({expr} AS {target})"
    if form:
        converted = f"CASE WHEN {expr} RLIKE {_sql_literal(form)} THEN {converted} END"
    return (f"coalesce({converted}, CASE WHEN {expr} IS NOT NULL "
            f"THEN raise_error(concat({_sql_literal(what + ': ')}, CAST({expr} AS STRING))) END)")


def wall_clock_sql(expr: str) -> str:
    """Text ``yyyy-MM-dd HH:mm:ss`` read as a zone-less timestamp, in SQL."""
    return strict_cast_sql(expr, "TIMESTAMP_NTZ", "not a wall-clock time", WALL_CLOCK_FORM)


def money_sql(expr: str) -> str:
    """A double rounded half away from zero to two places, in SQL.

    Spark converts a double to a decimal through its shortest decimal text,
    so 1.005 gives 1.01 and 2.675 gives 2.68.
    """
    return strict_cast_sql(expr, MONEY_TYPE.upper(), "amount does not fit decimal(18,2)")


def strict_cast(c: str | Column, target: str, what: str, form: str | None = None) -> Column:
    """Column version of :func:`strict_cast_sql`."""
    col = _col(c)
    converted = col.try_cast(target)
    if form:
        converted = F.when(col.rlike(form), converted)
    error = F.raise_error(F.concat(F.lit(what + ": "), col.cast("string")))
    return F.coalesce(converted, F.when(col.isNotNull(), error))


def wall_clock(c: str | Column) -> Column:
    """Text read as a zone-less wall-clock timestamp; bad text is an error."""
    return strict_cast(c, "timestamp_ntz", "not a wall-clock time", WALL_CLOCK_FORM)


def money(c: str | Column) -> Column:
    """A double as two-place money, halves away from zero; overflow is an error."""
    return strict_cast(c, MONEY_TYPE, "amount does not fit decimal(18,2)")


def is_wall_clock(c: str | Column) -> Column:
    """Whether :func:`wall_clock` can read a text; NULL for NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), col.rlike(WALL_CLOCK_FORM) & col.try_cast("timestamp_ntz").isNotNull())


def is_money(c: str | Column) -> Column:
    """Whether :func:`money` can convert a number; NULL for NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), col.try_cast(MONEY_TYPE).isNotNull())


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def key_text(*parts: str | Column, sep: str = "-") -> Column:
    """Surrogate key: the parts as text joined by ``sep``; NULL if any part is."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def wall_clock_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp.

    Computed on the zone-less value itself, so no session time zone (and no
    clock change) enters the arithmetic.
    """
    col = _col(c)
    days = F.unix_date(col.cast("date")).cast("long")
    second_of_day = (F.hour(col) * 3600 + F.minute(col) * 60).cast("long")
    return days * 86400 + second_of_day + F.second(col).cast("long")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` for zone-less timestamps."""
    return wall_clock_seconds(later) - wall_clock_seconds(earlier)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double (negative if reversed)."""
    return seconds_between(later, earlier) / 3600.0


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Days (seconds / 86400) from ``earlier`` to ``later`` as a double."""
    return seconds_between(later, earlier) / 86400.0


def calendar_columns(date_col: str | Column, pad_names: bool = True) -> list[Column]:
    """The eight calendar attributes of the date dimension, in order.

    Weekdays count from Sunday 0 to Saturday 6; day and month names are the
    English names, right-padded with spaces to nine characters unless
    ``pad_names`` is false.
    """
    d = _col(date_col)

    def name(pattern: str) -> Column:
        text = F.date_format(d, pattern)
        return F.rpad(text, 9, " ") if pad_names else text

    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.quarter(d).alias("quarter"),
        name("EEEE").alias("day_name"),
        name("MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlng = (lng2 - lng1) * rad
    a = (F.pow(F.sin(dlat / 2), 2) +
         F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlng / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
