"""Scalar column expressions.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they run in the JVM under whole-stage codegen
and never need a Python worker. ANSI mode is assumed: conversions that may
meet bad text use the ``try_*`` family and yield null instead of failing.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

EARTH_RADIUS_KM = 6371.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Text to timestamp with the given pattern; unparseable text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes between two timestamps from whole epoch seconds.

    Fractions of a second are dropped from each end before subtracting, so
    a trip shorter than a second gives 0. ``unix_timestamp`` of a
    ``timestamp_ntz`` value does not depend on the session time zone.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def date_parts(ts: ColumnOrName) -> tuple[Column, Column]:
    """Hour of day (0-23) and calendar date of a timestamp."""
    return F.hour(_col(ts)), F.to_date(_col(ts))


def is_digits(c: ColumnOrName) -> Column:
    """True for one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"^[0-9]+\z")


def rescale(c: ColumnOrName, divisor: float = 1000.0, digits: int = 2) -> Column:
    """Divide and round half to even in double arithmetic: ``rint(x / d * 10^k) / 10^k``."""
    factor = float(10**digits)
    return F.rint(_col(c).cast("double") / F.lit(float(divisor)) * F.lit(factor)) / F.lit(factor)


def snapshot_stamp(c: ColumnOrName) -> Column:
    """Format a run time like ``2031-Dec-01 05:00``."""
    return F.date_format(_col(c), "yyyy-MMM-dd HH:mm")


def label_by_code(
    c: ColumnOrName, mapping: Mapping[int, str], default: str | None = None
) -> Column:
    """Map integer codes to labels; any other code (or null) gets ``default``."""
    expr = None
    col = _col(c)
    for code, label in mapping.items():
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else expr.when(
            col == F.lit(code), F.lit(label)
        )
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


# Hour ranges of the four day periods, as used for weather and trip demand.
DAY_PERIODS = (("night", 0, 5), ("morning", 6, 11), ("day", 12, 17), ("evening", 18, 23))


def day_period(hour: ColumnOrName) -> Column:
    """Night 0-5, morning 6-11, day 12-17, evening otherwise."""
    h = _col(hour)
    return (
        F.when(h <= 5, F.lit("night"))
        .when(h <= 11, F.lit("morning"))
        .when(h <= 17, F.lit("day"))
        .otherwise(F.lit("evening"))
    )


def parse_temperature(c: ColumnOrName) -> Column:
    """Scraped reading such as ``+41°`` or ``−3°`` (U+2212) to an integer.

    Deletes the degree sign and plus, turns the Unicode minus into ``-``,
    then reads an integer; anything else gives null.
    """
    cleaned = F.translate(_col(c), "−°+", "-")
    return cleaned.try_cast("int")


def celsius_from_fahrenheit(c: ColumnOrName) -> Column:
    """``(f - 32) * 5.0 / 9.0`` in that order."""
    return (_col(c) - F.lit(32)) * F.lit(5.0) / F.lit(9.0)


def ascii_lower(c: ColumnOrName) -> Column:
    """Fold A-Z to a-z only; every other character is left as it is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def slugify(c: ColumnOrName) -> Column:
    """Neighbourhood name to URL slug.

    Replaces, in this order and each everywhere: dot and three spaces, dot
    and space, dot, spaced ampersand, spaced hyphen, space; all with ``-``.
    Then lower-cases.
    """
    out = _col(c)
    for old in (".   ", ". ", ".", " & ", " - ", " "):
        out = F.replace(out, F.lit(old), F.lit("-"))
    return F.lower(out)


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Great-circle distance in kilometres (radius 6371, ``atan2`` form).

    ``a`` is clamped to [0, 1] so rounding never yields NaN.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance for plain floats (used to size search cells)."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dlmb = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlmb / 2) ** 2
    a = min(max(a, 0.0), 1.0)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def decode_category(
    c: ColumnOrName, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Code to name through a literal map, with a default for unknown codes."""
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def hour_sequence() -> Column:
    """Array of the hours of a day, 0 to 23."""
    return F.sequence(F.lit(0), F.lit(23))


def extract_date_time(c: ColumnOrName) -> tuple[Column, Column]:
    """Date and time of day from text like ``2031.12.03 (수) 14:22``.

    Returns ``(date, 'HH:mm')``; both are null when the text does not match.
    ``(?U)`` makes ``\\w`` match any Unicode word, as Korean weekdays need.
    """
    pattern = r"(?U)^(\d{4}\.\d{2}\.\d{2}) \(\w+\) (\d{2}:\d{2})$"
    col = _col(c)
    d = F.try_to_date(F.regexp_extract(col, pattern, 1), "yyyy.MM.dd")
    t = F.when(d.isNotNull(), F.regexp_extract(col, pattern, 2))
    return d, t
