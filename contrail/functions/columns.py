"""Scalar column expressions used to derive the flight fact table.

Every function maps ``Column`` to ``Column`` and uses only built-in Spark
expressions, so the whole derivation stays inside whole-stage code
generation.  Text that cannot be read yields NULL instead of an error, so the
expressions behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6373.0
# Haul limits in kilometres: below SHORT_HAUL_LIMIT is short-haul, above
# LONG_HAUL_LIMIT is long-haul, both limits themselves are medium-haul.
SHORT_HAUL_LIMIT = 1500.0
LONG_HAUL_LIMIT = 4000.0
SHORT_HAUL = "short-haul"
MEDIUM_HAUL = "medium-haul"
LONG_HAUL = "long-haul"
HAUL_CATEGORIES = (SHORT_HAUL, MEDIUM_HAUL, LONG_HAUL)
# Airline ICAO prefix of a callsign: three leading ASCII capitals.
AIRLINE_PREFIX_PATTERN = "^[A-Z]{3}"
# Text layout of the first-seen and last-seen times, with a UTC offset.
UTC_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when the text is not a valid date."""
    return F.try_to_date(_col(c), DATE_FORMAT)


def month_start(day: Column | str) -> Column:
    """First day of the month named by the first two dash-separated fields.

    ``2024-02-30 00:00:00+00:00`` gives 2024-02-01 even though the day itself
    is impossible; text without a valid year and month gives NULL.
    """
    return parse_date(F.concat(F.substring_index(_col(day), "-", 2), F.lit("-01")))


def flight_day(day: Column | str) -> Column:
    """Date written by the first three dash-separated fields before the first space."""
    head = F.substring_index(_col(day), " ", 1)
    return parse_date(F.substring_index(head, "-", 3))


def coordinate(c: Column | str) -> Column:
    """Coordinate text rounded to a 32-bit float; NULL when not a number."""
    return _col(c).try_cast("float")


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two positions in degrees, as a double."""
    phi1, lam1, phi2, lam2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(
        F.sin((lam2 - lam1) / 2), 2
    )
    h = F.least(h, F.lit(1.0))
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def great_circle_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance in km between two positions given as degree text.

    Coordinates are first rounded to 32-bit floats, the trigonometry runs in
    double precision, the squared half-chord is capped at 1 so that rounding
    near antipodal points cannot leave the domain of the square root, and the
    result is rounded to a 32-bit float.  Any coordinate that is not a finite
    number gives NULL.
    """
    pts = [coordinate(c) for c in (lat1, lon1, lat2, lon2)]
    finite = pts[0].isNotNull()
    for p in pts:
        finite = finite & is_finite(p)
    dist = haversine_km(*(p.cast("double") for p in pts), radius_km)
    return F.when(finite, dist.cast("float"))


def haul_category(
    distance: Column | str,
    short_limit: float = SHORT_HAUL_LIMIT,
    long_limit: float = LONG_HAUL_LIMIT,
) -> Column:
    """short-haul below ``short_limit``, long-haul above ``long_limit``, else medium.

    NULL or NaN distances get a NULL category (Spark orders NaN above every
    number, so without the guard NaN would be long-haul).
    """
    d = _col(distance)
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string"))
        .when(d < short_limit, F.lit(SHORT_HAUL))
        .when(d > long_limit, F.lit(LONG_HAUL))
        .otherwise(F.lit(MEDIUM_HAUL))
    )


def airline_prefix(callsign: Column | str) -> Column:
    """Three leading ASCII capitals of the callsign, or the empty string."""
    return F.regexp_extract(_col(callsign), AIRLINE_PREFIX_PATTERN, 0)


def flight_fraction(part: Column | str, total: Column | str) -> Column:
    """``part / total`` as a double; NULL when ``total`` is NULL or 0."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double"))


def utc_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss+00:00`` text to a timestamp; NULL when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(UTC_TIME_FORMAT))


def utc_epoch_seconds(text: Column | str) -> Column:
    """Seconds since the epoch of a UTC time text; NULL when unreadable."""
    return F.unix_seconds(utc_time(text))


def utc_date_of(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).cast("int"))


def utc_hour_of(seconds: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return F.floor(F.pmod(_col(seconds), F.lit(86400)) / 3600).cast("int")


def utc_hour_start(seconds: Column | str) -> Column:
    """Epoch seconds truncated to the hour, as a timestamp."""
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def minutes_between(start_seconds: Column | str, end_seconds: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` as a double (negative when end is earlier)."""
    return (_col(end_seconds) - _col(start_seconds)).cast("double") / 60.0


def file_month(file_name: Column | str) -> Column:
    """First day of the month named by the ``YYYYMM`` after ``flightlist_``."""
    ym = F.regexp_extract(_col(file_name), r"flightlist_(\d{6})", 1)
    return parse_date(
        F.when(ym != "", F.concat(F.substring(ym, 1, 4), F.lit("-"), F.substring(ym, 5, 2), F.lit("-01")))
    )
