"""Flight fact derivation: from landed CSV rows to fact rows.

The derivation is a single narrow projection over the scan (filter, then
column expressions), so it never shuffles and stays in one code-generated
stage.  Selecting the current delivery of each file aggregates the small
``(file_name, ingested_at)`` set and semi-joins it back, which again avoids
shuffling the flight rows themselves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import (
    LONG_HAUL,
    airline_prefix,
    coordinate,
    flight_day,
    great_circle_km,
    haul_category,
    month_start,
)
from contrail.operators.joins import bounded_broadcast
from contrail.sources.schemas import (
    COORDINATE_COLUMNS,
    FACT_COLUMNS,
    FACT_DROPPED_COLUMNS,
    REQUIRED_FLIGHT_COLUMNS,
)


def drop_incomplete(df: DataFrame, columns: Iterable[str] = REQUIRED_FLIGHT_COLUMNS) -> DataFrame:
    """Rows with no NULL in ``columns``; empty or blank text is not NULL."""
    return df.dropna(how="any", subset=list(columns))


def cast_coordinates(df: DataFrame, columns: Iterable[str] = COORDINATE_COLUMNS) -> DataFrame:
    """Coordinate text columns as 32-bit floats, in place; unreadable text is NULL."""
    return df.withColumns({c: coordinate(c) for c in columns})


def drop_columns(df: DataFrame, columns: Iterable[str] = FACT_DROPPED_COLUMNS) -> DataFrame:
    """``df`` without ``columns``; names it lacks are ignored."""
    return df.drop(*columns)


def filter_category(df: DataFrame, category: str = LONG_HAUL) -> DataFrame:
    """Rows whose flight_category equals ``category`` exactly."""
    return df.where(F.col("flight_category") == F.lit(category))


def derive_fact(
    raw: DataFrame, keep: Iterable[str] = (), with_distance: bool = True, complete_only: bool = True
) -> DataFrame:
    """Fact rows of landed flight rows.

    Rows missing a required value are dropped before any cast, unless
    ``complete_only`` is false.  ``day`` and
    ``month`` are both cut from the raw text; the distance is the haversine
    distance of the 32-bit coordinates; the category follows the distance;
    the airline prefix is the callsign's three leading capitals.  ``keep``
    names raw columns to carry after the fact columns (a kept ``day`` is
    renamed ``raw_day``).

    The distance is produced by a one-element ``explode``: filters on
    the distance or the category (``distance IS NOT NULL``, ``flight_category
    = 'long-haul'``) then stay above it instead of being pushed down with a
    copy of the trigonometry inlined, so it runs once per row, inside
    generated code.  Spark cannot drop it where nothing reads it: reports that
    need neither column pass ``with_distance=False`` and get rows without them.
    """
    extra = [c for c in keep if c not in FACT_COLUMNS or c == "day"]
    distance = F.explode(F.array(great_circle_km("latitude_1", "longitude_1", "latitude_2", "longitude_2")))
    staged = (drop_incomplete(raw) if complete_only else raw).select(
        "callsign",
        "typecode",
        "origin",
        "destination",
        flight_day("day").alias("day"),
        "file_name",
        "ingested_at",
        month_start("day").alias("month"),
        airline_prefix("callsign").alias("callsign_airline"),
        *[F.col(c).alias(f"raw_{c}" if c == "day" else c) for c in extra],
        *([distance.alias("distance")] if with_distance else []),
    )
    columns = [c for c in FACT_COLUMNS if with_distance or c not in ("distance", "flight_category")]
    out = [haul_category("distance").alias(c) if c == "flight_category" else F.col(c) for c in columns]
    return staged.select(*out, *[f"raw_{c}" if c == "day" else c for c in extra])


def latest_delivery_rows(raw: DataFrame) -> DataFrame:
    """Rows of each file's current delivery: its greatest ``ingested_at``.

    The per-file maximum is one row per file, pre-aggregated map-side, and is
    broadcast when its size allows, so the flight rows are filtered in place.
    """
    latest = raw.groupBy("file_name").agg(F.max("ingested_at").alias("ingested_at"))
    return raw.join(bounded_broadcast(latest), ["file_name", "ingested_at"], "left_semi")


def current_flights(raw: DataFrame, keep: Iterable[str] = (), **options: bool) -> DataFrame:
    """Fact rows of each file's current delivery, repeats kept; ``options`` go to :func:`derive_fact`."""
    return derive_fact(latest_delivery_rows(raw), keep, **options)


# Reference SQL (DuckDB dialect) for the derivation above, used by the tests
# to check the Spark plans against an independent engine.  Each is a SELECT
# over the landed ``flightlist`` table that can be used as a CTE.
LATEST_DELIVERY_ROWS_SQL = """
SELECT f.* FROM flightlist f
JOIN (SELECT file_name, max(ingested_at) AS ingested_at FROM flightlist GROUP BY file_name) m
  ON f.file_name = m.file_name AND f.ingested_at = m.ingested_at
"""


def fact_rows_sql(source: str = "flightlist", keep: tuple[str, ...] = ()) -> str:
    """DuckDB SELECT deriving fact rows from the rows of ``source``."""
    extra = "".join(f", {c} AS raw_{c}" if c == "day" else f", {c}" for c in keep)
    return f"""
SELECT callsign, typecode, origin, destination,
  CAST(TRY_STRPTIME(array_to_string(string_split(split_part(day, ' ', 1), '-')[1:3], '-'), '%Y-%m-%d') AS DATE) AS day,
  file_name, ingested_at,
  CAST(TRY_STRPTIME(array_to_string(string_split(day, '-')[1:2], '-') || '-01', '%Y-%m-%d') AS DATE) AS month,
  distance,
  CASE WHEN distance IS NULL OR isnan(distance) THEN NULL
       WHEN distance < 1500 THEN 'short-haul'
       WHEN distance > 4000 THEN 'long-haul'
       ELSE 'medium-haul' END AS flight_category,
  regexp_extract(callsign, '^[A-Z]{{3}}', 0) AS callsign_airline{extra}
FROM (
  SELECT *,
    CASE WHEN isfinite(la1) AND isfinite(lo1) AND isfinite(la2) AND isfinite(lo2) THEN
      CAST(6373.0 * 2 * atan2(sqrt(least(h, 1.0)), sqrt(1.0 - least(h, 1.0))) AS FLOAT) END AS distance
  FROM (
    SELECT *,
      pow(sin((radians(CAST(la2 AS DOUBLE)) - radians(CAST(la1 AS DOUBLE))) / 2), 2)
      + cos(radians(CAST(la1 AS DOUBLE))) * cos(radians(CAST(la2 AS DOUBLE)))
      * pow(sin((radians(CAST(lo2 AS DOUBLE)) - radians(CAST(lo1 AS DOUBLE))) / 2), 2) AS h
    FROM (
      SELECT *,
        TRY_CAST(latitude_1 AS FLOAT) AS la1, TRY_CAST(longitude_1 AS FLOAT) AS lo1,
        TRY_CAST(latitude_2 AS FLOAT) AS la2, TRY_CAST(longitude_2 AS FLOAT) AS lo2
      FROM {source}
      WHERE callsign IS NOT NULL AND typecode IS NOT NULL AND origin IS NOT NULL
        AND destination IS NOT NULL AND latitude_1 IS NOT NULL AND longitude_1 IS NOT NULL
        AND latitude_2 IS NOT NULL AND longitude_2 IS NOT NULL
    ) c
  ) g
) d
"""


# Fact rows of every landed row, and of each file's current delivery only.
FACT_ROWS_SQL = fact_rows_sql("flightlist")
CURRENT_FLIGHTS_SQL = fact_rows_sql(f"({LATEST_DELIVERY_ROWS_SQL}) latest")
