"""Data-quality reports over the landed flight rows and their deliveries.

A delivery is the set of rows sharing ``file_name`` and ``ingested_at``.
Row-level checks are column expressions; repeated rows are found by grouping
on all columns (NULL equal to NULL), which Spark pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import (
    coordinate,
    file_month,
    flight_day,
    great_circle_km,
    is_finite,
)
from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL, fact_rows_sql
from contrail.operators.joins import bounded_broadcast
from contrail.sources.schemas import (
    COORDINATE_COLUMNS,
    FLIGHT_RAW_COLUMNS,
    FLIGHT_SOURCE_COLUMNS,
    REQUIRED_FLIGHT_COLUMNS,
)

MISSING_REQUIRED = "missing_required"
BAD_DAY = "bad_day"
BAD_COORDINATES = "bad_coordinates"


def _any_null(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of identical landed rows (all columns) with two or more copies."""
    cols = [c for c in FLIGHT_RAW_COLUMNS if c in raw.columns]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def ingestion_lag_by_file(raw: DataFrame) -> DataFrame:
    """Per delivery: its number among the file's deliveries, rows and the
    hours between the end of the file's month and its landing."""
    deliveries = raw.groupBy("file_name", "ingested_at").agg(F.count(F.lit(1)).alias("rows"))
    number = F.row_number().over(Window.partitionBy("file_name").orderBy("ingested_at")).cast("int")
    month_end_seconds = F.unix_date(F.add_months(file_month("file_name"), 1)).cast("bigint") * 86400
    lag = (F.unix_micros("ingested_at") - month_end_seconds * 1_000_000).cast("double") / 3.6e9
    return deliveries.select("file_name", "ingested_at", number.alias("delivery_number"), "rows", lag.alias("lag_hours"))


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Rows that landed in a later month's file than their day, by months late."""
    day = flight_day("day")
    fm = file_month("file_name")
    lag = (_month_index(fm) - _month_index(day)).cast("int")
    return (
        raw.select(fm.alias("file_month"), lag.alias("lag_months"), day.alias("d"))
        .where(F.col("d").isNotNull() & (F.col("lag_months") != 0))
        .groupBy("file_month", "lag_months")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def redelivery_diff(raw: DataFrame) -> DataFrame:
    """Rows kept, removed and added by each re-delivered file's latest delivery
    against the delivery before it, comparing rows as multisets."""
    deliveries = raw.select("file_name", "ingested_at").distinct()
    latest_first = Window.partitionBy("file_name").orderBy(F.desc("ingested_at"))
    last_two = deliveries.select("file_name", "ingested_at", F.row_number().over(latest_first).alias("pos")).where(
        F.col("pos") <= 2
    )
    multi = last_two.groupBy("file_name").agg(
        F.max(F.when(F.col("pos") == 2, F.col("ingested_at"))).alias("previous_at"),
        F.max(F.when(F.col("pos") == 1, F.col("ingested_at"))).alias("latest_at"),
    ).where(F.col("previous_at").isNotNull())
    sides = last_two.join(multi.select("file_name"), "file_name", "left_semi")
    tagged = raw.join(bounded_broadcast(sides), ["file_name", "ingested_at"])
    per_row = tagged.groupBy("file_name", *FLIGHT_SOURCE_COLUMNS).agg(
        F.count_if(F.col("pos") == 1).alias("in_latest"), F.count_if(F.col("pos") == 2).alias("in_previous")
    )
    kept = F.least("in_latest", "in_previous")
    per_file = per_row.groupBy("file_name").agg(
        F.sum(kept).alias("kept"),
        F.sum(F.col("in_previous") - kept).alias("removed"),
        F.sum(F.col("in_latest") - kept).alias("added"),
    )
    return multi.join(per_file, "file_name").select("file_name", "previous_at", "latest_at", "kept", "removed", "added")


def _bad_coordinate() -> Column:
    cond = F.lit(False)
    for c in COORDINATE_COLUMNS:
        cond = cond | (F.col(c).isNotNull() & ~F.coalesce(is_finite(coordinate(c)), F.lit(False)))
    return cond


def raw_file_profile(raw: DataFrame) -> DataFrame:
    """Per delivery: rows and counts of missing, malformed, repeated and late values."""
    cols = [c for c in FLIGHT_RAW_COLUMNS if c in raw.columns]
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    day = flight_day("day")
    n = F.col("_n")
    late = day.isNotNull() & (_month_index(day) != _month_index(file_month("file_name")))
    return distinct_rows.groupBy("file_name", "ingested_at").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(_any_null(REQUIRED_FLIGHT_COLUMNS), n).otherwise(0)).alias("missing_required"),
        F.sum(F.when(day.isNull(), n).otherwise(0)).alias("bad_day"),
        F.sum(F.when(_bad_coordinate(), n).otherwise(0)).alias("bad_coordinates"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(late, n).otherwise(0)).alias("late_rows"),
    )


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Landed rows with ``reason``: the first failing check, NULL when all pass.

    The distance is produced by a one-element ``explode`` so that filters on
    the reason stay above it and the trigonometry runs once per row.
    """
    distance = great_circle_km("latitude_1", "longitude_1", "latitude_2", "longitude_2")
    staged = raw.select("*", F.explode(F.array(distance)).alias("_distance"))
    reason = (
        F.when(_any_null(REQUIRED_FLIGHT_COLUMNS), F.lit(MISSING_REQUIRED))
        .when(flight_day("day").isNull(), F.lit(BAD_DAY))
        .when(F.col("_distance").isNull(), F.lit(BAD_COORDINATES))
    )
    return staged.select(*raw.columns, reason.alias("reason"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Landed rows failing a check, unchanged, with the first failing check."""
    return with_quarantine_reason(raw).where(F.col("reason").isNotNull())


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Landed rows passing every check."""
    return with_quarantine_reason(raw).where(F.col("reason").isNull()).drop("reason")


_SOURCE_COLUMNS_SQL = "callsign, number, icao24, registration, typecode, origin, destination, firstseen, lastseen, day, latitude_1, longitude_1, altitude_1, latitude_2, longitude_2, altitude_2"
_ANY_REQUIRED_NULL_SQL = (
    "(callsign IS NULL OR typecode IS NULL OR origin IS NULL OR destination IS NULL OR latitude_1 IS NULL"
    " OR longitude_1 IS NULL OR latitude_2 IS NULL OR longitude_2 IS NULL)"
)
_DAY_SQL = "CAST(TRY_STRPTIME(array_to_string(string_split(split_part(day, ' ', 1), '-')[1:3], '-'), '%Y-%m-%d') AS DATE)"
_FILE_MONTH_SQL = (
    "CAST(TRY_STRPTIME(substr(regexp_extract(file_name, 'flightlist_([0-9]{6})', 1), 1, 4) || '-' || "
    "substr(regexp_extract(file_name, 'flightlist_([0-9]{6})', 1), 5, 2) || '-01', '%Y-%m-%d') AS DATE)"
)
_BAD_COORDINATE_SQL = " OR ".join(
    f"({c} IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST({c} AS FLOAT)), false))"
    for c in ("latitude_1", "longitude_1", "latitude_2", "longitude_2")
)

# Reference SQL (DuckDB) for the reports above, used by the tests.
EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_SOURCE_COLUMNS_SQL}, file_name, ingested_at, count(*) AS copies
FROM flightlist GROUP BY ALL HAVING count(*) >= 2
"""
INGESTION_LAG_BY_FILE_SQL = f"""
WITH d AS (SELECT file_name, ingested_at, count(*) AS rows FROM flightlist GROUP BY ALL)
SELECT file_name, ingested_at,
  CAST(row_number() OVER (PARTITION BY file_name ORDER BY ingested_at) AS INTEGER) AS delivery_number, rows,
  (epoch(ingested_at) - epoch(CAST(CAST({_FILE_MONTH_SQL} + INTERVAL 1 MONTH AS DATE) AS TIMESTAMPTZ))) / 3600
    AS lag_hours
FROM d
"""
LATE_ROWS_REPORT_SQL = f"""
WITH x AS (SELECT {_FILE_MONTH_SQL} AS fm, {_DAY_SQL} AS d FROM ({LATEST_DELIVERY_ROWS_SQL}) latest),
y AS (SELECT fm AS file_month, CAST((year(fm) * 12 + month(fm)) - (year(d) * 12 + month(d)) AS INTEGER) AS lag_months
      FROM x WHERE d IS NOT NULL)
SELECT file_month, lag_months, count(*) AS rows FROM y WHERE lag_months <> 0 GROUP BY ALL
"""
REDELIVERY_DIFF_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, ingested_at FROM flightlist),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY ingested_at DESC) AS pos FROM d),
f AS (SELECT file_name, max(ingested_at) FILTER (WHERE pos = 2) AS previous_at,
        max(ingested_at) FILTER (WHERE pos = 1) AS latest_at
      FROM r WHERE pos <= 2 GROUP BY 1 HAVING count(*) = 2),
t AS (SELECT fl.*, r.pos FROM flightlist fl JOIN r ON fl.file_name = r.file_name AND fl.ingested_at = r.ingested_at
      WHERE r.pos <= 2 AND fl.file_name IN (SELECT file_name FROM f)),
g AS (SELECT file_name, {_SOURCE_COLUMNS_SQL}, count(*) FILTER (WHERE pos = 1) AS a,
        count(*) FILTER (WHERE pos = 2) AS b FROM t GROUP BY ALL)
SELECT f.file_name, f.previous_at, f.latest_at, CAST(sum(least(a, b)) AS BIGINT) AS kept,
  CAST(sum(b - least(a, b)) AS BIGINT) AS removed, CAST(sum(a - least(a, b)) AS BIGINT) AS added
FROM g JOIN f ON f.file_name = g.file_name GROUP BY ALL
"""
RAW_FILE_PROFILE_SQL = f"""
WITH d AS (SELECT {_SOURCE_COLUMNS_SQL}, file_name, ingested_at, count(*) AS n FROM flightlist GROUP BY ALL),
x AS (SELECT *, {_DAY_SQL} AS dd, {_FILE_MONTH_SQL} AS fm FROM d)
SELECT file_name, ingested_at, CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE {_ANY_REQUIRED_NULL_SQL}), 0) AS BIGINT) AS missing_required,
  CAST(coalesce(sum(n) FILTER (WHERE dd IS NULL), 0) AS BIGINT) AS bad_day,
  CAST(coalesce(sum(n) FILTER (WHERE {_BAD_COORDINATE_SQL}), 0) AS BIGINT) AS bad_coordinates,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(n) FILTER (WHERE dd IS NOT NULL AND (year(dd) * 12 + month(dd)) <> (year(fm) * 12 + month(fm))), 0)
    AS BIGINT) AS late_rows
FROM x GROUP BY ALL
"""
_QUARANTINE_KEEP = ("number", "icao24", "registration", "firstseen", "lastseen", "day", "latitude_1",
                    "longitude_1", "altitude_1", "latitude_2", "longitude_2", "altitude_2")
FLIGHT_ROWS_QUARANTINE_SQL = f"""
SELECT {_SOURCE_COLUMNS_SQL}, file_name, ingested_at, 'missing_required' AS reason
FROM flightlist WHERE {_ANY_REQUIRED_NULL_SQL}
UNION ALL
SELECT callsign, number, icao24, registration, typecode, origin, destination, firstseen, lastseen, raw_day AS day,
  latitude_1, longitude_1, altitude_1, latitude_2, longitude_2, altitude_2, file_name, ingested_at,
  CASE WHEN day IS NULL THEN 'bad_day' ELSE 'bad_coordinates' END AS reason
FROM ({fact_rows_sql("flightlist", _QUARANTINE_KEEP)}) f
WHERE day IS NULL OR distance IS NULL
"""
