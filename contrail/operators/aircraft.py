"""Per-aircraft reports: utilisation, leg rotations, speeds and type gaps.

Aircraft are keyed by their transponder code ``icao24``.  Leg order is
computed within (aircraft, hour) groups and stitched across groups through a
small summary table, so a window never holds more than one aircraft-hour of
legs however the rows are spread over transponder codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import utc_date_of, utc_epoch_seconds, utc_time
from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL, fact_rows_sql
from contrail.operators.stats import exact_median

# Ground speed above which an implied flight speed is impossible, in km/h.
SPEED_LIMIT_KMH = 1200.0
# Ground times counted as turnarounds, in minutes.
MAX_TURN_MINUTES = 1440.0


def aircraft_utilization_monthly(raw: DataFrame) -> DataFrame:
    """Flights, airborne hours and active days per aircraft and UTC month."""
    first = utc_epoch_seconds("firstseen")
    last = utc_epoch_seconds("lastseen")
    timed = raw.select("icao24", first.alias("t0"), last.alias("t1")).where(
        F.col("t0").isNotNull() & F.col("t1").isNotNull()
    )
    day = utc_date_of("t0")
    return (
        timed.select("icao24", F.trunc(day, "month").alias("month"), day.alias("d"), "t0", "t1")
        .groupBy("icao24", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum((F.col("t1") - F.col("t0")).cast("double") / 3600.0).alias("airborne_hours"),
            F.count_distinct("d").cast("int").alias("active_days"),
        )
    )


def monthly_fleet_utilization_by_type(raw: DataFrame) -> DataFrame:
    """Airborne hours per type code and UTC month of first-seen, in all and per active aircraft.

    An aircraft seen with two type codes counts under both; rows without one
    form a group of their own.
    """
    first, last = utc_epoch_seconds("firstseen"), utc_epoch_seconds("lastseen")
    timed = raw.select("icao24", "typecode", first.alias("t0"), last.alias("t1")).where("t0 IS NOT NULL AND t1 IS NOT NULL")
    per_aircraft = timed.groupBy(F.trunc(utc_date_of("t0"), "month").alias("month"), "typecode", "icao24").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col("t1") - F.col("t0")).alias("seconds")
    )
    hours = F.sum("seconds") / 3600
    return per_aircraft.groupBy("month", "typecode").agg(
        F.count(F.lit(1)).alias("active_aircraft"),
        F.sum("flights").alias("flights"),
        hours.alias("airborne_hours"),
        (hours / F.count(F.lit(1))).alias("hours_per_aircraft"),
    )


def aircraft_rotations(raw: DataFrame) -> DataFrame:
    """Each distinct leg of an aircraft linked to the leg before it.

    Legs of an aircraft are ordered by first-seen, last-seen, origin and
    destination (NULLs first).  ``continuous`` tells whether the leg leaves
    from where the previous one arrived; ``ground_minutes`` is the time since
    the previous leg was last seen (negative when legs overlap).

    Legs are ordered within (aircraft, UTC hour of first-seen) groups, so no
    window holds more than one aircraft-hour, even for a transponder code
    shared by a large share of all rows.  The first leg of a group takes its
    predecessor from a one-row-per-group summary: the last leg of the
    aircraft's previous group, found with a window over that small table.
    """
    first = utc_time("firstseen")
    last = utc_time("lastseen")
    legs = (
        raw.select("icao24", first.alias("firstseen"), last.alias("lastseen"), "origin", "destination")
        .where(F.col("firstseen").isNotNull() & F.col("lastseen").isNotNull())
        .distinct()
        .withColumn("hour_bucket", F.floor(F.unix_seconds("firstseen") / 3600))
    )
    order = [
        F.asc_nulls_first("firstseen"),
        F.asc_nulls_first("lastseen"),
        F.asc_nulls_first("origin"),
        F.asc_nulls_first("destination"),
    ]
    in_group = Window.partitionBy("icao24", "hour_bucket").orderBy(*order)
    ranked = legs.select(
        "*",
        F.lag("destination").over(in_group).alias("_lag_dest"),
        F.lag("lastseen").over(in_group).alias("_lag_last"),
        (F.row_number().over(in_group) == 1).alias("_first_in_group"),
    )
    # Last leg of each group in the same order (struct comparison puts NULLs first).
    last_leg = F.max(F.struct("firstseen", "lastseen", "origin", "destination"))
    groups = legs.groupBy("icao24", "hour_bucket").agg(last_leg.alias("_last"))
    by_aircraft = Window.partitionBy("icao24").orderBy("hour_bucket")
    before = groups.select(
        "icao24",
        "hour_bucket",
        F.lag(F.col("_last.destination")).over(by_aircraft).alias("_prev_dest"),
        F.lag(F.col("_last.lastseen")).over(by_aircraft).alias("_prev_last"),
    )
    linked = ranked.join(before, ["icao24", "hour_bucket"], "left")
    prev_dest = F.when(F.col("_first_in_group"), F.col("_prev_dest")).otherwise(F.col("_lag_dest"))
    prev_last = F.when(F.col("_first_in_group"), F.col("_prev_last")).otherwise(F.col("_lag_last"))
    gap = (F.unix_micros("firstseen") - F.unix_micros(prev_last)).cast("double") / 60e6
    return linked.select(
        "icao24",
        "firstseen",
        "lastseen",
        "origin",
        "destination",
        prev_dest.alias("prev_destination"),
        (F.col("origin") == prev_dest).alias("continuous"),
        gap.alias("ground_minutes"),
    )


def turnaround_by_airport(rotations: DataFrame, max_minutes: float = MAX_TURN_MINUTES) -> DataFrame:
    """Turn count, exact median and mean ground time per departure airport."""
    turns = rotations.where(
        F.col("continuous") & (F.col("ground_minutes") >= 0) & (F.col("ground_minutes") <= max_minutes)
    ).select(F.col("origin").alias("airport"), "ground_minutes")
    med = exact_median(turns, ["airport"], "ground_minutes", "median_minutes", mean="avg_minutes")
    return med.select("airport", F.col("n").alias("turns"), "median_minutes", "avg_minutes")


def implied_speed_outliers(rows: DataFrame, limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Flights whose distance and airborne time imply an impossible speed.

    ``rows`` are fact rows carrying ``icao24`` and the raw first/last-seen
    texts.  A flight with no positive airborne time is always reported, with
    a NULL speed.
    """
    hours = (utc_epoch_seconds("lastseen") - utc_epoch_seconds("firstseen")).cast("double") / 3600.0
    timed = rows.where(F.col("distance").isNotNull()).select(
        "icao24", "callsign", "firstseen", "origin", "destination", "distance", hours.alias("airborne_hours")
    ).where(F.col("airborne_hours").isNotNull())
    speed = F.when(F.col("airborne_hours") > 0, F.col("distance").cast("double") / F.col("airborne_hours"))
    return timed.select("*", speed.alias("speed_kmh")).where(
        (F.col("airborne_hours") <= 0) | (F.col("speed_kmh") > limit_kmh)
    )


def registration_conflicts(raw: DataFrame) -> DataFrame:
    """Transponder codes reported with two or more registrations."""
    return (
        raw.where(F.col("registration").isNotNull())
        .groupBy("icao24")
        .agg(F.array_sort(F.collect_set("registration")).alias("registrations"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("registrations") >= 2)
    )


def typecode_fill_from_aircraft(raw: DataFrame) -> DataFrame:
    """For aircraft with rows lacking a type code, the type code they usually carry.

    The usual code is the most frequent non-NULL one (smallest on ties).
    """
    counts = raw.groupBy("icao24", "typecode").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("typecode").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("typecode").alias("t"))))
    per_aircraft = counts.groupBy("icao24").agg(
        best.alias("best"), F.sum(F.when(F.col("typecode").isNull(), F.col("n"))).alias("missing_rows")
    )
    return per_aircraft.where(F.col("missing_rows") > 0).select(
        "icao24", F.col("best.t").alias("usual_typecode"), "missing_rows"
    )


def _cur(keep: tuple[str, ...] = ()) -> str:
    return fact_rows_sql(f"({LATEST_DELIVERY_ROWS_SQL}) latest", keep)


# Reference SQL (DuckDB) for the reports above, used by the tests.
AIRCRAFT_UTILIZATION_MONTHLY_SQL = f"""
WITH r AS (SELECT icao24, TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z') AS t0, TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z') AS t1
           FROM ({LATEST_DELIVERY_ROWS_SQL}) latest)
SELECT icao24, CAST(date_trunc('month', t0) AS DATE) AS month, count(*) AS flights,
  sum((epoch(t1) - epoch(t0)) / 3600) AS airborne_hours,
  CAST(count(DISTINCT CAST(t0 AS DATE)) AS INTEGER) AS active_days
FROM r WHERE t0 IS NOT NULL AND t1 IS NOT NULL GROUP BY ALL
"""
MONTHLY_FLEET_UTILIZATION_BY_TYPE_SQL = f"""
WITH r AS (SELECT *, TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z') AS t0, TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z') AS t1
           FROM ({LATEST_DELIVERY_ROWS_SQL}) latest)
SELECT CAST(date_trunc('month', t0) AS DATE) AS month, typecode, count(DISTINCT icao24) AS active_aircraft, count(*) AS flights,
  sum(epoch(t1) - epoch(t0)) / 3600 AS airborne_hours, sum(epoch(t1) - epoch(t0)) / 3600 / count(DISTINCT icao24) AS hours_per_aircraft
FROM r WHERE t0 IS NOT NULL AND t1 IS NOT NULL GROUP BY ALL
"""
AIRCRAFT_ROTATIONS_SQL = f"""
WITH l AS (
  SELECT DISTINCT icao24, TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z') AS firstseen, TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z') AS lastseen,
    origin, destination
  FROM ({LATEST_DELIVERY_ROWS_SQL}) latest
  WHERE TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL AND TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL)
SELECT icao24, firstseen, lastseen, origin, destination, lag(destination) OVER w AS prev_destination,
  origin = lag(destination) OVER w AS continuous,
  (epoch(firstseen) - epoch(lag(lastseen) OVER w)) / 60 AS ground_minutes
FROM l
WINDOW w AS (PARTITION BY icao24 ORDER BY firstseen NULLS FIRST, lastseen NULLS FIRST, origin NULLS FIRST,
             destination NULLS FIRST)
"""
TURNAROUND_BY_AIRPORT_SQL = f"""
WITH rot AS ({AIRCRAFT_ROTATIONS_SQL})
SELECT origin AS airport, count(*) AS turns, median(ground_minutes) AS median_minutes,
  avg(ground_minutes) AS avg_minutes
FROM rot WHERE continuous AND ground_minutes BETWEEN 0 AND 1440 GROUP BY 1
"""
IMPLIED_SPEED_OUTLIERS_SQL = f"""
WITH cur AS ({_cur(("icao24", "firstseen", "lastseen"))}),
h AS (SELECT *, (epoch(TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z')) - epoch(TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z'))) / 3600 AS hours
      FROM cur WHERE distance IS NOT NULL)
SELECT icao24, callsign, firstseen, origin, destination, distance, hours AS airborne_hours,
  CASE WHEN hours > 0 THEN CAST(distance AS DOUBLE) / hours END AS speed_kmh
FROM h WHERE hours IS NOT NULL AND (hours <= 0 OR CAST(distance AS DOUBLE) / hours > 1200)
"""
REGISTRATION_CONFLICTS_SQL = f"""
SELECT icao24, list_sort(list(DISTINCT registration)) AS registrations, count(*) AS rows
FROM ({LATEST_DELIVERY_ROWS_SQL}) latest WHERE registration IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT registration) >= 2
"""
TYPECODE_FILL_FROM_AIRCRAFT_SQL = f"""
WITH c AS (SELECT icao24, typecode, count(*) AS n FROM ({LATEST_DELIVERY_ROWS_SQL}) latest GROUP BY ALL),
m AS (SELECT icao24, sum(n) FILTER (WHERE typecode IS NULL) AS missing_rows FROM c GROUP BY 1),
u AS (SELECT icao24, typecode AS usual_typecode FROM (
        SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY n DESC, typecode) AS rn
        FROM c WHERE typecode IS NOT NULL) WHERE rn = 1)
SELECT m.icao24, u.usual_typecode, CAST(m.missing_rows AS BIGINT) AS missing_rows
FROM m LEFT JOIN u ON u.icao24 = m.icao24 WHERE m.missing_rows > 0
"""
