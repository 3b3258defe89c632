"""Flights whose track was lost on the way, such as over an ocean, joined into whole ones.

A track continues the one before it of the same aircraft.  Tracks are ordered
within an aircraft's days, and the days are linked through one row each, so a
transponder code that holds a large share of the rows is never one group.  The
rows are dealt by aircraft and day before anything else, which serves all steps
within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import great_circle_km, haul_category, utc_date_of, utc_epoch_seconds, utc_time
from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL

# Longest time without a track inside one flight.
MAX_GAP_HOURS = 12
TRACK_COLUMNS = (
    "firstseen", "lastseen", "callsign", "origin", "destination", "latitude_1", "longitude_1", "latitude_2", "longitude_2"
)


def broken_flights_joined(raw: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """One row per flight: a track with all those that continue it in turn.

    A track continues the one just before it if the destination of that one
    and its own origin are missing, both have the same callsign, and it begins
    within ``max_gap_hours`` after the other's end.
    """
    begin, end = utc_epoch_seconds("firstseen"), utc_epoch_seconds("lastseen")
    track = F.struct(*TRACK_COLUMNS)
    tracks = (
        raw.where(begin.isNotNull() & end.isNotNull())
        .select("icao24", utc_date_of(begin).alias("day"), *TRACK_COLUMNS)
        .repartition("icao24", "day")
        .distinct()
        .select("icao24", "day", track.alias("track"), begin.alias("begin"))
    )
    day = Window.partitionBy("icao24", "day").orderBy("track")
    days = Window.partitionBy("icao24").orderBy("day")
    end_of = F.struct("track.lastseen", "track.callsign", "track.destination")
    last = tracks.groupBy("icao24", "day").agg(F.max("track").alias("track")).select("icao24", "day", end_of.alias("last"))
    last = last.select("icao24", "day", F.lag("last").over(days).alias("day_before"))
    linked = tracks.withColumn("same_day", F.lag(end_of).over(day)).join(last, ["icao24", "day"])
    linked = linked.withColumn("previous", F.coalesce("same_day", "day_before"))
    gap = F.col("begin") - utc_epoch_seconds(F.col("previous.lastseen"))
    continues = (
        F.col("previous.destination").isNull()
        & F.col("track.origin").isNull()
        & (F.col("previous.callsign") == F.col("track.callsign"))
        & gap.between(0, max_gap_hours * 3600)
    )
    begun = F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)
    linked = linked.select("icao24", "day", "track", begun.alias("begun"))

    # The number of flights begun so far identifies a track's flight.
    earlier = linked.groupBy("icao24", "day").agg(F.sum("begun").alias("begun"))
    earlier = earlier.select("icao24", "day", F.coalesce(F.sum("begun").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    so_far = F.sum("begun").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = linked.withColumn("so_far", so_far).join(earlier, ["icao24", "day"])
    # Of a flight's tracks only the first has begun one.
    start = F.struct("track.callsign", "track.firstseen", "track.origin", "track.latitude_1", "track.longitude_1")
    whole = numbered.groupBy("icao24", (F.col("so_far") + F.col("earlier")).alias("flight")).agg(
        F.count(F.lit(1)).alias("tracks"), F.max(F.when(F.col("begun") == 1, start)).alias("first"), F.max("track").alias("last")
    )
    distance = great_circle_km("first.latitude_1", "first.longitude_1", "last.latitude_2", "last.longitude_2")
    return whole.select(
        "icao24",
        "first.callsign",
        utc_time("first.firstseen").alias("firstseen"),
        utc_time("last.lastseen").alias("lastseen"),
        "first.origin",
        "last.destination",
        "tracks",
        distance.alias("distance"),
    ).withColumn("flight_category", haul_category("distance"))


# Reference SQL (DuckDB) for the report above, used by the tests.
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in TRACK_COLUMNS)
BROKEN_FLIGHTS_JOINED_SQL = f"""
WITH t AS (SELECT DISTINCT icao24, {", ".join(TRACK_COLUMNS)}, TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z') AS t0,
             TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z') AS t1 FROM ({LATEST_DELIVERY_ROWS_SQL}) latest),
l AS (SELECT *, coalesce(row_number() OVER w > 1 AND lag(destination) OVER w IS NULL AND origin IS NULL
        AND lag(callsign) OVER w = callsign AND epoch(t0) - epoch(lag(t1) OVER w) BETWEEN 0 AND 43200, false) AS goes_on
      FROM t WHERE t0 IS NOT NULL AND t1 IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY {_ORDER})),
n AS (SELECT *, row_number() OVER w AS place, count(*) FILTER (WHERE NOT goes_on) OVER w AS flight
      FROM l WINDOW w AS (PARTITION BY icao24 ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING)),
f AS (SELECT a.icao24, a.callsign, a.t0 AS firstseen, z.t1 AS lastseen, a.origin, z.destination, z.place - a.place + 1 AS tracks,
        TRY_CAST(a.latitude_1 AS FLOAT) AS la1, TRY_CAST(a.longitude_1 AS FLOAT) AS lo1,
        TRY_CAST(z.latitude_2 AS FLOAT) AS la2, TRY_CAST(z.longitude_2 AS FLOAT) AS lo2
      FROM n a JOIN (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY icao24, flight ORDER BY place DESC) = 1) z
        ON z.icao24 = a.icao24 AND z.flight = a.flight WHERE NOT a.goes_on),
d AS (SELECT *, CASE WHEN isfinite(la1) AND isfinite(lo1) AND isfinite(la2) AND isfinite(lo2) THEN CAST(6373.0 * 2 * asin(sqrt(least(1.0,
        pow(sin(radians(CAST(la2 AS DOUBLE) - CAST(la1 AS DOUBLE)) / 2), 2) + cos(radians(CAST(la1 AS DOUBLE)))
        * cos(radians(CAST(la2 AS DOUBLE))) * pow(sin(radians(CAST(lo2 AS DOUBLE) - CAST(lo1 AS DOUBLE)) / 2), 2)))) AS FLOAT) END AS distance
      FROM f)
SELECT icao24, callsign, firstseen, lastseen, origin, destination, tracks, distance,
  CASE WHEN distance < 1500 THEN 'short-haul' WHEN distance > 4000 THEN 'long-haul' WHEN distance IS NOT NULL THEN 'medium-haul' END AS flight_category
FROM d
"""
