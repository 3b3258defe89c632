"""Flights in the air at the same moment, and airports near a position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import EARTH_RADIUS_KM, haversine_km, is_finite, utc_date_of, utc_epoch_seconds
from contrail.operators.airports import AIRPORT_POSITIONS_SQL
from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL
from contrail.operators.joins import bounded_broadcast

DAY_SECONDS = 86_400
# Positions along a flight are taken at full multiples of this time.
MARK_SECONDS = 600
# A missing airport is filled in if a known one is at most this far away.
FILL_RADIUS_KM = 50.0
# Columns of cells around the globe.
LONGITUDE_CELLS = 720


def airborne_peak_daily(raw: DataFrame) -> DataFrame:
    """The most flights in the air at one moment of each UTC day, and the first such moment.

    Each flight is cut at midnight; a day's changes are summed by second before
    they are ordered, so a day never holds more than 86,400 rows.
    """
    flights = (
        raw.select("icao24", utc_epoch_seconds("firstseen").alias("start"), utc_epoch_seconds("lastseen").alias("end"))
        .where(F.col("end") > F.col("start"))
        .distinct()
    )

    def day_of(second: Column) -> Column:
        return F.floor(second / DAY_SECONDS)

    days = F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1)))
    parts = flights.select("start", "end", days.alias("number")).select(
        "number",
        F.greatest("start", F.col("number") * DAY_SECONDS).alias("start"),
        F.least("end", (F.col("number") + 1) * DAY_SECONDS).alias("end"),
    )
    begins = F.struct(F.col("start").alias("second"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"))
    changes = (
        parts.select("number", F.inline(F.array(begins, ends)))
        .groupBy("number", "second")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
    )
    in_order = Window.partitionBy("number").orderBy("second")
    counted = changes.withColumn("aloft", F.sum("change").over(in_order))
    peak = F.max(F.struct(F.col("aloft"), (-F.col("second")).alias("before")))
    return (
        counted.groupBy("number")
        .agg(F.sum("begun").alias("flights"), peak.alias("peak"))
        .select(
            utc_date_of(F.col("number") * DAY_SECONDS).alias("day"),
            "flights",
            F.col("peak.aloft").alias("peak"),
            F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"),
        )
    )


def traffic_density_grid(raw: DataFrame) -> DataFrame:
    """Positions per UTC month and one-degree cell, one for every full ten minutes of each flight.

    A flight moves at constant speed along the shortest path between its two
    reported positions.  Rows with equal aircraft, times and coordinates count
    once; exactly opposite ends have no shortest path and are left out.
    """
    ends = {name: F.col(name).try_cast("double").alias(name) for name in ("latitude_1", "longitude_1", "latitude_2", "longitude_2")}
    begin, end = utc_epoch_seconds("firstseen").alias("begin"), utc_epoch_seconds("lastseen").alias("end")
    valid = F.col("end") > F.col("begin")
    for name in ends:
        valid = valid & F.col(name).between(*((-90, 90) if name.startswith("latitude") else (-180, 180)))
    opposite = (F.col("latitude_1") == -F.col("latitude_2")) & (
        (F.abs(F.col("longitude_1") - F.col("longitude_2")) == 180) | (F.abs("latitude_1") == 90)
    )
    flights = raw.select("icao24", begin, end, *ends.values()).where(valid & ~opposite).distinct()

    first, last = F.ceil(F.col("begin") / MARK_SECONDS), F.ceil(F.col("end") / MARK_SECONDS) - 1
    marks = F.when(first <= last, F.sequence(first, last))
    angle = haversine_km(*(F.col(name) for name in ends), 1.0)
    flown = flights.select("*", angle.alias("angle"), F.explode(marks).alias("mark"))
    share = (F.col("mark") * MARK_SECONDS - F.col("begin")) / (F.col("end") - F.col("begin"))
    before = F.when(F.col("angle") > 0, F.sin((1 - share) * F.col("angle")) / F.sin("angle")).otherwise(F.lit(1.0))
    after = F.when(F.col("angle") > 0, F.sin(share * F.col("angle")) / F.sin("angle")).otherwise(F.lit(0.0))
    placed = flown.select("mark", before.alias("p"), after.alias("q"), *(F.radians(name).alias(name) for name in ends))
    placed = placed.select(
        "mark",
        F.expr("p * cos(latitude_1) * cos(longitude_1) + q * cos(latitude_2) * cos(longitude_2)").alias("x"),
        F.expr("p * cos(latitude_1) * sin(longitude_1) + q * cos(latitude_2) * sin(longitude_2)").alias("y"),
        F.expr("p * sin(latitude_1) + q * sin(latitude_2)").alias("z"),
    )
    # Rounded, so that a position on a cell's edge doesn't fall on either side by chance.
    latitude = F.floor(F.round(F.degrees(F.atan2("z", F.sqrt(F.expr("x * x + y * y")))), 9))
    longitude = F.floor(F.round(F.degrees(F.atan2("y", "x")), 9))
    return placed.groupBy(
        F.trunc(utc_date_of(F.col("mark") * MARK_SECONDS), "month").alias("month"),
        F.least(latitude, F.lit(89)).cast("int").alias("cell_latitude"),
        F.when(longitude == 180, -180).otherwise(longitude).cast("int").alias("cell_longitude"),
    ).agg(F.count(F.lit(1)).alias("positions"))


def _band(latitude: Column, radius_km: float) -> Column:
    """Cells are as high as the radius, so that a circle touches at most three bands."""
    return F.floor(F.radians(latitude) * EARTH_RADIUS_KM / radius_km)


def _cell(longitude: Column) -> Column:
    return F.floor(longitude * LONGITUDE_CELLS / 360)


def airports_by_cell(positions: DataFrame, radius_km: float) -> DataFrame:
    """``band, cell, near``: the airports that can lie within ``radius_km`` of a point of the cell.

    Near a pole a circle spans many cells, and all of them once it holds the pole.
    """
    reach = radius_km / EARTH_RADIUS_KM * (1 + 1e-9)
    from_pole = F.radians(F.lit(90.0) - F.abs("latitude"))
    spread = F.when(from_pole > reach, F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.lit(reach)) / F.sin(from_pole)))))
    spread = F.coalesce(spread, F.lit(180.0)) + 1e-9
    bands = F.sequence(
        _band(F.col("latitude") - F.degrees(F.lit(reach)), radius_km), _band(F.col("latitude") + F.degrees(F.lit(reach)), radius_km)
    )
    first = _cell(F.col("longitude") - spread)
    cells = F.sequence(first, F.least(_cell(F.col("longitude") + spread), first + LONGITUDE_CELLS - 1))
    return (
        positions.withColumn("band", F.explode(bands))
        .withColumn("cell", F.explode(cells))
        .groupBy("band", F.pmod("cell", F.lit(LONGITUDE_CELLS)).alias("cell"))
        .agg(F.collect_list(F.struct("airport", "latitude", "longitude")).alias("near"))
    )


def _measured_from(latitude: Column, longitude: Column) -> Callable[[Column], Column]:
    """An airport as its distance from the position and its code."""
    return lambda airport: F.struct(
        haversine_km(latitude, longitude, airport["latitude"], airport["longitude"]).alias("km"), airport["airport"].alias("airport")
    )


def missing_airports_fill(raw: DataFrame, positions: DataFrame, radius_km: float = FILL_RADIUS_KM) -> DataFrame:
    """Rows without an origin or a destination, filled with the nearest airport within the radius.

    Each row looks up the airports around its cell, a short list, and picks the
    nearest, the smallest code on ties.  Codes already present never change.
    """
    cells = bounded_broadcast(airports_by_cell(positions, radius_km))
    rows, filled = raw.where("origin IS NULL OR destination IS NULL"), {}
    for end, number in (("origin", 1), ("destination", 2)):
        latitude, longitude = (F.col(f"{c}_{number}").try_cast("double") for c in ("latitude", "longitude"))
        wanted = F.col(end).isNull() & is_finite(latitude) & is_finite(longitude)
        own = F.when(wanted, F.struct(_band(latitude, radius_km).alias("band"), F.pmod(_cell(longitude), F.lit(LONGITUDE_CELLS)).alias("cell")))
        side = cells.select(F.struct("band", "cell").alias(f"cell_{number}"), F.col("near").alias(f"near_{number}"))
        rows = rows.join(side, own == F.col(f"cell_{number}"), "left")
        nearest = F.array_min(F.transform(f"near_{number}", _measured_from(latitude, longitude)))
        filled[end] = F.when(nearest["km"] <= radius_km, nearest)
    return rows.select(
        "icao24",
        "firstseen",
        "file_name",
        *(F.coalesce(end, found["airport"]).alias(end) for end, found in filled.items()),
        *(found["km"].alias(f"{end}_km") for end, found in filled.items()),
    )


# Reference SQL (DuckDB) for the reports above, used by the tests.
AIRBORNE_PEAK_DAILY_SQL = f"""
WITH f AS (SELECT DISTINCT icao24, epoch(TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z')) AS s,
             epoch(TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z')) AS e FROM ({LATEST_DELIVERY_ROWS_SQL}) latest),
p AS (SELECT d, greatest(s, d * 86400) AS s, least(e, (d + 1) * 86400) AS e
      FROM (SELECT *, unnest(range(CAST(floor(s / 86400) AS BIGINT), CAST(ceil(e / 86400) AS BIGINT))) AS d FROM f WHERE e > s)),
-- The number aloft can only rise where a flight of the day begins.
m AS (SELECT x.d, x.s, (SELECT count(*) FROM p y WHERE y.d = x.d AND y.s <= x.s AND y.e > x.s) AS aloft
      FROM (SELECT DISTINCT d, s FROM p) x)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, (SELECT count(*) FROM p WHERE p.d = m.d) AS flights,
  max(aloft) AS peak, to_timestamp(arg_max(s, aloft * 1000000 - (s - d * 86400))) AS peak_at
FROM m GROUP BY d
"""
_KM_SQL = (
    "6373.0 * 2 * asin(sqrt(least(1.0, pow(sin(radians(a.latitude - p.lat) / 2), 2)"
    " + cos(radians(p.lat)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.lon) / 2), 2))))"
)
MISSING_AIRPORTS_FILL_SQL = f"""
WITH a AS ({AIRPORT_POSITIONS_SQL}),
f AS (SELECT *, row_number() OVER () AS r FROM ({LATEST_DELIVERY_ROWS_SQL}) latest WHERE origin IS NULL OR destination IS NULL),
p AS (SELECT r, 1 AS side, TRY_CAST(latitude_1 AS DOUBLE) AS lat, TRY_CAST(longitude_1 AS DOUBLE) AS lon FROM f WHERE origin IS NULL
      UNION ALL SELECT r, 2, TRY_CAST(latitude_2 AS DOUBLE), TRY_CAST(longitude_2 AS DOUBLE) FROM f WHERE destination IS NULL),
n AS (SELECT p.r, p.side, a.airport, {_KM_SQL} AS km FROM p JOIN a ON isfinite(p.lat) AND isfinite(p.lon)),
b AS (SELECT r, side, airport, km FROM n WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY r, side ORDER BY km, airport) = 1)
SELECT icao24, firstseen, file_name, coalesce(origin, o.airport) AS origin, coalesce(destination, d.airport) AS destination,
  o.km AS origin_km, d.km AS destination_km
FROM f LEFT JOIN b o ON o.r = f.r AND o.side = 1 LEFT JOIN b d ON d.r = f.r AND d.side = 2
"""
TRAFFIC_DENSITY_GRID_SQL = f"""
WITH f AS (SELECT DISTINCT icao24, CAST(epoch(TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z')) AS BIGINT) AS s,
             CAST(epoch(TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z')) AS BIGINT) AS e,
             TRY_CAST(latitude_1 AS DOUBLE) AS a1, TRY_CAST(longitude_1 AS DOUBLE) AS o1,
             TRY_CAST(latitude_2 AS DOUBLE) AS a2, TRY_CAST(longitude_2 AS DOUBLE) AS o2 FROM ({LATEST_DELIVERY_ROWS_SQL}) latest),
v AS (SELECT *, cos(radians(a1)) * cos(radians(o1)) AS x1, cos(radians(a1)) * sin(radians(o1)) AS y1, sin(radians(a1)) AS z1,
        cos(radians(a2)) * cos(radians(o2)) AS x2, cos(radians(a2)) * sin(radians(o2)) AS y2, sin(radians(a2)) AS z2
      FROM f WHERE e > s AND abs(a1) <= 90 AND abs(a2) <= 90 AND abs(o1) <= 180 AND abs(o2) <= 180
        AND NOT (a1 = -a2 AND (abs(o1 - o2) = 180 OR abs(a1) = 90))),
-- The angle between the two ends from their cross and dot products.
w AS (SELECT *, atan2(sqrt(pow(y1 * z2 - z1 * y2, 2) + pow(z1 * x2 - x1 * z2, 2) + pow(x1 * y2 - y1 * x2, 2)), x1 * x2 + y1 * y2 + z1 * z2) AS d,
        unnest(range(s + (600 - s % 600) % 600, e, 600)) AS t FROM v),
p AS (SELECT t, CASE WHEN a1 = a2 AND o1 = o2 THEN 1 ELSE sin((e - t) / (e - s) * d) / sin(d) END AS p,
        CASE WHEN a1 = a2 AND o1 = o2 THEN 0 ELSE sin((t - s) / (e - s) * d) / sin(d) END AS q, x1, y1, z1, x2, y2, z2 FROM w),
c AS (SELECT t, round(degrees(atan2(p * z1 + q * z2, sqrt(pow(p * x1 + q * x2, 2) + pow(p * y1 + q * y2, 2)))), 9) AS la,
        round(degrees(atan2(p * y1 + q * y2, p * x1 + q * x2)), 9) AS lo FROM p)
SELECT CAST(date_trunc('month', make_timestamp(t * 1000000)) AS DATE) AS month, CAST(least(floor(la), 89) AS INTEGER) AS cell_latitude,
  CAST(CASE WHEN lo = 180 THEN -180 ELSE floor(lo) END AS INTEGER) AS cell_longitude, count(*) AS positions
FROM c GROUP BY ALL
"""
