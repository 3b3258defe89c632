"""Airport and route reports over the current flights.

Every report aggregates flights to (airport or route, period) first, with
map-side partial aggregation, so a hub handling several percent of all
departures is pre-reduced in every task; windows then run over the small
aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import flight_fraction, utc_epoch_seconds, utc_hour_of
from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL, fact_rows_sql
from contrail.operators.stats import exact_median


def _movements(fact: DataFrame, period: str) -> DataFrame:
    """Each flight as a departure at its origin and an arrival at its destination."""
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("destination").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return (
        fact.where(F.col(period).isNotNull())
        .select(period, F.explode(ends).alias("e"))
        .groupBy(F.col("e.airport").alias("airport"), period)
        .agg(F.sum("e.dep").cast("bigint").alias("departures"), F.sum("e.arr").cast("bigint").alias("arrivals"))
    )


def airport_daily_movements(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport and UTC day."""
    m = _movements(fact, "day")
    return m.select("airport", "day", "departures", "arrivals", (F.col("departures") + F.col("arrivals")).alias("movements"))


def airport_monthly_rank(fact: DataFrame) -> DataFrame:
    """Airports ranked by movements per month, with their share of the month."""
    m = _movements(fact, "month").select("airport", "month", (F.col("departures") + F.col("arrivals")).alias("movements"))
    month = Window.partitionBy("month")
    return m.select(
        "airport",
        "month",
        "movements",
        F.rank().over(month.orderBy(F.desc("movements"))).cast("int").alias("rank"),
        flight_fraction("movements", F.sum("movements").over(month)).alias("share"),
    )


def airport_degree_monthly(fact: DataFrame) -> DataFrame:
    """Distinct destinations, origins and partner airports per airport and month."""
    routes = fact.where(F.col("month").isNotNull()).select("month", "origin", "destination").distinct()
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.col("destination").alias("partner"), F.lit(True).alias("out")),
        F.struct(F.col("destination").alias("airport"), F.col("origin").alias("partner"), F.lit(False).alias("out")),
    )
    links = routes.select("month", F.explode(ends).alias("e")).select(
        "month",
        F.col("e.airport").alias("airport"),
        F.when(F.col("e.partner") != F.col("e.airport"), F.col("e.partner")).alias("partner"),
        F.col("e.out").alias("out"),
    )
    per_partner = links.groupBy("airport", "month", "partner").agg(
        F.max(F.col("out").cast("int")).alias("is_out"), F.max((~F.col("out")).cast("int")).alias("is_in")
    )
    has = F.col("partner").isNotNull()
    return per_partner.groupBy("airport", "month").agg(
        F.count_if(has & (F.col("is_out") == 1)).alias("destinations"),
        F.count_if(has & (F.col("is_in") == 1)).alias("origins"),
        F.count("partner").alias("partners"),
    )


def top_routes_per_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes of each month (ties by origin, destination)."""
    counts = (
        fact.where(F.col("month").isNotNull())
        .groupBy("month", "origin", "destination")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = Window.partitionBy("month").orderBy(F.desc("flights"), "origin", "destination")
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "origin", "destination", "flights", "rank")


def route_distance_stats(fact: DataFrame) -> DataFrame:
    """Flight count and distance spread per directed route."""
    d = F.col("distance").cast("double")
    return (
        fact.where(F.col("distance").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("flights"), F.min(d).alias("min_km"), F.avg(d).alias("avg_km"), F.max(d).alias("max_km"))
        .withColumn("spread_km", F.col("max_km") - F.col("min_km"))
    )


def hourly_departure_profile(rows: DataFrame) -> DataFrame:
    """Departures per origin and UTC hour of first-seen, with the hour's share.

    ``rows`` are fact rows carrying the raw ``firstseen``.
    """
    hour = utc_hour_of(utc_epoch_seconds("firstseen"))
    counts = (
        rows.select("origin", hour.alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("origin", "hour")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    total = F.sum("departures").over(Window.partitionBy("origin"))
    return counts.select("origin", "hour", "departures", flight_fraction("departures", total).alias("share"))


def airport_pair_balance(fact: DataFrame) -> DataFrame:
    """Flights each way between every unordered airport pair."""
    a = F.least("origin", "destination")
    b = F.greatest("origin", "destination")
    out = (
        fact.where(F.col("origin") != F.col("destination"))
        .groupBy(a.alias("airport_a"), b.alias("airport_b"))
        .agg(
            F.count_if(F.col("origin") == F.least("origin", "destination")).alias("a_to_b"),
            F.count_if(F.col("origin") == F.greatest("origin", "destination")).alias("b_to_a"),
        )
    )
    return out.withColumn("imbalance", F.col("a_to_b") - F.col("b_to_a"))


def route_lifecycle(fact: DataFrame) -> DataFrame:
    """First and last month each directed route was flown and its active months."""
    monthly = (
        fact.where(F.col("month").isNotNull())
        .groupBy("origin", "destination", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return monthly.groupBy("origin", "destination").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("active_months"),
        F.sum("n").alias("flights"),
    )


def route_counts(fact: DataFrame) -> DataFrame:
    """Flights per directed route."""
    return fact.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"))


def heavy_routes(counts: DataFrame, total: int, share: float = 0.001) -> DataFrame:
    """Routes carrying at least ``share`` of ``total`` flights, with their counts.

    The route counts are exact (a bounded aggregate: one row per route), so
    every reported count has no error and no light route is reported.
    """
    return counts.where(F.col("flights") >= F.lit(share * total)).select(
        "origin", "destination", F.col("flights").alias("flights_est")
    )


def distance_quantiles_by_type(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile distance per aircraft type.

    Greenwald-Khanna summaries merge map-side; the rank error is at most
    ``flights / accuracy`` per type.
    """
    q = F.percentile_approx(F.col("distance").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("distance").isNotNull())
        .groupBy("typecode")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("typecode", "flights", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km"), F.col("q")[2].alias("p99_km"))
    )


def airport_positions(rows: DataFrame) -> DataFrame:
    """Each airport's position as the median of positions reported there.

    ``rows`` are fact rows carrying the four raw coordinate texts.  An
    observation is used only when both of its values read as finite numbers.
    """
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.col("latitude_1").alias("lat"), F.col("longitude_1").alias("lon")),
        F.struct(F.col("destination").alias("airport"), F.col("latitude_2").alias("lat"), F.col("longitude_2").alias("lon")),
    )
    obs = rows.select(F.explode(ends).alias("e")).select(
        F.col("e.airport").alias("airport"),
        F.col("e.lat").try_cast("double").alias("lat"),
        F.col("e.lon").try_cast("double").alias("lon"),
    )
    finite = F.lit(True)
    for c in ("lat", "lon"):
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    axes = F.array(
        F.struct(F.lit("latitude").alias("axis"), F.col("lat").alias("v")),
        F.struct(F.lit("longitude").alias("axis"), F.col("lon").alias("v")),
    )
    values = obs.where(finite).select("airport", F.inline(axes))
    med = exact_median(values, ["airport", "axis"], "v", "m")
    return med.groupBy("airport").agg(
        F.first("n").alias("observations"),
        F.max(F.when(F.col("axis") == "latitude", F.col("m"))).alias("latitude"),
        F.max(F.when(F.col("axis") == "longitude", F.col("m"))).alias("longitude"),
    )


def _cur(keep: tuple[str, ...] = ()) -> str:
    return fact_rows_sql(f"({LATEST_DELIVERY_ROWS_SQL}) latest", keep)


def _movements_sql(period: str) -> str:
    return f"""
cur AS ({_cur()}),
e AS (SELECT origin AS airport, {period}, 1 AS dep, 0 AS arr FROM cur WHERE {period} IS NOT NULL
      UNION ALL SELECT destination, {period}, 0, 1 FROM cur WHERE {period} IS NOT NULL)
"""


# Reference SQL (DuckDB) for the reports above, used by the tests.
AIRPORT_DAILY_MOVEMENTS_SQL = f"""
WITH {_movements_sql("day")}
SELECT airport, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
  count(*) AS movements
FROM e GROUP BY ALL
"""
AIRPORT_MONTHLY_RANK_SQL = f"""
WITH {_movements_sql("month")},
g AS (SELECT airport, month, count(*) AS movements FROM e GROUP BY ALL),
f AS (SELECT month, count(*) AS n FROM cur WHERE month IS NOT NULL GROUP BY 1)
SELECT airport, g.month, movements,
  CAST(rank() OVER (PARTITION BY g.month ORDER BY movements DESC) AS INTEGER) AS rank,
  movements / (2 * n) AS share
FROM g JOIN f ON f.month = g.month
"""
AIRPORT_DEGREE_MONTHLY_SQL = f"""
WITH cur AS ({_cur()}),
c AS (SELECT DISTINCT month, origin, destination FROM cur WHERE month IS NOT NULL),
l AS (SELECT origin AS airport, month, CASE WHEN destination <> origin THEN destination END AS partner,
        true AS is_out FROM c
      UNION ALL SELECT destination, month, CASE WHEN origin <> destination THEN origin END, false FROM c)
SELECT airport, month, count(DISTINCT partner) FILTER (WHERE is_out) AS destinations,
  count(DISTINCT partner) FILTER (WHERE NOT is_out) AS origins, count(DISTINCT partner) AS partners
FROM l GROUP BY ALL
"""
TOP_ROUTES_PER_MONTH_SQL = f"""
WITH cur AS ({_cur()}),
g AS (SELECT month, origin, destination, count(*) AS flights FROM cur WHERE month IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY flights DESC, origin, destination) AS rk FROM g)
SELECT month, origin, destination, flights, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10
"""
ROUTE_DISTANCE_STATS_SQL = f"""
WITH cur AS ({_cur()})
SELECT origin, destination, count(*) AS flights, min(CAST(distance AS DOUBLE)) AS min_km,
  avg(CAST(distance AS DOUBLE)) AS avg_km, max(CAST(distance AS DOUBLE)) AS max_km,
  max(CAST(distance AS DOUBLE)) - min(CAST(distance AS DOUBLE)) AS spread_km
FROM cur WHERE distance IS NOT NULL GROUP BY ALL
"""
HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH cur AS ({_cur(("firstseen",))}),
h AS (SELECT origin, CAST(hour(TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z')) AS INTEGER) AS hour FROM cur),
g AS (SELECT origin, hour, count(*) AS departures FROM h WHERE hour IS NOT NULL GROUP BY ALL)
SELECT origin, hour, departures, departures / sum(departures) OVER (PARTITION BY origin) AS share FROM g
"""
AIRPORT_PAIR_BALANCE_SQL = f"""
WITH cur AS ({_cur()}),
g AS (SELECT least(origin, destination) AS airport_a, greatest(origin, destination) AS airport_b,
        count(*) FILTER (WHERE origin < destination) AS a_to_b,
        count(*) FILTER (WHERE origin > destination) AS b_to_a
      FROM cur WHERE origin <> destination GROUP BY ALL)
SELECT *, a_to_b - b_to_a AS imbalance FROM g
"""
ROUTE_LIFECYCLE_SQL = f"""
WITH cur AS ({_cur()})
SELECT origin, destination, min(month) AS first_month, max(month) AS last_month,
  CAST(count(DISTINCT month) AS INTEGER) AS active_months, count(*) AS flights
FROM cur WHERE month IS NOT NULL GROUP BY ALL
"""
ROUTE_HEAVY_HITTERS_SQL = f"""
WITH cur AS ({_cur()})
SELECT origin, destination, count(*) AS flights_est FROM cur GROUP BY ALL
HAVING count(*) >= 0.001 * (SELECT count(*) FROM cur)
"""
AIRPORT_POSITIONS_SQL = f"""
WITH cur AS ({_cur(("latitude_1", "longitude_1", "latitude_2", "longitude_2"))}),
o AS (SELECT origin AS airport, TRY_CAST(latitude_1 AS DOUBLE) AS lat, TRY_CAST(longitude_1 AS DOUBLE) AS lon FROM cur
      UNION ALL SELECT destination, TRY_CAST(latitude_2 AS DOUBLE), TRY_CAST(longitude_2 AS DOUBLE) FROM cur)
SELECT airport, count(*) AS observations, median(lat) AS latitude, median(lon) AS longitude
FROM o WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1
"""
