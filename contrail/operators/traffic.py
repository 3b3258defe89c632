"""Traffic trends over time: monthly, daily and weekly counts.

Calendars (every month or day between the first and last present) are
generated from a one-row span aggregate with ``sequence``; they grow with the
time span, not with the data.  Gaps are filled by joining the counts onto the
calendar, so "the previous month" is always the previous calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL, fact_rows_sql
from contrail.functions.columns import (
    HAUL_CATEGORIES,
    LONG_HAUL,
    MEDIUM_HAUL,
    SHORT_HAUL,
    flight_fraction,
    minutes_between,
    utc_epoch_seconds,
)


def month_calendar(months: DataFrame, column: str = "month") -> DataFrame:
    """Every first-of-month date from the earliest to the latest in ``months``."""
    span = months.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(column), "lo"
    )


def day_calendar(days: DataFrame, column: str = "day") -> DataFrame:
    """Every date from the earliest to the latest in ``days``, with the earliest as ``lo``."""
    span = days.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(column), "lo"
    )


def _category_counts(fact: DataFrame) -> DataFrame:
    """Flights per month and category, stored once: the calendar and the
    counts both read the stored aggregate instead of scanning flights twice."""
    return (
        fact.where(F.col("month").isNotNull() & F.col("flight_category").isNotNull())
        .groupBy("month", "flight_category")
        .agg(F.count(F.lit(1)).alias("flights"))
        .checkpoint()
    )


def _category_grid(counts: DataFrame) -> DataFrame:
    cats = F.array(*[F.lit(c) for c in HAUL_CATEGORIES])
    grid = month_calendar(counts.select("month")).select("month", F.explode(cats).alias("flight_category"))
    return grid.join(counts, ["month", "flight_category"], "left").select(
        "month", "flight_category", F.coalesce("flights", F.lit(0)).alias("flights")
    )


def monthly_traffic_trend(fact: DataFrame) -> DataFrame:
    """Flights per calendar month and haul category with the monthly change."""
    grid = _category_grid(_category_counts(fact))
    prev = F.lag("flights").over(Window.partitionBy("flight_category").orderBy("month"))
    out = grid.select("month", "flight_category", "flights", prev.alias("prev_flights"))
    change = F.col("flights") - F.col("prev_flights")
    return out.select(
        "*", change.alias("change"), flight_fraction(change, "prev_flights").alias("change_ratio")
    )


def year_over_year_monthly(fact: DataFrame) -> DataFrame:
    """Each month's flights per category against the same month a year before.

    The year-before count is 0 when that month lies within the span of months
    present but had no flights, and NULL when it lies before the span.
    """
    grid = _category_grid(_category_counts(fact))
    year_before = F.lag("flights", 12).over(Window.partitionBy("flight_category").orderBy("month"))
    out = grid.select("month", "flight_category", "flights", year_before.alias("flights_year_before"))
    ratio = flight_fraction("flights", "flights_year_before") - F.lit(1.0)
    return out.where(F.col("flights") > 0).select("*", ratio.alias("yoy_ratio"))


def daily_flight_counts(fact: DataFrame) -> DataFrame:
    """Flights and flown kilometres per UTC day and haul category."""
    return (
        fact.where(F.col("day").isNotNull())
        .groupBy("day", "flight_category")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum(F.col("distance").cast("double")), F.lit(0.0)).alias("total_km"),
        )
    )


def rolling_7day_flights(fact: DataFrame) -> DataFrame:
    """Daily flights with a trailing seven-day mean, over every calendar day.

    Each day's count is spread to the seven days whose window contains it and
    summed there, so the moving sum is an ordinary distributed aggregate.
    """
    counts = (
        fact.where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("flights")).checkpoint()
    )
    spread = (
        counts.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "flights")
        .groupBy("day")
        .agg(F.sum("flights").alias("sum_7d"))
    )
    cal = day_calendar(counts.select("day"))
    days_in_window = F.least(F.lit(7), F.datediff("day", "lo") + 1)
    return (
        cal.join(counts, "day", "left")
        .join(spread, "day", "left")
        .select(
            "day",
            F.coalesce("flights", F.lit(0)).alias("flights"),
            (F.coalesce("sum_7d", F.lit(0)).cast("double") / days_in_window).alias("avg_7d"),
        )
    )


def busiest_day_per_month(fact: DataFrame) -> DataFrame:
    """The day with the most flights in each month (earliest on ties) and the
    month's mean flights per calendar day."""
    counts = (
        fact.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("flights"))
        .withColumn("month", F.trunc("day", "month"))
    )
    best = F.min(F.struct((-F.col("flights")).alias("neg"), F.col("day").alias("day")))
    per_month = counts.groupBy("month").agg(best.alias("best"), F.sum("flights").alias("total"))
    return per_month.select(
        "month",
        F.col("best.day").alias("busiest_day"),
        (-F.col("best.neg")).alias("flights"),
        (F.col("total").cast("double") / F.dayofmonth(F.last_day("month"))).alias("mean_daily"),
    )


def category_pivot_monthly(fact: DataFrame) -> DataFrame:
    """One row per month (NULL included) with each category's flights side by side."""
    cat = F.col("flight_category")
    return fact.groupBy("month").agg(
        F.count_if(cat == SHORT_HAUL).alias("short_haul"),
        F.count_if(cat == MEDIUM_HAUL).alias("medium_haul"),
        F.count_if(cat == LONG_HAUL).alias("long_haul"),
        F.count_if(cat.isNull()).alias("uncategorized"),
        F.count(F.lit(1)).alias("total"),
    )


def traffic_cube(fact: DataFrame) -> DataFrame:
    """Flight counts by month, category and airline with every rollup level.

    Level 0 groups all three columns, level 1 month and category, level 2
    month only and level 3 is the grand total.
    """
    out = fact.rollup("month", "flight_category", "callsign_airline").agg(
        F.count(F.lit(1)).alias("flights"), F.grouping_id().alias("gid")
    )
    level = F.bit_count("gid").cast("int")
    return out.select("month", "flight_category", "callsign_airline", level.alias("level"), "flights")


def flights_per_weekday(fact: DataFrame) -> DataFrame:
    """Mean flights per weekday (1 Monday .. 7 Sunday) in each month."""
    weekday = ((F.dayofweek("day") + 5) % 7 + 1).cast("int")
    counts = (
        fact.where(F.col("day").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), weekday.alias("weekday"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .checkpoint()
    )
    months = counts.select("month").distinct()
    days = (
        months.select("month", F.explode(F.sequence("month", F.last_day("month"))).alias("d"))
        .groupBy("month", ((F.dayofweek("d") + 5) % 7 + 1).cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).cast("int").alias("days"))
    )
    return days.join(counts, ["month", "weekday"], "left").select(
        "month",
        "weekday",
        F.coalesce("flights", F.lit(0)).alias("flights"),
        "days",
        (F.coalesce("flights", F.lit(0)).cast("double") / F.col("days")).alias("avg_per_day"),
    )


def flight_duration_stats(rows: DataFrame) -> DataFrame:
    """Airborne-minute statistics per month and haul category.

    ``rows`` are fact rows carrying the raw ``firstseen`` and ``lastseen``.
    """
    minutes = minutes_between(utc_epoch_seconds("firstseen"), utc_epoch_seconds("lastseen"))
    return (
        rows.select("month", "flight_category", minutes.alias("m"))
        .where(F.col("m").isNotNull() & F.col("month").isNotNull() & F.col("flight_category").isNotNull())
        .groupBy("month", "flight_category")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("m").alias("avg_minutes"),
            F.min("m").alias("min_minutes"),
            F.max("m").alias("max_minutes"),
        )
    )


def _cur(keep: tuple[str, ...] = ()) -> str:
    return fact_rows_sql(f"({LATEST_DELIVERY_ROWS_SQL}) latest", keep)


_CATEGORY_GRID_SQL = f"""
cur AS ({_cur()}),
c AS (SELECT month, flight_category, count(*) AS flights FROM cur
      WHERE month IS NOT NULL AND flight_category IS NOT NULL GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
grid AS (SELECT cal.month, cat.flight_category, coalesce(c.flights, 0) AS flights
         FROM cal JOIN (VALUES ('short-haul'), ('medium-haul'), ('long-haul')) cat(flight_category) ON true
         LEFT JOIN c ON c.month = cal.month AND c.flight_category = cat.flight_category)
"""
# Reference SQL (DuckDB) for the reports above, used by the tests.
MONTHLY_TRAFFIC_TREND_SQL = f"""
WITH {_CATEGORY_GRID_SQL},
w AS (SELECT *, lag(flights) OVER (PARTITION BY flight_category ORDER BY month) AS prev_flights FROM grid)
SELECT month, flight_category, CAST(flights AS BIGINT) AS flights, CAST(prev_flights AS BIGINT) AS prev_flights,
  CAST(flights - prev_flights AS BIGINT) AS change,
  CASE WHEN prev_flights <> 0 THEN (flights - prev_flights) / prev_flights END AS change_ratio
FROM w
"""
YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH {_CATEGORY_GRID_SQL},
w AS (SELECT *, lag(flights, 12) OVER (PARTITION BY flight_category ORDER BY month) AS fyb FROM grid)
SELECT month, flight_category, CAST(flights AS BIGINT) AS flights, CAST(fyb AS BIGINT) AS flights_year_before,
  CASE WHEN fyb <> 0 THEN flights / fyb - 1 END AS yoy_ratio
FROM w WHERE flights > 0
"""
DAILY_FLIGHT_COUNTS_SQL = f"""
WITH cur AS ({_cur()})
SELECT day, flight_category, count(*) AS flights, coalesce(sum(CAST(distance AS DOUBLE)), 0) AS total_km
FROM cur WHERE day IS NOT NULL GROUP BY ALL
"""
ROLLING_7DAY_FLIGHTS_SQL = f"""
WITH cur AS ({_cur()}),
c AS (SELECT day, count(*) AS flights FROM cur WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
g AS (SELECT cal.day, coalesce(c.flights, 0) AS flights FROM cal LEFT JOIN c ON c.day = cal.day)
SELECT day, CAST(flights AS BIGINT) AS flights,
  avg(flights) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM g
"""
BUSIEST_DAY_PER_MONTH_SQL = f"""
WITH cur AS ({_cur()}),
c AS (SELECT day, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS flights
      FROM cur WHERE day IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY flights DESC, day) AS rn,
        sum(flights) OVER (PARTITION BY month) AS total FROM c)
SELECT month, day AS busiest_day, flights, total / dayofmonth(last_day(month)) AS mean_daily
FROM r WHERE rn = 1
"""
CATEGORY_PIVOT_MONTHLY_SQL = f"""
WITH cur AS ({_cur()})
SELECT month,
  count(*) FILTER (WHERE flight_category = 'short-haul') AS short_haul,
  count(*) FILTER (WHERE flight_category = 'medium-haul') AS medium_haul,
  count(*) FILTER (WHERE flight_category = 'long-haul') AS long_haul,
  count(*) FILTER (WHERE flight_category IS NULL) AS uncategorized,
  count(*) AS total
FROM cur GROUP BY month
"""
TRAFFIC_CUBE_SQL = f"""
WITH cur AS ({_cur()})
SELECT month, flight_category, callsign_airline,
  CAST(bit_count(CAST(grouping(month, flight_category, callsign_airline) AS INTEGER)) AS INTEGER) AS level,
  count(*) AS flights
FROM cur GROUP BY ROLLUP (month, flight_category, callsign_airline)
"""
FLIGHTS_PER_WEEKDAY_SQL = f"""
WITH cur AS ({_cur()}),
c AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, isodow(day) AS weekday, count(*) AS flights
      FROM cur WHERE day IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT month FROM c),
d AS (SELECT month, isodow(dd) AS weekday, count(*) AS days FROM (
        SELECT month, CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS dd FROM m)
      GROUP BY ALL)
SELECT d.month, CAST(d.weekday AS INTEGER) AS weekday, CAST(coalesce(c.flights, 0) AS BIGINT) AS flights,
  CAST(d.days AS INTEGER) AS days, coalesce(c.flights, 0) / d.days AS avg_per_day
FROM d LEFT JOIN c ON c.month = d.month AND c.weekday = d.weekday
"""
FLIGHT_DURATION_STATS_SQL = f"""
WITH cur AS ({_cur(("firstseen", "lastseen"))}),
m AS (SELECT month, flight_category,
        (epoch(TRY_STRPTIME(lastseen, '%Y-%m-%d %H:%M:%S%z')) - epoch(TRY_STRPTIME(firstseen, '%Y-%m-%d %H:%M:%S%z'))) / 60 AS m FROM cur)
SELECT month, flight_category, count(*) AS flights, avg(m) AS avg_minutes, min(m) AS min_minutes,
  max(m) AS max_minutes
FROM m WHERE m IS NOT NULL AND month IS NOT NULL AND flight_category IS NOT NULL GROUP BY ALL
"""
