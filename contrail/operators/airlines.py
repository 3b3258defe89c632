"""Airline and aircraft-type reports over the current flights.

Flights are aggregated first and the (small) aggregates are joined to the
reference dimensions, so joins never touch individual flight rows.  The
deduplicated dimensions have one row per key, so a join cannot multiply
flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import LONG_HAUL, flight_fraction
from contrail.operators.dimensions import aircraft_types_dim, airline_dim_dedup
from contrail.operators.dimensions import AIRCRAFT_TYPES_DIM_SQL, AIRLINE_DIM_DEDUP_SQL
from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL, fact_rows_sql
from contrail.operators.joins import bounded_broadcast


def _airline_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("month").isNotNull() & (F.col("callsign_airline") != ""))


def flights_by_airline(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Monthly flights per airline prefix (empty prefix included), named from
    the deduplicated airline reference where the prefix is known."""
    counts = (
        fact.where(F.col("month").isNotNull())
        .groupBy("month", "callsign_airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    dim = airline_dim_dedup(airlines).select(
        F.col("airline_icao_code").alias("callsign_airline"), "airline_name", "country"
    )
    return counts.join(bounded_broadcast(dim), "callsign_airline", "left").select(
        "month", "callsign_airline", "airline_name", "country", "flights"
    )


def flights_by_aircraft_type(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Monthly flights and long-haul flights per aircraft type, with maker,
    engine type and wake category of the deduplicated type reference."""
    counts = (
        fact.where(F.col("month").isNotNull())
        .groupBy("month", "typecode")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("flight_category") == LONG_HAUL).alias("long_haul_flights"),
        )
    )
    dim = aircraft_types_dim(types).select(
        F.col("Designator").alias("typecode"), "ManufacturerCode", "EngineType", "WTC"
    )
    return counts.join(bounded_broadcast(dim), "typecode", "left").select(
        "month", "typecode", "ManufacturerCode", "EngineType", "WTC", "flights", "long_haul_flights"
    )


def unknown_airline_prefixes(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Callsign prefixes that equal no airline ICAO code (exact comparison)."""
    counts = (
        fact.where(F.col("callsign_airline") != "")
        .groupBy("callsign_airline")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    codes = airlines.select(F.col("airline_icao_code").alias("callsign_airline")).where(
        F.col("callsign_airline").isNotNull()
    ).distinct()
    return counts.join(bounded_broadcast(codes), "callsign_airline", "left_anti")


def unknown_typecodes(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Aircraft type codes that equal no non-NULL Designator (exact comparison)."""
    counts = fact.groupBy("typecode").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    designators = types.select(F.col("Designator").alias("typecode")).where(
        F.col("typecode").isNotNull()
    ).distinct()
    return counts.join(bounded_broadcast(designators), "typecode", "left_anti")


def airline_monthly_share(fact: DataFrame) -> DataFrame:
    """Each airline's share of the month's airline flights and its rank."""
    counts = _airline_rows(fact).groupBy("month", "callsign_airline").agg(
        F.count(F.lit(1)).alias("flights")
    )
    month = Window.partitionBy("month")
    return counts.select(
        "month",
        "callsign_airline",
        "flights",
        flight_fraction("flights", F.sum("flights").over(month)).alias("share"),
        F.rank().over(month.orderBy(F.desc("flights"))).cast("int").alias("rank"),
    )


def airline_haul_mix(fact: DataFrame) -> DataFrame:
    """How each airline's flights divide among the haul categories."""
    counts = (
        fact.where((F.col("callsign_airline") != "") & F.col("flight_category").isNotNull())
        .groupBy("callsign_airline", "flight_category")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy("callsign_airline"))
    return counts.select(
        "callsign_airline", "flight_category", "flights", flight_fraction("flights", total).alias("fraction")
    )


def country_flights_monthly(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Monthly flights per airline country through the deduplicated airlines."""
    counts = (
        fact.where(F.col("month").isNotNull())
        .groupBy("month", "callsign_airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    dim = airline_dim_dedup(airlines).select(
        F.col("airline_icao_code").alias("callsign_airline"), "country"
    )
    return (
        counts.join(bounded_broadcast(dim), "callsign_airline", "left")
        .groupBy("month", "country")
        .agg(F.sum("flights").alias("flights"))
    )


def aircraft_type_fleet_mix(rows: DataFrame) -> DataFrame:
    """Distinct aircraft and flights per airline prefix and aircraft type.

    ``rows`` are fact rows carrying ``icao24``.
    """
    return (
        rows.where(F.col("callsign_airline") != "")
        .groupBy("callsign_airline", "typecode")
        .agg(F.count_distinct("icao24").alias("aircraft"), F.count(F.lit(1)).alias("flights"))
    )


def airline_fleet_size_monthly(rows: DataFrame) -> DataFrame:
    """Exact distinct aircraft per airline prefix and month."""
    return (
        _airline_rows(rows)
        .groupBy("callsign_airline", "month")
        .agg(F.count_distinct("icao24").alias("aircraft"), F.count(F.lit(1)).alias("flights"))
    )


# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
APPROX_RSD = 0.015


def airline_fleet_size_approx(rows: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct aircraft per airline prefix and month.

    A HyperLogLog++ sketch per group, merged map-side: memory per group is
    fixed by ``rsd`` whatever the number of aircraft.
    """
    return (
        _airline_rows(rows)
        .groupBy("callsign_airline", "month")
        .agg(
            F.greatest(F.approx_count_distinct("icao24", rsd), F.lit(1)).alias("aircraft_approx"),
            F.count(F.lit(1)).alias("flights"),
        )
    )


def fleet_changes_monthly(rows: DataFrame) -> DataFrame:
    """Per airline and month: active aircraft, newly joined and last seen.

    Rows are first reduced to distinct (airline, aircraft, month) triples; an
    aircraft's first and last month come from a window over its own few
    months, so no window partition grows with the number of flights.
    """
    triples = _airline_rows(rows).select("callsign_airline", "icao24", "month").distinct()
    span = Window.partitionBy("callsign_airline", "icao24")
    marked = triples.select(
        "callsign_airline",
        "month",
        (F.col("month") == F.min("month").over(span)).alias("is_first"),
        (F.col("month") == F.max("month").over(span)).alias("is_last"),
    )
    return marked.groupBy("callsign_airline", "month").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_if("is_first").alias("joined"),
        F.count_if("is_last").alias("last_seen"),
    )


def airline_route_count_monthly(fact: DataFrame) -> DataFrame:
    """Distinct routes, distinct airports and flights per airline and month."""
    routes = (
        _airline_rows(fact)
        .groupBy("callsign_airline", "month", "origin", "destination")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_route = routes.groupBy("callsign_airline", "month").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("n").alias("flights")
    )
    airports = (
        routes.select("callsign_airline", "month", F.explode(F.array("origin", "destination")).alias("a"))
        .groupBy("callsign_airline", "month")
        .agg(F.count_distinct("a").alias("airports"))
    )
    return per_route.join(airports, ["callsign_airline", "month"]).select(
        "callsign_airline", "month", "routes", "airports", "flights"
    )


def airline_monthly_trend(fact: DataFrame) -> DataFrame:
    """Each airline's monthly flights with the change against its previous
    calendar month (0 when it flew earlier but not then, NULL in its first)."""
    counts = _airline_rows(fact).groupBy("callsign_airline", "month").agg(
        F.count(F.lit(1)).alias("flights")
    )
    w = Window.partitionBy("callsign_airline").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = (
        F.when(prev_month.isNull(), F.lit(None).cast("bigint"))
        .when(prev_month == F.add_months("month", -1), F.lag("flights").over(w))
        .otherwise(F.lit(0).cast("bigint"))
    )
    out = counts.select("callsign_airline", "month", "flights", prev.alias("prev_flights"))
    return out.withColumn("change", F.col("flights") - F.col("prev_flights"))


def airline_slump_recovery(fact: DataFrame) -> DataFrame:
    """Each airline's deepest fall in monthly flights below an earlier peak, and its recovery.

    A series has every month in which any airline flew, from the airline's own
    first month on; the earliest month wins a tie.  ``recovered_month`` is the
    first month after the trough with at least the peak's flights.  An airline
    that never fell has a drop of 0 and NULLs.  Windows and lists hold one entry
    per month.
    """
    counts = _airline_rows(fact).groupBy("callsign_airline", "month").agg(F.count(F.lit(1)).alias("flights")).checkpoint()
    months = counts.select("month").distinct()
    last = months.agg(F.max("month").alias("last")).head()["last"]
    every = F.explode(F.sequence(F.min("month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    series = counts.groupBy("callsign_airline").agg(every.alias("month")).join(F.broadcast(months), "month", "left_semi")
    series = series.join(counts, ["callsign_airline", "month"], "left").fillna(0, ["flights"])

    earlier = Window.partitionBy("callsign_airline").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(F.col("flights"), (-F.unix_date("month")).alias("before"))).over(earlier)
    fallen = series.withColumn("peak", best).withColumn("drop", 1 - F.col("flights") / F.col("peak.flights"))
    trough = F.max(F.when(F.col("drop") > 0, F.struct("drop", (-F.unix_date("month")).alias("before"), "flights", "peak")))
    found = fallen.groupBy("callsign_airline").agg(
        trough.alias("trough"), F.collect_list(F.struct("month", "flights")).alias("series")
    )
    trough_month = F.date_from_unix_date(-F.col("trough.before"))
    regained = F.filter("series", lambda m: (m["month"] > trough_month) & (m["flights"] >= F.col("trough.peak.flights")))
    return found.select(
        "callsign_airline",
        F.date_from_unix_date(-F.col("trough.peak.before")).alias("peak_month"),
        F.col("trough.peak.flights").alias("peak_flights"),
        trough_month.alias("trough_month"),
        F.col("trough.flights").alias("trough_flights"),
        F.coalesce("trough.drop", F.lit(0.0)).alias("drop"),
        F.array_min(F.transform(regained, lambda m: m["month"])).alias("recovered_month"),
    )


def _cur(keep: tuple[str, ...] = ()) -> str:
    return fact_rows_sql(f"({LATEST_DELIVERY_ROWS_SQL}) latest", keep)


# Reference SQL (DuckDB) for the reports above, used by the tests.
FLIGHTS_BY_AIRLINE_SQL = f"""
WITH cur AS ({_cur()}), dim AS ({AIRLINE_DIM_DEDUP_SQL})
SELECT c.month, c.callsign_airline, d.airline_name, d.country, count(*) AS flights
FROM cur c LEFT JOIN dim d ON d.airline_icao_code = c.callsign_airline
WHERE c.month IS NOT NULL GROUP BY ALL
"""
FLIGHTS_BY_AIRCRAFT_TYPE_SQL = f"""
WITH cur AS ({_cur()}), dim AS ({AIRCRAFT_TYPES_DIM_SQL})
SELECT c.month, c.typecode, d.ManufacturerCode, d.EngineType, d.WTC, count(*) AS flights,
  count(*) FILTER (WHERE c.flight_category = 'long-haul') AS long_haul_flights
FROM cur c LEFT JOIN dim d ON d.Designator = c.typecode
WHERE c.month IS NOT NULL GROUP BY ALL
"""
UNKNOWN_AIRLINE_PREFIXES_SQL = f"""
WITH cur AS ({_cur()})
SELECT callsign_airline, count(*) AS flights, min(month) AS first_month, max(month) AS last_month
FROM cur WHERE callsign_airline <> ''
  AND callsign_airline NOT IN (SELECT airline_icao_code FROM airline_lines WHERE airline_icao_code IS NOT NULL)
GROUP BY 1
"""
UNKNOWN_TYPECODES_SQL = f"""
WITH cur AS ({_cur()})
SELECT typecode, count(*) AS flights, min(month) AS first_month, max(month) AS last_month
FROM cur WHERE typecode NOT IN (SELECT Designator FROM type_designators WHERE Designator IS NOT NULL)
GROUP BY 1
"""
AIRLINE_MONTHLY_SHARE_SQL = f"""
WITH cur AS ({_cur()}),
g AS (SELECT month, callsign_airline, count(*) AS flights FROM cur
      WHERE month IS NOT NULL AND callsign_airline <> '' GROUP BY ALL)
SELECT month, callsign_airline, flights, flights / sum(flights) OVER (PARTITION BY month) AS share,
  CAST(rank() OVER (PARTITION BY month ORDER BY flights DESC) AS INTEGER) AS rank
FROM g
"""
AIRLINE_HAUL_MIX_SQL = f"""
WITH cur AS ({_cur()}),
g AS (SELECT callsign_airline, flight_category, count(*) AS flights FROM cur
      WHERE callsign_airline <> '' AND flight_category IS NOT NULL GROUP BY ALL)
SELECT callsign_airline, flight_category, flights,
  flights / sum(flights) OVER (PARTITION BY callsign_airline) AS fraction
FROM g
"""
COUNTRY_FLIGHTS_MONTHLY_SQL = f"""
WITH cur AS ({_cur()}), dim AS ({AIRLINE_DIM_DEDUP_SQL})
SELECT c.month, d.country, count(*) AS flights
FROM cur c LEFT JOIN dim d ON d.airline_icao_code = c.callsign_airline
WHERE c.month IS NOT NULL GROUP BY ALL
"""
AIRCRAFT_TYPE_FLEET_MIX_SQL = f"""
WITH cur AS ({_cur(("icao24",))})
SELECT callsign_airline, typecode, count(DISTINCT icao24) AS aircraft, count(*) AS flights
FROM cur WHERE callsign_airline <> '' GROUP BY ALL
"""
AIRLINE_FLEET_SIZE_MONTHLY_SQL = f"""
WITH cur AS ({_cur(("icao24",))})
SELECT callsign_airline, month, count(DISTINCT icao24) AS aircraft, count(*) AS flights
FROM cur WHERE callsign_airline <> '' AND month IS NOT NULL GROUP BY ALL
"""
FLEET_CHANGES_MONTHLY_SQL = f"""
WITH cur AS ({_cur(("icao24",))}),
t AS (SELECT DISTINCT callsign_airline, icao24, month FROM cur WHERE callsign_airline <> '' AND month IS NOT NULL),
s AS (SELECT callsign_airline, icao24, min(month) AS f, max(month) AS l FROM t GROUP BY ALL)
SELECT t.callsign_airline, t.month, count(*) AS aircraft,
  count(*) FILTER (WHERE t.month = s.f) AS joined, count(*) FILTER (WHERE t.month = s.l) AS last_seen
FROM t JOIN s ON t.callsign_airline = s.callsign_airline AND t.icao24 = s.icao24
GROUP BY ALL
"""
AIRLINE_ROUTE_COUNT_MONTHLY_SQL = f"""
WITH cur AS ({_cur()}),
c AS (SELECT * FROM cur WHERE month IS NOT NULL AND callsign_airline <> ''),
r AS (SELECT callsign_airline, month, count(DISTINCT {{'o': origin, 'd': destination}}) AS routes,
        count(*) AS flights FROM c GROUP BY ALL),
a AS (SELECT callsign_airline, month, count(DISTINCT ap) AS airports FROM (
        SELECT callsign_airline, month, origin AS ap FROM c
        UNION ALL SELECT callsign_airline, month, destination FROM c) GROUP BY ALL)
SELECT r.callsign_airline, r.month, routes, airports, flights
FROM r JOIN a ON r.callsign_airline = a.callsign_airline AND r.month = a.month
"""
AIRLINE_MONTHLY_TREND_SQL = f"""
WITH cur AS ({_cur()}),
g AS (SELECT callsign_airline, month, count(*) AS flights FROM cur
      WHERE month IS NOT NULL AND callsign_airline <> '' GROUP BY ALL),
w AS (SELECT *, lag(month) OVER (PARTITION BY callsign_airline ORDER BY month) AS pm,
        lag(flights) OVER (PARTITION BY callsign_airline ORDER BY month) AS pf FROM g),
p AS (SELECT callsign_airline, month, flights,
        CASE WHEN pm IS NULL THEN NULL WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN pf ELSE 0 END
        AS prev_flights FROM w)
SELECT callsign_airline, month, flights, CAST(prev_flights AS BIGINT) AS prev_flights,
  CAST(flights - prev_flights AS BIGINT) AS change
FROM p
"""
AIRLINE_SLUMP_RECOVERY_SQL = f"""
WITH cur AS ({_cur()}),
g AS (SELECT callsign_airline, month, count(*) AS n FROM cur WHERE month IS NOT NULL AND callsign_airline <> '' GROUP BY ALL),
s AS (SELECT a.callsign_airline, m.month, coalesce(g.n, 0) AS flights
      FROM (SELECT callsign_airline, min(month) AS first FROM g GROUP BY 1) a
      JOIN (SELECT DISTINCT month FROM g) m ON m.month >= a.first
      LEFT JOIN g ON g.callsign_airline = a.callsign_airline AND g.month = m.month),
p AS (SELECT t.callsign_airline, t.month, t.flights, e.month AS peak_month, e.flights AS peak_flights
      FROM s t JOIN s e ON e.callsign_airline = t.callsign_airline AND e.month < t.month
      QUALIFY row_number() OVER (PARTITION BY t.callsign_airline, t.month ORDER BY e.flights DESC, e.month) = 1),
d AS (SELECT *, 1 - flights / peak_flights AS fall FROM p WHERE flights < peak_flights
      QUALIFY row_number() OVER (PARTITION BY callsign_airline ORDER BY 1 - flights / peak_flights DESC, month) = 1)
SELECT a.callsign_airline, d.peak_month, d.peak_flights, d.month AS trough_month, d.flights AS trough_flights,
  CAST(coalesce(d.fall, 0) AS DOUBLE) AS drop,
  (SELECT min(s.month) FROM s WHERE s.callsign_airline = a.callsign_airline AND s.month > d.month
     AND s.flights >= d.peak_flights) AS recovered_month
FROM (SELECT DISTINCT callsign_airline FROM g) a LEFT JOIN d USING (callsign_airline)
"""
