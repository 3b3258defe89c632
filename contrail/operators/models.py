"""Learned estimates over flights: aircraft type, airborne time, anomaly score.

The models are count and order statistics learned with grouped aggregations
over the training rows, and applied with joins, so training and scoring are
ordinary distributed Spark jobs whose cost grows linearly with the flights:

* the type classifier predicts the most frequent training type code of the
  most specific context seen at least ``MIN_CONTEXT_ROWS`` times (callsign,
  then airline and route, then airline and distance band, then airline),
  falling back to the most frequent type code overall;
* the duration model predicts a route's median training airborne time and,
  for routes without enough training flights, a least-squares line in
  distance fitted on all training rows;
* the anomaly score adds up how unusual a flight's route, aircraft type,
  departure hour, speed and duration are against the same statistics.

Rows are split by the aircraft's transponder code: codes ending in the hex
digit ``f`` are held out for evaluation.  The statistic tables that flights
are joined to (one row per context, route or airport hour) are broadcast
when a row count proves them small, so a hub route or a dominant airline
cannot skew the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import utc_epoch_seconds, utc_hour_of
from contrail.operators.joins import bounded_broadcast
from contrail.operators.stats import exact_median

# Width of the distance bands used as classifier context, in km.
DISTANCE_BAND_KM = 250.0
# Training rows a classifier context needs before its most frequent type is used.
MIN_CONTEXT_ROWS = 3
# Training flights a route needs before its own median airborne time is used.
MIN_ROUTE_FLIGHTS = 3
# Speeds outside (0, SPEED_LIMIT_KMH] are impossible for the anomaly score.
SPEED_LIMIT_KMH = 1200.0


def is_held_out(icao24: Column | str = "icao24") -> Column:
    """True for rows kept for evaluation: transponder code ending in ``f``."""
    c = F.col(icao24) if isinstance(icao24, str) else icao24
    return F.lower(c).endswith("f")


def _mode(train: DataFrame, keys: Sequence[str], label: str, name: str, min_rows: int = 1) -> DataFrame:
    """Most frequent ``label`` per ``keys`` (smallest label on ties), for keys
    with at least ``min_rows`` rows."""
    counts = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(label).alias("v")))
    return (
        counts.groupBy(*keys)
        .agg(best.getField("v").alias(name), F.sum("_n").alias("_rows"))
        .where(F.col("_rows") >= min_rows)
        .drop("_rows")
    )


def typecode_features(rows: DataFrame) -> DataFrame:
    """Context columns used by the type classifier."""
    band = F.floor(F.col("distance") / DISTANCE_BAND_KM).cast("int")
    return rows.withColumn("distance_band", band)


TYPE_CONTEXTS: tuple[tuple[str, ...], ...] = (
    ("callsign",),
    ("callsign_airline", "origin", "destination"),
    ("callsign_airline", "distance_band"),
    ("callsign_airline",),
)


def train_typecode_classifier(train: DataFrame) -> tuple[list[DataFrame], str | None]:
    """Per-context most frequent type codes and the overall most frequent one."""
    train = typecode_features(train.where(F.col("typecode").isNotNull()))
    tables = [
        _mode(train, list(keys), "typecode", f"_p{i}", MIN_CONTEXT_ROWS) for i, keys in enumerate(TYPE_CONTEXTS)
    ]
    top = (
        train.groupBy("typecode")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("typecode"))
        .first()
    )
    return tables, (None if top is None else top["typecode"])


def predict_typecode(rows: DataFrame, tables: list[DataFrame], fallback: str | None) -> DataFrame:
    """``rows`` with ``predicted_typecode`` from the most specific known context."""
    scored = typecode_features(rows)
    for keys, table in zip(TYPE_CONTEXTS, tables):
        scored = scored.join(bounded_broadcast(table), list(keys), "left")
    guesses = [F.col(f"_p{i}") for i in range(len(TYPE_CONTEXTS))] + [F.lit(fallback).cast("string")]
    return scored.withColumn("predicted_typecode", F.coalesce(*guesses))


def typecode_classifier(rows: DataFrame) -> DataFrame:
    """Train on rows whose transponder code does not end in ``f``; predict the others.

    ``rows`` are fact rows carrying ``icao24`` and the raw ``firstseen``.
    Returns ``icao24, firstseen, typecode, predicted_typecode`` per test row.
    """
    cols = ["icao24", "firstseen", "typecode", "callsign", "callsign_airline", "origin", "destination", "distance"]
    narrow = rows.select(*cols)
    train = narrow.where(~is_held_out())
    test = narrow.where(is_held_out())
    tables, fallback = train_typecode_classifier(train)
    return predict_typecode(test, tables, fallback).select("icao24", "firstseen", "typecode", "predicted_typecode")


def airborne_minutes() -> Column:
    """Last-seen minus first-seen in minutes; null where either cannot be read."""
    return (utc_epoch_seconds("lastseen") - utc_epoch_seconds("firstseen")).cast("double") / 60.0


def with_airborne_minutes(rows: DataFrame) -> DataFrame:
    """Rows with ``minutes`` airborne, timed rows only."""
    return rows.withColumn("minutes", airborne_minutes()).where(F.col("minutes").isNotNull())


def train_duration_model(train: DataFrame) -> tuple[DataFrame, float, float]:
    """Route medians of airborne minutes and a least-squares line in distance."""
    route = exact_median(train, ["origin", "destination"], "minutes", "route_minutes").where(
        F.col("n") >= MIN_ROUTE_FLIGHTS
    ).drop("n")
    x = F.col("distance").cast("double")
    y = F.col("minutes")
    n, sx, sy, sxx, sxy = train.agg(
        F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(x * x), F.sum(x * y)
    ).first()
    if not n:
        return route, 0.0, 0.0
    var = sxx / n - (sx / n) ** 2
    slope = ((sxy / n) - (sx / n) * (sy / n)) / var if var > 0 else 0.0
    intercept = sy / n - slope * sx / n
    return route, intercept, slope


def predict_minutes(rows: DataFrame, route: DataFrame, intercept: float, slope: float) -> DataFrame:
    """``rows`` with ``predicted_minutes``: the route median, else the line."""
    line = F.lit(intercept) + F.lit(slope) * F.col("distance").cast("double")
    return rows.join(bounded_broadcast(route), ["origin", "destination"], "left").withColumn(
        "predicted_minutes", F.coalesce(F.col("route_minutes"), line)
    )


def flight_duration_model(rows: DataFrame) -> DataFrame:
    """Train on rows whose transponder code does not end in ``f``; predict the others.

    ``rows`` are fact rows with a distance, carrying ``icao24`` and the raw
    first/last-seen texts.  Returns ``icao24, firstseen, distance,
    actual_minutes, predicted_minutes`` per test row.
    """
    timed = with_airborne_minutes(rows.where(F.col("distance").isNotNull())).select(
        "icao24", "firstseen", "origin", "destination", "distance", "minutes"
    )
    train = timed.where(~is_held_out())
    test = timed.where(is_held_out())
    route, intercept, slope = train_duration_model(train)
    return predict_minutes(test, route, intercept, slope).select(
        "icao24", "firstseen", "distance", F.col("minutes").alias("actual_minutes"), "predicted_minutes"
    )


def flight_anomaly_scores(rows: DataFrame) -> DataFrame:
    """An unusualness score per flight, higher for flights worth reviewing.

    Components, each at most a few units: route rarity (``1/route flights``),
    aircraft-type rarity on the route (``1 - share of the route's flights``),
    departure-hour rarity at the origin (``1 - hour share``), an impossible
    implied speed (3 points), and the relative gap between airborne time and
    the route's median airborne time (capped at 3).  A component that cannot
    be told for want of a value counts in full, but for the speed.  ``rows``
    are fact rows, complete or not, carrying ``icao24`` and the raw
    first/last-seen texts; every row gets a score.
    """
    timed = rows.withColumns(
        {"minutes": airborne_minutes(), "hour": utc_hour_of(utc_epoch_seconds("firstseen"))}
    ).select("icao24", "callsign", "firstseen", "origin", "destination", "typecode", "distance", "minutes", "hour")
    route = timed.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("route_flights"))
    route_type = timed.groupBy("origin", "destination", "typecode").agg(F.count(F.lit(1)).alias("type_flights"))
    origin_hour = timed.groupBy("origin", "hour").agg(F.count(F.lit(1)).alias("hour_flights"))
    origin_all = timed.groupBy("origin").agg(F.count(F.lit(1)).alias("origin_flights"))
    median = exact_median(timed.where("minutes IS NOT NULL"), ["origin", "destination"], "minutes", "route_minutes").drop("n")
    scored = (
        timed.join(bounded_broadcast(route), ["origin", "destination"], "left")
        .join(bounded_broadcast(route_type), ["origin", "destination", "typecode"], "left")
        .join(bounded_broadcast(origin_hour), ["origin", "hour"], "left")
        .join(bounded_broadcast(origin_all), "origin", "left")
        .join(bounded_broadcast(median), ["origin", "destination"], "left")
    )
    hours = F.col("minutes") / 60.0
    speed = F.when(hours > 0, F.col("distance").cast("double") / hours)
    type_share = F.col("type_flights") / F.col("route_flights")
    hour_share = F.col("hour_flights") / F.col("origin_flights")
    gap = F.when(
        F.col("route_minutes") > 0, F.abs(F.col("minutes") - F.col("route_minutes")) / F.col("route_minutes")
    )
    impossible = F.when(hours <= 0, F.lit(True)).otherwise(F.coalesce(speed > SPEED_LIMIT_KMH, F.lit(False)))
    score = (
        F.coalesce(F.lit(1.0) / F.col("route_flights"), F.lit(1.0))
        + F.coalesce(F.lit(1.0) - type_share, F.lit(1.0))
        + F.coalesce(F.lit(1.0) - hour_share, F.lit(1.0))
        + F.when(impossible, F.lit(3.0)).otherwise(F.lit(0.0))
        + F.when(F.col("minutes").isNull(), F.lit(3.0)).otherwise(F.least(F.coalesce(gap, F.lit(0.0)), F.lit(3.0)))
    )
    return scored.select(
        "icao24",
        "callsign",
        "firstseen",
        "origin",
        "destination",
        "typecode",
        "distance",
        F.col("minutes").alias("airborne_minutes"),
        speed.alias("speed_kmh"),
        "route_flights",
        type_share.alias("type_share_on_route"),
        hour_share.alias("hour_share"),
        gap.alias("duration_gap"),
        score.alias("score"),
    )
