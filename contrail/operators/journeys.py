"""Journeys over the flights actually flown, in the order of their times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import utc_epoch_seconds
from contrail.operators.joins import bounded_broadcast
from contrail.sources.storage import stored

_DAY = 86_400


def timed_legs(raw: DataFrame) -> DataFrame:
    """``origin, destination, left, landed`` of rows with both airports that land after they leave, in epoch seconds."""
    legs = raw.select(
        "origin", "destination", utc_epoch_seconds("firstseen").alias("left"), utc_epoch_seconds("lastseen").alias("landed")
    )
    return legs.where("origin IS NOT NULL AND destination IS NOT NULL AND landed > left")


def earliest_arrivals(raw: DataFrame, source: str | None = None, start: datetime | None = None) -> DataFrame:
    """``airport, reached_at, hours``: when travellers from ``source`` can first be at every airport.

    They are at the source at ``start``, a time with its zone, and take any flight
    that leaves an airport at or after the moment they reached it.  The source
    defaults to the airport that most flights leave (ties: the smallest code),
    the start to midnight UTC before the first flight.  Airports that cannot be
    reached have no row; without flights and source there are none.

    Each round lets the airports reached earlier than before send on travellers
    and keeps the first arrival at each destination, so that a hub's flights are
    combined before they are shuffled.  It ends when no arrival improves, after
    at most as many rounds as the longest best journey has flights.
    """
    legs = stored(timed_legs(raw), "legs")
    if source is None:
        top = legs.groupBy("origin").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "origin").first()
        source = top and top["origin"]
    if start is None:
        first = legs.agg(F.min("left")).first()[0]
        begin = None if first is None else first - first % _DAY
    else:
        begin = int(start.timestamp())
    known = [] if source is None or begin is None else [(source, begin)]
    reached = frontier = raw.sparkSession.createDataFrame(known, "airport string, at long")
    while not frontier.isEmpty():
        ahead = legs.join(bounded_broadcast(frontier), F.col("origin") == F.col("airport")).where("left >= at")
        arrivals = ahead.groupBy(F.col("destination").alias("airport")).agg(F.min("landed").alias("at"))
        before = reached.withColumnRenamed("at", "before")
        frontier = arrivals.join(before, "airport", "left").where("before IS NULL OR at < before").select("airport", "at").checkpoint()
        reached = reached.union(frontier).groupBy("airport").agg(F.min("at").alias("at")).checkpoint()
    hours = (F.col("at") - F.lit(begin)).cast("double") / 3600
    return reached.select("airport", F.timestamp_seconds("at").alias("reached_at"), hours.alias("hours"))
