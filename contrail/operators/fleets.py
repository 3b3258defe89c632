"""Distinct aircraft over any period, from small daily summaries.

A day's aircraft are kept as a HyperLogLog sketch.  Sketches of several days
merge into that of the whole period, so an aircraft seen on many days counts
once, and the flights are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import bounded_broadcast

# 2 ** 13 registers: a standard error of about 1 %.
SKETCH_BITS = 13


def daily_fleet_summaries(flights: DataFrame) -> DataFrame:
    """``callsign_airline, day, flights, aircraft, month``: one summary per airline and day.

    ``flights`` are fact rows with their ``icao24``; those without an airline
    prefix or a day are left out.
    """
    return (
        flights.where("callsign_airline != '' AND day IS NOT NULL")
        .groupBy("callsign_airline", "day")
        .agg(F.count(F.lit(1)).alias("flights"), F.hll_sketch_agg("icao24", SKETCH_BITS).alias("aircraft"))
        .withColumn("month", F.trunc("day", "month"))
    )


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """``period_start, period_end`` of every calendar quarter and year that contains a summarised day."""
    days = summaries.select("day").distinct()
    spans = [
        F.struct(F.trunc("day", unit).alias("period_start"), F.date_sub(F.add_months(F.trunc("day", unit), months), 1).alias("period_end"))
        for unit, months in (("quarter", 3), ("year", 12))
    ]
    return days.select(F.inline(F.array(*spans))).distinct()


def fleet_size(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Flights and estimated distinct aircraft per period, both ends included, and airline."""
    days = periods.distinct().withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    return (
        summaries.join(bounded_broadcast(days), "day")
        .groupBy("period_start", "period_end", "callsign_airline")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft_approx"),
        )
    )
