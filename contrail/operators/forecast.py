"""Forecast of each airport's daily departures.

The departures of a day are explained by counts that were known before the
forecast began: the airport's daily means over several spans and its mean on
the same weekday.  A regression learns their weights from earlier periods of
the same length, for which the outcome is known.  Flights are read once, for
the daily counts; everything else works on one row per airport and day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.storage import stored

HORIZON_DAYS = 28
# Earlier periods that the weights are learned from.
TRAINING_PERIODS = 6
# Days before a period over which an airport's departures are averaged.
SPANS = (28, 91, 364)
WEEKDAY_SPAN = 182


def _known_before(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per period, airport seen before it and day of the period, with the means known by then."""
    age = F.date_diff("start", "day")
    past = counts.join(F.broadcast(periods), counts["day"] < periods["start"])
    means = [(F.coalesce(F.sum(F.when(age <= span, F.col("departures"))), F.lit(0)) / span).alias(f"mean_{span}") for span in SPANS]
    weekday = [
        (F.coalesce(F.sum(F.when((age <= WEEKDAY_SPAN) & (F.dayofweek("day") == d), F.col("departures"))), F.lit(0)) * 7 / WEEKDAY_SPAN)
        for d in range(1, 8)
    ]
    known = past.groupBy("start", "origin").agg(*means, F.array(*weekday).alias("weekdays"))
    dates = F.explode(F.sequence(F.col("start"), F.date_add("start", HORIZON_DAYS - 1)))
    rows = known.withColumn("day", dates)
    return rows.withColumn("same_weekday", F.get("weekdays", F.dayofweek("day") - 1)).drop("weekdays")


def daily_departures_forecast(flights: DataFrame) -> DataFrame:
    """``origin, day, actual, forecast`` for the last four weeks of ``flights`` (origin, day).

    Forecasts are learned from the flights before those weeks only.  An airport
    without a departure before them has no row.  Where the table is too short
    to learn from, the mean of the last four weeks is the forecast.
    """
    spark = flights.sparkSession
    dated = flights.where("day IS NOT NULL AND origin IS NOT NULL")
    counts = stored(dated.groupBy("origin", "day").agg(F.count(F.lit(1)).alias("departures")), "daily-departures")
    first, last = counts.agg(F.min("day"), F.max("day")).head()
    if last is None:
        return spark.createDataFrame([], "origin string, day date, actual long, forecast double")
    starts = [last - timedelta(days=HORIZON_DAYS * (i + 1) - 1) for i in range(TRAINING_PERIODS + 1)]
    periods = spark.createDataFrame([(start,) for start in starts if start > first] or [(starts[0],)], "start date")
    names = [*(f"mean_{span}" for span in SPANS), "same_weekday"]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(_known_before(counts, periods))
    table = table.join(counts, ["origin", "day"], "left").withColumn("actual", F.coalesce("departures", F.lit(0)))
    wanted, earlier = table.where(F.col("start") == F.lit(starts[0])), table.where(F.col("start") < F.lit(starts[0]))
    if earlier.isEmpty():
        forecast = wanted.withColumn("forecast", F.col(f"mean_{SPANS[0]}"))
    else:
        learner = LinearRegression(labelCol="actual", predictionCol="forecast", fitIntercept=False, regParam=1e-6, solver="normal")
        forecast = learner.fit(earlier.select("features", "actual")).transform(wanted)
    return forecast.select("origin", "day", "actual", F.greatest("forecast", F.lit(0.0)).alias("forecast"))
