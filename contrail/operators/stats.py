"""Exact order statistics that scale with skewed groups.

An exact median over a group normally needs the whole group in one task.
Here values are first counted per (group, value) with map-side combining, so
a group that holds a third of all rows shrinks to its number of distinct
values (bounded by the precision of the data), and only those counted values
are ordered within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median", mean: str | None = None
) -> DataFrame:
    """Per group of ``keys``: the count of non-NULL ``value`` rows and their median.

    The median of an even count is the mean of the two middle values.
    Returns ``keys``, ``n`` and ``out``, plus the mean as ``mean`` when that
    name is given (computed from the same per-value counts).
    """
    keys = list(keys)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(
        *keys,
        value,
        F.sum("_c").over(group).alias("_n"),
        F.sum("_c").over(running).alias("_upto"),
        F.sum(F.col(value) * F.col("_c")).over(group).alias("_total"),
        "_c",
    )
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_c")

    def covers(rank):
        return (before < rank) & (rank <= F.col("_upto"))

    picked = ranked.where(covers(low) | covers(high))
    aggs = [
        F.first("_n").alias("n"),
        (
            (F.max(F.when(covers(low), F.col(value))) + F.max(F.when(covers(high), F.col(value)))) / 2.0
        ).alias(out),
    ]
    if mean:
        aggs.append((F.first("_total") / F.first("_n")).alias(mean))
    return picked.groupBy(*keys).agg(*aggs)
