"""Fact-table maintenance: month reloads, delivery merges and validated loads.

Rewrites use dynamic partition overwrite, so only the month partitions a run
touches are replaced.  When a rewrite reads the table it replaces, the new
content is first checkpointed to the shared folder, which cuts the lineage
back to the files being overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from contrail.functions.columns import LONG_HAUL, utc_date_of
from contrail.operators import manifests, quality
from contrail.operators.flights import derive_fact, fact_rows_sql
from contrail.operators.joins import bounded_broadcast
from contrail.plans.loads import FACT_TABLE, read_fact_table, table_path
from contrail.sources import storage
from contrail.sources.schemas import FACT_COLUMNS, FACT_SCHEMA

QUARANTINE_TABLE = "airtraffic_quarantine"
PROFILE_TABLE = "raw_file_profile"
URL_LIST = "dataset_urls"
FIGURES_TABLE = "monthly_figures"
FIGURES_SCHEMA = "refreshed date, month date, flights long, long_haul_flights long"
DELIVERY_LEDGER = "_deliveries"
LEDGER_SCHEMA = StructType(
    [StructField("file_name", StringType(), True), StructField("ingested_at", TimestampType(), True)]
)


def _stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows where there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def reload_months(raw: DataFrame, fact_path: str, months: Iterable | None = None) -> None:
    """Replace whole month partitions with the rows derived from ``raw``.

    ``months`` defaults to every month value the input derives (NULL
    included).  Partitions of other months are untouched and a rerun leaves
    the same table.  A month in ``months`` for which the input derives no row
    is left without rows.
    """
    fact = derive_fact(raw)
    if months is not None:
        wanted = list(months)
        fact = fact.where(_in_months(wanted))
    storage.overwrite_partitions(fact, fact_path, "month")
    if months is not None:
        _clear_months(raw.sparkSession, fact_path, set(wanted) - _months(fact))


def _months(rows: DataFrame) -> set:
    """The distinct months of ``rows``, a few hundred at most."""
    return {row.month for row in rows.select("month").distinct().collect()}


def _in_months(months: Iterable) -> Column:
    """Whether a row's month is one of ``months``, which may include NULL; never NULL itself."""
    named = [month for month in months if month is not None]
    return F.when(F.col("month").isNull(), F.lit(None in months)).otherwise(F.col("month").isin(named))


def _clear_months(spark: SparkSession, fact_path: str, months: set) -> None:
    stale = months & _months(read_fact_table(spark, fact_path))
    storage.clear_partitions(spark, fact_path, "month", stale)


def merge_latest_deliveries(spark: SparkSession, landed: DataFrame, fact_path: str) -> set:
    """Merge landed deliveries so each file keeps only its newest delivery.

    A delivery replaces the file's rows when its ``ingested_at`` is newer than
    any delivery of the file merged before (kept in a small ledger next to
    the table); older or already merged deliveries change nothing.  Merging
    deliveries one at a time in any order ends in the same table as merging
    them all at once.  Only months that hold rows of a replaced delivery are
    rewritten; other months get the new rows appended.  Returns the months
    whose rows changed.
    """
    ledger_path = fact_path.rstrip("/") + DELIVERY_LEDGER
    ledger = _stored_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    incoming = landed.groupBy("file_name").agg(F.max("ingested_at").alias("ingested_at"))
    known = ledger.groupBy("file_name").agg(F.max("ingested_at").alias("known_at"))
    winners = (
        incoming.join(known, "file_name", "left")
        .where(F.col("known_at").isNull() | (F.col("ingested_at") > F.col("known_at")))
        .select("file_name", "ingested_at")
        .checkpoint()
    )
    winners_b = bounded_broadcast(winners, stored=True)
    won = landed.join(winners_b, ["file_name", "ingested_at"], "left_semi")
    new_rows = derive_fact(won)
    new_months = _months(derive_fact(won, with_distance=False))
    existing = _stored_or_empty(spark, fact_path, FACT_SCHEMA).select(*FACT_COLUMNS)
    # The range of names lets the scan skip stored files that hold none of them.
    low, high = winners.agg(F.min("file_name"), F.max("file_name")).first()
    named = existing.where(F.col("file_name").between(F.lit(low), F.lit(high)))
    replaced = _months(named.join(winners_b.select("file_name"), "file_name", "left_semi"))
    if replaced:
        kept = existing.where(_in_months(replaced)).join(winners_b.select("file_name"), "file_name", "left_anti")
        rebuilt = storage.stored(kept.unionByName(new_rows.where(_in_months(replaced))), "rebuilt")
        storage.overwrite_partitions(rebuilt, fact_path, "month")
        storage.clear_partitions(spark, fact_path, "month", replaced - _months(rebuilt))
    if new_months - replaced or not replaced:
        storage.sink_append_partitioned(new_rows.where(~_in_months(replaced)), fact_path, "month")
    winners.coalesce(1).write.mode("append").parquet(ledger_path)
    return replaced | new_months


def refresh_month_end(spark: SparkSession, landed: DataFrame, closes: date, fact_path: str, figures_path: str) -> None:
    """Merge the deliveries that landed in one UTC month and append the figures of the flight months this changed.

    Only rows that landed in the month are read, and only the changed months are
    counted again.  A month that lost all its flights gets zeros.
    """
    ends = date(closes.year + closes.month // 12, closes.month % 12 + 1, 1)
    since, until = (F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86_400)) for day in (closes, ends))
    months = merge_latest_deliveries(spark, landed.where((F.col("ingested_at") >= since) & (F.col("ingested_at") < until)), fact_path)
    changed = [(month,) for month in months if month is not None]
    if changed:
        fact = read_fact_table(spark, fact_path).where(F.col("month").isin([month for (month,) in changed]))
        counts = fact.groupBy("month").agg(
            F.count(F.lit(1)).alias("flights"), F.count_if(F.col("flight_category") == LONG_HAUL).alias("long_haul_flights")
        )
        figures = spark.createDataFrame(changed, "month date").join(counts, "month", "left").na.fill(0)
        figures.select(F.lit(closes).alias("refreshed"), "*").coalesce(1).write.mode("append").parquet(figures_path)


def figure_revisions(figures: DataFrame) -> DataFrame:
    """One row for each refresh and month whose figures differ from those published before; at first all are 0."""
    order = Window.partitionBy("month").orderBy("refreshed")
    names = ("flights", "long_haul_flights")
    before = figures.withColumns({f"previous_{c}": F.lag(c, 1, 0).over(order) for c in names})
    return before.where(" OR ".join(f"{c} != previous_{c}" for c in names)).select(
        "refreshed", "month", *(column for c in names for column in (c, f"previous_{c}"))
    )


def quarantine_load(raw: DataFrame, fact_path: str, quarantine_path: str) -> None:
    """Append failing rows with their reason to quarantine and the rest to the fact table."""
    quality.quarantined_rows(raw).write.mode("append").parquet(quarantine_path)
    storage.sink_append_partitioned(derive_fact(quality.accepted_rows(raw)), fact_path, "month")


# Runnable jobs ----------------------------------------------------------------

def flights_month_reload(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, months: Iterable | None = None
) -> DataFrame:
    """Rebuild the given months (default: all) of the fact table from the landed rows."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, FACT_TABLE)
    reload_months(storage.flightlist(spark, source_dir), path, months)
    return read_fact_table(spark, path)


def flights_latest_delivery_merge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every landed delivery into the fact table; the result holds the current flights."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, FACT_TABLE)
    merge_latest_deliveries(spark, storage.flightlist(spark, source_dir), path)
    return read_fact_table(spark, path)


def monthly_refresh_revisions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the fact table at the end of every month in which rows landed; return how each refresh revised the monthly figures."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    landed = storage.flightlist(spark, source_dir)
    closing = F.trunc(utc_date_of(F.unix_seconds("ingested_at")), "month")
    refreshes = landed.where("ingested_at IS NOT NULL").select(closing.alias("month"))
    fact_path, figures_path = table_path(warehouse, FACT_TABLE), table_path(warehouse, FIGURES_TABLE)
    spark.createDataFrame([], FIGURES_SCHEMA).write.mode("append").parquet(figures_path)
    for closes in sorted(_months(refreshes)):
        refresh_month_end(spark, landed, closes, fact_path, figures_path)
    return figure_revisions(spark.read.schema(FIGURES_SCHEMA).parquet(figures_path))


def flight_rows_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validate the landed rows; return the quarantined ones with their reason."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    qpath = table_path(warehouse, QUARANTINE_TABLE)
    quarantine_load(storage.flightlist(spark, source_dir), table_path(warehouse, FACT_TABLE), qpath)
    return spark.read.parquet(qpath)


def raw_file_profile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the per-delivery validation report as a table and return it."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, PROFILE_TABLE)
    storage.sink_overwrite(quality.raw_file_profile(storage.flightlist(spark, source_dir)), path)
    return spark.read.parquet(path)


def manifest_file_urls(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the download URLs listed by the record pages as JSON lines and return them."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, URL_LIST)
    storage.sink_overwrite(manifests.manifest_file_urls(storage.record_pages(spark, source_dir)), path, "json")
    schema = StructType([StructField("page_id", LongType(), True), StructField("url", StringType(), True)])
    return spark.read.schema(schema).json(path)


# Reference SQL (DuckDB dialect): the figures of every refresh, counted anew from all rows landed by then.
MONTHLY_REFRESH_REVISIONS_SQL = f"""
WITH refreshes AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS refreshed FROM flightlist),
newest AS (
  SELECT refreshed, file_name, max(ingested_at) AS ingested_at
  FROM refreshes JOIN (SELECT DISTINCT file_name, ingested_at FROM flightlist) d
    ON CAST(date_trunc('month', ingested_at) AS DATE) <= refreshed
  GROUP BY ALL
),
counts AS (
  SELECT file_name, ingested_at, month, count(*) AS flights, count(*) FILTER (flight_category = 'long-haul') AS long_haul
  FROM ({fact_rows_sql()}) f WHERE month IS NOT NULL GROUP BY ALL
),
figures AS (
  SELECT refreshed, month, sum(flights) AS flights, sum(long_haul) AS long_haul
  FROM newest JOIN counts USING (file_name, ingested_at) GROUP BY ALL
),
every AS (
  SELECT refreshed, month, coalesce(flights, 0) AS flights, coalesce(long_haul, 0) AS long_haul
  FROM (SELECT * FROM refreshes, (SELECT DISTINCT month FROM counts) m) g LEFT JOIN figures USING (refreshed, month)
),
compared AS (
  SELECT *, lag(flights, 1, 0) OVER w AS previous_flights, lag(long_haul, 1, 0) OVER w AS previous_long_haul
  FROM every WINDOW w AS (PARTITION BY month ORDER BY refreshed)
)
SELECT refreshed, month, CAST(flights AS BIGINT) AS flights, CAST(previous_flights AS BIGINT) AS previous_flights,
  CAST(long_haul AS BIGINT) AS long_haul_flights, CAST(previous_long_haul AS BIGINT) AS previous_long_haul_flights
FROM compared WHERE flights != previous_flights OR long_haul != previous_long_haul
"""
