"""The whole warehouse from the raw files, as named tables in a chosen format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.analysis import long_haul_share
from contrail.operators.dimensions import aircraft_types_dim
from contrail.operators.flights import derive_fact
from contrail.plans.loads import read_landed_csv
from contrail.sources import storage

FLIGHTS = "flights"
AIRCRAFT_TYPES = "aircraft_types"
AIRLINES = "airlines"
ANALYSIS = "analysis"


def build_warehouse(
    spark: SparkSession,
    flights_glob: str,
    airlines_path: str,
    types_path: str,
    database: str,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Load all raw files into four tables of ``database`` and return the load report.

    Flight and aircraft-type files are read by their headers, the airline file
    by position; ``options`` go to the CSV reader.  A further run appends the
    flights again and replaces the other tables; the long-haul summary is
    always computed from the stored flights.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(table: str) -> str:
        return f"`{database}`.{table}"

    flights = derive_fact(read_landed_csv(spark, flights_glob, **options))
    storage.append_named_table(flights, name(FLIGHTS), "month", fmt)
    types = aircraft_types_dim(storage.scan_csv_header(spark, types_path, **options))
    storage.replace_named_table(types, name(AIRCRAFT_TYPES), fmt)
    storage.replace_named_table(storage.scan_csv_schema(spark, airlines_path, **options), name(AIRLINES), fmt)
    storage.replace_named_table(long_haul_share(spark.table(name(FLIGHTS))), name(ANALYSIS), fmt)
    return load_report(spark, database)


def load_report(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, month, rows`` of the stored tables; dimensions have one row without a month."""
    counts = []
    for table in (FLIGHTS, AIRCRAFT_TYPES, AIRLINES, ANALYSIS):
        rows = spark.table(f"`{database}`.{table}")
        month = F.col("month") if "month" in rows.columns else F.lit(None)
        counts.append(
            rows.groupBy(month.cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "month", "rows")
        )
    return reduce(DataFrame.union, counts)
