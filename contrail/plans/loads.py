"""Load jobs: landed inputs in, warehouse tables out.

Each job takes the folder holding the landed input tables and, optionally,
the warehouse folder to write to.  Without one, a fresh folder below the
session's shared ``spark.checkpoint.dir`` is used.  Every job returns the
table it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.analysis import long_haul_share
from contrail.operators.dimensions import aircraft_types_dim
from contrail.operators.flights import derive_fact
from contrail.sources import storage
from contrail.sources.schemas import FACT_COLUMNS, FACT_SCHEMA

FACT_TABLE = "airtraffic"
AIRLINES_TABLE = "airlines"
AIRCRAFT_TYPES_TABLE = "aircraft_types"
ANALYSIS_TABLE = "analysis"


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned fact table, columns in their stored order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def append_fact(raw: DataFrame, path: str) -> None:
    """Derive fact rows from landed rows and append them by month.

    A rerun over the same input appends the same rows again; use
    :func:`contrail.plans.maintenance.reload_months` to replace months.
    """
    storage.sink_append_partitioned(derive_fact(raw), path, "month")


def read_landed_csv(spark: SparkSession, glob: str, **options: str) -> DataFrame:
    """Landed flight CSV shard files as raw rows, every column as text.

    Each file has a header naming its columns.  ``file_name`` is the shard
    file's own name and ``ingested_at`` the time the file landed (its
    modification time), both taken from Spark's file metadata, unless the
    files carry those columns themselves.
    """
    df = storage.scan_csv_glob(spark, glob, **options)
    cols = [c for c in df.columns if c not in ("file_name", "ingested_at")]
    file_name = F.col("file_name") if "file_name" in df.columns else F.col("_metadata.file_name")
    landed = (
        F.col("ingested_at").try_cast("timestamp")
        if "ingested_at" in df.columns
        else F.col("_metadata.file_modification_time")
    )
    return df.select(*cols, file_name.alias("file_name"), landed.alias("ingested_at"))


def load_fact_from_csv(
    spark: SparkSession, glob: str, warehouse: str | None = None, **options: str
) -> DataFrame:
    """Build the fact table from landed CSV shard files; returns the table.

    ``options`` go to the CSV reader, e.g. ``nullValue`` when the files mark
    missing values with a token so that empty text stays empty text.
    """
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, FACT_TABLE)
    append_fact(read_landed_csv(spark, glob, **options), path)
    return read_fact_table(spark, path)


def flights_fact_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the flight fact table from every landed flight row."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, FACT_TABLE)
    append_fact(storage.flightlist(spark, source_dir), path)
    return read_fact_table(spark, path)


def airlines_dim_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the airlines table with the airline reference lines, unchanged."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, AIRLINES_TABLE)
    storage.sink_overwrite(storage.airline_lines(spark, source_dir), path)
    return spark.read.parquet(path)


def load_airlines_from_file(spark: SparkSession, path: str, warehouse: str | None = None, **options: str) -> DataFrame:
    """Replace the airlines table with the lines of the headerless reference file, unchanged."""
    table = table_path(warehouse or storage.fresh_location(spark, "warehouse"), AIRLINES_TABLE)
    storage.sink_overwrite(storage.scan_csv_schema(spark, path, **options), table)
    return spark.read.parquet(table)


def load_aircraft_types_from_csv(spark: SparkSession, path: str, warehouse: str | None = None, **options: str) -> DataFrame:
    """Replace the aircraft-types table with one row per Designator of the reference CSV."""
    table = table_path(warehouse or storage.fresh_location(spark, "warehouse"), AIRCRAFT_TYPES_TABLE)
    storage.sink_overwrite(aircraft_types_dim(storage.scan_csv_header(spark, path, **options)), table)
    return spark.read.parquet(table)


def aircraft_types_dim_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the aircraft-types table with one row per Designator."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    path = table_path(warehouse, AIRCRAFT_TYPES_TABLE)
    storage.sink_overwrite(aircraft_types_dim(storage.type_designators(spark, source_dir)), path)
    return spark.read.parquet(path)


def long_haul_type_share_table(spark: SparkSession, fact_path: str, analysis_path: str) -> DataFrame:
    """Rebuild the analysis table from the stored fact table.

    Per month and aircraft type: long-haul flights, the month's long-haul
    total and the type's fraction of it.  The table is replaced in full.
    """
    fact = read_fact_table(spark, fact_path)
    storage.sink_overwrite(long_haul_share(fact, "typecode"), analysis_path)
    return spark.read.parquet(analysis_path)


def long_haul_type_share(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the fact table from the landed rows, then rebuild the analysis table."""
    warehouse = warehouse or storage.fresh_location(spark, "warehouse")
    fact_path = table_path(warehouse, FACT_TABLE)
    append_fact(storage.flightlist(spark, source_dir), fact_path)
    return long_haul_type_share_table(spark, fact_path, table_path(warehouse, ANALYSIS_TABLE))
