"""Readers and writers for the warehouse inputs and tables.

CSV readers keep every column as text (no type inference), exactly as the
landed files give them.  Stored tables default to Parquet; the fact table is
partitioned by ``month`` so month filters prune whole directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail.sources.schemas import AIRLINE_SCHEMA


def input_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def flightlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed flight rows: sixteen text columns plus file_name and ingested_at."""
    return input_table(spark, source_dir, "flightlist")


def airline_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return input_table(spark, source_dir, "airline_lines")


def type_designators(spark: SparkSession, source_dir: str) -> DataFrame:
    return input_table(spark, source_dir, "type_designators")


def airline_line_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every release of the airline reference list, with the day it took effect."""
    return input_table(spark, source_dir, "airline_line_versions")


def type_designator_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every release of the aircraft-type reference list, with the day it took effect."""
    return input_table(spark, source_dir, "type_designator_versions")


def record_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return input_table(spark, source_dir, "record_pages")


def scan_csv_glob(spark: SparkSession, glob: str, **options: str) -> DataFrame:
    """All files matching ``glob``, each with a header line, as one all-text table.

    Files bind their columns by position to the first header read; pass
    ``enforceSchema="false"`` to reject files whose header differs.
    """
    return spark.read.options(header="true", sep=",", **options).csv(glob)


def scan_csv_header(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """One CSV file whose column names come from its header, all as text."""
    return scan_csv_glob(spark, path, **options)


def scan_csv_schema(
    spark: SparkSession, path: str, schema: StructType = AIRLINE_SCHEMA, **options: str
) -> DataFrame:
    """A headerless CSV bound by position to ``schema``.

    Short lines are padded with NULLs; a value that does not fit its column's
    type becomes NULL and the line is kept.
    """
    return spark.read.schema(schema).options(header="false", sep=",", **options).csv(path)


def scan_csv_gzip(spark: SparkSession, glob: str, **options: str) -> DataFrame:
    """Gzipped CSV files with headers; executors decompress one file per task.

    Gzip is not splittable, so a file is read by a single task; repartition
    the result if there are few files.
    """
    return scan_csv_glob(spark, glob, **options)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """A stored table with the schema it was written with."""
    return spark.read.format(fmt).options(**options).load(path)


def sink_append_partitioned(
    df: DataFrame, path: str, column: str = "month", fmt: str = "parquet", **options: str
) -> None:
    """Append ``df`` to a table partitioned on ``column``.

    Rows are rebalanced by the partition column first so each task writes
    few, large files per partition instead of one small file per partition.
    """
    (
        df.hint("rebalance", column)
        .write.mode("append")
        .format(fmt)
        .options(**options)
        .partitionBy(column)
        .save(path)
    )


def sink_overwrite(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Replace a whole unpartitioned table with ``df``."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def overwrite_partitions(
    df: DataFrame, path: str, column: str = "month", fmt: str = "parquet"
) -> None:
    """Replace only the partitions of ``column`` that ``df`` holds rows for."""
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(column)
        .save(path)
    )


def append_named_table(df: DataFrame, name: str, column: str = "month", fmt: str = "parquet") -> None:
    """Append ``df`` to the catalog table ``name``, partitioned on ``column``; create it if there is none."""
    df.hint("rebalance", column).write.mode("append").format(fmt).partitionBy(column).saveAsTable(name)


def replace_named_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Make ``df`` the whole content of the catalog table ``name``."""
    df.write.mode("overwrite").format(fmt).saveAsTable(name)


def clear_partitions(spark: SparkSession, path: str, column: str, values: Iterable) -> None:
    """Leave the partitions of a Parquet table with these values without rows."""
    schema = spark.read.parquet(path).drop(column).schema
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: work tables must live on storage
    every executor can reach, never on one machine's local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/contrail-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Later steps then start from the files, also after an executor is lost.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
