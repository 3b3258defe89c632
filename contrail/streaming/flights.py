"""Structured Streaming jobs over landed flight deliveries.

The source is a landing folder that receives one Parquet file per delivery
(the rows of one shard file as landed, with ``file_name`` and
``ingested_at``), in landing order.  Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* the fact stream appends derived rows through the file sink, whose commit
  log makes each micro-batch land exactly once;
* the long-haul share keeps per (month, type) counts in Spark's state store
  and rewrites the small analysis table after each micro-batch;
* hourly departures keep per (origin, hour) counts in the state store and
  write each micro-batch's changed counts to a change log keyed by batch id,
  so a replayed batch overwrites its own entry instead of adding to it;
* row de-duplication keeps no state: copies share their shard file's name, so
  each micro-batch is compared with the stored rows of its own files only.

No watermark is set: late rows must update the months and hours they belong
to, however late they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from contrail.functions.columns import LONG_HAUL, flight_fraction, utc_epoch_seconds, utc_hour_start
from contrail.operators.flights import derive_fact
from contrail.sources.schemas import FLIGHT_SOURCE_COLUMNS

LANDED_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in FLIGHT_SOURCE_COLUMNS]
    + [StructField("file_name", StringType(), True), StructField("ingested_at", TimestampType(), True)]
)
# Columns that make two landed rows copies of each other.
COPY_KEY = FLIGHT_SOURCE_COLUMNS + ("file_name",)
# Tasks that may share the rows of one shard file when copies are looked for.
_PARTS_PER_FILE = 8
_STORED_SCHEMA = StructType(
    LANDED_SCHEMA.fields + [StructField("batch_id", LongType(), True), StructField("file_group", LongType(), True)]
)


def landed_flights(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed rows, oldest delivery file first.

    Files count however much older they are than those read before.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).options(latestFirst="false", maxFileAge="36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def _trigger(writer, continuous_seconds: int | None):
    if continuous_seconds:
        return writer.trigger(processingTime=f"{continuous_seconds} seconds")
    return writer.trigger(availableNow=True)


def start_fact_stream(
    landed: DataFrame, table_path: str, checkpoint: str, continuous_seconds: int | None = None
) -> StreamingQuery:
    """Append the derived fact rows of every landed row to the month-partitioned table.

    With ``continuous_seconds`` the job keeps polling the landing folder;
    without, it processes every file not yet processed and stops, which makes
    it an incremental loader that can be rerun at any time.
    """
    writer = (
        derive_fact(landed)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("month")
        .outputMode("append")
    )
    return _trigger(writer, continuous_seconds).start()


def _write_share_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        month_total = F.sum("flights").over(Window.partitionBy("month"))
        total = F.when(F.col("month").isNotNull(), month_total)
        share = batch.select(
            "month", "flights", "typecode", total.alias("total_flights"),
            flight_fraction("flights", total).alias("flight_fraction"),
        )
        share.write.mode("overwrite").parquet(path)

    return write


def start_long_haul_share_stream(
    landed: DataFrame, table_path: str, checkpoint: str, continuous_seconds: int | None = None
) -> StreamingQuery:
    """Keep the monthly long-haul share per aircraft type current as rows land.

    The state holds one count per (month, type) with long-haul flights, so it
    grows with months times types, not with rows; each micro-batch replaces
    the analysis table from the full counts.
    """
    counts = (
        derive_fact(landed)
        .where(F.col("flight_category") == LONG_HAUL)
        .groupBy("month", "typecode")
        .agg(F.count("callsign").alias("flights"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_share_table(table_path))
    )
    return _trigger(writer, continuous_seconds).start()


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_hourly_departures_stream(
    landed: DataFrame, changelog_path: str, checkpoint: str, continuous_seconds: int | None = None
) -> StreamingQuery:
    """Departures per origin and UTC hour of first-seen, maintained as rows land.

    Each micro-batch writes the counts it changed, tagged with its batch id;
    :func:`hourly_departures` reads the newest count per key.
    """
    rows = derive_fact(landed, keep=("firstseen",))
    secs = utc_epoch_seconds("firstseen")
    counts = (
        rows.select("origin", utc_hour_start(secs).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .groupBy("origin", "window_start")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changes(changelog_path))
    )
    return _trigger(writer, continuous_seconds).start()


def hourly_departures(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Current departures per (origin, window_start): the newest logged count."""
    log = spark.read.parquet(changelog_path)
    latest = F.max_by("departures", "batch_id")
    return log.groupBy("origin", "window_start").agg(latest.alias("departures"))


def first_copies(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each distinct row of ``batch`` that ``stored`` lacks, with its earliest delivery time and ``file_group``.

    Copies meet by shard file and aircraft, so the wide rows are shuffled once
    and come out close to their files, ready to be written by ``file_group``.
    """
    rows = batch.withColumn("stored", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.select(*batch.columns, F.lit(True).alias("stored")))
    part = F.pmod(F.xxhash64("icao24", "firstseen"), F.lit(_PARTS_PER_FILE))
    copies = (
        rows.withColumn("part", part)
        .repartition("file_name", "part")
        .groupBy(*COPY_KEY, "part")
        .agg(F.min("ingested_at").alias("ingested_at"), F.max("stored").alias("stored"))
    )
    return copies.where(~F.col("stored")).select(*batch.columns, F.xxhash64("file_name").alias("file_group"))


def _append_first_copies(path: str):
    """Write a micro-batch's new rows to its own partition, which a replay replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = None
        if batch_id > 0:
            # One number per shard file of the micro-batch, to read no other partitions.
            groups = [r[0] for r in batch.select(F.xxhash64("file_name")).distinct().collect()]
            table = batch.sparkSession.read.schema(_STORED_SCHEMA).parquet(path)
            stored = table.where((F.col("batch_id") < batch_id) & F.col("file_group").isin(groups))
        new = first_copies(batch, stored)
        new.write.mode("overwrite").partitionBy("file_group").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_dedup_stream(
    landed: DataFrame, table_path: str, checkpoint: str, continuous_seconds: int | None = None
) -> StreamingQuery:
    """Emit each distinct landed row once (copies: same source columns and file).

    A row carries the earliest delivery time of its copies in the micro-batch
    that brought the first of them, so with deliveries landing in order of
    ``ingested_at`` it is the earliest of all.  :func:`distinct_rows` reads the
    table.
    """
    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_first_copies(table_path))
    return _trigger(writer, continuous_seconds).start()


def distinct_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that the de-duplication stream has emitted so far."""
    return spark.read.schema(_STORED_SCHEMA).parquet(table_path).select(*LANDED_SCHEMA.fieldNames())


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
