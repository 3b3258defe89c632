"""Each building block of the load and analysis jobs as a runnable step.

Every step reads the input tables from ``source_dir`` and applies one
operator to their whole content, so a single stage of a pipeline can be run,
inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import columns as C
from contrail.operators import analysis, dimensions, flights, manifests
from contrail.plans.loads import read_fact_table, table_path
from contrail.sources import storage
from contrail.sources.schemas import FACT_DROPPED_COLUMNS


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.derive_fact(storage.flightlist(spark, source_dir))


# Sources and sinks -------------------------------------------------------------

def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed flight table read back with its stored schema."""
    return storage.scan_table(spark, f"{source_dir.rstrip('/')}/flightlist.parquet")


def sink_append_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows appended twice to a month-partitioned table: every row twice."""
    path = table_path(storage.fresh_location(spark, "append"), "airtraffic")
    fact = _fact(spark, source_dir)
    for _ in range(2):
        storage.sink_append_partitioned(fact, path, "month")
    return read_fact_table(spark, path)


def sink_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airline lines written twice with overwrite: the table holds them once."""
    path = table_path(storage.fresh_location(spark, "overwrite"), "airlines")
    lines = storage.airline_lines(spark, source_dir)
    for _ in range(2):
        storage.sink_overwrite(lines, path)
    return spark.read.parquet(path)


# Projections and filters ---------------------------------------------------------

def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with every required value present."""
    return flights.drop_incomplete(storage.flightlist(spark, source_dir))


def cast_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete landed rows with the four coordinates as 32-bit floats."""
    return flights.cast_coordinates(flights.drop_incomplete(storage.flightlist(spark, source_dir)))


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows without the columns the fact table does not keep."""
    return flights.drop_columns(storage.flightlist(spark, source_dir), FACT_DROPPED_COLUMNS)


def filter_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-haul fact rows."""
    return flights.filter_category(_fact(spark, source_dir), C.LONG_HAUL)


def sql_over_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-haul flights per month and type and per month, as SQL over a view of the fact rows."""
    return analysis.sql_over_view(
        spark, _fact(spark, source_dir), "airtraffic", analysis.CATEGORY_LEVELS_SQL, category=C.LONG_HAUL
    )


# Aggregations and the join ---------------------------------------------------------

def count_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.count_by_month(_fact(spark, source_dir))


def count_by_month_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.count_by_month_type(_fact(spark, source_dir))


def join_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-type long-haul counts joined to the monthly totals, with the fraction."""
    fact = _fact(spark, source_dir)
    return analysis.join_month_totals(analysis.count_by_month_type(fact), analysis.count_by_month(fact))


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One aircraft-type row per Designator."""
    return dimensions.dedup_by_key(storage.type_designators(spark, source_dir), ["Designator"])


# Column functions --------------------------------------------------------------------

def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date text before the first space of every landed ``day``, parsed."""
    raw = storage.flightlist(spark, source_dir)
    text = F.substring_index("day", " ", 1)
    return raw.select("day", C.parse_date(text).alias("parsed"))


def month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = storage.flightlist(spark, source_dir)
    return raw.select("day", C.month_start("day").alias("month"))


def flight_day(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = storage.flightlist(spark, source_dir)
    return raw.select(F.col("day").alias("raw_day"), C.flight_day("day").alias("day"))


def great_circle_km(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = storage.flightlist(spark, source_dir)
    coords = ["latitude_1", "longitude_1", "latitude_2", "longitude_2"]
    return raw.select(*coords, C.great_circle_km(*coords).alias("distance"))


def haul_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _fact(spark, source_dir)
    return fact.select("distance", C.haul_category("distance").alias("flight_category"))


def airline_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = storage.flightlist(spark, source_dir)
    return raw.where(F.col("callsign").isNotNull()).select(
        "callsign", C.airline_prefix("callsign").alias("callsign_airline")
    )


def flight_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each type's fraction of the month's long-haul flights."""
    return join_month_totals(spark, source_dir).select(
        "month", "typecode", "flights", "total_flights", C.flight_fraction("flights", "total_flights").alias("flight_fraction")
    )


# Record pages --------------------------------------------------------------------------

def extract_embedded_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifests.extract_embedded_json(storage.record_pages(spark, source_dir))


def manifest_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifests.manifest_urls(manifests.extract_embedded_json(storage.record_pages(spark, source_dir)))


# Reference SQL (DuckDB) for the steps above, used by the tests.
_REQUIRED_PRESENT_SQL = (
    "callsign IS NOT NULL AND typecode IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL"
    " AND latitude_1 IS NOT NULL AND longitude_1 IS NOT NULL AND latitude_2 IS NOT NULL"
    " AND longitude_2 IS NOT NULL"
)
_DAY_TEXT_SQL = "array_to_string(string_split(split_part(day, ' ', 1), '-')[1:3], '-')"
_MONTH_TEXT_SQL = "array_to_string(string_split(day, '-')[1:2], '-') || '-01'"
SCAN_TABLE_SQL = "SELECT * FROM flightlist"
DROP_INCOMPLETE_SQL = f"SELECT * FROM flightlist WHERE {_REQUIRED_PRESENT_SQL}"
DROP_COLUMNS_SQL = "SELECT callsign, typecode, origin, destination, day, file_name, ingested_at FROM flightlist"
FILTER_CATEGORY_SQL = f"SELECT * FROM ({flights.FACT_ROWS_SQL}) f WHERE flight_category = 'long-haul'"
COUNT_BY_MONTH_TYPE_SQL = f"""
SELECT count(callsign) AS flights, month, typecode FROM ({flights.FACT_ROWS_SQL}) f
WHERE flight_category = 'long-haul' GROUP BY month, typecode
"""
COUNT_BY_MONTH_SQL = f"""
SELECT count(callsign) AS total_flights, month FROM ({flights.FACT_ROWS_SQL}) f
WHERE flight_category = 'long-haul' GROUP BY month
"""
LONG_HAUL_LEVELS_SQL = f"""
WITH f AS (SELECT * FROM ({flights.FACT_ROWS_SQL}) x WHERE flight_category = 'long-haul')
SELECT month, typecode, false AS whole_month, count(callsign) AS flights FROM f GROUP BY month, typecode
UNION ALL
SELECT month, NULL, true, count(callsign) FROM f GROUP BY month
"""
FLIGHT_FRACTION_SQL = f"""
SELECT month, typecode, flights, total_flights, flight_fraction FROM ({analysis.LONG_HAUL_TYPE_SHARE_SQL}) s
"""
SINK_APPEND_PARTITIONED_SQL = f"""
SELECT * FROM ({flights.FACT_ROWS_SQL}) a UNION ALL SELECT * FROM ({flights.FACT_ROWS_SQL}) b
"""
PARSE_DATE_SQL = "SELECT day, CAST(TRY_STRPTIME(split_part(day, ' ', 1), '%Y-%m-%d') AS DATE) AS parsed FROM flightlist"
MONTH_START_SQL = f"SELECT day, CAST(TRY_STRPTIME({_MONTH_TEXT_SQL}, '%Y-%m-%d') AS DATE) AS month FROM flightlist"
FLIGHT_DAY_SQL = f"SELECT day AS raw_day, CAST(TRY_STRPTIME({_DAY_TEXT_SQL}, '%Y-%m-%d') AS DATE) AS day FROM flightlist"
HAUL_CATEGORY_SQL = f"SELECT distance, flight_category FROM ({flights.FACT_ROWS_SQL}) f"
AIRLINE_PREFIX_SQL = """
SELECT callsign, regexp_extract(callsign, '^[A-Z]{3}', 0) AS callsign_airline FROM flightlist
WHERE callsign IS NOT NULL
"""
