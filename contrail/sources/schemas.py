"""Column lists and schemas of the raw inputs and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen text columns of a landed flight CSV line, in file order.
FLIGHT_SOURCE_COLUMNS = (
    "callsign",
    "number",
    "icao24",
    "registration",
    "typecode",
    "origin",
    "destination",
    "firstseen",
    "lastseen",
    "day",
    "latitude_1",
    "longitude_1",
    "altitude_1",
    "latitude_2",
    "longitude_2",
    "altitude_2",
)
# Columns the landing process adds to each row: shard file and delivery time.
DELIVERY_COLUMNS = ("file_name", "ingested_at")
FLIGHT_RAW_COLUMNS = FLIGHT_SOURCE_COLUMNS + DELIVERY_COLUMNS

# A flight row missing any of these cannot become a fact row.
REQUIRED_FLIGHT_COLUMNS = (
    "callsign",
    "typecode",
    "origin",
    "destination",
    "latitude_1",
    "longitude_1",
    "latitude_2",
    "longitude_2",
)
COORDINATE_COLUMNS = ("latitude_1", "longitude_1", "latitude_2", "longitude_2")
# Raw columns that the fact table does not keep.
FACT_DROPPED_COLUMNS = (
    "latitude_1",
    "longitude_1",
    "latitude_2",
    "longitude_2",
    "altitude_1",
    "altitude_2",
    "number",
    "icao24",
    "registration",
    "firstseen",
    "lastseen",
)
# Stored fact table layout.
FACT_COLUMNS = (
    "callsign",
    "typecode",
    "origin",
    "destination",
    "day",
    "file_name",
    "ingested_at",
    "month",
    "distance",
    "flight_category",
    "callsign_airline",
)

# Airline reference lines, read by position.
AIRLINE_COLUMNS = (
    "index",
    "airline_name",
    "alias",
    "airline_iata_code",
    "airline_icao_code",
    "airline_callsign_id",
    "country",
    "active",
)
AIRLINE_SCHEMA = StructType(
    [StructField("index", LongType(), True)]
    + [StructField(c, StringType(), True) for c in AIRLINE_COLUMNS[1:]]
)

# Aircraft-type reference columns; the key is Designator.
AIRCRAFT_TYPE_COLUMNS = (
    "Designator",
    "ManufacturerCode",
    "ModelFullName",
    "Description",
    "EngineType",
    "EngineCount",
    "WTC",
    "AircraftDescription",
)

FACT_SCHEMA = StructType(
    [
        StructField("callsign", StringType(), True),
        StructField("typecode", StringType(), True),
        StructField("origin", StringType(), True),
        StructField("destination", StringType(), True),
        StructField("day", DateType(), True),
        StructField("file_name", StringType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("month", DateType(), True),
        StructField("distance", FloatType(), True),
        StructField("flight_category", StringType(), True),
        StructField("callsign_airline", StringType(), True),
    ]
)
