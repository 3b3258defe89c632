"""Reference lists over time: which release held on a day, and for how long a line was valid.

A reference list comes in full releases.  Their dates are few, one per file
published, so they are read once and become constants of the expressions; the
lists themselves are joined by release and code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.dimensions import NULL_MARKER, dedup_by_key
from contrail.operators.flights import CURRENT_FLIGHTS_SQL
from contrail.operators.joins import bounded_broadcast
from contrail.sources.schemas import AIRCRAFT_TYPE_COLUMNS, AIRLINE_COLUMNS


def release_dates(versions: DataFrame) -> list[date]:
    """The dates on which a release took effect, in order."""
    return sorted(row.released for row in versions.where("released IS NOT NULL").select("released").distinct().collect())


def release_on(day: Column, releases: list[date]) -> Column:
    """The newest release not after ``day``; NULL without a day or such a release."""
    newest = F.lit(None).cast("date")
    for released in releases:
        newest = F.when(day >= F.lit(released), F.lit(released)).otherwise(newest)
    return newest


def _as_of(flights: DataFrame, versions: DataFrame, lines: DataFrame, code: str, flight_code: str, columns: list[str]) -> DataFrame:
    """``flights`` with ``columns`` of the line that their code had on their day."""
    side = lines.select(F.col("released").alias("_released"), F.col(code).alias("_code"), *(F.col(c).alias(f"_{c}") for c in columns))
    held = flights.withColumn("_held", release_on(F.col("day"), release_dates(versions)))
    same = (F.col("_held") == F.col("_released")) & (F.col(flight_code) == F.col("_code"))
    joined = held.join(bounded_broadcast(side), same, "left")
    return joined.select(*flights.columns, *(F.col(f"_{c}").alias(c) for c in columns))


def flights_enriched_as_of(flights: DataFrame, airline_versions: DataFrame, type_versions: DataFrame) -> DataFrame:
    """Every flight with its airline and aircraft type as the lists stood on its day.

    Of several lines with a flight's code an active one goes first, then the
    lowest index; of several types the first by its columns.  Codes compare
    exactly, and an empty airline prefix matches nothing.
    """
    inactive = ~F.coalesce(F.col("active") == "Y", F.lit(False))
    airlines = airline_versions.where("airline_icao_code != ''").withColumn("inactive", inactive)
    airlines = dedup_by_key(airlines, ["released", "airline_icao_code"], ["inactive", "index", "airline_name", "country"])
    types = dedup_by_key(type_versions, ["released", "Designator"], AIRCRAFT_TYPE_COLUMNS[1:])
    named = _as_of(flights, airline_versions, airlines, "airline_icao_code", "callsign_airline", ["airline_name", "country"])
    return _as_of(named, type_versions, types, "Designator", "typecode", ["ManufacturerCode", "EngineType", "WTC"])


def airline_dim_history(versions: DataFrame) -> DataFrame:
    """Every airline line with a code, once for each unbroken run of releases that hold it.

    ``valid_from`` is the run's first release, ``valid_to`` the release after
    its last; NULL if the newest release still has the line.
    """
    releases = F.array(*(F.lit(d) for d in release_dates(versions))).cast("array<date>")
    code = F.col("airline_icao_code")
    known = versions.where(code.isNotNull() & (code != "") & (code != NULL_MARKER)).select("released", *AIRLINE_COLUMNS)
    numbered = known.distinct().withColumn("number", F.array_position(releases, F.col("released")))
    # In an unbroken run the release number rises as fast as the row number.
    by_release = Window.partitionBy(*AIRLINE_COLUMNS).orderBy("number")
    runs = numbered.withColumn("run", F.col("number") - F.row_number().over(by_release))
    return (
        runs.groupBy(*AIRLINE_COLUMNS, "run")
        .agg(F.min("released").alias("valid_from"), F.max("number").cast("int").alias("last"))
        .select(*AIRLINE_COLUMNS, "valid_from", F.get(releases, F.col("last")).alias("valid_to"))
    )


# Reference SQL (DuckDB) for the reports above, used by the tests.
FLIGHTS_ENRICHED_AS_OF_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS r FROM ({CURRENT_FLIGHTS_SQL}) c),
a AS (
  SELECT f.r, v.airline_name, v.country, row_number() OVER (PARTITION BY f.r ORDER BY
    CASE WHEN v.active = 'Y' THEN 0 ELSE 1 END, v.index, v.airline_name NULLS LAST, v.country NULLS LAST) AS n
  FROM f JOIN airline_line_versions v ON v.airline_icao_code = f.callsign_airline AND f.callsign_airline <> ''
  WHERE v.released = (SELECT max(released) FROM airline_line_versions w WHERE w.released <= f.day)),
t AS (
  SELECT f.r, v.ManufacturerCode, v.EngineType, v.WTC, row_number() OVER (PARTITION BY f.r ORDER BY
    v.ManufacturerCode NULLS LAST, v.ModelFullName NULLS LAST, v.Description NULLS LAST, v.EngineType NULLS LAST,
    v.EngineCount NULLS LAST, v.WTC NULLS LAST, v.AircraftDescription NULLS LAST) AS n
  FROM f JOIN type_designator_versions v ON v.Designator = f.typecode
  WHERE v.released = (SELECT max(released) FROM type_designator_versions w WHERE w.released <= f.day))
SELECT f.* EXCLUDE (r), a.airline_name, a.country, t.ManufacturerCode, t.EngineType, t.WTC
FROM f LEFT JOIN a ON a.r = f.r AND a.n = 1 LEFT JOIN t ON t.r = f.r AND t.n = 1
"""
AIRLINE_DIM_HISTORY_SQL = r"""
WITH r AS (SELECT released, lead(released) OVER (ORDER BY released) AS following, lag(released) OVER (ORDER BY released) AS preceding
           FROM (SELECT DISTINCT released FROM airline_line_versions)),
l AS (SELECT DISTINCT v.*, r.following, r.preceding FROM airline_line_versions v JOIN r USING (released)
      WHERE airline_icao_code <> '' AND airline_icao_code <> '\N'),
-- A run begins where the release before lacks the line, and ends where the next one does.
s AS (SELECT *, lag(released) OVER w IS NOT DISTINCT FROM preceding AND preceding IS NOT NULL AS goes_on,
        CASE WHEN lead(released) OVER w = following THEN NULL ELSE coalesce(following, DATE '9999-12-31') END AS ends
      FROM l WINDOW w AS (PARTITION BY index, airline_name, alias, airline_iata_code, airline_icao_code,
                          airline_callsign_id, country, active ORDER BY released))
SELECT index, airline_name, alias, airline_iata_code, airline_icao_code, airline_callsign_id, country, active,
  released AS valid_from, nullif(min(ends) OVER (PARTITION BY index, airline_name, alias, airline_iata_code, airline_icao_code,
    airline_callsign_id, country, active ORDER BY released ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), DATE '9999-12-31') AS valid_to
FROM s QUALIFY NOT goes_on
"""
