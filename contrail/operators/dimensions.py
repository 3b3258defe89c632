"""Reference-data operators: airline and aircraft-type dimensions.

Keeping one row per key is an aggregate of ``min(struct(order..., row...))``
rather than a window: the minimum is combined map-side, so a key that repeats
on a large share of the rows is reduced before the shuffle and never lands
whole in one task, and the kept row does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.schemas import AIRCRAFT_TYPE_COLUMNS

# Text that the airline reference file uses for an unknown value.
NULL_MARKER = "\\N"
# A clean airline ICAO code: exactly three ASCII capitals.
ICAO_CODE_PATTERN = "^[A-Z]{3}$"


def _ascending_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group).

    The kept row is the first when the group's rows are ordered by ``order``
    (default: every other column in schema order), ascending, NULLs last.
    Exact repeated rows collapse to one.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    sort_fields = [f for c in order for f in _ascending_nulls_last(c)]
    payload = [F.col(c).alias(c) for c in rest if c not in order]
    best = F.min(F.struct(*sort_fields, *payload)).alias("_best")

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if c in order:
            return F.col(f"_best._v_{c}").alias(c)
        return F.col(f"_best.{c}").alias(c)

    return df.groupBy(*keys).agg(best).select(*[pick(c) for c in df.columns])


def aircraft_types_dim(types: DataFrame) -> DataFrame:
    """Exactly one aircraft-type row per Designator, compared exactly.

    Within a Designator the kept row is the first by the other columns in
    order, ascending with NULLs last.
    """
    return dedup_by_key(types, ["Designator"], [c for c in AIRCRAFT_TYPE_COLUMNS[1:] if c in types.columns])


def airline_dim_dedup(airlines: DataFrame) -> DataFrame:
    """One airline line per clean ICAO code (three ASCII capitals, untrimmed).

    The kept line is the lowest index among the code's lines marked active
    exactly ``Y``, or among all its lines when none is.
    """
    clean = airlines.where(F.col("airline_icao_code").rlike(ICAO_CODE_PATTERN))
    inactive = ~F.coalesce(F.col("active") == F.lit("Y"), F.lit(False))
    rest = [c for c in airlines.columns if c != "airline_icao_code"]
    best = F.min(F.struct(inactive.alias("_inactive"), F.col("index").alias("_index"), *[F.col(c) for c in rest]))
    return (
        clean.groupBy("airline_icao_code")
        .agg(best.alias("_best"))
        .select(*[F.col(c) if c == "airline_icao_code" else F.col(f"_best.{c}").alias(c) for c in airlines.columns])
    )


def airline_code_conflicts(airlines: DataFrame) -> DataFrame:
    """ICAO codes carried by two or more airline lines, with their indexes.

    Lines with a NULL, empty or ``\\N`` code are left out; codes compare
    exactly as stored.
    """
    code = F.col("airline_icao_code")
    known = airlines.where(code.isNotNull() & (code != "") & (code != NULL_MARKER))
    return (
        known.groupBy("airline_icao_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_list(F.col("index").cast("bigint"))).alias("indexes"),
            F.count_if(F.col("active") == "Y").cast("bigint").alias("active_lines"),
        )
        .where(F.col("lines") >= 2)
    )


def designator_conflicts(types: DataFrame) -> DataFrame:
    """Designators with at least two distinct reference rows, and their makers."""
    whole_row = F.struct(*[F.col(c) for c in types.columns])
    return (
        types.where(F.col("Designator").isNotNull())
        .groupBy("Designator")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.array_sort(F.collect_set("ManufacturerCode")).alias("makers"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


# Reference SQL (DuckDB) for the reference-data operators, used by the tests.
AIRLINE_DIM_DEDUP_SQL = """
SELECT index, airline_name, alias, airline_iata_code, airline_icao_code, airline_callsign_id, country, active
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY airline_icao_code ORDER BY CASE WHEN active = 'Y' THEN 0 ELSE 1 END, index) AS rn
  FROM airline_lines WHERE regexp_full_match(airline_icao_code, '[A-Z]{3}')
) WHERE rn = 1
"""
AIRCRAFT_TYPES_DIM_SQL = """
SELECT Designator, ManufacturerCode, ModelFullName, Description, EngineType, EngineCount, WTC, AircraftDescription
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Designator ORDER BY ManufacturerCode NULLS LAST, ModelFullName NULLS LAST,
      Description NULLS LAST, EngineType NULLS LAST, EngineCount NULLS LAST, WTC NULLS LAST,
      AircraftDescription NULLS LAST) AS rn
  FROM type_designators
) WHERE rn = 1
"""
AIRLINES_DIM_SQL = "SELECT * FROM airline_lines"
AIRLINE_CODE_CONFLICTS_SQL = r"""
SELECT airline_icao_code, count(*) AS lines, list_sort(list(CAST(index AS BIGINT))) AS indexes,
  count(*) FILTER (WHERE active = 'Y') AS active_lines
FROM airline_lines
WHERE airline_icao_code IS NOT NULL AND airline_icao_code <> '' AND airline_icao_code <> '\N'
GROUP BY 1 HAVING count(*) >= 2
"""
DESIGNATOR_CONFLICTS_SQL = """
SELECT Designator, count(*) AS rows,
  count(DISTINCT {'a': ManufacturerCode, 'b': ModelFullName, 'c': Description, 'd': EngineType,
                  'e': EngineCount, 'f': WTC, 'g': AircraftDescription}) AS distinct_rows,
  list_sort(list(DISTINCT ManufacturerCode) FILTER (WHERE ManufacturerCode IS NOT NULL)) AS makers
FROM type_designators WHERE Designator IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT {'a': ManufacturerCode, 'b': ModelFullName, 'c': Description, 'd': EngineType,
                       'e': EngineCount, 'f': WTC, 'g': AircraftDescription}) >= 2
"""
