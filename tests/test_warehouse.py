"""The warehouse build from small invented raw files, in two storage formats."""

from __future__ import annotations

import pytest

from contrail.plans.warehouse import build_warehouse
from contrail.sources.schemas import FLIGHT_SOURCE_COLUMNS


@pytest.fixture
def raw_files(tmp_path):
    """Made-up flights: two long ones of one type, one without a type, and one with an impossible day."""
    base = dict.fromkeys(FLIGHT_SOURCE_COLUMNS, "") | {
        "callsign": "ABC1", "icao24": "a1", "typecode": "B744", "origin": "AAAA", "destination": "BBBB",
        "day": "2024-03-05 00:00:00+00:00", "latitude_1": "0", "longitude_1": "0", "latitude_2": "0", "longitude_2": "90",
    }
    flights = [base, base | {"callsign": "ABC2"}, base | {"typecode": ""}, base | {"day": "never"}]
    (tmp_path / "flights").mkdir()
    lines = [",".join(FLIGHT_SOURCE_COLUMNS), *(",".join(row.values()) for row in flights)]
    (tmp_path / "flights" / "flightlist_202403_s001.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "airlines.dat").write_text("1,Alpha,\\N,AB,ABC,ALPHA,Nowhere,Y\n2,Beta,\\N,,BET,BETA,Nowhere,N\n")
    header = "Designator,ManufacturerCode,ModelFullName,Description,EngineType,EngineCount,WTC,AircraftDescription"
    (tmp_path / "types.csv").write_text(f"{header}\nB744,BOEING,747-400,L4J,Jet,4,H,LandPlane\nB744,AAA,747,L4J,Jet,4,H,LandPlane\n")
    return [str(tmp_path / name) for name in ("flights/*.csv", "airlines.dat", "types.csv")]


def loaded(report):
    return {(r.table_name, str(r.month)): r.rows for r in report.collect()}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_a_second_run_doubles_the_flights_only(spark, raw_files, fmt):
    database = f"built_{fmt}"
    once = {
        ("flights", "2024-03-01"): 2, ("flights", "None"): 1, ("aircraft_types", "None"): 1, ("airlines", "None"): 2,
        ("analysis", "2024-03-01"): 1, ("analysis", "None"): 1,
    }
    assert loaded(build_warehouse(spark, *raw_files, database, fmt)) == once
    first = spark.table(f"{database}.analysis").orderBy("month").collect()
    twice = once | {("flights", "2024-03-01"): 4, ("flights", "None"): 2}
    assert loaded(build_warehouse(spark, *raw_files, database, fmt)) == twice
    second = spark.table(f"{database}.analysis").orderBy("month").collect()
    assert [(2 * a.flights, a.flight_fraction) for a in first] == [(b.flights, b.flight_fraction) for b in second]
    assert fmt in spark.sql(f"SHOW CREATE TABLE {database}.flights").head()[0].lower()
