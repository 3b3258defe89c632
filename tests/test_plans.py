"""Plan shape: filters and projections reach the Parquet scan, no Python
evaluation nodes, and the long-haul share scans the fact table once."""

from __future__ import annotations

import contextlib
import io
from contrail.operators.flights import current_flights, filter_category
from contrail.plans import loads, reports
from contrail.sources import storage


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_category_filter_reaches_stored_fact_scan(spark, data_dir):
    fact = loads.flights_fact_load(spark, f"{data_dir}/sf0.001")
    plan = _plan(filter_category(fact).select("month", "typecode", "callsign"))
    assert "PushedFilters: [IsNotNull(flight_category), EqualTo(flight_category,long-haul)]" in plan
    assert "ReadSchema: struct<callsign:string,typecode:string,flight_category:string>" in plan


def test_derivation_runs_without_python(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    for df in (
        current_flights(storage.flightlist(spark, src)),
        reports.airport_positions(spark, src),
        reports.flight_duration_stats(spark, src),
        reports.manifest_parse(spark, src),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_current_flights_prune_columns_and_broadcast_latest(spark, data_dir):
    df = reports.airline_monthly_share(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    assert "registration" not in plan and "altitude_1" not in plan
    assert "ATAN2" not in plan


def test_top_routes_keep_only_top_rows_before_month_shuffle(spark, data_dir):
    plan = _plan(reports.top_routes_per_month(spark, f"{data_dir}/sf0.001"))
    partial = plan.index("row_number(), 10, Partial")
    final = plan.index("row_number(), 10, Final")
    assert final < plan.index("Exchange hashpartitioning(month", final) < partial


def test_month_filter_prunes_fact_partitions(spark, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    fact = loads.flights_fact_load(spark, f"{data_dir}/sf0.001")
    plan = _plan(fact.where(F.col("month") == F.lit(dt.date(2024, 3, 1))).select("typecode"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(month" in scan and "(month" in scan and "= 2024-03-01" in scan
