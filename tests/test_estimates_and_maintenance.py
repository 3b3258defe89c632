"""Approximate reports against their error bounds, learned estimates against
held-out baselines, and table maintenance against rerun and order laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import models
from contrail.operators.flights import derive_fact, latest_delivery_rows
from contrail.plans import loads, maintenance, reports
from contrail.plans.loads import read_fact_table
from contrail.sources import storage


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fleet_size_estimate_within_bounds(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    exact = reports.airline_fleet_size_monthly(spark, src)
    approx = reports.airline_fleet_size_approx(spark, src)
    rows = exact.join(approx, ["callsign_airline", "month"]).collect()
    assert len(rows) == exact.count() == approx.count()
    errs = [abs(r.aircraft_approx - r.aircraft) / r.aircraft for r in rows]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15
    assert all(abs(r.aircraft_approx - r.aircraft) <= 2 for r in rows if r.aircraft <= 100)
    assert all(r.flights == r.flights for r in rows) and min(r.aircraft_approx for r in rows) >= 1


def test_active_aircraft_estimate_within_bounds(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    approx = reports.active_aircraft_approx_daily(spark, src)
    from contrail.functions.columns import utc_date_of, utc_epoch_seconds

    raw = latest_delivery_rows(storage.flightlist(spark, src))
    exact = (
        raw.select("icao24", utc_date_of(utc_epoch_seconds("firstseen")).alias("day"))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("icao24").alias("aircraft"))
    )
    rows = exact.join(approx, "day").collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(r.n == r.flights for r in rows)
    errs = [abs(r.aircraft_approx - r.aircraft) / r.aircraft for r in rows]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs) and max(errs) <= 0.15


def test_distance_quantiles_within_rank_tolerance(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = {r.typecode: r for r in reports.distance_quantiles_by_type(spark, src).collect()}
    fact = latest_delivery_rows(storage.flightlist(spark, src))
    dists = {}
    for r in derive_fact(fact).where("distance IS NOT NULL").select("typecode", "distance").collect():
        dists.setdefault(r.typecode, []).append(float(r.distance))
    assert set(got) == set(dists)
    for t, values in dists.items():
        values.sort()
        n = len(values)
        row = got[t]
        assert row.flights == n and row.p50_km <= row.p90_km <= row.p99_km
        for q, v in ((0.5, row.p50_km), (0.9, row.p90_km), (0.99, row.p99_km)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_hitters_report_all_heavy_routes(spark, data_dir):
    src = f"{data_dir}/odd"
    got = {(r.origin, r.destination): r.flights_est for r in reports.route_heavy_hitters_approx(spark, src).collect()}
    cur = derive_fact(latest_delivery_rows(storage.flightlist(spark, src)))
    n = cur.count()
    exact = {(r.origin, r.destination): r["count"] for r in cur.groupBy("origin", "destination").count().collect()}
    for route, c in exact.items():
        if c >= 0.001 * n:
            assert route in got
        if c < 0.0005 * n:
            assert route not in got
    assert all(abs(got[r] - exact[r]) <= 0.0005 * n for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_typecode_classifier_beats_majority_class(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    out = reports.typecode_classifier(spark, src)
    rows = reports._current(spark, src, keep=("icao24",))
    test_rows = rows.where(models.is_held_out())
    assert out.count() == test_rows.count()
    acc = out.agg(F.avg((F.col("typecode") == F.col("predicted_typecode")).cast("double"))).first()[0]
    top = (
        rows.where(~models.is_held_out()).groupBy("typecode").count()
        .orderBy(F.desc("count"), F.asc("typecode")).first()["typecode"]
    )
    base = test_rows.agg(F.avg((F.col("typecode") == F.lit(top)).cast("double"))).first()[0]
    assert acc >= base + 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_model_halves_mean_baseline_error(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    out = reports.flight_duration_model(spark, src)
    mae = out.agg(F.avg(F.abs(F.col("actual_minutes") - F.col("predicted_minutes")))).first()[0]
    rows = models.with_airborne_minutes(
        reports._current(spark, src, keep=("icao24", "firstseen", "lastseen")).where("distance IS NOT NULL")
    )
    mean = rows.where(~models.is_held_out()).agg(F.avg("minutes")).first()[0]
    held = rows.where(models.is_held_out())
    base = held.agg(F.avg(F.abs(F.col("minutes") - F.lit(mean)))).first()[0]
    assert out.count() == held.count()
    assert mae <= 0.5 * base


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_anomaly_scores_cover_every_current_row(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    scored = reports.flight_anomaly_scoring(spark, src)
    assert scored.count() == latest_delivery_rows(storage.flightlist(spark, src)).count()
    assert scored.where("score IS NULL OR score < 0").count() == 0
    worst = scored.orderBy(F.desc("score")).first()
    assert worst.score >= scored.agg(F.avg("score")).first()[0]


def test_month_reload_twice_equals_once_and_leaves_other_months(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    warehouse = storage.fresh_location(spark, "reload")
    once = maintenance.flights_month_reload(spark, src, warehouse)
    first = once.collect()
    twice = maintenance.flights_month_reload(spark, src, warehouse)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, first), key=repr)
    _same(twice, loads.flights_fact_load(spark, src))
    one = next(r.month for r in first if r.month is not None)
    doubled = storage.flightlist(spark, src).unionByName(storage.flightlist(spark, src))
    maintenance.reload_months(doubled, f"{warehouse}/airtraffic", [one])
    after = read_fact_table(spark, f"{warehouse}/airtraffic")
    in_month = sum(1 for r in first if r.month == one)
    assert after.where(F.col("month") == one).count() == 2 * in_month
    others = spark.createDataFrame([r for r in first if r.month != one], once.schema)
    _same(after.where(F.col("month").isNull() | (F.col("month") != one)), others)


def test_latest_delivery_merge_is_order_independent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    raw = storage.flightlist(spark, src)
    want = derive_fact(latest_delivery_rows(raw))
    cut = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = raw.where(F.col("ingested_at") <= cut), raw.where(F.col("ingested_at") > cut)
    for order in ((early, late), (late, early), (raw, raw)):
        path = f"{storage.fresh_location(spark, 'merge')}/airtraffic"
        for part in order:
            maintenance.merge_latest_deliveries(spark, part, path)
        _same(read_fact_table(spark, path), want)


def test_merge_rewrites_only_months_with_replaced_rows(spark):
    path = f"{storage.fresh_location(spark, 'merge')}/airtraffic"
    columns = "callsign, typecode, origin, destination, latitude_1, longitude_1, latitude_2, longitude_2, day, file_name, ingested_at"

    def merge(*rows):
        landed = spark.createDataFrame(rows, "day string, file_name string, at string")
        values = "'AAA1', 'A320', 'A', 'B', '0', '0', '1', '1', day, file_name, timestamp(at)"
        landed = landed.selectExpr(*(f"{v} AS {c}" for v, c in zip(values.split(", "), columns.split(", "))))
        return {str(month) for month in maintenance.merge_latest_deliveries(spark, landed, path)}

    def files(month):
        return {f for f in read_fact_table(spark, path).inputFiles() if f"month={month}" in f}

    january, february, march = "2024-01-01", "2024-02-01", "2024-03-01"
    assert merge((january, "a", january), (february, "b", january), (march, "b", january)) == {january, february, march}
    before = {month: files(month) for month in (january, february)}
    assert merge((january, "c", february), (february, "b", february), (february, "b", february)) == {january, february, march}
    assert before[january] < files(january) and not before[february] & files(february)
    assert merge((january, "b", january)) == set()
    found = sorted((str(r.month), r.file_name) for r in read_fact_table(spark, path).collect())
    assert found == [(january, "a"), (january, "c"), (february, "b"), (february, "b")]


def test_quarantine_plus_accepted_equals_input(spark, data_dir):
    src = f"{data_dir}/odd"
    warehouse = storage.fresh_location(spark, "quarantine")
    quarantined = maintenance.flight_rows_quarantine(spark, src, warehouse)
    accepted = read_fact_table(spark, f"{warehouse}/airtraffic")
    assert quarantined.count() + accepted.count() == storage.flightlist(spark, src).count()
    assert accepted.where("day IS NULL OR distance IS NULL").count() == 0
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing_required", "bad_day", "bad_coordinates"}
