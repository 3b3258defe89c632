"""Earliest arrivals and month-end refreshes against plain recomputations."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from contrail.operators.flights import LATEST_DELIVERY_ROWS_SQL
from contrail.operators.journeys import earliest_arrivals
from contrail.plans import maintenance, reports


def scanned(legs, source, begin):
    """First arrivals found by taking all legs in the order in which they leave."""
    reached = {source: begin}
    for origin, destination, left, landed in sorted(legs, key=lambda leg: leg[2]):
        if origin in reached and reached[origin] <= left:
            reached[destination] = min(landed, reached.get(destination, landed))
    return reached


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_earliest_arrivals_match_a_scan_in_time_order(spark, data_dir, duck, scale):
    source_dir = f"{data_dir}/{scale}"
    _, legs = duck(source_dir, f"""
        SELECT * FROM (SELECT origin, destination, epoch(TRY_CAST(firstseen AS TIMESTAMPTZ)) AS a,
            epoch(TRY_CAST(lastseen AS TIMESTAMPTZ)) AS z FROM ({LATEST_DELIVERY_ROWS_SQL}) r) t
        WHERE origin IS NOT NULL AND destination IS NOT NULL AND z > a""")
    left = [leg[0] for leg in legs]
    source = min(set(left), key=lambda code: (-left.count(code), code))
    begin = min(leg[2] for leg in legs) // 86_400 * 86_400
    found = reports.earliest_arrival_by_airport(spark, source_dir).selectExpr("airport", "unix_seconds(reached_at) AS at", "hours").collect()
    expected = scanned(legs, source, begin)
    assert {r.airport: r.at for r in found} == expected and len(found) == len(expected) > 5
    assert all(r.hours == (r.at - begin) / 3600 for r in found)


def test_travellers_wait_but_never_leave_before_they_arrive(spark):
    at = "2024-01-01 {}:00+00:00".format
    rows = [
        ("A", "B", at("08:00"), at("10:00")), ("B", "C", at("09:59"), at("10:30")), ("B", "C", at("10:00"), at("12:00")),
        ("A", "C", at("11:00"), at("13:00")), ("C", "D", at("12:00"), at("12:30")), ("D", "A", at("12:30"), at("14:00")),
        ("B", "E", at("11:00"), at("11:00")), ("B", None, at("11:00"), at("12:00")), ("F", "G", at("11:00"), at("12:00")),
    ]
    raw = spark.createDataFrame([*rows, rows[0]], "origin string, destination string, firstseen string, lastseen string")
    start = datetime(2024, 1, 1, 8, tzinfo=timezone.utc)
    hours = lambda *args: {r.airport: r.hours for r in earliest_arrivals(raw, *args).collect()}
    assert hours("A", start) == {"A": 0.0, "B": 2.0, "C": 4.0, "D": 4.5}
    assert hours() == {"A": 0.0, "B": 10.0, "C": 12.0, "D": 12.5}
    assert hours("X", start) == {"X": 0.0}
    assert earliest_arrivals(raw.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["odd"])
def test_refreshes_revise_figures_like_full_recounts(spark, data_dir, duck, scale):
    source_dir = f"{data_dir}/{scale}"
    columns, expected = duck(source_dir, maintenance.MONTHLY_REFRESH_REVISIONS_SQL)
    found = maintenance.monthly_refresh_revisions(spark, source_dir)
    assert found.columns == columns
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
