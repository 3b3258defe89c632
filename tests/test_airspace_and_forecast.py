"""Airspace load, airport filling, fleets, forecasts and name matches on invented rows and by their laws."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail.operators import airlines, airspace, fleets, flights, history, manifests, names, tracks
from contrail.operators.forecast import daily_departures_forecast
from contrail.plans import reports, steps
from contrail.sources import storage


def test_peak_equals_a_count_of_every_minute(spark):
    rng, start = random.Random(5), datetime(2024, 1, 1)
    spans = [(f"a{i}", start + timedelta(minutes=m), start + timedelta(minutes=m + rng.choice([0, 1, 30, 400, 2000])))
             for i, m in enumerate(rng.choices(range(4000), k=300))]
    text = [(i, f"{s}+00:00", f"{e}+00:00") for i, s, e in spans]
    found = airspace.airborne_peak_daily(spark.createDataFrame(text * 2, "icao24 string, firstseen string, lastseen string"))
    expected = {}
    for minute in range(4000 + 2000):
        now = start + timedelta(minutes=minute)
        aloft = {i for i, s, e in spans if s <= now < e}
        if aloft:
            seen, peak, at = expected.get(now.date(), (set(), 0, None))
            expected[now.date()] = (seen | aloft, *((len(aloft), now) if len(aloft) > peak else (peak, at)))
    rows = found.select("day", "flights", "peak", F.date_format("peak_at", "yyyy-MM-dd HH:mm:ss")).collect()
    offset = spark.sql("SELECT date_format(timestamp_seconds(1704067200), 'yyyy-MM-dd HH:mm:ss')").head()[0]
    shift = datetime.fromisoformat(offset) - start
    assert {r[0]: (r[1], r[2], datetime.fromisoformat(r[3]) - shift) for r in rows} == {
        d: (len(seen), peak, at) for d, (seen, peak, at) in expected.items()
    }


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6373.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_airport_at_the_date_line_and_the_poles(spark):
    rng = random.Random(6)
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (-89.95, -60.0), (60.0, 0.0)]
    airports = {f"A{i:03}": (min(90.0, max(-90.0, la + rng.gauss(0, 0.4))), (lo + rng.gauss(0, 0.4) + 180) % 360 - 180)
                for i, (la, lo) in enumerate(places * 12)}
    airports |= {"B": (10.0, 10.0), "A": (10.0, 10.0)}
    points = [(min(90.0, max(-90.0, la + rng.gauss(0, 0.4))), (lo + rng.gauss(0, 0.6) + 180) % 360 - 180) for la, lo in places * 40]
    points += [(10.1, 10.0), (10.0, 10.46), (0.0, 180.0), (90.0, 0.0)]
    rows = [(str(i), None, "KEEP", str(la), str(lo)) for i, (la, lo) in enumerate(points)]
    rows += [("nan", None, None, "NaN", "1"), ("text", None, "KEEP", "", None), ("full", "X", "Y", "10", "10")]
    raw = spark.createDataFrame(rows, "icao24 string, origin string, destination string, latitude_1 string, longitude_1 string").select(
        "*", F.lit("t").alias("firstseen"), F.lit("f").alias("file_name"), F.lit("").alias("latitude_2"), F.lit("0").alias("longitude_2")
    )
    positions = spark.createDataFrame([(c, 1, *p) for c, p in airports.items()], "airport string, observations long, latitude double, longitude double")
    found = {r.icao24: r for r in airspace.missing_airports_fill(raw, positions).collect()}
    assert set(found) == {r[0] for r in rows} - {"full"}
    assert found["nan"].origin is found["text"].origin is found["nan"].destination is None
    for i, point in enumerate(points):
        distance, code = min((km(point, p), c) for c, p in airports.items())
        row = found[str(i)]
        assert row.destination == "KEEP" and row.destination_km is None
        assert row.origin == (code if distance <= 50 else None), (point, code, distance)
        assert row.origin is None or math.isclose(row.origin_km, distance, rel_tol=1e-6, abs_tol=1e-6)


def test_slumps_with_ties_gaps_and_steady_airlines(spark):
    counts = {"AAA": [4, 4, 2, 0, 2, 4], "BBB": [1, 2, 3], "CCC": [0, 0, 5, 1, 1, 1], "": [9]}
    rows = [(a, date(2024, m, 1)) for a, series in counts.items() for m, n in enumerate(series, 1) for _ in range(n)]
    found = airlines.airline_slump_recovery(spark.createDataFrame(rows, "callsign_airline string, month date"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "AAA": (date(2024, 1, 1), 4, date(2024, 4, 1), 0, 1.0, date(2024, 6, 1)),
        # No later month of any airline is missing from a series, even where the airline itself did not fly.
        "BBB": (date(2024, 3, 1), 3, date(2024, 4, 1), 0, 1.0, None),
        "CCC": (date(2024, 3, 1), 5, date(2024, 4, 1), 1, 0.8, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_counts_of_four_weeks_before(spark, data_dir, scale):
    table = flights.current_flights(storage.flightlist(spark, f"{data_dir}/{scale}"), with_distance=False).select("origin", "day").checkpoint()
    counts = {(r.origin, r.day): r["count"] for r in table.groupBy("origin", "day").count().collect() if r.day}
    last = max(d for _, d in counts)
    rows = daily_departures_forecast(table).collect()
    first = last - timedelta(days=27)
    assert {(r.origin, r.day) for r in rows} == {(o, first + timedelta(days=i)) for o in {o for o, d in counts if d < first} for i in range(28)}
    assert all(r.actual == counts.get((r.origin, r.day), 0) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    plain = sum((counts.get((r.origin, r.day - timedelta(days=28)), 0) - r.actual) ** 2 for r in rows)
    assert error <= 0.75 * plain


def test_forecast_ignores_the_flights_it_forecasts(spark):
    old = [("AAAA", date(2024, 1, 1) + timedelta(days=i)) for i in range(200) for _ in range(1 + i % 7 // 5)]
    last = ("BBBB", date(2024, 9, 1))
    one = daily_departures_forecast(spark.createDataFrame([*old, last], "origin string, day date"))
    new = [("AAAA", date(2024, 8, 20))] * 50
    two = daily_departures_forecast(spark.createDataFrame([*old, last, *new], "origin string, day date"))
    assert sorted((r.day, r.forecast) for r in one.collect()) == sorted((r.day, r.forecast) for r in two.collect())
    assert {r.origin for r in two.collect()} == {"AAAA"}
    assert daily_departures_forecast(spark.createDataFrame([], "origin string, day date")).collect() == []


def test_fleet_estimates_are_close_and_can_be_extended(spark, data_dir):
    raw = storage.flightlist(spark, f"{data_dir}/sf0.1")
    rows = flights.current_flights(raw, ("icao24",), with_distance=False).select("callsign_airline", "day", "icao24").checkpoint()
    early, late = rows.where("day < '2024-01-01'"), rows.where("day >= '2024-01-01'")
    summaries = fleets.daily_fleet_summaries(early).union(fleets.daily_fleet_summaries(late)).checkpoint()
    periods = fleets.calendar_periods(summaries)
    assert {(r.period_start, r.period_end) for r in periods.collect()} >= {
        (date(2024, 1, 1), date(2024, 12, 31)), (date(2024, 1, 1), date(2024, 3, 31)), (date(2023, 10, 1), date(2023, 12, 31))
    }
    inside = F.col("day").between(F.col("period_start"), F.col("period_end"))
    exact = rows.where("callsign_airline != ''").join(F.broadcast(periods), inside).groupBy("period_start", "period_end", "callsign_airline")
    exact = {tuple(r)[:3]: tuple(r)[3:] for r in exact.agg(F.count(F.lit(1)), F.count_distinct("icao24")).collect()}
    found = fleets.fleet_size(summaries, periods).collect()
    assert {tuple(r)[:3]: r.flights for r in found} == {k: n for k, (n, _) in exact.items()}
    errors = []
    for r in found:
        true = exact[tuple(r)[:3]][1]
        assert abs(r.aircraft_approx - true) <= (2 if true <= 100 else 0.15 * true)
        errors += [abs(r.aircraft_approx - true) / true] if true > 100 else []
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_name_matches_ignore_case_and_repeated_spaces(spark):
    lines = [("Air  Nova", "NOV"), ("AIR NOVA ", "NOV"), ("Air Nova", "ANV"), ("Ai", "A"), ("aI", "A"), ("", "NOV"), ("  ", None), ("Ünited", "\\N"), ("ünited", "\\N")]
    found = names.airline_name_matches(spark.createDataFrame(lines, "airline_name string, airline_icao_code string"))
    assert {(r.name_a, r.name_b): (round(r.similarity, 3), r.shared_codes) for r in found.collect()} == {
        ("AIR NOVA ", "Air  Nova"): (1, ["NOV"]), ("AIR NOVA ", "Air Nova"): (1, []), ("Air  Nova", "Air Nova"): (1, []),
        ("Ai", "aI"): (1, ["A"]), ("Ünited", "ünited"): (0.6, []),
    }


def test_history_holds_the_lines_of_every_release(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        versions = storage.airline_line_versions(spark, f"{data_dir}/{scale}")
        dated = history.airline_dim_history(versions).checkpoint()
        for released in history.release_dates(versions):
            valid = dated.where((F.col("valid_from") <= F.lit(released)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(released))))
            lines = versions.where((F.col("released") == F.lit(released)) & ~F.col("airline_icao_code").isin("", "\\N")).drop("released")
            assert sorted(map(repr, valid.drop("valid_from", "valid_to").collect())) == sorted(map(repr, lines.distinct().collect()))


@pytest.mark.parametrize("text", ["{'files':[{'key':'a.csv.gz'}]}", '{"files":[{"key":"a.csv.gz","size":NaN}]}', '{"files":[{"key":"a.csv.gz"}]}]',
                                  '{"files":[{"key":"a.csv.gz"}]} more', '{"files":[{"key":"a.csv.gz"}]},{}', '{"files":[{"key":"a.csv.gz"}', "", '{"files":[{"key":"a.csv.gz"}]}'])
def test_only_valid_manifests_list_files(spark, text):
    # Made-up manifests; only the last is one valid JSON object.
    page = f'<pre style="white-space: pre-wrap;">{text}</pre>'
    pages = spark.createDataFrame([(1, "https://records.example.org/record/1", page)], "page_id long, record_url string, html string")
    expected = 1 if text == '{"files":[{"key":"a.csv.gz"}]}' else 0
    assert manifests.manifest_file_urls(pages).count() == expected


def test_cast_coordinates_are_the_nearest_32_bit_numbers(spark, data_dir):
    import numpy as np

    source = f"{data_dir}/odd"
    columns = ["latitude_1", "longitude_1", "latitude_2", "longitude_2"]

    def number(text):
        try:
            return np.float32(text).item()
        except ValueError:
            return None

    landed = flights.drop_incomplete(storage.flightlist(spark, source)).select(*columns).collect()
    cast = steps.cast_coordinates(spark, source).select(*columns)
    assert {t for _, t in cast.dtypes} == {"float"}
    assert sorted(map(repr, (tuple(r) for r in cast.collect()))) == sorted(repr(tuple(number(v) for v in r)) for r in landed)


def test_stored_fleet_summaries_answer_given_periods(spark, data_dir):
    periods = spark.createDataFrame([(date(2024, 2, 27), date(2024, 3, 2))], "period_start date, period_end date")
    found = reports.fleet_size_any_period(spark, f"{data_dir}/sf0.001", periods)
    current = flights.current_flights(storage.flightlist(spark, f"{data_dir}/sf0.001")).where(F.col("day").between("2024-02-27", "2024-03-02"))
    assert found.agg(F.sum("flights")).head()[0] == current.where("callsign_airline != ''").count()


def test_tracks_are_joined_across_midnight_and_in_turn(spark):
    # Made-up tracks of one aircraft: three that make one flight, a gap of over 12 hours, and another callsign.
    rows = [("A1", "AAAA", None, "05 20:00:00", "05 22:00:00"), ("A1", None, None, "06 01:00:00", "06 02:00:00"),
            ("A1", None, "BBBB", "06 14:00:00", "06 15:00:00"), ("A1", None, None, "07 20:00:00", "07 21:00:00"),
            ("A1", None, None, "08 09:00:01", "08 10:00:00"), ("B2", None, "CCCC", "08 11:00:00", "08 12:00:00")]
    rows = [("x", c, o, d, f"2024-03-{s}+00:00", f"2024-03-{e}+00:00", "0", "0", "0", "45") for c, o, d, s, e in rows]
    names_ = "icao24, callsign, origin, destination, firstseen, lastseen, latitude_1, longitude_1, latitude_2, longitude_2"
    raw = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in names_.split(", ")))
    found = tracks.broken_flights_joined(raw).select("callsign", "origin", "destination", "tracks", "flight_category").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("A1", "AAAA", "BBBB", 3, "long-haul"), ("A1", None, None, 1, "long-haul"), ("A1", None, None, 1, "long-haul"), ("B2", None, "CCCC", 1, "long-haul")],
        key=repr,
    )


def test_tracks_are_dealt_by_aircraft_and_day_only(spark, data_dir):
    joined = tracks.broken_flights_joined(storage.flightlist(spark, f"{data_dir}/sf0.001"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not [line for line in dealt if "longitude_2" in line]
