"""Row-level rules on small hand-built inputs, including malformed rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.functions import columns as C
from contrail.operators import dimensions, flights, manifests
from contrail.sources import storage
from contrail.sources.schemas import FACT_COLUMNS


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_day_and_month_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cases = [
            ("2020-03-01 00:00:00+00:00", dt.date(2020, 3, 1), dt.date(2020, 3, 1)),
            ("2020-03-31 23:30:00-05:00", dt.date(2020, 3, 31), dt.date(2020, 3, 1)),
            ("2020-02-29", dt.date(2020, 2, 29), dt.date(2020, 2, 1)),
            ("2020-02-30 00:00:00+00:00", None, dt.date(2020, 2, 1)),
            ("2020-13-01", None, None),
            ("garbage", None, None),
            (None, None, None),
        ]
        df = _one_col(spark, [c[0] for c in cases], "day")
        got = df.select("day", C.flight_day("day").alias("d"), C.month_start("day").alias("m")).collect()
        assert [(r.day, r.d, r.m) for r in got] == cases
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles"])
def test_dates_ignore_session_time_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = _one_col(spark, ["2020-03-01 00:00:00+00:00"], "day")
        row = df.select(C.flight_day("day").alias("d"), C.month_start("day").alias("m")).first()
        assert row.d == dt.date(2020, 3, 1) and row.m == dt.date(2020, 3, 1)
        secs = spark.createDataFrame([("2020-03-01 00:30:00+00:00",)], "t string").select(
            C.utc_date_of(C.utc_epoch_seconds("t")).alias("d"), C.utc_hour_of(C.utc_epoch_seconds("t")).alias("h")
        ).first()
        assert secs.d == dt.date(2020, 3, 1) and secs.h == 0
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


DISTANCES = [
    (("0", "0", "0", "0"), 0.0, "short-haul"),
    (("0", "0", "0", "1"), 111.23, "short-haul"),
    (("0", "179.5", "0", "-179.5"), 111.23, "short-haul"),
    (("0", "0", "0", "13.48"), 1499.38, "short-haul"),
    (("0", "0", "0", "13.49"), 1500.49, "medium-haul"),
    (("0", "0", "0", "35.96"), 3999.82, "medium-haul"),
    (("0", "0", "0", "35.97"), 4000.94, "long-haul"),
    (("51.47", "-0.45", "40.64", "-73.78"), 5542.25, "long-haul"),
    (("0", "0", "0", "180"), 20021.37, "long-haul"),
    (("1.4", "0", "-1.4", "180"), 20021.37, "long-haul"),
    (("abc", "0", "0", "0"), None, None),
    (("NaN", "0", "0", "0"), None, None),
    (("inf", "0", "0", "0"), None, None),
    ((" ", "0", "0", "0"), None, None),
]


@pytest.mark.parametrize("coords,km,category", DISTANCES)
def test_distance_and_category(spark, coords, km, category):
    df = spark.createDataFrame([coords], "a string, b string, c string, d string")
    row = df.select(C.great_circle_km("a", "b", "c", "d").alias("km")).select(
        "km", C.haul_category("km").alias("cat")
    ).first()
    if km is None:
        assert row.km is None and row.cat is None
    else:
        assert row.km == pytest.approx(km, abs=0.01)
        assert row.cat == category


def test_distance_is_symmetric_and_bounded(spark, data_dir):
    raw = storage.flightlist(spark, f"{data_dir}/sf0.01")
    out = raw.select(
        C.great_circle_km("latitude_1", "longitude_1", "latitude_2", "longitude_2").alias("ab"),
        C.great_circle_km("latitude_2", "longitude_2", "latitude_1", "longitude_1").alias("ba"),
    ).agg(F.max(F.abs(F.col("ab") - F.col("ba"))).alias("asym"), F.max("ab").alias("top")).first()
    assert out.asym < 0.01 and out.top <= 20021.38


@pytest.mark.parametrize(
    "before_cast,category",
    [
        (1499.99, "short-haul"),
        (1499.99996, "medium-haul"),
        (1500.0, "medium-haul"),
        (4000.0, "medium-haul"),
        (4000.0001, "medium-haul"),
        (4000.01, "long-haul"),
        (float("nan"), None),
    ],
)
def test_category_limits_after_float_rounding(spark, before_cast, category):
    df = spark.createDataFrame([(before_cast,)], "d double").select(F.col("d").cast("float").alias("d"))
    assert df.select(C.haul_category("d").alias("c")).first().c == category


def test_airline_prefix(spark):
    df = _one_col(spark, ["ABCD1", "N123AB", "abc1", " ABC1"], "callsign")
    got = [r.p for r in df.select(C.airline_prefix("callsign").alias("p")).collect()]
    assert got == ["ABC", "", "", ""]


def test_required_values_dropped_before_cast(spark):
    base = dict(
        callsign="ABC1", typecode="T1", origin="A", destination="B", day="2024-01-05 00:00:00+00:00",
        latitude_1="1", longitude_1="1", latitude_2="2", longitude_2="2", file_name="f", ingested_at=None,
    )
    rows = []
    for v in [None, "", " ", "NaN"]:
        r = dict(base)
        r["latitude_1"] = v
        rows.append(r)
    schema = ", ".join(f"{k} string" for k in base if k != "ingested_at") + ", ingested_at timestamp"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    out = flights.derive_fact(df)
    assert out.columns == list(FACT_COLUMNS)
    assert out.count() == 3
    assert out.where("distance IS NULL AND flight_category IS NULL").count() == 3


def test_dedup_keeps_first_by_other_columns(spark):
    df = spark.createDataFrame(
        [("A", "z"), ("A", "b"), ("A", None), ("a", "q"), (None, "m"), (None, "n")], "k string, v string"
    )
    got = sorted((r.k or "", r.v) for r in dimensions.dedup_by_key(df, ["k"]).collect())
    assert got == [("", "m"), ("A", "b"), ("a", "q")]


def test_dedup_does_not_depend_on_partitioning(spark, data_dir):
    types = storage.type_designators(spark, f"{data_dir}/odd")
    a = dimensions.aircraft_types_dim(types.repartition(1))
    b = dimensions.aircraft_types_dim(types.repartition(7, "ModelFullName"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_airline_dedup_prefers_active_then_lowest_index(spark):
    schema = "index bigint, airline_name string, alias string, airline_iata_code string, airline_icao_code string, airline_callsign_id string, country string, active string"
    rows = [
        (5, "Old", "\\N", None, "XAA", None, "X", "N"),
        (9, "New", "\\N", None, "XAA", None, "X", "Y"),
        (3, "Gone", "\\N", None, "XAB", None, "X", "N"),
        (4, "Gone too", "\\N", None, "XAB", None, "X", None),
        (1, "Lower", "\\N", None, "xab", None, "X", "Y"),
        (2, "Padded", "\\N", None, "XAC ", None, "X", "Y"),
        (6, "Marker", "\\N", None, "\\N", None, "X", "Y"),
    ]
    got = {r.airline_icao_code: r["index"] for r in dimensions.airline_dim_dedup(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"XAA": 9, "XAB": 3}


def test_csv_binds_by_position_and_schema_reader(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("x,y\n1,2\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("y,x\n3,4\n")
    rows = sorted(tuple(r) for r in storage.scan_csv_glob(spark, f"{folder}/*.csv").collect())
    assert rows == [("1", "2"), ("3", "4")]
    with pytest.raises(Exception):
        storage.scan_csv_glob(spark, f"{folder}/*.csv", enforceSchema="false").collect()
    dat = os.path.join(folder, "airlines.dat")
    with open(dat, "w") as f:
        # Made-up airline lines: a bad index, a quoted comma, the \N marker, a short line.
        f.write('x,"A, B",\\N,"","XAA","C","D","n"\n3,"Short"\n')
    got = storage.scan_csv_schema(spark, dat).collect()
    assert got[0]["index"] is None and got[0]["airline_name"] == "A, B" and got[0]["alias"] == "\\N"
    assert got[1]["index"] == 3 and got[1]["active"] is None


def test_append_twice_doubles_and_dynamic_overwrite_replaces_month(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    m1, m2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    df = spark.createDataFrame([(i, m1 if i < 4 else m2) for i in range(6)], "v int, month date")
    storage.sink_append_partitioned(df, path)
    storage.sink_append_partitioned(df, path)
    assert spark.read.parquet(path).count() == 12
    storage.overwrite_partitions(df.where(F.col("month") == m1), path)
    assert spark.read.parquet(path).count() == 8


def test_manifest_parsing_rules(spark):
    # Made-up record pages: a decoy <pre>, an escaped manifest, a page with no
    # manifest and one whose JSON is cut short.
    good = (
        '<pre>other</pre><pre style="white-space: pre-wrap;">'
        + '{"metadata":{"version":"2"},"files":[{"key":"a.csv.gz"},{"key":"r.md"},'
        + '{"key":"b.csv.gz.md5"},{"key":"C.CSV.GZ"},{"key":"a.csv.gz"}]}'.replace('"', "&quot;")
        + "</pre>"
    )
    pages = spark.createDataFrame(
        [
            (1, "https://r/1", good),
            (2, "https://r/2", "<html>nothing here</html>"),
            (3, None, '<pre style="white-space: pre-wrap;">{"files":[{"key":"x.csv.gz"}</pre>'),
            (4, None, '<pre style="white-space: pre-wrap;">{"files":[{"key":"y.csv.gz"}]}</pre>'),
        ],
        "page_id bigint, record_url string, html string",
    )
    urls = sorted((r.page_id, r.url) for r in manifests.manifest_file_urls(pages).collect())
    assert urls == [
        (1, "https://r/1/files/a.csv.gz"),
        (1, "https://r/1/files/a.csv.gz"),
        (1, "https://r/1/files/b.csv.gz.md5"),
        (4, None),
    ]
    parsed = {r.page_id: r for r in manifests.manifest_parse(pages).collect()}
    assert parsed[1].version == "2" and len(parsed[1].files) == 5
    assert parsed[2].files is None and parsed[3].files is None and parsed[3].version is None


def test_rotations_for_one_busy_transponder_match_sorted_order(spark):
    import random

    from contrail.operators.aircraft import aircraft_rotations

    rnd = random.Random(7)
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    legs = set()
    # Made-up legs of one transponder code: overlapping, same-start and
    # hours-apart legs, some with unknown airports.
    for _ in range(400):
        start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        end = start + dt.timedelta(minutes=rnd.randrange(-30, 300))
        origin = rnd.choice(["AAAA", "BBBB", "CCCC", None])
        dest = rnd.choice(["AAAA", "BBBB", "CCCC", None])
        legs.add((start, end, origin, dest))
    text = "%Y-%m-%d %H:%M:%S+00:00"
    rows = [("beef01", s.strftime(text), e.strftime(text), o, d) for s, e, o, d in legs]
    raw = spark.createDataFrame(rows, "icao24 string, firstseen string, lastseen string, origin string, destination string")
    got = {
        (r.firstseen.timestamp(), r.lastseen.timestamp(), r.origin, r.destination): (r.prev_destination, r.ground_minutes)
        for r in aircraft_rotations(raw).collect()
    }

    def key(leg):
        return (leg[0], leg[1], leg[2] is not None, leg[2] or "", leg[3] is not None, leg[3] or "")

    ordered = sorted(legs, key=key)
    assert len(got) == len(ordered)
    for i, (s, e, o, d) in enumerate(ordered):
        prev = ordered[i - 1] if i else None
        want = (None, None) if prev is None else (prev[3], (s - prev[1]).total_seconds() / 60)
        assert got[(s.timestamp(), e.timestamp(), o, d)] == want
