"""Streaming jobs over a small landing folder built by the test: three
deliveries, one of them a re-delivery with a changed row and a repeat."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from contrail.operators.flights import derive_fact
from contrail.streaming import flights as streams

COLS = [f.name for f in streams.LANDED_SCHEMA.fields]


def _row(callsign, origin, dest, lat2, first, file_name, ingested):
    # Made-up flight rows for the test.
    values = dict(
        callsign=callsign, number=None, icao24="abc123", registration="XR-TEST", typecode="T1",
        origin=origin, destination=dest, firstseen=first, lastseen=first.replace("08:", "17:"),
        day=first[:10] + " 00:00:00+00:00", latitude_1="0", longitude_1="0", altitude_1="1",
        latitude_2="0", longitude_2=lat2, altitude_2="1", file_name=file_name, ingested_at=ingested,
    )
    return tuple(values[c] for c in COLS)


def _land(spark, folder, deliveries):
    for seq, rows in enumerate(deliveries):
        df = spark.createDataFrame(
            [r[:-1] + (dt.datetime.fromisoformat(r[-1]),) for r in rows], streams.LANDED_SCHEMA
        )
        out = f"{folder}/staged-{seq}"
        df.coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        target = f"{folder}/incoming/d{seq:03d}.parquet"
        os.makedirs(f"{folder}/incoming", exist_ok=True)
        os.rename(f"{out}/{part}", target)
        os.utime(target, (time.time() - 1000 + seq, time.time() - 1000 + seq))
    return f"{folder}/incoming"


def _deliveries():
    a = "flightlist_202401_s001.csv.gz"
    b = "flightlist_202402_s001.csv.gz"
    first = [
        _row("ABC1", "AAAA", "BBBB", "40", "2024-01-03 08:10:00+00:00", a, "2024-02-01 00:00:00"),
        _row("ABC1", "AAAA", "BBBB", "40", "2024-01-03 08:10:00+00:00", a, "2024-02-01 00:00:00"),
        _row("ABC2", "BBBB", "AAAA", "1", "2024-01-04 08:20:00+00:00", a, "2024-02-01 00:00:00"),
    ]
    second = [
        _row("ABC3", "AAAA", "CCCC", "45", "2024-02-05 08:00:00+00:00", b, "2024-03-01 00:00:00"),
        _row(None, "AAAA", "CCCC", "45", "2024-02-06 08:00:00+00:00", b, "2024-03-01 00:00:00"),
    ]
    resent = [
        _row("ABC1", "AAAA", "BBBB", "40", "2024-01-03 08:10:00+00:00", a, "2024-03-20 00:00:00"),
        _row("ABC2", "BBBB", "AAAA", "2", "2024-01-04 08:20:00+00:00", a, "2024-03-20 00:00:00"),
    ]
    return [first, second, resent]


def _all_rows(spark):
    rows = [r for d in _deliveries() for r in d]
    return spark.createDataFrame([r[:-1] + (dt.datetime.fromisoformat(r[-1]),) for r in rows], streams.LANDED_SCHEMA)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_shuffles_the_rows_once(spark, capsys):
    row = {c: "x" for c in streams.COPY_KEY}
    rows = [{**row, "ingested_at": dt.datetime(2024, 1, day)} for day in (2, 1)] + [{**row, "typecode": None}]
    batch = spark.createDataFrame(rows, streams.LANDED_SCHEMA)
    new = streams.first_copies(batch, batch.where("typecode IS NULL"))
    capsys.readouterr()
    new.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [(r.typecode, r.ingested_at) for r in new.collect()] == [("x", dt.datetime(2024, 1, 1))]
