"""The landed-CSV loader: gzipped shard files with headers, file name and
landing time taken from the files themselves."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from contrail.plans import loads
from contrail.sources import storage
from contrail.sources.schemas import FLIGHT_SOURCE_COLUMNS


def _write_shard(folder, name, rows, landed):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as f:
        f.write(",".join(FLIGHT_SOURCE_COLUMNS) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")
    stamp = landed.timestamp()
    os.utime(path, (stamp, stamp))


def test_loader_takes_file_name_and_landing_time_from_files(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up shard lines: a complete flight, one without a callsign, one with
    # a non-numeric coordinate, and a callsign with a trailing space.
    line = ["ABC1", "", "abc123", "XR-AB", "T1", "AAAA", "BBBB", "2024-01-03 08:00:00+00:00",
            "2024-01-03 10:00:00+00:00", "2024-01-03 00:00:00+00:00", "0", "0", "1", "0", "10", "1"]
    no_callsign = [""] + line[1:]
    bad_coord = line[:10] + ["NaN"] + line[11:]
    padded = ['"ABC2 "'] + line[1:]
    first = dt.datetime(2024, 2, 1, 6, 0, tzinfo=dt.timezone.utc)
    again = dt.datetime(2024, 3, 1, 6, 0, tzinfo=dt.timezone.utc)
    os.makedirs(f"{base}/d1")
    os.makedirs(f"{base}/d2")
    _write_shard(f"{base}/d1", "flightlist_202401_s001.csv.gz", [line, no_callsign, bad_coord, padded], first)
    _write_shard(f"{base}/d2", "flightlist_202401_s001.csv.gz", [line], again)

    raw = loads.read_landed_csv(spark, f"{base}/*/*.csv.gz")
    assert raw.columns == list(FLIGHT_SOURCE_COLUMNS) + ["file_name", "ingested_at"]
    got = {(r.file_name, r.ingested_at.timestamp()) for r in raw.select("file_name", "ingested_at").collect()}
    assert got == {("flightlist_202401_s001.csv.gz", first.timestamp()), ("flightlist_202401_s001.csv.gz", again.timestamp())}

    fact = loads.load_fact_from_csv(spark, f"{base}/*/*.csv.gz", storage.fresh_location(spark, "csv"))
    rows = fact.collect()
    assert len(rows) == 4
    assert sorted(r.callsign for r in rows) == ["ABC1", "ABC1", "ABC1", "ABC2 "]
    assert sum(r.distance is None for r in rows) == 1
    assert {r.callsign_airline for r in rows} == {"ABC"}
