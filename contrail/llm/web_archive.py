"""Web archives (WARC) with a two-level capture index.

Spark's text writer writes the archives: a record ends with two line breaks,
which serve as the line separator, so the files are plain WARC files on any storage
that Spark reaches.  The index lists every capture by its URL with the host
reversed.  Its sorted lines are stored in compressed blocks, and a sparse
directory names the first and last key of each block, so that a lookup opens only
the blocks that can hold a URL and then reads only the records' byte ranges.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import bounded_broadcast
from contrail.sources.storage import fresh_location, input_table

# Payloads shorter than this are always stored in full.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 2_000
LINES_PER_BLOCK = 1_000
# Byte ranges of so many archive files, 16 bytes a record, are sent to every executor.
FILES_TO_BROADCAST = 1_000

_END = "\r\n"
_CAPTURE = "key string, file string, offset long, length long"


def url_key(url: Column) -> Column:
    """URL with the host reversed, as in ``org,example,www)/path``; sites and their subdomains sort together."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.when(host == "", url).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """One WARC record for each row of ``page_id, url, html``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the smallest
    page_id is stored; the others refer to it.  A null html is an empty payload.
    Control characters in a URL are written as spaces.  Other columns are left out.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload)
    keys = pages.select("page_id", F.sha2(payload, 256).alias("digest"), size.alias("size"))
    keys = keys.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest").checkpoint()
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("other"))
    firsts = firsts.where("refers_to != other").drop("other")
    revisits = keys.join(firsts, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    rows = pages.join(bounded_broadcast(revisits), "page_id", "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), size, F.lit(_END * 2)
    )
    block = F.when(again, http).otherwise(F.concat(http, payload))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x1F]", " ")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2(payload, 256)),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), block)
    rows.select(record.alias("value")).write.options(lineSep=_END * 2, maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split(_END)[1:] if ": " in line)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def write_index(spark: SparkSession, archive_path: str, path: str) -> None:
    """Index of all records of the archives: blocks of sorted captures and the directory of blocks."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1), strict=True):
                content, at, rows = value.as_buffer().to_pybytes(), 0, []
                while at < len(content):
                    head = content.index(b"\r\n\r\n", at)
                    fields = _headers(content[at:head])
                    end = head + 4 + int(fields["Content-Length"])
                    rows.append((fields.get("WARC-Target-URI", ""), name.as_py(), at, end - at))
                    at = end + 4
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["key", "file", "offset", "length"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, LINES_PER_BLOCK):
                part = batch.slice(at, LINES_PER_BLOCK)
                lines = "\n".join("\t".join(map(str, row.values())) for row in part.to_pylist())
                ends = [[part.column(0)[0].as_py()], [part.column(0)[-1].as_py()]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, ends), pa.array([zlib.compress(lines.encode(), 6)])], names=["first", "last", "lines"])

    captures = _archives(spark, archive_path).mapInArrow(scan, _CAPTURE)
    key = F.regexp_replace(url_key(F.col("key")), "[\t\n]", " ")
    captures = captures.withColumn("key", key).checkpoint()
    blocks = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    blocks = blocks.mapInArrow(pack, "first string, last string, lines binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
    spark.read.parquet(f"{path}/blocks").select("first", "last", "block").write.parquet(f"{path}/directory")


def captures(spark: SparkSession, index_path: str, urls: list[str] | None = None) -> DataFrame:
    """``key, file, offset, length`` of the captures of some URLs, or of all.

    Each URL is searched by bisection, first in the sorted directory and then in
    the lines of the blocks found.
    """
    blocks = spark.read.parquet(f"{index_path}/blocks")
    wanted: list[str] | None = None
    if urls is not None:
        asked = spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url")).alias("key"))
        wanted = sorted({row.key for row in asked.collect() if row.key is not None})

        @F.arrow_udf("boolean")
        def holds(first: pa.Array, last: pa.Array) -> pa.Array:
            ends = zip(first.to_pylist(), last.to_pylist(), strict=True)
            return pa.array([bisect_left(wanted, a) < bisect_right(wanted, z) for a, z in ends], pa.bool_())

        directory = spark.read.parquet(f"{index_path}/directory").where(holds("first", "last")).select("block")
        blocks = blocks.join(bounded_broadcast(directory), "block", "left_semi")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                rows = [line.split("\t") for line in zlib.decompress(value.as_py()).decode().split("\n")]
                if wanted is not None:
                    keys = [row[0] for row in rows]
                    rows = [rows[i] for key in wanted for i in range(bisect_left(keys, key), bisect_right(keys, key))]
                if rows:
                    key, file, offset, length = zip(*rows, strict=True)
                    numbers = [pa.array(map(int, c), pa.int64()) for c in (offset, length)]
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(file), *numbers], names=["key", "file", "offset", "length"])

    return blocks.select("lines").mapInArrow(unpack, _CAPTURE)


def read_records(spark: SparkSession, archive_path: str, found: DataFrame) -> DataFrame:
    """Records at the byte ranges of ``found``, with size and SHA-256 of their full payloads.

    A revisit has no payload of its own; its headers tell size and digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, ranges in zip(batch.column(0), batch.column(1), strict=True):
                content = memoryview(value.as_buffer())
                for place in ranges.as_py():
                    record = bytes(content[place["offset"] : place["offset"] + place["length"]])
                    head, block = record.split(b"\r\n\r\n", 1)
                    http, payload = block.split(b"\r\n\r\n", 1)
                    fields = _headers(head)
                    page, target = (fields.get(f, "<urn:page:>")[10:-1] for f in ("WARC-Record-ID", "WARC-Refers-To"))
                    kind = fields["WARC-Type"]
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if kind == "revisit":
                        size, digest = int(_headers(http)["Content-Length"]), fields["WARC-Payload-Digest"].partition(":")[2]
                    rows.append((int(page) if page else None, size, digest, kind, int(target) if target else None, fields["WARC-Target-URI"]))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                arrays = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])

    ranges = found.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("ranges"))
    opened = _archives(spark, archive_path).join(bounded_broadcast(ranges, FILES_TO_BROADCAST), F.col("path") == F.col("file"))
    return opened.select("content", "ranges").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to archives, indexed, and read back through the index."""
    path = fresh_location(spark, "archive")
    write_archives(input_table(spark, source_dir, "pages"), f"{path}/warc")
    write_index(spark, f"{path}/warc", f"{path}/index")
    return read_records(spark, f"{path}/warc", captures(spark, f"{path}/index"))
