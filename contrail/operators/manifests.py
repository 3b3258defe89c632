"""Dataset record pages: manifest extraction, download URLs, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.manifest import manifest_text, parse_manifest

# Keys containing this text name compressed flight files (case-sensitive, so
# checksum files such as x.csv.gz.md5 also match).
COMPRESSED_MARKER = "csv.gz"
# Shard files proper end exactly with this suffix.
SHARD_SUFFIX = ".csv.gz"


def extract_embedded_json(pages: DataFrame) -> DataFrame:
    """``page_id, record_url, files`` with the manifest's files array per page.

    ``files`` is NULL when the page has no manifest block or its text is not
    a JSON object with a files array.
    """
    return pages.select(
        "page_id",
        "record_url",
        parse_manifest(manifest_text("html")).getField("files").alias("files"),
    )


def manifest_urls(manifests: DataFrame, marker: str = COMPRESSED_MARKER) -> DataFrame:
    """One ``page_id, url`` row per listed file whose key contains ``marker``.

    The URL is the record URL followed by ``/files/`` and the key; a NULL
    record URL gives a NULL URL.  A key listed twice gives two rows.
    """
    files = manifests.select("page_id", "record_url", F.explode("files").alias("f"))
    return files.where(F.col("f.key").contains(marker)).select(
        "page_id", F.concat(F.col("record_url"), F.lit("/files/"), F.col("f.key")).alias("url")
    )


def manifest_file_urls(pages: DataFrame) -> DataFrame:
    """Download URLs of compressed flight files listed by each record page."""
    return manifest_urls(extract_embedded_json(pages))


def manifest_parse(pages: DataFrame) -> DataFrame:
    """One row per page: record URL, manifest version and its file entries."""
    m = parse_manifest(manifest_text("html"))
    files = m.getField("files")
    return pages.select(
        "page_id",
        "record_url",
        F.when(files.isNotNull(), m.getField("metadata").getField("version")).alias("version"),
        files.alias("files"),
    )


def manifest_vs_landed_files(pages: DataFrame, flights: DataFrame) -> DataFrame:
    """Shard files listed by manifests against shard files that landed.

    ``pages``: distinct pages listing the file; ``deliveries``: distinct
    delivery times among its landed rows; ``status``: both, listed_only or
    landed_only.
    """
    listed = (
        extract_embedded_json(pages)
        .select("page_id", F.explode("files").alias("f"))
        .select("page_id", F.col("f.key").alias("file_name"))
        .where(F.col("file_name").endswith(SHARD_SUFFIX))
        .groupBy("file_name")
        .agg(F.count_distinct("page_id").alias("pages"))
    )
    landed = flights.groupBy("file_name").agg(F.count_distinct("ingested_at").alias("deliveries"))
    both = listed.join(landed, "file_name", "full")
    status = (
        F.when(F.col("pages").isNotNull() & F.col("deliveries").isNotNull(), F.lit("both"))
        .when(F.col("pages").isNotNull(), F.lit("listed_only"))
        .otherwise(F.lit("landed_only"))
    )
    return both.select(
        "file_name",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        status.alias("status"),
    )


_MANIFEST_TEXT_SQL = """
SELECT page_id, record_url,
  replace(replace(replace(replace(
    regexp_extract(html, '(?s)<pre[^>]*?style="white-space: pre-wrap;"[^>]*>(.*?)</pre>', 1),
    '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS txt,
  regexp_matches(html, '(?s)<pre[^>]*?style="white-space: pre-wrap;"[^>]*>(.*?)</pre>') AS found
FROM record_pages
"""
_VALID_MANIFESTS_SQL = f"""
SELECT page_id, record_url, txt FROM ({_MANIFEST_TEXT_SQL}) m
WHERE found AND json_valid(txt) AND json_type(txt::JSON, '$.files') = 'ARRAY'
"""
# Reference SQL (DuckDB): download URLs of compressed files per record page.
MANIFEST_FILE_URLS_SQL = f"""
SELECT page_id, record_url || '/files/' || (f ->> '$.key') AS url
FROM ({_VALID_MANIFESTS_SQL}) v, unnest(CAST(json_extract(txt::JSON, '$.files') AS JSON[])) AS t(f)
WHERE contains(f ->> '$.key', 'csv.gz')
"""
# Reference SQL (DuckDB): listed shard files against landed shard files.
MANIFEST_VS_LANDED_FILES_SQL = f"""
WITH listed AS (
  SELECT f ->> '$.key' AS file_name, count(DISTINCT page_id) AS pages
  FROM ({_VALID_MANIFESTS_SQL}) v, unnest(CAST(json_extract(txt::JSON, '$.files') AS JSON[])) AS t(f)
  WHERE ends_with(f ->> '$.key', '.csv.gz')
  GROUP BY 1),
landed AS (SELECT file_name, count(DISTINCT ingested_at) AS deliveries FROM flightlist GROUP BY 1)
SELECT coalesce(l.file_name, d.file_name) AS file_name,
  CAST(coalesce(pages, 0) AS BIGINT) AS pages, CAST(coalesce(deliveries, 0) AS BIGINT) AS deliveries,
  CASE WHEN pages IS NOT NULL AND deliveries IS NOT NULL THEN 'both'
       WHEN pages IS NOT NULL THEN 'listed_only' ELSE 'landed_only' END AS status
FROM listed l FULL JOIN landed d ON l.file_name = d.file_name
"""
