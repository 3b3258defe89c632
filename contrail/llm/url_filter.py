"""Which URLs to fetch: site rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.storage import input_table

# Host, path and verdict; a rule holds for the host and all its subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
NGRAM = 4
SLOTS = 1 << 12
# Labelled URLs that the model is trained on, at most.
TRAINING_ROWS = 5_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """Host with port, A-Z in lower case; empty for a null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """Path without query and fragment; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, padded so that there is at least one."""
    text = F.concat(F.lit("^"), host, F.lit(" "), path, F.lit("$" * NGRAM))
    return F.transform(F.sequence(F.lit(1), F.length(text) - NGRAM + 1), lambda i: text.substr(i, F.lit(NGRAM)))


def judged(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``page_id, url``.

    ``labelled`` has ``url`` and ``label``, 1 for URLs to block; rows without a
    label are left out.  Without both kinds of labels every URL that no rule
    fits is allowed.
    """

    def features(urls: DataFrame) -> DataFrame:
        parts = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
        return hashing.transform(parts.withColumn("ngrams", _ngrams(F.col("host"), F.col("path"))))

    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=SLOTS, binary=True)
    sample = labelled.where("label IS NOT NULL").select("url", F.col("label").cast("double").alias("label"))
    sample = sample.orderBy(F.xxhash64("url"), "url", "label").limit(TRAINING_ROWS).checkpoint()
    rows = features(pages.select("page_id", "url"))
    if sample.select("label").distinct().count() == 2:
        model = LogisticRegression(maxIter=15, regParam=0.05, standardization=False).fit(features(sample))
        rows = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("block_score", F.lit(0.0))
    rule = matching_rule(F.col("host"), F.col("path"))
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return rows.withColumn("own", rule).select(
        "page_id", "host", "path", "own.rule", F.coalesce("own.verdict", learned).alias("verdict"), "block_score"
    )


def page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages whose document is labelled bad or toxic train the model."""
    pages, labels = input_table(spark, source_dir, "pages"), input_table(spark, source_dir, "labels")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = labels.select(F.col("doc_id").alias("page_id"), bad.alias("label"))
    labelled = pages.select("page_id", "url").join(labels, "page_id").select("url", "label")
    return judged(pages, labelled)
