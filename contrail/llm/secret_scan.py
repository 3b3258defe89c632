"""Credentials in texts: plain patterns, and parts that only count together.

A long random-looking token or an endpoint address alone says little.  Each is
reported only when a complementary part, an access identifier or an assigned
secret, lies within ``SCOPE`` characters of it.  All work is done by built-in
functions inside one row, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.storage import input_table

# Kinds in their order: name, expression, shortest value, group of the value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = (
    ("assign", ASSIGN, 12, 2),
    ("access", r"AKIA[A-Z0-9]{14,}", 18, 0),
    ("hex", r"[0-9a-f]{16,}", 16, 0),
)
WEAK = (
    ("key", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 40, 0),
    ("endpoint", r"https?://[^\s\"'<>]+", 10, 0),
)
SCOPE = 300
MASK = "[REDACTED]"

_SPAN = "array<struct<start: int, kind_order: int, kind: string, end: int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, order: int, kind: str, pattern: str, shortest: int, group: int) -> Column:
    """Places of the leftmost matches that do not overlap, in characters, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["gap"])
        end = first + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"))
        long = F.length(part["value"]) >= shortest
        return F.struct(end.alias("at"), F.when(long, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _near(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] <= span["end"] + SCOPE) & (o["end"] >= span["start"] - SCOPE))


def secret_spans(text: Column) -> Column:
    """All spans of a text that is not null, by start, then kind: ``start, kind_order, kind, end``."""
    strong = F.concat(*(_spans(text, i, *kind) for i, kind in enumerate(STRONG)))

    def with_weak(found: Column) -> Column:
        anchors = F.filter(found, lambda s: s["kind"] != "hex")
        weak = F.concat(*(_spans(text, len(STRONG) + i, *kind) for i, kind in enumerate(WEAK)))
        return F.when(F.size(anchors) > 0, F.concat(found, F.filter(weak, lambda s: _near(s, anchors)))).otherwise(found)

    return F.array_sort(_let(strong, with_weak))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping spans replaced by ``MASK``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        clear = F.concat(state["out"], text.substr(state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when((s["start"] >= state["at"]), clear).otherwise(state["out"]).alias("out"),
        )

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def without_secrets(text: Column) -> Column:
    """``text`` with all spans masked; null stays null."""
    return F.when(text.isNotNull(), _let(secret_spans(text), lambda spans: redacted(text, spans)))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the plain ones, and all spans.

    A null text counts as empty and has none.
    """
    docs = input_table(spark, source_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.coalesce("text", F.lit(""))).alias("found"))

    def summary(all_spans: Column) -> Column:
        plain = F.filter(all_spans, lambda s: s["kind_order"] < len(STRONG))
        kinds = F.transform(plain, lambda s: s["kind_order"])
        counts = [
            (F.size(plain) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
            for i, (kind, *_) in enumerate(STRONG)
        ]
        return F.struct(*counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(all_spans).alias("spans"))

    return found.select("doc_id", _let(F.col("found"), summary).alias("s")).select("doc_id", "s.*")
