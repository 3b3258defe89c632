"""Quality rules for texts, applied as a short-circuit cascade.

The rules' costs and rejection rates are measured on a sample; the rule that
rejects most per second comes first, and a text that one rule rejects is not
shown to the later ones.  The order changes the speed, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.storage import input_table

SPACES = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 500
WINDOW = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words in 3-word windows that occur twice or more, the first occurrence included.

    Each window becomes one number, a hash above its position, so that sorting
    the numbers brings equal windows together.  The hash has all bits that the
    positions leave.
    """

    def sized(w: Column, bits: Column) -> Column:
        key = F.xxhash64  # hash of a window's words in order
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW),
            lambda i: F.call_function("shiftleft", key(*(w[i + j] for j in range(WINDOW))), bits).bitwiseOR(i.cast("long")),
        )

        def repeats(s: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                return F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0

            twice = F.filter(
                s, lambda x, i: ((i > 0) & same(x, F.get(s, i - 1))) | ((i < F.size(s) - 1) & same(x, F.get(s, i + 1)))
            )
            places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))
            start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(
                places,
                start,
                lambda a, p: F.struct((p + WINDOW).alias("end"), (a["n"] + p + WINDOW - F.greatest(p, a["end"])).alias("n")),
                lambda a: a["n"],
            )

        return _let(F.sort_array(windows), repeats)

    some = _let(F.length(F.bin(F.size(words))), lambda bits: sized(words, bits))
    return F.when(F.size(words) >= WINDOW, some).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text that is not null."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return _let(F.array_remove(F.split(text, SPACES, -1), ""), of)


def rules(text: Column, m: Column) -> dict[str, Column]:
    """Conditions on which a text is rejected, given its measures."""
    words = F.greatest(m["n_words"], F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))

    return {
        "short or long words": (m["word_chars"] < 2 * words) | (m["word_chars"] > 20 * words),
        "symbols": m["n_symbols"] > 0.3 * words,
        "repeated lines": m["n_dup_lines"] * 10 > words,
        "capitals": share("[A-Z]+") > 0.3,
        "exclamations": share("[!?]+") > 0.05,
        "digits": share("[0-9]+") > 0.3,
    }


def cascade(sample: DataFrame, conditions: dict[str, Column]) -> Column:
    """True for rows that any condition holds for, tried by rejections per second on ``sample``.

    An empty sample leaves the order as given.
    """
    worth = {}
    for name, condition in conditions.items():
        began = time.monotonic()
        rejected = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int"))).first()[0] or 0.0
        worth[name] = rejected / (time.monotonic() - began)
    first, *rest = sorted(conditions, key=worth.__getitem__, reverse=True)
    out = F.when(conditions[first], True)
    for name in rest:
        out = out.when(conditions[name], True)
    return out.otherwise(False)


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document; a null text has no words and is not kept."""
    docs = input_table(spark, source_dir, "documents")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = rows.select("doc_id", "text", F.explode(F.array(measures(F.col("text")))).alias("m"))
    conditions = rules(F.col("text"), F.col("m"))
    rejected = cascade(measured.limit(SAMPLE_ROWS).checkpoint(), conditions)
    m = F.col("m")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return measured.select(
        "doc_id", "m.*", failed.alias("base_failed"), F.when(failed, False).otherwise(~rejected).alias("kept")
    )
