"""Which documents to reject, by hierarchical empirical Bayes.

A logistic regression over hashed words and the shape of the text gives each
document's own evidence.  How often documents of a site and of a path within
the site are bad is estimated from the evidence of all their documents; a site
with few documents is drawn towards the corpus, a path towards its site.  The
path's rate is the prior that the document's evidence updates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import text_blocks, use_small_batches, word_hashes
from contrail.operators.joins import bounded_broadcast
from contrail.sources.storage import input_table

WORD_SLOTS = 1 << 18
# Labelled documents that the regression is fitted on, at most.
TRAINING_ROWS = 10_000
REJECT_FROM = 0.5

_LEVELS = 20
_UPPER, _LETTER, _SPACE = (np.zeros(256, np.int64) for _ in range(3))
_UPPER[0x41:0x5B] = 1
_LETTER[0x30:0x3A] = _LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0x80:] = 1
_SPACE[[9, 10, 13, 32]] = 1
SLOTS = WORD_SLOTS + 4 * _LEVELS


def text_features(column: pa.Array):
    """``(first row, begins, slots)`` per block: the distinct feature slots of each text.

    Features are the words, and in ``_LEVELS`` steps the share of capitals, of
    symbols and of repeated words, and the length.
    """
    for first, data, offsets in text_blocks(column):
        words, begins = word_hashes(data, offsets)
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(begins))
        slots = np.unique((text << 20) | (words & np.uint64(WORD_SLOTS - 1)).astype(np.int64))
        size = np.maximum(np.diff(offsets), 1)

        def share(table: np.ndarray, data=data, offsets=offsets, size=size) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(table[data])])
            return (total[offsets[1:]] - total[offsets[:-1]]) / size

        distinct = np.bincount(slots >> 20, minlength=n) / np.maximum(np.diff(begins), 1)
        shape = [share(_UPPER), 1 - share(_LETTER) - share(_SPACE), distinct, np.log2(size) / 32]
        for i, values in enumerate(shape):
            level = np.minimum(np.sqrt(np.maximum(values, 0)) * _LEVELS, _LEVELS - 1).astype(np.int64)
            slots = np.append(slots, (np.arange(n) << 20) | (WORD_SLOTS + i * _LEVELS + level))
        slots.sort()
        yield first, np.searchsorted(slots, np.arange(n + 1) << 20), slots & ((1 << 20) - 1)


def fit(texts: pa.Array, bad: np.ndarray, rounds: int = 300, penalty: float = 2e-4) -> np.ndarray:
    """Logistic regression weights for each slot, the intercept last.

    Slots seen in fewer than five texts keep the weight 0.
    """
    rows, slots = [], []
    for first, begins, own in text_features(texts):
        rows.append(np.repeat(np.arange(first, first + len(begins) - 1), np.diff(begins)))
        slots.append(own)
    row, slot = np.concatenate(rows), np.concatenate(slots)
    common = np.bincount(slot, minlength=SLOTS)[slot] >= 5
    row, slot = row[common], slot[common]
    used, at = np.unique(slot, return_inverse=True)
    w, bias = np.zeros(len(used)), 0.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for t in range(1, rounds + 1):  # Adam
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[at], len(bad)) + bias, -40, 40)))
        error = (p - bad) / len(bad)
        step = np.append(np.bincount(at, error[row], len(used)) + penalty * w, error.sum())
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        move = 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    out = np.zeros(SLOTS + 1)
    out[used], out[-1] = w, bias
    return out


def _logit(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights from at most ``TRAINING_ROWS`` labelled documents, and the share of bad ones among them.

    A document is bad if its quality is 0 or it is toxic.  Without labels all
    weights are 0.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad")
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = rows.join(F.broadcast(chosen), "doc_id").select("text", "bad").toArrow().combine_chunks()
    if not sample.num_rows:
        return np.zeros(SLOTS + 1), 0.5
    bad = sample.column("bad").to_numpy().astype(float)
    return fit(sample.column("text").combine_chunks(), bad), float(np.clip(bad.mean(), 1e-3, 1 - 1e-3))


def _shrunk(groups: DataFrame, towards: Column) -> Column:
    """Mean of ``bad`` over ``n`` documents, drawn towards a prior mean.

    The prior counts as many documents as the spread of the groups' means,
    beyond what chance gives, calls for.
    """
    spread = groups.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"),
        F.var_pop(F.col("bad") / F.col("n")).alias("var"),
        F.avg(1 / F.col("n")).alias("chance"),
    ).first()
    mean = spread["mean"] or 0.0
    within = mean * (1 - mean)
    between = (spread["var"] or 0.0) - within * (spread["chance"] or 0.0)
    strength = min(max(within / between - 1, 1.0), 1e4) if between > 0 else 1e4
    return (F.col("bad") + strength * towards) / (F.col("n") + strength)


def judge(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """``doc, score, evidence, prior`` for each row; ``doc`` holds the row's own columns.

    ``score`` is the probability that the document is bad.  Null and empty
    texts are judged by their shape and site alone; null hosts and paths form
    groups of their own.  Repeated rows are judged alike.
    """
    weights, base = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    use_small_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def log_odds(text: pa.Array) -> pa.Array:
        out = np.full(len(text), shared.value[-1])
        for first, begins, slots in text_features(text):
            out[first : first + len(begins) - 1] += np.add.reduceat(shared.value[slots], begins[:-1])
        return pa.array(out)

    evidence = log_odds(F.coalesce("text", F.lit(""))) - float(np.log(base / (1 - base)))
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(host_col).alias("host"), F.col(path_col).alias("path"), evidence.alias("evidence")
    )
    chance = 1 / (1 + F.exp(-(F.col("evidence") + float(np.log(base / (1 - base))))))
    paths = rows.groupBy("host", "path").agg(F.sum(chance).alias("bad"), F.count(F.lit(1)).alias("n")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    overall = hosts.agg(F.sum("bad") / F.sum("n")).first()[0] or base
    hosts = hosts.select(F.col("host").alias("h"), _shrunk(hosts, F.lit(overall)).alias("host_rate"))
    priors = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select(
        F.col("host").alias("h"), F.col("path").alias("p"), _shrunk(paths, F.col("host_rate")).alias("prior")
    )
    judged = rows.join(bounded_broadcast(priors), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left")
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("prior")))))
    return judged.select("doc", score.alias("score"), "evidence", "prior")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, score, rejected, evidence, prior`` for every document."""
    judged = judge(input_table(spark, source_dir, "documents"), input_table(spark, source_dir, "labels"))
    return judged.select(
        "doc.doc_id", "score", (F.col("score") >= REJECT_FROM).alias("rejected"), "evidence", "prior"
    )
