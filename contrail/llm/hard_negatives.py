"""Hard negatives for contrastive training: close rows with another label.

Exact scores come two at a time.  Components are made positive by a bias, and
those of two candidates are put into separate fields of one wide number, so
that one multiplication for each component of an anchor adds to both scores.
The fields are as wide as the largest possible sum, and the whole fits the 53
bits that a float64 holds exactly; the biases are taken off again at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.vector_search import (
    BLOCK_QUERIES,
    Matches,
    best_rows,
    by_length,
    matrix,
    reaching,
    slices,
    whole_numbers,
    with_queries,
)

POSITIVES = 5
NEGATIVES = 10
SCALE = 256
# A negative scores from 30 to 90 hundredths of its positive.
BAND = (30, 90)
EXACT_BITS = 53


def field_bits(width: int, largest: int) -> int:
    """Bits that the product of two biased vectors can take."""
    return max(1, (width * (2 * largest) ** 2).bit_length())


def packed_products(anchors: np.ndarray, rows: np.ndarray, largest: int) -> np.ndarray:
    """All inner products of two matrices of whole numbers between ``-largest`` and ``largest``."""
    width = anchors.shape[1]
    bits = field_bits(width, largest)
    fields = max(1, EXACT_BITS // bits)
    biased = np.zeros((-(-len(rows) // fields) * fields, width))
    biased[: len(rows)] = rows + largest
    wide = sum(biased[f::fields] * float(1 << bits * f) for f in range(fields))
    sums = ((anchors + largest) @ wide.T).astype(np.int64)
    scores = np.empty((len(anchors), len(biased)), np.int64)
    for f in range(fields):
        scores[:, f::fields] = (sums >> bits * f) & ((1 << bits) - 1)
    scores = scores[:, : len(rows)]
    scores -= (largest * anchors.sum(axis=1)).astype(np.int64)[:, None]
    scores -= (largest * rows.sum(axis=1)).astype(np.int64) + width * largest * largest
    return scores


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on the rows' ``id``.  An anchor's positives are
    the other rows of its label with the highest products; the negatives of a
    positive are the rows of other labels with the highest products within
    ``band``, in hundredths of the positive's.  Ties go to the smaller id, and
    there are fewer rows where fewer exist.  Of rows that repeat an id each can
    be found; as an anchor the id is taken once, with its smallest vector and
    label, and finds none of its own rows.  Rows without an id or a label, or
    with an unusable vector, take no part
    (:func:`contrail.llm.vector_search.whole_numbers`).
    """
    spark = vectors.sparkSession
    labelled = vectors.where(F.col(label_col).isNotNull())
    label = F.col(label_col).cast("string").alias("label")
    usable, width, largest = whole_numbers(labelled, scale, id_col, vector_col, [label])
    ordered = by_length(usable)

    def scored(batch: pa.RecordBatch, shared) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of anchors: the first one's number, scores, and which rows have the label or the id."""
        ids, rows = batch.column("id").to_numpy(), matrix(batch.column("numbers"), width)
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        own, own_labels, numbers = shared.value[:3]
        for at in range(0, len(own), BLOCK_QUERIES):
            block = slice(at, at + BLOCK_QUERIES)
            same = own_labels[block, None] == labels
            yield at, packed_products(numbers[block], rows, largest), same, own[block, None] == ids

    results = []
    chosen = ordered.where(anchors).groupBy("id").agg(F.min(F.struct("numbers", "label")).alias("of")).select("id", "of.*")
    for table in slices(chosen):
        own, numbers = table["id"].to_numpy(), matrix(table["numbers"], width)
        own_labels = table["label"].to_numpy()
        shared = spark.sparkContext.broadcast((own, own_labels, numbers))

        def closest(batch: pa.RecordBatch, least: np.ndarray, shared=shared) -> Iterator[Matches]:
            ids = batch.column("id").to_numpy()
            for at, scores, same, itself in scored(batch, shared):
                allowed = np.where(same & ~itself, scores, -np.inf)
                i, j = reaching(allowed, np.maximum(least[at : at + len(scores)], -1e300), positives)
                yield i + at, ids[j], scores[i, j]

        keys = table.select(["id"]).rename_columns(["anchor_id"]).append_column("anchor", pa.array(np.arange(len(own))))
        pairs = with_queries(best_rows(ordered, len(own), positives, closest), keys)
        pairs = pairs.select("anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = pairs.orderBy("anchor").toArrow().combine_chunks()
        if pairs.num_rows == 0:
            continue
        of_anchor, score = pairs["anchor"].to_numpy(), pairs["positive_score"].to_numpy()
        limits = -(-band[0] * score // 100), band[1] * score // 100
        shared = spark.sparkContext.broadcast((own, own_labels, numbers, of_anchor, *limits))

        def within_band(batch: pa.RecordBatch, least: np.ndarray, shared=shared) -> Iterator[Matches]:
            ids = batch.column("id").to_numpy()
            of_anchor, low, high = shared.value[3:]
            for at, scores, same, itself in scored(batch, shared):
                first, last = np.searchsorted(of_anchor, [at, at + len(scores)])
                mine = scores[of_anchor[first:last] - at]
                barred = (same | itself)[of_anchor[first:last] - at]
                allowed = np.where(barred | (mine > high[first:last, None]), -np.inf, mine)
                i, j = reaching(allowed, np.maximum(least[first:last], low[first:last]), negatives)
                yield i + first, ids[j], mine[i, j]

        results.append(with_queries(best_rows(ordered, pairs.num_rows, negatives, within_band), pairs))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not results:
        return spark.createDataFrame([], columns)
    found = reduce(DataFrame.union, results)
    return found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).select(
        *(c.split()[0] for c in columns.split(", "))
    )
