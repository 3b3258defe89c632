"""The vectors with the highest inner product with each query, exactly.

Vectors are read in order of falling length and rotated onto the singular
vectors of the whole table, which gather most of a product in its first terms.
By the Cauchy-Schwarz inequality the remaining terms add at most the product
of the two remaining lengths; a vector that cannot reach the best scores found
so far is dropped before its exact score is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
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
from contrail.sources.storage import input_table

TOP = 20
SCALE = 64
# The first rotated terms hold this share of the table's squared lengths.
LEADING_SHARE = 0.75
# Exact scores are computed pair by pair where fewer than this share of a block can matter.
SPARSE = 1 / 32
# Partial sums have 32 bits; the bound is eased by this share of both lengths.
ROUNDING = 1e-5


def singular_vectors(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Rotation onto the right singular vectors of all rows, and the number of leading ones."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "x"])

    sums = vectors.select("numbers").mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros(width * width)
    total[sums["at"].to_numpy()] = sums["x"].to_numpy()
    values, rotation = np.linalg.eigh(total.reshape(width, width))
    held = np.cumsum(values[::-1]) / max(values.sum(), 1e-300)
    return rotation[:, ::-1], min(width, int(np.searchsorted(held, LEADING_SHARE)) + 1)


def highest_products(
    vectors: DataFrame,
    queries: Column,
    k: int = TOP,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` other rows with the highest products for each query.

    ``queries`` is a condition on the rows' ``id``.  Ties go to the smaller id;
    a query has fewer rows if there are fewer others.  Rows that repeat an id
    are each found by others; as a query such an id is taken once, with the
    smallest of its vectors, and finds none of its own rows.  Rows without an
    id or with an unusable vector take no part
    (:func:`contrail.llm.vector_search.whole_numbers`).
    """
    spark = vectors.sparkSession
    usable, width, _ = whole_numbers(vectors, scale, id_col, vector_col)
    ordered = by_length(usable)
    rotation, leading = singular_vectors(ordered, width) if width else (np.zeros((0, 0)), 0)

    def parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = (rows @ rotation).astype(np.float32)
        return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1), np.linalg.norm(turned, axis=1)

    results = []
    for table in slices(ordered.where(queries).groupBy("id").agg(F.min("numbers").alias("numbers"))):
        own = table["id"].to_numpy()
        asked = spark.sparkContext.broadcast((own, matrix(table["numbers"], width)))

        def compare(batch: pa.RecordBatch, least: np.ndarray, asked=asked) -> Iterator[Matches]:
            ids, rows = batch.column("id").to_numpy(), matrix(batch.column("numbers"), width)
            head, rest, length = parts(rows)
            for at in range(0, len(asked.value[0]), BLOCK_QUERIES):
                own, wanted = (a[at : at + BLOCK_QUERIES] for a in asked.value)
                limit = least[at : at + BLOCK_QUERIES]
                head_q, rest_q, length_q = parts(wanted)
                eased = limit - ROUNDING * length_q * length.max()
                open_q = np.flatnonzero(length_q * length.max() >= eased)
                if len(open_q) == 0:
                    continue
                i = j = None
                if np.isfinite(limit).all():
                    bound = head_q[open_q] @ head.T
                    bound += np.outer(rest_q[open_q], rest)
                    possible = bound >= eased[open_q, None]
                    if np.count_nonzero(possible) < SPARSE * possible.size:
                        i, j = np.nonzero(possible)
                        i = open_q[i]
                        score = np.einsum("nd,nd->n", wanted[i], rows[j])
                if i is None:
                    scores = wanted[open_q] @ rows.T
                    # One more than k, as a query can be among its own best rows.
                    i, j = reaching(scores, limit[open_q], k + np.unique(ids, return_counts=True)[1].max())
                    i, score = open_q[i], scores[i, j]
                good = (score >= limit[i]) & (ids[j] != own[i])
                yield i[good] + at, ids[j[good]], score[good].astype(np.int64)

        keys = table.select(["id"]).rename_columns(["query_id"])
        results.append(with_queries(best_rows(ordered, len(own), k, compare), keys))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    return reduce(DataFrame.union, results).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest products of every twentieth embedding with all others."""
    found = highest_products(input_table(spark, source_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
