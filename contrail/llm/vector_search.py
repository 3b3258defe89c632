"""Exact searches over whole numbers made from embedding vectors.

The vectors to search are stored in order of falling length.  A search takes
a bounded slice of its queries at a time, sends it to every task and reads the
stored vectors in waves, each a multiple of the one before.  What a wave finds
sets the score that later vectors have to reach, so most of them are dropped
where they are read and few rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.storage import stored

# Queries that are held in the driver and in every task at once.
QUERIES_AT_ONCE = 1 << 15
# A wave reads this many times as many vectors as the one before.
GROWTH = 8
# Larger components, after scaling, could not be scored exactly in 53 bits.
LARGEST = 1 << 22
# Pairs that are compared at once: queries times vectors.
BLOCK_QUERIES, BLOCK_ROWS = 512, 4096
# Matches that a task gathers before it sorts out the best.
PENDING = 1 << 20

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
NO_MATCHES = tuple(np.zeros(0, np.int64) for _ in range(3))


def whole_numbers(
    rows: DataFrame, factor: int, id_col: str, vector_col: str, keep: Iterable[str] = ()
) -> tuple[DataFrame, int, int]:
    """Usable vectors as ``id, numbers, *keep``, their common width and their largest component.

    A component ``x`` becomes ``floor(factor * x)``.  A row without an id or a
    vector, or with a component that is null, not finite or above ``LARGEST``
    after scaling, is left out.  Shorter vectors are filled up with zeros.
    """

    def scaled(x: Column) -> Column:
        return F.floor(x.cast("double") * factor)

    def usable(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * factor < LARGEST), F.lit(False))

    vector = F.col(vector_col)
    taken = rows.where(F.col(id_col).isNotNull() & vector.isNotNull() & F.forall(vector, usable)).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: scaled(x).try_cast("int")).alias("numbers"), *keep
    )
    size, low, high = taken.agg(F.max(F.size("numbers")), F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).head()
    width = size or 0
    filled = F.concat("numbers", F.array_repeat(F.lit(0), F.lit(width) - F.size("numbers")))
    return taken.withColumn("numbers", filled), width, max(-(low or 0), high or 0)


def by_length(vectors: DataFrame) -> DataFrame:
    """``vectors`` stored in order of falling length, with the number of their ``part``."""
    length = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = (F.desc("length"), F.asc("id"))
    placed = vectors.withColumn("length", length).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return stored(placed.drop("length").withColumn("part", F.spark_partition_id()), "vectors")


def slices(queries: DataFrame) -> Iterator[pa.Table]:
    """All rows of ``queries (id, ...)`` in tables of about ``QUERIES_AT_ONCE`` rows."""
    count = -(-queries.count() // QUERIES_AT_ONCE)
    for i in range(count):
        table = queries.where(F.pmod(F.xxhash64("id"), F.lit(count)) == i).toArrow()
        if table.num_rows:
            yield table.combine_chunks()


def matrix(numbers: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of lists of whole numbers as the rows of a matrix."""
    if isinstance(numbers, pa.ChunkedArray):
        numbers = numbers.combine_chunks()
    return numbers.flatten().to_numpy().astype(np.float64).reshape(len(numbers), width)


def best_of(matches: Matches, k: int) -> Matches:
    """The ``k`` best of each slot's ``(slot, id, score)``: high scores first, then small ids."""
    slot, row, score = matches
    order = np.lexsort((row, -score, slot))
    slot, row, score = slot[order], row[order], score[order]
    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
    return slot[rank < k], row[rank < k], score[rank < k]


def reaching(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a matrix of scores that reach their row's ``least`` and can be among its ``k`` best."""
    found = scores >= least[:, None]
    if scores.shape[1] > k and np.count_nonzero(found) > 4 * k * len(scores):
        found &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    return np.nonzero(found)


def best_rows(
    vectors: DataFrame, slots: int, k: int, compare: Callable[[pa.RecordBatch, np.ndarray], Iterator[Matches]]
) -> DataFrame:
    """``slot, id, score, rank`` of the ``k`` best rows for each of ``slots`` queries.

    ``compare`` gets some rows of ``vectors`` and the score that each slot's
    matches have to reach; it yields matches, and may yield worse ones too.
    """
    context = vectors.sparkSession.sparkContext
    least = np.full(slots, -np.inf)
    parts = (vectors.agg(F.max("part")).head()[0] or 0) + 1
    best = None
    first, last = 0, 1
    while first < parts:
        shared = context.broadcast(least)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            reach, kept, new, waiting = shared.value.copy(), NO_MATCHES, [], 0

            def settle() -> Matches:
                matches = best_of(tuple(np.concatenate(c) for c in zip(kept, *new, strict=True)), k)
                slot, _, score = matches
                full = np.flatnonzero(np.arange(len(slot)) - np.searchsorted(slot, slot) == k - 1)
                reach[slot[full]] = np.maximum(reach[slot[full]], score[full])
                return matches

            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    for matches in compare(batch.slice(at, BLOCK_ROWS), reach):
                        new.append(matches)
                        waiting += len(matches[0])
                        if waiting > max(PENDING, len(kept[0])):
                            kept, new, waiting = settle(), [], 0
                    if len(kept[0]) == 0 and waiting:
                        kept, new, waiting = settle(), [], 0
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in settle()], names=["slot", "id", "score"])

        found = vectors.where(F.col("part").between(first, last - 1)).mapInArrow(scan, "slot long, id long, score long")
        found = found if best is None else best.drop("rank").union(found)
        order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-rows")
        first, last = last, last + (last - first) * GROWTH
        if first < parts:
            lowest = best.where(F.col("rank") == k).select("slot", "score").toArrow()
            least[lowest["slot"].to_numpy()] = lowest["score"].to_numpy()
    return best


def with_queries(best: DataFrame, queries: pa.Table) -> DataFrame:
    """``best`` with the columns of ``queries``, whose rows are the slots; their number is bounded by a slice."""
    numbered = queries.append_column("slot", pa.array(np.arange(queries.num_rows)))
    return best.join(F.broadcast(best.sparkSession.createDataFrame(numbered)), "slot")
