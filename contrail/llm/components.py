"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that a task contracts at a time: 16 MB of node ids.
LINKS_AT_ONCE = 1_000_000


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the components of ``a, b``: each node's to the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while (label[one] != label[two]).any():
        low = np.minimum(label[one], label[two])
        np.minimum.at(label, label[one], low)
        np.minimum.at(label, label[two], low)
        while (label != label[label]).any():
            label = label[label]
    hung = label != np.arange(len(nodes))
    return nodes[hung], nodes[label[hung]]


def _contracted(links: DataFrame, at_once: int) -> DataFrame:
    """Fewer links with the same components: every task turns up to ``at_once`` links at a time into stars.

    Each task gets about as many links as it contracts at once, so a small
    table takes one task and is not spread over many nearly empty files.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in (*batches, None):
            if batch is not None:
                waiting.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
                size += batch.num_rows
            if size >= at_once or (batch is None and size):
                stars = star_links(*(np.concatenate(side) for side in zip(*waiting, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in stars], names=["a", "b"])
                waiting, size = [], 0

    tasks = -(-links.count() // at_once)
    return links.select("a", "b").coalesce(max(tasks, 1)).mapInArrow(contract, "a long, b long").checkpoint()


def component_labels(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node, label`` for every linked node of ``links (a, b)``: the smallest node it is connected to.

    ``links`` must be stored, as it is read twice.  Each round first contracts
    the links within each task.  Where components reach over several tasks, it
    then replaces a link by links to the smallest neighbour on either side, so
    that a component becomes a star in a logarithmic number of rounds.  Nothing
    gathers a node's neighbours in memory.  A link of a node to itself says nothing.
    """
    edges = links
    while True:
        edges = _contracted(edges, at_once)
        # Done when every node has one link, to a node that has none itself.
        ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))
        ends = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
        if ends.where("out > 1 OR (out = 1 AND least = 0)").isEmpty():
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(smallest, "a")
        down = hung.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = down.union(smallest.select("a", F.col("low").alias("b")))
        jump = after.join(smallest.select(F.col("a").alias("b"), F.col("low").alias("next")), "b", "left")
        jump = jump.select("a", F.coalesce("next", "b").alias("b"))
        edges = jump.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
