"""A hash tree over a table, so that changed or missing rows can be proved.

Every row is a leaf.  The leaves of a group, in order of their ids, are hashed
in pairs, level by level, until one digest is left, the group's subroot; the
subroots, in order of their groups, give the root in the same way.

A level never leaves Spark's window operator.  All rows of a node carry its
digest, so the sibling's digest stands a fixed number of rows before or after,
and the first row of each pair hashes the parent.  Windows hold blocks of at
most ``2 ** LEVELS`` leaves, so a group of any size is spread over the cluster;
the digests of the blocks are the leaves of a further, much smaller pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.joins import bounded_broadcast
from contrail.sources.storage import stored

# Levels that one pass climbs inside blocks of 2 ** LEVELS rows.
LEVELS = 10
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values in order: ``-`` for null, else byte count, ``:`` and the value as text."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path of siblings."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, key, digest, ...) with each one's ``place`` in its group and the group's ``size``.

    Nodes are ordered by key and digest through a range partitioning, so no
    task holds a whole group; what is counted is one row per group and part.
    """
    order = ("group", "key", "digest")
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("part", F.shiftright("row", 33)), "ordered-nodes")
    runs = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("group").alias("of_group"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    same = (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group"))
    return rows.join(bounded_broadcast(runs), same).select(
        *nodes.columns, (F.col("row") + F.col("shift")).alias("place"), "size"
    )


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, place, size, digest, ...) with their group's ``top`` digest and their ``path`` to it."""
    levels = min(LEVELS, (nodes.agg(F.max("size")).head()[0] or 1).bit_length())
    block = Window.partitionBy("group", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = nodes.withColumns({"block": F.shiftright("place", LEVELS), "top": F.col("digest")})
    for level in range(levels):
        width = 1 << level
        node = F.shiftright("place", level)
        nodes_left = F.ceil(F.col("size") / width)
        # The last node of a block can have fewer rows than its sibling.
        following = F.coalesce(F.lead("top", width).over(block), F.last("top").over(whole))
        before = F.when(node % 2 == 1, F.lag("top", width).over(block))
        after = F.when((node % 2 == 0) & (node + 1 < nodes_left), following)
        step = F.struct(F.coalesce(before, F.lit("")).alias("before"), F.coalesce(after, F.lit("")).alias("after"))
        rows = rows.withColumn(f"step{level}", F.when(nodes_left > 1, step))
        parent = F.coalesce(F.sha2(F.concat("top", f"step{level}.after"), 256), F.col("top"))
        first_child = F.when(F.col("place") % (2 * width) == 0, parent)
        rows = rows.withColumn("top", F.last(first_child, ignorenulls=True).over(so_far))
    path = F.filter(F.array(*(f"step{level}" for level in range(levels))), lambda step: step.isNotNull())
    rows = stored(rows.select(*nodes.columns, "top", path.alias("path")), "hashed-nodes")

    above = rows.where((F.col("place") % (1 << LEVELS) == 0) & (F.col("size") > (1 << LEVELS))).select(
        "group",
        F.shiftright("place", LEVELS).alias("place"),
        F.ceil(F.col("size") / (1 << LEVELS)).alias("size"),
        F.col("top").alias("digest"),
    )
    if above.isEmpty():
        return rows
    above = _climbed(above).select(
        F.col("group").alias("of_group"),
        F.col("place").alias("of_block"),
        F.col("top").alias("upper_top"),
        F.col("path").alias("upper_path"),
    )
    same = (F.shiftright("place", LEVELS) == F.col("of_block")) & F.col("group").eqNullSafe(F.col("of_group"))
    return rows.join(bounded_broadcast(above), same, "left").select(
        *nodes.columns,
        F.coalesce("upper_top", "top").alias("top"),
        F.when(F.col("of_block").isNull(), F.col("path")).otherwise(F.concat("path", "upper_path")).alias("path"),
    )


def manifest(
    rows: DataFrame,
    columns: Iterable[str] = DOCUMENT_COLUMNS,
    id_col: str = "doc_id",
    group_col: str = "lang",
    keep: Iterable[str] = (),
) -> DataFrame:
    """``id, leaf, subroot, root, path`` for every row, and the columns named in ``keep``.

    A leaf covers ``columns``.  ``path`` lists per level the digests ``before``
    and ``after`` the node, empty where it has no sibling; see
    :func:`folded_root`.  A null id comes first in its group, a null group
    first of all.  Repeated rows are leaves of their own, in any order, as
    their digests are equal; rows that share an id only are ordered by digest.
    An empty table gives no rows.
    """
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    leaves = rows.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("key"), leaf_digest(*map(F.col, columns)).alias("digest"), *kept
    )
    leaves = _climbed(_placed(stored(leaves, "leaves")))
    groups = leaves.where("place = 0").select(F.lit(0).alias("group"), F.col("group").alias("key"), F.col("top").alias("digest"))
    groups = _climbed(_placed(groups)).select(
        F.col("key").alias("of_group"), F.col("top").alias("root"), F.col("path").alias("group_path")
    )
    return leaves.join(bounded_broadcast(groups), F.col("group").eqNullSafe(F.col("of_group"))).select(
        F.col("key").alias("id"),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("path", "group_path").alias("path"),
        *(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)),
    )
