"""Groups of near-duplicate documents by consistent weighted sampling.

Every text is a set of word shingles weighted by TF-IDF.  Improved consistent
weighted sampling draws samples that two texts share with a probability equal
to their weighted Jaccard similarity; bands of samples bring similar texts
into common buckets, and each link is confirmed by the exact similarity.

Equal word sequences are first merged.  Then each bucket compares its members
with its most central one, the text whose buckets hold most texts, which is
where the edits of a copied text meet.  Texts of one class need no further
comparison, so a large group of copies does not emit all its pairs.

The other members of a bucket are compared where they lie: weights summed over
groups of shingles bound the similarity of two texts from above, a bucket is
dealt into blocks of bounded size, and only pairs that can be similar leave
their block.  Their texts are compared until every such pair is in one class or
found different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.components import component_labels
from contrail.llm.words import map_texts, mix, shingle_counts
from contrail.operators.joins import bounded_broadcast
from contrail.sources.storage import input_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
ROWS = 4
# The first round compares a text with up to this many others, each further one with as many times more.
GROWTH = 64
# Members of larger buckets are compared in blocks of about BLOCK_TEXTS, those of smaller ones by a join.
JOINED_TEXTS = 16
BLOCK_TEXTS = 256
# Shingles are counted in this many slots.  A slot's share of the documents is
# off by at most the shingles of an average document over SLOTS, at any corpus size.
SLOTS = 1 << 18
# Groups of shingles whose summed weights bound the similarity of two texts.
GROUPS = 256
# The sums are kept in 32 bits; the bound is eased by more than that can change it.
ROUNDING = 1e-4

_R_BITS, _C_BITS = 12, 16


def _gamma_quantiles(bits: int) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution."""
    grid = np.concatenate([[0], np.geomspace(1e-6, 60, 200_000)])
    shares = (np.arange(1 << bits) + 0.5) / (1 << bits)
    return np.interp(shares, 1 - (1 + grid) * np.exp(-grid), grid)


_R = _gamma_quantiles(_R_BITS)
_LOG_C = np.log(_gamma_quantiles(_C_BITS))
_SEEDS = [int(x) | 1 for x in mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))]


def weighted_samples(ids: np.ndarray, weights: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of consistent weighted samples for each non-empty set of shingles.

    Set ``i`` is ``ids[begins[i]:begins[i + 1]]``; equal samples in a column mean
    that both sets drew the same shingle at the same weight level.
    """
    log_w = np.log(weights)
    out = np.empty((len(begins) - 1, len(_SEEDS)), np.uint64)
    for j, seed in enumerate(_SEEDS):
        z = ids * np.uint64(seed)
        z ^= z >> np.uint64(32)
        z *= np.uint64(0xD6E8FEB86659FD93)
        z ^= z >> np.uint64(32)
        r = _R[(z & np.uint64((1 << _R_BITS) - 1)).astype(np.int64)]
        beta = ((z >> np.uint64(28)) & np.uint64(0xFFFFF)).astype(np.float64) / (1 << 20)
        level = np.floor(log_w / r + beta)
        log_a = _LOG_C[((z >> np.uint64(_R_BITS)) & np.uint64((1 << _C_BITS) - 1)).astype(np.int64)] - r * (level - beta + 1)
        rank = (np.clip(log_a + 64, 0, 127.9) * (1 << 24)).astype(np.uint64)
        sample = mix(z + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        out[:, j] = np.minimum.reduceat((rank << np.uint64(33)) | (sample >> np.uint64(31)), begins[:-1])
    return out & np.uint64((1 << 33) - 1)


def shingle_weights(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of each shingle slot, over all documents.

    The table has ``SLOTS`` numbers, however large the corpus is.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for _, _, ids, _, contents in shingle_counts(batch.column(0), SHINGLE_WORDS):
                seen += np.bincount((ids & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                texts += int((contents > 0).sum())
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(seen[at], texts))], names=["slot", "n"]
        )

    counts = (
        docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
        .mapInArrow(slots, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.zeros(SLOTS + 1)
    table[counts["slot"].to_numpy(np.int64)] = counts["n"].to_numpy()
    return np.log1p(max(table[-1], 1) / np.maximum(table[:-1], 1))


def _signatures(rows: DataFrame, weights) -> DataFrame:
    """``id, content, samples`` for each row of ``id, text``; all but the id null for texts without words."""
    names = ["id", "content", "samples"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, begins, ids, counts, contents in shingle_counts(batch.column(1), SHINGLE_WORDS):
                full, bare = np.flatnonzero(contents > 0), np.flatnonzero(contents == 0)
                if len(bare):
                    ids_only = batch.column(0).take(pa.array(bare + first))
                    kinds = (pa.int64(), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids_only, *(pa.nulls(len(bare), k) for k in kinds)], names=names)
                if len(full):
                    w = counts * weights.value[(ids & np.uint64(SLOTS - 1)).astype(np.int64)]
                    samples = weighted_samples(ids, w, np.append(begins[full], len(ids)))
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(samples.view(np.int64).ravel()), samples.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(full + first)),
                            pa.array(contents[full].view(np.int64)),
                            lists.cast(pa.list_(pa.int64())),
                        ],
                        names=names,
                    )

    return map_texts(rows, sign, "id long, content long, samples array<long>")


def _similarities(pairs: DataFrame, weights) -> DataFrame:
    """Weighted Jaccard similarity of each row of ``a, b, text_a, text_b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sides = []
                for column in (part.column(2), part.column(3)):
                    keys, values = [], []
                    for first, begins, ids, counts, _ in shingle_counts(column, SHINGLE_WORDS):
                        pair = np.repeat(np.arange(first, first + len(begins) - 1, dtype=np.uint64), np.diff(begins))
                        keys.append((pair << np.uint64(44)) | ids)
                        values.append(counts * weights.value[(ids & np.uint64(SLOTS - 1)).astype(np.int64)])
                    sides.append((np.concatenate(keys), np.concatenate(values)))
                (key_a, w_a), (key_b, w_b) = sides
                _, in_a, in_b = np.intersect1d(key_a, key_b, assume_unique=True, return_indices=True)
                total = [
                    np.bincount((k >> np.uint64(44)).astype(np.int64), w, part.num_rows)
                    for k, w in ((key_a, w_a), (key_b, w_b), (key_a[in_a], np.minimum(w_a[in_a], w_b[in_b])))
                ]
                union = total[0] + total[1] - total[2]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(total[2] / np.maximum(union, 1e-300))],
                    names=["a", "b", "similarity"],
                )

    return map_texts(pairs, compare, "a long, b long, similarity double")


def _band_keys(samples: Column) -> Column:
    """One bucket key for each band of samples."""
    return F.array(
        *(F.xxhash64(F.lit(b), *(samples[b * ROWS + i] for i in range(ROWS))) for b in range(BANDS))
    )


def _possible(pairs: DataFrame, sums: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``a, b`` whose summed weights allow the similarity."""

    def total(pick) -> Column:
        return F.aggregate(F.zip_with("sums_a", "sums_b", lambda x, y: pick(x, y)), F.lit(0.0), lambda t, x: t + x)

    both = pairs.join(sums.toDF("a", "sums_a"), "a").join(sums.toDF("b", "sums_b"), "b")
    return both.where(total(F.least) >= (similarity - ROUNDING) * total(F.greatest)).select("a", "b")


def _possible_in_blocks(members: DataFrame, sums: DataFrame, similarity: float) -> DataFrame:
    """``a, b`` of different labels that share one of the large buckets of ``members`` and can be similar.

    A bucket is dealt into blocks, and each pair of blocks is one small group.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, label, block, low, high, bucket = (group.column(c).to_numpy() for c in ("node", "label", "block", "low", "high", "bucket"))
        buckets = group.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        weights = group.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
        one, two = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
        found = [np.zeros((2, 0), np.int64)]
        for i in one.tolist():
            other = two[(label[two] != label[i]) & ((low[0] != high[0]) | (node[two] > node[i]))]
            least = np.minimum(weights[other], weights[i]).sum(axis=1)
            other = other[least >= (similarity - ROUNDING) * np.maximum(weights[other], weights[i]).sum(axis=1)]
            # Each pair leaves the first bucket that both texts are in.
            shared = buckets[other] == buckets[i]
            other = other[buckets[i][shared.argmax(axis=1)] == bucket[0]]
            found.append(np.stack([np.minimum(node[other], node[i]), np.maximum(node[other], node[i])]))
        return pa.table(dict(zip("ab", np.concatenate(found, axis=1), strict=True)))

    dealt = members.withColumn("blocks", F.ceil(F.col("size") / BLOCK_TEXTS)).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.join(sums, "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "label", "sums", "buckets")
    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def _links(texts: DataFrame, members: DataFrame, weights, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` that connect all similar texts that share a bucket, and the ``node, label`` of each linked text.

    ``members`` has ``bucket, buckets, size, node, weight``; ``texts`` has the ``text`` and the ``sums`` of each of these nodes.
    """
    sums = texts.select("node", "sums")

    def similar(pairs: DataFrame) -> DataFrame:
        found = _similarities(_with_texts(texts, pairs), weights).where(F.col("similarity") >= similarity)
        return found.select("a", "b").checkpoint()

    def labelled(table: DataFrame, node: str, label: str) -> DataFrame:
        return table.join(labels.toDF(node, label), node, "left").withColumn(label, F.coalesce(label, node))

    centre = F.max(F.struct("weight", "node"))["node"]
    pairs = members.join(members.groupBy("bucket").agg(centre.alias("a")), "bucket").where("a != node")
    pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
    tested = _possible(pairs, sums, similarity).checkpoint()
    links = similar(tested)
    labels = component_labels(links).checkpoint()

    members = labelled(members.select("bucket", "size", "node", "buckets"), "node", "label").checkpoint()
    mixed = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    members = members.join(mixed.select("bucket"), "bucket").checkpoint()
    small = members.where(F.col("size") <= JOINED_TEXTS)
    pairs = small.join(small.select("bucket", F.col("node").alias("b"), F.col("label").alias("label_b")), "bucket")
    pairs = pairs.where("node < b AND label != label_b").select(F.col("node").alias("a"), "b").distinct()
    large = _possible_in_blocks(members.where(F.col("size") > JOINED_TEXTS), sums, similarity)
    open_pairs = _possible(pairs, sums, similarity).union(large).distinct().join(tested, ["a", "b"], "left_anti").checkpoint()
    width = GROWTH
    while not open_pairs.isEmpty():
        degree = open_pairs.select(F.explode(F.array("a", "b")).alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("degree"))
        ends = open_pairs.union(open_pairs.select("b", "a")).join(degree, "a")
        first = Window.partitionBy("b").orderBy(F.desc("degree"), "a")
        ends = ends.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= width)
        tested = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        links = links.union(similar(tested))
        labels = component_labels(links).checkpoint()
        open_pairs = open_pairs.join(tested, ["a", "b"], "left_anti")
        open_pairs = labelled(labelled(open_pairs, "a", "label_a"), "b", "label_b").where("label_a != label_b").select("a", "b").checkpoint()
        width *= GROWTH
    return links, labels


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``id, class_id, links`` for every row: near-duplicate texts share the class.

    ``class_id`` is the smallest id in the class and ``links`` the number of
    confirmed links of the row's text to other texts.  Texts with equal words
    are always in one class.  A null, empty or wordless text, and a row with a
    null id, is alone: its class is its own id.  A text of fewer than five
    words is similar only to texts with the same words.  Rows that share an id
    are judged by their own texts.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(rows, "text"))
    signed = _signatures(rows, weights).checkpoint()
    distinct = (
        signed.where("id IS NOT NULL AND content IS NOT NULL")
        .groupBy(F.col("content").alias("node"))
        .agg(F.min("id").alias("id"), F.any_value("samples").alias("samples"))
    )
    members = distinct.select("node", _band_keys(F.col("samples")).alias("buckets")).withColumn("bucket", F.explode("buckets"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(shared, "bucket").checkpoint()
    centrality = members.groupBy("node").agg(F.sum("size").alias("weight")).checkpoint()
    met = distinct.join(centrality, "node", "left_semi").select("node", "id").checkpoint()
    links, labels = _links(_texts_of(rows, met, weights), members.join(centrality, "node").checkpoint(), weights, similarity)

    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    linked = labels.join(degree, "node").join(met, "node").checkpoint()
    heads = linked.groupBy("label").agg(F.min("id").alias("class_id"))
    classes = (
        distinct.select("node", "id")
        .join(linked.join(heads, "label").select("node", "class_id", "links"), "node", "left")
        .select("node", F.coalesce("class_id", "id").alias("class_id"), "links")
    )
    known = F.when(F.col("id").isNotNull(), F.col("content"))
    return (
        signed.select("id", known.alias("node"))
        .join(classes, "node", "left")
        .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, class_id, links`` for every document."""
    return near_duplicate_classes(input_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def _texts_of(rows: DataFrame, nodes: DataFrame, weights) -> DataFrame:
    """``node, text, sums`` for ``nodes (node, id)``, from the rows with their ids; a node is the content of a text.

    ``sums`` has the weight of the text's shingles in each of ``GROUPS`` groups.
    """
    names = ["id", "text", "node", "sums"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, begins, ids, counts, contents in shingle_counts(batch.column(1), SHINGLE_WORDS):
                n = len(contents)
                text = np.repeat(np.arange(n), np.diff(begins))
                group = (ids >> np.uint64(20)).astype(np.int64) % GROUPS
                w = counts * weights.value[(ids & np.uint64(SLOTS - 1)).astype(np.int64)]
                sums = np.bincount(text * GROUPS + group, w, n * GROUPS).astype(np.float32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(sums), GROUPS).cast(pa.list_(pa.float32()))
                own = batch.slice(first, n).columns
                yield pa.RecordBatch.from_arrays([*own, pa.array(contents.view(np.int64)), lists], names=names)

    wanted = rows.join(bounded_broadcast(nodes.select("id").distinct()), "id", "left_semi")
    found = map_texts(wanted, describe, "id long, text string, node long, sums array<float>")
    return stored(found.join(nodes, ["node", "id"], "left_semi").drop("id").dropDuplicates(["node"]), "compared-texts")


def _with_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b, text_a, text_b`` for pairs of nodes."""
    texts = texts.select("node", "text")
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return both.select("a", "b", "text_a", "text_b")
