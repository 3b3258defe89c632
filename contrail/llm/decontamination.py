"""Documents that repeat benchmark items.

Each benchmark item has a SimHash fingerprint of its weighted word shingles.
Windows of a document as long as an item get the same kind of fingerprint.  A
multi-index over blocks of the fingerprint's bits finds every item within the
Hamming radius: fingerprints that differ in at most ``RADIUS`` bits agree in
one of ``RADIUS + 1`` blocks.  The exact weighted shingle similarity of window
and item decides.

A window that shares no shingle with any item has similarity 0, so only
windows laid over a shared shingle, aligned with its place in the item, are
fingerprinted.  A document shorter than an item is one window, which is compared
with the item directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import map_texts, mix, shingle_hashes, text_blocks, word_hashes
from contrail.sources.storage import input_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shingle sets with a similarity of 0.8 differ in 10 of 64 bits on average, in over 18 about once in a thousand.
RADIUS = 18
# Items that are sent to the executors at once; more are searched in several passes.
ITEMS_AT_ONCE = 20_000

_BLOCKS = [range(64 * b // (RADIUS + 1), 64 * (b + 1) // (RADIUS + 1)) for b in range(RADIUS + 1)]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)


def simhash(shingles: np.ndarray, weights: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each weighted shingle list ``shingles[begins[i]:begins[i + 1]]``; none is empty."""
    scrambled = mix(shingles)
    out = np.zeros(len(begins) - 1, np.uint64)
    for bit in range(64):
        signs = np.where((scrambled >> np.uint64(bit)) & np.uint64(1), weights, -weights)
        out |= (np.add.reduceat(signs, begins[:-1]) > 0).astype(np.uint64) << np.uint64(bit)
    return out


def _block_keys(prints: np.ndarray, lengths: np.ndarray, block: int) -> np.ndarray:
    """Bits of one block together with the window length."""
    bits = _BLOCKS[block]
    mask = np.uint64((1 << len(bits)) - 1)
    return (lengths.astype(np.uint64) << np.uint64(16)) | ((prints >> np.uint64(bits.start)) & mask)


class ItemIndex:
    """Fingerprints of benchmark items and the multi-index over their blocks.

    Items of fewer than ``SHINGLE_WORDS`` words are too short to be evidence of
    a leak and are left out.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array):
        shingles, lengths, rows = [], [], []
        for first, data, offsets in text_blocks(texts):
            words, begins = word_hashes(data, offsets)
            own = shingle_hashes(words, begins, SHINGLE_WORDS)
            for i in np.flatnonzero(np.diff(begins) >= SHINGLE_WORDS):
                shingles.append(own[begins[i] : begins[i + 1] - SHINGLE_WORDS + 1])
                lengths.append(len(shingles[-1]))
                rows.append(first + i)
        self.ids = ids.take(pa.array(rows, pa.int64()))
        self.lengths = np.array(lengths, np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        self.shingles = np.concatenate([*shingles, np.zeros(0, np.uint64)])
        self.item_of = np.repeat(np.arange(len(rows)), self.lengths)
        pairs = np.unique(np.stack([self.shingles, self.item_of.astype(np.uint64)]), axis=1)
        self.known, items_with = np.unique(pairs[0], return_counts=True)
        self.rarity = np.log1p(len(rows) / items_with)
        self.order = np.argsort(self.shingles, kind="stable")
        self.sorted = self.shingles[self.order]
        if len(rows):
            self.prints = simhash(self.shingles, self.weights(self.shingles), self.begins)
            self.blocks = []
            for b in range(len(_BLOCKS)):
                keys = _block_keys(self.prints, self.lengths, b)
                order = np.argsort(keys, kind="stable")
                self.blocks.append((keys[order], order))

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """Rarity of each shingle among the items; unknown shingles weigh as much as the rarest."""
        at = np.minimum(np.searchsorted(self.known, shingles), max(len(self.known) - 1, 0))
        return np.where(self.known[at] == shingles, self.rarity[at], np.log1p(len(self.lengths)))

    def near(self, prints: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item of its length within ``RADIUS`` bits."""
        found = []
        for b, (keys, order) in enumerate(self.blocks):
            wanted = _block_keys(prints, lengths, b)
            low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
            window = np.repeat(np.arange(len(prints)), high - low)
            item = order[_ranges(low, high - low)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            found.append(window[close] * len(self.lengths) + item[close])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.lengths), pairs % len(self.lengths)

    def windows(self, shingles: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows laid over shingles that an item has too.

        First the columns ``text, start, length`` of windows as long as the item,
        then ``text, item`` for texts that are shorter than the item.
        """
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == shingles)
        low = np.searchsorted(self.sorted, shingles[hits], "left")
        n = np.searchsorted(self.sorted, shingles[hits], "right") - low
        place = self.order[_ranges(low, n)]
        hit = np.repeat(hits, n)
        text = np.searchsorted(begins, hit, "right") - 1
        item = self.item_of[place]
        length = np.minimum(self.lengths[item], begins[text + 1] - SHINGLE_WORDS + 1 - begins[text])
        start = np.clip(hit - (place - self.begins[item]), begins[text], begins[text + 1] - SHINGLE_WORDS + 1 - length)
        whole = length == self.lengths[item]
        found = np.unique(np.stack([text[whole], start[whole], length[whole]]), axis=1)
        return found, np.unique(np.stack([text[~whole], item[~whole]]), axis=1)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's."""
        own = self.shingles[self.begins[item] : self.begins[item + 1]]
        names, at = np.unique(np.concatenate([window, own]), return_inverse=True)
        weights = self.weights(names)
        a, b = np.bincount(at[: len(window)], minlength=len(names)), np.bincount(at[len(window) :], minlength=len(names))
        return float((np.minimum(a, b) * weights).sum() / (np.maximum(a, b) * weights).sum())


def _search(rows: DataFrame, items: pa.Table) -> DataFrame:
    index = rows.sparkSession.sparkContext.broadcast(
        ItemIndex(items.column(0).combine_chunks(), items.column(1).combine_chunks())
    )

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches if len(own.lengths) else ():
            for first, data, offsets in text_blocks(batch.column(1)):
                words, begins = word_hashes(data, offsets)
                shingles = shingle_hashes(words, begins, SHINGLE_WORDS)
                (text, start, length), short = own.windows(shingles, begins)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for t, item in short.T.tolist():
                    window = shingles[begins[t] : begins[t + 1]]
                    score = own.similarity(window[window > 0], item)
                    if score >= SIMILARITY:
                        best[t, item] = (score, 0)
                if len(text):
                    inside = shingles[_ranges(start, length)]
                    prints = simhash(inside, own.weights(inside), np.concatenate([[0], np.cumsum(length)]))
                    for window, item in zip(*own.near(prints, length), strict=True):
                        at = start[window]
                        score = own.similarity(shingles[at : at + length[window]], item)
                        key = (int(text[window]), int(item))
                        if score >= SIMILARITY and score > best.get(key, (0.0, 0))[0]:
                            best[key] = (score, int(at - begins[key[0]]))
                if best:
                    ends = [at + int(own.lengths[i]) + SHINGLE_WORDS - 1 for (_, i), (_, at) in best.items()]
                    last = [min(end, int(begins[t + 1] - begins[t])) - 1 for end, (t, _) in zip(ends, best, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([first + t for t, _ in best])),
                            own.ids.take(pa.array([i for _, i in best])),
                            pa.array([score for score, _ in best.values()]),
                            pa.array([at for _, at in best.values()], pa.int64()),
                            pa.array(last, pa.int64()),
                        ],
                        names=["id", "item_id", "similarity", "first_word", "last_word"],
                    )

    return map_texts(rows, matches, "id long, item_id long, similarity double, first_word long, last_word long")


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id, item_id, similarity, first_word, last_word`` for each document and item that it repeats.

    The words (counted from 0) are those of the most similar window, the first
    one of several; a document shorter than the item is compared as a whole.
    Null and empty texts match nothing, and neither do items of fewer than five words.  Repeated rows each give their matches.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    items = benchmark.select(
        F.col(item_id_col).cast("long").alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")
    )
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(rows, items.where(share == p).toArrow()) for p in range(passes)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents repeat, one row per document and item."""
    found = contaminated(input_table(spark, source_dir, "documents"), input_table(spark, source_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
