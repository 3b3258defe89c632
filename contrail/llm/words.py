"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of ASCII digits, ASCII letters and non-ASCII
characters; ASCII letters count in lower case.  All functions work on the
UTF-8 bytes of many texts at once, in blocks of bounded size, so memory does
not follow the batch size Spark chooses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 1 << 19
# Texts that Spark sends to a Python worker at once, at most.
BATCH_ROWS = 1_000

_BASE = 0x9E3779B97F4A7C15 | 1
_FOLDED = np.zeros(256, np.uint8)
for _range in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _FOLDED[_range.start : _range.stop] = np.arange(_range.start, _range.stop)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``n`` of each at least."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def use_small_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows to a Python worker at once, as texts can be long.

    Spark has only a session setting for this; it stays lowered, since results
    are computed when they are read.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def map_texts(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``rows.mapInArrow`` in small batches."""
    use_small_batches(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a string column as ``(first row, bytes, offsets)``.

    A block holds at most ``limit`` bytes, or one longer text.  The column
    must not hold nulls.
    """
    if len(column) == 0:
        return
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin among them."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = _FOLDED[data]
    inside = np.zeros(n + 1, bool)
    inside[:n] = folded > 0
    new_text = np.zeros(n + 1, bool)
    new_text[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | new_text))
    ends = np.flatnonzero(before & (~inside | new_text))
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(folded * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, k: int) -> np.ndarray:
    """For each word the hash of the ``k`` words from it on; 0 where the text ends before.

    A text with fewer than ``k`` words has one shingle, of all its words.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + padded[j : j + n]
    total = mix(total) | np.uint64(1)
    first, last = begins[:-1], begins[1:]
    for j in range(1, k):
        at = last - j
        total[at[at >= first]] = 0
    for i in np.flatnonzero((last > first) & (last - first < k)):
        short = 0
        for w in words[first[i] : last[i]].tolist():
            short = (short * _BASE + w + 1) & 0xFFFFFFFFFFFFFFFF
        total[first[i]] = np.uint64(short | 1)
    return total


def shingle_counts(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text with their counts.

    Yields ``(first row, begins, ids, counts, contents)`` per block: text ``i`` of
    the block has ``ids[begins[i]:begins[i + 1]]``, 44-bit shingle hashes in
    rising order; ``contents`` identifies each text's word sequence, 0 for none.
    """
    for first, data, offsets in text_blocks(column):
        words, begins = word_hashes(data, offsets)
        shingles = shingle_hashes(words, begins, k)
        n = len(offsets) - 1
        text_of = np.repeat(np.arange(n, dtype=np.uint64), np.diff(begins))
        order = np.arange(len(words), dtype=np.uint64) - begins[:-1].astype(np.uint64)[text_of.astype(np.int64)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + order * np.uint64(_BASE)))])
        contents = mix(sums[begins[1:]] - sums[begins[:-1]]) | np.uint64(1)
        contents[begins[1:] == begins[:-1]] = 0
        kept = shingles > 0
        keys = np.sort((text_of[kept] << np.uint64(44)) | (shingles[kept] >> np.uint64(20)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(keys)))
        keys = keys[at]
        bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(44))
        yield first, bounds, keys & np.uint64((1 << 44) - 1), counts, contents
