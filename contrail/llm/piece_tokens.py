"""SentencePiece token ids of texts, with the next best segmentations.

A text is cut where no piece can cross: before spaces and around line breaks.
Each worker remembers the parts that it has segmented.  The forward Viterbi pass gives the best
score up to every place of a part; these scores are exact estimates for an A*
search back from its end, which yields segmentations from best to worst.  The
best alternatives of a text lie in the parts that lose least by a change, so
only those are searched.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import _power_tables, map_texts, text_blocks
from contrail.sources.storage import input_table

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
# New parts whose lattices are in memory at once.
LATTICE_BYTES = 1 << 16
# Segmented parts that a Python worker remembers before it starts anew.
REMEMBERED = 500_000
# Large enough that new parts come in numbers, small enough for several workers on a machine.
BLOCK_BYTES = 1 << 20
_FILTER_BITS = 20
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)


class Pieces:
    """The vocabulary of a SentencePiece model with byte fallback.

    BPE models hold merge ranks instead of log probabilities; a rank r counts as
    probability in proportion to 1 / (r + 2).
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        if (scores == np.round(scores)).all():
            scores = -np.log(2 - scores)
        self.texts, self.byte_ids = [b""] * size, np.zeros(256, np.int64)
        plain = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.texts[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[self.texts[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.texts[i] = piece.replace("▁", " ").encode()
                plain.append(i)
        if any(b" " in self.texts[i].lstrip(b" ") or b"\n" in self.texts[i] for i in plain):
            raise ValueError("a piece crosses a space or line break, where texts are cut")
        self.byte_score = float(scores[plain].min()) - 10
        self.lengths = sorted({len(self.texts[i]) for i in plain})
        hashes = np.array([_prefix_sums(np.frombuffer(self.texts[i], np.uint8))[-1] for i in plain], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain)[order]
        self.scores = scores[self.ids]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[(hashes * _SPREAD) >> np.uint64(64 - _FILTER_BITS)] = True


def _best_scores(step: np.ndarray, target: np.ndarray, source: np.ndarray, score: np.ndarray, nodes: int):
    """Best path score to each node and the edge it comes by; ``step`` orders the targets."""
    best, by = np.zeros(nodes), np.full(nodes, -1)
    order = np.argsort(step * nodes + target)
    to = target[order]
    heads = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
    counts = np.diff(np.append(heads, len(to)))
    head_steps = step[order][heads]
    cuts = np.flatnonzero(np.append(True, head_steps[1:] != head_steps[:-1]))
    for g, h in zip(cuts.tolist(), np.append(cuts[1:], len(heads)).tolist(), strict=True):
        a, z = heads[g], heads[h] if h < len(heads) else len(to)
        edges = order[a:z]
        reach = best[source[edges]] + score[edges]
        top = np.maximum.reduceat(reach, heads[g:h] - a)
        best[to[heads[g:h]]] = top
        chosen = edges[reach == np.repeat(top, counts[g:h])]
        by[target[chosen]] = chosen
    return best, by


class Lattice:
    """All segmentations of many parts ``data[begins[i]:begins[i + 1]]``."""

    def __init__(self, pieces: Pieces, data: np.ndarray, begins: np.ndarray):
        n, sizes = len(data), np.diff(begins)
        part = np.repeat(np.arange(len(sizes)), sizes)
        left = begins[1:][part] - np.arange(n)
        total, down = _prefix_sums(data), _power_tables(n + 1)[1]
        found = []
        bare = np.ones(n, bool)
        char = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        open_at = np.arange(n)
        for length in pieces.lengths:
            open_at = open_at[left[open_at] >= length]
            hashes = (total[open_at + length] - total[open_at]) * down[open_at]
            hit = pieces.maybe[(hashes * _SPREAD) >> np.uint64(64 - _FILTER_BITS)]
            at, hashes = open_at[hit], hashes[hit]
            place = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
            real = pieces.hashes[place] == hashes
            at, place = at[real], place[real]
            found.append((at, np.full(len(at), length), pieces.ids[place], pieces.scores[place]))
            whole = at[char[at] == length]
            for j in range(length if length <= 4 else 0):
                bare[whole + j] = False
        rest = np.flatnonzero(bare)
        found.append((rest, np.ones(len(rest), np.int64), pieces.byte_ids[data[rest]], np.full(len(rest), pieces.byte_score)))
        at, length, self.ids, self.scores = (np.concatenate(c) for c in zip(*found, strict=True))
        self.part = part[at]
        self.source, self.target = at + self.part, at + length + self.part
        self.first = begins[:-1] + np.arange(len(sizes))
        self.last = self.first + sizes
        nodes = n + len(sizes)
        self.best, by = _best_scores(self.target - self.first[self.part], self.target, self.source, self.scores, nodes)
        onward, _ = _best_scores(self.last[self.part] - self.source, self.source, self.target, self.scores, nodes)
        taken, node, live, levels = np.zeros(len(at), bool), self.last.copy(), np.arange(len(sizes)), []
        while len(live):
            edge = by[node[live]]
            taken[edge] = True
            levels.append(edge)
            node[live] = self.source[edge]
            live = live[node[live] > self.first[live]]
        path = np.concatenate(levels) if levels else np.zeros(0, np.int64)
        path = path[np.argsort(self.source[path])]
        self.path_ids = self.ids[path]
        self.path_begins = np.searchsorted(self.part[path], np.arange(len(sizes) + 1))
        # What a part loses at least by any other segmentation.
        self.loss = np.full(len(sizes), np.inf)
        other = np.flatnonzero(~taken)
        through = self.best[self.source[other]] + self.scores[other] + onward[self.target[other]]
        np.minimum.at(self.loss, self.part[other], np.maximum(self.best[self.last][self.part[other]] - through, 0))
        self.by_target = np.argsort(self.target, kind="stable")
        self.targets = self.target[self.by_target]

    @classmethod
    def of(cls, pieces: Pieces, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Lattice:
        """The lattice of the parts of ``data`` with these starts and sizes."""
        return cls(pieces, data[_ranges(starts, sizes)], np.concatenate([[0], np.cumsum(sizes)]))

    def segmentations(self, part: int, count: int) -> list[tuple[float, list[int]]]:
        """The ``count`` best segmentations of a part, as loss against the best and token ids."""
        first, last = int(self.first[part]), int(self.last[part])
        top, out = float(self.best[last]), []
        queue = [(-top, 0, last, 0.0, ())]
        added = 0
        while queue and len(out) < count:
            estimate, _, node, behind, ids = heapq.heappop(queue)
            if node == first:
                tokens = []
                while ids:
                    token, ids = ids
                    tokens.append(token)
                out.append((top + estimate, tokens))
                continue
            low, high = np.searchsorted(self.targets, [node, node + 1])
            for edge in self.by_target[low:high].tolist():
                score = behind + float(self.scores[edge])
                added += 1
                source = int(self.source[edge])
                heapq.heappush(queue, (-(score + float(self.best[source])), added, source, score, (int(self.ids[edge]), ids)))
        return out


class Memory:
    """Best segmentation of all parts seen so far, found by hash: token ids, score, least loss by a change."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.hashes, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores, self.loss = np.zeros(0), np.zeros(0)

    def places(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where the parts with these distinct, sorted hashes are; new ones are segmented first."""
        if len(self.hashes) > REMEMBERED:
            self.forget()
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            new = self.hashes[at] != hashes
        if new.any():
            fresh = np.flatnonzero(new)
            slice_of = np.cumsum(sizes[fresh]) // LATTICE_BYTES
            lengths, scores, loss, tokens = [], [], [], [self.tokens]
            for some in np.split(fresh, np.flatnonzero(np.diff(slice_of)) + 1):
                lattice = Lattice.of(self.pieces, data, starts[some], sizes[some])
                lengths.append(np.diff(lattice.path_begins))
                scores.append(lattice.best[lattice.last])
                loss.append(lattice.loss)
                tokens.append(lattice.path_ids.astype(np.int32))
            more = {"hashes": hashes[fresh], "lengths": np.concatenate(lengths), "scores": np.concatenate(scores), "loss": np.concatenate(loss)}
            more["begins"] = len(self.tokens) + np.cumsum(more["lengths"]) - more["lengths"]
            order = np.argsort(np.concatenate([self.hashes, more["hashes"]]))
            for name, values in more.items():
                setattr(self, name, np.concatenate([getattr(self, name), values])[order])
            self.tokens = np.concatenate(tokens)
        return np.searchsorted(self.hashes, hashes)


_memories: dict[str, Memory] = {}

_EDITS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))]))
_OTHERS = pa.list_(pa.struct([("loss", pa.float64()), ("edits", _EDITS)]))


def _encoded(memory: Memory, data: np.ndarray, offsets: np.ndarray, count: int) -> list[pa.Array]:
    """``ids, score, others`` of the texts of a block."""
    texts = len(offsets) - 1
    data = np.insert(data, offsets[:-1], 0x20)
    offsets = offsets + np.arange(texts + 1)
    space, line = data == 0x20, data == 0x0A
    cut = np.ones(len(data), bool)
    cut[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(data)))
    total = _prefix_sums(data)
    hashes, where, part = np.unique(
        (total[starts + sizes] - total[starts]) * _power_tables(len(data) + 1)[1][starts], return_index=True, return_inverse=True
    )
    place = memory.places(hashes, data, starts[where], sizes[where])[part]
    lengths = memory.lengths[place]
    ids = memory.tokens[_ranges(memory.begins[place], lengths)]
    token_at = np.concatenate([[0], np.cumsum(lengths)])
    text_at = np.searchsorted(starts, offsets)
    scores = np.add.reduceat(memory.scores[place], text_at[:-1])
    loss = memory.loss[place]
    chosen: list[list[int]] = [[] for _ in range(texts)]
    for _ in range(count - 1):
        least = np.minimum.reduceat(loss, text_at[:-1])
        hits = np.flatnonzero((loss == np.repeat(least, np.diff(text_at))) & np.isfinite(loss))
        text, one = np.unique(np.searchsorted(text_at, hits, "right") - 1, return_index=True)
        for t, p in zip(text.tolist(), hits[one].tolist(), strict=True):
            chosen[t].append(p)
        loss[hits[one]] = np.inf
    changed = np.unique(part[[p for places in chosen for p in places]]) if any(chosen) else np.zeros(0, np.int64)
    lattice = Lattice.of(memory.pieces, data, starts[where[changed]], sizes[where[changed]]) if len(changed) else None
    known = {p: lattice.segmentations(i, count) for i, p in enumerate(changed.tolist())}
    others = []
    for t, places in enumerate(chosen):
        ways = [known[int(part[p])] for p in places]
        mixes = sorted(product(*(range(len(w)) for w in ways)), key=lambda m, ways=ways: (sum(w[i][0] for w, i in zip(ways, m, strict=True)), m))
        base = int(token_at[text_at[t]])
        others.append(
            [
                {
                    "loss": sum(w[i][0] for w, i in zip(ways, m, strict=True)),
                    "edits": [
                        {"first": int(token_at[p]) - base, "end": int(token_at[p + 1]) - base, "ids": w[i][1]}
                        for p, w, i in zip(places, ways, m, strict=True)
                        if i
                    ],
                }
                for m in mixes[1:count]
            ]
        )
    lists = pa.ListArray.from_arrays(pa.array(token_at[text_at].astype(np.int32)), pa.array(ids.astype(np.int32)))
    return [lists, pa.array(scores), pa.array(others, _OTHERS)]


def _decoded(pieces: Pieces, column: pa.Array) -> pa.Array:
    """Texts of a column of id lists, without the space that precedes each; null for null."""
    ids = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    sizes = np.array([len(text) for text in pieces.texts])
    data = np.frombuffer(b"".join(pieces.texts), np.uint8)[_ranges((np.cumsum(sizes) - sizes)[ids], sizes[ids])]
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.cumsum(counts)]
    begins = np.concatenate([[0], ends[:-1]])
    text = data.tobytes()
    return pa.array(
        [text[a + 1 : z].decode() if n else None for a, z, n in zip(begins.tolist(), ends.tolist(), counts.tolist(), strict=True)],
        pa.string(),
    )


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", best: int = BEST) -> DataFrame:
    """``id, ids, score, others`` for every row.

    ``others`` are the next best segmentations, ``best - 1`` of them or as many as
    there are: what each loses in score, and the token ranges of ``ids`` that it
    replaces.  A null text counts as empty, which is one token, the space that
    precedes every text.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _memories:
            _memories[model_file] = Memory(pieces.value)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                columns = _encoded(_memories[model_file], data, offsets, best)
                ids = batch.column(0).slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "ids", "score", "others"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    edits = "array<struct<first: int, end: int, ids: array<int>>>"
    return map_texts(rows, run, f"id long, ids array<int>, score double, others array<struct<loss: double, edits: {edits}>>")


def decode(tokens: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with the column ``text`` that its token ids stand for, the encoded text exactly."""
    pieces = tokens.sparkSession.sparkContext.broadcast(Pieces(model_file))

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return _decoded(pieces.value, ids)

    return tokens.withColumn("text", text(ids_col))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, and the length and hash of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    tokens = decode(encode(input_table(spark, source_dir, "documents"), model_file), model_file)
    return tokens.select(
        F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", "score", "others",
        F.length("text").alias("decoded_chars"), F.xxhash64("text").alias("decoded_hash"),
    )
