"""Packing documents into training sequences of one length, by patterns.

Only the number of pieces of each length matters for a packing.  So the corpus
is first reduced to a histogram of piece lengths.  Patterns of two or three
lengths that fill a sequence exactly are fitted to it by non-negative least
squares, their repeat counts are rounded, and what they leave over is packed
by best fit, again by counts.  The plan has a few thousand patterns however
many documents there are.  Each piece then finds its place by its length and
its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docket.llm.token_words import ByteVocabulary, Pieces, Ragged, cut_texts, tokenizer_file
from docket.session import written

#: The id that ends each document.
END = 0
#: Patterns to fit; each length is then in some 30 of them.
MOST_PATTERNS = 20_000
PIECE_COLUMNS = "piece int, start long, length int, ids_crc32 long, task int, nth long"
PLACE_COLUMNS = "sequence_id long, offset int"


def _fit_counts(counts: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to repeat each pattern, so that the lengths used come near ``counts``.

    Accelerated projected gradient steps for non-negative least squares.  Each
    pattern is a row of lengths, 0 where it has fewer."""
    size = len(counts)
    weight = np.sqrt(np.arange(size) / size)  # short leftovers are easy to place
    weight[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(patterns[:, j], x, size) for j in range(patterns.shape[1]))

    def pull(r: np.ndarray) -> np.ndarray:
        return r[patterns].sum(axis=1)

    squared, probe = weight**2, np.ones(len(patterns))
    for _ in range(20):
        probe = pull(squared * used(probe))
        steepest = np.linalg.norm(probe)
        probe /= steepest
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(0.0, ahead - pull(squared * (used(ahead) - counts)) / (1.01 * steepest))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / faster * (new - x), new, faster
    return x


def exact_patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Ways to fill ``size`` with two or three of the lengths ``present``: all of
    them, or an even choice of about ``MOST_PATTERNS``."""
    is_there = np.zeros(size + 1, bool)
    is_there[present] = True
    short = present[present < size]
    found = []
    for a in short[short <= size // 2]:
        b = short[(short >= a) & (size - a - short >= short)]
        b = b[is_there[size - a - b]]
        found.append(np.stack([np.full(len(b), a), b, size - a - b], axis=1))
        if is_there[size - a]:
            found.append(np.array([[a, size - a, 0]]))
    patterns = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return patterns[:: max(1, len(patterns) // MOST_PATTERNS)]


def plan_packing(counts: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences to fill: each entry has a list of ``(length, how many)`` and how
    many sequences are filled that way.

    ``counts[n]`` is the number of pieces of length ``n``; the last length is that
    of a sequence.  Every piece has exactly one place."""
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan = [([(size, 1)], int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(np.flatnonzero(left), size)
    if len(patterns):
        # Rounding the running total keeps the sum, also where each count is below one.
        repeats = np.diff(np.round(np.cumsum(_fit_counts(left.astype(float), patterns))), prepend=0).astype(np.int64)
        for i in np.flatnonzero(repeats):
            lengths, many = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = min(int(repeats[i]), int((left[lengths] // many).min()))
            if n > 0:
                left[lengths] -= n * many
                plan.append(([(int(a), int(m)) for a, m in zip(lengths, many, strict=True)], n))
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Best-fit decreasing by counts: equal sequences are filled together."""
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = {size: [([], int(left.sum()))]}
    spaces = [size]
    for length in np.flatnonzero(left)[::-1].tolist():
        due = int(left[length])
        while due:
            at = bisect_left(spaces, length)
            space = spaces[at]
            content, n = open_[space].pop()
            if not open_[space]:
                del open_[space], spaces[at]
            each = min(space // length, due)
            took = min(n, due // each)
            due -= took * each
            for rest, filled, many in ((space, content, n - took), (space - each * length, [*content, (length, each)], took)):
                if many:
                    if rest not in open_:
                        open_[rest] = []
                        insort(spaces, rest)
                    open_[rest].append((filled, many))
    return [x for group in open_.values() for x in group if x[0]]


@dataclass
class Places:
    """Where pieces go.  Rows ascend by length, then by ``first``: the number of the
    first piece of that length that the row places.  ``each`` pieces go side by side
    into every sequence from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(plan: list[tuple[list[tuple[int, int]], int]], size: int) -> Places:
        rows, taken, sequence = [], np.zeros(size + 1, np.int64), 0
        for content, n in plan:
            offset = 0
            for length, each in content:
                rows.append((length, int(taken[length]), each, sequence, offset))
                taken[length] += each * n
                offset += each * length
            sequence += n
        return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int32)
        for n in np.unique(length):
            rows, low = length == n, np.searchsorted(self.length, n)
            high = np.searchsorted(self.length, n, "right")
            at = low + np.searchsorted(self.first[low:high], number[rows], "right") - 1
            beyond = number[rows] - self.first[at]
            sequence[rows] = self.sequence[at] + beyond // self.each[at]
            offset[rows] = self.offset[at] + beyond % self.each[at] * n
        return sequence, offset


def _token_ids(cut: Pieces, vocabulary: ByteVocabulary) -> Ragged:
    """The ids of all pieces in order.  A text's first piece has no space before it."""
    opening, number = np.unique(cut.which[cut.first[:-1]], return_inverse=True)
    bare = Ragged.of([vocabulary.encode(cut.distinct[int(i)].as_py()) for i in opening])
    which = cut.which.copy()
    which[cut.first[:-1]] = len(cut.distinct) + number
    return vocabulary.encode_pieces(cut.distinct).followed_by(bare).take(which)


def cut_documents(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """Each document's token ids, cut into pieces of ``size``; the first may be shorter.

    Adds ``PIECE_COLUMNS`` to ``doc_id``: ``task`` and ``nth`` number the pieces of
    each length within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ByteVocabulary(vocabulary)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for cut in cut_texts(batch.column("text")):
                tokens = _token_ids(cut, known)
                begin, end = tokens.first[cut.first[:-1]], tokens.first[cut.first[1:]]
                n = end - begin + 1
                pieces = -(-n // size)
                row = np.repeat(np.arange(len(n)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                opening = n - (pieces - 1) * size
                start = np.where(number == 0, 0, opening[row] + (number - 1) * size)
                length = np.where(number == 0, opening[row], size)
                data, crc = tokens.ids.astype("<u4"), np.empty(len(row), np.int64)
                for i, (low, m, last) in enumerate(zip(
                        (begin[row] + start).tolist(), length.tolist(), (number == pieces[row] - 1).tolist(), strict=True)):
                    part = zlib.crc32(data[low : low + m - last])
                    crc[i] = zlib.crc32(END.to_bytes(4, "little"), part) if last else part
                order = np.argsort(length, kind="stable")
                lengths, at, many = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(at, many) + np.repeat(seen[lengths], many)
                seen[lengths] += many
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(cut.rows[row])), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length, pa.int32()), pa.array(crc), pa.array(np.full(len(row), task), pa.int32()), pa.array(nth)],
                    ["doc_id", *(c.split()[0] for c in PIECE_COLUMNS.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE_COLUMNS}")


def _placing(places: Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, places.find(length, number))], [*kept, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as it can.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is
    its ids by the byte-level ``vocabulary`` file (default: ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``), then an end id, 0.  Only longer documents are cut.  The
    result has one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``.  The pieces of a sequence follow
    each other without gaps.

    A null or empty text is just the end id.  Repeated rows and rows without an id are
    packed like any other; an empty table gives an empty result.  Very long texts are
    encoded whole, one at a time.

    The driver holds the number of pieces of each length, ``size`` numbers at most,
    and sends the tasks the plan made from them.
    """
    pieces = written(cut_documents(docs, vocabulary or tokenizer_file("byte_bpe_50k.json"), size), "token_pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = Places.of(plan_packing(counts), size)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        _placing(places), f"doc_id {kind}, piece int, start long, length int, ids_crc32 long, {PLACE_COLUMNS}"
    ).withColumn("length", F.col("length").cast("long")).withColumn("offset", F.col("offset").cast("long"))
