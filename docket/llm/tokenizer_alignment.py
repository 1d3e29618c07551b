"""Which tokens of one vocabulary stand where tokens of another one do.

Two vocabularies cut a text at different places.  Where both end a token, the
tokens since the last such place form a group; within a group, tokens whose
bytes overlap are linked.  Most groups are one token on each side with the same
bytes.  A map made beforehand tells which token that is, so tasks count these
groups in a vector with one number per vocabulary entry.  Only the links of
all other groups are counted pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.token_words import ByteVocabulary, Pieces, Ragged, cut_texts, tokenizer_file
from docket.session import written

#: Most pairs whose counts are sent to the tasks (16 bytes each).
MOST_SENT = 1 << 20
#: A pair of ids as one number: the first vocabulary's id times this, plus the second's.
PAIR = 1 << 24
#: Text bytes that a task aligns at once (one longer text is aligned alone).
SLICE_BYTES = 12 << 20


class PieceVocabulary:
    """A SentencePiece BPE vocabulary with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        size = self._model.get_piece_size()
        names = self._model.id_to_piece(list(range(size)))
        self.is_byte = np.array([self._model.is_byte(i) for i in range(size)])
        self.token_bytes = [
            bytes([int(name[3:5], 16)]) if is_byte else name.replace("▁", " ").encode()
            for name, is_byte in zip(names, self.is_byte, strict=True)]
        self.n_bytes = np.array([len(t) for t in self.token_bytes], np.int64)
        self._space = self._model.piece_to_id("▁")

    def encode_pieces(self, pieces: pa.Array) -> Ragged:
        """The ids of each piece with the space that the model puts before it."""
        return Ragged.of([ids or [self._space] for ids in self._model.encode(pieces.to_pylist(), num_threads=1)])


@dataclass
class Alignment:
    """How two vocabularies cut some pieces of text.  Links lie in the order of the
    text; those of piece ``i`` are ``link_first[i]:link_first[i + 1]``."""

    is_sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pair: np.ndarray
    is_regular: np.ndarray
    link_first: np.ndarray
    tokens: tuple[Ragged, Ragged]
    group_ends: tuple[np.ndarray, np.ndarray]

    def piece_of_link(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_a)), np.diff(self.link_first))


class Aligner:
    """Aligns the byte-level vocabulary ``a`` with the SentencePiece vocabulary ``b``."""

    def __init__(self, a: str, b: str):
        self.a, self.b = ByteVocabulary(a), PieceVocabulary(b)
        # A character's own piece goes before the byte that stands for it.
        order = np.argsort(~self.b.is_byte, kind="stable").tolist()
        same = {self.b.token_bytes[i]: i for i in order}
        self.same_bytes = np.array([same.get(t, -1) for t in self.a.token_bytes], np.int64)
        self._bytes_of_b = pa.array(self.b.token_bytes, pa.large_binary())
        numbers = [f"{i}{mark}" for n, marks in ((len(self.a.token_bytes), ",|"), (len(self.b.token_bytes), ",;"))
                   for i in range(n) for mark in marks]
        self._numbers = pa.array(numbers, pa.large_binary())

    def align(self, pieces: pa.Array) -> Alignment:
        """Align the pieces, each with a space before it.

        ``is_sound`` is false for a piece that the second vocabulary can't give back
        byte by byte; it gets no tokens."""
        a, b = self.a.encode_pieces(pieces), self.b.encode_pieces(pieces)
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        wanted = pc.binary_join_element_wise(nothing, pieces, space).cast(pa.large_binary())
        is_sound = pc.equal(_joined(self._bytes_of_b.take(pa.array(b.ids)), b.first), wanted).to_numpy(zero_copy_only=False)
        if not is_sound.all():
            a, b = _without(a, ~is_sound), _without(b, ~is_sound)
        end_a, end_b = np.cumsum(self.a.n_bytes[a.ids]), np.cumsum(self.b.n_bytes[b.ids])
        size = int(end_a[-1]) if len(end_a) else 0
        is_end = np.zeros((2, size + 1), bool)
        is_end[0, end_a] = is_end[1, end_b] = True
        both = is_end[0] & is_end[1]
        # Two tokens overlap in one run of bytes, which ends where either of them does.
        ends = np.flatnonzero(is_end[0] | is_end[1])
        before = [np.cumsum(x, dtype=np.int32) for x in is_end]
        id_a, id_b = a.ids[before[0][ends - 1]], b.ids[before[1][ends - 1]]
        closes = both[ends]
        alone = closes & np.concatenate([[True], closes[:-1]])[: len(closes)]
        piece_end = np.concatenate([[0], end_a])[a.first]
        groups = np.cumsum(both)[piece_end]
        return Alignment(
            is_sound, np.diff(a.first), np.diff(b.first), np.diff(groups), id_a.astype(np.int64) * PAIR + id_b,
            alone & (self.same_bytes[id_a] == id_b), np.searchsorted(ends, piece_end, "right"), (a, b), (both[end_a], both[end_b]))

    def group_texts(self, found: Alignment) -> pa.Array:
        """The groups of each piece as text: ``a1,a2|b1;`` and so on."""
        (a, b), (last_a, last_b) = found.tokens, found.group_ends
        # A group has its tokens of the first vocabulary, then those of the second.
        tokens_a, tokens_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        stream = np.empty(len(a.ids) + len(b.ids), np.int32)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        stream[np.arange(len(a.ids)) + np.concatenate([[0], tokens_b])[group_a]] = 2 * a.ids + last_a
        stream[np.arange(len(b.ids)) + tokens_a[group_b]] = 2 * (len(self.a.token_bytes) + b.ids) + last_b
        return _joined(self._numbers.take(pa.array(stream)), a.first + b.first)


def _joined(values: pa.Array, first: np.ndarray) -> pa.Array:
    """Join runs of byte strings: result ``i`` has the values ``first[i]:first[i + 1]``."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1] if len(values) else np.zeros(1, np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets[first].tobytes()), values.buffers()[2]])


def _without(tokens: Ragged, dropped: np.ndarray) -> Ragged:
    n = np.diff(tokens.first)
    return Ragged(tokens.ids[np.repeat(~dropped, n)], np.concatenate([[0], np.cumsum(np.where(dropped, 0, n))]))


def _per_text(values: np.ndarray, cut: Pieces) -> np.ndarray:
    """Add up a number per piece over the pieces of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values[cut.which])])[cut.first])


def _texts_with_tokens(cut: Pieces, found: Alignment, texts: pa.Array) -> np.ndarray:
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)[cut.rows]
    return (_per_text(~found.is_sound, cut) == 0) & (size > 0)


def _counting(make: Callable[[], Aligner]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        regular = np.zeros(len(aligner.same_bytes), np.int64)
        for batch in batches:
            for cut in cut_texts(batch.column("text"), SLICE_BYTES):
                found = aligner.align(cut.distinct)
                counted = np.repeat(_texts_with_tokens(cut, found, batch.column("text")), np.diff(cut.first))
                times = np.bincount(cut.which[counted], minlength=len(cut.distinct))[found.piece_of_link()]
                fast = found.is_regular
                regular += np.bincount(found.pair[fast] // PAIR, times[fast], len(regular)).astype(np.int64)
                pair, at = np.unique(found.pair[~fast], return_inverse=True)
                n = np.bincount(at, times[~fast], len(pair)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pair[n > 0]), pa.array(n[n > 0])], ["pair", "n"])
        seen = np.flatnonzero(regular)
        yield pa.RecordBatch.from_arrays([pa.array(seen * PAIR + aligner.same_bytes[seen]), pa.array(regular[seen])], ["pair", "n"])

    return run


def pair_counts(docs: DataFrame, make: Callable[[], Aligner]) -> DataFrame:
    """How many links join each pair of ids: ``(pair, n)``, written.

    Each task adds what it counted in its vector once, at its end."""
    found = docs.select("text").mapInArrow(_counting(make), "pair long, n long")
    return written(found.groupBy("pair").agg(F.sum("n").alias("n")), "pair_counts")


def _sent_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, ``MOST_SENT`` at most, and their counts, by pair."""
    least, total = 0, 0
    for bits, n in sorted(counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect(), reverse=True):
        total += n
        if total > MOST_SENT:
            least = 1 << bits
            break
    rows = counts.where(F.col("n") >= least).orderBy("pair").toPandas()
    return rows["pair"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def _reporting(make: Callable[[], Aligner], sent: tuple[np.ndarray, np.ndarray], best: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (pairs, counts) = make(), sent
        for batch in batches:
            for cut in cut_texts(batch.column("text"), SLICE_BYTES):
                found = aligner.align(cut.distinct)
                at = np.minimum(np.searchsorted(pairs, found.pair), max(len(pairs) - 1, 0))
                known = pairs[at] == found.pair if len(pairs) else np.zeros(len(found.pair), bool)
                n = np.where(known, counts[at] if len(pairs) else 0, 0)
                is_best = known & (n == best[found.pair % PAIR])
                has = _texts_with_tokens(cut, found, batch.column("text"))
                per_piece = [np.diff(np.concatenate([[0], np.cumsum(x)])[found.link_first]) for x in (is_best, n)]
                numbers = [np.where(has, _per_text(x, cut), 0) for x in (
                    found.n_a, found.n_b, found.n_groups, np.diff(found.link_first), *per_piece)]
                # Links whose pair was not sent are looked up by a join.
                rest = np.concatenate([[0], np.cumsum(~known)])[found.link_first]
                other = Ragged(found.pair[~known], rest).take(cut.which)
                shown = np.repeat(has, np.diff(other.first[cut.first]))
                other_first = np.concatenate([[0], np.cumsum(np.where(has, np.diff(other.first[cut.first]), 0))])
                texts = aligner.group_texts(found).take(pa.array(cut.which))
                offsets, data = np.frombuffer(texts.buffers()[1], np.int64)[cut.first], memoryview(texts.buffers()[2])
                hashes = [hashlib.sha256(data[low : high - 1]).hexdigest() if ok else ""
                          for low, high, ok in zip(offsets[:-1].tolist(), offsets[1:].tolist(), has.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(cut.rows)), *map(pa.array, numbers), pa.array(hashes),
                     pa.ListArray.from_arrays(pa.array(other_first, pa.int32()), pa.array(other.ids[shown]))],
                    ["doc_id", *NUMBERS, "groups_sha256", "other"])

    return run


NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def alignment_report(docs: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """How two vocabularies cut each document, and how usual its token pairs are.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``a`` is the path of a
    byte-level vocabulary and ``b`` that of a SentencePiece one (default:
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``).  Both
    read the text with a space before it.  Per row: ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of its
    second token in the whole corpus, ties included), ``count_sum`` (the links' corpus-wide
    counts added up) and ``groups_sha256`` (a hash of all groups as text).

    A text that is null or empty, or that ``b`` can't give back byte by byte, has no
    tokens: zeros, and an empty hash.  Repeated rows and rows without an id are reported
    like any other; an empty table gives an empty result.  Very long texts are aligned whole, one at a time.

    The tasks get the counts of at most ``MOST_SENT`` pairs, the most frequent ones.
    The links of all others are joined with their counts; none of those is frequent.
    """
    paths = a or tokenizer_file("byte_bpe_50k.json"), b or tokenizer_file("piece_bpe_32k.model")

    def make() -> Aligner:
        return Aligner(*paths)

    counts = pair_counts(docs, make)
    second = (F.col("pair") % PAIR).alias("second")
    per_second = counts.groupBy(second).agg(F.max("n").alias("most"))
    best = np.zeros(PAIR, np.int64)
    for i, most in per_second.collect():
        best[i] = most
    best = best[: np.flatnonzero(best).max(initial=0) + 1]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in NUMBERS)}, groups_sha256 string, other array<long>"
    found = docs.select("doc_id", "text").mapInArrow(_reporting(make, _sent_counts(counts), best), schema)
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = found.where(F.size("other") > 0).select("row", F.explode("other").alias("pair"))
    usual = counts.join(F.broadcast(per_second), second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    rest = links.join(usual, "pair").groupBy("row").agg(F.count_if("is_best").alias("more_best"), F.sum("n").alias("more"))
    return found.join(rest, "row", "left").select(
        "doc_id", *NUMBERS[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
