"""Document probability from all ways to spell its words with subword pieces.

A vocabulary file gives the pieces.  A word's lattice has every way to cut it
into pieces, and a forward recursion over log probabilities sums them.  The
pieces' probabilities start from their order in the vocabulary and are fitted
to the words of the corpus by expectation maximisation.

Words are ASCII lower case with a blank before them.  Any single byte is also
a piece, so every word has a probability.  A word seen in the corpus can also
be spelled in one go: its lattice has one more way, weighted by its count.
An end closes each text, so the probabilities of all texts sum to at most one.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.text_words import NOT_BLANK, Words, _BYTE_BASE, _powers, mix, split_words, text_slices
from docket.session import checkpoint_root

#: Longest word in bytes whose lattice is worked on together with others.
MOST_TOGETHER = 128
#: Bytes of a longer word whose pieces are looked up at once.
LONG_BLOCK = 1 << 16
#: Words that make up at least one in so many tokens go to all tasks with their
#: counts, so there are no more of them than this; rarer ones are joined.
FREQUENT_WORDS = 2_000_000
COUNT_SLICE = 16 << 20
_FILTER_BITS = 20


@dataclass
class Pieces:
    """Pieces by hash, with natural-log probabilities; ``longest`` has that many bytes."""

    hashes: np.ndarray
    score: np.ndarray
    seen: np.ndarray
    longest: int

    def __len__(self) -> int:
        return len(self.hashes)


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a vocabulary file, with first scores from their order."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {bytes([i]): 1e-7 for i in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
            if b" " not in piece[1:]:
                texts[piece] = max(texts.get(piece, 0.0), 1 / (i + 10))
    known = sorted(texts)
    cut = Words(np.frombuffer(b"".join(known), np.uint8), *_ranges([len(k) for k in known]), np.zeros(0))
    hashes = cut.hashes()
    order = np.argsort(hashes)
    weight = np.array([texts[k] for k in known])[order]
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Pieces(hashes[order], np.log(weight / weight.sum()), seen, max(map(len, known)))


def _ranges(sizes: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    end = np.cumsum(sizes)
    return end - sizes, end


def _lattice(parts: list[bytes], pieces: Pieces, count: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each part; with ``count``, also expected uses of each piece."""
    size = np.array([len(p) for p in parts], np.int64)
    order = np.argsort(-size, kind="stable")
    size = size[order]
    data = np.frombuffer(b"".join(parts[i] for i in order), np.uint8)
    start = np.cumsum(size) - size
    power, inverse = _powers(_BYTE_BASE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    longest = int(size[0]) if len(size) else 0
    alpha = np.full((longest + 1, len(parts)), -np.inf)
    alpha[0] = 0.0
    active = np.searchsorted(-size, -np.arange(longest + 1), side="right")
    steps = []
    for j in range(1, longest + 1):
        n = active[j]
        s = start[:n]
        rows, froms, which = [], [], []
        for i in range(max(0, j - pieces.longest), j):
            h = mix((total[s + j] - total[s + i]) * inverse[s + i])
            hit = np.flatnonzero(pieces.seen[h >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(pieces.hashes, h[hit]), len(pieces) - 1)
            good = pieces.hashes[at] == h[hit]
            rows.append(hit[good])
            froms.append(np.full(good.sum(), i))
            which.append(at[good])
        row, i, piece = np.concatenate(rows), np.concatenate(froms), np.concatenate(which)
        value = alpha[i, row] + pieces.score[piece]
        top = np.full(n, -np.inf)
        np.maximum.at(top, row, value)
        alpha[j, :n] = top + np.log(np.bincount(row, np.exp(value - top[row]), minlength=n))
        if count is not None:
            steps.append((row, i, piece))
    result = np.empty(len(parts))
    result[order] = alpha[size, np.arange(len(parts))]
    if count is None:
        return result, None
    beta = np.full_like(alpha, -np.inf)
    beta[size, np.arange(len(parts))] = 0.0
    uses, count = np.zeros(len(pieces)), count[order]
    for j in range(longest, 0, -1):
        row, i, piece = steps[j - 1]
        value = beta[j, row] + pieces.score[piece]
        np.logaddexp.at(beta, (i, row), value)
        uses += np.bincount(piece, np.exp(alpha[i, row] + value - alpha[size[row], row]) * count[row], minlength=len(pieces))
    return result, uses


def _pieces_within(word: bytes, low: int, high: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of each piece that ``word`` has between two places."""
    data = np.frombuffer(word, np.uint8)[low:high]
    power, inverse = _powers(_BYTE_BASE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    starts, ends, which = [], [], []
    for size in range(1, min(pieces.longest, len(data)) + 1):
        h = mix((total[size:] - total[:-size]) * inverse[: len(data) + 1 - size])
        at = np.minimum(np.searchsorted(pieces.hashes, h), len(pieces) - 1)
        start = np.flatnonzero(pieces.hashes[at] == h)
        starts.append(low + start)
        ends.append(low + start + size)
        which.append(at[start])
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(which)


def _extend(sums: np.ndarray, origin: np.ndarray, goal: np.ndarray, score: np.ndarray, longest: int) -> None:
    """Carry log sums on to the next places, each from up to ``longest`` places before it.

    The sums are kept as plain numbers relative to a level, which follows them
    down before they get too small.
    """
    order = np.argsort(goal, kind="stable")
    low = int(goal[order[0]])
    first = max(0, low - longest)
    level = float(sums[low - 1])
    value = np.exp(sums[first:low] - level).tolist()
    steps = zip((origin[order] - first).tolist(), np.exp(score[order]).tolist(), strict=True)
    found = []
    for n in np.bincount(goal - low).tolist():
        total = 0.0
        for i, chance in islice(steps, n):
            total += value[i] * chance
        found.append(level + math.log(total))
        value.append(total)
        if total < 1e-100:
            value[-longest:] = [v / total for v in value[-longest:]]
            level = found[-1]
    sums[low : low + len(found)] = found


def _long_word(word: bytes, pieces: Pieces, uses: np.ndarray | None = None) -> float:
    """Log probability of a word of any length; adds the expected uses of each piece to ``uses``."""
    size = len(word)
    before = np.zeros(size + 1)
    for a in range(0, size, LONG_BLOCK):
        start, end, piece = _pieces_within(word, max(0, a + 1 - pieces.longest), a + LONG_BLOCK, pieces)
        new = end > a
        _extend(before, start[new], end[new], pieces.score[piece[new]], pieces.longest)
    if uses is not None:
        # Entry i is for what follows the place i bytes before the end.
        after = np.zeros(size + 1)
        for b in range(size, 0, -LONG_BLOCK):
            start, end, piece = _pieces_within(word, max(0, b - LONG_BLOCK), b - 1 + pieces.longest, pieces)
            new = start < b
            start, end, piece = start[new], end[new], piece[new]
            _extend(after, size - end, size - start, pieces.score[piece], pieces.longest)
            share = np.exp(before[start] + pieces.score[piece] + after[size - end] - before[size])
            uses += np.bincount(piece, share, minlength=len(pieces))
    return float(before[size])


def word_scores(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Log probability of each word among all words.

    The first piece is known to open a word, and an opening piece must follow
    the last.  These two factors cancel.
    """
    spelled, score = [b" " + word for word in words], np.zeros(len(words))
    long = np.array([len(w) > MOST_TOGETHER for w in spelled], bool)
    short = np.flatnonzero(~long)
    for a in range(0, len(short), 20_000):
        take = short[a : a + 20_000]
        score[take] = _lattice([spelled[i] for i in take], pieces)[0]
    for i in np.flatnonzero(long):
        score[i] = _long_word(spelled[i], pieces)
    return score


def _distinct(texts: list[bytes | None]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, the distinct hashes, a word with each, and each word's distinct number."""
    cut = split_words([t and t.lower() for t in texts], NOT_BLANK)
    return cut, *np.unique(cut.hashes(), return_index=True, return_inverse=True)


def count_words(texts: DataFrame) -> DataFrame:
    """``(hash, word, n)`` for each distinct lower-case word of a column ``text``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0), COUNT_SLICE):
                cut, known, at, number = _distinct(part)
                data = cut.data.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "hash": known.view(np.int64), "n": np.bincount(number, minlength=len(known)).astype(np.int64),
                    "word": pa.array([data[a:b] for a, b in zip(cut.start[at], cut.end[at], strict=True)], pa.binary())})

    counted = texts.select("text").mapInArrow(each, "hash bigint, n bigint, word binary")
    return counted.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def fit_pieces(counts: DataFrame, pieces: Pieces, passes: int = 2) -> Pieces:
    """Fit piece probabilities to the distinct words of the corpus.

    Each word counts once: pieces are for words not seen before, and those
    resemble the many rare words, not the few frequent ones.
    """

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(now))
        for batch in batches:
            words = [b" " + w for w in batch.column(0).to_pylist()]
            short = [w for w in words if len(w) <= MOST_TOGETHER]
            for a in range(0, len(short), 20_000):
                part = short[a : a + 20_000]
                uses += _lattice(part, now, np.ones(len(part)))[1]
            for word in words:
                if len(word) > MOST_TOGETHER:
                    _long_word(word, now, uses)
        some = np.flatnonzero(uses)
        yield pa.RecordBatch.from_pydict({"piece": some, "uses": uses[some]})

    now = pieces
    for _ in range(passes):
        found = counts.select("word").mapInArrow(expected, "piece bigint, uses double").groupBy("piece").agg(
            F.sum("uses").alias("uses")).toArrow()
        uses = np.full(len(now), 0.01)
        uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
        now = Pieces(now.hashes, np.log(uses / uses.sum()), now.seen, now.longest)
    return now


def _spelled(counts: DataFrame, pieces: Pieces) -> DataFrame:
    """``(hash, n, spelling)``: counted words with their log probability by the lattice."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "hash": batch.column(0), "n": batch.column(1), "spelling": word_scores(batch.column(2).to_pylist(), pieces)})

    return counts.select("hash", "n", "word").mapInArrow(each, "hash bigint, n bigint, spelling double")


def score_texts(
    docs: DataFrame, train: Column, vocabulary: str | None = None, passes: int = 2, frequent: int = FREQUENT_WORDS
) -> DataFrame:
    """Score each document by the lattice model and by plain word counts.

    ``docs`` has ``doc_id`` and ``text``; rows where ``train`` holds are
    learned from.  ``vocabulary`` is a sentencepiece file, by default
    ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.

    Result: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one word counts) and ``score`` (log10
    probability by the lattice).

    A null or empty text is just an end.  Repeated rows count and are scored
    one by one.  If ``train`` is null the row is held out.  Without any
    training text all words are unknown and the pieces keep their first scores.
    """
    checkpoint_root(docs.sparkSession)
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    marked = docs.select("doc_id", "text", F.coalesce(~train, F.lit(True)).alias("held_out"))
    learned = marked.filter(~F.col("held_out"))
    counts = count_words(learned).checkpoint()
    n_texts = learned.count()
    n_words, n_distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    pieces = fit_pieces(counts, read_pieces(file), passes) if n_words else read_pieces(file)
    tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    top = _spelled(counts.filter(F.col("n") * frequent >= n_words), pieces).toArrow().sort_by("hash")
    top_hash, top_n, top_spelling = (top[c].to_numpy() for c in ("hash", "n", "spelling"))
    whole = math.log10(tokens + distinct + 1)
    # As many tokens are spelled in pieces as there are words seen just once.
    spelled = float(once + 1)
    model_whole = math.log10(tokens + 1 + spelled)

    kind = pa.struct([
        ("n_words", pa.int64()), ("model", pa.float64()), ("logs", pa.float64()), ("common", pa.int64()),
        ("rare", pa.list_(pa.int64())), ("spelling", pa.list_(pa.float32()))])

    def each(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            cut, known, at, number = _distinct(part)
            data, key = cut.data.tobytes(), known.view(np.int64)
            place = np.minimum(np.searchsorted(top_hash, key), max(len(top_hash) - 1, 0))
            common = top_hash[place] == key if len(top_hash) else np.zeros(len(key), bool)
            n, lattice = np.zeros(len(key)), np.zeros(len(key))
            n[common], lattice[common] = top_n[place[common]], top_spelling[place[common]]
            new = at[~common]
            lattice[~common] = word_scores([data[a:b] for a, b in zip(cut.start[new], cut.end[new], strict=True)], pieces)
            values = (np.log10(n + 1), np.log10(n + spelled * np.exp(np.where(common, lattice, 0.0))), common)
            of, texts_here = cut.text_of_word(), len(part)
            logs, model, known_here = (
                np.bincount(of, np.where(common, x, 0)[number], minlength=texts_here).tolist() for x in values)
            rare = np.flatnonzero(~common[number])
            first = pa.array(np.searchsorted(of[rare], np.arange(texts_here + 1)), pa.int32())
            rare = number[rare]
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(cut.first)), pa.array(model), pa.array(logs), pa.array(known_here, pa.float64()).cast(pa.int64()),
                pa.ListArray.from_arrays(first, pa.array(key[rare])),
                pa.ListArray.from_arrays(first, pa.array(lattice[rare].astype(np.float32)))],
                names=["n_words", "model", "logs", "common", "rare", "spelling"]))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    scored = marked.select("doc_id", "held_out", F.arrow_udf(
        each, "n_words bigint, model double, logs double, common bigint, rare array<bigint>, spelling array<float>")("text").alias("s"),
    ).select("doc_id", "held_out", "s.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    n = F.coalesce("n", F.lit(0))
    # The probability of a long unseen word is too small for a double; its logarithm isn't.
    model = F.when(F.col("n").isNull(), math.log10(spelled) + F.col("spelling") / math.log(10)).otherwise(
        F.log10(n + spelled * F.exp("spelling")))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "spelling")).alias("w")).select(
        "row", F.col("w.rare").alias("hash"), "w.spelling").join(counts.select("hash", "n"), "hash", "left").groupBy("row").agg(
        F.sum(F.log10(n + 1)).alias("rare_logs"), F.count("n").alias("rare_known"),
        F.sum(model).alias("rare_model"))
    n_tokens = F.col("n_words") + 1
    end = math.log10(n_texts + 1)
    return scored.drop("rare", "spelling").join(rare, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.col("common") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end - n_tokens * whole).alias("base_score"),
        (F.col("model") + F.coalesce("rare_model", F.lit(0.0)) + end - n_tokens * model_whole).alias("score"))


def score_held_out(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Score all documents, keeping one in seven out of the training text."""
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2, vocabulary)
