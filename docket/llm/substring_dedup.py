"""Passages that occur more than once, found by anchored window matching.

A passage is repeated if it has a window of ``window`` words that starts at
another place of the collection as well.

The collection is indexed by phrases.  Each window of words has an anchor, the
few words in it with the smallest hash; neighbouring windows with the same
anchor form a phrase.  Equal windows have equal anchors, so all copies of a
window are in phrases under one anchor.  A phrase that occurs again is repeated
as a whole.  Only where a repeated passage begins or ends do phrases differ, and
there each window is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.text_words import NOT_BLANK, hash_windows, hash_word_ranges, split_words, text_slices
from docket.session import written

#: Words of an anchor.
ANCHOR = 12
#: Windows whose anchors are found at once, and bits for a place among them.
_BLOCK, _PLACE_BITS = 1 << 20, 21


def _phrases(words: np.ndarray, text_of: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, phrase hash, first window and number of windows of each phrase."""
    anchor = min(ANCHOR, window)
    reach = window - anchor + 1
    place = np.uint64((1 << _PLACE_BITS) - 1)
    for a in range(0, len(words) - window + 1, _BLOCK):
        part = words[a : a + _BLOCK + window - 1]
        n = len(part) - window + 1
        grams = hash_windows(part, anchor)
        # The smallest hash of each window; of equal ones the first.
        low, span = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * span <= reach:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        rest = reach - span
        low = (np.minimum(low[: len(low) - rest], low[rest:]) & place).astype(np.int64)
        whole = text_of[a : a + n] == text_of[a + window - 1 : a + window - 1 + n]
        new = np.ones(n, bool)
        new[1:] = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, n))
        first, size = first[whole[first]], size[whole[first]]
        yield grams[low[first]], hash_word_ranges(part, first, first + size + window - 1), a + first, size


def _index(docs: DataFrame, window: int) -> DataFrame:
    """One row per phrase of each document of ``(key, text)``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column(0).to_numpy(), 0
            for part in text_slices(batch.column(1)):
                cut = split_words(part, NOT_BLANK)
                text_of = cut.text_of_word()
                for anchor, phrase, first, size in _phrases(cut.hashes(), text_of, window):
                    of = text_of[first]
                    yield pa.RecordBatch.from_pydict({
                        "anchor": anchor.view(np.int64), "phrase": phrase.view(np.int64), "key": keys[at + of],
                        "first": (first - cut.first[of]).astype(np.int32), "size": size.astype(np.int32)})
                at += len(part)

    return docs.mapInArrow(each, "anchor bigint, phrase bigint, key bigint, first int, size int")


def _windows(asked: DataFrame, window: int) -> DataFrame:
    """The windows of the phrases asked for, from ``(key, text, phrases)`` rows."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, phrases = 0, batch.column(2)
            for part in text_slices(batch.column(1)):
                cut = split_words(part, NOT_BLANK)
                hashes = hash_windows(cut.hashes(), window)
                here = phrases.slice(at, len(part))
                of = np.repeat(np.arange(len(part)), np.diff(here.offsets.to_numpy()))
                flat = here.flatten()
                anchor, first, size, n = (flat.field(i).to_numpy() for i in range(4))
                take = np.repeat(np.arange(len(first)), size)
                step = np.arange(len(take)) - np.repeat(np.cumsum(size) - size, size)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[take], "hash": hashes[(cut.first[of] + first)[take] + step].view(np.int64),
                    "key": batch.column(0).to_numpy()[at + of[take]], "first": (first[take] + step).astype(np.int32),
                    "once": n[take] == 1})
                at += len(part)

    return asked.mapInArrow(each, "anchor bigint, hash bigint, key bigint, first int, once boolean")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that occur elsewhere too, as ``(key, first, size)``.

    ``docs`` has a BIGINT ``key`` per document and its ``text``.
    """
    index = _index(docs, window)
    blocks = index.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high")).filter("n > 1").select(
        "anchor", (F.col("low") == F.col("high")).alias("same"))
    met = written(index.join(written(blocks, "blocks"), "anchor"), "phrases")
    mixed = met.filter("not same")
    kinds = written(mixed.groupBy("anchor", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "size")).alias("at")), "kinds")
    copied = mixed.join(kinds.filter("n > 1").select("anchor", "phrase"), ["anchor", "phrase"], "left_semi")

    asked = kinds.groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct("anchor", "at.first", "at.size", "n")).alias("phrases"))
    edges = written(_windows(docs.join(asked, "key").select("key", "text", "phrases"), window), "edges")
    shared = written(edges.groupBy("anchor", "hash").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "shared")
    found = edges.filter("once").join(shared, ["anchor", "hash"], "left_semi")
    return met.filter("same").select("key", "first", "size").union(copied.select("key", "first", "size")).union(
        found.select("key", "first", F.lit(1).alias("size")))


def _remover(window: int):
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
        ("factors", pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())])))])

    def one(text: bytes | None, first: np.ndarray, size: np.ndarray) -> dict:
        words = (text or b"").split()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + size + window - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        return {
            "n_words": len(words), "n_removed": int(gone.sum()),
            "kept_text": b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if len(edge) else words).decode(),
            "factors": [{"first_word": a, "n_words": b - a} for a, b in edge.reshape(-1, 2).tolist()]}

    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows, at, none = [], 0, np.zeros(0, np.int64)
        for part in text_slices(texts):
            for text in part:
                run = runs[at].values
                rows.append(one(text, *((run.field(i).to_numpy() for i in range(2)) if run is not None else (none, none))))
                at += 1
        return pa.array(rows, kind)

    return F.arrow_udf(remove, "n_words bigint, n_removed bigint, kept_text string, factors array<struct<first_word:int,n_words:int>>")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Remove from each document what also stands elsewhere, ``window`` words or more.

    Words are runs of anything but ASCII blanks.  A word goes if any window
    that covers it starts at another place as well, in the same document or
    another; all copies go, the first included.

    Result: the id, ``n_words``, ``n_removed``, ``kept_text`` (the kept words
    joined by one space) and ``factors``, the removed stretches.

    Null and empty texts have no words.  Repeated rows are copies of each
    other.  The id is passed on as it is, null or not.  No other column is
    read.  Words, phrases and documents are told apart by 64-bit hashes;
    windows by two of them.
    """
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = repeated_windows(keyed.select("key", "text"), window).groupBy("key").agg(
        F.collect_set(F.struct("first", "size")).alias("runs"))
    cut: Column = _remover(window)(F.col("text"), F.col("runs"))
    return keyed.join(runs, "key", "left").select(F.col("id").alias(id_col), cut.alias("cut")).select(id_col, "cut.*")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and the SHA-256 of the kept text."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))
