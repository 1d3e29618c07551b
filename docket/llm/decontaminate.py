"""Benchmark decontamination with suffix arrays over the training text.

The training documents that a task holds at a time form a shard.  Each shard
gets a suffix array over its words, and every suffix of every benchmark item
is found in it by binary search.  The result is where training text repeats
an item word for word, and for how long.

Only suffixes that open with the same few words as some benchmark suffix are
put into a shard's array; no other suffix can be found by the search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.text_words import LETTERS_DIGITS, hash_windows, split_words, text_slices

MATCH_TYPE = "array<struct<item:string,first_word:int,n_words:int>>"
_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("matches", pa.list_(pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))),
])
_OPENING = 3
_FILTER_BITS = 20


@dataclass
class Suffixes:
    """Benchmark suffixes of one length: sorted distinct keys and who has them.

    ``owner`` and ``offset`` list, from ``first[k]`` to ``first[k + 1]``, the
    items that have key ``k`` and at which word.
    """

    length: int
    keys: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    opening: np.ndarray
    opening_filter: np.ndarray


@dataclass
class BenchmarkBlock:
    items: list[str | None]
    suffixes: list[Suffixes]


def _keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each position, as strings that sort like them."""
    taken = words[at[:, None] + np.arange(length)].astype(">u8")
    return np.ascontiguousarray(taken).view(f"S{8 * length}").ravel()


def _index(items: list[str | None], texts: list[bytes], window: int) -> BenchmarkBlock:
    cut = split_words(texts, LETTERS_DIGITS)
    words = cut.hashes()
    starts: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for item, (low, high) in enumerate(zip(cut.first, cut.first[1:], strict=False)):
        length = int(min(window, high - low))
        if length:
            starts[length] += [(p, item, p - low) for p in range(low, high - length + 1)]
    made = []
    for length, rows in starts.items():
        at, owner, offset = np.array(rows, np.int64).T
        keys, place = np.unique(_keys(words, at, length), return_inverse=True)
        order = np.argsort(place, kind="stable")
        opening = np.unique(hash_windows(words, min(_OPENING, length))[at])
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[opening >> np.uint64(64 - _FILTER_BITS)] = True
        first = np.searchsorted(place[order], np.arange(len(keys) + 1))
        made.append(Suffixes(length, keys, first, owner[order], offset[order], opening, seen))
    return BenchmarkBlock(items, made)


def benchmark_blocks(
    benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int
) -> Iterator[BenchmarkBlock]:
    """The benchmark as searchable blocks of about ``block_words`` words each."""
    items: list[str | None] = []
    texts: list[bytes] = []
    size = 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).distinct()
    for item, text in rows.toLocalIterator():
        if text is None:
            continue
        items.append(item)
        texts.append(text.encode().lower())
        size += len(texts[-1]) // 5 + 1
        if size >= block_words:
            yield _index(items, texts, window)
            items, texts, size = [], [], 0
    if items:
        yield _index(items, texts, window)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number in the ranges ``first[i]:last[i]``, with its range's number."""
    size = last - first
    of = np.repeat(np.arange(len(first)), size)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)


def _search(block: BenchmarkBlock, texts: list[bytes | None]) -> pa.Array:
    """Find the block's suffixes in one shard of texts."""
    cut = split_words([t and t.lower() for t in texts], LETTERS_DIGITS)
    words, text_of = cut.hashes(), cut.text_of_word()
    found = []
    for s in block.suffixes:
        opening = hash_windows(words, min(_OPENING, s.length))[: max(0, len(words) - s.length + 1)]
        at = np.flatnonzero(s.opening_filter[opening >> np.uint64(64 - _FILTER_BITS)])
        at = at[np.isin(opening[at], s.opening)]
        at = at[text_of[at] == text_of[at + s.length - 1]]
        keys = _keys(words, at, s.length)
        suffix_array = np.argsort(keys, kind="stable")
        keys = keys[suffix_array]
        key, place = _spread(np.searchsorted(keys, s.keys, "left"), np.searchsorted(keys, s.keys, "right"))
        match, entry = _spread(s.first[key], s.first[key + 1])
        where = at[suffix_array[place[match]]]
        found.append(np.stack([text_of[where], s.owner[entry], where - s.offset[entry], where, np.full(len(where), s.length)]))
    rows = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
    # Neighbouring finds of one item that line up are one longer match.
    rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
    text, item, line, where, length = rows
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(line) != 0) | (np.diff(where) != 1)
    head = np.flatnonzero(new)
    tail = np.append(head, len(text))[1:] - 1
    names = pa.array(block.items, pa.string()).take(pa.array(item[head]))
    spans = pa.StructArray.from_arrays(
        [names, pa.array(where[head] - cut.first[text[head]], pa.int32()),
         pa.array(where[tail] - where[head] + length[head], pa.int32())],
        fields=list(_ARROW_TYPE.field("matches").type.value_type),
    )
    offsets = np.searchsorted(text[head], np.arange(len(texts) + 1))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
    return pa.StructArray.from_arrays([pa.array(np.diff(cut.first)), lists], fields=list(_ARROW_TYPE))


def _finder(block: BenchmarkBlock):
    def find(texts: pa.Array) -> pa.Array:
        parts = [_search(block, part) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_TYPE)

    return F.arrow_udf(find, f"n_words bigint, matches {MATCH_TYPE}")


def covered_words(matches: Column) -> Column:
    """How many words lie in at least one match."""
    ranges = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["first_word"].cast("bigint").alias("a"), (m["first_word"] + m["n_words"]).cast("bigint").alias("b"))))
    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(
        ranges, none,
        lambda acc, r: F.struct(
            (acc["n"] + F.greatest(F.lit(0), r["b"] - F.greatest(r["a"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], r["b"]).alias("end")),
        lambda acc: acc["n"],
    )


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Add to each document where it repeats benchmark text word for word.

    Letters A-Z count as lower case, and only ASCII letters and digits and
    non-ASCII characters make words.  A repeat is at least ``window`` words,
    or the whole item if that is shorter.  The result is ``docs`` with one
    more column ``benchmark_text``: a struct of ``n_words`` and ``matches``,
    which lists item, first word and length of each longest match.

    The benchmark is searched in blocks of ``block_words`` words, and each
    block is sent to all tasks.  The documents are read once and not shuffled.

    A null or empty text has no words and no match.  An item without words
    matches nothing; an item without an id matches under a null name.
    Repeated documents are each searched, repeated items count once.  Other
    columns of ``docs`` stay, but for one already named ``benchmark_text``,
    which is replaced.
    """
    found = [_finder(b)(F.col(text_col)) for b in benchmark_blocks(benchmark, item_col, item_text_col, window, block_words)]
    if not found:
        found = [_finder(BenchmarkBlock([], []))(F.col(text_col))]
    parts = [f"_part{i}" for i in range(len(found))]
    inner = docs.select(F.struct("*").alias("row"), *[f.alias(p) for f, p in zip(found, parts, strict=True)])
    merged = F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        F.concat(*[F.col(f"{p}.matches") for p in parts]).alias("matches"),
    )
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "benchmark_text"]
    return inner.select(*kept, merged.alias("benchmark_text"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark text, and which items.

    ``items_sha256`` is the SHA-256 of the distinct item ids, sorted as text
    and joined by commas.  Items without an id count as hits only.
    """
    found = find_benchmark_text(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.filter(
        F.transform("benchmark_text.matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    return found.select(
        "doc_id", F.col("benchmark_text.n_words").alias("n_words"),
        covered_words(F.col("benchmark_text.matches")).alias("n_hit"), items.alias("items"),
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark text, with their columns as they were."""
    found = find_benchmark_text(docs, benchmark, **options)
    clean = found.filter(F.size("benchmark_text.matches") == 0)
    return clean.select(*[F.col(f"`{c}`") for c in docs.columns if c != "benchmark_text"])
