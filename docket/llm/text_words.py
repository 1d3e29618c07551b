"""Words of many texts at once, as numpy arrays.

Texts are joined into one byte buffer, cut into words by a table of word
bytes, and each word gets a 64-bit hash.  All bytes of a multi-byte UTF-8
character are 0x80 or above, so cutting bytes is the same as cutting
characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Words handled at once when hashing, which bounds the working memory.
HASH_BLOCK = 1 << 16
#: Text bytes handled at once by a task (one longer text is handled alone).
SLICE_BYTES = 4 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_power_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_table(*excluded: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, false for the bytes in the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Everything but the six ASCII blanks (space, tab, line feed, VT, FF, CR).
NOT_BLANK = byte_table((0x09, 0x0D), (0x20, 0x20))
#: ASCII digits, lower-case ASCII letters and all non-ASCII characters.
LETTERS_DIGITS = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Words of a list of texts: byte ranges, and the first word of each text.

    ``first`` has one entry more than there are texts, so text ``i`` has the
    words ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[bytes | None], word_bytes: np.ndarray) -> Words:
    """Cut texts into maximal runs of word bytes.  A null text has no words."""
    data = np.frombuffer(b"\n".join([t or b"" for t in texts] + [b""]), np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=offsets[1:])
    return Words(data, start, end, np.searchsorted(start, offsets))


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    size = 1 << max(10, int(n - 1).bit_length())
    known = _power_tables.get(int(base))
    if known is None or len(known[0]) < n:
        made = []
        for x in (int(base), pow(int(base), -1, 1 << 64)):
            row = np.full(size, np.uint64(x))
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        known = _power_tables[int(base)] = (made[0], made[1])
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range (ranges ascend and don't overlap)."""
    out = np.empty(len(start), np.uint64)
    for i in range(0, len(start), HASH_BLOCK):
        s, e = start[i : i + HASH_BLOCK], end[i : i + HASH_BLOCK]
        part = data[s[0] : e[-1]]
        power, inverse = _powers(_BYTE_BASE, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=total[1:])
        out[i : i + HASH_BLOCK] = (total[e - s[0]] - total[s - s[0]]) * inverse[s - s[0]]
    return mix(out)


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(0, n, HASH_BLOCK):
        m = min(HASH_BLOCK, n - i)
        part = words[i : i + m + length - 1]
        power, inverse = _powers(_WORD_BASE, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=total[1:])
        out[i : i + m] = (total[length : length + m] - total[:m]) * inverse[:m]
    return mix(out)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes | None]]:
    """The texts of an Arrow column as UTF-8, a few at a time, in order."""
    held: list[bytes | None] = []
    size = 0
    for value in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()):
        text = value.as_py()
        if held and size + len(text or b"") > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or b"") + 1
    if held:
        yield held


def hash_word_ranges(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of word hashes; equal texts have equal hashes."""
    power, inverse = _powers(_WORD_BASE, len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
