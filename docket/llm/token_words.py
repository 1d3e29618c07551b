"""Token ids of many texts at once, found word by word.

No token of the vocabularies used here reaches from a word into the blank
before the next one.  So a text can be cut before each single space that
follows a word, every distinct piece encoded once, and the pieces' ids put
together again: the ids are those of the whole text.  Texts are handled as
Arrow arrays, a few million bytes at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes handled at once (one longer text is handled alone).
SLICE_BYTES = 24 << 20

#: A piece of more bytes is encoded by itself.
LONG_PIECE = 10_000

_BLANK = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A space after another blank belongs to the same run, so the text isn't cut there.
# One that opens a text may follow the space that a vocabulary puts before it.
_BLANK_THEN_SPACE = rf"(?:\A|{_BLANK}) "
_PIECE = re.compile(r"[^ ]*(?:(?<!\S) [^ ]*)*")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_character() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for: visible
    Latin-1 characters for themselves, the others for code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Ragged:
    """Lists of token ids, one after the other: list ``i`` is ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(lists: list[list[int]]) -> Ragged:
        first = np.zeros(len(lists) + 1, np.int64)
        np.cumsum([len(x) for x in lists], out=first[1:])
        return Ragged(np.fromiter((i for x in lists for i in x), np.int32, first[-1]), first)

    def take(self, which: np.ndarray) -> Ragged:
        """The lists numbered ``which``, in that order."""
        n = np.diff(self.first)[which]
        first = np.zeros(len(which) + 1, np.int64)
        np.cumsum(n, out=first[1:])
        return Ragged(self.ids[np.repeat(self.first[which] - first[:-1], n) + np.arange(first[-1])], first)

    def followed_by(self, more: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.ids, more.ids]), np.concatenate([self.first, more.first[1:] + self.first[-1]]))


class ByteVocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file.

    Merges have the order of their ids, so the ids alone say how to encode."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        byte = byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._path, self._whole = path, None
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.n_bytes = np.array([len(t) for t in self.token_bytes], np.int64)

    def encode(self, text: str) -> list[int]:
        """The ids of any text, also of one with millions of blanks in a row."""
        if self._whole is None:
            from tokenizers import Tokenizer

            self._whole = Tokenizer.from_file(self._path)
            self._whole.encode_special_tokens = True
        return self._whole.encode(text, add_special_tokens=False).ids

    def encode_pieces(self, pieces: pa.Array) -> Ragged:
        """The ids of each piece with a space before it."""
        if not len(pieces):
            return Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))
        # Blanks at a piece's start would run together with the space before them.
        size = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        starts_blank = pc.match_substring_regex(pieces, rf"\A(?:{_BLANK}|\z)").to_numpy(zero_copy_only=False)
        odd = np.flatnonzero(starts_blank | (size > LONG_PIECE))
        which = np.arange(len(pieces))
        alone = Ragged.of([self.encode(" " + pieces[int(i)].as_py()) for i in odd])
        if len(odd):
            plain = np.ones(len(pieces), bool)
            plain[odd] = False
            pieces, size = pieces.filter(pa.array(plain)), size[plain]
            which[plain], which[odd] = np.arange(len(size)), len(size) + np.arange(len(odd))
        joined = " ".join(["", *pieces.to_pylist()])
        ids = self._encoding.encode_to_numpy(joined, disallowed_special=()).astype(np.int32) if len(size) else alone.ids[:0]
        is_end = np.zeros(len(joined.encode()) + 1, bool)
        is_end[np.cumsum(size + 1)] = True
        ends = np.flatnonzero(is_end[np.cumsum(self.n_bytes[ids])]) + 1
        found = Ragged(ids, np.concatenate([[0], ends]))
        return found.followed_by(alone).take(which) if len(odd) else found


@dataclass
class Pieces:
    """Texts cut into pieces.  ``rows`` are the texts' numbers; the pieces of text
    ``rows[i]`` are ``distinct[which[first[i]:first[i + 1]]]``."""

    rows: np.ndarray
    distinct: pa.Array
    which: np.ndarray
    first: np.ndarray


def _slices(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(size, size[start] + limit, "right")) - 1)
        yield start, end
        start = end


def cut_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Pieces]:
    """Cut texts before each space that follows a word, some texts at a time.

    The space itself is left out.  A null text is taken as empty; an empty text
    is one empty piece.  The order of the texts isn't kept."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.match_substring_regex(texts, _BLANK_THEN_SPACE).to_numpy(zero_copy_only=False)
    for has_runs in (False, True):
        rows = np.flatnonzero(spaced == has_runs)
        chosen = texts.take(pa.array(rows))
        for start, end in _slices(chosen, limit):
            part = chosen.slice(start, end - start)
            if has_runs:
                lists = pa.array([_with_runs(t) for t in part.to_pylist()], pa.large_list(pa.large_string()))
            else:
                lists = pc.split_pattern(part, " ").cast(pa.large_list(pa.large_string()))
            found = lists.flatten().dictionary_encode()
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
            yield Pieces(rows[start:end], found.dictionary, found.indices.to_numpy(zero_copy_only=False).astype(np.int64), first)


def _with_runs(text: str) -> list[str]:
    """The pieces of a text in which spaces follow other blanks."""
    pieces, at = [], 0
    while True:
        found = _PIECE.match(text, at)
        pieces.append(found[0])
        at = found.end() + 1
        if at > len(text):
            return pieces
