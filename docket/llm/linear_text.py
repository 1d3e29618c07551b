"""Linear classifiers on n-gram indicators, for models fitted on a bounded sample.

Features are hashed byte n-grams or whole words (present or absent) and, if
wanted, short patterns of "same word again".  Weights come from a linear support vector
machine fitted by dual coordinate descent, and a logistic curve fitted on
out-of-fold margins turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.staging import few_rows
from docket.llm.text_words import NOT_BLANK, byte_table, split_words, text_slices

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PATTERN = 4
#: ASCII letters and digits, and all non-ASCII characters.
WORD_BYTES = byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass(frozen=True)
class Grams:
    """Which n-grams of a text are its features.

    ``length`` bytes each, or whole words if ``length`` is 0, hashed to
    ``2 ** bits`` numbers; ``lower`` ignores the case of A-Z; ``repeats`` adds
    a feature for each pattern of repeated and new words among a few in a row.
    """

    length: int = 3
    bits: int = 18
    lower: bool = False
    repeats: bool = False

    @property
    def size(self) -> int:
        return (1 << self.bits) + (1 << _PATTERN)


@dataclass
class Rows:
    """Sparse indicator rows: row ``i`` has ``feature[first[i]:first[i + 1]]``."""

    first: np.ndarray
    feature: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def take(self, rows: np.ndarray) -> Rows:
        parts = [self.feature[self.first[i] : self.first[i + 1]] for i in rows]
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        return Rows(first, np.concatenate(parts) if parts else self.feature[:0])

    def dot(self, weight: np.ndarray) -> np.ndarray:
        """Each row's sum of weights, scaled so that rows have length 1."""
        total = np.concatenate([[0.0], np.cumsum(weight[self.feature], dtype=np.float64)])
        size = np.diff(self.first)
        return (total[self.first[1:]] - total[self.first[:-1]]) / np.sqrt(np.maximum(size, 1))


def _byte_grams(texts: list[bytes | None], grams: Grams) -> np.ndarray:
    """Text number and hashed n-gram, in one number, at every place of every text."""
    size = np.array([len(t or b"") for t in texts], np.int64)
    data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
    n = max(0, len(data) - grams.length + 1)
    value = np.zeros(n, np.uint64)
    for i in range(grams.length):
        value = (value << np.uint64(8)) | data[i : i + n]
    text = np.repeat(np.arange(len(texts)), size)
    whole = text[:n] == text[grams.length - 1 :] if n else np.zeros(0, bool)
    hashed = ((value * _SPREAD) >> np.uint64(64 - grams.bits)).astype(np.int64)
    return ((text[:n] << (grams.bits + 1)) | hashed)[whole]


def _whole_words(texts: list[bytes | None], grams: Grams) -> np.ndarray:
    """Text number and hashed word, in one number, for every word of every text."""
    cut = split_words(texts, WORD_BYTES)
    hashed = (cut.hashes() >> np.uint64(64 - grams.bits)).astype(np.int64)
    return (cut.text_of_word() << (grams.bits + 1)) | hashed


def text_features(texts: list[bytes | None], grams: Grams) -> Rows:
    """The distinct features of each text.  A text without any has an empty row."""
    if grams.lower:
        texts = [t and t.lower() for t in texts]
    width = grams.bits + 1
    keys = [_whole_words(texts, grams) if grams.length == 0 else _byte_grams(texts, grams)]
    if grams.repeats:
        cut = split_words(texts, NOT_BLANK)
        words, of = cut.hashes(), cut.text_of_word()
        same = np.zeros(len(words), np.int64)
        same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        m = max(0, len(words) - _PATTERN + 1)
        pattern = sum((same[i : i + m] << i for i in range(_PATTERN)), np.zeros(m, np.int64))
        inside = of[:m] == of[_PATTERN - 1 :] if m else np.zeros(0, bool)
        keys.append(((of[:m] << width) | ((1 << grams.bits) + pattern))[inside])
    key = np.unique(np.concatenate(keys))
    first = np.searchsorted(key, np.arange(len(texts) + 1) << width)
    return Rows(first, (key & ((1 << width) - 1)).astype(np.int32))


def log_count_ratio(rows: Rows, positive: np.ndarray, size: int) -> np.ndarray:
    """Per feature, the log ratio of how often it occurs in each class (plus one)."""
    of = np.repeat(positive, np.diff(rows.first))
    p = 1 + np.bincount(rows.feature[of], minlength=size)
    q = 1 + np.bincount(rows.feature[~of], minlength=size)
    return (np.log(p / p.sum()) - np.log(q / q.sum())).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _curve(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities."""
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margin, np.ones_like(margin)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 0)), float(w[1])


@dataclass
class LinearModel:
    """Weights of features and of given extra values, and the probability curve."""

    weight: np.ndarray
    extra: np.ndarray = field(default_factory=lambda: np.zeros(0))
    offset: float = 0.0
    curve: tuple[float, float] = (0.0, 0.0)

    def margin(self, rows: Rows, extra: np.ndarray) -> np.ndarray:
        return rows.dot(self.weight) + extra @ self.extra + self.offset

    def probability(self, rows: Rows, extra: np.ndarray) -> np.ndarray:
        return _sigmoid(self.curve[0] * self.margin(rows, extra) + self.curve[1])


def _descend(rows: Rows, scale: np.ndarray, extra: np.ndarray, positive: np.ndarray, cost: float, passes: int) -> LinearModel:
    """Hinge loss with squared weights, one dual variable at a time."""
    sign = np.where(positive, 1.0, -1.0)
    parts = [rows.feature[a:b] for a, b in zip(rows.first, rows.first[1:], strict=False)]
    values = [scale[p] / np.float32(np.sqrt(max(len(p), 1))) for p in parts]
    dense = np.concatenate([extra, np.ones((len(rows), 1))], axis=1)
    norm = np.array([float(v @ v) for v in values]) + (dense**2).sum(axis=1)
    weight, own = np.zeros(len(scale), np.float32), np.zeros(dense.shape[1])
    dual, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = sign[i] * (float(weight[parts[i]] @ values[i]) + dense[i] @ own) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weight[parts[i]] += np.float32(step) * values[i]
                own += step * dense[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 0.01 * cost:
            break
    return LinearModel(weight * scale, own[:-1], float(own[-1]))


def fit(
    rows: Rows, positive: np.ndarray, size: int, extra: np.ndarray | None = None, cost: float = 1.0,
    passes: int = 15, folds: int = 3,
) -> tuple[LinearModel, np.ndarray]:
    """Fit a model; also return each row's probability by models that didn't see it.

    With fewer than two rows of a class per fold there is nothing to tell
    apart: the model then gives every text the share of positive rows (one
    half without rows).
    """
    extra = np.zeros((len(rows), 0)) if extra is None else extra
    n = len(rows)
    if min(positive.sum(), n - positive.sum()) < 2 * folds:
        share = (positive.sum() + 1) / (n + 2)
        flat = LinearModel(np.zeros(size, np.float32), np.zeros(extra.shape[1]), 0.0, (0.0, float(np.log(share / (1 - share)))))
        return flat, np.full(n, share)

    def one(on: np.ndarray) -> LinearModel:
        seen = rows.take(on)
        return _descend(seen, log_count_ratio(seen, positive[on], size), extra[on], positive[on], cost, passes)

    fold, margin = np.zeros(n, np.int64), np.zeros(n)
    for kind in (positive, ~positive):  # each fold gets its share of both classes
        fold[kind] = np.arange(kind.sum()) % folds
    for k in range(folds):
        out = np.flatnonzero(fold == k)
        margin[out] = one(np.flatnonzero(fold != k)).margin(rows.take(out), extra[out])
    curve = _curve(margin, positive)
    model = one(np.arange(n))
    model.curve = curve
    return model, _sigmoid(curve[0] * margin + curve[1])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_cols: list[str], grams: Grams, most: int, where: Column | None = None
) -> tuple[Rows, np.ndarray]:
    """Features and labels of at most ``most`` labelled documents.

    The rows come to the driver, so ``most`` bounds its memory.  They are
    those whose ids have the smallest hashes, so a rerun takes the same ones.
    Rows without an id or with a null label are left out, and so are repeats
    of an id among the labels.
    """
    usable = labels.select("doc_id", *label_cols).dropna()
    if where is not None:
        usable = usable.filter(where)
    few = few_rows(usable, most, "doc_id").dropDuplicates(["doc_id"])

    def each(texts: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(texts):
            rows = text_features(part, grams)
            found += [rows.feature[a:b].tobytes() for a, b in zip(rows.first, rows.first[1:], strict=False)]
        return pa.array(found, pa.binary())

    taken = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select(
        "doc_id", *label_cols, F.arrow_udf(each, "binary")("text").alias("features")).toArrow().sort_by("doc_id")
    parts = [np.frombuffer(b, np.int32) for b in taken["features"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    marks = np.array([taken[c].to_pylist() for c in label_cols]).reshape(len(label_cols), -1) == 1
    return Rows(first, np.concatenate([np.zeros(0, np.int32), *parts])), marks
