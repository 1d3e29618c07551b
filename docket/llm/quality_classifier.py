"""Text quality by naive Bayes support vectors.

Each n-gram indicator is scaled by the log ratio of its counts in good and
poor labelled texts, and a linear hinge-loss model is fitted on the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.linear_text import Grams, fit, labelled_sample, text_features
from docket.llm.text_words import text_slices

#: Case matters (shouting), and so do words said over and over.
QUALITY_GRAMS = Grams(length=3, bits=18, repeats=True)
KEEP_FROM = 0.3


def held_out(folds: int = 5) -> Column:
    """Whether a document's labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", where: Column | None = None, most: int = 6000
) -> Callable[[Column], Column]:
    """Learn from at most ``most`` labelled documents; return text -> score.

    The score is the probability of label 1, from 0 to 1.  Null and empty
    texts get the score of a text without n-grams.  Without enough labels of
    both kinds every text gets the share of label 1.
    """
    rows, marks = labelled_sample(docs, labels, [label_col], QUALITY_GRAMS, most, where)
    model, _ = fit(rows, marks[0], QUALITY_GRAMS.size)

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.probability(r := text_features(p, QUALITY_GRAMS), np.zeros((len(r), 0))) for p in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return F.arrow_udf(score, "double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was kept for testing, its score, and 0 or 1."""
    score = fit_quality(docs, labels, where=~held_out())
    return docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good_text(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents with a score of at least ``keep_from``, columns unchanged."""
    score = fit_quality(docs, labels)
    return docs.filter(score(F.col("text")) >= keep_from)
