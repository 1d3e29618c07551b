"""Toxicity by a classifier chain.

Labelled categories are predicted one after the other.  Each category has a
linear model whose inputs are the text's words and the probabilities of the
categories before it.  In training those probabilities come from models that
did not see the text, so that later models don't trust them too much.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.linear_text import Grams, LinearModel, Rows, fit, labelled_sample, text_features
from docket.llm.text_words import text_slices

#: Whole words: insults are words of their own, and harmless words share their parts.
TOXIC_GRAMS = Grams(length=0, bits=20, lower=True)


def fit_chain(rows: Rows, marks: np.ndarray, size: int) -> list[LinearModel]:
    """One model per category, in order; ``marks`` has a row of labels for each."""
    earlier, models = np.zeros((len(rows), 0)), []
    for positive in marks:
        model, unseen = fit(rows, positive, size, earlier)
        models.append(model)
        earlier = np.concatenate([earlier, unseen[:, None]], axis=1)
    return models


def chain_probabilities(models: list[LinearModel], rows: Rows) -> np.ndarray:
    """The probability of each category (columns) for each text (rows)."""
    known = np.zeros((len(rows), 0))
    for model in models:
        known = np.concatenate([known, model.probability(rows, known)[:, None]], axis=1)
    return known


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, categories: list[str], where: Column | None = None, most: int = 8000
) -> Callable[[Column], Column]:
    """Learn the 0/1 columns ``categories`` of ``labels``, in chain order.

    At most ``most`` labelled documents are used.  Returns a function from a
    text column to an array with each category's probability.  Null and empty
    texts are scored as texts without words; a category without enough
    labels of both kinds gets its share of label 1 everywhere.
    """
    rows, marks = labelled_sample(docs, labels, categories, TOXIC_GRAMS, most, where)
    models = fit_chain(rows, marks, TOXIC_GRAMS.size)

    def score(texts: pa.Array) -> pa.Array:
        parts = [chain_probabilities(models, text_features(p, TOXIC_GRAMS)).tolist() for p in text_slices(texts)]
        return pa.array([row for part in parts for row in part], pa.list_(pa.float64()))

    return F.arrow_udf(score, "array<double>")


def toxicity_scores(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.5) -> DataFrame:
    """Per document: probabilities of sound text and of toxic text, and the verdict.

    The labels have two categories.  Sound text comes first in the chain, as
    only text that says something is labelled toxic.
    """
    score = fit_toxicity(docs, labels, ["quality", "toxic"])
    return docs.select("doc_id", score(F.col("text")).alias("p")).select(
        "doc_id", F.col("p")[0].alias("sound_score"), F.col("p")[1].alias("toxic_score"),
        (F.col("p")[1] >= toxic_from).alias("toxic"))
