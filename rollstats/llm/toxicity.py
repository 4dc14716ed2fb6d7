"""Toxicity severity by cumulative-link ordinal regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import slices, utf8

#: Labelled documents that the model is fitted on.
SAMPLE_ROWS = 20_000
#: Words and word beginnings with a weight of their own: those that toxic
#: documents have most in excess of clean ones.
FEATURES = 800
#: Lengths in bytes of the word beginnings, which also catch inflected and joined words.
BEGINNINGS = (4, 5, 6)
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 500_000
GRADES = 3

#: Runs of letters: a-z after lower-casing, and all bytes beyond ASCII.
_WORD = re.compile(rb"[a-z\x80-\xff]+")


@dataclass(frozen=True)
class SeverityModel:
    """``P(grade > k) = sigmoid(weights . words - cuts[k])`` with rising cuts."""

    places: dict[bytes, int]
    weights: np.ndarray
    cuts: np.ndarray

    def exceeding(self, texts: list[bytes]) -> np.ndarray:
        """For each text the probabilities that its grade exceeds 0, 1, 2 and so on."""
        weight = dict(zip(self.places, self.weights.tolist(), strict=True))
        known = weight.keys()
        latent = np.array([sum(weight[word] for word in known & words_of(text)) for text in texts], np.float64)
        return _sigmoid(latent[:, None] - self.cuts)


def words_of(text: bytes) -> set[bytes]:
    """The distinct words of a text and their beginnings, in lower case.

    A beginning carries a hyphen, which no word has.
    """
    words = set(_WORD.findall(text.lower()))
    found = set(words)
    for length in BEGINNINGS:
        found.update([word[:length] + b"-" for word in words])
    return found


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(value / 2))


def fit_severity(present: np.ndarray, grades: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts that make the observed grades most likely.

    All cuts share one set of weights.  The gaps between cuts are fitted as
    logarithms, which keeps them in order.
    """
    levels = int(grades.max(initial=0))
    levels = max(levels, 1)
    params = np.zeros(present.shape[1] + levels)
    params[present.shape[1]] = 2.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, free = params[: present.shape[1]], params[present.shape[1] :]
        cuts = np.cumsum(np.r_[free[0], np.exp(free[1:])])
        above = np.hstack([np.ones((len(grades), 1)), _sigmoid((present @ weights.astype(present.dtype))[:, None] - cuts), np.zeros((len(grades), 1))])
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-12)
        slope = above * (1 - above)
        low, high = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_cut = np.zeros(levels + 2)
        np.add.at(by_cut, grades, low)
        np.add.at(by_cut, grades + 1, -high)
        cut_slope = np.cumsum(by_cut[1:-1][::-1])[::-1] / len(grades)
        cut_slope[1:] *= np.exp(free[1:])
        slopes = np.r_[-(present.T @ (low - high).astype(present.dtype)) / len(grades) + 1e-5 * weights, cut_slope]
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes**2
        params = params - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    free = params[present.shape[1] :]
    return params[: present.shape[1]], np.cumsum(np.r_[free[0], np.exp(free[1:])])


def learn_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = FEATURES) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  A toxic document's grade
    is the number of its distinct words that hardly occur in others, from 1 to
    ``GRADES``; one without such words has grade 1.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    )

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents, and how many toxic ones, each word occurs."""
        def counts() -> pa.RecordBatch:
            words = list(docs_with)
            columns = [words, [toxic_with[word] for word in words], [docs_with[word] for word in words]]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), *map(pa.array, columns[1:])], names)

        names = ["word", "hits", "docs"]
        docs_with, toxic_with = Counter(), Counter()
        for batch in slices(batches):
            for text, toxic in zip(utf8(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
                words = words_of(text)
                docs_with.update(words)
                if toxic:
                    toxic_with.update(words)
            if len(docs_with) > HELD_COUNTS:
                yield counts()
                docs_with, toxic_with = Counter(), Counter()
        if docs_with:
            yield counts()

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
    total = found.agg(F.count("*").alias("docs"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("hits")).first()
    if not total["docs"]:
        return SeverityModel({}, np.zeros(0), np.array([np.inf]))
    in_toxic = (F.col("hits") + 0.5) / (total["hits"] + 1)
    in_clean = (F.col("docs") - F.col("hits") + 0.5) / (total["docs"] - total["hits"] + 1)
    lean = (in_toxic - in_clean) / F.sqrt(in_toxic + in_clean)
    chosen_words = (
        found.mapInArrow(tally, "word binary, hits long, docs long")
        .groupBy("word")
        .agg(F.sum("hits").alias("hits"), F.sum("docs").alias("docs"))
        .orderBy(F.desc(lean), "word")
        .limit(features)
        .collect()
    )
    places = {bytes(row["word"]): k for k, row in enumerate(chosen_words)}

    def place(texts: pa.Array) -> pa.Array:
        return pa.array([[places[word] for word in places.keys() & words_of(text)] for text in utf8(texts)], pa.list_(pa.int32()))

    rows = found.select("toxic", F.arrow_udf(place, "array<int>")("text").alias("places")).toArrow()
    present = np.zeros((rows.num_rows, len(places)), np.float32)
    for k, known in enumerate(rows["places"].to_pylist()):
        present[k, known] = 1
    telling = np.array([
        not row["word"].endswith(b"-") and row["hits"] >= 5 and row["hits"] >= 0.9 * row["docs"] for row in chosen_words
    ], bool)
    grades = np.clip(present[:, telling].sum(axis=1), 1, GRADES).astype(np.int64) * rows["toxic"].to_numpy()
    return SeverityModel(places, *fit_severity(present, grades))


def rate_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity, grade, toxic`` for each document's whole text.

    ``severity`` is the expected grade, from 0; ``grade`` is the median one, and
    ``toxic`` tells whether it exceeds 0.  ``docs`` needs ``doc_id`` and
    ``text``.  Each input row gives one output row; a null text is empty and is
    rated by the model's cuts alone.  Other input columns are ignored.
    """
    def rated(texts: pa.Array) -> pa.Array:
        above = model.exceeding(utf8(texts))
        grade = (above >= 0.5).sum(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(grade)], ["severity", "grade"])

    return docs.select("doc_id", F.arrow_udf(rated, "severity double, grade int")("text").alias("rated")).select(
        "doc_id", "rated.severity", "rated.grade", (F.col("rated.grade") > 0).alias("toxic")
    )
