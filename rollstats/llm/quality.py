"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import slices, utf8

#: Labelled documents that the model is fitted on.
SAMPLE_ROWS = 5000

#: Kinds of bytes whose shares describe a line.
KINDS = {
    "small": range(ord("a"), ord("z") + 1),
    "capital": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": b".,;:'\"?-",
    "mark": b"!#$%&*+/<=>@[\\]^_`{|}~()",
    "beyond ASCII": range(128, 256),
}
#: Numbers that describe a line by itself; each line also has its neighbours'.
OWN = len(KINDS) + 7


def _line_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Descriptions of all lines, their lengths, and each text's first line."""
    counts = np.array([text.count(b"\n") + 1 for text in texts])
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    length = ends - starts + 1
    own = np.zeros((len(ends), OWN))
    for column, kind in enumerate(KINDS.values()):
        is_kind = np.zeros(256, np.uint8)
        is_kind[list(kind)] = 1
        own[:, column] = np.add.reduceat(is_kind[data], starts, dtype=np.int64) / length
    at = 0
    for text in texts:
        earlier: set[bytes] = set()
        for line in text.split(b"\n"):
            words = line.split()
            if words:
                differ = len(set(words))
                own[at, -7:-1] = (
                    math.log1p(len(words)) / 5, differ / len(words), differ == len(words),
                    math.log(len(words) / differ), len(line) / len(words) / 20, line in earlier,
                )
                earlier.add(line)
            else:
                own[at, -1] = 1
            at += 1
    return own, length, first


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's description with those of the lines around it and a constant,
    line lengths, and each text's first line.  An empty text is one empty line."""
    own, length, first = _line_numbers(texts)
    last = np.r_[first[1:], len(own)] - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[last] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, first


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices held as (2, 2, n), scaled to a largest entry of 1."""
    out = left[:, :1] * right[None, 0] + left[:, 1:] * right[None, 1]
    return out / out.max(axis=(0, 1))


def _chain(step: np.ndarray, longest: int) -> np.ndarray:
    """Products of each step with the ``longest`` before it, doubling the reach each time."""
    reach = 1
    while reach < longest:
        joined = step.copy()
        joined[:, :, reach:] = _times(step[:, :, :-reach], step[:, :, reach:])
        step, reach = joined, 2 * reach
    return step


def marginals(good: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``good`` is each line's score for being good (bad scores 0), ``moves[a, b]``
    the score for a line of state a followed by one of state b.  Returns the
    probability that each line is good, and of each pair of states with the line
    before it.
    """
    count = len(good)
    score = np.stack([np.zeros(count), good])
    score -= score.max(axis=0)
    step = np.exp(moves)[:, :, None] * np.exp(score)[None]
    # A text's first line doesn't depend on the line before it, which also ends the text before.
    step[:, :, first] = np.exp(score[:, first])[None]
    longest = int(np.diff(np.r_[first, count]).max(initial=1)) + 1
    forward = _chain(step / step.max(axis=(0, 1)), longest)[0]
    turned = np.concatenate([step[:, :, 1:], np.ones((2, 2, 1))], axis=2)[:, :, ::-1].transpose(1, 0, 2)
    backward = _chain(turned / turned.max(axis=(0, 1)), longest).sum(axis=0)[:, ::-1]
    both = forward * backward
    earlier = np.roll(forward, 1, axis=1)
    pairs = earlier[:, None] * step * backward[None]
    pairs[:, :, first] = 0
    return (both / both.sum(axis=0))[1], pairs / np.maximum(pairs.sum(axis=(0, 1)), 1e-300)


@dataclass(frozen=True)
class QualityModel:
    """Line weights and moves of the random field, and how a text's mean becomes its score."""

    weights: np.ndarray
    moves: np.ndarray
    scale: np.ndarray

    def line_share(self, texts: list[bytes]) -> np.ndarray:
        """The probability that a line is good, averaged over each text by length."""
        features, length, first = line_features(texts)
        good, _ = marginals(features @ self.weights, self.moves, first)
        return np.add.reduceat(good * length, first) / np.add.reduceat(length, first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.scale[0] * self.line_share(texts) + self.scale[1])


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(value / 2))


def fit_quality(texts: list[bytes], labels: np.ndarray, steps: int = 200) -> QualityModel:
    """Fit the field to lines that carry their document's label, then the score to the documents.

    Ordinary lines of a poor document look like those of good ones and stay
    probably good; what sets poor documents apart is learned as bad.
    """
    features, length, first = line_features(texts)
    state = np.repeat(labels, np.diff(np.r_[first, len(features)])).astype(np.int64)
    inner = np.ones(len(features), bool)
    inner[first] = False
    same = np.zeros((2, 2))
    np.add.at(same, (state[:-1][inner[1:]], state[1:][inner[1:]]), 1)
    params = np.zeros(features.shape[1] + 4)
    one, two = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        good, pairs = marginals(features @ params[:-4], params[-4:].reshape(2, 2), first)
        slopes = np.r_[features.T @ (good - state), (pairs.sum(axis=2) - same).ravel()] / len(features) + 1e-5 * params
        one, two = 0.9 * one + 0.1 * slopes, 0.99 * two + 0.01 * slopes**2
        params = params - 0.1 * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(params[:-4], params[-4:].reshape(2, 2), np.zeros(2))
    share = np.column_stack([model.line_share(texts), np.ones(len(texts))])
    scale = np.zeros(2)
    for _ in range(50):
        chance = _sigmoid(share @ scale)
        bend = (share * (chance * (1 - chance))[:, None]).T @ share + 1e-3 * np.eye(2)
        scale = scale - np.linalg.solve(bend, share.T @ (chance - labels) + 1e-3 * scale)
    return QualityModel(model.weights, model.moves, scale)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor).  Without labels
    every document scores one half.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros(3 * OWN + 1), np.zeros((2, 2)), np.zeros(2))
    return fit_quality(utf8(rows["text"].combine_chunks()), rows["quality"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document's whole text.

    The score, from 0 to 1, comes from the text alone; ``predicted`` is 1 from
    one half on.  ``docs`` needs ``doc_id`` and ``text``.  Each input row gives
    one output row; null and empty texts score as one empty line.  Other input
    columns are ignored.
    """
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), _scorer(model)("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_poor(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without those that the model rates as poor, columns unchanged."""
    return docs.where(_scorer(model)("text") >= 0.5)


def _scorer(model: QualityModel):
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([model.score(utf8(part.column(0))) for part in slices([batch])] or [np.empty(0)]))

    return F.arrow_udf(scored, "double")
