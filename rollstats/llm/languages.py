"""Languages of documents, word by word, so that mixed texts come apart in spans."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import slices

#: About how many documents of each language the model is fitted on.
SAMPLE_ROWS = 4000
#: Three letters in a row are counted under a hash of so many values.
BUCKETS = 1 << 15
#: What a change of language costs, as a logarithm of probability.
SWITCH_COST = 12.0
#: A language has a script if this share of its letters is in it.
SCRIPT_SHARE = 0.01
#: Characters that are scored at once.
BLOCK = 1 << 18
#: Language given to texts without letters.
UNKNOWN = "und"

#: Code points of the scripts that tell languages apart.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFEFC)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
#: Letters outside those ranges share one more script.
SCRIPT_COUNT = len(SCRIPTS) + 1
_CODES = 0x40000


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: its lower-case form (0 for what isn't part of a word),
    whether it is a letter, and its script."""
    kinds = [unicodedata.category(chr(code))[0] for code in range(_CODES)]
    letter = np.array([kind == "L" for kind in kinds])
    in_word = letter | np.array([kind == "M" for kind in kinds])
    lower = np.array([ord(chr(code).lower()[0]) for code in range(_CODES)], np.uint32)
    script = np.full(_CODES, SCRIPT_COUNT - 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first : last + 1] = number
    return np.where(in_word, lower, 0).astype(np.uint32), letter, script


@dataclass(frozen=True)
class Words:
    """Words of a text: where each begins and ends, its letters and script, and its hashed
    letter triples, ``triples[first[k] : first[k + 1]]`` for word k."""

    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    first: np.ndarray
    triples: np.ndarray


def words_of(text: str) -> Iterator[Words]:
    """The words of a text, runs of letters and their marks, in blocks of bounded size.

    A block ends between words, or inside a word longer than a block.
    """
    lower, letter, script = _characters()
    begin = 0
    while begin < len(text):
        piece = text[begin : begin + BLOCK]
        codes = np.minimum(np.frombuffer(piece.encode("utf-32-le"), np.uint32), _CODES - 1)
        char = lower[codes]
        if begin + len(piece) < len(text):
            gaps = np.flatnonzero(char == 0)
            if len(gaps):
                codes, char = codes[: gaps[-1] + 1], char[: gaps[-1] + 1]
        # A word's triples start before its first letter and end after its last.
        padded = np.r_[np.zeros(2, np.uint32), char, np.zeros(1, np.uint32)].astype(np.uint64)
        one, two, three = padded[:-2], padded[1:-1], padded[2:]
        hashed = (np.where(two == 0, 0, one) * 0x9E3779B1 + two) * 0x85EBCA6B + three
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(65 - BUCKETS.bit_length())
        begins = (two == 0) & (three != 0)
        used = (two != 0) | (three != 0)
        start = np.flatnonzero(begins)
        end = np.flatnonzero((two != 0) & (three == 0))
        if len(start):
            is_letter = np.r_[0, np.cumsum(letter[codes])]
            yield Words(
                start + begin, end + begin, is_letter[end] - is_letter[start], script[codes[start]],
                (np.cumsum(used) - 1)[start], hashed[used].astype(np.int64),
            )
        begin += len(codes)


def _best_ends(scores: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """For each word and language, the best score of a path up to there, less the word's best.

    ``cost`` is what changing language before each word costs.  The words are cut
    into lanes that are worked side by side: first for every language that a lane
    may be entered with, then, once these are known, for good.
    """
    count, kinds = scores.shape
    lanes = max(1, min(int(count**0.5), (1 << 20) // kinds**2))
    steps = -(-count // lanes)
    scores = np.r_[scores, np.zeros((lanes * steps - count, kinds))].reshape(lanes, steps, kinds)
    cost = np.r_[cost, np.zeros(lanes * steps - count)].reshape(lanes, steps, 1)
    through = np.broadcast_to(np.where(np.eye(kinds, dtype=bool), 0.0, -np.inf), (lanes, kinds, kinds))
    for step in range(steps):
        through = scores[:, None, step] + np.maximum(through, through.max(axis=2, keepdims=True) - cost[:, None, step])
    entered = np.zeros((lanes, kinds))
    for lane in range(1, lanes):
        left = (entered[lane - 1][:, None] + through[lane - 1]).max(axis=0)
        entered[lane] = left - left.max()
    best = np.empty_like(scores)
    for step in range(steps):
        entered = scores[:, step] + np.maximum(entered, -cost[:, step])
        entered = entered - entered.max(axis=1, keepdims=True)
        best[:, step] = entered
    return best.reshape(-1, kinds)[:count]


def best_path(scores: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of each word on the best path, and how likely each language is there.

    This is Viterbi's search from both ends: the best path through a word and
    language is the best one up to it joined with the best one from it on.
    """
    after = np.r_[cost[1:], 0.0]
    total = _best_ends(scores, cost) + _best_ends(scores[::-1], after[::-1])[::-1] - scores
    total -= total.max(axis=1, keepdims=True)
    chance = np.exp(total)
    return total.argmax(axis=1), chance / chance.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of letter triples, ``triples[hash, language]``, and which languages have each script."""

    languages: list[str]
    triples: np.ndarray
    barred: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Each word's score in each language; those without its script are ruled out."""
        return np.add.reduceat(self.triples[words.triples], words.first, axis=0) + self.barred[words.script]

    def read(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """Language, confidence and spans of each text."""
        lengths = np.array([len(text or "") + 1 for text in texts])
        # One text after the other, with a gap between them.
        blocks = [
            (words.start, words.end, words.letters, self.scores(words))
            for words in words_of("\n".join(text or "" for text in texts))
        ] if self.languages else []
        nothing = (UNKNOWN, 0.0, [])
        if not blocks:
            return [nothing] * len(texts)
        start, end, letters, scores = map(np.concatenate, zip(*blocks, strict=True))
        text_start = np.cumsum(lengths) - lengths
        text_of = np.searchsorted(text_start, start, side="right") - 1
        opens = np.r_[True, text_of[1:] != text_of[:-1]]
        language, chance = best_path(scores, np.where(opens, 0.0, SWITCH_COST))

        by_text = np.flatnonzero(opens)
        kinds = len(self.languages)
        held = np.bincount(text_of * kinds + language, letters, len(texts) * kinds).reshape(-1, kinds)
        main = held.argmax(axis=1)
        sure = np.add.reduceat(chance[np.arange(len(start)), main[text_of]] * letters, by_text)
        known = held.sum(axis=1)
        score = np.zeros(len(texts))
        score[text_of[by_text]] = sure / np.maximum(known[text_of[by_text]], 1)

        turns = np.flatnonzero(opens | np.r_[True, language[1:] != language[:-1]])
        spans: list[list[dict]] = [[] for _ in texts]
        last = np.r_[turns[1:], len(start)] - 1
        for text, kind, from_char, to_char in zip(
            text_of[turns].tolist(), language[turns].tolist(),
            (start[turns] - text_start[text_of[turns]]).tolist(), (end[last] - text_start[text_of[turns]]).tolist(), strict=True,
        ):
            spans[text].append({"lang": self.languages[kind], "start": from_char, "end": to_char})
        return [
            (self.languages[main[k]], min(float(score[k]), 1.0), spans[k]) if known[k] else nothing for k in range(len(texts))
        ]


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter triple, and each script after those, occurs in each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held = counts.setdefault(lang, np.zeros(BUCKETS + SCRIPT_COUNT, np.int64))
            for words in words_of(text):
                held[:BUCKETS] += np.bincount(words.triples, minlength=BUCKETS)
                held[BUCKETS:] += np.bincount(words.script, words.letters, SCRIPT_COUNT).astype(np.int64)
    for lang, held in counts.items():
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(places), pa.string()), pa.array(places), pa.array(held[places])], ["lang", "place", "hits"]
        )


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of documents that aren't held out.

    About ``sample_rows`` documents of each language are read, chosen by a hash of
    ``doc_id``, so that common languages don't drown rare ones.  Spark counts their
    letter triples; a table of at most ``BUCKETS`` rows a language comes to the
    driver.  Rows without ``lang`` or ``text`` teach nothing.
    """
    rows = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id"))
    )
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("docs_of_lang"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    # One row for each language.
    chosen = rows.join(F.broadcast(sizes), "lang").where(draw * F.col("docs_of_lang") < sample_rows)
    table = (
        chosen.select("lang", "text").mapInArrow(_tally, "lang string, place long, hits long")
        .groupBy("lang", "place").agg(F.sum("hits").alias("hits")).toArrow()
    )
    languages = sorted(set(table["lang"].to_pylist()))
    number = {lang: k for k, lang in enumerate(languages)}
    counts = np.zeros((BUCKETS + SCRIPT_COUNT, len(languages)))
    counts[table["place"].to_numpy(), [number[lang] for lang in table["lang"].to_pylist()]] = table["hits"].to_numpy()
    triples, scripts = counts[:BUCKETS], counts[BUCKETS:]
    has_script = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    # Where no language has a script, all remain.
    barred = np.where(has_script | ~has_script.any(axis=1, keepdims=True), 0.0, -1e6)
    return LanguageModel(languages, np.log((triples + 0.5) / (triples.sum(axis=0) + 0.5 * BUCKETS)), barred)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, spans`` for each document's whole text.

    Scripts narrow down the languages of each word, letter triples score them, and
    the best path through the text decides, on which a change of language has its
    cost.  ``spans`` are the stretches of one language, with their first character
    and the one after their last, from 0.  ``lang_pred`` is the language of most
    letters (of equals, the first by name), and ``score`` how likely it is, from 0
    to 1, on average over the letters.

    ``docs`` needs ``doc_id`` and ``text``.  Each input row gives one output row,
    also if ids repeat.  Null texts and texts without letters have the language
    ``und``, score 0 and no spans, and so has every text if the model has learned
    no language.  Other input columns are ignored.
    """
    def read(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [row for part in slices([batch]) for row in model.read(part.column("text").to_pylist())]
        names = ["lang_pred", "score", "spans"]
        kind = pa.struct([
            ("lang_pred", pa.string()), ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
        ])
        return pa.array([dict(zip(names, row, strict=True)) for row in found], kind)

    of_text = F.arrow_udf(read, "lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>")
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), of_text("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
