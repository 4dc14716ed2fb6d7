import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollstats.llm import languages

#: Sentences made up for the tests, from each language's common words.
WORDS = {
    "en": "the water with that which there would about other their these through house night light".split(),
    "de": "der wasser mit nicht welche würde über andere ihre durch haus nacht licht schön straße".split(),
    "ru": "вода который который другие через дом ночь свет большой этот была город улица когда очень".split(),
}


def sentence(lang, count, draw):
    return " ".join(draw.choice(WORDS[lang], count))


@pytest.fixture(scope="module")
def model(spark):
    draw = np.random.default_rng(5)
    rows = [(k, sentence(lang, 30, draw), lang) for k in range(60) for lang in WORDS]
    # What held-out rows say must not matter.
    rows += [(k, sentence("en", 500, draw), "ru") for k in range(60) if zlib.crc32(str(k).encode()) % 5 == 0]
    rows += [(61, None, "en"), (62, "the water", None)]
    return languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_best_path_equals_trying_all(monkeypatch):
    draw = np.random.default_rng(6)
    for count in (1, 2, 5, 7):
        scores = draw.normal(scale=2, size=(count, 3))
        cost = np.where(draw.random(count) < 0.2, 0.0, 1.5)
        path, chance = languages.best_path(scores, cost)
        best = max(
            itertools.product(range(3), repeat=count),
            key=lambda p: sum(scores[k, p[k]] - (k > 0 and p[k] != p[k - 1]) * cost[k] for k in range(count)),
        )
        assert tuple(path) == best
        assert np.allclose(chance.sum(axis=1), 1)


def test_lanes_change_nothing():
    draw = np.random.default_rng(7)
    scores, cost = draw.normal(scale=3, size=(5000, 4)), np.where(draw.random(5000) < 0.01, 0.0, 6.0)
    state, wanted = np.zeros(4), []
    for score, switch in zip(scores, cost, strict=True):
        state = score + np.maximum(state, -switch)
        state = state - state.max()
        wanted.append(state)
    assert np.allclose(languages._best_ends(scores, cost), wanted)


def test_mixed_text_comes_apart_in_spans(docs, model):
    draw = np.random.default_rng(8)
    parts = [sentence(lang, 12, draw) for lang in ("en", "de", "ru")]
    text = ". ".join(parts)
    row = languages.identify_languages(docs([(5, text), (6, parts[1])]), model).orderBy("doc_id").collect()
    assert [(span.lang, text[span.start : span.end]) for span in row[0].spans] == list(zip(("en", "de", "ru"), parts, strict=True))
    assert row[1].lang_pred == "de" and row[1].score > 0.99
    assert row[0].held_out == (zlib.crc32(b"5") % 5 == 0)


def test_long_texts_are_read_whole(docs, model, monkeypatch):
    draw = np.random.default_rng(9)
    text = sentence("en", 300, draw) + " " + sentence("de", 2000, draw) + " " + "x" * 3000
    whole = model.read([text, None, text[:50]])
    monkeypatch.setattr(languages, "BLOCK", 256)
    assert [row[:1] for row in model.read([text, None, text[:50]])] == [row[:1] for row in whole]
    assert whole[0][0] == "de" and len(whole[0][2]) >= 2


def test_odd_rows(odd_docs, model):
    rows = languages.identify_languages(odd_docs, model).collect()
    texts = [row.text for row in odd_docs.collect()]
    assert len(rows) == len(texts)
    no_letters = sum(not any(char.isalpha() for char in text or "") for text in texts)
    assert sum(row.lang_pred == "und" for row in rows) == no_letters
    assert all(0 <= row.score <= 1 for row in rows)
    assert languages.identify_languages(odd_docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_known(docs, odd_docs):
    empty = languages.learn_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row.lang_pred for row in languages.identify_languages(docs([(1, "the water")]), empty).collect()} == {"und"}
