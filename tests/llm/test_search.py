import math
import random
import re
from collections import Counter

import pytest
from pyspark import cloudpickle

from rollstats.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected(rows, items, top=20):
    bags = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text in rows]
    docs, total = sum(n > 0 for *_, n in bags), sum(n for *_, n in bags)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, bag, n in bags:
            m = 75 + 25 * n * docs // total if total else 0
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * sum(term in b for _, b, _ in bags) + 1)))
                score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * m)) if bag[term] else 0
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item_id, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def found(spark, frame, items, **options):
    table = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, score int")
    return sorted((tuple(row[c] for c in ("item_id", "rank", "doc_id", "score")) for row in search.search(frame, table, **options).collect()), key=str)


@pytest.fixture()
def texts():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Ärger", "ÄRGER", "42", "THE", "the", "the"]
    rows = [draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(150)]
    # Copies, and texts that differ only in words no item has.
    return rows + rows[:10] * 5 + [f"w1 w2 other{k}" for k in range(50)]


def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    draw = random.Random(4)
    items = [(k, " ".join(draw.choices([f"w{n}" for n in range(30)] + ["THE", "ärger", "nowhere"], k=12))) for k in range(9)]
    items += [(20, "w1 w2"), (21, None), (22, "?"), (23, "nowhere"), (24, "w1 w2")]
    rows = list(enumerate(texts))
    random.Random(5).shuffle(rows)
    wanted = expected(rows, items)
    assert found(spark, docs(rows), items) == wanted
    # Groups of items, pieces of text, chunks and held candidates change nothing.
    for name, value in (("ITEM_BYTES", 90), ("PIECE", 16), ("CELLS", 64), ("HELD", 20)):
        monkeypatch.setattr(search, name, value)
    # So that workers see the changed values too.
    cloudpickle.register_pickle_by_value(search)
    try:
        assert found(spark, docs(rows), items) == wanted
    finally:
        cloudpickle.unregister_pickle_by_value(search)


def test_pieces_end_between_terms(monkeypatch):
    text = ("ab cd-" * 50 + "x" * 700 + " end").encode()
    whole = [term for piece in search.terms_of(text) for term in piece]
    for size in (1, 2, 5, 301, 650):
        monkeypatch.setattr(search, "PIECE", size)
        assert [term for piece in search.terms_of(text) for term in piece] == whole


def test_search_in_odd_rows(spark, odd_docs):
    rows = [(row.doc_id, row.text) for row in odd_docs.collect()]
    items = [(1, "Two words one"), (1, "Two words one"), (None, "rights"), (3, "ß ünï 😀")]
    assert found(spark, odd_docs, items) == expected(rows, items)
    assert found(spark, odd_docs.limit(0), items) == [] and found(spark, odd_docs, []) == []
