import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollstats.llm import curriculum, neighbours, packing
from rollstats.llm.storage import materialise


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_nearest_neighbours_find_nine_in_ten(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    data = (centres[draw.integers(0, 40, 3000)] + 0.4 * draw.normal(size=(3000, 16))).astype(np.float32)
    data[100:1100] = data[100]
    frame = vectors(spark, [(k, row.tolist(), 0) for k, row in enumerate(data)])
    got = defaultdict(list)
    for row in neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    unit = data / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        close = unit @ unit[query]
        close[query] = -2
        close[100:1100] = close[[k for k in range(100, 1100) if k != query]].max() if query != 100 else close[101]
        close[query] = -2
        best = np.lexsort((np.arange(3000), -close))[:5]
        hits += len(set(best) & {vec_id for vec_id, _ in got[query]})
        assert len(got[query]) == 5
        assert all(score == pytest.approx(close[vec_id]) for vec_id, score in got[query])
    assert hits >= 0.9 * 300


def test_neighbours_of_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    frame = vectors(spark, [
        (0, [1.0, 0.0], 1), (50, [1.0, 1.0], 1), (2, [2.0, 0.0], 1), (1, [3.0, 0.0], 1), (3, [0.0, 0.0], 1),
        (4, None, 1), (5, [nan, 1.0], 1), (6, [inf, 1.0], 1), (7, [1.0, None], 1), (8, [1.0], 1), (None, [1.0, 0.0], 1),
    ])
    ask = F.col("vec_id") % 50 == 0
    got = [tuple(row)[:3] for row in neighbours.nearest_neighbours(frame, ask).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1), (0, 2, 2), (0, 3, 50), (50, 1, 0), (50, 2, 1), (50, 3, 2)]
    assert neighbours.nearest_neighbours(frame.limit(0), ask).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_keeps_every_id_once(spark, odd_docs, tokenizer):
    want = []
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        want.append((row.doc_id or -1, np.array(ids, "<u4").tobytes()))
    pieces = packing.pack(odd_docs, window=64).collect()
    sequences, texts = defaultdict(int), defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences[piece.sequence_id]
        sequences[piece.sequence_id] += piece.length
        texts[piece.doc_id or -1] += piece.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sequences[k] == 64 for k in range(len(sequences) - 1))
    sizes = defaultdict(int)
    for doc_id, ids in want:
        sizes[doc_id] += len(ids) // 4
    assert texts == sizes
    single = [k for k in range(4, 16)]
    for doc_id, ids in want:
        if doc_id in single:
            for piece in pieces:
                if piece.doc_id == doc_id:
                    part = ids[4 * piece.start : 4 * (piece.start + piece.length)]
                    assert zlib.crc32(part) == piece.ids_crc32 and piece.doc_tokens == len(ids) // 4
    assert packing.pack(odd_docs.limit(0)).count() == 0


def test_sequences_keep_to_the_mixture(spark):
    """At any time a source is ahead or behind its share by two packets at most."""
    rows = [(k, k, ("big", "big", "mid", "small")[k % 4], 10 + k % 40) for k in range(4000)]
    packets = spark.createDataFrame(rows, "row_id long, doc_id long, source string, length long")
    for weights in (None, {"big": 1.0, "mid": 2.0, "small": 1.0}):
        order = packets.join(packing.serving_order(packets, weights, window=100), "row_id").orderBy("position").collect()
        total = defaultdict(int)
        for row in order:
            total[row.source] += row.length
        share = {s: n / sum(total.values()) for s, n in total.items()} if weights is None else {s: w / 4 for s, w in weights.items()}
        given, at = defaultdict(int), 0
        for row in order:
            assert row.position == at
            at += row.length
            given[row.source] += row.length
            if weights and given["mid"] == total["mid"]:
                break
            assert all(abs(given[s] - share[s] * at) <= 250 for s in share)


def test_sequences_follow_the_curriculum(spark, docs):
    frame = docs([(k, "word " * 20 + "end", "early" if k % 2 else "late") for k in range(4000)])
    mixed = curriculum.apply_curriculum(frame, weights=(1.0, 1.0), ramps=(-1.0, 1.0), share=2.0, repeats=2)
    pieces = corpus_pipeline.pack_sequences(spark, materialise(mixed, "mixed"), "").collect()
    middle = max(piece.sequence_id for piece in pieces) / 2
    tokens, seen = defaultdict(int), defaultdict(list)
    for piece in pieces:
        tokens[piece.source, piece.sequence_id < middle] += piece.length
        if piece.start == 0:
            seen[piece.doc_id].append(piece.sequence_id)
    for source, share in (("early", 0.75), ("late", 0.25)):
        assert tokens[source, True] / (tokens[source, True] + tokens[source, False]) == pytest.approx(share, abs=0.03)
    assert all(len(places) == 2 and max(places) - min(places) > 10 for places in seen.values())


def test_mixture_reaches_its_targets(docs):
    sizes = {"a": [5] * 200, "b": [40] * 50, "c": [7] * 300, "d": [100], None: [3] * 100}
    rows, k = [], 0
    for source, counts in sizes.items():
        for count in counts:
            rows.append((k, "w " * count, source))
            k += 1
    plan = curriculum.plan_curriculum(docs(rows)).collect()
    source_of = {row[0]: row[2] for row in rows}
    taken, target = defaultdict(int), {}
    for row in plan:
        taken[source_of[row.doc_id]] += row.taken
        target[source_of[row.doc_id]] = row.target
        assert row.taken <= 2 * row.size and row.source_size == sum(sizes[source_of[row.doc_id]])
    # a, b, c, d and null weigh 3, 1, 2, 3 and 1; a and d reach twice their size, as does null
    total = sum(map(sum, sizes.values()))
    rest = 1.5 * total - 2 * (1000 + 100 + 300)
    assert target == pytest.approx({"a": 2000, "d": 200, None: 600, "b": rest / 3, "c": rest * 2 / 3})
    assert all(abs(taken[source] - target[source]) <= 1 for source in sizes)
    positions = [row.copies[0].position for row in plan if row.copies]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1


def test_curriculum_follows_the_ramp(docs):
    frame = docs([(k, "w", "early" if k % 2 else "late") for k in range(4000)])
    plan = curriculum.plan_curriculum(frame, weights=(1.0, 1.0), ramps=(-1.0, 1.0), share=1.0, repeats=1)
    first = plan.where("copies[0].position < 0.5").groupBy(F.col("doc_id") % 2).count().collect()
    shares = {row[0]: row[1] / 2000 for row in first}
    assert shares == pytest.approx({1: 0.75, 0: 0.25}, abs=0.01)


def test_mixed_documents(odd_docs):
    mixed = curriculum.apply_curriculum(odd_docs)
    words = lambda frame: sum(len((row.text or "").encode().split()) for row in frame.collect())
    plan = curriculum.plan_curriculum(odd_docs)
    assert plan.count() == odd_docs.count()
    assert mixed.columns == odd_docs.columns
    assert words(mixed.where("doc_id = 9")) == plan.where("doc_id = 9").first().taken
    assert curriculum.apply_curriculum(odd_docs.limit(0)).count() == 0
