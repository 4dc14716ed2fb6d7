import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from rollstats.llm import components, exact_dedup, simhash


def test_fingerprints_compose(monkeypatch):
    text = random.Random(1).randbytes(200_000)
    whole = exact_dedup.fingerprint(text)
    value = 0
    for base in exact_dedup.BASES:
        power = 0
        for byte in text:
            power = (power * base + byte) % exact_dedup.PRIME
        value = value << 31 | power
    assert whole == value
    assert exact_dedup.fingerprint(text[:-1] + b"\x00") != whole


@pytest.mark.parametrize("spread_rows", [1000, 5])
def test_exact_duplicates(spark, docs, monkeypatch, spread_rows):
    monkeypatch.setattr(exact_dedup, "SPREAD_ROWS", spread_rows)
    rows = [(k, ["Same Text", "same text", "other", None, "", "SAME TEXT "][k % 6]) for k in range(90)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").lower()].append(doc_id)
    want = {
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for doc_id in ids
    }
    got = [tuple(row) for row in exact_dedup.exact_duplicates(docs(rows)).collect()]
    assert len(got) == len(rows) and set(got) == want
    left = exact_dedup.drop_exact_duplicates(docs(rows))
    assert sorted(row.doc_id for row in left.collect()) == sorted(row[0] for row in want if row[3])


def test_texts_with_equal_fingerprints_are_compared():
    import pyarrow as pa

    texts = ["b", "a", "b", "a"]
    batch = pa.RecordBatch.from_pydict({
        "print": [5] * 4, "spread": [0] * 4, "stands_in": [True, False, False, False], "doc_id": [9, 4, 3, 3], "text": texts,
    })
    (out,) = exact_dedup._compare([batch])
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts[1:]]
    assert out.to_pydict() == {"doc_id": [4, 3, 3], "text_sha256": digests, "first_of_id": [True, True, True]}


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    kept = [row.text_sha256 for row in rows if row.kept]
    assert len(kept) == len(set(kept)) == len({row.text_sha256 for row in rows})
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(kept)
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(codes, max_bits=4):
    """The smallest code that each code reaches, by comparing all pairs."""
    least = {code: code for code in codes}
    changed = True
    while changed:
        changed = False
        for one in codes:
            for other in codes:
                if (one ^ other).bit_count() <= max_bits and least[other] < least[one]:
                    least[one], changed = least[other], True
    return least


def test_simhash_matches_its_definition(odd_docs):
    for row in odd_docs.select("text").collect():
        assert simhash.simhash((row.text or "").encode()) == slow_simhash(row.text)


@pytest.mark.parametrize("node_rows", [20_000, 10])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, node_rows):
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)
    draw = random.Random(3)
    codes = set()
    for _ in range(12):
        code = draw.getrandbits(64)
        for _ in range(15):
            codes.add(code)
            for bit in draw.sample(range(64), draw.choice([1, 3, 4, 5])):
                code ^= 1 << bit
    signed = [code - (1 << 64) if code >> 63 else code for code in codes]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "print long"))
    roots = {row.node: row.parent for row in components.components(links).collect()}
    groups, want = defaultdict(set), defaultdict(set)
    for code in signed:
        groups[roots.get(code, code)].add(code % (1 << 64))
    for code, least in brute_groups(codes).items():
        want[least].add(code)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_index_prunes_nothing_it_needs():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 40).astype(np.uint64)
    codes = np.concatenate([base ^ (np.uint64(1) << draw.integers(0, 63, 40).astype(np.uint64)) for _ in range(6)])
    group = simhash.close_groups(np.sort(codes), np.zeros(len(codes), np.int64), 4)
    ordered = np.sort(codes)
    want = brute_groups([int(c) for c in ordered])
    assert [int(ordered[k]) for k in group] == [want[int(c)] for c in ordered]


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {row.component_id for row in rows if row.fingerprint == "0" * 16} == {0}
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and 0 < left.count() < odd_docs.count()
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
