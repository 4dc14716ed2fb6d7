"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import materialise
from .text import utf8

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: The 64 bits are cut into this many segments.  With fewer differing bits than
#: segments, some segments agree; each choice of agreeing ones is a top node.
SEGMENTS = 6
#: Children of each node of the index below the top.
FANOUT = 8
#: Pairs of a fingerprint and a node that are held at once.
FRONTIER = 1 << 20
#: A top node is split beyond this many fingerprints, or beyond a
#: ten-thousandth of all entries where that is more.
NODE_ROWS = 20_000
#: Shingles that are hashed at once.
SHINGLES = 1 << 16

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A
    text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    first_ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    starts = [0, *(ends[: len(first_ends) - 1] + 1).tolist()]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES):
        hashes = np.array(
            [digest(joined[start:end], SEED) for start, end in zip(starts[at : at + SHINGLES], first_ends[at : at + SHINGLES], strict=True)],
            "<u8",
        ).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            counts[8 * byte : 8 * byte + 8] += np.bincount(hashes[:, byte], minlength=256) @ _BITS
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(starts)))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the text's SimHash as a signed long."""
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(text, shingle_words) for text in utf8(texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", F.arrow_udf(hashed, "long")("text").alias("print"))


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _join(parent: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the sets that hold ``one[k]`` and ``other[k]``, for all k."""
    while True:
        parent = _roots(parent)
        left, right = parent[one], parent[other]
        apart = left != right
        if not apart.any():
            return parent
        one, other = one[apart], other[apart]
        np.minimum.at(parent, np.maximum(left, right)[apart], np.minimum(left, right)[apart])


def close_groups(codes: np.ndarray, block: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the position of the first code it is linked to.

    ``codes`` are sorted by ``block`` and then by Gray rank.  Within a block,
    ``FANOUT`` neighbours at a time make a node that holds the bits they share;
    nodes make nodes until one is left.  Codes descend from there, adding up
    the differences in bits that each level adds, and leave a node, with all
    below it, once these exceed ``max_bits``.
    """
    count = len(codes)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    sizes = np.diff(np.r_[starts, count])
    # levels, from single codes upwards: shared bits, their values, children from, children to, last code
    rows = np.arange(count)
    levels = [(np.full(count, ~np.uint64(0)), codes, rows, rows + 1, rows)]
    while (sizes > 1).any():
        mask, value, _, _, last = levels[-1]
        parts = -(-sizes // FANOUT)
        in_block = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(np.cumsum(sizes) - sizes, parts) + in_block * FANOUT
        end = np.r_[begin[1:], len(mask)]
        both = np.bitwise_and.reduceat(mask, begin)
        shared = both & ~(np.bitwise_or.reduceat(value, begin) ^ np.bitwise_and.reduceat(value, begin))
        levels.append((shared, value[begin] & shared, begin, end, last[end - 1]))
        sizes = parts
    parent = np.arange(count)
    top_sizes = np.diff(np.r_[starts, count])
    top_of = np.repeat(np.arange(len(starts)), top_sizes)
    # codes alone in their block have no partner
    asking = np.flatnonzero(np.repeat(top_sizes, top_sizes) > 1)
    work = np.cumsum(np.repeat(top_sizes, top_sizes)[asking])
    cuts = np.searchsorted(work, np.arange(FRONTIER, work[-1] + FRONTIER, FRONTIER), side="right") if len(asking) else []
    before = 0
    for cut in cuts:
        query = asking[before : max(cut, before + 1)]
        before = max(cut, before + 1)
        node, spent = top_of[query], np.zeros(len(query), np.uint8)
        known = np.zeros(len(query), np.uint64)
        for mask, value, begin, end, last in reversed(levels):
            spent = spent + np.bitwise_count((codes[query] ^ value[node]) & mask[node] & ~known)
            stay = (spent <= max_bits) & (last[node] > query)
            query, node, spent = query[stay], node[stay], spent[stay]
            if mask is levels[0][0]:
                break
            width = end[node] - begin[node]
            known = np.repeat(mask[node], width)
            child = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(begin[node], width)
            query, spent, node = np.repeat(query, width), np.repeat(spent, width), child
        parent = _join(parent, query, node)
    return _roots(parent)


def _links(max_bits: int):
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within top nodes; a node's rows adjoin, and the last may go on in the next batch."""
        def linked(codes: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
            order = codes.view(np.int64)
            group = close_groups(codes, block, max_bits)
            # name each group by its smallest fingerprint
            least = order.copy()
            np.minimum.at(least, group, order)
            smallest = least[group]
            rows = order > smallest
            return pa.RecordBatch.from_arrays([pa.array(order[rows]), pa.array(smallest[rows])], ["node", "parent"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        for batch in batches:
            codes = batch.column("print").to_numpy().view(np.uint64)
            block = batch.column("top").to_numpy()
            ends = np.flatnonzero(block[1:] != block[:-1])
            starts_new = held and len(block) and held[-1][1][-1] != block[0]
            if waiting > FRONTIER // 8 and (len(ends) or starts_new):
                cut = ends[-1] + 1 if len(ends) else 0
                held.append((codes[:cut], block[:cut]))
                yield linked(*map(np.concatenate, zip(*held, strict=True)))
                held, waiting, codes, block = [], 0, codes[cut:], block[cut:]
            if len(codes):
                held.append((codes, block))
                waiting += len(codes)
        if held:
            yield linked(*map(np.concatenate, zip(*held, strict=True)))

    return links


def _top_masks(max_bits: int) -> list[int]:
    """Masks of segments of which one agrees fully in any two values ``max_bits`` apart."""
    if max_bits >= SEGMENTS:
        raise ValueError(f"at most {SEGMENTS - 1} bits may differ")
    cuts = [64 * k // SEGMENTS for k in range(SEGMENTS + 1)]
    segments = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(segments, SEGMENTS - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct ``print`` values at ``max_bits`` or fewer differing bits.

    Each fingerprint enters the index under every top node, a masked pattern
    that it shares with all fingerprints it could match there; entries are
    sorted by Gray rank below it.  Only links that connect are returned, not
    all pairs.  A top node with very many fingerprints is split into parts that
    meet pair by pair; its share of entries bounds the number of such nodes, so
    their list is broadcast.
    """
    tops = F.array(
        *(F.xxhash64(F.lit(number), F.col("print").bitwiseAND(F.lit(mask))) for number, mask in enumerate(_top_masks(max_bits)))
    )
    entries = prints.select("print", F.explode(tops).alias("top"))
    limit = max(NODE_ROWS, prints.count() * len(_top_masks(max_bits)) // 10_000)
    crowded = (
        entries.groupBy("top")
        .count()
        .where(F.col("count") > limit)
        .select("top", F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("top", F.least(part, other), F.greatest(part, other)),
    )
    placed = entries.join(F.broadcast(crowded), "top", "left").select(
        "print", F.explode(F.when(F.col("parts").isNull(), F.array("top")).otherwise(meetings)).alias("top")
    )
    return (
        placed.repartition("top")
        .sortWithinPartitions("top", gray_rank(F.col("print")))
        .mapInArrow(_links(max_bits), "node long, parent long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Fingerprints at
    ``max_bits`` or fewer differing bits are linked; ``component_id`` is the
    smallest id that links lead to, the document's own included.  Equal
    fingerprints count once in the search, however many documents share them.

    Each input row gives one output row, also if ids repeat.  Null and empty
    texts have fingerprint 0, which is linked like any other.  Null ids are
    passed over in ``component_id``, which is null if a component has no other.
    Other input columns are ignored.
    """
    prints = materialise(fingerprints(docs, shingle_words), "fingerprints")
    links = components(fingerprint_links(prints.select("print").distinct(), max_bits))
    members = (
        prints.groupBy("print")
        .agg(F.min("doc_id").alias("least"))
        .join(links.select(F.col("node").alias("print"), "parent"), "print", "left")
        .withColumn("root", F.coalesce("parent", "print"))
    )
    smallest = members.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = members.join(smallest, "root").select("print", "component_id")
    return prints.join(of_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest id, columns unchanged; rows without an id have no group and stay."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
