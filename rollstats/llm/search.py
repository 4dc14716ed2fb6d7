"""Ranked lexical search that scores each distinct bag of words once."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .running import hash_stretch, running_total
from .storage import materialise
from .text import slices

#: Documents returned for each item.
TOP = 20
#: Items are searched for in groups of about so many bytes of text.
ITEM_BYTES = 1 << 20
#: Bytes of a text that are split into terms at once.
PIECE = 1 << 20
#: Term hits, or pairs of a bag and an item, that are scored at once.
CELLS = 1 << 21
#: Candidates that a task holds before it drops those that can't win.
HELD = 1 << 18

_BETWEEN = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
#: Lower-cases A-Z and turns what lies between terms into blanks.
_TO_TERMS = bytes(0x20 if code in _BETWEEN else code for code in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, a piece at a time: runs of 0-9, a-z and all beyond ASCII."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE
        piece = text[begin:end].translate(_TO_TERMS)
        if end < len(text):
            # Go on to the end of the term.
            while end < len(text) and not piece.endswith(b" "):
                more = text[end : end + 256].translate(_TO_TERMS)
                stop = more.find(b" ") + 1 or len(more)
                piece, end = piece + more[:stop], end + stop
        yield piece.split()
        begin = end


@dataclass(frozen=True)
class Items:
    """A group of items: their ids, and for each term the items that hold it and how often."""

    ids: pa.Array
    terms: dict[bytes, int]
    starts: np.ndarray
    item: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(ids: pa.Array, texts: list[str | None]) -> Items:
        terms: dict[bytes, int] = {}
        rows = []
        for number, text in enumerate(texts):
            held = Counter(term for piece in terms_of((text or "").encode()) for term in piece)
            rows += [(terms.setdefault(term, len(terms)), number, repeats) for term, repeats in held.items()]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return Items(ids, terms, np.searchsorted(table[:, 0], np.arange(len(terms) + 1)), table[:, 1], table[:, 2])


def _bags(items: Items):
    """Each document's number of terms, and those of the items that it holds with their counts."""
    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = items.terms.__contains__, items.terms.__getitem__
        for batch in slices(batches):
            sizes, bag = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                size, held = 0, Counter()
                for words in terms_of(text or b""):
                    size += len(words)
                    held.update(filter(known, words))
                sizes.append(size)
                bag.append(np.array(sorted((number(term), count) for term, count in held.items()), np.int64).ravel())
            ends = np.cumsum([0, *map(len, bag)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bag)))],
                ["doc_id", "size", "bag"],
            )

    return bags


def _scores(items: Items, weights: np.ndarray, top: int):
    """The best classes for each item among a task's rows."""
    names = ["item", "score", "members"]
    kind = pa.list_(pa.int64())

    def best(item: np.ndarray, score: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Places of each item's ``top`` highest scores, equal ones by smallest member."""
        order = np.lexsort((least, -score, item))
        item = item[order]
        return order[np.arange(len(order)) - np.searchsorted(item, item) < top]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(items.ids)
        floor = np.ones(count, np.int64)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]] = []
        waiting = 0

        def prune() -> None:
            nonlocal waiting
            item, score, least = (np.concatenate([part[k] for part in held]) for k in range(3))
            members = pa.concat_arrays([part[3] for part in held])
            keep = best(item, score, least)
            full = np.bincount(item[keep], minlength=count) >= top
            lowest = np.full(count, np.iinfo(np.int64).max)
            np.minimum.at(lowest, item[keep], score[keep])
            floor[full] = lowest[full]
            held[:] = [(item[keep], score[keep], least[keep], members.take(pa.array(keep)))]
            waiting = 0

        for batch in batches:
            members = batch.column("members")
            ids = members.flatten().fill_null(np.iinfo(np.int64).max).to_numpy()
            least = ids[np.r_[0, np.cumsum(members.value_lengths().to_numpy())][:-1]] if batch.num_rows else ids
            bags = batch.column("bag")
            pairs = bags.flatten().to_numpy().reshape(-1, 2)
            row = np.repeat(np.arange(batch.num_rows), bags.value_lengths().to_numpy() // 2)
            term, tf = pairs[:, 0], pairs[:, 1]
            part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * batch.column("m").to_numpy()[row]))
            width = items.starts[term + 1] - items.starts[term]
            # Cut where a chunk has enough hits, or enough rows, but never within a row.
            work = np.bincount(row, width, batch.num_rows) + count
            chunk = (np.cumsum(work) // CELLS).astype(np.int64)
            for begin, end in zip(*_runs(chunk), strict=True):
                low, high = np.searchsorted(row, [begin, end])
                reps = width[low:high]
                at = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps) + np.repeat(items.starts[term[low:high]], reps)
                cell = np.repeat(row[low:high] - begin, reps) * count + items.item[at]
                total = np.zeros((end - begin) * count, np.int64)
                np.add.at(total, cell, np.repeat(part[low:high], reps) * items.repeats[at])
                found, item = np.nonzero(total.reshape(-1, count) >= floor)
                if len(found):
                    held.append((item, total.reshape(-1, count)[found, item], least[begin + found], members.take(pa.array(begin + found))))
                    waiting += len(found)
                if waiting > HELD:
                    prune()
        if held:
            prune()
            item, score, _, members = held[0]
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), members.cast(kind)], names)

    return scored


def _runs(key: np.ndarray) -> tuple[list[int], list[int]]:
    """Where each run of equal values begins and ends."""
    if not len(key):
        return [], []
    turns = np.flatnonzero(key[1:] != key[:-1]) + 1
    return [0, *turns.tolist()], [*turns.tolist(), len(key)]


def term_weight(docs: int, docs_with: int) -> int:
    """What one hit of a term is worth, higher for rare terms."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * docs_with + 1)))


def _search(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``rank, doc_id, score``."""
    bags = materialise(docs.select("doc_id", "text").mapInArrow(_bags(items), "doc_id long, size long, bag array<long>"), "bags")
    total = bags.where("size > 0").agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("size"), F.lit(1)).alias("terms")).first()
    terms = F.explode(F.expr("transform(sequence(0, size(bag) - 1, 2), at -> bag[at])"))
    held = bags.where("size(bag) > 0")
    # One row for each term of the items.
    docs_with = np.zeros(len(items.terms), np.int64)
    counted = held.select(terms.alias("term")).groupBy("term").count().toArrow()
    docs_with[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([term_weight(total["docs"], with_term) for with_term in docs_with.tolist()], np.int64)

    # Decimal, as the product may exceed a long.
    m = F.expr(f"CAST(75 + (CAST(25 * size AS DECIMAL(20, 0)) * {total['docs']}BD) DIV {total['terms']}BD AS LONG)")
    classes = held.select("doc_id", "bag", m.alias("m")).withColumn("class", F.xxhash64("bag", "m"))
    # The hash comes first, so that bags are compared only where it is equal.
    alike = ["class", "m", "bag"]
    in_class = Window.partitionBy(*alike).orderBy(F.col("doc_id").asc_nulls_last())
    members = classes.withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= top)
    scored = (
        members.groupBy(*alike)
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "doc_id"))), lambda member: member["doc_id"]).alias("members"))
        .select("m", "bag", "members")
        .mapInArrow(_scores(items, weights, top), "item long, score long, members array<long>")
    )
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (
        scored.select("item", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("item", "rank", "doc_id", "score")
    )


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id`` and
    ``text``.  A document counts for each of an item's terms that it holds: more for
    rare terms and for repeated ones, less in a long document.

    Documents shrink to the items' terms and their counts.  Those with the same
    counts and the same length class are scored once, whatever else they say; a class
    then stands for its ``top`` smallest ids.  Items are searched for in groups of
    bounded size, so there may be any number of them.

    Equal scores rank by ``doc_id``, null last.  Documents that score 0 are left out,
    so items without terms give no rows.  Repeated rows count as documents, or items,
    of their own.  Null texts have no terms.  Other input columns are ignored.
    """
    sized = items.select("item_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("bytes"))
    placed = running_total(sized, [], hash_stretch(F.col("text")), [F.xxhash64("text")], "bytes")
    grouped = materialise(placed.select("item_id", "text", F.floor(F.col("before") / ITEM_BYTES).alias("part")), "items")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
    for (part,) in grouped.select("part").distinct().collect():
        table = grouped.where(F.col("part") == part).select("item_id", "text").toArrow().combine_chunks()
        group = Items.of(table["item_id"].combine_chunks(), table["text"].to_pylist())
        if group.terms:
            names = docs.sparkSession.createDataFrame(list(enumerate(group.ids.to_pylist())), f"item long, item_id {found.schema['item_id'].dataType.simpleString()}")
            found = found.unionByName(_search(docs, group, top).join(F.broadcast(names), "item").drop("item"))
    return found
