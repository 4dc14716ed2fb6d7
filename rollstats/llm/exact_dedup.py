"""Exact deduplication with composable polynomial fingerprints."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import materialise
from .text import ascii_lower, slices, utf8

#: Fingerprints are polynomials in two bases, modulo this prime.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 754_974_721)
#: Bytes that are hashed or compared at once.
CHUNK = 1 << 15
#: A group of equal texts is spread out beyond this many rows, or beyond a
#: hundred-thousandth of all rows where that is more.
SPREAD_ROWS = 1000
#: Into how many parts each group is cut where rows meet its totals.
PARTS = 256


@cache
def _powers(base: int) -> np.ndarray:
    """``base ** k % PRIME`` for the places of a chunk, the last place first."""
    powers = np.empty(CHUNK, np.uint64)
    power = 1
    for place in range(CHUNK):
        powers[place] = power
        power = power * base % PRIME
    return powers[::-1].copy()


def chunk_hash(chunk: np.ndarray, base: int) -> int:
    """The polynomial of one chunk of bytes."""
    return int(np.dot(chunk.astype(np.uint64), _powers(base)[CHUNK - len(chunk):])) % PRIME


def combine(left: int, right: int, right_length: int, base: int) -> int:
    """The hash of two adjoining pieces: the left one is shifted by the right one's length."""
    return (left * pow(base, right_length, PRIME) + right) % PRIME


def fingerprint(text: bytes) -> int:
    """62 bits that depend on every byte; chunks are hashed apart and combined."""
    data = np.frombuffer(text, np.uint8)
    chunks = [data[start : start + CHUNK] for start in range(0, len(data), CHUNK)]
    packed = 0
    for base in BASES:
        value = 0
        for chunk in chunks:
            value = combine(value, chunk_hash(chunk, base), len(chunk), base)
        packed = packed << 31 | value
    return packed


def same_text(one: bytes, other: bytes) -> bool:
    """Compare chunk by chunk, up to the first difference."""
    return len(one) == len(other) and all(
        one[start : start + CHUNK] == other[start : start + CHUNK] for start in range(0, len(one), CHUNK)
    )


def _fingerprints(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([fingerprint(text.lower()) for part in slices([batch]) for text in utf8(part.column("text"))], pa.int64())


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the first of its group; rows arrive group by group.

    Keeps one text in memory.  A text that differs from the first despite an
    equal fingerprint gets a digest of its own.
    """
    group, leader, leader_digest = None, b"", ""
    last_id, seen = None, set()
    for batch in slices(batches):
        texts = utf8(batch.column("text"))
        keys = zip(*(batch.column(c).to_pylist() for c in ("print", "spread", "doc_id", "stands_in")), strict=True)
        out = []
        for text, (value, spread, doc_id, stands_in) in zip(texts, keys, strict=True):
            text = text.lower()
            if group != (value, spread):
                group, leader, leader_digest = (value, spread), text, hashlib.sha256(text).hexdigest()
                last_id, seen = None, set()
            digest = leader_digest if same_text(leader, text) else hashlib.sha256(text).hexdigest()
            if stands_in:
                continue
            if doc_id != last_id:
                last_id, seen = doc_id, set()
            out.append((doc_id, digest, digest not in seen))
            seen.add(digest)
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.bool_())],
            ["doc_id", "text_sha256", "first_of_id"],
        )


def _first_of_each(columns: list[str]):
    def first_of_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first row of each text; rows arrive group by group, as for :func:`_compare`."""
        group, leader, others = None, b"", set()
        for batch in slices(batches):
            keep = []
            keys = zip(*(batch.column(c).to_pylist() for c in ("print", "spread", "stands_in")), strict=True)
            for place, (text, (value, spread, stands_in)) in enumerate(zip(utf8(batch.column("text")), keys, strict=True)):
                text = text.lower()
                if group != (value, spread):
                    group, leader, others, new = (value, spread), text, set(), True
                elif same_text(leader, text):
                    new = False
                else:
                    digest = hashlib.sha256(text).digest()
                    new = digest not in others
                    others.add(digest)
                if new and not stands_in:
                    keep.append(place)
            kept = batch.take(pa.array(keep, pa.int64()))
            rest = kept.column("rest")
            yield pa.RecordBatch.from_arrays([kept.column("text") if c == "text" else rest.field(c) for c in columns], columns)

    return first_of_each


def _meeting(docs: DataFrame) -> DataFrame:
    """``print, spread, stands_in, doc_id, text, rest``, rows with equal fingerprints one after the other.

    ``rest`` holds the columns other than ``text``.  Rows of a very frequent text are
    spread over tasks, and the one with the largest id stands in for them in each; the
    bound on such texts keeps their list short enough to broadcast.
    """
    rows = docs.select(
        "doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"),
        F.xxhash64(ascii_lower(F.coalesce("text", F.lit("")))).alias("hash"),
    )
    limit = max(SPREAD_ROWS, docs.count() // 100_000)
    frequent = (
        rows.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("doc_id").alias("leader"))
        .where(F.col("rows") > limit)
        .select("hash", "leader", F.ceil(F.col("rows") / limit).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")
    place = lambda part, stands_in: F.struct(part.alias("spread"), F.lit(stands_in).alias("stands_in"))
    elsewhere = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != own)
    places = F.when(
        F.col("doc_id") == F.col("leader"), F.concat(F.array(place(own, False)), F.transform(elsewhere, lambda part: place(part, True)))
    ).otherwise(F.array(place(own, False)))
    return (
        rows.withColumn("print", F.arrow_udf(_fingerprints, "long")("text"))
        .join(F.broadcast(frequent), "hash", "left")
        .select("print", F.explode(places).alias("place"), "doc_id", "text", "rest")
        .select("print", "place.*", "doc_id", "text", "rest")
        .repartition("print", "spread")
        .sortWithinPartitions("print", "spread", F.desc("stands_in"), F.desc("doc_id"))
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents are equal after lower-casing A-Z, and which one stays.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Texts are fingerprinted
    where they lie.  Equal fingerprints meet in one sorted stretch of a
    partition, where each text is compared chunk by chunk with the group's
    first.

    Returns one row for each input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  The row with the largest id stays; a null id counts as
    smallest, and of rows that repeat both id and text one stays.  A null text
    equals an empty one.  Other input columns are ignored.
    """
    compared = materialise(
        _meeting(docs.select("doc_id", "text")).drop("rest")
        .mapInArrow(_compare, "doc_id long, text_sha256 string, first_of_id boolean")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")),
        "compared-texts",
    )
    # Rows meet their group's totals part by part, so that a large group is joined in many tasks.
    parts = compared.groupBy("text_sha256", "part").agg(F.max("doc_id").alias("largest"), F.count(F.lit(1)).alias("rows"))
    groups = parts.groupBy("text_sha256").agg(
        F.max("largest").alias("keep_id"), F.sum("rows").alias("group_size"), F.collect_list("part").alias("parts")
    )
    return compared.join(groups.withColumn("part", F.explode("parts")), ["text_sha256", "part"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("first_of_id") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` drops, columns unchanged.

    The rows travel with their texts, so each is shuffled once.
    """
    return _meeting(docs).mapInArrow(_first_of_each(docs.columns), docs.schema)
