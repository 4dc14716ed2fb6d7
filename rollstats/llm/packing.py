"""Pack documents into training sequences, source by source in turn."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import STRETCHES, hash_stretch, running_total
from .storage import materialise
from .text import slices

WINDOW = 2048
END_OF_TEXT = 1
#: Words whose ids a worker keeps; it starts anew when they are that many.
KEPT_WORDS = 400_000
#: An ordered table is cut into so many parts, each with shares of its own.
PARTS = 128


#: How byte_bpe_50k splits a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_STRING = "<|endoftext|>"


class WordTokenizer(dict):
    """Ids of a byte-level BPE vocabulary, word by word.

    As a dictionary it maps a word to the ids of a space and that word, as
    little-endian 16-bit numbers.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        if len(ranks) >= 1 << 16:
            raise ValueError("ids must fit 16 bits")
        self.encoding = tiktoken.Encoding(
            "words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_STRING: len(ranks)}
        )

    def encode(self, text: str) -> bytes:
        return array("H", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of a whole text.  A single space always starts a new piece with
        the word after it; only runs of white space need the whole text."""
        if re.search(r"\s\s|\s$", text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@cache
def _tokenizer(ranks_file: str) -> WordTokenizer:
    """A worker's tokenizer, kept from task to task."""
    return WordTokenizer(ranks_file)


def tokenized(docs: DataFrame, ranks_file: str, window: int = WINDOW, place: str | None = None) -> DataFrame:
    """Each document's ids and an end mark, in packets of at most ``window`` ids.

    Returns ``doc_id, source, place, doc_tokens, start, length, ids`` with 16-bit
    ids; ``place`` is the column of that name, or null.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks_file)
        end = END_OF_TEXT.to_bytes(2, "little")
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, source, number, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = tokenizer.ids(text or "") + end
                total = len(ids) // 2
                rows += [
                    (doc_id, source, number, total, start, min(window, total - start), ids[2 * start : 2 * (start + window)])
                    for start in range(0, total, window)
                ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names
            )

    names = ["doc_id", "source", "place", "doc_tokens", "start", "length", "ids"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, source string, place long, doc_tokens long, start long, length long, ids binary"
    number = (F.col(place) if place else F.lit(None)).cast("long").alias("place")
    return docs.select("doc_id", "source", number, "text").mapInArrow(encode, schema)


def serving_order(
    packets: DataFrame, weights: Mapping[str, float] | None = None, window: int = WINDOW, by_place: bool = False
) -> DataFrame:
    """``row_id, position``: the tokens that are served before each packet.

    Deficit round-robin: in each round a source is credited its share of
    ``window`` tokens, and serves packets from its queue while its credit
    lasts; what is left over is carried on.  A packet is therefore served in the
    first round whose total credit covers the source's tokens up to its end,
    which running totals give for all packets at once.  Without ``weights``,
    sources get shares as large as their tokens, and all last to the end.

    Each source's queue follows a hash of the document ids or, with
    ``by_place``, the documents' places.  Shares without ``weights`` are then
    taken anew for each of ``PARTS`` equal parts of the table, so that a source
    is served when the table has it.

    ``packets`` needs ``row_id`` (rising within a document), ``doc_id``,
    ``source`` and ``length``, and for ``by_place`` also ``place``, which numbers
    the documents from 0.
    """
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    part, stretch, order = F.lit(0), hash_stretch(F.col("doc_id")), [F.xxhash64("doc_id")]
    places = ["place"] if by_place else []
    if by_place:
        count = packets.agg(F.coalesce(F.max("place"), F.lit(0)) + 1).first()[0]
        stretch, order = F.expr(f"place * {STRETCHES} div {count}"), places
        if weights is None:
            part = F.expr(f"cast(place * {PARTS} div {count} as int)")
    queues = packets.select("row_id", "doc_id", *places, "length", queue.alias("queue"), "source", part.alias("part"))
    queued = running_total(queues, ["queue", "part"], stretch, [*order, "row_id"], "length")
    sums = dict(map(tuple, queues.groupBy("part").agg(F.sum("length")).collect()))
    sizes = [sums.get(k, 0) for k in range(PARTS)]
    total = sum(sizes)
    earlier = F.lit(0)
    if weights is None:
        of_part = lambda values: F.get(F.array(*map(F.lit, values)), F.col("part"))
        share = F.col("group_total") / of_part(sizes)
        earlier = of_part([0, *accumulate(sizes[:-1])]) / window
        rounds = total / window
    else:
        if min(weights.values()) <= 0:
            raise ValueError("weights are positive")
        given = F.element_at(F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)), F.col("source"))
        share = F.coalesce(given, F.lit(min(weights.values()))) / sum(weights.values())
        rounds = total / window / (min(weights.values()) / sum(weights.values()))
    served = queued.withColumn("round", F.ceil(earlier + (F.col("before") + F.col("length")) / (share * window)))
    stretch = F.floor(F.col("round") * (STRETCHES / (rounds + 2))).cast("long")
    return running_total(
        served.select("row_id", "queue", *places, "length", "round", F.lit(0).alias("all")),
        ["all"], stretch, ["round", "queue", *places, "row_id"], "length",
    ).select("row_id", F.col("before").alias("position"))


def pack(
    docs: DataFrame,
    ranks_file: str | None = None,
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW,
    place: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens mixed from all sources.

    ``docs`` needs ``doc_id`` (long), ``text`` and ``source``.  The ranks
    file holds a byte-level BPE vocabulary and can be opened by every executor;
    by default it is ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names, whose ids are those of ``byte_bpe_50k.json``.  Documents are served in the
    order of :func:`serving_order`, one after the other, and cut where a
    sequence is full; only the very last sequence may need padding.  Where the
    documents already lie in training order, ``place`` names the column that
    numbers them from 0; sequences then keep to that order.

    Returns one row for each piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, source``, where ``start`` counts the
    document's ids before the piece, ``offset`` those before it in the
    sequence, and ``ids_crc32`` is taken over its ids as little-endian 32-bit
    numbers.  A null text is empty and gives its end mark alone; a null source
    is a source of its own; rows that repeat an id are packed one by one.  Other
    input columns are ignored.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packets = materialise(tokenized(docs, path, window, place).withColumn("row_id", F.monotonically_increasing_id()), "token-packets")
    placed = packets.join(serving_order(packets, weights, window, place is not None), "row_id")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, source, total, start, length, ids, position in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                numbers = np.frombuffer(ids, "<u2").astype("<u4")
                first = min(length, window - position % window)
                for begin, end in ((0, first), (first, length)):
                    if begin < end:
                        sequence, offset = divmod(position + begin, window)
                        checksum = zlib.crc32(numbers[begin:end])
                        rows.append((doc_id, start + begin, end - begin, checksum, total, sequence, offset, source))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns[:7]] + [pa.array(columns[7], pa.string())], names
            )

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
    schema = ", ".join(f"{name} long" for name in names[:7]) + ", source string"
    return placed.select("doc_id", "source", "doc_tokens", "start", "length", "ids", "position").mapInArrow(cut, schema)
