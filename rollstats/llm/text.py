"""Text helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words as runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII text takes the quick way."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow text column, null as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are unpacked at once.

    Each has at most ``rows`` rows, and its column ``text`` at most ``size`` bytes
    unless it is a single row.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            fitting = int(np.searchsorted(ends, before + size, side="right"))
            stop = min(max(fitting, start + 1), start + rows)
            yield batch.slice(start, stop - start)
            start = stop
