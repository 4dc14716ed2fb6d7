"""Judge URLs by rules and lists, with a blocked Bloom filter before an exact join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries for each block of the Bloom filter, which has 64 bytes.
BLOCK_ENTRIES = 32
#: The filter has at most this many blocks, 32 MB.  Lists of over 17 million entries
#: let more false hits through, which the join removes.
MOST_BLOCKS = 1 << 19
#: Bits that each entry sets in its block.  The lowest 19 bits of its hash name
#: the block, and the next five times 9 bits name these.
BITS = 5
#: How many pages meet an entry in one task.
PART_PAGES = 1_000_000


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter over ``entry``, built by Spark: 8 words of 64 bits for each block."""
    size = min(MOST_BLOCKS, 1 << (entries.count() // BLOCK_ENTRIES).bit_length())
    key = entries.select(F.xxhash64("entry").alias("hash"))
    bits = F.array(*(F.shiftrightunsigned("hash", 19 + 9 * k).bitwiseAND(511) for k in range(BITS)))
    set_bits = key.select(F.col("hash").bitwiseAND(size - 1).alias("block"), F.explode(bits).alias("bit"))
    rows = (
        set_bits.groupBy("block", F.floor(F.col("bit") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros((size, 8), np.int64)
    blocks[rows["block"].to_numpy(), rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return blocks.view(np.uint64)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Allow or block each page's URL.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``entry`` and
    ``verdict``, and ``listed`` has ``entry`` for what is blocked unless a rule
    says otherwise.  An entry is a canonical URL without its scheme, such as
    ``example.org/es/``: it covers its host and all subdomains where the path
    starts with its own.  The longest entry wins, and any rule wins over the
    list.

    Each page has a few canonical forms that an entry could have, one for each
    parent domain and length of path.  A Bloom filter of bounded size, which goes
    to every task, drops nearly all that are not listed; the rest meet the
    entries in an exact join, so that no false hit stays and lists may be of any
    length.  Pages under one entry, such as a whole top-level domain, are cut into
    parts of bounded size for that join.

    Returns ``page_id, host, path, rule, verdict``; ``rule`` is null where only
    the list or nothing decides.  Each input row gives one output row.  A URL
    that is null or has no ``://`` has an empty host and path and is allowed.
    Other input columns are ignored.
    """
    entries = (
        rules.select("entry", F.col("verdict"), F.lit(True).alias("is_rule"))
        .union(listed.select("entry", F.lit("block"), F.lit(False)))
        .where("instr(entry, '/') > 1")
        .groupBy("entry")
        .agg(F.max(F.struct("is_rule", "verdict")).alias("found"))
        .select("entry", "found.*")
    )
    lengths = sorted(row[0] for row in entries.select(F.expr("length(entry) - instr(entry, '/') + 1")).distinct().collect())
    blocks = bloom_filter(entries)

    def possible(forms: pa.Array, hashes: pa.Array) -> pa.Array:
        """The forms of each page that may be listed."""
        number = hashes.flatten().to_numpy().view(np.uint64)
        block = blocks[number & np.uint64(len(blocks) - 1)]
        bit = (number[:, None] >> (19 + 9 * np.arange(BITS)).astype(np.uint64) & np.uint64(511)).astype(np.int64)
        word = np.take_along_axis(block, bit // 64, axis=1)
        hit = ((word >> (bit % 64).astype(np.uint64)) & np.uint64(1)).all(axis=1)
        ends = np.cumsum(forms.value_lengths().to_numpy())
        passed = np.r_[0, np.cumsum(hit)][np.r_[0, ends]].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(passed), forms.flatten().filter(pa.array(hit)))

    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    rest = F.substring_index(F.substring_index(F.coalesce(rest, F.lit("")), "#", 1), "?", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    urls = pages.select(F.monotonically_increasing_id().alias("row_id"), "page_id", rest.alias("rest")).select(
        "row_id",
        "page_id",
        F.translate(F.substring_index("rest", "/", 1), upper, upper.lower()).alias("host"),
        F.expr("substring(rest, length(substring_index(rest, '/', 1)) + 1)").alias("path"),
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    starts = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    forms = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    hashed = urls.withColumn("forms", forms).withColumn("hashes", F.transform("forms", lambda form: F.xxhash64(form)))
    listed_forms = F.arrow_udf(possible, "array<string>")("forms", "hashes")
    found = hashed.select("row_id", "page_id", "host", "path", F.explode_outer(listed_forms).alias("entry"))
    parts = pages.count() // PART_PAGES + 1
    in_parts = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (
        # Pages without a possible hit get a key of their own, lest they all meet in one task.
        found.withColumn("entry", F.coalesce("entry", F.col("row_id").cast("string")))
        .withColumn("part", F.pmod(F.xxhash64("row_id"), F.lit(parts)).cast("int"))
        .join(in_parts, ["entry", "part"], "left")
        .groupBy("row_id", "page_id", "host", "path")
        .agg(F.max(F.when(F.col("verdict").isNotNull(), F.struct("is_rule", F.length("entry"), "entry", "verdict"))).alias("best"))
        .select(
            "page_id", "host", "path",
            F.when(F.col("best.is_rule"), F.col("best.entry")).alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        )
    )
