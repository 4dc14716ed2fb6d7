"""Find licence wording in documents by diagonal voting over word pairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import ascii_lower

#: What lies between words after lower-casing A-Z: all of ASCII but 0-9 and a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening wording of common licences, found even when a few words differ.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: A template counts as found when this share of its word pairs is there.
COVERAGE = 0.7
#: Diagonals this far apart belong to one passage with words put in or left out.
DRIFT = 3


def _template_pairs(spark, phrases: Mapping[str, str], templates: Mapping[str, str]) -> DataFrame:
    """One row per word pair of each template, with its position."""
    rows = []
    for exact, wordings in ((True, phrases), (False, templates)):
        for wording, label in wordings.items():
            words = wording.split()
            if not 2 <= len(words) <= 64:
                raise ValueError(f"a template has 2 to 64 words: {wording!r}")
            rows += [
                (wording, label, exact, len(words) - 1, at, 1 << at, f"{words[at]} {words[at + 1]}")
                for at in range(len(words) - 1)
            ]
    schema = "template string, label string, exact boolean, pairs int, template_at int, bit long, template_pair string"
    return spark.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("template_pair"))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
) -> DataFrame:
    """Each document's licence phrases and licence labels.

    ``docs`` needs ``doc_id`` and ``text``.  Every rolling word pair of every
    text is hashed and joined to the positions of the same pair in the
    templates; a hit votes for the diagonal ``text position - template
    position``.  Each diagonal is merged with its neighbours, and kept when their
    votes cover enough distinct pairs of the template.  These all lie within
    about the template's length, whatever votes there are further off.  An exact
    phrase needs every pair on a single diagonal.  Pairs are compared as words too, so that equal hashes
    alone prove nothing.

    The template table is as small as its parameters and is broadcast; only
    votes and one row per document are shuffled.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score`` and ``spans`` (label, first and last word, share found).
    ``n_base`` counts every place of an exact phrase, ``first_word`` and
    ``last_word`` are the smallest and largest start of one.  Each input row
    gives one output row, also if ids repeat or are null; a null or empty text
    has no words.  Other input columns are ignored.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), BETWEEN), "").alias("words"),
    )
    later = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    paired = words.select(
        "row_id",
        "doc_id",
        F.size("words").alias("n_words"),
        F.zip_with("words", later, lambda one, other: F.concat_ws(" ", one, other)).alias("pairs_of_words"),
    )
    pairs = paired.select(
        "row_id", "doc_id", "n_words", F.posexplode_outer("pairs_of_words").alias("word_at", "pair")
    ).withColumn("text_hash", F.xxhash64("pair"))
    table = F.broadcast(_template_pairs(docs.sparkSession, phrases, templates))
    hits = pairs.join(
        table, (F.col("text_hash") == F.col("pair_hash")) & (F.col("pair") == F.col("template_pair")), "left"
    ).where(F.col("template").isNotNull() | (F.coalesce("word_at", F.lit(0)) == 0))

    # One row for each diagonal with votes, and one for each document's start.
    diagonals = hits.groupBy(
        "row_id", "doc_id", "n_words", "template", "label", "exact", "pairs",
        (F.col("word_at") - F.col("template_at")).alias("diagonal"),
    ).agg(
        F.bit_or("bit").alias("found"),
        F.min("word_at").alias("from_word"),
        F.max("word_at").alias("to_word"),
    )
    in_order = Window.partitionBy("row_id", "template", "exact").orderBy("diagonal")
    near = in_order.rangeBetween(-DRIFT, DRIFT)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    with_near = lambda total, column: F.when(F.col("exact"), F.col(column)).otherwise(total(column).over(near))
    kept = F.coalesce(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE), F.lit(False))
    passages = (
        diagonals.select(
            "row_id", "doc_id", "n_words", "template", "label", "exact", "diagonal",
            with_near(F.min, "from_word").alias("from_word"),
            (with_near(F.max, "to_word") + 1).alias("to_word"),
            (F.bit_count(with_near(F.bit_or, "found")) / F.col("pairs")).alias("share"),
        )
        # Diagonals next to one that is kept already belong to the same passage.
        .withColumn("last_kept", F.last(F.when(kept, F.col("diagonal")), ignorenulls=True).over(earlier))
        .withColumn("opens", F.col("exact") | F.coalesce(F.col("diagonal") - F.col("last_kept") > DRIFT, F.lit(True)))
    )
    place = F.when(kept & F.col("exact"), F.col("from_word"))
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    return (
        passages.groupBy("row_id", "doc_id", "n_words")
        .agg(
            F.count(place).alias("n_base"),
            F.min(place).cast("long").alias("first_word"),
            F.max(place).cast("long").alias("last_word"),
            joined(F.when(kept & F.col("exact"), F.col("label"))).alias("base_labels"),
            joined(F.when(kept, F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(kept, F.col("share"))), F.lit(0.0)).alias("score"),
            F.sort_array(
                F.collect_list(F.when(kept & F.col("opens"), F.struct("from_word", "to_word", "label", "share")))
            ).alias("spans"),
        )
        .select(
            "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
            "base_labels", "labels", "score", "spans",
        )
    )
