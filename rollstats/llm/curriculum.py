"""Mix sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .running import hash_stretch, running_total
from .storage import materialise
from .text import SPACED_WORD

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: How the weights change: ``weight * (1 + ramp * (2 * time - 1))`` for time
#: from 0 to 1.  A source with a positive ramp is used more towards the end.
RAMPS = (-0.5, 0.5, 0.0)


def _cycle(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``source_key, source_size, target, ramp`` for each source.

    Together the sources give ``share`` times all words, by weight, but none
    more than ``repeats`` times its own.  Shares beyond that go to the others by
    weight: all of them rise to one level of words per unit of weight.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy("source_key"))).select(
        "source_key", "source_size",
        _cycle(weights, F.col("rank")).alias("weight"),
        _cycle(ramps, F.col("rank")).alias("ramp"),
        (F.col("source_size") * repeats).alias("most"),
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    wanted = share * F.sum("source_size").over(everything)
    levels = ranked.withColumn("level", (wanted - full) / left)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source_key", "source_size", target.alias("target"), "ramp")


def plan_curriculum(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """How often, how much and when each document is used in training.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A document's size is
    its number of words, runs of anything but ASCII white space.  Each source's
    documents lie in the order of a hash of their ids, one after the other and
    over again; the source's target cuts that line off, so the last copy may be
    used in part.  A source's weight over time adds up to the words it has given
    by then; solving that for the words before a copy gives the copy's position
    between 0 and 1.

    Returns ``doc_id, text_hash, size, source_size, target, taken`` and
    ``copies`` (position, words), sorted by the first position, unused documents
    last.  Each input row gives one output row.  A null source is a source of
    its own, after all others; null and empty texts have size 0 and are never
    used.  Other input columns are ignored.
    """
    if min(weights) <= 0 or max(map(abs, ramps)) > 1 or repeats < 1:
        raise ValueError("weights are positive, ramps lie between -1 and 1, and repeats is 1 at least")
    # The first letter sorts a null source after all others.
    source_key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    sizes = materialise(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            source_key.alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "word-counts",
    )
    placed = running_total(
        sizes, ["source_key"], hash_stretch(F.col("doc_id")), [F.xxhash64("doc_id"), "doc_id", "text_hash"], "size"
    ).join(source_targets(sizes, weights, ramps, share, repeats), "source_key")

    def words(copy: Column) -> Column:
        """Words of this copy that lie before the source's target."""
        left = F.round("target").cast("long") - copy * F.col("source_size") - F.col("before")
        return F.greatest(F.least(left, F.col("size")), F.lit(0))

    def position(copy: Column) -> Column:
        """When the source has given the words before this copy."""
        given = (copy * F.col("source_size") + F.col("before")) / F.col("target")
        start = 1 - F.col("ramp")
        rising = (F.sqrt(start * start + 4 * F.col("ramp") * given) - start) / (2 * F.col("ramp"))
        return F.when(F.col("ramp") == 0, given).otherwise(rising)

    copies = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(repeats - 1)),
            lambda copy: F.struct(position(copy).alias("position"), words(copy).alias("words")),
        ),
        lambda copy: copy["words"] > 0,
    )
    return (
        placed.withColumn("copies", copies)
        .select(
            "doc_id", "text_hash", "size", "source_size", "target",
            F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"]).alias("taken"),
            "copies",
        )
        .orderBy(F.get("copies", F.lit(0))["position"].asc_nulls_last(), F.xxhash64("doc_id"))
    )


def apply_curriculum(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as :func:`plan_curriculum` uses them, sorted by position, columns unchanged.

    A document used twice gives two rows, an unused one none; a copy used in
    part keeps its first words.  Rows equal in id and text follow one plan.
    """
    plan = (
        plan_curriculum(docs, **options)
        .where("taken > 0")
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "size", "copies")
        .dropDuplicates(["_id", "_hash"])
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"))
    used = rows.join(plan, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))).select(
        "row", "size", F.explode("copies").alias("copy")
    )
    spaced = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + SPACED_WORD), F.lit(0))
    start = F.array_join(F.slice(spaced, F.lit(1), F.col("copy.words").cast("int")), "")
    text = F.when(F.col("copy.words") < F.col("size"), start).otherwise(F.col("row.text"))
    return used.orderBy("copy.position", F.xxhash64("row.doc_id")).select(F.col("row").withField("text", text).alias("row")).select("row.*")
