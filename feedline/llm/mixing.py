"""Mixing document sources to target weights by repeating or thinning whole documents.

A source's repetition rate is its target size over its present size.  Every
document is emitted ``floor(rate)`` times, plus one more copy with a probability
equal to the rate's fraction, drawn from a hash of the document so that reruns
agree.  Only per-source totals are gathered; documents never leave their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.words import count_words
from feedline.operators.enrich import bounded_broadcast
from feedline.session import materialize


def source_sizes(docs: DataFrame) -> DataFrame:
    """Words per source (``source``, ``source_size``); a null source is a source of its own."""
    return docs.select("source", count_words(F.col("text")).alias("size")).groupBy("source").agg(
        F.sum("size").alias("source_size"))


def cycle_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: the given weights dealt in turn to the sources in code-point order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))


def fill_targets(weighted: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt to the sources by ``weight``.

    No target exceeds ``max_repeats`` times its source's size; what a full source
    cannot take goes to the others by weight.  All sources below their limit thus
    stand at one common level of words per weight.  Sorted by the level at which
    each source is full, that level is the largest one that the budget left after
    the fuller sources reaches without filling the next.
    """
    full_at = Window.orderBy("_full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    limits = weighted.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats))).withColumn(
        "_full", F.col("_limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(
        F.sum("_limit").over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(full_at.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("_level", left / sharing)
    level = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    return levels.withColumn("_common", level).select(
        "source", "source_size", "weight",
        F.least("_limit", F.coalesce(F.col("_common") * F.col("weight"), F.col("_limit"))).alias("target"))


def plan_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often to emit the document) to ``docs``.

    Columns of these names in ``docs`` are replaced.  The draw hashes ``doc_id``
    and ``text``, so equal rows get equal copies.  A source without words has rate zero.
    """
    rates = bounded_broadcast(materialize(targets.select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left")
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0 ** -53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.withColumns({
        "source_size": F.col("_source_size"), "target": F.col("_target"), "copies": copies,
    }).drop("_source", "_source_size", "_target")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_repeats: float = 2.0,
                seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies`` planned for the given mixture.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass through.
    Empty and null texts count no words but are copied at their source's rate.
    """
    targets = fill_targets(cycle_weights(source_sizes(docs), weights), share, max_repeats)
    return plan_copies(docs, targets, seed)


def emit_copies(planned: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` says, numbered from 1 in ``copy``."""
    kept = planned.filter(F.col("copies") > 0).drop("copy")
    return kept.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
