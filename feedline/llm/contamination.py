"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a mask over consecutive words that ignores some positions.  Hashing
the words a mask keeps lets a document meet a benchmark text even where single
words were substituted.  With the two masks here, any stretch of 13 aligned
words with at most two substitutions shares a seed.  Around each hit, the
document's words are laid beside the benchmark text and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.operators.enrich import bounded_broadcast
from feedline.session import materialize

MASKS = ("11101011", "110100111")


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation does not count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def with_seeds(texts: DataFrame, words: str) -> DataFrame:
    """One row per mask and place (from 0) in each text, with the hash of the words the mask keeps.

    The array ``words`` is replaced by ``mask``, ``place`` and ``seed``.
    """
    rest = [c for c in texts.columns if c != words]
    span = max(map(len, MASKS))
    hashed = texts.select(*rest, F.transform(words, lambda word: F.xxhash64(word)).alias("_hash"))
    # Laid beside copies of itself that start later, the text shows each place with the words after it.
    places = hashed.select(*rest, F.posexplode(F.arrays_zip(*[
        F.slice("_hash", i + 1, F.size("_hash")).alias(f"w{i}") for i in range(span)])).alias("place", "_near"))
    seeds = [F.struct(F.lit(n).alias("mask"), F.when(F.col(f"_near.w{len(mask) - 1}").isNotNull(), F.xxhash64(
        *[F.col(f"_near.w{i}") for i, use in enumerate(mask) if use == "1"])).alias("seed")) for n, mask in enumerate(MASKS)]
    return places.select(*rest, "place", F.inline(F.array(*seeds))).filter("seed is not null")


def _agreement(words: Column, item: Column, position: Column, stretch: int, allowed: int) -> Column:
    """Equal words where ``item`` is laid beside ``words`` from ``position`` on; null unless they agree well enough.

    They do if some ``stretch`` aligned words (or all, if the item is shorter) differ in at most ``allowed``.
    """
    before = F.greatest(-position, F.lit(0))
    part = F.slice(words, F.greatest(position, F.lit(0)) + 1, F.size(item) - before)
    same = F.zip_with(part, F.slice(item, before + 1, F.size(part)), lambda a, b: (a == b).cast("int"))

    def judged(same: Column) -> Column:
        width = F.least(F.size(same), F.size(item), F.lit(stretch))
        best = F.array_max(F.transform(F.sequence(F.lit(1), F.size(same) - width + 1), lambda i: F.aggregate(
            F.slice(same, i, width), F.lit(0), lambda total, x: total + x)))
        return F.when((width == F.least(F.size(item), F.lit(stretch))) & (best >= width - allowed), F.aggregate(
            same, F.lit(0), lambda total, x: total + x))

    # Passed through an array of one, the comparison is made once.
    return F.transform(F.array(same), judged)[0]


def find_contamination(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, allowed: int = 2) -> DataFrame:
    """Documents that hold a passage of a benchmark text: ``doc_id``, ``item_id``, ``matched``, ``position``.

    A passage is ``stretch`` words in a row, or the whole text if it is shorter,
    of which at most ``allowed`` are substituted.  In texts shorter than ``stretch`` a
    substitution can hide all seeds; exact copies of them are always found.  ``matched`` counts the equal words
    where the whole benchmark text is laid beside the document, at the best place (the first of equal ones),
    and ``position`` is the document word (from 0) at which that text would start.
    Benchmark texts that are equal word for word are reported under their smallest
    ``item_id``; those shorter than a mask (8 words) cannot be told from chance and
    match nothing.  Null and empty texts match nothing.
    """
    items = materialize(benchmark.select("item_id", plain_words(F.col("text")).alias("_item")).filter(
        F.size("_item") >= min(map(len, MASKS))).groupBy("_item").agg(F.min("item_id").alias("item_id")))
    wanted = with_seeds(items, "_item").withColumnRenamed("place", "item_place")
    probes = docs.select("doc_id", plain_words(F.col("text")).alias("_words"))
    hits = with_seeds(probes, "_words").join(bounded_broadcast(wanted), ["mask", "seed"]).select(
        F.col("doc_id").alias("_doc"), "item_id", (F.col("place") - F.col("item_place")).alias("position")).distinct()
    # Only documents with a hit are read again, to lay the benchmark text beside them.  All places of a text
    # in a document go together, so that a document that repeats itself is split into words once.
    places = materialize(hits.groupBy("_doc", "item_id").agg(F.collect_set("position").alias("positions")))
    beside = docs.select("doc_id", "text").join(
        bounded_broadcast(places), F.col("doc_id").eqNullSafe(F.col("_doc"))).join(bounded_broadcast(items), "item_id").select(
        "doc_id", "item_id", "_item", "positions", plain_words(F.col("text")).alias("_words"))
    # As the only element of an array, the words are made once, not again for every position.
    best = F.transform(F.array("_words"), lambda words: F.array_max(F.transform("positions", lambda at: F.struct(
        _agreement(words, F.col("_item"), at, stretch, allowed).alias("matched"), (-at).alias("before")))))[0]
    found = beside.select("doc_id", "item_id", best.alias("best")).filter("best.matched is not null")
    return found.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).select(
        "doc_id", "item_id", F.col("best.matched").alias("matched"), (-F.col("best.before")).alias("position"))
