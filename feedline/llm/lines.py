"""Removal of repeated runs of lines by winnowing.

From every line, a window takes in the next lines until it holds ``min_words``
words.  The smallest line hash in a window is its fingerprint: a repeated run of
that many words contains a whole window, so both places select the same line.
Windows whose fingerprint also occurs elsewhere are compared by content, and
matches grow both ways, by windows that end at a line as well as by those that
start at it.  Together they cover exactly the lines of all repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.words import count_words
from feedline.operators.enrich import bounded_broadcast
from feedline.session import materialize

PLACE = ["_doc", "_text", "first"]
BLANKS = " \t\n\x0b\x0c\r"


def line_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window of at least ``min_words`` words, forwards and backwards from each line.

    Lines are numbered from 0; lines without words take no part but may lie inside a window.
    """
    lines = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"),
                        F.posexplode(F.split("text", "\n")).alias("line", "words")).select(
        "_doc", "_text", "line", F.xxhash64(F.btrim("words", F.lit(BLANKS))).alias("hash"), count_words(F.col("words")).alias("words"))
    rows = lines.filter("words > 0").repartition("_doc", "_text").dropDuplicates(["_doc", "_text", "line"])
    document = Window.partitionBy("_doc", "_text")
    placed = rows.withColumn("end", F.sum("words").over(document.orderBy("line"))).withColumn(
        "start", F.col("end") - F.col("words"))

    def window(frame):
        return F.struct(F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
                        (F.max("end").over(frame) - F.min("start").over(frame)).alias("size"),
                        F.min(F.struct("hash", "line")).over(frame).alias("least"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"))

    ahead = window(document.orderBy("start").rangeBetween(0, min_words - 1))
    behind = window(document.orderBy("end").rangeBetween(1 - min_words, 0))
    both = placed.select("_doc", "_text", "words", ahead.alias("ahead"), behind.alias("behind"))
    # A line that fills a window alone gives the same one both ways.
    chosen = F.when(F.col("words") >= min_words, F.array("ahead")).otherwise(F.array("ahead", "behind"))
    return both.select("_doc", "_text", F.inline(chosen)).filter(F.col("size") >= min_words).select(
        "_doc", "_text", "first", "last", F.col("least.hash").alias("fingerprint"),
        F.col("least.line").alias("line"), "content")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Line ranges (``_doc``, ``_text``, ``first``, ``last``) that also start at an earlier place.

    Places are ordered by document id, then by line.
    """
    windows = materialize(line_windows(docs, min_words))
    at = F.struct("_doc", "_text", "line")
    shared = windows.groupBy("fingerprint").agg(F.min(at).alias("low"), F.max(at).alias("high")).filter(
        "low < high").select("fingerprint")
    met = windows.join(bounded_broadcast(materialize(shared)), "fingerprint")
    origins = met.groupBy("fingerprint", "content").agg(
        F.min(F.struct(*PLACE)).alias("origin"), F.max(F.struct(*PLACE)).alias("latest")).filter(
        "origin < latest").drop("latest")
    return met.join(bounded_broadcast(materialize(origins)), ["fingerprint", "content"]).filter(
        F.struct(*PLACE) > F.col("origin")).select(*PLACE, "last")


def separate_runs(runs: DataFrame) -> DataFrame:
    """The same lines as ``runs``, in ranges that do not overlap within a document."""
    above = Window.partitionBy("_doc", "_text").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("_doc", "_text").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    marked = runs.withColumn("_fresh", F.coalesce(F.col("first") > F.max("last").over(above), F.lit(True)).cast("int"))
    return marked.withColumn("_range", F.sum("_fresh").over(so_far)).groupBy("_doc", "_text", "_range").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete from ``text`` every line in a run of lines that repeats an earlier one.

    A run counts if it holds at least ``min_words`` words and the same lines,
    but for white space at their ends, follow each other at an earlier place: in a
    document with a smaller ``doc_id`` or further up in the same one.  The first
    occurrence stays.  All rows stay, a wholly repeated text becomes empty, and
    null texts stay null.  Rows equal in ``doc_id`` and ``text`` count as one
    document.  ``n_chars``, if there, is brought up to date, and ``removed_lines``
    tells how many lines went; an input column of that name is replaced.
    """
    runs = separate_runs(repeated_runs(docs, min_words)).groupBy("_doc", "_text").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_runs"))
    joined = docs.withColumn("_hash", F.xxhash64("text")).join(
        runs, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_text")), "left")
    split = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split("text", "\n")))
    # What stays lies between the end of one run and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform("_runs", lambda run: run["last"] + 1))
    ends = F.concat("_runs.first", F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("_lines", start + 1, end - start)))
    changed = split.withColumn("_kept", kept)
    result = changed.withColumns({
        "removed_lines": F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_lines") - F.size("_kept")),
        "text": F.coalesce(F.array_join("_kept", "\n"), "text")})
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(F.col("_kept").isNotNull(), F.char_length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return result.drop("_hash", "_doc", "_text", "_runs", "_lines", "_kept")
