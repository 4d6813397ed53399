"""Packing tokenized documents into as few sequences of a fixed size as possible.

Sequences are filled one after the other by minimum bin slack: the longest piece
left goes in first, and a subset-sum table over the lengths still available, kept
as the bits of one number, finds the combination that fills the rest best.

Pieces of one length are interchangeable, so only the number of pieces per length
is gathered, at most one row per possible length however large the corpus.  A
combination is used as often as its pieces allow.  The pieces themselves stay
distributed and look up their place by their rank among those of their length.
"""

from __future__ import annotations

import base64
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.operators.enrich import bounded_broadcast
from feedline.session import run_dir

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level vocabularies of this kind split a text before merging: contractions, letters, digits, others, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WRITE_ROWS = 256  # pieces handed back at a time


def tokenize(docs: DataFrame, ranks: bytes, size: int, end: int) -> DataFrame:
    """Token ids of every document and the id ``end``, cut into pieces of at most ``size``.

    ``ranks`` is a vocabulary in lines of a token in base 64 and its id.  Only a
    document's first piece may be shorter than ``size``.  ``tokens`` holds the ids as
    little-endian 32-bit numbers; ``part`` and ``nth`` number the pieces of each
    length within each task.
    """
    def cut(batches):
        import tiktoken
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        vocabulary = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        seen = np.zeros(size + 1, np.int64)
        names = ["doc_id", "piece", "start", "length", "tokens", "part", "nth"]
        for batch in batches:
            for first in range(0, len(batch), WRITE_ROWS):
                ids, rows = batch.column("doc_id").slice(first, WRITE_ROWS), []
                texts = batch.column("text").slice(first, WRITE_ROWS).to_pylist()
                for doc, text in enumerate(texts):
                    tokens = np.array([*vocabulary.encode_ordinary(text or ""), end], "<u4")
                    stops = range((len(tokens) - 1) % size + 1, len(tokens) + 1, size)
                    for piece, stop in enumerate(stops):
                        start = max(stop - size, 0)
                        rows.append((doc, piece, start, stop - start, tokens[start:stop].tobytes(), int(seen[stop - start])))
                        seen[stop - start] += 1
                doc, piece, start, length, tokens, nth = zip(*rows)
                part = pa.repeat(batch.column("part")[first], len(rows))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(tokens, pa.binary()), part, pa.array(nth, pa.int64())], names)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.spark_partition_id().alias("part"))
    return rows.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                           "length long, tokens binary, part int, nth long")


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """Available lengths that together fill ``room`` as far as possible, long ones preferred."""
    lengths = sorted((n for n, count in counts.items() if count and n <= room), reverse=True)
    within, reached = (1 << room + 1) - 1, [1]  # bit n: some combination has length n
    for length in lengths:
        sums = reached[-1]
        for _ in range(min(counts[length], room // length)):
            sums |= sums << length & within
        reached.append(sums)
    filled, taken = reached[-1].bit_length() - 1, []
    for length, without in zip(reversed(lengths), reversed(reached[:-1])):
        while not without >> filled & 1:
            taken.append(length)
            filled -= length
    return taken


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n.

    A row (length, first, each, times, sequence, offset) places the pieces with rank
    ``first`` on, ``each`` of them side by side from ``offset`` in each of ``times``
    sequences numbered from ``sequence``.  Each combination uses up one of its lengths,
    but for fewer pieces than it holds of it, so the rows are bounded by ``size`` alone.
    """
    counts, used, sequence, places = dict(counts), dict.fromkeys(counts, 0), 0, []
    for longest in sorted(counts, reverse=True):
        while counts[longest]:
            counts[longest] -= 1
            bin_lengths = [longest, *fullest(size - longest, counts)]
            counts[longest] += 1
            each = {n: bin_lengths.count(n) for n in sorted(set(bin_lengths), reverse=True)}
            times = min(counts[n] // each[n] for n in each)
            offset = 0
            for n, pieces in each.items():
                places.append((n, used[n], pieces, times, sequence, offset))
                offset += n * pieces
                used[n] += pieces * times
                counts[n] -= pieces * times
            sequence += times
    return places


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Tokenize all documents and place them in sequences of at most ``size`` tokens.

    ``vocabulary`` is the path of a rank file, read here and sent to the tasks.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``tokens`` (little-endian 32-bit ids),
    ``sequence_id`` and ``offset``.  A document is cut only if it is longer than a
    sequence.  Null and empty texts hold just the token ``end``.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    folder = run_dir(spark, "packing")
    tokenize(docs, ranks, size, end).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks_before = bounded_broadcast(counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")))
    totals = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("n")).collect()}
    places = spark.createDataFrame(
        plan_sequences(totals, size), "of_length long, first long, each long, times long, sequence long, place long")
    rank = F.col("before") + F.col("nth")
    turn = rank - F.col("first")
    return pieces.join(ranks_before, ["length", "part"]).join(
        F.broadcast(places), (F.col("length") == F.col("of_length")) & (turn >= 0) & (turn < F.col("each") * F.col("times"))).select(
        "doc_id", "piece", "start", "length", "tokens",
        (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("place") + turn % F.col("each") * F.col("length")).alias("offset"))
