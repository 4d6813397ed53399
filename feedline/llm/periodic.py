"""Periodic runs in texts: stretches of words that repeat with one period, again and again.

A run and its copy shifted by the period overlap, and for periods from some
length on the overlap has a guaranteed least size k.  So all k-grams of words are
indexed, and each gram's next occurrence in the same document proposes a lag.
A gram is no shorter than the lags it stands for, so within a run the next
occurrence is exactly one period away.  Each proposal is extended both ways
along its diagonal (words one lag apart), unless the table of the furthest word
covered per lag shows that an earlier extension went past it.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.words import WORD

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile(WORD)
GROUP_WORDS = 500_000  # documents are searched together up to so many words; a longer one alone


def least_overlap(lag: int, repeats: int, least: int) -> int:
    """Words that a run and its copy shifted by the period share at least, for every period from ``lag`` on."""
    return min(max(least, repeats * p) - p for p in range(lag, max(lag, -(-least // repeats)) + 1))


def longer_grams(names: np.ndarray, step: int) -> np.ndarray:
    """Numbers that tell grams apart which are ``step`` words longer than those that ``names`` tells apart.

    By position; -1 where a gram occurs once only or would pass the end.
    """
    at = np.flatnonzero(names[:len(names) - step] >= 0)
    at = at[names[at + step] >= 0]
    _, number, count = np.unique(names[at] * len(names) + names[at + step], return_inverse=True, return_counts=True)
    longer = np.full(len(names), -1)
    repeated = count[number] > 1
    longer[at[repeated]] = number[repeated]
    return longer


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays."""
    done, step, end = 0, 64, min(len(a), len(b))
    while done < end:
        differ = np.flatnonzero(a[done:min(done + step, end)] != b[done:min(done + step, end)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return end


def find_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers as (start, length, smallest period), by start, then period.

    A run cannot be extended without breaking its period, and has ``least`` words
    and ``repeats`` (two or more) periods at least.
    """
    _, names = np.unique(words, return_inverse=True)
    names, length, lag = names.astype(np.int64), 1, 1
    seeds = []
    while (names >= 0).any() and repeats * lag <= len(words):
        size = least_overlap(lag, repeats, least)
        while 2 * length <= size:
            names, length = longer_grams(names, length), 2 * length
        grams = longer_grams(names, size - length) if size > length else names
        at = np.flatnonzero(grams >= 0)
        at = at[np.argsort(grams[at], kind="stable")]
        apart = np.where(grams[at[1:]] == grams[at[:-1]], np.diff(at), 0)
        found = (apart >= lag) & (apart <= size)
        seeds.append(np.stack([apart[found], at[:-1][found]]))
        lag = size + 1
    covered: dict[int, int] = {}
    runs = []
    lags, places = np.concatenate(seeds, axis=1) if seeds else np.empty((2, 0), np.int64)
    order = np.lexsort((places, lags))
    for lag, place in zip(lags[order].tolist(), places[order].tolist()):
        if place < covered.get(lag, 0):
            continue
        covered[lag] = place + matching(words[place:], words[place + lag:])
        start = place - matching(words[:place][::-1], words[:place + lag][::-1])
        if covered[lag] + lag - start >= max(least, repeats * lag):
            runs.append((start, covered[lag] + lag - start, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed`` (the words left, joined by one space) for every row of
    ``docs``.  A null or empty text has no runs and an empty ``collapsed``.
    """
    def search(ids: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
        sizes = np.array([len(words) for words in texts])
        ends = np.cumsum(sizes)
        known = pa.array([word for words in texts for word in words], pa.string()).dictionary_encode()
        # The same word gets another number in each document, so no run passes from one to the next.
        numbers = known.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)) * len(known.dictionary), sizes)
        found: list[list[dict]] = [[] for _ in texts]
        keep = np.ones(len(numbers), bool)
        for start, length, period in find_runs(numbers, repeats, least):
            doc = int(np.searchsorted(ends, start, side="right"))
            found[doc].append({"start": start - int(ends[doc] - sizes[doc]), "length": length, "period": period})
            keep[start + period:start + length] = False
        left = [" ".join(words) if not runs else " ".join(w for w, kept in zip(words, keep[end - len(words):end]) if kept)
                for words, runs, end in zip(texts, found, ends.tolist())]
        return pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(pa.struct(
            [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), pa.array(left, pa.string())],
            ["doc_id", "runs", "collapsed"])

    def collapse(batches):
        for batch in batches:
            ids, texts, first, size = batch.column("doc_id"), [], 0, 0
            for text in batch.column("text"):
                texts.append(WORDS.findall(text.as_py() or ""))
                size += len(texts[-1])
                if size >= GROUP_WORDS:
                    yield search(ids.slice(first, len(texts)), texts)
                    first, size, texts = first + len(texts), 0, []
            if texts:
                yield search(ids.slice(first, len(texts)), texts)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_run(runs: F.Column) -> F.Column:
    """The run with most periods, exactly compared; of equals the first by start, then period.  Null if there is none."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
