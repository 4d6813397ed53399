"""Periodic runs against a search that tries every start, end and period."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import periodic


def _all_runs(words, repeats=4, least=6):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            block = words[start:start + length]
            smaller = any(block[p:] == block[:-p] for p in range(1, period))
            if end > start and length >= max(least, repeats * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("repeats,least", [(4, 6), (2, 2), (3, 20)])
def test_runs_agree_with_a_full_search(repeats, least):
    rng = random.Random(repeats)
    some = 0
    for _ in range(120):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            words += [rng.randrange(4) for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 7)
        want = _all_runs(words, repeats, least)
        some += len(want)
        assert periodic.find_runs(np.array(words, np.int64), repeats, least) == want
    assert some > 50


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(1, "start " + "a b c " * 5 + "end"), (1, "start " + "a b c " * 5 + "end"), (2, None), (3, " \n"), (4, "x " * 5),
            (5, "x\t" * 6), (None, "y y y y y y z"), (6, "w " * 700_000), (7, "é f " * 9 + "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).coalesce(1)
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()]
    first = (1, [(1, 15, 3)], "start a b c end")
    assert got == [first, first, (2, [], ""), (3, [], ""), (4, [], "x x x x x"), (5, [(0, 6, 1)], "x"), (None, [(0, 6, 1)], "y z"),
                   (6, [(0, 700_000, 1)], "w"), (7, [(0, 9, 1)], "é f g")]
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_a_long_text_may_be_the_last(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "w " * periodic.GROUP_WORDS)], "doc_id long, text string").coalesce(1)
    assert [(r.doc_id, len(r.runs), r.collapsed) for r in periodic.collapse_runs(docs).collect()] == [(1, 0, "a b"), (2, 1, "w")]


def test_the_longest_run_has_most_periods(spark):
    runs = [(0, 9, 2), (3, 18, 4), (5, 27, 6), (9, 8, 2)]
    rows = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start: long, length: long, period: long>>")
    assert [r[0] and tuple(r[0]) for r in rows.select(periodic.longest_run(F.col("runs"))).collect()] == [(0, 9, 2), None]
