"""Text quality by ordinal regression on graded ratings.

A cumulative-link model gives each text one score, a sum of weights that all
grades share over hashed words, and places ordered thresholds on it: the chance
of a grade above k is the logistic function of the score less the k-th threshold.
"""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS = 1 << 18
CACHED = 1 << 20  # words whose slots a worker remembers


def word_slots(text: str | None, known: dict[str, tuple[int, ...]]) -> np.ndarray:
    """Hashed features of a whole text: its distinct words, what surrounds them, and how often words repeat.

    A word counts without case and outer punctuation; the punctuation and the
    kind of capitals it came with are features too.
    """
    words = (text or "").split()
    slots: set[int] = set()
    distinct = set(words)
    if len(known) > CACHED:
        known.clear()
    for word in distinct:
        found = known.get(word)
        if found is None:
            core = word.strip("".join(c for c in set(word) if not c.isalnum()))
            before, _, after = word.partition(core) if core else (word, "", "")
            case = "upper" if core.isupper() and len(core) > 1 else "mixed"
            found = known[word] = tuple(zlib.crc32(f"{kind}:{value}".encode("utf-8", "replace")) % SLOTS for kind, value in (
                ("word", core.lower()), ("around", f"{before} {after}"), ("case", case)))
        slots.update(found)
    variety = int(8 * len(distinct) / len(words)) if words else -1
    slots.add(zlib.crc32(f"variety:{variety}:{min(len(words), 4096).bit_length()}".encode()) % SLOTS)
    return np.fromiter(slots, np.int32, len(slots))


@dataclass
class GradeModel:
    """Grades in ascending order, a weight per slot, and a threshold below each grade but the first."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts) -> np.ndarray:
        """Chance of a grade above each but the last, by text."""
        known: dict[str, tuple[int, ...]] = {}
        scores = np.array([self.weights[word_slots(t, known)].sum() for t in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_slots(slots: list[np.ndarray], grades: np.ndarray, least_texts: int = 5, steps: int = 300, rate: float = 0.05,
              penalty: float = 1e-4) -> GradeModel:
    """Most likely weights and thresholds for texts with these ``slots`` and ``grades``, by adaptive gradient steps.

    Slots found in fewer than ``least_texts`` texts get no weight: they would only
    learn those texts by heart.
    """
    levels = np.unique(grades)
    rank = np.searchsorted(levels, grades)
    flat, owner = np.concatenate(slots), np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    common = np.bincount(flat, minlength=SLOTS)[flat] >= min(least_texts, len(slots))
    owner = owner[common]
    used, flat = np.unique(flat[common], return_inverse=True)
    # The first threshold is free; the others add positive steps, kept as logarithms.
    values = np.concatenate([np.zeros(len(used)), np.zeros(max(0, len(levels) - 1))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if len(levels) > 1 else 0):
        weights, free = values[:len(used)], values[len(used):]
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = np.bincount(owner, weights[flat], len(slots))
        below = 1 / (1 + np.exp(np.clip(scores - edges[rank], -50, 50)))
        upto = 1 / (1 + np.exp(np.clip(scores - edges[rank + 1], -50, 50)))
        below, upto = np.where(rank == 0, 0, below), np.where(rank == len(levels) - 1, 1, upto)
        chance = np.maximum(upto - below, 1e-12)
        up, low = upto * (1 - upto) / chance, below * (1 - below) / chance
        by_edge = np.bincount(rank + 1, up, len(edges)) - np.bincount(rank, low, len(edges))  # gradient of the log-likelihood
        by_edge = by_edge[1:-1]
        after = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(flat, (up - low)[owner], len(used)) / len(slots) + penalty * weights,
            -np.concatenate([after[:1], after[1:] * np.exp(free[1:])]) / len(slots)])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[used] = values[:len(used)]
    free = values[len(used):]
    return GradeModel([int(g) for g in levels], weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])))


def text_key(text: str = "text", seed: int = 0) -> F.Column:
    """The hash of a text by which :func:`fit_grades` chooses its sample."""
    return F.xxhash64(F.lit(seed), text)


def fit_grades(rated: DataFrame, sample_size: int = 8000, seed: int = 0, key: str | None = None) -> GradeModel:
    """Fit on about ``sample_size`` rows of ``rated`` (``text``, ``grade``), chosen by a hash of the text.

    Rows without a grade are left out.  Without any row the model knows the single grade 0.
    ``key`` names a column that holds :func:`text_key` already.  Where grades are joined to
    texts, computing it before the join spares shuffling the texts outside the sample.
    """
    def encode(batches):
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            slots = [word_slots(t, known) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots, pa.list_(pa.int32())), batch.column("grade")], ["slots", "grade"])

    usable = rated.filter(F.col("grade").isNotNull()).select(
        "text", F.col("grade").cast("int").alias("grade"), (F.col(key) if key else text_key("text", seed)).alias("_key"))
    share = sample_size / max(1, usable.agg(F.approx_count_distinct("_key")).first()[0])  # copies of a text count once
    draw = F.shiftrightunsigned("_key", 11) * F.lit(2.0 ** -53)
    rows = usable.filter(draw < share).select("text", "grade").dropDuplicates(["text", "grade"]).limit(2 * sample_size).mapInArrow(encode, "slots array<int>, grade int").toArrow()
    if not rows.num_rows:
        return GradeModel([0], np.zeros(SLOTS), np.zeros(0))
    return fit_slots([np.array(s, np.int32) for s in rows.column("slots").to_pylist()], rows.column("grade").to_numpy())


def grade_texts(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail`` (the chance of grade ``wanted`` or above) and ``selected``.

    A text is selected if its tail reaches ``least``.  Null and empty texts are
    graded as texts without words.  Columns of these names are replaced.
    """
    above = sum(grade < wanted for grade in model.grades)
    steps = np.diff(model.grades)

    def grade(series: pd.Series) -> pd.DataFrame:
        tails = model.tails(series.tolist())
        tail = np.ones(len(series)) if above == 0 else np.zeros(len(series)) if above == len(model.grades) else tails[:, above - 1]
        return pd.DataFrame({"expected_grade": model.grades[0] + tails @ steps, "tail": tail})

    graded = docs.withColumn("_graded", F.pandas_udf(grade, "expected_grade double, tail double").asNondeterministic()(F.col("text")))
    return graded.withColumns({"expected_grade": F.col("_graded.expected_grade"), "tail": F.col("_graded.tail"),
                               "selected": F.col("_graded.tail") >= least}).drop("_graded")
