"""Language identification with string kernels.

Two texts are compared by the character n-grams that both contain (a blended
spectrum of presence, normalised by set size).  Kernel ridge regression, one
output per language, is fitted on a bounded sample through the Nyström
approximation over landmark texts.  The kernel is linear in the presence
vectors, so the fitted expansion over landmarks folds into one weight matrix and
texts are scored by batched matrix products.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
SLOTS = 1 << 15  # hashed n-gram slots
LONGEST = 3  # n-grams of one to three characters
BATCH = 256  # texts per matrix product


def _letter_table() -> np.ndarray:
    """Lower-case letter per 16-bit code point; zero where it is no letter."""
    table = _letter_table.__dict__.get("table")
    if table is None:
        table = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)
        _letter_table.table = table
    return table


def ngram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-gram slots the whole text fills; None if it has no letter.

    Case is folded and every run of other characters counts as one word break.
    """
    if not text:
        return None
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = _letter_table()[np.minimum(codes, 0xFFFF)]
    beyond = np.flatnonzero(codes > 0xFFFF)
    if len(beyond):
        letters[beyond] = [c if chr(c).isalpha() else 0 for c in codes[beyond].tolist()]
    if not letters.any():
        return None
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    found = np.zeros(SLOTS, np.bool_)
    grams = np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST + 1):
        if len(letters) < n:
            break
        grams = grams[:len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1:] + np.uint32(n)
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return found


def _unit(presence: np.ndarray) -> np.ndarray:
    rows = presence.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages in column order and the slot weights of each.

    Texts with a confidence below ``limit`` are likely in none of these languages.
    """

    languages: list[str]
    weights: np.ndarray
    limit: float = 0.0

    def score(self, texts) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its confidence between 0 and 1."""
        names, scores = [], np.zeros(len(texts))
        for start in range(0, len(texts), BATCH):
            found = [ngram_presence(t) for t in texts[start:start + BATCH]]
            rows = np.zeros((len(found), SLOTS), np.bool_)
            for row, presence in zip(rows, found):
                if presence is not None:
                    row[:] = presence
            outputs = _unit(rows) @ self.weights
            best = outputs.argmax(axis=1) if self.languages else np.zeros(len(found), int)
            for i, presence in enumerate(found):
                known = presence is not None and self.languages
                names.append(self.languages[best[i]] if known else UNDETERMINED)
                scores[start + i] = min(1.0, max(0.0, (outputs[i, best[i]] + 1) / 2)) if known else 0.0
        return names, scores


def sample_labelled(labelled: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """About ``size`` distinct texts (``text``, ``lang``), equally many per language where there are enough.

    Texts are chosen by their hash, so reruns agree, and copies of a text count once.
    Only the number of texts per language reaches the session; at most ``size``
    languages are used, the most frequent first.
    """
    usable = labelled.select("text", "lang", F.xxhash64(F.lit(seed), "text").alias("_draw")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("_draw").alias("count")).orderBy(F.desc("count"), "lang").limit(size).collect()
    share = size / max(1, len(counts))
    draw = F.shiftrightunsigned("_draw", 11) * F.lit(2.0 ** -53)
    # A little more than the share is drawn, since counts are estimates, and then cut to it.
    rates = usable.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, 1.2 * share / r["count"])) for r in counts], "_lang string, _rate double")
    drawn = usable.join(F.broadcast(rates), F.col("lang") == F.col("_lang")).filter(draw < F.col("_rate")).dropDuplicates(["_draw", "lang"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.shiftrightunsigned("_draw", 11)))
    return drawn.withColumn("_rank", rank).filter(F.col("_rank") <= max(1, round(share))).select("text", "lang")


def _solve(across: np.ndarray, among: np.ndarray, langs: np.ndarray, ridge: float) -> np.ndarray:
    """Landmark coefficients per language: minimise |K_nm a - y|^2 + ridge * n * a' K_mm a (Nyström)."""
    languages = np.unique(langs)
    sides = np.where(langs[:, None] == languages, 1.0, -1.0)
    normal = across.T @ across + ridge * len(langs) / len(languages) * among + 1e-6 * np.eye(len(among))
    return np.linalg.solve(normal, across.T @ sides)


def confidence_limit(across: np.ndarray, among: np.ndarray, picked: np.ndarray, langs: np.ndarray, ridge: float,
                     folds: int = 5, most_lost: float = 0.002) -> float:
    """The confidence that best parts texts of learned languages from those of others.

    Models are fitted without a share of the texts and without some languages, and
    score both.  The limit with the fewest errors, as shares of the two kinds, is taken,
    or a lower one if more than ``most_lost`` of the learned languages' texts were below it.
    """
    languages, number = np.unique(langs, return_inverse=True)
    groups = min(len(languages), folds)
    fold = np.empty(len(langs), int)
    fold[np.random.default_rng(1).permutation(len(langs))] = np.arange(len(langs)) % folds
    known, unknown = [], []
    for group in range(groups):
        left_out = number % groups == group if groups > 1 else np.zeros(len(langs), bool)
        for part in range(folds):
            fitted = ~left_out & (fold != part)
            marks = np.flatnonzero(fitted[picked])
            if len(marks):
                answers = _solve(across[fitted][:, marks], among[np.ix_(marks, marks)], langs[fitted], ridge)
                scores = (across[fold == part][:, marks] @ answers).max(axis=1) / 2 + 0.5
                known.append(scores[~left_out[fold == part]])
                unknown.append(scores[left_out[fold == part]])
    steps = np.linspace(0, 1, 1001)
    kinds = [np.sort(np.concatenate(scores)) if scores else np.zeros(0) for scores in (known, unknown)]
    below = [np.searchsorted(scores, steps) / max(1, len(scores)) for scores in kinds]
    errors = below[0] - below[1]
    best = float(np.median(steps[errors <= errors.min() + 1e-9]))
    return min(best, float(np.quantile(kinds[0], most_lost))) if len(kinds[0]) else best


def fit_language_model(labelled: DataFrame, sample_size: int = 2000, landmarks: int = 400,
                       ridge: float = 1e-2, seed: int = 0) -> LanguageModel:
    """Fit on a sample of about ``sample_size`` rows of ``labelled`` (``text``, ``lang``).

    Rows without a language or a letter are left out.  Without any usable row the
    model has no language and answers ``und`` to every text.
    """
    def encode(batches):
        import pyarrow as pa

        for batch in batches:
            bits = [np.packbits(ngram_presence(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits, pa.binary()), batch.column("lang").cast(pa.string())], ["bits", "lang"])

    rows = sorted((r["lang"], bytes(r["bits"])) for r in sample_labelled(labelled, sample_size, seed).mapInArrow(
        encode, "bits binary, lang string").collect())
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 1), np.float32))
    languages = sorted({lang for lang, _ in rows})
    packed = np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1)
    langs = np.array([lang for lang, _ in rows])
    picked = np.random.default_rng(seed).permutation(len(rows))[:landmarks]
    marks = _unit(np.unpackbits(packed[picked], axis=1))
    across = np.concatenate([_unit(np.unpackbits(packed[i:i + BATCH], axis=1)) @ marks.T
                             for i in range(0, len(rows), BATCH)]).astype(float)
    among = (marks @ marks.T).astype(float)
    return LanguageModel(languages, (marks.T @ _solve(across, among, langs, ridge)).astype(np.float32),
                         confidence_limit(across, among, picked, langs, ridge))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each whole text; ``und`` and 0 without a letter."""
    def predict(series: pd.Series) -> pd.DataFrame:
        names, scores = model.score(series.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, predicted from ``text`` alone.

    Columns of these names in ``docs`` are replaced; all rows and other columns stay.
    """
    return docs.drop("lang_pred", "score").withColumn("_language", predict_language(model, F.col("text"))).withColumns({
        "lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
