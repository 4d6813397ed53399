"""A training corpus from raw documents, in five stages.

Each stage takes all documents its predecessor kept and returns documents; the
last one returns every document as often as the mixture takes it.  ``run`` writes
each stage's result to the session's shared folder, so a lost executor costs at
most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import contamination, language, lines, mixing, simhash
from feedline.llm.queries import MIX_WEIGHTS, document_language_model
from feedline.operators.enrich import bounded_broadcast
from feedline.session import materialize, run_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``ids``."""
    return docs.join(bounded_broadcast(materialize(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    model = document_language_model(docs)
    found = language.identify_languages(docs, model)
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= model.limit)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that repeat earlier ones line by line."""
    return lines.drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.group_near_duplicates(docs)
    return _without(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark texts."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contamination.find_contamination(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for, numbered in ``copy``."""
    return mixing.emit_copies(mixing.mix_sources(docs, MIX_WEIGHTS)).select(*docs.columns, "copy")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
