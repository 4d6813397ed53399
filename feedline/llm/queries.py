"""The operators applied to whole stored tables: each function takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import (
    contamination, grading, language, licenses, lines, mixing, neighbours, packing, pages, simhash, whitening)

MIX_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of 150% of all words takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    planned = mixing.mix_sources(docs, MIX_WEIGHTS).withColumn("size", mixing.count_words(F.col("text")))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of the documents, chosen by a checksum of their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_language_model(documents: DataFrame) -> language.LanguageModel:
    """The language model of a documents table, fitted without its held-out quarter."""
    return language.fit_language_model(documents.filter(~is_held_out()).select("text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_languages(docs.select("doc_id", "text"), document_language_model(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the runs of lines that repeat earlier ones."""
    return lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text, with the text's id and place."""
    return contamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return pages.extract_main_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.search(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents with a grade: 0 for toxic ones, 1 for poor and 2 for good ones."""
    labels = _table(spark, tables_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return _table(spark, tables_dir, "documents").select("doc_id", "text", grading.text_key().alias("text_key")).join(
        labels.select("doc_id", grade.alias("grade")), "doc_id")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document, and whether it is likely a good one."""
    model = grading.fit_grades(rated_documents(spark, tables_dir).filter(~is_held_out()), key="text_key")
    graded = grading.grade_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), model, wanted=2)
    return graded.select("doc_id", is_held_out().alias("held_out"), "expected_grade", "tail", "selected")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences of at most 1024: each piece's place and a checksum of its ids.

    ``tokenizer_dir`` holds the vocabulary; the environment variable ``TOKENIZER_DIR`` names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector, from entries on a grid of 1/64 moved up by a million.

    The grid's whole numbers make each vector's ``deviation`` exact: its squared
    distance from the mean, times the squared number of vectors.  It is null where a
    long cannot hold it.
    """
    vectors = whitening.of_common_length(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector"))
    model = whitening.fit_whitening(rows, components)
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(len(model.mean))]).first()
    away = F.zip_with("vector", F.lit(sums).cast("array<long>"), lambda x, total: F.try_subtract(F.try_multiply(F.lit(n), x), total))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    whitened = whitening.whiten(rows.withColumn("deviation", deviation), model)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"))
