"""Generic keyed-table jobs: load a Parquet dataset into a keyed table, inspect one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.audit import count_rows, preview
from feedline.sinks.keyed import KeyedTable, UpsertResult, read_keyed_table, upsert_table
from feedline.sources.files import read_parquet


def load_keyed_table(spark: SparkSession, source: str, table: KeyedTable,
                     order_by: list[str | Column] | None = None,
                     policy: str = "always") -> UpsertResult:
    """Upsert every column of the Parquet dataset at ``source`` into ``table``.

    Without ``order_by`` the dataset must hold one row per key.
    """
    return upsert_table(spark, read_parquet(spark, source), table, order_by, policy)


def inspect_keyed_table(spark: SparkSession, table: KeyedTable, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """A repeatable preview (the first ``n`` rows by key) and the row count of a keyed table."""
    df = read_keyed_table(spark, table)
    return preview(df, n, list(table.keys)), count_rows(df)


def with_row_count(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by``, each carrying the table's row count.

    The count is one scalar computed up front, so the preview stays a top-k
    of its own rather than a join against the whole table.
    """
    n_rows = df.count()
    return preview(df, n, order_by).withColumn("n_rows", F.lit(n_rows).cast("bigint"))
