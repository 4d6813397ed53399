"""Spark's readers for landed files: CSV, JSON lines, multi-line JSON and Parquet.

Every reader accepts a declared schema so that production runs skip inference.
They leave out files whose names start with ``_`` or ``.``; ``sources.lines`` reads those too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _reader(spark: SparkSession, schema: T.StructType | str | None, pattern: str | None,
            recursive: bool, streaming: bool = False):
    reader = spark.readStream if streaming else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, header: bool = True,
             pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """CSV with fields bound by position to ``schema``; the header line is skipped.

    Empty fields read as null, short rows are padded with nulls and long rows
    are cut.  Quoting uses double quotes, escaped by doubling.
    """
    return (_reader(spark, schema, pattern, recursive)
            .option("header", str(header).lower())
            .option("enforceSchema", "true")
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .csv(path))


def read_csv_stream(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
                    pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV files at any depth of a folder as a stream; each new file is read once."""
    reader = (_reader(spark, schema, pattern, True, streaming=True)
              .option("header", str(header).lower())
              .option("escape", '"'))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.csv(path)


def read_json(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
              pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """JSON lines; without ``schema`` the schema is inferred from the whole input."""
    return _reader(spark, schema, pattern, recursive).option("mode", "PERMISSIVE").json(path)


def read_json_multiline(spark: SparkSession, path: str | list[str],
                        schema: T.StructType | None = None, pattern: str | None = None,
                        recursive: bool = False) -> DataFrame:
    """One JSON document per file, spanning lines; a top-level array gives one row per element."""
    return (_reader(spark, schema, pattern, recursive)
            .option("multiLine", "true").option("mode", "PERMISSIVE").json(path))


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parquet with its stored schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)
