"""Keyed site table: batch and streaming upserts of site loads, load outcomes, inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.functions.schemas import SITE_SCHEMA
from feedline.plans.keyed import with_row_count
from feedline.sinks.keyed import KeyedTable, UpsertResult, read_keyed_table, upsert_stream, upsert_table
from feedline.sources.tables import read_table, table_path

REGISTRY_TABLE = "site_registry"
LOAD_TABLE = "site_loads"
SITE_KEYS = ("site_id",)
SITE_COLUMNS = SITE_SCHEMA.fieldNames()
# Newest load wins; rows tied on time are ordered by their other columns, null lowest.
SITE_ORDER = ["updated_at", "site_name", "city", "country_code", "postal_code", "latitude", "longitude"]


def site_table(path: str) -> KeyedTable:
    return KeyedTable(path, SITE_KEYS)


def load_sites(spark: SparkSession, loads: DataFrame, table: KeyedTable) -> UpsertResult:
    """Upsert a batch of site rows by ``site_id``: one row per loaded id (the
    latest by ``updated_at``) replaces the stored row, even an older-looking one;
    untouched sites stay; null ids are rejected and counted."""
    return upsert_table(spark, loads.select(*SITE_COLUMNS), table, SITE_ORDER, "always")


def stream_site_loads(spark: SparkSession, source_dir: str, table: KeyedTable, checkpoint: str,
                      pattern: str | None = None, max_files_per_trigger: int | None = None,
                      interval: str | None = None, drain: bool = False,
                      on_result=None, log: str | None = None) -> StreamingQuery:
    """Apply site loads arriving as Parquet files to the keyed site table.

    Each micro-batch is reduced to one row per id, which replaces the stored
    row only when it is not older; replaying a micro-batch changes nothing.
    """
    reader = spark.readStream.schema(SITE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    loads = reader.parquet(source_dir)
    return upsert_stream(loads, table, checkpoint, SITE_ORDER, "if_not_older",
                         interval, drain, on_result, log)


def load_outcomes(registry: DataFrame, loads: DataFrame) -> DataFrame:
    """Per loaded site id: whether the upsert inserts, updates or leaves it unchanged,
    and how many distinct load rows it had."""
    versions = loads.filter(F.col("site_id").isNotNull()).select(*SITE_COLUMNS).distinct()
    payload = [c for c in SITE_COLUMNS if c != "site_id"]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(SITE_ORDER)],
                      *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])
    per_id = versions.groupBy("site_id").agg(F.count("*").alias("n_versions"),
                                             F.max(packed).alias("_best"))
    stored = registry.select("site_id", *[F.col(c).alias(f"_s_{c}") for c in payload],
                             F.lit(True).alias("_stored"))
    joined = per_id.join(stored, "site_id", "left")
    same = F.lit(True)
    for i, c in enumerate(payload):
        same = same & F.col(f"_best._p{i}").eqNullSafe(F.col(f"_s_{c}"))
    outcome = (F.when(F.col("_stored").isNull(), F.lit("insert"))
               .when(same, F.lit("unchanged")).otherwise(F.lit("update")))
    return joined.select("site_id", outcome.alias("outcome"), "n_versions")


def site_load_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the site batch does to each loaded site."""
    return load_outcomes(read_table(spark, tables_dir, REGISTRY_TABLE),
                         read_table(spark, tables_dir, LOAD_TABLE))


def inspect_site_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the keyed site table and preview its 20 lowest site ids."""
    table = KeyedTable(table_path(tables_dir, REGISTRY_TABLE), SITE_KEYS)
    return with_row_count(read_keyed_table(spark, table).select(*SITE_COLUMNS), ["site_id"])
