"""Landing-bucket jobs over the object inventory and arrival notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.events import decode_object_events as decode_events
from feedline.operators.transfer import plan_transfer
from feedline.sources.tables import read_table

OBJECT_TABLE = "objects"
EVENT_TABLE = "object_events"
LANDING_BUCKET = "intake-landing-q7"
# Landing folders and the conversion job each one feeds.
LANDING_KINDS = ["daily", "series", "travel", "revgeo", "drops"]


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket inventory: key, size and modification time (contents not read)."""
    return read_table(spark, tables_dir, OBJECT_TABLE).select("object_key", "size", "last_modified")


def notified_objects(events: DataFrame) -> DataFrame:
    """One row per record of each arrival notice (see ``functions.events``)."""
    return decode_events(events, keep=["event_id", "received_at"]).select(
        "event_id", "record_index", "received_at", "bucket", "object_key", "uri")


def decode_object_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival notices as one row per notified object."""
    return notified_objects(read_table(spark, tables_dir, EVENT_TABLE))


def missing_notices(objects: DataFrame, notices: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Objects of ``bucket`` that no notice names: the backfill list."""
    named = notices.filter(F.col("bucket") == bucket).select("object_key").filter(
        F.col("object_key").isNotNull())
    return objects.join(named, "object_key", "left_anti")


def unnotified_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing objects that never received an arrival notice."""
    return missing_notices(inventory(spark, tables_dir),
                           decode_object_events(spark, tables_dir)).select(
        "object_key", "size", "last_modified")


def folder_and_extension(df: DataFrame) -> DataFrame:
    """``folder`` (second path segment, null if none) and ``extension`` (basename
    text after its last dot, lower-cased, empty without a dot)."""
    parts = F.split(F.col("object_key"), "/", -1)
    base = F.substring_index(F.col("object_key"), "/", -1)
    return df.withColumns({
        "folder": F.when(F.size(parts) >= 3, F.get(parts, 1)),
        "extension": F.when(F.instr(base, ".") > 0, F.lower(F.substring_index(base, ".", -1)))
                      .otherwise(F.lit("")),
    })


def inventory_by_prefix(objects: DataFrame) -> DataFrame:
    """Objects and bytes per (folder, extension)."""
    return (folder_and_extension(objects).groupBy("folder", "extension")
            .agg(F.count("*").alias("n_objects"), F.sum("size").alias("total_bytes")))


def object_inventory_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count objects and bytes per landing folder and file extension."""
    return inventory_by_prefix(inventory(spark, tables_dir))


def plan_json_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the archive transfer of objects whose key contains .json, ignoring case."""
    return plan_transfer(inventory(spark, tables_dir), ".json", "archive/", case_sensitive=False).select(
        "object_key", "matched", "target_key", "collision")


def kind_of(key: str = "object_key") -> Column:
    """Which conversion job a landing key feeds: its folder after ``landing/``
    when that is a known kind, ``other`` for any other folder, null outside ``landing/``."""
    folder = F.get(F.split(F.col(key), "/", -1), 1)
    return (F.when(~F.col(key).startswith("landing/"), F.lit(None).cast("string"))
            .when(folder.isin(*LANDING_KINDS), folder)
            .otherwise(F.lit("other")))


def arrivals(notices: DataFrame, objects: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """One row per notified key of ``bucket``: notice count, first notice time,
    whether the object exists, and the kind that chooses its conversion job."""
    mine = notices.filter((F.col("bucket") == bucket) & F.col("object_key").isNotNull())
    per_key = mine.groupBy("object_key").agg(
        F.min("uri").alias("uri"),
        F.count("*").alias("n_notices"),
        F.min("received_at").alias("first_received_at"))
    present = objects.select("object_key", F.lit(True).alias("_present"))
    joined = per_key.join(present, "object_key", "left")
    return joined.select("object_key", "uri", "n_notices", "first_received_at",
                         F.coalesce(F.col("_present"), F.lit(False)).alias("exists"),
                         kind_of().alias("kind"))
