"""Listing an object store (or any file system) into a manifest DataFrame.

Spark's own file listing hides names starting with ``_`` or ``.`` and skips
empty files, while an object store lists every key.  Here folders are opened on
the executors with ``pyarrow.fs``, level by level, until there are enough of them
for all tasks; each is then listed to its full depth by one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.session import materialize

LISTING_SCHEMA = "object_key string, size long, mtime_us long, is_dir boolean"

# Rows handed back per Arrow batch while listing.
LIST_CHUNK = 50_000


def _lister(root: str, recursive: bool, chunk: int = LIST_CHUNK):
    # Runs on executors: self-contained, so it pickles by value and needs
    # only pyarrow and pandas there.
    def list_folders(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for pdf in batches:
            for folder in pdf["object_key"]:
                selector = pafs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive, allow_not_found=True)
                found = [info for info in filesystem.get_file_info(selector)
                         if info.type == pafs.FileType.File or (not recursive and info.type == pafs.FileType.Directory)]
                for start in range(0, len(found), chunk):
                    part = found[start:start + chunk]
                    folders = [info.type == pafs.FileType.Directory for info in part]
                    yield pd.DataFrame({
                        "object_key": pd.Series([info.path.removeprefix(base + "/") for info in part], dtype=object),
                        "size": pd.Series([None if d else i.size for i, d in zip(part, folders)], dtype="Int64"),
                        "mtime_us": pd.Series([None if d or i.mtime_ns is None else i.mtime_ns // 1000
                                               for i, d in zip(part, folders)], dtype="Int64"),
                        "is_dir": pd.Series(folders, dtype=bool)})
    return list_folders


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every object whose key starts with ``prefix``, at any depth: ``object_key`` (relative
    to ``root``, unencoded), ``size`` in bytes and ``last_modified``.

    The prefix may end inside a name, as in an object store.  Nothing is listed on
    the Spark driver.
    """
    tasks = spark.sparkContext.defaultParallelism
    prefix = prefix.lstrip("/")
    folder = prefix.rpartition("/")[0]
    level = spark.createDataFrame([(folder, None, None, True)], LISTING_SCHEMA)
    found = []
    while True:
        # A folder whose name the prefix does not reach into, and which it does not start, is left out.
        folders = level.filter("is_dir").filter(
            F.concat("object_key", F.lit("/")).startswith(prefix) | F.lit(prefix).startswith(F.col("object_key"))).select("object_key")
        n = folders.count()
        if n == 0 or n >= tasks:
            break
        level = materialize(folders.repartition(n).mapInPandas(_lister(root, recursive=False), LISTING_SCHEMA))
        found.append(level.filter("not is_dir"))
    # Spread what is left over the tasks.
    found.append(folders.repartition(tasks, "object_key").mapInPandas(_lister(root, recursive=True), LISTING_SCHEMA))
    manifest = found[0]
    for part in found[1:]:
        manifest = manifest.union(part)
    return manifest.filter(F.col("object_key").startswith(prefix)).select(
        "object_key", "size", F.timestamp_micros("mtime_us").alias("last_modified"))


def existing_objects(keys: DataFrame, root: str) -> DataFrame:
    """The ``object_key`` of every row of ``keys`` that is an object under ``root`` now, and its ``size``, looked up on the executors."""
    def look_up(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            infos = filesystem.get_file_info([f"{base.rstrip('/')}/{key}" for key in pdf["object_key"]])
            pdf["size"] = pd.Series([info.size for info in infos], dtype="Int64", index=pdf.index)
            yield pdf[[info.type == pafs.FileType.File for info in infos]]

    return keys.select("object_key").mapInPandas(look_up, "object_key string, size long")
