"""Batch conversions of landed files to columnar formats.

Each job reads a folder of landed files with a declared schema (no inference
pass), applies the projection of its feed and appends to a Parquet folder;
the reverse-geocoding job writes ORC.  File selection follows the landing
layout: a folder per feed, files at any depth below it, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.functions import json as fjson
from feedline.functions import schemas, text
from feedline.functions.stamps import stamp_epoch
from feedline.operators.enrich import bounded_broadcast
from feedline.operators.projections import drop_null_rows, rename_columns, select_columns, to_messages
from feedline.plans.common import event_day
from feedline.sinks.files import append_parquet, write_orc
from feedline.sinks.slices import SlicedTable, replace_slice
from feedline.sinks.topics import write_topic
from feedline.sources.files import read_csv_stream
from feedline.sources.lines import read_documents, read_lines
from feedline.sources.objects import list_objects
from feedline.sources.topics import Topic

REPORT_COUNT_FIELDS = ["Confirmed", "ConfirmedChange", "Deaths", "DeathsChange", "Recovered",
                       "RecoveredChange"]


def landed_objects(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Objects at any depth of ``folder`` whose key ends with ``suffix``: ``object_key`` (relative to it) and ``size``."""
    return list_objects(spark, folder).filter(F.col("object_key").endswith(suffix)).select("object_key", "size")


def _json_line_records(objects: DataFrame, root: str, schema: T.StructType) -> DataFrame:
    """Records of JSON line files: one per line, or one per element of a line that holds an array.

    Each follows its ``object_key``, ``line_number`` and ``place`` in the line.  A record
    that is not one JSON object, or has a field of another type, is all null; other
    elements of its line are not affected.  Blank lines hold no record.
    """
    lines = read_lines(objects, root).filter(F.col("line").rlike(r"\S"))
    whole = F.from_json(F.concat(F.lit("["), "line", F.lit(",0]")), "array<string>", fjson.STRICT)
    listed = F.when(F.col("line").rlike(r"\A\s*\[") & (F.size(whole) == 2), F.from_json("line", "array<string>", fjson.STRICT))
    records = lines.select("object_key", "line_number", F.posexplode(F.coalesce(listed, F.array("line"))).alias("place", "text"))
    place = ["object_key", "line_number", "place"]
    return fjson.parse_json(records, "text", schema, keep=place).select(*place, "record.*")


# --- Daily report CSV --------------------------------------------------------

LINE_CSV = {"escape": '"', "mode": "PERMISSIVE"}


def read_daily_reports(objects: DataFrame, root: str) -> DataFrame:
    """Daily report CSV files: ``object_key`` and fifteen text columns bound by position.

    The first line is a header.  Every other line is one row; a blank one is all null.
    """
    lines = read_lines(objects, root).filter("line_number > 1")
    return lines.select("object_key", F.from_csv("line", schemas.DAILY_REPORT_SCHEMA.simpleString(), LINE_CSV).alias("r")).select(
        "object_key", "r.*")


def convert_daily_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append the rows of all daily report CSV files under ``source`` to a Parquet folder; returns them."""
    rows = select_columns(read_daily_reports(landed_objects(spark, source, ".csv"), source), schemas.DAILY_REPORT_FIELDS)
    append_parquet(rows, target)
    return rows


def typed_daily_reports(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Daily report text turned into a date, counts and coordinates; values that do
    not parse become null and text columns are copied unchanged.  Columns in ``keep``
    are carried along."""
    return df.select(
        *(keep or []),
        F.col("ID").alias("id"),
        text.strict_us_date("Updated").alias("report_date"),
        *[text.strict_count(c).alias(n) for c, n in zip(
            REPORT_COUNT_FIELDS,
            ["confirmed", "confirmed_change", "deaths", "deaths_change", "recovered", "recovered_change"])],
        text.strict_decimal("Latitude").alias("latitude"),
        text.strict_decimal("Longitude").alias("longitude"),
        F.col("ISO2").alias("iso2"), F.col("ISO3").alias("iso3"),
        F.col("Country_Region").alias("country_region"),
        F.col("AdminRegion1").alias("admin_region1"),
        F.col("AdminRegion2").alias("admin_region2"))


def report_month_table(path: str) -> SlicedTable:
    """Typed daily reports with their ``object_key``, in slices by the month in the key."""
    typed = ("object_key string, id string, report_date date, confirmed bigint, confirmed_change bigint, deaths bigint, "
             "deaths_change bigint, recovered bigint, recovered_change bigint, latitude double, longitude double, iso2 string, "
             "iso3 string, country_region string, admin_region1 string, admin_region2 string, key_month string")
    return SlicedTable(path, "key_month", T.DataType.fromDDL(typed))


def daily_reports_by_month(spark: SparkSession, root: str, folder: str, month: str = "") -> DataFrame:
    """Typed rows of the CSV files whose key starts with ``folder`` and then ``month`` (``yyyy-MM``).

    ``key_month`` is the month that the key goes on with after ``folder``, or ``other``.
    """
    objects = list_objects(spark, root, folder + month).filter(F.col("object_key").endswith(".csv"))
    found = F.regexp_extract(F.substring("object_key", len(folder) + 1, 7), "^[0-9]{4}-[0-9]{2}$", 0)
    return typed_daily_reports(read_daily_reports(objects, root), ["object_key"]).withColumn(
        "key_month", F.when(found != "", found).otherwise(F.lit("other")))


def reload_report_month(spark: SparkSession, root: str, folder: str, month: str, table: SlicedTable) -> None:
    """Read one month's daily report files again and put their rows in place of all that is stored for it.

    Only files of that month are opened.  The result does not depend on the month's
    stored rows, so it removes those that an appending conversion has doubled.
    """
    replace_slice(daily_reports_by_month(spark, root, folder, month), table, month)


def field_count(line: Column) -> Column:
    """Number of comma-separated CSV fields in a line: commas outside
    double-quoted segments (quotes escaped by doubling), plus one."""
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "q")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)).cast("int")


def classify_report_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) with ``reason``:
    ``field_count`` unless fifteen fields, else ``date`` when Updated is not a
    valid MM/dd/yyyy date, else ``count`` when a count field is non-empty but not
    an optional minus sign and digits after trimming spaces."""
    data = lines.filter(F.col("line_number") > 1)
    parsed = F.from_csv(F.col("line"), schemas.DAILY_REPORT_SCHEMA.simpleString(), LINE_CSV)
    data = data.withColumn("_f", parsed)
    counts_bad = F.lit(False)
    for name in REPORT_COUNT_FIELDS:
        v = F.coalesce(F.col(f"_f.{name}"), F.lit(""))
        counts_bad = counts_bad | ((v != "") & ~F.trim(v).rlike(r"^-?[0-9]+\z"))
    reason = (F.when(field_count(F.col("line")) != 15, F.lit("field_count"))
              .when(text.strict_us_date(F.col("_f.Updated")).isNull(), F.lit("date"))
              .when(counts_bad, F.lit("count")))
    return data.withColumn("reason", reason).drop("_f")


def quarantine_daily_reports(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Convert the daily report lines under ``source``, setting failing lines aside.

    Passing lines are appended to ``target`` as the fifteen text columns, as the
    plain conversion would give them; failing ones are appended to
    ``quarantine`` with ``object_key``, ``line_number``, ``line`` and ``reason``.
    Returns the quarantine rows.
    """
    lines = classify_report_lines(read_lines(landed_objects(spark, source, ".csv"), source))
    parsed = F.from_csv(F.col("line"), schemas.DAILY_REPORT_SCHEMA.simpleString(), LINE_CSV)
    good = lines.filter(F.col("reason").isNull()).select(parsed.alias("r")).select("r.*")
    append_parquet(good, target)
    bad = lines.filter(F.col("reason").isNotNull()).select("object_key", "line_number", "line", "reason")
    append_parquet(bad, quarantine)
    return bad


# --- Time series JSON -------------------------------------------------------

TIME_SERIES_RENAMES = {"Date": "epoch_date", "Count": "type_count", "Country Latest": "Country_Latest"}
TIME_SERIES_ORDER = ["Country", "Province", "Date", "Type", "Count", "Difference", "Source",
                     "Country Latest", "Latitude", "Longitude"]


def read_time_series(objects: DataFrame, root: str) -> DataFrame:
    """Time-series JSON lines; a line holding an array gives one record per element
    and a malformed line gives an all-null record.  Each keeps its object, line and place."""
    return _json_line_records(objects, root, schemas.TIME_SERIES_SCHEMA)


def time_series_rows(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ten columns in output order after those in ``keep``, null countries dropped, three columns renamed."""
    picked = select_columns(records, [*(keep or []), *TIME_SERIES_ORDER])
    return rename_columns(drop_null_rows(picked, ["Country"]), TIME_SERIES_RENAMES)


def convert_time_series(spark: SparkSession, source: str, target: str | None,
                        preview_rows: int = 20) -> DataFrame:
    """Append time-series rows to ``target``; with no target (a local run) return a preview."""
    rows = time_series_rows(read_time_series(landed_objects(spark, source), source))
    if target is None:
        return rows.limit(preview_rows)
    append_parquet(rows, target)
    return rows


SERIES_FIGURES = {"confirmed": "Confirmed", "deaths": "Deaths", "recovered": "Recovered"}


def restated_series(records: DataFrame, objects: DataFrame) -> DataFrame:
    """One daily series per country and province from files that overlap and restate earlier days.

    ``records`` come from :func:`read_time_series`; ``objects`` gives each file's
    ``last_modified``.  Per country, province and day, each of the three figures is that of the
    newest record: in the file modified last, of equal ones the file with the greatest
    key, and there the last record.  ``n_restated`` counts the figures that some older record
    gives otherwise.  All three are picked in one aggregation, combined in each task first.
    """
    dated = time_series_rows(records, ["object_key", "line_number", "place"]).withColumn("day", event_day("epoch_date")).filter(
        F.col("day").isNotNull() & F.col("type_count").isNotNull() & F.col("Type").isin(*SERIES_FIGURES.values()))
    known = dated.join(bounded_broadcast(objects.select("object_key", "last_modified")), "object_key")
    record = F.struct("last_modified", "object_key", "line_number", "place", "type_count")
    figures = []
    for name, kind in SERIES_FIGURES.items():
        ours, count = F.col("Type") == kind, F.col("type_count")
        figures += [F.max(F.when(ours, record)).alias(name),
                    (F.min(F.when(ours, count)) != F.max(F.when(ours, count))).alias(f"_{name}")]
    restated = sum(F.coalesce(F.col(f"_{name}"), F.lit(False)).cast("long") for name in SERIES_FIGURES)
    return known.groupBy("Country", "Province", "day").agg(*figures).select(
        "Country", "Province", "day", *[F.col(f"{name}.type_count").alias(name) for name in SERIES_FIGURES],
        restated.alias("n_restated"))


# --- Travel notices ---------------------------------------------------------

def read_travel_notices(objects: DataFrame, root: str) -> DataFrame:
    """One JSON document per file: an array gives a row per element, an object one row.

    ``data`` keeps text as given and objects as JSON text.  Each notice follows its
    ``object_key`` and its ``place`` in the document.  A malformed document gives one row of nulls.
    """
    documents = read_documents(objects, root).filter(F.col("document").rlike(r"\S"))
    notices = F.from_json("document", T.ArrayType(schemas.TRAVEL_NOTICE_SCHEMA))
    return documents.select("object_key", F.posexplode_outer(notices).alias("place", "notice")).select(
        "object_key", "place", "notice.*")


def convert_travel_notices(spark: SparkSession, source: str, target: str,
                           now: int | None = None) -> DataFrame:
    """Append ``location, data, insert_date`` (load time in epoch seconds, one value per run)."""
    rows = stamp_epoch(read_travel_notices(landed_objects(spark, source), source).select("location", "data"), "insert_date", now)
    append_parquet(rows, target)
    return rows


# --- Reverse geocoding ------------------------------------------------------

def read_reverse_geo(objects: DataFrame, root: str) -> DataFrame:
    """Reverse-geocoding JSON lines read with the sample's schema; a malformed line
    gives an all-null row.  Each keeps its object, line and place."""
    return _json_line_records(objects, root, schemas.reverse_geo_schema(objects.sparkSession))


def convert_reverse_geo(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write reverse-geocoding records as ORC to a new folder (fails if it exists)."""
    rows = read_reverse_geo(landed_objects(spark, source), source).drop("object_key", "line_number", "place")
    write_orc(rows, target)
    return rows


# --- Text drops -------------------------------------------------------------

def read_text_drops(objects: DataFrame, root: str) -> DataFrame:
    """Headerless ``id,text`` CSV files: ``object_key`` and the two text columns of every line that is not blank."""
    lines = read_lines(objects, root).filter("line != ''")
    return lines.select("object_key", F.from_csv("line", schemas.ID_TEXT_SCHEMA.simpleString(), LINE_CSV).alias("r")).select(
        "object_key", "r.*")


def publish_drops(spark: SparkSession, source: str, target: Topic, checkpoint: str,
                  pattern: str = "*.csv", interval: str | None = None,
                  drain: bool = False) -> StreamingQuery:
    """Stream headerless ``id,text`` CSV files as they land and publish each text.

    The id is read but not published; an empty text gives a null message.  The
    checkpoint remembers which files were processed.
    """
    rows = read_csv_stream(spark, source, schemas.ID_TEXT_SCHEMA, header=False, pattern=pattern)
    return write_topic(to_messages(rows, "text"), target, checkpoint, "append", interval, drain)
