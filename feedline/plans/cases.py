"""Case-feed jobs: landing, quarantine, enrichment, latest figures and topic audits.

Case records arrive as JSON on the ``cases`` topic.  Their schema comes from a
sample case document.  Enrichment adds the country name from the lookup keyed
by ``country_code``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.functions import json as fjson
from feedline.functions import schemas, text
from feedline.functions.schemas import with_field
from feedline.functions.stamps import stamp_timestamp
from feedline.operators.audit import offsets_per_partition, sample_deliveries
from feedline.operators.dedupe import DELIVERY_KEY, dedupe_deliveries
from feedline.operators.enrich import bounded_broadcast, enrich
from feedline.operators.latest import latest_per_key
from feedline.operators.projections import decode_messages, flatten_fields
from feedline.plans.common import case_output_schema, decode_cases, event_day, event_millis
from feedline.session import materialize, run_dir
from feedline.sinks.files import write_parquet_stream
from feedline.sinks.keyed import KeyedTable, read_keyed_table, upsert_stream, upsert_table
from feedline.sinks.slices import SlicedTable, append_stream
from feedline.sinks.topics import write_topic, write_topic_batch
from feedline.sources.tables import read_table, table_path
from feedline.sources.topics import Topic, file_topic, read_topic, read_topic_batch, table_topic
from feedline.streaming.controls import LANDING_INTERVAL, drain, with_checkpoint, with_trigger
from feedline.streaming.dedupe import first_deliveries

CASE_TABLE = "case_messages"
LOOKUP_TABLE = "country_lookup"

# Columns published by the enrichment jobs, in order.
ENRICHED_FIELDS = ["location", "country_code", "country_name", "latitude", "longitude",
                   "confirmed", "dead"]
ENRICHED_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("dead", T.LongType()),
])

# Keyed table of the latest enriched figures per place.  Besides the published
# columns it stores the broker position of each row, which orders updates.
ENRICHED_KEYS = ("country_code", "location")
ENRICHED_ORDER = ["eventTimeLong", "broker_time", "partition", "offset", "country_name"]

def case_topic(tables_dir: str) -> Topic:
    return table_topic(tables_dir, CASE_TABLE, name="cases")


def _cases_batch(spark: SparkSession, tables_dir: str, on_error: str = "null_row",
                 keep: list[str] | None = None) -> DataFrame:
    return decode_cases(spark, read_topic_batch(spark, case_topic(tables_dir)), on_error, keep)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country lookup, read from its keyed store."""
    return read_keyed_table(spark, KeyedTable(table_path(tables_dir, LOOKUP_TABLE), ("country_code",)))


# --- Landing ---------------------------------------------------------------

def land_cases(spark: SparkSession, source: Topic, target: str, checkpoint: str,
               starting_offsets: str = "latest", interval: str | None = LANDING_INTERVAL,
               drain: bool = False, ingest_time: bool = False,
               by_day: bool = False, tasks_per_day: int = 4) -> StreamingQuery:
    """Decode case records and append the twelve case fields to a Parquet folder.

    ``ingest_time`` adds ``insert_timestamp``, the processing time of each
    micro-batch.  ``by_day`` adds ``event_day`` (UTC date of the event time) and
    partitions the folder by it, so late records land in their event's day.
    Its rows are first dealt to ``tasks_per_day`` tasks a day, which bounds the files
    that a micro-batch adds to a day.  Else nothing is shuffled: every micro-batch is
    decoded and written where it is read.
    """
    cases = decode_cases(spark, read_topic(spark, source, starting_offsets))
    partition_by = None
    if ingest_time:
        cases = stamp_timestamp(cases, "insert_timestamp")
    if by_day:
        cases = _dealt_by_day(cases, tasks_per_day)
        partition_by = ["event_day"]
    return write_parquet_stream(cases, target, checkpoint, interval, drain, partition_by)


def _dealt_by_day(cases: DataFrame, tasks_per_day: int) -> DataFrame:
    turn = F.pmod(F.xxhash64(*cases.columns), F.lit(tasks_per_day))
    return cases.withColumn("event_day", event_day()).repartition(F.col("event_day"), turn)


def case_day_table(spark: SparkSession, path: str) -> SlicedTable:
    """The landed case fields in slices by the UTC day of the event."""
    return SlicedTable(path, "event_day", with_field(case_output_schema(spark), "event_day", T.DateType()))


def land_case_days(spark: SparkSession, source: Topic, table: SlicedTable, checkpoint: str,
                   starting_offsets: str = "latest", interval: str | None = LANDING_INTERVAL, drain: bool = False,
                   tasks_per_day: int = 1, positions: str | None = None) -> StreamingQuery:
    """Land case records by day in a table that :func:`compact_slices` can compact while this job runs.

    Offsets that the broker has deleted are skipped, not failed on.  With ``positions``,
    each micro-batch also notes there which offsets it covered per topic partition, for
    :func:`lost_offsets` to tell what was missed.
    """
    messages = read_topic(spark, source, starting_offsets, fail_on_data_loss=False)

    def note(batch: DataFrame, batch_id: int) -> None:
        offsets_per_partition(batch).write.mode("overwrite").parquet(f"{positions}/batch_id={batch_id}")

    cases = decode_cases(spark, messages, keep=DELIVERY_KEY)
    return append_stream(cases, table, checkpoint, interval, drain, note if positions else None,
                         lambda batch: _dealt_by_day(batch.drop(*DELIVERY_KEY), tasks_per_day))


def _land_and_read(spark: SparkSession, tables_dir: str, name: str, **flags) -> DataFrame:
    run = run_dir(spark, name)
    q = land_cases(spark, case_topic(tables_dir), f"{run}/landed", f"{run}/checkpoint",
                   starting_offsets="earliest", drain=True, **flags)
    drain(q)
    schema = case_output_schema(spark)
    if flags.get("ingest_time"):
        schema = with_field(schema, "insert_timestamp", T.TimestampType())
    if flags.get("by_day"):
        schema = with_field(schema, "event_day", T.DateType())
    return spark.read.schema(schema).parquet(f"{run}/landed")


def land_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole case topic as Parquet and read the landed rows back."""
    return _land_and_read(spark, tables_dir, "land_case_messages")


def land_cases_with_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the case topic with a per-micro-batch processing-time stamp."""
    return _land_and_read(spark, tables_dir, "land_cases_with_ingest_time", ingest_time=True)


def land_cases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the case topic partitioned by the UTC day of each event."""
    return _land_and_read(spark, tables_dir, "land_cases_by_day", by_day=True)


def parse_case_payloads_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every case record keeping each well-typed field of a record even
    when another of its fields has the wrong JSON type."""
    return _cases_batch(spark, tables_dir, on_error="partial")


# --- Quarantine ------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def split_payloads(messages: DataFrame, schema: T.StructType, fields: list[str],
                   renames: dict[str, str] | None = None) -> DataFrame:
    """Each message decoded, with ``reason`` set when it cannot be landed.

    Carries ``partition``, ``offset``, ``payload`` (the value as text), ``reason``
    and the record ``fields`` (null for quarantined rows).
    """
    staged = messages.select(
        "partition", "offset", F.col("value").alias("_bytes"),
        text.utf8_text("value").alias("payload"))
    staged = staged.withColumn("_parsed", fjson.parse_with_corrupt("payload", schema))
    settled = staged.select(
        "partition", "offset", "payload",
        fjson.failure_reason("_bytes", "payload", F.col("_parsed"), schema).alias("reason"),
        fjson.settle(F.col("_parsed"), F.col("payload"), schema, "null_row").alias("_record"))
    return flatten_fields(settled, "_record", fields, renames,
                          keep=["partition", "offset", "payload", "reason"])


def land_with_quarantine(spark: SparkSession, source: Topic, good_path: str, quarantine_path: str,
                         checkpoint: str, starting_offsets: str = "latest",
                         interval: str | None = LANDING_INTERVAL, drain: bool = False,
                         schema: T.StructType | None = None, fields: list[str] | None = None,
                         renames: dict[str, str] | None = None) -> StreamingQuery:
    """Land decodable records and set the others aside with a reason.

    Case records by default; pass ``schema``, ``fields`` and ``renames`` for
    another feed.  Each micro-batch writes both outputs into folders named after
    its batch id, replacing them on a replay, so a restart neither loses nor
    repeats rows.
    """
    schema = schema or schemas.case_schema(spark)
    fields = fields or schemas.CASE_FIELDS
    out_fields = [(renames or {}).get(f, f) for f in fields]
    split = split_payloads(read_topic(spark, source, starting_offsets), schema, fields, renames)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.filter(F.col("reason").isNull()).select(*out_fields)
            good.write.mode("overwrite").parquet(f"{good_path}/batch_id={batch_id}")
            bad = batch.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = split.writeStream.foreachBatch(write_batch)
    return with_trigger(with_checkpoint(writer, checkpoint), interval, drain).start()


def quarantine_case_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the landing-with-quarantine job over the case topic; return the quarantine."""
    run = run_dir(spark, "quarantine_case_payloads")
    drain(land_with_quarantine(spark, case_topic(tables_dir), f"{run}/landed", f"{run}/quarantine",
                               f"{run}/checkpoint", starting_offsets="earliest", drain=True))
    schema = with_field(QUARANTINE_SCHEMA, "batch_id", T.LongType())
    return spark.read.schema(schema).parquet(f"{run}/quarantine").drop("batch_id")


# --- Enrichment ------------------------------------------------------------

# A lookup as it is now, or a function that loads it anew for every micro-batch.
Lookup = DataFrame | Callable[[SparkSession], DataFrame]


def add_country_name(cases: DataFrame, lookup: DataFrame, others: list[str]) -> DataFrame:
    """The seven published columns of decoded case records, then the ``others``."""
    return enrich(cases, lookup, "country_code", ["country_name"]).select(*ENRICHED_FIELDS, *others)


def enriched_cases(spark: SparkSession, messages: DataFrame, lookup: DataFrame,
                   keep: list[str] | None = None, extra_fields: list[str] | None = None) -> DataFrame:
    """Decoded case records joined to the lookup: the seven published columns,
    then any ``extra_fields`` of the record and the message columns in ``keep``."""
    keep = list(keep or [])
    return add_country_name(decode_cases(spark, messages, keep=keep), lookup, [*(extra_fields or []), *keep])


def enrich_to_topic(spark: SparkSession, source: Topic, lookup: Lookup, target: Topic,
                    checkpoint: str, starting_offsets: str = "latest",
                    interval: str | None = None, drain: bool = False) -> StreamingQuery:
    """Publish each enriched case record as one JSON object; null fields are omitted.

    With a lookup that is loaded anew, a change to it shows from the next micro-batch
    on, and a recorded topic too gets the last uncommitted micro-batch again after a failure.
    """
    messages = read_topic(spark, source, starting_offsets)
    if callable(lookup):
        def publish(batch: DataFrame, batch_id: int) -> None:
            write_topic_batch(fjson.encode_json(add_country_name(batch, lookup(batch.sparkSession), [])), target)

        writer = decode_cases(spark, messages).writeStream.foreachBatch(publish)
        return with_trigger(with_checkpoint(writer, checkpoint), interval, drain).start()
    rows = enriched_cases(spark, messages, lookup)
    return write_topic(fjson.encode_json(rows), target, checkpoint, "update", interval, drain)


def enrich_cases_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the enriched case topic and return the published records, decoded."""
    run = run_dir(spark, "enrich_cases_to_topic")
    target = file_topic("enriched_cases", f"{run}/topic")
    drain(enrich_to_topic(spark, case_topic(tables_dir), _lookup(spark, tables_dir), target,
                          f"{run}/checkpoint", starting_offsets="earliest", drain=True))
    published = spark.read.schema("value string").parquet(target.path)
    return published.select(F.from_json("value", ENRICHED_SCHEMA).alias("r")).select("r.*")


def enriched_case_table(path: str) -> KeyedTable:
    return KeyedTable(path, ENRICHED_KEYS)


def enrich_to_table(spark: SparkSession, source: Topic, lookup: Lookup, table: KeyedTable,
                    checkpoint: str, starting_offsets: str = "latest",
                    interval: str | None = None, drain: bool = False,
                    on_result=None, log: str | None = None, applied: str | None = None) -> StreamingQuery:
    """Upsert the latest enriched figures per (country_code, location).

    Rows with a null key part are rejected and counted (see ``on_result``).  A
    row replaces the stored one only when it is not older by event time, then
    broker time, partition, offset and country name, so replaying a
    micro-batch leaves the table unchanged.  A lookup that is loaded anew shows its
    changes from the next micro-batch on.  With a folder ``applied`` to remember the
    lookup in, a change then also reaches the names already stored.
    """
    keep = ["timestamp", "partition", "offset"]
    cases = decode_cases(spark, read_topic(spark, source, starting_offsets), keep=keep)

    def named(rows: DataFrame) -> DataFrame:
        current = lookup(rows.sparkSession) if callable(lookup) else lookup
        if applied and callable(lookup):
            follow_lookup(rows.sparkSession, table, current, applied)
        return add_country_name(rows, current, ["eventTimeLong", *keep]).withColumnRenamed("timestamp", "broker_time")

    return upsert_stream(cases if callable(lookup) else named(cases), table, checkpoint, ENRICHED_ORDER, "if_not_older",
                         interval, drain, on_result, log, named if callable(lookup) else None)


def correct_country_names(spark: SparkSession, table: KeyedTable, lookup: DataFrame) -> int:
    """Give every stored row the name that ``lookup`` now has for its country code; returns how many changed.

    Of a code's names the greatest counts, as when records are enriched.  Only rows
    whose name differs are written, so a repeated correction changes nothing.
    """
    names = lookup.filter("country_code is not null").groupBy("country_code").agg(F.max("country_name").alias("_name"))
    stored = read_keyed_table(spark, table)
    changed = stored.join(bounded_broadcast(names), "country_code", "left").filter(
        ~F.col("_name").eqNullSafe(F.col("country_name"))).withColumn("country_name", F.col("_name"))
    changed = materialize(changed.select(stored.columns))
    return 0 if changed.isEmpty() else upsert_table(spark, changed, table).n_written


def follow_lookup(spark: SparkSession, table: KeyedTable, lookup: DataFrame, applied: str) -> None:
    """Correct the stored names if ``lookup`` is not the one that was applied last.

    ``applied`` is a folder that keeps each applied lookup's fingerprint.  It is
    entered after the correction, so one that was interrupted is done again.
    """
    rows = lookup.select(F.xxhash64("country_code", "country_name").alias("h")).agg(F.sum(F.col("h").cast("decimal(38,0)")), F.count("*"))
    now = "lookup {} {}".format(*rows.first())
    try:
        last = spark.read.schema("number long, fingerprint string").parquet(applied).orderBy(F.desc("number")).first()
    except AnalysisException:
        last = None
    if last is None or last.fingerprint != now:
        if last is not None:
            correct_country_names(spark, table, lookup)
        entry = spark.createDataFrame([((last.number if last else 0) + 1, now)], "number long, fingerprint string")
        entry.coalesce(1).write.mode("append").parquet(applied)


def upsert_enriched_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment upsert over the case topic; return the keyed table."""
    run = run_dir(spark, "upsert_enriched_cases")
    table = enriched_case_table(f"{run}/table")
    drain(enrich_to_table(spark, case_topic(tables_dir), _lookup(spark, tables_dir), table,
                          f"{run}/checkpoint", starting_offsets="earliest", drain=True,
                          log=f"{run}/upsert_log"))
    return read_keyed_table(spark, table).select(
        "country_code", "location", "country_name", "latitude", "longitude", "confirmed",
        "dead", "eventTimeLong")


def enrich_with_fresh_lookup(spark: SparkSession, source: Topic,
                             load_lookup: Callable[[SparkSession], DataFrame], target: str,
                             checkpoint: str, starting_offsets: str = "latest",
                             interval: str | None = None, drain: bool = False) -> StreamingQuery:
    """Enrich each micro-batch from a lookup loaded anew for that batch.

    A change to the lookup is seen from the next micro-batch on.  Output goes
    to ``target/batch_id=N``, replaced on a replay.
    """
    cases = decode_cases(spark, read_topic(spark, source, starting_offsets))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lookup = load_lookup(batch.sparkSession)
        out = enrich(batch, lookup, "country_code", ["country_name"]).select(*ENRICHED_FIELDS)
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = cases.writeStream.foreachBatch(write_batch)
    return with_trigger(with_checkpoint(writer, checkpoint), interval, drain).start()


def enrich_with_refreshing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the case topic, reloading the lookup table for every micro-batch."""
    run = run_dir(spark, "enrich_with_refreshing_lookup")
    path = table_path(tables_dir, LOOKUP_TABLE)
    drain(enrich_with_fresh_lookup(spark, case_topic(tables_dir), lambda s: s.read.parquet(path),
                                   f"{run}/enriched", f"{run}/checkpoint", "earliest", drain=True))
    schema = with_field(ENRICHED_SCHEMA, "batch_id", T.LongType())
    return spark.read.schema(schema).parquet(f"{run}/enriched").drop("batch_id")


# --- Latest figures and lookup checks --------------------------------------

def latest_cases(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Latest decoded figures per (country_code, location), exact text.

    Greatest event time wins; ties go to the later broker time, then larger
    partition, then larger offset.  Repeated deliveries are the same record.
    """
    cases = decode_cases(spark, messages, keep=["timestamp", "partition", "offset"])
    cases = cases.filter(F.col("country_code").isNotNull() & F.col("location").isNotNull()
                         & F.col("eventTimeLong").isNotNull())
    return latest_per_key(
        cases, ["country_code", "location"],
        ["eventTimeLong", "timestamp", "partition", "offset"],
        ["latitude", "longitude", "confirmed", "dead", "recovered", "eventTimeLong"])


def latest_case_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest case figures per place over the whole case topic."""
    return latest_cases(spark, read_topic_batch(spark, case_topic(tables_dir)))


def country_snapshot(latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Totals per (country_code, country_name) over the latest figures of each place."""
    named = enrich(latest, lookup, "country_code", ["country_name"])
    return named.groupBy("country_code", "country_name").agg(
        F.count("*").alias("n_places"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("dead").alias("dead"))


def country_case_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current confirmed and dead totals per country, named from the lookup."""
    latest = latest_case_per_place(spark, tables_dir)
    return country_snapshot(latest, read_table(spark, tables_dir, LOOKUP_TABLE))


def unmatched_codes(spark: SparkSession, messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Country codes of distinct case records that match no lookup code exactly."""
    cases = decode_cases(spark, messages, keep=DELIVERY_KEY).select(*DELIVERY_KEY, "country_code")
    cases = cases.filter(F.col("country_code").isNotNull())
    codes = bounded_broadcast(lookup.select("country_code").filter(F.col("country_code").isNotNull()))
    misses = cases.join(codes, "country_code", "left_anti")
    return dedupe_deliveries(misses).groupBy("country_code").agg(F.count("*").alias("n_records"))


def unmatched_case_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in the case topic that find no lookup row, with their record counts."""
    return unmatched_codes(spark, read_topic_batch(spark, case_topic(tables_dir)),
                           read_table(spark, tables_dir, LOOKUP_TABLE))


def repeated_codes(lookup: DataFrame) -> DataFrame:
    """Lookup codes listed more than once, with row and distinct-name counts."""
    return (lookup.filter(F.col("country_code").isNotNull())
            .groupBy("country_code")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("country_name").alias("n_names"))
            .filter(F.col("n_rows") >= 2))


def duplicate_lookup_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes that would multiply enriched rows."""
    return repeated_codes(read_table(spark, tables_dir, LOOKUP_TABLE))


def late_records(spark: SparkSession, messages: DataFrame, lateness_s: int = 3600) -> DataFrame:
    """Distinct case records that reached the broker more than ``lateness_s``
    seconds after their event time, with the lag in seconds rounded to the
    millisecond."""
    cases = decode_cases(spark, messages, keep=[*DELIVERY_KEY, "timestamp"])
    broker_us = F.unix_micros("timestamp")
    event_us = event_millis() * F.lit(1000)
    late = cases.filter(event_us.isNotNull()
                        & (broker_us - event_us > F.lit(lateness_s * 1_000_000)))
    late = dedupe_deliveries(late.select(*DELIVERY_KEY, "timestamp", "country_code", "location",
                                         "eventTimeLong"))
    return late.select(
        "partition", "offset", "country_code", "location", "eventTimeLong",
        F.col("timestamp").alias("broker_time"),
        (F.round((F.unix_micros("timestamp") - event_millis() * F.lit(1000)) / F.lit(1000.0))
         / F.lit(1000.0)).alias("lag_seconds"))


def late_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case records that arrived more than an hour after their event time."""
    return late_records(spark, read_topic_batch(spark, case_topic(tables_dir)))


# --- Streaming aggregates and dedupe ---------------------------------------

def hourly_counts_stream(spark: SparkSession, source: Topic, table: KeyedTable, checkpoint: str,
                         starting_offsets: str = "latest", interval: str | None = None,
                         drain: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Count distinct case records per country code and UTC hour of event time.

    One stream lands each delivery once, in ``checkpoint``/unique; a second one
    counts what has landed.  Without a watermark no record is ever too late, and
    an event time in the far future shuts out nothing: the state is one row per
    country code and hour.  Updated windows are upserted into ``table`` keyed by
    (country_code, window_start) after each micro-batch.  Returns the counting
    stream and the landing stream; watch both, since counting goes quiet if landing fails.
    """
    unique = f"{checkpoint}/unique"
    landing = dedupe_stream(spark, source, unique, f"{checkpoint}/landing", starting_offsets,
                            interval=interval, drain=drain)
    # The counting stream needs the folder that the first micro-batch creates.
    landing.awaitTermination() if drain else landing.processAllAvailable()
    limits = {k: v for k, v in dict(source.options).items() if k == "maxFilesPerTrigger"}
    landed = spark.readStream.schema(schemas.MESSAGE_SCHEMA).options(**limits).parquet(unique)
    cases = decode_cases(spark, landed).withColumn("event_time", F.timestamp_millis(event_millis()))
    counts = (cases.filter(F.col("country_code").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("country_code", F.window("event_time", "1 hour"))
              .agg(F.count("*").alias("n_records"), F.max("confirmed").alias("max_confirmed"))
              .select("country_code", F.col("window.start").alias("window_start"),
                      "n_records", "max_confirmed"))
    # Counts and maxima only grow, so "not smaller" is "not older": replayed
    # micro-batches change nothing.
    return upsert_stream(counts, table, f"{checkpoint}/counts", ["n_records", "max_confirmed"],
                         "if_not_older", interval, drain), landing


def stream_hourly_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly case counts per country code over the whole case topic."""
    run = run_dir(spark, "stream_hourly_case_counts")
    table = KeyedTable(f"{run}/table", ("country_code", "window_start"))
    for query in hourly_counts_stream(spark, case_topic(tables_dir), table, f"{run}/checkpoint", "earliest", drain=True):
        drain(query)
    return read_keyed_table(spark, table).select("country_code", "window_start", "n_records",
                                                 "max_confirmed")


def dedupe_case_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) of the case topic."""
    return dedupe_deliveries(read_topic_batch(spark, case_topic(tables_dir)))


def dedupe_stream(spark: SparkSession, source: Topic, target: str, checkpoint: str,
                  starting_offsets: str = "latest", method: str = "ranges",
                  retention: str | None = None, interval: str | None = None,
                  drain: bool = False) -> StreamingQuery:
    """Drop repeated deliveries before landing, with the seen keys kept in the
    checkpoint's state store.

    ``ranges`` (the default) keeps the seen offsets of each partition as sorted
    ranges per block of offsets: exact for any arrival order, and its state
    grows with the number of gaps rather than with the number of records.
    ``keys`` keeps every delivery key (Spark's ``dropDuplicates``); with
    ``retention`` (an interval of broker time) keys older than that are
    forgotten, which is exact when redeliveries come within that span.
    """
    msgs = read_topic(spark, source, starting_offsets)
    if method == "ranges":
        unique = first_deliveries(msgs)
    elif method == "keys" and retention:
        unique = msgs.withWatermark("timestamp", retention).dropDuplicates([*DELIVERY_KEY, "timestamp"])
    elif method == "keys":
        unique = msgs.dropDuplicates(DELIVERY_KEY)
    else:
        raise ValueError(f"unknown dedupe method {method!r}")
    return write_parquet_stream(unique, target, checkpoint, interval, drain)


def stream_dedupe_case_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the case topic without repeated deliveries, deduplicating in the stream."""
    run = run_dir(spark, "stream_dedupe_case_deliveries")
    drain(dedupe_stream(spark, case_topic(tables_dir), f"{run}/landed", f"{run}/checkpoint",
                        starting_offsets="earliest", drain=True))
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(f"{run}/landed")


# --- Topic audits ----------------------------------------------------------

def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts, distinct offsets and offset range per partition of the case topic."""
    return offsets_per_partition(read_topic_batch(spark, case_topic(tables_dir)))


REPLAY_START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def messages_from_time(messages: DataFrame, start: dt.datetime) -> DataFrame:
    """Per partition, every record from the first offset whose broker time is at or
    after ``start``, whatever its own time.  Partitions with no such record give nothing."""
    start_ts = F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)))
    firsts = (messages.filter(F.col("timestamp") >= start_ts)
              .groupBy("topic", "partition").agg(F.min("offset").alias("_first")))
    # One row per topic partition: small, and checked before it is broadcast.
    firsts = bounded_broadcast(materialize(firsts))
    joined = messages.join(firsts, ["topic", "partition"])
    return joined.filter(F.col("offset") >= F.col("_first")).select(*schemas.MESSAGE_COLUMNS)


def replay_from_time(spark: SparkSession, topic: Topic, start: dt.datetime) -> DataFrame:
    """Re-read ``topic`` from ``start``: a broker resolves the offsets itself;
    a recorded topic is cut with :func:`messages_from_time`."""
    if topic.is_kafka:
        from feedline.sources.topics import kafka_source_options
        opts = kafka_source_options(topic, starting_timestamp=int(start.timestamp() * 1000))
        opts["endingOffsets"] = "latest"
        return spark.read.format("kafka").options(**opts).load()
    return messages_from_time(read_topic_batch(spark, topic), start)


def replay_cases_from_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case topic re-read from 2026-05-01 00:00 UTC in each partition."""
    return replay_from_time(spark, case_topic(tables_dir), REPLAY_START)


def sample_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent sample of distinct case records, fixed by its seed."""
    return sample_deliveries(read_topic_batch(spark, case_topic(tables_dir)), 0.01, seed=20260301)


# --- Approximate statistics ------------------------------------------------

def places_per_country(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct place names per country code (HyperLogLog++)."""
    return (cases.filter(F.col("country_code").isNotNull() & F.col("location").isNotNull())
            .groupBy("country_code")
            .agg(F.approx_count_distinct("location", rsd).cast("double").alias("approx_places")))


def approx_distinct_places_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct places report per country code, estimated."""
    return places_per_country(_cases_batch(spark, tables_dir))


def confirmed_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and estimated median and 95th percentile of confirmed per code.

    Expects one row per record.  The estimates are values of the group whose
    rank is within ``n / accuracy`` of the exact rank.
    """
    kept = cases.filter(F.col("country_code").isNotNull() & F.col("confirmed").isNotNull())
    return kept.groupBy("country_code").agg(
        F.count("*").alias("n"),
        F.percentile_approx("confirmed", 0.5, accuracy).alias("p50"),
        F.percentile_approx("confirmed", 0.95, accuracy).alias("p95"))


def approx_confirmed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of confirmed counts per code, over distinct records."""
    cases = _cases_batch(spark, tables_dir, keep=DELIVERY_KEY)
    cases = cases.select(*DELIVERY_KEY, "country_code", "confirmed")
    cases = cases.filter(F.col("country_code").isNotNull() & F.col("confirmed").isNotNull())
    return confirmed_quantiles(dedupe_deliveries(cases))


# --- Relay -----------------------------------------------------------------

def relay_topic(spark: SparkSession, source: Topic, target: Topic, checkpoint: str,
                keep_key: bool = True, starting_offsets: str = "latest",
                interval: str | None = None, drain: bool = False) -> StreamingQuery:
    """Forward every record's key and value (or the value alone) as text."""
    msgs = decode_messages(read_topic(spark, source, starting_offsets), keep_key=keep_key)
    return write_topic(msgs, target, checkpoint, "append", interval, drain)


def relay_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the whole case topic from its earliest offset; return what was published."""
    run = run_dir(spark, "relay_case_messages")
    target = file_topic("cases_relay", f"{run}/topic")
    drain(relay_topic(spark, case_topic(tables_dir), target, f"{run}/checkpoint",
                      starting_offsets="earliest", drain=True))
    return spark.read.schema("key string, value string").parquet(target.path)
