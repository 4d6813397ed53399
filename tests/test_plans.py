"""Physical plans: landing has no shuffle, each payload is parsed once, no
Python runs on row paths, lookups are broadcast after a size check, and
aggregations combine before their shuffle."""

from __future__ import annotations

from feedline.plans import cases, transactions
from feedline.plans.common import decode_cases
from feedline.sources.topics import kafka_source_options, kafka_topic, read_topic, read_topic_batch, secured_options


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_decode_has_no_shuffle_and_one_parse(spark, sf_dir):
    stream = decode_cases(spark, read_topic(spark, cases.case_topic(sf_dir)))
    assert stream.isStreaming
    plan = _plan(decode_cases(spark, read_topic_batch(spark, cases.case_topic(sf_dir))))
    assert "Exchange" not in plan
    assert plan.count("from_json") == 1
    assert "EvalPython" not in plan


def test_filters_do_not_repeat_the_parse(spark, sf_dir):
    for df in (cases.latest_case_per_place(spark, sf_dir), cases.late_case_messages(spark, sf_dir),
               cases.unmatched_case_codes(spark, sf_dir)):
        assert _plan(df).count("from_json") == 1


def test_enrichment_broadcasts_the_checked_lookup(spark, sf_dir):
    plan = _plan(cases.enriched_cases(spark, read_topic_batch(spark, cases.case_topic(sf_dir)),
                                      cases._lookup(spark, sf_dir)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_aggregations_combine_before_the_shuffle(spark, sf_dir):
    for df in (cases.latest_case_per_place(spark, sf_dir), transactions.flagged_card_summary(spark, sf_dir),
               cases.topic_partition_offsets(spark, sf_dir)):
        plan = _plan(df)
        assert "partial_" in plan or "HashAggregate(keys=[topic" in plan
        assert "EvalPython" not in plan


def test_dedupe_is_a_hash_aggregation(spark, sf_dir):
    plan = _plan(cases.dedupe_case_deliveries(spark, sf_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(cases.latest_case_per_place(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "key" not in scan.split("ReadSchema")[1].split("struct<")[1].split(",")[0]
    assert "timestampType" not in scan


def test_kafka_options_carry_start_and_security():
    # Broker names, truststore path and password are made up for the test.
    topic = kafka_topic("cases", "b1:9093,b2:9093",
                        secured_options(truststore="/etc/ts.jks", truststore_password="made-up-for-test",
                                        mechanism="PLAIN"))
    opts = kafka_source_options(topic, "earliest", fail_on_data_loss=False, max_offsets_per_trigger=1000,
                                min_partitions=4000)
    assert opts["minPartitions"] == "4000"
    assert opts["subscribe"] == "cases" and opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "false" and opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["kafka.bootstrap.servers"] == "b1:9093,b2:9093"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.ssl.truststore.location"] == "/etc/ts.jks"
    tolerant = kafka_topic("cases", "b1:9093", {"failOnDataLoss": "false"})
    assert kafka_source_options(tolerant)["failOnDataLoss"] == "false"
    by_time = kafka_source_options(topic, starting_timestamp=1777593600000)
    assert by_time["startingTimestamp"] == "1777593600000" and "startingOffsets" not in by_time


def test_transaction_records_are_split_once(spark, sf_dir):
    for df in (transactions.flagged_card_summary(spark, sf_dir), transactions.split_transaction_fields(spark, sf_dir),
               transactions.labelled_transactions(read_topic_batch(spark, transactions.txn_topic(sf_dir)))):
        assert _plan(df).count("split(") == 1


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_dir):
    from pyspark.sql import functions as F

    def snapshot():
        by_day = cases.land_cases_by_day(spark, sf_dir).select(F.col("event_day").cast("string"), "eventTimeLong")
        hourly = cases.stream_hourly_case_counts(spark, sf_dir).select(
            "country_code", F.unix_micros("window_start"), "n_records")
        late = cases.late_case_messages(spark, sf_dir).select("partition", "offset", "lag_seconds")
        replay = cases.replay_cases_from_timestamp(spark, sf_dir).select("partition", "offset")
        reports = transactions.labelled_transactions(read_topic_batch(spark, transactions.txn_topic(sf_dir)))
        hours = transactions.transaction_features(reports).select("trans_num", "hour")
        return [sorted(map(tuple, df.collect()), key=repr) for df in (by_day, hourly, late, replay, hours)]

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for name, b, a in zip(["by_day", "hourly", "late", "replay", "hours"], before, after):
        assert b == a, (name, sorted(set(b) - set(a))[:3], sorted(set(a) - set(b))[:3])
