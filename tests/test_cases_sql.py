"""Case-feed queries against the DuckDB SQL stating their results over the recorded tables."""

from __future__ import annotations

import pytest

from feedline.plans import cases, cases_sql
from tests.oracle import assert_same_rows

QUERIES = {
    "land_case_messages": (cases.land_case_messages, cases_sql.LAND_CASE_MESSAGES_SQL),
    "parse_case_payloads_partial": (cases.parse_case_payloads_partial, cases_sql.PARSE_CASE_PAYLOADS_PARTIAL_SQL),
    "quarantine_case_payloads": (cases.quarantine_case_payloads, cases_sql.QUARANTINE_CASE_PAYLOADS_SQL),
    "land_cases_by_day": (cases.land_cases_by_day, cases_sql.LAND_CASES_BY_DAY_SQL),
    "enrich_cases_to_topic": (cases.enrich_cases_to_topic, cases_sql.ENRICH_CASES_TO_TOPIC_SQL),
    "enrich_with_refreshing_lookup": (cases.enrich_with_refreshing_lookup, cases_sql.ENRICH_WITH_REFRESHING_LOOKUP_SQL),
    "upsert_enriched_cases": (cases.upsert_enriched_cases, cases_sql.UPSERT_ENRICHED_CASES_SQL),
    "latest_case_per_place": (cases.latest_case_per_place, cases_sql.LATEST_CASE_PER_PLACE_SQL),
    "country_case_snapshot": (cases.country_case_snapshot, cases_sql.COUNTRY_CASE_SNAPSHOT_SQL),
    "unmatched_case_codes": (cases.unmatched_case_codes, cases_sql.UNMATCHED_CASE_CODES_SQL),
    "duplicate_lookup_codes": (cases.duplicate_lookup_codes, cases_sql.DUPLICATE_LOOKUP_CODES_SQL),
    "late_case_messages": (cases.late_case_messages, cases_sql.LATE_CASE_MESSAGES_SQL),
    "stream_hourly_case_counts": (cases.stream_hourly_case_counts, cases_sql.STREAM_HOURLY_CASE_COUNTS_SQL),
    "dedupe_case_deliveries": (cases.dedupe_case_deliveries, cases_sql.DEDUPE_CASE_DELIVERIES_SQL),
    "stream_dedupe_case_deliveries": (cases.stream_dedupe_case_deliveries, cases_sql.STREAM_DEDUPE_CASE_DELIVERIES_SQL),
    "topic_partition_offsets": (cases.topic_partition_offsets, cases_sql.TOPIC_PARTITION_OFFSETS_SQL),
    "replay_cases_from_timestamp": (cases.replay_cases_from_timestamp, cases_sql.REPLAY_CASES_FROM_TIMESTAMP_SQL),
    "relay_case_messages": (cases.relay_case_messages, cases_sql.RELAY_CASE_MESSAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf_dir, name):
    job, sql = QUERIES[name]
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)
