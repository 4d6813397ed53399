"""Jobs on tables that are folders of several files, as Spark writes them.  All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedline.functions.schemas import MESSAGE_SCHEMA
from feedline.plans import cases, transactions

SENT = dt.datetime(2026, 4, 1, 12)


def _case(place, confirmed):
    return json.dumps({"location": place, "country_code": "aa", "latitude": 1.0, "longitude": 2.0, "confirmed": confirmed,
                       "dead": 0, "eventTimeLong": 1_775_044_800_000})


def _transaction(n):
    return f"{n % 3}|2026-04-01 1{n % 4}:00:00|shop|food|{n}.5|town|state|zip|0|0|{n % 2}|t{n}{n % 10}"


VALUES = {
    "case_messages": [_case("x", 1), _case("y", 2), _case("y", 3), '{"location":"bro', "[]"],
    "geo_messages": ['{"city":"bro', "[]", "{}"],
    "txn_messages": [_transaction(n) for n in range(40)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, values in VALUES.items():
        rows = [(None, value.encode(), name, 0, offset, SENT, 0) for offset, value in enumerate(values)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(2).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("aa", "Land")], "country_code string, country_name string").repartition(2).write.parquet(
        f"{root}/country_lookup.parquet")
    return root


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_fresh_lookup(spark, tables):
    assert _rows(cases.enrich_with_refreshing_lookup(spark, tables), "location", "country_name") == [
        ("x", "Land"), ("y", "Land"), ("y", "Land"), (None, None), (None, None)]


def test_case_quarantine(spark, tables):
    assert _rows(cases.quarantine_case_payloads(spark, tables), "offset") == [(3,), (4,)]


def test_review_of_scored_transactions(spark, tables):
    found = _rows(transactions.score_transactions_stream(spark, tables), "record")
    assert found and {record for record, in found} <= set(VALUES["txn_messages"])


def test_hourly_counts(spark, tables):
    assert _rows(cases.stream_hourly_case_counts(spark, tables), "country_code", "n_records", "max_confirmed") == [("aa", 3, 3)]


def test_fraud_model(spark, tables):
    assert transactions.train_fraud_model(spark, tables).count() == sum(v[-1] in "0123" for v in VALUES["txn_messages"])


def test_latest_enriched_cases(spark, tables):
    assert _rows(cases.upsert_enriched_cases(spark, tables), "location", "country_name", "confirmed") == [("x", "Land", 1), ("y", "Land", 3)]
