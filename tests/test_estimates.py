"""Queries without an exact result, checked against exact values, bounds and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from feedline.plans import cases, cases_sql, transactions
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_distinct_places_within_five_percent(spark, sf_dir):
    got = {r.country_code: r.approx_places for r in cases.approx_distinct_places_per_country(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, f"""SELECT country_code, count(DISTINCT location)
        FROM ({cases_sql.DECODED_CASES_SQL}) WHERE country_code IS NOT NULL AND location IS NOT NULL
        GROUP BY 1""")
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r.country_code: r for r in cases.approx_confirmed_quantiles(spark, sf_dir).collect()}
    _, rows = duckdb_rows(sf_dir, f"""SELECT DISTINCT topic, "partition", "offset", country_code, confirmed
        FROM ({cases_sql.DECODED_CASES_SQL}) WHERE country_code IS NOT NULL AND confirmed IS NOT NULL""")
    groups = defaultdict(list)
    for *_key, code, confirmed in rows:
        groups[code].append(confirmed)
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code].n == n
        for q, est in ((0.5, got[code].p50), (0.95, got[code].p95)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (code, q, est)


def test_sample_size_and_seed(spark, sf01):
    first = cases.sample_case_messages(spark, sf01)
    rows = {(r.topic, r.partition, r.offset) for r in first.collect()}
    n_distinct = cases.dedupe_case_deliveries(spark, sf01).count()
    bound = 4 * math.sqrt(0.0099 * n_distinct) + 1
    assert abs(len(rows) - 0.01 * n_distinct) <= bound
    assert first.count() == len(rows)
    again = {(r.topic, r.partition, r.offset) for r in cases.sample_case_messages(spark, sf01).collect()}
    assert again == rows


def test_ingest_time_is_one_value_within_the_run(spark, sf_dir):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    df = cases.land_cases_with_ingest_time(spark, sf_dir)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.insert_timestamp for r in df.select("insert_timestamp").distinct().collect()}
    assert stamps and all(start <= s <= end for s in stamps) and None not in stamps
    assert df.drop("insert_timestamp").exceptAll(cases.land_case_messages(spark, sf_dir)).count() == 0
    assert df.count() == cases.land_case_messages(spark, sf_dir).count()


def test_fraud_model_held_out_accuracy(spark, sf01):
    scored = transactions.train_fraud_model(spark, sf01)
    positives = scored.filter("label = 1").count()
    assert positives >= 50
    assert scored.filter("score < 0 OR score > 1").count() == 0
    assert transactions.area_under_roc(scored) >= 0.70
    assert scored.select("trans_num").distinct().count() == scored.count()
    assert scored.filter(~transactions.is_test_record()).count() == 0


def test_scoring_stream_routes_only_high_scores(spark, sf_dir):
    routed = transactions.score_transactions_stream(spark, sf_dir)
    assert routed.filter(f"score < {transactions.REVIEW_THRESHOLD}").count() == 0
    assert routed.filter("trans_num IS NULL OR record IS NULL").count() == 0
