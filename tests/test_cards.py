"""Card security jobs against the SQL stating them, and on late and repeated records made up here."""

from __future__ import annotations

import pytest

from feedline.plans import cards, cards_sql
from feedline.sources.topics import file_topic
from feedline.streaming.controls import drain
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (cards.compromised_merchants, cards_sql.COMPROMISED_MERCHANTS_SQL),
    (cards.hold_cards_after_fraud, cards_sql.HOLD_CARDS_AFTER_FRAUD_SQL)])
def test_matches_expected_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def _text(card, time, flag="0", merchant="shop"):
    return f"{card}|{time}|{merchant}|c|1|t|s|z|0|0|{flag}|n"


def _messages(spark, records):
    rows = [(None, value.encode(), "transactions", 0, offset) for offset, value in records]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").selectExpr(
        "*", "timestamp'2026-03-01' AS timestamp", "0 AS timestampType")


def test_exposure_counts_cards_once_and_only_before_their_first_fraud(spark):
    records = [_text("a", "2026-03-01 00:00:00"), _text("a", "2026-03-02 00:00:00"), _text("a", "2026-03-31 00:00:00", "1", "web"),
               _text("a", "2026-04-02 00:00:00", "1", "shop"), _text("b", "2026-03-01 00:00:00"),
               _text("a", "2026-02-28 23:59:59", merchant="old"), _text("", "2026-03-30 00:00:00", merchant="none")]
    messages = _messages(spark, enumerate(records))
    got = cards.merchant_exposure(cards.dated_transactions(messages.union(messages)))
    assert [tuple(r) for r in got.collect()] == [("shop", 2, 1, 0.5)]


def test_late_flags_hold_earlier_records_once_across_restarts(spark, scratch):
    source, target = file_topic("transactions", f"{scratch}/in"), file_topic("hold", f"{scratch}/out")
    batches = [
        [(1, _text("a", "2026-03-01 23:00:00")), (2, _text("a", "2026-03-02 22:00:00")), (3, _text("b", "2026-03-02 01:00:00"))],
        # The fraud arrives after the records it holds, and twice.
        [(4, _text("a", "2026-03-01 22:30:00", "1")), (4, _text("a", "2026-03-01 22:30:00", "1"))],
        # Another fraud that holds offset 2 again, a repeated record, and the first second outside the day.
        [(5, _text("a", "2026-03-02 10:00:00", "1")), (1, _text("a", "2026-03-01 23:00:00")), (6, _text("a", "2026-03-03 10:00:01"))],
    ]
    for records in batches:
        _messages(spark, records).write.mode("append").parquet(source.path)
        drain(cards.hold_cards(spark, source, target, f"{scratch}/checkpoint", "earliest", drain=True))
    held = spark.read.schema("key string, value string").parquet(target.path).selectExpr("get_json_object(key, '$.offset')").collect()
    assert sorted(int(r[0]) for r in held) == [1, 2, 5]
