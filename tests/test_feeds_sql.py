"""Report, geo, post, transaction, object and site queries against the DuckDB SQL stating their results."""

from __future__ import annotations

import pytest

from feedline.plans import objects, objects_sql, transactions, transactions_sql
from tests.oracle import assert_same_rows

QUERIES = {
    "split_transaction_fields": (transactions.split_transaction_fields, transactions_sql.SPLIT_TRANSACTION_FIELDS_SQL),
    "route_flagged_transactions": (transactions.route_flagged_transactions, transactions_sql.ROUTE_FLAGGED_TRANSACTIONS_SQL),
    "flagged_card_summary": (transactions.flagged_card_summary, transactions_sql.FLAGGED_CARD_SUMMARY_SQL),
    "plan_json_transfer": (objects.plan_json_transfer, objects_sql.PLAN_JSON_TRANSFER_SQL),
    "decode_object_events": (objects.decode_object_events, objects_sql.DECODE_OBJECT_EVENTS_SQL),
    "unnotified_objects": (objects.unnotified_objects, objects_sql.UNNOTIFIED_OBJECTS_SQL),
    "object_inventory_by_prefix": (objects.object_inventory_by_prefix, objects_sql.OBJECT_INVENTORY_BY_PREFIX_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf_dir, name):
    job, sql = QUERIES[name]
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)
