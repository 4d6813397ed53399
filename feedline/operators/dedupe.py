"""Collapsing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A record is identified by where the broker stored it.
DELIVERY_KEY = ["topic", "partition", "offset"]


def dedupe_deliveries(df: DataFrame, keys: list[str] | None = None,
                      copies_identical: bool = True) -> DataFrame:
    """One row per delivery key; repeated deliveries of a record collapse to one.

    A topic redelivers a record unchanged, so rows sharing a delivery key are
    identical in every column and ``distinct()`` gives one row per key.  It
    plans as a hash aggregation, combined in each task before the shuffle, with
    no sort.  Pass ``copies_identical=False`` when rows sharing a key may
    differ; then one of them is kept per key (a sort-based aggregation).
    Records with different offsets but equal payloads are all kept.
    """
    keys = keys or DELIVERY_KEY
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"delivery key columns missing: {missing}")
    return df.distinct() if copies_identical else df.dropDuplicates(keys)
