"""Lookup joins beside large lookups, flags, and the keyed-table load and inspection jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from feedline.operators.enrich import enrich


def test_hot_and_null_codes_join_beside_a_large_lookup(spark):
    codes = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 5 == 0, None).otherwise(F.concat(F.lit("c"), F.col("id") % 40))
    rows = spark.range(2000).withColumn("code", codes)
    lookup = spark.createDataFrame([("hot", "H"), ("hot", "H2"), (None, "N"), *[(f"c{i}", str(i)) for i in range(30)]], "code string, name string")
    plain = enrich(rows, lookup, "code", ["name"])
    spread = enrich(rows, lookup, "code", ["name"], max_broadcast_rows=3)
    assert spread.columns == plain.columns
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
    # The 2,000 joined rows of the hot code stay spread out; only the 800 of other codes are shuffled, here to one task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = enrich(rows, lookup, "code", ["name"], max_broadcast_rows=3).groupBy(F.spark_partition_id()).count()
        assert max(r["count"] for r in sizes.collect()) <= 800
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
