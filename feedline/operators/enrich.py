"""Lookup enrichment with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or under this many rows are broadcast to every task; larger ones
# join by shuffle, where adaptive execution may still pick a broadcast at runtime.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only after checking it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the frame turns out to be large.
    """
    if small.isStreaming:
        return small
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


# A key with more than this share of all rows is hot; so there are at most ten thousand hot keys.
HOT_SHARE = 1e-4
HOT_ROWS = 100


def join_spread(rows: DataFrame, side: DataFrame, on: str, key: str, how: str = "inner") -> DataFrame:
    """Join batch ``rows`` to ``side`` where ``on`` equals ``key``, without gathering a hot key's rows in one task.

    Rows of hot keys stay where they are and meet a broadcast copy of those keys'
    part of ``side``, at most ten thousand keys of it; the others are shuffled.  ``rows``
    is read twice more to count keys.  ``how`` is ``inner`` or ``left``; null keys match
    nothing and are not shuffled.  ``key`` must not repeat often in ``side``.
    """
    counts = rows.filter(F.col(on).isNotNull()).groupBy(F.col(on).alias("_hot")).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("count") > max(HOT_ROWS, total * HOT_SHARE)).select("_hot"))
    known = rows.join(hot, F.col(on) == F.col("_hot"), "left")
    some = side.join(hot, F.col(key) == F.col("_hot"), "left_semi")
    near = known.filter("_hot is not null").drop("_hot").join(F.broadcast(some), F.col(on) == F.col(key), how)
    far = known.filter("_hot is null").drop("_hot")
    joined = near.unionByName(far.filter(F.col(on).isNotNull()).join(side, F.col(on) == F.col(key), how))
    return joined if how == "inner" else joined.unionByName(far.filter(F.col(on).isNull()), allowMissingColumns=True)


def enrich(df: DataFrame, lookup: DataFrame, on: str, columns: list[str],
           max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left outer equi-join of ``df`` to ``lookup`` on ``on``, adding ``columns``.

    Matching is exact and case-sensitive, null keys never match, unmatched rows
    get nulls, and a key listed twice in the lookup gives two rows.  Works on a
    stream joined to a static lookup.  Beside a lookup too large to broadcast, hot and
    null keys are not gathered in one task.
    """
    side = lookup.select(F.col(on).alias("_lookup_key"), *columns).filter(F.col("_lookup_key").isNotNull())
    large = side.limit(max_broadcast_rows + 1).count() > max_broadcast_rows
    if large and not df.isStreaming:
        return join_spread(df, side, on, "_lookup_key", "left").drop("_lookup_key")
    side = side if large else F.broadcast(side)
    joined = df.join(side, F.col(on) == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")
