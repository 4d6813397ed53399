"""Latest row per key.

The winner of each key is picked with one aggregation of ``max(struct(order,
row))``: the aggregation is partial on the map side, so a key holding a large
share of all rows is reduced inside each task before the shuffle, and no task
ever holds a whole group.  Struct comparison is lexicographic with null lowest,
which gives the tie-break order for free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``order_by`` (null lowest).

    ``columns`` are the payload columns returned next to the keys (default: all
    other columns).  Remaining ties are broken by the payload columns in order,
    so the result is deterministic; exact repeats collapse to one row.
    """
    payload = columns if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p{i}").alias(c) for i, c in enumerate(payload)])
