"""Exact stream dedupe of deliveries with compact state.

Offsets of a topic partition are dense integers, so the set of offsets already
seen is kept as sorted ranges rather than one state entry per record.  State is
grouped by (topic, partition, offset block): a partition holding a large share
of all records is spread over many groups and tasks, each group's state stays a
handful of ranges when records arrive roughly in order, and any arrival order
is still handled exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from feedline.functions.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA

# Offsets per state group.
OFFSET_BLOCK = 1 << 16
RANGE_STATE = "starts array<bigint>, ends array<bigint>"


def _first_deliveries():
    # Runs on executors: self-contained, so it pickles by value.
    def emit(key, batches, state):
        import numpy as np
        import pandas as pd

        if state.exists:
            starts, ends = state.get
            starts = np.asarray(starts, dtype=np.int64)
            ends = np.asarray(ends, dtype=np.int64)
        else:
            starts = ends = np.empty(0, dtype=np.int64)
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.drop_duplicates(subset=["offset"])
        offsets = pdf["offset"].to_numpy(dtype=np.int64)
        if len(starts):
            slot = np.searchsorted(starts, offsets, side="right") - 1
            seen = (slot >= 0) & (offsets <= ends[np.clip(slot, 0, None)])
        else:
            seen = np.zeros(len(offsets), dtype=bool)
        fresh = pdf[~seen]
        merged = np.sort(np.concatenate([
            np.concatenate([np.arange(s, e + 1) for s, e in zip(starts, ends)]) if len(starts) else
            np.empty(0, dtype=np.int64),
            fresh["offset"].to_numpy(dtype=np.int64)]))
        if len(merged):
            breaks = np.flatnonzero(np.diff(merged) != 1)
            new_starts = np.concatenate([merged[:1], merged[breaks + 1]])
            new_ends = np.concatenate([merged[breaks], merged[-1:]])
            state.update((new_starts.tolist(), new_ends.tolist()))
        yield fresh[MESSAGE_COLUMNS]
    return emit


def first_deliveries(stream: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The first delivery of each (topic, partition, offset) of a message stream."""
    blocks = stream.select(*MESSAGE_COLUMNS).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block)))
    grouped = blocks.groupBy("topic", "partition", "_block")
    return grouped.applyInPandasWithState(
        _first_deliveries(), MESSAGE_SCHEMA, RANGE_STATE, "append", GroupStateTimeout.NoTimeout)
