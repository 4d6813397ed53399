"""Latest row per key, checked against a brute-force pick in Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedline.operators.latest import latest_per_key

ROW = st.tuples(st.sampled_from(["a", "b", " a", "A"]), st.one_of(st.none(), st.integers(0, 3)),
                st.integers(0, 2), st.one_of(st.none(), st.sampled_from(["x", "y", "z"])))


def brute_force(rows):
    """Greatest (t, seq, v) per key with None lowest."""
    def rank(r):
        return tuple((0, 0) if v is None else (1, v) for v in (r[1], r[2], r[3]))
    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=12))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, seq int, v string")
    got = latest_per_key(df, ["k"], ["t", "seq"], ["t", "seq", "v"]).orderBy("k").collect()
    assert [tuple(r) for r in got] == brute_force(rows)
