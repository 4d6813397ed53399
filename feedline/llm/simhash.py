"""Near-duplicate documents by SimHash fingerprints and fuzzy hashing with the Golay code.

A fingerprint's 64 bits fall into three segments.  The perfect binary Golay code
has one codeword within three bits of any 23-bit word; a word exactly three bits
away also lists its five codewords at distance four.  Two segments that differ
in at most two bits then always share a listed codeword.  Of three segments with
at most four differing bits in all, some two hold at most two of them, so linked
fingerprints meet under a pair of codewords, where their distance is verified.
"""

from __future__ import annotations

import re
import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.operators.components import connected_components
from feedline.operators.enrich import join_spread
from feedline.session import materialize

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
LANES = np.uint64(0x0101010101010101)
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY = 0b101011100011  # generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CROWD = 2048  # members of a bucket that one task compares with each other


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash over all shingles of ``words`` words, each hashed by XXH64 with seed 42.

    A text with fewer words is one shingle; one without words has fingerprint zero.
    """
    import xxhash

    found = WORD.findall((text or "").encode("utf-8", "replace").translate(LOWER))
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    count = max(1, len(found) - words + 1)
    spans = zip(starts[:count].tolist(), ends[min(words, len(found)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.zeros(-(-count // 255) * 255, np.uint64)
    hashes[:count] = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, count)
    # Add up eight bits at a time, each in a byte of its own, which holds sums of up to 255 hashes.
    ones = np.zeros(64, np.int64)
    for bit in range(8):
        sums = ((hashes.reshape(-1, 255) >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
        ones[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist())


def add_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""
    def encode(batches):
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits bigint")


def codeword_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of 23-bit words by their low 12 and high 11 bits, and per remainder the errors to undo.

    The errors are the one pattern of up to three bits, then the patterns of four
    bits with the same remainder where the first has three bits, else the first again.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    single = [remainder(1 << i) for i in range(23)]
    low, high = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)
    for i in range(23):
        table, bit = (low, i) if i < 12 else (high, i - 12)
        table ^= np.where(np.arange(len(table)) >> bit & 1, single[i], 0)
    errors: dict[int, list[int]] = {}
    for size in range(5):
        for bits in combinations(range(23), size):
            key = 0
            for i in bits:
                key ^= single[i]
            patterns = errors.setdefault(key, [])
            if size < 4 or patterns[0].bit_count() == 3:
                patterns.append(sum(1 << i for i in bits))
    return np.stack([low, np.resize(high, len(low))]), np.array([(errors[k] * 6)[:6] for k in range(1 << 11)], np.int64)


def bucket_keys(bits: np.ndarray, remainders: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row index and key of each bucket that the fingerprints ``bits`` (unsigned) fall into."""
    listed = []
    for first, length in SEGMENTS:
        word = ((bits >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
        undo = errors[remainders[0, word & 0xFFF] ^ remainders[1, word >> 12]]
        codes = (word[:, None] ^ undo) >> 11  # the 12 message bits name a codeword
        listed.append((codes, np.concatenate([np.ones((len(bits), 1), bool), undo[:, 1:] != undo[:, :1]], axis=1)))
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        key = (pair << 24) | (listed[i][0][:, :, None] << 12) | listed[j][0][:, None, :]
        row, a, b = np.nonzero(listed[i][1][:, :, None] & listed[j][1][:, None, :])
        rows.append(row)
        keys.append(key[row, a, b])
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per value that joins the same values as the links ``a`` - ``b`` do."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(values))
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    away = np.flatnonzero(root != np.arange(len(values)))
    return values[away], values[root[away]]


def close_members(keys: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``bits`` under equal ``keys`` (sorted) that differ in at most ``distance`` bits."""
    a, b = np.empty(0, bits.dtype), np.empty(0, bits.dtype)
    at, step = np.arange(len(keys) - 1), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= distance]
        a, b = np.concatenate([a, bits[near]]), np.concatenate([b, bits[near + step]])
        if len(a) > 1 << 20:
            a, b = spanning_links(a, b)
        step += 1
    return spanning_links(a, b)


def link_fingerprints(prints: DataFrame, distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``bits`` differing in at most ``distance`` <= 4 bits.

    Within a bucket only enough links to hold linked members together are kept.
    The members of a bucket of more than ``crowd`` are linked in another exact way:
    see ``link_crowded``.
    """
    if not 0 <= distance <= 4:
        raise ValueError("segments guarantee a shared bucket for up to 4 differing bits")
    tables = codeword_tables()

    def spread(batches):
        for batch in batches:
            all_bits = batch.column("bits").to_numpy()
            for start in range(0, len(all_bits), 4096):
                bits = all_bits[start:start + 4096]
                rows, keys = bucket_keys(bits.view(np.uint64), *tables)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(bits[rows])], ["bucket", "bits"])

    def meet(batches):
        def links(keys, bits):
            a, b = close_members(keys, bits, distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        keys, bits, skipped = np.empty(0, np.int32), np.empty(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column("bucket").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy()])
            # Hold back the last bucket, which may go on; hand over the members of crowded ones.
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.append(starts, len(keys)))
            large = (sizes > crowd) | (keys[starts] == skipped if skipped is not None else False)
            done = np.repeat(large, sizes)
            if done.any():
                yield pa.RecordBatch.from_arrays([pa.array(bits[done]), pa.nulls(done.sum(), pa.int64())], ["a", "b"])
            last = np.arange(len(keys)) >= (starts[-1] if len(starts) else 0)
            yield links(keys[~done & ~last], bits[~done & ~last])
            skipped = keys[-1] if len(keys) and large[-1] else None
            keys, bits = keys[last & ~done], bits[last & ~done]
        yield links(keys, bits)

    met = prints.select("bits").distinct().mapInArrow(spread, "bucket int, bits bigint").repartition(
        F.col("bucket")).sortWithinPartitions("bucket").mapInArrow(meet, "a bigint, b bigint")
    met = materialize(met.distinct())
    crowded = met.filter("b is null").select(F.col("a").alias("bits"))
    return met.filter("b is not null").union(link_crowded(crowded, distance))


def link_crowded(prints: DataFrame, distance: int) -> DataFrame:
    """Links that join all ``bits`` within ``distance`` of each other, at a cost linear in their number.

    Two values differ in at most ``distance`` bits just if some centre lies within
    half of it (rounded down) of one and the rest of it of the other.  Each value
    is listed under all centres near it; a list holds at most a few thousand
    values, and one close to the centre links to all of them.
    """
    half = distance // 2
    masks = [sum(1 << i for i in bits) for n in range(distance - half + 1) for bits in combinations(range(64), n)]
    flips = np.array(masks, np.uint64).view(np.int64).tolist()
    listed = prints.distinct().select("bits", F.explode(F.lit(flips)).alias("flip")).select(
        "bits", F.bit_count("flip").alias("away"), F.col("bits").bitwiseXOR(F.col("flip")).alias("centre"))
    hub = F.min(F.when(F.col("away") <= half, F.col("bits"))).over(Window.partitionBy("centre"))
    return listed.select(hub.alias("a"), F.col("bits").alias("b")).filter("a != b").distinct()


def group_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest id in the group) for every row of ``docs``.  Null and empty texts
    have fingerprint zero and group like any other.  Equal fingerprints are
    compared once, however many documents share them.
    """
    prints = materialize(add_fingerprints(docs, words))
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(link_fingerprints(prints, distance, crowd))
    rooted = materialize(firsts.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")))
    smallest = materialize(rooted.groupBy(F.col("root").alias("_root")).agg(F.min("first").alias("component_id")))
    labels = materialize(join_spread(rooted, smallest, "root", "_root").select(F.col("bits").alias("_bits"), "component_id"))
    return join_spread(prints, labels, "bits", "_bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
