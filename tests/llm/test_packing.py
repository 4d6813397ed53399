"""Token sequences: exact round trips, gapless places and few sequences."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import packing


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_the_fullest_combination_is_found():
    rng = random.Random(1)
    for _ in range(300):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        taken = packing.fullest(room, {n: pieces.count(n) for n in pieces})
        best = max(sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k) if sum(c) <= room)
        assert sum(taken) == best and all(taken.count(n) <= pieces.count(n) for n in taken)


def test_few_sequences_and_a_bounded_plan():
    rng = random.Random(2)
    counts = {n: rng.randrange(10 ** 9) for n in range(1, 1025)}
    plan = packing.plan_sequences(counts, 1024)
    placed = dict.fromkeys(counts, 0)
    for length, _, each, times, _, _ in plan:
        placed[length] += each * times
    assert placed == counts and len(plan) < 20_000
    used = max(first + times for _, _, _, times, first, _ in plan)
    least = max(-(-sum(n * c for n, c in counts.items()) // 1024), sum(c for n, c in counts.items() if n > 512))
    assert used <= 1.005 * least


def test_packed_documents_round_trip(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    reader = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    reader.encode_special_tokens = True
    rng = random.Random(3)
    letters = "ab cdE\n\t .,'0129éß中😀 \u0085 "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += [None, "", "word " * 5000, "a" * 30_000, "don't <|endoftext|> stop", "same text", "same text"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(5)
    vocabulary = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    got = packing.pack_documents(docs, vocabulary, size=128).collect()
    found: dict[int, list[int]] = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and (r.length == 128 or r.piece == 0)
        found[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        assert len(found[r.doc_id]) == r.start + r.length
    assert found == {i: [*reader.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 128
    assert packing.pack_documents(docs.union(docs), vocabulary, size=128).count() == 2 * len(got)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
    assert packing.pack_documents(docs.withColumn("text", F.lit(None)), vocabulary).agg(
        F.count_distinct("sequence_id")).first()[0] == 1
