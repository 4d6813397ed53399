"""Repeated lines, near-duplicates, benchmark passages and nearest vectors, against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from feedline.llm import contamination, lines, neighbours, simhash
from feedline.operators.components import connected_components


def _repeated(docs, least):
    """Lines in any run of ``least`` words whose copy starts earlier, by trying all runs."""
    places = {}
    for doc, text in sorted((d for d in docs if d[1]), key=lambda d: d[0]):
        rows = [(i, line.strip(" "), len(line.split())) for i, line in enumerate(text.split("\n")) if line.split()]
        for a in range(len(rows)):
            for b in range(a + 1, len(rows) + 1):
                if sum(r[2] for r in rows[a:b]) >= least:
                    places.setdefault(tuple(r[1] for r in rows[a:b]), []).append((doc, rows[a][0], rows[b - 1][0]))
    return {(doc, i) for found in places.values() for doc, a, b in found if (doc, a) > min(found)[:2] for i in range(a, b + 1)}


def test_exactly_the_lines_of_repeated_runs_go(spark):
    rng = random.Random(4)
    words = ["a b", "c", "d e f", "g h i j", "k", "  ", ""]
    docs = [(i, "\n".join(rng.choice(words) for _ in range(rng.randint(0, 14)))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "one two three four five six seven"), (53, "one two three four five six seven")]
    gone = _repeated(docs, 6)
    table = spark.createDataFrame([(*d, len(d[1] or ""), "x") for d in docs], "doc_id long, text string, n_chars long, line string")
    got = {r.doc_id: r for r in lines.drop_repeated_lines(table, min_words=6).collect()}
    assert len(got) == len(docs) and len(gone) > 20
    for doc, text in docs:
        want = None if text is None else "\n".join(t for i, t in enumerate(text.split("\n")) if (doc, i) not in gone)
        assert got[doc].text == want and got[doc].n_chars == len(want or "")
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0
    assert lines.drop_repeated_lines(table.union(table), min_words=6).count() == 2 * len(docs)


def test_fingerprints_follow_their_definition():
    text = "The CAT sat\ton the mat x  and É ran " * 90
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == want
    assert simhash.fingerprint("Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def _groups(pairs):
    groups = {}
    for node, root in pairs:
        groups.setdefault(root, {root}).add(node)
    return {frozenset(g) for g in groups.values()}


def test_links_join_what_brute_force_joins_in_small_and_crowded_buckets(spark):
    rng = random.Random(6)
    values = set()
    for _ in range(5):
        base = rng.getrandbits(64)
        for _ in range(40):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "bits long")
    for distance in (3, 4):
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for i, a in enumerate(signed):
            for b in signed[:i]:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance:
                    one, other = sorted((root(a), root(b)))
                    parent[other] = one
        want = {g for g in _groups((v, root(v)) for v in signed) if len(g) > 1}
        for crowd in (2048, 3):
            links = simhash.link_fingerprints(table, distance, crowd)
            assert _groups((r.node, r.root) for r in connected_components(links).collect()) == want


def test_long_chains_and_stars_become_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_document_gets_its_group(spark):
    docs = [(3, "same words here again and again"), (1, "Same words HERE again and again"), (9, None), (8, ""), (5, "quite another text"), (5, "quite another text")]
    got = simhash.group_near_duplicates(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, bits int")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (3, 1), (5, 5), (5, 5), (8, 8), (9, 8)]


def test_benchmark_passages_are_found_despite_substitutions(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(9, 40)))) for i in range(12)]
    docs, want = [], set()
    for doc in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 80))
        if doc % 2:
            item, passage = rng.choice(items)
            part = passage.split()
            for at in range(5, len(part), 9):  # never more than two of any 13 words
                part[at] = "other"
            text[len(text) // 2:len(text) // 2] = part
            want.add((doc, item))
        docs.append((doc, " ".join(text).upper() + "."))
    docs += [(100, None), (101, ""), (102, "w1 " * 20_000)]
    benchmark = spark.createDataFrame(items + [(50, items[0][1]), (51, None), (52, "w1 w2")], "item_id long, text string")
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    found = contamination.find_contamination(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)


def test_periodic_benchmark_texts_meet_long_periodic_documents(spark):
    # Of equally good places the first counts, also where the text would start before the document.
    docs = spark.createDataFrame([(1, "a b " * 20_000), (2, "a c " * 500), (3, "x " + "a b " * 8)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "a b " * 15), (8, "b a " * 6)], "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 30, 0), (1, 8, 12, 1), (3, 7, 16, -13), (3, 8, 12, 2)]


def test_neighbours_match_brute_force_on_nearly_all(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((1500, 24)).astype(np.float32)
    vectors[1:30] = vectors[0]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.search(table, table.filter(F.col("vec_id") % 20 == 0), k=10, shard_rows=600, block_rows=40).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 1500, 20))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        hits += len(set(best) & {i for i, _ in near})
        assert len(near) == 10 and all(abs(scores[i] - s) < 1e-12 for i, s in near)
    assert [i for i, _ in found[0]] == list(range(1, 11))
    assert hits / (10 * len(found)) >= 0.9
