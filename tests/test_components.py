"""Connected components against a plain union of sets, with hubs that hold most links."""

import random

from feedline.operators import components


def _expected(links):
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(node, find(node)) for node in root}


def test_hubs_chains_and_odd_links(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_LINKS", 20)
    draw = random.Random(5)
    links = [(700, n) for n in range(1000, 1400)] + [(n, 5000) for n in range(1350, 1500)] + [(n, n + 1) for n in range(2000, 2060)]
    links += [(draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(220)] + [(1, 1), (None, 4), (5, None), (700, 1000)]
    frame = spark.createDataFrame(links, "a long, b long")
    assert {tuple(r) for r in components.connected_components(frame).collect()} == _expected(links)
    assert components.connected_components(frame.limit(0)).isEmpty()
