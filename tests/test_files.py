"""Object listing, transfer plans, copies and moves on a small folder tree."""

from __future__ import annotations

import os
from feedline.sources.objects import list_objects

TREE = {
    "landing/a/x.json": b'{"a":1}',
    "landing/b/x.json": b'{"b":2}',
    "landing/b/Upper.JSON": b"U",
    "landing/c/keep.json.bak": b"bak",
    "landing/c/folder.json/inner.txt": b"inner",
    "landing/c/_hidden.json": b"",
    "landing/c/.dot.json": b"dot",
    "landing/c/a b+c=d ü.json": b"odd name",
    "landing/c/notes.txt": b"text",
    "top.json": b"top",
}


def _tree(root):
    for key, data in TREE.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root


def test_listing_sees_every_object(spark, scratch):
    root = _tree(os.path.join(scratch, "bucket"))
    listed = {r.object_key: r.size for r in list_objects(spark, root).collect()}
    assert listed == {k: len(v) for k, v in TREE.items()}
    under = {r.object_key for r in list_objects(spark, root, "landing/").collect()}
    assert under == {k for k in TREE if k.startswith("landing/")}


def test_a_prefix_may_end_inside_a_name_and_deep_trees_are_listed(spark, scratch):
    root = os.path.join(scratch, "deep")
    keys = ["top/daily/a.csv", "top/daily/x/y/z.csv", "top/dates/b.csv", "top/other/c.csv", "top/_hidden"]
    for key in keys:
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        open(f"{root}/{key}", "w").close()
    assert sorted(r.object_key for r in list_objects(spark, root).collect()) == sorted(keys)
    assert sorted(r.object_key for r in list_objects(spark, root, "top/da").collect()) == sorted(keys[:3])
    assert [r.object_key for r in list_objects(spark, root, "top/daily/x").collect()] == [keys[1]]
