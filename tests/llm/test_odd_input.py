"""Odd input: broken markup, other line ends, repeated texts, models without data, and empty tables."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from feedline.llm import chat, contamination, grading, language, licenses, lines, mixing, neighbours, pages, simhash

TEXT = "Plain words of an article that go on for a while. " * 8
DOCS = "doc_id long, text string, lang string, source string, position string, runs string"


@pytest.mark.parametrize("html,want", [
    (f'<body><div class="page no-sidebar"><article><h1>T</h1><p>{TEXT}</article></div>', ["T", TEXT]),
    (f'<body><div class="elementor-widget"><article><h1>T</h1><p>{TEXT}</article></div>', ["T", TEXT]),
    (f'<form id="aspnet"><div class="nav">Home</div><div><h1>T</h1><p>{TEXT}</div></form>', ["T", TEXT]),
    (f'<article><p>{TEXT}</p><div class="search-algorithms"><h2>S</h2><p>{TEXT}</p></div></article>', [TEXT, "S", TEXT]),
    (f'<div class="entry-header"><h1>T</h1></div><div class="entry"><p>{TEXT}</div><div class="comments-area"><p>{TEXT * 3}</div>', ["T", TEXT]),
    (f'<article><p class="a"">One.</p><p>{TEXT}</p><div class="ad-slot">Buy this.</div></article>', ["One.", TEXT])])
def test_names_alone_do_not_remove_the_article(html, want):
    assert pages.main_text(html) == "\n\n".join(part.strip() for part in want)


@pytest.mark.parametrize("junk", ["<a ", '<a href="', "<div class='x", "<p class=notice>", "<script", "<!-"])
def test_broken_pages_take_time_in_proportion(junk):
    start = time.process_time()
    assert pages.main_text(f"<article><p>{TEXT}</p></article>" + junk * (300_000 // len(junk))) == TEXT.strip()
    assert time.process_time() - start < 5


# Invented chats: speakers are marked, and some answers start with a word and a colon of their own.
def _chat(i):
    note = "Note: this matters" if i % 50 == 0 else f"answer {i}"
    return [("User: question?", "user", True), ("more", "user", False), (f"Bot: {note}", "assistant", True)]


def test_only_speaker_names_leave_the_text(spark):
    schema = "lines array<struct<text: string, role: string, first: boolean>>"
    model = chat.fit_roles(spark.createDataFrame([(_chat(i),) for i in range(100)], schema))
    assert model.speakers == {"user", "bot"}
    assert model.turns("User: why?\n\nNote: this matters")[-1]["text"].endswith("Note: this matters")
    nothing = chat.fit_roles(spark.createDataFrame([], schema))
    assert nothing.turns("User: why?\nso") == [{"role": "unknown", "text": "User: why?\nso"}] and nothing.turns(None) == []
    empty = chat.format_chats(spark.createDataFrame([], "transcript string, chat long"), nothing)
    assert empty.columns == ["transcript", "turns", "chat"] and empty.count() == 0


def test_copies_with_other_line_ends_and_very_many_lines_go(spark):
    passage = [f"line {i} of a passage that is repeated" for i in range(20)]
    long = "\n".join(f"row {i} of a long text" for i in range(60_000))
    rows = [(1, "\n".join(passage)), (2, "\r\n".join(["new"] + ["\t" + line for line in passage] + ["end"])), (3, long), (4, "own\n" + long)]
    start = time.time()
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "new\r\nend", 3: long, 4: "own"} and time.time() - start < 60


def test_one_text_in_many_copies_crowds_out_no_language(spark):
    rng = random.Random(6)
    many = [("".join(rng.choice(["ka", "ro", "mi", "tu"]) for _ in range(30)), "xa") for _ in range(600)]
    labelled = spark.createDataFrame(many + [("schelb ungott elbsch ott", "yb")] * 600, "text string, lang string")
    for seed in range(3):
        sample = language.sample_labelled(labelled, 200, seed).groupBy("lang").count().collect()
        counts = {r["lang"]: r["count"] for r in sample}
        assert counts["yb"] == 1 and 80 <= counts["xa"] <= 100


def test_every_operator_takes_empty_tables_nulls_and_repeated_rows(spark):
    rows = [(1, None), (2, ""), (3, "same words here"), (3, "same words here"), (None, "x" * 100_000), (5, " ".join(f"w{i}" for i in range(20_000)))]
    docs = spark.createDataFrame([(i, t, "en", None, "clash", "clash") for i, t in rows], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(500, 520))), (2, None), (3, "")], "item_id long, text string")
    rated = docs.select("text", F.lit(1).alias("grade"))
    model, languages = grading.fit_grades(rated), language.fit_language_model(docs)
    whole = {
        "lines": lines.drop_repeated_lines, "groups": simhash.group_near_duplicates,
        "grades": lambda d: grading.grade_texts(d, model, wanted=1), "languages": lambda d: language.identify_languages(d, languages),
        "mix": lambda d: mixing.mix_sources(d, [1, 2])}
    found = {"benchmark": lambda d: contamination.find_contamination(d, benchmark), "licenses": licenses.find_licenses}
    for name, run in whole.items():
        assert (run(docs).count(), run(docs.limit(0)).count()) == (len(rows), 0), name
    for name, run in found.items():
        assert run(docs.limit(0)).count() == 0, name
    assert [r.doc_id for r in found["benchmark"](docs).collect()] == [5] and found["licenses"](docs).count() == 0
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, None)], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in neighbours.search(vectors, vectors.limit(1)).collect()] == [(1, 2)]
    assert neighbours.search(vectors.limit(0), vectors).count() == 0 == neighbours.search(vectors, vectors.limit(0)).count()
