"""Language identification, quality grades, source mixing, page text, chats and licenses."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedline.llm import chat, grading, language, licenses, mixing, pages

DOCS = "doc_id long, text string, lang string, source string, size string"


def _sentences(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_language_is_learned_from_text_and_held_out_texts_are_named(spark):
    # Two invented languages with syllables of their own.
    rng = random.Random(3)
    kinds = {"xa": ["ka", "ro", "mi", "tu"], "yb": ["sch", "elb", "ung", "ott"]}
    rows = [(i, _sentences(rng, kinds[lang], rng.randint(3, 60)), lang, None, None)
            for i, lang in enumerate(["xa", "yb"] * 60)]
    model = language.fit_language_model(spark.createDataFrame(rows[:80], DOCS), landmarks=30)
    odd = [(900, None, None, None, None), (901, "", None, None, None), (902, "12 !?", "xa", None, None),
           (903, "ka" * 100_000, None, None, None), (903, "ka" * 100_000, None, None, None)]
    got = language.identify_languages(spark.createDataFrame(rows[80:] + odd, DOCS).withColumn("score", F.lit("old")), model)
    found = [(r.doc_id, r.lang_pred, r.score) for r in got.collect()]
    assert [p for i, p, _ in found if i < 900] == [r[2] for r in rows[80:]]
    assert sorted((i, p) for i, p, _ in found if i >= 900) == [(900, "und"), (901, "und"), (902, "und"), (903, "xa"), (903, "xa")]
    assert all(0 <= s <= 1 for _, _, s in found)
    nothing = language.fit_language_model(spark.createDataFrame([], DOCS))
    assert language.identify_languages(spark.createDataFrame(rows[:2], DOCS), nothing).first().lang_pred == "und"


def test_texts_in_unlearned_languages_go_and_learned_ones_stay(spark):
    # Invented languages; the last two have no labelled texts, and one of them a script of its own.
    rng = random.Random(4)
    kinds = {"xa": ["ka", "ro", "mi", "tu"], "yb": ["sch", "elb", "ung", "ott"], "zc": ["ique", "eau", "les", "vou"],
             "new": ["zyw", "przo", "gda", "nik"], "script": ["же", "ло", "мы", "ста"]}
    rows = [(i, _sentences(rng, kinds[lang], rng.randint(20, 60)), lang if len(lang) == 2 else None, lang, None)
            for i, lang in enumerate([*kinds] * 60)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[2]}


def test_targets_fill_up_to_the_limit_and_copies_follow_the_rates(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 30), None, rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    got = [r.asDict() for r in mixing.mix_sources(docs, [3, 1, 2]).collect()]
    sizes, taken, targets = {}, {}, {}
    for r in got:
        words = len(r["text"].split())
        sizes[r["source"]] = sizes.get(r["source"], 0) + words
        taken[r["source"]] = taken.get(r["source"], 0) + words * r["copies"]
        targets[r["source"]] = r["target"]
        assert r["copies"] <= 2 and r["size"] == "clash"
    weights, left, budget = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), set(sizes), 1.5 * sum(sizes.values())
    want = {}
    while left:  # give each source its share; fix those that overflow and share the rest again
        level = budget / sum(weights[s] for s in left)
        full = {s for s in left if level * weights[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if s in full else level * weights[s] for s in (full or left)}
        budget -= sum(want[s] for s in full)
        left = left - full if full else set()
    for source, target in want.items():
        assert targets[source] == pytest.approx(target)
        assert taken[source] == pytest.approx(target, rel=0.1)
    again = mixing.mix_sources(docs.repartition(7), [3, 1, 2])
    assert {r.doc_id: r.copies for r in again.collect()} == {r["doc_id"]: r["copies"] for r in got}
    assert mixing.emit_copies(again).count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_grades_are_ordered_and_hold_for_unseen_texts():
    # Invented words: one marks the lowest grade, another the middle one.
    rng, known = random.Random(1), {}
    texts, grades = [], []
    for _ in range(600):
        grade = rng.randrange(3)
        mark = {0: " bah", 1: " meh", 2: ""}[grade]
        texts.append(_sentences(rng, ["an", "be", "co"], rng.randint(5, 50)) + mark)
        grades.append(grade)
    slots = [grading.word_slots(t, known) for t in texts]
    model = grading.fit_slots(slots[:400], np.array(grades[:400]))
    tails = model.tails(texts[400:])
    assert (np.diff(model.thresholds) > 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert np.mean((tails > 0.5).sum(axis=1) == grades[400:]) > 0.95


def test_every_document_is_graded(spark):
    model = grading.fit_grades(spark.createDataFrame(
        [(f"good text {i}", 1) for i in range(20)] + [(f"junk text {i}", 0) for i in range(20)], "text string, grade int"))
    docs = spark.createDataFrame([(1, "good text"), (2, "junk text"), (3, None), (3, None)], "doc_id long, text string")
    assert [r.selected for r in grading.grade_texts(docs, model, 1).filter("doc_id < 3").orderBy("doc_id").collect()] == [True, False]
    assert grading.grade_texts(docs, model, 1).count() == 4


def test_main_text_is_the_article_alone(spark):
    # A made-up page with everything that is not the article around and inside it.
    html = """<html><head><title>T</title><style>p{}</style></head><body><div id=cookie-notice>We use cookies</div>
      <nav><a href=1>Home</a></nav><article><h1>Caf&eacute; &amp; co</h1><p>One <b>bo</b>ld
      word.<br>More</p><div class="ad">Buy!</div><p>Two<script>var x="</p>"</script></p>
      <form><input><label>Mail</label></form><section class="comments"><p>Nice!</p></section></article>
      <aside>Related</aside><footer>&copy; me</footer></body>"""
    rows = spark.createDataFrame([(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>Only", "x"), (5, "<nav>menu", "x")],
                                 "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_main_text(rows).collect()}
    want = "Café & co\n\nOne bold word. More\n\nTwo"
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("Only", 4), 5: ("", 0)}


def test_the_heaviest_stretch_wins_where_no_article_is_marked():
    # Made-up page without landmarks.
    body = "<div><p>First paragraph of some length.</p><div class='ad'>Buy</div><p>Second paragraph.</p></div>"
    page = f"<div class=menu>Home News</div><div class=sidebar>Side words</div>{body}<div class='footer'>Imprint</div>"
    assert pages.main_text(page) == "First paragraph of some length.\n\nSecond paragraph."


def test_no_part_of_an_article_is_lost():
    # Made-up pages.
    links = "".join(f"<li><a href={i}>Part {i}</a></li>" for i in range(4))
    listed = [f"Part {i}" for i in range(4)]
    text = f"<p>First part.</p><ul>{links}</ul><p>Second, longer part.</p><p><a href=x>Source</a></p>"
    for tag in ("article", "main"):
        assert pages.main_text(f"<p>Outside</p><{tag}>{text}</{tag}>").split("\n\n") == [
            "First part.", *listed, "Second, longer part.", "Source"]
    assert pages.main_text(f"<body><div>{text}</div></body>").split("\n\n")[:6] == ["First part.", *listed, "Second, longer part."]
    box = "<div><p>One.</p><aside>Other</aside><p>Two.</p><div class=related>More</div><section><p>Three.</p></section></div>"
    assert pages.main_text(f"<div class=menu>Home</div>{box}<footer>Imprint</footer>") == "One.\n\nTwo.\n\nThree."


def test_furniture_without_an_end_tag_ends_at_its_sibling_and_subjects_are_no_furniture():
    # Made-up pages.
    assert pages.main_text("<article><p class=notice>Note<p>One.<p>Two.</article>") == "One.\n\nTwo."
    assert pages.main_text("<div><ul><li class=menu-item><a>Home</a><li>One.</ul><p>Two.</div>") == "One.\n\nTwo."
    assert pages.main_text("<article><div class=ad>Buy<p>One.</p><p>Two.</p></article>") == "One.\n\nTwo."
    assert pages.main_text("<nav><ul><li>Home</ul><p>One.</p><p>Two.</p>") == "One.\n\nTwo."
    page = ("<article id=notice-periods><h2 id=search-methods>Search</h2><p>One.</p>"
            "<section id=related-work><p>Two.</p></section><section id=comments>Nice!</section></article>")
    assert pages.main_text(page) == "Search\n\nOne.\n\nTwo."


def test_roles_are_recovered_where_markers_are_missing(spark):
    # Made-up chats; every fourth answer lacks its marker.
    def lines(i):
        turns = [("user", "Q: what is this?"), ("assistant", "it is a thing" if i % 4 == 0 else "A: it is a thing"), ("user", "Q: why?")]
        return [part for role, text in turns for part in ((text, role, True), ("", role, False))]

    rows = spark.createDataFrame([(i, lines(i)) for i in range(40)], "id int, lines array<struct<text:string,role:string,first:boolean>>")
    model = chat.fit_roles(rows)
    raw = rows.select("id", F.array_join("lines.text", "\n").alias("transcript")).union(
        spark.createDataFrame([(100, None), (101, " \n ")], "id int, transcript string"))
    got = {r.id: r for r in chat.format_chats(raw, model).collect()}
    for i in range(40):
        assert [(t.role, t.text) for t in got[i].turns] == [
            ("user", "what is this?"), ("assistant", "it is a thing"), ("user", "why?")]
    assert got[0].chat.startswith("<|user|>\nwhat is this?<|end|>\n<|assistant|>\n")
    assert got[100].turns == got[101].turns == [] and got[100].chat == ""


def test_only_a_marker_at_the_start_of_a_turn_is_removed(spark):
    # Made-up chat; the answers have no marker but a colon or brackets in mid-sentence.
    answers = ["I think the answer: yes", "It is (maybe) so"]
    lines = [part for answer in answers for part in (("Q: why?", "user", True), ("", "user", False), (answer, "assistant", True), ("", "assistant", False))]
    rows = spark.createDataFrame([(i, lines) for i in range(20)], "id int, lines array<struct<text:string,role:string,first:boolean>>")
    turns = chat.fit_roles(rows).turns("\n".join(text for text, _, _ in lines))
    assert [t["text"] for t in turns] == ["why?", answers[0], "why?", answers[1]]


def test_license_notices_are_found_with_small_changes(spark):
    rows = [(1, "Intro text.\nLicensed under the Apache License, Version 2.0."), (2, "RELEASED under the (MIT) license, released under the MIT license"),
            (3, "The license of the driver was under review"), (4, None), (5, ""), (6, "x " * 50_000 + licenses.NOTICES["CC-BY-NC-4.0"])]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage, r.position) for r in got) == [
        (1, "Apache-2.0", 1.0, 2), (2, "MIT", 1.0, 0), (6, "CC-BY-NC-4.0", 1.0, 50_000)]


def test_full_texts_headers_and_other_notices_are_found_under_their_license(spark):
    texts = {t.license: t.words for t in licenses.usual_templates() if len(t.words) > 100}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0"} <= set(texts)
    prose = "some words of the text and a note on the use of it " * 40
    # Made-up documents: each text twice, with a few words changed.
    rows = [(name, prose + " ".join("changed" if i % 50 == 7 else w for i, w in enumerate(words)) + prose + " ".join(words))
            for name, words in texts.items()]
    rows += [(name, f"{prose} {header}") for name, header in licenses.HEADERS.items()]
    rows += [("BSD", "Released under the BSD License"), ("LGPL-2.1", "Distributed under the GNU Lesser General Public License v2.1"),
             ("MIT Apache-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0"), ("", "Released under the Nobody License"),
             ("", "Licensed under the Apache License, Version 1.1")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {i: set() for i in range(len(rows))}
    for r in licenses.find_licenses(docs).collect():
        got[r.doc_id].add(r.license)
        assert 0.8 <= r.coverage <= 1
    assert got == {i: set(name.split()) for i, (name, _) in enumerate(rows)}


def test_alignment_never_crosses_and_keeps_unique_words_in_order():
    rng = random.Random(2)
    for _ in range(300):
        text, template = ([rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))] for _ in range(2))
        pairs = licenses.align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(licenses.align(list("xabycz"), list("abc"))) == 3


def test_grades_fitted_with_a_key_computed_before_are_the_same(spark):
    # Made-up ratings.
    rated = spark.createDataFrame([(f"{'good' if i % 2 else 'bad'} text {i % 50}", i % 2) for i in range(200)], "text string, grade int")
    plain = grading.fit_grades(rated, sample_size=30)
    keyed = grading.fit_grades(rated.withColumn("k", grading.text_key()), sample_size=30, key="k")
    assert np.allclose(keyed.weights, plain.weights) and np.allclose(keyed.thresholds, plain.thresholds) and keyed.weights.any()
