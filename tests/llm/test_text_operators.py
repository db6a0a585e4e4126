"""Corpus operators on single texts and small tables built here, against exact or brute-force results."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from feedlens.llm import byte_bpe, html_text, language_id, license_rules, line_dedup, quality_votes, source_mixing

ODD_TEXTS = [None, "", " ", "a", "the cat", "don't  stop\n\n now ", "Größe ß 12345 \U0001f600\U0001f600", "x" * 20000, "\t\n" * 50]


def _texts(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def test_bpe_matches_tiktoken_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    rnd = random.Random(5)
    texts = ODD_TEXTS + ["".join(rnd.choice("aeinst hé,.1\n") for _ in range(300)) for _ in range(20)]
    # Words of every length around the one from which a piece has a tree of its own.
    texts.append(" ".join("".join(rnd.choice("aeinstßé") for _ in range(n)) for n in range(1, 90)))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(spark, path)
    rows = _texts(spark, texts).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    for row in rows.select("*", bpe.decode(F.col("ids")).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text)
        assert bytes(row.back).decode() == text


PAGE = """<html><head><title>t</title><script>if (a<b) "</p>";</script></head><body>
<nav><a href=/>Home</a><a href=/b>News</a></nav><div class="cookie-notice">We use cookies on this site.</div>
<div id=wrap><div class=story><h1>A &amp; B</h1><p>First  paragraph with enough words to count as text.<p>Second
<b>bold</b> one, also long enough to be dense text.<br>After a break.</p><ul><li>One<li>Two</ul></div>
<div class="sidebar">Other stories you may like</div></div>
<div class=comments><p>Nice article, thank you for writing it, reader.</p></div><footer>&copy; us</footer></body></html>"""


def test_page_text_keeps_the_article_and_drops_the_rest(spark):
    want = ["A & B", "First paragraph with enough words to count as text.",
            "Second bold one, also long enough to be dense text. After a break.", "One", "Two"]
    assert html_text.extract_text(PAGE).split("\n\n") == want
    odd = [None, "", "plain", "<p>unclosed", "</div></p>", "<div>" * 3000 + "deep"]
    got = {r.doc_id: r.text for r in _texts(spark, odd).select("doc_id", html_text.main_text(F.col("text")).alias("text")).collect()}
    assert got == {0: "", 1: "", 2: "plain", 3: "unclosed", 4: "", 5: "deep"}


def test_page_text_survives_names_and_forms_around_the_article():
    story = "<p>First paragraph with enough words to count as text.</p><p>Second one, also long enough to be dense text.</p>"
    want = ["First paragraph with enough words to count as text.", "Second one, also long enough to be dense text."]
    aside = "<div class=sidebar>Other stories</div>"
    comments = f"<div id=comments class=comments-area><p>{'A long answer from a reader. ' * 20}</p></div>"
    for page in (
        f'<body class="has-sidebar"><div>{story}</div>{aside}</body>',
        f'<body><article class="post comments-open">{story}</article>{aside}{comments}</body>',
        f'<body><main class="with-sidebar">{story}</main>{aside}</body>',
        f'<body><div class="content with-sidebar">{story}{aside}</div></body>',
        f'<body><form id=aspnetForm><div class="with-sidebar">{story}</div>{aside}</form></body>',
        f"<body><div>{story}</div><form>Your address <input></form>{comments}</body>",
    ):
        assert html_text.extract_text(page).split("\n\n") == want


def test_page_text_has_all_sections_and_the_headline():
    paragraphs = [f"{i} " + "word " * 79 + "end." for i in range(5)]
    section = lambda texts: "<div>" + "".join(f"<p>{t}</p>" for t in texts) + "</div>"
    nav = "<nav><a href=/>Home</a></nav>"
    both = section(paragraphs[:3]) + section(paragraphs[3:])
    text = lambda inner: html_text.extract_text(f"<body>{nav}<div>{inner}</div></body>").split("\n\n")
    assert text(both) == paragraphs
    assert text(f"<h1>Headline</h1>{both}") == ["Headline", *paragraphs]
    assert text(f"<h1>Headline</h1>{section(paragraphs)}") == ["Headline", *paragraphs]
    links = "<div>" + "<a href=/x>Another story</a> " * 9 + "</div>"
    assert text(section(paragraphs) + links) == paragraphs


def test_language_of_texts_that_were_not_learned(spark):
    words = {"xx": "bala muro tiko sena".split(), "yy": "gryf plonk strub wexil".split()}  # made-up languages
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices(words[l], k=30)), l) for i, l in enumerate(["xx", "yy", None] * 30) if l] + [(999, None, "xx")]
    filters = language_id.fit_filters(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    texts = ["muro BALA, tiko!", "strub gryf", None, "", "12 34", "q"]
    rows = _texts(spark, texts).select("doc_id", language_id.predict_language(spark, F.col("text"), filters).alias("p"))
    found = {r.doc_id: r.p for r in rows.collect()}
    assert [found[i].lang for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert found[5].lang in ("xx", "yy")
    assert all(0 <= p.score <= 1 for p in found.values())


def test_quality_votes_follow_the_shape_of_the_text(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdeinorst", k=rnd.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(40)).capitalize() + "."
    bad = lambda: " ".join(f"{word().upper()}!!" for _ in range(40))
    texts = [good() if i % 3 else bad() for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(0, None), (None, 1)], "doc_id long, quality int")
    model = quality_votes.fit_votes(_texts(spark, texts), "text", labels, "quality", "doc_id")
    rows = _texts(spark, [*texts, None, ""])
    found = {r.doc_id: r.s for r in rows.select("doc_id", quality_votes.quality_score(spark, F.col("text"), model).alias("s")).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(100, 150))
    assert found[150] == found[151] == pytest.approx(0.66, abs=0.01)
    untrained = quality_votes.fit_votes(_texts(spark, texts), "text", labels.limit(0), "quality", "doc_id")
    assert untrained.scores(["a"]).tolist() == [0.5]


def test_quality_votes_tell_advertising_in_plain_sentences_from_prose():
    """Made-up sentences of both kinds look alike; only their words differ."""
    rnd = random.Random(4)
    shared = "the a we you it and for with of in this that is are now".split()
    kinds = {
        0: "buy cheap pills online order today discount offer deal price sale free shipping click bonus".split(),
        1: "river stone wrote letter evening garden history teacher winter forest village science reason music".split(),
    }
    sentence = lambda kind: " ".join(rnd.choice(rnd.choice([shared, kinds[kind]])) for _ in range(12)).capitalize() + "."
    text = lambda kind: " ".join(sentence(kind) for _ in range(5))
    labels = np.array([i % 2 for i in range(200)], float)
    terms = np.stack([quality_votes.term_weights(text(int(kind))) for kind in labels])
    model = quality_votes.vote_model(terms, labels, dimensions=24, neighbours=15)
    for kind in (0, 1):
        assert all((score >= 0.5) == kind for score in model.scores([text(kind) for _ in range(50)]))


def test_labelled_texts_reach_the_driver_without_the_terms_they_lack():
    texts = ["The river wrote a letter to the old, old garden.", "BUY now!! " * 30, ""]
    batch = pa.RecordBatch.from_pydict({"label": [1.0, 0.0, 1.0], "text": texts})
    (sent,) = quality_votes._weights(iter([batch]))
    assert sent.nbytes < 4000  # the weights of all terms take 32 kB a text
    rows = quality_votes.unpack_weights(sent["terms"], sent["weights"])
    assert np.array_equal(rows, np.stack([quality_votes.term_weights(t) for t in texts]))


def test_page_text_has_headlines_and_sections_beside_the_main_text():
    prose = "A long paragraph of plain prose that goes on for a while, with more words in it. " * 4
    paragraphs = f"<p>{prose}</p><p>{prose}</p>"
    starts = lambda body: [block[:9] for block in html_text.extract_text(f"<body>{body}</body>").split("\n\n")]
    both = ["A long pa"] * 2
    assert starts(f"<div class=title>Headline</div><div>{paragraphs}</div>") == ["Headline", *both]
    assert starts(f"<header><h1>Headline</h1></header><div>{paragraphs}</div><div>The end.</div>") == ["Headline", *both, "The end."]
    assert starts(f"<header><a href=/>Site</a> Our motto</header><h1>Headline</h1>{paragraphs}") == ["Headline", *both]
    links = "<div><a href=1>one</a> <a href=2>two</a></div>"
    assert starts(f"{links}<div><div>Standfirst</div><div>{paragraphs}</div></div><p>Closing.</p>{links}") == ["Standfirs", *both, "Closing."]


def test_unclosed_tags_take_time_in_proportion():
    for tag in ("<b>x", "<p>x<b>", "<span>x</i>", "<li>x<span>"):
        seconds = []
        for n in (4000, 32000):
            start = time.process_time()
            html_text.extract_text("<body>" + tag * n)
            seconds.append(time.process_time() - start)
        assert seconds[1] < 24 * seconds[0] + 0.5  # the square would be 64 times as long


def test_lines_on_many_sites_stay_once(spark):
    shared, local = "Subscribe to our newsletter today", "A line that only one site repeats"
    rows = [(i, f"own text number {i} here\n{shared}\n{local if i % 7 == 0 else 'short'}", f"s{i % 7}", "z") for i in range(28)]
    rows += [(None, shared, "s1", "z"), (40, None, "s1", "z"), (41, "", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, found_lines string")
    out = {r.doc_id: r for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert len(out) == 31 and out[1].found_lines == "z"
    assert shared in out[0].text and out[0].lines_removed == 0
    # "short" stands beside the shared line; document 1 is the first that has it.
    assert all(shared not in out[i].text and out[i].lines_removed == (1 if i == 1 or i % 7 == 0 else 2) for i in range(1, 28))
    assert all(local in out[i].text for i in (0, 7, 14)) and "short" in out[1].text
    assert out[40].text is None and out[41].text == "" and out[None].text == shared


def test_short_lines_go_from_menus_and_when_on_many_sites_but_not_by_chance(spark):
    own = lambda i: f"the only text that has the number {i}"
    texts = [f"Home\n\nNews\n{own(i)}" for i in range(7)]
    texts += [f"{own(i)}\nAnd.\n{own(-i)}" for i in range(7, 14)]
    texts += [f"{own(i)}\nShare\n{own(-i)}" for i in range(14, 34)] + ["Share"]
    unrelated = [own(i) for i in range(35, 400)]
    for given in (texts, texts + unrelated):  # what else is in the corpus changes nothing
        rows = [(i, t, f"s{i}") for i, t in enumerate(given)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        out = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(docs).collect()}
        assert [out[i] for i in (0, 7, 14, 34)] == [texts[i] for i in (0, 7, 14, 34)]
        assert all(out[i] == f"\n{own(i)}" for i in range(1, 7))
        assert all(out[i] == texts[i] for i in range(8, 14))
        assert all(out[i] == f"{own(i)}\n{own(-i)}" for i in range(15, 34))


def test_licences_by_ordered_rules(spark):
    texts = [
        "Hello.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
        "Redistribution and use in source and binary forms is ok: Redistributions of source code must retain it. "
        "Redistributions in binary form must reproduce it.",
        "Redistribution and use in source and binary forms. Redistributions of source code must retain it. Redistributions "
        "in binary form must reproduce it. The name may not may be used to endorse or promote products.",
        "This text has its own licence terms.", "Nothing here.", "", None,
    ]
    names = license_rules.licence_sentences(F.coalesce("text", F.lit("")))
    rows = _texts(spark, texts).select("doc_id", names.alias("n"))
    got = {r.doc_id: (r.n, r.found) for r in rows.select("*", license_rules.licences(F.col("n")).alias("found")).collect()}
    assert [got[i][1] for i in range(7)] == [["Apache-2.0", "MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], [], [], []]
    assert got[3][0] == ["unknown"] and got[5][0] == []


def test_licences_in_common_notices(spark):
    notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    want = {
        notice.format("", "2"): ["GPL-2.0"],
        notice.format("Lesser ", "2.1"): ["LGPL-2.1"],
        notice.format("Affero ", "3"): ["AGPL-3.0"],
        "Distributed under GPLv3.": ["GPL-3.0"],
        "Available under CC BY-SA 4.0.": ["CC-BY-SA"],
        "Licensed under the MIT License or the Apache License, Version 2.0": ["Apache-2.0", "MIT"],
        "Licensed under the GNU General Public License or the Apache License, version 2.0.": ["Apache-2.0", "GPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.": ["Apache-2.0"],
        "Copyright (c) 2020 A. All rights reserved.": ["All-rights-reserved"],
        "The Apache web server is fast.": [],
        "license " + "word " * 20000: [],
        "gnu general public license " + "word " * 20000: ["GPL"],
    }
    found = license_rules.licences(license_rules.licence_sentences(F.col("text")))
    got = {r.doc_id: r.found for r in _texts(spark, want).select("doc_id", found.alias("found")).collect()}
    assert got == dict(enumerate(want.values()))


def test_every_prefix_of_the_mix_is_within_one_block():
    weights = {"a": 5, "b": 3, "c": 3, "d": 1}
    slots = source_mixing.one_period(weights)
    assert sorted(x for s in slots.values() for x in s) == list(range(12))
    for t in range(1, 13):
        assert all(abs(sum(x < t for x in slots[s]) - w * t / 12) < 1 for s, w in weights.items())


def test_long_mixes_stay_within_one_block_of_the_true_weights():
    weights, done = [0.7004, 0.2995, 0.0001], [0, 0, 0]
    mix = source_mixing.IdealMix([round(w * 200_000) for w in weights], weights)
    for t, _ in enumerate(mix.deal(done, 0, 200_000)):
        assert all(abs(n - w * t) < 1 for n, w in zip(done, weights))
    # When a source ends, the others go on by their weights.
    order = [s for s, _ in source_mixing.IdealMix([10, 300, 100], [2, 3, 1]).deal([0, 0, 0], 0, 410)]
    assert order[:30].count(0) in (9, 10) and abs(order[30:230].count(1) - 150) <= 1


def test_schedule_of_many_sources_has_one_row_for_each_block(spark):
    blocks = {f"s{i}": 1 + i % 5 for i in range(3000)}
    weights = {s: 1.0 + i % 7 for i, s in enumerate(blocks)}
    rows = source_mixing.schedule(spark, blocks, weights).collect()
    assert {(r.mix_source, r.mix_block) for r in rows} == {(s, j) for s, n in blocks.items() for j in range(n)}
    assert sorted(r.mix_slot for r in rows) == list(range(sum(blocks.values())))
    # Stretches dealt apart give the same order as one.
    few = {"a": 70, "b": 200, "c": 31}
    parts, whole = (source_mixing.schedule(spark, few, {"a": 3, "b": 2, "c": 1}, length=n).collect() for n in (60, 1000))
    assert sorted(parts) == sorted(whole)


def test_mix_gives_every_document_its_own_place(spark):
    rows = [(i, "x" * (i % 50), "big" if i % 4 else "small", "e") for i in range(400)] + [(None, None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw string")
    mixed = source_mixing.mix_sources(spark, docs, weights={"big": 1.0, "small": 1.0}, block_chars=100)
    out = mixed.orderBy("mix_slot", "mix_offset").collect()
    assert len(out) == 401 and out[0].draw == "e"
    head = [r for r in out if r.mix_slot < 20]
    chars = {s: sum(max(1, len(r.text or "")) for r in head if r.source == s) for s in ("big", "small")}
    assert abs(chars["big"] - chars["small"]) < 400
    assert source_mixing.mix_sources(spark, docs.limit(0)).count() == 0
