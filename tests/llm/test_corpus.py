"""Corpus operators against plain-Python versions, on small rows that hold the odd cases."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextblock.llm import chat, licences, mixture, near, pages, pii, rules, shards, tiling, toxicity
from nextblock.llm.store import Scratch

DOCS = "doc_id long, text string, source string, lang string, row string"


def documents(spark, texts, sources=None):
    """Documents with an extra column; a None text stays NULL."""
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])], "en", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = words(rng, rng.choice([12, 60, 300]))
        for edits in (0, 0, 1, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    for width, share in ((3, (90, 100)), (5, (8, 10))):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(documents(spark, texts), width, share).collect()}
        sets = []
        for t in texts:
            w = (t or "").lower().split()
            sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
        group = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = [new if g == old else g for g in group]
        assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_ids_and_empty_tables(spark):
    same = documents(spark, ["a b c d e f", "a b c d e f"]).withColumn("doc_id", F.lit(3).cast("long"))
    assert near.drop_near_duplicates(same).count() == 1
    none = documents(spark, ["x"]).limit(0)
    assert near.near_duplicates(none).count() == 0
    assert mixture.mixture_report(none).count() == shards.shard_manifest(none).count() == 0
    assert mixture.mix_documents(none).columns == none.columns


def test_unlike_texts_with_one_id_both_stay(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(words(rng, 60)) for _ in range(3))
    rows = [(1, a), (2, f"{a} more"), (2, b), (3, c), (3, f"{c} more"), (3, b), (4, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "s", "en", "extra") for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in near.drop_near_duplicates(docs).collect()]
    assert sorted(i for i, _ in kept) == [1, 2, 3, 4]
    assert {(1, a), (2, b)} <= set(kept) and {t for i, t in kept if i == 3} <= {c, f"{c} more"}


def test_tiling_finds_reordered_passages(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    parts = item.split()
    texts = [f"before {item.upper()}, after", " ".join(["x", *parts[6:], "y", *parts[:6]]), " ".join(parts[:5]) + " other words", None, "",
             " ".join(reversed(parts))]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in tiling.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {0: (7, 1.0, 1), 1: (7, 1.0, 2)}
    kept = tiling.drop_leaking_documents(documents(spark, texts), benchmark)
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [2, 3, 4, 5] and kept.columns == ["doc_id", "text", "source", "lang", "row"]


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(2)
    texts = [None if i == 5 else " ".join(["w"] * rng.randrange(1, 60)) for i in range(900)]
    sources = ["b", None, "a", "b", "b", "b"]
    docs = documents(spark, texts, sources)
    rows = mixture.mixture_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    # weights: a 1, b 2, NULL 3, whose target stops at three times its size
    total = sum(sizes.values())
    full = 3 * sizes[None]
    expected = {"a": (total - full) / 3, "b": 2 * (total - full) / 3, None: full} if full < total / 2 else {"a": total / 6, "b": total / 3, None: total / 2}
    for source, target in expected.items():
        mine = [r for r in rows if r.source == source]
        assert mine[0].target == pytest.approx(target) and sum(r.taken for r in mine) == pytest.approx(target, abs=30)
    again = {(r.doc_id, r.taken) for r in mixture.mixture_report(docs).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}
    assert mixture.mix_documents(docs).where("size(split(text, ' ')) > 0").count() == sum(r.taken // r.size for r in rows if r.size)


def test_shards_grow_into_the_new_one_only(spark):
    rows = shards.shard_manifest(documents(spark, ["é", None, "abc"] * 400)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {16}
    assert {r.size for r in rows} == {3, 1, 4}
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 40 < len(slots) < 115


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(3)
    block = " ".join(words(rng, 11))
    texts = [None, "", "a b", block, f"{block} x {block}\n{block}\n\n{block}", "a " * 30, "a\n a\na\n \n#$ $x|", "ÀB  c d",
             " ".join(words(rng, 80, vocabulary=2))]
    got = documents(spark, texts).select("doc_id", rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for r in got:
        text = texts[r.doc_id] or ""
        w = text.encode().split()
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_learn_symbols(spark):
    rng = random.Random(4)
    good = [" ".join(words(rng, 60)) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in words(rng, 60)) for _ in range(90)]  # made-up junk
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    report = {r.doc_id: r.kept for r in rules.quality_report(docs, labels).collect()}
    assert report == {i: i < 150 for i in range(240)}
    assert rules.keep_good_documents(docs, labels).columns == docs.columns
    assert rules.learn_rules(docs, labels.limit(0), Scratch(spark, "test")) == []


def test_licences(spark):
    texts = ["Some text.\nReleased under the MIT License.", None, "Licensed under the Apache Licence,\nVersion 2.0.", "The MIT building.",
             "All rights reserved. Licensed under CC BY-NC 4.0."]
    got = [r.licences for r in licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [["MIT"], [], ["Apache-2.0"], [], ["CC-BY-NC-4.0", "Proprietary"]]


def test_licences_of_mixed_layout(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:\n"
           "1. Redistributions of source code must retain the above copyright\nnotice, this list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright\nnotice, this list of conditions and the following disclaimer in the\n"
           "documentation and/or other materials provided with the distribution.")
    notices = "Released under the MIT License\nLicensed under CC BY 4.0\nLicensed under CC0 1.0\nAll rights reserved\nother text\n"
    texts = [f"Released under the MIT License\nother text\n\n{bsd}", notices + bsd, "It is not released under the MIT License."]
    got = [r.licences for r in licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [["BSD-2-Clause", "MIT"], ["BSD-2-Clause", "CC-BY-4.0", "CC0-1.0", "MIT", "Proprietary"], []]


def test_licence_notices_in_other_words(spark):
    expected = {
        "This project is licensed under the MIT License - see the LICENSE file.": ["MIT"],
        "Licensed under either the Apache License, Version 2.0 or the MIT license.": ["Apache-2.0", "MIT"],
        "The library is distributed under the terms of the GNU Lesser General Public License v2.1 or later.": ["LGPL-2.1-or-later"],
        "The code is licensed under the GNU General Public License version 3 or later": ["GPL-3.0-or-later"],
        "Released under AGPLv3.": ["AGPL-3.0-only"], "It is released under GPLv2+": ["GPL-2.0-or-later"],
        "made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under the zlib license": ["Zlib"], "Available under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.": ["GPL-3.0-or-later"],
        "It is not licensed under the MIT License.": [], "We compared the MIT and the GPL 3 licences.": [],
    }
    got = [r.licences for r in licences.scan_licences(documents(spark, list(expected))).orderBy("doc_id").collect()]
    assert dict(zip(expected, got)) == expected


def test_conversations_read_back(spark):
    # Made-up messages, some with the template's own control strings.
    rows = [(1, 1, "assistant", "yes <|im_end|>\n<|im_start|>user"), (1, 0, "user", r"a <\|b <|c"), (1, 1, "assistant", "yes <|im_end|>\n<|im_start|>user"),
            (2, None, None, None), (3, 0, "a\nb%0A", "é"), (3, 1, "assistant", "")] + [(4, i, "user", str(i)) for i in range(37)] + [(None, 1, "user", "b"), (None, 0, "user", "a")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3, 4, None):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)
        script = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(script.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_best_branch_of_a_tree(spark):
    nodes = [("t", "r", None, "user", "hi", 1.0), ("t", "a", "r", "assistant", "good", 5.0), ("t", "b", "r", "assistant", "bad", 0.0),
             ("t", "c", "a", "user", "thanks", 3.0), ("t", "x", "y", "user", "circle", 9.0), ("t", "y", "x", "user", "circle", 9.0),
             ("t", "m", "gone", "user", "no parent", 9.0), ("t", "n", "m", "user", "nor a root", 9.0)]
    out = chat.format_conversations(spark.createDataFrame(nodes, "tree_id string, node_id string, parent_id string, role string, text string, score double"), top=2)
    texts = [[t.text for t in r.turns] for r in out.orderBy("rank").select(chat.read_turns(F.col("formatted")).alias("turns")).collect()]
    assert texts == [["hi", "good", "thanks"], ["hi", "bad"]]


def test_strict_personal_data():
    # Made-up contact data.
    text = "a.b@c.example_d@e.example x 1.2.3.4.5 1.2.3.999 card 4111-1111 1111 1111 +1 (555) 010-9999, 4111111111111112"
    spans = pii.strict_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [("email", "a.b@c.example"), ("email", "_d@e.example"), ("ip", "1.2.3.4"),
                                                     ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert pii.redact("call +1 (555) 010-9999 now", "phone:5:22") == "call <phone> now"


def test_personal_data_of_odd_rows(spark):
    rows = pii.find_personal_data(documents(spark, [None, "", "me@host.example"])).orderBy("doc_id").collect()
    assert [(r.n_email, r.spans) for r in rows] == [(0, ""), (0, ""), (1, "email:0:15")]


def test_loose_personal_data_is_found_however_frequent(spark):
    # Made-up numbers: most stand without a plus sign.
    rng = random.Random(6)
    texts = [f"ring me on {'+1 ' if i % 5 == 0 else ''}({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} today" for i in range(300)]
    texts += [f"the order no. ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} came" for _ in range(40)]
    rows = pii.find_personal_data(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows if "phone:" in r.spans} == set(range(300))


def test_numbers_in_any_grouping_are_proposed_and_found(spark):
    # Made-up numbers in the groupings of several countries; the cards have 15 and 16 digits.
    numbers = ["020 7946 0958", "01 23 45 67 89", "030 1234567", "(030) 123 45 67"]
    for text in numbers:
        assert ("phone", 3, 3 + len(text)) in pii.loose_spans(f"at {text}, or")
    assert ("card", 3, 20) in pii.loose_spans("at 3782 822463 10005.")
    row = "020 7946 0958 020 7946 0959"
    assert {("phone", 0, 13), ("phone", 14, 27)} <= set(pii.loose_spans(row))
    rng = random.Random(7)
    texts = [f"write or ring {n} soon" for n in numbers] + ["it was on 2024-01-15 that", "the order no. 030 1234567 came"]
    texts += [f"ring me on +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} today" for _ in range(200)]
    rows = {r.doc_id: r.spans for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(6)] == [f"phone:14:{14 + len(n)}" for n in numbers] + ["", ""]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    # Made-up insults stand for toxic text.
    texts = [" ".join(words(rng, 30) + ([rng.choice(["zzbad", "zznasty", "zzvile"])] * 2 if i % 5 == 0 else [])) for i in range(600)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 600, (F.col("doc_id") % 5 == 0).cast("int")).alias("toxic")).where("doc_id % 2 = 0")
    rows = toxicity.score_toxicity(docs, labels).where("held_out").collect()
    right = np.mean([r.predicted == int(r.doc_id % 5 == 0 and r.doc_id < 600) for r in rows])
    assert right > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_licence_titles_and_fields(spark):
    expected = {
        "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone may copy it.": ["GPL-3.0-only"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": ["LGPL-2.1-only"],
        "MIT License\n\nCopyright (c) 2020 Somebody": ["MIT"], "# The ISC License": ["ISC"], "name: x\nlicense: MIT\nversion: 1": ["MIT"],
        "License: GPL-3.0-or-later": ["GPL-3.0-or-later"], "It is under a permissive licence: ask.": [], "Distributed under the BSD license.": ["BSD"],
        "MIT License plates are made in Boston": [], "Apache helicopters need no license": [], "License: ask us": [], "": [],
    }
    got = [r.licences for r in licences.scan_licences(documents(spark, list(expected))).orderBy("doc_id").collect()]
    assert dict(zip(expected, got)) == expected


ARTICLE = "<article><h1>T{0} &amp; t</h1><p>One <b>t</b>wo{0}<br>three<p>four<div class='comments'>me too</div></article>"


def test_main_text_of_articles_and_plain_pages(spark):
    plain = ("<div class=top>Our site</div><div id=c><p>News {0} of the day</p><p>More {0}</p></div><div class=sidebar>x{0}</div>"
             "<p>Call us any time</p><p><a href=/>Home {0}</a></p>")
    htmls = [("http://a.example/1", f"<body class=has-sidebar><nav>menu</nav><script>var a='</p>';</script>{ARTICLE.format(1)}<footer>f"), (None, None), ("x", "")]
    htmls += [(f"http://b.example/{i}", plain.format(i)) for i in range(6)]
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(htmls)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_main_text(df).collect()}
    assert got == {0: "T1 & t One two1 three four", 1: "", 2: "", **{i + 3: f"News {i} of the day More {i}" for i in range(6)}}


def test_main_text_beside_teaser_articles(spark):
    # Made-up pages: the story stands in a plain element, teasers of other stories in article elements.
    cards = "".join("<article class=card><h3>Other {0}%d</h3><p>Short {0}%d</p></article>" % (i, i) for i in range(3))
    teasers = "<div class=story><p>The long story number {0} has many more words than all the others.</p><p>It ends {0}, and nobody knows what comes after that.</p></div>" + cards
    boxed = "<article class=post><p>Story {0}</p><div class=box>Read our paper every day</div><p>End {0}</p></article>"
    listed = "<p>News {0}</p>" + "".join("<article class=entry><p>Entry {0}%d of the day, told in full</p></article>" % i for i in range(2))
    rows = [(10 * k + i, f"http://{k}.example/{i}", html.format(i)) for k, html in enumerate((teasers, boxed, listed)) for i in range(5)]
    rows.append((99, "http://alone.example", teasers.format(7)))
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "The long story number {0} has many more words than all the others. It ends {0}, and nobody knows what comes after that."
    assert got == {99: story.format(7), **{i: story.format(i) for i in range(5)}, **{10 + i: f"Story {i} End {i}" for i in range(5)},
                   **{20 + i: f"Entry {i}0 of the day, told in full Entry {i}1 of the day, told in full" for i in range(5)}}


@pytest.mark.parametrize("html, text", [
    ("<body class='no-sidebar'><p>First {0}</p><p>Last {0}</p>", "First {0} Last {0}"),
    ("<div class='with-sidebar'><p>First {0}</p></div>", "First {0}"),
    ("<div class='sidebar-left'><p>All the text {0} stands here</p></div><p>By {0}</p>", "All the text {0} stands here By {0}"),
    ("""<p class="a"">First {0}</p><p>Mid {0}</p><p class="b"">Last {0}</p>""", "First {0} Mid {0} Last {0}"),
    ("<p title='a > b' class=x>First {0}</p><p title=\"it's\">Last {0}</p>", "First {0} Last {0}"),
    ("<article><div class='entry-header'><h1>Title {0}</h1></div><div class='long-form'><p>Text {0}</p></div></article>", "Title {0} Text {0}"),
    ("<article><p>Text {0}</p><section class='comments'><p>A comment {0} that is much longer than the text</p></section></article>", "Text {0}"),
    ("<div>" * 150 + "<p>Deep {0}</p><div class=ad><p>Buy {0}</p></div>" + "</div>" * 150, "Deep {0}"),
])
@pytest.mark.parametrize("pages_of_site", [1, 6])
def test_main_text_keeps_all_of_the_text(spark, html, text, pages_of_site):
    rows = [(i, "http://made-up.example/", html.format(i)) for i in range(pages_of_site)]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: text.format(i) for i in range(pages_of_site)}
