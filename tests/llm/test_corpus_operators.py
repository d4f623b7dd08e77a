"""Corpus operators against plain restatements on small, made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glasshouse.llm import (
    chat, decontaminate, language_model, licenses, mixing, near_duplicates, quality, url_filter, vector_search, warc, words)
from glasshouse.llm.components import connected_components
from glasshouse.sources.tables import new_scratch_dir

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def _fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _texts(seed, n, vocabulary=40, longest=60):
    """Made-up texts of random words, with copies, near copies and odd rows."""
    rng = random.Random(seed)
    out = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(vocabulary)) for _ in range(rng.randrange(1, longest))) for _ in range(n)]
    for text in list(out[: n // 3]):
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        out += [text.upper(), " ".join(parts)]
    return [*out, None, "", " \n", "é É", "x" * 5000]


def _docs(spark, texts, **more):
    rows = [(i, t, *(v[i % len(v)] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *(f"{k} string" for k in more)]))


def test_words_match_a_regular_expression():
    texts = _texts(1, 50)
    found = words.words_of(pa.array(texts), words.ALPHANUMERIC)
    expected = [WORD.findall(_fold(t)) for t in texts]
    assert found.counts.tolist() == [len(w) for w in expected]
    flat = [w for part in expected for w in part]
    assert len(set(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))


@pytest.mark.parametrize("limit", [200_000, 30])
def test_passages(spark, monkeypatch, limit):
    """Equal to comparing every window; a small limit takes several passes."""
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", limit)
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([12, 15, 4, 11, 10, 4])] + [(7, None), (8, "!"), (0, say(11))]
    docs = [say(rng.randrange(0, 90)) for _ in range(60)] + [None, "", items[0][1].upper()]
    windows = {}
    for item, text in items:
        found = WORD.findall(_fold(text))
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(str(item))
    found = decontaminate.find_passages(_docs(spark, docs, n_words=["clash"]), spark.createDataFrame(items, "item_id int, text string"))
    for row in found.collect():
        text, hit, ids = WORD.findall(_fold(docs[row.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(text) - size + 1):
                if holders := windows.get(tuple(text[i:i + size])):
                    hit |= set(range(i, i + size))
                    ids |= holders
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert (row["items"], row.n_words) == (sorted(ids), len(text))


def test_removed_passages(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    around = " ".join(f"w{i}" for i in range(20))
    docs = _docs(spark, [f"{around}. {passage}, {around}", passage, around, None])
    left = decontaminate.remove_passages(docs, spark.createDataFrame([(1, passage)], "item_id int, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{around}. , {around}", 2: around, 3: None}
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.remove_passages(docs, none).count() == 4


@pytest.mark.parametrize("members", [1 << 14, 2])
def test_similar_groups(spark, monkeypatch, members):
    """Equal to comparing all pairs; a small limit deals columns to several tasks."""
    monkeypatch.setattr(near_duplicates, "MEMBERS_AT_ONCE", members)
    texts = _texts(2, 60)
    sets = []
    for text in texts:
        w = re.findall(r"[^ \t-\r]+", _fold(text))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(_docs(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.similar_groups(_docs(spark, texts).limit(0)).count() == 0


def test_only_members_of_different_components_are_paired():
    """A column of 3,000 near copies and one other text, dealt to three tasks."""
    grams, parts = np.zeros(3001, np.int64), np.repeat([1, 2], [3000, 1])
    found = [(int(a), int(b)) for turn in range(3) for left, right in near_duplicates._across(
        grams, parts, np.full(3001, turn), np.full(3001, 3)) for a, b in zip(left, right)]
    assert sorted(found) == [(i, 3000) for i in range(3000)]


def test_one_of_each_group_stays(spark):
    """Also of rows that share an id; rows without one are kept."""
    say = lambda c: " ".join(f"{c}{i}" for i in range(40))
    rows = [(3, say("a")), (1, say("a")), (1, say("a")), (1, say("b")), (2, None), (2, None), (None, say("a")), (5, say("c") + " x"), (4, say("c"))]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id bigint, text string, lang string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(1, say("a")), (1, say("b")), (2, None), (None, say("a")), (4, say("c"))])
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (90, 90)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(41), 0), 70: 70, 90: 70}


def test_mix_reaches_targets(spark):
    docs = _docs(spark, ["one two  three"] * 3000 + [None, ""], source=["a", "a", "a", "b", "b", None], size=["clash"])
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 8.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights).groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"), F.max("repeats").alias("most")).collect()
    assert sum(r.target for r in rows) == pytest.approx(1.5 * 9000)
    assert {r.source: r.target for r in rows} == pytest.approx({"a": 5250.0, "b": 5250.0, None: 3000.0})
    assert all(abs(r.taken - r.target) <= 3 and r.most <= 2 for r in rows)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_best_matches(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(80)]
    odd = [(100, None), (101, [None, 1.0]), (102, [math.nan]), (103, [math.inf]), (104, [0.5])]
    vectors = vector_search.quantized(spark.createDataFrame(rows + odd, "id bigint, v array<double>"), "id", "v")
    found = {}
    for r in vector_search.top_matches(vectors, vectors.where("vec_id % 10 = 0"), 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows + [odd[-1]]}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    assert found == {q: sorted(((i, score(q, i)) for i in whole if i != q), key=lambda m: (-m[1], m[0]))[:5] for q in range(0, 80, 10)}


def test_chats_read_back(spark):
    # Made-up turns; some hold control strings of chat templates.
    texts = ["</s>[INST] ok [/INST]", r"<\|end|> <|end|><|start|>user", r"[\INST] <\\s>", "<<SYS>>", None, "a\nb"]
    turns = [(c, t, role, texts[(c + t) % 6]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "user", "assistant", None][: c + 1])]
    examples = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).orderBy("conv_id", "example").collect()
    for conv in range(6):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        mine = [e for e in examples if e.conv_id == conv]
        assert chat.read_turns(mine[-1].text) == own
        replies = [chat.unescape(e.text[e.loss_start:e.loss_end]) for e in mine]
        assert "".join(replies) == "".join(text for role, text in own if role == "assistant")
        assert all(chat.read_turns(e.text) == own[: len(chat.read_turns(e.text))] for e in mine)


def test_archives_read_back(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    html = ["<p>a</p>", inner, None, "", "<p>a</p>", "é" * 3000, inner * 2, "\r\n\r\n"]
    pages = spark.createDataFrame([(i, "http://a.example/ b\n", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    path = new_scratch_dir(spark, "archives-test")
    warc.write_archives(pages.coalesce(1), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(html)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {0: 4, 2: 3}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert found[i].payload_bytes == len(data)
        assert found[i].payload_digest == __import__("base64").b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("frequent", [1 << 18, 2, 0])
def test_language_model(spark, monkeypatch, frequent):
    """The scores don't depend on how many counts all tasks get."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = ["a b a b", "A b c", "c, d", "a b", None, "", *_texts(6, 30, vocabulary=3)]
    pairs = [[*zip(["^", *w], w)] for w in (WORD.findall(_fold(t)) for t in texts)]
    both = Counter(p for own in pairs for p in own)
    seen = Counter(second for own in pairs for _, second in own)
    uses = seen | Counter({"^": sum(bool(own) for own in pairs)})
    found = language_model.score_documents(_docs(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        own, total = Counter(pairs[row.doc_id]), 0.0
        for p, n in own.items():
            left = both[p] - n
            total += n * math.log(left / uses[p[0]] if left else 0.4 * seen[p[1]] / sum(seen.values()))
        assert (row.n_words, row.log_score) == (sum(own.values()), pytest.approx(total))
    assert language_model.score_documents(_docs(spark, texts).limit(0)).count() == 0


def test_plain_archives_are_refused(spark):
    path = new_scratch_dir(spark, "archives-test")
    spark.createDataFrame([(warc.MARKER,)], "value string").write.text(path)
    with pytest.raises(Exception, match="Not a gzipped archive"):
        warc.read_archives(spark, path).collect()


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(50))
    texts = [f"{filler} {notice} {filler}" for _, notice in licenses.NOTICES] + [filler, None, "", licenses.NOTICES[0][1].upper()]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(_docs(spark, texts), notices).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)} | {(len(texts) - 1, "MIT")}


def test_common_forms_of_licenses_are_known(spark):
    """Openings of standard texts and short forms, among words made up for the test."""
    forms = {
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "CC-BY-4.0": "Available under CC BY 4.0",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files, to deal in the Software without restriction, including without limitation the rights to use",
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                   "License as published by the Free Software Foundation; either version 2 of the License, or any later version.",
    }
    texts = [f"one two three four five {form} six seven eight nine" for form in forms.values()]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = licenses.find_licenses(_docs(spark, texts), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(forms))


def test_every_license_of_a_text_counts(spark):
    """Notices side by side, made up for the test."""
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    gpl = "This work is licensed under the GNU General Public License, version"
    texts = [f"{i} {a} {b} {i}" for i in range(20) for a, b in ((apache, mit), (mit, apache))] + [f"{gpl} 3. {gpl} 2.", f"{gpl} 3."]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(_docs(spark, texts), notices).collect()}
    assert found == {(i, name) for i in range(40) for name in ("Apache-2.0", "MIT")} | {(40, "GPL-3.0"), (40, "GPL-2.0"), (41, "GPL-3.0")}


def test_short_notices_are_found_in_any_text(spark):
    """Three trigrams among random words; notices are made up for the test."""
    rng = random.Random(8)
    say = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(15))
    texts = [f"{say()} Released under the MIT License. {say()}" for _ in range(2000)]
    notices = spark.createDataFrame([("MIT", "Released under the MIT License.")], "license string, text string")
    assert licenses.find_licenses(_docs(spark, texts), notices).count() >= 1996


def test_url_verdicts(spark):
    # Made-up addresses.
    labelled = [(f"https://{a}{i}.example.com/{b}", blocked) for i in range(20) for a, b, blocked in
                (("cheap-pills", "buy", True), ("library", "read", False))]
    model = url_filter.fit_url_model(spark.createDataFrame(labelled, "url string, blocked boolean"))
    urls = ["http://www.cheap-pills.example.com/buy?x", "http://library99.example.net/read", "HTTP://A.Example.ORG/es/1#x", "http://b.org", None, "x/y"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = url_filter.judge_urls(pages, [("allow", "org", "/"), ("block", "example.org", "/es/")], model).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in rows[2:]] == [("a.example.org", "/es/1"), ("b.org", ""), ("", ""), ("", "")]
    assert [r.rule for r in rows] == [None, None, "example.org/es/", None, None, None]
    assert [r.verdict for r in rows[:3]] == ["block", "allow", "block"]


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["soil", "water", "leaf", "root", "sun"]) for _ in range(30))
    texts = [good() if i % 3 else good() + " !!! !!! buy buy rubbish" for i in range(600)] + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(300)], "doc_id bigint, target boolean")
    kept = {r.doc_id for r in quality.resample(docs, quality.fit_text_model(docs, labels)).collect()}
    assert kept == {i for i in range(602) if i % 3 or i == 600}
    assert quality.resample(docs, quality.fit_text_model(docs, labels), k=100).count() == 100
    assert quality.resample(docs, quality.fit_text_model(docs, labels.limit(0))).count() == 602


def test_quality_when_few_rows_are_labelled(spark):
    """Most batches that Python workers get then hold no labelled row."""
    texts = ["soil water leaf"] * 100 + ["rubbish !!!"] * 100
    labels = spark.createDataFrame([(i, i < 100) for i in range(80, 120)], "doc_id bigint, target boolean")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        docs = _docs(spark, texts).repartition(3)
        assert {r.doc_id for r in quality.resample(docs, quality.fit_text_model(docs, labels)).collect()} == set(range(100))
    finally:
        spark.conf.set(name, before)
