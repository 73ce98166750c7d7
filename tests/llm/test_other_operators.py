"""Fingerprints, n-gram scores, text search, licences and URL verdicts against plain Python."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest

from newsflow.llm.fingerprints import fingerprint_edits, similar_documents
from newsflow.llm.licenses import find_licenses, known_digests
from newsflow.llm.ngram_scores import predictability
from newsflow.llm.url_reputation import judge_pages


def _random_texts(n=80, words=60, seed=1):
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randrange(2, words))) for _ in range(n)]


def test_fingerprints_follow_the_order_of_ids(docs, odd_texts, monkeypatch):
    monkeypatch.setattr("newsflow.llm.fingerprints.CHARS_PER_TASK", 100_000)  # several parts
    texts = odd_texts + _random_texts(40)
    got = {r.doc_id: r for r in fingerprint_edits(docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[6].fingerprint == got[7].fingerprint and got[7].near_next == 1
    assert len(fingerprint_edits(docs(["only one"])).collect()) == 1
    assert fingerprint_edits(docs([])).collect() == []


def test_similar_documents_are_verified(docs):
    base = _random_texts(1, 400, 5)[0] + " " + " ".join(f"t{i}" for i in range(300))
    got = similar_documents(docs([base, base.replace("t150", "new"), "other words entirely", None, ""])).collect()
    assert [(r.doc_id, r.like) for r in got] == [(1, 0)] and got[0].jaccard > 0.9


def test_predictability_matches_counting(docs, odd_texts, monkeypatch):
    monkeypatch.setattr("newsflow.llm.ngram_scores.BLOCK_WORDS", 300)  # several blocks
    texts = [t for t in odd_texts if t is None or len(t) < 1000] + _random_texts()
    got = {r.doc_id: r for r in predictability(docs(texts)).collect()}
    words = [[w for w in "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()] for t in texts]
    grams = [collections.Counter(tuple(ws[i : i + n]) for n in (1, 2, 3) for i in range(len(ws) - n + 1)) for ws in words]
    seen, total = sum(grams, collections.Counter()), sum(map(len, words))

    def score(others, context, word):
        if not context:
            return (others((word,)) + 0.5) / (total + 1)
        found = others((*context, word))
        return found / (others(context) + 1) if found else 0.4 * score(others, context[1:], word)

    for i, ws in enumerate(words):
        others = lambda gram: seen[gram] - grams[i][gram]
        logs = [math.log(score(others, tuple(ws[max(0, k - 2) : k]), ws[k])) for k in range(1, len(ws))]
        assert got[i].n_words == len(ws)
        assert got[i].score == (pytest.approx(sum(logs) / len(logs), abs=1e-6) if logs else None)
    assert predictability(docs([])).collect() == []


def test_rare_words_keep_their_own_counts_in_a_large_table(docs):
    # 2,000 pairs of made-up texts; each pair shares words that no other text has.
    filler = " ".join(f"f{i}" for i in range(300))
    texts = [f"{filler} left{i // 2} right{i // 2}" for i in range(4000)]
    got = [r.score for r in predictability(docs(texts)).where("doc_id < 2").collect()]
    known = 299 * math.log(3999 / 4000) + math.log(1 / 4000) + math.log(1 / 2)
    assert got == pytest.approx([known / 301] * 2, abs=1e-6)


def test_licences_in_any_spelling(spark, docs, odd_texts):
    from newsflow.llm.licenses import MIT_TEXT

    texts = ["Some text.\nLICENSED UNDER the Apache Licence, version 2.0\nmore", "Copyright (c) 2020 Someone\n\n" + MIT_TEXT.upper(), "This work is licensed under CC BY-NC 4.0!", "The MIT License is popular"]
    got = {(r.doc_id, r.license, r.whole_text) for r in find_licenses(docs(texts + odd_texts), known_digests(spark)).collect()}
    assert got == {(0, "Apache-2.0", False), (1, "MIT", True), (2, "CC-BY-NC-4.0", True)}


def test_licences_are_found_whatever_their_first_word(spark, docs):
    from newsflow.llm.licenses import MIT_TEXT

    texts = ["Affero GPL v3", "Text.\nLesser GPL v3\nmore", " © 2020 Someone\n" + MIT_TEXT, "\n© 2020 Someone\n" + MIT_TEXT]
    got = {(r.doc_id, r.license, r.whole_text) for r in find_licenses(docs(texts), known_digests(spark)).collect()}
    assert got == {(0, "AGPL-3.0", True), (1, "LGPL-3.0", False), (2, "MIT", True), (3, "MIT", True)}


def test_wrapped_lines_that_begin_with_copyright_stay(spark, docs):
    from newsflow.llm.licenses import ISC_TEXT, MIT_TEXT

    isc = """ISC License

Copyright (c) 2004-2010 by Some Holder, Inc.

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

""" + ISC_TEXT[ISC_TEXT.index("THE SOFTWARE") :]
    mit = "Copyright Some Holder\n\n" + MIT_TEXT.replace("\n", " ").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    found = find_licenses(docs([isc, mit]), known_digests(spark)).where("whole_text").collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "ISC"), (1, "MIT")}
    assert find_licenses(docs([]), known_digests(spark)).collect() == []


def test_full_licence_texts_and_file_headers(spark, docs):
    from newsflow.llm.licenses import TEXTS

    files = sorted(TEXTS.glob("*.txt"))
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0"""
    gpl = """/* Some program.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * More. */"""
    found = find_licenses(docs([apache, gpl, *(f.read_text("utf-8") for f in files)]), known_digests(spark)).collect()
    got = {(r.doc_id, r.license) for r in found if r.whole_text or r.doc_id < 2}
    assert got == {(0, "Apache-2.0"), (1, "GPL-3.0"), *((i + 2, f.name.rsplit(".", 2)[0]) for i, f in enumerate(files))}


def test_url_rules_and_reputation(spark):
    rows = [(1, "https://WWW.Example.com/en/x?q#f"), (2, "http://m.example.com/en/"), (3, "http://a.net/es/1"), (4, "http://example.com"), (5, None), (6, "no address"), (7, "http://notexample.org/en/#://b.net/es/")]
    bad = [(100 + i, f"http://spam.host{i % 3}.org/{i}", 1) for i in range(90)] + [(300 + i, f"http://fine{i % 9}.org/{i}", 0) for i in range(270)]
    pages = spark.createDataFrame([(*r, None) for r in rows] + bad, "page_id long, url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages).collect()}
    assert got[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[2] == ("m.example.com", "/en/", "example.com/en/", "block")
    assert got[3] == ("a.net", "/es/1", "net/es/", "block")
    assert got[4][:3] == ("example.com", "", None) and got[5][:3] == got[6][:3] == ("", "", None)
    assert got[7][:3] == ("notexample.org", "/en/", None)
    assert {got[i][3] for i in range(100, 190)} == {"block"} and {got[i][3] for i in range(300, 570)} == {"allow"}
    assert judge_pages(pages.limit(0)).collect() == []
