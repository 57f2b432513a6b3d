"""Template matching on published notices with words changed, left out and put in."""

from __future__ import annotations

import re

import pytest

from stocklens.llm.license_templates import PHRASES, TEMPLATES, Automaton, automata, scan_licenses, scan_text

MIT = """The MIT License (MIT) Copyright (c) 2020 Some Holder, Inc. and others
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
# The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL SOME HOLDER BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


@pytest.mark.parametrize(
    "text, labels",
    [
        (MIT, ["mit-text"]),
        (f"before it {MIT.upper()} after it", ["mit-text"]),
        (MIT.replace("free of charge", "for a charge"), []),
        (MIT.replace("copies or", "copies and"), []),
        ("x Released under the MIT License.", ["mit-notice"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl-notice"]),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2", ["gpl-notice"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0-notice"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under CC BY-NC 4.0.\nAll rights reserved.", ["all-rights-reserved", "cc-by-nc-notice"]),
        ("", []),
    ],
)
def test_templates(text, labels):
    assert scan_text(text.encode()).template_labels == labels


@pytest.mark.parametrize("label", ["mit-text", "isc-text", "bsd-text"])
def test_disclaimers_are_mandatory(label):
    whole = re.sub("<<.*?>>", " ", re.sub(r"<<var;.*?original=(.*?);.*?>>", r" \1 ", TEMPLATES[label], flags=re.S))
    assert scan_text(whole.encode()).template_labels == [label]
    assert scan_text(re.split("THIS SOFTWARE IS PROVIDED|THE SOFTWARE IS PROVIDED", whole)[0].encode()).template_labels == []
    assert scan_text(whole.replace("BE LIABLE", "BE GLAD").encode()).template_labels == []


def test_regions():
    automaton = Automaton("a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name=n;original=x;match=.*>> d <<var;name=m;original=y;match=.+>> e f|g")
    accepted = {"a d x e f g", "a b d x y e f g", "a b c d q e f g", "a z z d d e f g", "z a d e e f g"}
    rejected = {"a d e f g", "b d x e f g", "a c x e f g", "a d x e g"}
    assert all(automaton.accepts(text.encode().split()) for text in accepted)
    assert not any(automaton.accepts(text.encode().split()) for text in rejected)


def test_anchors_are_mandatory():
    for label, automaton in automata().items():
        assert automaton.anchor, label
        original = re.sub(r"<<var;.*?original=(.*?);.*?>>", r" \1 ", TEMPLATES[label], flags=re.S)
        assert label in scan_text(re.sub("<<.*?>>", " ", original).encode()).template_labels
        assert label in scan_text(re.sub("<<beginOptional>>.*?<<endOptional>>", " ", original, flags=re.S).encode()).template_labels or label == "gpl-notice"


def test_phrases_equal_plain_search(spark):
    texts = ["MIT license MIT-License, mit licenses", "the Apache (License) general public license éMIT license", None, "", "mit\nlicense " * 500, "gnu general public license general public license"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[0]])] + [(None, texts[0], 1)], "doc_id long, text string, n_words int")
    for row in scan_licenses(docs).collect():
        text = texts[0] if row.id in (None, len(texts)) else texts[row.id]
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted(i for p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert (row.n_words, row.phrase_words) == (len(words), places)
        assert row.phrase_labels == sorted({label for p, label in PHRASES.items() if f" {p} " in f" {' '.join(words)} "})


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
