"""Licence texts found by matching templates with optional and replaceable regions.

Templates use the markup that SPDX licence templates have: text between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and a
``<<var;name=...;original=...;match=...>>`` region may hold other words. Each
template is compiled into an automaton over words. A text is accepted where
all the mandatory wording stands in order, word for word.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases looked up in every text, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices and texts as published, with template markup.
TEMPLATES = {
    "mit-text": """<<beginOptional>>MIT License<<endOptional>> <<beginOptional>>Copyright (c) <<var;name=copyright;original=year holder;match=.+>><<endOptional>>
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=what;original=this software and associated documentation files;match=.+>>
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;name=holder;original=THE AUTHORS OR COPYRIGHT HOLDERS;match=.+>> BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "mit-notice": "<<var;name=verb;original=Released;match=released|licensed|distributed|available>> under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    "isc-text": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name=holder;original=THE AUTHOR;match=.+>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name=holder;original=THE AUTHOR;match=.+>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-text": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
<<var;name=bullet;original=1.;match=.*>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
<<var;name=bullet;original=2.;match=.*>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
<<beginOptional>><<var;name=bullet;original=3.;match=.*>> All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by <<var;name=holder;original=the organization;match=.+>><<endOptional>>
<<beginOptional>><<var;name=bullet;original=3.;match=.*>> Neither the name of <<var;name=holder;original=the copyright holder nor the names of its contributors;match=.+>>
may be used to endorse or promote products derived from this software without specific prior written permission.<<endOptional>>
THIS SOFTWARE IS PROVIDED BY <<var;name=holder;original=THE COPYRIGHT HOLDERS AND CONTRIBUTORS;match=.+>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<var;name=holder;original=THE COPYRIGHT HOLDER OR CONTRIBUTORS;match=.+>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use <<var;name=what;original=this file;match=.+>>
except in compliance with the License<<endOptional>>""",
    "gpl-notice": """<<var;name=what;original=This program;match=this work|this program|this software|this file>> is <<beginOptional>>free software: you can redistribute it and/or modify it
under the terms of<<endOptional>> <<beginOptional>>licensed under<<endOptional>> the GNU General Public License
<<beginOptional>>as published by the Free Software Foundation, either<<endOptional>> version <<var;name=version;original=3;match=1|2|3>>""",
    "cc-by-nc-notice": "Licensed under <<beginOptional>>a Creative Commons<<endOptional>> CC BY-NC <<beginOptional>>4.0<<endOptional>>",
    "all-rights-reserved": "All rights reserved",
}

#: Every byte that belongs to no word becomes a blank, and A-Z become lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;.*?match=(.*?))>>", re.S)


def text_words(text: bytes) -> list[bytes]:
    """The text's words: runs of letters and digits; all characters beyond ASCII count as letters."""
    return text.translate(_WORD_BYTES).split()


class Automaton:
    """Words as positions: which word each takes, and where a match goes on after it.

    A position without a word takes any. Sets of positions are remembered as
    single states when they first occur, so most words cost one look-up.
    """

    def __init__(self, template: str) -> None:
        self.words: list[bytes | None] = []
        self.follow: list[set[int]] = []
        self.first: set[int] = set()
        self.last: set[int] = set()
        self._moves: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}
        self.anchor = b""
        self._compile(template)
        self._known = {word for word in self.words if word is not None}

    def _add(self, words: list[bytes | None], ends: set[int | None]) -> set[int | None]:
        """Appends words one after another; ``ends`` are the positions before them, None for the start."""
        for word in words:
            at = len(self.words)
            self.words.append(word)
            self.follow.append(set())
            for end in ends:
                (self.first if end is None else self.follow[end]).add(at)
            ends = {at}
        return ends

    def _compile(self, template: str) -> None:
        ends: set[int | None] = {None}
        skipped: list[set[int | None]] = []
        begin = 0
        for found in [*_MARKUP.finditer(template), None]:
            plain = text_words(template[begin : found.start() if found else None].encode())
            ends = self._add(plain, ends)
            if not skipped:
                self.anchor = max(self.anchor, b" ".join(plain), key=len)
            if not found:
                break
            begin = found.end()
            if found[1] == "beginOptional":
                skipped.append(set(ends))
            elif found[1] == "endOptional":
                ends |= skipped.pop()
            elif found[2] in (".+", ".*"):
                before, ends = set(ends), self._add([None], ends)
                for end in ends:
                    self.follow[end].add(end)
                if found[2] == ".*":
                    ends |= before
            else:
                ends = set().union(*(self._add(text_words(choice.encode()), ends) for choice in found[2].split("|")))
        self.last = ends - {None}

    def _move(self, state: frozenset[int], word: bytes | None) -> frozenset[int]:
        following = self.first.union(*(self.follow[at] for at in state))
        return frozenset(at for at in following if self.words[at] in (None, word))

    def accepts(self, words: list[bytes]) -> bool:
        """Whether the mandatory wording stands somewhere in the words."""
        state: frozenset[int] = frozenset()
        for word in words:
            key = (state, word if word in self._known else None)
            if (state := self._moves.get(key)) is None:
                state = self._moves[key] = self._move(*key)
            if not self.last.isdisjoint(state):
                return True
        return False


@functools.cache
def automata() -> dict[str, Automaton]:
    """The compiled templates by label, built once in each worker."""
    return {label: Automaton(template) for label, template in TEMPLATES.items()}


class Scan(NamedTuple):
    """What one text holds; see ``scan_licenses``."""

    n_words: int
    phrase_words: list[int]
    phrase_labels: list[str]
    template_labels: list[str]


def scan_text(text: bytes) -> Scan:
    words = text_words(text)
    joined = b" %b " % b" ".join(words)
    places, phrase_labels = [], []
    for phrase, label in PHRASES.items():
        wanted, number, counted = b" %b " % phrase.encode(), 0, 0
        at = joined.find(wanted)
        while at >= 0:
            number, counted = number + joined.count(b" ", counted, at), at
            places.append(number)
            phrase_labels.append(label)
            at = joined.find(wanted, at + 1)
    found = [label for label, automaton in automata().items() if b" %b " % automaton.anchor in joined and automaton.accepts(words)]
    return Scan(len(words), sorted(places), sorted(set(phrase_labels)), sorted(found))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence wording in every text.

    Returns for each row ``id``, ``n_words``, ``phrase_words`` (the word
    numbers, from 0 and ascending, at which a phrase of ``PHRASES`` begins),
    ``phrase_labels``, and ``template_labels`` (the accepted templates); the
    labels are sorted and distinct. A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string())]
        for batch in batches:
            columns = list(zip(*(scan_text(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())))) or [()] * 4
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", *Scan._fields])

    schema = "id long, n_words long, phrase_words array<long>, phrase_labels array<string>, template_labels array<string>"
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(scan, schema)
