"""Site-relative line removal against plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from stocklens.llm import site_lines
from stocklens.llm.site_lines import drop_boilerplate

#: Made-up pages: a menu on most pages of one site, and the same line once elsewhere.
PAGES = [(i, f"Home | About\nstory {i}\n\n shared {i % 2} \nend {i}", "big") for i in range(30)]
PAGES += [(100 + i, f"own {i}\nHome | About \r\nx", "small") for i in range(3)]
PAGES += [(200, "Home | About", "big"), (201, None, "big"), (202, "", None), (203, "Home | About\nx", None), (0, PAGES[0][1], "big"), (None, "only\n", "big")]
PAGES += [(300 + i, "the same page\nsent often", "big") for i in range(20)]


def plain(pages, share, least):
    sites = defaultdict(set)
    for _, text, host in pages:
        sites[host].add(text)
    bare = {host: Counter(line for text in texts for line in {x.strip() for x in (text or "").split("\n")} if line) for host, texts in sites.items()}
    rows = []
    for doc, text, host in pages:
        total = len(sites[host] - {None}) + (None in sites[host])
        bad = {line for line, n in bare[host].items() if n >= least and n / total > share}
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip() not in bad]
        rows.append((doc, text if len(kept) == len(lines) else "\n".join(kept), host, "x", len(lines) - len(kept)))
    return rows


@pytest.mark.parametrize("share, least, broadcast", [(0.05, 5, 10), (0.4, 5, 0), (0.05, 2, 0), (1.0, 1, 10)])
def test_equals_plain_counting(spark, monkeypatch, share, least, broadcast):
    monkeypatch.setattr(site_lines, "BROADCAST_LINES", broadcast)
    docs = spark.createDataFrame([(*p, "x") for p in PAGES], "doc_id long, text string, source string, boilerplate string")
    rows = drop_boilerplate(docs, max_share=share, min_pages=least)
    assert rows.select("document.*").schema.names == docs.schema.names
    found = rows.select("document.*", "dropped_lines").collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain(PAGES, share, least), key=str)


def test_line_on_two_of_a_hundred_pages_goes(spark):
    pages = [(i, f"story {i} of day {i * 7}\nits end {i}" + "\nRead more" * (i % 50 == 0), "site") for i in range(400)]
    found = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).filter("dropped_lines > 0")
    assert sorted(r.document.text for r in found.collect()) == sorted(f"story {i} of day {i * 7}\nits end {i}" for i in range(0, 400, 50))


def test_near_copies_count_once(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    lines = [rng.choices(words, k=20) for _ in range(10)]

    def copy(i):
        changed = [list(line) for line in lines]
        changed[rng.randrange(10)][rng.randrange(20)] = f"changed{i}"
        return "\n".join(map(" ".join, changed))

    pages = [(i, copy(i), "site") for i in range(60)]
    pages += [(100 + i, " ".join(rng.choices(words, k=60)) + "\nHome | About", "site") for i in range(60)]
    rows = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).select("document.doc_id", "dropped_lines").collect()
    assert {r.doc_id: r.dropped_lines for r in rows} == {i: int(i >= 100) for i, _, _ in pages}


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
