"""Made-up documents with odd rows, shared by the tests of text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents() -> list[tuple]:
    """Long, short, empty, null and repeated texts; null and repeated ids."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "zu", "ri") for b in ("ta", "no.", "ß", "sch", "x,")]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 700, 3000]))), "en", f"s{i % 3}", 5) for i in range(40)]
    rows += [(50, "", None, None, 0), (51, None, None, "s1", None), (None, "no id", "de", "s1", 1), (None, None, None, None, None)]
    return [*rows, rows[3], rows[3], (rows[4][0], "another text of that id", "en", "s0", 1), (60, " \n\n two  lines \n", "en", "s0", 9)]
