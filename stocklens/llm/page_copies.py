"""Near copies among the pages of a site, found by DataFrame operations only.

A page's sketch holds, for each of several hash functions, the smallest hash
of its neighbouring word pairs; two pages agree on about as many entries as
they share pairs. Pages that agree on a whole band of entries are compared with
the first page of that band, not with each other, so a large group of copies
costs one comparison for each page and band.
"""

from __future__ import annotations

import random
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.components import connected_components
from stocklens.operators.staging import stage

#: Bands of a sketch, and entries in each.
BANDS, BAND_SIZE = 6, 4
#: Combined with a pair's hash, each gives another order of all pairs.
MASKS = [random.Random(i).getrandbits(64) - (1 << 63) for i in range(BANDS * BAND_SIZE)]
#: Entries on which near copies agree at least.
LEAST_EQUAL = 18


def _sketches(pages: DataFrame) -> DataFrame:
    """``(host, page, m0, m1, ...)`` for every page with words."""
    words = pages.filter("text is not null").select("host", "page", F.split(F.btrim("text", F.lit(" \t\r\n\f\x0b")), r"\s+").alias("words"))
    pairs = F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))
    hashed = words.select("host", "page", F.explode(pairs).alias("pair")).select("host", "page", F.xxhash64("pair").alias("pair"))
    return hashed.groupBy("host", "page").agg(*[F.min(F.col("pair").bitwiseXOR(F.lit(mask))).alias(f"m{i}") for i, mask in enumerate(MASKS)])


def near_copies(pages: DataFrame) -> DataFrame:
    """``(page, original)`` for every page that is a near copy of one with a smaller ``page``.

    ``pages`` has a ``host``, a number ``page`` that differs between hosts and
    between texts, and the ``text``; repeated rows do not matter. Near copies
    of near copies have the same ``original``. Only pages of one host are
    compared.
    """
    sketches = stage(_sketches(pages), "page-sketches")
    bands = [F.xxhash64(F.lit(b), "host", *(f"m{b * BAND_SIZE + i}" for i in range(BAND_SIZE))) for b in range(BANDS)]
    filed = sketches.select("page", F.explode(F.array(*bands)).alias("band"))
    first = filed.groupBy("band").agg(F.min("page").alias("first"), F.count("page").alias("pages")).filter("pages > 1")
    met = filed.join(first, "band").filter("page != first").select("page", "first").distinct()
    others = sketches.select(F.col("page").alias("first"), *(F.col(f"m{i}").alias(f"o{i}") for i in range(BANDS * BAND_SIZE)))
    equal = reduce(add, ((F.col(f"m{i}") == F.col(f"o{i}")).cast("int") for i in range(BANDS * BAND_SIZE)))
    links = met.join(sketches.drop("host"), "page").join(others, "first").filter(equal >= LEAST_EQUAL)
    return connected_components(links, "page", "first").select(F.col("node").alias("page"), F.col("component").alias("original"))
