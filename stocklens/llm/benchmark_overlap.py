"""Benchmark passages in documents, by q-gram counts and banded alignment.

An edit changes at most q of a passage's q-grams. So where a document holds
a benchmark item with few edits, at least ``length - q + 1 - edits * q`` of
the item's q-grams recur close to one diagonal (document position minus item
position). Shared q-grams are counted in overlapping bands of diagonals;
bands below that number are dropped. Neighbouring bands of an item are joined,
and each is verified by an alignment that stays within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a q-gram; characters beyond ASCII take several.
Q = 12
#: Edits allowed for each byte of an item.
EDIT_SHARE = 0.07
#: Bytes of benchmark text that are broadcast at once; a larger benchmark takes several passes.
BROADCAST_BYTES = 1 << 23
#: Bytes of document text searched together.
SEARCH_BYTES = 1 << 20
#: Places of shared q-grams counted at once, and diagonals aligned at once.
PLACES_AT_ONCE, DIAGONALS_AT_ONCE = 1 << 21, 1 << 17
#: The least size of the table that tells most q-grams outside the benchmark; it grows with the benchmark.
SLOT_BITS = 22
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

SCHEMA = "id long, item_id long, edits int, similarity double, passage string"


def plain_text(text: str | None) -> bytes:
    """Lower-case UTF-8 text with single blanks for white space."""
    return " ".join((text or "").lower().split()).encode()


def allowed_edits(length: int) -> int:
    """The edit budget of an item; small enough that its matches always share a q-gram."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q) // Q))


def gram_codes(data: bytes) -> np.ndarray:
    """A 64-bit code of the q-gram at every position."""
    windows = np.empty(max(len(data) - 7, 0), np.uint64)
    for shift in range(min(8, len(windows))):
        own = windows[shift::8]
        own[:] = np.frombuffer(data, "<u8", len(own), shift)
    later = Q - 8
    return windows[:-later] * FACTORS[0] ^ windows[later:] * FACTORS[1] if len(windows) > later else windows[:0]


def best_alignment(item: bytes, text: bytes, low: int, high: int) -> tuple[int, int]:
    """``(edits, end)`` of the item's best match in the text whose diagonals lie in ``low..high``.

    Row by row, ``costs[d]`` is the least number of edits that align the
    item's bytes so far with text ending at diagonal ``low + d``.
    """
    width = high - low + 1
    steps = np.arange(width)
    inside = np.zeros(len(item) + width, np.int16)
    span = np.arange(low, low + len(inside))
    valid = (span >= 0) & (span < len(text))
    inside[valid] = np.frombuffer(text, np.uint8)[span[valid]]
    inside[~valid] = -1
    far = 1 << 20
    costs = np.where((span[:width] >= 0) & (span[:width] <= len(text)), 0, far)
    for i, byte in enumerate(item):
        step = costs + (inside[i : i + width] != byte) + far * ~valid[i : i + width]
        step[:-1] = np.minimum(step[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(step - steps) + steps
    at = int(costs.argmin())
    return int(costs[at]), low + at + len(item)


def passage_in(item: bytes, text: bytes, low: int, high: int) -> tuple[int, int, int] | None:
    """``(edits, start, end)`` of the item in the text near the given diagonals, if within its budget."""
    budget = allowed_edits(len(item))
    low, high = low - budget, high + budget
    exact = text.find(item, max(low, 0), max(high, 0) + len(item))
    if exact >= 0:
        return 0, exact, exact + len(item)
    edits, end = best_alignment(item, text, low, high)
    if edits > budget:
        return None
    end = min(end, len(text))
    reverse = len(text) - end
    _, begin = best_alignment(item[::-1], text[::-1], reverse, reverse)
    return edits, max(0, len(text) - begin), end


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        plain = {(item, plain_text(text)) for item, text in items}
        self.ids, self.texts = zip(*sorted(((i, t) for i, t in plain if t), key=str)) if any(t for _, t in plain) else ((), ())
        codes = [gram_codes(text) for text in self.texts]
        grams = np.concatenate([*codes, np.empty(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.items = np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])[order]
        self.places = np.concatenate([*(np.arange(len(c), dtype=np.int32) for c in codes), np.empty(0, np.int32)])[order]
        bits = max(SLOT_BITS, len(grams).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << bits, bool)
        self.slots[self.grams >> self.shift] = True
        lengths = np.array([len(text) for text in self.texts], np.int64)
        self.edits = np.array([allowed_edits(n) for n in lengths], np.int64)
        self.needed = lengths - Q + 1 - self.edits * Q
        self.short = [i for i, n in enumerate(lengths) if n < Q]

    def bands(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, first and last diagonals of the bands that share enough q-grams, by item and diagonal.

        Every band overlaps the next one of its item by half.
        """
        longest = max(map(len, self.texts), default=0)
        span = len(data) + longest + 2
        keys, shared = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for places, entries in self._shared_grams(data):
            items = self.items[entries].astype(np.int64)
            band = (places - self.places[entries]) // (self.edits[items] + 1)
            own, counts = np.unique(items * span + band + longest + 1, return_counts=True)
            keys.append(own)
            shared.append(counts)
        half, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate(shared), len(half)).astype(np.int64)
        band, at = np.unique(np.concatenate([half, half - 1]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, counts]), len(band))
        items, band = band // span, band % span - longest - 1
        enough = counts >= self.needed[items]
        items, band = items[enough], band[enough]
        steps = self.edits[items] + 1
        return items, band * steps, (band + 2) * steps - 1

    def _shared_grams(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the data and the entries of the index that hold the q-gram found there, in portions."""
        for begin in range(0, len(data), SEARCH_BYTES):
            codes = gram_codes(data[begin : begin + SEARCH_BYTES + Q - 1])
            hits = np.flatnonzero(self.slots[codes >> self.shift])
            first = np.searchsorted(self.grams, codes[hits], "left")
            counts = np.searchsorted(self.grams, codes[hits], "right") - first
            ends = np.cumsum(counts)
            start = 0
            while start < len(hits):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + PLACES_AT_ONCE, "right")))
                own = counts[start:end]
                entries = np.repeat(first[start:end] - ends[start:end] + own + before, own) + np.arange(own.sum())
                yield begin + np.repeat(hits[start:end], own), entries
                start = end

    def regions(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, first diagonal, last diagonal)`` of joined bands; texts begin at ``starts``."""
        items, low, high = self.bands(data)
        lengths = np.array([len(text) for text in self.texts], np.int64)
        texts = np.clip(np.searchsorted(starts, (low + high + lengths[items]) // 2, "right") - 1, 0, len(starts) - 2)
        joined = (items[1:] == items[:-1]) & (texts[1:] == texts[:-1]) & (low[1:] <= high[:-1] + 1)
        joined &= low[1:] // DIAGONALS_AT_ONCE == low[:-1] // DIAGONALS_AT_ONCE
        first = np.flatnonzero(np.concatenate([[True] * (len(items) > 0), ~joined]))
        last = np.append(first[1:], len(items))[: len(first)] - 1
        return zip(texts[first].tolist(), items[first].tolist(), low[first].tolist(), high[last].tolist())

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item, edits, start, end)``: the best place of every item in every text that holds it."""
        starts = np.cumsum([0, *(len(text) + Q for text in texts)])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for at, item, low, high in self.regions(bytes(Q).join(texts), starts):
            if best.get((at, item), (1,))[0] == 0:
                continue
            found = passage_in(self.texts[item], texts[at], low - int(starts[at]), high - int(starts[at]))
            if found and found < best.get((at, item), (found[0] + 1,)):
                best[at, item] = found
        for item in self.short:
            wanted = b" %b " % self.texts[item]
            for at, text in enumerate(texts):
                if (place := (b" %b " % text).find(wanted)) >= 0:
                    best[at, item] = 0, place, place + len(wanted) - 2
        for (at, item), found in best.items():
            yield at, item, *found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, item_id, edits, similarity, passage)`` for each document that holds a benchmark item.

    Case and white space do not matter. An item counts as held where an edit
    for each 14 bytes or so turns it into ``passage``, its best match in the
    whole text; one shorter than a q-gram must stand there as whole words. Null
    and empty texts hold nothing and are in nothing; repeated rows are reported
    as often as they occur. The benchmark is broadcast in blocks of bounded
    size, each searched for in a pass of its own.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BROADCAST_BYTES) or 1
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(row.item, row.text) for row in own]))
        part = rows.mapInArrow(_searcher(index), SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for ids, texts in _portions(batches):
            rows = [
                (ids[at], items.ids[item], edits, 1 - edits / len(items.texts[item]), texts[at][start:end].decode(errors="replace"))
                for at, item, edits, start, end in items.search(texts)
            ]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], ["id", "item_id", "edits", "similarity", "passage"])

    return search


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids and plain texts of about ``SEARCH_BYTES`` together; a longer text comes alone."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("id"), batch.column("text")):
            ids.append(doc.as_py())
            texts.append(plain_text(text.as_py()))
            size += len(texts[-1])
            if size >= SEARCH_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
