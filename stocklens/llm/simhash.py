"""Near-duplicate texts by SimHash fingerprints and bit-sliced comparison.

A text's fingerprint has a bit set where more than half of its word
shingles' hashes have it set. Two fingerprints that differ in at most
``radius`` of 64 bits agree on whole blocks of bits, so each fingerprint is
filed under several masks and compared only within its cells. Cells with very
many fingerprints are split into pieces, and each pair of pieces meets in a
cell of its own. The comparison stores fingerprints vertically, one word of
64 fingerprints per bit plane, and counts differing bits for all of them at
once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.pieces import meet_in_pieces
from stocklens.operators.components import connected_components
from stocklens.operators.staging import stage

BITS = 64
#: Fingerprints compared with each other at once.
BLOCK = 1024
#: Fingerprints in a cell beyond which it is split.
CELL_LIMIT = 4096
#: Planes between two looks at which comparisons can be abandoned.
PLANES_PER_LOOK = 12
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


# --- fingerprints -----------------------------------------------------------


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[start : end - 1], 42) for start, end in zip(starts, ends[size - 1 :])], "<u8"
    )
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of_texts(F.coalesce(F.col(text), F.lit("")))


# --- bit-sliced comparison --------------------------------------------------


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: row b holds bit b of all of them, 64 to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(queries: np.ndarray, values: np.ndarray, radius: int, above: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` where ``queries[i]`` and ``values[j]`` differ in at most ``radius`` bits.

    Differing bits are counted in vertical counters that start so high that
    they overflow just when the radius is exceeded; three planes at a time go
    through a carry-save adder first. A query is abandoned once every value
    exceeds the radius. With ``above``, only pairs with ``j > i`` count.
    """
    planes = bit_planes(values)
    width = radius.bit_length()
    shape = (len(queries), planes.shape[1])
    start = (1 << width) - 1 - radius
    counters = [np.full(shape, ALL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    ignored = np.zeros((shape[0], shape[1] * 64), bool)
    ignored[:, len(values) :] = True
    if above:
        ignored |= np.tri(*ignored.shape, dtype=bool)
    over = np.packbits(ignored, axis=1, bitorder="little").view(np.uint64)
    rows = np.arange(len(queries))

    def add(carry: np.ndarray, level: int) -> None:
        for i in range(level, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        np.bitwise_or(over, carry, out=over)

    for first in range(0, BITS, 3):
        bits = range(first, min(first + 3, BITS))
        x, *others = (planes[b] ^ np.where(queries[rows] >> np.uint64(b) & np.uint64(1), ALL, np.uint64(0))[:, None] for b in bits)
        if others:
            y, z = others
            either = x ^ y
            add((x & y) | (z & either), 1)
            x = either ^ z
        add(x, 0)
        if (first + 3) % PLANES_PER_LOOK == 0:
            alive = (over != ALL).any(axis=1)
            if not alive.any():
                break
            if alive.mean() < 0.7:
                rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
    i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
    return rows[i], j


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (positions of smallest members) after linking positions ``a`` and ``b`` pairwise."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def linked_in_cells(cells: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of each cell; ``cells`` is sorted.

    There is at most one link for each row, however many pairs are close.
    """
    labels = np.arange(len(values))
    for start in range(0, len(values), BLOCK):
        end = min(start + BLOCK, len(values))
        for other in range(start, len(values), BLOCK):
            if other > start and cells[other] != cells[end - 1]:
                break
            i, j = close_pairs(values[start:end], values[other : other + BLOCK], radius, above=other == start)
            labels = join_labels(labels, i + start, j + other)
    moved = np.flatnonzero(labels != np.arange(len(values)))
    return values[moved], values[labels[moved]]


# --- distributed search -----------------------------------------------------


def masks(n: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one.

    With m blocks of bits at least m - radius agree. More blocks give longer,
    more selective masks but more of them; m grows with the number of
    fingerprints so that a cell is expected to hold few.
    """
    m = radius + 1
    while m < radius + 5 and n > 512 * 2 ** (BITS * (m - radius) / m):
        m += 1
    bounds = [BITS * i // m for i in range(m + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(bounds)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, m - radius)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one row for each distinct ``fingerprint``.
    """
    chosen = masks(fingerprints.count(), radius)
    keys = F.array(*[F.xxhash64(F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))) for t, mask in enumerate(chosen)])
    filed = fingerprints.select("fingerprint", F.explode(keys).alias("cell"))
    met = meet_in_pieces(filed, ["cell"], "fingerprint", CELL_LIMIT).select("fingerprint", F.xxhash64("cell", "low", "high").alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values in whole_cells(batches):
            a, b = linked_in_cells(cells, values.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows regrouped so that each cell comes in one piece."""
    cells, values = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch.column("cell").to_numpy()])
        values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
        cut = np.searchsorted(cells, cells[-1]) if len(cells) else 0
        if cut:
            yield cells[:cut], values[:cut]
            cells, values = cells[cut:], values[cut:]
    if len(cells):
        yield cells, values


def grouped_fingerprints(rows: DataFrame, id_column: str, radius: int) -> DataFrame:
    """``(fingerprint, root, component_id)`` for each distinct fingerprint of ``rows``.

    ``root`` is equal for fingerprints that reach each other by links, and
    ``component_id`` is the smallest id among their rows.
    """
    distinct = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first")).checkpoint()
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The near-duplicate group of every document: ``(id, fingerprint, component_id)``.

    One row per input row. ``fingerprint`` has 16 hexadecimal digits;
    ``component_id`` is the smallest id that is reachable by links of at most
    ``radius`` differing bits, the row's own included. A text with fewer words
    than a shingle is one shingle; a null text counts as empty, and texts
    without words have fingerprint zero. A null id never becomes a component's
    id unless the whole group has none.
    """
    rows = docs.select(F.col(id_column), fingerprint(text, shingle_words).alias("fingerprint"))
    rows = stage(rows, "fingerprints")
    groups = grouped_fingerprints(rows, id_column, radius)
    return rows.join(groups, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents with one row of each near-duplicate group, all columns kept.

    The row with the smallest id stays (a null id only if the group has no
    other); among repeats of that id, any one row.
    """
    rows = docs.select(
        F.struct(F.col(id_column).isNull(), F.col(id_column), F.monotonically_increasing_id().alias("row")).alias("order"),
        fingerprint(text, shingle_words).alias("fingerprint"),
        F.struct(*docs.columns).alias("document"),
    )
    rows = stage(rows, "documents-with-fingerprints")
    groups = grouped_fingerprints(rows.select("fingerprint", "order"), "order", radius)
    kept = groups.select(F.col("component_id.row").alias("row")).distinct()
    return rows.join(kept, F.col("order.row") == kept.row, "left_semi").select("document.*")
