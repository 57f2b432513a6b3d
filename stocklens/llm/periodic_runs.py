"""Stretches of text that repeat themselves: words that recur at a fixed distance, at least three times over.

A run is a stretch of words with smallest period q, where words q apart are
equal, of at least ``3 * q`` and ``MIN_WORDS`` words, that no neighbouring word
extends. Every run of period p covers one of the pairs of words p apart on a
grid whose step grows with p, so about ``n log n`` pairs are looked at for n
words. How far a pair agrees, onwards and backwards, is answered without
walking along the run:

* a few words are compared, until both places belong to a sample of all places
  that a difference cover picks;
* only the suffixes at sampled places are sorted, in blocks of words; a sparse
  table of minima over neighbours in that order tells how many blocks agree;
* the words of the first differing block are compared.

Spark deals the documents to tasks, and each document is searched whole.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The shortest run in words, and in periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Every number below ``MODULUS`` is the difference, modulo it, of two members of ``COVER``.
MODULUS, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Words of short documents searched together, and pairs of words looked at together.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 1 << 18, 1 << 21
#: Half of the fewest words that a run holds besides one period.
NEAR_WORDS = (MIN_WORDS - MIN_WORDS // MIN_PERIODS) // 2

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def counted(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one count after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@functools.cache
def _steps_to_sample() -> np.ndarray:
    """Row i, column d: the fewest steps that take places i and i + d (modulo ``MODULUS``) to sampled ones."""
    steps = np.full((MODULUS, MODULUS), MODULUS)
    place = np.arange(MODULUS)
    for a in COVER:
        for b in COVER:
            column = steps[:, (b - a) % MODULUS]
            np.minimum(column, (a - place) % MODULUS, out=column)
    return steps


class CommonExtension:
    """How many words agree from two places of a sequence on.

    The suffixes are sorted when a pair first reaches sampled places, so a
    sequence in which nothing recurs at length is never sorted.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._size = len(words)
        ends = -1 - np.arange(2 * MODULUS, dtype=words.dtype) + min(0, int(words.min(initial=0)))
        self._words = np.concatenate([words, ends])
        self._lowest: list[np.ndarray] | None = None

    def _agree(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, counted up to the limit of each pair."""
        length = np.zeros(len(a), np.int64)
        left = np.flatnonzero(limit > 0)
        step = 0
        while len(left):
            left = left[self._words[a[left] + step] == self._words[b[left] + step]]
            step += 1
            length[left] = step
            left = left[limit[left] > step]
        return length

    def _sort_samples(self) -> None:
        """Ranks of the suffixes at sampled places, and minima of the blocks that neighbours in this order share."""
        places = [np.arange(residue, self._size + 1, MODULUS) for residue in COVER]
        self._slot = np.zeros(self._size + 1, np.int64)
        order = np.concatenate(places)
        self._slot[order] = np.arange(len(order))
        blocks = np.lib.stride_tricks.sliding_window_view(self._words, MODULUS)[order]
        names = np.unique(np.ascontiguousarray(blocks).view(np.dtype((np.void, blocks.itemsize * MODULUS))).ravel(), return_inverse=True)[1]
        levels = [names.astype(np.int64)]
        size = len(order)
        while levels[-1].max() + 1 < size:
            reach = 1 << (len(levels) - 1)
            after = np.zeros(size, np.int64)
            after[: size - reach] = levels[-1][reach:] + 1
            levels.append(np.unique(levels[-1] * (size + 1) + after, return_inverse=True)[1])
        self._rank = levels[-1]
        by_rank = np.empty(size, np.int64)
        by_rank[self._rank] = np.arange(size)
        a, b = by_rank[:-1].copy(), by_rank[1:].copy()
        shared = np.zeros(size - 1, np.int64)
        for level in range(len(levels) - 2, -1, -1):
            inside = np.maximum(a, b) < size
            same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
            for column in (shared, a, b):
                column[same] += 1 << level
        self._lowest = [shared.astype(np.int32)]
        while 2 << (len(self._lowest) - 1) <= len(shared):
            half = 1 << (len(self._lowest) - 1)
            self._lowest.append(np.minimum(self._lowest[-1][:-half], self._lowest[-1][half:]))

    def _shared_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks of ``MODULUS`` words from two different sampled places on."""
        if self._lowest is None:
            self._sort_samples()
        first, second = self._rank[self._slot[a]], self._rank[self._slot[b]]
        low, high = np.minimum(first, second), np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for depth in np.unique(level):
            at = np.flatnonzero(level == depth)
            table = self._lowest[depth]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(depth))])
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each place of a, and the different place of b, on."""
        steps = _steps_to_sample()[a % MODULUS, (b - a) % MODULUS]
        length = self._agree(a, b, steps)
        on = np.flatnonzero((length == steps) & (np.maximum(a, b) + steps <= self._size))
        if len(on):
            a, b = a[on] + steps[on], b[on] + steps[on]
            blocks = MODULUS * self._shared_blocks(a, b)
            length[on] += blocks + self._agree(a + blocks, b + blocks, np.full(len(on), MODULUS))
        return length


def grid_pairs(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, period)`` of pairs that a run may hold, with at least one of every run.

    The two words of a pair are equal, and so are those next to them, up to
    ``NEAR_WORDS`` on one side: a run holds at least twice as many besides one period.
    """
    begins = np.cumsum(sizes + 1) - sizes - 1
    periods = np.where(sizes >= MIN_WORDS, sizes // MIN_PERIODS, 0)
    period = counted(periods) + 1
    begin, size = np.repeat(begins, periods), np.repeat(sizes, periods)
    step = np.maximum(MIN_WORDS, MIN_PERIODS * period) - period
    pairs = -(-(size - period) // step)
    done = np.cumsum(pairs)
    cut = 0
    while cut < len(pairs):
        end = max(cut + 1, int(np.searchsorted(done, (done[cut - 1] if cut else 0) + PAIRS_AT_ONCE, "right")))
        part, cut = slice(cut, end), end
        p = np.repeat(period[part], pairs[part])
        a = np.repeat(begin[part], pairs[part]) + counted(pairs[part]) * np.repeat(step[part], pairs[part])
        equal = np.flatnonzero(words[a] == words[a + p])
        a, p = a[equal], p[equal]
        near = np.zeros(len(a), bool)
        for way in (1, -1):
            left = np.flatnonzero(~near)
            for k in range(way, way * NEAR_WORDS, way):
                left = left[words[a[left] + k] == words[a[left] + p[left] + k]]
            near[left] = True
        yield a[near], p[near]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of all runs, sorted, in documents that follow each other in ``words``.

    ``words`` holds a number for each word, not below zero, with one number
    after each document that occurs nowhere else. ``sizes`` counts the words
    of each document without it. Only documents with a pair that may lie in a
    run are searched further.
    """
    ends = np.cumsum(sizes + 1)
    repeats = np.zeros(len(sizes), bool)
    for a, _ in grid_pairs(words, sizes):
        repeats[np.searchsorted(ends, a, "right")] = True
    words, sizes, begins = words[np.repeat(repeats, sizes + 1)], sizes[repeats], (ends - sizes - 1)[repeats]
    onwards, backwards = CommonExtension(words), CommonExtension(words[::-1])
    found = [np.zeros((3, 0), np.int64)]
    for a, p in grid_pairs(words, sizes):
        start = a - backwards(len(words) - a - p, len(words) - a)
        end = a + p + onwards(a, a + p)
        long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * p)
        found.append(_shortest_periods(np.stack([start, end, p])[:, long]))
    start, end, p = _shortest_periods(np.concatenate(found, axis=1))
    order = np.lexsort([p, start])
    ends = np.cumsum(sizes + 1)
    document = np.searchsorted(ends, start[order], "right")
    moved = (begins - (ends - sizes - 1))[document]
    return start[order] + moved, end[order] + moved, p[order]


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """One column for each stretch: a run is also found at multiples of its period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    return runs[:, new]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    numbers = _Numbers()
    place = np.zeros(int(sizes.sum()) + len(texts), np.int64)
    inside = np.ones(len(place), bool)
    inside[ends] = False
    place[inside] = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    place[ends] = len(numbers) + np.arange(len(texts))
    start, end, period = find_runs(place, sizes)
    document = np.searchsorted(ends, start)
    change = np.zeros(len(place) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    collapsed = [b" ".join(words) for words in texts]
    for i in np.unique(document):
        first = int(ends[i] - sizes[i])
        collapsed[i] = b" ".join([texts[i][k] for k in np.flatnonzero(kept[first : int(ends[i])])])
    runs = pa.StructArray.from_arrays([pa.array(start - (ends - sizes)[document]), pa.array(end - start), pa.array(period)], fields=list(RUN))
    offsets = np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.string())], ["id", "n_words", "runs", "collapsed"]
    )


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's runs, and its text with each run cut back to its first period.

    Words are what white space separates (blank, tab, line feed, vertical tab,
    form feed, carriage return), numbered from 0. Returns ``id``, ``n_words``,
    ``runs`` (``start``, ``length`` and ``period`` in words, sorted by start, then
    period) and ``collapsed``: the words that no run holds after its first
    period, joined by blanks. A null, empty or blank text has no words, no runs
    and an empty ``collapsed``. Rows are kept as they are, with null and repeated
    ids; other columns are not used.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            begin = total = 0
            for i, value in enumerate(batch.column("text")):
                texts.append((value.as_py() or b"").split())
                total += len(texts[-1])
                if total >= WORDS_AT_ONCE or i + 1 == batch.num_rows:
                    yield _searched(batch.column("id").slice(begin, len(texts)), texts)
                    begin, total, texts = i + 1, 0, []

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(search, SCHEMA)


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length for its period; ties go to the smallest start, then period."""
    ranked = F.transform(
        runs,
        lambda run: F.struct((run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("a"), (-run["period"]).alias("b"), run.alias("run")),
    )
    return F.array_max(ranked)["run"]


def run_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, the most repeated run, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a
    period that the run holds, rounded down) are null without a run.
    ``runs_sha256`` is taken over a line ``start,length,period`` for each run.
    """
    best = F.col("best")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        periodic_runs(docs, id_column, text)
        .withColumn("best", most_repeated(F.col("runs")))
        .select(
            F.col("id").alias(id_column),
            F.size("runs").cast("long").alias("n_runs"),
            best["start"].alias("start"),
            best["length"].alias("length"),
            best["period"].alias("period"),
            F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
