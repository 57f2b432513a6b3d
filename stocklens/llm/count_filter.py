"""Text probabilities from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are quantised to levels that grow by a
constant factor, and each n-gram enters a Bloom filter once for every level up
to its own. A look-up asks for level 1, 2 and so on until one is missing; the
last level found gives the count. The filter consists of segments by n-gram
hash, so every segment is built by one task from what the others counted. It
grows with the corpus. While it is small enough, it is broadcast; a larger one
stays where it is, and the n-grams of the texts are sent to its segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from stocklens.operators.staging import stage

#: Factor between the counts of neighbouring levels.
LEVEL_FACTOR = 1.25
#: Bits of a filter segment, as a power of two, and bits set for each n-gram and level.
SEGMENT_BITS, PROBES = 21, 3
#: Tokens for which a segment is made.
SEGMENT_TOKENS = 1 << 18
#: Bytes of a filter that is broadcast at most.
BROADCAST_BYTES = 1 << 28
#: Words that make up at least this part of all tokens are broadcast with their exact counts.
FREQUENT = 1 / (1 << 17)
#: Tokens counted or looked up together.
TOKENS_AT_ONCE = 1 << 20

#: What the score of a stored text is returned with.
SCORED = ("row", "_id", "n_tokens", "n_frequent", "base")

END = b""
PAIR, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def level_counts(largest: int) -> np.ndarray:
    """The smallest count of each level, from level 1 on."""
    counts = [1]
    while counts[-1] <= largest:
        counts.append(max(counts[-1] + 1, int(counts[-1] * LEVEL_FACTOR)))
    return np.array(counts)


# --- tokens -------------------------------------------------------------------


class Tokens(NamedTuple):
    """Hashed tokens of several texts, one after another, each text closed by an end token."""

    words: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    def before(self, values: np.ndarray) -> np.ndarray:
        """The value of the token before each token; a text's first one follows an end."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = values[self.ends - 1]
        return shifted

    def pairs(self) -> np.ndarray:
        """The hash of each token together with the one before it."""
        mixed = (self.before(self.words) * PAIR) ^ (self.words >> np.uint64(1))
        return (mixed ^ (mixed >> np.uint64(29))) * SPREAD


def text_tokens(texts: list[bytes]) -> Tokens:
    """Lower-cases A-Z and splits at ASCII white space."""
    import xxhash

    split = [[*text.lower().split(), END] for text in texts]
    ends = np.cumsum([len(words) for words in split])
    hashes = (xxhash.xxh64_intdigest(word) for words in split for word in words)
    return Tokens(np.fromiter(hashes, np.uint64, int(ends[-1]) if len(ends) else 0), ends)


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Tokens]]:
    """Rows of about ``TOKENS_AT_ONCE`` tokens (judged by text size) with their tokens."""
    held, texts, size = [], [], 0

    def take() -> tuple[pa.Table, Tokens]:
        return pa.Table.from_batches(held), text_tokens(texts)

    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            held.append(batch.slice(start, 64))
            own = [text or b"" for text in held[-1].column("text").cast(pa.binary()).to_pylist()]
            texts += own
            size += sum(map(len, own))
            if size >= 6 * TOKENS_AT_ONCE:
                yield take()
                held, texts, size = [], [], 0
    if texts:
        yield take()


# --- the filter ---------------------------------------------------------------


def _places(rest: np.ndarray, level: int) -> list[np.ndarray]:
    """Bit positions in a segment for n-grams at a level; ``rest`` is the hash after the segment number."""
    mixed = (rest + np.uint64(level << 32)) * SPREAD
    mixed = (mixed ^ (mixed >> np.uint64(32))) * PAIR
    return [(mixed >> np.uint64(SEGMENT_BITS * i + 1)) & np.uint64((1 << SEGMENT_BITS) - 1) for i in range(PROBES)]


def _address(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The segment of each key among ``2 ** bits``, and the next 32 bits of the key."""
    segment = keys >> np.uint64(64 - bits) if bits else np.zeros_like(keys)
    return segment, (keys << np.uint64(bits)) >> np.uint64(32)


class CountFilter:
    """A block of neighbouring filter segments among ``2 ** bits``, starting with number ``first``."""

    def __init__(self, segments: Iterable[tuple[int, bytes]], first: int, count: int, bits: int) -> None:
        size = 1 << (SEGMENT_BITS - 3)
        self.cells = np.zeros(count * size, np.uint8)
        for number, cells in segments:
            self.cells[(number - first) * size : (number - first + 1) * size] = np.frombuffer(cells, np.uint8)
        self.first, self.count, self.bits = first, count, bits

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level found for each key; 0 where it is missing or belongs to another block."""
        distinct, where = np.unique(keys, return_inverse=True)
        segment, rest = _address(distinct, self.bits)
        found = np.zeros(len(distinct), np.uint8)
        left = np.flatnonzero((segment >= self.first) & (segment < self.first + self.count))
        base = (segment - np.uint64(self.first)) << np.uint64(SEGMENT_BITS)
        level = 1
        while len(left) and level < 255:
            held = np.ones(len(left), bool)
            for place in _places(rest[left], level):
                bit = base[left] + place
                held &= self.cells[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            left = left[held]
            found[left] = level
            level += 1
        return found[where]


def _segment(rests: np.ndarray, counts: np.ndarray, thresholds: np.ndarray) -> bytes:
    """The bits of one segment from its n-grams' counts, which may come in several parts."""
    distinct, where = np.unique(rests, return_inverse=True)
    levels = np.searchsorted(thresholds, np.bincount(where, counts, len(distinct)), "right")
    cells = np.zeros(1 << SEGMENT_BITS, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for places in _places(distinct[levels >= level].astype(np.uint64), level):
            cells[places] = True
    return np.packbits(cells, bitorder="little").tobytes()


def _build_filter(texts: DataFrame, bits: int, thresholds: np.ndarray) -> DataFrame:
    """``(segment, cells)`` from the counts of all words and pairs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _token_batches(batches):
            keys, counts = np.unique(np.concatenate([tokens.words, tokens.pairs()]), return_counts=True)
            segment, rest = _address(keys, bits)
            rest, counts = rest.astype("<u4"), counts.astype("<u4")
            cuts = np.searchsorted(segment, np.arange((1 << bits) + 1, dtype=np.uint64)).tolist()
            rows = []
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                many = counts[a:b] > 1
                if b > a:
                    rows.append((number, rest[a:b][~many].tobytes(), rest[a:b][many].tobytes(), counts[a:b][many].tobytes()))
            kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], ["segment", "once", "more", "counts"])

    def build(table: pa.Table) -> pa.Table:
        once, more, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), "<u4") for c in ("once", "more", "counts"))
        cells = _segment(np.concatenate([once, more]), np.concatenate([np.ones(len(once)), counts]), thresholds)
        return pa.table({"segment": table.column("segment")[:1], "cells": pa.array([cells], pa.binary())})

    counted = texts.mapInArrow(count, "segment int, once binary, more binary, counts binary")
    return counted.groupBy("segment").applyInArrow(build, "segment int, cells binary")


# --- the model ----------------------------------------------------------------


class Model(NamedTuple):
    """What the training texts say.

    ``words`` has the exact ``count`` of every ``word`` hash; ``total`` and
    ``distinct`` are their sum and number. ``segments`` holds the filter of
    ``2 ** bits`` segments. ``weights`` has, for each level of the word before,
    the weight of the pair's relative frequency against the word's own.
    ``shared`` keeps the broadcast of the filter.
    """

    words: DataFrame
    total: int
    distinct: int
    segments: DataFrame
    bits: int
    values: np.ndarray
    weights: np.ndarray
    shared: list


def train(docs: DataFrame, text: str = "text") -> Model:
    """Counts every word and word pair of all texts, and weighs pairs against words; a null text is empty."""
    model = count_texts(docs, text)
    return model._replace(weights=_fit_weights(look_up(docs, model, [], text), model))


def train_and_score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> tuple[Model, DataFrame]:
    """A model of the rows that are not ``held_out``, and the scores of all rows.

    The same as ``train`` followed by ``score_texts``, but every text is
    looked up in the filter once only.
    """
    model = count_texts(docs.filter(~held_out), text)
    found = look_up(docs.withColumns({"_id": F.col(id_column), "_held_out": held_out}), model, ["_id", "_held_out"], text)
    model = model._replace(weights=_fit_weights(found.filter("NOT _held_out"), model))
    return model, _scores(found, model)


def count_texts(docs: DataFrame, text: str = "text") -> Model:
    """A model that has counted every word and word pair, and still ignores pairs."""
    texts = docs.select(F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _token_batches(batches):
            words, counts = np.unique(tokens.words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    words = stage(texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts", free_shuffles=True)
    total, distinct, largest = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word"), F.coalesce(F.max("count"), F.lit(0))).first()
    bits = max(0, math.ceil(math.log2(max(total, 1) / SEGMENT_TOKENS)))
    thresholds = level_counts(largest)
    segments = stage(_build_filter(texts, bits, thresholds), "count-filter", free_shuffles=True)
    values = np.concatenate([[0.0], np.sqrt(thresholds[:-1] * (thresholds[1:] - 1.0)), thresholds[-1:]])
    return Model(words, total, distinct, segments, bits, values, np.zeros(len(values)), [])


def look_up(docs: DataFrame, model: Model, keep: Sequence[str], text: str = "text") -> DataFrame:
    """What the model knows of every row's text, stored: all that fitting and scoring need of it.

    Adds to the columns ``keep`` a ``row`` number, ``n_tokens``, the number of
    tokens whose counts are settled (``n_frequent``) and the sum of their
    logarithms (``base``), the hashes of the other, ``rare`` tokens, and
    ``levels``: a byte for each token, then one for each pair.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *keep, F.col(text).alias("text"))
    added = StructType.fromDDL("n_tokens long, n_frequent long, base double, rare array<long>, levels binary")
    schema = StructType([*rows.drop("text").schema, *added])
    small = 1 << (model.bits + SEGMENT_BITS - 3) <= max(BROADCAST_BYTES, 1 << (SEGMENT_BITS - 3))
    found = _look_up_here(rows, model, schema) if small else _look_up_in_segments(rows, model, schema)
    return stage(found, "found-texts", free_shuffles=True)


def _described(rows: pa.Table, tokens: Tokens, levels: np.ndarray, logs: np.ndarray, settled: np.ndarray, rare: np.ndarray) -> pa.Table:
    """The rows with what ``look_up`` adds; ``logs``, ``settled`` and ``rare`` have a value for each token."""
    ends = np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], tokens.ends])]
    found = {
        "n_tokens": tokens.ends - tokens.starts,
        "n_frequent": np.add.reduceat(settled.astype(np.int64), tokens.starts),
        "base": np.add.reduceat(logs, tokens.starts),
        "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.words[rare].view(np.int64))),
        "levels": pa.array([levels[:, a:b].tobytes() for a, b in zip(tokens.starts, tokens.ends)], pa.binary()),
    }
    return pa.table({name: rows.column(name) for name in rows.column_names if name != "text"} | found)


def _look_up_here(rows: DataFrame, model: Model, schema: StructType) -> DataFrame:
    """Looks texts up where they are, in a broadcast filter and the exact counts of frequent words."""
    if not model.shared:
        # Segments arrive one by one.
        segments = ((row.segment, row.cells) for row in model.segments.toLocalIterator())
        model.shared.append(rows.sparkSession.sparkContext.broadcast(CountFilter(segments, 0, 1 << model.bits, model.bits)))
    shared = model.shared[0]
    frequent = model.words.filter(F.col("count") >= max(1.0, model.total * FREQUENT)).toPandas()
    order = np.argsort(frequent["word"].to_numpy(np.int64).view(np.uint64))
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)[order]
    logs = np.log10(frequent["count"].to_numpy(np.float64)[order] + 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, tokens in _token_batches(batches):
            levels = shared.value.levels(np.concatenate([tokens.words, tokens.pairs()])).reshape(2, -1)
            at = np.minimum(np.searchsorted(known, tokens.words), max(len(known) - 1, 0))
            hit = known[at] == tokens.words if len(known) else np.zeros(len(at), bool)
            base = np.where(hit, logs[at], 0) if len(known) else np.zeros(len(at))
            yield from _described(held, tokens, levels, base, hit, ~hit).to_batches()

    return rows.mapInArrow(find, schema)


def _look_up_in_segments(rows: DataFrame, model: Model, schema: StructType) -> DataFrame:
    """Sends the distinct words and pairs of each portion of texts to the filter's segments, and the answers back.

    A portion's hashed tokens are stored once; its distinct hashes are sorted,
    so the answers of all segments, one after another, are in their order.
    """
    bits = model.bits
    kept = StructType([*rows.drop("text").schema, StructField("n_tokens", LongType())])
    portions = StructType([StructField("portion", LongType()), StructField("rows", ArrayType(kept)), *StructType.fromDDL("words binary, places binary")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, tokens in _token_batches(batches):
            held = held.drop_columns("text").append_column("n_tokens", pa.array(tokens.ends - tokens.starts))
            words, places = np.unique(tokens.words, return_inverse=True)
            # Bytes of equal worth lie together, which compresses better.
            places = places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            listed = pa.ListArray.from_arrays(pa.array([0, held.num_rows], pa.int32()), held.to_struct_array().combine_chunks())
            columns = [held["row"].combine_chunks()[:1], listed, pa.array([words.tobytes()], pa.binary()), pa.array([places], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, portions.names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, tokens, words, _ = _unpacked(batch.slice(i, 1))
                pairs = np.unique(tokens.pairs())
                numbers = np.arange((1 << bits) + 1, dtype=np.uint64)
                (of_words, _), (of_pairs, rest) = _address(words, bits), _address(pairs, bits)
                columns = [pa.array(np.arange(1 << bits, dtype=np.int32)), pa.array(np.full(1 << bits, batch["portion"][i].as_py()))]
                for values, cuts in ((words, np.searchsorted(of_words, numbers)), (rest.astype("<u4"), np.searchsorted(of_pairs, numbers))):
                    columns.append(_cut(values, cuts))
                yield pa.RecordBatch.from_arrays(columns, ["segment", "portion", "words", "pairs"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"portion": pa.array([], pa.int64()), "segment": pa.array([], pa.int32())} | {name: pa.array([], pa.binary()) for name in ("words", "counts", "pairs")})
        number = asked["segment"][0].as_py()
        own = CountFilter(((number, cells) for cells in known["cells"].drop_null().to_pylist()), number, 1, bits)
        exact = known.select(["word", "count"]).drop_null()
        order = np.argsort(exact["word"].to_numpy().view(np.uint64))
        hashes = np.append(exact["word"].to_numpy().view(np.uint64)[order], np.uint64(0))
        counts = np.append(exact["count"].to_numpy()[order], 0)
        words, pairs = (np.frombuffer(b"".join(asked[name].to_pylist()), kind) for name, kind in (("words", "<u8"), ("pairs", "<u4")))
        at = np.searchsorted(hashes[:-1], words)
        found = np.where(hashes[at] == words, counts[at], 0)
        pairs = (np.uint64(number) << np.uint64(64 - bits)) | (pairs.astype(np.uint64) << np.uint64(32 - bits))
        cuts = [np.concatenate([[0], np.cumsum(pc.binary_length(asked[name]).to_numpy() // size)]) for name, size in (("words", 8), ("pairs", 4))]
        answers = {"words": _cut(own.levels(words), cuts[0]), "counts": _cut(found, cuts[0]), "pairs": _cut(own.levels(pairs), cuts[1])}
        return pa.table({"portion": asked["portion"], "segment": asked["segment"]} | answers)

    def finish(portion: pa.Table, answers: pa.Table) -> pa.Table:
        held, tokens, _, places = _unpacked(portion.combine_chunks().to_batches()[0])
        answers = answers.sort_by("segment")
        words, counts, pairs = (np.frombuffer(b"".join(answers[name].to_pylist()), kind) for name, kind in (("words", "u1"), ("counts", "<i8"), ("pairs", "u1")))
        _, where = np.unique(tokens.pairs(), return_inverse=True)
        counts = counts[places]
        levels = np.stack([words[places], pairs[where]])
        return _described(held.drop_columns("n_tokens"), tokens, levels, np.log10(counts + 1.0), counts > 0, np.zeros(len(places), bool))

    packed = stage(rows.mapInArrow(pack, portions), "token-portions", free_shuffles=True)
    asked = packed.mapInArrow(ask, "segment int, portion long, words binary, pairs binary")
    none = F.lit(None)
    exact = model.words.select(F.shiftrightunsigned("word", 64 - bits).cast("int").alias("segment"), none.cast("binary").alias("cells"), "word", "count")
    known = model.segments.select("segment", "cells", none.cast("long").alias("word"), none.cast("long").alias("count")).unionByName(exact)
    answers = asked.groupBy("segment").cogroup(known.groupBy("segment")).applyInArrow(answer, "portion long, segment int, words binary, counts binary, pairs binary")
    answers = stage(answers, "filter-answers", free_shuffles=True)
    return packed.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(finish, schema)


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between neighbouring cuts."""
    offsets = pa.array(cuts * values.itemsize, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(portion: pa.RecordBatch) -> tuple[pa.Table, Tokens, np.ndarray, np.ndarray]:
    """The rows of a stored portion, their tokens, the distinct words, and each token's place among these."""
    rows = pa.Table.from_struct_array(portion["rows"].flatten())
    words = np.frombuffer(portion["words"][0].as_py(), "<u8")
    places = np.ascontiguousarray(np.frombuffer(portion["places"][0].as_py(), np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return rows, Tokens(words[places], np.cumsum(rows["n_tokens"].to_numpy())), words, places


def _stored_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens, np.ndarray, np.ndarray]]:
    """Rows with the levels of their words and pairs; the tokens have ends, but no hashes."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            rows = batch.slice(start, 1024)
            levels = [np.frombuffer(x, np.uint8).reshape(2, -1) for x in rows.column("levels").to_pylist()]
            tokens = Tokens(np.zeros(0, np.uint64), np.cumsum([x.shape[1] for x in levels]))
            yield rows, tokens, *np.concatenate(levels, axis=1)


def _fit_weights(found: DataFrame, model: Model) -> np.ndarray:
    """Weights that make the training texts likeliest, each token left out of its own counts.

    Every level starts from one token for and one against its pairs, so few tokens cannot decide it alone.
    """
    values, total = model.values, model.total + model.distinct

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, words, pairs in _stored_levels(batches):
            # Few combinations of levels occur, so each is worked out once.
            before = tokens.before(words)
            combined = (before.astype(np.int32) << 16) + (words.astype(np.int32) << 8) + pairs
            combined, counts = np.unique(combined, return_counts=True)
            level, own, pair = combined >> 16, values[combined >> 8 & 255], values[combined & 255]
            ratio = np.maximum(pair - 1, 0) / np.maximum(values[level] - 1, 1) / (np.maximum(own, 1) / total)
            ratio = np.where(ratio > 0, np.round(4 * np.log2(np.maximum(ratio, 1e-30))), -1000).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"level": level.astype(np.int64), "ratio": ratio, "tokens": counts})

    compared = found.select("levels").mapInArrow(compare, "level long, ratio long, tokens long")
    rows = compared.groupBy("level", "ratio").agg(F.sum("tokens").alias("tokens")).collect()
    weights = np.zeros(len(values))
    for level in {row.level for row in rows} - {0}:
        ratios, counts = np.array([(2.0 ** (r.ratio / 4), r.tokens) for r in rows if r.level == level]).T
        weight = 0.5
        for _ in range(100):
            weight = (1 + (counts * weight * ratios / (weight * ratios + 1 - weight)).sum()) / (2 + counts.sum())
        weights[level] = min(weight, 0.999)
    return weights


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` of every row's text, whole.

    A text's tokens are its words and one end. ``n_known`` counts tokens that
    occur in the training texts. ``base_score`` sums the log10 of each token's
    count plus one over all counts plus one for every distinct token and one
    for the unknown; ``score`` is the model's log10 probability, which weighs
    that estimate, from the filter's counts, against the pair's frequency
    after the token before. A null text is empty, and has its end token only.
    """
    return _scores(look_up(docs.withColumn("_id", F.col(id_column)), model, ["_id"], text), model)


def _scores(found: DataFrame, model: Model) -> DataFrame:
    every = math.log10(model.total + model.distinct + 1)
    values, weights = model.values, model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, words, pairs in _stored_levels(batches):
            before = tokens.before(words)
            single = (values[words] + 1) / 10**every
            paired = np.minimum(values[pairs] / np.maximum(values[before], 1), 1)
            likely = np.log10(weights[before] * paired + (1 - weights[before]) * single)
            columns = [*(rows.column(name) for name in SCORED), pa.array(np.add.reduceat(likely, tokens.starts))]
            yield pa.RecordBatch.from_arrays(columns, [*SCORED, "score"])

    schema = StructType([*found.select(*SCORED).schema, StructField("score", DoubleType())])
    scored = found.select(*SCORED, "levels").mapInArrow(score, schema)
    rare = found.select("row", F.explode("rare").alias("word")).join(model.words, "word")
    rare = rare.groupBy("row").agg(F.count("word").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_base"))
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        F.col("_id").alias("id"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", none)).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * every).alias("base_score"),
        "score",
    )


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
