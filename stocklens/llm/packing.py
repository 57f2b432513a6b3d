"""Documents packed into fixed-length training sequences by harmonic classes.

Class k takes pieces that fit k times into a sequence, and its sequences hold
exactly k pieces each. Documents are cut so that a piece nearly fills its
share of the sequence. No sequence needs to be searched for, so every
partition packs its own documents in one pass, without a shuffle. What the
classes have left at the end of a partition is packed end to end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.encoding import encoded_batches

CAPACITY = 1024
#: Tokens that a piece may leave unused in its share of a sequence, as a part of the capacity.
SLACK = 1 / 64
#: Sequence ids of one partition start at its number times this.
SEQUENCES_PER_PARTITION = 1 << 33

SCHEMA = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A run of a document's ids; ``ids`` packs 4 bytes each."""

    doc: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def piece_lengths(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``(length, class)`` of the pieces a document is cut into."""
    while tokens >= capacity:
        yield capacity, 1
        tokens -= capacity
    while tokens:
        fit = capacity // tokens
        if capacity // fit - tokens <= capacity * SLACK:
            yield tokens, fit
            return
        share = capacity // (fit + 1)
        yield share, fit + 1
        tokens -= share


def end_to_end(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences without padding: full ones, then one for each power of two in the rest."""
    left = sum(len(piece.ids) // 4 for piece in pieces)
    pieces = pieces[::-1]
    while left:
        size = room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) // 4 > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= len(piece.ids) // 4
        yield sequence
        left -= size


def packed(documents: Iterator[tuple[int | None, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences, as lists of pieces, of one partition's documents."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    for doc, ids in documents:
        rest = Piece(doc, 0, ids, len(ids) // 4)
        for length, fit in piece_lengths(rest.doc_tokens, capacity):
            piece, rest = rest.cut(length)
            open_sequences[fit].append(piece)
            if len(open_sequences[fit]) == fit:
                yield open_sequences.pop(fit)
    yield from end_to_end([piece for fit in sorted(open_sequences) for piece in open_sequences[fit]], capacity)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text, then ``end_id``; a null or empty
    text is the end id alone. Returns for each piece ``id`` (may be null or
    repeated, as in the input), ``start`` (the document's ids before it),
    ``ids`` (packed little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Sequence lengths are
    close to the capacity, or a power of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            pair for part, encoded in encoded_batches(batches, "text", tokenizer, end_id) for pair in zip(part.column("id").to_pylist(), encoded)
        )
        first = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        rows: list[tuple] = []
        size = 0
        for number, sequence in enumerate(packed(documents, capacity), first):
            offset = 0
            for piece in sequence:
                rows.append((*piece, number, offset))
                offset += len(piece.ids) // 4
            size += offset
            if size >= 1 << 20:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)
