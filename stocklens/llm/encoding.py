"""Token ids of whole texts by a byte-level BPE tokenizer file, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The tokenizer file's name in the tokenizer folder.
BYTE_BPE = "byte_bpe_50k.json"
#: Words whose ids a worker remembers; later new words are encoded each time.
REMEMBERED_WORDS = 800_000
#: Texts encoded together.
TEXTS_AT_ONCE = 256

_BLANK_BEFORE_BLANK = re.compile(r" \s")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's path in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE)


class TextEncoder:
    """Encodes texts with the tokenizers library, remembering the ids of words.

    Byte-level BPE never merges across the start of a blank-led word, so a text
    in which no blank is followed by white space is the concatenation of its
    words' ids. Any other text is encoded in one piece.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._opens_word = np.zeros(self.largest_id + 1, bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; a null text counts as empty."""
        split = [None if _BLANK_BEFORE_BLANK.search(text or "") else (text or "").split(" ") for text in texts]
        found = [words and list(map(self._words.get, words[1:])) for words in split]
        missing = list({w for words, ids in zip(split, found) if ids and None in ids for w, i in zip(words[1:], ids) if i is None})
        new = dict(zip(missing, self._encode_words(missing))) if missing else {}
        if len(self._words) < REMEMBERED_WORDS:
            self._words.update(new)
        packed = []
        for text, words, ids in zip(texts, split, found):
            if words is None:
                packed.append(self._whole(text).tobytes())
                continue
            if None in ids:
                ids = [new[word] if i is None else i for word, i in zip(words[1:], ids)]
            packed.append(b"".join([self._whole(words[0]).tobytes(), *ids]))
        return packed

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank before it, from one call over all of them."""
        ids = self._whole(" " + " ".join(words))
        starts = np.flatnonzero(self._opens_word[ids])
        packed, ends = ids.tobytes(), [*(starts[1:] * 4).tolist(), len(ids) * 4]
        return [packed[start:end] for start, end in zip((starts * 4).tolist(), ends)]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def encoded_batches(batches: Iterator[pa.RecordBatch], text: str, tokenizer: str, end_id: int | None = None) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the packed ids of their texts, each followed by ``end_id`` if given."""
    encoder = text_encoder(tokenizer)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            yield part, [ids + end for ids in encoder.encode(part.column(text).to_pylist())]


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``n_tokens`` of every row's text; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded in encoded_batches(batches, "text", tokenizer):
            yield pa.RecordBatch.from_arrays([pa.array([len(ids) // 4 for ids in encoded], pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long")
