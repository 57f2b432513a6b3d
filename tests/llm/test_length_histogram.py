"""Context-limit totals against sums over all documents."""

from __future__ import annotations

import os
import random

import pytest

from stocklens.llm.encoding import TextEncoder, token_counts, tokenizer_path
from stocklens.llm.length_histogram import context_limits, kept_tokens, length_histogram, length_quantiles

#: Made-up texts with blank runs, line ends, accents, digits and special-token strings.
TEXTS = ["", None, " ", "a", "  two  blanks", "Is the\n\n tested word.\t tab\r\n end ", "éa ñb  ß 漢字 mixed", "it's 12 o'clock's 345 !!", "<|endoftext|> in text", "same words same words", " lead", "x" * 3000, "trailing ", "\n", "a \n b", "a  b 　c"]


def test_remembered_words_give_the_tokenizers_ids():
    encoder = TextEncoder(tokenizer_path())
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
            expected = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids == b"".join(i.to_bytes(4, "little") for i in expected)


def test_token_counts_take_every_row(spark):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, n_tokens int")
    encoder = TextEncoder(tokenizer_path())
    assert sorted(r.n_tokens for r in token_counts(docs, tokenizer_path()).collect()) == sorted(len(x) // 4 for x in encoder.encode(TEXTS))


@pytest.mark.parametrize("lengths", [[0, 0, 3, 3, 3, 9000, 4096, 4095, 12], [5], random.Random(1).choices(range(20000), k=300)])
def test_totals_equal_sums_over_documents(spark, lengths):
    limits = context_limits(length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens int")))
    for row in limits.collect():
        limit = row.context_limit
        longer = [n for n in lengths if n > limit]
        assert (row.documents, row.longer_documents, row.longer_tokens) == (lengths.count(limit), len(longer), sum(longer))
        assert row.kept_tokens == sum(min(n, limit) for n in lengths) == sum(lengths) - row.lost_tokens
        assert row.quantile == pytest.approx(1 - len(longer) / len(lengths))
    assert limits.count() == len(set(lengths))
    for row in kept_tokens(limits, [0, 4, 4095, 5000, 10**6]).collect():
        assert row.kept_tokens == sum(min(n, row.context_limit) for n in lengths)
        assert row.longer_documents == sum(n > row.context_limit for n in lengths)
    for row in length_quantiles(limits, [0.25, 0.5, 1.0]).collect():
        assert row.n_tokens == min(n for n in lengths if sum(m <= n for m in lengths) >= row.share * len(lengths))


def test_empty_table(spark):
    assert context_limits(length_histogram(spark.createDataFrame([], "n_tokens int"))).count() == 0
