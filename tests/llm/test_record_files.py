"""Record files: published checksums, an exact round trip and damage."""

from __future__ import annotations

import os

import pytest

from stocklens.llm.encoding import text_encoder, tokenizer_path
from stocklens.llm.record_files import _masked, framed, masked_crc, masked_short_crc, payload_of, read_token_records, write_token_records
from tests.llm.corpus import SCHEMA, odd_documents


@pytest.mark.parametrize("data, crc", [(b"123456789", 0xE3069283), (bytes(32), 0x8A9136AA), (b"\xff" * 32, 0x62A8AB43)])
def test_published_checksums(data, crc):
    assert masked_crc(data) == masked_short_crc(data) == _masked(crc)


@pytest.mark.parametrize("size", [0, 1, 4, 1023, 1024, 1025, 5000])
def test_frames(size):
    data = os.urandom(size)
    record = framed(data)
    assert payload_of(record) == data and len(record) == size + 16
    assert record[-4:] == masked_short_crc(data).to_bytes(4, "little")
    for at in range(0, len(record), 97):
        with pytest.raises(ValueError):
            payload_of(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def test_round_trip_in_id_order(spark, scratch_dir):
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", file string").repartition(5)
    index = write_token_records(docs, f"file://{scratch_dir}/records", tokenizer_path(), end_id=2)
    found = sorted(read_token_records(index, f"file://{scratch_dir}/records").collect(), key=lambda r: r.start)
    expected = [(r[0], ids + b"\2\0\0\0") for r, ids in zip(rows, text_encoder(tokenizer_path()).encode([r[1] for r in rows]))]
    assert sorted((str(r.id), bytes(r.ids)) for r in found) == sorted((str(i), ids) for i, ids in expected)
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for row in found:
        assert row.start == start
        start += len(row.ids) // 4
    some = read_token_records(index.filter("id % 7 = 3"), f"file://{scratch_dir}/records").collect()
    assert {r.id for r in some} == {r[0] for r in rows if r[0] is not None and r[0] % 7 == 3}


def test_empty_table(spark, scratch_dir):
    index = write_token_records(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/records", tokenizer_path(), end_id=2)
    assert read_token_records(index, f"{scratch_dir}/records").count() == 0
