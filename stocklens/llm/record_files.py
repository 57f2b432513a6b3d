"""Token ids in length-delimited binary record files with a separate offset index.

A record is framed as in TFRecord files:

* the payload's length, 8 bytes, and the masked CRC-32C of those bytes;
* the payload, and its masked CRC-32C.

The payload holds a document's ids as little-endian unsigned integers of 2
bytes, or of 4 where the vocabulary needs them. Each partition writes one
file under a name of its own. The index, a Parquet table, has a row for each
record, so documents can be read in any order. Only files of tasks that
ended well are in the index: a repeated task writes another file, and what it
left behind before is never read.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.llm.encoding import encoded_batches, text_encoder

INDEX = "index"
INDEX_SCHEMA = "id long, shard int, file string, offset long, length long, width int, shard_start long, n_tokens long"
FRAME = 16
#: Bytes whose checksum is looked up at once.
CRC_BLOCK = 1024
#: The CRC-32C polynomial, and the constant added to masked checksums.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8


# --- masked CRC-32C -----------------------------------------------------------


@functools.cache
def _crc_table() -> np.ndarray:
    """Row d: what each byte value adds to a checksum when d bytes follow it."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> 1) ^ np.where(last & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    rows = [last]
    for _ in range(CRC_BLOCK - 1):
        rows.append(last[rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.array(rows)


@functools.cache
def _table_rows() -> np.ndarray:
    """Where the table row for each place in a block begins."""
    return np.arange(CRC_BLOCK - 1, -1, -1) * 256


def _remainders(rows: np.ndarray) -> np.ndarray:
    """The checksum, without start or end value, of each row of ``CRC_BLOCK`` bytes."""
    return np.bitwise_xor.reduce(_crc_table().reshape(-1)[_table_rows() + rows], axis=1)


def masked_crc(data: bytes) -> int:
    """The masked CRC-32C of at least 4 bytes."""
    size = -(-len(data) // CRC_BLOCK) * CRC_BLOCK
    padded = np.zeros(size, np.uint8)
    begin = size - len(data)
    padded[begin:] = np.frombuffer(data, np.uint8)
    padded[begin : begin + 4] ^= 255
    parts = _remainders(padded.reshape(-1, CRC_BLOCK)).tolist()
    table = _crc_table()
    crc = parts[0]
    for part in parts[1:]:
        crc = part ^ int(table[-1, crc & 255] ^ table[-2, crc >> 8 & 255] ^ table[-3, crc >> 16 & 255] ^ table[-4, crc >> 24])
    return _masked(crc ^ 0xFFFFFFFF)


def _masked(crc: int) -> int:
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


@functools.lru_cache(maxsize=1 << 16)
def _head(length: int) -> bytes:
    """A record's first 12 bytes: the payload's length and its checksum."""
    data = length.to_bytes(8, "little")
    return data + masked_crc(data).to_bytes(4, "little")


def _tail(payload: bytes) -> bytes:
    crc = masked_crc(payload) if len(payload) >= 4 else masked_short_crc(payload)
    return crc.to_bytes(4, "little")


def framed(payload: bytes) -> bytes:
    """A record: length, checksum, payload, checksum."""
    return b"".join([_head(len(payload)), payload, _tail(payload)])


def masked_short_crc(data: bytes) -> int:
    """The masked CRC-32C of any bytes, taken one by one."""
    crc, last = 0xFFFFFFFF, _crc_table()[0]
    for byte in data:
        crc = int(last[(crc ^ byte) & 255]) ^ crc >> 8
    return _masked(crc ^ 0xFFFFFFFF)


def payload_of(record: bytes) -> bytes:
    """The payload of a framed record; raises ``ValueError`` where a length or checksum is wrong."""
    payload = record[12:-4]
    if len(record) < FRAME or record[:12] != _head(len(payload)) or record[-4:] != _tail(payload):
        raise ValueError("a record's length or checksum does not match its bytes")
    return payload


# --- files --------------------------------------------------------------------


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes every document's ids, then ``end_id``, in ascending id order; returns the stored index.

    ``folder`` is a new folder that all executors reach, as a path or URI. A
    null or empty text is written as the end id alone. Rows without an id come
    first, and rows of equal id follow each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{shard:06d}-{uuid.uuid4().hex}.records"
        width = 2 if text_encoder(tokenizer).largest_id < 1 << 16 > end_id else 4
        offset = tokens = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for part, encoded in encoded_batches(batches, "text", tokenizer, end_id):
                records = [framed(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()) for ids in encoded]
                out.write(b"".join(records))
                lengths = np.array([len(record) for record in records])
                counts = (lengths - FRAME) // width
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(np.full(len(records), shard, np.int32)),
                        pa.array([name] * len(records)),
                        pa.array(offset + np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        pa.array(np.full(len(records), width, np.int32)),
                        pa.array(tokens + np.cumsum(counts) - counts),
                        pa.array(counts),
                    ],
                    ["id", "shard", "file", "offset", "length", "width", "shard_start", "n_tokens"],
                )
                offset, tokens = offset + int(lengths.sum()), tokens + int(counts.sum())

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    order = ["id", F.xxhash64("text")]
    index = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/{INDEX}")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: the ids of all documents before each record."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    return index.join(shards.select("shard", before.alias("before")), "shard").select(
        "id", (F.col("before") + F.col("shard_start")).alias("start"), "file", "offset", "length", "width"
    )


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """``(id, start, ids)`` read from the record files for the given rows of their index.

    ``ids`` packs little-endian unsigned 32-bit integers. Records that lie
    next to each other are read together. A damaged record raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                files, widths = part.column("file").to_pylist(), part.column("width").to_pylist()
                offsets, lengths = (part.column(c).to_numpy() for c in ("offset", "length"))
                runs = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1] or offsets[i] != offsets[i - 1] + lengths[i - 1]), len(files)]
                ids = []
                for first, end in zip(runs, runs[1:]):
                    if files[first] != name:
                        name, source = files[first], store.open_input_file(f"{root}/{files[first]}")
                    base = int(offsets[first])
                    data = source.read_at(int(offsets[end - 1] + lengths[end - 1]) - base, base)
                    for i in range(first, end):
                        at = int(offsets[i]) - base
                        payload = payload_of(data[at : at + int(lengths[i])])
                        ids.append(np.frombuffer(payload, f"<u{widths[i]}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("start"), pa.array(ids, pa.binary())], ["id", "start", "ids"])

    return index.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, "id long, start long, ids binary")
