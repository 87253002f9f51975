"""Documents as token ids in patched frame-of-reference blocks.

The token stream is cut into blocks. A block stores its smallest id and the
differences to it, packed at the bit width that fits most of them; the few
that need more bits are kept in an exception list. A table of such blocks is a
folder of Parquet files, which any storage that Spark reaches can hold. Each
row holds whole documents, their ids and lengths, and the byte at which each
block starts, so one block can be read without the others.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwise.llm.common import read_table
from shelfwise.llm.encoders import SpacedEncoder
from shelfwise.session import shared_dir

BLOCK = 1024
#: Share of a block's values that the packed width must fit.
PACKED_SHARE = 0.95
#: A row of the token table is closed once it holds this many ids.
ROW_IDS = 1 << 18
END_ID = 0
#: Texts encoded together.
TEXTS_AT_ONCE = 256
HEADER = struct.Struct("<IHBxH")  # minimum, values, width, exceptions
TABLE = "part int, row int, start long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, blocks array<int>, data binary"


def pack_block(values: np.ndarray) -> bytes:
    """One block of up to 65,535 unsigned 32-bit ids."""
    low = int(values.min())
    rest = (values - np.uint32(low)).astype("<u4")
    width = int(np.partition(rest, k := int(PACKED_SHARE * (len(rest) - 1)))[k]).bit_length()
    over = np.nonzero(rest >> np.uint32(width) if width < 32 else np.zeros(0))[0]
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else rest[:0]
    packed = np.packbits(bits, bitorder="little").tobytes() if width else b""
    return HEADER.pack(low, len(values), width, len(over)) + packed + over.astype("<u2").tobytes() + rest[over].tobytes()


def unpack_block(data: memoryview | bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, n, width, n_over = HEADER.unpack_from(data, at)
    at += HEADER.size
    size = (n * width + 7) // 8
    rest = np.zeros((n, 4), np.uint8)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
        packed = np.packbits(bits, axis=1, bitorder="little")
        rest[:, : packed.shape[1]] = packed
    values = rest.view("<u4").ravel()
    at += size
    over = np.frombuffer(data, "<u2", n_over, at)
    values[over] = np.frombuffer(data, "<u4", n_over, at + 2 * n_over)
    return values + np.uint32(low)


@lru_cache(maxsize=1)
def _encoder(path: str) -> SpacedEncoder:
    """One encoder per Python worker, so that later tasks know the pieces of earlier ones."""
    return SpacedEncoder(path)


def _row(part: int, row: int, start: int, doc_ids: list, texts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return {
        "part": part,
        "row": row,
        "start": start,
        "n_ids": len(ids),
        "doc_ids": doc_ids,
        "lengths": [len(t) // 4 for t in texts],
        "blocks": np.cumsum([0, *map(len, blocks[:-1])]).tolist(),
        "data": b"".join(blocks),
    }


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs``, end it with ``end_id``, and write the ids in ascending ``doc_id`` order to ``path``.

    Null texts count as empty ones. Rows without an id come first; rows that
    share an id are ordered by a hash of their text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(TABLE))
    end = np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        row, start, size, doc_ids, texts = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, raw = (batch.column(c).slice(at, TEXTS_AT_ONCE).to_pylist() for c in (0, 1))
                for doc_id, text in zip(ids, encoder.encode([t or "" for t in raw]), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(text + end)
                    size += len(text) // 4 + 1
                    if size >= ROW_IDS:
                        yield pa.RecordBatch.from_pylist([_row(part, row, start, doc_ids, texts)], schema=schema)
                        row, start, size, doc_ids, texts = row + 1, start + size, 0, [], []
        if texts:
            yield pa.RecordBatch.from_pylist([_row(part, row, start, doc_ids, texts)], schema=schema)

    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, TABLE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit little-endian) of every document."""
    table = spark.read.schema(TABLE).parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(parts.select("part", before.alias("before")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, blocks, data = (batch.column(c)[i].as_py() for c in range(5))
                ids = np.concatenate([unpack_block(data, b) for b in blocks])
                ends = np.cumsum(lengths)
                starts = ends - lengths
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                columns = [doc_ids, start + starts, lengths, texts]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = table.join(offsets, "part").select(
        (F.col("start") + F.col("before")).cast(LongType()).alias("start"), "doc_ids", "lengths", "blocks", "data"
    )
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as a token table on shared storage and return what reading it gives, with the ids' CRC-32.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: TOKENIZER_DIR).
    """
    import uuid

    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}/tokens"
    write_tokens(docs, path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, positions and checksums of all documents, read back from their token table."""
    return tokenize_documents(spark, read_table(spark, data_dir, "documents"))
