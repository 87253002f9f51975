"""Documents packed into training sequences of one length, with little padding.

Each document goes to the open sequence that keeps the fill levels most evenly
used: of all levels it fits on, the one that leaves the smallest sum of squared
counts of sequences by level. Such a mix of levels has a good place for nearly
every later document. Longer documents first give off whole sequences. When a
task ends, the sequences still open are joined by cutting documents, and what
remains is cut into sequences whose lengths are powers of two, which need no
padding.

Every task packs the documents it reads as they come, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_table
from shelfwise.llm.encoders import UnspacedEncoder

SEQUENCE = 4096
END_ID = 2
#: Sequences a task keeps open at once, 16 KB each. Beyond that, documents are cut to fill them.
MAX_OPEN = 512
TEXTS_AT_ONCE = 256
#: Ids given back to Spark at a time.
BATCH_IDS = 1 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=1)
def _encoder(path: str) -> UnspacedEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return UnspacedEncoder(path)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the rest."""
        return self._replace(ids=self.ids[: 4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n :])


class Packer:
    """Sum-of-squares packing. Full sequences, lists of pieces, are handed out as they fill up."""

    def __init__(self, size: int = SEQUENCE, max_open: int = MAX_OPEN):
        self.size, self.max_open, self.n_open = size, max_open, 0
        #: Number of open sequences by fill level, and the sequences themselves.
        self.levels = np.zeros(size, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def best_level(self, n: int) -> int:
        """The fill level to put ``n`` ids on: 0 for a new sequence, -1 if a document has to be cut.

        Moving a sequence from level h to h + n changes the sum of squares by
        2 (count[h + n] - count[h] + 1), and by 1 less if that fills it. Of equal levels the fullest is taken.
        """
        used = np.flatnonzero(self.levels[: self.size - n + 1])
        change = 2 - 2 * self.levels[used]
        if len(used) and used[-1] + n == self.size:
            change[:-1] += 2 * self.levels[used[:-1] + n]
            change[-1] -= 1
        else:
            change += 2 * self.levels[used + n]
        at = len(used) - 1 - int(np.argmin(change[::-1])) if len(used) else -1
        if self.n_open < self.max_open and (at < 0 or 2 * self.levels[n] + 1 < change[at]):
            return 0
        return int(used[at]) if at >= 0 else -1

    def _put(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        sequence = self.open[level].pop() if level else []
        if level:
            self.levels[level] -= 1
            self.n_open -= 1
        sequence.append(piece)
        level += len(piece.ids) // 4
        if level == self.size:
            yield sequence
        else:
            self.open[level].append(sequence)
            self.levels[level] += 1
            self.n_open += 1

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while (n := len(piece.ids) // 4) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        while n:
            level = self.best_level(n)
            if level >= 0:
                yield from self._put(piece, level)
                return
            # All open sequences have less room than this: fill the emptiest.
            level = int(np.flatnonzero(self.levels)[0])
            first, piece = piece.cut(self.size - level)
            yield from self._put(first, level)
            n = len(piece.ids) // 4

    def close(self) -> Iterator[list[Piece]]:
        """The sequences still open, joined to full ones and then to lengths that are powers of two."""
        left = [p for level in reversed(self.open) for sequence in level for p in sequence]
        total = sum(len(p.ids) // 4 for p in left)
        room, sequence = self.size, []
        for piece in left:
            while n := len(piece.ids) // 4:
                if not sequence:
                    room = min(self.size, 1 << total.bit_length() - 1)
                first, piece = piece.cut(min(n, room))
                sequence.append(first)
                room -= len(first.ids) // 4
                total -= len(first.ids) // 4
                if not room:
                    yield sequence
                    sequence = []
        self.__init__(self.size, self.max_open)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pack the token ids of every text, each ended by ``end_id``, into sequences of ``size`` ids (a power of two).

    One row per piece of a document: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens`` (all ids of the document),
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` (32-bit
    little-endian). Sequences shorter than ``size`` have a power of two as
    length. Null texts count as empty, which leaves their end id. Every row is
    a document of its own, also when ids or texts repeat or are null. An empty
    table gives no rows. Other columns are not read.
    """
    if size < 2 or size & size - 1:
        raise ValueError(f"the sequence length must be a power of two, not {size}")
    end = np.asarray([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch], packer: Packer) -> Iterator[list[Piece]]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, raw = (batch.column(c).slice(at, TEXTS_AT_ONCE).to_pylist() for c in (0, 1))
                for doc_id, found in zip(ids, encoder.encode([t or "" for t in raw]), strict=True):
                    yield from packer.add(Piece(doc_id, 0, found + end, len(found) // 4 + 1))
        yield from packer.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.int64()] * 6 + [pa.binary()]
        rows, n_ids = [], 0
        # Numbered within the task; the task's own number keeps them apart from others.
        first = TaskContext.get().partitionId() << 33
        for sequence_id, sequence in enumerate(pieces(batches, Packer(size)), first):
            offset = 0
            for p in sequence:
                n = len(p.ids) // 4
                rows.append((p.doc_id, p.start, n, p.doc_tokens, sequence_id, offset, p.ids))
                offset += n
            n_ids += offset
            if n_ids >= BATCH_IDS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                rows, n_ids = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids, with the CRC-32 of every piece's ids.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: TOKENIZER_DIR).
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
