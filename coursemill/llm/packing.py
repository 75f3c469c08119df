"""Pack documents into training sequences of a fixed number of tokens.

Best-fit decreasing: pieces go from the longest to the shortest into the open
sequence with the least room that still holds them. A segment tree over the
remaining room finds it in logarithmic time. Pieces are dealt at random into
groups of about ``GROUP_PIECES``; each group is packed by one task. A group has
pieces of all lengths, so all but its last sequences are about as full as if all
pieces were packed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursemill.llm.stages import keep
from coursemill.llm.tokens import encoder, ids_crc32, share_tokenizer, small_batches

GROUP_PIECES = 16_384


class OpenSequences:
    """Sequences by their remaining room, with a segment tree that knows which rooms occur."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.occurs = bytearray(2 * self.width)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        node = room + self.width
        while node and not self.occurs[node]:
            self.occurs[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least ``length``."""
        node = length + self.width
        while not self.occurs[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.occurs[2 * node])
        room = node - self.width
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self.occurs[node] = 0
            while node > 1 and not self.occurs[node ^ 1]:
                node >>= 1
                self.occurs[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there."""
    opened, n = OpenSequences(capacity), 0
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, sequence = opened.take_tightest(length) or (capacity, n)
        n = max(n, sequence + 1)
        sequences[i], offsets[i] = sequence, capacity - room
        opened.add(room - length, sequence)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 0 to ``capacity``.

    Equal rows are packed one by one like all others. Own columns named
    ``sequence_id`` or ``offset`` are replaced. An empty table stays empty.
    """
    pieces = keep(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    # Row numbers of the written table, not its values, deal out the pieces: equal rows spread too.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequences, offsets = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        return (table.drop_columns("_group").append_column("sequence_id", pa.array(sequences + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    return dealt.groupBy("_group").applyInArrow(pack_group, schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those of more than
    ``capacity`` ids, so that only the first piece may be shorter.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null text is empty: one
    piece with the end id.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, bounds = encoder(shared).encode(batch.column("text"))
            rows: list[tuple[int, int, int, int, int]] = []
            for k in range(len(batch)):
                ids = np.append(found[bounds[k]: bounds[k + 1]], np.uint32(end_id))
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                rows += [(k, i, a, b - a, ids_crc32(ids[a:b]))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            k, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, int)] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(k)), pa.array(piece, pa.int32()),
                                              pa.array(start), pa.array(length), pa.array(crc)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))
