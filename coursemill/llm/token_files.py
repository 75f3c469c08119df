"""Token files: the ids of a corpus under a static range asymmetric numeral system.

One table of token frequencies, counted over the whole corpus, is shared by all
blocks. A block holds the ids of whole documents and is decoded by itself, so
blocks are read in parallel. Within a block, ids are dealt to ``LANES``
interleaved coders, which numpy advances together. Each checkpoint holds the
coders' states at one step, so that a long block can also be entered in its
middle. A checksum of the coded words guards each block.

Folder layout, all written by Spark: ``frequencies`` (token, frequency) and
``blocks`` (part, block, doc_ids, lengths, n_tokens, steps, states, words, crc32).
Blocks ordered by part and block hold the documents in ascending doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.llm.stages import new_folder, remove
from coursemill.llm.tokens import encoder, ids_crc32, share_tokenizer, small_batches

#: Interleaved coders of a block, and steps from one checkpoint to the next.
LANES, CHECKPOINT_STEPS = 1024, 64
#: Ids of a block, unless a single document has more. A block is one row, so its ids stay well below 1 MB.
BLOCK_TOKENS = 100_000
#: Spark's reader holds thousands of rows of a Parquet row group at once, whatever their size; so groups have few blocks.
ROW_GROUPS = {"parquet.block.row.count.limit": "4", "compression": "none"}
#: Frequencies add up to two to this power.
PRECISION = 20

_STATE = np.uint64(1 << 31)
_BITS, _WORD = np.uint64(PRECISION), np.uint64(32)


class Frequencies:
    """Frequencies, their running sums, and the token of each place below 2 ** PRECISION."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self.of = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        self.of[tokens] = frequencies
        self.below = np.cumsum(self.of) - self.of
        self.token = np.repeat(np.arange(len(self.of), dtype=np.uint32), self.of.astype(np.int64))

    @staticmethod
    def scaled(counts: np.ndarray) -> np.ndarray:
        """Positive frequencies in proportion to the counts that add up to 2 ** PRECISION."""
        total = 1 << PRECISION
        if not len(counts):
            return np.zeros(0, np.int64)
        if len(counts) > total // 2:
            raise ValueError(f"more than {total // 2} different tokens")
        scaled = np.maximum(1, np.floor(counts / counts.sum() * (total - len(counts))).astype(np.int64))
        scaled[np.argmax(scaled)] += total - scaled.sum()
        return scaled


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids from the last to the first. Returns the coded words in reading order
    and, for each checkpoint, the words before it and the states of all coders."""
    state = np.full(LANES, _STATE, np.uint64)
    steps = -(-len(ids) // LANES)
    words, states, counts = [], [], np.zeros(steps, np.int64)
    for step in range(steps - 1, -1, -1):
        now = ids[step * LANES: (step + 1) * LANES]
        x, frequency = state[: len(now)], table.of[now]
        full = x >= frequency << (np.uint64(63) - _BITS)
        out = x[full]
        words.append(out.astype(np.uint32))
        counts[step] = len(out)
        x[full] = out >> _WORD
        whole = x // frequency
        x[:] = (whole << _BITS) + (x - whole * frequency) + table.below[now]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    before = (np.cumsum(counts) - counts)[::CHECKPOINT_STEPS]
    return (np.concatenate([np.zeros(0, np.uint32), *words[::-1]]), before,
            np.concatenate([np.zeros(0, np.uint64), *states[::-1]]))


def decode_block(words: np.ndarray, before: np.ndarray, states: np.ndarray, n_tokens: int, table: Frequencies,
                 first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last`` (default: the end)."""
    end = n_tokens if last is None else min(n_tokens, last * CHECKPOINT_STEPS * LANES)
    begin = first * CHECKPOINT_STEPS * LANES
    ids = np.zeros(max(0, end - begin), np.uint32)
    if not len(ids):
        return ids
    state, at = states[first * LANES: (first + 1) * LANES].copy(), int(before[first])
    mask = np.uint64((1 << PRECISION) - 1)
    for start in range(0, len(ids), LANES):
        x = state[: len(ids) - start]
        place = x & mask
        now = table.token[place]
        ids[start: start + LANES] = now
        x[:] = table.of[now] * (x >> _BITS) + place - table.below[now]
        low = np.flatnonzero(x < _STATE)
        x[low] = (x[low] << _WORD) | words[at: at + len(low)]
        at += len(low)
    return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them as token files.

    ``end_id`` ends each document. A null text is empty and has only this id. Rows
    with a null doc_id come first; rows with the same doc_id are all kept, in
    the order of a hash of their texts. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of ids of whole documents, in the order of the rows."""
        part, block = TaskContext.get().partitionId(), 0
        kind = "<u2" if max(encoder(shared).vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        doc_ids, lengths, ids = [], [], []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())), "n_tokens": pa.array([sum(lengths)], pa.int64()),
                "ids": pa.array([np.concatenate(ids).astype(kind).tobytes()], pa.binary())})

        size = 0
        for batch in small_batches(batches):
            found, bounds = encoder(shared).encode(batch.column("text"))
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = found[bounds[k]: bounds[k + 1]]
                if size and size + len(own) >= BLOCK_TOKENS:
                    yield row()
                    doc_ids, lengths, ids, size, block = [], [], [], 0, block + 1
                doc_ids.append(doc_id)
                lengths.append(len(own) + 1)
                ids += [own, np.array([end_id], np.uint32)]
                size += len(own) + 1
        if doc_ids:
            yield row()

    order = ["doc_id", F.xxhash64("text")]
    ids_folder = new_folder(spark, "ids")
    blocks = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(gather, "part int, block int, doc_ids array<long>, lengths array<int>, n_tokens long, ids binary"))
    blocks.write.options(**ROW_GROUPS).parquet(ids_folder)
    plain = spark.read.parquet(ids_folder)

    def blocks_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """The ids of each block, written in two or four bytes each."""
        for ids, n in zip(batch.column("ids"), batch.column("n_tokens").to_pylist()):
            yield np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // n}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in blocks_of(batch):
                own = np.bincount(ids, minlength=len(total))
                own[: len(total)] += total
                total = own
        yield pa.RecordBatch.from_pydict({"token": np.flatnonzero(total), "n": total[total > 0]})

    # At most one row for each entry of the vocabulary comes to the driver.
    counts = np.array(plain.select("ids", "n_tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n"))
                      .orderBy("token").collect(), np.int64).reshape(-1, 2)
    frequencies = Frequencies.scaled(counts[:, 1])
    spark.createDataFrame(list(zip(counts[:, 0].tolist(), frequencies.tolist())), "token long, frequency long") \
        .coalesce(1).write.parquet(f"{folder}/frequencies")
    tables = spark.sparkContext.broadcast((counts[:, 0], frequencies))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = table or Frequencies(*tables.value)
            for k, ids in enumerate(blocks_of(batch)):
                words, before, states = encode_block(ids, table)
                one = batch.slice(k, 1)
                yield pa.RecordBatch.from_arrays(
                    [one.column(c) for c in ("part", "block", "doc_ids", "lengths", "n_tokens")]
                    + [pa.array([before.tolist()], pa.list_(pa.int64())),
                       pa.array([states.tobytes()], pa.binary()), pa.array([words.tobytes()], pa.binary()),
                       pa.array([zlib.crc32(words)])],
                    ["part", "block", "doc_ids", "lengths", "n_tokens", "steps", "states", "words", "crc32"])

    plain.mapInArrow(encode, "part int, block int, doc_ids array<long>, lengths array<int>, n_tokens long, "
                             "steps array<long>, states binary, words binary, crc32 long") \
        .write.options(**ROW_GROUPS).parquet(f"{folder}/blocks")
    remove(spark, ids_folder)


def read_token_files(spark: SparkSession, folder: str, digests: bool = False) -> DataFrame:
    """Decode token files: one row per document with ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    With ``digests``, the tasks that decode return ``ids_crc32``, the checksum of the ids, in their place."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    pairs = np.array(spark.read.parquet(f"{folder}/frequencies").collect(), np.int64).reshape(-1, 2)
    tables = spark.sparkContext.broadcast((pairs[:, 0], pairs[:, 1]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = table or Frequencies(*tables.value)
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                words = np.frombuffer(cell["words"].as_buffer(), np.uint32)
                if zlib.crc32(words) != cell["crc32"].as_py():
                    raise ValueError(f"block {cell['block']} of part {cell['part']} is damaged")
                ids = decode_block(words, cell["steps"].values.to_numpy(),
                                   np.frombuffer(cell["states"].as_buffer(), np.uint64), cell["n_tokens"].as_py(), table)
                lengths = cell["lengths"].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                n, ids = len(lengths), ids.astype("<u4", copy=False)
                if digests:
                    value = pa.array([ids_crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)], pa.int64())
                else:
                    value = pa.Array.from_buffers(pa.large_binary(), n, [
                        None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([cell["part"].as_py()] * n, pa.int32()),
                    "block": pa.array([cell["block"].as_py()] * n, pa.int32()),
                    "doc_id": cell["doc_ids"].values, "start": ends - lengths, "n_tokens": lengths.astype(np.int64),
                    name: value})

    name, kind = ("ids_crc32", "long") if digests else ("ids", "binary")
    documents = blocks.mapInArrow(decode, f"part int, block int, doc_id long, start long, n_tokens long, {name} {kind}")
    # Blocks are counted up within their part, and the parts (one for each task that wrote) among themselves.
    within = blocks.select("part", "block", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block"))
                                             - F.col("n_tokens")).alias("in_part"))
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (documents.join(within.join(parts, "part"), ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("in_part") + F.col("before")).alias("start"), "n_tokens", name))


def token_digests(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files in the shared folder, read them back, and give each
    document's place, length and checksum: ``doc_id, start, n_tokens, ids_crc32``."""
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer, end_id)
    return read_token_files(docs.sparkSession, folder, digests=True)
