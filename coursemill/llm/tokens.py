"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Bytes of text hashed at a time.
WINDOW_BYTES = 1 << 18
#: Words and ids that one Python worker remembers at most.
REMEMBERED_WORDS, REMEMBERED_IDS = 1 << 21, 8_000_000

_SPACE, _PUNCTUATION, _ALNUM = (np.zeros(256, bool) for _ in range(3))
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
_PUNCTUATION[33:127] = ~_ALNUM[33:127]
#: First two bytes of the characters among which Unicode has its other white space.
_WIDE_SPACE = (0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380)

_encoders: dict[int, TextEncoder] = {}


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file (a few MB, whatever the corpus), sent to every executor."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(shared: Broadcast) -> TextEncoder:
    """The encoder of this Python worker for a shared tokenizer file."""
    key = zlib.crc32(shared.value.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(shared.value)
    return _encoders[key]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all given spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def small_batches(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text`` at most, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class TextEncoder:
    """Encodes texts, remembering the ids of words it has seen.

    A byte-level tokenizer splits every text before white space and between a
    letter or digit and a punctuation mark, and encodes the parts by themselves.
    So the ids of a text are those of its words (parts from one such place to the
    next), and the tokenizer needs to see each word only once. Words are told
    apart by 64-bit hashes computed for many words at a time. Tokenizers of other
    kinds get whole texts, and so do all for texts that contain an added token.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        split = json.loads(self.tokenizer.pre_tokenizer.__getstate__()) if self.tokenizer.pre_tokenizer else {}
        self.by_word = (self.tokenizer.normalizer is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space")
                        # New words are encoded in one text; no added token may span two of them.
                        and not any(c.isspace() for token in self.added for c in token))
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.bytes_of = np.zeros(self.vocabulary_size, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(token) for token in vocabulary]
        random = np.random.default_rng(7)
        self.value = random.integers(1, 2**63, 256, np.uint64)
        self.power = np.cumprod(np.full(WINDOW_BYTES, 0x9E3779B97F4A7C15, np.uint64))
        self.inverse = np.cumprod(np.full(WINDOW_BYTES, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(REMEMBERED_WORDS, np.uint64)
        self.starts, self.lengths = np.zeros(REMEMBERED_WORDS, np.int32), np.zeros(REMEMBERED_WORDS, np.int32)
        self.ids, self.used = np.zeros(REMEMBERED_IDS, np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text start (with
        the end as last entry). A null text has no ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            return self._encode_whole(texts)
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_by_word(texts)
        ids, bounds = self._encode_by_word(pc.if_else(pa.array(whole), "", texts))
        whole_ids, whole_bounds = self._encode_whole(texts.filter(pa.array(whole)))
        lengths = np.diff(bounds)
        lengths[whole] = np.diff(whole_bounds)
        ids = np.insert(ids, np.repeat(bounds[:-1][whole], lengths[whole]), whole_ids)
        return ids, np.concatenate([[0], np.cumsum(lengths)])

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        bounds = np.cumsum([0, *(len(x.ids) for x in found)])
        return np.fromiter((i for x in found for i in x.ids), np.uint32, bounds[-1]), bounds

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][: len(texts) + 1]
        text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        starts = self._word_starts(text, offsets)
        ends = np.append(starts[1:], len(text))
        ids, lengths = [], [np.zeros(0, np.int64)]
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + WINDOW_BYTES, "right")))
            window = text[starts[at]: ends[to - 1]]
            of_words = self._encode_words(window, starts[at:to] - starts[at], ends[at:to] - starts[at])
            ids.append(of_words[0])
            lengths.append(of_words[1])
            at = to
        until = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        return np.concatenate([np.zeros(0, np.uint32), *ids]), until[np.searchsorted(starts, offsets)]

    @staticmethod
    def _word_starts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(text) + 1, bool)
        space = _SPACE[text]
        cut[1:-1] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[text[1:]] & _ALNUM[text[:-1]])
        # White space that follows wider white space belongs to the same word.
        for back in (2, 3):
            at = np.flatnonzero(cut[back:-1] & (text[back - 1: -1] >= 0x80)) + back
            two = text[at - back].astype(np.int64) << 8 | text[at - back + 1]
            cut[at[np.isin(two, _WIDE_SPACE)]] = False
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def _encode_words(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(text) > WINDOW_BYTES:  # a single word
            found = self.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False).ids
            return np.array(found, np.uint32), np.array([len(found)])
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.value[text] * self.power[: len(text)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverse[starts]
        hashes ^= hashes >> np.uint64(29)
        slots = (hashes * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(65 - REMEMBERED_WORDS.bit_length())).astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        new, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
        new_ids, new_lengths = self._encode_new(text, starts[missing[first]], ends[missing[first]])
        if self.used + len(new_ids) > REMEMBERED_IDS:
            self._forget()
            if len(new_ids) <= REMEMBERED_IDS:
                return self._encode_words(text, starts, ends)
        kept = self.used
        pool = self.ids if kept + len(new_ids) <= REMEMBERED_IDS else np.zeros(kept + len(new_ids), np.uint32)
        pool[kept: kept + len(new_ids)] = new_ids
        new_starts = kept + np.cumsum(new_lengths) - new_lengths
        id_starts, id_lengths = self.starts[slots].astype(np.int64), self.lengths[slots].astype(np.int64)
        id_starts[missing], id_lengths[missing] = new_starts[again], new_lengths[again]
        ids = pool[spans(id_starts, id_lengths)]
        if pool is self.ids:
            at = slots[missing[first]]
            self.hashes[at], self.starts[at], self.lengths[at] = new, new_starts, new_lengths
            # Of words that share a slot, the last one written stays, in all three columns.
            self.used += len(new_ids)
        return ids, id_lengths

    def _encode_new(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that are not remembered, and how many each has.

        All go to the tokenizer in one text. A line feed before a word that starts
        without white space keeps it apart; its id is dropped again. Words that end in
        white space, or have wide white space at an end, go by themselves.
        """
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        padded = np.concatenate([text, [10]]).astype(np.uint8)
        wide = np.isin(padded[:-1].astype(np.int64) << 8 | padded[1:], _WIDE_SPACE)
        blank = _SPACE[text[ends - 1]] | wide[starts] | wide[np.maximum(ends - 2, 0)] | wide[np.maximum(ends - 3, 0)]
        apart = ~_SPACE[text[starts]] & ~blank
        sizes = np.where(blank, 0, ends - starts)
        places = np.insert(spans(starts, sizes), (np.cumsum(sizes) - sizes)[apart], len(text))
        joined = self.tokenizer.encode_batch_fast([padded[places].tobytes().decode()], add_special_tokens=False)[0].ids
        joined = np.array(joined, np.uint32)
        until = np.searchsorted(np.cumsum(self.bytes_of[joined]), np.cumsum(sizes + apart), "right")
        begin = np.concatenate([[0], until[:-1]]) + apart
        lengths = until - begin
        for i in np.flatnonzero(blank):
            found = self.tokenizer.encode(text[starts[i]: ends[i]].tobytes().decode(), add_special_tokens=False).ids
            begin[i], lengths[i] = len(joined), len(found)
            joined = np.append(joined, np.array(found, np.uint32))
        return joined[spans(begin, lengths)], lengths


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
