"""Token files and packing against the tokenizers library itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from coursemill.llm.packing import best_fit_decreasing, pack, token_pieces
from coursemill.llm.token_files import (CHECKPOINT_STEPS, LANES, Frequencies, decode_block, encode_block, read_token_files,
                                        token_digests, write_token_files)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start string, length string, offset string"
ROWS = [(7, "Ends in space  ", "", "", ""), (3, None, "", "", ""), (1, "", "", "", ""), (5, "It's 3.14, n'est-ce pas ?\n\n  été  　x", "", "", ""),
        (9, "word and word " * 2000, "", "", ""), (9, "again", "", "", ""), (None, "no id", "", "", ""), (4, "x" * 5000, "", "", ""),
        (8, "one <|endoftext|> two", "", "", ""), (10, "<|endoftext|>" * 3, "", "", "")]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text, end: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_token_files_round_trip(spark, ids):
    found = sorted(token_digests(spark.createDataFrame(ROWS, SCHEMA), TOKENIZER, 2).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 1, 3, 4, 5, 7, 8, 9, 9, 10]
    assert sorted((r["n_tokens"], r["ids_crc32"]) for r in found) == sorted(
        (len(i), zlib.crc32(i)) for i in (ids(r[1], 2) for r in ROWS))
    start = 0
    for r in found:
        assert r["start"] == start
        start += r["n_tokens"]


def test_token_files_return_the_ids(spark, ids, tmp_path):
    write_token_files(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path), TOKENIZER, 2)
    assert sorted(bytes(r["ids"]) for r in read_token_files(spark, str(tmp_path)).collect()) == sorted(
        ids(r[1], 2).tobytes() for r in ROWS)


def test_token_files_of_an_empty_table(spark):
    assert token_digests(spark.createDataFrame([], SCHEMA), TOKENIZER, 2).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 700_000])
def test_blocks_decode_from_any_checkpoint(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 40_000).astype(np.uint32)
    tokens, counts = np.unique(ids, return_counts=True)
    table = Frequencies(tokens, Frequencies.scaled(counts))
    words, before, states = encode_block(ids, table)
    assert (decode_block(words, before, states, n, table) == ids).all()
    for first in range(len(before)):
        part = decode_block(words, before, states, n, table, first, first + 1)
        assert len(part) and (part == ids[first * CHECKPOINT_STEPS * LANES:][: len(part)]).all()


def test_pieces_are_packed_without_gaps(spark, ids):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = pack(token_pieces(docs, TOKENIZER, 0, 2048), 2048, group_pieces=4).collect()
    whole = {}
    for r in ROWS:
        own = ids(r[1], 0)
        first = len(own) % 2048 or 2048
        whole |= {(r[0], a, zlib.crc32(own[a:b])): b - a
                  for a, b in zip([0, *range(first, len(own), 2048)], [*range(first, len(own), 2048), len(own)])}
    assert {(r["doc_id"], r["start"], r["ids_crc32"]): r["length"] for r in rows} == whole
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_best_fit_takes_the_tightest_room():
    lengths = np.random.default_rng(1).integers(0, 101, 400)
    sequences, offsets = best_fit_decreasing(lengths, 100)
    rooms, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(room, k) for k, room in enumerate(rooms) if room >= lengths[i]]
        if not fits:
            rooms.append(100)
            fits = [(100, len(rooms) - 1)]
        room = min(fits)[0]
        expected[i] = room
        rooms[min(fits)[1]] -= lengths[i]
    assert len(set(sequences.tolist())) == len(rooms)
    assert offsets.tolist() == [100 - expected[i] for i in range(400)]
    assert (np.bincount(sequences, lengths) <= 100).all()
