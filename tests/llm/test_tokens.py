"""Token files and packing against plain encoding of whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, odd_texts, prose

from metercraft.llm import packing, token_files
from metercraft.llm.store import stored
from metercraft.llm.tokens import encoder, tokenizer_path

MADE_UP = ["Don't STOP", "a<|endoftext|>b", "<|ENDOFTEXT|> x", "É ΣΑΣ İx ﬁ ½ 12a3 «ab».", "x y\x1cz", "a.b,c...", "'s 'S", "é ≠ 1́", "x　y"]


def whole_ids(text):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_whole_texts():
    texts = [*MADE_UP, None, "", prose(1, 500)]
    for begin, ids, starts in encoder(tokenizer_path()).encode(pa.array(texts)):
        for i, text in enumerate(texts[begin : begin + len(starts) - 1]):
            assert ids[starts[i] : starts[i + 1]].tolist() == whole_ids(text), text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=400), st.data())
def test_grammar_round_trip(ids, data):
    ids = np.array(ids, np.uint16)
    shard = token_files.shard_of(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert token_files.read_ids(shard, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_read_back(spark):
    rows = [row for row in odd_texts() if row[0] is not None]
    got = token_files.read_documents(stored(token_files.token_shards(documents(spark, rows), tokenizer_path()), "test")).collect()
    want, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*whole_ids(text), 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got)) == want


def test_empty_tables(spark):
    none = documents(spark, [])
    assert packing.pack_table(none).count() == 0
    assert token_files.read_documents(stored(token_files.token_shards(none, tokenizer_path()), "test")).count() == 0


def test_packing_places_every_piece(spark):
    rows = [*odd_texts(), *((100 + i, prose(i, 20 * i)) for i in range(40))]
    got = packing.pack_table(documents(spark, rows)).collect()
    sequences = {}
    for piece in got:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert sum(piece.length for piece in got) == sum(len(whole_ids(text)) + 1 for _, text in rows)
    assert len(sequences) <= -(-sum(piece.length for piece in got) // packing.SEQUENCE_TOKENS) + 1


@pytest.mark.parametrize("lengths, least", [([6, 5, 5, 4, 4, 3, 3], 3), ([10], 1), ([], 0), ([7, 6, 5, 5, 4, 3], 3), ([4, 4, 4, 3, 3, 3, 3, 3, 3], 3)])
def test_bins_are_as_few_as_can_be(lengths, least):
    bins = packing.complete_bins(np.array(lengths, np.int64), 10)
    assert sorted(i for members in bins for i in members) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in members) <= 10 for members in bins)
    assert len(bins) == least


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_path("/some/file.json") == "/some/file.json"
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
