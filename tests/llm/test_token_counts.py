"""Token counts against the tokenizer library's own ids of whole texts."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, odd_texts, prose
from tokenizers import Tokenizer

from metercraft.llm.token_counts import TOKENIZER_FILE, counted, counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(PATH)
# Made up: white space of all kinds, contractions, control strings and unusual letters.
PIECES = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "'s", "'LL", "<|endoftext|>", "<|", "word", "Straße", "東京", "42", "½", "...", "🙂", "é", "\x00"]


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=12).map("".join), max_size=4))
def test_counts_equal_the_library(texts):
    assert counter(PATH).counts(pa.array(texts, pa.string())).tolist() == [library_count(text) for text in texts]


@pytest.mark.parametrize("text", ["a" * 50_000, "ab" * 9_999, "  " * 5_000, "".join(random.Random(1).choices("aeiounrst", k=20_000))])
def test_one_stretch_of_many_letters(text):
    assert counter(PATH).counts(pa.array([text])).tolist() == [library_count(text)]


def test_every_document_is_counted(spark):
    rows = [*odd_texts(), (8, prose(8, 300) + "\n")]
    got = sorted(map(tuple, counted(documents(spark, rows)).collect()), key=str)
    want = [(i, len((text or "").encode()), library_count(text), library_count(text) > 512) for i, text in rows]
    assert got == sorted(want, key=str)
    assert counted(documents(spark, [])).count() == 0
