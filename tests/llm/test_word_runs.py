"""Runs of repeated words against a search of every period and start."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, odd_texts, prose

from metercraft.llm.word_runs import LEAST_TURNS, LEAST_WORDS, collapse_repeats, find_runs, run_digests


def all_runs(words):
    """Every longest stretch of each period, but for those that have a smaller period."""
    found = []
    for period in range(1, len(words) // LEAST_TURNS + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            length = stop - start
            stretch = words[start:stop]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(LEAST_WORDS, LEAST_TURNS * period) and not smaller:
                found.append((start, length, period))
            start = stop - period + 1
    return sorted(found)


repeated = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9)).map(lambda turn: turn[0] * turn[1])


@settings(max_examples=400, deadline=None)
@given(st.lists(repeated, max_size=6))
def test_runs_equal_an_exhaustive_search(parts):
    words = [word for part in parts for word in part]
    assert find_runs(words) == all_runs(words)


def collapsed(text):
    words = (text or "").split()
    runs = all_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_texts_are_searched_as_a_whole(spark):
    make = random.Random(5)
    rows = [row for row in odd_texts() if row[0] != 7]
    for i in range(60):
        # Made-up texts in which a passage is said many times, in the middle or up to an end.
        passage = prose(i, make.randint(1, 60)) + make.choice([" ", "\n", "\t "])
        rows.append((100 + i, make.choice(["", prose(i + 500, 90) + " "]) + passage * make.randint(1, 9) + make.choice(["", prose(i + 900, 40)])))
    got = {(row.doc_id, row.collapsed, tuple(map(tuple, row.runs))) for row in collapse_repeats(documents(spark, rows)).collect()}
    assert got == {(i, text, tuple(runs)) for i, (runs, text) in ((i, collapsed(text)) for i, text in rows)}
    assert any(runs for _, _, runs in got)


def test_run_with_most_turns_is_described(spark):
    text = "a b a b a b a b a c c c c c c d"
    row = run_digests(documents(spark, [(1, text)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 9, 6, 1, 6000)
    assert run_digests(documents(spark, [])).count() == 0
    assert run_digests(documents(spark, [(1, None)])).first()[1:6] == (0, None, None, None, None)
