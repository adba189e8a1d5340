"""Near duplicates, repeated passages and benchmark passages against brute force and planted cases."""

import re

import numpy as np
from texts import documents, odd_texts, prose
from xxhash import xxh64_intdigest

from metercraft.llm import decontaminate, repeated_text, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_groups(rows):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return sorted((doc_id, f"{prints[doc_id]:016x}", group[doc_id]) for doc_id, _ in rows)


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 300).split()
    rows = [row for row in odd_texts() if row[0] is not None]
    rows += [(20 + i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 60, 2)]
    rows += [(200 + i, prose(200 + i, 30)) for i in range(40)]
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows)


def test_row_without_id_leads_nowhere(spark):
    got = simhash.near_duplicate_groups(documents(spark, [(None, "same"), (3, "same")])).collect()
    assert sorted((row.doc_id or 0, row.component_id) for row in got) == [(0, None), (3, 3)]


def test_pairs_within_groups():
    make = np.random.default_rng(0)
    prints = np.unique(np.uint64(7) ^ make.integers(0, 1 << 12, 300, dtype=np.uint64))
    sizes = np.array([len(prints) - 50, 50])
    a, b = simhash.near_pairs(prints, sizes, 2)
    first = lambda i: i < sizes[0]
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if first(i) == first(j) and int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == want


def test_repeated_passage_goes_wherever_it_is(spark):
    passage, greeting = prose(1, 60), "Hello and welcome to all."
    texts = {i: prose(10 + i, 80).split() for i in range(6)}
    for i in range(1, 4):
        texts[i][i * 7 : i * 7] = passage.upper().split(" ") if i == 3 else passage.split(" ")
    rows = [(i, f"{greeting}\n{' '.join(words)}") for i, words in texts.items()]
    got = {row.doc_id: row for row in repeated_text.remove_repeats(documents(spark, rows)).collect()}
    assert sorted(i for i in got if got[i].removed) == [2, 3]
    for doc_id, text in rows:
        kept, at = "", 0
        for span in got[doc_id].removed or []:
            assert len(text[span.start : span.stop].split()) >= 45
            kept, at = kept + text[at : span.start], span.stop
        assert kept + text[at:] == got[doc_id].text


def test_repeats_of_odd_rows(spark):
    table = documents(spark, odd_texts())
    got = repeated_text.remove_repeats(table.withColumnRenamed("source", "removed")).collect()
    assert len(got) == len(odd_texts()) and not any(row.removed for row in got)
    assert repeated_text.remove_repeats(documents(spark, [])).count() == 0


def test_benchmark_passages(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 50)), (3, "only three words"), (None, None)]
    changed = items[1][1].split()
    changed[0] = "changed"
    rows = [*odd_texts(), (30, f"{prose(30, 90)} {items[0][1].upper()} {prose(31, 9)}"), (31, " ".join(changed)), (32, " ".join(items[0][1].split()[:20])), (33, "only three words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated_windows(documents(spark, rows), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(30, 1), (31, 2)]
    assert {row.doc_id: row.first_word for row in found}[30] == 90
    clean = decontaminate.without_benchmark(documents(spark, rows), benchmark)
    assert clean.count() == len(rows) - 2
    assert decontaminate.contaminated_windows(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_document_that_is_an_item_cut_short(spark):
    item = prose(1, 40).split()
    rows = [(left, " ".join(item[:left])) for left in (39, 36, 30, 6, 4)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {row.doc_id: row for row in decontaminate.contaminated_windows(documents(spark, rows), benchmark).collect()}
    assert sorted(found) == [36, 39]
    assert (found[39].first_word, found[39].last_word, found[39].similarity) == (0, 38, 35 / 36)
    assert found[39].stop == len(rows[0][1])


def test_repeated_passage_without_marks_is_found_inside_lines(spark):
    plain = lambda seed, count: re.sub(r"[.!?,;:\n]", "", prose(seed, count))
    rows, places = [], {}
    for i in range(40):
        passage = plain(i % 20, 55)
        before, after = (plain(100 + i, 30), plain(200 + i, 30)) if i % 3 else (prose(100 + i, 30), prose(200 + i, 30))
        rows.append((i, f"{before} {passage} {after}"))
        places[i] = (len(before) + 1, len(before) + 1 + len(passage))
    got = {row.doc_id: row for row in repeated_text.remove_repeats(documents(spark, rows)).collect()}
    for i in range(40):
        if i < 20:
            assert not got[i].removed
            continue
        (span,) = got[i].removed
        start, stop = places[i]
        assert start <= span.start and span.stop <= stop
        assert len(rows[i][1][span.start : span.stop].split()) >= 30


def test_words_decide_where_unmarked_units_end():
    make = np.random.default_rng(1)
    shared, none = make.integers(0, 1 << 60, 60, dtype=np.uint64), np.zeros(100, bool)
    cuts = []
    for _ in range(20):
        around = make.integers(0, 1 << 60, 40, dtype=np.uint64)
        ends = repeated_text.unmarked_ends(np.concatenate([around[:20], shared, around[20:]]), none)
        assert (np.diff(ends) >= repeated_text.CLAUSE_WORDS).all()
        cuts.append([end for end in ends.tolist() if 24 <= end < 76])
    assert cuts[0] and all(other == cuts[0] for other in cuts)
