"""Learned scores on small made-up tables, and nearest neighbours against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from texts import documents, odd_texts, prose

from metercraft.llm import domain_loss, neighbours, quality, tokens, toxicity
from metercraft.llm.store import table

LABELS = "doc_id long, quality int, toxic int"


def test_toxic_terms_are_learned_and_misspellings_caught(spark):
    # Made up for the test: "blorptard" stands for a term of abuse.
    rows = [(i, prose(i, 50) + (" you blorptard " if i % 4 == 0 else " ") + prose(1000 + i, 20)) for i in range(200)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], LABELS)
    model = toxicity.learn(documents(spark, rows), labels)
    plain, wrong, quoted, clean, empty, none = model.scores(pa.array(["a blorptard!", "a blorptrd", 'he said "blorptard" to me', "a friend", "", None]))
    assert plain > 0.9 and plain >= wrong >= toxicity.THRESHOLD > quoted > clean == empty == none
    odd = documents(spark, odd_texts()).withColumnRenamed("source", "toxicity")
    assert toxicity.without_toxic(odd, labels).count() == len(odd_texts())
    assert toxicity.with_toxicity(documents(spark, []), labels.limit(0)).count() == 0


def test_terms_in_long_quotations():
    # Made up for the test: "blorptard" stands for a term of abuse.
    model, far = toxicity.ToxicityModel(["blorptard"]), "a friend " * 50
    cases = {
        f'"{far}blorptard {far}"': True,
        f"“{far}blorptard {far}”": True,
        f'"{far}" you blorptard "{far}"': False,
        f'"{far}\nblorptard {far}"': False,
        f'5" blorptard {far}': False,
        "„a blorptard“ he said": True,
        "„a friend“ you blorptard ”": False,
        'say "blorptard"!': True,
        "‘don’t blorptard’": True,
    }
    found = {i: terms[0][1][2] for i, terms in model.occurrences(pa.array(list(cases)))}
    assert list(found.values()) == list(cases.values())


def test_automaton_finds_terms_within_their_edits():
    lexicon = toxicity.Lexicon(["pathetic", "scum", "lowei*"], {"scam"})
    found = {word: lexicon.nearest(word) for word in ("pathetic", "pathetc", "patheticc", "scum", "scam", "loweient", "lowa")}
    assert found == {"pathetic": ("pathetic", 0), "pathetc": ("pathetic", 1), "patheticc": ("pathetic", 1), "scum": ("scum", 0), "scam": None, "loweient": ("lowei*", 0), "lowa": None}


def plain_edits(a, b):
    """Edits between two words by the full table; neighbours that changed places are one."""
    rows = [[max(i, j) for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def test_nearest_terms_equal_brute_force():
    make = random.Random(4)
    terms = sorted({"".join(make.choices("abcd", k=make.randint(4, 11))) for _ in range(60)})
    lexicon = toxicity.Lexicon(terms)
    for _ in range(1500):
        word = list(make.choice(terms))
        for _ in range(make.randint(0, 3)):
            at = make.randrange(len(word) - 1)
            word[at : at + 2] = make.choice([word[at : at + 2][::-1], word[at : at + 1], ["x", *word[at : at + 2]], ["x", word[at + 1]]])
            if len(word) < 2:
                break
        word = "".join(word)
        near = [(plain_edits(term, word), -len(term), term) for term in terms]
        near = [found for found in near if found[0] <= toxicity.edits_allowed(-found[1])]
        assert lexicon.nearest(word) == ((min(near)[2], min(near)[0]) if near else None), word


def test_misspelled_short_terms():
    # Mild insults stand for the terms; the last three words are ordinary ones.
    model = toxicity.ToxicityModel(["idiot", "moro*"], {"idiom", "motor", "more"})
    found = {word: model.term_of(word.encode()) for word in ("idiot", "idoit", "idiots", "id1ot!", "m0ro", "morons", "idiom", "motor", "more")}
    wrong = ("idiot", True)
    assert found == {"idiot": ("idiot", False), "idoit": wrong, "idiots": wrong, "id1ot!": wrong, "m0ro": ("moro*", True), "morons": ("moro*", False), "idiom": None, "motor": None, "more": None}


def held_out_accuracy(scores, labels, label):
    joined = scores.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    return joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    labels = table(spark, data_dir, "labels")
    scores = toxicity.toxicity_scores(spark, data_dir)
    assert held_out_accuracy(scores, labels, "toxic") > 0.9
    # Calling nothing toxic would be right for most texts too.
    assert held_out_accuracy(scores, labels.where("toxic = 1"), "toxic") > 0.5
    assert held_out_accuracy(quality.quality_scores(spark, data_dir), labels, "quality") > 0.9


def test_quality_of_odd_rows(spark):
    rows = documents(spark, odd_texts())
    got = quality.with_quality(rows, spark.createDataFrame([(5, 1, 0), (7, 0, 0)], LABELS)).collect()
    assert len(got) == len(odd_texts()) and all(0 <= row.quality <= 1 for row in got)
    assert {row.quality for row in quality.with_quality(rows, spark.createDataFrame([], LABELS)).collect()} == {0.5}


def test_target_domain_scores_higher(spark):
    rows = [*odd_texts(), *((100 + i, prose(i, 300)) for i in range(20)), *((200 + i, "QQ! " * 300) for i in range(20))]
    target = spark.createDataFrame([(100 + i,) for i in range(10)], "doc_id long")
    got = [row for row in domain_loss.with_domain_loss(documents(spark, rows), target).collect()]
    score = {row.doc_id: row.score for row in got}
    assert len(got) == len(rows) and score[1] == score[2] == 0
    assert min(score[110 + i] for i in range(10)) > max(score[200 + i] for i in range(20))


def plain_chances(others, mark):
    """The chance of a token after another one, learned from the ids of other texts."""
    pairs = Counter(pair for ids in others for pair in zip([mark, *ids], [*ids, mark]))
    tokens = Counter(token for ids in others for token in [*ids, mark])
    alone = lambda token: (tokens[token] + 4 / (mark + 1)) / (tokens.total() + 4)
    return lambda before, token: (pairs[before, token] + 4 * alone(token)) / (tokens[before] + 4)


def test_losses_are_those_of_probabilities_from_other_texts(spark):
    texts = ["the cat sat on the mat.", "the cat ran", "море и волна", "the cat sat on the mat.", "a mat, a cat", "море"]
    encoder = tokens.encoder(tokens.tokenizer_path())
    mark = encoder.tokenizer.get_vocab_size()
    ids = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    target = {0, 1, 2}
    got = domain_loss.with_domain_loss(documents(spark, list(enumerate(texts))), spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()
    assert len(got) == len(texts)
    for row in got:
        for learned, loss in ((target, row.target_loss), (set(range(6)), row.general_loss)):
            chance = plain_chances([ids[i] for i in learned - {row.doc_id}], mark)
            own = ids[row.doc_id]
            assert np.isclose(loss, -np.mean([np.log2(chance(*pair)) for pair in zip([mark, *own], [*own, mark])]))
            assert np.isclose(sum(chance(own[0], token) for token in range(mark + 1)), 1)


def test_domains_beyond_ascii_are_told_apart(spark):
    # Made up for the test: two domains whose texts have no letter of the Latin alphabet, and equal lengths.
    words = {0: "море волна парус берег".split(), 1: "налог закон право сборы".split()}
    rows = [(i, " ".join(words[i % 2][(i + k * k) % 4] for k in range(40))) for i in range(40)]
    target = spark.createDataFrame([(i,) for i in range(0, 20, 2)], "doc_id long")
    score = {row.doc_id: row.score for row in domain_loss.with_domain_loss(documents(spark, rows), target).collect()}
    assert min(score[i] for i in range(20, 40, 2)) > 0 > max(score[i] for i in range(21, 40, 2))


def test_neighbours_against_brute_force(spark):
    make = np.random.default_rng(0)
    rows = make.standard_normal((1500, 24)).astype(np.float32)
    rows[100:400] = rows[100]
    table_rows = [(i, row.tolist()) for i, row in enumerate(rows)]
    table_rows += [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, []), (5050, [1.0, 2.0])]
    embeddings = spark.createDataFrame(table_rows, "vec_id long, embedding array<float>")
    found = {}
    for row in neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    exact = rows.astype(float)
    length = np.linalg.norm(exact, axis=1)
    hits = 0
    for query in range(0, 1500, 50):
        cosine = (exact * exact[query]).sum(axis=1) / (length * length[query])
        cosine[query] = -2
        best = np.lexsort((np.arange(1500), -cosine))[:5].tolist()
        hits += len(set(best) & {i for i, _ in found[query]})
        assert all(abs(cosine[i] - score) < 1e-12 for i, score in found[query])
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert [i for i, _ in found[150]] == [100, 101, 102, 103, 104]
