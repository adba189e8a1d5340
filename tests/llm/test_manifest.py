"""The manifest against a tree built level by level in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from metercraft.llm import manifest

DOCUMENT = "doc_id long, source string, lang string, n_chars int, text string, copied string, node string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def folded(node, proof):
    for level in proof:
        node = digest(level.replace(".", node))
    return node


# Languages whose trees have one leaf, one full run, one run and a leaf, and more than one block.
SIZES = {None: 1, "": 8, "de": 9, "en": manifest.BLOCK + 65, "fr": 700}


@pytest.fixture(scope="module")
def rows():
    out = []
    for lang, size in SIZES.items():
        for i in range(size):
            text = None if i % 50 == 7 else f"Text {i} é"
            out.append((len(out), "web" if i % 3 else None, lang, i, text, text if i % 2 or text is None else text.lower(), "clashing name"))
    return out


def test_every_proof_leads_to_the_root(spark, rows):
    got = {row.doc_id: row for row in manifest.verify_copies(spark.createDataFrame(rows, DOCUMENT).repartition(5), "copied").collect()}
    assert len(got) == len(rows)
    leaves = {lang: [leaf(*row[:5]) for row in rows if row[2] == lang] for lang in SIZES}
    subroots = {lang: root_of(nodes) for lang, nodes in leaves.items()}
    root = root_of(list(subroots.values()))
    for doc_id, source, lang, n_chars, text, copied, _ in rows:
        row = got[doc_id]
        assert (row.leaf, row.subroot, row.root) == (leaf(doc_id, source, lang, n_chars, text), subroots[lang], root)
        assert folded(row.leaf, row.proof) == root
        assert row.folded_root == folded(leaf(doc_id, source, lang, n_chars, copied), row.proof)
        assert row.verified == (copied == text)


def test_small_and_repeated_tables(spark, rows):
    frame = spark.createDataFrame(rows[:1], DOCUMENT).withColumn("copied", F.col("text"))
    only = manifest.verification_digests(frame, "copied").first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == digest() and only.verified
    assert manifest.verify_copies(frame.where("false"), "copied").count() == 0
    repeated = frame.union(frame).union(frame.withColumn("doc_id", F.lit(None).cast("long")))
    assert manifest.verify_copies(repeated, "copied").where("verified").count() == 3
