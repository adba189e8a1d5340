"""A tree of digests over a dataset, by which anyone can check a document against one root.

Each document is a leaf. The leaves of a language, in the order of doc_id, are
digested in runs of eight, these digests again, and so on until one is left; the
languages' digests are brought to one root in the same way. A document's proof
holds, level by level, the digests beside its own. With them the root follows
from the document alone, and from no other text.

The tree is built and read in blocks of four levels. On the way up each block
leaves one digest. On the way down a block's leaves meet the proof of that one
digest, and one task works out the digests in between, joins the proofs and
folds each document's copy into a root. So no task sees more than a block,
however large a language is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metercraft.llm.store import stored

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN, LEVELS = 8, 4
BLOCK = RUN**LEVELS
# Stands in a proof where the digest that it is for belongs.
OWN = "."
ROW_BITS = 33

NODES = "tree string, index long, size long, node string, copy string, name string"
PROOFS = "tree string, index long, name string, node string, proof array<string>, subroot string, root string, folded_root string"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row's columns, each with its length in bytes before it; ``changed`` has other values for some."""

    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, LEAF_COLUMNS)), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes and those above them, up to its single one. ``size`` counts the nodes beside and in the block."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest(below[i : i + RUN]) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def block_proofs(levels: list[list[str]], outer: list[str]) -> list[list[str]]:
    """The proof of each node on the lowest level, given that of the highest."""
    proofs = [outer]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
        proofs = [["".join([*run[:k], OWN, *run[k + 1 :]]), *proofs[i]] for i, run in enumerate(runs) for k in range(len(run))]
    return proofs


def folded(node: str, proof: list[str]) -> str:
    """The root that a digest and its proof lead to."""
    for level in proof:
        node = digest([level.replace(OWN, node)])
    return node


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with their ``index`` within their tree, by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks, so one tree may hold all of them. Only the number of
    rows that each task has of each tree is added up.
    """
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = stored(in_order.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    kept = kept.withColumn("part", F.shiftright("row", ROW_BITS))
    parts = kept.groupBy("tree", "part").agg(F.min("row").alias("first_row"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first_row")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return kept.join(parts, ["tree", "part"]).withColumn("index", F.col("row") + F.col("shift"))


def raised(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the single ones of their blocks, those of the blocks of these, and so on until each tree has one."""
    rounds = [nodes.select("tree", "index", "size", "node", "copy", "name")]
    left = nodes.agg(F.max("size")).first()[0] or 0

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("index")
        tree, index, size = block.iloc[0][["tree", "index", "size"]]
        node = block_levels(block["node"].tolist(), size)[-1][0]
        return pd.DataFrame([(tree, index // BLOCK, -(-size // BLOCK), node, node, "")], columns=list(block.columns))

    while left > 1 or len(rounds) == 1:
        rounds.append(stored(rounds[-1].groupBy("tree", F.expr(f"index div {BLOCK}")).applyInPandas(top, NODES), "manifest-nodes"))
        left = -(-left // BLOCK)
    return rounds


def proven(rounds: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs of the first round's nodes and the roots that their copies lead to, given the proofs of the last round's."""

    def below(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("index"), above.iloc[0]
        proofs = block_proofs(block_levels(block["node"].tolist(), block["size"].iloc[0]), list(above["proof"]))
        return block.assign(
            proof=proofs,
            subroot=above["subroot"],
            root=above["root"],
            folded_root=[folded(copy, proof) for copy, proof in zip(block["copy"], proofs)],
        ).drop(columns=["size", "copy"])

    found = outer
    for nodes in reversed(rounds[:-1]):
        blocks = nodes.groupBy("tree", F.expr(f"index div {BLOCK}"))
        found = blocks.cogroup(found.groupBy("tree", "index")).applyInPandas(below, PROOFS)
    return found


def verify_copies(documents: DataFrame, copy: str) -> DataFrame:
    """Check copies of all documents' texts, in the column ``copy``, against the root of the documents.

    Returns for each row doc_id, leaf, subroot (of its language), root, proof, and
    ``folded_root``, the root that the copy and the proof lead to; ``verified`` tells
    whether it is the right one. Null values differ from empty ones. Rows without a
    language form a tree of their own, before the others. Rows with one doc_id are
    ordered by their digests, rows without one come first, and an empty table gives no rows.
    """
    leaf = leaf_digest()
    same = F.col(copy).eqNullSafe(F.col("text"))
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        F.col("doc_id").cast("string").alias("name"),
        leaf.alias("node"),
        F.when(~same, leaf_digest(text=F.col(copy))).alias("copy"),
    )
    leaves = numbered(leaves.withColumn("copy", F.coalesce("copy", "node")), "doc_id", "node")
    rounds = raised(leaves)
    languages = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", "copy")
    upper = raised(numbered(languages, "name"))
    top = upper[-1].select("tree", "index", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    subroots = stored(proven(upper, top), "manifest-languages")
    outer = subroots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("index"), "proof", F.col("node").alias("subroot"), "root")
    return proven(rounds, outer).select(
        F.col("name").cast("long").alias("doc_id"),
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "proof",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def verification_digests(documents: DataFrame, copy: str) -> DataFrame:
    """As ``verify_copies``, with a digest in the place of each proof."""
    siblings = F.replace(F.array_join("proof", ""), F.lit(OWN), F.lit(""))
    return verify_copies(documents, copy).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
