"""Merkle manifest of a dataset, with the proof that each row belongs to it.

Every row is hashed to a leaf. Rows of one tree, a language for documents, stand in the order of their
ids, and every two neighbours are hashed into a node until one is left. These subroots form a last tree
of the same kind, whose top is the root of the whole dataset. Whoever keeps the root can check any single
row against it with one hash for each level.

A row's rank is written as binary digits. Grouping by all digits but the last joins neighbours in a struct
that holds both children; grouping the next digit away nests these structs again, up to the top of a block
of 1,024 leaves. All groupings of a block share one shuffle. A transform then walks down from the top of
the block, collecting the sibling at each level, and an explode gives back the rows with their proofs, without
a join of rows. The tops of the blocks are the leaves of the next tree above, which is built in the same way;
each block, as one row, takes over the proof of its top. So no row holds more than a block, however large
the tree is.

Results on odd input: a null column is hashed as ``-``; null languages form a tree of their own, the first
one; rows that share an id stand in any order and repeated rows each have a leaf of their own; a tree of one
row has that leaf as its subroot; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.ranks import matched, ranked
from skytrace.llm.store import read, stored

#: A block has two to this power leaves.
BLOCK_LEVELS = 10
NO_STEPS = "CAST(array() AS ARRAY<STRUCT<digit: INT, sibling: STRING>>)"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(fields: list[Column]) -> Column:
    """The hash of a row's fields, each written as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, size, block, top): each block's nodes nested under its top.

    ``nodes`` has (tree, size, rank, node); a node is a struct that starts with its ``hash``. Levels above the
    top of a tree with fewer nodes than a block only pass its single node on.
    """
    keys = ["tree", "size", "block"]
    digits = [f"CAST(shiftright(rank, {level}) & 1 AS INT) AS digit{level}" for level in range(BLOCK_LEVELS)]
    blocks = nodes.selectExpr("tree", "size", f"shiftright(rank, {BLOCK_LEVELS}) AS block", *digits, "node").repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        upper = [*keys, *(f"digit{n}" for n in range(level + 1, BLOCK_LEVELS))]
        blocks = blocks.groupBy(*upper).agg(F.expr(f"array_sort(collect_list(struct(digit{level} AS digit, node))) AS children"))
        both = "sha2(CAST(concat(children[0].node.hash, coalesce(get(children, 1).node.hash, '')) AS BINARY), 256)"
        hash_ = f"IF(size > {1 << level}, {both}, children[0].node.hash)"
        blocks = blocks.selectExpr(*upper, f"struct({hash_} AS hash, children) AS node")
    return blocks.withColumnRenamed("node", "top")


def _leaves(blocks: DataFrame) -> DataFrame:
    """One row for each leaf of the blocks: their columns, the leaf's ``node`` and its ``steps`` to the top of the block.

    A step has the sibling's hash, or empty text, and the node's own digit.
    """
    found = blocks.selectExpr("* EXCEPT (top)", f"array(struct(top AS node, {NO_STEPS} AS steps)) AS found")
    for level in reversed(range(BLOCK_LEVELS)):
        sibling = "coalesce(get(parent.node.children, 1 - place).node.hash, '')"
        step = f"IF(size > {1 << level}, array(struct(child.digit AS digit, {sibling} AS sibling)), {NO_STEPS})"
        below = f"transform(parent.node.children, (child, place) -> struct(child.node AS node, concat({step}, parent.steps) AS steps))"
        found = found.selectExpr("* EXCEPT (found)", f"flatten(transform(found, parent -> {below})) AS found")
    return found.selectExpr("* EXCEPT (found)", "inline(found)")


def proofs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The steps from each node to the top of its tree, as (tree, node, steps, top), and all tops, as (tree, top).

    ``nodes`` has (tree, size, rank, node), where rank counts from 0 to size - 1 within a tree.
    """
    blocks = stored(_blocks(nodes), "manifest-blocks")
    if (blocks.agg(F.max("block")).first()[0] or 0) == 0:
        tops = blocks.select("tree", F.col("top.hash").alias("top"))
        above = blocks.select("tree", "size", "top", F.col("top.hash").alias("root"), F.expr(NO_STEPS).alias("upper"))
    else:
        node = F.struct(F.col("top.hash").alias("hash"), F.col("block").alias("block"))
        upper, tops = proofs(blocks.select("tree", F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"), F.col("block").alias("rank"), node.alias("node")))
        upper = upper.select("tree", F.col("node.block").alias("block"), F.col("steps").alias("upper"), F.col("top").alias("root"))
        above = matched(blocks, upper, ["tree", "block"])
    steps = F.concat("steps", "upper").alias("steps")
    return _leaves(above).select("tree", "node", steps, F.col("root").alias("top")), tops


def folded(start: Column, steps: Column) -> Column:
    """The top that follows from a leaf's hash and its steps."""
    step_up = lambda own, step: _hash(F.when(step["digit"] == 0, F.concat(own, step["sibling"])).otherwise(F.concat(step["sibling"], own)))
    return F.aggregate(steps, start, step_up)


def manifest(rows: DataFrame) -> DataFrame:
    """(doc_id, extra, leaf, steps, subroot, root) for ``rows`` (doc_id, tree, leaf, extra).

    ``extra`` is any column that is to be kept beside a row.
    """
    rows = stored(rows.select("doc_id", "tree", "leaf", "extra"), "manifest-leaves")
    placed = ranked(rows, ["tree"], ["doc_id", "leaf"])
    node = F.struct(F.col("leaf").alias("hash"), "doc_id", "extra")
    paths, tops = proofs(placed.select("tree", F.col("ranks").alias("size"), "rank", node.alias("node")))
    tops = tops.select(F.lit(0).alias("all"), F.col("tree").alias("own"), "top")
    placed = ranked(tops, ["all"], ["own"]).select(F.col("all").alias("tree"), F.col("ranks").alias("size"), "rank", F.struct(F.col("top").alias("hash"), "own").alias("node"))
    upper, _ = proofs(placed)
    upper = stored(upper.select(F.col("node.own").alias("tree"), F.col("steps").alias("upper"), F.col("top").alias("root")), "manifest-roots")
    return matched(paths, upper, ["tree"]).select("node.doc_id", "node.extra", F.col("node.hash").alias("leaf"), F.concat("steps", "upper").alias("steps"), F.col("top").alias("subroot"), "root")


def audited_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether a copy with some altered lengths still fits it.

    In the copy, ``n_chars`` is one higher where 7 divides the CRC-32 of the id's decimal text; each of its
    rows is folded with the siblings of the original.
    """
    docs = read(spark, folder, "documents")
    columns = {name: F.col(name) for name in FIELDS}
    altered = columns | {"n_chars": F.col("n_chars").cast("long") + 1}
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf(list(altered.values())))
    found = manifest(docs.select("doc_id", F.col("lang").alias("tree"), leaf(list(columns.values())).alias("leaf"), copy.alias("extra")))
    siblings = F.array_join(F.transform("steps", lambda step: step["sibling"]), "")
    found = found.withColumns({"proof_sha256": _hash(siblings), "folded_root": folded(F.coalesce("extra", "leaf"), F.col("steps"))})
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
