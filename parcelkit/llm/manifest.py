"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of a tree for each source, and the sources' tops are the leaves
of a tree above them. Three neighbours at a time become one node. A row's proof is
made of the nodes beside its way to the root: whoever knows the root can check a
single row with them, without the other rows.

Trees are built block by block. A block is a run of leaves that forms a whole
subtree, small enough for one task whatever the size of its source. First each block
is reduced to its top, and the tops are treated as leaves in turn, until one is
left. On the way back, each block meets the nodes that it needs from outside, and
there its tree, its proofs and the roots folded from them are worked out together.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit import store

RUN = 3
HEIGHT = 6  # levels of a block's tree
_NODES = "tree bigint, index bigint, total bigint, digest string"
_OUTER = "tree bigint, index bigint, beside array<string>, subroot string, root string"


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """Hex SHA-256 of a row: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    values = [x.cast("string") for x in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(digests: list[str], total: int, height: int) -> list[list[str]]:
    """Levels of a block's tree, leaves first; ``total`` counts the leaves of the whole tree.

    A block of a larger tree is reduced as often as all other blocks, even when only one node is left.
    """
    levels = [digests]
    while len(levels) <= height and total > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + RUN])) for i in range(0, len(last), RUN)])
        total = -(-total // RUN)
    return levels


def siblings(levels: list[list[str]]) -> list[list[str]]:
    """For each leaf, the nodes left and right of its way up: [left, right, left, right, ...]."""
    beside = [[("".join(level[i - i % RUN : i]), "".join(level[i + 1 : i - i % RUN + RUN])) for i in range(len(level))] for level in levels[:-1]]
    return [[side for k, level in enumerate(beside) for side in level[i // RUN**k]] for i in range(len(levels[0]))]


def fold(leaf: str, beside: list[str]) -> str:
    """The root that a leaf and the nodes beside its way up lead to."""
    for left, right in zip(beside[::2], beside[1::2]):
        leaf = _hash(left + leaf + right)
    return leaf


def _number(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """Write rows in order and add ``tree_id``, ``index`` and ``total``: the tree's number, the row's place in it, and its size.

    Tree numbers ascend with the trees. Rows are counted within each written part, so a large tree is spread over many tasks.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    written = store.materialize(ordered.withColumn("row", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("row", 33))
    runs = written.groupBy("part", tree).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy(tree)
    places = runs.select(F.col("part").alias("in_part"), F.col(tree).alias("in_tree"), F.min("first").over(of_tree).alias("tree_id"), F.sum("n").over(of_tree).alias("total"),
                         (F.sum("n").over(of_tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (written.join(places, (F.col("part") == F.col("in_part")) & F.col(tree).eqNullSafe(F.col("in_tree")))
            .withColumn("index", F.col("row") + F.col("shift")).drop("row", "part", "in_part", "in_tree", "shift"))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """Reduce each block of nodes to its top: the nodes of the tree above the blocks."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        total = int(block["total"].iloc[0])
        top = subtree(block.sort_values("index")["digest"].tolist(), total, height)[-1]
        return pd.DataFrame({"tree": [key[0]], "index": [key[1]], "total": [-(-total // RUN**height)], "digest": top})

    return store.materialize(nodes.select("tree", "index", "total", "digest").groupBy("tree", _block(height)).applyInPandas(reduce, _NODES), "manifest-tops")


def _block(height: int) -> Column:
    return F.floor(F.col("index") / RUN**height).alias("block")


def _outer(nodes: DataFrame, by_source: bool, height: int) -> DataFrame:
    """For each node, what its leaves need from outside: the nodes beside its way to the root, its source's top, and the root."""
    if not nodes.filter("total > 1").isEmpty():
        def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            block, above = block.sort_values("index"), above.iloc[0]
            own = siblings(subtree(block["digest"].tolist(), int(block["total"].iloc[0]), height))
            return pd.DataFrame({"tree": block["tree"], "index": block["index"], "beside": [x + list(above["beside"]) for x in own], "subroot": above["subroot"], "root": above["root"]})

        above = _outer(_tops(nodes, height), by_source, height).groupBy("tree", F.col("index").alias("block"))
        return store.materialize(nodes.groupBy("tree", _block(height)).cogroup(above).applyInPandas(extend, _OUTER), "manifest-outer")
    if not by_source:
        return nodes.select("tree", "index", F.array().cast("array<string>").alias("beside"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    sources = store.materialize(_number(nodes.select(F.lit(0).alias("all"), F.col("tree").alias("source"), "digest"), "all", ["source"], "manifest-subroots"), "manifest-sources")
    above = _outer(sources.select(F.lit(0).cast("bigint").alias("tree"), "index", "total", "digest"), False, height)
    return (sources.select("index", F.col("source").alias("tree"), F.col("digest").alias("subroot")).join(above.select("index", "beside", "root"), "index")
            .select("tree", F.lit(0).cast("bigint").alias("index"), "beside", "subroot", "root"))


def prove_documents(docs: DataFrame, presented: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Put every document into the manifest and check a text against it.

    Returns doc_id, leaf, subroot (of the document's source), root, proof (the nodes
    beside the way up, from left to right and from leaf to root, as one string),
    folded_root and verified. ``presented`` is the text to be checked in place of the
    recorded one (default: the recorded one); ``folded_root`` is what it leads to,
    and ``verified`` tells whether that is the root. A task builds trees of ``height``
    levels at a time, which doesn't change the result.

    Within a source, rows stand in ascending order of doc_id, nulls first; rows that
    share an id stand in the order of their leaves. Sources stand in the order of
    their UTF-8 bytes, null first. Nulls and empty texts have digests of their own.
    An empty table gives no rows. Other columns don't count.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf_digest(*columns, F.col("text")).alias("digest"),
                         leaf_digest(*columns, F.col("text") if presented is None else presented).alias("presented"))
    nodes = store.materialize(_number(leaves, "source", ["doc_id", "digest"], "manifest-leaves")
                              .select(F.col("doc_id").cast("string"), F.col("tree_id").alias("tree"), "index", "total", "digest", "presented"), "manifest-nodes")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("index"), above.iloc[0]
        beside = [x + list(above["beside"]) for x in siblings(subtree(block["digest"].tolist(), int(block["total"].iloc[0]), height))]
        folded = [fold(leaf, x) for leaf, x in zip(block["presented"], beside)]
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": above["subroot"], "root": above["root"],
                             "proof": ["".join(x) for x in beside], "folded_root": folded, "verified": [x == above["root"] for x in folded]})

    above = _outer(_tops(nodes, height), True, height).groupBy("tree", F.col("index").alias("block"))
    proved = nodes.groupBy("tree", _block(height)).cogroup(above).applyInPandas(  # pandas would turn integers with nulls into floats
        finish, "doc_id string, leaf string, subroot string, root string, proof string, folded_root string, verified boolean")
    return proved.withColumn("doc_id", F.col("doc_id").cast("bigint"))
