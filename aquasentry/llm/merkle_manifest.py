"""A manifest of a dataset: one Merkle tree over all rows, with a proof for each.

The rows of a source are the leaves of its tree, the sources' roots the leaves
of the tree above.  A leaf's rank, written in base 16, is its way through the
tree.  Within blocks of 256 leaves the digits are grouped away one after the
other, so that a block ends as one row of nested structs; transforming and
exploding it gives each leaf the digests beside its way.  The blocks' own
digests form a table 256 times smaller, treated alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquasentry.llm.storage import written

FAN_OUT = 16
BLOCK = FAN_OUT**2
#: Characters of a digest.
WIDTH = 64


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes before it; a null is a single ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 in ``order`` within each ``tree``, and ``size``, the rows of that tree.

    The rows are sorted across all tasks and written; the trees' first places
    in each part of the file give the ranks, so a large tree is no hot key.
    """
    order = ["tree", *order]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = written(placed, "merkle_manifest").withColumn("_part", F.shiftright("_place", 33))
    runs = placed.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return placed.join(runs, ["tree", "_part"]).withColumn("rank", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")


def _parent(children: Column, joined: Column) -> Column:
    """The digest of a run of nodes; on a level of only one node, that node's own."""
    digests = F.array_join(children["digest"], "")
    return F.when(joined, F.sha2(digests, 256)).otherwise(digests)


def _beside(children: Column, joined: Column) -> Column:
    """Each of a run of nodes with the digests ``before`` and ``after`` it; null where nothing was joined."""
    digests = F.array_join(children["digest"], "")

    def step(node: Column, place: Column) -> Column:
        before, after = F.substring(digests, F.lit(1), place * WIDTH), F.substring(digests, (place + 1) * WIDTH + 1, F.lit(FAN_OUT * WIDTH))
        return F.struct(F.when(joined, F.struct(before.alias("before"), after.alias("after"))).alias("step"), node.alias("node"))

    return F.explode(F.transform(children, step))


def _climb(nodes: DataFrame, most: int, carry: list[str], at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``nodes`` (``tree``, ``rank``, ``size``, ``digest``) with their ``path`` and their tree's ``top``.

    ``most`` is the largest ``size``.  ``at_top`` finishes trees of one node.
    """
    if most <= 1:
        return at_top(nodes)
    rank = F.col("rank")
    dealt = nodes.select(
        "tree", "size", F.floor(rank / BLOCK).alias("block"), (F.floor(rank / FAN_OUT) % FAN_OUT).alias("run"), F.struct((rank % FAN_OUT).alias("place"), "digest", *carry).alias("leaf")
    ).repartition("tree", "size", "block")
    # Both digits are grouped away where the rows of a block are.
    leaves_join, runs_join = F.col("size") > 1, F.col("size") > FAN_OUT
    runs = dealt.groupBy("tree", "size", "block", "run").agg(F.array_sort(F.collect_list("leaf")).alias("leaves"))
    run = F.struct("run", _parent(F.col("leaves"), leaves_join).alias("digest"), "leaves")
    blocks = runs.groupBy("tree", "size", "block").agg(F.array_sort(F.collect_list(run)).alias("runs"))
    blocks = written(blocks.withColumn("digest", _parent(F.col("runs"), runs_join)), "merkle_manifest")

    above = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest")
    found = _climb(above, -(-most // BLOCK), [], at_top).select("tree", F.col("rank").alias("block"), "top", "path")
    by_run = blocks.drop("digest").join(found, ["tree", "block"]).select("tree", "size", "block", "top", "path", _beside(F.col("runs"), runs_join).alias("at"))
    by_leaf = by_run.select(
        "tree", "block", "top", F.concat(F.array("at.step"), "path").alias("path"), F.col("at.node.run").alias("run"), _beside(F.col("at.node.leaves"), leaves_join).alias("at")
    )
    rank = F.col("block") * BLOCK + F.col("run") * FAN_OUT + F.col("at.node.place")
    path = F.array_compact(F.concat(F.array("at.step"), "path"))
    return by_leaf.select("tree", rank.alias("rank"), "top", path.alias("path"), *(F.col(f"at.node.{c}").alias(c) for c in carry))


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def _is_top(trees: DataFrame) -> DataFrame:
    return trees.withColumn("top", F.col("digest")).withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))


def _join_trees(trees: DataFrame) -> DataFrame:
    """Make the trees' roots the leaves of one more tree, in the order of the trees' names."""
    roots = ranked(trees.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("digest").alias("subroot")), ["name"])
    found = _climb(roots, _largest(roots), ["name", "subroot"], _is_top)
    return trees.join(found.select(F.col("name").alias("tree"), F.struct("subroot", F.col("top").alias("root")).alias("top"), "path"), "tree")


def manifest(leaves: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The tree over ``leaves`` (``source``, ``doc_id``, ``leaf``), with ``subroot``, ``root`` and ``path`` for each.

    In each source's tree the leaves stand in the order of ``doc_id``; every 16
    nodes of a level, the last ones also if fewer, are joined into the digest of
    their digests until one is left, the ``subroot``.  The subroots, in the
    order of the sources' names by UTF-8 bytes, null first, are joined likewise
    into the ``root``.  ``path`` leads from leaf to root: what stands ``before``
    and ``after`` the node on each level.

    Null ids come first; rows of one id stand in the order of ``leaf``, so
    repeated rows are leaves of their own.  No rows give no rows.  ``carry``
    names further columns to keep; they must not be named like those above.
    """
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    # Written first: sorting by range reads its input twice, and the digests come from whole texts.
    digests = written(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), *carry), "merkle_manifest")
    nodes = ranked(digests, ["doc_id", "digest"])
    found = _climb(nodes.withColumn("leaf", F.col("digest")), _largest(nodes), ["doc_id", "leaf", *carry], _join_trees)
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return found.select(source.alias("source"), "doc_id", "leaf", F.col("top.subroot").alias("subroot"), F.col("top.root").alias("root"), "path", *carry)


def proof_digest(path: Column) -> Column:
    """One digest of all that a proof consists of, from leaf to root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
