"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each row.

Rows of a group are the leaves of a tree in which every ``FANOUT`` consecutive nodes have a common
parent; the roots of all groups are the leaves of one more tree.  A row is checked against the root of
that tree with its own digest and its proof alone.

The leaves of a tree are cut into blocks that are whole subtrees, so a block is hashed by itself.
Above the blocks, partitions talk as in a butterfly network: in each round, the blocks that differ only
in one digit of their number (to the base ``FANOUT``) swap the roots of the subtrees they stand for, and
each of them hashes the common parent.  After the last round every block holds the root and all digests
of its proofs above the block; nothing has to be sent down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloss.llm.storage import stored
from trackloss.operators.joins import shuffled, small

FANOUT = 3
#: Levels of the tree inside a block; a block has up to FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7

PROOF = "array<struct<before: string, after: string>>"


def digest_of(digests: Column) -> Column:
    """The parent of an array of digests: SHA-256 of their hexadecimal text, joined."""
    return F.sha2(F.array_join(digests, ""), 256)


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values of a row: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _siblings(nodes: Column, at: Column) -> Column:
    """The digests that share a parent with ``nodes[at]``, before and behind it."""
    place = at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, at - place + 1, place), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - place), "").alias("after"))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in the tree, from 0, and the number of leaves ``n`` of the tree.

    Sorting by ranges spreads a large tree over many tasks, each of which numbers its own rows; what lies
    before them is the sum of a few counts per task."""
    # The last key keeps rows that are alike in everything from landing in one range.
    keys = ["tree", "order", "digest", "spread"]
    ranges = leaves.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(ranges.drop("spread").select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")), "sorted")
    parts = rows.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored(parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                  F.sum("rows").over(tree).alias("n")), "offsets")
    return rows.join(small(offsets), ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _levels(leaves: Column, blocks: Column, levels: int) -> Column:
    """All levels of a block's subtree.  The only block of a tree ends as soon as one node is left."""
    def add(known: Column, _: Column) -> Column:
        last = F.element_at(known, -1)
        parents = F.transform(F.sequence(F.lit(0), F.size(last) - 1, F.lit(FANOUT)), lambda i: digest_of(F.slice(last, i + 1, FANOUT)))
        return F.when((F.size(last) == 1) & (blocks == 1), known).otherwise(F.concat(known, F.array(parents)))

    return F.aggregate(F.array(*[F.lit(k) for k in range(levels)]), F.array(leaves), add)


def _exchange(nodes: DataFrame, width: int) -> DataFrame:
    """One round: blocks that stand for subtrees of ``width`` blocks learn the digests beside theirs.

    The last subtree of a tree can have fewer blocks than those beside it; its blocks then answer several."""
    subtree, place = F.floor(F.col("block") / width), F.col("block") % width
    members = F.least(F.lit(width), F.col("blocks") - subtree * width)
    answers = F.sequence(place, F.when(subtree % FANOUT == 0, members).otherwise(F.lit(width)) - 1, members)
    own = F.when(F.col("slot") == place, F.struct("block", "proof"))
    sent = nodes.withColumn("slot", F.explode(answers)).select(
        "tree", "blocks", F.floor(subtree / FANOUT).alias("parent"), "slot",
        F.struct((subtree % FANOUT).cast("int").alias("digit"), "digest", own.alias("own")).alias("node"))
    met = sent.groupBy("tree", "blocks", "parent", "slot").agg(F.array_sort(F.collect_list("node")).alias("run"))
    digests = F.transform("run", lambda x: x["digest"])
    ended = F.col("blocks") <= width
    return met.select("tree", "blocks", F.when(ended, F.col("run")[0]["digest"]).otherwise(digest_of(digests)).alias("digest"),
                      digests.alias("digests"), ended.alias("ended"), F.explode("run").alias("node")) \
        .where("node.own is not null").select("tree", "blocks", "node.own.block", "digest", F.when(F.col("ended"), F.col("node.own.proof")).otherwise(
            F.concat("node.own.proof", F.array(_siblings(F.col("digests"), F.col("node.digit"))))).alias("proof"))


def subtrees(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """The blocks of all trees, and for each block the ``root`` of its tree and the ``upper`` part of its proofs.

    ``leaves`` has the columns ``tree`` (not null), ``order`` (place within the tree; null comes first, and
    equal ones go by digest), ``digest`` and ``row`` (anything)."""
    size = FANOUT ** levels
    leaf = F.struct("place", "digest", "row")
    blocks = _numbered(leaves.select("tree", "order", "digest", "row")) \
        .groupBy("tree", F.floor(F.col("place") / size).alias("block"), F.ceil(F.col("n") / size).alias("blocks")) \
        .agg(F.array_sort(F.collect_list(leaf), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("leaves")) \
        .withColumn("levels", _levels(F.transform("leaves", lambda x: x["digest"]), F.col("blocks"), levels))
    blocks = stored(blocks.withColumn("top", F.element_at("levels", -1)[0]), "blocks")

    most = blocks.agg(F.max("blocks")).first()[0] or 1
    nodes = blocks.select("tree", "blocks", "block", F.col("top").alias("digest"), F.array().cast(PROOF).alias("proof"))
    width = 1
    while width < most:
        nodes = _exchange(nodes, width)
        width *= FANOUT
    return blocks, stored(nodes.select("tree", "block", F.col("digest").alias("root"), F.col("proof").alias("upper")), "upper")


def proofs(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """``tree``, ``row``, ``proof`` and ``root`` of every leaf."""
    def proven(leaf: Column, at: Column) -> Column:
        below = F.transform(F.slice("levels", 1, F.size("levels") - 1),
                            lambda nodes, level: _siblings(nodes, F.floor(at / F.pow(F.lit(FANOUT), level)).cast("int")))
        return F.struct(leaf["row"].alias("row"), F.concat(below, F.col("upper")).alias("proof"))

    return blocks.select("tree", "block", "leaves", "levels").join(shuffled(upper), ["tree", "block"]) \
        .select("tree", "root", F.explode(F.transform("leaves", proven)).alias("leaf")).select("tree", "leaf.row", "leaf.proof", "root")


def manifest(rows: DataFrame, group: str, order: str, digest: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row of ``rows`` with its ``proof``, the ``subroot`` of its group and the ``root`` of the whole table.

    Rows with the same value in the column ``group`` are ordered by the column ``order``, and groups by their
    text; null comes first in both, and is a group of its own.  ``digest`` names the column with the digests of
    the rows.  Rows that are alike are all leaves.  An empty table has no rows and so no root.  All columns
    are kept; the three new ones must not be among them."""
    name = F.col(f"`{group}`").cast("string")
    blocks, upper = subtrees(rows.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"), F.col(f"`{order}`").alias("order"),
        F.col(f"`{digest}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), levels)
    groups = upper.select("tree", "root").distinct()
    above = proofs(*subtrees(groups.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"),
                                           F.struct("tree").alias("row")), levels))
    above = stored(above.select("row.tree", F.col("proof").alias("above"), F.col("root").alias("whole")), "groups")
    return proofs(blocks, upper).join(small(above), "tree").select(
        *[F.col(f"row.`{c}`") for c in rows.columns], F.concat("proof", "above").alias("proof"), F.col("root").alias("subroot"), F.col("whole").alias("root"))
