"""A hash tree over a table's rows, with a proof of membership for every row.

Leaves are appended in order.  While a subtree is open, the witnesses of its leaves are
partial; every sibling that completes a run of nodes extends them.  Leaves are dealt to
tasks in aligned blocks, so each block's root is one more append to the tree above it, and
a row's witness is its block's own part followed by the witness of that block's root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.store import written

ARITY = 16
BLOCK_LEVELS = 3
WITNESS = "array<struct<before:string,after:string>>"


class OpenTree:
    """A tree of digests that grows by appends and keeps a witness for every leaf: for each
    level from below, the digests before and after the leaf's own in its run."""

    def __init__(self, arity: int):
        self.arity = arity
        self.steps: list[tuple[str, str]] = []  # digests before and after one node of a run
        self.witnesses: list[list[int]] = []  # by leaf: the steps known so far
        self.open: list[list[tuple[str, range]]] = [[]]  # by level: digest and the leaves below it

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == self.arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Close the run of a level: all its siblings are known now, and so is their parent."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for k, (_, leaves) in enumerate(run):
            for leaf in leaves:
                self.witnesses[leaf].append(len(self.steps))
            self.steps.append(("".join(digests[:k]), "".join(digests[k + 1:])))
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self, levels: int | None) -> str:
        """Complete the open runs below a level, or all until one node is left, and return
        the node at the top."""
        level = 0
        while level < levels if levels is not None else len(self.open) > level + 1 or len(self.open[level]) > 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def row_digest(*values: Column) -> Column:
    """Digest of a row's values in order: each as its length in bytes, a colon and its text,
    or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to.  It is the tree's root only if the leaf
    is the one that the witness was made for."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof(witness: Column) -> Column:
    """All digests of a witness from below, each run from left to right, as one text."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Puts ``at``, the place of each node in its tree from 0, and ``n``, the number of the
    tree's nodes, in the place of ``key``.  No tree is sorted in one task, however large."""
    ranged = written(nodes.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key").drop("key")
                     .withColumn("place", F.monotonically_increasing_id()), "manifest-ordered")
    ranged = ranged.withColumn("part", F.shiftright("place", 33))
    # One row per tree and task at most.
    parts = ranged.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"),
                         F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    return ranged.join(parts, ["tree", "part"]).select(
        "tree", (F.col("offset") + F.col("place") - F.col("first")).alias("at"), "n", "digest", "row")


def _grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each level of blocks, and the root of each tree: tree and digest."""
    size = arity ** BLOCK_LEVELS

    def close(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = OpenTree(arity)
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        n = -(-block["n"][0].as_py() // size)
        # One block of several ends at a fixed height, a single one where one node is left.
        root = tree.close(BLOCK_LEVELS if n > 1 else None)
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "n": pa.array([n]),
                         "digest": pa.array([root])})

    levels = []
    while True:
        levels.append(nodes.withColumn("block", F.floor(F.col("at") / size)))
        nodes = written(levels[-1].select("tree", "block", "at", "n", "digest").groupBy("tree", "block")
                        .applyInArrow(close, "tree string, at bigint, n bigint, digest string"), "manifest-roots")
        if nodes.where("n > 1").isEmpty():
            return levels, nodes.select("tree", "digest")


def _witnessed(levels: Sequence[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The rows of the lowest level with their digest, their witness, and what ``above``
    says of their tree: its top (any type) and the witness of its root further up."""
    size = arity ** BLOCK_LEVELS
    top = above.schema["top"].dataType.simpleString()
    above = above.withColumn("block", F.lit(0).cast("bigint"))

    def extend(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = OpenTree(arity)
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        tree.close(BLOCK_LEVELS if block["n"][0].as_py() > size else None)
        further = [(step["before"], step["after"]) for step in upper["witness"][0].as_py()]
        shared = list(range(len(tree.steps), len(tree.steps) + len(further)))
        before, after = zip(*tree.steps, *further) if tree.steps or further else ((), ())
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                           ["before", "after"])
        own = [witness + shared for witness in tree.witnesses]
        ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
        witness = pa.ListArray.from_arrays(pa.array(ends), steps.take(pa.array(sum(own, []), pa.int64())))
        top = upper["top"].combine_chunks().take(pa.array(np.zeros(len(block), np.int64)))
        named = {c: block[c] for c in block.column_names if c in ("tree", "at", "digest", "row")}
        return pa.table({**named, "top": top, "witness": witness})

    for level in reversed(levels):
        columns = [f for f in level.schema if f.name in ("tree", "at", "digest", "row")]
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
        found = (level.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
                 .applyInArrow(extend, f"{kinds}, top {top}, witness {WITNESS}"))
        above = found.select("tree", F.col("at").alias("block"), "top", "witness")
    return found


def manifest(rows: DataFrame, tree: str, order: Sequence[str], digest: str, arity: int = ARITY) -> DataFrame:
    """Hash the rows of each tree into a subroot and the subroots into one root.

    ``tree`` names the column that tells the trees apart, ``digest`` the one with the
    leaves (see ``row_digest``), and ``order`` those that order a tree's leaves.  Every
    ``arity`` consecutive nodes are hashed into one until one is left; subroots follow each
    other by ``tree``, null first.  Returns the rows with three columns more: subroot, root
    and witness (see ``folded``).

    Rows whose tree is null make a tree of their own.  Repeated rows are leaves each; rows
    equal in ``order`` follow each other by digest.  Other columns stay as they are.  An
    empty table gives no rows.
    """
    name = F.col(tree).cast("string")
    leaves = written(rows.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.struct(*order, digest).alias("key"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row")),
        "manifest-leaves")
    levels, subroots = _grow(_numbered(leaves), arity)
    nodes = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                            F.struct("tree").alias("row"))
    upper, roots = _grow(_numbered(nodes), arity)
    nothing = F.expr(f"cast(array() as {WITNESS})")
    found = _witnessed(upper, roots.select("tree", F.col("digest").alias("top"), nothing.alias("witness")), arity)
    above = found.select("row.tree", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"),
                         "witness")
    return _witnessed(levels, above, arity).select("row.*", "top.subroot", "top.root", "witness")
