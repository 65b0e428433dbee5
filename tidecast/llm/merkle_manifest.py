"""Merkle manifest of a dataset: one hash tree for each group of records, and one over the roots of the groups.

The leaves of a group lie in the order of their ids.  While a level has more than one node, every two neighbours are
hashed into their parent; a last node without a neighbour is hashed alone.  Aligned blocks of ``2 ** levels``
leaves are built in a task each and stored in van Emde Boas order: the upper half of the block's levels first, then
each subtree below it, all of them split again in the same way.  Whoever walks from a leaf to the root so touches few
stretches of memory, whatever their length.  The roots of the blocks are the leaves of the next round of blocks, until
one is left in every group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidecast.llm.common import store

# Levels of a block: 4096 leaves, whose nodes take a quarter of a megabyte.
BLOCK_LEVELS = 12

DIGEST = 32
# A step of a path: where the sibling stands, then its digest.
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
STEP = 1 + DIGEST

RESULT = ("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record: each field as its size in bytes, a colon and its text, or ``-`` where it is null."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(framed, fields)), 256))


def joined(*digests: bytes) -> bytes:
    """The digest of a node: SHA-256 of its children's digests as hexadecimal text."""
    return sha256(b"".join(digests).hex().encode()).digest()


@lru_cache(maxsize=None)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Places of the nodes at ``depth`` (0: the root), from left to right, in a tree of so many levels.

    The layout holds the top half of the levels, then each subtree that hangs below it, and is the same within each.
    """
    at = np.zeros(2**depth, np.int64)
    index = np.arange(2**depth)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        below, depth = levels - top, depth - top
        at += 2**top - 1 + (index >> depth) * (2**below - 1)
        index &= 2**depth - 1
        levels = below
    return at


class Block:
    """The nodes of one aligned subtree with up to ``2 ** height`` leaves, in van Emde Boas order."""

    def __init__(self, height: int, leaves: int, nodes: np.ndarray):
        self.height, self.leaves, self.nodes = height, leaves, nodes

    @classmethod
    def build(cls, height: int, digests: list[bytes]) -> Block:
        nodes = np.zeros((2 ** (height + 1) - 1, DIGEST), np.uint8)
        leaves = len(digests)
        for depth in range(height, -1, -1):
            nodes[addresses(height + 1, depth)[: len(digests)]] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST)
            digests = [joined(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        return cls(height, leaves, nodes)

    def at(self, depth: int, index: int) -> bytes:
        return self.nodes[addresses(self.height + 1, depth)[index]].tobytes()

    def path(self, leaf: int) -> bytes:
        """The steps from a leaf to the root of the block."""
        steps, count = [], self.leaves
        for depth in range(self.height, 0, -1):
            sibling = leaf ^ 1
            steps.append((LEFT if leaf & 1 else RIGHT) + self.at(depth, sibling) if sibling < count else ALONE.ljust(STEP, b"\0"))
            leaf, count = leaf >> 1, (count + 1) >> 1
        return b"".join(steps)


def siblings(path: bytes) -> list[bytes]:
    """The digests that a path names, from the leaf up."""
    return [path[i + 1 : i + STEP] for i in range(0, len(path), STEP) if path[i : i + 1] != ALONE]


def fold(digest: bytes, path: bytes) -> bytes:
    """The root that a leaf with this digest and this path leads to."""
    for i in range(0, len(path), STEP):
        side, other = path[i : i + 1], path[i + 1 : i + STEP]
        digest = joined(digest) if side == ALONE else joined(other, digest) if side == LEFT else joined(digest, other)
    return digest


def place_in_trees(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``place`` (from 0) and ``size`` within each ``tree``, by one distributed sort.

    Rows that are equal in tree and order get neighbouring places; they are dealt over all tasks too.
    """
    tied = leaves.withColumn("_tie", F.monotonically_increasing_id())
    rows = tied.orderBy("tree", *order, "_tie").drop("_tie").withColumn("_row", F.monotonically_increasing_id())
    rows = store(rows, "tree-leaves").withColumn("_part", F.shiftright("_row", 33))
    # A row for each part and tree that meet: the trees plus the parts at most.
    counts = rows.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("size"))
    placed = rows.join(counts, ["tree", "_part"]).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
    return placed.drop("_row", "_part", "_first", "_before")


def build_blocks(nodes: DataFrame, levels: int, carried: Sequence[str] = ()) -> DataFrame:
    """The aligned blocks of a level: ``tree, block, size, root, nodes`` and the ``carried`` columns as arrays.

    ``nodes`` holds ``tree, place, size, digest``.  No block has more than ``2 ** levels`` rows.
    """
    kinds = [f"{c} array<{nodes.schema[c].dataType.simpleString()}>" for c in carried]
    schema = ", ".join(["tree string, block bigint, size bigint, leaves int, root binary, nodes binary", *kinds])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        size = table["size"][0].as_py()
        block = Block.build(min(levels, (size - 1).bit_length()), table["digest"].to_pylist())
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[c].combine_chunks()) for c in carried]
        return pa.table(
            [table["tree"][:1], table["block"][:1], table["size"][:1], pa.array([len(table)], pa.int32()),
             pa.array([block.at(0, 0)], pa.binary()), pa.array([block.nodes.tobytes()], pa.binary()), *lists],
            names=["tree", "block", "size", "leaves", "root", "nodes", *carried],
        )

    rows = nodes.select("tree", F.shiftright("place", levels).alias("block"), "place", "size", "digest", *carried)
    return rows.groupBy("tree", "block").applyInArrow(build, schema)


def read_block(row: dict, levels: int) -> Block:
    height = min(levels, (row["size"] - 1).bit_length())
    return Block(height, row["leaves"], np.frombuffer(row["nodes"], np.uint8).reshape(-1, DIGEST))


def paths_to_root(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, place, path, root`` of every node (``tree, place, size, digest``): its steps to the root of its tree."""
    if (nodes.agg(F.max("size")).head()[0] or 1) == 1:
        return nodes.select("tree", "place", F.lit(b"").alias("path"), F.col("digest").alias("root"))
    blocks = store(build_blocks(nodes, levels), "tree-blocks")
    above = with_paths(blocks, levels)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = read_block(row, levels)
            places = range(row["leaves"])
            yield pa.RecordBatch.from_pydict(
                {
                    "tree": [row["tree"]] * len(places),
                    "place": [(row["block"] << levels) + i for i in places],
                    "path": [block.path(i) + row["path"] for i in places],
                    "root": [row["tree_root"]] * len(places),
                }
            )

    return above.mapInArrow(descend, "tree string, place bigint, path binary, root binary")


def with_paths(blocks: DataFrame, levels: int) -> DataFrame:
    """Add to every block of a level the ``path`` from its own root to that of its tree, and ``tree_root``."""
    above = F.shiftright(F.col("size") + 2**levels - 1, levels)
    roots = blocks.select("tree", F.col("block").alias("place"), above.alias("size"), F.col("root").alias("digest"))
    found = paths_to_root(roots, levels)
    return blocks.join(found.select("tree", F.col("place").alias("block"), "path", F.col("root").alias("tree_root")), ["tree", "block"])


def verify_records(records: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``records`` and prove every one of them against its root.

    ``records`` holds ``tree`` (text that names the group, may be null), ``doc_id``, ``leaf`` (the digest that enters
    the manifest) and ``shown`` (the digest of the record as it is found later; null if unchanged).  Returns ``doc_id,
    leaf, subroot, root, proof_sha256, folded_root, verified``, digests as hexadecimal text; ``proof_sha256`` sums up
    the siblings on the way from the leaf to the root.

    Leaves are ordered by id, null ids first, and by digest where ids repeat.  Groups are ordered by their name, the
    one without a name first.  An empty table gives an empty result.
    """
    kind = records.schema["doc_id"].dataType
    id_type = to_arrow_type(kind)
    # A null name becomes the empty text, which sorts before all marked names.
    name = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))
    leaves = store(records.select(name.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "shown"), "record-digests")
    placed = place_in_trees(leaves, [F.asc_nulls_first("doc_id"), F.col("digest")])
    blocks = with_paths(store(build_blocks(placed, levels, ["doc_id", "shown"]), "manifest"), levels)
    blocks = store(blocks, "manifest-paths")
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("tree_root").alias("digest"))
    groups = store(place_in_trees(groups, [F.col("name")]), "group-roots")
    tops = paths_to_root(groups.select("tree", "place", "size", "digest"), levels).join(groups.select("place", "name"), "place")
    tops = tops.select(F.col("name").alias("tree"), F.col("path").alias("top_path"), F.col("root").alias("top_root"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = read_block(row, levels)
            rest = row["path"] + row["top_path"]
            found = {c: [] for c in ("leaf", "proof_sha256", "folded_root", "verified")}
            for i, shown in enumerate(row["shown"]):
                leaf, path = block.at(block.height, i), block.path(i) + rest
                folded = fold(shown or leaf, path)
                found["leaf"].append(leaf.hex())
                found["proof_sha256"].append(joined(*siblings(path)).hex())
                found["folded_root"].append(folded.hex())
                found["verified"].append(folded == row["top_root"])
            whole = {"subroot": [row["tree_root"].hex()] * row["leaves"], "root": [row["top_root"].hex()] * row["leaves"]}
            ids = pa.array(row["doc_id"], id_type)
            columns = found | whole
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array(columns[c]) for c in RESULT]], names=["doc_id", *RESULT]
            )

    schema = f"doc_id {kind.simpleString()}, " + ", ".join(f"{c} {'boolean' if c == 'verified' else 'string'}" for c in RESULT)
    return blocks.join(tops, "tree").mapInArrow(prove, schema)
