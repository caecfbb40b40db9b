"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one binary tree a group (for example a language), in the
order of their keys. The roots of the groups are the leaves of one more tree,
whose root vouches for the dataset. A row's proof holds the digests beside its
path to the root, so that a copy of the row can be checked without the others.

Trees are worked on in blocks of 2**BLOCK_LEVELS leaves, each by one task,
level after level of blocks, so that a group of any size is split. Proofs come
from one multiproof for each block: it names the few nodes that the block's
leaves cannot derive among themselves, which are fetched once for all of them.
Every other node is derived in the block, and each leaf's proof is read off.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.session import stored, work_dir

#: Levels of a tree that one task builds or proves.
BLOCK_LEVELS = 12

PROOF = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*fields: str | Column) -> Column:
    """The digest of a row: every field as its length in bytes, a colon and its text, `-` if null."""
    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to: at every step of its proof, the digest of
    the step's left side, the digest so far and the right side."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all that a proof holds, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(digests: list[str]) -> list[str]:
    """The next level: every two nodes, or a last single one, become their digest."""
    return [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def levels_above(width: int) -> int:
    """How many levels a tree with `width` leaves has above them."""
    return max(0, width - 1).bit_length()


def missing_nodes(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(levels, places) of the nodes that proofs of these leaves need and the leaves cannot derive.

    Going up, a known node's sibling is missing unless it is known as well.
    """
    known, levels, missing = np.unique(places), [], []
    for level in range(levels_above(width)):
        beside = np.setdiff1d(known ^ 1, known)
        beside = beside[beside < width]
        levels.append(np.full(len(beside), level))
        missing.append(beside)
        known = np.unique(known >> 1)
        width = (width + 1) >> 1
    return (np.concatenate(x) if x else np.empty(0, np.int64) for x in (levels, missing))


def proofs_of(places: np.ndarray, leaves: list[str], width: int, fetched: dict[tuple[int, int], str]) -> pa.Array:
    """The proofs of leaves at increasing places, from these leaves and the fetched nodes."""
    pool, steps = [""], []  # all digests; for every level, where the left and right side of each leaf lie in the pool
    known, own = places, dict(zip(places.tolist(), leaves, strict=True))
    for level in range(levels_above(width)):
        own |= {place: digest for (at, place), digest in fetched.items() if at == level}
        order = np.array(sorted(own))
        first = len(pool)
        pool += [own[i] for i in order.tolist()]
        beside = known ^ 1
        at = np.where(beside < width, first + np.searchsorted(order, beside), 0)
        steps.append(np.stack([np.where(known & 1, at, 0), np.where(known & 1, 0, at)]))
        pairs: dict[int, str] = {}
        for place in order.tolist():
            pairs[place >> 1] = pairs.get(place >> 1, "") + own[place]
        own = {place: sha256(text.encode()).hexdigest() for place, text in pairs.items()}
        known = known >> 1
        width = (width + 1) >> 1
    texts = pa.array(pool)
    sides = np.stack(steps, 2) if steps else np.empty((2, len(places), 0), np.int64)
    items = pa.StructArray.from_arrays([texts.take(pa.array(side.ravel())) for side in sides], fields=list(_STEP))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * len(steps), pa.int32()), items)


@dataclass
class Trees:
    """Stored trees: leaves (tree, place, width, leaf and more), nodes (tree, level, place, digest), roots (tree, digest)."""

    block_levels: int
    leaves: DataFrame
    nodes: DataFrame
    roots: DataFrame


def build(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> Trees:
    """Build the trees over `leaves`: tree, place (from 0 without gaps), width (the tree's leaves), leaf.

    Every round turns blocks of nodes into the levels above them. Its nodes are
    stored in a folder of their own, so that a lookup reads only the levels it needs.
    """
    spark, folder = leaves.sparkSession, work_dir(leaves.sparkSession, "merkle-nodes")
    kind = leaves.schema["tree"].dataType.simpleString()
    schema = f"tree {kind}, level int, place long, digest string, width long"
    current = leaves.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"), "width")
    height = levels_above(leaves.agg(F.coalesce(F.max("width"), F.lit(1))).first()[0])

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        level, width, first = (table[c][0].as_py() for c in ("level", "width", "place"))
        digests, levels = table["digest"].to_pylist(), []
        top = min(level + block_levels, levels_above(width))
        while True:
            levels.append((level, first, digests))
            if level == top:
                break
            level, first, digests = level + 1, first >> 1, _parents(digests)
        sizes = [len(d) for _, _, d in levels]
        return pa.table({
            "tree": table["tree"].combine_chunks().take(pa.array(np.zeros(sum(sizes), np.int64))),
            "level": pa.array(np.repeat([n for n, _, _ in levels], sizes), pa.int32()),
            "place": pa.array(np.concatenate([np.arange(f, f + len(d)) for _, f, d in levels]), pa.int64()),
            "digest": pa.array([d for _, _, part in levels for d in part]),
            "width": pa.array(np.full(sum(sizes), width), pa.int64())})

    for n in range(max(1, -(-height // block_levels))):
        block = F.shiftright("place", block_levels).alias("block")
        current.groupBy("tree", block).applyInArrow(climb, schema).write.parquet(f"{folder}/step={n}")
        written = spark.read.schema(schema).parquet(f"{folder}/step={n}")
        current = written.where(F.col("level") == (n + 1) * block_levels)
    nodes = spark.read.schema(f"{schema}, step int").parquet(folder)
    # The lowest nodes of a round repeat the highest of the round before.
    nodes = nodes.where((F.col("level") > F.col("step") * block_levels) | (F.col("step") == 0))
    top = F.when(F.col("width") > 1, F.length(F.bin(F.col("width") - 1))).otherwise(0)
    return Trees(block_levels, leaves, nodes, nodes.where(F.col("level") == top).select("tree", "digest"))


def prove(trees: Trees, leaves: DataFrame | None = None) -> DataFrame:
    """The leaves (all of the trees, or these rows of them) with the proof of each."""
    leaves = trees.leaves if leaves is None else leaves
    kind = leaves.schema["tree"].dataType.simpleString()
    rows = leaves.withColumn("block", F.shiftright("place", trees.block_levels))

    def plan(table: pa.Table) -> pa.Table:
        levels, places = missing_nodes(table["place"].to_numpy(), table["width"][0].as_py())
        first = pa.array(np.zeros(len(levels), np.int64))
        return pa.table({"tree": table["tree"].combine_chunks().take(first), "block": table["block"].combine_chunks().take(first),
                         "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64())})

    wanted = stored(rows.select("tree", "block", "place", "width").groupBy("tree", "block").applyInArrow(
        plan, f"tree {kind}, block long, level int, place long"), "merkle-wanted")
    steps = [r[0] for r in wanted.select(F.greatest(F.lit(0), F.ceil(F.col("level") / trees.block_levels) - 1)).distinct().collect()]
    nodes = trees.nodes.where(F.col("step").isin(steps)).select("tree", "level", "place", "digest")
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("tree", "level", "place")]
    fetched = wanted.alias("w").join(nodes.alias("n"), same).select("w.tree", "w.block", "w.level", "w.place", "n.digest")

    def expand(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        mine = mine.sort_by("place")
        nodes = dict(zip(zip(theirs["level"].to_pylist(), theirs["place"].to_pylist(), strict=True), theirs["digest"].to_pylist(), strict=True))
        proofs = proofs_of(mine["place"].to_numpy(), mine["leaf"].to_pylist(), mine["width"][0].as_py(), nodes)
        return mine.append_column("proof", proofs)

    schema = rows.withColumn("proof", F.lit(None).cast(PROOF)).schema
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, schema).drop("block")


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """rows with their place among those of their tree, in the given order, and the tree's width.

    Rows are sorted over all tasks, and numbered from what the tasks before
    hold of the same tree, so that no tree has to fit into one task.
    """
    spread = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    spread = stored(spread.withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("row", 33)
    counts = spread.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("of", "part", F.sum("n").over(Window.partitionBy("of")).alias("width"),
                           (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return spread.join(counts, F.col(tree).eqNullSafe(F.col("of")) & (part == F.col("part"))).withColumn(
        "place", F.col("row") + F.col("shift")).drop("of", "part", "row", "shift")


def manifest(rows: DataFrame, key: str, group: str, leaf: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of `rows`: key, group, leaf, subroot, root, proof and all other columns.

    Leaves of a group are in the order of `key` (null first), and rows that
    repeat a key in that of their digests; groups are in the order of their
    names as UTF-8 bytes, null first. subroot is the root of the group's tree,
    root that of all groups. proof leads from the leaf through both trees.
    """
    others = [c for c in rows.columns if c not in (key, group, leaf)]
    named = rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct(
        *others, F.lit(0)).alias("others"))
    # Stored first: sorting over all tasks reads its input twice, and digests take whole texts.
    trees = build(numbered(stored(named, "merkle-rows"), "tree", ["key", "leaf"]), block_levels)
    groups = trees.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("digest").alias("leaf"))
    top = build(numbered(groups, "tree", ["group"]), block_levels)
    upper = prove(top).join(top.roots, "tree").select(F.col("group").alias("of"), F.col("leaf").alias("subroot"),
                                                       F.col("digest").alias("root"), F.col("proof").alias("upper"))
    upper = stored(upper, "merkle-groups")
    return prove(trees).join(upper, F.col("tree").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), F.col("tree").alias(group), F.col("leaf").alias(leaf), "subroot", "root",
        F.concat("proof", "upper").alias("proof"), *(F.col("others")[c].alias(c) for c in others))
