"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per group, the groups' roots those of a last
tree. Every run of ``ARITY`` nodes becomes the digest of their joined digests. A
node stands on the row of its first leaf, so its siblings are fixed numbers of
rows away: on each level, lag and lead columns fetch them, masked by the node's
slot and by the length of its run. One pass of windows climbs ``LEVELS`` levels
inside blocks of neighbouring rows, so no group has to fit into one task; the
next pass starts from one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import discard, saved
from tessera.operators.relational import ordered_prefix

ARITY = 2
#: Levels that one pass of windows climbs.
LEVELS = 8
BLOCK = ARITY**LEVELS


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row in lowercase hex. Each value is written as its length in
    bytes, a colon and its UTF-8 text, a null as ``-``, so that no two rows are
    written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """Up to ``LEVELS`` levels above ``nodes``: ``siblings`` of each node's ancestors, and
    on the first row of each block the ``digest`` that its nodes have become."""
    block = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    rows, levels = nodes, []
    for level in range(LEVELS):
        width = ARITY**level
        place = F.floor(F.col("pos") / width)
        slot = place % ARITY
        run = F.least(F.lit(ARITY), F.ceil(F.col("n") / width) - (place - slot))
        left = [F.when(slot >= k, F.lag("digest", k * width).over(block)) for k in range(ARITY - 1, 0, -1)]
        right = [F.when(slot + k < run, F.lead("digest", k * width).over(block)) for k in range(1, ARITY)]
        here = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        # A tree with one node left is done.
        rising, name = F.col("n") > width, f"level{level}"
        rows = rows.withColumn(name, F.when(rising & F.col("digest").isNotNull(), here))
        parent = F.when(slot == 0, F.sha2(F.concat("digest", f"{name}.right"), 256))
        rows = rows.withColumn("digest", F.when(rising, parent).otherwise(F.col("digest")))
        levels.append(name)
    # Every leaf below a node finds the node's siblings on the node's own row.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*(F.last(name, ignorenulls=True).over(so_far) for name in levels)))
    return rows.withColumn("siblings", path).drop(*levels)


def _trees(leaves: DataFrame) -> DataFrame:
    """Add ``top``, the root of each leaf's tree, and all ``siblings`` on the way to it.
    ``leaves`` has ``tree``, ``pos`` counted from 0, ``n`` leaves in the tree and ``digest``."""
    passes = [saved(_climb(leaves))]
    while not (last := passes[-1]).where(F.col("n") > BLOCK).isEmpty():
        firsts = last.where(F.col("pos") % BLOCK == 0)
        passes.append(saved(_climb(firsts.select("tree", F.floor(F.col("pos") / BLOCK).alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest"))))
    above = passes[-1].where("pos = 0").select("tree", F.lit(0).cast("long").alias("block"), F.col("digest").alias("top"), F.slice("siblings", 1, 0).alias("higher"))
    for rows in reversed(passes):
        joined = rows.withColumn("block", F.floor(F.col("pos") / BLOCK)).join(above, ["tree", "block"])
        joined = joined.withColumn("siblings", F.concat("siblings", "higher")).drop("block", "higher", "digest", "n")
        above = joined.select("tree", F.col("pos").alias("block"), "top", F.col("siblings").alias("higher"))
    result = saved(joined)
    discard(*passes)
    return result


def manifest(leaves: DataFrame, *, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Place every row of ``leaves`` in the trees.

    ``leaf`` holds the rows' digests. In each group rows are ordered by ``key``, equal
    keys by digest; groups are ordered by ``group``, nulls first. Adds ``subroot``,
    ``root`` and ``siblings``, for each level from the leaf to the root the joined
    digests to the ``left`` and ``right``. Repeated rows are leaves of their own. A
    null group or key is a value like any other; an empty table has no root and
    returns no rows. Columns other than these keep their names.
    """
    # The row number only spreads equal rows, which are interchangeable.
    names = {c: f"in_{i}" for i, c in enumerate(leaves.columns)}
    rows = saved(leaves.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), F.monotonically_increasing_id().alias("row")))
    group, key, leaf = names[group], names[key], names[leaf]
    numbered = ordered_prefix(rows, [group, key, leaf, "row"], index_col="idx").drop("row")
    sizes = saved(numbered.groupBy(group).agg(F.min("idx").alias("start"), F.count(F.lit(1)).alias("n")))
    own = sizes.select(F.col(group).alias("of"), "start", "n")
    placed = numbered.join(own, F.col(group).eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("tree", F.col("start")).withColumn("pos", F.col("idx") - F.col("start")).withColumn("digest", F.col(leaf))
    inner = _trees(placed.drop("start", "idx"))

    tops = inner.where("pos = 0").select("tree", "top")
    ranked = saved(ordered_prefix(tops, ["tree"], index_col="pos").withColumnRenamed("tree", "of"))
    outer = _trees(ranked.withColumn("n", F.lit(ranked.count())).withColumn("tree", F.lit(0).cast("long")).withColumnRenamed("top", "digest"))
    upper = outer.select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("siblings").alias("higher"))
    discard(rows, sizes, ranked)
    return inner.join(upper, "tree").select(
        *(F.col(n).alias(c) for c, n in names.items()), F.col("top").alias("subroot"), "root", F.concat("siblings", "higher").alias("siblings")
    )


def proof_digest(siblings: Column) -> Column:
    """One digest of all siblings, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to. It equals the manifest's only for the leaf listed there."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def audit(docs: DataFrame, columns: Sequence[str], shown: Mapping[str, str], *, group: str, key: str) -> DataFrame:
    """Check rows as they are shown now against the manifest of what they were.

    The manifest covers ``columns``. ``shown`` names, for some of them, the column that
    holds the value shown. Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, the
    ``folded_root`` that the shown row leads to, and whether that is the root.
    """
    now = row_digest([F.col(shown.get(c, c)) for c in columns])
    same = [F.col(c).eqNullSafe(F.col(s)) for c, s in shown.items()]
    leaves = docs.select(group, key, row_digest([F.col(c) for c in columns]).alias("leaf"), F.when(~F.array_min(F.array(*same)), now).alias("changed"))
    placed = manifest(leaves, group=group, key=key)
    root = folded(F.coalesce("changed", "leaf"), F.col("siblings"))
    rows = placed.select(key, "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"), root.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
