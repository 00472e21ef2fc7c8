"""Exact Jaccard join of word-shingle sets with PartEnum signatures.

Two sets of similar size and high Jaccard similarity differ in few elements.
The element domain is divided into more partitions than that, each again into
parts; then in some partition at most ``SPARE`` parts differ, and the two sets
agree on one of its enumerated subsets of parts. Each subset's content is a
signature, so every similar pair shares one.

With more partitions than needed a pair shares more signatures than one. Each set
then leaves out as many of its commonest ones: the rarest signature of a similar
pair stays with both. So a phrase found in many texts doesn't bring them together.

Sets that share a signature are compared exactly. Before that, their profiles
are: how many elements fall into each of many bins. The differences of two
profiles add up to no more than the sets' symmetric difference, so most pairs
are ruled out without reading the sets. Large groups are compared in blocks of
bounded size, which return only the pairs that may be similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import mix, shingle_set
from tessera.llm.storage import discard, saved
from tessera.operators.blocks import blocks
from tessera.session import default_parallelism, ship_package
from tessera.sources.tables import read_table

#: Parts of a partition, of which ``SPARE`` may differ.
PARTS, SPARE = 2, 1
#: Sizes of one band differ by this factor at most.
BAND = 1.5
#: Partitions beyond those needed, so that a set may leave out common signatures.
EXTRA = 5
#: Bins of a profile. Counts stop at 127, which keeps the bound.
BINS = 1024
#: Sets up to this size are compared in blocks by their elements, cut to 16 bits.
SMALL = 256
#: Sets of a signature are compared in blocks of this many.
BLOCK = 512
#: The first round compares a set with this many others of a block at first, then with
#: four times as many, and leaves out those that are connected with it by then.
FIRST_STEP = 16
#: Possible partners that a set is compared with exactly in one block, in the second
#: round; each further round takes ``GROWTH`` times as many, until none is left.
PARTNERS, GROWTH = 8, 8
#: Signatures are grouped in this many turns, so that only a part of them is on disk at once.
SIGNATURE_TURNS = 4
#: Blocks are compared in turns, each with about this many copies of every set.
COPIES_PER_TURN = 4
#: Candidate documents up to this many are looked up on every executor.
MAX_BROADCAST_IDS = 2_000_000


def size_bands(limit: int) -> list[int]:
    """Lower ends of the size bands up to a size."""
    ends = [1]
    while ends[-1] <= limit:
        ends.append(max(ends[-1] + 1, floor(ends[-1] * BAND)))
    return ends


_BANDS = np.array(size_bands(1 << 40))


def signatures_and_spare(shingles: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """PartEnum signatures of a set for its band and, where a similar larger set
    may lie in the next band, for that one; and how many of the commonest may still be
    left out for each band. Those without content, which all sets could share, count as
    the commonest and are left out here. Signatures of odd bands are odd numbers."""
    n = len(shingles)
    band = int(np.searchsorted(_BANDS, n, "right")) - 1
    mixed = mix(shingles)
    halves = (mixed & np.uint64(0xFFFFFFFF)).astype(np.float64), (mixed >> np.uint64(32)).astype(np.float64)
    out, spares = [], []
    for b in (band, band + 1):
        if b > band and floor(n / similarity + 1e-9) < _BANDS[b]:
            break
        largest = int(_BANDS[b + 1]) - 1
        differ = floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9)
        if not differ:
            continue  # only equal sets are similar
        partitions = ceil((differ + 1) / (SPARE + 1)) + EXTRA
        cell = ((shingles >> np.uint64(8)) % np.uint64(partitions * PARTS)).astype(np.int64)
        count = np.bincount(cell, minlength=partitions * PARTS)
        # Sums of both halves of the hashes are exact as floats.
        low, high = (np.bincount(cell, half, partitions * PARTS).astype(np.uint64) for half in halves)
        content = low + (high << np.uint64(32))
        count, content = count.reshape(-1, PARTS), content.reshape(-1, PARTS)
        # One signature for each part left out.
        left = count.sum(axis=1, keepdims=True) - count
        tag = np.arange(content.size, dtype=np.uint64).reshape(content.shape) + np.uint64(b << 40)
        found = mix(content.sum(axis=1, keepdims=True, dtype=np.uint64) - content + mix(tag)).ravel()
        # An element is in the content of PARTS - 1 signatures, so a similar pair shares all but these.
        spare = max(0, len(found) - differ * (PARTS - 1) - 1)
        hollow = np.flatnonzero(left.ravel() == 0)[:spare]
        out.append(np.delete(found, hollow) // np.uint64(2) * np.uint64(2) + np.uint64(b % 2))
        spares.append(spare - len(hollow))
    return (np.concatenate(out), min(spares)) if out else (np.zeros(0, np.uint64), 0)


def signatures(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Signatures of a set, common ones included."""
    return signatures_and_spare(shingles, similarity)[0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of the links ``a``, ``b``: every round
    each node takes its neighbours' smallest label, then its label's label."""
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    after = None
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("next"), "label")
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        lowest = F.least("next", "far")
        before, after = after, saved(lower.join(jump, "next").select("node", lowest.alias("label"), (lowest < F.col("label")).alias("moved")))
        if before is not None:
            discard(before)
        labels = after.select("node", "label")
        if after.where("moved").isEmpty():
            discard(edges)
            return labels


def _in_turns(turns: int, part: Callable[[int], DataFrame]) -> DataFrame:
    """The rows of all parts, each saved before the next one is shuffled."""
    return reduce(DataFrame.union, [saved(part(i)) for i in range(turns)])


def group_similar(docs: DataFrame, *, words: int, similarity: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets are linked by Jaccard similarity.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable by
    links) and ``text_hash``, one row for each input row. Texts without words have
    no shingles and no links. Equal sets are one node, so copies are never
    paired. A null key is a component's id only where all its keys are null.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text).isNull(), text).alias("text_hash"), F.col(text).alias("text"))

    described = saved(_describe(texts, kind, words, similarity))
    whole = Window.partitionBy("signature")
    lo, hi = F.min("node").over(whole).alias("lo"), F.max("node").over(whole).alias("hi")

    def shared_in(turn: int) -> DataFrame:
        mine = F.filter("signatures", lambda s: F.pmod(s, F.lit(SIGNATURE_TURNS)) == turn)
        return (
            described.select(F.explode(mine).alias("signature"), "node")
            .select("*", lo, hi, F.count("node").over(whole).alias("n"))
            .where("lo < hi")
            .select("signature", "node", "n")
            .distinct()
        )

    spare = described.where("signatures is not null").select("node", "spare").distinct()
    band = Window.partitionBy("node", F.pmod("signature", F.lit(2)))
    commonest = F.row_number().over(band.orderBy(F.desc("n"), "signature"))
    rare = _in_turns(SIGNATURE_TURNS, shared_in).join(spare, "node").withColumn("place", commonest).where("place > spare")
    shared = saved(rare.select("signature", "node", lo, hi).where("lo < hi").select("signature", "node", "lo"))
    nodes = saved(
        described.where("signatures is not null")
        .groupBy("node")
        .agg(F.first("n_shingles").alias("size"), F.first("profile").alias("profile"), F.first("small").alias("small"), F.min("text_hash").alias("text_hash"))
        .join(shared.select("node").distinct(), "node", "left_semi")
    )
    placed = saved(described.select("key", "text_hash", "node", "n_shingles"))
    discard(described)
    linked = _linked(texts, shared, nodes, words, round(similarity * 100))
    smallest = placed.where("node is not null").groupBy("node").agg(F.min("key").alias("first"))
    grouped = smallest.join(linked, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    ids = grouped.join(least, "label").select("node", "component_id")
    return placed.join(ids, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"), "text_hash"
    )


def _describe(texts: DataFrame, kind: str, words: int, similarity: float) -> DataFrame:
    """Each text's node and size; profile and signatures once for each node and task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            nodes, sizes, profiles, small, found, spares = [], [], [], [], [], []
            for value in batch.column("text"):
                shingles = shingle_set(value.as_py(), words)
                node = _set_id(shingles) if len(shingles) else None
                new = node not in seen
                seen.add(node)
                nodes.append(node)
                sizes.append(len(shingles))
                few = len(shingles) <= SMALL
                profiles.append(_profile(shingles).tobytes() if new and not few else None)
                small.append(np.sort(shingles.astype(np.uint16)).tobytes() if new and few else None)
                own, spare = signatures_and_spare(shingles, similarity) if new else (None, None)
                found.append(own.view(np.int64) if new else None)
                spares.append(spare)
            columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(profiles, pa.binary()), pa.array(small, pa.binary())]
            columns += [pa.array(found, pa.list_(pa.int64())), pa.array(spares, pa.int32())]
            names = ["key", "text_hash", "node", "n_shingles", "profile", "small", "signatures", "spare"]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text_hash"), *columns], names)

    return texts.mapInArrow(describe, f"key {kind}, text_hash long, node long, n_shingles long, profile binary, small binary, signatures array<long>, spare int")


def _shingles_of(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """Shingles of the given nodes, each from one text that has them."""
    if nodes.count() <= MAX_BROADCAST_IDS:
        nodes = F.broadcast(nodes)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, found = [], []
            for node, value in zip(batch.column("node").to_pylist(), batch.column("text")):
                if node not in seen:
                    seen.add(node)
                    ids.append(node)
                    found.append(shingle_set(value.as_py(), words).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    filled = texts.join(nodes, "text_hash").select("node", "text").mapInArrow(fill, "node long, shingles array<long>")
    return filled.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _may_link(sizes: np.ndarray, size: np.ndarray, profiles: np.ndarray, profile: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and profiles leave room for the similarity."""
    total = sizes + size
    most = total - 2 * -(-percent * total // (100 + percent))
    apart = (np.maximum(profiles, profile) - np.minimum(profiles, profile)).sum(axis=1, dtype=np.int64)
    return (np.abs(sizes - size) <= most) & (apart <= most)


def _profile(elements: np.ndarray) -> np.ndarray:
    """How many elements fall into each bin; cut elements fall into the same ones."""
    return np.minimum(np.bincount((elements % elements.dtype.type(BINS)).astype(np.int64), minlength=BINS), 127).astype(np.uint8)


def _profiles(profiles: pa.Array, small: pa.Array) -> np.ndarray:
    """Profiles of some sets, of which small ones are given by their cut elements."""
    out = np.empty((len(profiles), BINS), np.uint8)
    for i, (profile, elements) in enumerate(zip(profiles.to_pylist(), small.to_pylist())):
        out[i] = np.frombuffer(profile, np.uint8) if elements is None else _profile(np.frombuffer(elements, np.uint16))
    return out


def _common(sets: list[np.ndarray], one: np.ndarray) -> np.ndarray:
    """How many elements of each of some sets are in one sorted set."""
    every = np.concatenate(sets)
    same = one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every
    return np.bincount(np.repeat(np.arange(len(sets)), [len(x) for x in sets]), same, len(sets))


def _comparison(block: pa.Table, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that returns those of some rows of a block that may be similar to one row."""
    size = block.column("size").to_numpy()
    profile = _profiles(block.column("profile"), block.column("small"))
    small = [None if x is None else np.frombuffer(x, np.uint16) for x in block.column("small").to_pylist()]

    def hits(i: int, others: np.ndarray) -> np.ndarray:
        found = others[_may_link(size[others], size[i], profile[others], profile[i], percent)]
        if small[i] is None or not len(found):
            return found
        # Cut elements can only seem more alike, so no similar pair is lost.
        known = np.array([small[j] is not None for j in found])
        common = np.where(known, 0.0, np.inf)
        if known.any():
            common[known] = _common([small[j] for j in found[known]], small[i])
        return found[(100 + percent) * common >= percent * (size[found] + size[i])]

    return hits


def _rows(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a block with those it is compared with: the upper rows with the
    lower, or, where there are no upper ones, each row with those before it."""
    upper = block.column("upper").to_numpy()
    lower = np.flatnonzero(~upper)
    for i in np.flatnonzero(upper) if upper.any() else range(1, len(upper)):
        yield i, lower if upper[i] else lower[:i]


def _connecting(block: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Pairs of a block that may be similar, without those between sets that are
    connected by labels or by earlier pairs. None means that there are no such pairs."""
    node, hits = block.column("node").to_numpy(), _comparison(block, percent)
    group = block.column("label").to_numpy().copy()
    pairs = []
    for i, rest in _rows(block):
        step = FIRST_STEP
        while len(rest := rest[group[rest] != group[i]]):
            for j in hits(i, rest[:step]):
                if group[j] != group[i]:
                    pairs.append((node[j], node[i]))
                    group[group == group[j]] = group[i]
            rest, step = rest[step:], 4 * step
    return pairs


def _partners(block: pa.Table, percent: int, limit: int) -> tuple[list[tuple[int, int]], bool]:
    """Pairs of a block that may be similar and have different labels, up to
    ``limit`` for each set, and whether there are more."""
    node, label, hits = block.column("node").to_numpy(), block.column("label").to_numpy(), _comparison(block, percent)
    pairs, more = [], False
    for i, others in _rows(block):
        found = hits(i, others[label[others] != label[i]])
        more |= len(found) > limit
        pairs += [(node[j], node[i]) for j in found[:limit]]
    return pairs, more


def _similar(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the saved ``pairs`` whose sets are similar, by exact comparison."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = saved(_shingles_of(texts, saved(nodes.join(asked, "node", "left_semi").select("node", "text_hash")), words))
    one, two = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * common >= percent * (F.size("sa") + F.size("sb") - common)
    spread = pairs.repartition(2 * default_parallelism(texts.sparkSession))
    links = saved(spread.join(two, "b").join(one, "a").where(similar).select("a", "b"))
    discard(sets)
    return links


def _linked(texts: DataFrame, shared: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Label of every node that is linked with another: the smallest node of its group.

    First each set is compared with the first one of its signatures, which
    connects most groups of near copies. What is not connected then is compared
    in blocks. Only pairs across groups matter, so links found in one round
    spare comparisons in the next. The first round takes each possible pair as a
    link, so that a group of near copies needs few comparisons; the rounds after
    it find what such a pair hid that wasn't one.
    """
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("size").alias(f"n{c}"), F.col("profile").alias(f"p{c}"), F.col("small").alias(f"s{c}"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(c).to_numpy() for c in ("na", "nb"))
            fits = _may_link(*sizes, *(_profiles(batch.column(f"p{c}"), batch.column(f"s{c}")) for c in "ab"), percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    firsts = shared.where("lo < node").select(F.col("lo").alias("a"), F.col("node").alias("b")).distinct()
    pairs = saved(firsts.join(side("a"), "a").join(side("b"), "b").mapInArrow(near, "a long, b long"))
    links = _similar(texts, nodes, pairs, words, percent)
    labels = components(links)
    limit, rest, n_nodes = 0, None, nodes.count()
    while True:

        def compare(batches: Iterator[pa.RecordBatch], limit: int = limit) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                found, more = _partners(block, percent, limit) if limit else (_connecting(block, percent), True)
                if found:
                    a, b = np.array(found, np.int64).T
                    same = np.full(len(a), block.column("block")[0].as_py()), np.full(len(a), more)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, *same)], ["a", "b", "block", "more"])

        whole = Window.partitionBy("signature")
        # Signatures shared by the same sets are one group.
        members = F.xxhash64(F.bit_xor(F.xxhash64("node")).over(whole), F.count("node").over(whole))
        groups = (
            shared.join(labels, "node", "left")
            .select("signature", "node", F.coalesce("label", "node").alias("label"))
            .select("node", "label", members.alias("group"), F.min("label").over(whole).alias("lo"), F.max("label").over(whole).alias("hi"))
            .where("lo < hi")
            .select("group", "node", "label")
            .distinct()
        )
        group = Window.partitionBy("group")
        own, other = F.floor((F.col("place") - 1) / BLOCK), F.col("other")
        places = (
            groups.select("*", F.row_number().over(group.orderBy("node")).alias("place"), F.count("node").over(group).alias("n"))
            .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / BLOCK))).alias("other"))
            .select("node", "label", F.xxhash64("group", F.least(own, other), F.greatest(own, other)).alias("block"), (own > other).alias("upper"))
        )
        if rest is not None:
            places = places.join(rest, "block", "left_semi")
        places = saved(places)
        turns = max(1, ceil(places.count() / max(1, COPIES_PER_TURN * n_nodes)))

        def found_in(turn: int, places: DataFrame = places, turns: int = turns) -> DataFrame:
            mine = places.where(F.pmod("block", F.lit(turns)) == turn)
            sets = mine.join(nodes.select("node", "size", "profile", "small"), "node")
            return sets.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long, block long, more boolean")

        found = _in_turns(turns, found_in)
        discard(places)
        if found.isEmpty():
            return labels
        new = _similar(texts, nodes, saved(found.select("a", "b").distinct()), words, percent)
        if not new.isEmpty():
            links = saved(links.union(new))
            labels = components(links)
        # Blocks that returned all their possible pairs, or had none, are done.
        rest = found.where("more").select("block").distinct()
        if rest.isEmpty():
            return labels
        limit = limit * GROWTH or PARTNERS


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return group_similar(read_table(spark, data_dir, "documents"), words=4, similarity=0.85).drop("text_hash")
