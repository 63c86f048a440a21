"""Near-duplicate vectors by a forest of random projection trees.

Every tree splits vectors again and again by a random direction until few are
left together.  Vectors near a split go to both sides, so close ones rarely
part, and what one tree parts another keeps together.  Splits are fitted on a
bounded sample; every vector is sent through every tree.

Leaves only tell which vectors belong to one group, as splits also cut through
large groups.  Links are then counted by comparing all vectors of each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.components import connected_components

#: Trees, wanted vectors of a group in a leaf, and share of a node on each side of its split that goes to both sides.
TREES, LEAF, SPILL = 10, 300, 0.06
#: Vectors on which splits are fitted, at most, and the leaf size above which a leaf is split again.
SAMPLE, LARGE = 16_384, 2_048
#: Groups above BLOCK vectors are compared in up to GRID blocks, so that several tasks share them, or in more with at most MOST vectors each.
BLOCK, GRID, MOST = 256, 16, 16_384


class Tree:
    """Random directions and split bounds of one tree, fitted level by level on a sample."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((2**depth, sample.shape[1]))
        self.low, self.high = np.zeros(2**depth), np.zeros(2**depth)
        self.depth = depth
        rows, nodes = np.arange(len(sample)), np.ones(len(sample), np.int64)
        for _ in range(depth):
            places = self._places(sample, rows, nodes)
            for node in np.unique(nodes):
                bounds = np.quantile(places[nodes == node], [0.5 - SPILL, 0.5 + SPILL])
                self.low[node], self.high[node] = bounds
            rows, nodes = self._split(rows, nodes, places)

    def _places(self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", vectors[rows], self.directions[nodes])

    def _split(self, rows: np.ndarray, nodes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = places <= self.high[nodes], places > self.low[nodes]
        right |= ~left
        return np.concatenate((rows[left], rows[right])), np.concatenate((2 * nodes[left], 2 * nodes[right] + 1))

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each vector reaches."""
        rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            rows, nodes = self._split(rows, nodes, self._places(vectors, rows, nodes))
        return rows, nodes


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _send_down(forest: list[Tree]):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, tree in enumerate(forest):
                own = batch.filter(pc.equal(pc.fill_null(batch["tree"], number), number))
                for at in range(0, own.num_rows, 2_000):
                    part = own.slice(at, 2_000)
                    rows, leaves = tree.leaves(_matrix(part["vector"]))
                    part = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaves), pa.array(np.full(len(rows), number)), part["node"], part["vec_id"], part["vector"]],
                        names=["leaf", "tree", "node", "vec_id", "vector"],
                    )

    return send


def _join_leaf(threshold: float):
    def join(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("vec_id")
        vectors, ids = np.stack(leaf["vector"].to_numpy()), leaf["vec_id"].to_numpy()
        root = np.arange(len(ids))
        for at in range(0, len(ids), 1024):
            close = vectors[at : at + 1024] @ vectors.T >= threshold
            np.fill_diagonal(close[:, at:], True)
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                roots = np.unique(root[close[i]])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        joined = root < np.arange(len(ids))
        return pd.DataFrame({"a": ids[root[joined]], "b": ids[joined]})

    return join


def similar_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, that join unit vectors (node, vec_id, vector) of one node whose products reach ``threshold``.

    They lead from each vector to all that its links lead to, but are fewer
    than the links: at most one per vector and leaf.  Nodes are groups to be
    compared within; all their vectors have one length.  Leaves that stay large
    are split further, by directions of their tree's own, until they no longer
    shrink.
    """
    growing, leaves, most, turn = vectors.withColumn("tree", F.lit(None).cast("bigint")), None, None, 0
    while True:
        largest, total = growing.groupBy("node").agg(F.count("*").alias("n")).agg(F.max("n"), F.sum("n")).first()
        if not largest or (most and largest > 0.8 * most):
            leaves = growing if leaves is None else leaves.unionByName(growing)
            break
        most = largest
        # A uniform sample: the rows with the smallest hashes, about SAMPLE of them.
        place = F.pmod(F.xxhash64("node", "vec_id", F.lit(turn)), F.lit(1 << 30))
        share = place < int((1 << 30) * min(1.0, 0.9 * SAMPLE / total))
        sample = np.array([row.vector for row in growing.where(share).select("vector").limit(SAMPLE).collect()])
        depth = min(ceil(log(max(1.0, largest / LEAF)) / -log(0.5 + SPILL)), int(log(max(32, len(sample)) / 32, 2)))
        forest = [Tree(sample, depth, 1000 * turn + i) for i in range(TREES)] if len(sample) else []
        if not forest:
            return growing.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).where("false")
        sent = growing.select("tree", "node", "vec_id", "vector").mapInArrow(
            _send_down(forest), "leaf bigint, tree bigint, node bigint, vec_id bigint, vector array<double>"
        )
        sent = sent.select(F.xxhash64("node", "tree", "leaf").alias("node"), "vec_id", "vector", "tree").checkpoint()
        large = sent.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > LARGE).select("node")
        small = sent.join(large, "node", "left_anti")
        leaves = small if leaves is None else leaves.unionByName(small)
        growing = sent.join(large, "node", "left_semi").checkpoint()
        turn += 1
        if growing.isEmpty():
            break
    leaves = leaves.select("node", "vec_id", "vector")
    return leaves.groupBy("node").applyInPandas(_join_leaf(threshold), "a bigint, b bigint").distinct()


def _count_links(threshold: float):
    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        late = rows["late"].to_numpy()
        left, right = rows[~late], rows[~late] if first == second else rows[late]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "others": []}, dtype="int64")
        vectors, others = np.stack(left["vector"].to_numpy()), np.stack(right["vector"].to_numpy())
        members, other_members = left["members"].to_numpy(), right["members"].to_numpy()
        found, other_found = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
        for at in range(0, len(left), 1024):
            close = vectors[at : at + 1024] @ others.T >= threshold
            if first == second:
                np.fill_diagonal(close[:, at:], False)
            else:
                other_found += members[at : at + 1024] @ close
            found[at : at + 1024] = close @ other_members
        counts = pd.DataFrame({"id": left["vec_id"], "others": found})
        return counts if first == second else pd.concat([counts, pd.DataFrame({"id": right["vec_id"], "others": other_found})])

    return count


def linked_members(grouped: DataFrame, threshold: float) -> DataFrame:
    """(id, others): for each unit vector (component, vec_id, members, vector), the members of those linked with it.

    Compares all vectors of each component, which must have one length.  A
    large component is dealt into blocks and each pair of blocks is a task's
    work; counts are added up there, so no link is listed.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = F.greatest(F.least(F.ceil(F.col("n") / BLOCK), F.lit(GRID)), F.ceil(F.col("n") / MOST))
    dealt = grouped.join(F.broadcast(sizes.select("component", blocks.cast("int").alias("blocks"))), "component", "left")
    dealt = dealt.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "component",
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).alias("late"),
        *("vec_id", "members", "vector"),
    )
    counted = dealt.groupBy("component", "first", "second").applyInPandas(_count_links(threshold), "id bigint, others bigint")
    return counted.groupBy("id").agg(F.sum("others").alias("others"))


def _similar_by_length(single: DataFrame, threshold: float) -> DataFrame:
    """Pairs that join similar vectors of each label; vectors of each length, few in practice, are compared apart."""
    single = single.select(F.xxhash64("label").alias("node"), "vec_id", "vector", F.size("vector").alias("length"))
    found = single.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).where("false")
    for (length,) in single.select("length").distinct().collect():
        found = found.union(similar_vectors(single.where(F.col("length") == length).drop("length"), threshold))
    return found


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold`` and group them.

    ``vectors`` needs vec_id, embedding and label.  Returns one row per vector:
    vec_id, n_links (vectors linked with it directly), component_id (the
    smallest vec_id that links lead to) and kept (whether that is itself).
    Vectors without a label, null or zero vectors and those with null or
    non-finite components link with nothing; vectors of different lengths
    don't link.  Equal vectors of a label are one vector with several members,
    so their links are counted, not listed.  An empty table gives no rows.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = rows.where("label is not null and vector is not null and vec_id is not null").withColumn("norm", norm)
    usable = usable.where("norm > 0 and norm < double('infinity')")
    usable = usable.select("vec_id", "label", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    usable = usable.withColumn("code", F.xxhash64("label", F.to_json("vector"))).checkpoint()
    classes = usable.groupBy("code").agg(F.min("vec_id").alias("id"), F.count("*").alias("members"))
    classes = classes.checkpoint()
    single = usable.join(classes, [usable.code == classes.code, usable.vec_id == classes.id]).dropDuplicates(["vec_id"])
    pairs = _similar_by_length(single, threshold).checkpoint()

    components = connected_components(pairs).toDF("id", "component").checkpoint()
    grouped = single.join(components, single.vec_id == components.id).select("component", "vec_id", "members", "vector")
    linked = linked_members(grouped, threshold)
    classes = classes.join(linked, "id", "left").join(components, "id", "left")
    found = usable.select("vec_id", "code").join(classes, "code")
    found = found.groupBy(F.col("vec_id").alias("linked_id")).agg(
        F.max(F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("n"), F.min(F.coalesce("component", "id")).alias("root")
    )
    return (
        vectors.select("vec_id")
        .join(found, F.col("vec_id") == F.col("linked_id"), "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels, at a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
