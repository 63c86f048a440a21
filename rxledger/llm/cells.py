"""Searches of many query vectors among all vectors, dealt out in cells.

A cell is a block of queries and a part of the vectors, both of bounded size,
so any number of tasks can share a search.  Components are scaled and rounded
down to integers, which makes every inner product exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries and vectors of a cell, about.
QUERIES, VECTORS = 16_384, 65_536
CELL = ["dims", "part", "block"]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with ``vector``, the components of ``embedding`` as floor(scale * x), and ``dims``, their number.

    Rows without an id, null vectors and those with a null or non-finite
    component are left out.
    """
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.where(F.col("vec_id").isNotNull() & usable)
        .withColumn("vector", F.transform(components, lambda x: F.floor(x * scale)))
        .withColumn("dims", F.size("vector"))
        .drop("embedding")
    )


def in_parts(vectors: DataFrame, order: list[Column], keys: list[str]) -> DataFrame:
    """Cut the vectors, range-sorted by ``order``, into parts of about VECTORS rows; equal rows (by ``keys``) become one."""
    spark = vectors.sparkSession
    rows, tasks = vectors.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(-(-rows // VECTORS), min(tasks, -(-rows // 4_096)), 1)
    ranged = vectors.repartitionByRange(parts, *order).dropDuplicates(keys)
    return ranged.withColumn("part", F.spark_partition_id()).checkpoint()


def in_blocks(queries: DataFrame, key: str) -> DataFrame:
    """Deal queries into blocks of about QUERIES rows."""
    blocks = max(-(-queries.count() // QUERIES), 1)
    return queries.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))


def search_cells(
    queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``search`` to the queries and the vectors of every cell that ``queries`` (dims, part, block) name."""
    wanted = queries.select(*CELL).distinct()
    placed = vectors.join(wanted, ["dims", "part"])
    placed = placed.toDF(*placed.columns)
    return queries.groupBy(*CELL).cogroup(placed.groupBy(*CELL)).applyInArrow(search, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, one a row."""
    flat = np.asarray(column.combine_chunks().flatten())
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, exact up to 64 bits."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    if largest < 1 << 53:
        return (one.astype(np.float64) @ other.T.astype(np.float64)).astype(np.int64)
    return one @ other.T


def first_k(groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties to smaller ids, in order."""
    order = np.lexsort((ids, -scores, groups))
    ranked = groups[order]
    return order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < k]


def kth_highest(scores: np.ndarray, k: int, none: float) -> np.ndarray:
    """The ``k``-th highest value of each row, or ``none`` in rows with fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), none, scores.dtype)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
