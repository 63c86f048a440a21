"""Exact search for the largest inner products, by buckets of vectors of similar length.

The longest vectors are searched first, since they give the highest products:
they tell each query how high a product must be to count, and shorter vectors
whose length can't reach that are never fetched.  Within a part of the vectors,
buckets go from long to short.  A query's needed product over its own length
and the bucket's longest gives the cosine that a vector of the bucket must
have.  If that is high, only vectors that come close to the query in its
largest coordinates can have it; if not, vectors are cut off by length.  What
is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm.cells import first_k, in_blocks, in_parts, kth_highest, matrix, products, search_cells, whole_vectors

#: Vectors of a bucket, and queries compared with it at once.
BUCKET, SLICE = 2_048, 256
#: Cosine from which a bucket is pruned by coordinates, and the coordinates looked at.
SHARP, FOCUS = 0.9, 4
#: Room for rounding in bounds that are floating-point numbers.
SLACK = 1e-9
LOWEST = np.iinfo(np.int64).min

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _near_in_coordinates(queries: np.ndarray, bucket: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors that may reach the cosine wanted by their query, judged by its largest coordinates.

    Seen as cosines of angles to an axis, the same coordinate of two vectors
    can't lie further apart than the angle between the vectors.
    """
    near = np.ones((len(queries), len(bucket)), bool)
    for f in np.argsort(-np.abs(queries), axis=1)[:, :FOCUS].T:
        own = queries[np.arange(len(queries)), f]
        reach = np.sqrt(np.maximum(0, (1 - own**2) * (1 - cosines**2))) + SLACK
        low = np.where(own < -cosines, -1, own * cosines - reach)
        high = np.where(own > cosines, 1, own * cosines + reach)
        near &= (bucket[:, f].T >= low[:, None] - SLACK) & (bucket[:, f].T <= high[:, None] + SLACK)
    return np.nonzero(near)


def _search(k: int):
    """The ``k`` highest products of each query (query_id, vector, least) with the vectors (vec_id, vector) of a cell."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        wanted, rows = matrix(queries["vector"]), matrix(vectors["vector"])
        query_ids, ids = np.asarray(queries["query_id"]), np.asarray(vectors["vec_id"])
        least = np.asarray(queries["least"].fill_null(LOWEST))
        lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        rows, ids, lengths = rows[order], ids[order], lengths[order]
        own_lengths = np.linalg.norm(wanted.astype(np.float64), axis=1)
        results = []
        for lo in range(0, len(wanted), SLICE):
            part, part_ids, own = wanted[lo : lo + SLICE], query_ids[lo : lo + SLICE], own_lengths[lo : lo + SLICE]
            need = least[lo : lo + SLICE].copy()
            units = part / np.maximum(own, 1)[:, None]
            best = [np.zeros(0, np.int64)] * 3
            for at in range(0, len(rows), BUCKET):
                bucket, longest = rows[at : at + BUCKET], lengths[at]
                most = own * longest * (1 + SLACK) + SLACK
                going = np.flatnonzero(most >= need)
                if not len(going):
                    break
                cosines = np.minimum(need[going] / np.maximum(most[going], SLACK), 1.0)
                sharp = cosines >= SHARP
                found = []
                if sharp.any():
                    some = going[sharp]
                    directions = bucket / np.maximum(lengths[at : at + BUCKET], 1)[:, None]
                    i, j = _near_in_coordinates(units[some], directions, cosines[sharp])
                    found.append((some[i], j, np.einsum("ij,ij->i", part[some[i]], bucket[j])))
                if not sharp.all():
                    some = going[~sharp]
                    shortest = np.maximum(need[some], 0) / np.maximum(own[some], SLACK) * (1 - SLACK) - SLACK
                    reached = int(np.searchsorted(-lengths[at : at + BUCKET], -shortest.min(), "right"))
                    scores = products(part[some], bucket[:reached])
                    # One more than k, as the query itself may be among them.
                    bound = np.maximum(need[some], kth_highest(scores, k + 1, LOWEST))
                    i, j = np.nonzero(scores >= bound[:, None])
                    found.append((some[i], j, scores[i, j]))
                for i, j, scores in found:
                    counts = (scores >= need[i]) & (part_ids[i] != ids[at + j])
                    new = (i[counts], ids[at + j[counts]], scores[counts])
                    best = [np.concatenate(pair) for pair in zip(best, new)]
                kept = first_k(*best, k)
                best = [values[kept] for values in best]
                # Rows are in order of query and rank, so a full list ends with its k-th score.
                full = np.flatnonzero(np.bincount(best[0], minlength=len(part)) == k)
                need[full] = np.maximum(need[full], best[2][np.searchsorted(best[0], full, "right") - 1])
            results.append((part_ids[best[0]], best[1], best[2]))
        columns = [np.concatenate(values) for values in zip(*results)] if results else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(values) for values in columns], names=["query_id", "vec_id", "score"])

    return search


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query, exactly.

    ``queries`` and ``vectors`` need vec_id (unique) and embedding.  Components
    count as floor(scale * x), and products must fit 64 bits.  Returns
    query_id, rank (from 1), vec_id and score; equal scores go by smaller
    vec_id, and a query never finds its own vec_id.  A query gets fewer rows if
    there are fewer vectors.  Null vectors, those with a null or non-finite
    component and rows without an id take no part; vectors of another length
    than the query's are not compared with it.  Equal rows count once.  Empty
    tables give no rows.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    reach = length * F.col("longest") * (1 + SLACK) + SLACK
    rows = whole_vectors(vectors.select("vec_id", "embedding"), scale).withColumn("length", length)
    rows = in_parts(rows, [F.col("dims"), F.col("length").desc(), F.col("vec_id")], ["dims", "length", "vec_id"])
    parts = rows.groupBy("dims", "part").agg(F.max("length").alias("longest"))
    first = parts.groupBy("dims").agg(F.min("part").alias("part"))

    asked = whole_vectors(queries.select("vec_id", "embedding"), scale).dropDuplicates(["vec_id"])
    asked = in_blocks(asked.withColumnRenamed("vec_id", "query_id"), "query_id")
    opening = asked.join(F.broadcast(first), "dims").withColumn("least", F.lit(None).cast("bigint"))
    best = search_cells(opening, rows, _search(k), FOUND).checkpoint()

    # What the longest vectors gave is the least that others must reach.
    reached = best.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    later = parts.join(first.withColumnRenamed("part", "first"), "dims").where("part > first").select("dims", "part", "longest")
    # One row per part of some ten thousand vectors: small enough to broadcast.
    going = (
        asked.join(reached, "query_id", "left")
        .join(F.broadcast(later), "dims")
        .where(F.col("least").isNull() | (reach >= F.col("least")))
        .drop("longest")
    )
    best = best.union(search_cells(going, rows, _search(k), FOUND))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return top_products(vectors.where("vec_id % 50 = 0"), vectors)
