"""Hard negatives for contrastive training, found by one-bit codes of rotated vectors.

Each vector is rotated several times and only the signs of its coordinates are
kept as its code, together with two numbers: how well the code is aligned with
the vector, and the length of what the code leaves out.  A popcount of the code
against the bits of an anchor then estimates their inner product, and by the
Cauchy-Schwarz inequality the true one can't be further away than the left-out
length allows.  Only vectors whose interval may matter are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.cells import first_k, in_blocks, in_parts, kth_highest, matrix, search_cells, whole_vectors

#: Random rotations whose signs make up a code, and bits kept of each rotated coordinate of an anchor.
ROTATIONS, BITS = 8, 6
#: Vectors and anchors compared at once.
BUCKET, SLICE = 2_048, 256
#: Room for rounding in intervals, which are floating-point numbers.
SLACK = 1e-6
LOWEST = np.iinfo(np.int64).min


@cache
def rotation(dims: int) -> np.ndarray:
    """Random rotations one below the other, scaled to keep lengths: (ROTATIONS * dims, dims)."""
    random = np.random.default_rng(dims)
    turns = [np.linalg.qr(random.standard_normal((dims, dims)))[0] for _ in range(ROTATIONS)]
    return np.concatenate(turns) / np.sqrt(ROTATIONS)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of each row as 64-bit words."""
    bits = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of vectors, the factor that aligns each code with its vector, and the length of the rest."""
    turn = rotation(vectors.shape[1])
    positive = vectors @ turn.T >= 0
    # The code as a vector: signs of one common size, turned back.
    back = np.where(positive, 1.0, -1.0) @ turn / np.sqrt(len(turn))
    factor = np.einsum("ij,ij->i", back, vectors) / np.einsum("ij,ij->i", back, back)
    return _packed(positive), factor, np.linalg.norm(vectors - factor[:, None] * back, axis=1)


class Anchors:
    """Rotated anchors as planes of bits, to be compared with codes by popcounts."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ rotation(vectors.shape[1]).T
        self.width = turned.shape[1]
        self.low = turned.min(axis=1, initial=0)
        self.step = np.maximum(turned.max(axis=1, initial=0) - self.low, 1e-300) / (2**BITS - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.total = levels.sum(axis=1)
        self.planes = [_packed((levels >> b & 1).astype(bool)) for b in range(BITS)]
        self.missed = np.linalg.norm(turned - (self.low[:, None] + self.step[:, None] * levels), axis=1)
        self.length = np.linalg.norm(vectors, axis=1)

    def intervals(self, some: slice, codes: np.ndarray, factor: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of each of ``some`` anchors with each encoded vector."""
        levels = np.zeros((len(self.low[some]), len(codes)), np.int64)
        for b, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                levels += np.bitwise_count(plane[some, word, None] & codes[None, :, word]).astype(np.int64) << b
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        low, step = self.low[some, None], self.step[some, None]
        signed = low * (2 * ones - self.width) + step * (2 * levels - self.total[some, None])
        estimate = factor * signed / np.sqrt(self.width)
        room = rest * self.length[some, None] + np.abs(factor) * self.missed[some, None]
        room += SLACK * (1 + np.abs(estimate) + room)
        return estimate - room, estimate + room


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, factors, rests = [b""] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows)
        dims = np.asarray(batch["dims"])
        for size in np.unique(dims[dims > 0]):
            rows = np.flatnonzero(dims == size)
            code, factors[rows], rests[rows] = encode(matrix(pa.chunked_array([batch["vector"].take(pa.array(rows))])).astype(np.float64))
            for row, words in zip(rows, code):
                codes[row] = words.tobytes()
        extra = [pa.array(codes, pa.binary()), pa.array(factors), pa.array(rests)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "code", "factor", "rest"])


class Coded:
    """The vectors of a cell with their codes, in order of label."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("label")
        self.ids, self.labels, self.rows = np.asarray(table["vec_id"]), np.asarray(table["label"]), matrix(table["vector"])
        self.codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(table), -1)
        self.factor, self.rest = np.asarray(table["factor"]), np.asarray(table["rest"])


def _find_positives(k: int):
    """The ``k`` highest products of each anchor (anchor_id, label, vector) with other vectors of its label in a cell."""

    def find(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        results = [[np.zeros(0, np.int64)] * 3]
        if len(anchors) and len(vectors):
            anchors = anchors.sort_by("label")
            coded, asked = Coded(vectors), Anchors(matrix(anchors["vector"]).astype(np.float64))
            ids, labels, wanted = np.asarray(anchors["anchor_id"]), np.asarray(anchors["label"]), matrix(anchors["vector"])
            for label in np.unique(labels):
                first, last = (np.searchsorted(labels, label, side) for side in ("left", "right"))
                start, stop = (np.searchsorted(coded.labels, label, side) for side in ("left", "right"))
                for lo in range(first, last, SLICE):
                    some = slice(lo, min(lo + SLICE, last))
                    need, best = np.full(some.stop - lo, float("-inf")), [np.zeros(0, np.int64)] * 3
                    for at in range(start, stop, BUCKET):
                        part = slice(at, min(at + BUCKET, stop))
                        low, high = asked.intervals(some, coded.codes[part], coded.factor[part], coded.rest[part])
                        # One more than k, as the anchor itself may be among them.
                        need = np.maximum(need, kth_highest(low, k + 1, float("-inf")))
                        i, j = np.nonzero(high >= need[:, None])
                        i, j = (values[ids[lo + i] != coded.ids[at + j]] for values in (i, j))
                        scores = np.einsum("ij,ij->i", wanted[lo + i], coded.rows[at + j])
                        best = [np.concatenate(pair) for pair in zip(best, (i, coded.ids[at + j], scores))]
                        kept = first_k(*best, k)
                        best = [values[kept] for values in best]
                        full = np.flatnonzero(np.bincount(best[0], minlength=len(need)) == k)
                        need[full] = np.maximum(need[full], best[2][np.searchsorted(best[0], full, "right") - 1])
                    results.append([ids[lo + best[0]], best[1], best[2]])
        columns = [np.concatenate(values) for values in zip(*results)]
        return pa.table([pa.array(values) for values in columns], names=["anchor_id", "positive_id", "positive_score"])

    return find


def _find_negatives(k: int, low_percent: int, high_percent: int):
    """For each anchor and positive (anchor_id, label, vector, positive_id, positive_score), the ``k`` best negatives of a cell."""

    def find(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        results = [[np.zeros(0, np.int64)] * 5]
        if len(pairs) and len(vectors):
            pairs = pairs.sort_by("anchor_id")
            names = ("anchor_id", "positive_id", "positive_score", "label")
            ids, positives, targets, labels = (np.asarray(pairs[name]) for name in names)
            wanted = matrix(pairs["vector"])
            _, first, anchor = np.unique(ids, return_index=True, return_inverse=True)
            coded, asked = Coded(vectors), Anchors(wanted[first].astype(np.float64))
            for lo in range(0, len(pairs), SLICE):
                some = slice(lo, lo + SLICE)
                own = slice(anchor[some][0], anchor[some][-1] + 1)
                least, most = targets[some] * (low_percent / 100), targets[some] * (high_percent / 100)
                # The range is checked with integers below; until then, rounding must not narrow it.
                room = SLACK * (1 + np.abs(targets[some]))
                need, best = least - room, [np.zeros(0, np.int64)] * 3
                for at in range(0, len(coded.ids), BUCKET):
                    part = slice(at, at + BUCKET)
                    low, high = asked.intervals(own, coded.codes[part], coded.factor[part], coded.rest[part])
                    low, high = low[anchor[some] - own.start], high[anchor[some] - own.start]
                    other = labels[some, None] != coded.labels[None, part]
                    sure = other & (low >= (least + room)[:, None]) & (high <= (most - room)[:, None])
                    need = np.maximum(need, kth_highest(np.where(sure, low, float("-inf")), k, float("-inf")))
                    i, j = np.nonzero(other & (high >= need[:, None]) & (low <= (most + room)[:, None]))
                    scores = np.einsum("ij,ij->i", wanted[lo + i], coded.rows[at + j])
                    target = targets[lo + i]
                    fits = (low_percent * target <= 100 * scores) & (100 * scores <= high_percent * target)
                    i, j, scores = i[fits], j[fits], scores[fits]
                    best = [np.concatenate(pair) for pair in zip(best, (i, coded.ids[at + j], scores))]
                    kept = first_k(*best, k)
                    best = [values[kept] for values in best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(need)) == k)
                    need[full] = np.maximum(need[full], best[2][np.searchsorted(best[0], full, "right") - 1])
                row = lo + best[0]
                results.append([ids[row], positives[row], best[1], targets[row], best[2]])
        columns = [np.concatenate(values) for values in zip(*results)]
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table([pa.array(values) for values in columns], names=names)

    return find


def _ranked(found: DataFrame, groups: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its best vectors of the same label.

    ``anchors`` and ``vectors`` need vec_id (unique), label and embedding.
    Components count as floor(scale * x), closeness is the inner product, which
    must fit 64 bits, and equal scores go by smaller vec_id.  Each anchor's
    positives are its ``positives`` closest other vectors of its label.  For
    each of them, the result has the ``negatives`` closest vectors of other
    labels whose score is ``low_percent`` to ``high_percent`` of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Vectors with a null label, id or component or a non-finite
    component take no part; vectors of different lengths are not compared.
    Equal rows count once.  Empty tables give no rows.
    """
    columns = ("vec_id", "label", "embedding")
    rows = whole_vectors(vectors.select(*columns).where("label is not null"), scale).withColumn("label", F.xxhash64("label"))
    rows = in_parts(rows, [F.col("dims"), F.col("label"), F.col("vec_id")], ["dims", "label", "vec_id"])
    codes = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields]
    rows = rows.mapInArrow(_add_codes, ", ".join([*codes, "code binary", "factor double", "rest double"])).checkpoint()

    asked = whole_vectors(anchors.select(*columns).where("label is not null"), scale).withColumn("label", F.xxhash64("label"))
    asked = in_blocks(asked.dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
    own_parts = rows.select("dims", "label", "part").distinct()
    best = search_cells(
        asked.join(own_parts, ["dims", "label"]), rows, _find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint"
    )
    best = _ranked(best, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").checkpoint()

    # One row per part of some ten thousand vectors: small enough to broadcast.
    parts = rows.select("dims", "part").distinct()
    found = search_cells(
        asked.join(best, "anchor_id").join(F.broadcast(parts), "dims"),
        rows,
        _find_negatives(negatives, low_percent, high_percent),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    found = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
