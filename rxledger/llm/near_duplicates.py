"""Groups of near-duplicate documents by MinHash, with sequential Bayesian pruning and exact confirmation.

Documents with equal shingle sets are merged first.  Signatures are cut into
bands; documents that agree in a band meet in its bucket, where their
signatures are compared batch by batch, and a pair is dropped as soon as the
posterior probability that it is similar enough falls below ``MISS``.  Pairs
that survive are confirmed on their full shingle sets.

Most links are found by looking only at each document's likeliest partners.
Groups that look alike but are not linked yet then meet with their full sets in
cells of bounded size, where all remaining pairs are confirmed.  Cells return
which groups belong together, never lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.components import connected_components
from rxledger.llm.tables import thinned
from rxledger.llm.words import find_words, mix, run_hashes, text_chunks

#: 24 bands of 5 hashes: a pair of similarity 0.8 shares no band in 7 of 100,000 cases.
BANDS, ROWS = 24, 5
#: Hashes compared before the posterior is looked at again, and the posterior below which a pair is dropped.
BATCH, MISS = 24, 0.001
#: Documents of a bucket whose likeliest partners are sought among one another.
BLOCK = 256
#: Documents and shingles on each side of a cell, about.
MEMBERS, SHINGLES = 1_024, 1 << 19

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted hashes of the distinct ``size``-word runs of each text (of the whole text if shorter), by chunks of rows."""
    for row, chunk in text_chunks(texts):
        words = find_words(chunk, lower=True)
        codes, sets = words.hashes(), []
        at = np.arange(max(0, len(codes) - size + 1))
        runs = run_hashes(codes, at, at + size)
        for lo, hi in zip(words.first[:-1], words.first[1:]):
            if hi - lo >= size:
                sets.append(np.unique(runs[lo : hi - size + 1]))
            else:
                sets.append(run_hashes(codes, np.array([lo]), np.array([hi])) if hi > lo else np.zeros(0, np.uint64))
        yield row, sets


@cache
def fewest_matches(similarity: float, compared: int) -> int:
    """Fewest equal hashes of ``compared`` at which a similar pair is still likelier than MISS (uniform prior)."""
    n = compared + 1
    for matches in range(compared + 1):
        # P(J >= s) under Beta(matches + 1, compared - matches + 1) is a binomial tail.
        tail = sum(comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(matches + 1))
        if tail >= MISS:
            return matches
    return compared


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), size):
                counts = np.array([len(s) for s in sets])
                filled = counts > 0
                least = np.zeros((len(sets), BANDS * ROWS), np.uint32)
                digest = np.zeros(len(sets), np.uint64)
                if filled.any():
                    every = np.concatenate(sets)
                    first = (np.cumsum(counts) - counts)[filled]
                    digest[filled] = np.add.reduceat(mix(every), first)
                    short = (every >> np.uint64(32)).astype(np.uint32)
                    for i in range(BANDS * ROWS):
                        least[filled, i] = np.minimum.reduceat(short * _FACTORS[i] + _SHIFTS[i], first)
                ends = np.arange(BANDS) * ROWS
                flat = least.astype(np.uint64).ravel()
                starts = (np.arange(len(sets))[:, None] * BANDS * ROWS + ends).ravel()
                bands = mix(run_hashes(flat, starts, starts + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(sets)))
                low = (least >> np.uint32(8)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array(counts),
                        pa.array(digest.view(np.int64)),
                        pa.array([low[i].tobytes() for i in range(len(sets))], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.view(np.int64)),
                    ],
                    names=["doc_id", "n_shingles", "digest", "signature", "bands"],
                )

    return sign


def _pairs(left_at: np.ndarray, left: np.ndarray, right_at: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs between ``left`` and ``right`` members of each list, some million at a time.

    The members lie from ``left_at`` and ``right_at`` on.
    """
    sizes = left * right
    done = 0
    while done < len(sizes):
        stop = max(done + 1, int(np.searchsorted(np.cumsum(sizes[done:]), 1 << 20, "right")) + done)
        which = np.repeat(np.arange(done, stop), sizes[done:stop])
        nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes[done:stop]) - sizes[done:stop], sizes[done:stop])
        yield left_at[which] + nth // right[which], right_at[which] + nth % right[which]
        done = stop


def _alike(hashes: np.ndarray, i: np.ndarray, j: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs whose signatures leave it possible that they are similar, with their numbers of equal hashes."""
    same = np.zeros(len(i), np.int64)
    for done in range(0, BANDS * ROWS, BATCH):
        same += (hashes[i, done : done + BATCH] == hashes[j, done : done + BATCH]).sum(1)
        keep = same >= fewest_matches(similarity, min(done + BATCH, BANDS * ROWS))
        i, j, same = i[keep], j[keep], same[keep]
    return i, j, same


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _likeliest(similarity: float):
    """Each member's most similar partner and the most central one in its list, if they may be similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            members, sizes = batch.column(0).flatten(), np.diff(np.asarray(batch.column(0).offsets)).astype(np.int64)
            ids, hashes, at = np.asarray(members.field("id")), _signature_rows(members.field("signature")), np.cumsum(sizes) - sizes
            for i, j in _pairs(at, sizes, at, sizes):
                i, j, same = _alike(hashes, i[i < j], j[i < j], similarity)
                total = np.zeros(len(ids), np.int64)
                np.add.at(total, i, same)
                np.add.at(total, j, same)
                i, j, same = np.concatenate((i, j)), np.concatenate((j, i)), np.concatenate((same, same))
                keep = np.zeros(len(i), bool)
                for score in (same, total[j]):
                    best = np.lexsort((-score, i))
                    keep[best[np.diff(i[best], prepend=-1) != 0]] = True
                found = ids[i[keep]], ids[j[keep]], same[keep], total[j[keep]]
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in found], names=["id", "other", "same", "central"])

    return compare


def _candidates(members: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs (a, b) among members (bucket, id): each member with its most similar and its most central partner.

    Large buckets are cut into blocks, differently for every band, so that
    blocks of one band are joined by the others.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", blocks.alias("blocks"))
    lists = (
        members.join(sizes, "bucket")
        .join(signatures, "id")
        .groupBy("bucket", F.pmod(F.xxhash64("id", "bucket"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("id", "signature")).alias("members"))
    )
    found = lists.select("members").mapInArrow(_likeliest(similarity), "id bigint, other bigint, same bigint, central bigint")
    best = [F.max(F.struct(score, "other")).getField("other") for score in ("same", "central")]
    partners = found.groupBy("id").agg(F.array(*best).alias("partners")).select("id", F.explode("partners").alias("other"))
    return partners.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge groups, each named by its smallest node in ``root``, along links (i, j)."""
    while True:
        one, other = root[i], root[j]
        apart = one != other
        if not apart.any():
            return root
        i, j, one, other = i[apart], j[apart], one[apart], other[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]


class ShingleBits:
    """Shingle sets as bits, one for each shingle that several sets of a group share, so that sets meet by popcounts."""

    def __init__(self, sets: list[np.ndarray], group: np.ndarray):
        self.sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets) + mix(group[row].astype(np.uint64))
        _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, column = row[shared], column[shared]
        # Number the shared shingles of each group from 0.
        owner = np.full(len(count), -1)
        owner[column] = group[row]
        order = np.argsort(owner, kind="stable")
        number = np.empty(len(count), np.int64)
        number[order] = np.arange(len(count)) - np.searchsorted(owner[order], owner[order])
        widths = -(-np.bincount(owner[owner >= 0], minlength=int(group.max(initial=0)) + 1) // 64)
        self.width = widths[group]
        self.at = np.cumsum(self.width) - self.width
        self.bits = np.zeros(int(self.width.sum()), np.uint64)
        np.add.at(self.bits, self.at[row] + number[column] // 64, np.uint64(1) << (number[column] % 64).astype(np.uint64))

    def similar(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether the sets of each pair, of one group, have at least ``percent`` of their union in common."""
        both, done = np.zeros(len(i), np.int64), 0
        ends = np.cumsum(self.width[i])
        while done < len(i):
            stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + (1 << 20), "right")))
            width = self.width[i[done:stop]]
            pair = np.repeat(np.arange(stop - done), width)
            word = np.arange(len(pair)) - np.repeat(np.cumsum(width) - width, width)
            common = np.bitwise_count(self.bits[self.at[i[done:stop]][pair] + word] & self.bits[self.at[j[done:stop]][pair] + word])
            both[done:stop] = np.bincount(pair, common, stop - done).astype(np.int64)
            done = stop
        return (both > 0) & (100 * both >= percent * (self.sizes[i] + self.sizes[j] - both))


def _meet(similarity: float, exact: bool):
    """Which components of a cell belong together: by signatures alone, or confirmed on full shingle sets.

    By signatures, each document that has a possible partner gets a row; with
    ``exact``, each component that is linked with a smaller one does.
    """

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group", "ascending"), ("late", "ascending")])
        ids, group, late = (np.asarray(rows[name]) for name in ("id", "group", "late"))
        hashes = _signature_rows(rows["signature"])
        components, node = np.unique(np.asarray(rows["component"]), return_inverse=True)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        sizes = np.diff(np.append(first, len(ids)))
        right = np.add.reduceat(late.astype(np.int64), first)
        alone = right == 0  # both sides of the cell are the same block
        left, right_at = sizes - right, np.where(alone, first, first + sizes - right)
        if exact:
            sets = ShingleBits([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()], np.repeat(np.arange(len(first)), sizes))
        root, possible = np.arange(len(components)), np.zeros(len(ids), bool)
        for i, j in _pairs(first, left, right_at, np.where(alone, left, right)):
            apart = (root[node[i]] != root[node[j]]) if exact else (node[i] != node[j])
            i, j, same = _alike(hashes, i[apart], j[apart], similarity)
            if not exact:
                possible[i] = possible[j] = True
                root = _joined(root, node[i], node[j])
                continue
            # The likeliest first: what they join need not be compared any more.
            order, step = np.argsort(-same, kind="stable"), len(ids)
            i, j = i[order], j[order]
            while len(i):
                linked = sets.similar(i[:step], j[:step], round(100 * similarity))
                root = _joined(root, node[i[:step]][linked], node[j[:step]][linked])
                i, j, step = i[step:], j[step:], 2 * step
                apart = root[node[i]] != root[node[j]]
                i, j = i[apart], j[apart]
        if exact:
            nodes = np.flatnonzero(root < np.arange(len(root)))
            found = components[nodes], components[nodes], components[root[nodes]]
        else:
            found = ids[possible], components[node[possible]], components[root[node[possible]]]
        return pa.table([pa.array(values) for values in found], names=["id", "component", "root"])

    return meet


def _join_components(rows: DataFrame, similarity: float, exact: bool) -> DataFrame:
    """(id, component, root) where components of a group belong together, see ``_meet``.

    ``rows`` has group, id, component, signature, n_shingles (and shingles).
    Small groups share cells.  Large ones are cut into blocks that meet in
    pairs, but the largest component of a group never meets itself.
    """
    size = F.greatest(F.col("n") / MEMBERS, F.col("shingles") / SHINGLES)
    sizes = rows.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).withColumn("size", size)
    sizes = sizes.groupBy("group").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("n"))
    whole = F.col("size") <= 1
    groups = sizes.where("n > 1").select(
        "group",
        F.when(~whole, F.col("main.component")).alias("main"),
        F.when(~whole, F.ceil("main.size")).cast("int").alias("main_blocks"),
        F.when(~whole, F.ceil(F.col("size") - F.col("main.size"))).cast("int").alias("blocks"),
        F.when(whole, F.col("size")).alias("size"),
    ).checkpoint()
    shared = F.lit(int(groups.agg(F.sum("size")).first()[0] or 0) + 1)

    place, small, main = F.xxhash64("id", "group"), F.col("main").isNull(), F.col("component") == F.col("main")
    own = F.when(small, 0).when(main, F.col("blocks") + F.pmod(place, "main_blocks")).otherwise(F.pmod(place, "blocks")).cast("int")
    last = F.when(small, 0).when(main, F.col("blocks") - 1).otherwise(F.col("blocks") + F.col("main_blocks") - 1)
    dealt = rows.join(groups, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    pair = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(*rows.columns, (F.col("own") > F.col("other")).alias("late"), F.when(small, F.pmod(F.xxhash64("group"), shared)).otherwise(pair).alias("cell"))
    return dealt.groupBy("cell").applyInArrow(_meet(similarity, exact), "id bigint, component bigint, root bigint")


def _add_sets(size: int):
    """Batches of (text, ...) to the same columns with the text's shingle set instead."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(0), size):
                others = [column.slice(row, len(sets)) for column in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sets], pa.binary()), *others], names=["shingles", *batch.schema.names[1:]])

    return add


def _confirm(size: int, similarity: float):
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[s for _, sets in shingle_sets(batch.column(c), size) for s in sets] for c in (2, 3)]
            keep = []
            for one, two in zip(*sides):
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(bool(both) and 100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = thinned(texts, ids, "id")
    both = (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    )
    return both.mapInArrow(_confirm(size, similarity), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have a Jaccard similarity of at least ``similarity``.

    ``docs`` needs doc_id and text.  Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to) and kept
    (whether that is the document itself).  Words are compared with A-Z
    lower-cased; a text shorter than a shingle is one shingle; null and empty
    texts have none and link with nothing.  Rows that share a doc_id count as
    one document; a null id links with nothing and is kept.  An empty table
    gives no rows.

    A group of look-alikes that are not linked costs the square of its size in
    time, but not in rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = texts.mapInArrow(
        _signatures(shingle), "doc_id bigint, n_shingles bigint, digest bigint, signature binary, bands array<bigint>"
    ).checkpoint()
    named = signed.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"))
    classes = (
        named.join(first.withColumnRenamed("digest", "of").withColumnRenamed("n_shingles", "n"), F.expr("id = doc_id and of = digest and n = n_shingles"))
        .dropDuplicates(["id", "digest"])
        .select("id", "n_shingles", "signature", "bands")
    )
    signatures = classes.select("id", "n_shingles", "signature").checkpoint()
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    met = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = rows.join(met, "bucket").checkpoint()

    links = confirmed(_candidates(members, signatures, similarity).checkpoint(), texts, shingle, similarity).checkpoint()
    known = connected_components(links).toDF("id", "known").checkpoint()

    # Components that look alike by signatures form families, in which all pairs are confirmed.
    component = F.coalesce("known", "id").alias("component")
    mixed = members.join(known, "id", "left").select("id", F.col("bucket").alias("group"), component)
    several = mixed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("high > low").select("group")
    alike = _join_components(mixed.join(several, "group").join(signatures, "id"), similarity, exact=False).checkpoint()
    families = connected_components(alike.select(F.col("component").alias("a"), F.col("root").alias("b"))).toDF("component", "group")
    possible = alike.select("id", "component").distinct().join(families, "component").join(signatures, "id").checkpoint()
    full = thinned(texts, possible, "id").join(possible, "id").dropDuplicates(["id"]).select("text", *possible.columns)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in possible.schema.fields)
    full = full.mapInArrow(_add_sets(shingle), f"shingles binary, {columns}").checkpoint()
    more = _join_components(full, similarity, exact=True).select(F.col("component").alias("a"), F.col("root").alias("b"))
    components = connected_components(links.union(known.select("id", "known")).union(more)).checkpoint()

    roots = first.join(components.toDF("id", "component"), "id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("root")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(roots, ["digest", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of neighbouring words."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"), shingle=2)
