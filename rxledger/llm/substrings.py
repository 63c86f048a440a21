"""Removal of long passages that an earlier document already has.

Every run of ``window`` words is an edge of a De Bruijn graph.  Edges that
follow one another in a document and share their smallest ``ANCHOR``-word hash
form a path that never branches inside as long as all its occurrences are
equal, so whole paths are compared by one hash each.  Only where different
paths share an anchor (the graph branches there) are single edges compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import thinned
from rxledger.llm.words import IN_WORD, find_words, run_hashes, text_chunks

#: Words in a repeated passage, and words whose hashes choose the anchors.
WINDOW = 50
ANCHOR = 12


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _find_paths(window: int, anchor: int):
    """Batches of (doc_id, text) to one row per path: its anchor, its hash, its document, first window and number of windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, texts in text_chunks(batch.column(1)):
                words = find_words(texts)
                codes, text_of = words.hashes(), words.text_of_word()
                if len(codes) < window:
                    continue
                at = np.arange(len(codes) - anchor + 1)
                least = sliding_min(run_hashes(codes, at, at + anchor), window - anchor + 1)
                whole = text_of[: len(least)] == text_of[window - 1 :]
                breaks = np.flatnonzero((least[1:] != least[:-1]) | (text_of[1 : len(least)] != text_of[: len(least) - 1])) + 1
                start = np.concatenate(([0], breaks))
                end = np.concatenate((breaks, [len(least)]))
                # The last windows of a text reach into the next one: a path ends before them.
                fits = np.concatenate(([0], np.cumsum(whole)))
                end = start + fits[end] - fits[start]
                start, end = start[end > start], end[end > start]
                if len(start):
                    yield pa.RecordBatch.from_arrays(
                        [
                            _signed(least[start]),
                            _signed(run_hashes(codes, start, end + window - 1)),
                            ids.take(pa.array(text_of[start] + row)),
                            pa.array((start - words.first[text_of[start]]).astype(np.int32)),
                            pa.array((end - start).astype(np.int32)),
                        ],
                        names=["anchor", "path", "doc_id", "start", "size"],
                    )

    return find


def _find_windows(window: int):
    """Batches of (doc_id, text, spans) to the hash of every window in the spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for row, texts in text_chunks(batch.column(1)):
                words = find_words(texts)
                codes = words.hashes()
                starts, docs, firsts = [], [], []
                for i in range(len(texts)):
                    for span in spans[row + i]:
                        starts.append(np.arange(span["start"], span["start"] + span["size"]) + words.first[i])
                        docs.append(np.full(span["size"], ids[row + i], np.int64))
                        firsts.append(np.full(span["size"], words.first[i]))
                if starts:
                    start, first = np.concatenate(starts), np.concatenate(firsts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            _signed(run_hashes(codes, start, start + window)),
                            pa.array(np.concatenate(docs)),
                            pa.array((start - first).astype(np.int32)),
                        ],
                        names=["edge", "doc_id", "start"],
                    )

    return find


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, start, size): runs of windows that also occur in a document with a smaller doc_id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    found = texts.mapInArrow(
        _find_paths(window, anchor), "anchor bigint, path bigint, doc_id bigint, start int, size int"
    )
    paths = found.groupBy("anchor", "path").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_id"),
    ).checkpoint()

    # Where different paths share an anchor, their windows may still agree in part.
    branching = (
        paths.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("n > 1 and high > low")
        .select("anchor", F.lit(True).alias("branches"))
    )
    shared = (
        paths.join(branching, "anchor", "left")
        .where("last_id > doc_id or branches")
        .select("path", F.col("doc_id").alias("first_id"), F.coalesce("branches", F.lit(False)).alias("branches"))
    )
    occurrences = found.join(shared, "path").where("doc_id > first_id or branches").drop("anchor", "path").checkpoint()

    # Later documents lose a whole path; the first one to have it may share single windows with still earlier ones.
    whole = occurrences.where("doc_id > first_id").select("doc_id", "start", "size")
    spans = (
        occurrences.where("doc_id = first_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
        .checkpoint()
    )
    edges = (
        thinned(texts, spans, "doc_id")
        .join(spans, "doc_id")
        .select("doc_id", "text", "spans")
        .mapInArrow(_find_windows(window), "edge bigint, doc_id bigint, start int")
        .checkpoint()
    )
    first = edges.groupBy("edge").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    single = (
        edges.join(first.where("last_id > first_id"), "edge")
        .where("doc_id > first_id")
        .select("doc_id", "start", F.lit(1).alias("size"))
    )
    return whole.union(single)


def _cut(window: int):
    """Batches of (doc_id, text, spans, ...) to the text that remains of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2).to_pylist()
            for row, texts in text_chunks(batch.column(1)):
                words = find_words(texts)
                change = np.zeros(len(words.start) + 1, np.int64)
                for i in range(len(texts)):
                    if spans[row + i]:
                        start = np.array([(s["start"], s["size"]) for s in spans[row + i]]) + (words.first[i], 0)
                        np.add.at(change, start[:, 0], 1)
                        np.add.at(change, start[:, 0] + start[:, 1] + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.concatenate(([0], np.cumsum(gone)))[words.first]
                kept, digests = [], []
                for i, text in enumerate(texts.to_pylist()):
                    lo, hi = words.first[i], words.first[i + 1]
                    data = words.data[words.offsets[i] : words.offsets[i + 1]]
                    if removed[i + 1] > removed[i]:
                        # Drop removed words with the white space after them.
                        begins = words.start[lo:hi] - words.offsets[i]
                        drop = np.repeat(gone[lo:hi], np.diff(np.append(begins, len(data))))
                        data = np.concatenate((data[: begins[0]], data[begins[0] :][~drop]))
                        text = data.tobytes().decode()
                    kept.append(text)
                    digests.append(hashlib.sha256(_joined(data)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array(np.diff(words.first)),
                        pa.array(np.diff(removed)),
                        pa.array(digests),
                        pa.array(kept, pa.string()),
                        *(column.slice(row, len(texts)) for column in batch.columns[3:]),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", *batch.schema.names[3:]],
                )

    return cut


def _joined(data: np.ndarray) -> bytes:
    """The words of a text joined by single spaces."""
    inside = IN_WORD[data]
    first_gap = np.ones(len(data), bool)
    first_gap[1:] = inside[:-1]
    data = np.where(inside, data, np.uint8(0x20))[inside | first_gap]
    return data.tobytes().strip(b" ")


def remove_repeats(docs: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut from every document the words covered by ``window``-word passages that an earlier document has too.

    ``docs`` needs doc_id and text; the result has one row per document with
    doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by single
    spaces) and kept_text (the text without the removed words and the white
    space after each), and the columns named in ``carry``.  "Earlier" means a smaller doc_id; repeats within one
    document, or between rows of one doc_id, stay.  Null texts have no words,
    and rows without an id are kept whole.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *carry)
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans")).checkpoint()
    cut = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
    cut = ", ".join([cut, *(f"{name} {docs.schema[name].dataType.simpleString()}" for name in carry)])
    # Texts that surely have no such passage are not shuffled to meet the spans.
    touched = thinned(texts, spans, "doc_id").join(spans, "doc_id", "left").select("doc_id", "text", "spans", *carry)
    others = thinned(texts, spans, "doc_id", "left_anti")
    others = others.select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"), *carry)
    return touched.mapInArrow(_cut(window), cut).union(others.mapInArrow(_cut(window), cut))


def passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document repeats 50-word passages of earlier documents, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{source}/documents.parquet")).drop("kept_text")
