"""Lempel-Ziv phrase fingerprints: texts that would compress well together look alike.

A text is parsed left to right into phrases, each the shortest run of bytes not
yet in the text's own dictionary.  The fingerprint keeps the smallest hashes of
the phrase set, and the share of common hashes among the smallest of two
fingerprints estimates how much of their dictionaries two texts share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.words import mix

#: Hashes kept of each text; the likeness of two texts is exact to about 1 / sqrt(KEPT).
KEPT = 128


def phrase_hashes(data: bytes) -> np.ndarray:
    """Hashes of the distinct phrases of a text; a phrase left unfinished at its end is in the set already."""
    phrases: dict[int, int] = {}
    known = phrases.get
    node = 0
    for byte in data:
        step = node + byte
        node = known(step, 0)
        if not node:
            # The phrase's own number: its bits above the lowest eight name it in later steps.
            phrases[step] = ((step + 1) * 0x9E3779B97F4A7C15 >> 9 & 0x1FFFFFFFFFFFFF | 1) << 8
    return mix(np.fromiter(phrases.values(), np.uint64, len(phrases)))


def signature(text: str, kept: int = KEPT) -> np.ndarray:
    """The smallest phrase hashes in order, as 32-bit numbers; empty for an empty text."""
    hashes = (phrase_hashes(text.encode()) >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > 2 * kept:
        hashes = np.partition(hashes, 2 * kept)[: 2 * kept]
    return np.unique(hashes)[:kept]


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of phrases that two texts have in common, 0 to 1; two empty texts are alike."""
    smallest = np.union1d(a, b)[:kept]
    if not len(smallest):
        return 1.0
    return float(np.isin(smallest, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def with_next_text(docs: DataFrame) -> DataFrame:
    """(part, borrowed, doc_id, text): documents in parts by descending doc_id, each followed by the next part's first.

    Within a part, rows sorted by borrowed, descending doc_id and text follow
    one another as in the whole table, and the borrowed row that closes the
    part is the document after its last one; the last part borrows the very
    first.  Every text is shuffled once.  Null ids come last, null texts are empty.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []
    bounds = F.array(*(F.lit(b).cast("long") for b in sorted(set(bounds))))
    above = F.size(F.filter(bounds, lambda bound: bound > F.coalesce("doc_id", F.lit(-(1 << 63)))))
    docs = docs.withColumn("part", above)
    # One row per part: its first id, to be lent to the part before.
    firsts = docs.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    lent = [(row.doc_id, firsts[i - 1].part) for i, row in enumerate(firsts)]
    lent = spark.createDataFrame(lent, "first_id bigint, part int")
    borrowed = (
        docs.drop("part")
        .join(F.broadcast(lent), F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("part", F.lit(True).alias("borrowed"), "doc_id", "text")
    )
    return docs.select("part", F.lit(False).alias("borrowed"), "doc_id", "text").union(borrowed).repartition(parts, "part")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None  # (part, doc_id, text, signature) whose next document has not been seen
    for batch in batches:
        out = []
        for part, borrowed, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            if borrowed and last is None:
                continue  # more documents with the borrowed id
            own = signature(text)
            if last is not None:
                _, last_id, last_text, last_own = last
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                changed = signature(edited)
                out.append(
                    (
                        last_id,
                        len(last_text),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        base64.b64encode(last_own.tobytes()).decode(),
                        base64.b64encode(changed.tobytes()).decode(),
                        likeness(last_own, changed),
                        likeness(last_own, own),
                    )
                )
            last = None if borrowed else (part, doc_id, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names=COMPARED_NAMES)


COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
COMPARED_NAMES = [field.split()[0] for field in COMPARED.split(", ")]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and the text made of its first half and the next document's beginning.

    ``docs`` needs doc_id and text; other columns are ignored.  The next
    document is the one before it by doc_id (the first follows the last), so a
    single document is its own next one.  A null text counts as empty, equal
    texts have equal fingerprints, and the fingerprint of an empty text is an
    empty string.  Documents of equal id follow one another by text.  An empty
    table gives no rows.
    """
    rows = with_next_text(docs).sortWithinPartitions("part", "borrowed", F.desc("doc_id"), "text")
    return rows.mapInArrow(_compare, COMPARED)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprint_documents(spark.read.parquet(f"{source}/documents.parquet"))
