"""Language identification in two steps: the language family first, then the language within it.

Texts are vectors of hashed letter trigrams.  Linear support vector machines
separate each two families, and each two languages of a family; the family with
most votes is chosen, then the language with most votes in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import outside_fold
from rxledger.llm.words import LOWER, text_bytes, text_chunks

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
#: Texts whose vectors are built at once.
ROWS = 512
#: Hash buckets of the trigrams, and labelled texts per language on which the machines are trained, about.
BUCKETS, SAMPLE = 2048, 3000
UNKNOWN = "und"


def trigram_vectors(texts: pa.Array) -> np.ndarray:
    """A row of unit length for each text: square roots of its counts of hashed byte trigrams, A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    data, sizes = LOWER[data].astype(np.uint32), np.diff(offsets)
    # White space and ASCII signs and digits are alike: they only mark where words begin and end.
    data[(data < 128) & ((data < 97) | (data > 122))] = 32
    text_of = np.repeat(np.arange(len(texts)), sizes)
    code = data.copy()
    code[1:] |= data[:-1] << 8
    code[2:] |= data[:-2] << 16
    for reach in (1, 2):  # at a text's beginning, nothing of the text before
        heads = offsets[:-1][sizes >= reach] + reach - 1
        code[heads] = (code[heads] & ((1 << 8 * reach) - 1)) | (0x202020 << 8 * reach & 0xFFFFFF)
    cells = text_of * BUCKETS + (code * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64)
    vectors = np.sqrt(np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-9))


def _vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_chunks(batch.column(1), rows=ROWS):
            flat = trigram_vectors(texts).ravel()
            lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BUCKETS, flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), lists], names=["lang", "vector"])


class LanguageModel:
    """Families of the known languages and a separating plane for each two families and each two relatives."""

    def __init__(self, labelled: DataFrame, sample: int = SAMPLE):
        """Train on ``labelled`` (lang, text, pick): of each language about ``sample`` texts with the smallest hashes ``pick``."""
        counts = dict(labelled.groupBy("lang").count().collect())
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        self.families: dict[str, list[str]] = {}
        for lang in sorted(counts):
            self.families.setdefault(family_of.get(lang, lang), []).append(lang)
        self.planes: dict[tuple[str, str], np.ndarray] = {}
        if len(counts) < 2:
            return
        share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
        few = labelled.where(F.pmod(F.col("pick"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        vectors = few.select("lang", "text").mapInArrow(_vectorize, "lang string, vector array<float>")
        vectors = vectors.select("lang", array_to_vector("vector").alias("features")).persist()
        for one, two in combinations(self.families, 2):
            self._separate(vectors, (one, two), self.families[one], self.families[two])
        for members in self.families.values():
            for one, two in combinations(members, 2):
                self._separate(vectors, (one, two), [one], [two])
        vectors.unpersist()

    def _separate(self, vectors: DataFrame, key: tuple[str, str], ones: list[str], twos: list[str]) -> None:
        rows = vectors.where(F.col("lang").isin(ones + twos)).withColumn("label", F.col("lang").isin(ones).cast("double"))
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows.select("label", "features"))
        self.planes[key] = np.append(machine.coefficients.toArray(), machine.intercept).astype(np.float32)

    def _choose(self, vectors: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each row the name with most votes (the surest on a tie), and how sure its weakest vote is."""
        votes = np.zeros((len(vectors), len(names)))
        sure = np.ones((len(vectors), len(names)))
        for i, j in combinations(range(len(names)), 2):
            plane = self.planes[names[i], names[j]]
            chance = 1 / (1 + np.exp(-np.clip(3 * (vectors @ plane[:-1] + plane[-1]), -30, 30)))
            for name, p in ((i, chance), (j, 1 - chance)):
                votes[:, name] += p > 0.5
                sure[:, name] = np.minimum(sure[:, name], p)
        best = np.argmax(votes + 0.5 * sure, axis=1)
        return best, sure[np.arange(len(vectors)), best]

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score, 0 to 1, of each row."""
        langs, scores = np.full(len(vectors), UNKNOWN, object), np.zeros(len(vectors))
        names = list(self.families)
        if names:
            family, scores = self._choose(vectors, names)
            for i, name in enumerate(names):
                rows = np.flatnonzero(family == i)
                lang, sure = self._choose(vectors[rows], self.families[name])
                langs[rows] = np.array(self.families[name], object)[lang]
                scores[rows] *= sure
        return langs, scores


def _identify(model: LanguageModel):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_letter = np.asarray(batch.column(2).fill_null(False))
            for row, texts in text_chunks(batch.column(1), rows=ROWS):
                langs, scores = model.predict(trigram_vectors(texts))
                blank = ~has_letter[row : row + len(texts)]
                langs[blank], scores[blank] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, len(texts)) for c in range(3, batch.num_columns)]
                    + [pa.array(langs, pa.string()), pa.array(scores.astype(float))],
                    names=[*batch.schema.names[3:], "lang_pred", "score"],
                )

    return identify


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """Predict the language of every document, learning from those for which ``training`` holds.

    ``docs`` needs doc_id, text and lang (null where unknown).  Returns doc_id,
    held_out (not ``training``), lang_pred and score (0 to 1) per document.
    Texts that are null or have no letter, and all texts where no document can
    be learned from, are "und" with score 0.  Only the text decides.  An empty
    table gives no rows.
    """
    training = F.coalesce(training, F.lit(False))
    labelled = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = LanguageModel(labelled.select("lang", "text", F.xxhash64("doc_id", "text").alias("pick")))
    rows = docs.select(
        F.lit(0).alias("_"), "text", F.col("text").rlike(r"\p{L}").alias("has_letter"), "doc_id", (~training).alias("held_out")
    )
    return rows.mapInArrow(
        _identify(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return identify_languages(spark.read.parquet(f"{source}/documents.parquet"), outside_fold(3, 1))
