"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``documents``.  Stages work on everything that the one
before kept.  An empty table passes through every stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.language import UNKNOWN, identify_languages
from rxledger.llm.mixing import in_training_order
from rxledger.llm.near_duplicates import near_duplicates
from rxledger.llm.packing import pack_documents
from rxledger.llm.substrings import remove_repeats
from rxledger.llm.tables import without

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Bytes of rows that a Python worker gets at once.  The executor and the worker
#: both hold such a batch, and by default it has up to 64 MB of texts.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let the session send few texts at once to the Python workers of ``stage``."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without a letter."""
    found = identify_languages(docs, F.lit(True))
    return without(docs.select(*COLUMNS), found.where(F.col("lang_pred") == UNKNOWN).select("doc_id"), "doc_id")


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").checkpoint()
    return without(docs.select(*COLUMNS), copies, "doc_id")


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which no word is left goes."""
    cut = remove_repeats(docs, carry=("lang", "source")).where("n_words > n_removed or n_removed = 0")
    return cut.select("doc_id", F.col("kept_text").alias("text"), "lang", "source", F.length("kept_text").cast("long").alias("n_chars"))


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them twice, in the order of training."""
    return in_training_order(docs.select(*COLUMNS))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 4,096 token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
