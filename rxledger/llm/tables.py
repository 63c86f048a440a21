"""Small helpers on DataFrames that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hash slots by which rows are thinned out before a join; the largest table that ``thinned`` broadcasts.
SLOTS = 1 << 19


def thinned(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose key may be among ``keys``: all that are, and few others while keys are few.

    Wide rows (texts) that an exact join on ``key`` would drop anyway are
    dropped before that join's shuffle.  Only hash slots are broadcast, at most
    ``SLOTS`` of them at any size; the caller still joins exactly.  With
    ``how="left_anti"`` it gives the other rows, none of which is in ``keys``.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    slots = keys.select(slot.alias("_slot")).distinct()
    return rows.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", how).drop("_slot")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among ``keys``; most of them stay where they are."""
    return thinned(rows, keys, key, "left_anti").union(thinned(rows, keys, key).join(keys.select(key), key, "left_anti").select(*rows.columns))


def running_total(rows: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row in ``order``, over the whole table.

    Rows are range-partitioned and sorted once and kept by ``checkpoint()``;
    only one total per partition visits the driver.  Tied rows keep the order
    of the checkpoint, so give an order without ties for repeatable results.
    ``rows`` runs twice, so keep costly ones by ``checkpoint()`` before.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    kept = kept.withColumn("_part", F.spark_partition_id()).checkpoint()
    before, at = {}, 0
    for part, total in kept.groupBy("_part").agg(F.sum(value)).orderBy("_part").collect():
        before[part] = at
        at += total or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            done = before[table["_part"][0].as_py()] if done is None else done
            values = np.asarray(table[value].fill_null(0), dtype=np.int64)
            sums = done + np.cumsum(values)
            done = int(sums[-1])
            table = table.drop_columns(["_part"]).append_column(name, pa.array(sums - values, pa.int64()))
            yield from table.to_batches()

    fields = [f for f in kept.schema.fields if f.name != "_part"]
    return kept.mapInArrow(add, T.StructType([*fields, T.StructField(name, T.LongType())]))


def outside_fold(folds: int, held_out: int) -> Column:
    """Whether a document is used for training: its id, as text, falls outside the held-out fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != held_out
