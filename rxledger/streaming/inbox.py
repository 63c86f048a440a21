"""Load extract files as they land in an inbox, with Structured Streaming.

The stream watches the inbox for new extracts (a CSV file, or a folder of CSV
part files named like the extract) and hands them to the insert-only monthly
load (``rxledger.plans.loading.load_extracts``) through ``foreachBatch``.
Files are taken oldest first, a bounded volume per micro-batch, but only whole
extracts are loaded: a folder is whole once it has the ``_SUCCESS`` marker that
Spark and other writers leave last.  The parts of other extracts wait, and the
warehouse remembers them from batch to batch.  A whole folder is loaded with all
its parts at once, whichever of them the stream has met.  Within a batch the
loader applies extracts in landing order, so any number of files per batch
gives the same tables as loading one extract after another.  An extract without
a required column is logged as failed and passed over until parts of it are
delivered anew.

There is no watermark: a late invoice is loaded into its own (possibly
closed) month, never dropped.  The stream's checkpoint remembers which files
were handed over; the warehouse itself (insert-only fact and journal) makes a
replayed micro-batch harmless, so a stop at any point followed by a restart
gives the same tables.

After each file the stream refreshes two small tables:

* ``monthly_totals``: rows and net sales per invoice month of stored lines,
  rebuilt from the per-file contributions recorded in the load journal (a
  replay rewrites the same contribution, so nothing is counted twice);
* ``quarantine_by_file``: quarantined lines per file and reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.plans.loading import JOURNAL, load_extracts, read_delivery
from rxledger.sources.csv_extract import extract_name, read_headers, refused_extracts
from rxledger.sources.warehouse import Warehouse, schema_of

log = logging.getLogger(__name__)

MONTHLY_TOTALS = "monthly_totals"
FILE_CONTRIBUTIONS = "monthly_contributions"
QUARANTINE_BY_FILE = "quarantine_by_file"
ARRIVALS = "inbox_arrivals"

# Files of one micro-batch, in bytes.  The steps of a load cost the same for a
# small file as for a large one, and each load looks through the stored ids, so
# many parts or small files are taken together.  No step of a load holds a batch
# in memory, so this only bounds what a stopped run has to do again.
BATCH_BYTES = 1 << 33

# What a writer leaves in a folder after the last part.
WHOLE_MARKER = "_SUCCESS"

# The file listing the stream watches; only path and landing time are used,
# the file content is read by the batch reader.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def extract_of(path: str) -> str:
    """The extract that a file belongs to: the folder of a part file, else the file itself."""
    folder, name = path.rsplit("/", 1)
    return folder if name.startswith("part-") else path


def _is_whole(spark: SparkSession, extract: str, path: str) -> bool:
    if extract == path:
        return True
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{extract}/{WHOLE_MARKER}")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def whole_extracts(warehouse: Warehouse, paths: list[str]) -> list[str]:
    """Extracts that can be loaded now, given newly arrived ``paths``; the others wait in the warehouse.

    An extract that was loaded with all its arrived parts is not named again.
    """
    spark = warehouse.spark
    known = warehouse.read(ARRIVALS)
    new = spark.createDataFrame([(extract_of(path), path) for path in paths], "extract string, path string")
    new = new.join(known, ["extract", "path"], "left_anti").withColumn("loaded", F.lit(False))
    # Names of files that wait or have just come, not data.
    state = known.unionByName(new).groupBy("extract", "path").agg(F.max("loaded").alias("loaded")).where("NOT loaded").collect()
    whole = {row.extract for row in state if _is_whole(spark, row.extract, row.path)}
    waiting = new.where(~F.col("extract").isin(list(whole))).collect()
    if waiting:
        warehouse.append(ARRIVALS, spark.createDataFrame(waiting, new.schema))
    return sorted(whole)


def _refresh_totals(warehouse: Warehouse, files: list[str]) -> None:
    spark = warehouse.spark
    journal = spark.read.parquet(f"{warehouse.root}/{JOURNAL}")
    contrib = (
        journal.where(F.col("source_file").isin(files))
        .groupBy("source_file", "month_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("net_sales_eur").cast("decimal(22,2)").alias("net_sales_eur"))
    )
    (
        contrib.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(f"{warehouse.root}/{FILE_CONTRIBUTIONS}")
    )
    totals = (
        spark.read.parquet(f"{warehouse.root}/{FILE_CONTRIBUTIONS}")
        .groupBy("month_key")
        .agg(F.sum("rows").alias("rows"), F.sum("net_sales_eur").cast("decimal(22,2)").alias("net_sales_eur"))
    )
    warehouse.switch(MONTHLY_TOTALS, totals)

    quarantine = warehouse.read("quarantine_sales").where(F.col("source_file").isin(files))
    counts = quarantine.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))
    (
        counts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(f"{warehouse.root}/{QUARANTINE_BY_FILE}")
    )


def inbox_batch_loader(warehouse: Warehouse, inbox: str):
    """The ``foreachBatch`` function: load the batch's files, then refresh the totals."""

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = warehouse.spark
        extracts = whole_extracts(warehouse, [row["path"] for row in batch.select("path").distinct().collect()])
        if not extracts:
            return
        headers = read_headers(spark, extracts)
        refused = refused_extracts(headers)
        for extract, message in refused.items():
            name = spark.range(1).select(extract_name(F.lit(extract), inbox)).first()[0]
            warehouse.log_run(name, None, None, None, "FAIL", message)
        parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(extracts).select("path").collect()
        files = []
        if good := [extract for extract in extracts if extract not in refused]:
            report = load_extracts(warehouse, read_delivery(warehouse, good, inbox, headers))
            files = [r["source_file"] for r in report.select("source_file").collect()]
            _refresh_totals(warehouse, files)
        loaded = spark.createDataFrame([(extract_of(row.path), row.path, True) for row in parts], schema_of(ARRIVALS))
        warehouse.append(ARRIVALS, loaded)
        log.info("batch %d loaded %s", batch_id, files)

    return load


def start_inbox_stream(
    spark: SparkSession,
    inbox: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    archive_dir: str | None = None,
    available_now: bool = True,
):
    """Start the inbox stream; returns the ``StreamingQuery``.

    ``available_now`` processes what is in the inbox and stops (a scheduled
    run); otherwise the stream keeps watching.  A micro-batch takes files up to
    ``BATCH_BYTES``, or ``files_per_batch`` of them.  ``archive_dir`` moves each
    processed file there once its batch is committed; deliver extracts as
    single files then, since parts that wait would be moved away too.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option(*(("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)))
        # Spark would pass over files a week older than the newest, as copies of older extracts can be.
        .option("maxFileAge", "36500d")
    )
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = reader.load(inbox).select("path", "modificationTime")
    writer = (
        files.writeStream.foreachBatch(inbox_batch_loader(warehouse, inbox))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_inbox_stream(spark: SparkSession, inbox: str, warehouse: Warehouse, checkpoint: str, **kw) -> None:
    """Process every file currently in the inbox, then return."""
    query = start_inbox_stream(spark, inbox, warehouse, checkpoint, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_lines(warehouse: Warehouse) -> DataFrame:
    """Every stored line with the file and line it came from, and its net sales."""
    return warehouse.spark.read.parquet(f"{warehouse.root}/{JOURNAL}").select(
        "transaction_id", "source_file", "file_row", "month_key", "net_sales_eur"
    )


def monthly_totals(warehouse: Warehouse) -> DataFrame:
    return warehouse.current(MONTHLY_TOTALS)


def quarantine_by_file(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.parquet(f"{warehouse.root}/{QUARANTINE_BY_FILE}").select(
        "source_file", "reason", "rows"
    )
