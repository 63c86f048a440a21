"""Corrections of a loaded sales fact: withdrawing an extract, and judging its rejects again.

Both change the fact in steps that can be repeated.  What is to change is
decided from tables that the last step alters last, so a run that stopped at
any point is completed by running it again, and one more run changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.cleaning import DUPLICATE_ID, MISSING_ID, RAW_COLUMNS, TAGGED_PER_FILE_CTE, tag_sales_lines
from rxledger.operators.enrichment import line_net
from rxledger.plans.loading import FACT_COLUMNS, JOURNAL, add_to_journal, known_codes, load_extracts, seed_dimensions, stage
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import Warehouse


def _replace_lines(warehouse: Warehouse, gone: DataFrame, new: DataFrame) -> None:
    """Take the ids of ``gone`` out of the fact and put the lines of ``new`` in; only months concerned are rewritten."""
    months = [r[0] for r in gone.select("month_key").union(new.select("month_key")).distinct().collect()]
    fact = warehouse.read("fact_sales").where(F.col("month_key").isin(months))
    changed = fact.join(gone.select("transaction_id"), "transaction_id", "left_anti").select(*FACT_COLUMNS)
    changed = stage(warehouse, changed.unionByName(new.select(*FACT_COLUMNS)), "months")
    warehouse.replace_partitions("fact_sales", changed)
    left = warehouse.spark.createDataFrame([(m,) for m in months], "month_key int").join(changed, "month_key", "left_anti")
    warehouse.empty_partitions("fact_sales", left)


def withdraw_extracts(warehouse: Warehouse, files: Sequence[str]) -> DataFrame:
    """Undo the loads of ``files`` as if they had never been delivered; returns the lines that left or entered the fact.

    The lines of these files leave the fact.  Where such a line had kept out
    later ones of the same id, the first of them in landing order enters.  Only
    the ids concerned are decided again.  The files' rejects leave quarantine,
    each file gets a row in the run log, and closed months stay closed.  Files
    that are not loaded, or withdrawn already, change nothing.

    One row per line: source_file, file_row, transaction_id, change ('removed'
    or 'added') and net_sales_eur.
    """
    spark = warehouse.spark
    withdrawn = F.col("source_file").isin(list(files))
    journal = warehouse.read(JOURNAL)
    removed = journal.where(withdrawn)
    held = warehouse.read("held_lines").where(~withdrawn).join(removed.select("transaction_id"), "transaction_id", "left_semi")
    columns = [*FACT_COLUMNS, "source_file", "file_row"]
    first = held.groupBy("transaction_id").agg(F.min_by(F.struct(*columns), F.struct("extracted_at", "source_file", "file_row")).alias("line"))
    removed = stage(warehouse, removed, "removed")
    added = stage(warehouse, first.select("line.*"), "added")
    counts = {r["source_file"]: r["n"] for r in removed.groupBy("source_file").agg(F.count("*").alias("n")).collect()}

    if counts:
        _replace_lines(warehouse, removed, added)
        # The journal still names the withdrawn files until the fact is right.
        kept = warehouse.read(JOURNAL).where(~withdrawn).select("transaction_id")
        new = added.join(kept, "transaction_id", "left_anti").withColumn("net_sales_eur", line_net())
        warehouse.append(JOURNAL, stage(warehouse, new, "journal"))
    names = spark.createDataFrame([(name,) for name in files], "source_file string")
    for table in (JOURNAL, "quarantine_sales", "held_lines"):
        warehouse.empty_partitions(table, names)
    warehouse.log_runs([(name, None, None, None, "OK", f"withdrawn: {counts.get(name, 0)} lines removed") for name in files])

    changes = (("removed", removed.withColumn("net", F.col("net_sales_eur"))), ("added", added.withColumn("net", line_net())))
    one, other = (
        lines.select("source_file", "file_row", "transaction_id", F.lit(change).alias("change"), F.col("net").cast("decimal(18,2)").alias("net_sales_eur"))
        for change, lines in changes
    )
    return one.unionByName(other)


def withdraw_extract(spark: SparkSession, source: "str | SourceTables", named: str = "2025_03") -> DataFrame:
    """Load every extract, then withdraw those with ``named`` in their name; the lines that left or entered the fact."""
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "withdrawal")
    seed_dimensions(warehouse, src)
    load_extracts(warehouse, src.sales_extract)
    files = src.sales_extract.select("source_file").where(F.col("source_file").contains(named)).distinct()
    return withdraw_extracts(warehouse, [r[0] for r in files.orderBy("source_file").collect()])


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Judge the stored rejects again with the dimensions as they are now, and load those that pass.

    Lines rejected for a missing or repeated id stay, as no master can mend
    them; a line whose id is stored meanwhile becomes a repeat.  Released lines
    join the fact and leave quarantine; the others keep their delivered values
    and get their new reason.  The action log has the counts.

    One row per reject: source_file, file_row, old_reason, new_reason (null
    when released), released and net_sales_eur of a released line.
    """
    rejects = warehouse.read_traced("quarantine_sales")
    lasting = F.col("reason").isin(MISSING_ID, DUPLICATE_ID)
    judged = tag_sales_lines(rejects.where(~lasting), *known_codes(warehouse))
    stored = warehouse.read("fact_sales").select("transaction_id", F.lit(True).alias("stored"))
    # A stopped run has noted its released lines in the journal before it stored them.
    noted = warehouse.read(JOURNAL).select("transaction_id", "source_file", "file_row", F.lit(True).alias("noted"))
    judged = judged.join(stored, "transaction_id", "left").join(noted, ["transaction_id", "source_file", "file_row"], "left")
    repeated = F.col("reason").isNull() & F.col("stored").isNotNull() & F.col("noted").isNull()
    judged = judged.select(
        "source_file", "file_row", F.when(repeated, DUPLICATE_ID).otherwise(F.col("reason")).alias("new_reason"), F.struct(*FACT_COLUMNS).alias("line")
    )
    delivered = rejects.select("source_file", "file_row", F.struct(*RAW_COLUMNS, "month_key", "loaded_at").alias("delivered"), F.col("reason").alias("old_reason"))
    result = delivered.join(judged, ["source_file", "file_row"], "left")
    result = result.withColumn("new_reason", F.when(F.col("old_reason").isin(MISSING_ID, DUPLICATE_ID), F.col("old_reason")).otherwise(F.col("new_reason")))
    result = stage(warehouse, result.withColumn("released", F.col("new_reason").isNull()), "replay")

    released = stage(warehouse, result.where("released").select("line.*", "source_file", "file_row"), "released")
    add_to_journal(warehouse, released)
    known = warehouse.read("fact_sales").select("transaction_id")
    warehouse.append("fact_sales", stage(warehouse, released.join(known, "transaction_id", "left_anti"), "new-lines"))
    changed = result.where("released OR new_reason <> old_reason").select("source_file").distinct()
    staying = result.where("NOT released").join(changed, "source_file", "left_semi")
    staying = staying.select("delivered.*", F.col("new_reason").alias("reason"), "source_file", "file_row")
    warehouse.replace_files("quarantine_sales", staying, changed)

    n = result.agg(F.count("*"), F.count_if("released")).first()
    warehouse.log_action("ReplayQuarantine", f"{n[0]} rejects judged again: {n[1]} released, {n[0] - n[1]} stay")
    net = line_net("line.gross_sales_eur", "line.discount_eur", "line.rebate_eur").cast("decimal(18,2)")
    return result.select("source_file", "file_row", "old_reason", "new_reason", "released", F.when(F.col("released"), net).alias("net_sales_eur"))


# What withdrawing all files named for March 2025 changes, over the source tables.
WITHDRAW_EXTRACT_SQL = TAGGED_PER_FILE_CTE + """
, landed AS (SELECT source_file, min(extracted_at) AS landed_at FROM sales_extract GROUP BY source_file)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file) AS of_all,
         row_number() OVER (PARTITION BY transaction_id, withdrawn ORDER BY landed_at, source_file) AS of_kind
  FROM (SELECT t.*, l.landed_at, contains(t.source_file, '2025_03') AS withdrawn FROM tagged t JOIN landed l USING (source_file)
        WHERE reason IS NULL)
)
SELECT r.source_file, r.file_row, r.transaction_id, CASE WHEN withdrawn THEN 'removed' ELSE 'added' END AS change,
       CAST(gross_sales_eur - discount_eur - rebate_eur AS DECIMAL(18,2)) AS net_sales_eur
FROM ranked r
WHERE (withdrawn AND of_all = 1)
   OR (NOT withdrawn AND of_kind = 1
       AND transaction_id IN (SELECT transaction_id FROM ranked WHERE withdrawn AND of_all = 1))
"""
