"""Warehouse loads: set-up, historical load, insert-only monthly loads, raw import.

Monthly loads are insert-only and repeatable.  A batch holds one or more whole
extract files; its result equals loading the files one at a time in
``(extracted_at, source_file)`` order:

* each file is tagged on its own (duplicates judged within the file);
* a clean line is inserted unless its id is already stored or an earlier file
  of the batch inserts it;
* quarantined lines replace that file's quarantine partition;
* calendar months up to the file's highest clean month are closed, never
  reopened;
* one run-log row per file.

Two tables are insert-only on ``transaction_id``: the sales fact and the load
journal (which line of which file each stored id came from).  Each is appended
with its own anti-join, journal first, so a run stopped at any point is
completed by simply running it again, and a rerun inserts nothing.

The tagged batch is written once to a staging folder and read back, so every
later step reads the same rows instead of recomputing the plan, and the
anti-joins never read the tables they append to lazily.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.functions.parse import parse_iso_date
from rxledger.functions.text import file_month_key
from rxledger.sources.csv_extract import read_extract_csv, read_headers, refused_extracts
from rxledger.operators.cleaning import (
    RAW_COLUMNS,
    TAGGED_LINES_CTE,
    TAGGED_PER_FILE_CTE,
    gate_counts,
    missing_id,
    tag_sales_lines,
)
from rxledger.operators.enrichment import line_net, split_product_master_of
from rxledger.operators.profiling import profile_nulls, source_inventory
from rxledger.operators.quality import constraint_violations, warehouse_candidates
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import TABLES, Warehouse, schema_of, utc_now

log = logging.getLogger(__name__)

FACT_COLUMNS = tuple(c.name for c in TABLES["fact_sales"])
JOURNAL = "load_journal"
# Up to this many ids or codes are sent to every task (about 130 bytes each); with more, lines are shuffled to meet them.
MOST_SENT_IDS = 3_000_000
LOAD_REPORT_COLUMNS = (
    "source_file",
    "rows_read",
    "rows_clean",
    "rows_loaded",
    "rows_already_present",
    "rows_quarantined",
    "net_sales_loaded",
    "closed_through",
)


# ---------------------------------------------------------------- set-up
def create_warehouse(warehouse: Warehouse, versions: DataFrame | None = None) -> None:
    """Create every table empty, seed the plan versions and register the two views."""
    spark = warehouse.spark
    for table in TABLES:
        warehouse.overwrite(table, spark.createDataFrame([], schema_of(table)))
    if versions is None:
        from rxledger.sources.warehouse import SEEDED_VERSIONS

        versions = spark.createDataFrame(list(SEEDED_VERSIONS), schema_of("dim_version"))
    warehouse.overwrite("dim_version", versions)
    register_views(warehouse)


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register ``v_sales_enriched`` and ``v_bva`` over the warehouse tables."""
    from rxledger.operators.enrichment import ENRICHED_COLUMNS, PLAN_GRAIN

    fact = warehouse.read("fact_sales")
    product = warehouse.read("dim_product").select("sku_code", "sku_name", "brand_name", "cogs_per_unit_eur")
    brand = warehouse.read("dim_brand")
    customer = warehouse.read("dim_customer").select("customer_code", "customer_name", "channel", "territory_code")
    territory = warehouse.read("dim_territory").select(
        "territory_code", "territory_name", "region", "country", "sales_rep"
    )
    calendar = warehouse.read("dim_calendar").select("month_key", "year", "quarter")
    net = line_net().cast("decimal(18,2)")
    cogs = (F.col("units") * F.col("cogs_per_unit_eur")).cast("decimal(18,2)")
    enriched = (
        fact.join(product, "sku_code")
        .join(brand, "brand_name")
        .join(customer, "customer_code")
        .join(territory, "territory_code")
        .join(calendar, "month_key")
        .withColumns({"net_sales_eur": net, "cogs_eur": cogs})
        .withColumn("gross_margin_eur", (F.col("net_sales_eur") - F.col("cogs_eur")).cast("decimal(18,2)"))
        .select(*ENRICHED_COLUMNS)
    )
    actual = (
        fact.join(warehouse.read("dim_customer").select("customer_code", "territory_code"), "customer_code")
        .groupBy(*PLAN_GRAIN)
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum(line_net()).cast("decimal(22,2)").alias("net_sales_eur"))
        .withColumn("version_name", F.lit("Actual"))
    )
    cols = ["version_name", *PLAN_GRAIN, "units", "net_sales_eur"]
    plans = warehouse.read("fact_plan").select(
        "version_name", *PLAN_GRAIN, F.col("units").cast("bigint"), F.col("net_sales_eur").cast("decimal(22,2)")
    )
    bva = actual.select(*cols).unionByName(plans.select(*cols))
    enriched.createOrReplaceTempView("v_sales_enriched")
    bva.createOrReplaceTempView("v_bva")
    return {"v_sales_enriched": enriched, "v_bva": bva}


def warehouse_setup(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Create an empty warehouse (eleven tables, seeded versions, two views) and list its objects."""
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "warehouse")
    create_warehouse(warehouse, src.version_sheet)
    views = register_views(warehouse)
    parts = [
        warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("name"), F.lit("table").alias("kind"), F.lit(len(TABLES[t])).alias("columns"), "rows"
        )
        for t in TABLES
    ] + [
        v.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit("view").alias("kind"), F.lit(len(v.columns)).alias("columns"), "rows"
        )
        for name, v in views.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ historical
def dimensions_from_sheets(src: SourceTables) -> dict[str, DataFrame]:
    dim_brand, dim_product = split_product_master_of(src.product_sheet)
    return {
        "dim_calendar": src.calendar_sheet,
        "dim_brand": dim_brand,
        "dim_product": dim_product,
        "dim_territory": src.territory_sheet,
        "dim_customer": src.customer_sheet,
        "dim_version": src.version_sheet,
    }


def as_delivered(tagged: DataFrame, loaded_at) -> DataFrame:
    """Rejected lines with their values as they came, for the quarantine table."""
    rejected = tagged.where(F.col("reason").isNotNull())
    return rejected.select("delivered.*", "month_key", "reason", "source_file", "file_row", F.lit(loaded_at).alias("loaded_at"))


def historical_load_into(warehouse: Warehouse, src: SourceTables, loaded_at=None) -> DataFrame:
    """Build the whole warehouse from the sheets and the full sales history.

    Profiles the sources, checks every constraint (violations are logged, not
    repaired), then overwrites dimensions, facts and quarantine in that order
    and reads back the row counts.  A rerun replaces every table.
    """
    loaded_at = loaded_at or utc_now()
    spark = warehouse.spark
    inventory = {r["table_name"]: r["rows"] for r in source_inventory(spark, src).collect()}
    nulls = {r["column_name"]: r["null_count"] for r in profile_nulls(spark, src).collect()}
    log.info("historical load sources: %s; extract nulls: %s", inventory, nulls)

    # The tagged lines feed the checks, the fact and the quarantine: compute
    # them once and cut the lineage in the shared checkpoint folder.
    src.materialise_lines()
    candidates = warehouse_candidates(src)
    violations = constraint_violations(candidates).where(F.col("violations") > 0).collect()
    for v in violations:
        log.warning("constraint %s %s %s: %d rows", v["table_name"], v["rule"], v["column_name"], v["violations"])

    for table, df in dimensions_from_sheets(src).items():
        warehouse.overwrite(table, df)
    warehouse.overwrite("fact_sales", candidates["fact_sales"])
    warehouse.overwrite("fact_plan", candidates["fact_plan"])
    warehouse.overwrite("fact_market", candidates["fact_market"])
    quarantine = as_delivered(src.tagged_as_delivered, loaded_at)
    warehouse.overwrite("quarantine_sales", quarantine)

    order = [*dimensions_from_sheets(src), "fact_sales", "fact_plan", "fact_market", "quarantine_sales"]
    parts = [
        warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in order
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def historical_load(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Load the full history into a new warehouse and return the row count of every table."""
    return historical_load_into(Warehouse.scratch(spark, "historical"), as_sources(spark, source))


# --------------------------------------------------------------- monthly
def stage(warehouse: Warehouse, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the warehouse's staging folder and read it back (cuts the lineage)."""
    path = f"{warehouse.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return warehouse.spark.read.parquet(path)


@contextmanager
def _even_tasks(spark: SparkSession) -> Iterator[None]:
    """Scans started within it are cut into several tasks per core.

    Lines compress to few bytes but take long to parse: cut by size alone they
    make about one task per core, and some cores wait while others do a second.
    """
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _read_or_empty(warehouse: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    found = warehouse.read_or_none(f"{warehouse.root}/{name}")
    return warehouse.spark.createDataFrame([], schema) if found is None else found


def known_codes(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct product codes, customer codes and months of the loaded dimensions.

    They are sent to every task, so that lines are judged where they are read:
    a shuffle by customer would move every line, and all of a large customer's to one task.
    """
    dims = (("dim_product", "sku_code"), ("dim_customer", "customer_code"), ("dim_calendar", "month_key"))
    tables = [(warehouse.read(table), key) for table, key in dims]
    return tuple(_sent_if_few(table.select(key).distinct(), table.count()) for table, key in tables)


def _sent_if_few(keys: DataFrame, most: int) -> DataFrame:
    """``keys``, of which there are at most ``most``, marked to be sent to every task unless they may be too many."""
    return F.broadcast(keys) if most <= MOST_SENT_IDS else keys


def _undecided_ids(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Ids that several lines of ``batch`` have, or that are in the fact (``stored``) or the journal (``noted``) already."""

    def ids(lines: DataFrame, delivered: int, stored: bool, noted: bool) -> DataFrame:
        return lines.select(
            "transaction_id", F.lit(delivered).alias("lines"), F.lit(stored).alias("stored"), F.lit(noted).alias("noted")
        )

    found = ids(batch.where(~missing_id()), 1, False, False)
    found = found.unionByName(ids(warehouse.read("fact_sales"), 0, True, False))
    found = found.unionByName(ids(warehouse.read(JOURNAL), 0, False, True))
    per_id = found.groupBy("transaction_id").agg(
        F.sum("lines").alias("lines"), F.max("stored").alias("stored"), F.max("noted").alias("noted")
    )
    return per_id.where("lines > 1 OR (lines = 1 AND (stored OR noted))").drop("lines")


def _decided_lines(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """The tagged lines of ``batch``, each with its file's landing time and whether it is to be ``inserted``.

    Most ids come once and are new, so their lines are judged where they are
    read.  Only the lines of the other ids are brought together and compared.
    """
    undecided = stage(warehouse, _undecided_ids(warehouse, batch), "ids")
    ids = _sent_if_few(undecided.select(F.col("transaction_id").alias("_undecided")), undecided.count())
    # Blank ids meet nothing: a value of their own spreads these lines if the join has to shuffle.
    key = F.when(missing_id(), F.concat(F.lit("\0"), F.col("file_row"))).otherwise(F.col("transaction_id"))
    same = key == F.col("_undecided")
    compared = stage(warehouse, batch.join(ids, same, "left_semi"), "compared")

    # A file has landed with its first part.
    landed = F.broadcast(batch.groupBy("source_file").agg(F.min("extracted_at").alias("extracted_at")))
    codes = known_codes(warehouse)
    single = tag_sales_lines(batch.join(ids, same, "left_anti"), *codes, keep_delivered=True, repeats=False)
    single = single.join(landed, "source_file").withColumns({"inserted": F.col("reason").isNull(), "noted": F.lit(False)})

    # Among clean lines, the first file in load order wins an id.
    tagged = tag_sales_lines(compared, *codes, per_file=True, keep_delivered=True).join(landed, "source_file")
    ordered = tagged.where(F.col("reason").isNull()).withColumn("_ord_file", F.struct("extracted_at", "source_file"))
    firsts = ordered.groupBy(F.col("transaction_id").alias("_tid")).agg(F.min("_ord_file").alias("_first"))
    winners = (
        ordered.join(firsts, F.col("transaction_id") == F.col("_tid"))
        .where(F.col("_ord_file") == F.col("_first"))
        .select("transaction_id", "source_file")
        .withColumn("_candidate", F.lit(True))
    )
    tagged = tagged.join(winners, ["transaction_id", "source_file"], "left").join(undecided, "transaction_id")
    wins = F.col("reason").isNull() & F.coalesce("_candidate", F.lit(False)) & ~F.col("stored")
    return single.unionByName(tagged.withColumn("inserted", wins).select(*single.columns))


def load_extracts(
    warehouse: Warehouse,
    batch: DataFrame,
    *,
    loaded_at=None,
    close: bool = True,
) -> DataFrame:
    """Load whole extract files insert-only; returns one report row per file.

    ``batch`` has the eight extract columns as text plus ``source_file``,
    ``file_row`` and ``extracted_at``.  Masters come from the warehouse's
    dimension tables.
    """
    loaded_at = loaded_at or utc_now()
    with _even_tasks(warehouse.spark):
        staged = stage(warehouse, _decided_lines(warehouse, batch), "batch")
    inserted = staged.where("inserted")
    warehouse.append(JOURNAL, inserted.where("NOT noted").withColumn("net_sales_eur", line_net()))
    warehouse.append("fact_sales", inserted.select(*FACT_COLUMNS))

    # A rerun replaces what a file left outside the fact: its rejects and the lines that an earlier file kept out.
    files = staged.select("source_file").distinct()
    warehouse.replace_files("quarantine_sales", as_delivered(staged, loaded_at), files)
    warehouse.replace_files("held_lines", staged.where("reason IS NULL AND NOT inserted"), files)

    report = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_clean"),
        F.count_if("inserted").alias("rows_loaded"),
        F.sum(F.when(F.col("inserted"), line_net())).alias("_net"),
        F.max(F.when(F.col("reason").isNull(), F.col("month_key"))).alias("closed_through"),
        F.min("extracted_at").alias("extracted_at"),
    )
    report = report.select(
        "source_file",
        "rows_read",
        "rows_clean",
        "rows_loaded",
        (F.col("rows_clean") - F.col("rows_loaded")).alias("rows_already_present"),
        (F.col("rows_read") - F.col("rows_clean")).alias("rows_quarantined"),
        F.coalesce(F.col("_net"), F.lit(0)).cast("decimal(22,2)").alias("net_sales_loaded"),
        F.col("closed_through").cast("int").alias("closed_through"),
        "extracted_at",
    )
    report = stage(warehouse, report, "report")
    if close:
        highest = report.agg(F.max("closed_through")).first()[0]
        if highest is not None:
            close_calendar(warehouse, highest)
    _log_runs(warehouse, report)
    return report.select(*LOAD_REPORT_COLUMNS)


def add_to_journal(warehouse: Warehouse, lines: DataFrame) -> None:
    """Record which line each stored id came from, unless a stopped run already has."""
    known = warehouse.read(JOURNAL).select("transaction_id")
    new = lines.join(known, "transaction_id", "left_anti")
    warehouse.append(JOURNAL, new.withColumn("net_sales_eur", line_net()))


def read_delivery(
    warehouse: Warehouse, paths: list[str], inbox: str, headers: dict[str, tuple[str, ...]] | None = None
) -> DataFrame:
    """The lines of extract files, parsed once and kept in the warehouse's staging folder for the steps of a load."""
    with _even_tasks(warehouse.spark):
        return stage(warehouse, read_extract_csv(warehouse.spark, paths, inbox, headers), "delivery")


def load_named_extract(warehouse: Warehouse, inbox: str, name: str) -> DataFrame:
    """Load the extract ``name``, a CSV file or folder of parts below ``inbox``, as one monthly load.

    Returns the load report.  A header without a required column, a missing
    file or any other error logs a ``FAIL`` run with its message and is raised
    again; the same name can then be delivered and loaded anew.
    """
    try:
        return load_extracts(warehouse, read_delivery(warehouse, [f"{inbox.rstrip('/')}/{name}"], inbox))
    except Exception as error:
        warehouse.log_run(name, None, None, None, "FAIL", str(error))
        raise


def load_backlog(warehouse: Warehouse, inbox: str, names: Sequence[str]) -> DataFrame:
    """Load several extracts below ``inbox`` in one run, whatever the order of their columns.

    An extract without a required column loads nothing and is logged as
    ``FAIL``; the others load as if it had not been delivered.  One row per
    extract: its counts and net sales loaded, status, and what was wrong.
    """
    spark = warehouse.spark
    paths = {f"{inbox.rstrip('/')}/{name}": name for name in names}
    headers = read_headers(spark, list(paths))
    refused = refused_extracts(headers)
    failed = [(paths[path], None, None, None, None, "FAIL", message) for path, message in refused.items()]
    counts = "source_file string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, net_sales_loaded decimal(22,2)"
    result = spark.createDataFrame(failed, f"{counts}, status string, message string")
    if failed:
        warehouse.log_runs([(name, None, None, None, status, message) for name, *_, status, message in failed])
    if good := [path for path in paths if path not in refused]:
        loaded = load_extracts(warehouse, read_delivery(warehouse, good, inbox, headers))
        loaded = loaded.withColumns({"status": F.lit("OK"), "message": F.lit(None).cast("string")})
        result = result.unionByName(loaded.select(*result.columns))
    return result


def _log_runs(warehouse: Warehouse, report: DataFrame) -> None:
    """Append one run-log row per file of ``report`` in load order, in one write."""
    warehouse.log_runs(
        [
            (
                f["source_file"],
                f["rows_read"],
                f["rows_loaded"],
                f["rows_quarantined"],
                "OK",
                f"read {f['rows_read']} | clean {f['rows_clean']} | loaded {f['rows_loaded']} | "
                f"already present {f['rows_already_present']} | quarantined {f['rows_quarantined']}",
            )
            for f in report.orderBy("extracted_at", "source_file").collect()
        ]
    )


def close_calendar(warehouse: Warehouse, through_month: int) -> None:
    """Close every month up to ``through_month``; closed months stay closed.

    The calendar is written as a new copy and then switched to.
    """
    cal = warehouse.read("dim_calendar")
    closed = cal.withColumn(
        "is_closed", F.when(F.col("month_key") <= through_month, F.lit("Y")).otherwise(F.col("is_closed"))
    )
    warehouse.switch("dim_calendar", closed)


def seed_dimensions(warehouse: Warehouse, src: SourceTables) -> None:
    for table, df in dimensions_from_sheets(src).items():
        warehouse.overwrite(table, df)


def monthly_load(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Load every extract file, in landing order, insert-only into a new sales fact.

    Returns one report row per file: rows read, clean, loaded, already
    present, quarantined, exact net sales loaded and the month closed through.
    """
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "monthly")
    seed_dimensions(warehouse, src)
    return load_extracts(warehouse, src.sales_extract)


def late_invoice_restatement(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Lines and net sales that each extract's late invoices add to months before its own."""
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "restatement")
    seed_dimensions(warehouse, src)
    load_extracts(warehouse, src.sales_extract)
    journal = spark.read.parquet(f"{warehouse.root}/{JOURNAL}")
    return (
        journal.where(F.col("month_key") < file_month_key("source_file"))
        .groupBy("source_file", "month_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("net_sales_eur").cast("decimal(22,2)").alias("net_sales_eur"))
    )


def new_rows_only(spark: SparkSession, source: "str | SourceTables", batch_month: int = 202609) -> DataFrame:
    """Clean lines of the newest extract month whose id is not already in the stored fact."""
    from rxledger.operators.cleaning import master_keys

    src = as_sources(spark, source)
    keys = master_keys(src)
    raw = src.sales_extract.withColumn("_fm", file_month_key("source_file"))
    batch = tag_sales_lines(raw.where(F.col("_fm") == batch_month), *keys)
    stored = tag_sales_lines(raw.where(F.col("_fm") < batch_month), *keys).where(F.col("reason").isNull())
    return (
        batch.where(F.col("reason").isNull())
        .join(stored.select("transaction_id"), "transaction_id", "left_anti")
        .select("source_file", "file_row", "transaction_id")
    )


def close_months(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Close every calendar month up to the highest month of clean sales; never reopen one."""
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "calendar")
    warehouse.overwrite("dim_calendar", src.calendar_sheet)
    highest = src.clean.agg(F.max("month_key")).first()[0]
    if highest is not None:
        close_calendar(warehouse, highest)
    return warehouse.read("dim_calendar").select("month_key", "is_closed")


def last_closed_month(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Highest closed month of the calendar after closing months for all loaded sales."""
    return close_months(spark, source).agg(
        F.max(F.when(F.col("is_closed") == "Y", F.col("month_key"))).alias("last_closed")
    )


# ------------------------------------------------------------ raw import
RAW_HISTORY = "raw_history"


def _file_month_counts(raw: DataFrame) -> DataFrame:
    d = parse_iso_date("invoice_date")
    return raw.select("source_file", (F.year(d) * 100 + F.month(d)).alias("m")).where(F.col("m").isNotNull()).groupBy(
        "source_file", "m"
    ).agg(F.count(F.lit(1)).alias("n"))


def import_raw_files(warehouse: Warehouse, batch: DataFrame, allow_overlap: bool = False) -> DataFrame:
    """Append extract files, uncleaned, to the raw history behind a gate and an overlap guard.

    Files are taken in ``(extracted_at, source_file)`` order.  A file with any
    blank id, invalid date or non-numeric units is refused; so is a file whose
    valid-date month range already holds rows of the history (files appended
    earlier, including earlier in this batch), unless ``allow_overlap``.

    Row work is set-based: lines are reduced to counts per (file, month) and
    per file, and only that small table (files x months) drives the
    file-by-file decision.
    """
    spark = warehouse.spark
    batch.write.mode("overwrite").parquet(f"{warehouse.root}/staging")
    staged = spark.read.parquet(f"{warehouse.root}/staging")

    gate = gate_counts(staged).select("source_file", "bad_rows")
    landed = staged.groupBy("source_file").agg(F.min("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("n"))
    per_month = _file_month_counts(staged)
    history = _read_or_empty(warehouse, RAW_HISTORY, staged.schema)
    hist_month = _file_month_counts(history).groupBy("m").agg(F.sum("n").alias("n"))

    files = landed.join(gate, "source_file").orderBy("extracted_at", "source_file").collect()
    months = {}
    for r in per_month.collect():
        months.setdefault(r["source_file"], {})[r["m"]] = r["n"]
    stored = {r["m"]: r["n"] for r in hist_month.collect()}

    decisions = []
    for f in files:
        name = f["source_file"]
        mine = months.get(name, {})
        if f["bad_rows"] > 0:
            decisions.append((name, f["bad_rows"], None, "refused: invalid rows", 0))
            continue
        if mine:
            lo, hi = min(mine), max(mine)
            overlap = sum(n for m, n in stored.items() if lo <= m <= hi)
        else:
            overlap = 0
        if overlap > 0 and not allow_overlap:
            decisions.append((name, 0, overlap, "refused: overlap", 0))
            continue
        decisions.append((name, 0, overlap, "appended", f["n"]))
        for m, n in mine.items():
            stored[m] = stored.get(m, 0) + n

    schema = "source_file string, bad_rows bigint, overlap_rows bigint, status string, rows_appended bigint"
    result = spark.createDataFrame(decisions, schema)
    accepted = [d[0] for d in decisions if d[3] == "appended"]
    if accepted:
        staged.where(F.col("source_file").isin(accepted)).write.mode("append").parquet(f"{warehouse.root}/{RAW_HISTORY}")
    for name, bad, overlap, status, rows in decisions:
        warehouse.log_action("ImportMonthlyFile", f"{name}: {status}, {rows} rows appended")
    return result


def raw_import(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Import every extract into a new raw history behind the validity gate and overlap guard."""
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "raw")
    return import_raw_files(warehouse, src.sales_extract.select(*RAW_COLUMNS, "source_file", "file_row", "extracted_at"))


def consolidation_refresh(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Rebuild the enriched consolidation of all raw lines, log the refresh and stamp its time."""
    from rxledger.operators.enrichment import raw_lookup_enrich

    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "consolidation")
    result = raw_lookup_enrich(src)
    warehouse.log_action("RefreshConsolidation", "consolidation rebuilt")
    log.info("last refresh: %s", warehouse.last_action("RefreshConsolidation"))
    return result.orderBy("invoice_date", "transaction_id")


def split_product_master(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Write the product dimension without its area and return the brand dimension."""
    src = as_sources(spark, source)
    dim_brand, dim_product = split_product_master_of(src.product_sheet)
    Warehouse.scratch(spark, "products").overwrite("dim_product", dim_product)
    return dim_brand


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the loads compute, as one set-based
# statement over the source tables; used by the tests as an independent check.
INSERTED_LINES_CTE = TAGGED_PER_FILE_CTE.rstrip() + """
, landed AS (SELECT source_file, min(extracted_at) AS at FROM sales_extract GROUP BY source_file)
, flagged AS (
  SELECT t.*, CAST(regexp_extract(t.source_file, '(\\d{4})_\\d{2}\\.csv$', 1)
                   || regexp_extract(t.source_file, '\\d{4}_(\\d{2})\\.csv$', 1) AS INTEGER) AS file_month,
         t.reason IS NULL AND row_number() OVER (
           PARTITION BY CASE WHEN t.reason IS NULL THEN t.transaction_id END ORDER BY l.at, t.source_file) = 1
           AS inserted
  FROM tagged t JOIN landed l USING (source_file)
)
"""

MONTHLY_LOAD_SQL = INSERTED_LINES_CTE + """
SELECT source_file, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_clean,
       count(*) FILTER (WHERE inserted) AS rows_loaded,
       count(*) FILTER (WHERE reason IS NULL) - count(*) FILTER (WHERE inserted) AS rows_already_present,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_quarantined,
       CAST(coalesce(sum(gross_sales_eur - discount_eur - rebate_eur) FILTER (WHERE inserted), 0) AS DECIMAL(22,2))
         AS net_sales_loaded,
       max(month_key) FILTER (WHERE reason IS NULL) AS closed_through
FROM flagged GROUP BY source_file
"""

LATE_INVOICE_RESTATEMENT_SQL = INSERTED_LINES_CTE + """
SELECT source_file, month_key, count(*) AS rows,
       CAST(sum(gross_sales_eur - discount_eur - rebate_eur) AS DECIMAL(22,2)) AS net_sales_eur
FROM flagged WHERE inserted AND month_key < file_month GROUP BY source_file, month_key
"""

CLOSE_MONTHS_SQL = TAGGED_LINES_CTE + """
, m AS (SELECT max(month_key) AS m FROM tagged WHERE reason IS NULL)
SELECT month_key, CASE WHEN is_closed = 'Y' OR month_key <= (SELECT m FROM m) THEN 'Y' ELSE 'N' END AS is_closed
FROM calendar_sheet
"""

LAST_CLOSED_MONTH_SQL = (
    "WITH c AS (" + CLOSE_MONTHS_SQL + ") SELECT max(month_key) FILTER (WHERE is_closed = 'Y') AS last_closed FROM c"
)

SPLIT_PRODUCT_MASTER_SQL = "SELECT DISTINCT brand AS brand_name, therapeutic_area FROM product_sheet"

_FILE_MONTH_SQL = (
    "CAST(regexp_extract(source_file, '(\\d{4})_\\d{2}\\.csv$', 1) "
    "|| regexp_extract(source_file, '\\d{4}_(\\d{2})\\.csv$', 1) AS INTEGER)"
)


def _tagged_where(condition: str) -> str:
    return (
        TAGGED_LINES_CTE.replace(
            "WITH stripped AS",
            f"WITH sales_extract AS (SELECT * FROM main.sales_extract WHERE {condition}), stripped AS",
            1,
        )
        + "SELECT * FROM tagged"
    )


NEW_ROWS_ONLY_SQL = f"""
SELECT b.source_file, b.file_row, b.transaction_id
FROM ({_tagged_where(_FILE_MONTH_SQL + " = 202609")}) b
WHERE b.reason IS NULL
  AND b.transaction_id NOT IN (SELECT s.transaction_id FROM ({_tagged_where(_FILE_MONTH_SQL + " < 202609")}) s
                               WHERE s.reason IS NULL)
"""

HISTORICAL_LOAD_SQL = TAGGED_LINES_CTE + """
SELECT 'dim_calendar' AS table_name, (SELECT count(*) FROM calendar_sheet) AS rows
UNION ALL SELECT 'dim_brand', (SELECT count(*) FROM (SELECT DISTINCT brand, therapeutic_area FROM product_sheet))
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM product_sheet)
UNION ALL SELECT 'dim_territory', (SELECT count(*) FROM territory_sheet)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM customer_sheet)
UNION ALL SELECT 'dim_version', (SELECT count(*) FROM version_sheet)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM tagged WHERE reason IS NULL)
UNION ALL SELECT 'fact_plan', (SELECT count(*) FROM plan_sheet)
UNION ALL SELECT 'fact_market', (SELECT count(*) FROM market_sheet)
UNION ALL SELECT 'quarantine_sales', (SELECT count(*) FROM tagged WHERE reason IS NOT NULL)
"""

WAREHOUSE_SETUP_SQL = """
SELECT name, kind, CAST(columns AS INTEGER) AS columns,
       CASE WHEN name = 'dim_version' THEN (SELECT count(*) FROM version_sheet) ELSE 0 END AS rows
FROM (VALUES ('dim_calendar', 'table', 7), ('dim_brand', 'table', 2), ('dim_product', 'table', 9),
             ('dim_territory', 'table', 6), ('dim_customer', 'table', 5), ('dim_version', 'table', 4),
             ('fact_sales', 'table', 9), ('fact_plan', 'table', 6), ('fact_market', 'table', 5),
             ('quarantine_sales', 'table', 12), ('etl_log', 'table', 8), ('v_sales_enriched', 'view', 24),
             ('v_bva', 'view', 6)) t(name, kind, columns)
"""
