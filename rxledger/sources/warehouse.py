"""The warehouse: Parquet tables under one root folder, with fixed schemas.

Tables and their rules (primary keys, foreign keys, NOT NULL, text lengths,
decimal precision) are declared once here.  Plain Parquet enforces none of
them, so ``rxledger.operators.quality.constraint_violations`` checks them
with queries before anything is written.

Facts are partitioned by ``month_key`` so month-bounded reads prune files;
quarantine is partitioned by ``source_file`` so a rerun of one extract
replaces exactly that extract's rejects (dynamic partition overwrite).

Tables that are rewritten in place (calendar, versions) are written as a new
copy and then switched to through a small pointer table, so a failure half
way leaves the previous copy current.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.sources.tables import SourceTables


@dataclass(frozen=True)
class Col:
    name: str
    type: T.DataType
    nullable: bool = True
    length: int | None = None


def _s(name: str, length: int, nullable: bool = False) -> Col:
    return Col(name, T.StringType(), nullable, length)


DEC_10_2 = T.DecimalType(10, 2)
DEC_12_2 = T.DecimalType(12, 2)

# Warehouse tables: columns with type, nullability and maximum text length.
TABLES: dict[str, tuple[Col, ...]] = {
    "dim_calendar": (
        Col("month_key", T.IntegerType(), False),
        Col("month_start", T.DateType(), False),
        _s("month_name", 8),
        Col("year", T.IntegerType(), False),
        _s("quarter", 2),
        _s("fiscal_period", 10),
        _s("is_closed", 1),
    ),
    "dim_brand": (_s("brand_name", 30), _s("therapeutic_area", 20)),
    "dim_product": (
        _s("sku_code", 10),
        _s("sku_name", 60),
        _s("brand_name", 30),
        _s("form_strength", 30, True),
        Col("launch_date", T.DateType()),
        Col("loe_date", T.DateType()),
        Col("list_price_eur", DEC_10_2),
        Col("cogs_per_unit_eur", DEC_10_2),
        _s("status", 10, True),
    ),
    "dim_territory": (
        _s("territory_code", 5),
        _s("territory_name", 30),
        _s("region", 12),
        _s("country", 12),
        _s("sales_rep", 40, True),
        Col("rep_start_date", T.DateType()),
    ),
    "dim_customer": (
        _s("customer_code", 6),
        _s("customer_name", 80),
        _s("channel", 20),
        _s("territory_code", 5),
        _s("city", 30, True),
    ),
    "dim_version": (
        _s("version_name", 20),
        _s("version_type", 10),
        Col("plan_year", T.IntegerType(), False),
        Col("cutoff_month", T.IntegerType()),
    ),
    "fact_sales": (
        _s("transaction_id", 12),
        Col("invoice_date", T.DateType(), False),
        Col("month_key", T.IntegerType(), False),
        _s("sku_code", 10),
        _s("customer_code", 6),
        Col("units", T.IntegerType(), False),
        Col("gross_sales_eur", DEC_12_2, False),
        Col("discount_eur", DEC_12_2, False),
        Col("rebate_eur", DEC_12_2, False),
    ),
    "fact_plan": (
        _s("version_name", 20),
        Col("month_key", T.IntegerType(), False),
        _s("sku_code", 10),
        _s("territory_code", 5),
        Col("units", T.IntegerType(), False),
        Col("net_sales_eur", DEC_12_2, False),
    ),
    "fact_market": (
        Col("month_key", T.IntegerType(), False),
        _s("brand_name", 30),
        _s("territory_code", 5),
        Col("market_units", T.IntegerType(), False),
        Col("market_value_eur", DEC_12_2, False),
    ),
    "quarantine_sales": (
        # The eight values as delivered, so that a rejected line can be repaired and loaded again.
        _s("transaction_id", 12, True),
        Col("invoice_date", T.StringType()),
        Col("month_key", T.IntegerType()),
        _s("sku_code", 20, True),
        _s("customer_code", 20, True),
        Col("units", T.StringType()),
        Col("gross_sales_eur", T.StringType()),
        Col("discount_eur", T.StringType()),
        Col("rebate_eur", T.StringType()),
        _s("reason", 60),
        _s("source_file", 80, True),
        Col("loaded_at", T.TimestampType(), False),
    ),
    "etl_log": (
        Col("run_id", T.LongType(), False),
        Col("run_at", T.TimestampType(), False),
        _s("source_file", 80),
        Col("rows_read", T.LongType()),
        Col("rows_loaded", T.LongType()),
        Col("rows_quarantined", T.LongType()),
        _s("status", 10),
        _s("message", 255, True),
    ),
}

# Primary keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_calendar": ("month_key",),
    "dim_brand": ("brand_name",),
    "dim_product": ("sku_code",),
    "dim_territory": ("territory_code",),
    "dim_customer": ("customer_code",),
    "dim_version": ("version_name",),
    "fact_sales": ("transaction_id",),
    "fact_plan": ("version_name", "month_key", "sku_code", "territory_code"),
    "fact_market": ("month_key", "brand_name", "territory_code"),
    "etl_log": ("run_id",),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_product", "brand_name", "dim_brand", "brand_name"),
    ("dim_customer", "territory_code", "dim_territory", "territory_code"),
    ("fact_sales", "month_key", "dim_calendar", "month_key"),
    ("fact_sales", "sku_code", "dim_product", "sku_code"),
    ("fact_sales", "customer_code", "dim_customer", "customer_code"),
    ("fact_plan", "version_name", "dim_version", "version_name"),
    ("fact_plan", "month_key", "dim_calendar", "month_key"),
    ("fact_plan", "sku_code", "dim_product", "sku_code"),
    ("fact_plan", "territory_code", "dim_territory", "territory_code"),
    ("fact_market", "month_key", "dim_calendar", "month_key"),
    ("fact_market", "brand_name", "dim_brand", "brand_name"),
    ("fact_market", "territory_code", "dim_territory", "territory_code"),
)

# Plan versions every new warehouse starts with: (name, type, plan year, cutoff month).
SEEDED_VERSIONS = (
    ("Budget 2024", "Budget", 2024, None),
    ("Budget 2025", "Budget", 2025, None),
    ("Budget 2026", "Budget", 2026, None),
    ("FC 2026-Q1", "Forecast", 2026, 202603),
    ("FC 2026-Q2", "Forecast", 2026, 202606),
)

ACTION_LOG = (
    Col("logged_at", T.TimestampType(), False),
    _s("action", 40),
    _s("user_name", 40, True),
    _s("message", 255, True),
)

_FACT_SALES = TABLES["fact_sales"]

# Tables that the jobs keep for themselves, beside those that reports read.
BOOKKEEPING: dict[str, tuple[Col, ...]] = {
    "action_log": ACTION_LOG,
    # Which line of which extract each stored id came from.
    "load_journal": (
        _s("transaction_id", 12),
        _s("source_file", 80),
        Col("file_row", T.LongType(), False),
        Col("month_key", T.IntegerType(), False),
        Col("net_sales_eur", T.DecimalType(18, 2), False),
    ),
    # Clean lines that were kept out because an earlier extract had their id.
    "held_lines": (*_FACT_SALES, _s("source_file", 80), Col("file_row", T.LongType(), False), Col("extracted_at", T.TimestampType())),
    # Every version of the customer master's rows, the current one without an end.
    "customer_history": (*TABLES["dim_customer"], Col("valid_from", T.DateType(), False), Col("valid_to", T.DateType())),
    # Files that an inbox stream has met, and whether their extract is loaded.
    "inbox_arrivals": (_s("extract", 1000), _s("path", 1000), Col("loaded", T.BooleanType(), False)),
}

# Columns stored with a table for jobs that trace its rows back to an extract; reports don't see them.
TRACES: dict[str, tuple[Col, ...]] = {"quarantine_sales": (Col("file_row", T.LongType()),)}

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
    ]
)


def schema_of(table: str, traces: bool = False) -> T.StructType:
    cols = BOOKKEEPING.get(table) or TABLES[table]
    cols = (*cols, *TRACES.get(table, ())) if traces else cols
    return T.StructType([T.StructField(c.name, c.type, c.nullable) for c in cols])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to a table's columns, in order; missing columns that only trace rows back are null."""
    missing = {c.name for c in TRACES.get(table, ())} - set(df.columns)
    return df.select(
        *[(F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema_of(table, traces=True).fields]
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and scratch tables below it, never to a
    machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class Warehouse:
    """Parquet tables under ``root``: ``<root>/<table>``."""

    PARTITIONS = {
        "fact_sales": ("month_key",),
        "fact_plan": ("version_name",),
        "quarantine_sales": ("source_file",),
        "load_journal": ("source_file",),
        "held_lines": ("source_file",),
    }
    VERSIONED = ("dim_calendar", "dim_version", "dim_customer", "customer_history")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in the shared work folder (one per run)."""
        return cls(spark, f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    # -- locations -------------------------------------------------------
    def path(self, table: str) -> str:
        if table in self.VERSIONED:
            current = self._current_location(table)
            if current:
                return current
        return f"{self.root}/{table}"

    def _current_location(self, table: str) -> str | None:
        ptr = self.read_or_none(f"{self.root}/_pointers")
        if ptr is None:
            return None
        row = ptr.where(F.col("table_name") == table).agg(F.max_by("location", "seq")).first()
        return row[0] if row else None

    def read_or_none(self, path: str) -> DataFrame | None:
        """The table at ``path``, or None if there is none yet; any other read error is raised."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    # -- reads -----------------------------------------------------------
    def current(self, table: str) -> DataFrame:
        """The current copy of a table written with ``switch``."""
        location = self._current_location(table)
        if location is None:
            raise FileNotFoundError(f"{table} has no current copy under {self.root}")
        return self.spark.read.parquet(location)

    def exists(self, table: str) -> bool:
        return self.read_or_none(self.path(table)) is not None

    def read(self, table: str) -> DataFrame:
        df = self.read_or_none(self.path(table))
        if df is None:
            schema = schema_of(table)
            return self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema_of(table).fields])

    def read_traced(self, table: str) -> DataFrame:
        """A table with the columns that trace its rows back to an extract."""
        schema = schema_of(table, traces=True)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.names)

    def tables(self) -> SourceTables:
        """The loaded tables for measures, reports and checks, which then clean nothing again.

        Their sales are ``fact_sales``, stored by month, so a report reads its months only.
        """
        brands = self.read("dim_brand")
        tables = SourceTables(
            self.spark,
            {
                "customer_sheet": self.read("dim_customer"),
                "territory_sheet": self.read("dim_territory"),
                "product_sheet": self.read("dim_product").join(brands, "brand_name", "left").withColumnRenamed("brand_name", "brand"),
                "calendar_sheet": self.read("dim_calendar"),
                "version_sheet": self.read("dim_version"),
                "plan_sheet": self.read("fact_plan").withColumnRenamed("version_name", "version"),
                "market_sheet": self.read("fact_market").withColumnRenamed("brand_name", "brand"),
            },
        )
        clean = self.read("fact_sales")
        # Rejects are stored as text; what can't be read as a value of the fact is null here.
        rejects = self.read("quarantine_sales").select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in clean.schema.fields], "reason"
        )
        return tables.with_sales(clean=clean, tagged=clean.withColumn("reason", F.lit(None).cast("string")).unionByName(rejects))

    # -- writes ----------------------------------------------------------
    def overwrite(self, table: str, df: DataFrame) -> None:
        df = conform(df, table)
        if table in self.VERSIONED:
            self.switch(table, df)
            return
        self._writer(table, df, "overwrite").parquet(self.path(table))

    def _writer(self, table: str, df: DataFrame, mode: str):
        """A writer whose tasks each hold few partitions of the table, so that it gets few and well-filled files."""
        parts = self.PARTITIONS.get(table)
        return df.hint("rebalance", *parts).write.mode(mode).partitionBy(*parts) if parts else df.write.mode(mode)

    def append(self, table: str, df: DataFrame) -> None:
        df = conform(df, table)
        if table in self.VERSIONED:
            self.switch(table, self.read(table).unionByName(df))
            return
        self._writer(table, df, "append").parquet(self.path(table))

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (a rerun replaces its own rows)."""
        self._writer(table, conform(df, table), "overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    def empty_partitions(self, table: str, values: DataFrame) -> None:
        """Empty the partitions of ``table`` named in ``values``, which has its partition columns."""
        stored = self.read_or_none(self.path(table))
        if stored is None:
            return
        folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
        found = stored.select(*self.PARTITIONS[table], folder.alias("_folder")).distinct()
        nothing = self.spark.createDataFrame([], schema_of(table, traces=True)).drop(*self.PARTITIONS[table])
        for row in found.join(values, list(self.PARTITIONS[table]), "left_semi").select("_folder").distinct().collect():
            nothing.write.mode("overwrite").parquet(unquote(row[0]))

    def replace_files(self, table: str, df: DataFrame, files: DataFrame) -> None:
        """Make ``df`` all that a table partitioned by ``source_file`` has of ``files``, also where nothing is left."""
        counts = df.groupBy("source_file").agg(F.count("*").alias("n"))
        # Names of extracts, not data.
        found = files.select("source_file").distinct().join(counts, "source_file", "left").collect()
        if any(row["n"] for row in found):
            self.replace_partitions(table, df)
        if gone := [(row["source_file"],) for row in found if not row["n"]]:
            self.empty_partitions(table, self.spark.createDataFrame(gone, "source_file string"))

    def switch(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as a new copy of ``table``, then make that copy current."""
        location = f"{self.root}/{table}@{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(location)
        ptr = self.read_or_none(f"{self.root}/_pointers")
        seq = 0 if ptr is None else (ptr.agg(F.max("seq")).first()[0] or 0) + 1
        self.spark.createDataFrame([(table, location, seq)], POINTER_SCHEMA).write.mode("append").parquet(
            f"{self.root}/_pointers"
        )

    # -- logs ------------------------------------------------------------
    def log_run(
        self,
        source_file: str,
        rows_read: int | None,
        rows_loaded: int | None,
        rows_quarantined: int | None,
        status: str,
        message: str = "",
        run_at: datetime | None = None,
    ) -> None:
        """Append one row to ``etl_log``; counts are null on failure, the message is cut to 255."""
        self.log_runs([(source_file, rows_read, rows_loaded, rows_quarantined, status, message)], run_at)

    def log_runs(self, runs: list[tuple], run_at: datetime | None = None) -> None:
        """Append rows (source_file, rows_read, rows_loaded, rows_quarantined, status, message) to ``etl_log`` in one write."""
        last, at = self.read("etl_log").agg(F.max("run_id")).first()[0] or 0, run_at or utc_now()
        rows = [(last + i, at, *run[:5], run[5][:255]) for i, run in enumerate(runs, 1)]
        self.append("etl_log", self.spark.createDataFrame(rows, schema_of("etl_log")))

    def log_action(self, action: str, message: str, user: str | None = None, at: datetime | None = None) -> None:
        """Append one row (time, action, user, message) to the action log."""
        import getpass

        who = user if user is not None else getpass.getuser()
        row = (at or utc_now(), action[:40], who[:40], message[:255])
        self.spark.createDataFrame([row], schema_of("action_log")).write.mode("append").parquet(
            f"{self.root}/action_log"
        )

    def last_action(self, action: str) -> datetime | None:
        """Time of the latest logged ``action`` (the "last refresh" stamp)."""
        log = self.read_or_none(f"{self.root}/action_log")
        if log is None:
            return None
        return log.where(F.col("action") == action).agg(F.max("logged_at")).first()[0]
