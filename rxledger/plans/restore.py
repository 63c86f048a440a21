"""Rebuilding a warehouse from the CSV sheets that an export left, and from nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.cleaning import RAW_COLUMNS
from rxledger.operators.enrichment import line_net, stack_plans
from rxledger.plans.loading import historical_load_into
from rxledger.sources.csv_extract import HEADER_RENAMES, HeaderError, snake_headers
from rxledger.sources.export import read_csv
from rxledger.sources.tables import SourceTables
from rxledger.sources.warehouse import TABLES, Warehouse


def _types(table: str, **more: str) -> dict[str, str]:
    return {c.name: c.type.simpleString() for c in TABLES[table]} | more


# Columns of each exported sheet, by their names in the warehouse.
SHEET_COLUMNS = {
    "export_calendar": _types("dim_calendar"),
    "export_products": _types("dim_product", therapeutic_area="string"),
    "export_customers": _types("dim_customer"),
    "export_territories": _types("dim_territory"),
    "export_sales_raw": dict.fromkeys(RAW_COLUMNS, "string") | {"source_file": "string", "file_row": "bigint", "extracted_at": "timestamp"},
    "export_budget": _types("fact_plan"),
    "export_forecast": _types("fact_plan"),
    "export_market": _types("fact_market"),
}

# What a column holds in every row when its sheet was exported without it.
DEFAULTS = {"export_calendar": {"is_closed": "N"}, "export_sales_raw": {"discount_eur": "0", "rebate_eur": "0"}}


def read_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The exported sheets below ``folder`` with typed columns, by export name.

    Headers match without regard to case and surrounding white space, in any
    order; further columns are left out.  Absent columns with a default get it;
    if any other is absent, all of them are named in one ``HeaderError``.
    """
    sheets, missing = {}, []
    for name, types in SHEET_COLUMNS.items():
        # With a marker for null that no field holds, quoted empty text stays text and only bare empty fields are null.
        sheet = snake_headers(read_csv(spark, f"{folder.rstrip('/')}/{name}", nullValue="\0"))
        defaults = {c: F.lit(value) for c, value in DEFAULTS.get(name, {}).items() if c not in sheet.columns}
        missing += [f"{name}.{c}" for c in types if c not in sheet.columns and c not in defaults]
        sheets[name] = sheet.withColumns(defaults) if defaults else sheet
    if missing:
        raise HeaderError(f"Header mismatch, missing columns: {missing}")
    return {name: sheets[name].select(*[F.col(c).cast(t).alias(c) for c, t in types.items()]) for name, types in SHEET_COLUMNS.items()}


def restore_warehouse(warehouse: Warehouse, folder: str, versions: DataFrame) -> DataFrame:
    """Load the sheets exported to ``folder`` as a full history, with ``versions`` as the plan versions.

    One row per table: its rows and, for facts, the exact sum of its net sales
    or market value, both read back from what was written.  Nothing is written
    unless every sheet has its columns.  A second run gives the same tables.
    """
    sheets = read_bundle(warehouse.spark, folder)
    delivered = {new: old for old, new in HEADER_RENAMES.items()}
    frames = {
        "calendar_sheet": sheets["export_calendar"],
        "product_sheet": sheets["export_products"],
        "customer_sheet": sheets["export_customers"],
        "territory_sheet": sheets["export_territories"],
        "sales_extract": sheets["export_sales_raw"],
        "plan_sheet": stack_plans(sheets["export_budget"], sheets["export_forecast"]),
        "market_sheet": sheets["export_market"],
    }
    frames = {name: df.withColumnsRenamed(delivered) for name, df in frames.items()}
    counts = historical_load_into(warehouse, SourceTables(warehouse.spark, frames | {"version_sheet": versions}))
    amounts = None
    for table, amount in (("fact_sales", line_net()), ("fact_plan", F.col("net_sales_eur")), ("fact_market", F.col("market_value_eur"))):
        total = warehouse.read(table).agg(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("amount_eur"))
        total = total.select(F.lit(table).alias("table_name"), "amount_eur")
        amounts = total if amounts is None else amounts.unionByName(total)
    return counts.join(amounts, "table_name", "left").select("table_name", "rows", "amount_eur")
