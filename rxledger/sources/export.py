"""CSV exports: the source bundle and actuals at plan grain for the planning team.

Each dataset is written as one folder of UTF-8 CSV part files with a header
(one folder per dataset, written in parallel by the executors) and read back
to confirm what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.enrichment import ACTUALS_AT_PLAN_GRAIN_SQL, actuals_at_plan_grain
from rxledger.operators.measures import is_budget_version
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import work_root


# Values are written and read exactly as held: Spark's CSV writer would
# otherwise trim leading and trailing spaces, silently repairing padded codes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None, **options: str) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS, **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def bundle_datasets(src: SourceTables) -> dict[str, DataFrame]:
    """The eight datasets of the source bundle, keyed by their export name."""
    budget = is_budget_version("version")
    return {
        "export_calendar": src.calendar_sheet,
        "export_products": src.product_sheet,
        "export_customers": src.customer_sheet,
        "export_territories": src.territory_sheet,
        "export_sales_raw": src.sales_extract,
        "export_budget": src.plan_sheet.where(budget),
        "export_forecast": src.plan_sheet.where(~budget | F.col("version").isNull()),
        "export_market": src.market_sheet,
    }


def export_bundle(spark: SparkSession, src: SourceTables, out_dir: str) -> DataFrame:
    """Write every dataset under ``out_dir`` and return the data rows read back per file."""
    parts = []
    for name, df in bundle_datasets(src).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, schema=",".join(f"`{c}` string" for c in df.columns))
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_csv_bundle(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Export the eight source datasets as CSV with headers into the shared work folder."""
    import uuid

    out_dir = f"{work_root(spark)}/export-{uuid.uuid4().hex[:12]}"
    return export_bundle(spark, as_sources(spark, source), out_dir)


ACTUALS_CSV_SCHEMA = "month_key int, sku_code string, territory_code string, units bigint, net_sales_eur decimal(22,2)"


def export_actuals(spark: SparkSession, src: SourceTables, path: str) -> DataFrame:
    """Write actuals at plan grain as CSV and return them read back with their types."""
    write_csv(actuals_at_plan_grain(spark, src), path)
    return read_csv(spark, path, schema=ACTUALS_CSV_SCHEMA)


def plan_actuals_export(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Export actual sales at plan grain as a CSV dataset for the planning team."""
    import uuid

    path = f"{work_root(spark)}/plan-actuals-{uuid.uuid4().hex[:12]}"
    return export_actuals(spark, as_sources(spark, source), path)


# SQL (DuckDB dialect) for what the actuals export reads back, used by the
# tests as an independent check.
PLAN_ACTUALS_EXPORT_SQL = ACTUALS_AT_PLAN_GRAIN_SQL

EXPORT_CSV_BUNDLE_SQL = """
SELECT 'export_calendar' AS file_name, (SELECT count(*) FROM calendar_sheet) AS rows
UNION ALL SELECT 'export_products', (SELECT count(*) FROM product_sheet)
UNION ALL SELECT 'export_customers', (SELECT count(*) FROM customer_sheet)
UNION ALL SELECT 'export_territories', (SELECT count(*) FROM territory_sheet)
UNION ALL SELECT 'export_sales_raw', (SELECT count(*) FROM sales_extract)
UNION ALL SELECT 'export_budget', (SELECT count(*) FROM plan_sheet WHERE lower(version) LIKE 'budget%')
UNION ALL SELECT 'export_forecast', (SELECT count(*) FROM plan_sheet WHERE NOT coalesce(lower(version) LIKE 'budget%', false))
UNION ALL SELECT 'export_market', (SELECT count(*) FROM market_sheet)
"""
