"""Enriched views over the clean sales fact and the plans.

``sales_enriched`` is the line-level view every sales measure reads: the
clean fact joined to product, brand, customer, the customer's current
territory and the calendar.  Dimensions are joined with a broadcast when
Spark's size check allows it (``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution at run time), so the fact is not shuffled for enrichment;
a dimension beyond the threshold is joined with a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import WHITESPACE as _WS
from rxledger.functions.parse import parse_amount, parse_iso_date, parse_optional_amount, parse_units
from rxledger.operators.cleaning import TAGGED_LINES_CTE
from rxledger.sources.tables import SourceTables, as_sources

ENRICHED_COLUMNS = (
    "transaction_id",
    "invoice_date",
    "month_key",
    "year",
    "quarter",
    "sku_code",
    "sku_name",
    "brand_name",
    "therapeutic_area",
    "customer_code",
    "customer_name",
    "channel",
    "territory_code",
    "territory_name",
    "region",
    "country",
    "sales_rep",
    "units",
    "gross_sales_eur",
    "discount_eur",
    "rebate_eur",
    "net_sales_eur",
    "cogs_eur",
    "gross_margin_eur",
)

PLAN_GRAIN = ("month_key", "sku_code", "territory_code")


def line_net(gross: str = "gross_sales_eur", discount: str = "discount_eur", rebate: str = "rebate_eur"):
    """Net sales of a line: gross minus discount minus rebate, exact decimal."""
    return F.col(gross) - F.col(discount) - F.col(rebate)


def sales_enriched_of(src: SourceTables) -> DataFrame:
    products = src.small(
        "product_sheet", "sku_code", "sku_name", "brand", "therapeutic_area", "cogs_per_unit_eur"
    ).withColumnRenamed("brand", "brand_name")
    customers = src.small("customer_sheet", "customer_code", "customer_name", "channel", "territory_code")
    territories = src.small(
        "territory_sheet", "territory_code", "territory_name", "region", "country", "sales_rep"
    )
    calendar = src.small("calendar_sheet", "month_key", "year", "quarter")
    net = line_net().cast("decimal(18,2)")
    cogs = (F.col("units") * F.col("cogs_per_unit_eur")).cast("decimal(18,2)")
    return (
        src.clean.join(products, "sku_code")
        .join(customers, "customer_code")
        .join(territories, "territory_code")
        .join(calendar, "month_key")
        .withColumn("net_sales_eur", net)
        .withColumn("cogs_eur", cogs)
        .withColumn("gross_margin_eur", (F.col("net_sales_eur") - F.col("cogs_eur")).cast("decimal(18,2)"))
        .select(*ENRICHED_COLUMNS)
    )


def sales_enriched(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Clean invoice lines with product, brand, customer, territory and calendar attributes.

    Adds net sales (gross - discount - rebate), cost of goods (units times
    unit cost, null when the cost is unknown) and gross margin.  Lines whose
    product, customer, territory or month is missing from its master are not
    in the view.
    """
    return as_sources(spark, source).enriched


def plan_enriched(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Every budget and forecast line with its brand and region (null when unknown)."""
    src = as_sources(spark, source)
    products = src.small("product_sheet", "sku_code", "brand").withColumnRenamed("brand", "brand_name")
    territories = src.small("territory_sheet", "territory_code", "region")
    return (
        src.plan_sheet.withColumnRenamed("version", "version_name")
        .join(products, "sku_code", "left")
        .join(territories, "territory_code", "left")
        .select(
            "version_name", "month_key", "sku_code", "territory_code", "units", "net_sales_eur",
            "brand_name", "region",
        )
    )


def actuals_at_plan_grain_of(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and exact net sales of clean lines by month, product and the customer's territory."""
    return (
        clean.join(customers.select("customer_code", "territory_code"), "customer_code")
        .groupBy(*PLAN_GRAIN)
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum(line_net()).cast("decimal(22,2)").alias("net_sales_eur"),
        )
    )


def actuals_at_plan_grain(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Clean sales summed to the plan grain: month x product x customer's territory."""
    src = as_sources(spark, source)
    return actuals_at_plan_grain_of(src.clean, src.small("customer_sheet", "customer_code", "territory_code"))


def stack_plans(*sheets: DataFrame) -> DataFrame:
    """Budget and forecast sheets as one plan fact: aligned by column name, repeats kept."""
    out = sheets[0]
    for sheet in sheets[1:]:
        out = out.unionByName(sheet, allowMissingColumns=True)
    return out


def bva_long_of(src: SourceTables) -> DataFrame:
    actual = actuals_at_plan_grain(src.spark, src).withColumn("version_name", F.lit("Actual"))
    plans = src.plan_sheet.select(
        F.col("version").alias("version_name"),
        *PLAN_GRAIN,
        F.col("units").cast("bigint").alias("units"),
        F.col("net_sales_eur").cast("decimal(22,2)").alias("net_sales_eur"),
    )
    cols = ["version_name", *PLAN_GRAIN, "units", "net_sales_eur"]
    return actual.select(*cols).unionByName(plans.select(*cols))


def bva_long(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Actuals at plan grain labelled ``Actual`` stacked with every plan line, repeats kept."""
    return bva_long_of(as_sources(spark, source))


def version_totals(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Rows and exact net sales per version of the long actual-plus-plan table, by name."""
    return (
        bva_long(spark, source)
        .groupBy("version_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("net_sales_eur").cast("decimal(22,2)").alias("net_sales_eur"),
        )
        .orderBy("version_name")
    )


def control_totals(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Line count, units and exact net sales of the clean sales fact."""
    clean = as_sources(spark, source).clean
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum(line_net()).cast("decimal(22,2)").alias("net_sales_eur"),
    )


def monthly_totals(spark: SparkSession, source: "str | SourceTables", from_month: int = 202601) -> DataFrame:
    """Enriched line count and exact net sales per month from ``from_month`` on."""
    return (
        as_sources(spark, source)
        .enriched.where(F.col("month_key") >= from_month)
        .groupBy("month_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("net_sales_eur").cast("decimal(22,2)").alias("net_sales_eur"),
        )
    )


def split_product_master_of(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(brand dimension, product dimension) from the product master."""
    dim_brand = products.select(F.col("brand").alias("brand_name"), "therapeutic_area").distinct()
    dim_product = products.drop("therapeutic_area").withColumnRenamed("brand", "brand_name")
    return dim_brand, dim_product


def consolidation_refresh_lines(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Every raw line with case-insensitive lookups and the adjacent-duplicate flag (no logging)."""
    return raw_lookup_enrich(as_sources(spark, source))


def raw_lookup_enrich(src: SourceTables) -> DataFrame:
    """Raw, uncleaned lines with lookups that ignore case but not padding.

    Brand and area come from the product whose code equals the upper-cased
    raw code, channel from the customer likewise, region and representative
    from that customer's territory.  Unmatched lookups give null; no line is
    dropped.
    """
    from rxledger.operators.cleaning import adjacent_flag_of

    raw = src.sales_extract
    products = src.small("product_sheet", "sku_code", "brand", "therapeutic_area").select(
        F.col("sku_code").alias("_p_sku"), "brand", "therapeutic_area"
    )
    customers = src.small("customer_sheet", "customer_code", "channel", "territory_code").select(
        F.col("customer_code").alias("_c_code"), "channel", F.col("territory_code").alias("_c_terr")
    )
    territories = src.small("territory_sheet", "territory_code", "region", "sales_rep").select(
        F.col("territory_code").alias("_t_terr"), "region", "sales_rep"
    )
    net = (
        parse_amount("gross_sales_eur", 18)
        - parse_optional_amount("discount_eur", 18)
        - parse_optional_amount("rebate_eur", 18)
    ).cast("decimal(18,2)")
    return (
        adjacent_flag_of(raw, keep_all=True)
        .join(products, F.upper("sku_code") == F.col("_p_sku"), "left")
        .join(customers, F.upper("customer_code") == F.col("_c_code"), "left")
        .join(territories, F.col("_c_terr") == F.col("_t_terr"), "left")
        .select(
            "source_file",
            "file_row",
            "transaction_id",
            parse_iso_date("invoice_date").alias("invoice_date"),
            "sku_code",
            "customer_code",
            "brand",
            "therapeutic_area",
            "channel",
            "region",
            "sales_rep",
            parse_units("units").alias("units"),
            net.alias("net_sales_eur"),
            "dup_flag",
        )
    )


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) for the enriched view and plan-grain actuals, used by
# the tests as an independent check; it extends the tagging CTE.

ENRICHED_LINES_CTE = TAGGED_LINES_CTE.rstrip() + """, enriched AS (
  SELECT t.transaction_id, t.invoice_date, t.month_key, c.year, c.quarter, t.sku_code, p.sku_name,
         p.brand AS brand_name, p.therapeutic_area, t.customer_code, cu.customer_name, cu.channel,
         cu.territory_code, te.territory_name, te.region, te.country, te.sales_rep, t.units,
         t.gross_sales_eur, t.discount_eur, t.rebate_eur,
         CAST(t.gross_sales_eur - t.discount_eur - t.rebate_eur AS DECIMAL(18,2)) AS net_sales_eur,
         CAST(t.units * p.cogs_per_unit_eur AS DECIMAL(18,2)) AS cogs_eur,
         CAST(t.gross_sales_eur - t.discount_eur - t.rebate_eur - CAST(t.units * p.cogs_per_unit_eur AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_margin_eur
  FROM tagged t
  JOIN product_sheet p ON t.sku_code = p.sku_code
  JOIN customer_sheet cu ON t.customer_code = cu.customer_code
  JOIN territory_sheet te ON cu.territory_code = te.territory_code
  JOIN calendar_sheet c ON t.month_key = c.month_key
  WHERE t.reason IS NULL
), actuals AS (
  SELECT t.month_key, t.sku_code, cu.territory_code, CAST(sum(t.units) AS BIGINT) AS units,
         CAST(sum(t.gross_sales_eur - t.discount_eur - t.rebate_eur) AS DECIMAL(22,2)) AS net_sales_eur
  FROM tagged t JOIN customer_sheet cu ON t.customer_code = cu.customer_code
  WHERE t.reason IS NULL
  GROUP BY t.month_key, t.sku_code, cu.territory_code
)
"""

SALES_ENRICHED_SQL = ENRICHED_LINES_CTE + "SELECT * FROM enriched"
ACTUALS_AT_PLAN_GRAIN_SQL = ENRICHED_LINES_CTE + "SELECT * FROM actuals"
BVA_LONG_SQL = ENRICHED_LINES_CTE + """
SELECT 'Actual' AS version_name, month_key, sku_code, territory_code, units, net_sales_eur FROM actuals
UNION ALL
SELECT version, month_key, sku_code, territory_code, CAST(units AS BIGINT), CAST(net_sales_eur AS DECIMAL(22,2))
FROM plan_sheet
"""
VERSION_TOTALS_SQL = (
    "WITH b AS (" + BVA_LONG_SQL + ") SELECT version_name, count(*) AS rows, "
    "CAST(sum(net_sales_eur) AS DECIMAL(22,2)) AS net_sales_eur FROM b GROUP BY version_name"
)
CONTROL_TOTALS_SQL = TAGGED_LINES_CTE + """
SELECT count(*) AS rows, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(gross_sales_eur - discount_eur - rebate_eur) AS DECIMAL(22,2)) AS net_sales_eur
FROM tagged WHERE reason IS NULL
"""
MONTHLY_TOTALS_SQL = ENRICHED_LINES_CTE + """
SELECT month_key, count(*) AS rows, CAST(sum(net_sales_eur) AS DECIMAL(22,2)) AS net_sales_eur
FROM enriched WHERE month_key >= 202601 GROUP BY month_key
"""

PLAN_ENRICHED_SQL = """
SELECT pl.version AS version_name, pl.month_key, pl.sku_code, pl.territory_code, pl.units, pl.net_sales_eur,
       p.brand AS brand_name, te.region
FROM plan_sheet pl LEFT JOIN product_sheet p ON pl.sku_code = p.sku_code
LEFT JOIN territory_sheet te ON pl.territory_code = te.territory_code
"""

CONSOLIDATION_REFRESH_SQL = f"""
WITH amounts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(gross_sales_eur, '{_WS}'), '-?\\d+(\\.\\d{{1,2}})?')
         THEN TRY_CAST(trim(gross_sales_eur, '{_WS}') AS DECIMAL(18,2)) END AS g,
    CASE WHEN discount_eur IS NULL OR trim(discount_eur, '{_WS}') = '' THEN 0
         WHEN regexp_full_match(trim(discount_eur, '{_WS}'), '-?\\d+(\\.\\d{{1,2}})?')
         THEN TRY_CAST(trim(discount_eur, '{_WS}') AS DECIMAL(18,2)) END AS di,
    CASE WHEN rebate_eur IS NULL OR trim(rebate_eur, '{_WS}') = '' THEN 0
         WHEN regexp_full_match(trim(rebate_eur, '{_WS}'), '-?\\d+(\\.\\d{{1,2}})?')
         THEN TRY_CAST(trim(rebate_eur, '{_WS}') AS DECIMAL(18,2)) END AS rb
  FROM sales_extract)
SELECT r.source_file, r.file_row, r.transaction_id,
       CASE WHEN regexp_full_match(trim(r.invoice_date, '{_WS}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN CAST(try_strptime(trim(r.invoice_date, '{_WS}'), '%Y-%m-%d') AS DATE) END AS invoice_date,
       r.sku_code, r.customer_code, p.brand, p.therapeutic_area, c.channel, t.region, t.sales_rep,
       CASE WHEN regexp_full_match(trim(r.units, '{_WS}'), '-?\\d+') THEN TRY_CAST(trim(r.units, '{_WS}') AS INTEGER) END
         AS units,
       CAST(r.g - r.di - r.rb AS DECIMAL(18,2)) AS net_sales_eur,
       coalesce(r.transaction_id IS NOT NULL AND lag(r.transaction_id) OVER (
         PARTITION BY r.invoice_date ORDER BY r.transaction_id NULLS FIRST, r.source_file, r.file_row) = r.transaction_id,
         false) AS dup_flag
FROM amounts r
LEFT JOIN product_sheet p ON upper(r.sku_code) = p.sku_code
LEFT JOIN customer_sheet c ON upper(r.customer_code) = c.customer_code
LEFT JOIN territory_sheet t ON c.territory_code = t.territory_code
"""
