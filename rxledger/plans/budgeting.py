"""Drafting a budget from yearly targets, and comparing plan versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.operators.enrichment import ENRICHED_LINES_CTE, PLAN_GRAIN, actuals_at_plan_grain
from rxledger.plans.loading import stage
from rxledger.plans.planning import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, append_plan, name_taken, planning_warehouse_for_import
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import schema_of

# Cells of a brand are ranked within this many classes of their cut-off fractions.
FRACTION_CLASSES = 1024


def _cents(amount) -> F.Column:
    return (amount * 100).cast("decimal(19,0)")


def spread_targets(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Spread each brand's target over its cells in proportion to their net sales, exact to the cent.

    ``cells`` have brand, the plan grain, units and net_sales_eur above 0;
    ``targets`` have brand and target_eur above 0.  Shares are rounded down to
    the cent, and the cents left over go one each to the cells that lost the
    largest fractions, ties by month, product and territory.  Cells are ranked
    within classes of their fractions, and the classes are counted first, so no
    task ranks all cells of a brand.
    """
    cells = cells.withColumn("cents", _cents(F.col("net_sales_eur")))
    totals = cells.groupBy("brand").agg(F.sum("cents").cast("decimal(19,0)").alias("total"))
    totals = totals.join(targets.select("brand", _cents(F.col("target_eur")).alias("target")), "brand")
    shares = cells.join(totals, "brand").withColumn("share", F.expr("cents * target div total"))
    shares = shares.withColumn("lost", F.expr("CAST(cents * target % total AS DECIMAL(19,0))"))
    shares = shares.withColumn("class", F.expr(f"lost * {FRACTION_CLASSES} div total"))
    classes = shares.groupBy("brand", "class").agg(F.count("*").alias("n"), F.sum("share").alias("given"))
    above = Window.partitionBy("brand").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select(
        "brand", "class", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("ahead"), F.sum("given").over(Window.partitionBy("brand")).alias("given")
    )
    rank = F.row_number().over(Window.partitionBy("brand", "class").orderBy(F.desc("lost"), *PLAN_GRAIN))
    ranked = shares.join(classes, ["brand", "class"]).withColumn("rank", F.col("ahead") + rank)
    cents = F.col("share") + F.when(F.col("rank") <= F.col("target") - F.col("given"), 1).otherwise(0)
    # Rounded half away from zero in whole numbers.
    units = F.expr("(CAST(abs(units) AS DECIMAL(17,0)) * 2 * target + total) div (total * 2) * CAST(signum(units) AS INT)")
    return ranked.select(*PLAN_GRAIN, units.cast("bigint").alias("units"), (cents.cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("net_sales_eur"))


def budget_from_target(
    spark: SparkSession, source: "str | SourceTables", new_name: str = "Draft 2026", year: int = 2026, target_version: str = "Budget 2026"
) -> DataFrame:
    """Draft a budget for ``year``: each brand's total in ``target_version``, spread like the sales of the year before.

    The version is registered and its rows join the plan fact.  A name that is
    taken, case ignored, gives no rows and writes nothing.  A brand without
    sales in the year before, or without a target above 0, has no rows.
    """
    warehouse, src = planning_warehouse_for_import(spark, source)
    if name_taken(warehouse.read("dim_version"), new_name):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    brands = src.small("product_sheet", "sku_code", "brand")
    targets = src.plan_sheet.where(F.col("version") == target_version).join(brands, "sku_code").groupBy("brand")
    targets = targets.agg(F.sum("net_sales_eur").alias("target_eur")).where("target_eur > 0")
    past = actuals_at_plan_grain(spark, src).where(F.col("month_key").between(year * 100 - 99, year * 100 - 88) & (F.col("net_sales_eur") > 0))
    cells = stage(warehouse, past.withColumn("month_key", F.col("month_key") + 100).join(brands, "sku_code"), "cells")
    rows = spread_targets(cells, targets).withColumn("version_name", F.lit(new_name)).select(*SNAPSHOT_COLUMNS)
    rows = stage(warehouse, rows, "budget")
    append_plan(warehouse, rows, new_name)
    warehouse.append("dim_version", spark.createDataFrame([(new_name, "Budget", year, None)], schema_of("dim_version")))
    return rows


def plan_version_changes(
    spark: SparkSession, source: "str | SourceTables", base: str = "Budget 2026", new: str = "FC 2026-Q2"
) -> DataFrame:
    """What changed from one plan version to another, per month, product and territory.

    Repeated rows of a cell are added up.  A cell is 'added' or 'dropped' when
    only one version has it, 'changed' when units or net sales differ, else
    'same'.  The sheet is read once for both versions.
    """
    plan = as_sources(spark, source).plan_sheet.where(F.col("version").isin(base, new))

    def side(version: str, prefix: str):
        mine = F.col("version") == version
        return [
            F.count_if(mine).alias(f"{prefix}_rows"),
            F.sum(F.when(mine, F.col("units"))).cast("bigint").alias(f"{prefix}_units"),
            F.sum(F.when(mine, F.col("net_sales_eur"))).cast("decimal(22,2)").alias(f"{prefix}_net_sales_eur"),
        ]

    cells = plan.groupBy(*PLAN_GRAIN).agg(*side(base, "base"), *side(new, "new"))
    same = F.col("base_units").eqNullSafe(F.col("new_units")) & F.col("base_net_sales_eur").eqNullSafe(F.col("new_net_sales_eur"))
    change = F.when(F.col("base_rows") == 0, "added").when(F.col("new_rows") == 0, "dropped").when(same, "same").otherwise("changed")
    none = F.lit(0).cast("decimal(22,2)")
    difference = F.coalesce("new_net_sales_eur", none) - F.coalesce("base_net_sales_eur", none)
    return cells.select(
        *PLAN_GRAIN, "base_units", "base_net_sales_eur", "new_units", "new_net_sales_eur",
        difference.cast("decimal(22,2)").alias("net_sales_change_eur"), change.alias("change"),
    )


BUDGET_FROM_TARGET_SQL = ENRICHED_LINES_CTE + """
, c AS (SELECT a.month_key + 100 AS month_key, a.sku_code, a.territory_code, p.brand, a.units, CAST(a.net_sales_eur * 100 AS HUGEINT) AS w
        FROM actuals a JOIN product_sheet p USING (sku_code) WHERE a.month_key BETWEEN 202501 AND 202512 AND a.net_sales_eur > 0),
t AS (SELECT p.brand, CAST(sum(s.net_sales_eur) * 100 AS HUGEINT) AS t FROM plan_sheet s JOIN product_sheet p USING (sku_code)
      WHERE s.version = 'Budget 2026' GROUP BY p.brand HAVING sum(s.net_sales_eur) > 0),
s AS (SELECT c.*, t.t, sum(w) OVER (PARTITION BY c.brand)::HUGEINT AS total FROM c JOIN t USING (brand)),
f AS (SELECT *, w * t // total AS share, w * t % total AS lost FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY lost DESC, month_key, sku_code, territory_code) AS rank,
             t - sum(share) OVER (PARTITION BY brand)::HUGEINT AS left_over FROM f)
SELECT 'Draft 2026' AS version_name, month_key, sku_code, territory_code,
       CAST(sign(units) * ((2 * abs(units)::HUGEINT * t + total) // (2 * total)) AS BIGINT) AS units,
       CAST(CAST(share + CASE WHEN rank <= left_over THEN 1 ELSE 0 END AS DECIMAL(22,2)) / 100 AS DECIMAL(22,2)) AS net_sales_eur
FROM r WHERE NOT EXISTS (SELECT 1 FROM version_sheet WHERE upper(version_name) = 'DRAFT 2026')
"""

PLAN_VERSION_CHANGES_SQL = """
WITH s AS (SELECT version, month_key, sku_code, territory_code, CAST(sum(units) AS BIGINT) AS u, CAST(sum(net_sales_eur) AS DECIMAL(22,2)) AS n
           FROM plan_sheet GROUP BY ALL),
b AS (SELECT * FROM s WHERE version = 'Budget 2026'), f AS (SELECT * FROM s WHERE version = 'FC 2026-Q2')
SELECT coalesce(b.month_key, f.month_key) AS month_key, coalesce(b.sku_code, f.sku_code) AS sku_code,
       coalesce(b.territory_code, f.territory_code) AS territory_code, b.u AS base_units, b.n AS base_net_sales_eur,
       f.u AS new_units, f.n AS new_net_sales_eur, CAST(coalesce(f.n, 0) - coalesce(b.n, 0) AS DECIMAL(22,2)) AS net_sales_change_eur,
       CASE WHEN b.version IS NULL THEN 'added' WHEN f.version IS NULL THEN 'dropped'
            WHEN b.u IS DISTINCT FROM f.u OR b.n IS DISTINCT FROM f.n THEN 'changed' ELSE 'same' END AS change
FROM b FULL JOIN f ON b.month_key IS NOT DISTINCT FROM f.month_key AND b.sku_code IS NOT DISTINCT FROM f.sku_code
  AND b.territory_code IS NOT DISTINCT FROM f.territory_code
"""
