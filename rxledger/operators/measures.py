"""Measures over the sales, plan and market facts.

Facts have different grains, so they are never joined row to row.  Each fact
is first aggregated to the keys a question shares (region, brand, month ...)
and only the aggregates are joined, with a full outer join so cells that
exist on one side only survive (drill-across).

Which attribute reaches which fact:

================  =====  ======  ======
attribute         sales  budget  market
================  =====  ======  ======
calendar          yes    yes     yes
brand             yes    yes     yes
product (SKU)     yes    yes     no
territory/region  yes    yes     yes
customer/channel  yes    no      no
================  =====  ======  ======

Variance against budget counts budget only in the months in which the cell
has at least one sales line (lines netting to zero still count); sales of
months without budget stay in the numerator.  That needs the month inside
each cell, so it is computed at cell x month and collapsed afterwards; the
result does not add up across cells, which is intended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.ratios import safe_ratio, to_double
from rxledger.sources.tables import SourceTables


def year_of_month(month_key: str | Column = "month_key") -> Column:
    c = F.col(month_key) if isinstance(month_key, str) else month_key
    return F.floor(c / 100).cast("int")


def is_budget_version(version: str | Column = "version") -> Column:
    """Budget versions are those whose name starts with ``Budget``, case ignored."""
    c = F.col(version) if isinstance(version, str) else version
    return F.lower(c).startswith("budget")


def month_range(year: int, first_month: int = 1, last_month: int = 12) -> Column:
    return F.col("month_key").between(year * 100 + first_month, year * 100 + last_month)


def budget_lines(
    src: SourceTables, *, with_region: bool = False, with_brand: bool = False, version: str | None = None
) -> DataFrame:
    """Plan lines of ``version``, or else of every ``Budget...`` version (repeats all count).

    ``with_region`` adds region and country through the territory master
    (rows of unknown territory drop out); ``with_brand`` adds the brand
    through the product master (rows of unknown product drop out).
    """
    chosen = is_budget_version("version") if version is None else F.col("version") == version
    plan = src.plan_sheet.where(chosen).select(
        "month_key", "sku_code", "territory_code", "units", "net_sales_eur"
    )
    if with_region:
        plan = plan.join(src.small("territory_sheet", "territory_code", "region", "country"), "territory_code")
    if with_brand:
        plan = plan.join(
            src.small("product_sheet", "sku_code", "brand").withColumnRenamed("brand", "brand_name"), "sku_code"
        )
    return plan


def market_lines(src: SourceTables, *, with_region: bool = False) -> DataFrame:
    """Market rows with ``brand_name`` (repeats all count)."""
    market = src.market_sheet.select(
        "month_key", F.col("brand").alias("brand_name"), "territory_code", "market_units", "market_value_eur"
    )
    if with_region:
        market = market.join(
            src.small("territory_sheet", "territory_code", "region", "country"), "territory_code"
        )
    return market


def sales_sums(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales measures of enriched lines grouped by ``keys``."""
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_sales_eur").alias("net_sales"),
        F.sum("gross_margin_eur").alias("gross_margin"),
        F.sum("units").alias("units"),
    )


def drill_across(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of per-fact aggregates on shared keys (null keys match null)."""
    out = frames[0]
    for other in frames[1:]:
        right = other.select(
            *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in other.columns if c not in keys]
        )
        cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
        joined = out.join(right, cond, "full")
        keep = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
        rest = [c for c in out.columns if c not in keys] + [c for c in other.columns if c not in keys]
        out = joined.select(*keep, *rest)
    return out


def cell_month_sales(enriched: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Sales of each cell and month: the one pass over lines that cell measures share.

    Every measure of a cell (net sales, margin, budget in months with sales)
    is derived from this small aggregate, so the lines are read and shuffled
    once even when several measures need them.
    """
    return enriched.groupBy(*cell, "month_key").agg(
        F.sum("net_sales_eur").alias("_net"),
        F.sum("gross_margin_eur").alias("_margin"),
        F.count(F.lit(1)).alias("_lines"),
    )


def budget_in_sales_months(
    enriched: DataFrame | None, budget: DataFrame, cell: Sequence[str], sales_cm: DataFrame | None = None
) -> DataFrame:
    """Per cell: net sales and the budget of the months in which the cell has lines.

    Returns ``cell`` columns plus ``net_sales`` (all the cell's lines) and
    ``budget_in_sales_months`` (null when no such month has budget).  Pass
    ``sales_cm`` (from ``cell_month_sales``) to reuse an aggregate already
    built for other measures.
    """
    keys = [*cell, "month_key"]
    if sales_cm is None:
        sales_cm = cell_month_sales(enriched, cell)
    budget_cm = budget.groupBy(*keys).agg(F.sum("net_sales_eur").alias("_budget"))
    return (
        sales_cm.join(budget_cm, keys, "left")
        .groupBy(*cell)
        .agg(F.sum("_net").alias("net_sales"), F.sum("_budget").alias("budget_in_sales_months"))
    )


def variance(net: str | Column, plan: str | Column) -> Column:
    """(net - plan) / plan; null when the plan is null or 0."""
    n = to_double(net)
    p = to_double(plan)
    return safe_ratio(n - p, p)


def with_every(rows: DataFrame, name: str, master: DataFrame, column: str, total: bool = False) -> DataFrame:
    """Repeat each row for every value that a master has in ``column``, and with ``total`` once more for null.

    Values come from a master's short list of categories, such as brands or regions.
    """
    values = master.agg(F.collect_set(column)).scalar()
    if total:
        values = F.concat(values, F.array(F.lit(None).cast("string")))
    return rows.withColumn(name, F.explode(values))
