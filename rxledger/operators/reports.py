"""Report tables: the data behind each visual of the overview and budget pages.

Every function returns an ordinary DataFrame for one slicer state (year,
months, regions).  Measures follow ``rxledger.operators.measures``: each fact
is aggregated on its own, then the aggregates are put side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.ratios import safe_ratio, to_double
from rxledger.operators.measures import (
    budget_in_sales_months,
    cell_month_sales,
    budget_lines,
    drill_across,
    market_lines,
    month_range,
    sales_sums,
    variance,
    year_of_month,
)
from rxledger.operators.enrichment import ENRICHED_LINES_CTE
from rxledger.sources.tables import SourceTables, as_sources

REPORT_YEAR = 2026


def _year_lines(src: SourceTables, year: int) -> DataFrame:
    return src.enriched.where((F.col("year") == year) & month_range(year))


def region_performance_of(src: SourceTables, year: int = REPORT_YEAR) -> DataFrame:
    sales_cm = cell_month_sales(_year_lines(src, year), ["region"])
    sales = sales_cm.groupBy("region").agg(F.sum("_net").alias("net_sales"), F.sum("_margin").alias("gross_margin"))
    market = (
        market_lines(src, with_region=True)
        .where(month_range(year))
        .groupBy("region")
        .agg(F.sum("market_value_eur").alias("market_value"))
    )
    budget = budget_lines(src, with_region=True).where(month_range(year))
    bism = budget_in_sales_months(None, budget, ["region"], sales_cm).select("region", "budget_in_sales_months")
    budget_regions = budget.select("region").distinct().withColumn("_has_budget", F.lit(True))
    table = drill_across([sales, market, bism, budget_regions], ["region"])
    out = table.select(
        "region",
        to_double("net_sales").alias("net_sales"),
        safe_ratio("gross_margin", "net_sales").alias("gm_pct"),
        safe_ratio("net_sales", "market_value").alias("market_share_pct"),
        variance("net_sales", "budget_in_sales_months").alias("var_vs_budget_pct"),
    )
    measures = ["net_sales", "gm_pct", "market_share_pct", "var_vs_budget_pct"]
    return out.where(" OR ".join(f"{m} IS NOT NULL" for m in measures))


def region_performance(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Per region for a year: net sales, gross margin %, market share and variance against budget.

    Largest net sales first.  Market share does not align months: the
    region's whole-year market value is the divisor.
    """
    return region_performance_of(as_sources(spark, source).sliced(year, months, regions), year).orderBy(
        F.col("net_sales").desc_nulls_last(), "region"
    )


def variance_status(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Each region's variance against budget labelled favourable (>= 0) or unfavourable."""
    perf = region_performance_of(as_sources(spark, source).sliced(year, months, regions), year)
    v = F.col("var_vs_budget_pct")
    return perf.select(
        "region",
        "var_vs_budget_pct",
        F.when(v >= 0, "favourable").when(v < 0, "unfavourable").alias("status"),
    )


def overview_kpis(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """One row of headline measures for a year: YTD net sales, GM %, market share, variance.

    Year-to-date runs from January to the last selected month, so with all
    months selected it is the whole year's net sales.  The others cover the
    selected months.
    """
    tables = as_sources(spark, source).sliced(year, regions=regions)
    src = tables.sliced(year, months)
    by_month = cell_month_sales(_year_lines(tables, year), [])
    selected = list(range(1, 13) if months is None else months)
    to_date = by_month.where(month_range(year, 1, max(selected, default=0))).agg(F.sum("_net").alias("ytd"))
    sales_cm = by_month.where(F.col("month_key").isin([year * 100 + month for month in selected]))
    sales = sales_cm.agg(F.sum("_net").alias("net"), F.sum("_margin").alias("margin"))
    market = market_lines(src).where(month_range(year)).agg(F.sum("market_value_eur").alias("market"))
    budget = budget_lines(src).where(month_range(year))
    p = budget_in_sales_months(None, budget, [], sales_cm).select(F.col("budget_in_sales_months").alias("p"))
    return _one_row(to_date, sales, market, p).select(
        to_double("ytd").alias("net_sales_ytd"),
        safe_ratio("margin", "net").alias("gm_pct"),
        safe_ratio("net", "market").alias("market_share_pct"),
        variance("net", "p").alias("var_vs_budget_pct"),
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put single-row global aggregates side by side.

    Each frame carries its own columns; they are stacked and collapsed with
    one aggregate, so no join is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def monthly_actual_vs_budget(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Net sales and budget by month of a year, in month order, budget-only months kept.

    The month slicer doesn't apply: the table shows how all months compare.
    """
    src = as_sources(spark, source).sliced(year, regions=regions)
    calendar = src.small("calendar_sheet", "month_key", "month_start", "year").where(F.col("year") == year)
    sales = _year_lines(src, year).groupBy("month_key").agg(F.sum("net_sales_eur").alias("net"))
    budget = (
        budget_lines(src).where(month_range(year)).groupBy("month_key").agg(F.sum("net_sales_eur").alias("budget"))
    )
    return (
        calendar.join(sales, "month_key", "left")
        .join(budget, "month_key", "left")
        .where(F.col("net").isNotNull() | F.col("budget").isNotNull())
        .select("month_start", to_double("net").alias("net_sales"), to_double("budget").alias("budget_net_sales"))
        .orderBy("month_start")
    )


def sales_by_brand_sku(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Net sales by brand with drill to product name, plus a grand total, for a year."""
    src = as_sources(spark, source).sliced(year, months, regions)
    rolled = (
        _year_lines(src, year)
        .rollup("brand_name", "sku_name")
        .agg(F.sum("net_sales_eur").alias("net"), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "brand").otherwise("sku")
    level_rank = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.alias("level"), "brand_name", "sku_name", to_double("net").alias("net_sales"), level_rank.alias("_r")
    ).orderBy("_r", F.col("net_sales").desc(), "brand_name", "sku_name").drop("_r")


def totals_and_drill(spark: SparkSession, source: "str | SourceTables", year: int = REPORT_YEAR) -> DataFrame:
    """Net sales and gross margin % at every level of country > region > territory, and in total.

    Each level is recomputed from sums, never averaged from the level below.
    """
    src = as_sources(spark, source)
    rolled = (
        _year_lines(src, year)
        .rollup("country", "region", "territory_code")
        .agg(
            F.sum("net_sales_eur").alias("net"),
            F.sum("gross_margin_eur").alias("margin"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 7, "total")
        .when(F.col("_gid") == 3, "country")
        .when(F.col("_gid") == 1, "region")
        .otherwise("territory")
    )
    margin = F.coalesce(F.col("margin"), F.lit(0))
    return rolled.select(
        level.alias("level"),
        "country",
        "region",
        "territory_code",
        to_double("net").alias("net_sales"),
        safe_ratio(margin, "net").alias("gm_pct"),
    )


def bva_kpis(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Net sales, variance against budget in months with sales, and full-year budget for a year.

    The budget of the full year ignores the month slicer.
    """
    tables = as_sources(spark, source).sliced(year, regions=regions)
    src = tables.sliced(year, months)
    sales_cm = cell_month_sales(_year_lines(src, year), [])
    budget = budget_lines(src).where(month_range(year))
    p = budget_in_sales_months(None, budget, [], sales_cm).select(F.col("budget_in_sales_months").alias("p"))
    full = budget_lines(tables).where(month_range(year)).agg(F.sum("net_sales_eur").alias("full_year"))
    sales = sales_cm.agg(F.sum("_net").alias("net"))
    return _one_row(sales, p, full).select(
        to_double("net").alias("net_sales"),
        variance("net", "p").alias("var_vs_budget_pct"),
        to_double("full_year").alias("budget_full_year"),
    )


def brand_variance(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Net sales and variance against budget per brand for a year, worst variance first."""
    src = as_sources(spark, source).sliced(year, months, regions)
    lines = _year_lines(src, year)
    budget = budget_lines(src, with_brand=True).where(month_range(year))
    bism = budget_in_sales_months(lines, budget, ["brand_name"])
    budget_brands = budget.select("brand_name").distinct().withColumn("_b", F.lit(True))
    table = drill_across([bism, budget_brands], ["brand_name"])
    return (
        table.select(
            "brand_name",
            to_double("net_sales").alias("net_sales"),
            variance("net_sales", "budget_in_sales_months").alias("var_vs_budget_pct"),
        )
        .where(F.col("net_sales").isNotNull() | F.col("var_vs_budget_pct").isNotNull())
        .orderBy(F.col("var_vs_budget_pct").asc_nulls_last(), "brand_name")
    )


def slicer_values(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Values offered by the year, month and region slicers, with their display position."""
    src = as_sources(spark, source)
    years = src.calendar_sheet.select(F.col("year").alias("_o")).distinct().select(
        F.lit("year").alias("slicer"), F.col("_o").cast("string").alias("value"), F.col("_o").cast("string").alias("_sort")
    )
    months = (
        src.calendar_sheet.groupBy("month_name")
        .agg(F.min("month_start").alias("_o"))
        .select(F.lit("month").alias("slicer"), F.col("month_name").alias("value"), F.col("_o").cast("string").alias("_sort"))
    )
    regions = src.territory_sheet.select("region").distinct().select(
        F.lit("region").alias("slicer"), F.col("region").alias("value"), F.col("region").alias("_sort")
    )
    # Years sort numerically: pad to a fixed width before the text sort.
    years = years.withColumn("_sort", F.lpad("_sort", 12, "0"))
    values = years.unionByName(months).unionByName(regions)
    w = Window.partitionBy("slicer").orderBy("_sort", "value")
    return values.select("slicer", "value", F.row_number().over(w).alias("position"))


def sliced_measures(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    months: Sequence[int] = (1, 2, 3),
    regions: Sequence[str] = ("Northmere", "Isles"),
) -> DataFrame:
    """Brand measures under year, month and region slicers, each fact filtered through what reaches it.

    Sales take the region of the customer's territory, budget and market the
    region of their own territory; brand reaches budget through the product
    master and market directly.
    """
    src = as_sources(spark, source)
    month_keys = [year * 100 + m for m in months]
    regions = list(regions)
    sales = (
        src.enriched.where(F.col("month_key").isin(month_keys) & F.col("region").isin(regions))
        .groupBy("brand_name")
        .agg(F.sum("net_sales_eur").alias("net"))
    )
    budget = (
        budget_lines(src, with_region=True, with_brand=True)
        .where(F.col("month_key").isin(month_keys) & F.col("region").isin(regions))
        .groupBy("brand_name")
        .agg(F.sum("net_sales_eur").alias("budget"))
    )
    market = (
        market_lines(src, with_region=True)
        .where(F.col("month_key").isin(month_keys) & F.col("region").isin(regions))
        .groupBy("brand_name")
        .agg(F.sum("market_value_eur").alias("market"))
    )
    table = drill_across([sales, budget, market], ["brand_name"])
    return table.select(
        "brand_name",
        to_double("net").alias("net_sales"),
        to_double("budget").alias("budget_net_sales"),
        to_double("market").alias("market_value"),
    ).where("net_sales IS NOT NULL OR budget_net_sales IS NOT NULL OR market_value IS NOT NULL")


def drill_across_region_month(
    spark: SparkSession, source: "str | SourceTables", year: int = REPORT_YEAR
) -> DataFrame:
    """Net sales, budget and market value side by side per region and month of a year."""
    src = as_sources(spark, source)
    keys = ["region", "month_key"]
    sales = _year_lines(src, year).groupBy(*keys).agg(F.sum("net_sales_eur").alias("net"))
    budget = (
        budget_lines(src, with_region=True).where(month_range(year)).groupBy(*keys)
        .agg(F.sum("net_sales_eur").alias("budget"))
    )
    market = (
        market_lines(src, with_region=True).where(month_range(year)).groupBy(*keys)
        .agg(F.sum("market_value_eur").alias("market"))
    )
    table = drill_across([sales, budget, market], keys)
    return table.select(
        *keys,
        to_double("net").alias("net_sales"),
        to_double("budget").alias("budget_net_sales"),
        to_double("market").alias("market_value"),
    ).where("net_sales IS NOT NULL OR budget_net_sales IS NOT NULL OR market_value IS NOT NULL")


def net_sales_ytd(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Year-to-date net sales per region at every calendar month.

    Anchored on the calendar: a month without sales repeats the running
    value, and months before the year's first sale have no row.  Monthly
    region sums are joined to the calendar months of the same year at or
    after them (at most twelve per month), then summed.
    """
    src = as_sources(spark, source)
    monthly = src.enriched.groupBy("region", "year", "month_key").agg(F.sum("net_sales_eur").alias("net"))
    calendar = src.small("calendar_sheet", "month_key", "year").select(
        F.col("month_key").alias("cal_month"), F.col("year").alias("cal_year")
    )
    regions = src.territory_sheet.select("region").distinct()
    joined = monthly.join(
        calendar,
        (monthly["year"] == calendar["cal_year"]) & (monthly["month_key"] <= calendar["cal_month"]),
    )
    return (
        joined.join(regions, "region", "left_semi")
        .groupBy("region", F.col("cal_month").alias("month_key"))
        .agg(to_double(F.sum("net")).alias("ytd_net_sales"))
    )


def plan_net_sales(spark: SparkSession, source: "str | SourceTables", version: str | None = None) -> DataFrame:
    """Planned net sales per region and month: of one plan version, or of all ``Budget...`` versions added up."""
    src = as_sources(spark, source)
    return (
        budget_lines(src, with_region=True, version=version)
        .groupBy("region", "month_key")
        .agg(to_double(F.sum("net_sales_eur")).alias("budget_net_sales"))
    )


def var_vs_budget_by_brand_region(
    spark: SparkSession, source: "str | SourceTables", year: int = REPORT_YEAR
) -> DataFrame:
    """Variance against budget per brand and region, budget counted only in months with sales."""
    src = as_sources(spark, source)
    lines = _year_lines(src, year)
    budget = budget_lines(src, with_region=True, with_brand=True).where(month_range(year))
    cells = budget_in_sales_months(lines, budget, ["brand_name", "region"])
    return cells.select(
        "brand_name",
        "region",
        to_double("net_sales").alias("net_sales"),
        to_double("budget_in_sales_months").alias("budget_in_sales_months"),
        variance("net_sales", "budget_in_sales_months").alias("var_vs_budget_pct"),
    )


def market_share_by_brand_region(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Value market share per brand, region and year; months are not aligned."""
    src = as_sources(spark, source)
    keys = ["brand_name", "region", "year"]
    sales = src.enriched.groupBy(*keys).agg(F.sum("net_sales_eur").alias("net"))
    market = (
        market_lines(src, with_region=True)
        .withColumn("year", year_of_month())
        .groupBy(*keys)
        .agg(F.sum("market_value_eur").alias("market"), F.count(F.lit(1)).alias("_rows"))
    )
    table = drill_across([sales, market], keys)
    return table.select(
        *keys,
        to_double("net").alias("net_sales"),
        to_double("market").alias("market_value"),
        safe_ratio("net", "market").alias("market_share_pct"),
    )


def sales_measures_by_brand_month(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Net sales, units, gross margin and gross margin % by brand and month."""
    sums = sales_sums(as_sources(spark, source).enriched, ["brand_name", "month_key"])
    return sums.select(
        "brand_name",
        "month_key",
        to_double("net_sales").alias("net_sales"),
        F.col("units").cast("bigint").alias("units"),
        to_double("gross_margin").alias("gross_margin"),
        safe_ratio("gross_margin", "net_sales").alias("gm_pct"),
    )


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the report tables compute, used by the
# tests as an independent check (report year 2026).

_BUDGET = "lower(version) LIKE 'budget%'"

REGION_PERFORMANCE_SQL = ENRICHED_LINES_CTE + f"""
, lines AS (SELECT * FROM enriched WHERE year = 2026)
, s AS (SELECT region, sum(net_sales_eur) AS net, sum(gross_margin_eur) AS margin FROM lines GROUP BY region)
, m AS (SELECT te.region, sum(market_value_eur) AS mv FROM market_sheet mk
        JOIN territory_sheet te ON mk.territory_code = te.territory_code
        WHERE mk.month_key BETWEEN 202601 AND 202612 GROUP BY te.region)
, b AS (SELECT te.region, pl.month_key, sum(pl.net_sales_eur) AS budget FROM plan_sheet pl
        JOIN territory_sheet te ON pl.territory_code = te.territory_code
        WHERE {_BUDGET} AND pl.month_key BETWEEN 202601 AND 202612 GROUP BY te.region, pl.month_key)
, sm AS (SELECT region, month_key FROM lines GROUP BY region, month_key)
, p AS (SELECT sm.region, sum(b.budget) AS p FROM sm LEFT JOIN b ON sm.region = b.region AND sm.month_key = b.month_key
        GROUP BY sm.region)
, regions AS (SELECT region FROM s UNION SELECT region FROM m UNION SELECT region FROM b)
, r AS (
  SELECT rg.region, CAST(s.net AS DOUBLE) AS net_sales,
         CASE WHEN s.net <> 0 THEN CAST(s.margin AS DOUBLE) / CAST(s.net AS DOUBLE) END AS gm_pct,
         CASE WHEN m.mv <> 0 THEN CAST(s.net AS DOUBLE) / CAST(m.mv AS DOUBLE) END AS market_share_pct,
         CASE WHEN p.p <> 0 THEN (CAST(s.net AS DOUBLE) - CAST(p.p AS DOUBLE)) / CAST(p.p AS DOUBLE) END AS var_vs_budget_pct
  FROM regions rg LEFT JOIN s ON rg.region = s.region LEFT JOIN m ON rg.region = m.region
  LEFT JOIN p ON rg.region = p.region)
SELECT * FROM r
WHERE net_sales IS NOT NULL OR gm_pct IS NOT NULL OR market_share_pct IS NOT NULL OR var_vs_budget_pct IS NOT NULL
"""

DRILL_ACROSS_SQL = ENRICHED_LINES_CTE + f"""
, s AS (SELECT region, month_key, sum(net_sales_eur) AS net FROM enriched WHERE year = 2026 GROUP BY ALL)
, b AS (SELECT te.region, pl.month_key, sum(pl.net_sales_eur) AS budget FROM plan_sheet pl
        JOIN territory_sheet te ON pl.territory_code = te.territory_code
        WHERE {_BUDGET} AND pl.month_key BETWEEN 202601 AND 202612 GROUP BY ALL)
, m AS (SELECT te.region, mk.month_key, sum(market_value_eur) AS mv FROM market_sheet mk
        JOIN territory_sheet te ON mk.territory_code = te.territory_code
        WHERE mk.month_key BETWEEN 202601 AND 202612 GROUP BY ALL)
, k AS (SELECT region, month_key FROM s UNION SELECT region, month_key FROM b UNION SELECT region, month_key FROM m)
SELECT k.region, k.month_key, CAST(s.net AS DOUBLE) AS net_sales, CAST(b.budget AS DOUBLE) AS budget_net_sales,
       CAST(m.mv AS DOUBLE) AS market_value
FROM k LEFT JOIN s USING (region, month_key) LEFT JOIN b USING (region, month_key) LEFT JOIN m USING (region, month_key)
WHERE s.net IS NOT NULL OR b.budget IS NOT NULL OR m.mv IS NOT NULL
"""

PLAN_NET_SALES_SQL = f"""
SELECT te.region, pl.month_key, CAST(sum(pl.net_sales_eur) AS DOUBLE) AS budget_net_sales
FROM plan_sheet pl JOIN territory_sheet te ON pl.territory_code = te.territory_code
WHERE {_BUDGET} GROUP BY te.region, pl.month_key
"""

SALES_MEASURES_BY_BRAND_MONTH_SQL = ENRICHED_LINES_CTE + """
SELECT brand_name, month_key, CAST(sum(net_sales_eur) AS DOUBLE) AS net_sales, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(gross_margin_eur) AS DOUBLE) AS gross_margin,
       CASE WHEN sum(net_sales_eur) <> 0 THEN CAST(sum(gross_margin_eur) AS DOUBLE) / CAST(sum(net_sales_eur) AS DOUBLE) END
         AS gm_pct
FROM enriched GROUP BY brand_name, month_key
"""

MARKET_SHARE_BY_BRAND_REGION_SQL = ENRICHED_LINES_CTE + """
, s AS (SELECT brand_name, region, year, sum(net_sales_eur) AS net FROM enriched GROUP BY ALL)
, m AS (SELECT mk.brand AS brand_name, te.region, CAST(floor(mk.month_key / 100) AS INTEGER) AS year,
               sum(mk.market_value_eur) AS mv
        FROM market_sheet mk JOIN territory_sheet te ON mk.territory_code = te.territory_code GROUP BY ALL)
SELECT coalesce(s.brand_name, m.brand_name) AS brand_name, coalesce(s.region, m.region) AS region,
       coalesce(s.year, m.year) AS year, CAST(s.net AS DOUBLE) AS net_sales, CAST(m.mv AS DOUBLE) AS market_value,
       CASE WHEN m.mv <> 0 THEN CAST(s.net AS DOUBLE) / CAST(m.mv AS DOUBLE) END AS market_share_pct
FROM s FULL JOIN m ON s.brand_name = m.brand_name AND s.region = m.region AND s.year = m.year
"""

NET_SALES_YTD_SQL = ENRICHED_LINES_CTE + """
, m AS (SELECT region, year, month_key, sum(net_sales_eur) AS net FROM enriched GROUP BY ALL)
, grid AS (SELECT r.region, c.month_key, c.year FROM (SELECT DISTINCT region FROM territory_sheet) r, calendar_sheet c)
SELECT g.region, g.month_key, CAST(sum(m.net) AS DOUBLE) AS ytd_net_sales
FROM grid g JOIN m ON m.region = g.region AND m.year = g.year AND m.month_key <= g.month_key
GROUP BY g.region, g.month_key
"""

VAR_VS_BUDGET_BY_BRAND_REGION_SQL = ENRICHED_LINES_CTE + f"""
, s AS (SELECT brand_name, region, month_key, sum(net_sales_eur) AS net FROM enriched WHERE year = 2026 GROUP BY ALL)
, b AS (SELECT p.brand AS brand_name, te.region, pl.month_key, sum(pl.net_sales_eur) AS budget
        FROM plan_sheet pl JOIN product_sheet p ON pl.sku_code = p.sku_code
        JOIN territory_sheet te ON pl.territory_code = te.territory_code
        WHERE {_BUDGET} AND pl.month_key BETWEEN 202601 AND 202612 GROUP BY ALL)
, c AS (SELECT s.brand_name, s.region, sum(s.net) AS net, sum(b.budget) AS p
        FROM s LEFT JOIN b USING (brand_name, region, month_key) GROUP BY s.brand_name, s.region)
SELECT brand_name, region, CAST(net AS DOUBLE) AS net_sales, CAST(p AS DOUBLE) AS budget_in_sales_months,
       CASE WHEN p <> 0 THEN (CAST(net AS DOUBLE) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE) END AS var_vs_budget_pct
FROM c
"""

BVA_KPIS_SQL = ENRICHED_LINES_CTE + f"""
, lines AS (SELECT * FROM enriched WHERE year = 2026)
, b AS (SELECT month_key, sum(net_sales_eur) AS budget FROM plan_sheet
        WHERE {_BUDGET} AND month_key BETWEEN 202601 AND 202612 GROUP BY month_key)
SELECT CAST((SELECT sum(net_sales_eur) FROM lines) AS DOUBLE) AS net_sales,
       CASE WHEN p <> 0 THEN ((SELECT CAST(sum(net_sales_eur) AS DOUBLE) FROM lines) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE)
       END AS var_vs_budget_pct,
       CAST((SELECT sum(budget) FROM b) AS DOUBLE) AS budget_full_year
FROM (SELECT sum(budget) AS p FROM b WHERE month_key IN (SELECT month_key FROM lines))
"""

SALES_BY_BRAND_SKU_SQL = ENRICHED_LINES_CTE + """
SELECT CASE WHEN grouping(brand_name) = 1 THEN 'total' WHEN grouping(sku_name) = 1 THEN 'brand' ELSE 'sku' END AS level,
       brand_name, sku_name, CAST(sum(net_sales_eur) AS DOUBLE) AS net_sales
FROM enriched WHERE year = 2026
GROUP BY ROLLUP (brand_name, sku_name)
"""

TOTALS_AND_DRILL_SQL = ENRICHED_LINES_CTE + """
SELECT CASE WHEN grouping(country) = 1 THEN 'total' WHEN grouping(region) = 1 THEN 'country'
            WHEN grouping(territory_code) = 1 THEN 'region' ELSE 'territory' END AS level,
       country, region, territory_code, CAST(sum(net_sales_eur) AS DOUBLE) AS net_sales,
       CASE WHEN sum(net_sales_eur) <> 0
            THEN CAST(coalesce(sum(gross_margin_eur), 0) AS DOUBLE) / CAST(sum(net_sales_eur) AS DOUBLE) END AS gm_pct
FROM enriched WHERE year = 2026
GROUP BY ROLLUP (country, region, territory_code)
"""

SLICER_VALUES_SQL = """
SELECT 'year' AS slicer, CAST(year AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position
FROM (SELECT DISTINCT year FROM calendar_sheet)
UNION ALL
SELECT 'month', month_name, CAST(row_number() OVER (ORDER BY s, month_name) AS INTEGER)
FROM (SELECT month_name, min(month_start) AS s FROM calendar_sheet GROUP BY month_name)
UNION ALL
SELECT 'region', region, CAST(row_number() OVER (ORDER BY region) AS INTEGER)
FROM (SELECT DISTINCT region FROM territory_sheet)
"""

OVERVIEW_KPIS_SQL = ENRICHED_LINES_CTE + f"""
, lines AS (SELECT * FROM enriched WHERE year = 2026)
, n AS (SELECT sum(net_sales_eur) AS net, sum(gross_margin_eur) AS margin FROM lines)
, mk AS (SELECT sum(market_value_eur) AS mv FROM market_sheet WHERE month_key BETWEEN 202601 AND 202612)
, p AS (SELECT sum(net_sales_eur) AS p FROM plan_sheet
        WHERE {_BUDGET} AND month_key IN (SELECT DISTINCT month_key FROM lines))
SELECT CAST(n.net AS DOUBLE) AS net_sales_ytd,
       CASE WHEN n.net <> 0 THEN CAST(n.margin AS DOUBLE) / CAST(n.net AS DOUBLE) END AS gm_pct,
       CASE WHEN mk.mv <> 0 THEN CAST(n.net AS DOUBLE) / CAST(mk.mv AS DOUBLE) END AS market_share_pct,
       CASE WHEN p.p <> 0 THEN (CAST(n.net AS DOUBLE) - CAST(p.p AS DOUBLE)) / CAST(p.p AS DOUBLE) END AS var_vs_budget_pct
FROM n, mk, p
"""

MONTHLY_ACTUAL_VS_BUDGET_SQL = ENRICHED_LINES_CTE + f"""
, s AS (SELECT month_key, sum(net_sales_eur) AS net FROM enriched WHERE year = 2026 GROUP BY month_key)
, b AS (SELECT month_key, sum(net_sales_eur) AS budget FROM plan_sheet WHERE {_BUDGET} GROUP BY month_key)
SELECT c.month_start, CAST(s.net AS DOUBLE) AS net_sales, CAST(b.budget AS DOUBLE) AS budget_net_sales
FROM calendar_sheet c LEFT JOIN s USING (month_key) LEFT JOIN b USING (month_key)
WHERE c.year = 2026 AND (s.net IS NOT NULL OR b.budget IS NOT NULL)
"""

BRAND_VARIANCE_SQL = ENRICHED_LINES_CTE + f"""
, s AS (SELECT brand_name, month_key, sum(net_sales_eur) AS net FROM enriched WHERE year = 2026 GROUP BY ALL)
, b AS (SELECT p.brand AS brand_name, pl.month_key, sum(pl.net_sales_eur) AS budget
        FROM plan_sheet pl JOIN product_sheet p ON pl.sku_code = p.sku_code
        WHERE {_BUDGET} AND pl.month_key BETWEEN 202601 AND 202612 GROUP BY ALL)
, c AS (SELECT s.brand_name, sum(s.net) AS net, sum(b.budget) AS p
        FROM s LEFT JOIN b USING (brand_name, month_key) GROUP BY s.brand_name)
, brands AS (SELECT brand_name FROM s UNION SELECT brand_name FROM b)
, r AS (SELECT br.brand_name, CAST(c.net AS DOUBLE) AS net_sales,
               CASE WHEN c.p <> 0 THEN (CAST(c.net AS DOUBLE) - CAST(c.p AS DOUBLE)) / CAST(c.p AS DOUBLE) END
                 AS var_vs_budget_pct
        FROM brands br LEFT JOIN c USING (brand_name))
SELECT * FROM r WHERE net_sales IS NOT NULL OR var_vs_budget_pct IS NOT NULL
"""

VARIANCE_STATUS_SQL = (
    "WITH rp AS (" + REGION_PERFORMANCE_SQL + """)
SELECT region, var_vs_budget_pct,
       CASE WHEN var_vs_budget_pct >= 0 THEN 'favourable' WHEN var_vs_budget_pct < 0 THEN 'unfavourable' END AS status
FROM rp
"""
)

SLICED_MEASURES_SQL = ENRICHED_LINES_CTE + f"""
, s AS (SELECT brand_name, sum(net_sales_eur) AS net FROM enriched
        WHERE month_key IN (202601, 202602, 202603) AND region IN ('Northmere', 'Isles') GROUP BY brand_name)
, b AS (SELECT p.brand AS brand_name, sum(pl.net_sales_eur) AS budget
        FROM plan_sheet pl JOIN product_sheet p ON pl.sku_code = p.sku_code
        JOIN territory_sheet te ON pl.territory_code = te.territory_code
        WHERE {_BUDGET} AND pl.month_key IN (202601, 202602, 202603) AND te.region IN ('Northmere', 'Isles')
        GROUP BY p.brand)
, m AS (SELECT mk.brand AS brand_name, sum(mk.market_value_eur) AS mv
        FROM market_sheet mk JOIN territory_sheet te ON mk.territory_code = te.territory_code
        WHERE mk.month_key IN (202601, 202602, 202603) AND te.region IN ('Northmere', 'Isles') GROUP BY mk.brand)
, k AS (SELECT brand_name FROM s UNION SELECT brand_name FROM b UNION SELECT brand_name FROM m)
SELECT k.brand_name, CAST(s.net AS DOUBLE) AS net_sales, CAST(b.budget AS DOUBLE) AS budget_net_sales,
       CAST(m.mv AS DOUBLE) AS market_value
FROM k LEFT JOIN s USING (brand_name) LEFT JOIN b USING (brand_name) LEFT JOIN m USING (brand_name)
WHERE s.net IS NOT NULL OR b.budget IS NOT NULL OR m.mv IS NOT NULL
"""
