"""All report measures, computed once for every combination of year, month, brand, region and channel.

Reports with free slicers read one stored cell instead of the facts.  Each fact
is first reduced to months at its own grain, then rolled up; ratios and
year-to-date figures are computed anew in every cell, never added up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.operators.enrichment import SALES_ENRICHED_SQL
from rxledger.operators.measures import with_every
from rxledger.plans.loading import historical_load_into
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import Warehouse

CUBE = "measure_cube"
ALL = ("brand_name", "region", "channel")


def _rolled_up(rows: DataFrame, keys: tuple[str, ...], **measures: str) -> DataFrame:
    """Sums of monthly rows by each key and, as null, over all of it; an unknown key counts in the total only."""
    rows = rows.groupBy("month_key", *keys).agg(*[F.expr(how).alias(name) for name, how in measures.items()])
    for key in keys:
        total = F.lit(None).cast("string")
        rows = rows.withColumn(key, F.explode(F.when(F.col(key).isNull(), F.array(total)).otherwise(F.array(F.col(key), total))))
    return rows.groupBy("month_key", *keys).agg(*[F.sum(name).alias(name) for name in measures])


def _add(cells: DataFrame, measures: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    renamed = measures.withColumnsRenamed({key: f"_{key}" for key in ("month_key", *keys)})
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in ("month_key", *keys)])
    return cells.join(renamed, same, "left").drop(*[f"_{key}" for key in ("month_key", *keys)])


def build_measure_cube(warehouse: Warehouse, budget: str = "Budget ") -> DataFrame:
    """Compute the cube from the loaded tables and store it in the warehouse; returns it as stored.

    A cell is a calendar year with a month_key, brand_name, region and channel,
    null meaning all.  The budget of a year is the plan version named
    ``budget`` plus the year.  Plans and market data don't know channels, so
    their figures repeat for each.  The variance compares net sales with the
    budget of those months in which the cell has lines.  Ratios with a null or
    zero divisor are null, and cells without any measure are left out.
    """
    tables = warehouse.tables()
    brands = tables.product_sheet.select("sku_code", F.col("brand").alias("brand_name"))
    regions = tables.territory_sheet.select("territory_code", "region")
    years = tables.calendar_sheet.select("month_key", "year")
    sales = _rolled_up(tables.enriched, ALL, net="sum(net_sales_eur)", margin="sum(gross_margin_eur)", lines="count(*)")
    plan = tables.plan_sheet.join(years, "month_key").where(F.col("version") == F.concat(F.lit(budget), F.col("year").cast("string")))
    plan = plan.join(brands, "sku_code", "left").join(regions, "territory_code", "left")
    market = tables.market_sheet.withColumnRenamed("brand", "brand_name").join(regions, "territory_code", "left")
    market = market.join(brands.select("brand_name").distinct().withColumn("known", F.lit(True)), "brand_name", "left")
    market = market.withColumn("brand_name", F.when(F.col("known"), F.col("brand_name")))

    cells = years
    for name, master, column in (("brand_name", "product_sheet", "brand"), ("region", "territory_sheet", "region"), ("channel", "customer_sheet", "channel")):
        cells = with_every(cells, name, tables.frames[master], column, total=True)
    cells = _add(cells, sales, ALL)
    cells = _add(cells, _rolled_up(plan, ALL[:2], budget="sum(net_sales_eur)"), ALL[:2])
    cells = _add(cells, _rolled_up(market, ALL[:2], market="sum(market_value_eur)"), ALL[:2])
    cells = cells.withColumn("comparable", F.when(F.col("lines") > 0, F.col("budget"))).checkpoint()

    year = Window.partitionBy("year", *ALL)
    months = cells.withColumn("ytd", F.sum("net").over(year.orderBy("month_key"))).withColumn("full_year", F.sum("budget").over(year))
    whole = cells.groupBy("year", *ALL).agg(*[F.sum(name).alias(name) for name in ("net", "margin", "budget", "market", "comparable")])
    whole = whole.withColumns({"month_key": F.lit(None).cast("int"), "ytd": F.col("net"), "full_year": F.col("budget")})
    columns = ["year", "month_key", *ALL, "net", "margin", "budget", "market", "ytd", "full_year", "comparable"]
    every = months.select(*columns).unionByName(whole.select(*columns))
    measures = {
        "net_sales": F.col("net"),
        "gross_margin": F.col("margin"),
        "budget": F.col("budget"),
        "market_value": F.col("market"),
        "net_sales_ytd": F.col("ytd"),
        "budget_full_year": F.col("full_year"),
    }
    every = every.where(F.coalesce(*measures.values()).isNotNull())
    net, comparable = F.col("net").cast("double"), F.col("comparable").cast("double")
    cube = every.select(
        *columns[:5],
        *[value.cast("double").alias(name) for name, value in measures.items()],
        F.try_divide(F.col("margin").cast("double"), net).alias("gm_pct"),
        F.try_divide(net, F.col("market").cast("double")).alias("market_share_pct"),
        F.try_divide(net - comparable, comparable).alias("var_vs_budget_pct"),
    )
    warehouse.switch(CUBE, cube)
    return warehouse.current(CUBE)


def measure_cube(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Load the history into a new warehouse and store every measure for every combination of slicers."""
    warehouse = Warehouse.scratch(spark, "cube")
    historical_load_into(warehouse, as_sources(spark, source))
    return build_measure_cube(warehouse)


# The cube over the source tables: every cell adds up the rows that fall into it.
MEASURE_CUBE_SQL = f"""
WITH sales AS (
  SELECT year, month_key, brand_name, region, channel, sum(net_sales_eur) AS net, sum(gross_margin_eur) AS margin
  FROM ({SALES_ENRICHED_SQL}) GROUP BY ALL
), plan AS (
  SELECT c.year, p.month_key, pr.brand AS brand_name, t.region, sum(p.net_sales_eur) AS budget
  FROM plan_sheet p JOIN calendar_sheet c USING (month_key)
  LEFT JOIN product_sheet pr USING (sku_code) LEFT JOIN territory_sheet t USING (territory_code)
  WHERE p.version = 'Budget ' || c.year GROUP BY ALL
), market AS (
  SELECT c.year, m.month_key, m.brand AS brand_name, t.region, sum(m.market_value_eur) AS market
  FROM market_sheet m JOIN calendar_sheet c USING (month_key) LEFT JOIN territory_sheet t USING (territory_code) GROUP BY ALL
), slices AS (
  SELECT * FROM (SELECT DISTINCT brand AS b FROM product_sheet UNION ALL SELECT NULL)
  CROSS JOIN (SELECT DISTINCT region AS r FROM territory_sheet UNION ALL SELECT NULL)
  CROSS JOIN (SELECT DISTINCT channel AS ch FROM customer_sheet UNION ALL SELECT NULL)
), monthly AS (
  SELECT c.year AS y, c.month_key AS m, b, r, ch,
         (SELECT struct_pack(net := sum(net), margin := sum(margin), n := count(*)) FROM sales s
          WHERE s.month_key = c.month_key AND (b IS NULL OR s.brand_name = b) AND (r IS NULL OR s.region = r)
            AND (ch IS NULL OR s.channel = ch)) AS s,
         (SELECT sum(budget) FROM plan p
          WHERE p.month_key = c.month_key AND (b IS NULL OR p.brand_name = b) AND (r IS NULL OR p.region = r)) AS budget,
         (SELECT sum(market) FROM market k
          WHERE k.month_key = c.month_key AND (b IS NULL OR k.brand_name = b) AND (r IS NULL OR k.region = r)) AS market
  FROM calendar_sheet c CROSS JOIN slices
), cells AS (
  SELECT y, m, b, r, ch, s.net AS net, s.margin AS margin, budget, market, CASE WHEN s.n > 0 THEN budget END AS p,
         sum(s.net) OVER (PARTITION BY y, b, r, ch ORDER BY m) AS ytd, sum(budget) OVER (PARTITION BY y, b, r, ch) AS full_year
  FROM monthly
  UNION ALL
  SELECT y, NULL, b, r, ch, sum(s.net), sum(s.margin), sum(budget), sum(market), sum(CASE WHEN s.n > 0 THEN budget END),
         sum(s.net), sum(budget)
  FROM monthly GROUP BY y, b, r, ch
)
SELECT CAST(y AS INTEGER), m, b, r, ch, CAST(net AS DOUBLE), CAST(margin AS DOUBLE), CAST(budget AS DOUBLE), CAST(market AS DOUBLE),
       CAST(ytd AS DOUBLE), CAST(full_year AS DOUBLE), CAST(margin AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0),
       CAST(net AS DOUBLE) / nullif(CAST(market AS DOUBLE), 0), (CAST(net AS DOUBLE) - p) / nullif(CAST(p AS DOUBLE), 0)
FROM cells WHERE coalesce(net, margin, budget, market, ytd, full_year) IS NOT NULL
"""
