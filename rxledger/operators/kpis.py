"""Commercial KPIs on top of the enriched sales view and the plans.

These measures have no formula in the legacy workbook or report; the
definitions below are this library's own and are stated in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.ratios import safe_ratio, to_double
from rxledger.operators.enrichment import actuals_at_plan_grain
from rxledger.operators.measures import (
    budget_lines,
    drill_across,
    market_lines,
    month_range,
    variance,
    year_of_month,
)
from rxledger.operators.enrichment import ENRICHED_LINES_CTE
from rxledger.sources.tables import SourceTables, as_sources

REPORT_YEAR = 2026


def average_selling_price(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Net sales over units by brand and year; returns count with negative units."""
    sums = as_sources(spark, source).enriched.groupBy("brand_name", "year").agg(
        F.sum("net_sales_eur").alias("net"), F.sum("units").alias("units")
    )
    return sums.select(
        "brand_name",
        "year",
        to_double("net").alias("net_sales"),
        F.col("units").cast("bigint").alias("units"),
        safe_ratio("net", "units").alias("asp"),
    )


def gross_to_net_pct(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Share of gross sales given away as discounts and rebates, by brand and year."""
    sums = as_sources(spark, source).enriched.groupBy("brand_name", "year").agg(
        F.sum("gross_sales_eur").alias("gross"),
        F.sum(F.col("discount_eur") + F.col("rebate_eur")).alias("deductions"),
    )
    return sums.select(
        "brand_name",
        "year",
        to_double("gross").alias("gross_sales"),
        to_double("deductions").alias("deductions"),
        safe_ratio("deductions", "gross").alias("gtn_pct"),
    )


def bva_matrix(
    spark: SparkSession,
    source: "str | SourceTables",
    year: int = REPORT_YEAR,
    forecast_version: str = "FC 2026-Q2",
    green_at: float = 0.0,
    amber_at: float = -0.05,
) -> DataFrame:
    """Actual, budget and one forecast side by side per region, with variances and a traffic light.

    Budget and forecast count only in the months in which the region has
    sales.  The light is green at or above ``green_at``, amber at or above
    ``amber_at`` and red below, all on the budget variance.
    """
    src = as_sources(spark, source)
    lines = src.enriched.where(F.col("year") == year)
    keys = ["region", "month_key"]
    sales_cm = lines.groupBy(*keys).agg(F.sum("net_sales_eur").alias("_net"))
    plan = (
        src.plan_sheet.where(month_range(year))
        .join(src.small("territory_sheet", "territory_code", "region"), "territory_code")
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.lower("version").startswith("budget"), F.col("net_sales_eur"))).alias("_budget"),
            F.sum(F.when(F.col("version") == forecast_version, F.col("net_sales_eur"))).alias("_forecast"),
        )
    )
    cells = (
        sales_cm.join(plan, keys, "left")
        .groupBy("region")
        .agg(F.sum("_net").alias("actual"), F.sum("_budget").alias("budget"), F.sum("_forecast").alias("forecast"))
    )
    vb = F.col("var_budget_pct")
    return cells.select(
        "region",
        to_double("actual").alias("actual"),
        to_double("budget").alias("budget"),
        to_double("forecast").alias("forecast"),
        (to_double("actual") - to_double("budget")).alias("var_budget"),
        variance("actual", "budget").alias("var_budget_pct"),
        (to_double("actual") - to_double("forecast")).alias("var_forecast"),
        variance("actual", "forecast").alias("var_forecast_pct"),
    ).withColumn(
        "light", F.when(vb >= green_at, "green").when(vb >= amber_at, "amber").when(vb < amber_at, "red")
    )


def forecast_mape(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Mean absolute percentage error of each forecast version against actuals.

    Cells are the version's (month, product, territory) plan cells, repeated
    rows summed.  A cell counts when its month is after the version's cutoff,
    closed in the calendar, and has a non-zero actual.
    """
    src = as_sources(spark, source)
    versions = src.version_sheet.where(F.col("version_type") == "Forecast").select("version_name", "cutoff_month")
    closed = src.small("calendar_sheet", "month_key", "is_closed").where(F.col("is_closed") == "Y").select("month_key")
    forecast = (
        src.plan_sheet.withColumnRenamed("version", "version_name")
        .join(versions, "version_name")
        .where(F.col("month_key") > F.col("cutoff_month"))
        .join(closed, "month_key", "left_semi")
        .groupBy("version_name", "month_key", "sku_code", "territory_code")
        .agg(F.sum("net_sales_eur").alias("fc"))
    )
    actual = actuals_at_plan_grain(spark, src).where(F.col("net_sales_eur") != 0)
    errors = forecast.join(actual, ["month_key", "sku_code", "territory_code"]).select(
        "version_name",
        (F.abs(to_double("net_sales_eur") - to_double("fc")) / F.abs(to_double("net_sales_eur"))).alias("ape"),
    )
    per_version = errors.groupBy("version_name").agg(F.count(F.lit(1)).alias("cells"), F.avg("ape").alias("mape"))
    return versions.select("version_name").join(per_version, "version_name", "left").select(
        "version_name", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"), "mape"
    )


def yoy_growth(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Net sales growth against the same calendar month a year earlier, per region and month.

    The prior value is matched on ``month_key - 100``, never by position, so a
    missing month is not bridged.
    """
    monthly = as_sources(spark, source).enriched.groupBy("region", "month_key").agg(
        F.sum("net_sales_eur").alias("net")
    )
    prior = monthly.select("region", (F.col("month_key") + 100).alias("month_key"), F.col("net").alias("prior"))
    return monthly.join(prior, ["region", "month_key"], "left").select(
        "region",
        "month_key",
        to_double("net").alias("net_sales"),
        to_double("prior").alias("prior_net_sales"),
        variance("net", "prior").alias("growth_pct"),
    )


def unit_market_share(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Unit market share per brand, region and year: own units over market units."""
    src = as_sources(spark, source)
    keys = ["brand_name", "region", "year"]
    sales = src.enriched.groupBy(*keys).agg(F.sum("units").alias("u"))
    market = (
        market_lines(src, with_region=True)
        .withColumn("year", year_of_month())
        .groupBy(*keys)
        .agg(F.sum("market_units").alias("mu"))
    )
    return drill_across([sales, market], keys).select(
        *keys,
        F.col("u").cast("bigint").alias("units"),
        F.col("mu").cast("bigint").alias("market_units"),
        safe_ratio("u", "mu").alias("unit_share_pct"),
    )


def loe_erosion_curve(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Units of each brand by months since loss of exclusivity, indexed to the prior year.

    L is the month of the brand's earliest loss-of-exclusivity date.  Rows run
    over calendar months from L-12 to the last month with any sale.  The
    index divides a month's units by the mean of the twelve months before L,
    months without sales counting 0; it is null when that mean is 0.
    """
    src = as_sources(spark, source)
    enriched = src.enriched
    last_month = enriched.agg(F.max("month_key")).scalar()
    loe = (
        src.product_sheet.where(F.col("loe_date").isNotNull())
        .groupBy(F.col("brand").alias("brand_name"))
        .agg(F.min("loe_date").alias("loe_date"))
        .select("brand_name", F.trunc("loe_date", "month").alias("loe_month"))
    )
    months = loe.select(
        "brand_name",
        "loe_month",
        F.explode(
            F.sequence(
                F.add_months("loe_month", -12),
                F.greatest(
                    F.make_date(F.floor(last_month / 100).cast("int"), (last_month % 100).cast("int"), F.lit(1)),
                    F.add_months("loe_month", -12),
                ),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("m"),
    ).select(
        "brand_name",
        (F.year("m") * 100 + F.month("m")).cast("int").alias("month_key"),
        F.months_between("m", "loe_month").cast("int").alias("months_since_loe"),
    )
    calendar = src.small("calendar_sheet", "month_key")
    spine = months.join(calendar, "month_key", "left_semi").where(
        F.col("month_key") <= last_month
    )
    units = enriched.groupBy("brand_name", "month_key").agg(F.sum("units").alias("u"))
    curve = spine.join(units, ["brand_name", "month_key"], "left").withColumn(
        "units", F.coalesce("u", F.lit(0)).cast("bigint")
    )
    baseline = F.sum(F.when(F.col("months_since_loe").between(-12, -1), F.col("units")).otherwise(0)).over(
        Window.partitionBy("brand_name")
    ) / F.lit(12.0)
    return curve.select(
        "brand_name",
        "month_key",
        "months_since_loe",
        "units",
        safe_ratio("units", baseline).alias("erosion_index"),
    )


def launch_uptake_curve(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Units of each product by months since its launch, to compare how fast launches ramp up.

    One row per calendar month from the launch month (month 0, whatever the
    day) to the last month with any sale.  Months without lines count 0 and
    returns count negatively.  Products without a launch date, or launched
    after the last sale, have no rows.
    """
    src = as_sources(spark, source)
    enriched = src.enriched
    last = enriched.agg(F.max("month_key").alias("k")).select(
        F.make_date(F.floor(F.col("k") / 100).cast("int"), (F.col("k") % 100).cast("int"), F.lit(1))
    ).scalar()
    launched = src.product_sheet.select("sku_code", F.col("brand").alias("brand_name"), F.trunc("launch_date", "month").alias("l"))
    months = launched.distinct().where(F.col("l") <= last).withColumn(
        "m", F.explode(F.sequence("l", F.greatest("l", last), F.expr("INTERVAL 1 MONTH")))
    ).select(
        "sku_code",
        "brand_name",
        (F.year("m") * 100 + F.month("m")).cast("int").alias("month_key"),
        F.months_between("m", "l").cast("int").alias("months_since_launch"),
    )
    spine = months.join(src.small("calendar_sheet", "month_key"), "month_key", "left_semi")
    units = enriched.groupBy("sku_code", "month_key").agg(F.sum("units").alias("u"))
    return spine.join(units, ["sku_code", "month_key"], "left").select(
        "sku_code", "brand_name", "month_key", "months_since_launch", F.coalesce("u", F.lit(0)).cast("bigint").alias("units")
    )


def sales_per_territory_rep(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Net sales per territory and its current representative by year; a vacancy shows a null rep."""
    return (
        as_sources(spark, source)
        .enriched.groupBy("territory_code", "year")
        .agg(
            F.first("sales_rep", ignorenulls=True).alias("sales_rep"),
            F.count(F.lit(1)).alias("lines"),
            to_double(F.sum("net_sales_eur")).alias("net_sales"),
        )
    )


def run_rate_vs_budget(spark: SparkSession, source: "str | SourceTables", year: int = REPORT_YEAR) -> DataFrame:
    """Annualised year-to-date net sales per region against the full-year budget.

    E is the month number of the year's last closed calendar month; the run
    rate is YTD / E * 12 over January..E.
    """
    src = as_sources(spark, source)
    last_closed = (
        src.calendar_sheet.where((F.col("year") == year) & (F.col("is_closed") == "Y"))
        .agg(F.max("month_key") % 100)
        .scalar()
    )
    ytd = (
        src.enriched.where((F.col("year") == year) & ((F.col("month_key") % 100) <= last_closed))
        .groupBy("region")
        .agg(F.sum("net_sales_eur").alias("ytd"))
    )
    budget = (
        budget_lines(src, with_region=True)
        .where(month_range(year))
        .groupBy("region")
        .agg(F.sum("net_sales_eur").alias("budget"))
    )
    run_rate = to_double("ytd") / last_closed * 12
    return ytd.join(budget, "region", "left").select(
        "region",
        to_double("ytd").alias("ytd_net_sales"),
        run_rate.alias("run_rate"),
        to_double("budget").alias("budget_full_year"),
        (run_rate - to_double("budget")).alias("gap"),
        safe_ratio(run_rate - to_double("budget"), "budget").alias("gap_pct"),
    )


def consolidation_summary(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Sum, count and average of net sales and units by brand, region and month."""
    sums = as_sources(spark, source).enriched.groupBy("brand_name", "region", "month_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_sales_eur").alias("net"), F.sum("units").alias("u")
    )
    return sums.select(
        "brand_name",
        "region",
        "month_key",
        "lines",
        to_double("net").alias("net_sales"),
        (to_double("net") / F.col("lines")).alias("avg_net_sales"),
        F.col("u").cast("bigint").alias("units"),
        (to_double("u") / F.col("lines")).alias("avg_units"),
    )


def top_brands(spark: SparkSession, source: "str | SourceTables", n: int = 5) -> DataFrame:
    """The ``n`` brands with the highest net sales per year, ties broken by name.

    Ranking runs on the per-year brand totals (years x brands rows), not on
    lines; the limit is the report's point.
    """
    totals = as_sources(spark, source).enriched.groupBy("year", "brand_name").agg(
        F.sum("net_sales_eur").alias("net")
    )
    w = Window.partitionBy("year").orderBy(F.col("net").desc(), F.col("brand_name"))
    return (
        totals.withColumn("brand_rank", F.row_number().over(w))
        .where(F.col("brand_rank") <= n)
        .select("year", "brand_rank", "brand_name", to_double("net").alias("net_sales"))
    )


def approx_distinct_customers(spark: SparkSession, source: "str | SourceTables", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++), with exact line counts.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside 5% of the exact count.
    """
    return (
        as_sources(spark, source)
        .enriched.groupBy("month_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_code", rsd).cast("double").alias("customers"),
        )
    )


def approx_line_value_quantiles(
    spark: SparkSession, source: "str | SourceTables", accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of line net sales per brand.

    Spark's quantile sketch guarantees a rank error of at most
    ``lines / accuracy``; 10000 gives 0.01% of the lines.
    """
    pct = F.percentile_approx(to_double("net_sales_eur"), [0.5, 0.9], accuracy)
    return (
        as_sources(spark, source)
        .enriched.groupBy("brand_name")
        .agg(F.count(F.lit(1)).alias("lines"), pct.alias("q"))
        .select("brand_name", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def channel_mix(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Net sales by customer channel and year, with each channel's share of the year.

    Channel reaches sales only (plans and market data carry no channel).  The
    year total comes from the same per-(year, channel) aggregate, so the share
    needs no second pass over the lines.
    """
    sums = as_sources(spark, source).enriched.groupBy("year", "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_sales_eur").alias("net")
    )
    year_total = F.sum("net").over(Window.partitionBy("year"))
    return sums.select(
        "year",
        "channel",
        "lines",
        to_double("net").alias("net_sales"),
        safe_ratio("net", year_total).alias("share_of_year"),
    )


def forecast_bias(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Signed accuracy of each forecast version: does it run high or low?

    Over the same cells as ``forecast_mape`` (the version's plan cells after
    its cutoff, in closed months, with a non-zero actual), ``bias`` is the
    mean of (forecast - actual) / |actual|: positive when the version
    over-forecasts.  ``over_cells`` counts cells forecast above actual.
    """
    src = as_sources(spark, source)
    versions = src.version_sheet.where(F.col("version_type") == "Forecast").select("version_name", "cutoff_month")
    closed = src.small("calendar_sheet", "month_key", "is_closed").where(F.col("is_closed") == "Y").select("month_key")
    forecast = (
        src.plan_sheet.withColumnRenamed("version", "version_name")
        .join(versions, "version_name")
        .where(F.col("month_key") > F.col("cutoff_month"))
        .join(closed, "month_key", "left_semi")
        .groupBy("version_name", "month_key", "sku_code", "territory_code")
        .agg(F.sum("net_sales_eur").alias("fc"))
    )
    actual = actuals_at_plan_grain(spark, src).where(F.col("net_sales_eur") != 0)
    errors = forecast.join(actual, ["month_key", "sku_code", "territory_code"]).select(
        "version_name",
        ((to_double("fc") - to_double("net_sales_eur")) / F.abs(to_double("net_sales_eur"))).alias("pe"),
    )
    per_version = errors.groupBy("version_name").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("pe").alias("bias"), F.count_if(F.col("pe") > 0).alias("over_cells")
    )
    return versions.select("version_name").join(per_version, "version_name", "left").select(
        "version_name",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        "bias",
        F.coalesce("over_cells", F.lit(0)).cast("bigint").alias("over_cells"),
    )


def rep_tenure_performance(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Net sales per territory before and after its current representative started.

    A line is 'before' when its invoice date precedes the territory's
    ``rep_start_date`` and 'after' otherwise; a vacant territory's lines are
    'vacant'.  Sales reach the territory through the customer's current one.
    """
    src = as_sources(spark, source)
    starts = src.small("territory_sheet", "territory_code", "rep_start_date")
    period = (
        F.when(F.col("rep_start_date").isNull() | F.col("sales_rep").isNull(), "vacant")
        .when(F.col("invoice_date") < F.col("rep_start_date"), "before")
        .otherwise("after")
    )
    return (
        src.enriched.join(starts, "territory_code")
        .groupBy("territory_code", "sales_rep", period.alias("period"))
        .agg(F.count(F.lit(1)).alias("lines"), to_double(F.sum("net_sales_eur")).alias("net_sales"))
    )


def price_volume_mix(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Year-on-year net sales change per brand split into volume, price and mix effects.

    Our definition, for brand b from year y-1 to y:

    * volume = (units_y - units_y-1) x the brand's average price in y-1;
    * price = sum over products sold with non-zero units in both years of
      units_y x (price_y - price_y-1), prices being net sales over units;
    * mix = the rest of the change (product mix, launches, withdrawals).

    The three add up to ``change`` exactly.  One row per brand and year with
    lines in that year or the year before, up to the last year with sales; a year without prior sales has
    null volume and price effects.
    """
    enriched = as_sources(spark, source).enriched
    sku = enriched.groupBy("brand_name", "sku_code", "year").agg(
        F.sum("net_sales_eur").alias("n"), F.sum("units").alias("u")
    )
    prior = sku.select(
        "brand_name", "sku_code", (F.col("year") + 1).alias("year"), F.col("n").alias("n0"), F.col("u").alias("u0")
    )
    both = sku.join(prior, ["brand_name", "sku_code", "year"], "full")
    both = both.join(sku.select("year").distinct(), "year", "left_semi")  # the year after the last has no sales yet
    price_term = F.when(
        (F.col("u") != 0) & (F.col("u0") != 0),
        to_double("u") * (to_double("n") / to_double("u") - to_double("n0") / to_double("u0")),
    )
    brand = both.groupBy("brand_name", "year").agg(
        F.sum("n").alias("n"), F.sum("u").alias("u"), F.sum("n0").alias("n0"), F.sum("u0").alias("u0"),
        F.sum(price_term).alias("price"),
    )
    change = F.coalesce(to_double("n"), F.lit(0.0)) - F.coalesce(to_double("n0"), F.lit(0.0))
    volume = F.when(
        F.col("u0").isNotNull() & (F.col("u0") != 0),
        (F.coalesce(to_double("u"), F.lit(0.0)) - to_double("u0")) * to_double("n0") / to_double("u0"),
    )
    price = F.when(F.col("u0").isNotNull(), F.coalesce("price", F.lit(0.0)))
    return brand.select(
        "brand_name",
        "year",
        to_double("n0").alias("prior_net_sales"),
        to_double("n").alias("net_sales"),
        change.alias("change"),
        volume.alias("volume_effect"),
        price.alias("price_effect"),
        (change - F.coalesce(volume, F.lit(0.0)) - F.coalesce(price, F.lit(0.0))).alias("mix_effect"),
    )


def customer_concentration(spark: SparkSession, source: "str | SourceTables", top_n: int = 10) -> DataFrame:
    """Share of each year's net sales held by the largest customers.

    Per year: buying customers, net sales, the share of the ``top_n`` largest
    customers (by net sales, ties by code) and the largest customer with its
    share.  The ranking filter keeps ``top_n`` rows per year in every
    partition before the shuffle, so a year never gathers all its customers
    in one task.
    """
    enriched = as_sources(spark, source).enriched
    per_customer = enriched.groupBy("year", "customer_code").agg(F.sum("net_sales_eur").alias("net"))
    w = Window.partitionBy("year").orderBy(F.col("net").desc(), F.col("customer_code"))
    top = (
        per_customer.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= top_n)
        .groupBy("year")
        .agg(
            F.sum("net").alias("top_net"),
            F.min_by("customer_code", "_rank").alias("largest_customer"),
            F.min_by("net", "_rank").alias("largest_net"),
        )
    )
    totals = per_customer.groupBy("year").agg(F.count(F.lit(1)).alias("customers"), F.sum("net").alias("total"))
    return totals.join(top, "year").select(
        "year",
        "customers",
        to_double("total").alias("net_sales"),
        safe_ratio("top_net", "total").alias("top_customers_share"),
        F.col("largest_customer").alias("largest_customer_code"),
        safe_ratio("largest_net", "total").alias("largest_customer_share"),
    )


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the KPIs compute, used by the tests as an
# independent check.

AVERAGE_SELLING_PRICE_SQL = ENRICHED_LINES_CTE + """
SELECT brand_name, year, CAST(sum(net_sales_eur) AS DOUBLE) AS net_sales, CAST(sum(units) AS BIGINT) AS units,
       CASE WHEN sum(units) <> 0 THEN CAST(sum(net_sales_eur) AS DOUBLE) / sum(units) END AS asp
FROM enriched GROUP BY brand_name, year
"""

GROSS_TO_NET_PCT_SQL = ENRICHED_LINES_CTE + """
SELECT brand_name, year, CAST(sum(gross_sales_eur) AS DOUBLE) AS gross_sales,
       CAST(sum(discount_eur + rebate_eur) AS DOUBLE) AS deductions,
       CASE WHEN sum(gross_sales_eur) <> 0
            THEN CAST(sum(discount_eur + rebate_eur) AS DOUBLE) / CAST(sum(gross_sales_eur) AS DOUBLE) END AS gtn_pct
FROM enriched GROUP BY brand_name, year
"""

TOP_BRANDS_SQL = ENRICHED_LINES_CTE + """
, t AS (SELECT year, brand_name, sum(net_sales_eur) AS net FROM enriched GROUP BY year, brand_name)
, r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY net DESC, brand_name) AS INTEGER) AS brand_rank,
               brand_name, CAST(net AS DOUBLE) AS net_sales FROM t)
SELECT * FROM r WHERE brand_rank <= 5
"""

YOY_GROWTH_SQL = ENRICHED_LINES_CTE + """
, m AS (SELECT region, month_key, sum(net_sales_eur) AS net FROM enriched GROUP BY region, month_key)
SELECT a.region, a.month_key, CAST(a.net AS DOUBLE) AS net_sales, CAST(b.net AS DOUBLE) AS prior_net_sales,
       CASE WHEN b.net <> 0 THEN (CAST(a.net AS DOUBLE) - CAST(b.net AS DOUBLE)) / CAST(b.net AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m b ON a.region = b.region AND b.month_key = a.month_key - 100
"""

CONSOLIDATION_SUMMARY_SQL = ENRICHED_LINES_CTE + """
SELECT brand_name, region, month_key, count(*) AS lines, CAST(sum(net_sales_eur) AS DOUBLE) AS net_sales,
       CAST(sum(net_sales_eur) AS DOUBLE) / count(*) AS avg_net_sales, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(units) AS DOUBLE) / count(*) AS avg_units
FROM enriched GROUP BY brand_name, region, month_key
"""

CHANNEL_MIX_SQL = ENRICHED_LINES_CTE + """
, s AS (SELECT year, channel, count(*) AS lines, sum(net_sales_eur) AS net FROM enriched GROUP BY year, channel)
SELECT year, channel, lines, CAST(net AS DOUBLE) AS net_sales,
       CASE WHEN sum(net) OVER (PARTITION BY year) <> 0
            THEN CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY year) AS DOUBLE) END AS share_of_year
FROM s
"""

UNIT_MARKET_SHARE_SQL = ENRICHED_LINES_CTE + """
, s AS (SELECT brand_name, region, year, sum(units) AS u FROM enriched GROUP BY ALL)
, m AS (SELECT mk.brand AS brand_name, te.region, CAST(floor(mk.month_key / 100) AS INTEGER) AS year,
               sum(mk.market_units) AS mu
        FROM market_sheet mk JOIN territory_sheet te ON mk.territory_code = te.territory_code GROUP BY ALL)
SELECT coalesce(s.brand_name, m.brand_name) AS brand_name, coalesce(s.region, m.region) AS region,
       coalesce(s.year, m.year) AS year, CAST(s.u AS BIGINT) AS units, CAST(m.mu AS BIGINT) AS market_units,
       CASE WHEN m.mu <> 0 THEN CAST(s.u AS DOUBLE) / CAST(m.mu AS DOUBLE) END AS unit_share_pct
FROM s FULL JOIN m ON s.brand_name = m.brand_name AND s.region = m.region AND s.year = m.year
"""

SALES_PER_TERRITORY_REP_SQL = ENRICHED_LINES_CTE + """
SELECT territory_code, year, any_value(sales_rep) AS sales_rep, count(*) AS lines,
       CAST(sum(net_sales_eur) AS DOUBLE) AS net_sales
FROM enriched GROUP BY territory_code, year
"""

BVA_MATRIX_SQL = ENRICHED_LINES_CTE + """
, s AS (SELECT region, month_key, sum(net_sales_eur) AS net FROM enriched WHERE year = 2026 GROUP BY ALL)
, pl AS (SELECT te.region, p.month_key,
                sum(p.net_sales_eur) FILTER (WHERE lower(p.version) LIKE 'budget%') AS budget,
                sum(p.net_sales_eur) FILTER (WHERE p.version = 'FC 2026-Q2') AS forecast
         FROM plan_sheet p JOIN territory_sheet te ON p.territory_code = te.territory_code
         WHERE p.month_key BETWEEN 202601 AND 202612 GROUP BY ALL)
, c AS (SELECT s.region, CAST(sum(s.net) AS DOUBLE) AS actual, CAST(sum(pl.budget) AS DOUBLE) AS budget,
               CAST(sum(pl.forecast) AS DOUBLE) AS forecast
        FROM s LEFT JOIN pl USING (region, month_key) GROUP BY s.region)
, v AS (SELECT *, actual - budget AS var_budget,
               CASE WHEN budget <> 0 THEN (actual - budget) / budget END AS var_budget_pct,
               actual - forecast AS var_forecast,
               CASE WHEN forecast <> 0 THEN (actual - forecast) / forecast END AS var_forecast_pct
        FROM c)
SELECT *, CASE WHEN var_budget_pct >= 0 THEN 'green' WHEN var_budget_pct >= -0.05 THEN 'amber'
               WHEN var_budget_pct < -0.05 THEN 'red' END AS light
FROM v
"""

FORECAST_MAPE_SQL = ENRICHED_LINES_CTE + """
, v AS (SELECT version_name, cutoff_month FROM version_sheet WHERE version_type = 'Forecast')
, f AS (SELECT p.version AS version_name, p.month_key, p.sku_code, p.territory_code, sum(p.net_sales_eur) AS fc
        FROM plan_sheet p JOIN v ON p.version = v.version_name
        WHERE p.month_key > v.cutoff_month
          AND p.month_key IN (SELECT month_key FROM calendar_sheet WHERE is_closed = 'Y')
        GROUP BY ALL)
, e AS (SELECT f.version_name,
               abs(CAST(a.net_sales_eur AS DOUBLE) - CAST(f.fc AS DOUBLE)) / abs(CAST(a.net_sales_eur AS DOUBLE)) AS ape
        FROM f JOIN actuals a USING (month_key, sku_code, territory_code) WHERE a.net_sales_eur <> 0)
SELECT v.version_name, count(e.ape) AS cells, avg(e.ape) AS mape
FROM v LEFT JOIN e USING (version_name) GROUP BY v.version_name
"""

RUN_RATE_VS_BUDGET_SQL = ENRICHED_LINES_CTE + """
, e AS (SELECT max(month_key) % 100 AS e FROM calendar_sheet WHERE year = 2026 AND is_closed = 'Y')
, y AS (SELECT region, sum(net_sales_eur) AS ytd FROM enriched, e
        WHERE year = 2026 AND month_key % 100 <= e.e GROUP BY region)
, b AS (SELECT te.region, sum(p.net_sales_eur) AS budget FROM plan_sheet p
        JOIN territory_sheet te ON p.territory_code = te.territory_code
        WHERE lower(p.version) LIKE 'budget%' AND p.month_key BETWEEN 202601 AND 202612 GROUP BY te.region)
, r AS (SELECT y.region, CAST(y.ytd AS DOUBLE) AS ytd_net_sales, CAST(y.ytd AS DOUBLE) / e.e * 12 AS run_rate,
               CAST(b.budget AS DOUBLE) AS budget_full_year
        FROM y CROSS JOIN e LEFT JOIN b USING (region))
SELECT *, run_rate - budget_full_year AS gap,
       CASE WHEN budget_full_year <> 0 THEN (run_rate - budget_full_year) / budget_full_year END AS gap_pct
FROM r
"""

LOE_EROSION_CURVE_SQL = ENRICHED_LINES_CTE + """
, loe AS (SELECT brand AS brand_name, CAST(date_trunc('month', min(loe_date)) AS DATE) AS l
          FROM product_sheet WHERE loe_date IS NOT NULL GROUP BY brand)
, last AS (SELECT max(month_key) AS m FROM enriched)
, grid AS (
  SELECT loe.brand_name, c.month_key,
         CAST(datediff('month', loe.l, c.month_start) AS INTEGER) AS months_since_loe
  FROM loe JOIN calendar_sheet c ON c.month_start >= loe.l - INTERVAL 12 MONTH
  WHERE c.month_key <= (SELECT m FROM last))
, u AS (SELECT brand_name, month_key, sum(units) AS units FROM enriched GROUP BY ALL)
, g AS (SELECT grid.*, CAST(coalesce(u.units, 0) AS BIGINT) AS units FROM grid LEFT JOIN u USING (brand_name, month_key))
, base AS (SELECT brand_name, sum(units) FILTER (WHERE months_since_loe BETWEEN -12 AND -1) / 12.0 AS baseline
           FROM g GROUP BY brand_name)
SELECT g.brand_name, g.month_key, g.months_since_loe, g.units,
       CASE WHEN base.baseline <> 0 THEN g.units / base.baseline END AS erosion_index
FROM g JOIN base USING (brand_name)
"""

LAUNCH_UPTAKE_CURVE_SQL = ENRICHED_LINES_CTE + """
, u AS (SELECT sku_code, month_key, sum(units) AS units FROM enriched GROUP BY ALL)
SELECT p.sku_code, p.brand AS brand_name, c.month_key,
       CAST(datediff('month', p.launch_date, c.month_start) AS INTEGER) AS months_since_launch,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM product_sheet p
JOIN calendar_sheet c ON c.month_start >= date_trunc('month', p.launch_date)
LEFT JOIN u ON u.sku_code = p.sku_code AND u.month_key = c.month_key
WHERE c.month_key <= (SELECT max(month_key) FROM enriched)
"""

FORECAST_BIAS_SQL = ENRICHED_LINES_CTE + """
, v AS (SELECT version_name, cutoff_month FROM version_sheet WHERE version_type = 'Forecast')
, f AS (SELECT p.version AS version_name, p.month_key, p.sku_code, p.territory_code, sum(p.net_sales_eur) AS fc
        FROM plan_sheet p JOIN v ON p.version = v.version_name
        WHERE p.month_key > v.cutoff_month
          AND p.month_key IN (SELECT month_key FROM calendar_sheet WHERE is_closed = 'Y')
        GROUP BY ALL)
, e AS (SELECT f.version_name,
               (CAST(f.fc AS DOUBLE) - CAST(a.net_sales_eur AS DOUBLE)) / abs(CAST(a.net_sales_eur AS DOUBLE)) AS pe
        FROM f JOIN actuals a USING (month_key, sku_code, territory_code) WHERE a.net_sales_eur <> 0)
SELECT v.version_name, count(e.pe) AS cells, avg(e.pe) AS bias, count(*) FILTER (WHERE e.pe > 0) AS over_cells
FROM v LEFT JOIN e USING (version_name) GROUP BY v.version_name
"""

REP_TENURE_PERFORMANCE_SQL = ENRICHED_LINES_CTE + """
SELECT e.territory_code, e.sales_rep,
       CASE WHEN t.rep_start_date IS NULL OR e.sales_rep IS NULL THEN 'vacant'
            WHEN e.invoice_date < t.rep_start_date THEN 'before' ELSE 'after' END AS period,
       count(*) AS lines, CAST(sum(e.net_sales_eur) AS DOUBLE) AS net_sales
FROM enriched e JOIN territory_sheet t ON e.territory_code = t.territory_code
GROUP BY 1, 2, 3
"""

PRICE_VOLUME_MIX_SQL = ENRICHED_LINES_CTE + """
, s AS (SELECT brand_name, sku_code, year, sum(net_sales_eur) AS n, sum(units) AS u FROM enriched GROUP BY ALL)
, b AS (
  SELECT coalesce(c.brand_name, p.brand_name) AS brand_name, coalesce(c.year, p.year + 1) AS year,
         sum(c.n) AS n, sum(c.u) AS u, sum(p.n) AS n0, sum(p.u) AS u0,
         sum(CASE WHEN c.u <> 0 AND p.u <> 0
                  THEN CAST(c.u AS DOUBLE) * (CAST(c.n AS DOUBLE) / c.u - CAST(p.n AS DOUBLE) / p.u) END) AS price
  FROM s c FULL JOIN s p ON c.brand_name = p.brand_name AND c.sku_code = p.sku_code AND c.year = p.year + 1
  GROUP BY 1, 2)
, r AS (
  SELECT brand_name, year, CAST(n0 AS DOUBLE) AS prior_net_sales, CAST(n AS DOUBLE) AS net_sales,
         coalesce(CAST(n AS DOUBLE), 0) - coalesce(CAST(n0 AS DOUBLE), 0) AS change,
         CASE WHEN u0 IS NOT NULL AND u0 <> 0
              THEN (coalesce(CAST(u AS DOUBLE), 0) - u0) * CAST(n0 AS DOUBLE) / u0 END AS volume_effect,
         CASE WHEN u0 IS NOT NULL THEN coalesce(price, 0) END AS price_effect
  FROM b)
SELECT *, change - coalesce(volume_effect, 0) - coalesce(price_effect, 0) AS mix_effect FROM r
WHERE year IN (SELECT year FROM s)
"""

CUSTOMER_CONCENTRATION_SQL = ENRICHED_LINES_CTE + """
, c AS (SELECT year, customer_code, sum(net_sales_eur) AS net FROM enriched GROUP BY year, customer_code)
, r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY net DESC, customer_code) AS rk FROM c)
SELECT year, count(*) AS customers, CAST(sum(net) AS DOUBLE) AS net_sales,
       CASE WHEN sum(net) <> 0 THEN CAST(sum(net) FILTER (WHERE rk <= 10) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END
         AS top_customers_share,
       any_value(customer_code) FILTER (WHERE rk = 1) AS largest_customer_code,
       CASE WHEN sum(net) <> 0 THEN CAST(any_value(net) FILTER (WHERE rk = 1) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END
         AS largest_customer_share
FROM r GROUP BY year
"""
