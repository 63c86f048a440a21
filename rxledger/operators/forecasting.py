"""A seasonal demand forecast learned from past sales, with a backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.measures import with_every
from rxledger.sources.tables import SourceTables, as_sources

#: Months that teach the season and the level, and months held back to test the forecast.
SEASON_MONTHS, LEVEL_MONTHS, BACKTEST_MONTHS = 24, 12, 6
#: Smallest seasonal factor by which a month's units are divided.
LEAST_FACTOR = 0.2


def _number(month_key: Column) -> Column:
    """Months counted through the years, so that neighbouring months differ by one."""
    return F.floor(month_key / 100) * 12 + month_key % 100


def seasonal_forecast(monthly: DataFrame, last: int) -> DataFrame:
    """Expected units of every month after ``last``, learned from the months up to it.

    ``monthly`` has brand_name, region, month_key, its number ``n`` and units,
    with a row for every month.  A brand's season is its average in each month
    of the year over its average month, all regions together; a region's level
    is its average month once the season is taken out.  Their product is the
    forecast, at least 0.
    """
    past = monthly.where(F.col("n") <= last)
    of_year = F.col("month_key") % 100
    brands = past.where(F.col("n") > last - SEASON_MONTHS).groupBy("brand_name", "n", of_year.alias("month")).agg(F.sum("units").alias("units"))
    average = brands.groupBy("brand_name").agg(F.avg("units").alias("average")).where("average > 0")
    season = brands.groupBy("brand_name", "month").agg(F.avg("units").alias("units")).join(average, "brand_name")
    season = season.select("brand_name", "month", F.greatest(F.col("units") / F.col("average"), F.lit(0.0)).alias("factor"))

    def with_factor(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("month", of_year).join(season, ["brand_name", "month"], "left")
        return rows.withColumn("factor", F.coalesce("factor", F.lit(1.0)))

    adjusted = with_factor(past.where(F.col("n") > last - LEVEL_MONTHS))
    # A dozen values a group, added in order of size: rounding never depends on how rows are spread.
    values = F.sort_array(F.collect_list(F.col("units") / F.greatest("factor", F.lit(LEAST_FACTOR))))
    level = adjusted.groupBy("brand_name", "region").agg(values.alias("values"))
    level = level.select("brand_name", "region", (F.aggregate("values", F.lit(0.0), lambda total, x: total + x) / F.size("values")).alias("level"))
    ahead = with_factor(monthly.where(F.col("n") > last)).join(level, ["brand_name", "region"], "left")
    expected = F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0))
    return ahead.select("brand_name", "region", "month_key", "n", "units", expected.alias("forecast_units"))


def demand_forecast(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Expected units per brand and region for all open months, and for the last six closed ones as a test.

    'forecast' rows learn from all closed months.  'backtest' rows learn only
    from the months before the six that they cover, and come with the units
    that were sold.  Brands and regions without sales are there too.  Without a
    closed month there is nothing to learn from and no row.
    """
    src = as_sources(spark, source)
    last = src.calendar_sheet.where("is_closed = 'Y'").agg(F.max(_number(F.col("month_key")))).first()[0]
    sold = src.enriched.groupBy("brand_name", "region", "month_key").agg(F.sum("units").alias("units"))
    months = with_every(src.calendar_sheet.select("month_key", _number(F.col("month_key")).alias("n")), "brand_name", src.product_sheet, "brand")
    months = with_every(months, "region", src.territory_sheet, "region")
    monthly = months.join(sold, ["brand_name", "region", "month_key"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    monthly = monthly.checkpoint()
    last = 0 if last is None else last
    tested = seasonal_forecast(monthly, last - BACKTEST_MONTHS).where((F.col("n") <= last))
    ahead = seasonal_forecast(monthly, last).where(F.lit(last > 0)).withColumn("units", F.lit(None).cast("bigint"))
    kinds = ((tested, "backtest"), (ahead, "forecast"))
    one, other = (
        rows.select("brand_name", "region", F.col("month_key").cast("int").alias("month_key"), F.lit(kind).alias("kind"),
                    F.col("units").cast("bigint").alias("actual_units"), "forecast_units")
        for rows, kind in kinds
    )
    return one.unionByName(other)
