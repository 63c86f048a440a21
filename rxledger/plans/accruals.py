"""What late invoices will still add to recent months, for the accrual at month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.text import file_month_key
from rxledger.plans.loading import INSERTED_LINES_CTE, JOURNAL, load_extracts, seed_dimensions
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import Warehouse


def _months(key):
    """A ``YYYYMM`` month as a running number of months."""
    return F.floor(key / 100).cast("int") * 12 + (key % 100).cast("int")


def expected_net_sales(lines: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Net sales reported so far per invoice month, and what they should grow to.

    ``lines`` have ``source_file``, ``month_key`` and ``net_sales_eur``; the
    extracts run from ``first_month`` to ``last_month``.  A line's delay is the
    number of months from its invoice month to its extract's.  For each delay
    the growth from one month to the next is learned from all months old enough
    to show it; a recent month then grows by the steps that are still ahead of
    it.  Lines dated before the first extract or after their own are left out.

    The lines are reduced to one sum per month and delay first; everything
    after that is as small as the calendar.
    """
    last = _months(F.lit(last_month))
    sums = (
        lines.select("month_key", (_months(file_month_key("source_file")) - _months(F.col("month_key"))).alias("delay"), "net_sales_eur")
        .where((F.col("delay") >= 0) & (F.col("month_key") >= first_month))
        .groupBy("month_key", "delay")
        .agg(F.sum("net_sales_eur").cast("decimal(22,2)").alias("net"))
    )
    age = last - _months(F.col("month_key"))
    cells = sums.select("month_key").distinct().select("month_key", age.alias("age"), F.explode(F.sequence(F.lit(0), age)).alias("delay"))
    by_delay = Window.partitionBy("month_key").orderBy("delay")
    so_far = cells.join(sums, ["month_key", "delay"], "left").withColumn(
        "so_far", F.sum(F.coalesce("net", F.lit(0).cast("decimal(22,2)"))).over(by_delay).cast("decimal(22,2)")
    )
    steps = so_far.withColumn("next", F.lead("so_far").over(by_delay)).where("next IS NOT NULL").groupBy("delay")
    steps = steps.agg(F.sum("next").cast("double").alias("after"), F.sum("so_far").cast("double").alias("before"))
    growth = steps.select("delay", F.when(F.col("before") != 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    longest = _months(F.lit(last_month)) - _months(F.lit(first_month))
    reported = so_far.where("delay = age").select("month_key", "so_far", F.explode(F.sequence("age", longest)).alias("delay"))
    return (
        reported.join(growth, "delay", "left")
        .groupBy("month_key", F.col("so_far").alias("reported_net_sales"))
        .agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("growth"))
        .select("month_key", "reported_net_sales", (F.col("reported_net_sales").cast("double") * F.col("growth")).alias("expected_net_sales"))
    )


def late_sales_estimate(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Load every extract, then estimate what late invoices will still add to each month.

    Without any extract there are no rows.
    """
    src = as_sources(spark, source)
    warehouse = Warehouse.scratch(spark, "accrual")
    seed_dimensions(warehouse, src)
    load_extracts(warehouse, src.sales_extract)
    month = file_month_key("source_file")
    first, last = src.sales_extract.agg(F.min(month), F.max(month)).first()
    journal = warehouse.read(JOURNAL)
    if last is None:
        first = last = 190001
    return expected_net_sales(journal, first, last)


LATE_SALES_ESTIMATE_SQL = INSERTED_LINES_CTE + """
, span AS (SELECT min(file_month) AS f, max(file_month) AS l FROM flagged),
n AS (SELECT month_key, gross_sales_eur - discount_eur - rebate_eur AS net,
             (file_month // 100 * 12 + file_month % 100) - (month_key // 100 * 12 + month_key % 100) AS delay,
             (l // 100 * 12 + l % 100) - (month_key // 100 * 12 + month_key % 100) AS age
      FROM flagged, span WHERE inserted AND month_key >= f AND month_key <= file_month),
m AS (SELECT DISTINCT month_key, age FROM n),
c AS (SELECT m.month_key, m.age, k.k, (SELECT coalesce(sum(net), 0) FROM n WHERE n.month_key = m.month_key AND n.delay <= k.k) AS net
      FROM m, (SELECT unnest(range(0, 600)) AS k) k WHERE k.k <= m.age),
g AS (SELECT a.k, CASE WHEN sum(a.net) = 0 THEN 1 ELSE CAST(sum(b.net) AS DOUBLE) / CAST(sum(a.net) AS DOUBLE) END AS growth
      FROM c a JOIN c b ON a.month_key = b.month_key AND b.k = a.k + 1 GROUP BY a.k)
SELECT month_key, CAST(net AS DECIMAL(22,2)) AS reported_net_sales,
       CAST(net AS DOUBLE) * coalesce((SELECT product(growth) FROM g WHERE g.k >= c.age), 1) AS expected_net_sales
FROM c WHERE k = age
"""
