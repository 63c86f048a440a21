"""Customers whose buying has changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.operators.enrichment import ENRICHED_LINES_CTE
from rxledger.sources.tables import SourceTables, as_sources


def lapsed_customers(spark: SparkSession, source: "str | SourceTables", as_of: dt.date = dt.date(2026, 9, 30)) -> DataFrame:
    """Customers silent on a brand for longer than ever before between two of their purchases.

    Returned lines are no purchases, several lines of one day are one purchase
    day, and lines after ``as_of`` don't count.  A customer needs two purchase
    days of a brand to have a rhythm.  Lines are summed per day first, so a
    wholesaler with very many lines weighs no more than one who buys every day.
    """
    pair = ["customer_code", "brand_name"]
    bought = as_sources(spark, source).enriched.where((F.col("units") > 0) & (F.col("invoice_date") <= F.lit(as_of)))
    days = bought.groupBy(*pair, "invoice_date").agg(
        F.sum("net_sales_eur").alias("net"), F.first("territory_code").alias("territory_code"), F.first("sales_rep").alias("sales_rep")
    )
    gap = F.date_diff("invoice_date", F.lag("invoice_date").over(Window.partitionBy(*pair).orderBy("invoice_date")))
    return (
        days.withColumn("gap", gap)
        .groupBy(*pair)
        .agg(
            F.first("territory_code").alias("territory_code"),
            F.first("sales_rep").alias("sales_rep"),
            F.max("invoice_date").alias("last_purchase"),
            F.max("gap").alias("longest_gap_days"),
            F.sum("net").cast("decimal(22,2)").alias("net_sales_eur"),
        )
        .withColumn("days_silent", F.date_diff(F.lit(as_of), "last_purchase"))
        .where("days_silent > longest_gap_days")
        .select(*pair, "territory_code", "sales_rep", "last_purchase", "longest_gap_days", "days_silent", "net_sales_eur")
    )


LAPSED_CUSTOMERS_SQL = ENRICHED_LINES_CTE + """
, p AS (SELECT * FROM enriched WHERE units > 0 AND invoice_date <= DATE '2026-09-30'),
d AS (SELECT DISTINCT customer_code, brand_name, invoice_date FROM p),
g AS (SELECT a.customer_code, a.brand_name, a.invoice_date,
             (SELECT min(b.invoice_date) FROM d b WHERE b.customer_code = a.customer_code AND b.brand_name = a.brand_name
                AND b.invoice_date > a.invoice_date) - a.invoice_date AS gap FROM d a),
r AS (SELECT customer_code, brand_name, max(invoice_date) AS last_purchase, max(gap) AS longest_gap_days,
             DATE '2026-09-30' - max(invoice_date) AS days_silent FROM g GROUP BY ALL)
SELECT r.customer_code, r.brand_name, any_value(p.territory_code) AS territory_code, any_value(p.sales_rep) AS sales_rep,
       r.last_purchase, r.longest_gap_days, r.days_silent, CAST(sum(p.net_sales_eur) AS DECIMAL(22,2)) AS net_sales_eur
FROM r JOIN p USING (customer_code, brand_name) WHERE days_silent > longest_gap_days
GROUP BY r.customer_code, r.brand_name, r.last_purchase, r.longest_gap_days, r.days_silent
"""
