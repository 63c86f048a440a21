"""Audits of how extracts overlap each other: resent ids and period overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.parse import month_key_of, parse_iso_date
from rxledger.functions.text import WHITESPACE as _WS
from rxledger.functions.text import file_month_key
from rxledger.operators.cleaning import RAW_COLUMNS, TAGGED_LINES_CTE, missing_id
from rxledger.operators.enrichment import line_net
from rxledger.sources.tables import SourceTables, as_sources


def resent_transaction_audit(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Transaction ids delivered in two or more extract files, and whether the copies differ.

    Values compare as delivered text, null equal to null.  One grouped pass;
    a value signature per line (its values as JSON) makes "all equal" a
    min == max test that combines map-side.
    """
    raw = as_sources(spark, source).sales_extract
    sig = F.to_json(F.struct(*[c for c in RAW_COLUMNS if c != "transaction_id"]))
    return (
        raw.where(~missing_id())
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            (F.min(sig) != F.max(sig)).alias("values_differ"),
        )
        .where(F.col("files") >= 2)
    )


def origins_of_returns(lines: DataFrame) -> DataFrame:
    """For each returned line of clean sales, the purchase that it most likely came from.

    That is the latest line of the same customer and product, up to the day of
    the return, with at least as many units as came back; of several on one
    day, the one with the highest id.  Without such a line both columns of the
    origin are null.  Several returns may have one origin.

    The day is found first, from the largest line of each day, so a customer
    with very many lines weighs no more than one who buys every day; only the
    lines of that day are then looked at one by one.
    """
    same = ["customer_code", "sku_code"]
    returns = lines.where("units < 0").select("transaction_id", "invoice_date", "units", *same, (-F.col("units").cast("long")).alias("needed"))
    bought = lines.where("units > 0").select(*same, F.col("invoice_date").alias("sold_on"), F.col("units").alias("sold"), F.col("transaction_id").alias("origin_transaction_id"))
    wanted = returns.select(*same, "invoice_date", "needed").distinct()
    days = bought.groupBy(*same, "sold_on").agg(F.max("sold").alias("most"))
    latest = wanted.join(days, same).where("sold_on <= invoice_date AND most >= needed")
    latest = latest.groupBy(*wanted.columns).agg(F.max("sold_on").alias("sold_on"))
    origins = latest.join(bought, [*same, "sold_on"]).where("sold >= needed")
    origins = origins.groupBy(*wanted.columns, "sold_on").agg(F.max("origin_transaction_id").alias("origin_transaction_id"))
    return returns.join(origins, wanted.columns, "left").select(
        "transaction_id", "invoice_date", "units", "origin_transaction_id", F.date_diff("invoice_date", "sold_on").alias("days_since_sale")
    )


def return_origins(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Every returned line of clean sales with its likely purchase and the days between them."""
    return origins_of_returns(as_sources(spark, source).clean)


def double_booked_lines(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Clean sales lines booked more than once under different ids, and the net sales they may overstate.

    Lines belong together when date, customer, product, units and all amounts
    are equal; returns count too.  ``same_id_ignoring_case`` tells that two of
    their ids differ by case only.  Both counts combine before the shuffle.
    """
    alike = [c for c in RAW_COLUMNS if c != "transaction_id"]
    ids = as_sources(spark, source).clean.groupBy(*alike, F.upper("transaction_id").alias("id")).agg(F.count("*").alias("n"))
    groups = ids.groupBy(*alike).agg(F.sum("n").alias("lines"), (F.max("n") > 1).alias("same_id_ignoring_case")).where("lines > 1")
    surplus = ((F.col("lines") - 1) * line_net()).cast("decimal(22,2)").alias("surplus_net_sales_eur")
    values = ("invoice_date", "customer_code", "sku_code", "units", "gross_sales_eur", "discount_eur", "rebate_eur")
    return groups.select(*values, "lines", "same_id_ignoring_case", surplus)


def period_overlap_guard(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """For each extract file, stored lines of earlier files dated inside the file's month range.

    A file's range runs from the first day of its lowest valid invoice month
    to the last day of its highest.  Lines of files named for an earlier month
    count when their valid date falls in that range.  Lines are first reduced
    to counts per (file month, invoice month); each file's range is expanded
    to its months and joined to those counts on the month, so the work after
    the first aggregate is bounded by files x months.
    """
    raw = as_sources(spark, source).sales_extract
    d = parse_iso_date("invoice_date")
    dated = raw.select("source_file", file_month_key("source_file").alias("file_month"), month_key_of(d).alias("m"))
    files = dated.groupBy("source_file", "file_month").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    per_month = (
        dated.where(F.col("m").isNotNull())
        .groupBy(F.col("file_month").alias("other_month"), "m")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def first_day(mk):
        return F.make_date(F.floor(mk / 100).cast("int"), (mk % 100).cast("int"), F.lit(1))

    ranged = files.where(F.col("lo").isNotNull()).select(
        "source_file",
        "file_month",
        F.explode(F.sequence(first_day(F.col("lo")), first_day(F.col("hi")), F.expr("INTERVAL 1 MONTH"))).alias("d"),
    ).select("source_file", "file_month", month_key_of("d").alias("m"))
    overlap = (
        ranged.join(per_month, "m")
        .where(F.col("other_month") < F.col("file_month"))
        .groupBy("source_file")
        .agg(F.sum("n").alias("overlap_rows"))
    )
    return files.join(overlap, "source_file", "left").select(
        "source_file",
        F.when(F.col("lo").isNotNull(), first_day(F.col("lo"))).alias("range_start"),
        F.when(F.col("hi").isNotNull(), F.last_day(first_day(F.col("hi")))).alias("range_end"),
        F.coalesce("overlap_rows", F.lit(0)).cast("bigint").alias("overlap_rows"),
    )


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the audits compute, used by the tests as
# an independent check.
RESENT_TRANSACTION_AUDIT_SQL = f"""
SELECT transaction_id, count(DISTINCT source_file) AS files, count(*) AS rows,
       min(source_file) AS first_file, max(source_file) AS last_file,
       count(DISTINCT (invoice_date, sku_code, customer_code, units, gross_sales_eur, discount_eur, rebate_eur)) > 1
         AS values_differ
FROM sales_extract
WHERE NOT (transaction_id IS NULL OR trim(transaction_id, '{_WS}') = '')
GROUP BY transaction_id
HAVING count(DISTINCT source_file) >= 2
"""

PERIOD_OVERLAP_GUARD_SQL = f"""
WITH d AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '(\\d{{4}})_\\d{{2}}\\.csv$', 1) || regexp_extract(source_file, '\\d{{4}}_(\\d{{2}})\\.csv$', 1)
              AS INTEGER) AS fm,
         CASE WHEN regexp_full_match(trim(invoice_date, '{_WS}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN CAST(try_strptime(trim(invoice_date, '{_WS}'), '%Y-%m-%d') AS DATE) END AS d
  FROM sales_extract
), f AS (
  SELECT source_file, any_value(fm) AS fm, CAST(date_trunc('month', min(d)) AS DATE) AS range_start,
         last_day(max(d)) AS range_end
  FROM d GROUP BY source_file
)
SELECT f.source_file, f.range_start, f.range_end,
       (SELECT count(*) FROM d WHERE d.fm < f.fm AND d.d BETWEEN f.range_start AND f.range_end) AS overlap_rows
FROM f
"""

# Every return joined with all purchases that it may have come from, of which the latest is taken.
RETURN_ORIGINS_SQL = TAGGED_LINES_CTE + """
, clean AS (SELECT * FROM tagged WHERE reason IS NULL)
SELECT r.transaction_id, r.invoice_date, r.units, arg_max(s.transaction_id, (s.invoice_date, s.transaction_id)) AS origin_transaction_id,
       CAST(r.invoice_date - max(s.invoice_date) AS INTEGER) AS days_since_sale
FROM clean r LEFT JOIN clean s ON s.customer_code = r.customer_code AND s.sku_code = r.sku_code
  AND s.units > 0 AND s.units >= -r.units AND s.invoice_date <= r.invoice_date
WHERE r.units < 0 GROUP BY r.transaction_id, r.invoice_date, r.units
"""

DOUBLE_BOOKED_LINES_SQL = TAGGED_LINES_CTE + """
SELECT invoice_date, customer_code, sku_code, units, gross_sales_eur, discount_eur, rebate_eur, count(*) AS lines,
       count(DISTINCT upper(transaction_id)) < count(*) AS same_id_ignoring_case,
       CAST((count(*) - 1) * (gross_sales_eur - discount_eur - rebate_eur) AS DECIMAL(22,2)) AS surplus_net_sales_eur
FROM tagged WHERE reason IS NULL
GROUP BY invoice_date, customer_code, sku_code, units, gross_sales_eur, discount_eur, rebate_eur HAVING count(*) > 1
"""
