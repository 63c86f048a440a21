"""Profiling of the raw sources before cleaning.

Each profile is one aggregate pass (columns folded into a single ``agg``)
followed by a reshape of its one-row result, so a profile of N columns costs
one scan, not N.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.parse import month_key_of, parse_iso_date
from rxledger.functions.text import normalise_code, strip_white
from rxledger.operators.enrichment import line_net
from rxledger.functions.text import WHITESPACE as _WS
from rxledger.operators.cleaning import TAGGED_LINES_CTE
from rxledger.sources.tables import SOURCE_TABLES, SourceTables, as_sources


def source_inventory(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Rows and stored columns of each of the eight source datasets."""
    src = as_sources(spark, source)
    parts = [
        src.frames[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(src.frames[name].columns)).alias("columns")
        )
        for name in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_nulls(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Type and null count of every column of the raw sales extract (blank text is not null).

    Types are Spark's simple names ('string', 'bigint', ...); a timestamp
    stored with or without a time zone is reported as 'timestamp'.
    """
    raw = as_sources(spark, source).sales_extract
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    types = {c: ("timestamp" if t == "timestamp_ntz" else t) for c, t in raw.dtypes}
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).alias("null_count"))
                for c in raw.columns
            ]
        )
    )
    return counts.select(stack)


def exact_quantiles(df: DataFrame, cols: list[str], qs: tuple[float, ...], counts: dict, accuracy: int = 1_000_000) -> dict:
    """Exact interpolated quantiles ``{(col, q): float}`` without gathering a column in one task.

    Position ``(n-1)*q`` (from 0) is interpolated between its two neighbours.
    The range of each column is divided into ``accuracy`` cells of one width,
    and the lines of each cell are counted, which tells the cell of every
    neighbour.  Only the values of these cells are then put in order, one row
    per distinct value, so a value that fills half the column is one row too.
    """
    cols = [c for c in cols if counts[c]]
    if not cols:
        return {}
    number = {c: F.col(c).cast("double") for c in cols}
    ends = df.agg(*[f(number[c]).alias(f"{c}__{end}") for c in cols for end, f in (("lo", F.min), ("hi", F.max))]).first()

    def cell(c: str) -> Column:
        lo, hi = ends[f"{c}__lo"], ends[f"{c}__hi"]
        return F.floor((number[c] - lo) / (hi - lo) * accuracy) if hi > lo else F.lit(0).cast("bigint")

    values = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("name"), number[c].alias("v"), cell(c).alias("cell")) for c in cols]))
    ).where("v IS NOT NULL")
    positions = {(c, q): (counts[c] - 1) * q for c in cols for q in qs}
    ranks = {(c, min(int(at) + i, counts[c] - 1)) for (c, _), at in positions.items() for i in (0, 1)}

    per_cell = values.groupBy("name", "cell").agg(F.count("*").alias("n")).withColumn("below", F.lit(0).cast("bigint"))
    # At most one row per neighbour: two for each quantile of each column.
    found = _holding(per_cell, ranks, ["name"], "cell").select("name", "cell", "below")
    found = df.sparkSession.createDataFrame(found.collect(), found.schema)
    distinct = values.join(F.broadcast(found), ["name", "cell"]).groupBy("name", "cell", "below", "v").agg(F.count("*").alias("n"))
    rows = _holding(distinct, ranks, ["name", "cell"], "v").collect()
    at_rank = {(c, rank): r["v"] for c, rank in ranks for r in rows if r["name"] == c and r["below"] <= rank < r["below"] + r["n"]}
    quantiles = {}
    for (c, q), at in positions.items():
        x0, x1 = at_rank[c, int(at)], at_rank[c, min(int(at) + 1, counts[c] - 1)]
        quantiles[c, q] = x0 + (x1 - x0) * (at - int(at))
    return quantiles


def _holding(counted: DataFrame, ranks: set[tuple[str, int]], group: list[str], order: str) -> DataFrame:
    """Rows of ``counted`` whose ``n`` lines include one of the ``ranks``; ``below`` grows by the lines before them in their group."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    held = [(F.col("name") == c) & (F.col("below") <= rank) & (F.col("below") + F.col("n") > rank) for c, rank in sorted(ranks)]
    return placed.where(reduce(or_, held))


def profile_numeric(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of clean numeric columns.

    The clean values are checkpointed once; counts, quartiles and the other
    statistics are then a few passes over them, each covering every column.
    Quartiles are exact yet never sort a whole column in one task (see
    ``exact_quantiles``).
    """
    clean = as_sources(spark, source).clean.withColumn("net_sales_eur", line_net())
    cols = ["units", "gross_sales_eur", "discount_eur", "rebate_eur", "net_sales_eur"]
    values = clean.select(*[F.col(c).cast("double").alias(c) for c in cols]).checkpoint()
    counts = values.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    qs = (0.25, 0.5, 0.75)
    quantiles = exact_quantiles(values, cols, qs, counts)
    stats = []
    for c in cols:
        stats += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            *[F.lit(quantiles.get((c, q))).cast("double").alias(f"{c}__p{int(q * 100)}") for q in qs],
            F.max(c).alias(f"{c}__max"),
        ]
    fields = ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]
    one = values.agg(*stats)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
                    for c in cols
                ]
            )
        )
    )


# Keys checked for uniqueness: (table, key columns).
KEY_CHECKS = (
    ("sales_extract", ("transaction_id",)),
    ("customer_sheet", ("customer_code",)),
    ("product_sheet", ("sku_code",)),
    ("territory_sheet", ("territory_code",)),
    ("plan_sheet", ("version", "month_key", "sku_code", "territory_code")),
    ("market_sheet", ("month_key", "brand", "territory_code")),
)


def key_uniqueness(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Rows against distinct key tuples (null counting as a value) for single and composite keys."""
    src = as_sources(spark, source)
    parts = []
    for table, keys in KEY_CHECKS:
        per_key = src.frames[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                "distinct_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicates", F.col("rows") - F.col("distinct_keys"))


def code_length_histogram(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Raw lines per product-code length (code points, spaces and tabs included)."""
    raw = as_sources(spark, source).sales_extract
    return raw.groupBy(F.char_length("sku_code").cast("int").alias("code_length")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def code_hygiene(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Padded, not-upper-case and missing product and customer codes of the raw extract."""
    raw = as_sources(spark, source).sales_extract
    aggs = []
    for c in ("sku_code", "customer_code"):
        aggs += [
            F.count_if(F.col(c) != strip_white(c)).alias(f"{c}__padded"),
            F.count_if(F.col(c) != F.upper(c)).alias(f"{c}__lower"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    counts = raw.agg(*aggs)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__padded").alias("padded_rows"),
                        F.col(f"{c}__lower").alias("lower_rows"),
                        F.col(f"{c}__null").alias("null_rows"),
                    )
                    for c in ("sku_code", "customer_code")
                ]
            )
        )
    )


def date_coverage(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """First and last valid invoice date, distinct months, and unreadable date count."""
    raw = as_sources(spark, source).sales_extract
    d = parse_iso_date("invoice_date")
    return raw.select(d.alias("d")).agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count_distinct(month_key_of("d")).alias("months"),
        F.count_if(F.col("d").isNull()).alias("unreadable_rows"),
    )


def orphan_keys(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Product, customer and month codes of raw lines missing from their master, with line counts.

    Codes are counted per distinct value first, then checked against the
    masters, so the anti-joins run on distinct codes instead of lines.
    """
    src = as_sources(spark, source)
    raw = src.sales_extract
    month = month_key_of(parse_iso_date("invoice_date"))

    def missing(kind: str, code, master: DataFrame, key: str, keep_null: bool) -> DataFrame:
        counts = raw.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        if not keep_null:
            counts = counts.where(F.col("code").isNotNull())
        known = master.select(F.col(key).cast("string").alias("code")).distinct()
        return counts.join(known, "code", "left_anti").select(F.lit(kind).alias("kind"), "code", "rows")

    sku = missing("sku", normalise_code("sku_code"), src.product_sheet, "sku_code", True)
    cust = missing("customer", normalise_code("customer_code"), src.customer_sheet, "customer_code", True)
    mon = missing("month", month.cast("string"), src.calendar_sheet, "month_key", False)
    return sku.unionByName(cust).unionByName(mon)


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the profiles compute, used by the tests
# as an independent check.

CODE_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(sku_code) AS INTEGER) AS code_length, count(*) AS rows FROM sales_extract GROUP BY 1
"""

CODE_HYGIENE_SQL = f"""
SELECT 'sku_code' AS column_name,
       count(*) FILTER (WHERE sku_code <> trim(sku_code, '{_WS}')) AS padded_rows,
       count(*) FILTER (WHERE sku_code <> upper(sku_code)) AS lower_rows,
       count(*) FILTER (WHERE sku_code IS NULL) AS null_rows
FROM sales_extract
UNION ALL
SELECT 'customer_code',
       count(*) FILTER (WHERE customer_code <> trim(customer_code, '{_WS}')),
       count(*) FILTER (WHERE customer_code <> upper(customer_code)),
       count(*) FILTER (WHERE customer_code IS NULL)
FROM sales_extract
"""

DATE_COVERAGE_SQL = f"""
WITH d AS (
  SELECT CASE WHEN regexp_full_match(trim(invoice_date, '{_WS}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN CAST(try_strptime(trim(invoice_date, '{_WS}'), '%Y-%m-%d') AS DATE) END AS d
  FROM sales_extract)
SELECT min(d) AS first_date, max(d) AS last_date, count(DISTINCT year(d) * 100 + month(d)) AS months,
       count(*) FILTER (WHERE d IS NULL) AS unreadable_rows
FROM d
"""

PROFILE_NUMERIC_SQL = TAGGED_LINES_CTE + """
, v AS (
  SELECT 'units' AS column_name, CAST(units AS DOUBLE) AS x FROM tagged WHERE reason IS NULL
  UNION ALL SELECT 'gross_sales_eur', CAST(gross_sales_eur AS DOUBLE) FROM tagged WHERE reason IS NULL
  UNION ALL SELECT 'discount_eur', CAST(discount_eur AS DOUBLE) FROM tagged WHERE reason IS NULL
  UNION ALL SELECT 'rebate_eur', CAST(rebate_eur AS DOUBLE) FROM tagged WHERE reason IS NULL
  UNION ALL SELECT 'net_sales_eur', CAST(gross_sales_eur - discount_eur - rebate_eur AS DOUBLE) FROM tagged WHERE reason IS NULL
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
"""

KEY_UNIQUENESS_SQL = """
SELECT 'sales_extract' AS table_name, 'transaction_id' AS key_columns, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM sales_extract)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM sales_extract)) AS duplicates
FROM sales_extract
UNION ALL
SELECT 'customer_sheet', 'customer_code', count(*), (SELECT count(*) FROM (SELECT DISTINCT customer_code FROM customer_sheet)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_code FROM customer_sheet)) FROM customer_sheet
UNION ALL
SELECT 'product_sheet', 'sku_code', count(*), (SELECT count(*) FROM (SELECT DISTINCT sku_code FROM product_sheet)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT sku_code FROM product_sheet)) FROM product_sheet
UNION ALL
SELECT 'territory_sheet', 'territory_code', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT territory_code FROM territory_sheet)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT territory_code FROM territory_sheet)) FROM territory_sheet
UNION ALL
SELECT 'plan_sheet', 'version,month_key,sku_code,territory_code', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT version, month_key, sku_code, territory_code FROM plan_sheet)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT version, month_key, sku_code, territory_code FROM plan_sheet))
FROM plan_sheet
UNION ALL
SELECT 'market_sheet', 'month_key,brand,territory_code', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT month_key, brand, territory_code FROM market_sheet)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT month_key, brand, territory_code FROM market_sheet))
FROM market_sheet
"""

ORPHAN_KEYS_SQL = TAGGED_LINES_CTE + f"""
, raw AS (
  SELECT upper(trim(sku_code, '{_WS}')) AS sku, upper(trim(customer_code, '{_WS}')) AS cust,
         CASE WHEN regexp_full_match(trim(invoice_date, '{_WS}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN CAST(try_strptime(trim(invoice_date, '{_WS}'), '%Y-%m-%d') AS DATE) END AS d
  FROM sales_extract)
SELECT 'sku' AS kind, sku AS code, count(*) AS rows FROM raw
WHERE sku IS NULL OR sku NOT IN (SELECT sku_code FROM product_sheet WHERE sku_code IS NOT NULL) GROUP BY sku
UNION ALL
SELECT 'customer', cust, count(*) FROM raw
WHERE cust IS NULL OR cust NOT IN (SELECT customer_code FROM customer_sheet WHERE customer_code IS NOT NULL) GROUP BY cust
UNION ALL
SELECT 'month', CAST(year(d) * 100 + month(d) AS VARCHAR), count(*) FROM raw
WHERE d IS NOT NULL AND year(d) * 100 + month(d) NOT IN (SELECT month_key FROM calendar_sheet WHERE month_key IS NOT NULL)
GROUP BY 2
"""

SOURCE_INVENTORY_SQL = """
SELECT 'sales_extract' AS table_name, (SELECT count(*) FROM sales_extract) AS rows, 11 AS columns
UNION ALL SELECT 'customer_sheet', (SELECT count(*) FROM customer_sheet), 5
UNION ALL SELECT 'territory_sheet', (SELECT count(*) FROM territory_sheet), 6
UNION ALL SELECT 'product_sheet', (SELECT count(*) FROM product_sheet), 10
UNION ALL SELECT 'calendar_sheet', (SELECT count(*) FROM calendar_sheet), 7
UNION ALL SELECT 'version_sheet', (SELECT count(*) FROM version_sheet), 4
UNION ALL SELECT 'plan_sheet', (SELECT count(*) FROM plan_sheet), 6
UNION ALL SELECT 'market_sheet', (SELECT count(*) FROM market_sheet), 5
"""

PROFILE_NULLS_SQL = """
SELECT c.column_name, c.data_type, n.null_count FROM (
  SELECT * FROM (VALUES ('transaction_id', 'string'), ('invoice_date', 'string'), ('sku_code', 'string'),
                        ('customer_code', 'string'), ('units', 'string'), ('gross_sales_eur', 'string'),
                        ('discount_eur', 'string'), ('rebate_eur', 'string'), ('source_file', 'string'),
                        ('file_row', 'bigint'), ('extracted_at', 'timestamp')) t(column_name, data_type)) c
JOIN (UNPIVOT (SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                      count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date,
                      count(*) FILTER (WHERE sku_code IS NULL) AS sku_code,
                      count(*) FILTER (WHERE customer_code IS NULL) AS customer_code,
                      count(*) FILTER (WHERE units IS NULL) AS units,
                      count(*) FILTER (WHERE gross_sales_eur IS NULL) AS gross_sales_eur,
                      count(*) FILTER (WHERE discount_eur IS NULL) AS discount_eur,
                      count(*) FILTER (WHERE rebate_eur IS NULL) AS rebate_eur,
                      count(*) FILTER (WHERE source_file IS NULL) AS source_file,
                      count(*) FILTER (WHERE file_row IS NULL) AS file_row,
                      count(*) FILTER (WHERE extracted_at IS NULL) AS extracted_at
               FROM sales_extract)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count) n USING (column_name)
"""
