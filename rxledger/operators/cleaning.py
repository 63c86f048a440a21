"""Cleaning and quarantine of raw sales lines.

The rule cascade tags each raw line with at most one reason, tested in a fixed
order; the first failing test wins.  Nothing is dropped: every input line comes
out exactly once, clean (``reason`` null) or quarantined.

Deduplication comes before every validity test and looks at the raw id: the
first line of an id in file order is the original, later lines are
duplicates even when the first one fails another rule.

"First in file order" is computed as the minimum ``(source_file, file_row)``
per id with an aggregate, then joined back.  The aggregate combines map-side,
so an id repeated on a large share of lines does not pile into one task, and
adaptive execution can split a skewed join partition; a window partitioned by
id could do neither.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.parse import (
    is_blank,
    is_numeric_text,
    month_key_of,
    parse_amount,
    parse_iso_date,
    parse_optional_amount,
    parse_units,
)
from rxledger.functions.text import WHITESPACE as _WS
from rxledger.functions.text import file_month_key, strip_space_only, strip_white
from rxledger.sources.tables import SourceTables, as_sources

log = logging.getLogger(__name__)

# Quarantine reasons, in the order the rules are tested.
MISSING_ID = "missing transaction_id"
DUPLICATE_ID = "duplicate transaction_id"
UNKNOWN_SKU = "sku not in dim_product"
UNKNOWN_CUSTOMER = "customer not in dim_customer"
NULL_DATE = "null invoice_date"
FUTURE_DATE = "future invoice_date"
UNKNOWN_MONTH = "month not in dim_calendar"
INVALID_NUMBER = "invalid number"

RAW_COLUMNS = (
    "transaction_id",
    "invoice_date",
    "sku_code",
    "customer_code",
    "units",
    "gross_sales_eur",
    "discount_eur",
    "rebate_eur",
)

TAGGED_COLUMNS = (
    "source_file",
    "file_row",
    "transaction_id",
    "invoice_date",
    "month_key",
    "sku_code",
    "customer_code",
    "units",
    "gross_sales_eur",
    "discount_eur",
    "rebate_eur",
    "reason",
)

# Up to this many codes of a master are sent to every task (about 130 bytes each).
MOST_SENT_CODES = 3_000_000


def missing_id(c: str | Column = "transaction_id") -> Column:
    return is_blank(c)


def first_in_file_order(rows: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()) -> DataFrame:
    """Flag ``is_first``: the row is the earliest in file order of its ``keys`` group.

    File order is by name, then by row; within one file the row is enough.
    Implemented as a grouped minimum of that order joined back on the
    keys; the minimum combines map-side, so a key carried by a large share of
    rows does not gather into one task.  ``null_safe`` keys compare null
    equal to null; otherwise rows with a null last key are never first.
    """
    order = F.col("file_row") if "source_file" in keys else F.struct("source_file", "file_row")
    rows = rows.withColumn("_ord", order)
    last = F.col(keys[-1])
    firsts = rows.where(last.isNotNull()) if not null_safe else rows
    firsts = firsts.groupBy(*keys).agg(F.min("_ord").alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "_first")
    if not null_safe:
        # Rows without a key meet nothing: a value of their own spreads them over the join's partitions.
        rows = rows.withColumn("_key", F.coalesce(last, F.concat(F.lit("\0"), F.col("file_row"))))
    cond = [
        F.col(k).eqNullSafe(F.col(f"_f_{k}"))
        if k in null_safe
        else F.col("_key" if k == keys[-1] and not null_safe else k) == F.col(f"_f_{k}")
        for k in keys
    ]
    joined = rows.join(firsts, cond, "left").drop("_key", *[f"_f_{k}" for k in keys])
    return joined.withColumn("is_first", F.col("_first") == F.col("_ord")).drop("_first", "_ord")


def tag_sales_lines(
    raw: DataFrame,
    sku_keys: DataFrame,
    customer_keys: DataFrame,
    month_keys: DataFrame,
    *,
    per_file: bool = False,
    reject_future: bool = False,
    keep_delivered: bool = False,
    repeats: bool = True,
) -> DataFrame:
    """Tag raw sales lines with normalised codes, parsed values and a quarantine reason.

    ``raw`` has the eight extract columns as text plus ``source_file`` and
    ``file_row``.  ``sku_keys``, ``customer_keys`` and ``month_keys`` are
    one-column frames of the distinct known product codes, customer codes and
    calendar months (see ``master_keys``).

    With ``per_file`` duplicates are judged within each file only, as when a
    file is loaded on its own.  With ``reject_future`` a date after the month
    named in the file name is rejected right after the null-date rule.  With
    ``keep_delivered`` rejected lines also carry their eight values as they
    came, in the struct ``delivered``.  Without ``repeats`` no two lines of
    ``raw`` have one id, so none are compared.
    """
    base = raw.select(
        "source_file",
        "file_row",
        *RAW_COLUMNS,
    )
    if repeats:
        # Duplicate test on the exact id.  Lines with a blank id get a null key:
        # they match no first occurrence and are quarantined as missing anyway.
        scope = ["source_file"] if per_file else []
        keyed = base.withColumn("_id", F.when(~missing_id(), F.col("transaction_id")))
        dedup = first_in_file_order(keyed, [*scope, "_id"]).withColumn(
            "is_first", F.coalesce(F.col("is_first"), F.lit(True))
        )
    else:
        dedup = base.withColumn("is_first", F.lit(True))

    # Strip every value column once; parsing then works on the stripped text
    # and validity follows from the parse (null means unreadable).
    stripped = dedup.select(
        "source_file",
        "file_row",
        "transaction_id",
        "is_first",
        F.struct(*RAW_COLUMNS).alias("delivered"),
        *[strip_white(c).alias(c) for c in RAW_COLUMNS if c != "transaction_id"],
    )
    units = parse_units("units", strip=False)
    gross = parse_amount("gross_sales_eur", strip=False)
    discount = parse_optional_amount("discount_eur", strip=False)
    rebate = parse_optional_amount("rebate_eur", strip=False)
    lines = stripped.select(
        "source_file",
        "file_row",
        "transaction_id",
        "delivered",
        parse_iso_date("invoice_date", strip=False).alias("invoice_date"),
        F.upper("sku_code").alias("sku_code"),
        F.upper("customer_code").alias("customer_code"),
        units.alias("units"),
        gross.alias("gross_sales_eur"),
        discount.alias("discount_eur"),
        rebate.alias("rebate_eur"),
        missing_id().alias("_missing"),
        (~F.col("is_first")).alias("_dup"),
    ).withColumns(
        {
            "month_key": month_key_of("invoice_date"),
            "_numbers_ok": F.col("units").isNotNull()
            & F.col("gross_sales_eur").isNotNull()
            & F.col("discount_eur").isNotNull()
            & F.col("rebate_eur").isNotNull(),
        }
    )

    lines = (
        lines.join(sku_keys.toDF("_k_sku"), F.col("sku_code") == F.col("_k_sku"), "left")
        .join(customer_keys.toDF("_k_cust"), F.col("customer_code") == F.col("_k_cust"), "left")
        .join(month_keys.toDF("_k_month"), F.col("month_key") == F.col("_k_month"), "left")
    )

    reason = (
        F.when(F.col("_missing"), F.lit(MISSING_ID))
        .when(F.col("_dup"), F.lit(DUPLICATE_ID))
        .when(F.col("_k_sku").isNull(), F.lit(UNKNOWN_SKU))
        .when(F.col("_k_cust").isNull(), F.lit(UNKNOWN_CUSTOMER))
        .when(F.col("invoice_date").isNull(), F.lit(NULL_DATE))
    )
    if reject_future:
        fm = file_month_key("source_file")
        month_end = F.last_day(F.make_date(F.floor(fm / 100).cast("int"), (fm % 100).cast("int"), F.lit(1)))
        reason = reason.when(F.col("invoice_date") > month_end, F.lit(FUTURE_DATE))
    reason = reason.when(F.col("_k_month").isNull(), F.lit(UNKNOWN_MONTH)).when(
        ~F.col("_numbers_ok"), F.lit(INVALID_NUMBER)
    )
    tagged = lines.withColumn("reason", reason)
    if not keep_delivered:
        return tagged.select(*TAGGED_COLUMNS)
    return tagged.select(*TAGGED_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("delivered")).alias("delivered"))


def master_keys(src: SourceTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct product codes, customer codes and calendar months.

    They are sent to every task, so that lines are judged where they are read
    and not shuffled by customer, unless there may be more than ``MOST_SENT_CODES``.
    """

    def keys(table: str, key: str) -> DataFrame:
        codes = src.keys(table, key)
        return F.broadcast(codes) if src.frames[table].count() <= MOST_SENT_CODES else codes

    return keys("product_sheet", "sku_code"), keys("customer_sheet", "customer_code"), keys("calendar_sheet", "month_key")


def clean_and_quarantine_of(src: SourceTables, **options: bool) -> DataFrame:
    """All lines of the extracts, tagged; ``options`` are those of ``tag_sales_lines``."""
    return tag_sales_lines(src.sales_extract, *master_keys(src), **options)


def clean_and_quarantine(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Every raw sales line, tagged clean or with its single quarantine reason.

    One row per extract line: normalised codes, parsed date, month and
    amounts (null where unreadable), and ``reason`` (null when clean).
    """
    return as_sources(spark, source).tagged


def quarantine_by_reason(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Quarantined lines per reason, largest first."""
    src = as_sources(spark, source)
    return (
        src.tagged.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("reason"))
    )


def reject_future_date(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Line counts per reason when dates after the extract's own month are also rejected.

    The extract's month is the ``YYYY_MM`` in its file name; a date after the
    last day of that month cannot be a real invoice of that extract.  Clean
    lines are the row with a null reason.
    """
    src = as_sources(spark, source)
    tagged = clean_and_quarantine_of(src, reject_future=True)
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def dedup_keep_first(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """First line per exact transaction id in file order, with the number of lines carrying it."""
    raw = as_sources(spark, source).sales_extract
    return (
        raw.where(~missing_id())
        .groupBy("transaction_id")
        .agg(F.min(F.struct("source_file", "file_row")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("transaction_id", "first.source_file", "first.file_row", "copies")
    )


def adjacent_duplicate_flag(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Flag lines whose id equals the previous line's after sorting by date, id and file order.

    Within one invoice date (text as given, null its own group) lines are
    ordered by id, so equal ids sit next to each other and every line but the
    first of its (date, id) run is flagged.  That is computed as "not the
    first in file order of its (date, id) group", which needs no sort over a
    whole date.
    """
    raw = as_sources(spark, source).sales_extract.select(
        "source_file", "file_row", "transaction_id", "invoice_date"
    )
    return adjacent_flag_of(raw)


def adjacent_flag_of(raw: DataFrame, keep_all: bool = False) -> DataFrame:
    """Add ``dup_flag`` to raw lines (see ``adjacent_duplicate_flag``); other columns pass through."""
    with_id = raw.where(F.col("transaction_id").isNotNull())
    flagged = first_in_file_order(with_id, ["invoice_date", "transaction_id"], null_safe=["invoice_date"])
    flagged = flagged.withColumn("dup_flag", ~F.col("is_first")).drop("is_first")
    no_id = raw.where(F.col("transaction_id").isNull()).withColumn("dup_flag", F.lit(False))
    out = flagged.unionByName(no_id)
    if keep_all:
        return out
    return out.select("source_file", "file_row", "transaction_id", "invoice_date", "dup_flag")


def gate_counts(raw: DataFrame) -> DataFrame:
    """Per extract file: rows failing the import gate and whether the file is accepted."""
    blank_id = F.col("transaction_id").isNull() | (strip_space_only("transaction_id") == "")
    bad_date = parse_iso_date("invoice_date").isNull()
    bad_units = ~is_numeric_text("units")
    return (
        raw.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(blank_id).alias("blank_ids"),
            F.count_if(bad_date).alias("invalid_dates"),
            F.count_if(bad_units).alias("non_numeric_units"),
            F.count_if(blank_id | bad_date | bad_units).alias("bad_rows"),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
    )


def batch_gate(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Import gate per extract file: a blank id, invalid date or non-numeric units refuses the file."""
    return gate_counts(as_sources(spark, source).sales_extract)


def repair_sku_codes(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Raw product codes that change when spaces are trimmed and letters upper-cased.

    One row per distinct original code that needs repair, with its repaired
    form and the number of lines carrying it.  The total of changed lines is
    logged.  Codes are counted first and repaired after, so the string work
    runs once per distinct code, not once per line.
    """
    raw = as_sources(spark, source).sales_extract
    per_code = raw.where(F.col("sku_code").isNotNull()).groupBy("sku_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    result = (
        per_code.withColumn("repaired", F.upper(strip_space_only("sku_code")))
        .where(F.col("repaired") != F.col("sku_code"))
        .select("sku_code", "repaired", "rows")
    )
    changed = result.agg(F.sum("rows")).first()[0] or 0
    log.info("repair_sku_codes: %d lines changed", changed)
    return result


def batch_month_bounds(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Lowest and highest month of each extract file's clean lines, files judged on their own."""
    src = as_sources(spark, source)
    tagged = clean_and_quarantine_of(src, per_file=True)
    clean_month = F.when(F.col("reason").isNull(), F.col("month_key"))
    return tagged.groupBy("source_file").agg(
        F.min(clean_month).alias("min_month"), F.max(clean_month).alias("max_month")
    )


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the tagging computes, used by the tests
# as an independent check.  Tables are the source datasets under their names.

TAGGED_LINES_CTE = f"""
WITH stripped AS (
  SELECT source_file, file_row, transaction_id,
         transaction_id IS NULL OR trim(transaction_id, '{_WS}') = '' AS missing,
         trim(invoice_date, '{_WS}') AS d_s,
         upper(trim(sku_code, '{_WS}')) AS sku,
         upper(trim(customer_code, '{_WS}')) AS cust,
         trim(units, '{_WS}') AS u_s,
         trim(gross_sales_eur, '{_WS}') AS g_s,
         trim(discount_eur, '{_WS}') AS di_s,
         trim(rebate_eur, '{_WS}') AS r_s
  FROM sales_extract
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_s, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(d_s, '%Y-%m-%d') AS DATE) END AS inv_date,
    CASE WHEN regexp_full_match(u_s, '-?\\d+') THEN TRY_CAST(u_s AS INTEGER) END AS units_p,
    CASE WHEN regexp_full_match(g_s, '-?\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST(g_s AS DECIMAL(12,2)) END AS gross_p,
    CASE WHEN di_s IS NULL OR di_s = '' THEN CAST(0 AS DECIMAL(12,2))
         WHEN regexp_full_match(di_s, '-?\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST(di_s AS DECIMAL(12,2)) END AS disc_p,
    CASE WHEN r_s IS NULL OR r_s = '' THEN CAST(0 AS DECIMAL(12,2))
         WHEN regexp_full_match(r_s, '-?\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST(r_s AS DECIMAL(12,2)) END AS reb_p,
    row_number() OVER (PARTITION BY CASE WHEN missing THEN NULL ELSE transaction_id END
                       ORDER BY source_file, file_row) AS rn
  FROM stripped
), tagged AS (
  SELECT source_file, file_row, transaction_id, inv_date AS invoice_date,
         CAST(year(inv_date) * 100 + month(inv_date) AS INTEGER) AS month_key,
         sku AS sku_code, cust AS customer_code, units_p AS units, gross_p AS gross_sales_eur,
         disc_p AS discount_eur, reb_p AS rebate_eur,
         CASE WHEN missing THEN 'missing transaction_id'
              WHEN rn > 1 THEN 'duplicate transaction_id'
              WHEN sku IS NULL OR sku NOT IN (SELECT sku_code FROM product_sheet WHERE sku_code IS NOT NULL)
                THEN 'sku not in dim_product'
              WHEN cust IS NULL OR cust NOT IN (SELECT customer_code FROM customer_sheet WHERE customer_code IS NOT NULL)
                THEN 'customer not in dim_customer'
              WHEN inv_date IS NULL THEN 'null invoice_date'
              WHEN CAST(year(inv_date) * 100 + month(inv_date) AS INTEGER)
                   NOT IN (SELECT month_key FROM calendar_sheet WHERE month_key IS NOT NULL)
                THEN 'month not in dim_calendar'
              WHEN units_p IS NULL OR gross_p IS NULL OR disc_p IS NULL OR reb_p IS NULL THEN 'invalid number'
         END AS reason
  FROM parsed
)
"""

CLEAN_AND_QUARANTINE_SQL = TAGGED_LINES_CTE + "SELECT * FROM tagged"

QUARANTINE_BY_REASON_SQL = (
    TAGGED_LINES_CTE + "SELECT reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY reason"
)

DEDUP_KEEP_FIRST_SQL = f"""
SELECT transaction_id, arg_min(source_file, (source_file, file_row)) AS source_file,
       arg_min(file_row, (source_file, file_row)) AS file_row, count(*) AS copies
FROM sales_extract
WHERE NOT (transaction_id IS NULL OR trim(transaction_id, '{_WS}') = '')
GROUP BY transaction_id
"""

BATCH_GATE_SQL = f"""
WITH g AS (
  SELECT source_file,
         transaction_id IS NULL OR trim(transaction_id, ' ') = '' AS blank_id,
         NOT coalesce(regexp_full_match(trim(invoice_date, '{_WS}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                      AND try_strptime(trim(invoice_date, '{_WS}'), '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
         NOT coalesce(regexp_full_match(trim(units, '{_WS}'), '[+-]?\\d+(\\.\\d+)?'), false) AS bad_units
  FROM sales_extract
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE blank_id) AS blank_ids,
       count(*) FILTER (WHERE bad_date) AS invalid_dates, count(*) FILTER (WHERE bad_units) AS non_numeric_units,
       count(*) FILTER (WHERE blank_id OR bad_date OR bad_units) AS bad_rows,
       count(*) FILTER (WHERE blank_id OR bad_date OR bad_units) = 0 AS accepted
FROM g GROUP BY source_file
"""

REJECT_FUTURE_DATE_SQL = TAGGED_LINES_CTE + """
, future AS (
  SELECT CASE
           WHEN reason IN ('missing transaction_id', 'duplicate transaction_id', 'sku not in dim_product',
                           'customer not in dim_customer', 'null invoice_date') THEN reason
           WHEN invoice_date > last_day(make_date(CAST(regexp_extract(source_file, '(\\d{4})_\\d{2}\\.csv$', 1) AS INTEGER),
                                                  CAST(regexp_extract(source_file, '\\d{4}_(\\d{2})\\.csv$', 1) AS INTEGER), 1))
             THEN 'future invoice_date'
           ELSE reason END AS reason
  FROM tagged)
SELECT reason, count(*) AS rows FROM future GROUP BY reason
"""

ADJACENT_DUPLICATE_FLAG_SQL = """
SELECT source_file, file_row, transaction_id, invoice_date,
       coalesce(transaction_id IS NOT NULL AND lag(transaction_id) OVER (
         PARTITION BY invoice_date ORDER BY transaction_id NULLS FIRST, source_file, file_row) = transaction_id, false)
         AS dup_flag
FROM sales_extract
"""

# The same tagging with duplicates judged within each file, as when a file is
# loaded on its own.
TAGGED_PER_FILE_CTE = TAGGED_LINES_CTE.replace(
    "PARTITION BY CASE WHEN missing THEN NULL ELSE transaction_id END",
    "PARTITION BY source_file, CASE WHEN missing THEN NULL ELSE transaction_id END",
)

BATCH_MONTH_BOUNDS_SQL = TAGGED_PER_FILE_CTE + """
SELECT source_file, min(month_key) FILTER (WHERE reason IS NULL) AS min_month,
       max(month_key) FILTER (WHERE reason IS NULL) AS max_month
FROM tagged GROUP BY source_file
"""

REPAIR_SKU_CODES_SQL = """
SELECT sku_code, upper(trim(sku_code, ' ')) AS repaired, count(*) AS rows
FROM sales_extract WHERE sku_code IS NOT NULL
GROUP BY sku_code HAVING upper(trim(sku_code, ' ')) <> sku_code
"""
