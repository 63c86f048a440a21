"""Data-quality checks, verdict, reconciliation and constraint checks.

Checks are declared as (number, name, aggregate expression) and evaluated in
a single aggregate pass over the tagged lines, then unpivoted to one row per
check.  They only read: a verdict or a failed check changes no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import strip_space_only
from rxledger.operators.cleaning import TAGGED_LINES_CTE, master_keys
from rxledger.operators.enrichment import line_net, split_product_master_of
from rxledger.sources.tables import SourceTables, as_sources
from rxledger.sources.warehouse import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, Warehouse, work_root

INFO_CHECKS = (1, 7, 11)


def _checks(last_closed: Column) -> list[tuple[int, str, Column]]:
    clean = F.col("reason").isNull()
    return [
        (1, "row_count", F.count_if(clean)),
        (2, "duplicate_transaction_id", F.count_if(clean) - F.count_distinct(F.when(clean, F.col("transaction_id")))),
        (3, "sku_not_in_dim_product", F.count_if(clean & F.col("_k_sku").isNull())),
        (4, "customer_not_in_dim_customer", F.count_if(clean & F.col("_k_cust").isNull())),
        (5, "sku_not_upper", F.count_if(clean & (F.col("sku_code") != F.upper("sku_code")))),
        (6, "sku_not_trimmed", F.count_if(clean & (F.col("sku_code") != strip_space_only("sku_code")))),
        (7, "negative_units", F.count_if(clean & (F.col("units") < 0))),
        (
            8,
            "month_after_last_closed",
            F.coalesce(F.count_if(clean & (F.col("month_key") > last_closed)), F.lit(0)),
        ),
        (9, "null_invoice_date", F.count_if(clean & F.col("invoice_date").isNull())),
        (10, "month_not_in_dim_calendar", F.count_if(clean & F.col("_k_month").isNull())),
        (11, "quarantined_rows", F.count_if(~clean)),
    ]


def dq_suite_of(src: SourceTables) -> DataFrame:
    sku, cust, month = master_keys(src)
    tagged = (
        src.tagged.join(sku.toDF("_k_sku"), F.col("sku_code") == F.col("_k_sku"), "left")
        .join(cust.toDF("_k_cust"), F.col("customer_code") == F.col("_k_cust"), "left")
        .join(month.toDF("_k_month"), F.col("month_key") == F.col("_k_month"), "left")
    )
    last_closed = src.calendar_sheet.where(F.col("is_closed") == "Y").agg(F.max("month_key")).scalar()
    checks = _checks(last_closed)
    values = tagged.agg(*[expr.cast("bigint").alias(f"c{no}") for no, _, expr in checks])
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(no).alias("check_no"), F.lit(name).alias("check_name"), F.col(f"c{no}").alias("value"))
                for no, name, _ in checks
            ]
        )
    )
    status = (
        F.when(F.col("check_no").isin(*INFO_CHECKS), "INFO").when(F.col("value") == 0, "OK").otherwise("CHECK")
    )
    return values.select(rows).withColumn("status", status)


def dq_suite(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """The eleven post-load checks on the sales fact and quarantine, each with value and status.

    Status is ``INFO`` for the row count, negative units and quarantined rows,
    otherwise ``OK`` at zero and ``CHECK`` above.
    """
    return dq_suite_of(as_sources(spark, source))


def verdict_of(checks: DataFrame) -> DataFrame:
    """PASS or FAIL with the failing checks as ``name: value`` in check order."""
    failing = F.col("status") == "CHECK"
    entries = F.sort_array(
        F.collect_list(F.when(failing, F.struct("check_no", F.concat_ws(": ", "check_name", F.col("value").cast("string")).alias("entry"))))
    )
    return checks.agg(F.count_if(failing).alias("failures"), entries.alias("_e")).select(
        F.when(F.col("failures") == 0, "PASS").otherwise("FAIL").alias("verdict"),
        "failures",
        F.concat_ws("; ", F.transform("_e", lambda e: e.getField("entry"))).alias("failing"),
    )


def dq_verdict(
    spark: SparkSession, source: "str | SourceTables", warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise the checks into one verdict row, and log the verdict as an action.

    The action log is that of ``warehouse``, or one kept for checks of sources
    in the shared work folder.
    """
    result = verdict_of(dq_suite_of(as_sources(spark, source)))
    row = result.first()
    warehouse = warehouse or Warehouse(spark, f"{work_root(spark)}/source-checks")
    warehouse.log_action("ValidateData", f"{row['verdict']}: {row['failing']}")
    return spark.createDataFrame([row], result.schema)


def reconcile(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Rows and net sales balance: source = clean + quarantined, to the cent."""
    tagged = as_sources(spark, source).tagged
    net = line_net()
    clean = F.col("reason").isNull()
    sums = tagged.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("quarantined_rows"),
        F.sum(net).cast("decimal(22,2)").alias("source_net"),
        F.sum(F.when(~clean, net)).cast("decimal(22,2)").alias("quarantined_net"),
        F.sum(F.when(clean, net)).cast("decimal(22,2)").alias("warehouse_net"),
    )
    z = F.lit(0).cast("decimal(22,2)")
    return sums.withColumns(
        {
            "rows_balance": (F.col("clean_rows") + F.col("quarantined_rows")) == F.col("source_rows"),
            "net_balance": (F.coalesce("source_net", z) - F.coalesce("quarantined_net", z))
            == F.coalesce("warehouse_net", z),
        }
    )


def warehouse_candidates(src: SourceTables) -> dict[str, DataFrame]:
    """The warehouse tables as the source sheets would fill them."""
    dim_brand, dim_product = split_product_master_of(src.product_sheet)
    tagged = src.tagged
    return {
        "dim_calendar": src.calendar_sheet,
        "dim_brand": dim_brand,
        "dim_product": dim_product,
        "dim_territory": src.territory_sheet,
        "dim_customer": src.customer_sheet,
        "dim_version": src.version_sheet,
        "fact_sales": tagged.where(F.col("reason").isNull()),
        "fact_plan": src.plan_sheet.withColumnRenamed("version", "version_name"),
        "fact_market": src.market_sheet.withColumnRenamed("brand", "brand_name"),
        "quarantine_sales": tagged.where(F.col("reason").isNotNull()).withColumn(
            "loaded_at", F.current_timestamp()
        ),
    }


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of primary keys, foreign keys, NOT NULL, text lengths and decimal ranges.

    One row per rule: table_name, rule (``primary_key``, ``foreign_key``,
    ``not_null``, ``max_length``, ``decimal_range``), column_name, violations.
    Per table, all column rules run in one aggregate; each key rule is one
    grouped count or one anti-join on distinct keys.
    """
    parts: list[DataFrame] = []
    for table, df in tables.items():
        cols = [c for c in TABLES[table] if c.name in df.columns]
        aggs, labels = [], []
        for c in cols:
            if not c.nullable:
                aggs.append(F.count_if(F.col(c.name).isNull()))
                labels.append(("not_null", c.name))
            if c.length is not None:
                aggs.append(F.count_if(F.char_length(c.name) > c.length))
                labels.append(("max_length", c.name))
            if c.type.typeName() == "decimal":
                limit = 10 ** (c.type.precision - c.type.scale)
                aggs.append(F.count_if(F.abs(F.col(c.name)) >= limit))
                labels.append(("decimal_range", c.name))
        if aggs:
            one = df.agg(*[a.cast("bigint").alias(f"v{i}") for i, a in enumerate(aggs)])
            parts.append(
                one.select(
                    F.inline(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(table).alias("table_name"),
                                    F.lit(rule).alias("rule"),
                                    F.lit(col).alias("column_name"),
                                    F.col(f"v{i}").alias("violations"),
                                )
                                for i, (rule, col) in enumerate(labels)
                            ]
                        )
                    )
                )
            )
        pk = PRIMARY_KEYS.get(table)
        if pk and all(k in df.columns for k in pk):
            dup = (
                df.groupBy(*pk)
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
            )
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"),
                    F.lit("primary_key").alias("rule"),
                    F.lit(",".join(pk)).alias("column_name"),
                    "violations",
                )
            )
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        codes = tables[child].where(F.col(ccol).isNotNull()).groupBy(ccol).agg(F.count(F.lit(1)).alias("_n"))
        known = tables[parent].select(F.col(pcol).alias(ccol)).distinct()
        orphans = codes.join(known, ccol, "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")
        )
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(f"{ccol}->{parent}.{pcol}").alias("column_name"),
                "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_check(spark: SparkSession, source: "str | SourceTables") -> DataFrame:
    """Check the warehouse candidates built from the sheets against every declared rule.

    Returns one row per rule with its violation count and ``OK`` or
    ``VIOLATED``; nothing is repaired.
    """
    out = constraint_violations(warehouse_candidates(as_sources(spark, source).materialise_lines()))
    return out.withColumn("status", F.when(F.col("violations") == 0, "OK").otherwise("VIOLATED"))


# ----------------------------------------------------------------- checks
# SQL (DuckDB dialect) stating what the checks compute, used by the tests as
# an independent check.
RECONCILE_SQL = TAGGED_LINES_CTE + """
, s AS (
  SELECT count(*) AS source_rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
         count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_rows,
         CAST(sum(gross_sales_eur - discount_eur - rebate_eur) AS DECIMAL(22,2)) AS source_net,
         CAST(sum(gross_sales_eur - discount_eur - rebate_eur) FILTER (WHERE reason IS NOT NULL) AS DECIMAL(22,2))
           AS quarantined_net,
         CAST(sum(gross_sales_eur - discount_eur - rebate_eur) FILTER (WHERE reason IS NULL) AS DECIMAL(22,2))
           AS warehouse_net
  FROM tagged)
SELECT *, clean_rows + quarantined_rows = source_rows AS rows_balance,
       coalesce(source_net, 0) - coalesce(quarantined_net, 0) = coalesce(warehouse_net, 0) AS net_balance
FROM s
"""

DQ_SUITE_SQL = TAGGED_LINES_CTE + """
, f AS (SELECT * FROM tagged WHERE reason IS NULL)
, lc AS (SELECT max(month_key) AS m FROM calendar_sheet WHERE is_closed = 'Y')
, v AS (
  SELECT 1 AS check_no, 'row_count' AS check_name, (SELECT count(*) FROM f) AS value
  UNION ALL SELECT 2, 'duplicate_transaction_id', (SELECT count(*) - count(DISTINCT transaction_id) FROM f)
  UNION ALL SELECT 3, 'sku_not_in_dim_product',
    (SELECT count(*) FROM f WHERE sku_code NOT IN (SELECT sku_code FROM product_sheet WHERE sku_code IS NOT NULL))
  UNION ALL SELECT 4, 'customer_not_in_dim_customer',
    (SELECT count(*) FROM f WHERE customer_code NOT IN (SELECT customer_code FROM customer_sheet WHERE customer_code IS NOT NULL))
  UNION ALL SELECT 5, 'sku_not_upper', (SELECT count(*) FROM f WHERE sku_code <> upper(sku_code))
  UNION ALL SELECT 6, 'sku_not_trimmed', (SELECT count(*) FROM f WHERE sku_code <> trim(sku_code, ' '))
  UNION ALL SELECT 7, 'negative_units', (SELECT count(*) FROM f WHERE units < 0)
  UNION ALL SELECT 8, 'month_after_last_closed', (SELECT count(*) FROM f, lc WHERE lc.m IS NOT NULL AND month_key > lc.m)
  UNION ALL SELECT 9, 'null_invoice_date', (SELECT count(*) FROM f WHERE invoice_date IS NULL)
  UNION ALL SELECT 10, 'month_not_in_dim_calendar',
    (SELECT count(*) FROM f WHERE month_key NOT IN (SELECT month_key FROM calendar_sheet WHERE month_key IS NOT NULL))
  UNION ALL SELECT 11, 'quarantined_rows', (SELECT count(*) FROM tagged WHERE reason IS NOT NULL)
)
SELECT CAST(check_no AS INTEGER) AS check_no, check_name, CAST(value AS BIGINT) AS value,
       CASE WHEN check_no IN (1, 7, 11) THEN 'INFO' WHEN value = 0 THEN 'OK' ELSE 'CHECK' END AS status
FROM v
"""

DQ_VERDICT_SQL = (
    "WITH s AS (" + DQ_SUITE_SQL + """)
SELECT CASE WHEN count(*) FILTER (WHERE status = 'CHECK') = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict,
       count(*) FILTER (WHERE status = 'CHECK') AS failures,
       coalesce(string_agg(check_name || ': ' || CAST(value AS VARCHAR), '; ' ORDER BY check_no)
                FILTER (WHERE status = 'CHECK'), '') AS failing
FROM s
"""
)
