"""Each query against an independent SQL statement of it, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows
from rxledger.operators import audits, cleaning, customers, enrichment, kpis, profiling, quality, reports
from rxledger.plans import accruals, budgeting, loading, planning
from rxledger.sources import export

CASES = [
    (cleaning.clean_and_quarantine, cleaning.CLEAN_AND_QUARANTINE_SQL),
    (cleaning.quarantine_by_reason, cleaning.QUARANTINE_BY_REASON_SQL),
    (cleaning.dedup_keep_first, cleaning.DEDUP_KEEP_FIRST_SQL),
    (cleaning.batch_gate, cleaning.BATCH_GATE_SQL),
    (enrichment.sales_enriched, enrichment.SALES_ENRICHED_SQL),
    (enrichment.actuals_at_plan_grain, enrichment.ACTUALS_AT_PLAN_GRAIN_SQL),
    (enrichment.bva_long, enrichment.BVA_LONG_SQL),
    (enrichment.version_totals, enrichment.VERSION_TOTALS_SQL),
    (enrichment.control_totals, enrichment.CONTROL_TOTALS_SQL),
    (enrichment.monthly_totals, enrichment.MONTHLY_TOTALS_SQL),
    (reports.region_performance, reports.REGION_PERFORMANCE_SQL),
    (reports.drill_across_region_month, reports.DRILL_ACROSS_SQL),
    (reports.plan_net_sales, reports.PLAN_NET_SALES_SQL),
    (reports.sales_measures_by_brand_month, reports.SALES_MEASURES_BY_BRAND_MONTH_SQL),
    (reports.market_share_by_brand_region, reports.MARKET_SHARE_BY_BRAND_REGION_SQL),
    (kpis.average_selling_price, kpis.AVERAGE_SELLING_PRICE_SQL),
    (kpis.gross_to_net_pct, kpis.GROSS_TO_NET_PCT_SQL),
    (kpis.top_brands, kpis.TOP_BRANDS_SQL),
    (kpis.yoy_growth, kpis.YOY_GROWTH_SQL),
    (kpis.consolidation_summary, kpis.CONSOLIDATION_SUMMARY_SQL),
    (kpis.channel_mix, kpis.CHANNEL_MIX_SQL),
    (kpis.forecast_bias, kpis.FORECAST_BIAS_SQL),
    (kpis.rep_tenure_performance, kpis.REP_TENURE_PERFORMANCE_SQL),
    (kpis.price_volume_mix, kpis.PRICE_VOLUME_MIX_SQL),
    (kpis.customer_concentration, kpis.CUSTOMER_CONCENTRATION_SQL),
    (profiling.code_length_histogram, profiling.CODE_LENGTH_HISTOGRAM_SQL),
    (profiling.code_hygiene, profiling.CODE_HYGIENE_SQL),
    (profiling.date_coverage, profiling.DATE_COVERAGE_SQL),
    (profiling.profile_numeric, profiling.PROFILE_NUMERIC_SQL),
    (profiling.key_uniqueness, profiling.KEY_UNIQUENESS_SQL),
    (profiling.orphan_keys, profiling.ORPHAN_KEYS_SQL),
    (cleaning.reject_future_date, cleaning.REJECT_FUTURE_DATE_SQL),
    (cleaning.adjacent_duplicate_flag, cleaning.ADJACENT_DUPLICATE_FLAG_SQL),
    (audits.resent_transaction_audit, audits.RESENT_TRANSACTION_AUDIT_SQL),
    (reports.net_sales_ytd, reports.NET_SALES_YTD_SQL),
    (reports.var_vs_budget_by_brand_region, reports.VAR_VS_BUDGET_BY_BRAND_REGION_SQL),
    (reports.bva_kpis, reports.BVA_KPIS_SQL),
    (reports.sales_by_brand_sku, reports.SALES_BY_BRAND_SKU_SQL),
    (reports.totals_and_drill, reports.TOTALS_AND_DRILL_SQL),
    (reports.slicer_values, reports.SLICER_VALUES_SQL),
    (kpis.unit_market_share, kpis.UNIT_MARKET_SHARE_SQL),
    (kpis.sales_per_territory_rep, kpis.SALES_PER_TERRITORY_REP_SQL),
    (quality.reconcile, quality.RECONCILE_SQL),
    (quality.dq_suite, quality.DQ_SUITE_SQL),
    (quality.dq_verdict, quality.DQ_VERDICT_SQL),
    (cleaning.batch_month_bounds, cleaning.BATCH_MONTH_BOUNDS_SQL),
    (cleaning.repair_sku_codes, cleaning.REPAIR_SKU_CODES_SQL),
    (audits.period_overlap_guard, audits.PERIOD_OVERLAP_GUARD_SQL),
    (loading.monthly_load, loading.MONTHLY_LOAD_SQL),
    (loading.late_invoice_restatement, loading.LATE_INVOICE_RESTATEMENT_SQL),
    (loading.close_months, loading.CLOSE_MONTHS_SQL),
    (loading.last_closed_month, loading.LAST_CLOSED_MONTH_SQL),
    (loading.split_product_master, loading.SPLIT_PRODUCT_MASTER_SQL),
    (planning.forecast_snapshot, planning.FORECAST_SNAPSHOT_SQL),
    (planning.rolling_forecast_chain, planning.ROLLING_FORECAST_CHAIN_SQL),
    (export.plan_actuals_export, export.PLAN_ACTUALS_EXPORT_SQL),
    (reports.overview_kpis, reports.OVERVIEW_KPIS_SQL),
    (reports.monthly_actual_vs_budget, reports.MONTHLY_ACTUAL_VS_BUDGET_SQL),
    (reports.brand_variance, reports.BRAND_VARIANCE_SQL),
    (reports.variance_status, reports.VARIANCE_STATUS_SQL),
    (reports.sliced_measures, reports.SLICED_MEASURES_SQL),
    (kpis.bva_matrix, kpis.BVA_MATRIX_SQL),
    (kpis.forecast_mape, kpis.FORECAST_MAPE_SQL),
    (kpis.run_rate_vs_budget, kpis.RUN_RATE_VS_BUDGET_SQL),
    (kpis.loe_erosion_curve, kpis.LOE_EROSION_CURVE_SQL),
    (kpis.launch_uptake_curve, kpis.LAUNCH_UPTAKE_CURVE_SQL),
    (enrichment.plan_enriched, enrichment.PLAN_ENRICHED_SQL),
    (profiling.source_inventory, profiling.SOURCE_INVENTORY_SQL),
    (profiling.profile_nulls, profiling.PROFILE_NULLS_SQL),
    (enrichment.consolidation_refresh_lines, enrichment.CONSOLIDATION_REFRESH_SQL),
    (loading.new_rows_only, loading.NEW_ROWS_ONLY_SQL),
    (loading.historical_load, loading.HISTORICAL_LOAD_SQL),
    (loading.warehouse_setup, loading.WAREHOUSE_SETUP_SQL),
    (export.export_csv_bundle, export.EXPORT_CSV_BUNDLE_SQL),
    (accruals.late_sales_estimate, accruals.LATE_SALES_ESTIMATE_SQL),
    (customers.lapsed_customers, customers.LAPSED_CUSTOMERS_SQL),
    (audits.double_booked_lines, audits.DOUBLE_BOOKED_LINES_SQL),
    (budgeting.budget_from_target, budgeting.BUDGET_FROM_TARGET_SQL),
    (budgeting.plan_version_changes, budgeting.PLAN_VERSION_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, scale):
    source = f"{data_dir}/{scale}"
    actual = [tuple(r) for r in query(spark, source).collect()]
    expected = duckdb_rows(source, sql)
    assert_same_rows(actual, expected)
