"""Re-exports every job. Each takes a SparkSession and a warehouse location and returns a DataFrame."""

from starwright.plans.history.merges import (
    backfill_product_history,
    overwrite_customer_names,
    replay_customer_loads,
    rerun_same_day_load,
    upsert_dim_customer,
    upsert_dim_product,
)
from starwright.plans.history.previews import customer_change_set, product_change_set
from starwright.plans.history.repairs import (
    add_inferred_customers,
    repair_customer_history,
    rollback_customer_loads,
    splice_late_segment_changes,
)
from starwright.plans.legacy.dimensions import (
    build_dim_product_as_written,
    upsert_dim_customer_as_written,
    upsert_dim_product_as_written,
)
from starwright.plans.legacy.facts import (
    audit_geography_fanout,
    build_fact_orders_as_written,
)
from starwright.plans.loading.dimensions import (
    build_dim_customer,
    build_dim_date,
    build_dim_geography,
    build_dim_product,
    build_dim_shipping,
)
from starwright.plans.loading.facts import (
    build_fact_orders,
    merge_fact_updates,
    retry_rejected_lines,
)
from starwright.plans.loading.incremental import incremental_warehouse_run
from starwright.plans.loading.marts import (
    mart_customer_retention,
    mart_delivery_performance,
    mart_monthly_revenue,
    mart_product_profitability,
    refresh_marts,
)
from starwright.plans.loading.orders import build_fact_order_totals
from starwright.plans.loading.publishing import (
    export_order_lines,
    publish_warehouse_layers,
)
from starwright.plans.loading.runs import (
    rebuild_from_staging,
    resume_warehouse_run,
    warehouse_full_run,
)
from starwright.plans.loading.staging import load_staging
from starwright.plans.maintenance.accounts import link_customer_accounts
from starwright.plans.maintenance.dimensions import rebuild_dimensions_under_facts
from starwright.plans.maintenance.facts import (
    compact_fact_orders,
    rekey_facts,
    restore_fact_grain,
)
from starwright.plans.maintenance.geography import (
    extend_dim_geography,
    merge_geography_spellings,
    overwrite_geography_names,
)
from starwright.plans.maintenance.place_matching import match_misspelt_places
from starwright.plans.models.anomalies import flag_unusual_orders
from starwright.plans.models.clusters import cluster_customers
from starwright.plans.models.forecast import forecast_monthly_revenue
from starwright.plans.models.fraud import score_suspected_fraud
from starwright.plans.models.late_delivery import predict_late_delivery
from starwright.plans.quality.constraints import (
    check_foreign_keys,
    check_key_capacity,
    check_required_values,
    check_unique_keys,
    validate_warehouse,
)
from starwright.plans.quality.extract import audit_extract_files, infer_extract_schema
from starwright.plans.quality.facts import (
    check_measure_arithmetic,
    reconcile_marts_to_fact,
)
from starwright.plans.quality.history import check_fact_coverage, check_scd2_integrity
from starwright.plans.quality.loads import summarize_load_changes
from starwright.plans.quality.staging import (
    audit_shipping_dates,
    check_numeric_ranges,
    check_text_lengths,
    quarantine_staged_lines,
    staging_null_profile,
)
from starwright.plans.reports.customers import (
    current_customers,
    customers_by_month_end,
    revenue_by_segment_then_and_now,
    segment_at_order_time,
    segment_migration,
)
from starwright.plans.reports.delivery import (
    delay_by_shipping_mode,
    late_risk_share,
    report_late_rate,
    rolling_late_rate,
    unshipped_lines_by_day,
)
from starwright.plans.reports.estimates import (
    approx_distinct_orders,
    approx_heavy_keys,
    approx_profit_quantiles,
    approx_staging_cardinality,
)
from starwright.plans.reports.products import (
    margin_by_discount_band,
    price_change_impact,
    profitability_at_order_time,
    report_category_profit,
    top_categories,
    top_products_per_market,
)
from starwright.plans.reports.revenue import (
    report_monthly_trend,
    revenue_by_geography_level,
    suspected_fraud_share,
    top_markets_by_revenue,
)
from starwright.streaming.facts import stream_append_fact_orders
from starwright.streaming.fraud import stream_fraud_watchlist
from starwright.streaming.history import stream_upsert_dim_product
from starwright.streaming.marts import stream_daily_revenue, stream_delivery_performance
from starwright.streaming.staging import stream_load_staging

__all__ = [
    "add_inferred_customers",
    "approx_distinct_orders",
    "approx_heavy_keys",
    "approx_profit_quantiles",
    "approx_staging_cardinality",
    "audit_extract_files",
    "audit_geography_fanout",
    "audit_shipping_dates",
    "backfill_product_history",
    "build_dim_customer",
    "build_dim_date",
    "build_dim_geography",
    "build_dim_product",
    "build_dim_product_as_written",
    "build_dim_shipping",
    "build_fact_order_totals",
    "build_fact_orders",
    "build_fact_orders_as_written",
    "check_fact_coverage",
    "check_foreign_keys",
    "check_key_capacity",
    "check_measure_arithmetic",
    "check_numeric_ranges",
    "check_required_values",
    "check_scd2_integrity",
    "check_text_lengths",
    "check_unique_keys",
    "cluster_customers",
    "compact_fact_orders",
    "current_customers",
    "customer_change_set",
    "customers_by_month_end",
    "delay_by_shipping_mode",
    "export_order_lines",
    "extend_dim_geography",
    "flag_unusual_orders",
    "forecast_monthly_revenue",
    "incremental_warehouse_run",
    "infer_extract_schema",
    "late_risk_share",
    "link_customer_accounts",
    "load_staging",
    "margin_by_discount_band",
    "mart_customer_retention",
    "mart_delivery_performance",
    "mart_monthly_revenue",
    "mart_product_profitability",
    "match_misspelt_places",
    "merge_fact_updates",
    "merge_geography_spellings",
    "overwrite_customer_names",
    "overwrite_geography_names",
    "predict_late_delivery",
    "price_change_impact",
    "product_change_set",
    "profitability_at_order_time",
    "publish_warehouse_layers",
    "quarantine_staged_lines",
    "rebuild_dimensions_under_facts",
    "rebuild_from_staging",
    "reconcile_marts_to_fact",
    "refresh_marts",
    "rekey_facts",
    "repair_customer_history",
    "replay_customer_loads",
    "report_category_profit",
    "report_late_rate",
    "report_monthly_trend",
    "rerun_same_day_load",
    "restore_fact_grain",
    "resume_warehouse_run",
    "retry_rejected_lines",
    "revenue_by_geography_level",
    "revenue_by_segment_then_and_now",
    "rollback_customer_loads",
    "rolling_late_rate",
    "score_suspected_fraud",
    "segment_at_order_time",
    "segment_migration",
    "splice_late_segment_changes",
    "staging_null_profile",
    "stream_append_fact_orders",
    "stream_daily_revenue",
    "stream_delivery_performance",
    "stream_fraud_watchlist",
    "stream_load_staging",
    "stream_upsert_dim_product",
    "summarize_load_changes",
    "suspected_fraud_share",
    "top_categories",
    "top_markets_by_revenue",
    "top_products_per_market",
    "unshipped_lines_by_day",
    "upsert_dim_customer",
    "upsert_dim_customer_as_written",
    "upsert_dim_product",
    "upsert_dim_product_as_written",
    "validate_warehouse",
    "warehouse_full_run",
]
