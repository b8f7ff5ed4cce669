"""Test the physical plans of reports and checks for scalability regressions."""

import re

import pytest

from starwright import jobs
from tests.support.compare import get_physical_plan

# Maps each job to its largest table and the number of columns it should read from that table.
SCANS = {
    "approx_distinct_orders": ("fact_orders", 4),
    "audit_shipping_dates": ("stg_orders", 7),
    "check_fact_coverage": ("stg_orders", 4),
    "customer_change_set": ("stg_orders", 10),
    "delay_by_shipping_mode": ("fact_orders", 1),
    "late_risk_share": ("fact_orders", 2),
    "price_change_impact": ("fact_orders", 4),
    "reconcile_marts_to_fact": ("fact_orders", 6),
    "report_category_profit": ("fact_orders", 3),
    "report_late_rate": ("fact_orders", 3),
    "report_monthly_trend": ("fact_orders", 5),
    "top_markets_by_revenue": ("fact_orders", 2),
    "top_products_per_market": ("fact_orders", 4),
    "unshipped_lines_by_day": ("stg_orders", 5),
}


@pytest.mark.parametrize("job", SCANS)
def test_largest_table_is_scanned_once_with_column_pruning(spark, sample, job):
    table, column_count = SCANS[job]
    plan = get_physical_plan(getattr(jobs, job)(spark, sample))
    read_schemas = re.findall(
        rf"/{table}\.parquet\].*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert [schema.count(":") for schema in read_schemas] == [column_count]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_top_products_applies_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(jobs.top_products_per_market(spark, sample)),
    )
