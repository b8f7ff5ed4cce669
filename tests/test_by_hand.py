"""Test marts, reports, checks and SQL against hand-computed results for a small star schema."""

from datetime import date
from decimal import Decimal as D

import pytest

from starwright import jobs
from starwright.cli import sql
from starwright.errors import ConflictError
from tests.support.compare import values
from tests.support.tables import (
    PLACE,
    SHIPMENT,
    customer,
    fact,
    line,
    product,
    write_tables,
)


def make_sale(item_id, order_id, date_id, keys, sales, profit, profit_ratio, late_risk):
    measures = {
        "sales": D(sales),
        "profit": profit and D(profit),
        "profit_ratio": profit_ratio and D(profit_ratio),
    }
    foreign_keys = dict(zip(("product_sk", "geography_id", "shipping_id"), keys))
    return fact(
        item_id,
        order_id=order_id,
        date_id=date_id,
        late_delivery_risk=late_risk,
        **foreign_keys,
        **measures
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "stg_orders": [line(10), line(10)],
        "dim_customer": [customer(1)],
        "dim_product": [
            product(1),
            product(2, product_id=2, category_name="Tools"),
            product(3, product_id=3, effective_to=date(2016, 12, 31), is_current=False),
        ],
        "dim_geography": [
            {"geography_id": 1, **PLACE},
            {"geography_id": 2, **PLACE, "market": "Hills"},
        ],
        "dim_shipping": [
            {"shipping_id": 1, **SHIPMENT},
            {"shipping_id": 2, **SHIPMENT, "days_for_shipping_real": 2},
        ],
        "fact_orders": [
            make_sale(1, 1, 20160105, (1, 1, 1), "100", "10.01", "0.1", 1),
            make_sale(2, 1, 20160105, (1, 1, 1), "50", "-5", "-0.099", 1),
            make_sale(3, 2, 20160210, (2, 1, 2), "200", "80", "0.4", 0),
            make_sale(4, 3, 20160211, (3, 2, 2), "30", None, None, 0),
            make_sale(5, 4, 20160230, (None, 2, 9), "7", "1", "0.1", 1),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


EXPECTED = {
    "mart_delivery_performance": [
        ("Coast", "North", "Regular", 3, 2, D("66.7"), D("0.67")),
        ("Hills", "North", "Regular", 1, 0, 0, 0),
    ],
    "mart_product_profitability": [
        ("Lights", "Home", 2, D("5.01"), D("2.51"), 150, D("0.1")),
        ("Tools", "Home", 1, 80, 80, 200, 40),
    ],
    "mart_monthly_revenue": [
        (2016, 1, "January", "Coast", 1, 150, D("5.01"), D("0.1")),
        (2016, 2, "February", "Coast", 1, 200, 80, 40),
        (2016, 2, "February", "Hills", 1, 30, None, None),
    ],
    "mart_customer_retention": [
        (date(2016, 1, 1), "Consumer", 0, 1, 1, 100, 150, D("5.01")),
        (date(2016, 1, 1), "Consumer", 1, 1, 1, 100, 230, 80),
    ],
    "report_late_rate": [
        ("Coast", "North", "Regular", D("66.7"), D("0.67"), 1),
        ("Hills", "North", "Regular", 0, 0, 2),
    ],
    "report_category_profit": [
        ("Lights", "Home", D("5.01"), D("2.51"), D("0.1"), 2),
        ("Tools", "Home", 80, 80, 40, 1),
    ],
    "report_monthly_trend": [
        (2016, 1, "Coast", 150, D("5.01"), D("0.1"), None, None, None, 1),
        (2016, 2, "Coast", 200, 80, 40, 50, D("74.99"), D("33.3"), 1),
        (2016, 2, "Hills", 30, None, None, None, None, None, 2),
    ],
    "validate_warehouse": [
        ("orphaned_rows", 1, False),
        ("staging.stg_orders", 2, None),
        ("warehouse.dim_customer", 1, None),
        ("warehouse.dim_date", 1, None),
        ("warehouse.dim_geography", 2, None),
        ("warehouse.dim_product", 3, None),
        ("warehouse.dim_shipping", 2, None),
        ("warehouse.fact_orders", 5, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_results_match_hand_computed_values(spark, folder, job):
    assert (
        sorted(map(tuple, getattr(jobs, job)(spark, folder).collect())) == EXPECTED[job]
    )


def test_rerun_replaces_same_day_versions(spark, warehouse_of):
    day = date(2018, 7, 15)
    warehouse = warehouse_of(
        dim_product=[product(key, product_id=key) for key in (1, 2, 3)],
        stg_orders=[
            line(key, product_card_id=key, product_name="First") for key in (1, 2, 3)
        ],
        stg_order_updates=[
            line(4, load_date=day),
            line(5, load_date=day, product_card_id=2, product_name="Second"),
        ],
    )
    assert values(
        jobs.rerun_same_day_load(spark, warehouse, day),
        "product_id",
        "product_name",
        "effective_to",
    ) == {
        (1, "Lamp", None): 1,
        (2, "Lamp", date(2018, 7, 14)): 1,
        (2, "Second", None): 1,
        (3, "Lamp", date(2018, 7, 14)): 1,
        (3, "First", None): 1,
    }


def test_key_capacity_check_detects_int32_overflow(spark, warehouse_of):
    ids = [2**31, 2**31, -(2**31) - 1, -(2**31), None]
    warehouse = warehouse_of(
        stg_orders=[line(-i, order_id=order_id) for i, order_id in enumerate(ids, 1)]
    )
    checks = {
        row[:2]: row[2:] for row in jobs.check_key_capacity(spark, warehouse).collect()
    }
    assert checks["stg_orders", "order_id"] == (-(2**31) - 1, 2**31, 3, 2, 0, False)
    assert checks["stg_orders", "order_item_id"] == (-5, -1, 0, 0, 2**31 - 1, True)


def test_published_layers_are_queryable_and_report_column_stats(spark, folder, empty):
    empty_stats = jobs.publish_warehouse_layers(spark, empty).collect()
    assert len(empty_stats) == 43 + 19 + 11 + 9 + 8 + 6 + 8 + 7 + 7 + 8 and {
        row[3:] for row in empty_stats
    } == {(0, 0)}

    column_stats = {
        row[:3]: row[3:]
        for row in jobs.publish_warehouse_layers(spark, folder).collect()
    }
    assert set(column_stats) == {row[:3] for row in empty_stats}
    assert column_stats["staging", "stg_orders", "customer_email"] == (2, 0)
    assert column_stats["warehouse", "dim_shipping", "delay_days"] == (2, 2)
    assert column_stats["warehouse", "dim_date", "full_date"] == (4, 4)
    assert column_stats["marts", "mart_monthly_revenue", "total_profit"] == (3, 2)

    segment_sql = """SELECT c.segment, sum(f.sales) FROM warehouse.fact_orders f
                    JOIN warehouse.dim_customer c ON f.customer_sk = c.customer_sk GROUP BY 1"""
    assert spark.sql(segment_sql).collect() == [("Consumer", 387)]
    late_rate_sql = (
        "SELECT market FROM marts.mart_delivery_performance ORDER BY late_rate_pct DESC"
    )
    assert spark.sql(late_rate_sql).first().market == "Coast"


def test_conflicting_catalog_entry_is_not_overwritten(spark, warehouse_of):
    warehouse = warehouse_of(stg_orders=[line(1)])
    assert (
        sql(spark, warehouse, "SELECT count(*) FROM staging.stg_orders").first()[0] == 1
    )
    spark.sql("CREATE OR REPLACE VIEW marts.mart_own AS SELECT 1 AS id")
    warehouse.replace("mart_own", spark.range(5))
    with pytest.raises(ConflictError):
        sql(spark, warehouse, "SELECT 1")
    assert spark.table("marts.mart_own").count() == 1
