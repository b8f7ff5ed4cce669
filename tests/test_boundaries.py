"""Tests of ties and off-by-one cases not covered by the sample data or the generated edge-case tables."""

import math
from datetime import date
from decimal import Decimal

from starwright import jobs
from tests.support.compare import values
from tests.support.tables import PLACE, customer, fact, line, product


def test_open_version_applies_after_higher_key_version_with_same_start_expires(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        dim_customer=[
            customer(1),
            customer(2, segment="Trade", effective_to=date(2015, 1, 31)),
        ]
    )
    counts_df = jobs.customers_by_month_end(
        spark, warehouse, last_day=date(2015, 3, 30)
    )
    assert values(counts_df, "month_end", "segment") == {
        (date(2015, 1, 31), "Trade"): 1,
        (date(2015, 2, 28), "Consumer"): 1,
    }


def test_top_rankings_include_ties(spark, warehouse_of):
    amounts = {"A": (9, 5), "B": (7, 5), "C": (7, 1), "D": (1, 1)}
    warehouse = warehouse_of(
        dim_geography=[
            {"geography_id": key, "market": name} for key, name in enumerate(amounts)
        ],
        dim_product=[
            product(key, category_name=name) for key, name in enumerate(amounts)
        ],
        fact_orders=[
            fact(
                key,
                geography_id=key,
                product_sk=key,
                sales=Decimal(sales),
                profit=Decimal(profit),
            )
            for key, (sales, profit) in enumerate(amounts.values())
        ],
    )
    markets_df = jobs.top_markets_by_revenue(spark, warehouse)
    assert values(markets_df, "market", "revenue_rank") == {
        ("A", 1): 1,
        ("B", 2): 1,
        ("C", 2): 1,
    }
    assert values(jobs.top_categories(spark, warehouse), "category_name") == {
        "A": 2,
        "B": 2,
    }


def test_scd2_integrity_check_detects_one_day_gap(spark, warehouse_of):
    closed_version = customer(1, effective_to=date(2016, 1, 1), is_current=False)
    warehouse = warehouse_of(
        dim_customer=[closed_version, customer(2, effective_from=date(2016, 1, 3))]
    )
    assert values(
        jobs.check_scd2_integrity(spark, warehouse), "gap_rows", "overlap_rows"
    ) == {(1, 0): 1}


def test_zero_and_negative_zero_coordinates_are_duplicate_keys(spark, warehouse_of):
    geography_rows = [
        {"geography_id": key, **PLACE, "latitude": zero}
        for key, zero in enumerate([0.0, -0.0])
    ]
    checks_df = jobs.check_unique_keys(
        spark, warehouse_of(dim_geography=geography_rows)
    )
    assert values(checks_df.filter("NOT passed"), "check_name") == {
        "dim_geography.natural_key": 1
    }


def test_linking_accounts_by_street_requires_valid_zipcode(spark, warehouse_of):
    zipcodes = [725.0, 725.0, math.nan, math.nan, None, None]
    order_lines = [
        line(
            key, customer_id=key, customer_street="1 Elm Row", customer_zipcode=zipcode
        )
        for key, zipcode in enumerate(zipcodes)
    ]
    linked_accounts_df = jobs.link_customer_accounts(
        spark, warehouse_of(stg_orders=order_lines)
    )
    assert values(linked_accounts_df, "master_id") == {0: 2, 2: 1, 3: 1, 4: 1, 5: 1}
