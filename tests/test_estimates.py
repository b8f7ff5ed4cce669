"""Test that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from starwright import jobs, schemas
from tests.support.tables import read_table


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def by_key(folder, table, column):
    return {next(iter(row.values())): row[column] for row in read_table(folder, table)}


def get_periods(date_id):
    try:
        day = datetime.strptime(str(date_id), "%Y%m%d")
    except ValueError:
        return ()
    return (f"{day:%Y-%m}", f"{day:%Y}", "all") if len(str(date_id)) == 8 else ()


def test_distinct_orders_and_customers(spark, folder):
    markets = by_key(folder, "dim_geography", "market")
    customers = by_key(folder, "dim_customer", "customer_id")
    groups = defaultdict(list)
    for row in read_table(folder, "fact_orders"):
        for period in (
            get_periods(row["date_id"]) if row["geography_id"] in markets else ()
        ):
            groups[markets[row["geography_id"]], period].append(
                (row["order_id"], customers.get(row["customer_sk"]))
            )

    estimates = {
        row[:2]: row[2:] for row in jobs.approx_distinct_orders(spark, folder).collect()
    }

    assert estimates == {
        group: (
            len(rows),
            *(approx_estimate(len(set(ids) - {None})) for ids in zip(*rows)),
        )
        for group, rows in groups.items()
    }


def test_profit_quantiles(spark, folder):
    categories = by_key(folder, "dim_product", "category_name")
    groups = defaultdict(list)
    for row in read_table(folder, "fact_orders"):
        if row["profit"] is not None and row["product_sk"] in categories:
            groups[categories[row["product_sk"]]].append(row["profit"])

    estimates = jobs.approx_profit_quantiles(spark, folder).collect()

    assert Counter(row.category_name for row in estimates) == Counter(groups.keys())
    for category, count, min_profit, *quantiles, max_profit in estimates:
        profits = groups[category]
        assert (count, min_profit, max_profit) == (
            len(profits),
            min(profits),
            max(profits),
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(profits)
        for probability, value in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            assert (
                sum(profit < value for profit in profits)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(profit <= value for profit in profits)
                >= (probability - 0.005) * count - 1
            )


def test_staging_cardinality(spark, folder):
    rows = read_table(folder, "stg_orders")
    columns = {
        name: ["NaN" if row[name] != row[name] else row[name] for row in rows]
        for name in schemas.STG_ORDERS
    }
    non_null = {
        name: [value for value in column if value is not None]
        for name, column in columns.items()
    }
    non_null["geography_key"] = list(
        zip(*(columns[name] for name in schemas.GEOGRAPHY_COLUMNS))
    )
    non_null["shipping_key"] = list(
        zip(*(columns[name] for name in schemas.SHIPPING_COLUMNS))
    )

    estimates = {
        row[0]: row[1:]
        for row in jobs.approx_staging_cardinality(spark, folder).collect()
    }

    assert estimates == {
        name: (len(column), approx_estimate(len(set(column))))
        for name, column in non_null.items()
    }


def test_heavy_hitters(spark, folder):
    rows = read_table(folder, "stg_orders")
    estimates = jobs.approx_heavy_keys(spark, folder).collect()
    for column in ("customer_id", "product_card_id", "order_city"):
        counts = Counter(str(row[column]) for row in rows if row[column] is not None)
        non_null_count = counts.total()
        heavy_keys = [row for row in estimates if row.key_column == column]
        assert {row.key_value for row in heavy_keys} >= {
            key for key, n in counts.items() if n >= 0.01 * non_null_count
        }
        for row in heavy_keys:
            assert (
                row.filled_rows == non_null_count
                and counts[row.key_value] >= 0.005 * non_null_count
            )
            assert abs(row.approx_rows - counts[row.key_value]) <= max(
                0.0025 * non_null_count, 1
            )


def test_low_frequency_threshold_is_applied_or_rejected(spark, warehouse_of):
    warehouse = warehouse_of(
        stg_orders=[{"order_item_id": key, "customer_id": key} for key in range(11_000)]
    )
    assert jobs.approx_heavy_keys(spark, warehouse, share=0.00008).count() == 11_000
    with pytest.raises(ValueError):
        jobs.approx_heavy_keys(spark, warehouse, share=1e-6)
