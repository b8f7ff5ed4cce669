"""Tests that the star schema stays consistent across jobs and that loads rewrite only affected month partitions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from starwright import jobs, schemas
from starwright.errors import ConflictError
from starwright.plans.loading.marts import MARTS
from starwright.sources.snapshot import part_of
from starwright.sources.warehouse import Warehouse
from starwright.statements import get_statements
from tests.support.compare import assert_same_rows, query, collect_rows, values
from tests.support.tables import (
    PLACE,
    SHIPMENT,
    customer,
    fact,
    line,
    product,
    read_table,
)

LOAD_DATE = date(2018, 7, 15)
DATE_IDS = [20160105, 20160106, 20160205, 20160305, None, 20161301]


@pytest.fixture
def star(spark, warehouse_of):
    """Build a star schema partitioned by month, with a pending load that moves line 0 from January to February."""
    warehouse = warehouse_of(
        dim_customer=[customer(1)],
        dim_product=[product(1)],
        dim_geography=[{"geography_id": 1, **PLACE}],
        dim_shipping=[{"shipping_id": 1, **SHIPMENT}],
        fact_orders=[fact(i, date_id=date_id) for i, date_id in enumerate(DATE_IDS)]
        + [fact(9, geography_id=2)],
        stg_order_updates=[
            line(0, load_date=LOAD_DATE, order_date_dateorders=datetime(2016, 2, 7))
        ],
    )
    jobs.compact_fact_orders(spark, warehouse)
    for mart in MARTS:
        getattr(jobs, mart)(spark, warehouse)
    return warehouse


def get_changed_months(warehouse, old_snapshot):
    return {
        part_of(folder)
        for folder in set(old_snapshot.folders)
        ^ set(warehouse.snapshot("fact_orders").folders)
    }


def assert_marts_are_fresh(spark, warehouse):
    for mart in MARTS:
        refreshed_rows = collect_rows(warehouse.read(mart))
        assert_same_rows(
            refreshed_rows, collect_rows(getattr(jobs, mart)(spark, warehouse))
        )


def test_moving_line_between_months_rewrites_only_affected_partitions(spark, star):
    old_snapshot = star.snapshot("fact_orders")
    jobs.incremental_warehouse_run(spark, star)

    assert get_changed_months(star, old_snapshot) == {201601, 201602}
    assert values(star.read("fact_orders"), "date_id") == Counter(
        [20160207, 20160301, *DATE_IDS[1:]]
    )
    assert [
        part_of(folder)
        for folder in star.unused_folders()
        if folder in old_snapshot.folders
    ] == [201601]
    assert_marts_are_fresh(spark, star)

    february_df = star.read_days("fact_orders", date(2016, 2, 6), date(2016, 2, 29))
    assert values(february_df, "order_item_id") == {0: 1}
    assert all("=201602/" in path for path in february_df.inputFiles())


def test_mart_refresh_handles_null_dates_and_late_arriving_dimension_member(
    spark, star
):
    old_snapshot = star.snapshot("fact_orders")
    updates_df = star.read("stg_order_updates")
    star.replace(
        "stg_order_updates",
        updates_df.withColumn("order_item_id", updates_df.order_item_id + 4),
    )
    late_member_df = (
        star.read("dim_geography")
        .replace("Coast", "Hills")
        .replace(1, 2, "geography_id")
    )
    star.publish(star.write("dim_geography", late_member_df).appended())

    assert values(jobs.refresh_marts(spark, star), "market", "restated_rows") == {
        ("Coast", 0): 3,
        ("Hills", 0): 1,
    }
    assert get_changed_months(star, old_snapshot) == {0}
    assert values(star.read("mart_product_profitability"), "total_revenue") == {
        Decimal("119.99"): 1
    }
    assert_marts_are_fresh(spark, star)


def test_fact_merge_extends_dim_date_and_invalidates_marts(spark, star):
    jobs.build_dim_date(spark, star)
    jobs.merge_fact_updates(spark, star)

    jobs.check_foreign_keys(spark, star)
    assert values(
        star.read("dangling_keys").filter("key_column = 'date_id'"), "key_value"
    ) == {20161301: 1}
    trend = values(jobs.report_monthly_trend(spark, star), "month", "total_revenue")
    assert trend == {(1, 10): 1, (2, Decimal("69.99")): 1, (3, 10): 1}

    star.replace("dim_date", star.read("dim_date").filter("date_id != 20160207"))
    date_check_df = jobs.check_foreign_keys(spark, star).filter(
        "key_column = 'date_id'"
    )
    assert values(date_check_df, "dangling_rows", "passed") == {(2, False): 1}


@pytest.mark.parametrize(
    "job",
    [
        jobs.backfill_product_history,
        jobs.build_dim_customer,
        jobs.build_dim_geography,
        jobs.build_dim_product,
        jobs.build_dim_product_as_written,
        jobs.build_dim_shipping,
    ],
)
def test_initial_dimension_load_fails_when_facts_exist(spark, warehouse_of, job):
    with pytest.raises(ConflictError):
        job(spark, warehouse_of(stg_orders=[line(1)], fact_orders=[fact(2)]))


def test_streamed_facts_block_rebuild_of_referenced_dimensions(spark, warehouse_of):
    warehouse = warehouse_of(
        stg_orders=[line(1)], dim_customer=[customer(1)], dim_product=[product(1)]
    )
    jobs.stream_append_fact_orders(spark, warehouse)
    assert jobs.build_dim_geography(spark, warehouse).count() == 1
    with pytest.raises(ConflictError):
        jobs.build_dim_customer(spark, warehouse)


def test_reruns_do_not_duplicate_rejected_lines(spark, warehouse_of):
    warehouse = warehouse_of(
        stg_orders=[line(1)], stg_order_updates=[line(2, load_date=LOAD_DATE)]
    )
    for job in (jobs.build_fact_orders, jobs.merge_fact_updates) * 2:
        job(spark, warehouse)
    assert values(warehouse.read("rejected_lines"), "order_item_id", "load_date") == {
        (1, None): 1,
        (2, LOAD_DATE): 1,
    }


def test_retry_loads_rejected_line_once_customer_exists(spark, warehouse_of):
    lines = [
        line(1),
        line(2, customer_id=2),
        line(3, customer_id=2, product_card_id=None),
    ]
    warehouse = warehouse_of(
        dim_customer=[customer(1)], dim_product=[product(1)], stg_orders=lines
    )
    jobs.build_fact_orders(spark, warehouse)
    old_snapshot = warehouse.snapshot("fact_orders")
    jobs.add_inferred_customers(spark, warehouse)

    outcomes = [
        values(jobs.retry_rejected_lines(spark, warehouse), "order_item_id", "outcome")
        for _ in range(2)
    ]

    assert outcomes == [
        {(2, "loaded"): 1, (3, "no_product_version"): 1},
        {(3, "no_product_version"): 1},
    ]
    assert values(warehouse.read("fact_orders"), "order_item_id") == {1: 1, 2: 1}
    assert set(old_snapshot.folders) < set(warehouse.snapshot("fact_orders").folders)
    (rejected_row,) = collect_rows(warehouse.read("rejected_lines"))
    assert rejected_row.items() >= {**lines[2], "reason": "no_product_version"}.items()


def parse_date_id(date_id):
    try:
        return date.fromisoformat(str(date_id))
    except ValueError:
        return None


def place(row):
    return row and tuple(
        "NaN" if row[name] != row[name] else row[name]
        for name in schemas.GEOGRAPHY_COLUMNS
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_dimension_rebuild_preserves_fact_product_and_geography(
    spark, request, nothing_is_small, tables
):
    root = request.getfixturevalue(tables)
    old_versions = {row["product_sk"]: row for row in read_table(root, "dim_product")}
    old_geographies = {
        row["geography_id"]: place(row) for row in read_table(root, "dim_geography")
    }
    staged_geographies = set(map(place, read_table(root, "stg_orders")))
    rebuilt_versions = {}
    for version in query(
        root, f"{get_statements()['backfill_product_history']} ORDER BY effective_from"
    ).to_pylist():
        rebuilt_versions.setdefault(version["product_id"], []).append(version)

    expected = Counter()
    for row in read_table(root, "fact_orders"):
        version = old_versions.get(row["product_sk"])
        old_geography = old_geographies.get(row["geography_id"])
        if history := version and rebuilt_versions.get(version["product_id"]):
            order_date = parse_date_id(row["date_id"]) or date.min
            version = [
                history[0],
                *(v for v in history if v["effective_from"] <= order_date),
            ][-1]
        product_attrs = version and (
            version["product_id"],
            version["effective_from"],
            version["product_price"],
            not history,
        )
        geography_attrs = (
            old_geography,
            old_geography and old_geography not in staged_geographies,
        )
        expected[
            row["order_item_id"], row["date_id"], product_attrs, geography_attrs
        ] += 1

    warehouse = Warehouse.open(spark, root)
    actual = Counter()
    rekeyed_facts = collect_rows(jobs.rebuild_dimensions_under_facts(spark, warehouse))
    new_geographies = {
        row["geography_id"]: place(row)
        for row in collect_rows(warehouse.read("dim_geography"))
    }
    for row in rekeyed_facts:
        attrs = tuple(
            row[name]
            for name in (
                "product_id",
                "effective_from",
                "product_price",
                "product_carried",
            )
        )
        product_attrs = None if row["product_sk"] is None else attrs
        geography_attrs = (
            new_geographies.get(row["geography_id"]),
            row["geography_carried"],
        )
        actual[
            row["order_item_id"], row["date_id"], product_attrs, geography_attrs
        ] += 1
    assert actual == expected
    assert len(set(new_geographies.values())) == len(new_geographies)
