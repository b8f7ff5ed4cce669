"""Test SCD Type 2 merges and repairs: idempotency, safeguards and quarantined rows."""

from datetime import date, datetime

import pytest

from starwright import jobs
from starwright.errors import ConflictError
from starwright.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.tables import customer, fact, line, product


def test_upsert_expires_current_version_and_inserts_new_version(spark, warehouse_of):
    staged_rows = [
        line(1),
        line(2, customer_segment="Corporate"),
        line(3, customer_id=None),
    ]
    warehouse = warehouse_of(stg_orders=staged_rows, dim_customer=[customer(1)])

    history_df = jobs.upsert_dim_customer(spark, warehouse, date(2024, 3, 28))

    assert values(
        history_df, "segment", "effective_from", "effective_to", "is_current"
    ) == {
        ("Consumer", date(2015, 1, 1), date(2024, 3, 27), False): 1,
        ("Corporate", date(2024, 3, 28), None, True): 1,
    }
    assert values(warehouse.read("lines_without_customer_id"), "order_item_id") == {
        3: 1
    }
    with pytest.raises(ConflictError):
        jobs.upsert_dim_customer(spark, warehouse, date(2024, 3, 27))


def test_name_change_or_float_noise_does_not_create_version(spark, warehouse_of):
    staged_row = line(1, customer_lname="Oak", product_price=59.99000168)
    warehouse = warehouse_of(
        stg_orders=[staged_row], dim_customer=[customer(1)], dim_product=[product(1)]
    )
    assert collect_rows(jobs.upsert_dim_customer(spark, warehouse)) == [customer(1)]
    assert collect_rows(jobs.upsert_dim_product(spark, warehouse)) == [product(1)]
    assert jobs.upsert_dim_product_as_written(spark, warehouse).count() == 2
    jobs.overwrite_customer_names(spark, warehouse)
    assert collect_rows(warehouse.read("dim_customer")) == [
        customer(1, customer_name="Ada Oak")
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.upsert_dim_customer, "dim_customer"),
        (jobs.upsert_dim_product, "dim_product"),
        (jobs.replay_customer_loads, "dim_customer"),
        (jobs.repair_customer_history, "dim_customer"),
        (jobs.add_inferred_customers, "dim_customer"),
        (jobs.extend_dim_geography, "dim_geography"),
        (jobs.merge_fact_updates, "fact_orders"),
        (jobs.rekey_facts, "fact_orders"),
    ],
)
def test_job_is_idempotent(spark, awkward, job, table):
    warehouse = Warehouse.open(spark, awkward)
    job(spark, warehouse)
    first_run_rows = collect_rows(warehouse.read(table))
    job(spark, warehouse)
    assert_same_rows(collect_rows(warehouse.read(table)), first_run_rows)


def test_repair_reports_dropped_versions_and_orphaned_facts(spark, warehouse_of):
    versions = [
        customer(1),
        customer(2, effective_from=date(2016, 1, 1), effective_to=date(2015, 6, 1)),
        customer(3, effective_from=date(2016, 2, 1), segment="Corporate"),
        customer(4, effective_from=date(2016, 2, 1), customer_name="Ada Oak"),
    ]
    warehouse = warehouse_of(
        dim_customer=versions, fact_orders=[fact(1), fact(2, customer_sk=3)]
    )

    jobs.repair_customer_history(spark, warehouse)

    dropped = values(
        warehouse.read("dropped_customer_versions"), "customer_sk", "reason"
    )
    assert dropped == {
        (2, "inverted"): 1,
        (3, "superseded_same_day"): 1,
        (4, "unchanged"): 1,
    }
    assert values(warehouse.read("stranded_facts"), "order_item_id") == {2: 1}
    assert jobs.check_scd2_integrity(spark, warehouse).isEmpty()


def test_referenced_surrogate_keys_are_not_reused_after_rollback(spark, warehouse_of):
    versions = [
        customer(1, effective_to=date(2016, 12, 31), is_current=False),
        customer(10**6, effective_from=date(2017, 1, 1), segment="Corporate"),
    ]
    warehouse = warehouse_of(
        dim_customer=versions,
        fact_orders=[fact(1), fact(2, customer_sk=10**6)],
        stg_orders=[line(3, customer_segment="Trade")],
    )

    jobs.rollback_customer_loads(spark, warehouse)

    assert collect_rows(warehouse.read("dim_customer")) == [customer(1)]
    assert values(warehouse.read("stranded_facts"), "order_item_id") == {2: 1}
    assert (
        max(values(jobs.upsert_dim_customer(spark, warehouse), "customer_sk")) > 10**6
    )


def test_rekeyed_facts_reflect_late_arriving_change(spark, warehouse_of):
    warehouse = warehouse_of(
        dim_customer=[customer(1)],
        stg_orders=[
            line(
                9,
                customer_segment="Corporate",
                order_date_dateorders=datetime(2016, 3, 1),
            )
        ],
        fact_orders=[fact(1, date_id=20160229), fact(2, date_id=20160301)],
    )

    jobs.splice_late_segment_changes(spark, warehouse)

    assert values(jobs.rekey_facts(spark, warehouse), "order_item_id") == {2: 1}
    segments_df = jobs.segment_at_order_time(spark, warehouse)
    assert values(
        segments_df, "order_item_id", "segment_at_order_time", "country_at_order_time"
    ) == {
        (1, "Consumer", "Norland"): 1,
        (2, "Corporate", "Norland"): 1,
    }
