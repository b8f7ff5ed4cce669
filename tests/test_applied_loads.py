"""Tests that, regardless of job order, no load is applied twice and no SCD2 version ends before it starts."""

from datetime import date, datetime

import pytest

from starwright import jobs
from starwright.errors import ConflictError
from starwright.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.tables import customer, line, product

JULY = date(2018, 7, 15)
AUGUST = date(2018, 8, 15)


@pytest.fixture
def root(warehouse_of):
    return warehouse_of(
        dim_customer=[customer(1)],
        dim_product=[product(1)],
        stg_orders=[
            line(1, customer_lname="Oak", customer_segment="Trade"),
            line(2, customer_id=2),
        ],
        stg_order_updates=[
            line(3, load_date=JULY, customer_segment="Corporate", product_name="July"),
            line(4, load_date=AUGUST, customer_segment="Home", product_name="August"),
        ],
    ).root


def read_stored_rows(spark, root, table):
    return collect_rows(Warehouse.open(spark, root).read(table))


@pytest.mark.parametrize(
    "job",
    [
        jobs.overwrite_customer_names,
        jobs.repair_customer_history,
        jobs.splice_late_segment_changes,
        jobs.add_inferred_customers,
    ],
)
def test_replay_is_idempotent_after_intervening_job(spark, root, job):
    jobs.replay_customer_loads(spark, root)
    job(spark, root)
    rows_before = read_stored_rows(spark, root, "dim_customer")
    assert_same_rows(collect_rows(jobs.replay_customer_loads(spark, root)), rows_before)
    assert all(
        version["effective_from"] <= (version["effective_to"] or date.max)
        for version in rows_before
    )


def test_batch_upserts_reject_loads_at_or_before_latest_streamed_load(spark, root):
    streamed_rows = collect_rows(jobs.stream_upsert_dim_product(spark, root))
    with pytest.raises(ConflictError):
        jobs.incremental_warehouse_run(spark, root)
    for load_date in (date(2018, 7, 1), AUGUST):
        with pytest.raises(ConflictError):
            jobs.upsert_dim_product(spark, root, load_date)
    assert_same_rows(read_stored_rows(spark, root, "dim_product"), streamed_rows)


def test_stream_quarantines_loads_already_applied_by_batch_run(spark, root):
    jobs.incremental_warehouse_run(spark, root)
    batch_rows = read_stored_rows(spark, root, "dim_product")
    assert_same_rows(
        collect_rows(jobs.stream_upsert_dim_product(spark, root)), batch_rows
    )
    assert {
        row["order_item_id"]
        for row in read_stored_rows(spark, root, "late_product_lines")
    } == {3, 4}


def test_preexisting_history_accepts_only_loads_after_latest_version(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        dim_customer=[customer(1, effective_from=JULY)],
        stg_orders=[line(1, customer_city="Ash")],
    )
    for load_date in (date(2016, 1, 1), JULY):
        with pytest.raises(ConflictError):
            jobs.upsert_dim_customer(spark, warehouse, load_date)
    assert jobs.upsert_dim_customer(spark, warehouse, AUGUST).count() == 2


def test_replay_rejects_skipped_load_until_rollback(spark, root):
    jobs.upsert_dim_customer(spark, root, date(2018, 8, 1))
    with pytest.raises(ConflictError, match=str(JULY)):
        jobs.replay_customer_loads(spark, root)
    jobs.rollback_customer_loads(spark, root, date(2018, 7, 1))
    assert values(jobs.replay_customer_loads(spark, root), "segment") == {
        "Consumer": 1,
        "Corporate": 1,
        "Home": 1,
    }


def test_late_arriving_change_blocks_earlier_loads(spark, warehouse_of):
    changed_line = line(
        1, customer_segment="Trade", order_date_dateorders=datetime(2018, 8, 1)
    )
    warehouse = warehouse_of(dim_customer=[customer(1)], stg_orders=[changed_line])
    jobs.splice_late_segment_changes(spark, warehouse)
    with pytest.raises(ConflictError):
        jobs.upsert_dim_customer(spark, warehouse, JULY)
