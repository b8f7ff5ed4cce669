"""Tests that streaming jobs produce the same tables regardless of file order, batching or restarts."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from starwright import jobs
from starwright.errors import ConflictError
from starwright.schemas import OPTIONAL_STAGED_COLUMNS, STG_ORDERS
from starwright.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, values
from tests.support.tables import line, product, read_table, write_file

STREAMED_TABLES = {
    "stream_append_fact_orders": "stg_orders",
    "stream_daily_revenue": "stg_orders",
    "stream_delivery_performance": "stg_order_updates",
    "stream_fraud_watchlist": "stg_order_updates",
    "stream_upsert_dim_product": "stg_order_updates",
}


@contextmanager
def crash(after_publishing):
    """Inject a failure into the next new micro-batch just before or just after its tables are published."""
    original_publish = Warehouse.publish

    def failing_publish(warehouse, *snapshots, progress=None):
        if after_publishing or not progress:
            original_publish(warehouse, *snapshots, progress=progress)
        if progress:
            raise OSError("the cluster went away")

    with mock.patch.object(Warehouse, "publish", failing_publish), pytest.raises(
        StreamingQueryException, match="went away"
    ):
        yield


@pytest.mark.parametrize("name, table", STREAMED_TABLES.items())
def test_stream_matches_sql_despite_out_of_order_data_and_failures(
    spark, awkward, tmp_path_factory, configure, name, table
):
    configure("spark.sql.shuffle.partitions", "2")
    # Publish the dimensions directly: some versions start after the load dates, so adopting them would cause conflicts.
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.publish(
        *map(Warehouse.open(spark, awkward).snapshot, ("dim_customer", "dim_product"))
    )
    root = warehouse.root
    source_dir = tmp_path_factory.mktemp("arrivals")
    rows = read_table(awkward, table)

    def run_stream():
        return getattr(jobs, name)(
            spark, root, source=str(source_dir), files_per_batch=1
        )

    for file_index in (0, 1):
        write_file(source_dir / f"{file_index}.parquet", table, rows[file_index::3])
    with crash(after_publishing=True):
        run_stream()
    with crash(after_publishing=False):
        run_stream()
    write_file(source_dir / "2.parquet", table, rows[2::3])

    assert_matches_sql(name, run_stream(), awkward)
    assert_matches_sql(name, run_stream(), awkward)


def test_product_stream_preserves_batch_upserts_between_runs(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        dim_product=[product(1)], stg_orders=[line(2, product_name="August")]
    )

    def stream_update(name, load_date):
        write_file(
            tmp_path / f"{name}.parquet",
            "stg_order_updates",
            [line(1, product_name=name, load_date=load_date)],
        )
        return jobs.stream_upsert_dim_product(spark, warehouse, str(tmp_path))

    stream_update("July", date(2018, 7, 1))
    jobs.upsert_dim_product(spark, warehouse, date(2018, 8, 1))

    assert values(
        stream_update("September", date(2018, 9, 1)), "product_name", "effective_to"
    ) == {
        ("Lamp", date(2018, 6, 30)): 1,
        ("July", date(2018, 7, 31)): 1,
        ("August", date(2018, 8, 31)): 1,
        ("September", None): 1,
    }


def test_extract_files_are_staged_exactly_once_across_restarts(
    spark, awkward, warehouse_of
):
    files, records = (
        read_table(awkward, table) for table in ("extract_files", "extract_records")
    )
    root = warehouse_of(extract_files=files[:2], extract_records=records).root
    with crash(after_publishing=True):
        jobs.stream_load_staging(spark, root)
    source_warehouse = Warehouse.open(spark, awkward)
    Warehouse.open(spark, root).publish(source_warehouse.snapshot("extract_files"))

    assert_matches_sql(
        "stream_load_staging", jobs.stream_load_staging(spark, root), awkward
    )

    warehouse = Warehouse.open(spark, root)
    projected_snapshot = warehouse.snapshot("stg_orders").only(
        [*STG_ORDERS, *OPTIONAL_STAGED_COLUMNS]
    )
    assert_matches_sql("load_staging", warehouse.read(projected_snapshot), awkward)
    jobs.load_staging(spark, source_warehouse)
    rejects = (
        values(wh.read("rejected_records"), "record", "reject_reason")
        for wh in (warehouse, source_warehouse)
    )
    assert next(rejects) == next(rejects)


def test_csv_files_are_staged_incrementally_across_header_changes(spark, tmp_path):
    landing_dir = tmp_path / "drop box"
    root = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    assert jobs.stream_load_staging(spark, root, str(landing_dir)).isEmpty()
    (landing_dir / "monday.csv").write_text("Order Item Id,Market\n1,Coast\n")
    jobs.stream_load_staging(spark, root, str(landing_dir))
    (landing_dir / "tuesday, [late].csv").write_text(
        "Order Item Id,Market\n2,Hills\n3,Hills\n"
    )
    (landing_dir / "wednesday.csv").write_text("Market,Order Item Id\nPlains,4\n")

    assert values(
        jobs.stream_load_staging(spark, root, str(landing_dir)), "staged_rows"
    ) == {1: 2, 2: 1}
    assert values(Warehouse.open(spark, root).read("stg_orders"), "market") == {
        "Coast": 1,
        "Hills": 2,
        "Plains": 1,
    }


def test_crlf_and_lf_files_are_staged_in_one_run(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b'Order Item Id,Market\r\n1,"a\r\nb"\r\n')
    (tmp_path / "unix.csv").write_bytes(b'Order Item Id,Market\n2,"a\nb"\n')
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    jobs.stream_load_staging(spark, warehouse, f"{tmp_path}/*.csv")
    assert values(warehouse.read("stg_orders"), "order_item_id", "market") == {
        (1, "a\r\nb"): 1,
        (2, "a\nb"): 1,
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_upsert_dim_product, "dim_product"),
        (jobs.stream_fraud_watchlist, "mart_fraud_watchlist"),
    ],
)
def test_micro_batch_rewrites_only_affected_partition(
    spark, warehouse_of, tmp_path, configure, job, table
):
    configure("spark.sql.shuffle.partitions", "2")
    warehouse, folders = warehouse_of(), []
    for day, keys in ((1, range(20)), (2, [7])):
        overrides = {
            "load_date": date(2018, 7, day),
            "product_name": f"Lamp {day}",
            "order_status": "SUSPECTED_FRAUD",
        }
        lines = [line(key, product_card_id=key, **overrides) for key in keys]
        write_file(tmp_path / f"{day}.parquet", "stg_order_updates", lines)
        job(spark, warehouse, str(tmp_path))
        folders.append(set(warehouse.snapshot(table).folders))
    assert (
        len(folders[0] - folders[1])
        == len(folders[1] - folders[0])
        == 1
        < len(folders[0])
    )


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.publish(progress={"stream:daily_revenue": 3})
    with pytest.raises(ConflictError):
        jobs.stream_daily_revenue(spark, warehouse)
