"""Tests for warehouse storage: snapshot isolation, publishing and scratch space."""

from pathlib import Path
from unittest import mock

import pytest

from starwright import jobs
from starwright.errors import ConflictError, IntegrityError
from starwright.model import CUSTOMER
from starwright.plans.loading.dimensions import replace_dimension
from starwright.session import concurrently
from starwright.sources import files, scratch
from starwright.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.tables import customer, line, write_tables


def test_writes_are_not_visible_until_published(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path))
    original_df = warehouse.replace("mart_numbers", spark.range(2))
    pending_snapshot = warehouse.write("mart_numbers", spark.range(5))
    assert Warehouse.open(spark, str(tmp_path)).read("mart_numbers").count() == 2

    warehouse.publish(pending_snapshot)
    assert Warehouse.open(spark, str(tmp_path)).read("mart_numbers").count() == 5
    assert original_df.count() == 2
    assert len(warehouse.unused_folders()) == 1


def test_publish_from_stale_snapshot_raises_conflict(spark, tmp_path):
    first_writer, second_writer = (
        Warehouse.create(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace("mart_numbers", spark.range(2))
    second_writer.replace("mart_others", spark.range(3))
    with pytest.raises(ConflictError):
        second_writer.replace("mart_numbers", spark.range(4))
    assert sorted(
        table.rows for table in Warehouse.open(spark, str(tmp_path)).published
    ) == [2, 3]


def test_failed_integrity_check_leaves_table_unchanged(spark, warehouse_of):
    warehouse = warehouse_of(dim_customer=[customer(1)])
    customers_df = warehouse.read("dim_customer")
    with pytest.raises(IntegrityError):
        replace_dimension(warehouse, CUSTOMER, customers_df.union(customers_df))
    assert values(
        Warehouse.open(spark, warehouse.root).read("dim_customer"), "customer_sk"
    ) == {1: 1}


def test_dry_run_leaves_plain_directory_unchanged(spark, tmp_path):
    root = write_tables(tmp_path, {"stg_orders": [line(1)]})
    original_contents = {path: path.read_bytes() for path in Path(root).rglob("*")}
    assert values(jobs.build_dim_date(spark, root), "day_name", "day_of_week") == {
        ("Sunday", 0): 1
    }
    assert {
        path: path.read_bytes() for path in Path(root).rglob("*")
    } == original_contents


def test_scratch_space_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_folder(spark).startswith(checkpoint_dir)


def test_scratch_cleanup_deletes_only_files_created_in_scope(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.freed_afterwards(spark):
        (scoped_df,) = concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        assert scoped_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(mock_spark)


def test_unused_folders_excludes_history_needed_for_same_day_rerun(spark, warehouse_of):
    warehouse = warehouse_of(stg_orders=[line(1)])
    jobs.build_dim_customer(spark, warehouse)
    jobs.upsert_dim_customer(spark, warehouse)
    assert Warehouse.open(spark, warehouse.root).unused_folders() == []
