"""Test the side outputs of the fact, geography and key jobs."""

from datetime import date, datetime

from pyspark.sql import functions as F

from starwright import jobs
from starwright.operators.marts import with_date_columns
from starwright.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.tables import PLACE, customer, fact, line, product, read_table


def test_order_lines_join_as_of_order_date_or_are_rejected(spark, warehouse_of):
    warehouse = warehouse_of(
        dim_customer=[
            customer(1, effective_to=date(2018, 5, 5)),
            customer(2, effective_from=date(2018, 5, 6)),
        ],
        dim_product=[product(1)],
        dim_geography=[
            {"geography_id": 1, **PLACE, "latitude": 10.6},
            {"geography_id": 2, **PLACE},
        ],
        stg_orders=[
            line(1, order_date_dateorders=datetime(2018, 5, 5, 23, 59)),
            line(2, order_date_dateorders=datetime(2018, 5, 6), sales=1e10),
            line(3, order_date_dateorders=datetime(2014, 12, 31)),
            line(4, order_date_dateorders=None),
            line(5, product_card_id=9),
            line(None),
        ],
    )

    facts_df = jobs.build_fact_orders(spark, warehouse)

    assert values(facts_df, "order_item_id", "customer_sk", "geography_id") == {
        (1, 1, 2): 1,
        (2, 2, 2): 1,
    }
    assert values(warehouse.read("unfit_numbers"), "order_item_id", "column_name") == {
        (2, "sales"): 1
    }
    assert values(warehouse.read("rejected_lines"), "order_item_id", "reason") == {
        (3, "no_customer_version"): 1,
        (4, "no_order_date"): 1,
        (5, "no_product_version"): 1,
        (None, "no_order_item_id"): 1,
    }


def test_deduplicated_and_removed_rows_reconcile_to_source(spark, awkward):
    warehouse = Warehouse.open(spark, awkward)
    jobs.restore_fact_grain(spark, warehouse)
    removed_rows = [
        row
        for row in collect_rows(warehouse.read("surplus_fact_rows"))
        for _ in range(row.pop("copies"))
    ]
    assert_same_rows(
        collect_rows(warehouse.read("fact_orders")) + removed_rows,
        read_table(awkward, "fact_orders"),
    )


def test_facts_are_remapped_to_canonical_geography(spark, warehouse_of):
    warehouse = warehouse_of(
        dim_geography=[
            {"geography_id": 1, **PLACE, "order_city": " ELMSTEAD"},
            {"geography_id": 2, **PLACE},
        ],
        fact_orders=[
            fact(item_id, geography_id=geography_id)
            for item_id, geography_id in enumerate([1, 2, 2, None])
        ],
    )
    jobs.merge_geography_spellings(spark, warehouse)
    assert values(warehouse.read("dim_geography"), "geography_id") == {2: 1}
    assert values(warehouse.read("fact_orders"), "geography_id") == {2: 3, None: 1}


def test_cyclic_renames_are_reported(spark, warehouse_of):
    renames = [
        ("order_city", "Elmstead", "Elm"),
        ("market", "Coast", "Shore"),
        ("market", "Shore", "Coast"),
    ]
    rename_rows = [
        {
            "rename_id": key,
            "field_name": field,
            "old_name": old,
            "new_name": new,
            "issued_on": date(2018, 1, 1),
        }
        for key, (field, old, new) in enumerate(renames)
    ]
    warehouse = warehouse_of(
        dim_geography=[{"geography_id": 1, **PLACE}], geography_renames=rename_rows
    )
    jobs.overwrite_geography_names(spark, warehouse)
    assert collect_rows(warehouse.read("dim_geography")) == [
        {"geography_id": 1, **PLACE, "order_city": "Elm"}
    ]
    assert values(warehouse.read("endless_renames"), "name") == {"Coast": 1, "Shore": 1}


def test_key_checks_report_duplicate_and_orphan_keys(spark, warehouse_of):
    orphan_fact = fact(
        7, date_id=20150229, product_sk=None, geography_id=None, shipping_id=5
    )
    warehouse = warehouse_of(
        fact_orders=[orphan_fact, orphan_fact], dim_customer=[customer(1)]
    )
    jobs.check_unique_keys(spark, warehouse)
    jobs.check_foreign_keys(spark, warehouse)
    assert warehouse.read("repeated_keys").collect() == [
        ("fact_orders.order_item_id", "7", 2)
    ]
    assert sorted(warehouse.read("dangling_keys").collect()) == [
        ("date_id", 20150229, 2),
        ("shipping_id", 5, 2),
    ]


def test_compacted_files_have_non_overlapping_date_ranges(spark, sample, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = with_date_columns(
        jobs.compact_fact_orders(spark, sample).selectExpr(
            "_metadata.file_path", "date_id"
        )
    )
    file_ranges = (
        facts_df.groupBy("file_path").agg(F.min("date_id"), F.max("date_id")).collect()
    )
    bounds = [date_id for row in sorted(file_ranges) for date_id in row[1:]]
    assert bounds == sorted(bounds) and len(file_ranges) > len(
        values(facts_df, "year", "month")
    )
    assert all(
        min_date_id // 100 == max_date_id // 100
        for _, min_date_id, max_date_id in file_ranges
    )
