"""Tests for loading CSV files into staging. All records, including the malformed ones, are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import islice, permutations

import pytest

from starwright import jobs
from starwright.cli import sql
from starwright.errors import IntegrityError, WarehouseError
from starwright.operators.rows import deduplicate_lines
from starwright.plans.loading.staging import write_extract
from starwright.schemas import OPTIONAL_STAGED_COLUMNS, STG_ORDERS
from starwright.sources.extract import find_extract
from starwright.sources.landing import land_extract
from starwright.sources.records import (
    TEXT_OPTIONS,
    select_raw_lines,
    assemble_records,
    with_line_positions,
)
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, get_physical_plan, values
from tests.support.stages import collect_stage_metrics
from tests.support.tables import line


def test_loads_files_with_different_headers(spark, tmp_path):
    source_dir = tmp_path / "May extract"
    source_dir.mkdir()
    (source_dir / "a+b [1].csv").write_bytes(
        b"Order Item Id,Order City,Days for shipping (real),Order Date (DateOrders),Product Image\r\n"
        b'1,"Bogot\xe1,\r\n""Centro""",3,1/31/2018 9:05,x\r\n'
        b"2,NA,many,2/30/2018 9:05\r\n"
        b"3,Ash,1,1/31/2018 9:05,x,surplus\r\n"
    )
    (source_dir / "c.csv").write_bytes(b' ORDER CITY ,order item id\n"two\nlines",4\n')

    staged_df = jobs.load_staging(spark, str(tmp_path / "warehouse"), str(source_dir))

    assert values(
        staged_df,
        "order_item_id",
        "order_city",
        "days_for_shipping_real",
        "order_date_dateorders",
    ) == {
        (1, 'Bogotá,\r\n"Centro"', 3, datetime(2018, 1, 31, 9, 5)): 1,
        (2, None, None, None): 1,
        (4, "two\nlines", None, None): 1,
    }
    rejects_df = Warehouse.open(spark, str(tmp_path / "warehouse")).read(
        "rejected_records"
    )
    assert values(rejects_df, "record", "reject_reason") == {
        ("3,Ash,1,1/31/2018 9:05,x,surplus", "too_many_fields"): 1
    }
    assert {"staging", "warehouse", "marts"} <= {
        path.name for path in (tmp_path / "warehouse").iterdir()
    }


def test_empty_source_fails_and_leaves_staging_unchanged(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(stg_orders=[line(1)])
    with pytest.raises(WarehouseError):
        jobs.load_staging(spark, warehouse, str(tmp_path))
    assert warehouse.read("stg_orders").count() == 1


@pytest.mark.parametrize("market", ["a,b", "a\nb", "\n"])
def test_large_file_is_split_across_partitions(spark, tmp_path, configure, market):
    (tmp_path / "large.csv").write_text(
        "Order Item Id,Market\n" + "".join(f'{n},"{market}"\n' for n in range(5_000))
    )
    configure("spark.sql.files.maxPartitionBytes", "8000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        find_extract(spark, str(tmp_path))
        .rows.selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.order_item_id, row.market) for row in rows) == [
        (n, market) for n in range(5_000)
    ]
    assert len({row.task for row in rows}) > 4


def reference_parse_records(text):
    lines, records = text.split("\n"), []
    while lines:
        odd_quote_indices = [
            index for index, line in enumerate(lines) if line.count('"') % 2
        ]
        end = (
            odd_quote_indices[1] + 1
            if len(odd_quote_indices) > 1 and odd_quote_indices[0] == 0
            else 1
        )
        if not re.fullmatch(
            r'(("([^"]|"")*"|[^",\r\n]*),)*',
            "\n".join(lines[:end]).removesuffix("\r") + ",",
        ):
            end = 1
        records.append("\n".join(lines[:end]).removesuffix("\r"))
        del lines[:end]
    return [record for record in records if record]


def test_record_assembly_is_independent_of_split_boundaries(
    spark, tmp_path, configure, nothing_is_small
):
    lines = [
        '1,"a',
        'b",2',
        '",3',
        '4,"',
        '"',
        'x","y',
        '5,"c"',
        'in"side',
        '""',
        "6,d",
        "7,e",
        "8," + "f" * 300,
        "",
    ]
    rng, expected = random.Random(0), Counter()
    for file_name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        text = line_ending.join(rng.choices(lines, k=400))
        (tmp_path / file_name).write_bytes(text.encode())
        expected.update(reference_parse_records(text))
    configure("spark.sql.files.maxPartitionBytes", "250")
    records_df, count = assemble_records(
        with_line_positions(
            select_raw_lines(spark.read.options(**TEXT_OPTIONS).text(str(tmp_path)))
        )
    )
    assert values(records_df, "record") == expected and count == expected.total()


def test_scan_count_does_not_grow_with_header_permutations(spark, tmp_path):
    columns = [
        "Order Item Id",
        "Order Id",
        "Customer Id",
        "Product Card Id",
        "Sales",
        "Latitude",
    ]
    for file_index, header in enumerate(islice(permutations(columns), 200)):
        fields = (str(file_index + columns.index(name)) for name in header)
        (tmp_path / f"{file_index:03}.csv").write_text(
            f"{','.join(header)}\n{','.join(fields)}\n"
        )
    subset_df, full_df = (
        find_extract(spark, f"{tmp_path}/{pattern}.csv").rows
        for pattern in ("00[0-4]", "*")
    )
    assert get_physical_plan(full_df).count("Scan") == get_physical_plan(
        subset_df
    ).count("Scan")
    assert values(full_df, "order_item_id", "customer_id", "sales") == {
        (n, n + 2, n + 4): 1 for n in range(200)
    }


def test_unknown_and_duplicate_columns_are_staged_as_strings(spark, tmp_path):
    header = "Market,Gift Wrap (Y/N),Market,Net.`Worth`,,Record,Product Image"
    (tmp_path / "orders.csv").write_text(f"{header}\nCoast,Y,Hills,007,x,NA,u\n")
    root = str(tmp_path / "warehouse")
    assert values(
        jobs.load_staging(spark, root, str(tmp_path / "orders.csv")), "gift_wrap_yn"
    ) == {"Y": 1}
    extras = (
        sql(spark, root, "SELECT * FROM staging.stg_orders")
        .drop(*STG_ORDERS)
        .first()
        .asDict()
    )
    assert extras == {
        "gift_wrap_yn": "Y",
        "market(3)": "Hills",
        "net.`worth`": "007",
        "(5)": "x",
        "record(6)": None,
    }


def test_landing_in_small_part_files_preserves_rows(spark, awkward, tmp_path):
    source_warehouse = Warehouse.open(spark, awkward)
    files_df = source_warehouse.read("extract_files")
    records_df = source_warehouse.read("extract_records")
    landing = land_extract(
        files_df, records_df, str(tmp_path / "landing"), records_per_part=25
    )
    extract_df = materialize(find_extract(spark, landing.folder).rows)
    assert len(list(tmp_path.glob("landing/*/file_id=0-*"))) > 4
    assert set(values(landing.held_back, "reject_reason")) == {"badly_quoted"}
    assert set(values(extract_df, "reject_reason")) == {None, "too_many_fields"}
    staged_df = extract_df.filter("reject_reason IS NULL").select(
        *STG_ORDERS, *OPTIONAL_STAGED_COLUMNS
    )
    assert_matches_sql("load_staging", staged_df, awkward)


def test_quarantine_splits_deduplicated_lines_into_accepted_and_quarantined(
    spark, warehouse_of
):
    invalid = line(2, customer_id=None, sales=1e12)
    warehouse = warehouse_of(
        stg_orders=[
            line(1),
            line(1),
            invalid,
            invalid,
            line(None),
            line(None, market="Hills"),
        ]
    )

    jobs.quarantine_staged_lines(spark, warehouse)

    assert values(warehouse.read("stg_accepted_orders"), "order_item_id") == {
        1: 1,
        None: 2,
    }
    assert values(
        warehouse.read("quarantined_lines"), "sales", "reject_reason", "copies"
    ) == {(1e12, "no_customer_id,number_out_of_range", 2): 1}


def test_deduplication_shuffles_full_rows_only_for_duplicate_or_null_ids(
    spark, warehouse_of
):
    warehouse = warehouse_of(stg_orders=[*map(line, range(100)), line(7), line(None)])
    deduped_df = deduplicate_lines(warehouse.read("stg_orders"))
    assert (
        sum(
            stage.rows_shuffled
            for stage in collect_stage_metrics(spark, deduped_df.collect)
        )
        == 2
    )


@pytest.mark.parametrize(("most_ids", "is_broadcast"), [(3, True), (2, False)])
def test_deduplication_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch, most_ids, is_broadcast
):
    monkeypatch.setattr("starwright.operators.rows._MOST_BROADCAST_IDS", most_ids)
    staged_rows = [
        ("a", 1),
        *[("a", 2)] * 3,
        ("a", 3),
        ("b", 3),
        (None, 4),
        *[("a", None)] * 2,
        (None, None),
    ]
    deduped_df = deduplicate_lines(
        spark.createDataFrame(staged_rows, "market string, order_item_id bigint")
    )

    assert ("Broadcast" in get_physical_plan(deduped_df)) == is_broadcast
    assert deduped_df.dtypes == [
        ("market", "string"),
        ("order_item_id", "bigint"),
        ("copies", "bigint"),
    ]
    expected = [
        ("a", 1, 1),
        ("a", 2, 3),
        ("b", 3, 2),
        (None, 4, 1),
        ("a", None, 2),
        (None, None, 1),
    ]
    assert values(deduped_df, *deduped_df.columns) == dict.fromkeys(expected, 1)


def test_unclosed_quote_rejects_only_the_affected_line(spark, tmp_path):
    records = [f'{n},"Hills,5' if n == 1 else f"{n},Coast,7" for n in range(1_000)]
    (tmp_path / "orders.csv").write_text(
        "\n".join(["Order Item Id,Market,Sales", "", *records])
    )
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    staged_df = jobs.load_staging(spark, warehouse, str(tmp_path / "orders.csv"))
    assert values(staged_df, "order_item_id") == Counter(set(range(1_000)) - {1})
    assert values(warehouse.read("rejected_records"), "record", "reject_reason") == {
        (records[1], "badly_quoted"): 1
    }


def test_malformed_records_and_headers_are_rejected_without_failing_load(
    spark, tmp_path
):
    malformed = {
        '1,"Co"ast,1': "badly_quoted",
        '2,Hi"l"ls,5': "badly_quoted",
        "3" + "," * 30_000: "too_many_fields",
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(["Order Item Id,Market,Sales", *malformed, '4,"two\nlines",1'])
    )
    (tmp_path / "b.csv").write_text('Order "Item Id\n5\n')
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    assert values(
        jobs.load_staging(spark, warehouse, f"{tmp_path}/*.csv"), "order_item_id"
    ) == {4: 1}
    expected_rejects = [
        *malformed.items(),
        ('Order "Item Id', "badly_quoted_header"),
        ("5", "badly_quoted_header"),
    ]
    assert values(
        warehouse.read("rejected_records"), "record", "reject_reason"
    ) == Counter(expected_rejects)


def test_row_count_check_detects_missing_record(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("Order Item Id\n1\n2\n")
    extract = find_extract(spark, str(tmp_path / "orders.csv"))
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    with pytest.raises(IntegrityError, match="of 2 records, 1 were staged"):
        write_extract(warehouse, replace(extract, rows=extract.rows.limit(1)))


def test_multi_megabyte_records_are_staged_without_truncation(spark, warehouse_of):
    text = 'a,"b"\n' * 500_000
    quoted = '"' + text.replace('"', '""') + '"'
    records = [
        f"1,{quoted},5",
        f"2,{quoted}",
        f"3,{quoted},5,surplus",
        "4" + "," * 30_000,
    ]
    warehouse = warehouse_of(
        extract_files=[
            {
                "file_id": 1,
                "file_name": "orders.csv",
                "header": b"Order Item Id,Market,Sales",
            }
        ],
        extract_records=[
            {"record_id": n, "file_id": 1, "record": raw.encode()}
            for n, raw in enumerate(records)
        ],
    )
    staged_rows = jobs.load_staging(spark, warehouse).collect()
    assert sorted((row.order_item_id, row.market == text) for row in staged_rows) == [
        (1, True),
        (2, True),
    ]
    assert values(warehouse.read("rejected_records"), "reject_reason") == {
        "too_many_fields": 2
    }
