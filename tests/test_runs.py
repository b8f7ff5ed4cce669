"""Tests for full and incremental runs, compared against equivalent step-by-step processing."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from math import isfinite
from unittest import mock

import pytest

from starwright import jobs
from starwright.errors import ConflictError, IntegrityError
from starwright.model import CUSTOMER, PRODUCT
from starwright.operators import scd2
from starwright.plans.loading.runs import STAR_STAGES, run_stages
from starwright.session import concurrently
from starwright.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    values,
)
from tests.support.stages import collect_stage_metrics
from tests.support.tables import line, read_table

FULL_RUN = {
    "load_staging": "stg_orders",
    **{
        f"build_dim_{name}": f"dim_{name}"
        for name in ("date", "geography", "shipping", "customer", "product")
    },
    **{f"upsert_dim_{name}": f"dim_{name}" for name in ("customer", "product")},
    "build_fact_orders": "fact_orders",
    **{
        f"mart_{name}": f"mart_{name}"
        for name in ("delivery_performance", "product_profitability", "monthly_revenue")
    },
}


@pytest.fixture(scope="module")
def passes(spark, tmp_path_factory):
    """Count full scans per stage of a full run over a synthetic extract with one customer, product and date."""
    records = [f"{item_id},1,1,5/6/2018 9:05" for item_id in range(1_000)]
    extract_path = tmp_path_factory.mktemp("extract") / "orders.csv"
    extract_path.write_text(
        "\n".join(
            [
                "Order Item Id,Customer Id,Product Card Id,order date (DateOrders)",
                *records,
            ]
        )
    )
    scan_counts = []

    def count_scans(*args):
        stages = collect_stage_metrics(spark, partial(concurrently, *args))
        scan_counts.append(sum(stage.rows_read for stage in stages) // len(records))

    with mock.patch("starwright.plans.loading.runs.concurrently", count_scans):
        jobs.warehouse_full_run(spark, str(extract_path))
    return dict(
        zip(
            ("staging", "dimensions", "history", "facts", "marts"),
            scan_counts,
            strict=True,
        )
    )


def test_full_run_scans_staging_once_per_dimension(passes):
    assert (passes["dimensions"], passes["history"]) == (5, 0)


def test_marts_stage_scans_facts_once_per_mart(passes):
    assert passes["marts"] == 3


def test_build_fails_when_dim_date_is_missing_an_order_date(warehouse_of):
    def truncate_dim_date(_, draft):
        draft.replace("dim_date", draft.read("dim_date").filter("date_id < 0"))

    stages = {
        "dimensions": STAR_STAGES["dimensions"],
        "damage": (truncate_dim_date,),
        "facts": STAR_STAGES["facts"],
    }
    with pytest.raises(IntegrityError, match="date_id 20180506"):
        run_stages(warehouse_of(stg_orders=[line(1)]), stages)


@pytest.mark.parametrize(
    "dimension", [CUSTOMER, PRODUCT], ids=lambda dimension: dimension.table
)
def test_prefilter_lines_preserves_scd2_results(awkward, warehouse_of, dimension):
    null_keys = line(None, customer_id=None, product_card_id=None)
    null_date = line(
        -1, order_date_dateorders=None, customer_city="Oakford", product_name="Desk"
    )
    tied = [
        line(
            None,
            customer_id=-7,
            product_card_id=-7,
            customer_city=name,
            product_name=name,
        )
        for name in "ba"
    ]
    staged_rows = [
        *read_table(awkward, "stg_orders"),
        null_keys,
        null_keys,
        line(-2),
        line(-2),
        null_date,
        *tied,
    ]
    lines_df = warehouse_of(stg_orders=staged_rows).read("stg_orders")
    filtered_df = scd2.prefilter_lines(lines_df, dimension)

    assert filtered_df.count() < len(staged_rows)
    for transform in (
        scd2.keyless_lines,
        scd2.latest_states,
        partial(scd2.latest_states, undated_is_latest=True),
    ):
        assert (
            transform(filtered_df, dimension).dtypes
            == transform(lines_df, dimension).dtypes
        )
        assert_same_rows(
            collect_rows(transform(filtered_df, dimension)),
            collect_rows(transform(lines_df, dimension)),
        )


def test_failed_build_publishes_nothing_and_reuses_dimensions_on_resume(
    spark, awkward, warehouse_of
):
    def write_then_fail(_, draft):
        draft.write(
            "fact_orders",
            draft.read("stg_orders")
            .selectExpr("order_item_id", "1 AS date_id")
            .limit(1),
        )
        raise OSError("the cluster went away")

    root = warehouse_of(stg_orders=read_table(awkward, "stg_orders")).root
    with pytest.raises(OSError):
        run_stages(
            Warehouse.open(spark, root),
            {**STAR_STAGES, "facts": (write_then_fail,)},
            run_id="nightly",
        )
    warehouse = Warehouse.open(spark, root)
    customer_snapshot = warehouse.draft("nightly").snapshot("dim_customer")
    assert customer_snapshot.rows > 0 and warehouse.read("dim_customer").isEmpty()

    assert_matches_sql(
        "resume_warehouse_run",
        jobs.resume_warehouse_run(spark, root, "nightly"),
        awkward,
    )
    assert Warehouse.open(spark, root).snapshot("dim_customer") == customer_snapshot


def customer_state(row):
    zipcode = row["customer_zipcode"]
    zip_str = (
        repr(zipcode + 0).removesuffix(".0")
        if zipcode is not None and isfinite(zipcode)
        else None
    )
    return {
        **{
            name: row[f"customer_{name}"]
            for name in ("segment", "city", "state", "country")
        },
        "zipcode": zip_str,
    }


def product_state(row):
    price = row["product_price"]
    in_range = price is not None and abs(price) < 99_999_999.995
    rounded_price = (
        Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if in_range
        else None
    )
    attributes = {
        name: row[name] for name in ("product_name", "category_name", "department_name")
    }
    return {**attributes, "product_price": rounded_price}


class ReferenceScd2Dimension:
    """Reference SCD Type 2 implementation that merges one load and one key at a time."""

    def __init__(self, versions, key, staged_key, state_of):
        self.staged_key = staged_key
        self.state_of = state_of
        self.by_key = {}
        for version in versions:
            self.by_key.setdefault(version[key], []).append(version)

    def merge(self, lines, load_date):
        sorted_lines = sorted(
            lines,
            key=lambda row: (
                str(row["order_date_dateorders"] or ""),
                row["order_item_id"],
            ),
        )
        states = {
            row[self.staged_key]: self.state_of(row)
            for row in sorted_lines
            if row[self.staged_key] is not None
        }
        versions_added = 0
        for key, state in states.items():
            versions = self.by_key.setdefault(key, [])
            for version in versions:
                if version["is_current"] and not state.items() <= version.items():
                    version.update(
                        effective_to=load_date - timedelta(1), is_current=False
                    )
            if not any(version["is_current"] for version in versions):
                versions.append(
                    {
                        **state,
                        "effective_from": load_date,
                        "effective_to": None,
                        "is_current": True,
                    }
                )
                versions_added += 1
        return versions_added

    def covers(self, row):
        day = row["order_date_dateorders"] and row["order_date_dateorders"].date()
        versions = self.by_key.get(row[self.staged_key], [])
        return day and any(
            version["effective_from"] <= day <= (version["effective_to"] or day)
            for version in versions
        )


def apply_loads_sequentially(root):
    """Apply each load in date order and return the expected audit rows and fact table order item IDs."""
    customers = ReferenceScd2Dimension(
        read_table(root, "dim_customer"), "customer_id", "customer_id", customer_state
    )
    products = ReferenceScd2Dimension(
        read_table(root, "dim_product"), "product_id", "product_card_id", product_state
    )
    fact_ids = [row["order_item_id"] for row in read_table(root, "fact_orders")]
    updates = read_table(root, "stg_order_updates")
    audit_rows = []
    for load_date in sorted({row["load_date"] for row in updates}):
        lines = {
            row["order_item_id"]: row
            for row in updates
            if row["load_date"] == load_date
        }
        versions_added = [
            dimension.merge(lines.values(), load_date)
            for dimension in (customers, products)
        ]
        accepted_ids = {
            item_id
            for item_id, row in lines.items()
            if customers.covers(row) and products.covers(row)
        }
        inserted_count = len(accepted_ids - set(fact_ids))
        fact_ids = [
            item_id for item_id in fact_ids if item_id not in accepted_ids
        ] + list(accepted_ids)
        outcome_counts = (
            inserted_count,
            len(accepted_ids) - inserted_count,
            len(lines) - len(accepted_ids),
        )
        audit_rows.append(
            (load_date, len(lines), *versions_added, *outcome_counts, len(fact_ids))
        )
    return audit_rows, sorted(fact_ids)


@pytest.mark.parametrize(
    "tables, loads_per_pass",
    [("sample", 32), ("awkward", 32), ("awkward", 3), ("empty", 32)],
)
def test_incremental_run_matches_sequential_loads(
    spark, request, tables, loads_per_pass
):
    root = request.getfixturevalue(tables)
    expected_audit, expected_fact_ids = apply_loads_sequentially(root)
    warehouse = Warehouse.open(spark, root)
    for _ in range(2):
        assert (
            sorted(
                jobs.incremental_warehouse_run(
                    spark, warehouse, loads_per_pass
                ).collect()
            )
            == expected_audit
        )
        assert (
            sorted(values(warehouse.read("fact_orders"), "order_item_id").elements())
            == expected_fact_ids
        )


def test_incremental_run_extends_star_schema_and_refreshes_marts(
    spark, awkward, warehouse_of
):
    update_rows = read_table(awkward, "stg_order_updates")
    warehouse = warehouse_of(
        stg_orders=read_table(awkward, "stg_orders")[:10], stg_order_updates=update_rows
    )
    jobs.rebuild_from_staging(spark, warehouse)

    audit_rows = jobs.incremental_warehouse_run(spark, warehouse).collect()

    facts_df = warehouse.read("fact_orders")
    assert values(jobs.check_foreign_keys(spark, warehouse), "matched_rows") == {
        facts_df.count(): 5
    }
    assert set(values(facts_df, "date_id")) <= set(
        values(warehouse.read("dim_date"), "date_id")
    )
    assert (
        sum(
            values(
                warehouse.read("mart_delivery_performance"), "total_orders"
            ).elements()
        )
        == facts_df.count()
    )
    assert warehouse.read("rejected_load_lines").count() == sum(
        row.lines_rejected for row in audit_rows
    )

    updates_df = warehouse.read("stg_order_updates")
    warehouse.replace(
        "stg_order_updates",
        updates_df.withColumn("load_date", updates_df.load_date - 3),
    )
    with pytest.raises(ConflictError):
        jobs.incremental_warehouse_run(spark, warehouse)


def test_loads_are_reapplied_after_rebuild_but_conflict_after_replay(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        stg_orders=[line(1)], stg_order_updates=[line(2, load_date=date(2018, 7, 15))]
    )
    jobs.incremental_warehouse_run(spark, warehouse)
    jobs.rebuild_from_staging(spark, warehouse)

    replay_draft = warehouse.draft("replayed")
    jobs.replay_customer_loads(spark, replay_draft)
    with pytest.raises(ConflictError):
        jobs.incremental_warehouse_run(spark, replay_draft)

    jobs.incremental_warehouse_run(spark, warehouse)
    assert values(warehouse.read("fact_orders"), "order_item_id") == {1: 1, 2: 1}


def test_mart_refresh_matches_full_rebuild(spark, awkward):
    warehouse = Warehouse.open(spark, awkward)
    jobs.refresh_marts(spark, warehouse)
    for mart in (
        "mart_delivery_performance",
        "mart_product_profitability",
        "mart_monthly_revenue",
    ):
        refreshed_rows = collect_rows(warehouse.read(mart))
        assert_same_rows(
            refreshed_rows, collect_rows(getattr(jobs, mart)(spark, warehouse))
        )
