"""Apply incremental loads to an existing warehouse.

The result matches applying the loads sequentially, but a backlog is processed as a batch, so each affected monthly
fact partition is rewritten and aggregated once rather than once per load. Other partitions are left unchanged.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.errors import ConflictError
from starwright.model import (
    CUSTOMER,
    GEOGRAPHY,
    PRODUCT,
    SHIPPING,
    LookupDimension,
    VersionedDimension,
)
from starwright.operators import scd2
from starwright.operators.facts import (
    get_latest_lines,
    validate_facts,
    build_version_periods,
    with_dimension_keys,
)
from starwright.operators.joins import lookup_join
from starwright.operators.rows import union_all
from starwright.plans.loading.dimensions import (
    extend_dimension,
    extend_date_dimension,
    get_max_issued_key,
    write_dimension,
)
from starwright.plans.loading.facts import delete_fact_lines
from starwright.plans.loading.marts import write_marts
from starwright.session import concurrently
from starwright.sources.scratch import freed_afterwards, materialize
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse

LOAD_AUDIT: schemas.Columns = {
    "load_date": "date",
    "lines": "bigint",
    "customer_versions_added": "bigint",
    "product_versions_added": "bigint",
    "facts_inserted": "bigint",
    "facts_replaced": "bigint",
    "lines_rejected": "bigint",
    "fact_rows": "bigint",
}


def incremental_warehouse_run(
    spark: SparkSession, location: Location, loads_per_batch: int = 32
) -> DataFrame:
    """Apply the loads in ``stg_order_updates`` that are not yet in ``load_audit``, and return the audit table.

    Each load extends geography and shipping, merges both SCD2 dimensions, and upserts its lines using the
    versions that existed just after that load. Each batch publishes its tables, marts and audit rows atomically,
    so a restart never applies a load twice.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare("load_audit", LOAD_AUDIT)
    updates = warehouse.read("stg_order_updates")
    pending = _get_pending_load_dates(updates, warehouse.read("load_audit"))
    for offset in range(0, len(pending), loads_per_batch):
        days = pending[offset : offset + loads_per_batch]
        with freed_afterwards(spark):
            _apply_loads(
                warehouse,
                updates.filter(
                    f"load_date BETWEEN DATE'{days[0]}' AND DATE'{days[-1]}'"
                ),
                days,
            )
    return warehouse.read("load_audit")


def reset_applied_loads(warehouse: Warehouse) -> None:
    """Truncate the load audit and reject tables, since a rebuilt star schema contains no incremental loads."""
    existing_tables = (
        table for table in ("load_audit", "rejected_load_lines") if warehouse.has(table)
    )
    if truncated := [
        Snapshot(table, warehouse.snapshot(table).columns, [], rows=0)
        for table in existing_tables
    ]:
        warehouse.publish(*truncated)


def _get_pending_load_dates(updates: DataFrame, audit: DataFrame) -> list[date]:
    load_dates = updates.selectExpr("load_date", "false AS is_applied").union(
        audit.selectExpr("load_date", "true")
    )
    applied_by_date = dict(
        load_dates.groupBy("load_date").agg(F.max("is_applied")).collect()
    )
    pending = sorted(
        day for day, is_applied in applied_by_date.items() if not is_applied
    )
    if pending and any(
        is_applied and day > pending[0] for day, is_applied in applied_by_date.items()
    ):
        raise ConflictError(
            f"the load of {pending[0]} is older than one already applied"
        )
    return pending


def _apply_loads(warehouse: Warehouse, lines: DataFrame, days: Sequence[date]) -> None:
    spark = warehouse.spark
    geography, shipping, (customers, customer_log), (products, product_log) = (
        concurrently(
            spark,
            partial(_add_new_members, warehouse, GEOGRAPHY, lines),
            partial(_add_new_members, warehouse, SHIPPING, lines),
            partial(_merge_scd2_dimension, warehouse, CUSTOMER, lines, days),
            partial(_merge_scd2_dimension, warehouse, PRODUCT, lines, days),
        )
    )
    merge_logs = {CUSTOMER: customer_log, PRODUCT: product_log}
    histories = {
        dimension: _build_history_per_load(log, lines, dimension)
        for dimension, log in merge_logs.items()
    }
    keyed_lines = with_dimension_keys(
        lines,
        periods=build_version_periods(histories, per=["load_date"]),
        members={
            SHIPPING: warehouse.read(shipping),
            GEOGRAPHY: warehouse.read(geography),
        },
    )
    accepted, rejected = warehouse.write_screened(
        "accepted_load_lines",
        "rejected_load_lines",
        validate_facts(keyed_lines, per=["load_date"]),
    )

    existing = warehouse.read("fact_orders")
    upserts = warehouse.read(accepted)
    audit = _build_load_audit(existing, upserts, warehouse.read(rejected), merge_logs)
    tables, calendar, audit_rows = concurrently(
        spark,
        lambda: _write_facts_and_marts(
            warehouse, [geography, shipping, customers, products], upserts
        ),
        lambda: extend_date_dimension(warehouse, accepted),
        lambda: warehouse.write("load_audit", audit),
    )
    warehouse.publish(*tables, *calendar, rejected.appended(), audit_rows.appended())


def _add_new_members(
    warehouse: Warehouse, dimension: LookupDimension, lines: DataFrame
) -> Snapshot:
    return extend_dimension(
        warehouse, dimension, lines, get_max_issued_key(warehouse, dimension)
    )


def _merge_scd2_dimension(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    lines: DataFrame,
    days: Sequence[date],
) -> tuple[Snapshot, DataFrame]:
    existing = warehouse.snapshot(dimension.table)
    max_key = get_max_issued_key(warehouse, dimension)
    existing.require_open_for(days[0])
    merge_log = materialize(
        scd2.build_merge_log(
            warehouse.read(existing),
            scd2.build_multi_load_runs(lines, dimension),
            dimension,
            max_key,
        )
    )
    history = write_dimension(
        warehouse, dimension, scd2.expire_closed_versions(merge_log, dimension), max_key
    )
    return history.holding(existing.applied.plus(days)), merge_log


def _build_history_per_load(
    merge_log: DataFrame, lines: DataFrame, dimension: VersionedDimension
) -> DataFrame:
    loads = lines.selectExpr(
        f"{dimension.staged_key} AS {dimension.natural_key}", "load_date"
    ).distinct()
    return scd2.history_after_each_load(merge_log, loads, dimension)


def _write_facts_and_marts(
    warehouse: Warehouse, dimensions: Sequence[Snapshot], upserts: DataFrame
) -> list[Snapshot]:
    latest_lines = get_latest_lines(
        upserts.select(*schemas.FACT_ORDERS, "load_date")
    ).drop("load_date")
    unchanged, upserted = concurrently(
        warehouse.spark,
        lambda: delete_fact_lines(warehouse, upserts.select("order_item_id")),
        lambda: warehouse.write("fact_orders", latest_lines),
    )
    star = [*dimensions, unchanged.plus(upserted)]
    return [*star, *write_marts(warehouse, *star)]


def _build_load_audit(
    existing: DataFrame,
    upserts: DataFrame,
    rejected: DataFrame,
    merge_logs: dict[VersionedDimension, DataFrame],
) -> DataFrame:
    """Build one audit row per load by aggregating events, each with a load date, a kind and a fact row count delta."""
    ids = upserts.select("order_item_id", "load_date")
    existing_counts = (
        lookup_join(existing, ids.drop("load_date"), "order_item_id", "left_semi")
        .groupBy("order_item_id")
        .count()
    )
    # Ids are unique per load here. An id's first load replaces all its existing rows; each later load replaces one.
    replaced_count_sql = "if(load_date = min(load_date) OVER (PARTITION BY order_item_id), coalesce(count, 0), 1)"
    events = union_all(
        [
            ids.join(existing_counts, "order_item_id", "left")
            .withColumn("displaced", F.expr(replaced_count_sql))
            .selectExpr(
                "load_date",
                "if(displaced = 0, 'inserted', 'replaced') AS kind",
                "1 - displaced AS growth",
            ),
            rejected.selectExpr("load_date", "'rejected' AS kind", "0L AS growth"),
            *(
                log.filter("opened_on IS NOT NULL").selectExpr(
                    "opened_on AS load_date",
                    f"'{dimension.table}' AS kind",
                    "0L AS growth",
                )
                for dimension, log in merge_logs.items()
            ),
        ]
    )
    load_metrics = events.groupBy("load_date").agg(
        F.expr("count_if(kind IN ('inserted', 'replaced', 'rejected')) AS lines"),
        F.expr("count_if(kind = 'dim_customer') AS customer_versions_added"),
        F.expr("count_if(kind = 'dim_product') AS product_versions_added"),
        F.expr("count_if(kind = 'inserted') AS facts_inserted"),
        F.expr("count_if(kind = 'replaced') AS facts_replaced"),
        F.expr("count_if(kind = 'rejected') AS lines_rejected"),
        F.expr("sum(growth) AS growth"),
    )
    # The unpartitioned window is safe: it has one row per load, bounded by the batch size.
    fact_rows = existing.groupBy().count().scalar() + F.expr(
        "sum(growth) OVER (ORDER BY load_date)"
    )
    return load_metrics.withColumn("fact_rows", fact_rows).select(*LOAD_AUDIT)
