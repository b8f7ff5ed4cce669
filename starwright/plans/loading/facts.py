"""Build the fact table from staging, upsert incremental loads, and retry rejected lines.

The fact table is partitioned by order month, so a change rewrites only the affected partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.hashes import row_hash_sql
from starwright.model import (
    CUSTOMER,
    GEOGRAPHY,
    KEYED_DIMENSIONS,
    PRODUCT,
    SHIPPING,
    Dimension,
)
from starwright.operators.constraints import require_foreign_keys
from starwright.operators.facts import (
    validate_facts,
    unfit_numbers,
    build_version_periods,
    with_dimension_keys,
)
from starwright.operators.joins import lookup_join
from starwright.plans.loading.dimensions import extend_date_dimension
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse

_MERGE_REPORT_COLUMNS = (
    "order_item_id",
    "order_id",
    *schemas.FACT_KEYS,
    "sales",
    "profit",
    "order_status",
)


def verify_fact_keys(
    warehouse: Warehouse, facts: DataFrame, dimensions: Iterable[Dimension]
) -> None:
    """Raise if a foreign key in ``facts`` is missing from its dimension table."""
    require_foreign_keys(
        facts,
        {
            dimension.surrogate_key: warehouse.read(dimension.table)
            for dimension in dimensions
        },
    )


def delete_fact_lines(warehouse: Warehouse, ids: DataFrame) -> Snapshot:
    """Return a fact snapshot without the given ``order_item_id`` values, rewriting only the affected partitions."""
    affected, unaffected = warehouse.split_by_keys("fact_orders", ids)
    remaining = lookup_join(warehouse.read(affected), ids, "order_item_id", "left_anti")
    return unaffected.plus(warehouse.write("fact_orders", remaining))


def build_fact_orders(
    spark: SparkSession,
    location: Location,
    *,
    verified: Iterable[Dimension] = KEYED_DIMENSIONS,
) -> DataFrame:
    """Overwrite ``fact_orders`` with one row per staged order line, using dimension keys as of the order date.

    Lines with no matching customer or product version are appended in full to ``rejected_lines`` with the reason.
    Values that overflow their column are set to null and recorded in ``unfit_numbers``.
    Nothing is published unless the foreign key checks against the ``verified`` dimensions pass.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("stg_orders")
    accepted, rejected = _write_facts(warehouse, lines)
    facts = accepted.only(schemas.FACT_ORDERS)
    _, calendar, rejected_lines, out_of_range = concurrently(
        spark,
        lambda: verify_fact_keys(warehouse, warehouse.read(facts), verified),
        lambda: extend_date_dimension(warehouse, facts),
        lambda: _write_rejected_lines(warehouse, lines, rejected),
        lambda: warehouse.write(
            "unfit_numbers", unfit_numbers(warehouse.read(accepted.plus(rejected)))
        ),
    )
    warehouse.publish(facts, *calendar, rejected_lines, out_of_range)
    return warehouse.read(facts)


def merge_fact_updates(spark: SparkSession, location: Location) -> DataFrame:
    """Upsert the latest record per line from ``stg_order_updates`` into ``fact_orders`` and extend the date dimension.

    An accepted line replaces all existing rows with its id. A rejected line leaves the facts unchanged and is appended
    to ``rejected_lines``. Returns the resulting rows with their ``action``: kept, updated or inserted.
    """
    warehouse = Warehouse.open(spark, location)
    existing = warehouse.read("fact_orders")
    lines = warehouse.read("stg_order_updates")
    accepted, rejected = _write_facts(warehouse, lines, latest_by=["load_date"])
    updates = warehouse.read(accepted)
    updated_ids = updates.select("order_item_id")
    unchanged, calendar, rejected_lines = concurrently(
        spark,
        lambda: delete_fact_lines(warehouse, updated_ids),
        lambda: extend_date_dimension(warehouse, accepted),
        lambda: _write_rejected_lines(warehouse, lines, rejected),
    )
    warehouse.publish(
        unchanged.plus(accepted.only(schemas.FACT_ORDERS)), *calendar, rejected_lines
    )

    matched_ids = lookup_join(
        existing.select("order_item_id"), updated_ids, "order_item_id", "left_semi"
    ).distinct()
    upserted = updates.join(
        matched_ids.withColumn("was_stored", F.lit(True)), "order_item_id", "left"
    )
    return upserted.selectExpr(
        *_MERGE_REPORT_COLUMNS, "if(was_stored, 'updated', 'inserted') AS action"
    ).union(warehouse.read(unchanged).selectExpr(*_MERGE_REPORT_COLUMNS, "'kept'"))


def retry_rejected_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Load the lines in ``rejected_lines`` that now match a customer and a product version; the rest stay rejected.

    Each line is validated using its latest load. A line whose id is already in ``fact_orders`` is removed from the
    rejects without changing the facts. Returns each line's ``outcome``, plus the keys and amounts of loaded lines.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("rejected_lines").drop("reason")
    fact_ids, retry_ids = (
        df.select("order_item_id") for df in (warehouse.read("fact_orders"), lines)
    )
    existing_ids = materialize(
        lookup_join(
            fact_ids, retry_ids.distinct(), "order_item_id", "left_semi"
        ).distinct()
    )
    accepted, rejected = _write_facts(
        warehouse,
        lookup_join(lines, existing_ids, "order_item_id", "left_anti"),
        ["load_date"],
    )

    # A missing customer or product id implies a missing version.
    reasons = _get_reject_reasons(warehouse, rejected).replace(
        {"no_customer_id": "no_customer_version", "no_product_id": "no_product_version"}
    )
    existing_facts, calendar, rejected_lines = concurrently(
        spark,
        lambda: _partition_facts_by_month(warehouse),
        lambda: extend_date_dimension(warehouse, accepted),
        lambda: warehouse.write("rejected_lines", _with_reject_reasons(lines, reasons)),
    )
    warehouse.publish(
        existing_facts.plus(accepted.only(schemas.FACT_ORDERS)),
        *calendar,
        rejected_lines,
    )

    loaded = warehouse.read(accepted).selectExpr(
        "order_item_id", "'loaded' AS outcome", *schemas.FACT_KEYS, "sales", "profit"
    )
    skipped = existing_ids.selectExpr(
        "order_item_id", "'already_loaded' AS outcome"
    ).union(reasons)
    return loaded.unionByName(skipped, allowMissingColumns=True)


def _write_facts(
    warehouse: Warehouse, lines: DataFrame, latest_by: Sequence[str] = ()
) -> tuple[Snapshot, Snapshot]:
    keyed_lines = with_dimension_keys(
        lines,
        periods=build_version_periods(
            {
                dimension: warehouse.read(dimension.table)
                for dimension in (CUSTOMER, PRODUCT)
            }
        ),
        members={
            dimension: warehouse.read(dimension.table)
            for dimension in (SHIPPING, GEOGRAPHY)
        },
    )
    return warehouse.write_screened(
        "fact_orders",
        "rejected_facts",
        validate_facts(keyed_lines, latest_by=latest_by),
    )


def _get_reject_reasons(warehouse: Warehouse, rejected: Snapshot) -> DataFrame:
    return (
        warehouse.read(rejected)
        .selectExpr("order_item_id", "reject_reason AS reason")
        .distinct()
    )


def _with_reject_reasons(lines: DataFrame, reasons: DataFrame) -> DataFrame:
    return lookup_join(lines, reasons, "order_item_id", null_safe=True).select(
        *schemas.REJECTED_LINES
    )


def _write_rejected_lines(
    warehouse: Warehouse, lines: DataFrame, rejected: Snapshot
) -> Snapshot:
    """Write the source lines of rejected facts as an append to ``rejected_lines``, skipping those already there.

    Lines from ``stg_orders`` have no ``load_date``, so they are treated as older than any incremental load.
    """
    has_load_date = "load_date" in lines.columns
    source_lines = (
        lines if has_load_date else lines.selectExpr("*", "date(NULL) AS load_date")
    )
    new_rejects = _with_reject_reasons(
        source_lines, _get_reject_reasons(warehouse, rejected)
    )
    if warehouse.has("rejected_lines"):
        dedup_key = F.expr(
            f"struct(order_item_id, {row_hash_sql(schemas.STG_ORDER_UPDATES)}) AS identity"
        )
        existing = warehouse.read("rejected_lines").filter(
            "load_date IS NOT NULL" if has_load_date else "load_date IS NULL"
        )
        existing_keys = existing.select(dedup_key).distinct()
        new_rejects = lookup_join(
            new_rejects.select("*", dedup_key), existing_keys, "identity", "left_anti"
        ).drop("identity")
    return warehouse.write("rejected_lines", new_rejects).appended()


def _partition_facts_by_month(warehouse: Warehouse) -> Snapshot:
    """Return the fact snapshot with any unpartitioned data rewritten into monthly partitions."""
    unpartitioned, partitioned = warehouse.snapshot("fact_orders").split(())
    return partitioned.plus(
        warehouse.write("fact_orders", warehouse.read(unpartitioned))
    )
