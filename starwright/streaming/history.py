"""Maintain the SCD Type 2 product dimension from a stream of loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright import schemas
from starwright.model import PRODUCT
from starwright.operators import scd2
from starwright.operators.rows import get_latest_per_key
from starwright.plans.loading.dimensions import get_max_issued_key, verify_dimension
from starwright.session import concurrently
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import REJECT_REASON, Location, Warehouse
from starwright.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    read_staging_stream,
    run_available_now,
)


def stream_upsert_dim_product(
    spark: SparkSession,
    location: Location,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert ``stg_order_updates`` into ``dim_product`` as if merged load by load, regardless of arrival order.

    A late-arriving line can change a load that is already merged, so the latest line per product and load is stored,
    and the products in each micro-batch are re-merged into the base snapshot from when the stream first started.
    Both tables are partitioned by product, and a micro-batch reads and rewrites only the affected partitions.
    Lines without a product ID go to ``live_lines_without_product_id``. Lines with a load date on or before the
    dimension's high-water mark from when the stream first started go to ``late_product_lines``.
    """
    warehouse = Warehouse.open(spark, location)
    lines = read_staging_stream(
        warehouse, "stg_order_updates", source, files_per_batch
    ).select("product_card_id", "load_date", *scd2.LINE_ORDER, *PRODUCT.staged_columns)
    run_available_now(
        warehouse, Stream("dim_product", lines, partial(_write_batch, warehouse))
    )
    return warehouse.read("dim_product")


def _write_batch(warehouse: Warehouse, batch: DataFrame) -> list[Snapshot]:
    # If another job changes the dimension, "streamed_after" is discarded and that job's output becomes the new base.
    current = warehouse.snapshot("dim_product")
    high_water_mark = current.notes.get("streamed_after", current.applied.horizon)
    latest_df = get_latest_per_key(
        batch.filter("product_card_id IS NOT NULL"),
        ["product_card_id", "load_date"],
        scd2.LINE_ORDER,
    )
    validated_df = latest_df.selectExpr(
        "*",
        f"if(load_date > DATE'{high_water_mark}', NULL, 'load_too_old') AS {REJECT_REASON}",
    )
    (updates, late_lines), null_key_lines, max_key = concurrently(
        warehouse.spark,
        lambda: warehouse.write_screened(
            "product_load_lines", "late_product_lines", validated_df
        ),
        lambda: warehouse.write(
            "live_lines_without_product_id", scd2.keyless_lines(batch, PRODUCT)
        ),
        lambda: get_max_issued_key(warehouse, PRODUCT),
    )
    quarantined = [late_lines.appended(), null_key_lines.appended()]
    if not updates.rows:
        return quarantined

    (history, applied_lines), load_dates = concurrently(
        warehouse.spark,
        lambda: _merge_history(warehouse, current, updates, max_key),
        lambda: scd2.collect_load_dates(warehouse.read(updates)),
    )
    return [
        history.noting(streamed_after=high_water_mark).holding(
            current.applied.plus(load_dates)
        ),
        applied_lines,
        *quarantined,
    ]


def _merge_history(
    warehouse: Warehouse, current: Snapshot, updates: Snapshot, max_key: int
) -> tuple[Snapshot, Snapshot]:
    """Merge ``updates`` into the dimension, and return it along with all lines the stream has applied so far."""
    affected, unaffected = current.split(updates.parts)
    if "streamed_after" in current.notes:
        base = current.base
        applied_lines = warehouse.snapshot("product_load_lines").plus(updates)
        lines = warehouse.read(applied_lines.split(updates.parts)[0])
        runs = scd2.build_multi_load_runs(
            lines.join(warehouse.read(updates), "product_card_id", "left_semi"), PRODUCT
        )
        merged_df = scd2.reapply_merge(
            warehouse.read(base), warehouse.read(affected), runs, PRODUCT, max_key
        )
    else:
        base, applied_lines = current, updates
        runs = scd2.build_multi_load_runs(warehouse.read(updates), PRODUCT)
        merged_df = scd2.merge(warehouse.read(affected), runs, PRODUCT, max_key)

    written = warehouse.write(
        PRODUCT.table, merged_df, part=schemas.hash_partition_sql("product_id")
    )
    verified = verify_dimension(warehouse, PRODUCT, written, max_key)
    return (
        unaffected.plus(verified).noting(**verified.notes).based_on(base),
        applied_lines,
    )
