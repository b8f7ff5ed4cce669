"""Maintain a watchlist of orders flagged as suspected fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import IS_SUSPECTED
from starwright.sources.scratch import materialize
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse
from starwright.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    read_staging_stream,
    run_available_now,
)


def stream_fraud_watchlist(
    spark: SparkSession,
    location: Location,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``mart_fraud_watchlist`` with every order ever flagged, and whether later loads cleared it.

    The stream keeps three dates per order line in state, as a flag may arrive after the load that cleared it.
    Only lines that were ever flagged are emitted and stored in ``flagged_lines``. Both tables are
    partitioned by order, and a micro-batch rewrites only the affected partitions.
    """
    warehouse = Warehouse.open(spark, location)
    flagged_on_sql = f"CASE WHEN {IS_SUSPECTED} THEN load_date END"
    line_updates = (
        read_staging_stream(warehouse, "stg_order_updates", source, files_per_batch)
        .filter("order_id IS NOT NULL")
        .selectExpr(
            "order_id",
            "order_item_id",
            f"{flagged_on_sql} AS first_flagged_on",
            f"{flagged_on_sql} AS last_flagged_on",
            "load_date AS last_seen_on",
        )
    )
    warehouse.declare("flagged_lines", dict(line_updates.dtypes))
    warehouse.declare(
        "mart_fraud_watchlist", dict(_build_watchlist(line_updates).dtypes)
    )

    def write_batch(batch: DataFrame) -> list[Snapshot]:
        changes = materialize(batch)
        partitions = warehouse.parts_of("flagged_lines", changes)
        affected_lines, unaffected_lines = warehouse.snapshot("flagged_lines").split(
            partitions
        )
        _, unaffected_orders = warehouse.snapshot("mart_fraud_watchlist").split(
            partitions
        )
        lines = warehouse.write(
            "flagged_lines",
            _aggregate_flags_per_line(
                warehouse.read(affected_lines).unionByName(changes)
            ),
        )
        orders = warehouse.write(
            "mart_fraud_watchlist", _build_watchlist(warehouse.read(lines))
        )
        return [unaffected_lines.plus(lines), unaffected_orders.plus(orders)]

    run_available_now(
        warehouse,
        Stream(
            "fraud_watchlist",
            _aggregate_flags_per_line(line_updates).filter(
                "last_flagged_on IS NOT NULL"
            ),
            write_batch,
        ),
    )
    return warehouse.read("mart_fraud_watchlist")


def _aggregate_flags_per_line(line_updates: DataFrame) -> DataFrame:
    return line_updates.groupBy("order_id", "order_item_id").agg(
        F.min("first_flagged_on").alias("first_flagged_on"),
        F.max("last_flagged_on").alias("last_flagged_on"),
        F.max("last_seen_on").alias("last_seen_on"),
    )


def _build_watchlist(flagged_lines: DataFrame) -> DataFrame:
    active_flag_count = F.expr("count_if(last_flagged_on = last_seen_on)")
    return flagged_lines.groupBy("order_id").agg(
        F.min("first_flagged_on").alias("first_flagged_on"),
        F.max("last_flagged_on").alias("last_flagged_on"),
        F.count("*").alias("flagged_lines"),
        active_flag_count.alias("still_flagged_lines"),
        (active_flag_count == 0).alias("is_cleared"),
    )
