"""Incremental marts. Each micro-batch adds its changes to the stored totals, so earlier lines are never reread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.dates import delay_days, order_day
from starwright.functions.numbers import TOTAL_TYPE, percent, ratio, to_money, to_type
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse
from starwright.streaming.changes import (
    add_to_totals,
    deduplicate_stream,
    build_changelog,
)
from starwright.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    read_staging_stream,
    run_available_now,
)

_ROUTE_COLUMNS = ("market", "order_region", "shipping_mode")

_DELIVERY_TOTALS: schemas.Columns = {
    **dict.fromkeys(_ROUTE_COLUMNS, "string"),
    "total_orders": "bigint",
    "rated_lines": "bigint",
    "late_sum": "decimal(30,0)",
    "timed_lines": "bigint",
    "delay_sum": "decimal(30,0)",
}

_DAILY_REVENUE: schemas.Columns = {
    "order_day": "date",
    "market": "string",
    "lines": "bigint",
    "total_orders": "bigint",
    "total_revenue": TOTAL_TYPE,
    "total_profit": TOTAL_TYPE,
}


def stream_delivery_performance(
    spark: SparkSession,
    location: Location,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``mart_live_delivery`` incrementally from the loads in ``stg_order_updates``.

    Each order line is counted once, using its latest load: an update retracts the previous values from their group.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare("live_delivery_totals", _DELIVERY_TOTALS)
    dtypes = dict(_with_rates(warehouse.read("live_delivery_totals")).dtypes)
    output_columns = (
        *_ROUTE_COLUMNS,
        "total_orders",
        "late_orders",
        "late_rate_pct",
        "avg_delay_days",
    )
    warehouse.declare(
        "mart_live_delivery", {name: dtypes[name] for name in output_columns}
    )

    lines = read_staging_stream(
        warehouse, "stg_order_updates", source, files_per_batch
    ).select(
        "order_item_id",
        "load_date",
        *_ROUTE_COLUMNS,
        "late_delivery_risk",
        delay_days().alias("delay_days"),
    )
    changes = build_changelog(lines, "order_item_id", "load_date").selectExpr(
        *_ROUTE_COLUMNS,
        "weight AS total_orders",
        "nvl2(late_delivery_risk, weight, 0) AS rated_lines",
        "weight * CAST(late_delivery_risk AS decimal(19,0)) AS late_sum",
        "nvl2(delay_days, weight, 0) AS timed_lines",
        "weight * delay_days AS delay_sum",
    )

    def write_batch(batch: DataFrame) -> list[Snapshot]:
        totals = add_to_totals(
            warehouse.read("live_delivery_totals"), batch, _ROUTE_COLUMNS
        ).filter("total_orders > 0")
        mart = warehouse.write("mart_live_delivery", _with_rates(totals))
        return [
            mart.only(output_columns),
            mart.only(_DELIVERY_TOTALS).named("live_delivery_totals"),
        ]

    run_available_now(warehouse, Stream("delivery_performance", changes, write_batch))
    return warehouse.read("mart_live_delivery")


def _with_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "late_orders": to_type("if(rated_lines > 0, late_sum, NULL)", "bigint"),
            "late_rate_pct": percent("late_sum", "rated_lines"),
            "avg_delay_days": ratio("delay_sum", "timed_lines"),
        }
    )


def stream_daily_revenue(
    spark: SparkSession,
    location: Location,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``mart_daily_revenue``: line count, distinct orders, revenue and profit per order date and market."""
    warehouse = Warehouse.open(spark, location)
    warehouse.declare("mart_daily_revenue", _DAILY_REVENUE)
    lines = read_staging_stream(
        warehouse, "stg_orders", source, files_per_batch
    ).filter("order_date_dateorders IS NOT NULL")
    # Unpivot each row into a line record and an order record, so that each is deduplicated and counted separately.
    unpivoted_df = lines.select(
        order_day().alias("order_day"),
        "market",
        F.expr(
            """stack(2, true, order_item_id, sales, order_profit_per_order, false, order_id, NULL, NULL)
               AS (is_line, id, revenue, profit)"""
        ),
    )
    changes = deduplicate_stream(
        unpivoted_df.filter("id IS NOT NULL"), ["is_line", "id", "order_day", "market"]
    ).select(
        "order_day",
        "market",
        F.expr("int(is_line) AS lines"),
        F.expr("int(NOT is_line) AS total_orders"),
        to_money("revenue").alias("total_revenue"),
        to_money("profit").alias("total_profit"),
    )

    def write_batch(batch: DataFrame) -> list[Snapshot]:
        daily_totals = add_to_totals(
            warehouse.read("mart_daily_revenue"), batch, ["order_day", "market"]
        )
        return [warehouse.write("mart_daily_revenue", daily_totals)]

    run_available_now(warehouse, Stream("daily_revenue", changes, write_batch))
    return warehouse.read("mart_daily_revenue")
