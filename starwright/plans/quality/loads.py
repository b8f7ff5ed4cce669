"""Change detection for incremental loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.dates import order_day
from starwright.functions.hashes import row_hash_sql
from starwright.sources.warehouse import Location, Warehouse


def summarize_load_changes(
    spark: SparkSession, location: Location, days_per_load: int = 14
) -> DataFrame:
    """Count new, unchanged, changed and late-arriving lines for each load in ``stg_order_updates``.

    Each line is compared with its most recent previously loaded state, falling back to ``stg_orders``. Row hashes
    are shuffled instead of full rows. A new line is late-arriving if an earlier load could have included it.
    """
    warehouse = Warehouse.open(spark, location)
    hash_aggs = (
        F.expr(f"max({row_hash_sql(schemas.STG_ORDERS)}) AS content"),
        F.expr(f"max({row_hash_sql(['order_status'])}) AS status"),
    )
    staged = warehouse.read("stg_orders").groupBy("order_item_id").agg(*hash_aggs)
    updates = (
        warehouse.read("stg_order_updates")
        .groupBy("order_item_id", "load_date")
        .agg(
            *hash_aggs,
            F.max(order_day()).alias("order_day"),
            F.count("*").alias("copies"),
        )
    )
    load_window = Window.partitionBy("order_item_id").orderBy("load_date")
    return (
        updates.join(
            staged.toDF("order_item_id", "staged_content", "staged_status"),
            "order_item_id",
            "left",
        )
        .withColumns(
            {
                "content_before": F.coalesce(
                    F.lag("content").over(load_window), "staged_content"
                ),
                "status_before": F.coalesce(
                    F.lag("status").over(load_window), "staged_status"
                ),
            }
        )
        .groupBy("load_date")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr("count_if(content_before IS NULL) AS new_lines"),
            F.expr("count_if(content = content_before) AS unchanged_lines"),
            F.expr("count_if(content != content_before) AS changed_lines"),
            F.expr("count_if(status != status_before) AS status_changes"),
            F.expr(
                f"count_if(content_before IS NULL AND order_day < load_date - {days_per_load}) AS late_new_lines"
            ),
        )
    )
