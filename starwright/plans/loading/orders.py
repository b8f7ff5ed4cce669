"""Build a second fact table at order grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import to_money
from starwright.model import IS_SUSPECTED
from starwright.operators.rows import distinct_lines
from starwright.sources.warehouse import Location, Warehouse

# Maps each total to its source column in staging.
_TOTALS = {
    "total_sales": "sales",
    "total_discount": "order_item_discount",
    "total_profit": "order_profit_per_order",
}


def build_fact_order_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Overwrite ``fact_order_totals`` with one row per staged order, for order-level metrics.

    If an order's lines have conflicting values, the customer and market come from the line with the lowest id.
    """
    warehouse = Warehouse.open(spark, location)
    lines = distinct_lines(
        warehouse.read("stg_orders").filter("order_id IS NOT NULL"),
        "order_id",
        "order_date_dateorders",
        "customer_id",
        "market",
        "product_card_id",
        *_TOTALS.values(),
        F.expr("late_delivery_risk <=> 1 AS is_late"),
        F.expr(f"{IS_SUSPECTED} AS is_suspected"),
    )
    first_line_sql = "min(struct(order_item_id, customer_id, market))"
    orders = lines.groupBy("order_id").agg(
        F.expr(f"{first_line_sql}.customer_id AS customer_id"),
        F.expr(f"{first_line_sql}.market AS market"),
        F.min("order_date_dateorders").alias("ordered_at"),
        F.count("*").alias("lines"),
        F.count_distinct("product_card_id").alias("products"),
        *(
            F.sum(to_money(source_column)).alias(name)
            for name, source_column in _TOTALS.items()
        ),
        F.max("is_late").alias("is_late"),
        F.max("is_suspected").alias("is_suspected"),
    )
    return warehouse.replace("fact_order_totals", orders)
