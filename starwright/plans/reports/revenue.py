"""Revenue reports by geography and month, and the share of suspected fraud."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import TOTAL_TYPE, percent, ratio, to_type, total
from starwright.functions.ranks import summary_window, rank_by
from starwright.model import IS_SUSPECTED
from starwright.operators.joins import star_join
from starwright.operators.marts import aggregate_by_member
from starwright.plans.loading.marts import read_mart
from starwright.sources.warehouse import Location, Warehouse

_GEOGRAPHY_LEVELS = ("market", "order_region", "order_country")


def report_monthly_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Report each market's change from the previous calendar month, and rank markets by revenue within each month."""
    month_window = Window.partitionBy("market").orderBy("month_number")
    is_consecutive = (
        F.lag("month_number").over(month_window) == F.col("month_number") - 1
    )
    monthly_df = (
        read_mart(Warehouse.open(spark, location), "mart_monthly_revenue")
        .withColumn("month_number", F.expr("year * 12 + month"))
        .withColumn(
            "before",
            F.when(
                is_consecutive,
                F.lag(F.struct("total_revenue", "total_profit")).over(month_window),
            ),
        )
    )
    return monthly_df.select(
        "year",
        "month",
        "market",
        "total_revenue",
        "total_profit",
        "avg_margin_pct",
        to_type("total_revenue - before.total_revenue", TOTAL_TYPE).alias(
            "revenue_change"
        ),
        to_type("total_profit - before.total_profit", TOTAL_TYPE).alias(
            "profit_change"
        ),
        percent(
            "total_revenue - before.total_revenue", "abs(before.total_revenue)"
        ).alias("revenue_change_pct"),
        rank_by("total_revenue", Window.partitionBy("year", "month")).alias(
            "revenue_rank"
        ),
    ).orderBy("year", "month", F.desc("total_revenue"))


def top_markets_by_revenue(
    spark: SparkSession, location: Location, top_n: int = 2
) -> DataFrame:
    """Return the ``top_n`` markets by revenue, including ties, with their share of total revenue."""
    warehouse = Warehouse.open(spark, location)
    sales_df = warehouse.read("fact_orders").filter("sales IS NOT NULL")
    return (
        aggregate_by_member(
            sales_df, warehouse.read("dim_geography").filter("market IS NOT NULL")
        )
        .groupBy("market")
        .agg(total("sales").alias("total_revenue"))
        .withColumns(
            {
                "revenue_rank": rank_by("total_revenue", summary_window()),
                "whole": F.sum("total_revenue").over(summary_window()),
                "highest": F.max("total_revenue").over(summary_window()),
            }
        )
        .filter(F.col("revenue_rank") <= top_n)
        .select(
            "market",
            "total_revenue",
            "revenue_rank",
            percent("total_revenue", "whole").alias("revenue_share_pct"),
            to_type("highest - total_revenue", TOTAL_TYPE).alias("behind_leader"),
        )
    )


def revenue_by_geography_level(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up revenue, profit and distinct orders by country, region and market, with a grand total.

    ``level`` distinguishes a subtotal from a group with a null grouping key.
    """
    warehouse = Warehouse.open(spark, location)
    geography_df = warehouse.read("dim_geography").select(
        "geography_id", *_GEOGRAPHY_LEVELS
    )
    return (
        star_join(warehouse.read("fact_orders"), geography_df)
        .rollup(*_GEOGRAPHY_LEVELS)
        .agg(
            F.expr(
                "array('country', 'region', 'market', 'total')[bit_count(grouping_id())] AS level"
            ),
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
        .select(
            "level",
            *_GEOGRAPHY_LEVELS,
            "fact_rows",
            "orders",
            "total_revenue",
            "total_profit",
        )
    )


def suspected_fraud_share(spark: SparkSession, location: Location) -> DataFrame:
    """Compare order lines flagged as suspected fraud with the rest, by share of rows and average profit."""
    totals_by_flag_df = (
        Warehouse.open(spark, location)
        .read("fact_orders")
        .groupBy(F.expr(IS_SUSPECTED).alias("is_suspected"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("profit").alias("profit"),
            F.count("profit").alias("profit_rows"),
        )
    )
    grand_totals = {
        f"all_{name}": F.sum(name).over(summary_window())
        for name in ("fact_rows", "profit", "profit_rows")
    }
    return totals_by_flag_df.withColumns(grand_totals).select(
        "is_suspected",
        "fact_rows",
        "orders",
        percent("fact_rows", "all_fact_rows").alias("share_pct"),
        ratio("profit", "profit_rows").alias("avg_profit_per_order"),
        ratio("all_profit", "all_profit_rows").alias("overall_avg_profit"),
    )
