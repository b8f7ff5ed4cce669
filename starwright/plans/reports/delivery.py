"""Delivery reports: late rates, shipping delays and order backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import percent, ratio
from starwright.functions.ranks import summary_window, rank_by
from starwright.model import HISTORY_START, REPORTING_END
from starwright.operators.joins import star_join
from starwright.operators.marts import (
    with_date_columns,
    shipping_delays,
    aggregate_by_member,
)
from starwright.operators.rows import distinct_lines
from starwright.plans.loading.marts import read_mart
from starwright.sources.warehouse import Location, Warehouse


def report_late_rate(spark: SparkSession, location: Location) -> DataFrame:
    """Rank market, region and shipping mode combinations by late rate, highest first."""
    mart = read_mart(Warehouse.open(spark, location), "mart_delivery_performance")
    ranked = mart.withColumn("late_rank", rank_by("late_rate_pct", summary_window()))
    return ranked.drop("total_orders", "late_orders").orderBy(F.desc("late_rate_pct"))


def late_risk_share(spark: SparkSession, location: Location) -> DataFrame:
    """Return the percentage of lines at risk of late delivery, and of orders with at least one such line.

    Both percentages ignore lines with a null ``late_delivery_risk``.
    """
    per_order = (
        Warehouse.open(spark, location)
        .read("fact_orders")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(late_delivery_risk) AS rated"),
            F.expr("count_if(late_delivery_risk = 1) AS late"),
        )
    )
    counts = per_order.selectExpr(
        "coalesce(sum(lines), 0) AS fact_rows",
        "coalesce(sum(rated), 0) AS rated_rows",
        "coalesce(sum(late), 0) AS late_rows",
        "count(order_id) FILTER (WHERE rated > 0) AS rated_orders",
        "count(order_id) FILTER (WHERE late > 0) AS late_orders",
    )
    return counts.select(
        "fact_rows",
        "rated_rows",
        "late_rows",
        percent("late_rows", "rated_rows").alias("late_rate_pct"),
        "rated_orders",
        "late_orders",
        percent("late_orders", "rated_orders").alias("late_order_pct"),
    )


def delay_by_shipping_mode(spark: SparkSession, location: Location) -> DataFrame:
    """Return the average delay per shipping mode, flagging the most delayed mode and the one closest to schedule."""
    warehouse = Warehouse.open(spark, location)
    non_null_delay_count = "sum(if(delay_days IS NULL, 0, fact_rows))"
    mode_stats = (
        aggregate_by_member(
            warehouse.read("fact_orders"),
            shipping_delays(warehouse.read("dim_shipping")),
        )
        .groupBy("shipping_mode")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.expr(non_null_delay_count).alias("timed_rows"),
            ratio("sum(delay_days * fact_rows)", non_null_delay_count).alias(
                "avg_delay_days"
            ),
        )
    )
    delay = F.col("avg_delay_days")
    return mode_stats.withColumns(
        {
            "is_worst": delay.isNotNull()
            & (delay == F.max(delay).over(summary_window())),
            "is_most_reliable": delay.isNotNull()
            & (F.abs(delay) == F.min(F.abs(delay)).over(summary_window())),
        }
    )


def rolling_late_rate(spark: SparkSession, location: Location) -> DataFrame:
    """Return the trailing 28-day late rate for each order date, per region and shipping mode."""
    warehouse = Warehouse.open(spark, location)
    daily_counts = (
        star_join(
            with_date_columns(
                warehouse.read("fact_orders").filter("late_delivery_risk IN (0, 1)")
            ),
            warehouse.read("dim_geography").select("geography_id", "order_region"),
            warehouse.read("dim_shipping").select("shipping_id", "shipping_mode"),
        )
        .groupBy("order_region", "shipping_mode", "order_day")
        .agg(
            F.count("*").alias("day_rows"),
            F.sum("late_delivery_risk").alias("day_late"),
        )
    )
    day_window = Window.partitionBy("order_region", "shipping_mode").orderBy(
        F.unix_date("order_day")
    )
    rolling_window = day_window.rangeBetween(-27, 0)
    return (
        daily_counts.withColumn("rows_28d", F.sum("day_rows").over(rolling_window))
        .withColumn("late_28d", F.sum("day_late").over(rolling_window))
        .withColumn("late_rate_pct", percent("late_28d", "rows_28d"))
        .drop("day_late")
    )


def unshipped_lines_by_day(
    spark: SparkSession,
    location: Location,
    first_day: date = HISTORY_START,
    last_day: date = REPORTING_END,
) -> DataFrame:
    """Count open (ordered but unshipped) and overdue staged lines per day and market.

    Each line emits a +1 delta when it is ordered or becomes due, and -1 when it ships. Daily counts are running
    sums of these deltas, so the processing cost per line does not depend on how long it stays open.
    """
    lines = Warehouse.open(spark, location).read("stg_orders")
    day_offsets = _compute_day_offsets(
        lines, first_day, days=(last_day - first_day).days + 1
    )
    daily_deltas = (
        day_offsets.selectExpr(
            "market",
            "stack(3, ordered, 1, 0, due, 0, 1, shipped, -1, -1) AS (day, open, overdue)",
        )
        .groupBy("market", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
    day_window = Window.partitionBy("market").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "open_lines": F.sum("open").over(day_window),
            "overdue_lines": F.sum("overdue").over(day_window),
            "next_change": F.lead("day").over(day_window),
        }
    )
    return (
        running_totals.filter("open_lines > 0")
        .withColumn("day", F.expr("explode(sequence(day, next_change - 1))"))
        .selectExpr(
            f"date_add(DATE'{first_day}', day) AS snapshot_day",
            "market",
            "open_lines",
            "overdue_lines",
        )
    )


def _compute_day_offsets(lines: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return each line's ``ordered``, ``due`` and ``shipped`` offsets from ``first_day``, clamped to the report period."""
    order_offset = f"datediff(date(order_date_dateorders), DATE'{first_day}')"
    ship_offset = (
        f"least(datediff(date(shipping_date_dateorders), DATE'{first_day}'), {days})"
    )
    due_offset = (
        f"coalesce({order_offset} + double(days_for_shipment_scheduled), {days})"
    )
    day_offsets = lines.dropna(
        subset=["order_date_dateorders", "shipping_date_dateorders"]
    ).selectExpr(
        "order_item_id",
        "market",
        f"greatest({order_offset}, 0) AS ordered",
        f"int(least(greatest({due_offset}, {order_offset}, 0), {ship_offset})) AS due",
        f"{ship_offset} AS shipped",
    )
    return distinct_lines(
        day_offsets.filter("ordered < shipped"), "market", "ordered", "due", "shipped"
    )
