"""Data marts built from the star schema. Fact rows with orphaned dimension keys are excluded.

Most are built in two steps: compute partial aggregates, optionally grouped by the additional columns
in ``per``, then combine any number of those into the mart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import date_from_key, delay_days, month_name
from starwright.functions.numbers import mean_percent, percent, ratio, total
from starwright.operators.joins import star_join

_ROUTE = ("market", "order_region", "shipping_mode")
_MEMBER_MEASURES = ("sales", "profit", "profit_ratio")


def with_date_columns(facts: DataFrame) -> DataFrame:
    """Add ``order_day``, ``year`` and ``month``, dropping fact rows whose ``date_id`` is not a valid date.

    The key encodes the date, which avoids a join with the date dimension.
    """
    return facts.withColumns(
        {
            "order_day": date_from_key(),
            "year": F.expr("int(date_id div 10000)"),
            "month": F.expr("int(date_id div 100 % 100)"),
        }
    ).filter("order_day IS NOT NULL")


def shipping_delays(shipping: DataFrame) -> DataFrame:
    """Return the key, mode and ``delay_days`` of each shipping dimension member."""
    return shipping.select(
        "shipping_id", "shipping_mode", delay_days().alias("delay_days")
    )


def delivery_sums(
    facts: DataFrame, geography: DataFrame, shipping: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count lines, and sum and count late flags and delays, by market, region and shipping mode."""
    joined = star_join(
        facts,
        geography.select("geography_id", "market", "order_region"),
        shipping_delays(shipping),
    )
    return _sums_and_counts(
        joined, [*per, *_ROUTE], ("late_delivery_risk", "delay_days")
    )


def delivery_performance(sums: DataFrame) -> DataFrame:
    """Compute line count, late line count, late rate and average delay by market, region and shipping mode."""
    return sums.groupBy(*_ROUTE).agg(
        F.sum("fact_rows").alias("total_orders"),
        F.sum("late_delivery_risk").alias("late_orders"),
        percent("sum(late_delivery_risk)", "sum(late_delivery_risk_rows)").alias(
            "late_rate_pct"
        ),
        ratio("sum(delay_days)", "sum(delay_days_rows)").alias("avg_delay_days"),
    )


def aggregate_by_member(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute ``fact_rows`` and the sum and count of sales, profit and profit ratio for each member with facts.

    The dimension's first column must be its key. Facts are aggregated before the join, so a hot key
    is reduced to one row per task and the join does not shuffle the facts again.
    """
    key = dimension.columns[0]
    return _sums_and_counts(facts, [key], _MEMBER_MEASURES).join(dimension, key)


def product_sums(facts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate measures by product version. The totals remain valid after a version expires."""
    return _sums_and_counts(facts, [*per, "product_sk"], _MEMBER_MEASURES)


def product_profitability(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line count, profit, revenue and unweighted margin by category and department for current versions."""
    return (
        sums.join(products.filter("is_current"), "product_sk")
        .groupBy("category_name", "department_name")
        .agg(
            F.sum("fact_rows").alias("total_orders"),
            total("profit").alias("total_profit"),
            ratio("sum(profit)", "sum(profit_rows)").alias("avg_profit_per_order"),
            total("sales").alias("total_revenue"),
            percent("sum(profit_ratio)", "sum(profit_ratio_rows)").alias(
                "avg_margin_pct"
            ),
        )
    )


def revenue_sums(
    facts: DataFrame, geography: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute distinct orders, revenue, profit and unweighted margin by month and market.

    ``per`` must not split a month across groups.
    """
    return (
        star_join(with_date_columns(facts), geography.select("geography_id", "market"))
        .groupBy(*per, "year", "month", "market")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            mean_percent("profit_ratio").alias("avg_margin_pct"),
        )
    )


def monthly_revenue(sums: DataFrame) -> DataFrame:
    """Build the monthly revenue mart by adding month names to the output of ``revenue_sums``."""
    measures = ("total_orders", "total_revenue", "total_profit", "avg_margin_pct")
    return sums.select(
        "year", "month", month_name().alias("month_name"), "market", *measures
    )


def customer_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, revenue and profit by cohort and months since the first order.

    Facts are pre-aggregated by customer and month, so each customer's window holds at most one row per month.
    """
    customer_months = (
        star_join(
            with_date_columns(facts),
            customers.select("customer_sk", "customer_id", "segment"),
        )
        .groupBy("customer_id", F.trunc("order_day", "month").alias("active_month"))
        .agg(
            F.expr(
                "min(struct(order_day, order_item_id, customer_sk, segment)) AS first_row"
            ),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
        .withColumn(
            "first_row", F.min("first_row").over(Window.partitionBy("customer_id"))
        )
        .withColumns(
            {
                "cohort_month": F.trunc("first_row.order_day", "month"),
                "segment": F.col("first_row.segment"),
            }
        )
    )
    cohort_keys = ("cohort_month", "segment")
    return (
        customer_months.groupBy(
            *cohort_keys,
            F.months_between("active_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active"),
            total("sales").alias("total_revenue"),
            total("profit").alias("total_profit"),
        )
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy(*cohort_keys))
        )
        .select(
            *cohort_keys,
            "months_since",
            "cohort_size",
            F.col("active").alias("active_customers"),
            percent("active", "cohort_size").alias("retention_pct"),
            "total_revenue",
            "total_profit",
        )
    )


def _sums_and_counts(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.expr("count(*) AS fact_rows"),
        *(F.expr(f"sum({name}) AS {name}") for name in measures),
        *(F.expr(f"count({name}) AS {name}_rows") for name in measures),
    )
