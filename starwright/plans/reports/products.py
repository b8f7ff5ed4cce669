"""Profitability reports by category and product, including the impact of price changes and discounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import TOTAL_TYPE, percent, ratio, total, sum_or_zero
from starwright.functions.ranks import summary_window, rank_by
from starwright.functions.text import first_matching_label
from starwright.operators.joins import lookup_join, star_join
from starwright.operators.marts import with_date_columns, aggregate_by_member
from starwright.operators.rows import get_latest_per_key, with_previous_version
from starwright.operators.timeline import NOT_INVERTED
from starwright.plans.loading.marts import read_mart
from starwright.sources.warehouse import Location, Warehouse

_DISCOUNT_BANDS = {
    "unknown": "discount_rate IS NULL",
    "none": "discount_rate <= 0",
    "low": "discount_rate <= 0.05",
    "medium": "discount_rate <= 0.15",
    "high": "discount_rate > 0.15",
}


def report_category_profit(spark: SparkSession, location: Location) -> DataFrame:
    """Rank all category and department pairs by total profit, and report their margins."""
    mart_df = read_mart(Warehouse.open(spark, location), "mart_product_profitability")
    ranked_df = mart_df.withColumn(
        "profit_rank", rank_by("total_profit", summary_window())
    )
    return ranked_df.drop("total_orders", "total_revenue").orderBy(
        F.desc("total_profit")
    )


def top_categories(spark: SparkSession, location: Location) -> DataFrame:
    """Return the top category by total profit and by average profit, including ties."""
    warehouse = Warehouse.open(spark, location)
    products_df = warehouse.read("dim_product").filter(
        "is_current AND category_name IS NOT NULL"
    )
    return (
        aggregate_by_member(
            warehouse.read("fact_orders").filter("profit IS NOT NULL"), products_df
        )
        .groupBy("category_name")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            total("profit").alias("total_profit"),
            ratio("sum(profit)", "sum(fact_rows)").alias("avg_profit_per_order"),
        )
        .unpivot(["category_name", "fact_rows"], None, "measure", "amount")
        .withColumn("place", rank_by("amount", Window.partitionBy("measure")))
        .filter("place = 1")
        .select("measure", "category_name", "amount", "fact_rows")
    )


def profitability_at_order_time(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate profit by product category as of the order date, including expired product versions.

    Unlike the mart's margin, this one is weighted by sales. ``below_list_amount`` is the revenue forgone by
    selling below the product version's list price.
    """
    warehouse = Warehouse.open(spark, location)
    margin = percent(
        "sum(profit) FILTER (WHERE sales IS NOT NULL)",
        "sum(sales) FILTER (WHERE profit IS NOT NULL)",
    )
    below_list_sql = "CASE WHEN unit_price < product_price THEN quantity * (product_price - unit_price) END"
    return (
        star_join(
            warehouse.read("fact_orders"),
            warehouse.read("dim_product").drop("product_name"),
        )
        .groupBy("category_name", "department_name")
        .agg(
            F.count("*").alias("fact_rows"),
            F.expr("count_if(NOT is_current) AS closed_version_rows"),
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            margin.alias("weighted_margin_pct"),
            sum_or_zero(below_list_sql, "decimal(32,2)").alias("below_list_amount"),
        )
    )


def margin_by_discount_band(spark: SparkSession, location: Location) -> DataFrame:
    """Report the margin and the number of loss-making order lines by department and discount band."""
    warehouse = Warehouse.open(spark, location)
    facts_df = warehouse.read("fact_orders").filter(
        "sales IS NOT NULL AND profit IS NOT NULL"
    )
    return (
        star_join(
            facts_df,
            warehouse.read("dim_product").select("product_sk", "department_name"),
        )
        .groupBy("department_name", first_matching_label(_DISCOUNT_BANDS).alias("band"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.expr("count_if(profit < 0) AS loss_rows"),
            F.sum("sales").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            percent("sum(profit)", "sum(sales)").alias("margin_pct"),
        )
    )


def top_products_per_market(
    spark: SparkSession, location: Location, top_n: int = 10
) -> DataFrame:
    """Return the most profitable products per market and year, combining all versions under the latest name.

    Spark limits each task's products to the ``top_n`` before shuffling them for the window.
    """
    warehouse = Warehouse.open(spark, location)
    products_df = warehouse.read("dim_product").select(
        "product_sk", "product_id", "effective_from", "product_name"
    )
    profit_window = Window.partitionBy("year", "market").orderBy(
        F.desc("total_profit"), "product_id"
    )
    top_products_df = (
        star_join(
            with_date_columns(
                warehouse.read("fact_orders").filter("profit IS NOT NULL")
            ),
            products_df.select("product_sk", "product_id"),
            warehouse.read("dim_geography").select("geography_id", "market"),
        )
        .groupBy("year", "market", "product_id")
        .agg(F.sum("profit").alias("total_profit"), F.count("*").alias("fact_rows"))
        .withColumn("position", F.row_number().over(profit_window))
        .filter(F.col("position") <= top_n)
    )
    latest_products_df = get_latest_per_key(
        products_df, ["product_id"], ["effective_from", "product_sk"]
    )
    return top_products_df.join(latest_products_df, "product_id").select(
        "year",
        "market",
        "position",
        "product_id",
        "product_name",
        "total_profit",
        "fact_rows",
    )


def price_change_impact(
    spark: SparkSession, location: Location, days: int = 28
) -> DataFrame:
    """Compare units and profit in the ``days`` before each list price change with the ``days`` starting on it."""
    warehouse = Warehouse.open(spark, location)
    products_df = warehouse.read("dim_product")
    prices_df = products_df.filter(NOT_INVERTED).select(
        "product_sk", "product_id", "effective_from", "product_price"
    )
    price_changes_df = (
        with_previous_version(prices_df, "product_id", "product_sk", ["product_price"])
        .filter("product_price != previous.product_price")
        .selectExpr(
            "product_sk",
            "product_id",
            "effective_from AS changed_on",
            "previous.product_price AS old_price",
            "product_price AS new_price",
        )
    )
    sales_df = star_join(
        with_date_columns(warehouse.read("fact_orders")),
        products_df.select("product_sk", "product_id"),
    )
    dates_df = prices_df.selectExpr("product_id", "effective_from AS changed_on")
    return lookup_join(
        price_changes_df,
        _compute_sales_around_change(dates_df.distinct(), sales_df, days),
        ["product_id", "changed_on"],
        "left",
        profile=dates_df,
    ).selectExpr(
        *price_changes_df.columns,
        *(
            f"coalesce(units_{period}, 0) AS units_{period}"
            for period in ("before", "after")
        ),
        *(
            f"CAST(coalesce(profit_{period}, 0) AS {TOTAL_TYPE}) AS profit_{period}"
            for period in ("before", "after")
        ),
    )


def _compute_sales_around_change(
    dates_df: DataFrame, sales_df: DataFrame, days: int
) -> DataFrame:
    """Sum each product's units and profit before and after ``changed_on``.

    The range join is binned, so each date joins only the three nearest bins of daily totals.
    """
    daily_totals_df = (
        sales_df.groupBy("product_id", "order_day")
        .agg(F.sum("quantity").alias("units"), F.sum("profit").alias("profit"))
        .withColumn("block", F.expr(f"floor(unix_date(order_day) / {days})"))
    )
    change_bin_sql = f"floor(unix_date(changed_on) / {days})"
    period_conditions = {
        "before": "order_day < changed_on",
        "after": "order_day >= changed_on",
    }
    return (
        dates_df.selectExpr(
            "*",
            f"explode(sequence({change_bin_sql} - 1, {change_bin_sql} + 1)) AS block",
        )
        .join(daily_totals_df, ["product_id", "block"])
        .filter(f"datediff(order_day, changed_on) BETWEEN {-days} AND {days - 1}")
        .groupBy("product_id", "changed_on")
        .agg(
            *(
                F.expr(
                    f"sum({measure}) FILTER (WHERE {condition}) AS {measure}_{period}"
                )
                for measure in ("units", "profit")
                for period, condition in period_conditions.items()
            )
        )
    )
