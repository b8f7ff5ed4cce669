"""Customer history reports: current state, point-in-time attributes and segment migration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import ratio, total
from starwright.model import HISTORY_START, REPORTING_END
from starwright.operators.joins import star_join
from starwright.operators.marts import aggregate_by_member
from starwright.operators.rows import get_latest_per_key, with_previous_version
from starwright.operators.timeline import NOT_INVERTED, build_timeline
from starwright.sources.warehouse import Location, Warehouse


def current_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Return the customer versions flagged as current."""
    return Warehouse.open(spark, location).read("dim_customer").filter("is_current")


def segment_at_order_time(spark: SparkSession, location: Location) -> DataFrame:
    """Return the customer's segment and country at order time for each fact row.

    The surrogate key already identifies that version, so no date range join is needed.
    """
    warehouse = Warehouse.open(spark, location)
    versions = warehouse.read("dim_customer").selectExpr(
        "customer_sk",
        "customer_id",
        "segment AS segment_at_order_time",
        "country AS country_at_order_time",
    )
    return star_join(warehouse.read("fact_orders"), versions).select(
        "order_item_id", "order_id", *versions.columns[1:]
    )


def revenue_by_segment_then_and_now(
    spark: SparkSession, location: Location
) -> DataFrame:
    """Aggregate revenue by the customer's segment at order time and current segment."""
    warehouse = Warehouse.open(spark, location)
    history = warehouse.read("dim_customer")
    current_versions = history.filter("is_current").selectExpr(
        "customer_id", "effective_from", "customer_sk", "segment AS segment_now"
    )
    return (
        aggregate_by_member(warehouse.read("fact_orders"), history)
        .groupBy("customer_id", F.col("segment").alias("segment_then"))
        .agg(*(F.sum(name).alias(name) for name in ("fact_rows", "sales", "profit")))
        .join(
            get_latest_per_key(
                current_versions, ["customer_id"], ["effective_from", "customer_sk"]
            ),
            "customer_id",
            "left",
        )
        .groupBy("segment_then", "segment_now")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("*").alias("customers"),
            total("sales").alias("total_revenue"),
            total("profit").alias("total_profit"),
        )
    )


def segment_migration(spark: SparkSession, location: Location) -> DataFrame:
    """Count customer segment transitions per year, with the average days spent in the previous segment."""
    history = Warehouse.open(spark, location).read("dim_customer")
    versions = history.filter(NOT_INVERTED).select(
        "customer_sk", "customer_id", "effective_from", "segment"
    )
    # Collapse a customer's identical same-day transitions into one row. Only the first can have a nonzero days_before.
    transitions = (
        with_previous_version(versions, "customer_id", "customer_sk", ["segment"])
        .filter("NOT previous <=> struct(segment)")
        .groupBy("customer_id", "effective_from", "previous", "segment")
        .agg(F.count("*").alias("moves"), F.min("customer_sk").alias("customer_sk"))
    )
    version_window = Window.partitionBy("customer_id").orderBy(
        "effective_from", "customer_sk"
    )
    return (
        transitions.withColumn(
            "days_before",
            F.datediff("effective_from", F.lag("effective_from").over(version_window)),
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            F.year("effective_from").alias("year"),
            F.col("previous.segment").alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.sum("moves").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            ratio("sum(days_before)", "sum(moves)", "decimal(18,1)").alias(
                "avg_days_before"
            ),
        )
    )


def customers_by_month_end(
    spark: SparkSession,
    location: Location,
    first_day: date = HISTORY_START,
    last_day: date = REPORTING_END,
) -> DataFrame:
    """Count customers by segment and country at each month end between ``first_day`` and ``last_day``."""
    versions = (
        Warehouse.open(spark, location)
        .read("dim_customer")
        .withColumn("version", F.struct("customer_sk", "segment", "country"))
    )
    # Pre-aggregate intervals with the same month range so only their counts are exploded by month.
    month_range_counts = (
        build_timeline(versions, ["customer_id"], "version")
        .selectExpr(
            "version.segment",
            "version.country",
            f"trunc(greatest(valid_from, DATE'{first_day}'), 'month') AS first_month",
            f"add_months(trunc(least(valid_until, DATE'{last_day}' + 1), 'month'), -1) AS last_month",
        )
        .filter("first_month <= last_month")
        .groupBy("segment", "country", "first_month", "last_month")
        .count()
    )
    return (
        month_range_counts.selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last_month, first_month)))) AS months",
        )
        .groupBy(
            F.expr("last_day(add_months(first_month, months)) AS month_end"),
            "segment",
            "country",
        )
        .agg(F.sum("count").alias("customers"))
    )
