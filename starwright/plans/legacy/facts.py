"""Legacy fact load that duplicates a line for every matching dimension row, and an audit of that join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.dates import date_key, order_day
from starwright.functions.numbers import TOTAL_TYPE, to_money
from starwright.model import CUSTOMER, PRODUCT
from starwright.operators.facts import measure_columns
from starwright.operators.joins import (
    lookup_join,
    repartition_if_small,
    with_source_partition,
)
from starwright.sources.warehouse import Location, Warehouse

CITY_COLUMNS = ["order_city", "order_country", "order_region"]


def build_fact_orders_as_written(spark: SparkSession, location: Location) -> DataFrame:
    """Replace ``fact_orders`` with one row per staged row and combination of matching dimension rows.

    Destinations are joined on city, country and region only, every version in effect on the order date matches,
    and nulls never match. Lines without a customer or product version are silently dropped.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("stg_orders")
    facts = (
        with_source_partition(repartition_if_small(lines, "order_item_id"))
        .withColumns({"order_day": order_day(), **measure_columns()})
        .withColumn("date_id", date_key("order_day"))
    )
    shipping = warehouse.read("dim_shipping").select(
        "shipping_id", *schemas.SHIPPING_COLUMNS
    )
    facts = lookup_join(
        facts, shipping, schemas.SHIPPING_COLUMNS, "left", profile=lines
    )
    for dimension in (CUSTOMER, PRODUCT):
        history = warehouse.read(dimension.table).withColumnRenamed(
            dimension.natural_key, dimension.staged_key
        )
        versions = history.select(
            dimension.staged_key,
            dimension.surrogate_key,
            "effective_from",
            "effective_to",
        )
        is_effective = "order_day >= effective_from AND (effective_to IS NULL OR order_day <= effective_to)"
        facts = lookup_join(
            facts, versions, dimension.staged_key, where=is_effective, profile=lines
        )
        facts = facts.drop("effective_from", "effective_to")
    # Geography has the largest fan-out, so join it last to avoid shuffling its output.
    cities = warehouse.read("dim_geography").select("geography_id", *CITY_COLUMNS)
    facts = lookup_join(facts, cities, CITY_COLUMNS, "left", profile=lines)
    return warehouse.replace("fact_orders", facts.select(*schemas.FACT_ORDERS))


def audit_geography_fanout(spark: SparkSession, location: Location) -> DataFrame:
    """List cities with multiple geography members, and the extra rows and sales caused by joining on city."""
    warehouse = Warehouse.open(spark, location)
    ambiguous_cities = (
        warehouse.read("dim_geography")
        .dropna(subset=CITY_COLUMNS)
        .groupBy(CITY_COLUMNS)
        .agg(
            F.count("*").alias("members"),
            F.count_distinct("order_state").alias("states"),
        )
        .filter("members > 1")
    )
    staged_totals = (
        warehouse.read("stg_orders")
        .select("order_item_id", *CITY_COLUMNS, "sales")
        .distinct()
        .groupBy(CITY_COLUMNS)
        .agg(F.count("*").alias("lines"), F.sum(to_money("sales")).alias("sales"))
    )
    return ambiguous_cities.join(staged_totals, CITY_COLUMNS, "left").selectExpr(
        *ambiguous_cities.columns,
        "coalesce(lines, 0) AS staged_lines",
        "coalesce(lines, 0) * (members - 1) AS extra_rows",
        f"CAST(coalesce(sales, 0) * (members - 1) AS {TOTAL_TYPE}) AS extra_sales",
    )
