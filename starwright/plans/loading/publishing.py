"""Publish the warehouse for analysts, as SQL tables or as one denormalized table of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.errors import IntegrityError
from starwright.functions.dates import date_from_key
from starwright.model import CALENDAR, CUSTOMER, DIMENSIONS, SHIPPING
from starwright.operators.joins import star_join
from starwright.operators.rows import union_all
from starwright.plans.loading.dimensions import (
    get_max_issued_key,
    build_full_calendar,
    write_dimension,
)
from starwright.plans.loading.marts import MARTS, write_marts
from starwright.session import concurrently
from starwright.sources.catalog import register_tables
from starwright.sources.warehouse import (
    Location,
    Warehouse,
    qualify_table_name,
    get_layer,
)

_EXPORT_REPORT_COLUMNS = (
    *(
        "order_item_id",
        "order_id",
        "order_day",
        "customer_id",
        "customer_segment",
        "customer_country",
    ),
    *(
        "product_id",
        "product_name",
        "category_name",
        "department_name",
        "product_price",
    ),
    *(
        "order_city",
        "order_country",
        "order_region",
        "market",
        "shipping_mode",
        "delivery_status",
        "delay_days",
    ),
    *("quantity", "sales", "profit", "late_delivery_risk", "order_status"),
)


def publish_warehouse_layers(spark: SparkSession, location: Location) -> DataFrame:
    """Register the warehouse tables in the ``staging``, ``warehouse`` and ``marts`` SQL schemas.

    The date dimension, shipping delays and the three marts are refreshed first. Returns the data
    dictionary: each column of the ten main tables, with the table's row count and the column's non-null count.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.create_layers()
    shipping = warehouse.snapshot(SHIPPING.table)
    if "delay_days" not in shipping.columns:
        shipping_with_delays = warehouse.read(shipping).withColumns(SHIPPING.derived())
        shipping = write_dimension(
            warehouse,
            SHIPPING,
            shipping_with_delays,
            get_max_issued_key(warehouse, SHIPPING),
        )
    calendar, marts = concurrently(
        spark,
        lambda: write_dimension(warehouse, CALENDAR, build_full_calendar(warehouse)),
        lambda: write_marts(warehouse, shipping),
    )
    warehouse.publish(shipping, calendar, *marts)
    register_tables(warehouse)
    tables = (
        "stg_orders",
        "fact_orders",
        *(dimension.table for dimension in DIMENSIONS),
        *MARTS,
    )
    return union_all(_build_data_dictionary(spark, table) for table in tables)


def export_order_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Overwrite ``mart_order_lines`` with every fact row joined to all its dimension attributes.

    Customer and product attributes are as of order time. Unmatched keys yield null attributes. The table is partitioned
    by order month, and its row count and totals are reconciled against the facts. Returns its main columns.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_orders")
    denormalized = star_join(
        facts.withColumn("order_day", date_from_key()),
        _prefix_columns(
            warehouse.read("dim_customer"),
            "customer",
            *CUSTOMER.tracked,
            *schemas.VALIDITY,
        ),
        _prefix_columns(warehouse.read("dim_product"), "product", *schemas.VALIDITY),
        warehouse.read("dim_geography"),
        warehouse.read("dim_shipping").withColumns(SHIPPING.derived()),
        how="left",
    )
    control_totals = ("count(*)", "sum(sales)", "sum(profit)")
    snapshot, expected = concurrently(
        spark,
        lambda: warehouse.write("mart_order_lines", denormalized),
        facts.selectExpr(*control_totals).first,
    )
    lines = warehouse.read(snapshot)
    if (actual := lines.selectExpr(*control_totals).first()) != expected:
        raise IntegrityError(f"the export has {actual}, but the facts have {expected}")
    warehouse.publish(snapshot)
    return lines.select(*_EXPORT_REPORT_COLUMNS)


def _prefix_columns(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})


def _build_data_dictionary(spark: SparkSession, table: str) -> DataFrame:
    df = spark.table(qualify_table_name(table))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(schemas.quote_identifier(name)).alias("filled_rows"),
        )
        for name in df.columns
    )
    counts = df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    return counts.selectExpr("row_count", "inline(columns)").selectExpr(
        f"'{get_layer(table)}' AS layer",
        f"'{table}' AS table_name",
        "column_name",
        "row_count",
        "filled_rows",
    )
