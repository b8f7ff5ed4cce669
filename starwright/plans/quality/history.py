"""SCD Type 2 checks: dimension integrity and version coverage of staged order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import order_day
from starwright.functions.text import first_matching_label
from starwright.model import CUSTOMER, PRODUCT
from starwright.operators.rows import union_all
from starwright.operators.timeline import NOT_INVERTED, as_of_join, compute_coverage
from starwright.sources.warehouse import Location, Warehouse

# An epoch day later than any valid date, used for open-ended versions.
_OPEN_END_SENTINEL = 2**40

_COVERAGE_CHECKS = {
    "no_order_date": "order_day IS NULL",
    "no_customer_id": "customer_id IS NULL",
    "unknown_customer": "customer_versions IS NULL",
    "no_customer_version": "customer_versions = 0",
    "no_product_id": "product_card_id IS NULL",
    "unknown_product": "product_versions IS NULL",
    "no_product_version": "product_versions = 0",
    "multiplied": "customer_versions > 1 OR product_versions > 1",
}


def check_fact_coverage(spark: SparkSession, location: Location) -> DataFrame:
    """Return staged lines that do not match exactly one customer version and one product version, with the reason."""
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("stg_orders")
    coverage_by_keys = {}
    for dimension, count_column in (
        (CUSTOMER, "customer_versions"),
        (PRODUCT, "product_versions"),
    ):
        join_keys = (dimension.staged_key,)
        history = warehouse.read(dimension.table).withColumnRenamed(
            dimension.natural_key, dimension.staged_key
        )
        coverage_by_keys[join_keys] = compute_coverage(
            history, join_keys
        ).withColumnRenamed("versions", count_column)
    return (
        as_of_join(
            lines.withColumn("order_day", order_day()),
            "order_day",
            coverage_by_keys,
            profile=lines,
        )
        .withColumn("reason", first_matching_label(_COVERAGE_CHECKS))
        .select("order_item_id", "customer_versions", "product_versions", "reason")
        .filter("reason IS NOT NULL")
        .fillna(0, ["customer_versions", "product_versions"])
        .distinct()
    )


def check_scd2_integrity(spark: SparkSession, location: Location) -> DataFrame:
    """Return customers and products without exactly one current version, or with invalid effective date ranges.

    Versions with the same start date are pre-aggregated, since all but one of them always count as overlaps.
    This limits each ID's window sort to one row per date.
    """
    warehouse = Warehouse.open(spark, location)
    versions = union_all(
        warehouse.read(dimension.table).selectExpr(
            f"'{dimension.table}' AS dimension",
            f"{dimension.natural_key} AS natural_id",
            "is_current",
            "is_current = (effective_to IS NOT NULL) AS is_misflagged",
            "unix_date(effective_from) AS first_day",
            f"CASE WHEN {NOT_INVERTED} THEN coalesce(unix_date(effective_to), {_OPEN_END_SENTINEL}) END AS last_day",
        )
        for dimension in (CUSTOMER, PRODUCT)
    )
    start_date_stats = versions.groupBy("dimension", "natural_id", "first_day").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_rows"),
        F.count_if("is_misflagged").alias("flag_mismatches"),
        F.count("last_day").alias("upright_rows"),
        F.max("last_day").alias("last_day"),
    )
    version_window = Window.partitionBy("dimension", "natural_id").orderBy("first_day")
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        start_date_stats.withColumn(
            "covered_until", F.max("last_day").over(preceding_window)
        )
        .groupBy("dimension", "natural_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("versions", "current_rows", "flag_mismatches")
            ),
            F.expr("sum(versions - upright_rows) AS inverted_rows"),
            F.expr(
                "sum(if(first_day <= covered_until, upright_rows, greatest(upright_rows - 1, 0))) AS overlap_rows"
            ),
            F.expr(
                "count_if(upright_rows > 0 AND first_day > covered_until + 1) AS gap_rows"
            ),
        )
        .filter(
            "current_rows != 1 OR flag_mismatches + inverted_rows + overlap_rows + gap_rows > 0"
        )
    )
