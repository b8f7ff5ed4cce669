"""Staging data quality checks: schema compatibility, completeness and consistency."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.errors import IntegrityError
from starwright.functions.dates import order_day
from starwright.functions.numbers import (
    has_excess_places,
    overflows,
    percent,
    format_plain_number,
)
from starwright.functions.text import (
    all_matching_labels,
    customer_name,
    first_matching_label,
)
from starwright.model import HISTORY_START
from starwright.operators.rows import distinct_lines, deduplicate_lines, union_all
from starwright.operators.summaries import summarize
from starwright.session import concurrently
from starwright.sources.warehouse import Location, Warehouse


def staging_null_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Count nulls and blank strings in each staging column, and recommend dropping all-null columns."""
    lines = Warehouse.open(spark, location).read("stg_orders")
    string_blank_exprs = {
        name: f"count_if(ltrim({name}) <=> '')"
        for name, dtype in lines.dtypes
        if dtype == "string"
    }
    non_string_blank_exprs = {
        name: "0L" for name in lines.columns if name not in string_blank_exprs
    }
    # Each group scans only its own columns. A single aggregation would generate code too large for the JVM to compile.
    counts = union_all(
        summarize(
            lines,
            (
                {
                    "column_name": f"'{name}'",
                    "total_rows": "count(*)",
                    "null_rows": f"count(*) - count({name})",
                    "blank_rows": blank_expr,
                }
                for name, blank_expr in blank_exprs.items()
            ),
        )
        for blank_exprs in (string_blank_exprs, non_string_blank_exprs)
    )
    verdict = first_matching_label(
        {"complete": "null_rows = 0", "drop": "null_rows = total_rows"},
        otherwise="nullable",
    )
    return counts.withColumns(
        {"null_pct": percent("null_rows", "total_rows"), "verdict": verdict}
    )


def check_text_lengths(spark: SparkSession, location: Location) -> DataFrame:
    """Count staged strings that exceed the length limit of their warehouse column."""
    derived_columns = {
        "customer_name": customer_name(),
        "customer_zipcode": format_plain_number("customer_zipcode"),
    }
    lines = (
        Warehouse.open(spark, location).read("stg_orders").withColumns(derived_columns)
    )
    limits = {**schemas.TEXT_LIMITS, "customer_zipcode": schemas.ZIPCODE_LIMIT}
    exceeds_limit = {
        name: f"length({name}) > {limit}" for name, limit in limits.items()
    }
    max_lengths = summarize(
        lines,
        (
            {
                "column_name": f"'{name}'",
                "max_allowed": str(limit),
                "max_length": f"max(length({name}))",
            }
            for name, limit in limits.items()
        ),
    )
    violations = (
        lines.filter(
            " OR ".join(
                f"octet_length({name}) > {limit}" for name, limit in limits.items()
            )
        )
        .selectExpr(
            *(
                f"if({condition}, {name}, NULL) AS {name}"
                for name, condition in exceeds_limit.items()
            )
        )
        .unpivot([], None, "column_name", "text")
        .dropna()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("rows_over"),
            F.count_distinct("text").alias("values_over"),
        )
    )
    counts = max_lengths.join(violations, "column_name", "left").fillna(
        0, ["rows_over", "values_over"]
    )
    return counts.selectExpr("*", "rows_over = 0 AS passed")


def check_numeric_ranges(spark: SparkSession, location: Location) -> DataFrame:
    """Count staged numeric values that would overflow or be rounded when cast to their warehouse type."""
    counts = summarize(
        Warehouse.open(spark, location).read("stg_orders"),
        (
            {
                "column_name": f"'{name}'",
                "target_type": f"'{target_type}'",
                "filled_rows": f"count({name})",
                "overflow_rows": f"count_if({overflows(name, target_type)})",
                "rounded_rows": f"count_if(NOT {overflows(name, target_type)} AND {has_excess_places(name, target_type)})",
            }
            for name, target_type in schemas.NUMBER_TARGETS.items()
        ),
    )
    return counts.selectExpr("*", "overflow_rows = 0 AS passed")


def audit_shipping_dates(spark: SparkSession, location: Location) -> DataFrame:
    """Count lines with missing dates or inconsistent dates, shipping days or late flags, per shipping mode."""
    order_date = "order_date_dateorders"
    ship_date = "shipping_date_dateorders"
    checks = {
        "undated": f"{order_date} IS NULL OR {ship_date} IS NULL",
        "shipped_before_order": f"{ship_date} < {order_date}",
        "days_mismatch": f"days_for_shipping_real != datediff(date({ship_date}), date({order_date}))",
        "flag_mismatch": "late_delivery_risk != int(days_for_shipping_real > days_for_shipment_scheduled)",
    }
    lines = Warehouse.open(spark, location).read("stg_orders")
    return (
        distinct_lines(
            lines,
            "shipping_mode",
            *(F.expr(condition).alias(name) for name, condition in checks.items()),
        )
        .groupBy("shipping_mode")
        .agg(
            F.count("*").alias("lines"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )


def quarantine_staged_lines(
    spark: SparkSession, location: Location, start: date = HISTORY_START
) -> DataFrame:
    """Deduplicate staged lines and split them into ``stg_accepted_orders`` and ``quarantined_lines``.

    A line is quarantined if it lacks a customer, product or order date, predates ``start``, or has a string or number
    that does not fit its column. Returns each quarantined line's ID, all its reject reasons and its staged row count.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("stg_orders")
    checked_lines = (
        deduplicate_lines(lines)
        .withColumn("customer_name", customer_name())
        .withColumn("reject_reason", _failure_reasons(start))
        .drop("customer_name")
    )
    (accepted, quarantined), distinct_id_count, null_id_count = concurrently(
        spark,
        lambda: warehouse.write_screened(
            "stg_accepted_orders", "quarantined_lines", checked_lines
        ),
        distinct_lines(lines).dropna().count,
        lines.filter("order_item_id IS NULL").distinct().count,
    )
    if accepted.rows + quarantined.rows != distinct_id_count + null_id_count:
        raise IntegrityError(
            f"of {distinct_id_count + null_id_count} lines, {accepted.rows} passed and {quarantined.rows} failed"
        )
    warehouse.publish(accepted.only(schemas.STG_ORDERS), quarantined)
    return warehouse.read(quarantined).selectExpr(
        "order_item_id", "reject_reason AS reasons", "copies"
    )


def _failure_reasons(start: date) -> Column:
    too_long = (
        f"length({name}) > {limit}" for name, limit in schemas.TEXT_LIMITS.items()
    )
    out_of_range = (
        overflows(name, target_type)
        for name, target_type in schemas.NUMBER_TARGETS.items()
    )
    return all_matching_labels(
        {
            "no_customer_id": F.isnull("customer_id"),
            "no_product_id": F.isnull("product_card_id"),
            "no_order_date": F.isnull("order_date_dateorders"),
            "before_start": order_day() < start,
            "text_too_long": F.expr(" OR ".join(too_long)),
            "number_out_of_range": F.expr(" OR ".join(out_of_range)),
        }
    )
