"""Fact table checks: row-level measure consistency and reconciliation with the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_from_key
from starwright.functions.numbers import TOTAL_TYPE, total
from starwright.functions.text import first_matching_label
from starwright.operators.joins import star_join
from starwright.operators.summaries import summarize
from starwright.sources.warehouse import Location, Warehouse

# Rule name -> (fact column, SQL expression for its expected value).
_ARITHMETIC_CHECKS = {
    "line_total_gross": ("line_total", "quantity * unit_price"),
    "line_total_net": ("line_total", "sales - discount_amount"),
    "sales": ("sales", "quantity * unit_price"),
    "discount": ("discount_amount", "sales * discount_rate"),
    "profit": ("profit", "sales * profit_ratio"),
    "benefit": ("benefit", "profit"),
}
_TOLERANCE = "0.01"

# Reasons each mart excludes a fact row, in order of precedence.
_EXCLUSIONS = {
    "delivery_performance": {
        "no_geography": "has_geography IS NULL",
        "no_shipping": "has_shipping IS NULL",
    },
    "product_profitability": {
        "no_product": "is_current IS NULL",
        "closed_product": "NOT is_current",
    },
    "monthly_revenue": {
        "no_date": "NOT has_date",
        "no_geography": "has_geography IS NULL",
    },
}


def check_measure_arithmetic(spark: SparkSession, location: Location) -> DataFrame:
    """Count fact rows where a measure differs by more than a cent from the value derived from other measures."""
    differences = {
        rule: f"abs({column} - ({expected}))"
        for rule, (column, expected) in _ARITHMETIC_CHECKS.items()
    }
    return summarize(
        Warehouse.open(spark, location).read("fact_orders"),
        (
            {
                "rule": f"'{rule}'",
                "rows_checked": f"count({difference})",
                "violations": f"count_if({difference} > {_TOLERANCE})",
                "max_difference": f"CAST(max({difference}) AS {TOTAL_TYPE})",
            }
            for rule, difference in differences.items()
        ),
    )


def reconcile_marts_to_fact(spark: SparkSession, location: Location) -> DataFrame:
    """Total the fact rows, sales and profit that each mart includes or excludes, by exclusion reason."""
    warehouse = Warehouse.open(spark, location)
    fact_totals = (
        star_join(
            warehouse.read("fact_orders"),
            warehouse.read("dim_shipping").selectExpr(
                "shipping_id", "true AS has_shipping"
            ),
            warehouse.read("dim_geography").selectExpr(
                "geography_id", "true AS has_geography"
            ),
            warehouse.read("dim_product").select("product_sk", "is_current"),
            how="left",
        )
        .groupBy(
            "has_shipping",
            "has_geography",
            "is_current",
            date_from_key().isNotNull().alias("has_date"),
        )
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
    )
    return (
        fact_totals.withColumns(
            {
                mart: first_matching_label(rules, otherwise="included")
                for mart, rules in _EXCLUSIONS.items()
            }
        )
        .unpivot(["fact_rows", "sales", "profit"], list(_EXCLUSIONS), "mart", "outcome")
        .groupBy("mart", "outcome")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            total("sales").alias("sales"),
            total("profit").alias("profit"),
        )
    )
