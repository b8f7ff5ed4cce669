"""Dry runs that report what merging the staged lines would change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import all_matching_labels, first_matching_label
from starwright.model import CUSTOMER, PRODUCT, VersionedDimension
from starwright.operators.rows import get_latest_per_key
from starwright.operators.scd2 import latest_states
from starwright.sources.warehouse import Location, Warehouse

_CHANGE_CONDITIONS = {
    "absent": "staged IS NULL",
    "new": "stored IS NULL",
    "changed": "differences IS NOT NULL",
}


def customer_change_set(spark: SparkSession, location: Location) -> DataFrame:
    """Preview the customer merge, classifying each customer as new, changed, renamed only, unchanged or absent."""
    change_conditions = {
        **_CHANGE_CONDITIONS,
        "name_only": "NOT staged.customer_name <=> stored.customer_name",
    }
    return _build_change_set(
        Warehouse.open(spark, location), CUSTOMER, change_conditions
    )


def product_change_set(spark: SparkSession, location: Location) -> DataFrame:
    """Preview the product merge, classifying each product as new, changed, unchanged or absent."""
    return _build_change_set(
        Warehouse.open(spark, location), PRODUCT, _CHANGE_CONDITIONS
    )


def _build_change_set(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    change_conditions: Mapping[str, str],
) -> DataFrame:
    """Compare each natural key's latest staged state with its latest current version and list the changed columns."""
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    attributes = F.struct(dimension.attribute_names)
    staged = latest_states(warehouse.read("stg_orders"), dimension).select(
        natural_key, attributes.alias("staged")
    )
    current_versions = warehouse.read(dimension.table).filter("is_current")
    stored = get_latest_per_key(
        current_versions.select(
            natural_key, "effective_from", surrogate_key, attributes.alias("stored")
        ),
        keys=[natural_key],
        order=["effective_from", surrogate_key],
    )
    differences = all_matching_labels(
        {
            name: F.expr(f"NOT staged.{name} <=> stored.{name}")
            for name in dimension.tracked
        }
    )
    return (
        staged.join(stored, natural_key, "full")
        .withColumn("differences", differences)
        .withColumn(
            "change_type",
            first_matching_label(change_conditions, otherwise="unchanged"),
        )
        .withColumn(
            "changed_columns", F.expr("if(change_type = 'changed', differences, NULL)")
        )
        .select(natural_key, surrogate_key, "change_type", "changed_columns")
    )
