"""Entity resolution for customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import normalize_text
from starwright.operators.graphs import connected_components
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse


def link_customer_accounts(spark: SparkSession, location: Location) -> DataFrame:
    """Group accounts transitively linked by email or postal address, using the lowest id as the master id.

    Matching ignores case and leading or trailing spaces. The mapping is written to ``dim_customer_master``.
    """
    warehouse = Warehouse.open(spark, location)
    accounts = materialize(
        warehouse.read("stg_orders")
        .filter("customer_id IS NOT NULL")
        .select("customer_id", "customer_email", "customer_street", "customer_zipcode")
        .distinct()
    )
    components = materialize(
        connected_components(materialize(_build_address_edges(accounts))).toDF(
            "customer_id", "component"
        )
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("master_id"), F.count("*").alias("group_size")
    )
    master_mapping = (
        accounts.select("customer_id")
        .distinct()
        .join(lookup_join(components, groups, "component"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "nvl(master_id, customer_id) AS master_id",
            "nvl(group_size, 1) AS group_size",
        )
    )
    return warehouse.replace("dim_customer_master", master_mapping)


def _build_address_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest id with the same email or postal address, avoiding all-pairs edges."""
    emails = accounts.select(
        "customer_id", normalize_text("customer_email"), F.expr("double(NULL)")
    )
    postal_addresses = accounts.dropna(subset=["customer_zipcode"]).select(
        "customer_id", normalize_text("customer_street"), "customer_zipcode"
    )
    addresses = (
        emails.union(postal_addresses)
        .toDF("customer_id", "address", "zipcode")
        .filter("address IS NOT NULL")
    )
    shared_addresses = (
        addresses.groupBy("address", "zipcode")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
    )
    matches = lookup_join(
        addresses,
        shared_addresses,
        ["address", "zipcode"],
        null_safe=True,
        where="customer_id != lowest",
    )
    return matches.selectExpr("lowest AS a", "customer_id AS b")
