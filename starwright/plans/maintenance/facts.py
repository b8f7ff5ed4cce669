"""Fact table maintenance: rekeying, deduplication and compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.dates import date_from_key
from starwright.model import CUSTOMER, PRODUCT, VersionedDimension
from starwright.operators.joins import (
    SOURCE_PARTITION_COLUMN,
    KeyProfile,
    lookup_join,
    with_source_partition,
)
from starwright.operators.timeline import as_of_join, build_timeline
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse


def rekey_facts(spark: SparkSession, location: Location) -> DataFrame:
    """Rekey each fact row to the customer and product versions that were valid on its order date.

    Run this after backdated SCD2 changes. A key is left unchanged if it is unknown or if no version covers
    the date. Only months with an incorrect key are rewritten. Returns the old and new keys of the changed rows.
    """
    warehouse = Warehouse.open(spark, location)
    existing_facts = warehouse.read("fact_orders")
    corrections = concurrently(
        spark,
        *(
            partial(_find_incorrect_keys, warehouse, existing_facts, dim)
            for dim in (CUSTOMER, PRODUCT)
        ),
    )
    incorrect_keys = [key_map.drop("valid_key") for key_map in corrections]
    affected, unaffected = warehouse.split_by_keys("fact_orders", *incorrect_keys)
    profile = KeyProfile(
        warehouse.read(affected), (keys.columns for keys in incorrect_keys)
    )
    facts = with_source_partition(profile.rows)
    for key_map in corrections:
        key = key_map.columns[0]
        facts = (
            lookup_join(facts, key_map, [key, "date_id"], "left", profile=profile)
            .withColumns({f"old_{key}": F.col(key), key: F.coalesce("valid_key", key)})
            .drop("valid_key")
        )
    rekeyed = warehouse.write("fact_orders", facts.drop(SOURCE_PARTITION_COLUMN))
    warehouse.publish(unaffected.plus(rekeyed.only(schemas.FACT_ORDERS)))
    return (
        warehouse.read(rekeyed)
        .filter("customer_sk != old_customer_sk OR product_sk != old_product_sk")
        .selectExpr(
            "order_item_id",
            "date_id",
            "old_customer_sk",
            "customer_sk AS new_customer_sk",
            "old_product_sk",
            "product_sk AS new_product_sk",
        )
    )


def _find_incorrect_keys(
    warehouse: Warehouse, facts: DataFrame, dimension: VersionedDimension
) -> DataFrame:
    """Map each incorrect (key, ``date_id``) pair to its ``valid_key``. Only those two fact columns are shuffled."""
    key = dimension.surrogate_key
    natural_key = dimension.natural_key
    history = warehouse.read(dimension.table)
    key_dates = (
        facts.select(key, "date_id")
        .distinct()
        .withColumn("order_day", date_from_key())
        .filter("order_day IS NOT NULL")
    )
    with_natural_key = materialize(
        key_dates.join(history.select(key, natural_key), key)
    )
    timeline = build_timeline(history, [natural_key], key).withColumnRenamed(
        key, "valid_key"
    )
    resolved = as_of_join(
        with_natural_key,
        "order_day",
        {(natural_key,): timeline},
        profile=with_natural_key,
    )
    return materialize(
        resolved.filter(f"valid_key != {key}").select(key, "date_id", "valid_key")
    )


def restore_fact_grain(spark: SparkSession, location: Location) -> DataFrame:
    """Deduplicate ``fact_orders`` to one row per order line, and return it with the original row counts as ``copies``.

    Each line keeps its first row, ordered by the remaining columns from left to right with nulls last. The other rows
    are written to ``surplus_fact_rows``, where exact duplicates are stored once with their count in ``copies``.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_orders")
    value_columns = facts.columns[1:]
    nulls_last = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in value_columns
    )
    first_rows = (
        facts.groupBy("order_item_id")
        .agg(
            F.expr(f"min(struct({nulls_last})) AS first"), F.count("*").alias("copies")
        )
        .selectExpr(
            "order_item_id", *(f"first.{name}" for name in value_columns), "copies"
        )
    )
    snapshot = warehouse.write("fact_orders", first_rows)
    deduplicated = warehouse.read(snapshot)

    duplicated_lines = deduplicated.filter("copies > 1").select(
        "order_item_id", F.struct(*value_columns).alias("kept_row")
    )
    surplus_rows = (
        lookup_join(facts, duplicated_lines, "order_item_id")
        .groupBy(
            *facts.columns,
            (F.struct(*value_columns) == F.col("kept_row")).alias("is_kept"),
        )
        .count()
        .selectExpr(*facts.columns, "count - int(is_kept) AS copies")
        .filter("copies > 0")
    )
    warehouse.publish(
        snapshot.only(facts.columns), warehouse.write("surplus_fact_rows", surplus_rows)
    )
    return deduplicated


def compact_fact_orders(spark: SparkSession, location: Location) -> DataFrame:
    """Compact each month of ``fact_orders``, sorted by date and customer, and return the table.

    This merges the directories that loads have appended to each month. Parquet stores min/max statistics per
    row group, so after sorting, a filter on ``date_id`` can also skip the other days within a month.
    """
    warehouse = Warehouse.open(spark, location)
    # The source partition is the last sort key, so even duplicates of a single line can be split across files.
    sort_columns = ("date_id", "customer_sk", "order_item_id", SOURCE_PARTITION_COLUMN)
    compacted = warehouse.write(
        "fact_orders",
        with_source_partition(warehouse.read("fact_orders")),
        order=sort_columns,
    )
    warehouse.publish(compacted.only(schemas.FACT_ORDERS))
    return warehouse.read("fact_orders")
