"""Rebuild dimensions that existing facts already reference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.errors import IntegrityError
from starwright.functions.dates import date_from_key
from starwright.model import CALENDAR, GEOGRAPHY, HISTORY_START, PRODUCT, Dimension
from starwright.operators import members, scd2
from starwright.operators.constraints import (
    dangling_keys,
    key_usage,
    require_foreign_keys,
)
from starwright.operators.joins import star_join
from starwright.operators.timeline import as_of_join, build_timeline
from starwright.plans.loading.dimensions import (
    get_max_issued_key,
    verify_dimension,
    build_full_calendar,
    write_dimension,
)
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse


def rebuild_dimensions_under_facts(
    spark: SparkSession, location: Location, start: date = HISTORY_START
) -> DataFrame:
    """Rebuild the product, geography and calendar dimensions from staging, and rekey the facts.

    Each fact keeps its geography member and product, using the product version valid on its order date or else the
    earliest one. Members referenced only by facts are carried over. Orphan keys are set to null and recorded in
    ``dangling_keys``, which also lists invalid dates. Returns each fact row with its new keys and dimension attributes.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_orders")
    old_dims = {
        dimension.surrogate_key: warehouse.read(dimension.table)
        for dimension in (PRODUCT, GEOGRAPHY)
    }
    usage = materialize(key_usage(facts, {**old_dims, "date_id": None}))
    products, geography, calendar, orphan_keys, fact_count = concurrently(
        spark,
        lambda: _rebuild_product_dimension(
            warehouse, _get_referenced_members(warehouse, PRODUCT, usage), start
        ),
        lambda: _rebuild_geography_dimension(
            warehouse, _get_referenced_members(warehouse, GEOGRAPHY, usage)
        ),
        lambda: write_dimension(warehouse, CALENDAR, build_full_calendar(warehouse)),
        lambda: warehouse.write(
            "dangling_keys", dangling_keys(usage, has_calendar=False)
        ),
        facts.count,
    )

    new_dims = {
        "product_sk": warehouse.read(products),
        "geography_id": warehouse.read(geography),
    }
    rekeyed = warehouse.write(
        "fact_orders", _rekey_facts(facts, old_dims, new_dims, start)
    )
    if rekeyed.rows != fact_count:
        raise IntegrityError(
            f"of {fact_count} fact rows, {rekeyed.rows} were moved to the new keys"
        )
    require_foreign_keys(warehouse.read(rekeyed), new_dims, required=())
    warehouse.publish(
        products.only(PRODUCT.columns),
        geography.only(schemas.DIM_GEOGRAPHY),
        calendar,
        rekeyed,
        orphan_keys,
    )

    flagged_dims = (
        new_dims[key].withColumnRenamed(
            "is_carried", f"{key.partition('_')[0]}_carried"
        )
        for key in new_dims
    )
    return star_join(warehouse.read(rekeyed), *flagged_dims, how="left").select(
        *("order_item_id", "date_id"),
        *(
            "product_sk",
            "product_id",
            "effective_from",
            "product_price",
            "product_carried",
        ),
        *("geography_id", "order_city", "market", "latitude", "geography_carried"),
    )


def _get_referenced_members(
    warehouse: Warehouse, dimension: Dimension, usage: DataFrame
) -> DataFrame:
    key = dimension.surrogate_key
    referenced_keys = usage.filter(F.col("key_column") == key).select(
        F.col("key_value").alias(key)
    )
    return warehouse.read(dimension.table).join(referenced_keys, key, "left_semi")


def _rebuild_product_dimension(
    warehouse: Warehouse, referenced_members: DataFrame, start: date
) -> Snapshot:
    """Rebuild the product history with previously unissued surrogate keys, so carried-over versions can keep theirs."""
    max_key = get_max_issued_key(warehouse, PRODUCT)
    versions = scd2.build_history_from_lines(
        warehouse.read("stg_orders"), PRODUCT, start, max_key
    )
    rebuilt = warehouse.write(
        PRODUCT.table, versions.withColumn("is_carried", F.lit(False))
    )
    missing_ids = referenced_members.select("product_id").subtract(
        warehouse.read(rebuilt).filter("is_current").select("product_id")
    )
    retained_versions = warehouse.read(PRODUCT.table).join(
        missing_ids, "product_id", "left_semi"
    )
    carried_over = warehouse.write(
        PRODUCT.table, retained_versions.withColumn("is_carried", F.lit(True))
    )
    return warehouse.as_new_history(
        verify_dimension(warehouse, PRODUCT, rebuilt.plus(carried_over), max_key)
    )


def _rebuild_geography_dimension(
    warehouse: Warehouse, referenced_members: DataFrame
) -> Snapshot:
    staged_members = members.build_initial_members(
        warehouse.read("stg_orders"), GEOGRAPHY
    )
    rebuilt = warehouse.write(
        GEOGRAPHY.table, staged_members.withColumn("is_carried", F.lit(False))
    )
    missing_members = members.build_new_members(
        referenced_members, warehouse.read(rebuilt), GEOGRAPHY, last_key=rebuilt.rows
    )
    carried_over = warehouse.write(
        GEOGRAPHY.table, missing_members.withColumn("is_carried", F.lit(True))
    )
    return verify_dimension(
        warehouse, GEOGRAPHY, rebuilt.plus(carried_over), last_key=0
    )


def _rekey_facts(
    facts: DataFrame,
    old_dims: dict[str, DataFrame],
    new_dims: dict[str, DataFrame],
    start: date,
) -> DataFrame:
    old_geography = old_dims["geography_id"].withColumnRenamed(
        "geography_id", "old_place"
    )
    geography_key_map = members.with_member_key(
        old_geography, new_dims["geography_id"], GEOGRAPHY, profile=old_geography
    )
    old_versions = old_dims["product_sk"].selectExpr(
        "product_sk AS old_version", "product_id"
    )
    dated_facts = facts.withColumnsRenamed(
        {"geography_id": "old_place", "product_sk": "old_version"}
    ).withColumn("day", F.greatest(date_from_key(), F.lit(start)))

    # Resolve the version once per distinct old key and day, then join only that mapping to the facts.
    key_dates = materialize(
        star_join(dated_facts.select("old_version", "day").distinct(), old_versions)
    )
    timeline = build_timeline(
        new_dims["product_sk"].filter("NOT is_carried"), ["product_id"], "product_sk"
    )
    product_key_map = as_of_join(
        key_dates, "day", {("product_id",): timeline}, profile=key_dates
    ).selectExpr(
        "struct(old_version, day) AS use",
        "coalesce(product_sk, old_version) AS product_sk",
    )
    facts_with_join_key = dated_facts.withColumn("use", F.struct("old_version", "day"))
    rekeyed = star_join(
        facts_with_join_key,
        materialize(product_key_map),
        materialize(geography_key_map),
        how="left",
    )
    return rekeyed.select(*schemas.FACT_ORDERS)
