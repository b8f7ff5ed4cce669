"""Legacy dimension loads in which every staged variant becomes a current version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.numbers import to_type
from starwright.model import (
    CUSTOMER,
    DEFAULT_LOAD_DATE,
    HISTORY_START,
    PRODUCT,
    VersionedDimension,
)
from starwright.operators import scd2
from starwright.operators.joins import lookup_join
from starwright.operators.keys import with_surrogate_keys
from starwright.plans.history.merges import write_merge
from starwright.plans.loading.dimensions import get_max_issued_key, replace_dimension
from starwright.sources.warehouse import Location, Warehouse


def build_dim_product_as_written(
    spark: SparkSession, location: Location, start: date = HISTORY_START
) -> DataFrame:
    """Replace ``dim_product`` with one current version per distinct staged variant, comparing unrounded prices."""
    warehouse = Warehouse.open(spark, location)
    variants = _product_variants(warehouse.read("stg_orders"))
    return replace_dimension(
        warehouse, PRODUCT, _variants_to_versions(variants, PRODUCT, start, last_key=0)
    )


def upsert_dim_customer_as_written(
    spark: SparkSession, location: Location, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Merge every staged variant of each customer into ``dim_customer``.

    A null segment, city, state or country never matches a stored version; null and empty zipcodes are treated as equal.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("stg_orders")
    variants = (
        lines.filter("customer_id IS NOT NULL")
        .withColumns(CUSTOMER.attributes())
        .select("customer_id", *CUSTOMER.attribute_names)
        .distinct()
    )
    match_exprs = ("segment", "city", "state", "country", "coalesce(zipcode, '')")
    return _merge_variants(warehouse, CUSTOMER, lines, variants, match_exprs, load_date)


def upsert_dim_product_as_written(
    spark: SparkSession, location: Location, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Merge every staged variant of each product into ``dim_product``.

    Prices are compared unrounded, so floating-point error creates a new version on every run. Nulls never match.
    """
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.read("stg_orders")
    return _merge_variants(
        warehouse, PRODUCT, lines, _product_variants(lines), PRODUCT.tracked, load_date
    )


def _product_variants(lines: DataFrame) -> DataFrame:
    products = lines.filter("product_card_id IS NOT NULL")
    return products.selectExpr(
        "product_card_id AS product_id", *PRODUCT.staged_columns
    ).distinct()


def _variants_to_versions(
    variants: DataFrame, dimension: VersionedDimension, start: date, last_key: int
) -> DataFrame:
    keyed_variants = with_surrogate_keys(
        variants, dimension.surrogate_key, variants.columns, last_key
    )
    column_types = schemas.FOLDER_TABLES[dimension.table]
    return (
        scd2.open_versions(keyed_variants, F.lit(start))
        .select(*(to_type(*column) for column in column_types.items()))
        .toDF(*column_types)
    )


def _merge_variants(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    lines: DataFrame,
    variants: DataFrame,
    match_exprs: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Expire current versions that differ from any variant, then insert variants with no current match on ``match_exprs``."""
    natural_key = dimension.natural_key
    last_key = get_max_issued_key(warehouse, dimension)
    # Cast stored values to the staged types, so prices are compared as doubles.
    cast_columns = {
        name: F.col(name).cast(variants.schema[name].dataType)
        for name in dimension.tracked
    }
    tracked = F.struct(*(column.alias(name) for name, column in cast_columns.items()))

    # A version equals every variant if it equals both the min and the max, which avoids a many-to-many join.
    variant_bounds = variants.groupBy(natural_key).agg(
        F.min(tracked).alias("lowest"), F.max(tracked).alias("highest")
    )
    should_expire = F.col("is_current") & (
        (tracked != F.col("lowest")) | (tracked != F.col("highest"))
    )
    joined = lookup_join(
        warehouse.read(dimension.table), variant_bounds, natural_key, "left"
    )
    stored = scd2.expire_closed_versions(
        joined.withColumn("closed_on", F.when(should_expire, F.lit(load_date))),
        dimension,
    )

    match_keys = {
        f"match_{index}": F.expr(expr) for index, expr in enumerate(match_exprs)
    }
    current_keys = (
        stored.filter("is_current")
        .withColumns(cast_columns)
        .withColumns(match_keys)
        .select(natural_key, *match_keys)
        .distinct()
    )
    unmatched = lookup_join(
        variants.withColumns(match_keys),
        current_keys,
        [natural_key, *match_keys],
        "left_anti",
    ).drop(*match_keys)

    merged = stored.union(
        _variants_to_versions(unmatched, dimension, load_date, last_key)
    )
    history, quarantined = write_merge(warehouse, dimension, lines, merged, last_key)
    warehouse.publish(
        history.holding(warehouse.snapshot(dimension.table).applied.plus([load_date])),
        quarantined,
    )
    return warehouse.read(dimension.table)
