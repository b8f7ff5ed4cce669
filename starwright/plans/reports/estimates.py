"""Approximate aggregations that use fixed-size, mergeable sketches to avoid the shuffle cost of exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.hashes import row_hash_sql
from starwright.operators.joins import lookup_join, star_join
from starwright.operators.marts import with_date_columns
from starwright.operators.summaries import summarize
from starwright.sources.warehouse import Location, Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# This many counters per potential heavy hitter keeps the count error below 4% of the share threshold.
_COUNTERS_PER_TOP_KEY = 75
_MAX_COUNTERS = 1_000_000
_HEAVY_KEY_COLUMNS = ("customer_id", "product_card_id", "order_city")


def approx_distinct_orders(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate each market's distinct orders and customers per month, per year and over all time.

    HyperLogLog sketches are built at monthly grain, then merged for the yearly and all-time rollups.
    """
    warehouse = Warehouse.open(spark, location)
    facts = with_date_columns(warehouse.read("fact_orders"))
    facts_with_market = star_join(
        facts, warehouse.read("dim_geography").select("geography_id", "market")
    )
    customers = warehouse.read("dim_customer").select("customer_sk", "customer_id")
    monthly_sketches = (
        lookup_join(facts_with_market, customers, "customer_sk", "left", profile=facts)
        .groupBy("market", "year", "month")
        .agg(
            F.count("*").alias("fact_rows"),
            F.hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*",
            "explode(array(format_string('%d-%02d', year, month), string(year), 'all')) AS period",
        )
        .groupBy("market", "period")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("orders", "customers")
            ),
        )
    )


def approx_profit_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate line profit quantiles per category to expose tail losses that averages hide."""
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_orders").filter("profit IS NOT NULL")
    quantiles = F.percentile_approx(
        "profit", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        star_join(
            facts, warehouse.read("dim_product").select("product_sk", "category_name")
        )
        .groupBy("category_name")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("profit").alias("min_profit"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(_QUANTILES)
            ),
            F.max("profit").alias("max_profit"),
        )
    )


def approx_staging_cardinality(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate the cardinality of each staging column and of the resulting geography and shipping dimensions."""
    hashes = (
        Warehouse.open(spark, location)
        .read("stg_orders")
        .selectExpr(
            *(
                f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
                for name in schemas.STG_ORDERS
            ),
            f"{row_hash_sql(schemas.GEOGRAPHY_COLUMNS)} AS geography_key",
            f"{row_hash_sql(schemas.SHIPPING_COLUMNS)} AS shipping_key",
        )
    )
    return summarize(
        hashes,
        (
            {
                "column_name": f"'{name}'",
                "filled_rows": f"count({name})",
                "distinct_values": f"hll_sketch_estimate(hll_sketch_agg({name}, {_REGISTER_BITS}))",
            }
            for name in hashes.columns
        ),
    )


def approx_heavy_keys(
    spark: SparkSession, location: Location, share: float = 0.0075
) -> DataFrame:
    """Find heavy hitters: customers, products and cities estimated to account for at least ``share`` of staged rows.

    The sketch size is derived from ``share``. Raises ``ValueError`` if it would exceed Spark's counter limit.
    """
    if share < _COUNTERS_PER_TOP_KEY / _MAX_COUNTERS:
        raise ValueError(
            f"share must be at least {_COUNTERS_PER_TOP_KEY / _MAX_COUNTERS:f}"
        )
    # At most 1 / share values can reach the threshold. Reserve an extra slot for null, which the sketch also tracks.
    top_k = int(1 / share) + 2
    num_counters = round(_COUNTERS_PER_TOP_KEY / share)
    sketches = summarize(
        Warehouse.open(spark, location).read("stg_orders"),
        (
            {
                "key_column": f"'{name}'",
                "filled_rows": f"count({name})",
                "top": f"CAST(approx_top_k({name}, {top_k}, {num_counters}) AS array<struct<item:string,count:bigint>>)",
            }
            for name in _HEAVY_KEY_COLUMNS
        ),
    )
    return (
        sketches.selectExpr(
            "key_column", "filled_rows", "inline(top) AS (key_value, approx_rows)"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {share} * filled_rows")
        .select("key_column", "key_value", "filled_rows", "approx_rows")
    )
