"""Database-style constraint checks on Parquet tables: row counts, keys and NOT NULL columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.numbers import overflows
from starwright.model import KEYED_DIMENSIONS
from starwright.operators.constraints import dangling_keys, key_usage
from starwright.operators.members import distinct_order_dates
from starwright.operators.rows import union_all
from starwright.operators.summaries import summarize
from starwright.sources.warehouse import Location, Warehouse, qualify_table_name


@dataclass(frozen=True)
class _UniqueKey:
    table: str
    name: str
    columns: tuple[str, ...]
    among: str = "true"


_UNIQUE_KEYS = (
    _UniqueKey("stg_orders", "order_item_id", ("order_item_id",)),
    _UniqueKey("fact_orders", "order_item_id", ("order_item_id",)),
    _UniqueKey("dim_customer", "customer_sk", ("customer_sk",)),
    _UniqueKey("dim_customer", "current_id", ("customer_id",), among="is_current"),
    _UniqueKey("dim_product", "product_sk", ("product_sk",)),
    _UniqueKey("dim_product", "current_id", ("product_id",), among="is_current"),
    _UniqueKey("dim_geography", "geography_id", ("geography_id",)),
    _UniqueKey("dim_geography", "natural_key", schemas.GEOGRAPHY_COLUMNS),
    _UniqueKey("dim_shipping", "shipping_id", ("shipping_id",)),
    _UniqueKey("dim_shipping", "natural_key", schemas.SHIPPING_COLUMNS),
)

_REQUIRED_COLUMNS = {
    "stg_orders": (
        "order_item_id",
        "customer_id",
        "product_card_id",
        "order_date_dateorders",
    ),
    "dim_customer": ("customer_id", "effective_from", "is_current"),
    "dim_product": ("product_id", "effective_from", "is_current"),
    "fact_orders": schemas.FACT_KEYS,
}

_WHOLE_NUMBER_KEYS = {
    "stg_orders": ("order_item_id", "order_id", "customer_id", "product_card_id"),
    "dim_customer": ("customer_sk", "customer_id"),
    "dim_product": ("product_sk", "product_id"),
    "dim_geography": ("geography_id",),
    "dim_shipping": ("shipping_id",),
    "fact_orders": ("order_item_id", "order_id"),
}


def validate_warehouse(spark: SparkSession, location: Location) -> DataFrame:
    """Count rows in the staging, dimension and fact tables, and fact rows with a null customer or product key.

    If ``dim_date`` does not exist, report the row count it would have if built from staging.
    """
    warehouse = Warehouse.open(spark, location)
    tables = (
        "stg_orders",
        *(dimension.table for dimension in KEYED_DIMENSIONS),
        "fact_orders",
    )
    table_dfs = {table: warehouse.read(table) for table in tables}
    table_dfs["dim_date"] = (
        warehouse.read("dim_date")
        if warehouse.has("dim_date")
        else distinct_order_dates(table_dfs["stg_orders"])
    )
    row_counts = (
        df.selectExpr(
            f"'{qualify_table_name(table)}' AS check_name",
            "count(*) AS row_count",
            "boolean(NULL) AS passed",
        )
        for table, df in table_dfs.items()
    )
    orphan_rows = table_dfs["fact_orders"].filter(
        "customer_sk IS NULL OR product_sk IS NULL"
    )
    checks = union_all(row_counts).union(
        orphan_rows.selectExpr("'orphaned_rows'", "count(*)", "count(*) = 0")
    )
    return checks.orderBy("check_name")


def check_unique_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Count duplicates for each surrogate and natural key, and write the duplicate values to ``repeated_keys``."""
    warehouse = Warehouse.open(spark, location)
    check_names = F.lit([f"{key.table}.{key.name}" for key in _UNIQUE_KEYS])
    key_values = union_all(
        _encode_key_values(warehouse.read(key.table), key, position)
        for position, key in enumerate(_UNIQUE_KEYS)
    )
    duplicates = warehouse.replace(
        "repeated_keys",
        key_values.groupBy(key_values.columns)
        .count()
        .filter("count > 1")
        .select(
            F.get(check_names, "position").alias("check_name"),
            F.expr("coalesce(string(id), member) AS key_value"),
            F.col("count").alias("copies"),
        ),
    )
    counts = (
        key_values.groupBy("position")
        .count()
        .select(
            F.get(check_names, "position").alias("check_name"),
            F.col("count").alias("rows_checked"),
        )
        .unionByName(duplicates, allowMissingColumns=True)
        .unionByName(
            spark.tvf.explode(check_names).toDF("check_name"), allowMissingColumns=True
        )
    )
    return counts.groupBy("check_name").agg(
        F.expr("coalesce(sum(rows_checked), 0) AS rows_checked"),
        F.expr("count(copies) AS repeated_keys"),
        F.expr("coalesce(sum(copies - 1), 0) AS surplus_rows"),
        F.expr("count(copies) = 0 AS passed"),
    )


def _encode_key_values(df: DataFrame, key: _UniqueKey, position: int) -> DataFrame:
    """Encode key values as numbers, or as JSON for composite keys, so one aggregation can check all keys."""
    if len(key.columns) == 1:
        value_exprs = (f"{key.columns[0]} AS id", "string(NULL) AS member")
    else:
        # Add zero to normalize -0.0 to 0.0: they compare equal but serialize differently.
        fields = (
            f"{name} + 0 AS {name}" if schemas.STG_ORDERS[name] == "double" else name
            for name in key.columns
        )
        value_exprs = (
            "bigint(NULL) AS id",
            f"to_json(struct({', '.join(fields)})) AS member",
        )
    return df.filter(key.among).selectExpr(f"{position} AS position", *value_exprs)


def check_required_values(spark: SparkSession, location: Location) -> DataFrame:
    """Count nulls in the columns required by the SCD2 dimensions, loads and marts."""
    warehouse = Warehouse.open(spark, location)
    counts = union_all(
        summarize(
            warehouse.read(table),
            (
                {
                    "table_name": f"'{table}'",
                    "column_name": f"'{name}'",
                    "total_rows": "count(*)",
                    "null_rows": f"count(*) - count({name})",
                }
                for name in columns
            ),
        )
        for table, columns in _REQUIRED_COLUMNS.items()
    )
    return counts.selectExpr("*", "null_rows = 0 AS passed")


def check_foreign_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Count fact rows with matched, null and orphan foreign keys, and write the orphan keys to ``dangling_keys``.

    A ``date_id`` is an orphan if it is missing from ``dim_date`` or, when that table does not exist, is an invalid date.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_orders")
    dimensions_by_key = {
        dimension.surrogate_key: warehouse.read(dimension.table)
        for dimension in KEYED_DIMENSIONS
    }
    dim_date = warehouse.read("dim_date") if warehouse.has("dim_date") else None
    orphan_keys = dangling_keys(
        key_usage(facts, {**dimensions_by_key, "date_id": dim_date}),
        has_calendar=dim_date is not None,
    )
    orphan_counts = (
        warehouse.replace("dangling_keys", orphan_keys)
        .groupBy("key_column")
        .agg(
            F.sum("fact_rows").alias("dangling_rows"),
            F.count("*").alias("dangling_keys"),
        )
    )
    key_counts = summarize(
        facts,
        (
            {
                "key_column": f"'{key}'",
                "filled_rows": f"count({key})",
                "null_rows": f"count(*) - count({key})",
            }
            for key in schemas.FACT_KEYS
        ),
    )
    return (
        key_counts.join(orphan_counts, "key_column", "left")
        .fillna(0)
        .selectExpr(
            "key_column",
            "filled_rows - dangling_rows AS matched_rows",
            "null_rows",
            "dangling_rows",
            "dangling_keys",
            "dangling_rows = 0 AS passed",
        )
    )


def check_key_capacity(spark: SparkSession, location: Location) -> DataFrame:
    """Check that IDs and keys fit a downstream database's 32-bit columns, and report the remaining headroom."""
    warehouse = Warehouse.open(spark, location)
    key_columns = [
        (table, name) for table, names in _WHOLE_NUMBER_KEYS.items() for name in names
    ]
    key_values = union_all(
        warehouse.read(table)
        .selectExpr(f"posexplode(array({', '.join(names)})) AS (position, value)")
        .withColumn(
            "position", F.col("position") + key_columns.index((table, names[0]))
        )
        for table, names in _WHOLE_NUMBER_KEYS.items()
    )
    # In-range values collapse into one group per column, so only overflowing values are shuffled individually.
    value_stats = key_values.groupBy(
        "position", F.expr(f"if({overflows('value', 'int')}, value, NULL) AS outside")
    ).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.count("*").alias("copies"),
    )
    labels = spark.tvf.posexplode(F.lit([list(column) for column in key_columns])).toDF(
        "position", "label"
    )
    return (
        value_stats.unionByName(labels, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.expr("max(label)[0] AS table_name"),
            F.expr("max(label)[1] AS column_name"),
            F.expr("min(least) AS min_value"),
            F.expr("max(greatest) AS max_value"),
            F.expr("sum(nvl2(outside, copies, 0)) AS rows_outside"),
            F.expr("count(outside) AS values_outside"),
            F.expr(
                f"greatest({2**31 - 1} - greatest(max(greatest), 0), 0) AS headroom"
            ),
            F.expr("count(outside) = 0 AS passed"),
        )
        .drop("position")
    )
