"""Table schemas and column limits, declared in one place to avoid schema inference."""

from collections.abc import Mapping

Columns = Mapping[str, str]

STG_ORDERS: Columns = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "order_date_dateorders": "timestamp_ntz",
    "shipping_date_dateorders": "timestamp_ntz",
    "customer_id": "bigint",
    "customer_fname": "string",
    "customer_lname": "string",
    "customer_email": "string",
    "customer_street": "string",
    "customer_segment": "string",
    "customer_city": "string",
    "customer_state": "string",
    "customer_country": "string",
    "customer_zipcode": "double",
    "product_card_id": "bigint",
    "product_name": "string",
    "category_name": "string",
    "department_name": "string",
    "product_price": "double",
    "order_city": "string",
    "order_state": "string",
    "order_country": "string",
    "order_region": "string",
    "market": "string",
    "latitude": "double",
    "longitude": "double",
    "order_zipcode": "double",
    "shipping_mode": "string",
    "delivery_status": "string",
    "days_for_shipment_scheduled": "bigint",
    "days_for_shipping_real": "bigint",
    "late_delivery_risk": "bigint",
    "order_item_quantity": "bigint",
    "order_item_product_price": "double",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_item_total": "double",
    "sales": "double",
    "benefit_per_order": "double",
    "order_profit_per_order": "double",
    "order_item_profit_ratio": "double",
    "order_status": "string",
    "type": "string",
}

# String columns present in only some extracts. Staging always includes them, but no other job requires them.
OPTIONAL_STAGED_COLUMNS = ("gift_wrap_yn",)

STG_ORDER_UPDATES: Columns = {**STG_ORDERS, "load_date": "date"}

REJECTED_LINES: Columns = {**STG_ORDER_UPDATES, "reason": "string"}

EXTRACT_FILES: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "header": "binary",
}

EXTRACT_RECORDS: Columns = {
    "record_id": "bigint",
    "file_id": "bigint",
    "record": "binary",
}

VALIDITY: Columns = {
    "effective_from": "date",
    "effective_to": "date",
    "is_current": "boolean",
}

DIM_CUSTOMER: Columns = {
    "customer_sk": "bigint",
    "customer_id": "bigint",
    "customer_name": "string",
    "segment": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "zipcode": "string",
    **VALIDITY,
}

DIM_PRODUCT: Columns = {
    "product_sk": "bigint",
    "product_id": "bigint",
    "product_name": "string",
    "category_name": "string",
    "department_name": "string",
    "product_price": "decimal(10,2)",
    **VALIDITY,
}

PLACE_NAME_COLUMNS = (
    "order_city",
    "order_state",
    "order_country",
    "order_region",
    "market",
)
GEOGRAPHY_COLUMNS = (*PLACE_NAME_COLUMNS, "latitude", "longitude")
SHIPPING_COLUMNS = (
    "shipping_mode",
    "delivery_status",
    "days_for_shipment_scheduled",
    "days_for_shipping_real",
)

DIM_GEOGRAPHY: Columns = {
    "geography_id": "bigint",
    **{name: STG_ORDERS[name] for name in GEOGRAPHY_COLUMNS},
}

DIM_SHIPPING: Columns = {
    "shipping_id": "bigint",
    **{name: STG_ORDERS[name] for name in SHIPPING_COLUMNS},
}

FACT_ORDERS: Columns = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "customer_sk": "bigint",
    "product_sk": "bigint",
    "date_id": "int",
    "geography_id": "bigint",
    "shipping_id": "bigint",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "discount_amount": "decimal(10,2)",
    "discount_rate": "decimal(6,4)",
    "line_total": "decimal(12,2)",
    "sales": "decimal(12,2)",
    "benefit": "decimal(12,2)",
    "profit": "decimal(12,2)",
    "profit_ratio": "decimal(6,4)",
    "late_delivery_risk": "int",
    "order_status": "string",
    "payment_type": "string",
}

FACT_KEYS = ("customer_sk", "product_sk", "date_id", "geography_id", "shipping_id")

# Maps each non-key fact column to its source column in staging.
FACT_SOURCES: Mapping[str, str] = {
    "quantity": "order_item_quantity",
    "unit_price": "order_item_product_price",
    "discount_amount": "order_item_discount",
    "discount_rate": "order_item_discount_rate",
    "line_total": "order_item_total",
    "sales": "sales",
    "benefit": "benefit_per_order",
    "profit": "order_profit_per_order",
    "profit_ratio": "order_item_profit_ratio",
    "late_delivery_risk": "late_delivery_risk",
    "order_status": "order_status",
    "payment_type": "type",
}

GEOGRAPHY_RENAMES: Columns = {
    "rename_id": "bigint",
    "field_name": "string",
    "old_name": "string",
    "new_name": "string",
    "issued_on": "date",
}

# Target warehouse type of each numeric staging column.
NUMBER_TARGETS: Columns = {
    "product_price": DIM_PRODUCT["product_price"],
    **{
        source: FACT_ORDERS[name]
        for name, source in FACT_SOURCES.items()
        if FACT_ORDERS[name] != "string"
    },
}

# Maximum lengths, in characters, that the warehouse allows for staged strings.
TEXT_LIMITS: Mapping[str, int] = {
    "customer_name": 200,
    "customer_segment": 100,
    "customer_city": 100,
    "customer_state": 100,
    "customer_country": 100,
    "product_name": 200,
    "category_name": 100,
    "department_name": 100,
    "order_status": 50,
    "type": 50,
}

# Maximum length of a zipcode after the staged number is converted to a string.
ZIPCODE_LIMIT = 20

# Tables that a plain folder may contain, each stored as <name>.parquet.
FOLDER_TABLES: Mapping[str, Columns] = {
    "extract_files": EXTRACT_FILES,
    "extract_records": EXTRACT_RECORDS,
    "stg_orders": STG_ORDERS,
    "stg_order_updates": STG_ORDER_UPDATES,
    "geography_renames": GEOGRAPHY_RENAMES,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_geography": DIM_GEOGRAPHY,
    "dim_shipping": DIM_SHIPPING,
    "fact_orders": FACT_ORDERS,
    "rejected_lines": REJECTED_LINES,
}

# SQL expression for a fact row's month as YYYYMM, or 0 if its ``date_id`` is null or has no valid month.
ORDER_MONTH = "if(date_id BETWEEN 10000101 AND 99991231 AND date_id div 100 % 100 BETWEEN 1 AND 12, date_id div 100, 0)"

_NUM_HASH_PARTITIONS = 32


def hash_partition_sql(key: str) -> str:
    """Return a SQL expression that assigns a row to a partition by hashing ``key``."""
    return f"pmod(xxhash64({key}), {_NUM_HASH_PARTITIONS})"


# These tables are always partitioned, so that an update rewrites only the affected partitions.
PARTITION_EXPRESSIONS: Mapping[str, str] = {
    "fact_orders": ORDER_MONTH,
    "mart_order_lines": ORDER_MONTH,
    "flagged_lines": hash_partition_sql("order_id"),
    "mart_fraud_watchlist": hash_partition_sql("order_id"),
    "product_load_lines": hash_partition_sql("product_card_id"),
}


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for ``DataFrameReader.schema``."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )
