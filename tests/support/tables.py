"""Read and write small tables as lists of dicts. All rows that tests build are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from starwright import schemas

Row = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,4)": pa.decimal128(6, 4),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def write_file(path: Path, table: str, rows: Iterable[Row]) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in schemas.FOLDER_TABLES[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    """Write every table to a folder as plain Parquet. Tables not provided are written empty."""
    for table in schemas.FOLDER_TABLES:
        write_file(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def read_table(folder: str, table: str) -> list[Row]:
    """Read a table's rows from a folder of plain Parquet tables."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


PLACE = {
    "order_city": "Elmstead",
    "order_state": "Westmark",
    "order_country": "Norland",
    "order_region": "North",
    "market": "Coast",
    "latitude": 10.5,
    "longitude": 20.5,
}

SHIPMENT = {
    "shipping_mode": "Regular",
    "delivery_status": "Arrived late",
    "days_for_shipment_scheduled": 2,
    "days_for_shipping_real": 3,
}

_CURRENT_VALIDITY = {
    "effective_from": date(2015, 1, 1),
    "effective_to": None,
    "is_current": True,
}


def line(order_item_id: int | None, **changes: Any) -> Row:
    """Build a valid staging order line for the ``customer`` and ``product`` with id 1."""
    return {
        "order_item_id": order_item_id,
        "order_id": order_item_id,
        "order_date_dateorders": datetime(2018, 5, 6, 9, 5),
        "shipping_date_dateorders": datetime(2018, 5, 9, 9, 5),
        "customer_id": 1,
        "customer_fname": "Ada",
        "customer_lname": "Birch",
        "customer_segment": "Consumer",
        "customer_city": "Elmstead",
        "customer_state": "Westmark",
        "customer_country": "Norland",
        "customer_zipcode": 725.0,
        "product_card_id": 1,
        "product_name": "Lamp",
        "category_name": "Lights",
        "department_name": "Home",
        "product_price": 59.99,
        **PLACE,
        **SHIPMENT,
        "late_delivery_risk": 1,
        "order_item_quantity": 1,
        "order_item_product_price": 59.99,
        "order_item_discount": 0.0,
        "order_item_discount_rate": 0.0,
        "order_item_total": 59.99,
        "sales": 59.99,
        "benefit_per_order": 6.0,
        "order_profit_per_order": 6.0,
        "order_item_profit_ratio": 0.1,
        "order_status": "COMPLETE",
        "type": "DEBIT",
        **changes,
    }


def customer(customer_sk: int, **changes: Any) -> Row:
    """Build a current SCD2 version of customer 1 that matches ``line``."""
    address = {
        "city": "Elmstead",
        "state": "Westmark",
        "country": "Norland",
        "zipcode": "725",
    }
    identity = {
        "customer_sk": customer_sk,
        "customer_id": 1,
        "customer_name": "Ada Birch",
    }
    return {
        **identity,
        "segment": "Consumer",
        **address,
        **_CURRENT_VALIDITY,
        **changes,
    }


def product(product_sk: int, **changes: Any) -> Row:
    """Build a current SCD2 version of product 1 that matches ``line``."""
    names = {
        "product_name": "Lamp",
        "category_name": "Lights",
        "department_name": "Home",
    }
    return {
        "product_sk": product_sk,
        "product_id": 1,
        **names,
        "product_price": Decimal("59.99"),
        **_CURRENT_VALIDITY,
        **changes,
    }


def fact(order_item_id: int, **changes: Any) -> Row:
    """Build a fact row in which every foreign key except ``date_id`` defaults to 1."""
    foreign_keys = {**dict.fromkeys(schemas.FACT_KEYS, 1), "date_id": 20160301}
    measures = {"sales": Decimal(10), "profit": Decimal(1), "late_delivery_risk": 1}
    return {
        "order_item_id": order_item_id,
        "order_id": order_item_id,
        **foreign_keys,
        **measures,
        **changes,
    }
