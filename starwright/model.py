"""Declarative definitions of the star schema's dimensions, so that one set of operators handles them all."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.numbers import format_plain_number, to_type
from starwright.functions.text import customer_name

# Effective start date of the first version of each customer and product.
HISTORY_START = date(2015, 1, 1)

# Default end date for daily and monthly snapshots.
REPORTING_END = date(2018, 12, 31)

# Jobs never read the system clock, so reruns are deterministic; pass the actual load date instead.
DEFAULT_LOAD_DATE = date(2018, 7, 1)

# Null-safe SQL predicate for whether a staged order line or fact row is flagged as suspected fraud.
IS_SUSPECTED = "(order_status <=> 'SUSPECTED_FRAUD')"


@dataclass(frozen=True)
class Dimension:
    """A dimension table that the fact table references by ``surrogate_key``."""

    table: str
    surrogate_key: str


@dataclass(frozen=True)
class LookupDimension(Dimension):
    """An SCD Type 1 dimension: one member per distinct combination of staged ``member_columns``."""

    member_columns: tuple[str, ...]
    derived: Callable[[], dict[str, Column]] = dict


@dataclass(frozen=True)
class VersionedDimension(Dimension):
    """An SCD Type 2 dimension: a change in a ``tracked`` attribute closes the current version and opens a new one.

    ``attributes`` computes the dimension's attribute columns from ``staged_columns``.
    """

    natural_key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    staged_key: str
    staged_columns: tuple[str, ...]
    attributes: Callable[[], dict[str, Column]]

    @property
    def attribute_names(self) -> list[str]:
        key_and_validity_columns = {
            self.surrogate_key,
            self.natural_key,
            *schemas.VALIDITY,
        }
        return [name for name in self.columns if name not in key_and_validity_columns]


def _customer_attributes() -> dict[str, Column]:
    return {
        "customer_name": customer_name(),
        "segment": F.col("customer_segment"),
        "city": F.col("customer_city"),
        "state": F.col("customer_state"),
        "country": F.col("customer_country"),
        "zipcode": format_plain_number("customer_zipcode"),
    }


def _product_attributes() -> dict[str, Column]:
    return {
        "product_price": to_type("product_price", schemas.DIM_PRODUCT["product_price"])
    }


def _shipping_delay() -> dict[str, Column]:
    return {
        "delay_days": F.try_subtract(
            "days_for_shipping_real", "days_for_shipment_scheduled"
        )
    }


CALENDAR = Dimension("dim_date", "date_id")

GEOGRAPHY = LookupDimension("dim_geography", "geography_id", schemas.GEOGRAPHY_COLUMNS)

SHIPPING = LookupDimension(
    "dim_shipping", "shipping_id", schemas.SHIPPING_COLUMNS, _shipping_delay
)

CUSTOMER = VersionedDimension(
    table="dim_customer",
    surrogate_key="customer_sk",
    natural_key="customer_id",
    columns=tuple(schemas.DIM_CUSTOMER),
    tracked=("segment", "city", "state", "country", "zipcode"),
    staged_key="customer_id",
    staged_columns=(
        "customer_fname",
        "customer_lname",
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_zipcode",
    ),
    attributes=_customer_attributes,
)

PRODUCT = VersionedDimension(
    table="dim_product",
    surrogate_key="product_sk",
    natural_key="product_id",
    columns=tuple(schemas.DIM_PRODUCT),
    tracked=("product_name", "category_name", "department_name", "product_price"),
    staged_key="product_card_id",
    staged_columns=(
        "product_name",
        "category_name",
        "department_name",
        "product_price",
    ),
    attributes=_product_attributes,
)

# Dimensions that need a surrogate key lookup. The calendar key is derived from the date.
KEYED_DIMENSIONS = (CUSTOMER, PRODUCT, GEOGRAPHY, SHIPPING)

DIMENSIONS = (CALENDAR, *KEYED_DIMENSIONS)
