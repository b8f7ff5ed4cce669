"""Initial loads of the five dimensions from staging.

An initial load regenerates surrogate keys, so it is rejected if existing facts reference the old keys. In that case,
use ``rebuild_from_staging`` or ``rebuild_dimensions_under_facts``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import ConflictError
from starwright.model import (
    CALENDAR,
    CUSTOMER,
    GEOGRAPHY,
    HISTORY_START,
    PRODUCT,
    SHIPPING,
    Dimension,
    LookupDimension,
    VersionedDimension,
)
from starwright.operators import members, scd2
from starwright.operators.constraints import require_primary_key
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse


def get_staged_lines(warehouse: Warehouse, lines: DataFrame | None) -> DataFrame:
    """Return ``lines`` if provided, otherwise read ``stg_orders``."""
    return warehouse.read("stg_orders") if lines is None else lines


def get_max_issued_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the highest surrogate key ever issued for the dimension, so that keys are never reused."""
    recorded_key = warehouse.snapshot(dimension.table).notes.get("last_key")
    if recorded_key is not None:
        return recorded_key
    keys = warehouse.read(dimension.table).select(dimension.surrogate_key)
    max_key_row = keys.orderBy(F.desc(dimension.surrogate_key)).first()
    return max_key_row[0] if max_key_row else 0


def verify_dimension(
    warehouse: Warehouse, dimension: Dimension, snapshot: Snapshot, last_key: int
) -> Snapshot:
    """Validate a written dimension's primary key and record the highest issued key in the snapshot metadata."""
    max_key = require_primary_key(warehouse.read(snapshot), dimension.surrogate_key)
    return snapshot.noting(last_key=max(last_key, max_key))


def write_dimension(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame, last_key: int = 0
) -> Snapshot:
    """Write a dimension and validate its primary key, without publishing it."""
    return verify_dimension(
        warehouse, dimension, warehouse.write(dimension.table, df), last_key
    )


def extend_dimension(
    warehouse: Warehouse, dimension: LookupDimension, lines: DataFrame, last_key: int
) -> Snapshot:
    """Write only the new members found in ``lines``, and validate the dimension with them appended."""
    current_snapshot = warehouse.snapshot(dimension.table)
    new_members = members.build_new_members(
        lines, warehouse.read(current_snapshot), dimension, last_key
    )
    added = warehouse.write(
        dimension.table,
        new_members.withColumns(dimension.derived()).select(*current_snapshot.columns),
    )
    return verify_dimension(
        warehouse, dimension, current_snapshot.plus(added), last_key
    )


def extend_date_dimension(warehouse: Warehouse, new_facts: Snapshot) -> list[Snapshot]:
    """Return a snapshot appending missing ``new_facts`` dates to ``dim_date``, if the table exists and lacks any."""
    if not warehouse.has(CALENDAR.table):
        return []
    missing_date_ids = (
        warehouse.read(new_facts)
        .select("date_id")
        .distinct()
        .join(warehouse.read("dim_date"), "date_id", "anti")
    )
    dates = missing_date_ids.selectExpr(
        "make_date(date_id div 10000, date_id div 100 % 100, date_id % 100) AS full_date"
    )
    added = warehouse.write(CALENDAR.table, members.build_date_dimension(dates))
    return [added.appended()] if added.rows else []


def build_full_calendar(warehouse: Warehouse) -> DataFrame:
    """Build a date dimension row for every staged order date and every valid date in the stored facts."""
    dates = members.distinct_order_dates(warehouse.read("stg_orders")).union(
        members.distinct_fact_dates(warehouse.read("fact_orders"))
    )
    return members.build_date_dimension(dates.distinct())


def replace_dimension(
    warehouse: Warehouse, dimension: Dimension, df: DataFrame
) -> DataFrame:
    """Write, validate and publish a dimension with regenerated surrogate keys, and return the written table."""
    referencing_tables = (
        name
        for name, table in warehouse.tables.items()
        if dimension.surrogate_key in table.columns
    )
    if any(
        name.startswith("fact_") and _has_live_rows(warehouse, name)
        for name in referencing_tables
    ):
        raise ConflictError(
            f"new keys for {dimension.table} would change what the stored facts point to"
        )
    snapshot = write_dimension(warehouse, dimension, df)
    warehouse.publish(
        warehouse.as_new_history(snapshot)
        if isinstance(dimension, VersionedDimension)
        else snapshot
    )
    return warehouse.read(dimension.table)


def _has_live_rows(warehouse: Warehouse, table: str) -> bool:
    return (
        warehouse.is_live
        and warehouse.has(table)
        and not warehouse.read(table).isEmpty()
    )


def build_dim_date(spark: SparkSession, location: Location) -> DataFrame:
    """Replace ``dim_date`` with one row per distinct staged order date.

    Dates of any existing facts are also included, to preserve referential integrity.
    """
    warehouse = Warehouse.open(spark, location)
    if _has_live_rows(warehouse, "fact_orders"):
        dates = build_full_calendar(warehouse)
    else:
        dates = members.build_date_dimension(
            members.distinct_order_dates(warehouse.read("stg_orders"))
        )
    warehouse.publish(write_dimension(warehouse, CALENDAR, dates))
    return warehouse.read(CALENDAR.table)


def build_dim_geography(spark: SparkSession, location: Location) -> DataFrame:
    """Replace ``dim_geography`` with every distinct staged destination, with surrogate keys starting at 1."""
    warehouse = Warehouse.open(spark, location)
    return replace_dimension(
        warehouse,
        GEOGRAPHY,
        members.build_initial_members(warehouse.read("stg_orders"), GEOGRAPHY),
    )


def build_dim_shipping(spark: SparkSession, location: Location) -> DataFrame:
    """Replace ``dim_shipping`` with each staged combination of mode, status and duration, plus its derived delay."""
    warehouse = Warehouse.open(spark, location)
    return replace_dimension(
        warehouse,
        SHIPPING,
        members.build_initial_members(warehouse.read("stg_orders"), SHIPPING),
    )


def build_dim_customer(
    spark: SparkSession,
    location: Location,
    start: date = HISTORY_START,
    *,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Replace ``dim_customer`` with one current version per customer, built from the customer's latest line.

    In this initial load, a line with a null order timestamp is treated as the latest.
    If provided, ``lines`` is used instead of ``stg_orders``.
    """
    warehouse = Warehouse.open(spark, location)
    states = scd2.latest_states(
        get_staged_lines(warehouse, lines), CUSTOMER, undated_is_latest=True
    )
    return replace_dimension(
        warehouse, CUSTOMER, scd2.build_initial_versions(states, CUSTOMER, start)
    )


def build_dim_product(
    spark: SparkSession,
    location: Location,
    start: date = HISTORY_START,
    *,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Replace ``dim_product`` with one current version per product, built from the product's latest line.

    If provided, ``lines`` is used instead of ``stg_orders``.
    """
    warehouse = Warehouse.open(spark, location)
    states = scd2.latest_states(get_staged_lines(warehouse, lines), PRODUCT)
    return replace_dimension(
        warehouse, PRODUCT, scd2.build_initial_versions(states, PRODUCT, start)
    )
