"""SCD Type 2 merges of staged order lines into the customer and product dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import (
    CUSTOMER,
    DEFAULT_LOAD_DATE,
    HISTORY_START,
    PRODUCT,
    VersionedDimension,
)
from starwright.operators import scd2
from starwright.operators.joins import lookup_join
from starwright.plans.loading.dimensions import (
    get_max_issued_key,
    replace_dimension,
    get_staged_lines,
    write_dimension,
)
from starwright.session import concurrently
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse


def write_merge(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    lines: DataFrame,
    merged: DataFrame,
    last_key: int,
) -> list[Snapshot]:
    """Write the merged history, and quarantine and count the lines with a missing natural key."""
    return concurrently(
        warehouse.spark,
        lambda: write_dimension(warehouse, dimension, merged, last_key),
        lambda: warehouse.write(
            f"lines_without_{dimension.natural_key}",
            scd2.keyless_lines(lines, dimension),
        ),
    )


def merge_load(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    lines: DataFrame,
    load_date: date,
) -> DataFrame:
    """Merge one batch of lines into a dimension's history, then publish and return the result.

    Another batch with the same load date is merged into the history as it was before that date.
    This replaces that day's versions, since expiring them would leave intervals that end before they start.
    Any other load is rejected unless it is later than everything already in the history.
    """
    current_snapshot = warehouse.snapshot(dimension.table)
    last_key = get_max_issued_key(warehouse, dimension)
    runs = scd2.build_single_load_runs(lines, dimension, load_date)
    if current_snapshot.notes.get("redoable_load") == str(load_date):
        base_snapshot = current_snapshot.base
        merged = scd2.reapply_merge(
            warehouse.read(base_snapshot),
            warehouse.read(current_snapshot),
            runs,
            dimension,
            last_key,
        )
    else:
        current_snapshot.require_open_for(load_date)
        base_snapshot = current_snapshot
        merged = scd2.merge(warehouse.read(current_snapshot), runs, dimension, last_key)

    history, quarantined = write_merge(warehouse, dimension, lines, merged, last_key)
    rerunnable_snapshot = history.based_on(base_snapshot).noting(
        redoable_load=str(load_date)
    )
    warehouse.publish(
        rerunnable_snapshot.holding(current_snapshot.applied.plus([load_date])),
        quarantined,
    )
    return warehouse.read(history)


def upsert_dim_customer(
    spark: SparkSession,
    location: Location,
    load_date: date = DEFAULT_LOAD_DATE,
    *,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Merge each customer's latest staged state into ``dim_customer``.

    A change to segment, city, state, country or zipcode expires the current version the day before
    ``load_date`` and inserts a new one. A name-only change does not, and customers not in the batch stay current.
    If provided, ``lines`` is used instead of ``stg_orders``.
    """
    warehouse = Warehouse.open(spark, location)
    return merge_load(
        warehouse, CUSTOMER, get_staged_lines(warehouse, lines), load_date
    )


def upsert_dim_product(
    spark: SparkSession,
    location: Location,
    load_date: date = DEFAULT_LOAD_DATE,
    *,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Merge each product's latest staged state into ``dim_product``.

    Name, category, department and price are tracked. Prices are compared in cents, so floating-point error
    does not create new versions. If provided, ``lines`` is used instead of ``stg_orders``.
    """
    warehouse = Warehouse.open(spark, location)
    return merge_load(warehouse, PRODUCT, get_staged_lines(warehouse, lines), load_date)


def rerun_same_day_load(
    spark: SparkSession, location: Location, load_date: date = date(2018, 7, 15)
) -> DataFrame:
    """Merge ``stg_orders`` into ``dim_product``, then the same day's corrections from ``stg_order_updates``."""
    warehouse = Warehouse.open(spark, location)
    merge_load(warehouse, PRODUCT, warehouse.read("stg_orders"), load_date)
    corrections = warehouse.read("stg_order_updates").filter(
        f"load_date = DATE'{load_date}'"
    )
    return merge_load(warehouse, PRODUCT, corrections, load_date)


def replay_customer_loads(spark: SparkSession, location: Location) -> DataFrame:
    """Replay the loads in ``stg_order_updates`` into ``dim_customer``, keeping every intermediate version.

    Loads that were already applied are skipped. An unapplied load that arrives out of order is rejected.
    """
    warehouse = Warehouse.open(spark, location)
    current_snapshot = warehouse.snapshot("dim_customer")
    last_key = get_max_issued_key(warehouse, CUSTOMER)
    updates = warehouse.read("stg_order_updates")
    if pending_dates := [
        day
        for day in scd2.collect_load_dates(updates)
        if str(day) not in current_snapshot.applied.days
    ]:
        current_snapshot.require_open_for(pending_dates[0])
        lines = updates.filter(f"load_date >= DATE'{pending_dates[0]}'")
        merged = scd2.merge(
            warehouse.read(current_snapshot),
            scd2.build_multi_load_runs(lines, CUSTOMER),
            CUSTOMER,
            last_key,
        )
        history, quarantined = write_merge(warehouse, CUSTOMER, lines, merged, last_key)
        warehouse.publish(
            history.holding(current_snapshot.applied.plus(pending_dates)), quarantined
        )
    return warehouse.read("dim_customer")


def overwrite_customer_names(spark: SparkSession, location: Location) -> DataFrame:
    """Update current ``dim_customer`` versions with the name on each customer's latest staged line, if present.

    Names are not tracked, so merges ignore name-only changes. This job corrects them in place (SCD Type 1) and
    leaves expired versions unchanged. Returns the updated versions with their old and new names.
    """
    warehouse = Warehouse.open(spark, location)
    states = scd2.latest_states(warehouse.read("stg_orders"), CUSTOMER)
    latest_names = states.selectExpr("customer_id", "customer_name AS new_name")
    is_outdated = "is_current AND NOT new_name <=> customer_name"
    renamed = lookup_join(
        warehouse.read("dim_customer"),
        latest_names,
        "customer_id",
        "left",
        where=is_outdated,
    ).withColumns(
        {
            "old_name": F.col("customer_name"),
            "customer_name": F.coalesce("new_name", "customer_name"),
        }
    )
    history = write_dimension(
        warehouse, CUSTOMER, renamed, get_max_issued_key(warehouse, CUSTOMER)
    )
    warehouse.publish(history.only(CUSTOMER.columns))
    changed = warehouse.read(history).filter("new_name IS NOT NULL")
    return changed.select("customer_sk", "customer_id", "old_name", "new_name")


def backfill_product_history(
    spark: SparkSession, location: Location, start: date = HISTORY_START
) -> DataFrame:
    """Replace ``dim_product`` with a history reconstructed from the staged lines.

    A product's daily state comes from its latest line that day, and each state change starts a new
    version. The first version is backdated to ``start``, so the intervals have no gaps or overlaps.
    Fails if facts reference the old history; use ``rebuild_dimensions_under_facts`` to remap their keys.
    """
    warehouse = Warehouse.open(spark, location)
    return replace_dimension(
        warehouse,
        PRODUCT,
        scd2.build_history_from_lines(warehouse.read("stg_orders"), PRODUCT, start),
    )
