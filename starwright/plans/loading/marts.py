"""Build and incrementally refresh the three marts.

Each mart has a companion table of partial aggregates per order month, and both record their input folders. This lets
a refresh re-aggregate only the months whose folders have changed, and lets reports detect a stale mart.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.model import GEOGRAPHY, PRODUCT, SHIPPING, Dimension
from starwright.operators import marts
from starwright.operators.facts import get_latest_lines, measure_columns
from starwright.operators.joins import lookup_join, star_join
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.snapshot import Snapshot, part_of
from starwright.sources.warehouse import Location, Warehouse

StarSnapshots = Mapping[str, Snapshot]


@dataclass(frozen=True)
class Mart:
    """A mart defined as a two-stage aggregation.

    ``sums`` computes partial aggregates from the facts and the ``summed_by`` dimensions.
    ``finish`` computes the final result from those aggregates and the ``finished_by`` dimensions.
    """

    sums: Callable[..., DataFrame]
    summed_by: tuple[Dimension, ...]
    finish: Callable[..., DataFrame]
    finished_by: tuple[Dimension, ...] = ()


MARTS = {
    "mart_delivery_performance": Mart(
        marts.delivery_sums, (GEOGRAPHY, SHIPPING), marts.delivery_performance
    ),
    "mart_product_profitability": Mart(
        marts.product_sums, (), marts.product_profitability, (PRODUCT,)
    ),
    "mart_monthly_revenue": Mart(
        marts.revenue_sums, (GEOGRAPHY,), marts.monthly_revenue
    ),
}

_RESTATED_MEASURES = ("sales", "profit", "profit_ratio", "late_delivery_risk")
_MONTH_AND_MARKET = ("year", "month", "market")


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the published mart if it is up to date; otherwise compute it from the star schema."""
    star = _get_input_snapshots(warehouse, name)
    return (
        warehouse.read(name)
        if _is_current(warehouse, name, star)
        else _compute_mart(warehouse, MARTS[name], star)
    )


def write_marts(warehouse: Warehouse, *pending: Snapshot) -> list[Snapshot]:
    """Refresh stale marts and return their snapshots, to be published together with the ``pending`` tables."""
    inputs_by_mart = {
        name: _get_input_snapshots(warehouse, name, *pending) for name in MARTS
    }
    stale_marts = [
        name
        for name, star in inputs_by_mart.items()
        if not _is_current(warehouse, name, star)
    ]
    written = concurrently(
        warehouse.spark,
        *(
            partial(_refresh_mart, warehouse, name, inputs_by_mart[name])
            for name in stale_marts
        ),
    )
    return [snapshot for snapshots in written for snapshot in snapshots]


def mart_delivery_performance(spark: SparkSession, location: Location) -> DataFrame:
    """Rebuild the delivery mart: late rate and mean delay by market, region and shipping mode."""
    return _replace_mart(Warehouse.open(spark, location), "mart_delivery_performance")


def mart_product_profitability(spark: SparkSession, location: Location) -> DataFrame:
    """Rebuild the profitability mart: profit, revenue and margin by category, for current product versions."""
    return _replace_mart(Warehouse.open(spark, location), "mart_product_profitability")


def mart_monthly_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Rebuild the revenue mart: distinct orders, revenue, profit and margin by month and market."""
    return _replace_mart(Warehouse.open(spark, location), "mart_monthly_revenue")


def mart_customer_retention(spark: SparkSession, location: Location) -> DataFrame:
    """Rebuild the retention mart: the number of customers per cohort who order in each subsequent month.

    A customer's cohort is the month of their first fact row and the segment of that row's customer version. A backdated
    line can move a customer to another cohort, so this mart is always rebuilt in full, and only by this job.
    """
    warehouse = Warehouse.open(spark, location)
    cohorts = marts.customer_retention(
        warehouse.read("fact_orders"), warehouse.read("dim_customer")
    )
    return warehouse.replace("mart_customer_retention", cohorts)


def refresh_marts(spark: SparkSession, location: Location) -> DataFrame:
    """Restate facts from ``stg_order_updates``, refresh the marts, and return monthly revenue before and after.

    Only sales, profit, profit ratio and the late flag are restated; no rows are inserted and no keys change.
    Only partitions with restated rows are rewritten and re-aggregated. Stale marts are first refreshed from the
    existing star schema, so the difference reflects only the restatement. They stay readable until the restated
    facts and the refreshed marts are published atomically.
    """
    warehouse = Warehouse.open(spark, location)
    baseline_marts, (rewritten, unaffected) = concurrently(
        spark, lambda: write_marts(warehouse), lambda: _restate(warehouse)
    )
    warehouse.publish(*baseline_marts)
    before = warehouse.read("mart_monthly_revenue").selectExpr(
        *_MONTH_AND_MARKET,
        "total_revenue AS revenue_before",
        "total_profit AS profit_before",
    )

    facts = unaffected.plus(rewritten.only(schemas.FACT_ORDERS))
    warehouse.publish(facts, *write_marts(warehouse, facts))
    after = warehouse.read("mart_monthly_revenue").select(
        *_MONTH_AND_MARKET, "total_revenue", "total_profit"
    )
    markets = warehouse.read("dim_geography").select("geography_id", "market")
    restated_counts = (
        star_join(
            marts.with_date_columns(warehouse.read(rewritten).filter("is_restated")),
            markets,
        )
        .groupBy(*_MONTH_AND_MARKET)
        .agg(F.count("*").alias("restated_rows"))
    )
    comparison = lookup_join(before, after, _MONTH_AND_MARKET, null_safe=True)
    return lookup_join(
        comparison,
        restated_counts,
        _MONTH_AND_MARKET,
        "left",
        null_safe=True,
        profile=before,
    ).fillna(0, "restated_rows")


def _get_input_snapshots(
    warehouse: Warehouse, name: str, *pending: Snapshot
) -> StarSnapshots:
    """Return a mart's input snapshots, with ``pending`` snapshots overriding published ones."""
    tables = (
        "fact_orders",
        *(
            dimension.table
            for dimension in (*MARTS[name].summed_by, *MARTS[name].finished_by)
        ),
    )
    overrides = {snapshot.table: snapshot for snapshot in pending}
    return {
        table: overrides.get(table) or warehouse.snapshot(table) for table in tables
    }


def _get_input_folders(star: StarSnapshots) -> dict[str, list[str]]:
    return {table: snapshot.folders for table, snapshot in star.items()}


def _is_current(warehouse: Warehouse, name: str, star: StarSnapshots) -> bool:
    return warehouse.has(name) and warehouse.snapshot(name).notes.get(
        "inputs"
    ) == _get_input_folders(star)


def _read_dimensions(
    warehouse: Warehouse, star: StarSnapshots, dimensions: tuple[Dimension, ...]
) -> list[DataFrame]:
    return [warehouse.read(star[dimension.table]) for dimension in dimensions]


def _compute_mart(warehouse: Warehouse, mart: Mart, star: StarSnapshots) -> DataFrame:
    sums = mart.sums(
        warehouse.read(star["fact_orders"]),
        *_read_dimensions(warehouse, star, mart.summed_by),
    )
    return mart.finish(sums, *_read_dimensions(warehouse, star, mart.finished_by))


def _replace_mart(warehouse: Warehouse, name: str) -> DataFrame:
    warehouse.publish(
        *_write_mart(
            warehouse, name, _get_input_snapshots(warehouse, name), months=None
        )
    )
    return warehouse.read(name)


def _refresh_mart(
    warehouse: Warehouse, name: str, star: StarSnapshots
) -> list[Snapshot]:
    return _write_mart(warehouse, name, star, _find_stale_months(warehouse, name, star))


def _write_mart(
    warehouse: Warehouse, name: str, star: StarSnapshots, months: set[int] | None
) -> list[Snapshot]:
    """Write a mart, re-aggregating ``months`` (all if None) and reusing the stored aggregates for the rest."""
    mart, facts = MARTS[name], star["fact_orders"]
    if None in facts.parts:
        return [
            warehouse.write(name, _compute_mart(warehouse, mart, star)).noting(
                inputs=_get_input_folders(star)
            )
        ]

    input_facts = warehouse.read(facts if months is None else facts.split(months)[0])
    dimensions = _read_dimensions(warehouse, star, mart.summed_by)
    sums = mart.sums(
        input_facts.withColumn("order_month", F.expr(schemas.ORDER_MONTH)),
        *dimensions,
        per=["order_month"],
    )
    if months is not None:
        sums = sums.union(
            warehouse.read(f"{name}_sums").filter(
                ~F.col("order_month").isin(sorted(months))
            )
        )
    sums_snapshot = warehouse.write(f"{name}_sums", sums)
    result = mart.finish(
        warehouse.read(sums_snapshot),
        *_read_dimensions(warehouse, star, mart.finished_by),
    )
    return [
        snapshot.noting(inputs=_get_input_folders(star))
        for snapshot in (sums_snapshot, warehouse.write(name, result))
    ]


def _find_stale_months(
    warehouse: Warehouse, name: str, star: StarSnapshots
) -> set[int] | None:
    """Return the months whose stored aggregates are stale, or None if a full refresh is needed."""
    if not warehouse.has(f"{name}_sums") or None in star["fact_orders"].parts:
        return None
    facts = star["fact_orders"]
    previous_inputs = warehouse.snapshot(f"{name}_sums").notes["inputs"]
    months = set(map(part_of, set(previous_inputs["fact_orders"]) ^ set(facts.folders)))
    for dimension in MARTS[name].summed_by:
        members = star[dimension.table]
        key = dimension.surrogate_key
        if not set(previous_inputs[dimension.table]) <= set(members.folders):
            return None
        # A new dimension member also invalidates months with previously orphaned facts that reference its key.
        if new_folders := sorted(
            set(members.folders) - set(previous_inputs[dimension.table])
        ):
            new_keys = warehouse.read(
                Snapshot(members.table, members.columns, new_folders)
            ).select(key)
            months |= warehouse.parts_of(
                facts.table,
                lookup_join(warehouse.read(facts.split(months)[1]), new_keys, key),
            )
    return months


def _restate(warehouse: Warehouse) -> tuple[Snapshot, Snapshot]:
    """Restate measures and return the rewritten partitions (with an ``is_restated`` flag) and the unaffected ones."""
    source_columns = (schemas.FACT_SOURCES[name] for name in _RESTATED_MEASURES)
    restatements = materialize(
        get_latest_lines(
            warehouse.read("stg_order_updates").select(
                "order_item_id", "load_date", *source_columns
            )
        )
        .withColumns(measure_columns(_RESTATED_MEASURES))
        .select("order_item_id", F.struct(*_RESTATED_MEASURES).alias("restated"))
    )
    affected, unaffected = warehouse.split_by_keys(
        "fact_orders", restatements.select("order_item_id")
    )
    restated = (
        lookup_join(warehouse.read(affected), restatements, "order_item_id", "left")
        .withColumns(
            {
                name: F.expr(f"if(restated IS NULL, {name}, restated.{name})")
                for name in _RESTATED_MEASURES
            }
        )
        .selectExpr(*affected.columns, "restated IS NOT NULL AS is_restated")
    )
    return warehouse.write("fact_orders", restated), unaffected
