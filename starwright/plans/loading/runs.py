"""Run full warehouse builds in resumable stages.

A build writes to a draft of the warehouse and checkpoints each completed stage there. Its tables
are published atomically at the end, so readers never see new dimensions with the old fact table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import ConflictError
from starwright.functions.numbers import TOTAL_TYPE
from starwright.model import (
    CUSTOMER,
    DEFAULT_LOAD_DATE,
    DIMENSIONS,
    PRODUCT,
    VersionedDimension,
)
from starwright.operators import scd2
from starwright.operators.rows import union_all
from starwright.plans.history.merges import upsert_dim_customer, upsert_dim_product
from starwright.plans.loading import dimensions, marts
from starwright.plans.loading.facts import build_fact_orders
from starwright.plans.loading.incremental import reset_applied_loads
from starwright.plans.loading.staging import load_staging
from starwright.session import concurrently
from starwright.sources import scratch
from starwright.sources.warehouse import Location, Warehouse, qualify_table_name

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Warehouse], object]
Stages = Mapping[str, Sequence[Job]]

_REVENUE_COLUMNS = {
    "fact_orders": "sales",
    "mart_product_profitability": "total_revenue",
    "mart_monthly_revenue": "total_revenue",
}


def _build_facts(spark: SparkSession, draft: Warehouse) -> None:
    # The date dimension is built from the same lines, so its keys can be validated in the same scan as the others.
    build_fact_orders(spark, draft, verified=DIMENSIONS)
    reset_applied_loads(draft)


_UNVERSIONED_BUILDS = (
    dimensions.build_dim_date,
    dimensions.build_dim_geography,
    dimensions.build_dim_shipping,
)

STAR_STAGES: Stages = {
    "dimensions": (
        *_UNVERSIONED_BUILDS,
        dimensions.build_dim_customer,
        dimensions.build_dim_product,
    ),
    "facts": (_build_facts,),
    "marts": (
        marts.mart_delivery_performance,
        marts.mart_product_profitability,
        marts.mart_monthly_revenue,
    ),
}


def run_stages(
    warehouse: Warehouse,
    stages: Stages,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Run the unfinished stages in order, then publish all of the run's tables atomically.

    Jobs within a stage are independent and run concurrently. To resume a run, pass its ``run_id`` again.
    """
    run_id = run_id or uuid4().hex
    if warehouse.progress.get(f"run:{run_id}"):
        return
    draft = warehouse.draft(run_id)
    staging_folders = (
        warehouse.snapshot("stg_orders").folders if warehouse.has("stg_orders") else []
    )
    if draft.progress.get("staging_at_start", staging_folders) != staging_folders:
        raise ConflictError(
            f"stg_orders has changed since run {run_id} began; start a new run"
        )

    for stage, jobs in stages.items():
        if not draft.progress.get(f"stage:{stage}"):
            log.info("run %s: starting stage %s", run_id, stage)
            concurrently(
                draft.spark, *(partial(job, draft.spark, draft) for job in jobs)
            )
            draft.publish(
                progress={
                    f"stage:{stage}": "finished",
                    "staging_at_start": staging_folders,
                }
            )
        if stage == stop_after:
            return
    warehouse.publish(*draft.published, progress={f"run:{run_id}": "finished"})


def _bind_shared_lines(
    dimension: VersionedDimension, *jobs: Callable[..., DataFrame]
) -> list[Job]:
    """Wrap one run's jobs to share the dimension's prefiltered staging lines, materialized on first use."""

    @cache
    def get_lines(draft: Warehouse) -> DataFrame:
        return scratch.materialize(
            scd2.prefilter_lines(draft.read("stg_orders"), dimension)
        )

    def run_job(
        job: Callable[..., DataFrame], spark: SparkSession, draft: Warehouse
    ) -> DataFrame:
        return job(spark, draft, lines=get_lines(draft))

    return [partial(run_job, job) for job in jobs]


def warehouse_full_run(
    spark: SparkSession,
    source: str,
    target: Location | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Build the full warehouse at ``target`` (a scratch folder by default) from the extract at ``source``.

    Loads staging, builds the dimensions, merges the SCD2 history as of ``load_date``, and writes facts and
    marts. Returns each written table's row count and revenue. See ``load_staging`` for ``source``.
    """
    warehouse = Warehouse.open(spark, target or scratch.new_folder(spark))
    build_customers, merge_customers = _bind_shared_lines(
        CUSTOMER,
        dimensions.build_dim_customer,
        partial(upsert_dim_customer, load_date=load_date),
    )
    build_products, merge_products = _bind_shared_lines(
        PRODUCT,
        dimensions.build_dim_product,
        partial(upsert_dim_product, load_date=load_date),
    )
    stages = {
        "staging": (partial(load_staging, source=source),),
        "dimensions": (*_UNVERSIONED_BUILDS, build_customers, build_products),
        "history": (merge_customers, merge_products),
        "facts": STAR_STAGES["facts"],
        "marts": STAR_STAGES["marts"],
    }
    with scratch.freed_afterwards(spark):
        run_stages(warehouse, stages, run_id)
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{qualify_table_name(table)}' AS table_name",
            "count(*) AS row_count",
            f"CAST(sum({_REVENUE_COLUMNS.get(table, 'NULL')}) AS {TOTAL_TYPE}) AS revenue",
        )
        for table in (
            "stg_orders",
            *(dimension.table for dimension in DIMENSIONS),
            "fact_orders",
            *marts.MARTS,
        )
    )


def rebuild_from_staging(
    spark: SparkSession, location: Location, run_id: str | None = None
) -> DataFrame:
    """Rebuild the dimensions, facts and marts from ``stg_orders``, and return the delivery mart."""
    warehouse = Warehouse.open(spark, location)
    run_stages(warehouse, STAR_STAGES, run_id)
    return warehouse.read("mart_delivery_performance")


def resume_warehouse_run(
    spark: SparkSession, location: Location, run_id: str | None = None
) -> DataFrame:
    """Resume the rebuild ``run_id`` from its last checkpoint, and return the revenue mart.

    Completed stages and their surrogate keys are reused. Without a ``run_id`` this simulates a restart:
    a new rebuild is stopped after the dimensions stage, then resumed from its persisted state.
    """
    warehouse = Warehouse.open(spark, location)
    if run_id is None:
        run_id = uuid4().hex
        run_stages(warehouse, STAR_STAGES, run_id, stop_after="dimensions")
    run_stages(warehouse, STAR_STAGES, run_id)
    return warehouse.read("mart_monthly_revenue")
