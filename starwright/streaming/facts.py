"""Build fact rows from a stream of staged order lines."""

from pyspark.sql import DataFrame, SparkSession

from starwright import schemas
from starwright.functions.dates import date_key
from starwright.model import CUSTOMER, PRODUCT
from starwright.operators.facts import (
    measure_columns,
    reject_reason,
    build_version_periods,
    with_dimension_keys,
)
from starwright.operators.timeline import materialize_periods
from starwright.sources.scratch import materialize
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import REJECT_REASON, Location, Warehouse
from starwright.streaming.changes import deduplicate_stream
from starwright.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    read_staging_stream,
    run_available_now,
)

_MEASURES = ("sales", "profit")
_LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date_dateorders",
    "customer_id",
    "product_card_id",
)
_LIVE_FACTS: schemas.Columns = {
    name: schemas.FACT_ORDERS[name]
    for name in (
        "order_item_id",
        "order_id",
        "customer_sk",
        "product_sk",
        "date_id",
        *_MEASURES,
    )
}


def stream_append_fact_orders(
    spark: SparkSession,
    location: Location,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated ``stg_orders`` lines to ``fact_live_orders``, with dimension keys as of the order date.

    Lines without a matching customer or product version go to ``rejected_live_lines`` with a reject reason.
    Validity periods are computed once, from the dimensions as they are when the job starts.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare("fact_live_orders", _LIVE_FACTS)
    histories = {
        dimension: warehouse.read(dimension.table) for dimension in (CUSTOMER, PRODUCT)
    }
    staged_columns = (
        *_LINE_COLUMNS,
        *(schemas.FACT_SOURCES[name] for name in _MEASURES),
    )
    lines = read_staging_stream(
        warehouse, "stg_orders", source, files_per_batch
    ).select(*staged_columns)
    periods = materialize_periods(lines, "order_day", build_version_periods(histories))

    def write_batch(batch: DataFrame) -> list[Snapshot]:
        # Materialize first: the lookups may trigger an extra read of the batch, which would update stream state twice.
        keyed_df = with_dimension_keys(materialize(batch), periods, members={})
        facts = keyed_df.withColumns(
            {"date_id": date_key("order_day"), **measure_columns(_MEASURES)}
        )
        validated_df = facts.select(*_LIVE_FACTS, reject_reason().alias(REJECT_REASON))
        valid, rejected = warehouse.write_screened(
            "fact_live_orders", "rejected_live_lines", validated_df
        )
        return [valid.only(_LIVE_FACTS).appended(), rejected.appended()]

    run_available_now(
        warehouse,
        Stream(
            "fact_orders", deduplicate_stream(lines, ["order_item_id"]), write_batch
        ),
    )
    return warehouse.read("fact_live_orders")
