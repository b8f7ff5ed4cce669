"""Transform staged order lines into fact rows: resolve dimension keys, cast measures and deduplicate."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.dates import date_key, order_day
from starwright.functions.numbers import overflows, to_type
from starwright.functions.text import first_matching_label
from starwright.model import LookupDimension, VersionedDimension
from starwright.operators.joins import (
    SOURCE_PARTITION_COLUMN,
    KeyProfile,
    with_source_partition,
)
from starwright.operators.members import with_member_key
from starwright.operators.rows import get_latest_per_key
from starwright.operators.timeline import (
    JoinablePeriods,
    Keys,
    as_of_join,
    build_timeline,
)

_REJECT_RULES = {
    "no_order_item_id": "order_item_id IS NULL",
    "no_order_date": "order_day IS NULL",
    "no_customer_id": "customer_id IS NULL",
    "no_customer_version": "customer_sk IS NULL",
    "no_product_id": "product_card_id IS NULL",
    "no_product_version": "product_sk IS NULL",
}


def measure_columns(names: Iterable[str] = schemas.FACT_SOURCES) -> dict[str, Column]:
    """Return expressions that cast staged measures to their fact types. Out-of-range values become null."""
    return {
        name: to_type(schemas.FACT_SOURCES[name], schemas.FACT_ORDERS[name])
        for name in names
    }


def get_latest_lines(loads: DataFrame) -> DataFrame:
    """Return the latest record for each order line by ``load_date``."""
    return get_latest_per_key(loads, ["order_item_id"], ["load_date"])


def build_version_periods(
    histories: Mapping[VersionedDimension, DataFrame], per: Sequence[str] = ()
) -> dict[Keys, DataFrame]:
    """Build the timeline of each dimension history, indexed by its staged join keys.

    ``per`` names additional join keys for histories that vary between lines, for example by load date.
    """
    periods = {}
    for dimension, history in histories.items():
        join_keys = (dimension.staged_key, *per)
        versions = history.withColumnRenamed(
            dimension.natural_key, dimension.staged_key
        )
        periods[join_keys] = build_timeline(
            versions, join_keys, dimension.surrogate_key
        )
    return periods


def with_dimension_keys(
    lines: DataFrame,
    periods: Mapping[Keys, DataFrame | JoinablePeriods],
    members: Mapping[LookupDimension, DataFrame],
) -> DataFrame:
    """Add ``order_day`` and each dimension key (null if unmatched) without dropping or duplicating lines."""
    profile = KeyProfile(
        lines, [*periods, *(dimension.member_columns for dimension in members)]
    )
    keyed_lines = with_source_partition(lines).withColumn("order_day", order_day())
    # Join the lookup dimensions first so their keys replace wide text columns before any later shuffle.
    for dimension, existing_members in members.items():
        keyed_lines = with_member_key(keyed_lines, existing_members, dimension, profile)
    return as_of_join(keyed_lines, "order_day", periods, profile).drop(
        SOURCE_PARTITION_COLUMN
    )


def reject_reason() -> Column:
    """Return the first reject rule that a row from ``with_dimension_keys`` matches, or null if it is valid."""
    return first_matching_label(_REJECT_RULES)


def validate_facts(
    keyed_lines: DataFrame, per: Sequence[str] = (), latest_by: Sequence[str] = ()
) -> DataFrame:
    """Return one fact row per order line and ``per`` group, with a ``reject_reason`` on invalid rows.

    Rejected rows keep ``customer_id`` and ``product_card_id`` to help diagnose failed lookups.
    Deduplication keeps the latest row by ``latest_by`` and prefers a valid row on ties.
    """
    keys = [key for key in schemas.FACT_KEYS if key in keyed_lines.columns]
    content_columns = [
        "order_id",
        "order_day",
        "customer_id",
        "product_card_id",
        *keys,
        *schemas.FACT_SOURCES.values(),
    ]
    validated = keyed_lines.withColumn("reject_reason", reject_reason()).selectExpr(
        "order_item_id",
        *per,
        *latest_by,
        # Deduplicate lines with a null id by content, so each distinct line is rejected separately.
        f"CASE WHEN order_item_id IS NULL THEN to_json(struct({', '.join(content_columns)})) END AS anonymous_line",
        "reject_reason IS NULL AS is_loadable",
        "reject_reason",
        *content_columns,
    )
    facts = get_latest_per_key(
        validated,
        ["order_item_id", *per, "anonymous_line"],
        [*latest_by, "is_loadable"],
    ).withColumns(
        {
            "date_id": date_key("order_day"),
            **measure_columns(),
            "unfit": _out_of_range_values(),
        }
    )
    return facts.selectExpr(
        *(name for name in schemas.FACT_ORDERS if name in facts.columns),
        *per,
        "if(is_loadable, NULL, customer_id) AS customer_id",
        "if(is_loadable, NULL, product_card_id) AS product_card_id",
        "unfit",
        "reject_reason",
    )


def unfit_numbers(validated_facts: DataFrame) -> DataFrame:
    """Return the staged measures that ``validate_facts`` set to null because they overflow their target type."""
    return validated_facts.selectExpr("order_item_id", "inline(unfit)").filter(
        "staged_value IS NOT NULL"
    )


def _out_of_range_values() -> Column:
    target_types = {
        name: dtype
        for name, dtype in schemas.NUMBER_TARGETS.items()
        if name in schemas.FACT_SOURCES.values()
    }
    overflow_checks = {
        name: overflows(name, dtype) for name, dtype in target_types.items()
    }
    struct_exprs = (
        f"struct('{name}' AS column_name, if({condition}, string({name}), NULL) AS staged_value)"
        for name, condition in overflow_checks.items()
    )
    return F.expr(
        f"if({' OR '.join(overflow_checks.values())}, array({', '.join(struct_exprs)}), NULL)"
    )
