"""Customer history corrections: load rollbacks, interval repairs and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.dates import order_day
from starwright.functions.text import first_matching_label
from starwright.model import CUSTOMER, HISTORY_START
from starwright.operators.joins import lookup_join
from starwright.operators.keys import with_surrogate_keys
from starwright.operators.rows import get_latest_per_key, find_change_points
from starwright.operators.scd2 import LINE_ORDER
from starwright.operators.timeline import NOT_INVERTED
from starwright.plans.loading.dimensions import (
    get_max_issued_key,
    verify_dimension,
    write_dimension,
)
from starwright.session import concurrently
from starwright.sources.warehouse import Location, Warehouse


def rollback_customer_loads(
    spark: SparkSession, location: Location, as_of_date: date = date(2016, 6, 30)
) -> DataFrame:
    """Roll ``dim_customer`` back to its state at the end of ``as_of_date``.

    Later versions are removed and the versions they expired are reopened. Fact rows that reference removed
    versions are written to ``stranded_facts``. Returns each stored version with its action and fact row count.
    """
    warehouse = Warehouse.open(spark, location)
    facts = warehouse.read("fact_orders")
    action = first_matching_label(
        {
            "removed": f"effective_from > DATE'{as_of_date}'",
            "reopened": f"effective_to >= DATE'{as_of_date}'",
        },
        otherwise="kept",
    )
    versions = (
        warehouse.read("dim_customer")
        .withColumn("action", action)
        .withColumn(
            "effective_to", F.expr("if(action = 'reopened', NULL, effective_to)")
        )
        .withColumn("is_current", F.expr("is_current OR action = 'reopened'"))
    )
    remaining = versions.filter("action != 'removed'").drop("action")
    orphaned_facts = lookup_join(
        facts,
        versions.filter("action = 'removed'").select("customer_sk"),
        "customer_sk",
        "left_semi",
    )
    history, orphaned_snapshot = concurrently(
        spark,
        lambda: write_dimension(
            warehouse, CUSTOMER, remaining, get_max_issued_key(warehouse, CUSTOMER)
        ),
        lambda: warehouse.write("stranded_facts", orphaned_facts),
    )
    warehouse.publish(
        history.holding(
            warehouse.snapshot("dim_customer").applied.rolled_back(as_of_date)
        ),
        orphaned_snapshot,
    )
    return versions.join(
        facts.groupBy("customer_sk").count(), "customer_sk", "left"
    ).selectExpr(
        "customer_sk",
        "customer_id",
        "action",
        "effective_from",
        "effective_to",
        "is_current",
        "coalesce(count, 0) AS fact_rows",
    )


def repair_customer_history(spark: SparkSession, location: Location) -> DataFrame:
    """Repair ``dim_customer`` so that each customer has one current version and no gaps or overlaps.

    Versions that end before they start, are superseded by a higher key on the same day, or have no tracked changes
    are moved to ``dropped_customer_versions``. Fact rows that reference them are written to ``stranded_facts``.
    """
    warehouse = Warehouse.open(spark, location)
    stored = warehouse.read("dim_customer")
    dedup_keys = ["customer_id", "effective_from"]
    valid_versions = stored.filter(NOT_INVERTED)
    deduplicated = get_latest_per_key(
        valid_versions.drop("effective_to", "is_current"), dedup_keys, ["customer_sk"]
    )
    contiguous_versions = find_change_points(
        deduplicated, ["customer_id"], "effective_from", CUSTOMER.tracked
    ).selectExpr(
        *deduplicated.columns,
        "date_sub(next_run_on, 1) AS effective_to",
        "next_run_on IS NULL AS is_current",
    )
    history = write_dimension(
        warehouse,
        CUSTOMER,
        contiguous_versions,
        get_max_issued_key(warehouse, CUSTOMER),
    )
    repaired = warehouse.read(history)

    dropped = stored.join(repaired.select("customer_sk"), "customer_sk", "left_anti")
    reason = first_matching_label(
        {
            "inverted": f"NOT {NOT_INVERTED}",
            "superseded_same_day": "customer_sk < day_winner",
        },
        otherwise="unchanged",
    )
    max_key_per_day = valid_versions.groupBy(*dedup_keys).agg(
        F.max("customer_sk").alias("day_winner")
    )
    dropped_with_reason = lookup_join(
        dropped, max_key_per_day, dedup_keys, "left", profile=stored
    ).withColumn("reason", reason)
    orphaned_facts = lookup_join(
        warehouse.read("fact_orders"),
        dropped.select("customer_sk"),
        "customer_sk",
        "left_semi",
    )
    warehouse.publish(
        history,
        *concurrently(
            spark,
            lambda: warehouse.write(
                "dropped_customer_versions", dropped_with_reason.drop("day_winner")
            ),
            lambda: warehouse.write("stranded_facts", orphaned_facts),
        ),
    )
    return repaired


def splice_late_segment_changes(spark: SparkSession, location: Location) -> DataFrame:
    """Split stored customer versions at late-arriving segment changes found in the staged lines.

    The first part of a split version keeps its surrogate key, later parts get new keys, and all inherit its
    other attributes. Returns the resulting versions, each with the ``source_sk`` of the original version.
    """
    warehouse = Warehouse.open(spark, location)
    last_key = get_max_issued_key(warehouse, CUSTOMER)
    versions = warehouse.read("dim_customer").withColumnRenamed(
        "customer_sk", "source_sk"
    )
    intervals = _split_at_observations(
        versions, _segment_observations(warehouse.read("stg_orders"))
    )
    is_last = "coalesce(next_start > effective_to, next_start IS NULL)"
    split_versions = with_surrogate_keys(
        intervals, "new_key", ["source_sk", "start"], last_key
    ).selectExpr(
        "if(start = effective_from, source_sk, new_key) AS customer_sk",
        "customer_id",
        *CUSTOMER.attribute_names,
        "start AS effective_from",
        f"if({is_last}, effective_to, date_sub(next_start, 1)) AS effective_to",
        f"is_current AND {is_last} AS is_current",
        "source_sk",
    )
    history = write_dimension(warehouse, CUSTOMER, split_versions, last_key)
    (last_split_date,) = (
        warehouse.read(history)
        .filter("customer_sk != source_sk")
        .agg(F.max("effective_from"))
        .first()
    )
    applied_loads = warehouse.snapshot("dim_customer").applied.reaching(last_split_date)
    warehouse.publish(history.only(CUSTOMER.columns).holding(applied_loads))
    return warehouse.read(history).select(
        "source_sk",
        "customer_id",
        "segment",
        "effective_from",
        "effective_to",
        "is_current",
    )


def _segment_observations(lines: DataFrame) -> DataFrame:
    """Return each customer's daily ``observed`` segment, previous observation (``before``) and ``next_change`` date."""
    daily_segments = get_latest_per_key(
        lines.dropna(
            subset=["customer_id", "customer_segment", "order_date_dateorders"]
        ).select(
            "customer_id",
            order_day().alias("day"),
            *LINE_ORDER,
            F.col("customer_segment").alias("observed"),
        ),
        keys=["customer_id", "day"],
        order=LINE_ORDER,
    )
    descending_window = Window.partitionBy("customer_id").orderBy(F.desc("day"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_segments.drop(*LINE_ORDER)
        .withColumn(
            "before", F.lead(F.struct("day", "observed")).over(descending_window)
        )
        .withColumn(
            "next_change",
            F.min(F.expr("if(observed != before.observed, day, NULL)")).over(
                later_days_window
            ),
        )
    )


def _split_at_observations(versions: DataFrame, observations: DataFrame) -> DataFrame:
    """Explode each version into one row per subinterval, with its ``start``, ``segment`` and ``next_start``.

    Only a version's first observation and the changes within it are used. The stored segment applies until
    that first observation.
    """
    is_within = (
        "day >= effective_from AND (effective_to IS NULL OR day <= effective_to)"
    )
    is_first = "(before IS NULL OR before.day < effective_from)"
    join_condition = f"{is_within} AND ({is_first} OR observed != before.observed)"

    def build_interval_sql(start: str, segment: str, next_start: str) -> str:
        return f"named_struct('start', {start}, 'segment', {segment}, 'next_start', {next_start})"

    stored_interval = build_interval_sql("effective_from", "segment", "day")
    observed_interval = build_interval_sql("day", "observed", "next_change")
    intervals_sql = f"""CASE
        WHEN day IS NULL THEN array({stored_interval})
        WHEN day = effective_from OR NOT {is_first} THEN array({observed_interval})
        WHEN observed = segment THEN array({build_interval_sql("effective_from", "segment", "next_change")})
        ELSE array({stored_interval}, {observed_interval}) END"""
    joined = lookup_join(
        versions, observations, "customer_id", "left", where=join_condition
    )
    return joined.selectExpr(
        *(name for name in versions.columns if name != "segment"),
        f"inline({intervals_sql})",
    )


def add_inferred_customers(
    spark: SparkSession, location: Location, start: date = HISTORY_START
) -> DataFrame:
    """Append an inferred member for each customer who ordered before any stored version took effect.

    Without one, these early-arriving lines would be excluded from the fact table. An inferred member is effective
    from ``start`` until the customer's first stored version and takes its attributes from the earliest such line.
    Returns the added versions.
    """
    warehouse = Warehouse.open(spark, location)
    last_key = get_max_issued_key(warehouse, CUSTOMER)
    history = warehouse.read("dim_customer")
    first_effective_dates = history.groupBy("customer_id").agg(
        F.min("effective_from").alias("first_stored")
    )
    lines = (
        warehouse.read("stg_orders")
        .filter("customer_id IS NOT NULL")
        .withColumn("order_day", order_day())
    )
    early_arrivals = (
        lookup_join(
            lines.filter(f"order_day >= DATE'{start}'"),
            first_effective_dates,
            "customer_id",
            "left",
        )
        .filter("first_stored IS NULL OR order_day < first_stored")
        .groupBy("customer_id", "first_stored")
        .agg(
            F.min(F.struct(*LINE_ORDER, *CUSTOMER.staged_columns)).alias("earliest"),
            F.count_distinct("order_item_id").alias("early_lines"),
        )
    )
    inferred_members = (
        early_arrivals.select("*", "earliest.*")
        .withColumns(CUSTOMER.attributes())
        .selectExpr(
            "customer_id",
            *CUSTOMER.attribute_names,
            f"DATE'{start}' AS effective_from",
            "date_sub(first_stored, 1) AS effective_to",
            "first_stored IS NULL AS is_current",
            "early_lines",
        )
    )
    added = warehouse.write(
        "dim_customer",
        with_surrogate_keys(inferred_members, "customer_sk", ["customer_id"], last_key),
    )
    extended = warehouse.snapshot("dim_customer").plus(added.only(CUSTOMER.columns))
    warehouse.publish(verify_dimension(warehouse, CUSTOMER, extended, last_key))
    return warehouse.read(added).drop("customer_name", "zipcode")
