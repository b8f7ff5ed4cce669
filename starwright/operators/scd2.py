"""SCD Type 2 history: initial loads, single- and multi-load merges, and reapplied merges.

Staged lines are first reduced to *runs*: consecutive loads in which a natural key's tracked
attributes are unchanged. A run holds the key, the attributes, ``load_date``, ``is_first_run`` and
``next_run_on``. Only a key's first run is compared with the existing history, since every later run is
a new version by definition. This allows any number of loads to be merged in a single pass.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import order_day
from starwright.model import VersionedDimension
from starwright.operators.joins import lookup_join
from starwright.operators.keys import with_surrogate_keys
from starwright.operators.rows import get_latest_per_key, find_change_points

LINE_ORDER = ("order_date_dateorders", "order_item_id")


def latest_states(
    lines: DataFrame,
    dimension: VersionedDimension,
    per: Sequence[str] = (),
    undated_is_latest: bool = False,
) -> DataFrame:
    """Return the attributes from each natural key's latest line, by order timestamp and then line id.

    ``per`` names additional grouping columns. Lines with a null natural key are excluded.
    """
    keyed_lines = lines.filter(f"{dimension.staged_key} IS NOT NULL").selectExpr(
        f"{dimension.staged_key} AS {dimension.natural_key}",
        *per,
        *LINE_ORDER,
        *dimension.staged_columns,
    )
    order = LINE_ORDER
    if undated_is_latest:
        keyed_lines = keyed_lines.selectExpr(
            "*", "order_date_dateorders IS NULL AS is_undated"
        )
        order = ("is_undated", *order)
    latest = get_latest_per_key(keyed_lines, [dimension.natural_key, *per], order)
    return latest.withColumns(dimension.attributes()).select(
        dimension.natural_key, *per, *dimension.attribute_names
    )


def keyless_lines(lines: DataFrame, dimension: VersionedDimension) -> DataFrame:
    """Return lines with a null natural key, keeping their identifying columns and the merge's input columns."""
    output_columns = {"load_date", "order_id", *LINE_ORDER, *dimension.staged_columns}
    return lines.filter(f"{dimension.staged_key} IS NULL").select(
        *(name for name in lines.columns if name in output_columns)
    )


def prefilter_lines(lines: DataFrame, dimension: VersionedDimension) -> DataFrame:
    """Reduce one freshly read load without changing the results of ``latest_states`` and ``keyless_lines``.

    Keeps each key's latest line with an order timestamp, its latest without one, and every line with a null key.
    """
    key = dimension.staged_key
    columns = [key, *LINE_ORDER, *dimension.staged_columns, "order_id"]
    candidates = lines.selectExpr(
        *columns,
        "order_date_dateorders IS NULL AS is_undated",
        f"if({key} IS NULL, monotonically_increasing_id(), NULL) AS keyless_row",
    )
    latest = get_latest_per_key(
        candidates, [key, "is_undated", "keyless_row"], LINE_ORDER
    )
    return latest.select(*(name for name in lines.columns if name in columns))


def collect_load_dates(lines: DataFrame) -> list[date]:
    """Collect the distinct load dates in ascending order."""
    return sorted(
        load_date
        for (load_date,) in lines.select("load_date").dropna().distinct().collect()
    )


def build_single_load_runs(
    lines: DataFrame, dimension: VersionedDimension, load_date: date
) -> DataFrame:
    """Build one run per natural key from lines that share a single load date."""
    return latest_states(lines, dimension).selectExpr(
        "*",
        f"DATE'{load_date}' AS load_date",
        "true AS is_first_run",
        "CAST(NULL AS date) AS next_run_on",
    )


def build_multi_load_runs(lines: DataFrame, dimension: VersionedDimension) -> DataFrame:
    """Build runs across multiple loads using each line's ``load_date``."""
    states = latest_states(lines, dimension, per=["load_date"])
    return find_change_points(
        states, [dimension.natural_key], "load_date", dimension.tracked
    )


def open_versions(states: DataFrame, start_date: Column) -> DataFrame:
    """Convert states to current, open-ended versions effective from ``start_date``."""
    return states.withColumns(
        {
            "effective_from": start_date,
            "effective_to": F.expr("CAST(NULL AS date)"),
            "is_current": F.lit(True),
        }
    )


def build_initial_versions(
    states: DataFrame, dimension: VersionedDimension, start_date: date
) -> DataFrame:
    """Build a new dimension with one current version for each row from ``latest_states``."""
    keyed_states = with_surrogate_keys(
        states, dimension.surrogate_key, [dimension.natural_key]
    )
    return open_versions(keyed_states, F.lit(start_date)).select(*dimension.columns)


def build_history_from_lines(
    lines: DataFrame, dimension: VersionedDimension, start_date: date, last_key: int = 0
) -> DataFrame:
    """Build a version for each tracked change between order dates, backdating each key's first to ``start_date``."""
    dated_lines = lines.withColumn("order_day", order_day()).filter(
        f"order_day >= DATE'{start_date}'"
    )
    states = latest_states(dated_lines, dimension, per=["order_day"])
    versions = find_change_points(
        states, [dimension.natural_key], "order_day", dimension.tracked
    ).selectExpr(
        dimension.natural_key,
        *dimension.attribute_names,
        f"if(is_first_run, DATE'{start_date}', order_day) AS effective_from",
        "date_sub(next_run_on, 1) AS effective_to",
        "next_run_on IS NULL AS is_current",
    )
    return _with_version_keys(versions, dimension, last_key)


def expire_closed_versions(
    versions: DataFrame, dimension: VersionedDimension
) -> DataFrame:
    """Return the dimension rows, expiring each version that has a ``closed_on`` date as of the previous day."""
    expiry_exprs = {
        "effective_to": "coalesce(date_sub(closed_on, 1), effective_to)",
        "is_current": "is_current AND closed_on IS NULL",
    }
    return versions.selectExpr(
        *(f"{expiry_exprs.get(name, name)} AS {name}" for name in dimension.columns)
    )


def build_merge_log(
    history: DataFrame, runs: DataFrame, dimension: VersionedDimension, last_key: int
) -> DataFrame:
    """Return all existing and new versions before expiry is applied, with ``opened_on`` and ``closed_on``.

    These columns hold the load dates that insert and expire each version, or null.
    ``expire_closed_versions`` converts the log into dimension rows.
    """
    existing_versions = _stored_versions(history, runs, dimension, "left")
    new_versions = _with_version_keys(
        _added_versions(history, runs, dimension), dimension, last_key
    )
    return existing_versions.unionByName(new_versions)


def merge(
    history: DataFrame, runs: DataFrame, dimension: VersionedDimension, last_key: int
) -> DataFrame:
    """Merge the runs into the history, expiring changed current versions and inserting new ones.

    Comparisons are null-safe. Keys without a run are left unchanged, and changes to untracked attributes are ignored.
    """
    return expire_closed_versions(
        build_merge_log(history, runs, dimension, last_key), dimension
    )


def reapply_merge(
    original_history: DataFrame,
    current_history: DataFrame,
    runs: DataFrame,
    dimension: VersionedDimension,
    last_key: int,
) -> DataFrame:
    """Redo the merge into ``original_history`` for the keys in ``runs``, keeping the rest of ``current_history``.

    A version with the same start date as the one it replaces reuses its surrogate key, so facts
    that reference it stay valid and the merge is idempotent.
    """
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    unaffected_versions = lookup_join(
        current_history, runs.filter("is_first_run").select(key), key, "left_anti"
    )
    assigned_keys = current_history.join(
        original_history.select(surrogate_key), surrogate_key, "left_anti"
    ).selectExpr(key, "effective_from", f"{surrogate_key} AS issued_key")
    new_versions = (
        _with_version_keys(
            _added_versions(original_history, runs, dimension), dimension, last_key
        )
        .join(assigned_keys, [key, "effective_from"], "left")
        .withColumn(surrogate_key, F.coalesce("issued_key", surrogate_key))
        .drop("issued_key")
    )
    merge_log = _stored_versions(
        original_history, runs, dimension, "inner"
    ).unionByName(new_versions)
    return unaffected_versions.unionByName(expire_closed_versions(merge_log, dimension))


def history_after_each_load(
    merge_log: DataFrame, loads: DataFrame, dimension: VersionedDimension
) -> DataFrame:
    """Return a post-load snapshot of the versions for each distinct natural key and ``load_date`` in ``loads``."""
    snapshots = lookup_join(
        merge_log,
        loads,
        dimension.natural_key,
        where="opened_on IS NULL OR opened_on <= load_date",
    )
    return snapshots.withColumn(
        "effective_to",
        F.expr("if(closed_on <= load_date, date_sub(closed_on, 1), effective_to)"),
    )


def _tracked_struct_sql(dimension: VersionedDimension) -> str:
    return f"struct({', '.join(dimension.tracked)})"


def _with_version_keys(
    versions: DataFrame, dimension: VersionedDimension, last_key: int
) -> DataFrame:
    return with_surrogate_keys(
        versions,
        dimension.surrogate_key,
        [dimension.natural_key, "effective_from"],
        last_key,
    )


def _stored_versions(
    history: DataFrame, runs: DataFrame, dimension: VersionedDimension, how: str
) -> DataFrame:
    first_runs = runs.filter("is_first_run").selectExpr(
        dimension.natural_key,
        f"{_tracked_struct_sql(dimension)} AS incoming",
        "load_date",
        "next_run_on",
    )
    return lookup_join(history, first_runs, dimension.natural_key, how).selectExpr(
        *dimension.columns,
        "CAST(NULL AS date) AS opened_on",
        f"CASE WHEN is_current THEN if({_tracked_struct_sql(dimension)} <=> incoming, next_run_on, load_date) END AS closed_on",
    )


def _added_versions(
    history: DataFrame, runs: DataFrame, dimension: VersionedDimension
) -> DataFrame:
    key = dimension.natural_key
    current_states = (
        history.filter("is_current")
        .selectExpr(f"{key} AS held_key", f"{_tracked_struct_sql(dimension)} AS held")
        .distinct()
    )
    is_unchanged = F.expr(
        f"{key} = held_key AND {_tracked_struct_sql(dimension)} = held AND is_first_run"
    )
    return open_versions(
        runs.join(current_states, is_unchanged, "left_anti"), F.col("load_date")
    ).selectExpr(
        *dimension.columns[1:], "load_date AS opened_on", "next_run_on AS closed_on"
    )
