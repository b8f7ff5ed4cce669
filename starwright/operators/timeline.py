"""Point-in-time lookups on SCD Type 2 histories, including histories with overlapping versions.

Histories are split into non-overlapping *periods*. A period is the half-open interval from ``valid_from`` to
``valid_until``, where a null bound is unbounded. ``is_long`` flags keys with many periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.operators.joins import (
    KeyProfile,
    join_key_hash_sql,
    is_broadcastable,
    lookup_join,
)
from starwright.session import concurrently
from starwright.sources.scratch import materialize_with_counts

Keys = tuple[str, ...]

NOT_INVERTED = "(effective_to IS NULL OR effective_to >= effective_from)"

# The longest histories are also joined on time bins of this many days, if their period count exceeds that number.
# Other keys are joined on the key alone, with the same result. The two limits cap the rows added by binning.
_TIME_BIN_DAYS = 32
_MAX_LONG_HISTORIES = 1_024
_TIME_BINS_PER_SIDE = 64

# Offset added to epoch days to keep them positive and below 2^32.
_DAY_ZERO = 2**31
_OPEN_END_LEVEL = 32


@dataclass(frozen=True)
class JoinablePeriods:
    """Periods prepared for reuse across as-of joins, with the SQL condition that matches a row to its time bin."""

    table: DataFrame
    same_era: str = "true"


def build_timeline(
    history: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the periods covered by at least one version, each with the effective version's ``version_column``.

    Overlaps resolve to the latest start date, then the highest version. The effective version can only change at a
    *boundary*: a version's first day or the day after its last.

    The time axis is bisected recursively. At one level, a version's first and last days fall into adjacent halves, so
    it covers a suffix of the left half and a prefix of the right. When each half is scanned towards that midpoint, no
    version expires, so the effective version is a running maximum. Each boundary is evaluated at the levels its key
    uses, so the work is linear in the number of versions, and the date range bounds a task's rows for any one key.
    """
    first_day, last_day = (
        f"bigint(unix_date({column})) + {_DAY_ZERO}"
        for column in ("effective_from", "effective_to")
    )
    intervals = history.filter(NOT_INVERTED).selectExpr(
        *keys,
        f"{first_day} AS first",
        f"{last_day} AS last",
        f"struct(effective_from, {version_column} AS version) AS rank",
    )
    endpoints = (
        intervals.selectExpr(
            *keys,
            "rank",
            f"coalesce(length(bin(first ^ last)) - 1, {_OPEN_END_LEVEL}) AS level",
            "stack(2, first, first, last, last + 1) AS (day, cut)",
        )
        .filter("day IS NOT NULL")
        .groupBy(*keys, "level", "day", "cut")
        .agg(F.max("rank").alias("rank"))
        .withColumn("levels", F.collect_set("level").over(Window.partitionBy(*keys)))
    )
    boundary_events = "transform(levels, visited -> struct(visited AS level, cut AS day, true AS is_cut))"
    events = endpoints.selectExpr(
        *keys,
        "rank",
        f"inline(array_append({boundary_events}, struct(level, day, false AS is_cut)))",
    )
    half_index = F.expr("shiftright(day, level)")
    sweep_window = Window.partitionBy(*keys, "level", half_index).orderBy(
        F.col("day") * (1 - 2 * (half_index % 2))
    )
    boundaries = (
        events.withColumn(
            "best", F.max(F.expr("if(is_cut, NULL, rank)")).over(sweep_window)
        )
        .filter("is_cut")
        .groupBy(
            *keys, F.expr(f"date_from_unix_date(int(day - {_DAY_ZERO})) AS valid_from")
        )
        .agg(F.max("best").alias("best"))
    )
    periods = _boundaries_to_periods(boundaries, keys).filter(
        "best.version IS NOT NULL"
    )
    return periods.select(
        *keys,
        "is_long",
        "valid_from",
        "valid_until",
        F.col("best.version").alias(version_column),
    )


def compute_coverage(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return periods spanning all time for each key, with the number of ``versions`` covering each period."""
    deltas_sql = f"""inline(array(
        struct(date(NULL) AS valid_from, 0 AS change),
        struct(effective_from AS valid_from, int({NOT_INVERTED}) AS change),
        struct(date_add(effective_to, 1) AS valid_from, if(effective_to >= effective_from, -1, 0) AS change)))"""
    boundaries = (
        history.selectExpr(*keys, deltas_sql)
        .groupBy(*keys, "valid_from")
        .agg(F.sum("change").alias("change"))
    )
    return (
        _boundaries_to_periods(boundaries, keys)
        .withColumn("versions", F.sum("change").over(_valid_from_window(keys)))
        .drop("change")
    )


def as_of_join(
    df: DataFrame,
    day: str,
    periods: Mapping[Keys, DataFrame | JoinablePeriods],
    profile: DataFrame | KeyProfile,
) -> DataFrame:
    """Left join each row to the period in effect on its ``day``, for each table in ``periods``.

    At most one period matches, so the row count is preserved and no deduplication is needed afterwards.
    See ``lookup_join`` for ``profile``.
    """
    profile = KeyProfile.of(profile, periods)
    unprepared = {
        keys: table for keys, table in periods.items() if isinstance(table, DataFrame)
    }
    if is_broadcastable(profile.rows):
        prepared = {keys: JoinablePeriods(table) for keys, table in unprepared.items()}
    else:
        prepared = materialize_periods(df, day, unprepared)

    is_in_period = f"{day} IS NOT NULL AND coalesce({day} >= valid_from, true) AND coalesce({day} < valid_until, true)"
    for keys, right in {**periods, **prepared}.items():
        df = lookup_join(
            df,
            right.table,
            keys,
            "left",
            where=f"{is_in_period} AND {right.same_era}",
            profile=profile,
        )
        df = df.drop("valid_from", "valid_until", "is_long", "_era")
    return df


def materialize_periods(
    df: DataFrame, day: str, periods: Mapping[Keys, DataFrame]
) -> dict[Keys, JoinablePeriods]:
    """Materialize the periods so their size is known, and prepare them for joins to rows with ``df``'s schema."""
    tasks = (
        partial(_bin_periods, table, join_key_hash_sql(df, keys), day)
        for keys, table in periods.items()
    )
    return dict(zip(periods, concurrently(df.sparkSession, *tasks), strict=True))


def _valid_from_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.asc_nulls_first("valid_from"))


def _boundaries_to_periods(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    unbounded_window = _valid_from_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return boundaries.withColumns(
        {
            "valid_until": F.lead("valid_from").over(_valid_from_window(keys)),
            "is_long": F.count("*").over(unbounded_window) > _TIME_BIN_DAYS,
        }
    )


def _bin_periods(periods: DataFrame, key_hash: str, day: str) -> JoinablePeriods:
    periods, long_history_rows = materialize_with_counts(periods, "is_long")
    if not long_history_rows:
        return JoinablePeriods(periods)
    bins = _TimeBins.of_longest(periods.filter("is_long"), key_hash)
    binned_periods = periods.selectExpr("*", f"explode({bins.of_period()}) AS _era")
    return JoinablePeriods(binned_periods, f"{bins.of_day(day)} = _era")


@dataclass(frozen=True)
class _TimeBins:
    """SQL for a time bin join key, which avoids comparing a row with every period of a long history.

    Dates outside bins ``first`` to ``last`` are clamped to that range. Keys not matching ``has_eras`` use one bin.
    """

    has_eras: str
    first: int
    last: int

    @classmethod
    def of_longest(cls, periods: DataFrame, key_hash: str) -> _TimeBins:
        """Build bins for the keys with the most periods, capped around the median date to guard against outliers."""
        key_hashes, min_bin, median_bin, max_bin = (
            periods.selectExpr(
                f"{key_hash} AS key_hash",
                f"unix_date(valid_from) div {_TIME_BIN_DAYS} AS era",
            )
            .groupBy("key_hash")
            .agg(
                F.expr("count(*) AS periods"),
                F.expr("percentile_approx(era, array(0, 0.5, 1), 100) AS eras"),
            )
            .orderBy(F.desc("periods"), "key_hash")
            .limit(_MAX_LONG_HISTORIES)
            .selectExpr(
                "collect_list(key_hash)",
                "min(eras[0])",
                "percentile_approx(eras[1], 0.5)",
                "max(eras[2])",
            )
            .first()
        )
        is_binned = f"{key_hash} IN ({', '.join(f'{value}L' for value in key_hashes)})"
        return cls(
            is_binned,
            max(min_bin, median_bin - _TIME_BINS_PER_SIDE),
            min(max_bin, median_bin + _TIME_BINS_PER_SIDE),
        )

    def of_day(self, day: str, default_bin: int = 0) -> str:
        bin_sql = f"coalesce(unix_date({day}) div {_TIME_BIN_DAYS}, {default_bin})"
        return f"if({self.has_eras}, least(greatest({bin_sql}, {self.first}), {self.last}), 0)"

    def of_period(self) -> str:
        return f"sequence({self.of_day('valid_from', self.first)}, {self.of_day('valid_until', self.last)})"
