"""Skew-tolerant joins between a large DataFrame and a lookup table of any size with few rows per key."""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Hot keys are detected from a sample. Sampling only affects partitioning; every row is still joined.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 256

# Target size of each salt bucket of a hot key, as a fraction of an average shuffle partition.
_SLICE_PARTITION_FRACTION = 0.25

SOURCE_PARTITION_COLUMN = "_origin"


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


class KeyProfile:
    """Hot key statistics for several joins on the same DataFrame, computed lazily in a single scan."""

    def __init__(self, rows: DataFrame, key_sets: Iterable[Sequence[str]]) -> None:
        self.rows = rows
        self._key_sets = [tuple(keys) for keys in key_sets]

    @classmethod
    def of(
        cls, rows: "DataFrame | KeyProfile", key_sets: Iterable[Sequence[str]]
    ) -> "KeyProfile":
        """Build a profile of ``rows``, or return it unchanged if it is already a profile."""
        return rows if isinstance(rows, cls) else cls(rows, key_sets)

    def hot_keys(self, keys: Sequence[str]) -> dict[int, int]:
        """Map the hash of each key that would overload a shuffle partition to its number of salt buckets.

        Only the most frequent keys are returned. The rest are joined unsalted and left to AQE skew handling.
        """
        key_set_index = self._key_sets.index(tuple(keys))
        sample_counts = {
            key_hash: count
            for key_set, key_hash, count in self._sampled
            if key_set == key_set_index
        }
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_size = max(
            sample_counts.pop(None, 0) / num_partitions * _SLICE_PARTITION_FRACTION, 1
        )
        return {
            key_hash: math.ceil(count / bucket_size)
            for key_hash, count in sample_counts.items()
            if count > bucket_size
        }

    @cached_property
    def _sampled(self) -> list[Row]:
        hashes = F.posexplode(
            F.array(*(F.xxhash64(*keys) for keys in self._key_sets))
        ).alias("key_set", "key_hash")
        keys_df = self.rows.select(
            *dict.fromkeys(key for keys in self._key_sets for key in keys)
        )
        counts = (
            keys_df.sample(_SAMPLE_FRACTION, seed=0)
            .select(hashes)
            .rollup("key_set", "key_hash")
            .count()
        )
        sorted_counts = counts.orderBy(F.desc("count"), "key_hash", "key_set")
        return sorted_counts.limit(
            (_MAX_HOT_KEYS + 1) * len(self._key_sets) + 1
        ).collect()


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores so expensive downstream work does not run in a single task."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
        if is_broadcastable(rows)
        else rows
    )


def with_source_partition(rows: DataFrame) -> DataFrame:
    """Add each row's input partition id as ``SOURCE_PARTITION_COLUMN`` before a series of lookup joins.

    Each join salts by this column. Without it, every shuffle would permanently merge some salt buckets of a hot key.
    """
    return rows.selectExpr("*", f"spark_partition_id() AS {SOURCE_PARTITION_COLUMN}")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: str | None = None,
    profile: DataFrame | KeyProfile | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``. The join keys ``on`` must be the only column names they share.

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise both sides are shuffled,
    hot keys are salted across tasks, and the matching lookup rows are replicated for each salt value.

    ``how`` is inner, left, left_semi or left_anti. ``where`` is an additional SQL join condition.
    ``profile`` is used to detect hot keys: a cheaper DataFrame with the same keys as ``rows``, or its ``KeyProfile``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    profile = KeyProfile.of(rows if profile is None else profile, [keys])
    if is_broadcastable(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif not is_broadcastable(profile.rows) and (salt_counts := profile.hot_keys(keys)):
        rows, lookup_df = _add_salt(rows, lookup_df, keys, salt_counts)
        keys.append("_salt")

    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if null_safe else '='} {right_key}"
        for key, right_key in right_keys.items()
    ]
    if where:
        conditions.append(f"({where})")
    joined = rows.join(
        lookup_df.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values(), "_salt")


def star_join(
    facts: DataFrame, *dimensions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the facts to each dimension on the dimension's first column, which must be its key."""
    joined = with_source_partition(facts)
    profile = KeyProfile(facts, (dimension.columns[:1] for dimension in dimensions))
    for dimension in dimensions:
        joined = lookup_join(
            joined, dimension, dimension.columns[0], how, profile=profile
        )
    return joined.drop(SOURCE_PARTITION_COLUMN)


def join_key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that casts the keys to their types in ``rows`` and hashes them, so both join sides agree."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


def _add_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    key_hash = join_key_hash_sql(rows, keys)
    hashes = ", ".join(f"{hot_hash}L" for hot_hash in salt_counts)
    counts = ", ".join(map(str, salt_counts.values()))
    salt_count = f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{key_hash}], 1)"
    # Salting by input partition also spreads exact duplicates and, unlike a random salt, is stable across task retries.
    partition_id = (
        SOURCE_PARTITION_COLUMN
        if SOURCE_PARTITION_COLUMN in rows.columns
        else "spark_partition_id()"
    )
    return (
        rows.selectExpr("*", f"{partition_id} % {salt_count} AS _salt"),
        lookup_df.selectExpr("*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"),
    )
