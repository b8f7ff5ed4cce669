"""Hash expressions for comparing and counting wide values without shuffling the values themselves."""

from collections.abc import Iterable


def row_hash_sql(columns: Iterable[str]) -> str:
    """Build SQL for a 64-bit hash of the columns, where null equals null, NaN equals NaN and -0.0 equals 0.0.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed as well.
    """
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
