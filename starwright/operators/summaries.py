"""Summaries with a fixed set of rows, such as one per column or per rule."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def summarize(df: DataFrame, row_specs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Return one row per spec, where each spec maps column names to SQL aggregates or constants.

    Runs in a single scan with one partial aggregate row per task. All rows are returned even if the input is empty.
    """
    struct_fields = (
        ", ".join(f"{expr} AS {name}" for name, expr in spec.items())
        for spec in row_specs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs_sql}) AS results").selectExpr(
        "inline(results)"
    )
