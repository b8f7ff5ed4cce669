"""Read CSV extracts whose files may differ in column order, spelling or count.

A single query plan handles any number of files and headers. The staging schema is declared up front, and each
file's column positions are joined to its records as data.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions import csv
from starwright.operators.joins import lookup_join
from starwright.sources.records import (
    TEXT_OPTIONS,
    select_raw_lines,
    assemble_records,
    with_line_positions,
)
from starwright.sources.scratch import materialize_with_counts

REJECTED_RECORD_COLUMNS = ("source_file", "record", "reject_reason")

# The load reserves these names, so a source column that uses one gets a position suffix, like a duplicate column.
_RESERVED_NAMES = ("", "outcome", *REJECTED_RECORD_COLUMNS)


@dataclass(frozen=True)
class Extract:
    """A parsed extract, whose ``rows`` have the staging columns followed by the ``REJECTED_RECORD_COLUMNS``.

    ``files`` is the file count and ``records`` is the expected row count, taken before parsing.
    ``extras`` lists the undeclared columns.
    """

    rows: DataFrame
    files: int
    records: int
    extras: list[str]


def find_extract(spark: SparkSession, path: str) -> Extract:
    """Read an extract from the CSV files at a path or glob."""
    return read_extract(
        with_line_positions(
            select_raw_lines(spark.read.options(**TEXT_OPTIONS).text(path))
        )
    )


def read_extract(raw_lines_df: DataFrame) -> Extract:
    """Parse an extract from the lines of complete files, as returned by ``with_line_positions``.

    A record with more fields than its header is rejected, as its values may have shifted into the wrong columns.
    A record with fewer fields is treated as truncated and kept. A header with invalid quoting rejects its whole file.
    Duplicate column names are suffixed with their position, e.g. ``market(7)``.
    """
    records_df, record_count = assemble_records(raw_lines_df)
    headers_df, file_count, valid_header_count = materialize_with_counts(
        _parse_headers(records_df), "true", "names IS NOT NULL"
    )
    column_names_df = headers_df.select(F.explode("names").alias("name")).distinct()
    undeclared_columns = column_names_df.filter(
        ~F.col("name").isin(*schemas.STG_ORDERS, *csv.IGNORED_COLUMNS)
    ).collect()
    extra_columns = sorted(
        {*schemas.OPTIONAL_STAGED_COLUMNS, *(row.name for row in undeclared_columns)}
    )

    schema = {**schemas.STG_ORDERS, **dict.fromkeys(extra_columns, "string")}
    columns_by_type = {
        dtype: [name for name in schema if schema[name] == dtype]
        for dtype in dict.fromkeys(schema.values())
    }
    position_exprs = (
        _column_positions(names).alias(f"{dtype}_places")
        for dtype, names in columns_by_type.items()
    )
    layouts_df = headers_df.select(
        "source_file",
        "header_position",
        F.array_size("names").alias("width"),
        *position_exprs,
    )
    data_df = lookup_join(records_df, layouts_df, "source_file").filter(
        "position != header_position OR width IS NULL"
    )

    reason_sql = """CASE WHEN width IS NULL THEN 'badly_quoted_header' WHEN fields IS NULL THEN 'badly_quoted'
                     WHEN size(fields) > width THEN 'too_many_fields' END AS reject_reason"""
    typed_df = data_df.withColumn("fields", csv.fields(F.col("record"))).select(
        *(
            csv.parse_fields(
                f"transform({dtype}_places, at -> get(fields, at))", dtype
            ).alias(f"{dtype}s")
            for dtype in columns_by_type
        ),
        "source_file",
        "record",
        F.expr(reason_sql),
    )
    staged_df = typed_df.selectExpr(
        *(
            f"{dtype}s[{columns_by_type[dtype].index(name)}] AS {schemas.quote_identifier(name)}"
            for name, dtype in schema.items()
        ),
        "source_file",
        "nvl2(reject_reason, record, NULL) AS record",
        "reject_reason",
    )
    return Extract(
        staged_df, file_count, record_count - valid_header_count, extra_columns
    )


def _parse_headers(records_df: DataFrame) -> DataFrame:
    """Parse each file's first record into unique column ``names``, or null if its quoting is invalid."""
    headers_df = records_df.groupBy("source_file").agg(
        F.expr("min(struct(block, position, record)) AS header")
    )
    header = F.col("header.record")
    parsed_df = headers_df.withColumn(
        "names", F.when(csv.has_valid_quoting(header), csv.parse_header(header))
    )
    needs_suffix = f"(array_position(names, name) <= at OR name IN {_RESERVED_NAMES}) AND name NOT IN {csv.IGNORED_COLUMNS}"
    return parsed_df.selectExpr(
        "source_file",
        "header.position AS header_position",
        f"transform(names, (name, at) -> if({needs_suffix}, concat(name, '(', at + 1, ')'), name)) AS names",
    )


def _column_positions(column_names: list[str]) -> Column:
    """Return each column's zero-based index in the file header, or -1 if it is missing."""
    names_array = F.from_json(F.lit(json.dumps(column_names)), "array<string>")
    return F.transform(
        names_array, lambda name: F.array_position("names", name).cast("int") - 1
    )
