"""Pre-load audit and schema inference for the raw CSV extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions import csv
from starwright.functions.text import first_matching_label
from starwright.operators.joins import lookup_join, repartition_if_small
from starwright.sources.landing import with_header_names
from starwright.sources.warehouse import Location, Warehouse


def audit_extract_files(spark: SparkSession, location: Location) -> DataFrame:
    """Compare each file's header with the staging schema, and count its valid and malformed records."""
    warehouse = Warehouse.open(spark, location)
    record = csv.decode_record("record")
    header_names = F.col("names")
    # Empty records have zero fields. Records with invalid quoting cannot be split, so their count is null.
    field_count = F.when(F.length("record") == 0, 0).when(
        csv.has_valid_quoting(record), csv.count_fields(record)
    )
    record_counts = (
        warehouse.read("extract_records")
        .groupBy("file_id", field_count.alias("fields"))
        .count()
    )
    duplicate_names = F.expr(
        "filter(names, (name, before) -> array_position(names, name) <= before)"
    )
    headers = with_header_names(warehouse.read("extract_files")).select(
        "file_id",
        "file_name",
        F.size(header_names).alias("header_fields"),
        _format_name_list(
            F.array_except(F.lit([*schemas.STG_ORDERS]), header_names)
        ).alias("missing_columns"),
        _format_name_list(
            F.array_except(
                header_names, F.lit([*schemas.STG_ORDERS, *csv.IGNORED_COLUMNS])
            )
        ).alias("extra_columns"),
        _format_name_list(duplicate_names).alias("repeated_columns"),
    )
    metric_filters = {
        "records": "true",
        "empty_records": "fields = 0",
        "bad_records": "fields IS NULL OR fields > header_fields",
        "short_records": "fields BETWEEN 1 AND header_fields - 1",
        "sound_records": "fields = header_fields",
    }
    return (
        headers.join(record_counts, "file_id", "left")
        .groupBy(headers.columns)
        .agg(
            *(
                F.expr(
                    f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {metric}"
                )
                for metric, condition in metric_filters.items()
            )
        )
    )


def _format_name_list(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


def infer_extract_schema(spark: SparkSession, location: Location) -> DataFrame:
    """Infer each CSV column's type from all its values, and identify columns that are always empty.

    Integer columns with missing values are inferred as double, matching how a DataFrame library would read them.
    """
    warehouse = Warehouse.open(spark, location)
    files = with_header_names(warehouse.read("extract_files"))
    header_columns = files.selectExpr(
        "file_id", "names", "posexplode(names) AS (position, column_name)"
    ).filter("array_position(names, column_name) = position + 1")
    value_types = ("integers", "decimals", "texts")
    counts = (
        header_columns.join(
            _value_counts(files, warehouse.read("extract_records")),
            ["file_id", "position"],
            "left",
        )
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("records", *value_types)
            )
        )
        .selectExpr(
            "column_name",
            "records",
            "records - integers - decimals - texts AS missing",
            *value_types,
        )
    )
    type_rules = {
        "empty": "missing = records",
        "string": "texts > 0",
        "double": "decimals + missing > 0",
    }
    return counts.withColumn(
        "inferred_type", first_matching_label(type_rules, otherwise="bigint")
    )


def _value_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count loadable records and their integer, decimal and string values per file and field position."""
    record = csv.decode_record("record")
    value = F.col("value")
    parsable_records = repartition_if_small(
        records.filter("length(record) > 0"), "record_id"
    ).filter(csv.has_valid_quoting(record))
    split_records = lookup_join(
        parsable_records,
        files.selectExpr("file_id", "size(names) AS width"),
        "file_id",
        profile=records,
    ).select("file_id", "width", csv.split_raw_fields(record).alias("fields"))
    # Pad short records with empty fields. Records wider than the header become null, which posexplode drops.
    padded_fields = "if(size(fields) <= width, concat(fields, array_repeat('', width - size(fields))), NULL)"
    # Numbers always sort between "-" and ":", so the range check skips the regex for most other strings.
    is_number = value.between("-", ":") & value.rlike(csv.NUMBER_PATTERN)
    return (
        split_records.selectExpr(
            "file_id", f"posexplode({padded_fields}) AS (position, field)"
        )
        .withColumn("value", csv.unquoted(F.col("field")))
        .withColumn("is_number", is_number)
        .groupBy("file_id", "position")
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(is_number AND NOT contains(value, '.')) AS integers"),
            F.expr("count_if(is_number AND contains(value, '.')) AS decimals"),
            F.expr(
                f"count_if(NOT is_number AND value NOT IN {csv.MISSING_TOKENS}) AS texts"
            ),
        )
    )
