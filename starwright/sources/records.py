"""Detect CSV record boundaries in parallel, without letting an unbalanced quote corrupt adjacent records.

Files are split into blocks and read as lines. A line with an odd number of quotes opens a multiline quoted field
only if the next such line closes the field properly and every line in between is valid inside it. Otherwise it is
treated as a single malformed record, and parsing resumes at the next line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import csv
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize_with_counts

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_BLOCK_KEY = ["source_file", "block"]


def select_raw_lines(text_df: DataFrame) -> DataFrame:
    """Select each line's source file, block offset and raw bytes from a batch or stream read with ``TEXT_OPTIONS``."""
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block",
        "binary(value) AS raw",
    )


def with_line_positions(raw_lines_df: DataFrame) -> DataFrame:
    """Add a unique ``position`` that increases within each ``block``. Call directly after ``select_raw_lines``."""
    return raw_lines_df.withColumn("position", F.monotonically_increasing_id())


def assemble_records(raw_lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Assemble the output of ``with_line_positions`` into CSV records.

    Return the non-empty records and their count, which is derived from the line counts.
    """
    lines_df, non_blank_count, opening_count = materialize_with_counts(
        _flag_quote_boundaries(raw_lines_df), "NOT is_blank", "opens"
    )
    single_line_df = lines_df.filter("NOT is_blank")
    columns = [*_BLOCK_KEY, "position", _strip_carriage_return("line").alias("record")]
    if not opening_count:
        return single_line_df.select(columns), non_blank_count

    spans_df, continuation_count = materialize_with_counts(
        _find_multiline_spans(lines_df), "is_further AND NOT is_blank"
    )
    span_lines_df = lookup_join(
        lines_df, spans_df.select("position", "span"), "position"
    )
    multiline_df = (
        span_lines_df.groupBy("source_file", "span")
        .agg(F.expr("sort_array(collect_list(struct(block, position, line))) AS parts"))
        .selectExpr("source_file", "inline(slice(parts, 1, 1))", "parts")
        .withColumn("line", F.array_join("parts.line", "\n"))
    )
    single_line_df = lookup_join(
        single_line_df, spans_df.select("position"), "position", "left_anti"
    )
    return (
        single_line_df.select(columns).union(multiline_df.select(columns)),
        non_blank_count - continuation_count,
    )


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        f"if(endswith({column}, '\\r'), left({column}, length({column}) - 1), {column})"
    )


def _flag_quote_boundaries(raw_lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ``opens`` or ``closes`` a quoted field. Both are null if it could be inside one."""
    line, quote = F.col("line"), F.lit('"')
    lines_df = raw_lines_df.select(
        *_BLOCK_KEY, "position", csv.decode_record("raw").alias("line")
    )
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, quote))
    ) % 2 == 1
    is_valid_in_field = csv.has_valid_quoting(F.concat(quote, line, quote))

    def build_boundary_flag(record: Column) -> Column:
        return (
            F.when(~line.contains(quote), None)
            .when(has_odd_quotes, csv.has_valid_quoting(record))
            .when(~is_valid_in_field, False)
        )

    return lines_df.withColumns(
        {
            "is_blank": line.isin("", "\r"),
            "opens": build_boundary_flag(F.concat(line, quote)),
            "closes": build_boundary_flag(
                F.concat(quote, _strip_carriage_return("line"))
            ),
        }
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the lines of multiline records, with one ``span`` per record. ``is_further`` flags continuation lines."""
    context_df = _with_nearest_non_null(
        lines_df.drop("line"), before=["opens"], after=["closes"]
    )
    continues_field = "(opens_before AND coalesce(closes, closes_after))"
    candidates_df = context_df.filter(
        f"{continues_field} OR (coalesce(opens, opens_before) AND closes_after)"
    )

    # A line such as ",5 can both close and open a field. In a chain of these, pair lines with odd quote counts in order.
    chained_df = _with_nearest_non_null(
        candidates_df.selectExpr(
            "*", f"if({continues_field}, NULL, position) AS chain"
        ),
        before=["chain"],
    )
    preceding_count_sql = "count(opens) OVER (PARTITION BY chain ORDER BY block, position) - int(opens IS NOT NULL)"
    return (
        chained_df.withColumn("chain", F.coalesce("chain", "chain_before"))
        .withColumn("odd_lines_before", F.expr(preceding_count_sql))
        .withColumn("is_further", F.expr("odd_lines_before % 2 = 1"))
        .filter("is_further OR (opens AND closes_after)")
        .selectExpr(
            "position",
            "struct(chain, odd_lines_before div 2 AS pair) AS span",
            "is_further",
            "is_blank",
        )
    )


def _with_nearest_non_null(
    lines_df: DataFrame, before: Sequence[str], after: Sequence[str] = ()
) -> DataFrame:
    """Add each given column's nearest non-null value before or after the line within its file.

    Each task scans a single block. Values from other blocks come from a summary with one row per block.
    """
    specs = [(name, f"{name}_before", "lag", "max_by") for name in before]
    specs += [(name, f"{name}_after", "lead", "min_by") for name in after]
    boundary_aggs = (
        F.expr(f"{agg_fn}({name}, nvl2({name}, position, NULL)) AS {name}")
        for name, _, _, agg_fn in specs
    )
    file_window = "(PARTITION BY source_file ORDER BY block)"
    block_window = "(PARTITION BY source_file, block ORDER BY position)"
    cross_block_exprs = (
        f"{offset_fn}({name}) IGNORE NULLS OVER {file_window} AS {alias}"
        for name, alias, offset_fn, _ in specs
    )
    nearest_values = {
        alias: F.expr(
            f"coalesce({offset_fn}({name}) IGNORE NULLS OVER {block_window}, {alias})"
        )
        for name, alias, offset_fn, _ in specs
    }
    return lines_df.join(
        lines_df.groupBy(_BLOCK_KEY)
        .agg(*boundary_aggs)
        .selectExpr(*_BLOCK_KEY, *cross_block_exprs),
        _BLOCK_KEY,
    ).withColumns(nearest_values)
