"""The extract's CSV dialect: quoting rules, header names, missing values, numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"

# Field values that are parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Columns expected in the extract but not staged: one is always empty, the other is a URL.
IGNORED_COLUMNS = ("product_description", "product_image")

NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"
_FINITE_NUMBER_PATTERN = r"\A-?0*[0-9]{1,308}(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)

# RFC 4180. These patterns never backtrack, so long records cannot overflow the regex engine's stack.
_QUOTED_FIELD_PATTERN = r'(?:"(?>[^"]*)")++'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?>[^",\r\n]*))'
_UNQUOTED_FIELDS_PATTERN = r'(?>[^"\r\n]*)'
_RECORD_PATTERN = rf"\A{_UNQUOTED_FIELDS_PATTERN}(?:(?<![^,]){_QUOTED_FIELD_PATTERN}(?![^,]){_UNQUOTED_FIELDS_PATTERN})*+\z"

_UPPERCASE_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.isupper()
)


def decode_record(raw: str) -> Column:
    """Decode the raw bytes of a header or record to a string."""
    return F.decode(F.expr(raw), ENCODING)


def has_valid_quoting(record: Column) -> Column:
    """Check that quotes and line breaks occur only within properly quoted fields."""
    return record.rlike(_RECORD_PATTERN)


def count_fields(record: Column) -> Column:
    """Count the fields in a record with valid quoting."""
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return F.array_size(F.split(stripped, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a record with valid quoting into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_raw_fields``."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def fields(record: Column) -> Column:
    """Return a record's unquoted field values, or null if its quoting is malformed."""
    is_plain = ~record.contains('"') & ~record.contains("\r") & ~record.contains("\n")
    field_values = F.transform(split_raw_fields(record), unquoted)
    return F.when(is_plain, F.split(record, ",")).when(
        has_valid_quoting(record), field_values
    )


def parse_header(header: Column) -> Column:
    """Parse a header into column names: trim, lowercase, replace spaces with underscores and remove ( ) /."""

    def normalize_name(field: Column) -> Column:
        trimmed = F.regexp_replace(unquoted(field), r"(?U)\A\s+|\s+\z", "")
        return F.translate(
            trimmed, _UPPERCASE_LETTERS + " ()/", _UPPERCASE_LETTERS.lower() + "_"
        )

    return F.transform(split_raw_fields(header), normalize_name)


def parse_fields(field_values: str, data_type: str) -> Column:
    """Cast a SQL array of field values to a staging type. Missing, malformed or out-of-range values become null.

    Using one expression per field would make the generated method too large for the JVM to compile.
    """
    valid_predicate, value_expr = {
        "string": (f"NOT IN {MISSING_TOKENS}", "field"),
        "double": (f"RLIKE r'{_FINITE_NUMBER_PATTERN}'", "field"),
        "bigint": (f"RLIKE r'{_INTEGER_PATTERN}'", "substring_index(field, '.', 1)"),
        "timestamp_ntz": (
            f"RLIKE r'{_TIMESTAMP_PATTERN}'",
            f"regexp_replace(field, r'{_TIMESTAMP_PATTERN}', '$3-$1-$2 $4')",
        ),
    }[data_type]
    parse_expr = f"CASE WHEN field {valid_predicate} THEN try_cast({value_expr} AS {data_type}) END"
    return F.expr(f"transform({field_values}, field -> {parse_expr})")
