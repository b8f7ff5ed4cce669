"""Casts from staged doubles to warehouse decimals, and ratios that avoid double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
PERCENT_TYPE = "decimal(18,1)"

# Number of decimal places needed to format the smallest positive double.
_DOUBLE_PLACES = 325


def _precision_and_scale(decimal_type: str) -> tuple[int, int]:
    precision, scale = (
        decimal_type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    return int(precision), int(scale)


def to_type(value: str, data_type: str) -> Column:
    """Cast to ``data_type``, rounding half away from zero. Non-finite or out-of-range values become null.

    Spark rounds a double from its shortest decimal representation, so 1.005 becomes 1.01.
    """
    return F.expr(f"try_cast({value} AS {data_type})")


def to_money(value: str) -> Column:
    """Cast a staged amount to the fact table's money type, rounded to the cent."""
    return to_type(value, MONEY_TYPE)


def overflows(value: str, data_type: str) -> str:
    """Build a SQL predicate for whether ``to_type`` would overflow; null for null input. Much cheaper than casting."""
    if data_type == "int":
        return f"({value} NOT BETWEEN {-(2**31)} AND {2**31 - 1})"
    precision, scale = _precision_and_scale(data_type)
    overflow_threshold = Decimal(10) ** (precision - scale) - Decimal("0.5").scaleb(
        -scale
    )
    # Spark orders NaN above every number, so this also catches NaN.
    return f"(abs({value}) >= {overflow_threshold}D)"


def has_excess_places(value: str, data_type: str) -> str:
    """Build a SQL predicate for whether an in-range value has more decimal places than the type's scale."""
    if data_type == "int":
        return "false"
    _, scale = _precision_and_scale(data_type)
    return f"(rint({value} * 1e{scale}) / 1e{scale} != {value})"


def format_plain_number(value: str) -> Column:
    """Format a double without scientific notation or a trailing ``.0``. Non-finite values become null."""
    return F.expr(
        f"""CASE WHEN abs({value}) < 1e15 AND {value} = rint({value}) THEN string(bigint({value}))
                 WHEN abs({value}) < double('Infinity') THEN format_number({value}, '0.{"#" * _DOUBLE_PLACES}')
            END"""
    )


def ratio(numerator: str, denominator: str, data_type: str = TOTAL_TYPE) -> Column:
    """Return the exact quotient rounded once, half away from zero, or null if the denominator is 0.

    Decimal division already rounds its result, and double rounding can go the wrong way near a tie.
    To avoid this, the quotient is first truncated exactly to one place beyond the target scale.
    """
    _, scale = _precision_and_scale(data_type)
    dividend = f"CAST({numerator} AS decimal(36,4))"
    divisor = f"CAST({denominator} AS decimal(24,2))"
    remainder = f"try_mod({dividend}, {divisor} * {Decimal(1).scaleb(-scale - 1)})"
    return F.expr(
        f"try_cast(try_divide({dividend} - {remainder}, {divisor}) AS {data_type})"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to one decimal place."""
    return ratio(f"CAST({numerator} AS decimal(32,4)) * 100", denominator, PERCENT_TYPE)


def mean_percent(value: str) -> Column:
    """Aggregate the non-null values to their exact mean times 100, rounded to one decimal place."""
    return percent(f"sum({value})", f"count({value})")


def total(value: str) -> Column:
    """Sum the non-null amounts and cast the result to the marts' money type."""
    return F.expr(f"CAST(sum({value}) AS {TOTAL_TYPE})")


def sum_or_zero(value: str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({value}), 0) AS {data_type})")
