"""Expressions for order dates, YYYYMMDD date keys and shipping delays. None depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_day() -> Column:
    """Cast a staged line's order timestamp to a date."""
    return F.expr("CAST(order_date_dateorders AS date)")


def date_key(date_expr: str) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def date_from_key(key: str = "date_id") -> Column:
    """Convert a YYYYMMDD key to a date, or null if it is not a valid date with a four-digit year.

    The date is computed as an offset from 1 January, which never throws; an invalid day rolls into another month.
    """
    date_expr = f"date_add(add_months(make_date({key} div 10000, 1, 1), int({key} div 100 % 100 - 1)), int({key} % 100 - 1))"
    return F.expr(f"""CASE WHEN {key} BETWEEN 10000101 AND 99991231
                  AND {key} div 100 % 100 BETWEEN 1 AND 12
                  AND ({key} % 100 BETWEEN 1 AND 28 OR day({date_expr}) = {key} % 100)
                 THEN {date_expr}
            END""")


def month_name(year: str = "year", month: str = "month") -> Column:
    """Return the month's full English name."""
    return F.expr(f"date_format(make_date({year}, {month}, 15), 'MMMM')")


def delay_days() -> Column:
    """Return actual minus scheduled shipping days, as a decimal so that neither the value nor its sum overflows."""
    return F.expr(
        "CAST(days_for_shipping_real AS decimal(19,0)) - days_for_shipment_scheduled"
    )
