"""Test column expressions against exact arithmetic and calendar dates."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starwright.functions import csv, numbers, text
from starwright.functions.dates import date_from_key
from starwright.functions.hashes import row_hash_sql


def evaluate_expression(spark, schema, rows, expression):
    input_df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [value for (value,) in input_df.select(expression).collect()]


def test_percent_avoids_double_rounding(spark):
    rows = [(54_945, 100_000), (5_495, 10_000), (549_499_999_999, 10**12), (1, 0)]
    rates = evaluate_expression(
        spark, "part long, whole long", rows, numbers.percent("part", "whole")
    )
    assert rates == [Decimal("54.9"), Decimal("55.0"), Decimal("54.9"), None]


def test_ratios_near_rounding_ties_match_exact_fractions(spark):
    rng = random.Random(0)
    rows = []
    for _ in range(500):
        count = 2 * rng.randint(1, 10 ** rng.randint(1, 12))
        tie = (2 * rng.randint(-9_999, 9_999) + 1) * count // 2
        rows.append((Decimal(tie + rng.randint(-1, 1)) / 100, count))
    cents = (Fraction(total) * 100 / count for total, count in rows)
    expected = [
        Decimal(math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1))
        / 100
        for exact in cents
    ]
    assert (
        evaluate_expression(
            spark, "total decimal(22,2), n long", rows, numbers.ratio("total", "n")
        )
        == expected
    )


@pytest.mark.parametrize("precision, scale", [(10, 2), (12, 2), (6, 4)])
def test_doubles_are_cast_and_validated_using_shortest_decimal_repr(
    spark, precision, scale
):
    target_type = f"decimal({precision},{scale})"
    limit = 10 ** (precision - scale)
    bound = limit - 0.5 * 10**-scale
    doubles = [
        1.005,
        -1.005,
        2.675,
        0.00005,
        59.99,
        59.99000168,
        -0.0,
        5e-324,
        bound,
        math.nextafter(bound, 0),
        -bound,
    ]
    expected = []
    for value in doubles:
        rounded = Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP
        )
        in_range = abs(rounded) < limit
        expected.append(
            (
                rounded if in_range else None,
                not in_range,
                rounded != Decimal(repr(value)),
            )
        )
    result_col = F.struct(
        numbers.to_type("x", target_type),
        F.expr(numbers.overflows("x", target_type)),
        F.expr(numbers.has_excess_places("x", target_type)),
    )
    assert [
        tuple(row)
        for row in evaluate_expression(spark, "x double", doubles, result_col)
    ] == expected


def test_zipcodes_are_formatted_without_scientific_notation(spark):
    expected = {
        725.0: "725",
        -0.0: "0",
        725.5: "725.5",
        1e7: "10000000",
        1e20: "1" + "0" * 20,
        1e-5: "0.00001",
    }
    expected |= dict.fromkeys([math.nan, -math.inf, None])
    assert evaluate_expression(
        spark, "x double", expected, numbers.format_plain_number("x")
    ) == list(expected.values())


def test_date_from_key_parses_only_valid_dates(spark):
    def parse_date_key(key):
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10_000 + mmdd
        for year in (-2016, 0, 999, 1900, 2000, 2015, 9999, 10_000)
        for mmdd in range(1_400)
    ]
    assert evaluate_expression(spark, "date_id int", keys, date_from_key()) == [
        parse_date_key(key) for key in keys
    ]


def test_header_names_are_normalized(spark):
    header = ' Days for shipping (real) ,"A/B, ""C""",ÉTAT,'
    names = evaluate_expression(
        spark, "header string", [header], csv.parse_header(F.col("header"))
    )
    assert names == [["days_for_shipping_real", 'ab,_"c"', "état", ""]]


def test_quoting_validation_handles_very_long_records(spark):
    field = '"' + 'a"",' * 200_000
    assert evaluate_expression(
        spark, "r string", [field + '"', field], csv.has_valid_quoting(F.col("r"))
    ) == [True, False]


def test_mojibake_is_repaired(spark):
    # The first string is deliberately decoded with the wrong encoding.
    names = ["Tromsø-Øst".encode().decode("latin-1"), "Tromsø Øst", "Łódź", " - "]
    normalized = evaluate_expression(
        spark,
        "name string",
        names,
        text.normalize_alphanumeric(text.fix_mojibake("name")),
    )
    assert normalized == ["tromsoost", "tromsoost", "lodz", None]


def test_row_hash_distinguishes_null_positions(spark):
    rows = [(0.0, None), (-0.0, None), (None, 0.0)]
    zero, negative_zero, swapped = evaluate_expression(
        spark, "a double, b double", rows, F.expr(row_hash_sql("ab"))
    )
    assert zero == negative_zero != swapped
