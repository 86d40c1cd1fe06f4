import math
import random
from decimal import Decimal
from fractions import Fraction

from gleanery.functions import numbers
from tests.support import assert_column_cases


def test_parse_decimal_comma_requires_full_match(spark):
    valid_cases = [
        ("38,16", Decimal("38.16")),
        ("-5,5", Decimal("-5.50")),
        ("40", Decimal(40)),
    ]
    invalid_inputs = [
        "1.234,5",
        "1,234",
        "5,",
        "5\n",
        "1e3",
        "9" * 13,
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "",
        None,
    ]
    assert_column_cases(
        spark,
        numbers.parse_decimal_comma,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_money(spark):
    cases = [
        ("R$\xa01.234,56", Decimal("1234.56")),
        ("33", Decimal(33)),
        ("-3", None),
        ("sob consulta", None),
    ]
    assert_column_cases(spark, numbers.parse_money, cases)


def test_find_money_extracts_first_amount(spark):
    sixteen_digits = "9" + ".999" * 5
    cases = [
        ("PG 1.234,56 7,00", Decimal("1234.56")),
        ("1234,56", Decimal("234.56")),
        (f"{sixteen_digits},99", Decimal("9" * 16 + ".99")),
        (f"9{sixteen_digits},99", None),
        ("12,3", None),
    ]
    assert_column_cases(spark, numbers.find_money, cases)


def test_find_and_parse_integer(spark):
    assert_column_cases(
        spark,
        numbers.find_integer,
        [("da 1.040,50 m²", 1040), ("1" * 16 + " 5", None), ("n/d", None)],
    )
    assert_column_cases(
        spark,
        numbers.parse_integer,
        [("-7", -7), ("7.0", None), (" 7", None), ("9" * 10, None)],
    )


def test_finite_or_null(spark):
    cases = [
        (1.5, 1.5),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    assert_column_cases(spark, numbers.finite_or_null, cases, "x double")


def test_scaled_ratio_rounds_half_up(spark):
    cases = [
        (1, 8, 13),
        (1, 3, 33),
        (2, 3, 67),
        (201, 200, 101),
        (0, 5, 0),
        (1, 0, None),
    ]
    assert_column_cases(
        spark, lambda a, b: numbers.scaled_ratio(a, b, 100), cases, "a bigint, b bigint"
    )


def test_rounded_quotient_is_exact(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**6), 10**6)) / 100, rng.choice([-8, 3, 40, 200]))
        for _ in range(300)
    ]
    just_below_tie = (Decimal("49999999999.99"), 10**13)

    def expected_quotient(a, b):
        exact = Fraction(a) / b * 100
        return (
            Decimal(math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1))
            / 100
        )

    cases = [(a, b, expected_quotient(a, b)) for a, b in [*pairs, just_below_tie]]
    cases += [(Decimal(1), 0, None), (None, 1, None)]
    assert_column_cases(
        spark,
        lambda a, b: numbers.rounded_quotient(a, b, 2),
        cases,
        "a decimal(38,2), b bigint",
    )
