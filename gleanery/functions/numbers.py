"""Decimal-comma number parsing and division with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import ColumnOrName
from gleanery.functions.text import SPACE_PATTERN, extract_group, remove

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_finite(name: str) -> Column:
    """Check whether a value is neither NaN nor infinite (Spark orders NaN above infinity). Null returns null."""
    return F.expr(f"abs({name}) < double('inf')")


def finite_or_null(name: str) -> Column:
    return F.when(is_finite(name), F.col(name))


def parse_decimal_comma(text: ColumnOrName, signed: bool = True) -> Column:
    """Parse an amount such as ``38,16``, with up to 12 integer digits and 2 decimals. Other text returns null."""
    sign = "-?" if signed else ""
    return _cast_to_money(
        extract_group(text, rf"^{sign}[0-9]{{1,12}}(,[0-9]{{1,2}})?\z", 0)
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse a price such as ``R$ 1.234,56``; null if the text contains anything else."""
    return parse_decimal_comma(remove(text, rf"R\$|[.{SPACE_PATTERN}]"), signed=False)


def find_money(text: ColumnOrName) -> Column:
    """Extract the first amount of the form ``1.234,56`` from a longer text."""
    return _cast_to_money(
        F.replace(
            extract_group(text, r"[0-9]{1,3}(?:\.[0-9]{3})*+,[0-9]{2}", 0), F.lit(".")
        )
    )


def find_integer(text: ColumnOrName) -> Column:
    """Extract the first integer, ignoring ``.`` thousands separators; null if it has more than 15 digits."""
    return extract_group(
        F.replace(text, F.lit(".")), r"^[^0-9]*+([0-9]{1,15}+)(?![0-9])"
    ).cast("bigint")


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse the whole text as an integer; null if it is malformed or overflows ``data_type``."""
    return extract_group(text, r"^-?[0-9]+\z", 0).try_cast(data_type)


def _cast_to_money(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY_TYPE)


def scaled_ratio(count: str, total: str, scale: int) -> Column:
    """Compute ``scale * count / total``, rounded half up, for non-negative integer SQL expressions.

    Integer arithmetic resolves ties exactly, unlike rounding a double. A zero total returns null.
    """
    return F.expr(f"({scale}L * ({count}) + ({total}) div 2) div nullif({total}, 0)")


def rounded_quotient(dividend: str, divisor: str, places: int) -> Column:
    """Divide two decimal or integer SQL expressions, rounding half away from zero.

    Spark's decimal division already rounds, so a quotient just below a tie can be rounded up twice.
    Multiplying back, which is exact, detects this case. A zero divisor returns null.
    """
    numerator = f"(abs({dividend}) * {2 * 10**places}BD + abs({divisor}))"
    denominator = f"(nullif(abs({divisor}), 0) * 2BD)"
    estimate = f"cast({numerator} / {denominator} as decimal(30,0))"
    unscaled = f"cast({estimate} - if({estimate} * {denominator} > {numerator}, 1BD, 0BD) as decimal(30,0))"
    sign = f"if((({dividend}) < 0) = (({divisor}) < 0), 1BD, -1BD)"
    return F.expr(
        f"cast({unscaled} * {sign} * {10**-places:.{places}f}BD as decimal(28,{places}))"
    )
