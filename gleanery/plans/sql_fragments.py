"""DuckDB SQL fragments shared by the ``sql`` modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def nearest(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    return f"(sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))))"


def from_cents(cents: str) -> str:
    return f"(({cents})::DECIMAL(30,0) * 0.01)::DECIMAL(28,2)"


def parse_day_first_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     AND NOT ends_with({expr}, '0000')
                    THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"""
