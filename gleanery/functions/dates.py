"""Date parsing, timestamp conversion and movable holidays. Invalid input returns null."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import ColumnOrName, as_column
from gleanery.functions.text import extract_group

PORTUGUESE_MONTHS = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()

_DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a day-first date such as ``1/2/2024`` or ``01/02/2024``."""
    # Casting year-month-day is faster than parsing with a date format, and ignores the session's parser policy.
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.when(
        as_column(text).rlike(_DAY_FIRST_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_month_name(text: ColumnOrName, separator: str = "/") -> Column:
    """Parse a Portuguese month and year, such as ``julho/2023``, as the first day of that month."""
    pattern = rf"^({'|'.join(PORTUGUESE_MONTHS)}){separator}(?!0000)([0-9]{{4}})\z"
    month = F.find_in_set(
        extract_group(text, pattern, 1), F.lit(",".join(PORTUGUESE_MONTHS))
    )
    return F.make_date(extract_group(text, pattern, 2).cast("int"), month, F.lit(1))


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return a TIMESTAMP_NTZ literal shared by all rows of a load: ``loaded_at``, or the current UTC time."""
    timestamp = (loaded_at or datetime.now(UTC)).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def hour_start(stamp: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would convert through the session time zone."""
    return F.expr(
        f"make_timestamp_ntz(year({stamp}), month({stamp}), day({stamp}), hour({stamp}), 0, 0)"
    )


def ntz_to_instant_sql(stamp: str) -> str:
    """Build SQL that reads a TIMESTAMP_NTZ as UTC. A cast would use the session time zone, which may have DST shifts."""
    return (
        f"timestamp_seconds(cast({stamp} - TIMESTAMP_NTZ'1970-01-01' as decimal(20,6)))"
    )


def instant_to_ntz_sql(instant: str) -> str:
    """Build SQL for the inverse of ``ntz_to_instant_sql``."""
    return f"(TIMESTAMP_NTZ'1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({instant}))"


def easter_sunday(year: str) -> Column:
    """Return Gregorian Easter, the Sunday after the paschal full moon, for a year given as a SQL expression."""
    metonic_year = f"({year} % 19)"
    century = f"({year} div 100)"
    century_correction = f"{century} - {century} div 4 - (8 * {century} + 13) div 25"
    moon_offset = f"int((19 * {metonic_year} + 15 + {century_correction}) % 30)"
    moon_correction = (
        f"int({moon_offset} = 29 OR {moon_offset} = 28 AND {metonic_year} > 10)"
    )
    return F.expr(
        f"next_day(make_date({year}, 3, 21) + {moon_offset} - {moon_correction}, 'SUN')"
    )
