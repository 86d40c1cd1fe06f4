from datetime import date, datetime

from dateutil.easter import easter

from gleanery.functions import dates
from gleanery.session import setting
from tests.support import assert_column_cases


def test_parse_day_first(spark):
    valid_cases = [("1/2/2024", date(2024, 2, 1)), ("29/02/2024", date(2024, 2, 29))]
    invalid_inputs = [
        "29/2/2023",
        "2024-02-01",
        "1/2/24",
        "1/13/2024",
        "1/1/0000",
        "1/2/2024\n",
        "x1/2/2024",
        "",
        None,
    ]
    assert_column_cases(
        spark,
        dates.parse_day_first,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_month_name(spark):
    cases = [
        ("março/2023", date(2023, 3, 1)),
        ("Março/2023", None),
        ("marco/2023", None),
        ("maio/23", None),
    ]
    assert_column_cases(spark, dates.parse_month_name, cases)


def test_easter_sunday_matches_dateutil(spark):
    assert_column_cases(
        spark,
        dates.easter_sunday,
        [(year, easter(year)) for year in range(1583, 4100)],
        "year int",
    )


def test_hour_start_ignores_session_time_zone(spark):
    dst_gap_cases = [(datetime(2024, 3, 31, 2, 30, 5), datetime(2024, 3, 31, 2))]
    with setting(spark, "spark.sql.session.timeZone", "Europe/Rome"):
        assert_column_cases(
            spark, dates.hour_start, dst_gap_cases, "stamp timestamp_ntz"
        )
