from datetime import date, datetime

import pytest

from reelmart.functions import dates
from reelmart.functions.dates import timestamp_ntz_literal


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def test_day_differences_use_calendar_days(value_of):
    start = datetime(2005, 5, 1, 23, 59)
    end = datetime(2005, 5, 2, 0, 1)
    assert (
        value_of(
            dates.days_between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
        )
        == 1
    )
    assert (
        value_of(dates.days_until(timestamp_ntz_literal(end), date(2005, 5, 1))) == -1
    )


def test_hour_start_does_not_shift_time_in_dst_gap(value_of):
    dst_gap_time = timestamp_ntz_literal(datetime(2005, 4, 3, 2, 30))
    assert value_of(dates.hour_start(dst_gap_time)) == datetime(2005, 4, 3, 2)


def test_month_and_weekday_use_wall_clock_time(value_of):
    end_of_year = timestamp_ntz_literal(datetime(2005, 12, 31, 23, 59, 59, 999999))
    assert (
        value_of(dates.format_month(dates.truncate_to_month(end_of_year))) == "2005-12"
    )
    assert value_of(dates.weekday_name(dates.weekday_index(end_of_year))) == "Saturday"


@pytest.mark.parametrize(
    ("months_later", "expected"),
    [(0, date(2006, 1, 1)), (-1, date(2005, 12, 1)), (12, date(2007, 1, 1))],
)
def test_month_start_handles_year_boundaries(months_later, expected):
    assert dates.month_start(date(2006, 1, 31), months_later) == expected
