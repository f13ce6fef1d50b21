from datetime import UTC, date, datetime, timedelta

import pytest

from funnelmill.days import Days
from funnelmill.errors import InvalidParameter
from tests.comparison import rows_of
from tests.tables import make_df


@pytest.mark.parametrize(
    "value", ["2025-02-30", "yesterday", "", None, 20251211, datetime(2025, 12, 11, 8)]
)
def test_rejects_invalid_dates(value):
    with pytest.raises(InvalidParameter):
        Days([value])


@pytest.mark.parametrize("count", [0, -3, 1.5, "30", True, None])
def test_day_count_must_be_positive_integer(count):
    with pytest.raises(InvalidParameter):
        Days.before("2025-12-12", count)


def test_between_is_inclusive_and_rejects_reversed_range():
    assert list(Days.between("2024-02-28", "2024-03-01")) == [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    with pytest.raises(InvalidParameter):
        Days.between("2024-03-01", "2024-02-28")


def test_before_ends_on_previous_day():
    assert list(Days.before("2025-01-01", 2)) == [
        date(2024, 12, 30),
        date(2024, 12, 31),
    ]
    earliest = datetime.now(UTC)
    days = Days.before(None, 1)
    latest = datetime.now(UTC)
    assert earliest.date() <= days.last + timedelta(days=1) <= latest.date()


def test_days_are_split_by_month():
    assert [
        len(month) for month in Days.between("2025-10-30", "2025-12-01").by_month()
    ] == [2, 30, 1]


def test_non_contiguous_date_filter_matches_only_selected_days(spark):
    timestamps = [
        "2025-01-01 00:00",
        "2025-01-02 12:00",
        "2025-01-03 23:59:59.999999",
        "2025-01-04 00:00",
        None,
    ]
    df = make_df(
        spark, {"n": "int", "at": "timestamp_ntz"}, list(enumerate(timestamps))
    )
    assert rows_of(df.where(Days(["2025-01-03", "2025-01-01"]).hold("at")), "n") == [
        (0,),
        (2,),
    ]
    assert df.where(Days([]).hold("at")).isEmpty()
