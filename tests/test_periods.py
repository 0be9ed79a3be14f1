from datetime import date, datetime
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tripmart.periods import Period, parse_date, parse_moment


@pytest.mark.parametrize(
    "text",
    [None, "", "2022-1-1", "20220101", "2022-02-30", "2022-01-01 10:00", " 2022-01-01"],
)
def test_parse_date_rejects_missing_and_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_parse_moment_defaults_to_midnight_and_rejects_time_zones():
    assert (
        parse_moment("2022-02-15")
        == parse_moment(date(2022, 2, 15))
        == datetime(2022, 2, 15)
    )
    assert parse_moment("2022-02-15 12:00") == datetime(2022, 2, 15, 12)
    with pytest.raises(ValueError, match="without a zone"):
        parse_moment("2022-02-15T12:00:00+01:00")


def test_of_months_includes_start_and_end_months():
    assert Period.of_months("2019-12-15", "2020-02-01") == Period.of(
        "2019-12-01", "2020-03-01"
    )
    with pytest.raises(ValueError, match="ends before"):
        Period.of_months("2020-01-20", "2020-01-10")


def test_widened_preserves_day_aligned_bounds():
    assert Period.of("2022-01-01 10:00", "2022-01-03").widened("day") == Period.of(
        "2022-01-01", "2022-01-03"
    )


@given(
    st.lists(
        st.datetimes(datetime(2019, 1, 1), datetime(2021, 1, 1)),
        min_size=2,
        max_size=2,
        unique=True,
    ),
    st.sampled_from(["day", "month"]),
)
def test_split_covers_period_without_gaps_or_overlaps(bounds, grain):
    period = Period(*sorted(bounds))
    windows = period.split(grain)
    assert (windows[0].start, windows[-1].end) == (period.start, period.end)
    assert all(earlier.end == later.start for earlier, later in pairwise(windows))
    assert all(
        window.widened(grain) == Period.around(window.start, grain)
        for window in windows
    )
