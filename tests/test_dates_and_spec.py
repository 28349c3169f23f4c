"""Calendar helpers, lookback intervals and parameter rules (no Spark)."""

from __future__ import annotations

import datetime as dt

import pytest

from slopewise.functions import dates, fits
from slopewise.operators.periods import lookback_intervals
from slopewise.spec import TrendSpec, check_spec, num_windows

D = dt.date


@pytest.mark.parametrize("day,months,want", [
    (D(2024, 3, 31), -1, D(2024, 2, 29)), (D(2023, 3, 31), -1, D(2023, 2, 28)),
    (D(2024, 6, 30), -1, D(2024, 5, 30)), (D(2024, 1, 15), -13, D(2022, 12, 15)),
    (D(2019, 3, 31), -2, D(2019, 1, 31)), (D(2022, 1, 31), 6, D(2022, 7, 31)),
])
def test_add_months_clamps_to_month_end(day, months, want):
    assert dates.add_months(day, months) == want


def test_two_single_steps_differ_from_one_double_step():
    once = dates.add_months(D(2019, 3, 31), -2)
    twice = dates.add_months(dates.add_months(D(2019, 3, 31), -1), -1)
    assert (once, twice) == (D(2019, 1, 31), D(2019, 1, 28))


@pytest.mark.parametrize("value", [D(2024, 6, 1), dt.datetime(2024, 6, 1, 23, 59), "2024-06-01", "'2024-06-01'"])
def test_as_date_accepts_dates_timestamps_and_text(value):
    assert dates.as_date(value) == D(2024, 6, 1)


@pytest.mark.parametrize("value", ["2024/06/01", "20240601", "2024-6-1", None, 20240601])
def test_as_date_rejects_other_forms(value):
    with pytest.raises(ValueError):
        dates.as_date(value)


@pytest.mark.parametrize("text,ok", [("2024-02-29", True), ("2023-02-29", False), ("2024-13-01", False),
                                     ("2024/05/31", False), (None, False), ("2024-05-31 ", False)])
def test_iso_day_check(text, ok):
    assert dates.is_iso_day(text) is ok


def test_utc_micros():
    assert dates.utc_timestamp_micros(dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)) == 86_400_000_000


def test_lookback_intervals_merge_only_overlaps():
    anchors = dates.snapshot_anchors(D(2024, 6, 30), 4)
    assert lookback_intervals(anchors, 7, "daily") == [
        (D(2024, 3, 24), D(2024, 3, 30)), (D(2024, 4, 24), D(2024, 4, 30)),
        (D(2024, 5, 24), D(2024, 5, 30)), (D(2024, 6, 24), D(2024, 6, 30))]
    assert lookback_intervals(dates.snapshot_anchors(D(2024, 6, 1), 4), 7, "monthly") == [
        (D(2023, 9, 1), D(2024, 6, 30))]
    assert lookback_intervals([D(2024, 6, 30), D(2024, 5, 30)], 40, "daily") == [(D(2024, 4, 21), D(2024, 6, 30))]


def test_window_counts_and_rules():
    assert num_windows(7, 3, 2) == 3 and num_windows(7, 3, 0) == 1 and num_windows(90, 7, 7) == 12
    assert num_windows(7, 2, 2) == 3 and num_windows(12, 3, 3) == 4
    assert check_spec("monthly", 7, 3, 2) is None
    assert check_spec("Monthly", 7, 3, 2) == "bad_mode"
    assert check_spec("daily", 7, 8, 2) == "window_exceeds_range"
    spec = TrendSpec("daily", 90, 7, 7)
    assert spec.window_lags(11) == list(range(77, 84))


@pytest.mark.parametrize("n", range(2, 12))
def test_closed_form_constants(n):
    xs = list(range(n))
    mean = sum(xs) / n
    assert fits.c(n) == pytest.approx(2 * sum((x - mean) ** 2 for x in xs))
    assert sum(fits.position_weights(n)) == 0
