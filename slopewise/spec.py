"""Parameters of a trend-feature job and their validation.

A job looks back ``feature_range`` periods (days or months) from an anchor,
cuts that lookback into ``num_windows`` windows of ``window_size`` periods
whose starts are ``stride_size`` periods apart, and repeats this for
``num_snapshots`` anchors one calendar month apart.
"""

from __future__ import annotations

from dataclasses import dataclass

MODES = ("monthly", "daily")

# Validation rules in the order they are checked; the first failure wins.
RULE_ORDER = (
    "bad_mode",
    "range_too_small",
    "negative_stride",
    "window_too_small",
    "window_exceeds_range",
    "no_snapshots",
)


class InvalidSpec(ValueError):
    """Raised before any Spark job runs when the parameters cannot work."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


def check_spec(mode, feature_range, window_size, stride_size, num_snapshots=1):
    """Return the reason code of the first broken rule, or None."""
    if mode not in MODES:
        return "bad_mode"
    if feature_range < 2:
        return "range_too_small"
    if stride_size < 0:
        return "negative_stride"
    if window_size < 2:
        return "window_too_small"
    if window_size > feature_range:
        return "window_exceeds_range"
    if num_snapshots < 1:
        return "no_snapshots"
    return None


def num_windows(feature_range: int, window_size: int, stride_size: int) -> int:
    """Number of whole windows: 1 when the stride is 0, else floor((R-W)/S)+1."""
    if stride_size == 0:
        return 1
    return (feature_range - window_size) // stride_size + 1


@dataclass(frozen=True)
class TrendSpec:
    """Lookback and window parameters of one trend-feature job.

    ``start_period`` only shifts the window labels (``_wm<j+P>``); values are
    unchanged.
    """

    mode: str = "monthly"
    feature_range: int = 7
    window_size: int = 3
    stride_size: int = 2
    start_period: int = 0
    num_snapshots: int = 1

    def __post_init__(self):
        reason = check_spec(
            self.mode, self.feature_range, self.window_size, self.stride_size, self.num_snapshots
        )
        if reason is not None:
            raise InvalidSpec(reason, repr(self))

    @property
    def num_windows(self) -> int:
        return num_windows(self.feature_range, self.window_size, self.stride_size)

    def window_lags(self, j: int) -> list[int]:
        """Lags covered by window ``j``; lag 0 is the newest period."""
        start = j * self.stride_size
        return list(range(start, start + self.window_size))

    def label(self, j: int) -> int:
        return j + self.start_period

    def with_snapshots(self, n: int) -> "TrendSpec":
        return TrendSpec(
            self.mode, self.feature_range, self.window_size, self.stride_size, self.start_period, n
        )
