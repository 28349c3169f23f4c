"""Closed forms of least-squares fits over equally spaced points.

Every window holds ``W`` consecutive lags on a shared time axis
``x_k = R - k`` (lag 0 is the newest period and has the largest x). Because
the x values are fixed integers, the slope and intercept of a window are
integer-weighted sums of its y values divided by one integer. Computing them
this way avoids subtracting large, nearly equal sums (``W*Sxy - Sx*Sy``) and,
for decimal or integer inputs, lets the numerator be exact so that the only
rounding is the final division.

For window j (lags jS .. jS+W-1, position i = 0 newest):

    c(n)     = n(n^2-1)/6
    N_j      = sum_i (W-1-2i) * y_(jS+i)
    X_j      = 2(R-jS) - (W-1)               twice the mean x of the window
    velo_m_j = N_j / c(W)
    velo_b_j = (2 c(W) Sy_j - W X_j N_j) / (2 W c(W))

The acceleration fit applies the same algebra to the points
``(u_j, v_j) = (K-j, velo_m_j)``:

    A        = sum_j (K-1-2j) N_j
    accel_m  = A / (c(W) c(K))
    accel_b  = (2 c(K) sum_j N_j - K(K+1) A) / (2 K c(W) c(K))
"""

from __future__ import annotations


def c(n: int) -> int:
    """n(n^2-1)/6: twice the sum of squared deviations of 0..n-1 from their mean."""
    return n * (n * n - 1) // 6


def position_weights(n: int) -> list[int]:
    """Weights (n-1-2i) for i = 0..n-1; they sum to zero."""
    return [n - 1 - 2 * i for i in range(n)]


def window_x(feature_range: int, lags: list[int]) -> list[int]:
    return [feature_range - k for k in lags]


def twice_mean_x(feature_range: int, first_lag: int, window_size: int) -> int:
    return 2 * (feature_range - first_lag) - (window_size - 1)


def sum_x(values: list[int]) -> int:
    return sum(values)


def sum_x2(values: list[int]) -> int:
    return sum(v * v for v in values)
