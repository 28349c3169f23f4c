"""Velocity and acceleration features over the lags of one row.

Velocity is the least-squares slope of a measure within each sliding window
of lags; acceleration is the slope of those velocities across windows. All
features of all measures are plain column arithmetic over one row, so they
are computed in projections after the lag table's aggregation, with no
further shuffle. See :mod:`slopewise.functions.fits` for the closed forms.

Decimal and integer measures are computed exactly in integer units (cents
for money) and divided once at the end, so the only rounding is that final
division. Floating measures are computed in double with the same formulas.
Missing and NaN lags count as zero.

The arithmetic is written as Spark SQL expression text, one string per
output column, which Spark parses on the JVM side; a feature table has
hundreds of such columns and building them node by node from Python would
cost more than running the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions.fits import c, position_weights, twice_mean_x, window_x
from slopewise.functions.names import quoted
from slopewise.operators.lags import lag_name
from slopewise.spec import TrendSpec

FAMILIES = ("velo_m", "velo_b", "accel_m", "accel_b")
VELOCITY_SUMS = ("xy", "x", "x2", "y", "y2")
ACCEL_SUMS = ("xy", "x", "x2", "y", "y2")

_MAX_EXACT_SCALE = 6
BIGGEST_EXACT = 2**63 - 1


def _exact_scale(dtype: T.DataType) -> int | None:
    if isinstance(dtype, T.DecimalType) and dtype.scale <= _MAX_EXACT_SCALE:
        return dtype.scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    if isinstance(dtype, T.NumericType):
        return None
    raise ValueError(f"trend features need numeric measures, got {dtype.simpleString()}")


def _digits(dtype: T.DataType) -> int:
    """Decimal digits to allow for in one lag value, in whole units.

    A lag is a sum, which Spark gives ten digits more than its measure. Three
    of them, a thousand full-size values in one lag, count here."""
    return dtype.precision - 7 if isinstance(dtype, T.DecimalType) else 13


def _add(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


class TrendColumns:
    """Builds feature columns for ``measures`` from wide lag columns
    ``<m>_tm<k>``. ``types`` maps each measure to the Spark type of its lag
    values. Methods ending in ``_sql`` return expression text; the others
    return Columns. ``prefix`` keeps the helper column names of several
    instances on one frame apart."""

    def __init__(self, spec: TrendSpec, measures: Sequence[str], types: dict[str, T.DataType], prefix: str = ""):
        self.spec = spec
        self.prefix = prefix
        self.measures = list(measures)
        self.scale = {m: _exact_scale(types[m]) for m in self.measures}
        self.K = spec.num_windows
        self.W = spec.window_size
        self.R = spec.feature_range
        # The numerators of both intercepts hold the largest factors of a value. Where
        # those could take whole units beyond a bigint, they are computed in decimal.
        W, K = self.W, self.K
        factor = max(2 * W * c(W) + self.R * W**3, W**2 * (2 * K * c(K) + K**3 * (K + 1) // 2) // 2)
        self.whole = {m: "DECIMAL(38,0)" if factor * 10 ** _digits(types[m]) > BIGGEST_EXACT else "BIGINT" for m in self.measures}

    # ---- values ---------------------------------------------------------

    def y(self, m: str, k: int) -> str:
        """Zero-filled lag value: whole units (bigint, or decimal where sums
        could outgrow that) for exact measures, else double."""
        raw = quoted(lag_name(m, k))
        s = self.scale[m]
        if s is None:
            return f"coalesce(nanvl(CAST({raw} AS DOUBLE), 0D), 0D)"
        units = raw if s == 0 else f"{raw} * {10**s}"
        return f"coalesce(CAST({units} AS {self.whole[m]}), 0L)"

    def as_double(self, m: str, num: str, den: int) -> str:
        """``num / den`` in double, with a single rounding for exact measures."""
        s = self.scale[m]
        if s is None:
            return f"({num}) / {float(den)!r}D" if den != 1 else f"({num})"
        return f"CAST({num} AS DOUBLE) / {float(den * 10**s)!r}D"

    def y_double(self, m: str, k: int) -> str:
        return self.as_double(m, self.y(m, k), 1)

    def numerator_expr(self, m: str, j: int) -> str:
        """N_j = sum of (W-1-2i) * y over window j, from the lag values."""
        lags = self.spec.window_lags(j)
        terms = [f"{self.y(m, k)} * {w}" for k, w in zip(lags, position_weights(self.W)) if w != 0]
        return _add(terms) if terms else "0L"

    def window_sum_expr(self, m: str, j: int) -> str:
        return _add([self.y(m, k) for k in self.spec.window_lags(j)])

    def _stat(self, kind: str, m: str, j: int) -> str:
        return f"_{self.prefix}{kind}{self.measures.index(m)}_{j}"

    def with_window_stats(self, df: DataFrame) -> DataFrame:
        """Add each window's numerator and sum as helper columns.

        Every feature reuses these, so computing them once in an inner
        projection keeps each expression small and evaluates each value once
        per row; the features then read the helper columns.
        """
        stats = []
        for m in self.measures:
            for j in range(self.K):
                stats.append(f"{self.numerator_expr(m, j)} AS {self._stat('n', m, j)}")
                stats.append(f"{self.window_sum_expr(m, j)} AS {self._stat('s', m, j)}")
        return df.selectExpr("*", *stats)

    def numerator(self, m: str, j: int) -> str:
        return self._stat("n", m, j)

    def window_sum(self, m: str, j: int) -> str:
        return self._stat("s", m, j)

    # ---- velocity -------------------------------------------------------

    def velo_m_sql(self, m: str, j: int) -> str:
        return self.as_double(m, self.numerator(m, j), c(self.W))

    def velo_b_sql(self, m: str, j: int) -> str:
        W, cw = self.W, c(self.W)
        X = twice_mean_x(self.R, j * self.spec.stride_size, W)
        num = f"({self.window_sum(m, j)} * {2 * cw} - {self.numerator(m, j)} * {W * X})"
        return self.as_double(m, num, 2 * W * cw)

    def velocity_sum_sql(self, kind: str, m: str, j: int) -> str:
        lags = self.spec.window_lags(j)
        xs = window_x(self.R, lags)
        if kind == "x":
            return f"{sum(xs)}L"
        if kind == "x2":
            return f"{sum(x * x for x in xs)}L"
        if kind == "y":
            return self.as_double(m, self.window_sum(m, j), 1)
        if kind == "xy":
            return self.as_double(m, _add([f"{self.y(m, k)} * {x}" for k, x in zip(lags, xs)]), 1)
        if kind == "y2":
            return self.sum_of_squares(m, [self.y(m, k) for k in lags], 1)
        raise ValueError(kind)

    def sum_of_squares(self, m: str, terms: list[str], den: int) -> str:
        """Sum of (t / den)^2 over ``terms``.

        For exact measures the squares are added as whole numbers in decimal,
        which is exact, and divided once in double; floating
        measures square and add in double.
        """
        s = self.scale[m]
        if s is None:
            d = f"{float(den)!r}D"
            return _add([f"(({t}) / {d}) * (({t}) / {d})" for t in terms])
        total = _add([f"CAST({t} AS DECIMAL(38,0)) * CAST({t} AS DECIMAL(38,0))" for t in terms])
        return f"CAST({total} AS DOUBLE) / {float(den * den * 10 ** (2 * s))!r}D"

    def velo_m_parts(self, m: str, j: int) -> tuple[Column, int]:
        """Numerator and integer denominator of ``velo_m``: for exact measures
        the numerator is a whole number, so averages over many rows can sum
        numerators exactly and divide once."""
        return F.col(self.numerator(m, j)), c(self.W) * self._unit(m)

    def accel_m_parts(self, m: str) -> tuple[Column, int]:
        if self.K < 2:
            return F.lit(0).cast("long"), 1
        return F.expr(self._accel_numerator(m)), c(self.W) * c(self.K) * self._unit(m)

    def is_exact(self, m: str) -> bool:
        return self.scale[m] is not None

    def _unit(self, m: str) -> int:
        s = self.scale[m]
        return 1 if s is None else 10**s

    # ---- acceleration ---------------------------------------------------

    def _accel_numerator(self, m: str) -> str:
        return _add([f"{self.numerator(m, j)} * {w}" for j, w in enumerate(position_weights(self.K)) if w != 0])

    def accel_m_sql(self, m: str) -> str:
        if self.K < 2:
            return "0D"
        return self.as_double(m, self._accel_numerator(m), c(self.W) * c(self.K))

    def accel_b_sql(self, m: str) -> str:
        K, cw, ck = self.K, c(self.W), c(self.K)
        if K < 2:
            return "CAST(NULL AS DOUBLE)"
        total = _add([self.numerator(m, j) for j in range(K)])
        num = f"({total} * {2 * ck} - {self._accel_numerator(m)} * {K * (K + 1)})"
        return self.as_double(m, num, 2 * K * cw * ck)

    def accel_sum_sql(self, kind: str, m: str) -> str:
        K, cw = self.K, c(self.W)
        if kind == "x":
            return f"{K * (K + 1) // 2}L"
        if kind == "x2":
            return f"{K * (K + 1) * (2 * K + 1) // 6}L"
        if kind == "y":
            return self.as_double(m, _add([self.numerator(m, j) for j in range(K)]), cw)
        if kind == "xy":
            return self.as_double(m, _add([f"{self.numerator(m, j)} * {K - j}" for j in range(K)]), cw)
        if kind == "y2":
            return self.sum_of_squares(m, [self.numerator(m, j) for j in range(K)], cw)
        raise ValueError(kind)

    # ---- named columns --------------------------------------------------

    def velo_m(self, m: str, j: int) -> Column:
        return F.expr(self.velo_m_sql(m, j))

    def velo_b(self, m: str, j: int) -> Column:
        return F.expr(self.velo_b_sql(m, j))

    def accel_m(self, m: str) -> Column:
        return F.expr(self.accel_m_sql(m))

    def accel_b(self, m: str) -> Column:
        return F.expr(self.accel_b_sql(m))

    def family_sql(self, name: str) -> list[str]:
        """``expr AS name`` texts of one output family, by measure then window."""
        lab = self.spec.label
        if name == "velo_m":
            return [f"{self.velo_m_sql(m, j)} AS {quoted(f'velo_m_window_{m}_wm{lab(j)}')}"
                    for m in self.measures for j in range(self.K)]
        if name == "velo_b":
            return [f"{self.velo_b_sql(m, j)} AS {quoted(f'velo_b_window_{m}_wm{lab(j)}')}"
                    for m in self.measures for j in range(self.K)]
        if name == "accel_m":
            return [f"{self.accel_m_sql(m)} AS {quoted(f'accel_m_window_{m}')}" for m in self.measures]
        if name == "accel_b":
            return [f"{self.accel_b_sql(m)} AS {quoted(f'accel_b_window_{m}')}" for m in self.measures]
        raise ValueError(name)

    def family(self, name: str) -> list[Column]:
        return [F.expr(e) for e in self.family_sql(name)]

    def velocity_sums_sql(self, kind: str) -> list[str]:
        return [f"{self.velocity_sum_sql(kind, m, j)} AS {quoted(f'sumv_{kind}_window_{m}_pm{self.spec.label(j)}')}"
                for m in self.measures for j in range(self.K)]

    def accel_sums_sql(self, kind: str) -> list[str]:
        return [f"{self.accel_sum_sql(kind, m)} AS {quoted(f'suma_{kind}_window_{m}')}" for m in self.measures]

    def velocity_sums(self, kind: str) -> list[Column]:
        return [F.expr(e) for e in self.velocity_sums_sql(kind)]

    def accel_sums(self, kind: str) -> list[Column]:
        return [F.expr(e) for e in self.accel_sums_sql(kind)]

    def velocity_arrays_sql(self, name: str) -> list[str]:
        """``velo_m`` or ``velo_b`` as one array per measure, element j = window j."""
        fn = self.velo_m_sql if name == "velo_m" else self.velo_b_sql
        return [f"array({', '.join(fn(m, j) for j in range(self.K))}) AS {quoted(f'{name}_window_{m}')}"
                for m in self.measures]

    def velocity_arrays(self, name: str) -> list[Column]:
        return [F.expr(e) for e in self.velocity_arrays_sql(name)]

    def features_sql(self) -> list[str]:
        """velo_m, velo_b, accel_m, accel_b; each by measure then window."""
        return [e for f in FAMILIES for e in self.family_sql(f)]

    def features(self) -> list[Column]:
        return [F.expr(e) for e in self.features_sql()]

    def window_points(self) -> Column:
        """Array of (measure, window, lag, x, y) for every point of every window,
        for a long view of the windows."""
        pts = []
        for m in self.measures:
            for j in range(self.K):
                for k in self.spec.window_lags(j):
                    pts.append(f"named_struct('measure', '{m}', 'window', {j}, 'lag', {k}, 'x', {self.R - k}, "
                               f"'y', {self.y_double(m, k)})")
        return F.expr(f"array({', '.join(pts)})")


def std_pop_of(num: Column, den: int, exact: bool) -> Column:
    """Aggregate: the population standard deviation of ``num / den``.

    For whole-number ``num`` the variance is the exact integer
    ``n*sum(num^2) - sum(num)^2`` over ``n^2 * den^2``, so only the final
    division and square root round; otherwise Spark's ``stddev_pop``.
    """
    if not exact:
        return F.stddev_pop(num / F.lit(float(den)))
    wide = T.DecimalType(38, 0)
    n = F.count(F.lit(1))
    total = F.sum(num).cast(wide)
    squares = F.sum(num.cast(wide) * num.cast(wide))
    spread = n.cast(wide) * squares - total * total
    return F.sqrt(spread.cast("double") / ((n * n).cast("double") * F.lit(float(den * den))))


def mean_of(num: Column, den: int) -> Column:
    """Aggregate: the mean of ``num / den`` over the group, with one rounding
    when ``num`` is a whole number."""
    return F.sum(num).cast("double") / (F.count(F.lit(1)) * F.lit(float(den)))


def newest_velocity_deciles(lags: DataFrame, measures: Sequence[str], spec: TrendSpec,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate deciles (0.1 .. 0.9) of each measure's newest-window
    velocity over the rows of ``lags``: one global sketch aggregation with
    map-side merging, no sort of the population. The rank error is at most
    ``1 / accuracy`` of the rows."""
    cols = TrendColumns(spec, measures, measure_types(lags, measures))
    qs = [i / 10 for i in range(1, 10)]
    v = cols.with_window_stats(lags).selectExpr(*[f"{cols.velo_m_sql(m, 0)} AS {quoted(m)}" for m in measures])
    sketch = v.agg(*[F.percentile_approx(quoted(m), qs, accuracy).alias(m) for m in measures])
    points = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(q).alias("quantile"),
                 F.element_at(F.col(quoted(m)), i + 1).alias("value"))
        for m in measures for i, q in enumerate(qs)
    ])
    return sketch.select(F.inline(points))


def measure_types(df: DataFrame, measures: Sequence[str]) -> dict[str, T.DataType]:
    """Types of each measure's lag values, read from ``<m>_tm0`` when present."""
    names = set(df.columns)
    out = {}
    for m in measures:
        name = lag_name(m, 0) if lag_name(m, 0) in names else m
        out[m] = df.schema[name].dataType
    return out


def trend_features(lags: DataFrame, keys: Sequence[str], measures: Sequence[str], spec: TrendSpec,
                   tag: str | None = "month_id") -> DataFrame:
    """Keys, the tag, then velo_m, velo_b, accel_m, accel_b from a wide lag table."""
    cols = TrendColumns(spec, measures, measure_types(lags, measures))
    head = [quoted(k) for k in (*keys, *([tag] if tag else []))]
    return cols.with_window_stats(lags).selectExpr(*head, *cols.features_sql())
