"""Lag tables: one row per entity (and snapshot) with one value per measure
and lag.

The wide table is built by a single grouped aggregation with one conditional
sum per measure and lag, so the whole step is one shuffle no matter how many
snapshots or lags there are. Each map task first combines its rows per
entity, which keeps a very large entity from flooding one reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions import dates
from slopewise.functions.names import col, quoted
from slopewise.operators import periods as P


def lag_name(measure: str, lag: int) -> str:
    return f"{measure}_tm{lag}"


def lag_names(measures: Sequence[str], feature_range: int) -> list[str]:
    """Oldest lag first, then measures in the order given."""
    return [lag_name(m, k) for k in range(feature_range - 1, -1, -1) for m in measures]


def fan_out(
    rows: DataFrame,
    period: str,
    anchors: Sequence[dt.date],
    feature_range: int,
    mode: str,
    date_column: str | None = None,
) -> DataFrame:
    """Restrict ``rows`` to the snapshots' lookbacks and tag snapshot and lag.

    ``date_column`` (the raw date the period was derived from) gets the literal
    range filter so it reaches the scan.
    """
    src = date_column or period
    narrowed = P.restrict_to_range(rows, src, anchors, feature_range, mode)
    return P.assign_snapshots(narrowed, period, anchors, feature_range, mode)


# A floating value is summed in two parts: what fits this type exactly enough,
# and the rest. The first part adds up without rounding in any order; the rest
# is zero for values with up to 9 decimals.
FIXED_POINT = "DECIMAL(38,9)"

# Values from here on go into the rest whole, so that a sum of a billion
# fixed-point parts always fits.
FIXED_POINT_LIMIT = 1e19


def part_names(m: str) -> tuple[str, str]:
    """Columns that hold the fixed-point part and the rest of a floating measure."""
    return f"{m}~fixed", f"{m}~rest"


def is_floating(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _parts_sql(v: str) -> tuple[str, str]:
    fixed = f"CASE WHEN abs({v}) < {FIXED_POINT_LIMIT!r} THEN try_cast({v} AS {FIXED_POINT}) END"
    return fixed, f"CASE WHEN NOT isnan({v}) THEN {v} - coalesce(CAST({fixed} AS DOUBLE), 0D) END"


def split_floating(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add both parts of every floating measure, once per row, so that no
    value is converted again for every snapshot and lag it counts in."""
    parts = {}
    for m in measures:
        if is_floating(rows.schema[m].dataType) and part_names(m)[0] not in rows.columns:
            parts |= {name: F.expr(sql) for name, sql in zip(part_names(m), _parts_sql(quoted(m)))}
    return rows.withColumns(parts) if parts else rows


def value_sum(c: Column, dtype: T.DataType | None = None) -> Column:
    """Sum of the non-null values; NULL when there are none.

    Floating values keep every digit: their fixed-point parts are added
    exactly and the rest in double, so neither tiny nor huge values are lost.
    NaN counts as missing.
    """
    if is_floating(dtype):
        small = F.when(F.abs(c) < F.lit(FIXED_POINT_LIMIT), c.try_cast(FIXED_POINT))
        rest = F.when(~F.isnan(c), c - F.coalesce(small.cast("double"), F.lit(0.0)))
        return F.coalesce(F.sum(small).cast("double"), F.lit(0.0)) + F.sum(rest)
    return F.sum(c)


def parts_sum(m: str, dtype: T.DataType) -> Column:
    """:func:`value_sum` of a measure whose rows went through :func:`split_floating`."""
    if is_floating(dtype):
        fixed, rest = part_names(m)
        return F.coalesce(F.sum(col(fixed)).cast("double"), F.lit(0.0)) + F.sum(col(rest))
    return F.sum(col(m))


def _lag_sum_sql(m: str, k: int, dtype: T.DataType | None) -> str:
    """Text of ``value_sum`` over the rows at lag ``k`` (one parse on the JVM
    instead of a chain of Python calls per cell)."""
    if is_floating(dtype):
        fixed, rest = (f"sum(CASE WHEN lag = {k} THEN {quoted(name)} END)" for name in part_names(m))
        return f"coalesce(CAST({fixed} AS DOUBLE), 0D) + {rest} AS {quoted(lag_name(m, k))}"
    return f"sum(CASE WHEN lag = {k} THEN {quoted(m)} END) AS {quoted(lag_name(m, k))}"


def first_row_name(lag: int) -> str:
    return f"first~{lag}"


def lag_aggregates(
    measures: Sequence[str], feature_range: int, how: str = "sum", presence: bool = False,
    types: dict[str, T.DataType] | None = None, order_by: Column | None = None,
) -> list[Column]:
    """One conditional aggregate per measure and lag, oldest lag first.

    ``sum`` gives NULL where the entity has no row at that lag or only NULL
    values, so absence stays visible until a zero fill. ``first`` picks, once
    per lag, the row that is first by ``order_by``: one struct of all measures,
    NULL values included. ``max`` and ``min`` are also available. With
    ``presence``, ``lags_present`` counts the lags with any row and
    ``newest_present`` tells whether lag 0 has one.
    """
    out = []
    for k in range(feature_range - 1, -1, -1):
        at_k = F.col("lag") == k
        if how == "first":
            if order_by is None:
                raise ValueError("an ordered first needs order_by")
            # The lag test sits on the ordering key, so rows of other lags never win.
            row = F.struct(*[col(m) for m in measures])
            out.append(F.min_by(row, F.when(at_k, order_by)).alias(first_row_name(k)))
            continue
        for m in measures:
            if how == "sum":
                agg = F.expr(_lag_sum_sql(m, k, (types or {}).get(m)))
            elif how == "max":
                agg = F.max(F.when(at_k, col(m)))
            elif how == "min":
                agg = F.min(F.when(at_k, col(m)))
            else:
                raise ValueError(f"unsupported lag aggregate {how!r}")
            out.append(agg if how == "sum" else agg.alias(lag_name(m, k)))
    if presence:
        out.append(F.size(F.collect_set("lag")).alias("lags_present"))
        out.append(F.max(F.col("lag") == 0).alias("newest_present"))
    return out


def lag_table(
    rows: DataFrame,
    keys: Sequence[str],
    period: str,
    measures: Sequence[str],
    anchors: Sequence[dt.date],
    feature_range: int,
    mode: str,
    date_column: str | None = None,
    tag: str | None = "month_id",
    how: str = "sum",
    presence: bool = False,
    order_by: Column | None = None,
    last_days: Sequence[dt.date] | None = None,
    day: str | None = None,
) -> DataFrame:
    """Keys, the snapshot tag (``month_id``), then ``<measure>_tm<k>``.

    One row per snapshot and entity with at least one row in that snapshot's
    lags. For monthly lags over daily facts, ``last_days`` ends each snapshot at
    its own day: facts whose ``day`` is later stay out. ``rows`` hold one row per fact at any grain finer than the entity
    (for instance one per subscription and period); they are summed per lag.

    Sums that would be wide over all snapshots come from one series per entity
    (:func:`lag_series`), so a fact is never copied before a shuffle.
    """
    if how == "sum" and _buffer_fields(measures, feature_range, {m: rows.schema[m].dataType for m in measures}, presence) * len(anchors) > WIDE_SNAPSHOTS:
        narrowed = P.restrict_to_range(rows, date_column or period, anchors, feature_range, mode)
        series = lag_series(narrowed, keys, period, measures, mode, last_days, day)
        return lags_from_series(series, keys, measures, anchors, feature_range, mode, tag, presence, last_days is not None)
    if how == "sum":
        rows = split_floating(rows, measures)
    fanned = fan_out(rows, period, anchors, feature_range, mode, date_column)
    if last_days is not None:
        fanned = fanned.where(col(day or period) <= F.element_at(F.array(*map(F.lit, last_days)), F.col("snapshot") + 1))
    return lags_from_fanned(fanned, keys, measures, anchors, feature_range, tag, how, presence, order_by)


def lags_from_fanned(
    fanned: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    anchors: Sequence[dt.date],
    feature_range: int,
    tag: str | None = "month_id",
    how: str = "sum",
    presence: bool = False,
    order_by: Column | None = None,
) -> DataFrame:
    """The aggregation half of :func:`lag_table`, for rows that already carry
    ``snapshot`` and ``lag``."""
    types = {m: fanned.schema[m].dataType for m in measures}
    if how == "sum":
        fanned = split_floating(fanned, measures)
    if how == "sum" and _buffer_fields(measures, feature_range, types, presence) > WIDE_LAGS:
        grouped = _pivot_lags(fanned, keys, measures, feature_range, presence, types)
    else:
        grouped = fanned.groupBy(*[col(k) for k in keys], "snapshot").agg(
            *lag_aggregates(measures, feature_range, how, presence, types, order_by)
        )
    if how == "first":
        grouped = grouped.select("*", *[col(first_row_name(k))[m].alias(lag_name(m, k)) for k in range(feature_range) for m in measures])
    cols = [quoted(k) for k in keys]
    if tag:
        tags = ", ".join(f"'{a.isoformat()}'" for a in anchors)
        cols.append(f"element_at(array({tags}), snapshot + 1) AS {quoted(tag)}")
    cols += [quoted(c) for c in lag_names(measures, feature_range)]
    if presence:
        cols += ["lags_present", "newest_present"]
    return grouped.selectExpr(*cols)


# Above this many aggregation buffer fields per entity, lags are pivoted in
# two phases instead of one conditional aggregate per cell: Spark stops
# generating code for an aggregate wider than 100 fields, and a map task
# holding many entities would keep hundreds of sums per entity in memory.
WIDE_LAGS = 90


# Above this many buffer fields per entity over all snapshots, lags come from one series per entity.
WIDE_SNAPSHOTS = 300


def _series_place(d: dt.date, mode: str) -> int:
    """Place of the period of ``d`` in a series: newer periods have smaller places."""
    return -dates.month_index(d) if mode == "monthly" else -(d - dt.date(1970, 1, 1)).days


def lag_series(rows: DataFrame, keys: Sequence[str], period: str, measures: Sequence[str], mode: str,
               last_days: Sequence[dt.date] | None = None, day: str | None = None) -> DataFrame:
    """One row per entity with its period values in one array, newest first.

    Facts are summed per entity and period, then the few values of an entity
    are gathered. Only narrow rows are shuffled, and no task holds the wide rows
    of all its entities at once. :func:`lags_from_series` cuts any number of
    snapshots from the result without another shuffle.

    With ``last_days``, the periods of these days also have sums of only the
    facts up to that day."""
    if mode == "monthly":
        place = -dates.col_month_index(F.col(period))
    else:
        place = F.datediff(F.lit(dt.date(1970, 1, 1)), F.to_date(F.col(period)))
    names = [f"v{i}" for i in range(len(measures))]
    types = [rows.schema[m].dataType for m in measures]
    sums = [value_sum(col(m), t).alias(v) for m, t, v in zip(measures, types, names, strict=True)]
    placed = rows.withColumn("_place", place.cast("int"))
    if last_days is not None:
        ends = F.create_map(*[F.lit(x) for d in last_days for x in (_series_place(d, mode), d)])
        early = col(day or period) <= F.element_at(ends, F.col("_place"))
        sums += [value_sum(F.when(early, col(m)), t).alias(f"{v}_early") for m, t, v in zip(measures, types, names, strict=True)]
        sums.append(F.coalesce(F.max(early), F.lit(False)).alias("early"))
    who = [f"_key{i}" for i in range(len(keys))]
    values = placed.groupBy(*[col(k).alias(w) for k, w in zip(keys, who, strict=True)], "_place").agg(*sums)
    cells = F.struct("_place", *[c for c in values.columns if c not in (*who, "_place")])
    return values.repartition(*who).groupBy(*who).agg(F.array_sort(F.collect_list(cells)).alias("_found"))


def lags_from_series(series: DataFrame, keys: Sequence[str], measures: Sequence[str], anchors: Sequence[dt.date],
                     feature_range: int, mode: str, tag: str | None = "month_id", presence: bool = False,
                     ends: bool = False) -> DataFrame:
    """The lag table of :func:`lag_table`, every snapshot a slice of a series
    of :func:`lag_series`. ``ends`` tells that the series has ``last_days``,
    which then end the snapshots."""
    who, names = [f"_key{i}" for i in range(len(keys))], [f"v{i}" for i in range(len(measures))]
    starts = [_series_place(a, mode) for a in anchors]
    first, last = min(starts), max(starts) + feature_range - 1
    found = series.selectExpr(*who, f"filter(_found, x -> x._place BETWEEN {first} AND {last}) AS _found").where("size(_found) > 0")
    # Periods without a fact are NULL, so that a value's place is its index.
    gap = "array_repeat(CAST(NULL AS {t}), {n})"
    kind = found.schema["_found"].dataType.elementType.simpleString()
    before = gap.format(t=kind, n=f"x._place - IF(i = 0, {first - 1}, _found[i - 1]._place) - 1")
    after = gap.format(t=kind, n=f"{last} - element_at(_found, -1)._place")
    whole = found.selectExpr(*who, f"concat(flatten(transform(_found, (x, i) -> concat({before}, array(x)))), {after}) AS _series")
    slices = ", ".join(f"named_struct('snapshot', {i}, '_lags', slice(_series, {s - first + 1}, {feature_range}))" for i, s in enumerate(starts))
    present = "x IS NOT NULL AND (i > 0 OR x.early)" if ends else "x IS NOT NULL"
    cut = whole.selectExpr(*who, f"inline(array({slices}))").where(F.expr(f"exists(transform(_lags, (x, i) -> {present}), x -> x)"))
    out = [f"{w} AS {quoted(k)}" for w, k in zip(who, keys, strict=True)]
    if tag:
        tags = ", ".join(f"'{a.isoformat()}'" for a in anchors)
        out.append(f"element_at(array({tags}), snapshot + 1) AS {quoted(tag)}")
    for k in range(feature_range - 1, -1, -1):
        early = "_early" if ends and k == 0 else ""
        out += [f"_lags[{k}].{v}{early} AS {quoted(lag_name(m, k))}" for m, v in zip(measures, names, strict=True)]
    if presence:
        newest_there = "coalesce(_lags[0].early, false)" if ends else "_lags[0] IS NOT NULL"
        out += [f"size(filter(_lags, (x, i) -> {present})) AS lags_present", f"{newest_there} AS newest_present"]
    return cut.selectExpr(*out)


def spread_lags(cells: DataFrame, keys: Sequence[str], measures: Sequence[str], feature_range: int) -> DataFrame:
    """Keys and ``<measure>_tm<k>`` from ``cells``, which hold one row per keys and ``lag``."""
    wide = [f"max(CASE WHEN lag = {k} THEN {quoted(m)} END) AS {quoted(lag_name(m, k))}" for k in range(feature_range - 1, -1, -1) for m in measures]
    return cells.groupBy(*[col(k) for k in keys]).agg(*map(F.expr, wide))


def _buffer_fields(measures, feature_range, types, presence) -> int:
    """Buffer fields of the conditional lag sums: 2 per decimal sum (value and
    emptiness), 3 per floating sum (both parts), 1 otherwise."""
    per_lag = 0
    for m in measures:
        dtype = types.get(m)
        per_lag += 2 if isinstance(dtype, T.DecimalType) else 3 if is_floating(dtype) else 1
    return per_lag * feature_range + (1 if presence else 0)


def _pivot_lags(fanned, keys, measures, feature_range, presence, types):
    """Lags through Spark's pivot: first one sum per (entity, snapshot, lag),
    then one row per (entity, snapshot) with a slot per lag."""
    aggs = [parts_sum(m, types[m]).alias(m) for m in measures]
    if presence:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    wide = fanned.groupBy(*[col(k) for k in keys], "snapshot").pivot("lag", list(range(feature_range))).agg(*aggs)
    out = [quoted(k) for k in keys] + ["snapshot"]
    # Spark leaves the aggregate's name out of a pivot's columns if there is only one.
    cell = "{k}_{m}" if len(aggs) > 1 else "{k}"
    out += [f"{quoted(cell.format(k=k, m=m))} AS {quoted(lag_name(m, k))}" for k in range(feature_range) for m in measures]
    if presence:
        present = " + ".join(f"CAST(`{k}__rows` IS NOT NULL AS INT)" for k in range(feature_range))
        out += [f"{present} AS lags_present", "`0__rows` IS NOT NULL AS newest_present"]
    return wide.selectExpr(*out)


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set NULL (and NaN) cells of ``columns`` to zero; other columns, keys
    included, are left alone."""
    fill = set(columns)
    out = []
    for f in df.schema.fields:
        name = quoted(f.name)
        if f.name not in fill:
            out.append(name)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(f"coalesce(nanvl({name}, 0D), 0D) AS {name}")
        else:
            out.append(f"coalesce({name}, CAST(0 AS {f.dataType.simpleString()})) AS {name}")
    return df.selectExpr(*out)


def lags_as_arrays(df: DataFrame, keys: Sequence[str], measures: Sequence[str], feature_range: int) -> DataFrame:
    """Replace the wide lag columns by one array per measure, oldest first:
    element i holds lag ``feature_range-1-i``."""
    return df.select(*[col(k) for k in keys], *lag_arrays(measures, feature_range))


def lag_arrays(measures: Sequence[str], feature_range: int) -> list[Column]:
    """One ``<measure>_lags`` array per measure, oldest lag first."""
    return [
        F.expr(f"array({', '.join(quoted(lag_name(m, k)) for k in range(feature_range - 1, -1, -1))})"
               f" AS {quoted(m + '_lags')}")
        for m in measures
    ]


def lag_long(
    rows: DataFrame,
    keys: Sequence[str],
    period: str,
    measures: Sequence[str],
    anchors: Sequence[dt.date],
    feature_range: int,
    mode: str,
    date_column: str | None = None,
) -> DataFrame:
    """Long form: keys, ``month_id``, ``measure``, ``lag``, ``value``; one row
    per snapshot, entity, measure and lag at which the entity has a row."""
    fanned = fan_out(rows, period, anchors, feature_range, mode, date_column)
    per_lag = fanned.groupBy(*[col(k) for k in keys], "snapshot", "lag").agg(
        *[value_sum(col(m), fanned.schema[m].dataType).alias(m) for m in measures])
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), col(m).alias("value")) for m in measures])
    return per_lag.select(
        *[col(k) for k in keys],
        P.snapshot_tag(anchors).alias("month_id"),
        F.inline(pairs),
        F.col("lag"),
    ).select(*[col(k) for k in keys], "month_id", "measure", "lag", "value")
