"""Gap filling for time series and integer series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

_STEPS = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH"}


def _step(step: str) -> Column:
    if step in _STEPS:
        return F.expr(_STEPS[step])
    if step == "int":
        return F.lit(1)
    raise ValueError(f"unknown step {step!r}; use day, month or int")


def _bound(value, fallback: str, step: str) -> Column:
    if value is None:
        return F.col(fallback)
    if isinstance(value, Column):
        return value
    if step == "int":
        return F.lit(int(value))
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    step: str = "day",
    start=None,
    stop=None,
    key_frame: DataFrame | None = None,
) -> DataFrame:
    """Add zero rows for the missing points of each key's series.

    ``df`` holds at most one row per (keys, axis).  Each key's series runs from
    ``start`` through ``stop``, both inclusive; an omitted bound is the key's
    observed minimum or maximum.  Rows of ``df`` outside the bounds are kept.
    Numeric value columns of added rows are 0, others null.

    The keys are those of ``df``; a row with a null axis value marks a key
    without points of its own (it gets the grid and is otherwise dropped).  A
    per-key window finds each key's first and last point and one row per key
    generates the grid, so ``df`` is read once and no join is needed.  With
    ``key_frame`` and both bounds, every key of ``key_frame`` gets the range
    instead.  Either way the grid is merged with the data by one aggregation
    on (keys, axis).  Per-key windows hold one row per point of a key's series,
    bounded by the length of the series, never by the raw data."""
    keys = list(keys)
    values = [f for f in df.schema.fields if f.name not in keys and f.name != axis]
    names = [f.name for f in values]

    def zero(f):
        return (F.lit(0) if isinstance(f.dataType, NumericType) else F.lit(None)).cast(f.dataType)

    def finish(merged: DataFrame) -> DataFrame:
        aggs = [
            (F.sum(f.name) if isinstance(f.dataType, NumericType) else F.max(f.name)).cast(f.dataType).alias(f.name)
            for f in values
        ]
        return merged.groupBy(*keys, axis).agg(*aggs).select(*df.columns)

    axis_type = df.schema[axis].dataType
    if key_frame is not None or not keys:
        if start is not None and stop is not None:
            lo, hi = _bound(start, "_lo", step), _bound(stop, "_hi", step)
            frame = key_frame if keys else df.sparkSession.range(1).drop("id")
            grid = frame.select(*keys, F.explode(F.when(lo <= hi, F.sequence(lo, hi, _step(step)))).alias(axis))
            zeros = grid.select(*keys, F.col(axis).cast(axis_type).alias(axis),
                                *[zero(f).alias(f.name) for f in values])
            return finish(df.where(F.col(axis).isNotNull()).select(*keys, axis, *names).unionByName(zeros))

    part = keys if keys else [F.lit(0)]
    w = Window.partitionBy(*part)
    lo = _bound(start, "_lo", step) if start is not None else F.col("_lo")
    hi = _bound(stop, "_hi", step) if stop is not None else F.col("_hi")
    point = F.struct(F.col(axis).alias(axis), *[F.col(n).alias(n) for n in names])

    def grid_point(a):
        return F.struct(a.cast(axis_type).alias(axis), *[zero(f).alias(f.name) for f in values])

    empty = F.filter(F.array(point), lambda _: F.lit(False))
    own = F.when(F.col(axis).isNotNull(), F.array(point)).otherwise(empty)
    grid = F.when(F.col("_gen") & (lo <= hi), F.transform(F.sequence(lo, hi, _step(step)), grid_point)).otherwise(empty)
    spread = (
        df.select(
            *keys, axis, *names,
            F.min(axis).over(w).alias("_lo"), F.max(axis).over(w).alias("_hi"),
            (F.row_number().over(w.orderBy(F.col(axis).asc_nulls_first())) == 1).alias("_gen"),
        )
        .select(*keys, F.explode(F.concat(grid, own)).alias("_p"))
        .select(*keys, "_p.*")
    )
    return finish(spread)
