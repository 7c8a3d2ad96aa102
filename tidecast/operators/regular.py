"""Regular time axes: gap-free spines, resampling and back-filling.

A spine is generated from each observed row up to the next one (``lead`` over the
series, then ``explode(sequence(...))``). Generation keeps the partitioning of
the window, so a series is regularised without a join and without a second
shuffle, and a series never has to fit in the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    step: str = "day",
    values: Sequence[str] = (),
    observed: str = "observed",
    fill: dict[str, Column] | None = None,
) -> DataFrame:
    """Insert the missing periods of every series between its first and last row.

    ``df`` must hold at most one row per ``(keys, time)``. ``step`` is ``"day"`` or
    ``"month"``. Inserted rows carry nulls in ``values`` (or the literal in
    ``fill``) and ``observed = false``; original rows keep their values.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    df = df.withColumn("_next", F.lead(F.col(time)).over(w))
    nxt = F.col("_next")
    if step == "day":
        last = F.coalesce(F.date_sub(nxt, 1), F.col(time))
        seq = F.sequence(F.col(time), last)
    elif step == "month":
        last = F.coalesce(F.add_months(nxt, -1), F.col(time))
        seq = F.sequence(F.col(time), last, F.expr("INTERVAL 1 MONTH"))
    else:
        raise ValueError(f"unsupported step {step!r}")
    spread = df.select(
        *[F.col(k) for k in keys],
        F.col(time).alias("_orig"),
        *[F.col(v) for v in values],
        F.explode(seq).alias(time),
    )
    df = df.drop("_next")
    fill = fill or {}
    is_obs = F.col(time) == F.col("_orig")
    cols = [F.col(k) for k in keys] + [F.col(time)]
    for v in values:
        other = fill.get(v, F.lit(None))
        cols.append(F.when(is_obs, F.col(v)).otherwise(other.cast(df.schema[v].dataType)).alias(v))
    cols.append(is_obs.alias(observed))
    return spread.select(*cols)


def backfill(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str | None = None) -> Column:
    """Column holding ``value``, or else the next non-null ``value`` of the series.

    Evaluated as ``last(ignorenulls)`` over a running frame in descending time,
    which Spark computes incrementally (a frame to the end of the series would be
    recomputed for every row).
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(time).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last(F.col(value), ignorenulls=True).over(w).alias(out or value)
