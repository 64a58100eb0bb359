"""Runs of rows without a long pause, summarised without holding a busy key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.timeutil import time_bucket

# Rows of one key are read in parts of one day.
PART_SECONDS = 86_400

# How the values of a run's parts become the run's value.
_AGGREGATES = {"min": F.min, "max": F.max, "sum": F.sum}
_JOINED = {"min": F.least, "max": F.greatest, "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}


def gap_runs(rows: DataFrame, keys: Sequence[str], max_gap_s: int | None,
             values: Mapping[str, tuple[str, Column]] | None = None,
             steps: Mapping[str, tuple[str, Column]] | None = None, carry: Sequence[str] = (),
             ts_col: str = "ts", part_seconds: int = PART_SECONDS) -> DataFrame:
    """One row per run: a key's rows in time order, each at most ``max_gap_s`` after the one before.

    ``max_gap_s=None`` never ends a run. The result has the keys, ``start_ts``, ``end_ts``, and

    * ``values``: name → (``min``, ``max`` or ``sum``, expression over a row);
    * ``steps``: name → (the same, expression over two consecutive rows of a run), which may use
      ``gap_s``, the seconds between them, and for each column of ``carry`` its value ``c`` on the
      later row and ``prev_c`` on the earlier one. A run of one row has no steps: its ``max`` and
      ``min`` are NULL and its ``sum`` is 0.

    Rows are first summarised within ``(keys, day)``, so one task sorts at most a day of one key;
    the few summaries of a key then meet and are joined where the pause between them is short.
    """
    keys, values, steps = list(keys), dict(values or {}), dict(steps or {})

    def linked(first: Column, last: Column, window, before: Mapping[str, Column]) -> dict[str, Column]:
        """The pause since the row before in ``window``, and that row's carried values."""
        gap = F.unix_seconds(first) - F.unix_seconds(F.lag(last).over(window))
        return {"gap_s": gap, **{f"prev_{c}": F.lag(before[c]).over(window) for c in carry}}

    def follows() -> Column:
        short = F.col("gap_s").isNotNull()
        return short if max_gap_s is None else short & (F.col("gap_s") <= max_gap_s)

    def numbered(df: DataFrame, window, name: str) -> DataFrame:
        return df.withColumn(name, F.sum(F.when(follows(), 0).otherwise(1)).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    day = Window.partitionBy(*keys, "_day").orderBy(ts_col)
    ts = F.col(ts_col)
    x = rows.withColumn("_day", time_bucket(ts_col, part_seconds))
    x = numbered(x.withColumns(linked(ts, ts, day, {c: F.col(c) for c in carry})), day, "_part")
    parts = x.groupBy(*keys, "_day", "_part").agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
        *[_AGGREGATES[how](value).alias(name) for name, (how, value) in values.items()],
        *[_AGGREGATES[how](F.when(follows(), value)).alias(f"_in_{name}") for name, (how, value) in steps.items()],
        *[F.min_by(c, ts).alias(c) for c in carry], *[F.max_by(c, ts).alias(f"_last_{c}") for c in carry])
    whole = Window.partitionBy(*keys).orderBy("start_ts")
    y = parts.withColumns(linked(F.col("start_ts"), F.col("end_ts"), whole, {c: F.col(f"_last_{c}") for c in carry}))
    y = numbered(y, whole, "_run").withColumns(
        {f"_in_{name}": _JOINED[how](F.col(f"_in_{name}"), F.when(follows(), value)) for name, (how, value) in steps.items()})
    return y.groupBy(*keys, "_run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        *[_AGGREGATES[how](name).alias(name) for name, (how, _) in values.items()],
        *[_AGGREGATES[how](f"_in_{name}").alias(name) for name, (how, _) in steps.items()]).drop("_run")
