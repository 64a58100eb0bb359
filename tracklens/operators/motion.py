"""Per-vessel sequential operators: previous report, step distance, jump removal, dedup.

A per-vessel window puts all of one vessel's reports in one task. One busy ferry or a
shared id can hold a large share of all rows, so :func:`with_previous` splits every
vessel's sequence into time buckets, runs the window within ``(vessel, bucket)``, and
repairs the first row of each bucket from a small per-bucket summary: the last row of
the vessel's previous non-empty bucket. The result equals a window over the whole
vessel, while no task holds more than one bucket of one vessel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.geo import haversine_nm
from tracklens.functions.timeutil import time_bucket

# Width of the time buckets that split one vessel's sequence across tasks, in seconds.
DEFAULT_BUCKET_SECONDS = 3600
# Largest allowed step between consecutive reports, nm.
MAX_STEP_NM = 5.0

BUCKET_COL = "_tb"


def report_order(first: Sequence[str] = ("ts",), rest: Sequence[str] = ()) -> list[Column]:
    """Sort expressions: ``first`` ascending, then ``rest`` ascending with NULLs last."""
    return [F.col(c).asc() for c in first] + [F.col(c).asc_nulls_last() for c in rest]


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str],
                  ts_col: str = "ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS, prefix: str = "prev_",
                  with_seq: bool = False, keep_bucket: bool = False, cumsum: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the same
    ``keys`` in ``order`` (which must start with ``ts_col`` ascending), and ``has_prev``.

    With ``with_seq`` also add ``seq``, the 1-based position of the row within its keys,
    and for each ``cumsum`` column ``cum_<c>``, its running total up to and including the
    row. Rows with a NULL key are left out. See the module docstring for how hot keys are split.
    """
    keys = list(keys)
    b = BUCKET_COL
    # The rows and the summary read one shuffle, as both need the same columns and rows of it: ties left by ``order``
    # are broken by all other columns, and the keys are tested here, not only where the summary is joined.
    x = df.withColumn(b, time_bucket(ts_col, bucket_seconds))
    for key in keys:
        x = x.where(F.col(key).isNotNull())
    w = Window.partitionBy(*keys, b).orderBy(*order, *[F.col(c) for c in df.columns if c not in keys and c != ts_col])
    x = x.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_cs_{c}") for c in cumsum],
    )
    # One row per (keys, bucket): the bucket's last row, and its row count.
    last = x.where("_is_last").select(*keys, b, *[F.col(c).alias(f"_last_{c}") for c in carry],
                                      F.col("_rn").alias("_cnt"), *[F.col(f"_cs_{c}") for c in cumsum])
    wb = Window.partitionBy(*keys).orderBy(b)
    summary_cols = [F.lag(f"_last_{c}").over(wb).alias(f"_bprev_{c}") for c in carry]
    summary_cols.append(F.lag(F.lit(True)).over(wb).alias("_bprev_exists"))
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    if with_seq:
        summary_cols.append(F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    for c in cumsum:
        summary_cols.append(F.coalesce(F.sum(f"_cs_{c}").over(before), F.lit(0)).alias(f"_cso_{c}"))
    summary = last.select(*keys, b, *summary_cols).repartition(*keys, b)
    joined = x.join(summary, on=[*keys, b], how="left")
    first = F.col("_rn") == 1
    out = joined.withColumns({
        **{f"{prefix}{c}": F.when(first, F.col(f"_bprev_{c}")).otherwise(F.col(f"_lag_{c}")) for c in carry},
        "has_prev": ~first | F.col("_bprev_exists").isNotNull(),
    })
    if with_seq:
        out = out.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("int"))
    for c in cumsum:
        out = out.withColumn(f"cum_{c}", F.col(f"_cso_{c}") + F.col(f"_cs_{c}"))
    helpers = [f"_lag_{c}" for c in carry] + [f"_bprev_{c}" for c in carry] + ["_rn", "_is_last", "_bprev_exists"]
    helpers += [f"_cs_{c}" for c in cumsum] + [f"_cso_{c}" for c in cumsum]
    if with_seq:
        helpers.append("_offset")
    if not keep_bucket:
        helpers.append(b)
    return out.drop(*helpers)


def with_step_distance(df: DataFrame, order: Sequence[Column] | None = None, keys: Sequence[str] = ("mmsi",),
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS, keep_bucket: bool = False,
                       out_col: str = "step_nm") -> DataFrame:
    """Add the great-circle distance from the same vessel's previous report; 0.0 for its first.

    Elapsed time is ignored. Ties on ``ts`` are ordered by ``order`` (default: ts only).
    """
    order = list(order) if order is not None else report_order()
    x = with_previous(df, keys, order, ["lat", "lon"], bucket_seconds=bucket_seconds, prefix="_p_",
                      keep_bucket=keep_bucket)
    step = F.when(F.col("has_prev"), haversine_nm("_p_lat", "_p_lon", "lat", "lon")).otherwise(F.lit(0.0))
    return x.withColumn(out_col, step).drop("_p_lat", "_p_lon", "has_prev")


def step_distance(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per report: ``ping_id``-style keys kept, plus ``step_nm`` from the vessel's previous report."""
    return with_step_distance(df, bucket_seconds=bucket_seconds)


def drop_jumps(df: DataFrame, max_step_nm: float = MAX_STEP_NM, order: Sequence[Column] | None = None,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Drop reports more than ``max_step_nm`` from the vessel's previous input report.

    One pass over the input: a spike removes itself and the good report after it.
    """
    cols = df.columns
    return (with_step_distance(df, order=order, bucket_seconds=bucket_seconds)
            .where(F.col("step_nm") <= max_step_nm).select(*cols))


# Tie-break for repeated reports of one vessel and second: position, speed and name
# first, then the feed file, then the remaining columns, all ascending with NULLs last.
DEDUP_TIEBREAK = ("lat", "lon", "sog", "ship_name", "source_file", "cog", "ship_type", "nav_status")


def dedup_pings(df: DataFrame, tiebreak: Sequence[str] = DEDUP_TIEBREAK) -> DataFrame:
    """Keep one report per ``(mmsi, ts)``: the first in ``tiebreak`` order.

    Hash partitioning on the pair spreads even the busiest vessel evenly, and Catalyst
    turns ``row_number() = 1`` into a group limit applied before the shuffle as well.
    """
    cols = df.columns
    rest = [c for c in tiebreak if c in cols] + [c for c in cols if c not in tiebreak and c not in ("mmsi", "ts")]
    w = Window.partitionBy("mmsi", "ts").orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Slower reports are stationary whatever the position does, knots.
MIN_MOVING_KN = 0.3
# Half width of the window in which movement is judged, in seconds, and the spread of a moving vessel's positions, degrees.
SPREAD_HALF_WINDOW_S = 600
MIN_SPREAD_DEG = 0.005
# A vessel's reports are dealt to tasks in parts of six hours.
SPREAD_PART_S = 21_600


def with_spread(df: DataFrame, half_window_s: int = SPREAD_HALF_WINDOW_S, part_s: int = SPREAD_PART_S) -> DataFrame:
    """Add how far each vessel's positions spread around a report's time.

    ``spread_deg`` is the larger range of latitude and longitude, in degrees and without wrapping at
    ±180°, over the vessel's reports from ``half_window_s`` before to ``half_window_s`` after, and
    ``span_s`` the seconds between the first and the last of them. Rows without a time are left out.

    Time is cut into blocks of half a window. A report's window holds its whole block, the end of the
    block before and the start of the one after. Positions are copied to both neighbouring blocks, moved
    by half a window, so that running extremes give the answer, however often a vessel reports.
    """
    t, side = F.unix_seconds("ts"), F.col("_side")
    x = (df.where(F.col("ts").isNotNull()).withColumn("_side", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
         .select("mmsi", "lat", "lon", t.alias("_t"), "_side", (F.floor(t / half_window_s) + side).alias("_block"),
                 (t + side * half_window_s).alias("_moved"), F.when(side == 0, F.struct(*df.columns)).alias("_row"))
         .withColumn("_part", F.floor(F.col("_block") * half_window_s / part_s)).repartition("mmsi", "_part"))
    block = Window.partitionBy("mmsi", "_part", "_block")
    windows = {0: block, 1: block.orderBy(F.desc("_moved")), -1: block.orderBy("_moved")}

    def reach(c: str) -> Column:
        low, high = ([f(F.when(side == s, F.col(c))).over(w) for s, w in windows.items()] for f in (F.min, F.max))
        return F.greatest(*high) - F.least(*low)

    spread = x.select("_side", "_row", F.greatest(reach("lat"), reach("lon")).alias("spread_deg"), reach("_t").alias("span_s"))
    return spread.where(side == 0).select("_row.*", "spread_deg", "span_s")


def drop_stationary(df: DataFrame, min_kn: float = MIN_MOVING_KN, min_spread_deg: float = MIN_SPREAD_DEG,
                    half_window_s: int = SPREAD_HALF_WINDOW_S) -> DataFrame:
    """Drop reports of vessels that stay in place, and add ``spread_deg`` to the others.

    A report goes if its speed is below ``min_kn``, or if the reports around it cover at least half of
    their window and spread less than ``min_spread_deg``: waves and receivers move a moored vessel's
    position, and sometimes its speed, a little. Where fewer minutes are covered, only speed decides.
    """
    slow = F.coalesce(F.col("sog") < min_kn, F.lit(False))
    still = (F.col("span_s") >= half_window_s) & (F.col("spread_deg") < min_spread_deg)
    return with_spread(df, half_window_s).where(~slow & ~still).drop("span_s")
