"""The closest-encounter job: raw feeds to typed reports, prepared reports and the event.

Stages run in a fixed order because several of them do not commute: the jump filter
compares each report with the previous report that survived the speed filter, and
deduplication runs after it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.text import DEFAULT_BLOCKLIST
from tracklens.operators.area import DEFAULT_CENTRE, DEFAULT_END, DEFAULT_RADIUS_NM, DEFAULT_START, radius_filter, \
    time_range
from tracklens.functions.geo import METRES_PER_NM
from tracklens.operators.encounters import closest_approach, proximity_pairs
from tracklens.operators.motion import BUCKET_COL, DEFAULT_BUCKET_SECONDS, MAX_STEP_NM, report_order, \
    with_step_distance
from tracklens.operators.quality import MAX_SPEED_KN, MIN_TRANSIT_KN, TYPED_COLUMNS, clean_typed, exclude_names, \
    typed_reports, underway_filter
from tracklens.operators.tracks import event_tracks
from tracklens.sources.feeds import stack_feeds
from tracklens.sources.sinks import DEFAULT_TITLE, write_event_reports

CLEAN_COLUMNS = TYPED_COLUMNS
# Order of a vessel's reports within one second: position, speed, name, then the rest.
PREPARE_TIEBREAK = ("lat", "lon", "sog", "ship_name", "cog", "ship_type", "nav_status", "source_file")


def typed_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Typed rows of every feed layout with a ``layout`` column; nothing dropped."""
    return typed_reports(stack_feeds(feeds))


def clean_pings(feeds: dict[str, DataFrame], max_kn: float = MAX_SPEED_KN, keep_layout: bool = False) -> DataFrame:
    """Typed, valid reports of all feeds: id, time and position present and possible,
    speed absent or plausible. Repeats stay."""
    out = clean_typed(stack_feeds(feeds), max_kn)
    return out if keep_layout else out.drop("layout")


def prepare_stages(clean: DataFrame, words: Sequence[str] = DEFAULT_BLOCKLIST,
                   centre: tuple[float, float] = DEFAULT_CENTRE, radius_nm: float = DEFAULT_RADIUS_NM,
                   start: str = DEFAULT_START, end: str = DEFAULT_END, min_kn: float = MIN_TRANSIT_KN,
                   max_kn: float = MAX_SPEED_KN) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stages 1 to 3 of preparation: named, in area and period, under way."""
    named = exclude_names(clean, words)
    in_area = radius_filter(time_range(named, start, end), centre, radius_nm)
    underway = underway_filter(in_area, min_kn, max_kn)
    return named, in_area, underway


def drop_jumps_and_repeats(underway: DataFrame, max_step_nm: float = MAX_STEP_NM,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                           keys: Sequence[str] = ("mmsi",)) -> tuple[DataFrame, DataFrame]:
    """Stages 4 and 5: jump removal in one pass, then one report per vessel and second.

    Both windows partition by vessel and time bucket (the bucket is a function of ``ts``),
    so the deduplication reuses the jump filter's shuffle. ``keys`` identify one sequence
    (a vessel, or an area and a vessel).
    """
    cols = underway.columns
    tiebreak = [c for c in PREPARE_TIEBREAK if c in cols] + \
        [c for c in cols if c not in PREPARE_TIEBREAK and c not in ("ts", *keys)]
    order = report_order(("ts",), tiebreak)
    stepped = with_step_distance(underway, order=order, keys=keys, bucket_seconds=bucket_seconds, keep_bucket=True)
    no_jumps = stepped.where(F.col("step_nm") <= max_step_nm)
    w = Window.partitionBy(*keys, BUCKET_COL, "ts").orderBy(*order[1:])
    dedup = no_jumps.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return no_jumps.select(*cols), dedup.select(*cols)


def prepare_pings(clean: DataFrame, words: Sequence[str] = DEFAULT_BLOCKLIST,
                  centre: tuple[float, float] = DEFAULT_CENTRE, radius_nm: float = DEFAULT_RADIUS_NM,
                  start: str = DEFAULT_START, end: str = DEFAULT_END, min_kn: float = MIN_TRANSIT_KN,
                  max_kn: float = MAX_SPEED_KN, max_step_nm: float = MAX_STEP_NM,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Restrict clean reports to the area and period and remove noise, in the fixed order:
    service-craft names, time range and radius, transit speed, jumps, same-second repeats.
    Output: the input columns plus ``dist_to_centre``; unique on ``(mmsi, ts)``.

    Nothing runs before the result is used. Whoever uses it several times should checkpoint it, or
    each use cleans and prepares the feeds again."""
    _, _, underway = prepare_stages(clean, words, centre, radius_nm, start, end, min_kn, max_kn)
    return drop_jumps_and_repeats(underway, max_step_nm, bucket_seconds)[1]


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage by writing ``df`` to the session's reliable checkpoint folder.

    A session without one gets a folder in its warehouse, which all executors share.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(df.sparkSession.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return df.checkpoint(eager=True)


def closest_encounter(prepared: DataFrame, out_dir: str | None = None, half_window_s: int = 600,
                      title: str = DEFAULT_TITLE) -> DataFrame:
    """The single closest same-second pair among prepared reports, with distance in metres.

    With ``out_dir``, also write the side outputs: ``report/`` holds the event's text
    record and ``tracks/`` both vessels' reports within ``half_window_s`` of the event,
    ordered by time. The prepared reports are checkpointed first, so the pair search and
    the track extraction read them once instead of recomputing the cleaning.
    No candidate pair gives an empty result, not a failure.
    """
    if out_dir is not None:
        prepared = checkpointed(prepared)
    event = closest_approach(proximity_pairs(prepared), k=1).drop("rank")
    if out_dir is not None:
        event = checkpointed(event)
        write_event_reports(event, os.path.join(out_dir, "report"), title=title)
        tracks = event_tracks(event, prepared, half_window_s=half_window_s)
        tracks.orderBy("role", "ts").write.mode("overwrite").parquet(os.path.join(out_dir, "tracks"))
    return event.withColumn("distance_m", F.col("distance_nm") * METRES_PER_NM)
