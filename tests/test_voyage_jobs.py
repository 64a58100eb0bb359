"""Voyage jobs agree with their reference SQL; track simplification keeps its tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from oracle import assert_same
from tracklens.plans import voyage_jobs as J

CASES = [
    (J.vessel_daily_distance, J.VESSEL_DAILY_DISTANCE_SQL),
    (J.vessel_track_summary, J.VESSEL_TRACK_SUMMARY_SQL),
    (J.trip_segments, J.TRIP_SEGMENTS_SQL),
    (J.reporting_gaps, J.REPORTING_GAPS_SQL),
    (J.implied_speed_outliers, J.IMPLIED_SPEED_OUTLIERS_SQL),
    (J.sog_vs_implied_speed, J.SOG_VS_IMPLIED_SPEED_SQL),
    (J.stop_episodes, J.STOP_EPISODES_SQL),
    (J.loitering_vessels, J.LOITERING_VESSELS_SQL),
    (J.resample_tracks, J.RESAMPLE_TRACKS_SQL),
    (J.interpolated_pairs, J.INTERPOLATED_PAIRS_SQL),
    (J.convoy_pairs, J.CONVOY_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    seg = dx * dx + dy * dy
    t = 0.0 if seg == 0 else min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / seg))
    return math.hypot(px - ax - t * dx, py - ay - t * dy)


def test_simplification_against_brute_force():
    # A zig-zag day track, made up for the test, with a straight stretch and repeated points.
    ts = pd.date_range("2021-12-05", periods=40, freq="30s")
    lat = np.concatenate([np.linspace(55.0, 55.1, 20), 55.1 + 0.01 * np.sin(np.arange(20))])
    lon = np.concatenate([np.full(20, 14.0), np.linspace(14.0, 14.2, 20)])
    lat[5] = lat[6]
    pdf = pd.DataFrame({"mmsi": 219000001, "day": ts[0].date(), "ts": ts, "lat": lat, "lon": lon})
    out = J.simplify_day(pdf, 0.05)
    assert out["ts"].iloc[0] == ts[0] and out["ts"].iloc[-1] == ts[-1]
    assert list(out["seq"]) == list(range(1, len(out) + 1))
    # Every dropped point lies within the tolerance of the kept polyline segment around it.
    c = math.cos(math.radians(lat[0]))
    kept = set(out["ts"])
    kidx = [i for i, t in enumerate(ts) if t in kept]
    for a, b in zip(kidx, kidx[1:]):
        for i in range(a + 1, b):
            d = _seg_dist(lon[i] * 60 * c, lat[i] * 60, lon[a] * 60 * c, lat[a] * 60, lon[b] * 60 * c, lat[b] * 60)
            assert d <= 0.05 + 1e-9
    assert len(out) < len(pdf)


def test_simplification_job_runs(spark, small_dir):
    df = J.track_simplification(spark, small_dir)
    rows = df.collect()
    assert rows and all(r["seq"] >= 1 for r in rows)
