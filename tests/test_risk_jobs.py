"""Collision and warning jobs agree with their reference SQL, and with small made-up encounters."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from oracle import assert_same
from tracklens.functions.geo import haversine_nm
from tracklens.operators import motion, risk
from tracklens.plans import risk_jobs as J
from tracklens.plans import traffic_jobs as T

CASES = [(J.collision_verification, J.COLLISION_VERIFICATION_SQL), (J.cpa_tcpa_alerts, J.CPA_TCPA_ALERTS_SQL),
         (T.drop_stationary, T.DROP_STATIONARY_SQL)]
NOON = dt.datetime(2021, 12, 5, 12, tzinfo=dt.timezone.utc)


def at(second: int) -> dt.datetime:
    return NOON + dt.timedelta(seconds=second)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_silence_and_unknown_speeds(spark):
    # Made up for the test: vessel 1 sails on, 2 falls silent, 3 slows down, and 4 sends no speed any more.
    speeds = {1: (10.0, 9.0), 2: (10.0, "silent"), 3: (10.0, 4.9), 4: (10.0, None), 5: (None, 3.0)}
    rows = [(m, at(s), v) for m, (before, after) in speeds.items()
            for s, v in ((-601, 99.0), (-600, before), (-1, before), (0, 50.0), (1, after), (600, after), (601, 99.0)) if v != "silent"]
    rows = [r for r in rows if not (r[0] == 2 and r[1] > at(0))]
    events = spark.createDataFrame([(1, b, at(0), 0.05) for b in (2, 3, 4, 5)], "mmsi_a long, mmsi_b long, event_ts timestamp, distance_nm double")
    found = risk.verify_collisions(events, spark.createDataFrame(rows, "mmsi long, ts timestamp, sog double")).orderBy("mmsi_b").collect()
    assert [(r["before_b"], r["after_b"], r["silent_b"], r["suspected"]) for r in found] == [
        (10.0, None, True, True), (10.0, 4.9, False, True), (10.0, None, False, False), (None, 3.0, False, False)]


@pytest.mark.parametrize("middle", [0.0, -55.0, 78.0])
def test_no_pair_in_reach_is_missed(spark, middle):
    chance = random.Random(1)
    points = [(m, at(s), middle + chance.uniform(-1, 1), 14 + chance.uniform(-2, 2), 9.0, "0") for m in range(60) for s in range(2)]
    pings = spark.createDataFrame(points, "mmsi long, ts timestamp, lat double, lon double, sog double, cog string")
    pairs = risk.pairs_in_reach(pings, 16.8)
    near = lambda p: p.where(haversine_nm("lat_a", "lon_a", "lat_b", "lon_b") <= 16.0).select("mmsi_a", "mmsi_b", "event_ts").collect()
    a, b = (pings.selectExpr("mmsi mmsi_" + s, "ts event_ts", "lat lat_" + s, "lon lon_" + s) for s in "ab")
    assert sorted(near(pairs)) == sorted(near(a.join(b, on="event_ts").where("mmsi_a < mmsi_b")))


def test_spread_does_not_depend_on_parts(spark):
    # A vessel that reports every seven seconds around the border of two parts, made up for the test.
    rows = [(1, at(7 * i), 55 + i % 40 * 1e-4, 14 + i * 1e-4, 5.0) for i in range(-300, 300)]
    pings = spark.createDataFrame(rows, "mmsi long, ts timestamp, lat double, lon double, sog double")
    small, whole = (sorted(map(tuple, motion.with_spread(pings, part_s=s).collect())) for s in (900, 10**9))
    assert small == whole and len(small) == len(rows)
