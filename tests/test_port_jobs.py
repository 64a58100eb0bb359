"""Port jobs agree with their reference SQL, and with values written by hand for small made-up tracks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tracklens.operators import arrivals, ports
from tracklens.operators.polygons import in_polygons
from tracklens.operators.runs import gap_runs
from tracklens.plans import port_jobs as J

CASES = [(J.port_calls, J.PORT_CALLS_SQL), (J.port_voyages, J.PORT_VOYAGES_SQL), (J.port_waiting_times, J.PORT_WAITING_TIMES_SQL)]

POSITION = "mmsi long, ts timestamp, lat double, lon double, sog double"
AREA = "area_id long, port_name string, ring array<struct<lat:double,lon:double>>"
# Made up for the tests: a U-shaped port open to the north, a square one, and a square anchorage.
U_SHAPE = [(0.0, 0.0), (0.0, 3.0), (3.0, 3.0), (3.0, 2.0), (1.0, 2.0), (1.0, 1.0), (3.0, 1.0), (3.0, 0.0)]
SQUARE = [(10.0, 10.0), (10.0, 11.0), (11.0, 11.0), (11.0, 10.0)]
WAITING = [(5.0, 5.0), (5.0, 6.0), (6.0, 6.0), (6.0, 5.0)]


def at(minute: float) -> dt.datetime:
    return dt.datetime(2021, 12, 5, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


@pytest.fixture(scope="module")
def ports_areas(spark):
    return spark.createDataFrame([(1, "U", U_SHAPE), (2, "S", SQUARE)], AREA)


@pytest.mark.parametrize("cell_deg", [0.05, 0.7, 20.0])
def test_points_on_edges_and_corners_are_inside(spark, ports_areas, cell_deg):
    inside = [(0.0, 0.0), (3.0, 0.5), (0.5, 1.5), (1.0, 1.5), (2.0, 1.0), (3.0, 3.0), (2.5, 2.5), (0.0, 1.7), (1.0, 2.0)]
    outside = [(1.1, 1.5), (3.0, 1.5), (2.0, 1.0001), (-0.0001, 1.0), (3.1, 0.5), (1.0, 3.0001), (1.0, -0.0001)]
    points = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(inside + outside)], "id long, lat double, lon double")
    found = in_polygons(points, ports_areas, cell_deg).select("id", "area_id").collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(len(inside))]


def test_slanted_edges(spark):
    triangle = [(0.0, 0.0), (2.0, 4.0), (4.0, 0.0)]
    points = [(1.0, 2.0), (2.0, 4.0), (3.0, 2.0), (3.0, 2.0001), (2.0, 3.9), (0.0, 0.1), (2.0, 0.0)]
    found = in_polygons(spark.createDataFrame(list(enumerate(points)), "id long, p struct<lat:double,lon:double>").select("id", "p.*"),
                        spark.createDataFrame([(1, "T", triangle)], AREA), 0.3)
    assert sorted(r["id"] for r in found.collect()) == [0, 1, 2, 4, 6]


def test_runs_join_across_days_and_split_at_pauses(spark):
    # Every 20 minutes across midnight, then a pause of exactly one hour, then one of an hour and a second.
    minutes = [*range(1400, 1480, 20), 1520, 1580 + 1 / 60]
    rows = spark.createDataFrame([(1, at(m), float(i)) for i, m in enumerate(minutes)], "k long, ts timestamp, v double")
    got = gap_runs(rows, ["k"], 3600, {"total": ("sum", rows["v"])}, carry=("v",),
                   steps={"longest": ("max", F.col("gap_s")),
                          "rise": ("sum", F.col("v") - F.col("prev_v"))}).orderBy("start_ts").collect()
    assert [(r["total"], r["longest"], r["rise"]) for r in got] == [(10.0, 3600, 4.0), (5.0, None, 0.0)]


def track(*stops):
    """Positions every five minutes: (from minute, to minute, lat, lon, speed)."""
    return [(7, at(m), lat, lon, sog) for start, end, lat, lon, sog in stops for m in range(start, end + 1, 5)]


def test_calls_at_the_same_port_and_waits(spark, ports_areas):
    rows = track((0, 30, 0.5, 0.5, 0.1), (35, 60, 5.5, 5.5, 0.2), (65, 95, 5.5, 7.0, 9.0), (100, 130, 5.5, 5.5, 0.0),
                 (200, 230, 0.5, 2.5, 0.3), (235, 240, 10.5, 10.5, 0.0), (300, 330, 10.0, 10.0, 0.4))
    positions = spark.createDataFrame(rows, POSITION)
    calls = ports.area_stays(positions, ports_areas)
    got = [tuple(r)[1:] for r in ports.with_departed(calls, positions).orderBy("entry_ts").collect()]
    utc = lambda r: tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r)
    assert [utc(r) for r in got] == [
        ("U", 7, at(0), at(0), at(30), 1800, True), ("U", 7, at(200), at(200), at(230), 1800, True),
        # A pause of exactly an hour does not end the stay, and the vessel lay still at both ends of it.
        ("S", 7, at(235), at(235), at(330), 300 + 3600 + 1800, False)]
    legs = ports.call_legs(calls).orderBy("departure_ts").collect()
    assert [(r["from_port"], r["to_port"]) for r in legs] == [("U", "U"), ("U", "S")]
    anchorage = spark.createDataFrame([(3, "U", WAITING)], AREA)
    # The vessel leaves the anchorage for 40 minutes; that pause is short enough to be one stay.
    waits = ports.waits_before_calls(calls, ports.area_stays(positions, anchorage)).orderBy("entry_ts").collect()
    assert [(r["waits"], r["wait_s"]) for r in waits] == [(0, 0), (1, 25 * 60 + 40 * 60 + 30 * 60), (0, 0)]
    short = ports.waits_before_calls(calls, ports.area_stays(positions, anchorage, max_silence_s=1800)).orderBy("entry_ts").collect()
    assert [(r["waits"], r["wait_s"]) for r in short] == [(0, 0), (2, 55 * 60), (0, 0)]
    assert utc([short[1]["anchored_ts"]]) == (at(35),)


def test_no_positions(spark, ports_areas):
    none = spark.createDataFrame([], POSITION)
    calls = ports.area_stays(none, ports_areas)
    assert ports.voyages(calls, none).count() == 0 and ports.waits_before_calls(calls, calls).count() == 0


def test_forecast_looks_only_backwards(spark, ports_areas):
    rows = track((0, 30, 0.5, 0.5, 0.0), *[(m, m, 0.5 + m / 30, 0.5 + m / 30, 12.0) for m in range(35, 285, 5)], (290, 320, 10.5, 10.5, 0.0))
    positions = spark.createDataFrame(rows, POSITION)
    trip = ports.voyages(ports.area_stays(positions, ports_areas), positions)
    whole = arrivals.voyage_states(trip, positions, ports_areas)
    # Later positions put elsewhere change nothing that was known before them.
    changed = positions.withColumn("lat", F.when(F.col("ts") > F.lit(at(200)), -60.0).otherwise(F.col("lat")))
    known = lambda s: sorted(map(tuple, s.where(F.col("ts") <= F.lit(at(200))).select("ts", "left_nm", "sailing", "pace").collect()))
    assert known(whole) == known(arrivals.voyage_states(trip, changed, ports_areas)) != []
    learnt = arrivals.forecast_arrivals(whole.withColumn("held_out", F.lit(True)))
    assert learnt.where("predicted_s IS NULL OR predicted_s < 0").count() == 0 and learnt.count() == whole.count()


def test_forecast_beats_the_usual_duration(spark, sf_dir):
    rows = J.arrival_time_forecast(spark, sf_dir)
    usual = rows.where("NOT held_out").agg(F.percentile("actual_s", 0.5)).first()[0]
    error, plain = rows.where("held_out").agg(F.avg(F.abs(F.col("predicted_s") - F.col("actual_s"))), F.avg(F.abs(F.col("actual_s") - usual))).first()
    assert error < plain
