"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tracklens.functions.geo import flat_box, grid_cell, haversine_nm, safe_box_predicate
from tracklens.functions.text import blocked_name, normalised_name, parse_decimal, parse_id, parse_report_time
from tracklens.functions.timeutil import utc_date, utc_text


def _one(spark, expr, **cols):
    df = spark.createDataFrame([Row(**cols)])
    return df.select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("a,b,want", [
    ((55.223067, 14.243730), (55.223097, 14.244907), 0.0403478),
    ((0.0, 0.0), (1.0, 0.0), 60.040461),
    ((0.0, 0.0), (0.0, 180.0), 10807.282932),
])
def test_known_distances(spark, a, b, want):
    got = _one(spark, haversine_nm("a", "b", "c", "d"), a=a[0], b=a[1], c=b[0], d=b[1])
    assert got == pytest.approx(want, abs=1e-6)


def test_distance_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(haversine_nm("a", "b", "c", "d").alias("v")).first()["v"] is None


def test_default_box_and_cells(spark):
    lat_min, lat_max, lon_min, lon_max = flat_box(55.225, 14.245, 50.0)
    assert (round(lat_min, 6), round(lat_max, 6)) == (54.391667, 56.058333)
    assert (round(lon_min, 6), round(lon_max, 6)) == (12.783922, 15.706078)
    assert _one(spark, grid_cell("x"), x=-0.01) == -1
    assert _one(spark, grid_cell("x"), x=0.15) == 1


@pytest.mark.parametrize("text,want", [
    ("219012345", 219012345), ("219012345.0", 219012345), ("  219012345 ", 219012345), ("002190311", 2190311),
    ("21901234a", None), ("", None), ("219012345.", None), ("1e9", None), ("99999999999999999999", None),
])
def test_parse_id(spark, text, want):
    assert _one(spark, parse_id("t"), t=text) == want


@pytest.mark.parametrize("text,want", [
    ("55.5", 55.5), ("-14.25", -14.25), ("+1e2", 100.0), (" 7 ", 7.0), (".5", 0.5),
    ("14,2466", None), ("n/a", None), ("NaN", None), ("1.5d", None), ("", None),
])
def test_parse_decimal(spark, text, want):
    assert _one(spark, parse_decimal("t"), t=text) == want


@pytest.mark.parametrize("text,want", [
    ("13/12/2021 02:27:29", "2021-12-13 02:27:29"),
    ("2021-12-13 02:27:29", "2021-12-13 02:27:29"),
    ("2021-12-13T02:27:29", "2021-12-13 02:27:29"),
    ("2021-03-14 02:30:00", "2021-03-14 02:30:00"),  # skipped by the clocks of New York
    (" 31/12/2021 23:59:59 ", "2021-12-31 23:59:59"),
    ("31/11/2021 10:00:00", None), ("13/13/2021 10:00:00", None), ("13/12/21 02:27:29", None),
    ("2021-12-13 02:27:60", None), ("1639362449", None), ("n/a", None), ("", None),
    ("2021/12/13 02:27:29", None), ("1/12/2021 02:27:29", None),
])
def test_parse_report_time_in_any_session_zone(spark, text, want):
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = _one(spark, utc_text(parse_report_time("t")), t=text)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == want


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = _one(spark, utc_date(parse_report_time("t")), t="31/12/2021 23:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "2021-12-31"


@pytest.mark.parametrize("name,hit", [
    ("CAESAR X", True), ("tug Velo", True), ("sjömanshuset 4", True), ("SJÖMANSHUSET", False),
    ("KARIN HOEJ", False), ("Rescue Alfa", True), ("kbv 001", True),
])
def test_blocklist(spark, name, hit):
    assert _one(spark, blocked_name("n"), n=name) == hit


def test_blocklist_null_name_is_null(spark):
    df = spark.createDataFrame([(None,)], "n string")
    assert df.select(blocked_name("n").alias("v")).first()["v"] is None


@pytest.mark.parametrize("name,want", [("mv tisuse ii@@@@", "MV TISUSE II"), ("  Karin Hoej  ", "KARIN HOEJ"),
                                       ("@@@", None), ("   ", None)])
def test_normalised_name(spark, name, want):
    assert _one(spark, normalised_name("n"), n=name) == want


@settings(max_examples=60, deadline=None)
@given(clat=st.floats(-89.0, 89.0), clon=st.floats(-180.0, 180.0), r=st.floats(0.5, 400.0),
       brg=st.floats(0.0, 2 * math.pi), frac=st.floats(0.0, 0.999))
def test_safe_box_holds_every_point_of_the_disc(spark, clat, clon, r, brg, frac):
    # A point at distance frac·r from the centre on bearing brg (spherical destination formula).
    d = frac * r / 3440.065
    p1, l1 = math.radians(clat), math.radians(clon)
    p2 = math.asin(math.sin(p1) * math.cos(d) + math.cos(p1) * math.sin(d) * math.cos(brg))
    l2 = l1 + math.atan2(math.sin(brg) * math.sin(d) * math.cos(p1), math.cos(d) - math.sin(p1) * math.sin(p2))
    lat, lon = math.degrees(p2), (math.degrees(l2) + 540.0) % 360.0 - 180.0
    assert _one(spark, safe_box_predicate("lat", "lon", clat, clon, r), lat=lat, lon=lon)
