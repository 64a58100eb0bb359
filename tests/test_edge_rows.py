"""The closest-encounter job on a small hand-made feed where every row has a known fate."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tracklens.operators import motion
from tracklens.plans import pipeline
from tracklens.sources.feeds import MissingColumnError, csv_scan, resolve_columns

# Made up for the test except rows 1 and 2, which carry a publicly recorded encounter.
EDGE_CSV = """# Timestamp,MMSI,Latitude,Longitude,SOG,Ship type,Name,row
13/12/2021 02:27:29,219021240,55.223067,14.243730,6.0,Cargo,KARIN HOEJ,1
2021-12-13 02:27:29,232018267,55.223097,14.244907,12.0,Cargo,MV SCOT CARRIER,2
13/12/2021 02:27:29,219021240,55.223067,14.243730,6.1,Cargo,KARIN HOEJ,3
31/02/2021 02:27:29,219000004,55.223070,14.243730,9.0,Cargo,BAD DATE,4
13/12/2021 02:27:29,abc,55.223070,14.243730,9.0,Cargo,BAD ID,5
13/12/2021 02:27:29,2190006,55.223070,14.243730,9.0,Cargo,SHORT ID,6
13/12/2021 02:27:29,219000007,91,181,9.0,Cargo,NO FIX,7
13/12/2021 02:27:29,219000008,55.223070,14.243730,102.3,Cargo,TOO FAST,8
13/12/2021 02:27:29,219000009,55.223070,14.243730,9.0,Cargo,,9
13/12/2021 02:27:29,219000010,55.223070,14.243730,9.0,Cargo,Caesar,10
30/11/2021 23:59:59,219000011,55.223070,14.243730,9.0,Cargo,EARLY,11
13/12/2021 02:27:29,219000012,57.0,14.245,9.0,Cargo,NORTH,12
13/12/2021 02:27:29,219000013,56.0,15.6,9.0,Cargo,CORNER,13
13/12/2021 02:27:29,219000014,55.223070,14.243730,,Cargo,NO SPEED,14
13/12/2021 02:27:29,219000015,55.223070,14.243730,4.9,Cargo,SLOW,15
2021-12-14T10:00:00,219000016,55.000,14.0,5.0,Cargo,SPIKE,16
14/12/2021 10:00:10,219000016,55.200,14.0,9.0,Cargo,SPIKE,17
14/12/2021 10:00:20,219000016,55.001,14.0,9.0,Cargo,SPIKE,18
31/12/2021 23:59:59,219000016,55.002,14.0,50.0,Cargo,SPIKE,19
15/12/2021 10:00:00,219000020,55.000,14.5,9.0,Cargo,ECHO,20
15/12/2021 10:00:10,219000020,55.200,14.5,9.0,Cargo,ECHO,21
15/12/2021 10:00:10,219000020,55.200,14.5,9.1,Cargo,ECHO,22
"""


def _feed(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "part-1.csv").write_text(EDGE_CSV, encoding="utf-8")
    return csv_scan(spark, str(folder))


def test_edge_rows_meet_their_fates(spark, tmp_path):
    raw = _feed(spark, tmp_path)
    assert raw.count() == 22
    resolved = resolve_columns(raw, "a", keep=("source_file", "row"))
    clean = pipeline.clean_pings({"a": raw})
    kept_clean = {r["ship_name"] for r in clean.collect()}
    assert "BAD DATE" not in kept_clean and "SHORT ID" not in kept_clean and "TOO FAST" not in kept_clean
    from tracklens.operators.quality import clean_typed
    typed = clean_typed(resolved, passthrough=("row",))
    prepared = pipeline.prepare_pings(typed)
    rows = sorted(int(r["row"]) for r in prepared.collect())
    assert rows == [1, 2, 16, 19, 20, 22]
    event = pipeline.closest_encounter(prepared, out_dir=str(tmp_path / "out")).collect()
    assert len(event) == 1
    e = event[0]
    assert (e["mmsi_a"], e["mmsi_b"]) == (219021240, 232018267)
    assert round(e["distance_nm"], 4) == 0.0403 and round(e["distance_m"]) == 75
    report = "".join(open(os.path.join(tmp_path, "out", "report", f)).read()
                     for f in sorted(os.listdir(tmp_path / "out" / "report")) if f.startswith("part-"))
    assert report.startswith("Closest encounters of vessels\n" + "=" * 50 + "\n\n")
    assert "Timestamp     : 2021-12-13 02:27:29" in report
    assert "Latitude      : 55.223067" in report and "Distance      : 0.0403 nm (75 m)" in report
    tracks = spark.read.parquet(str(tmp_path / "out" / "tracks"))
    assert tracks.count() == 2


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("1", "2")], "MMSI string, LAT string")
    try:
        resolve_columns(df, "x")
    except MissingColumnError as e:
        assert "timestamp" in str(e) and "lon" in str(e)
    else:
        raise AssertionError("expected an error")


def test_no_pair_gives_empty_result(spark, tmp_path):
    raw = _feed(spark, tmp_path).where(F.col("row") == "1")
    prepared = pipeline.prepare_pings(pipeline.clean_pings({"a": raw}))
    assert pipeline.closest_encounter(prepared).count() == 0


def test_bucketed_previous_equals_plain_window(spark):
    # Made-up reports of one busy vessel spread over many hours, plus a second vessel.
    rows = [(1, i * 997, float(i % 7), float(i % 5)) for i in range(300)] + \
           [(2, i * 3600 * 5, float(i), 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "mmsi long, t long, lat double, lon double").withColumn(
        "ts", F.timestamp_seconds("t"))
    got = motion.with_previous(df, ["mmsi"], motion.report_order(), ["lat"], bucket_seconds=3600, with_seq=True,
                               cumsum=["lon"])
    from pyspark.sql import Window
    w = Window.partitionBy("mmsi").orderBy("ts")
    want = df.select("mmsi", "ts", F.lag("lat").over(w).alias("prev_lat"), F.row_number().over(w).alias("seq"),
                     F.sum("lon").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_lon"))
    g = {(r["mmsi"], r["ts"]): (r["prev_lat"], r["seq"], r["cum_lon"]) for r in got.collect()}
    h = {(r["mmsi"], r["ts"]): (r["prev_lat"], r["seq"], r["cum_lon"]) for r in want.collect()}
    assert g == h
