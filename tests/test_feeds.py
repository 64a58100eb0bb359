"""Files of one folder are read by their own headers. All files here are made up for the tests."""

from __future__ import annotations

import pytest

from tracklens.sources.feeds import MissingColumnError, csv_scan, resolve_files


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "day 1.csv").write_text("MMSI,LAT,LON,BaseDateTime,SOG\n219000001,55.1,14.2,2021-12-01T00:00:00,7\n")
    (tmp_path / "more").mkdir()
    (tmp_path / "more/day2.csv").write_text("\nSOG,LON,LAT,BaseDateTime,MMSI\n8,14.3,55.2,2021-12-02T00:00:00,219000002\n,14.4,55.3\n")
    (tmp_path / "day [3]*.csv").write_text('mmsi,report_time,latitude,longitude,"ship_name"\n219000003,03/12/2021 00:00:00,55.4,14.5,"A, B"\n')
    (tmp_path / "empty.csv").write_text("")
    return str(tmp_path)


def test_each_file_is_mapped_by_its_own_header(spark, folder):
    found = resolve_files(spark, folder).select("mmsi", "lat", "lon", "sog", "ship_name").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("219000001", "55.1", "14.2", "7", None), ("219000002", "55.2", "14.3", "8", None),
        ("219000003", "55.4", "14.5", None, "A, B"), (None, "55.3", "14.4", None, None)]


def test_scan_keeps_columns_apart(spark, folder):
    rows = csv_scan(spark, folder)
    # Names that differ only in case are one column to Spark.
    assert len(rows.columns) == 9 and rows.where("mmsi = '219000003'").count() == 1
    assert rows.where("LAT = '55.2' AND LON = '14.3'").count() == 1


def test_missing_column_names_file_and_column(spark, folder, tmp_path):
    (tmp_path / "day4.csv").write_text("MMSI,LON,BaseDateTime\n219000004,14.2,2021-12-04T00:00:00\n")
    with pytest.raises(MissingColumnError, match=r"day4\.csv.*lat"):
        resolve_files(spark, folder)
