"""Ingestion jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tracklens.operators.quality import clean_typed
from tracklens.plans import ingest_jobs as J

CASES = [
    (J.resolve_columns, J.RESOLVE_COLUMNS_SQL),
    (J.cast_columns, J.CAST_COLUMNS_SQL),
    (J.parse_timestamps, J.PARSE_TIMESTAMPS_SQL),
    (J.drop_incomplete, J.DROP_INCOMPLETE_SQL),
    (J.valid_ids, J.VALID_IDS_SQL),
    (J.valid_coordinates, J.VALID_COORDINATES_SQL),
    (J.plausible_speed, J.PLAUSIBLE_SPEED_SQL),
    (J.clean_pings, J.CLEAN_PINGS_SQL),
    (J.quarantine_rejects, J.QUARANTINE_REJECTS_SQL),
    (J.ingest_feeds, J.INGEST_FEEDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_cleaning_reads_each_text_once(spark, capsys):
    """However many conversions and rules need a text, it is trimmed and converted once for each row."""
    columns = ("mmsi", "timestamp", "lat", "lon", "sog", "cog", "ship_type", "ship_name", "nav_status", "source_file")
    # Made up for the test.
    rows = [("219000001", " 01/12/2021 00:00:09", "55", "14", *[None] * 6), ("219000001", "31/11/2021 00:00:09", "55", "14", *[None] * 6)]
    cleaned = clean_typed(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert [r["mmsi"] for r in cleaned.collect()] == [219000001]
    cleaned.explain()
    plan = capsys.readouterr().out
    assert (plan.count("trim("), plan.count("RLIKE(")) == (5, 5)
