"""Closest-approach jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tracklens.plans import encounter_jobs as J

CASES = [
    (J.prepare_pings, J.PREPARE_PINGS_SQL),
    (J.proximity_pairs, J.PROXIMITY_PAIRS_SQL),
    (J.closest_approach, J.CLOSEST_APPROACH_SQL),
    (J.close_pairs_within, J.CLOSE_PAIRS_WITHIN_SQL),
    (J.event_tracks, J.EVENT_TRACKS_SQL),
    (J.ordered_tracks, J.ORDERED_TRACKS_SQL),
    (J.track_polylines, J.TRACK_POLYLINES_SQL),
    (J.track_endpoints, J.TRACK_ENDPOINTS_SQL),
    (J.event_summary, J.EVENT_SUMMARY_SQL),
    (J.report_sink, J.REPORT_SINK_SQL),
    (J.closest_encounter, J.CLOSEST_ENCOUNTER_SQL),
    (J.pair_closest_approach, J.PAIR_CLOSEST_APPROACH_SQL),
    (J.daily_closest_encounter, J.DAILY_CLOSEST_ENCOUNTER_SQL),
    (J.area_closest_encounters, J.AREA_CLOSEST_ENCOUNTERS_SQL),
    (J.encounter_episodes, J.ENCOUNTER_EPISODES_SQL),
    (J.encounter_rate_by_cell, J.ENCOUNTER_RATE_BY_CELL_SQL),
    (J.nearest_vessel_per_ping, J.NEAREST_VESSEL_PER_PING_SQL),
    (J.cpa_tcpa, J.CPA_TCPA_SQL),
    (J.encounter_graph_components, J.ENCOUNTER_GRAPH_COMPONENTS_SQL),
    (J.stage_counts, J.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)
