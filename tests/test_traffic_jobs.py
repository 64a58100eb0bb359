"""Traffic and feed-quality jobs agree with their reference SQL; estimates stay in bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tracklens.operators import motion
from tracklens.plans import traffic_jobs as J

CASES = [
    (J.dedup_pings, J.DEDUP_PINGS_SQL),
    (J.latest_positions, J.LATEST_POSITIONS_SQL),
    (J.traffic_density_grid, J.TRAFFIC_DENSITY_GRID_SQL),
    (J.ship_type_speed_stats, J.SHIP_TYPE_SPEED_STATS_SQL),
    (J.blocklist_hits, J.BLOCKLIST_HITS_SQL),
    (J.area_vessel_daily_counts, J.AREA_VESSEL_DAILY_COUNTS_SQL),
    (J.area_entries_exits, J.AREA_ENTRIES_EXITS_SQL),
    (J.area_dwell_time, J.AREA_DWELL_TIME_SQL),
    (J.cross_feed_overlap, J.CROSS_FEED_OVERLAP_SQL),
    (J.duplicate_reports, J.DUPLICATE_REPORTS_SQL),
    (J.conflicting_positions, J.CONFLICTING_POSITIONS_SQL),
    (J.vessel_identity_conflicts, J.VESSEL_IDENTITY_CONFLICTS_SQL),
    (J.late_reports, J.LATE_REPORTS_SQL),
    (J.vessel_static_profile, J.VESSEL_STATIC_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_approx_cell_counts_within_error(spark, sf_dir):
    approx = J.approx_cell_vessel_counts(spark, sf_dir)
    d = J.deduped(spark, sf_dir)
    exact = J.traffic_density_grid(spark, sf_dir)  # same cells per day; hourly exact below
    del exact
    from tracklens.functions.geo import grid_cell
    from tracklens.functions.timeutil import utc_floor
    ex = d.groupBy(grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon"),
                   utc_floor("ts", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("p"),
                                                             F.count_distinct("mmsi").alias("v"))
    j = ex.join(approx, ["cell_lat", "cell_lon", "hour"], "full_outer").collect()
    assert all(r["pings"] == r["p"] for r in j)
    errs = [abs(r["approx_vessels"] - r["v"]) / r["v"] for r in j]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert min(r["approx_vessels"] for r in j) >= 1


def test_speed_quantiles_rank_error(spark, sf_dir):
    got = {r["ship_type"]: r for r in J.speed_quantiles_by_type(spark, sf_dir).collect()}
    c = J.clean(spark, sf_dir).where(F.col("sog").isNotNull())
    groups = {}
    for r in c.select("ship_type", "sog").collect():
        groups.setdefault(r["ship_type"], []).append(r["sog"])
    import math
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[t]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            target = math.ceil(p * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_conflicting_positions_on_both_sides_of_the_date_line(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/ais_positions.parquet")
    rows = spark.createDataFrame([("0", "-179.999"), ("0", "0"), ("0", "179.999")], "latitude string, longitude string")
    fixed = {"mmsi": "219000001", "report_time": "2021-12-05 10:00:00", "sog": "9.0", "source_file": "positions-2021-12-05.csv"}
    made = rows.select(*[F.col(c) if c in rows.columns else F.lit(fixed.get(c)).cast("string").alias(c) for c in feed.columns])
    made.write.parquet(str(tmp_path / "ais_positions.parquet"))
    spark.read.parquet(f"{small_dir}/ais_positions_alt.parquet").limit(0).write.parquet(str(tmp_path / "ais_positions_alt.parquet"))
    row, = J.conflicting_positions(spark, str(tmp_path)).collect()
    assert row["reports"] == 3 and row["max_separation_nm"] > 10_000


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_movement_is_judged_by_running_extremes(spark):
    pings = spark.createDataFrame([(1, 60 * i, i / 1000, -i / 500) for i in range(40)], "mmsi long, t long, lat double, lon double")
    found = motion.with_spread(pings.withColumn("ts", F.timestamp_seconds("t")))
    for r in found.collect():
        first, last = max(0, r["t"] // 60 - 10), min(39, r["t"] // 60 + 10)
        assert (round(r["spread_deg"], 9), r["span_s"]) == ((last - first) / 500, (last - first) * 60)
    # A frame that moves at both ends is read whole for every report.
    assert "RangeFrame, -" not in _plan(found)


def test_cells_with_few_vessels_have_small_sketches(spark, small_dir):
    plan = _plan(J.approx_cell_vessel_counts(spark, small_dir))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
