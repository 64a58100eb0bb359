"""Traffic, feed-quality and vessel-identity jobs over the raw feeds.

All of them are aggregations with map-side partial steps or windows split by time
bucket, so no single vessel, cell or day lands whole in one task. Constants ending in
``_SQL`` state the same results in DuckDB SQL.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.geo import grid_cell, haversine_nm
from tracklens.functions.text import DEFAULT_BLOCKLIST, normalised_name, parse_decimal, parse_id, trimmed
from tracklens.functions.timeutil import utc_date, utc_floor
from tracklens.operators import motion, quality
from tracklens.operators.area import during_areas
from tracklens.operators.quality import TYPED_COLUMNS
from tracklens.plans import pipeline
from tracklens.plans.ingest_jobs import feeds
from tracklens.plans.sqlparts import CLEAN_CONDITION, CLEAN_SQL, DEDUP_SQL, haversine_sql, parse_decimal_sql, parse_id_sql, \
    parse_ts_sql
from tracklens.sources.feeds import stack_feeds
from tracklens.sources.tables import AREAS, FEED_A, read_table


def clean(spark: SparkSession, data_dir: str, keep_layout: bool = False) -> DataFrame:
    return pipeline.clean_pings(feeds(spark, data_dir), keep_layout=keep_layout)


def deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return motion.dedup_pings(clean(spark, data_dir))


def dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean report per vessel and second, the survivor chosen by a fixed order."""
    return deduped(spark, data_dir).select(*TYPED_COLUMNS)


DEDUP_PINGS_SQL = "WITH " + DEDUP_SQL + "\nSELECT * EXCLUDE (layout) FROM dedup"


def drop_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of vessels that move, judged by their speed and by their positions over twenty minutes."""
    return motion.drop_stationary(deduped(spark, data_dir).select(*TYPED_COLUMNS))


DROP_STATIONARY_SQL = "WITH " + DEDUP_SQL + """,
spread AS (
  SELECT * EXCLUDE (layout), greatest(max(lat) OVER w - min(lat) OVER w, max(lon) OVER w - min(lon) OVER w) AS spread_deg,
         epoch(max(ts) OVER w) - epoch(min(ts) OVER w) AS span_s
  FROM dedup
  WINDOW w AS (PARTITION BY mmsi ORDER BY ts RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 10 MINUTES FOLLOWING)
)
SELECT * EXCLUDE (span_s) FROM spread
WHERE NOT coalesce(sog < 0.3, FALSE) AND NOT (span_s >= 600 AND spread_deg < 0.005)"""


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known position of every vessel id."""
    d = deduped(spark, data_dir)
    best = d.groupBy("mmsi").agg(F.max_by(F.struct("ts", "lat", "lon", "sog", "ship_name", "source_file"),
                                          "ts").alias("_r"))
    return best.select("mmsi", "_r.*")


LATEST_POSITIONS_SQL = "WITH " + DEDUP_SQL + """
SELECT mmsi, ts, lat, lon, sog, ship_name, source_file FROM dedup
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC) = 1"""


def traffic_density_grid(spark: SparkSession, data_dir: str, cell_deg: float = 0.15) -> DataFrame:
    """Reports and distinct vessels per grid cell and UTC day."""
    d = deduped(spark, data_dir)
    return d.groupBy(grid_cell("lat", cell_deg).alias("cell_lat"), grid_cell("lon", cell_deg).alias("cell_lon"),
                     utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("mmsi").alias("vessels"))


TRAFFIC_DENSITY_GRID_SQL = "WITH " + DEDUP_SQL + """
SELECT CAST(floor(lat / 0.15) AS INTEGER) AS cell_lat, CAST(floor(lon / 0.15) AS INTEGER) AS cell_lon,
       CAST(ts AS DATE) AS day, count(*) AS pings, count(DISTINCT mmsi) AS vessels
FROM dedup GROUP BY ALL"""


def approx_cell_vessel_counts(spark: SparkSession, data_dir: str, cell_deg: float = 0.15,
                              rsd: float = 0.01) -> DataFrame:
    """Exact reports and HyperLogLog-estimated distinct vessels per grid cell and UTC hour.

    A sketch starts as a short list and grows with the vessels of its cell up to a fixed size, so
    the many cells with little traffic need next to no memory. ``rsd`` is the relative standard error.
    """
    log_registers = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    d = deduped(spark, data_dir)
    return d.groupBy(grid_cell("lat", cell_deg).alias("cell_lat"), grid_cell("lon", cell_deg).alias("cell_lon"),
                     utc_floor("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", log_registers)), F.lit(1)).alias("approx_vessels"))


def approx_distinct_vessels_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact reports and estimated distinct vessel ids per feed layout and UTC day."""
    c = clean(spark, data_dir, keep_layout=True)
    return c.groupBy("layout", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), F.approx_count_distinct("mmsi", rsd).alias("approx_vessels"))


def speed_quantiles_by_type(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th speed percentiles per ship type."""
    c = clean(spark, data_dir).where(F.col("sog").isNotNull())
    q = F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("ship_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ship_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def ship_type_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact speed statistics per ship type over all clean reports."""
    c = clean(spark, data_dir)
    return c.groupBy("ship_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("mmsi").alias("vessels"),
        F.count("sog").alias("speed_rows"), F.avg("sog").alias("mean_sog"), F.max("sog").alias("max_sog"))


SHIP_TYPE_SPEED_STATS_SQL = "WITH " + CLEAN_SQL + """
SELECT ship_type, count(*) AS rows, count(DISTINCT mmsi) AS vessels, count(sog) AS speed_rows,
       avg(sog) AS mean_sog, max(sog) AS max_sog
FROM clean GROUP BY ship_type"""


def blocklist_hits(spark: SparkSession, data_dir: str, words: tuple[str, ...] = DEFAULT_BLOCKLIST) -> DataFrame:
    """Per blocked word: clean reports and vessels whose upper-cased name contains it."""
    c = clean(spark, data_dir).select("mmsi", F.upper("ship_name").alias("_u"))
    hits = c.select("mmsi", F.explode(F.filter(F.array(*[F.lit(w) for w in words]),
                                               lambda w: F.col("_u").contains(w))).alias("word"))
    counts = hits.groupBy("word").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("mmsi").alias("vessels"))
    all_words = c.sparkSession.createDataFrame([(w,) for w in words], "word string")
    return all_words.join(counts, "word", "left").select(
        "word", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("vessels", F.lit(0)).alias("vessels"))


BLOCKLIST_HITS_SQL = "WITH " + CLEAN_SQL + """,
words(word) AS (VALUES ('KBV'), ('RESCUE'), ('SAR'), ('PILOT'), ('TUG'), ('SPARBANKEN'), ('SJÖMANSHUSET'),
                       ('KUSTBEVAKNING'))
SELECT w.word, count(c.mmsi) AS rows, count(DISTINCT c.mmsi) AS vessels
FROM words w LEFT JOIN clean c ON contains(upper(c.ship_name), w.word)
GROUP BY w.word"""


def _areas_join(d: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows of ``d`` within each area's time range, with ``inside`` and the area id."""
    a = areas.select("area_id", "centre_lat", "centre_lon", "radius_nm", "start_ts", "end_ts")
    return during_areas(d, a).withColumn("inside", haversine_nm("centre_lat", "centre_lon", "lat", "lon") <= F.col("radius_nm"))


def area_vessel_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels and reports inside each watch area per UTC day of its range."""
    d = deduped(spark, data_dir).select("mmsi", "ts", "lat", "lon")
    j = _areas_join(d, read_table(spark, data_dir, AREAS)).where("inside")
    return j.groupBy("area_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("mmsi").alias("vessels"))


AREA_VESSEL_DAILY_COUNTS_SQL = "WITH " + DEDUP_SQL + f"""
SELECT w.area_id, CAST(d.ts AS DATE) AS day, count(*) AS pings, count(DISTINCT d.mmsi) AS vessels
FROM dedup d JOIN watch_areas w ON d.ts BETWEEN w.start_ts::TIMESTAMP AND w.end_ts::TIMESTAMP
WHERE {haversine_sql('w.centre_lat', 'w.centre_lon', 'd.lat', 'd.lon')} <= w.radius_nm
GROUP BY ALL"""


def _area_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deduped(spark, data_dir).select("mmsi", "ts", "lat", "lon")
    j = _areas_join(d, read_table(spark, data_dir, AREAS)).select("area_id", "mmsi", "ts", "lat", "lon", "inside")
    return motion.with_previous(j, ["area_id", "mmsi"], motion.report_order(), ["inside", "ts"])


def area_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries into and exits from each watch area, per vessel, in time order."""
    s = _area_sequences(spark, data_dir)
    event = (F.when(F.col("inside") & (~F.col("has_prev") | ~F.col("prev_inside")), F.lit("enter"))
             .when(~F.col("inside") & F.col("has_prev") & F.col("prev_inside"), F.lit("exit")))
    return s.withColumn("event", event).where(F.col("event").isNotNull()).select(
        "area_id", "mmsi", "ts", "event", "lat", "lon")


_AREA_SEQ_SQL = "WITH " + DEDUP_SQL + f""",
seq AS (
  SELECT w.area_id, d.mmsi, d.ts, d.lat, d.lon,
         {haversine_sql('w.centre_lat', 'w.centre_lon', 'd.lat', 'd.lon')} <= w.radius_nm AS inside
  FROM dedup d JOIN watch_areas w ON d.ts BETWEEN w.start_ts::TIMESTAMP AND w.end_ts::TIMESTAMP
),
seq2 AS (
  SELECT *, lag(inside) OVER w AS prev_inside, lag(ts) OVER w AS prev_ts
  FROM seq WINDOW w AS (PARTITION BY area_id, mmsi ORDER BY ts)
)"""

AREA_ENTRIES_EXITS_SQL = _AREA_SEQ_SQL + """
SELECT area_id, mmsi, ts, CASE WHEN inside THEN 'enter' ELSE 'exit' END AS event, lat, lon
FROM seq2
WHERE (inside AND (prev_inside IS NULL OR NOT prev_inside)) OR (NOT inside AND prev_inside)"""


def area_dwell_time(spark: SparkSession, data_dir: str, max_gap_s: int = 600) -> DataFrame:
    """Time each vessel spent inside each watch area, from consecutive inside reports."""
    s = _area_sequences(spark, data_dir)
    step = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    dwell = F.when(F.col("inside") & F.col("has_prev") & F.col("prev_inside") & (step <= max_gap_s), step)
    return s.where("inside OR (has_prev AND prev_inside)").groupBy("area_id", "mmsi").agg(
        F.count(F.when(F.col("inside"), 1)).alias("inside_pings"),
        F.min(F.when(F.col("inside"), F.col("ts"))).alias("first_inside"),
        F.max(F.when(F.col("inside"), F.col("ts"))).alias("last_inside"),
        F.coalesce(F.sum(dwell), F.lit(0)).cast("bigint").alias("dwell_s"),
    ).where(F.col("inside_pings") > 0)


AREA_DWELL_TIME_SQL = _AREA_SEQ_SQL + """
SELECT area_id, mmsi, count(*) FILTER (WHERE inside) AS inside_pings,
       min(ts) FILTER (WHERE inside) AS first_inside, max(ts) FILTER (WHERE inside) AS last_inside,
       CAST(COALESCE(sum(epoch(ts) - epoch(prev_ts)) FILTER (WHERE inside AND prev_inside
            AND epoch(ts) - epoch(prev_ts) <= 600), 0) AS BIGINT) AS dwell_s
FROM seq2 GROUP BY area_id, mmsi HAVING count(*) FILTER (WHERE inside) > 0"""


def cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel seen by both feeds at the same second: matches, seconds in one feed only,
    and the largest distance between the feeds' positions."""
    c = clean(spark, data_dir, keep_layout=True)
    a = motion.dedup_pings(c.where(F.col("layout") == "a")).select("mmsi", "ts", F.col("lat").alias("la"),
                                                                     F.col("lon").alias("oa"))
    b = motion.dedup_pings(c.where(F.col("layout") == "b")).select("mmsi", "ts", F.col("lat").alias("lb"),
                                                                     F.col("lon").alias("ob"))
    j = a.join(b, ["mmsi", "ts"], "full_outer")
    agg = j.groupBy("mmsi").agg(
        F.count(F.when(F.col("la").isNotNull() & F.col("lb").isNotNull(), 1)).alias("matches"),
        F.count(F.when(F.col("lb").isNull(), 1)).alias("only_a"),
        F.count(F.when(F.col("la").isNull(), 1)).alias("only_b"),
        F.max(haversine_nm("la", "oa", "lb", "ob")).alias("max_offset_nm"))
    return agg.where(F.col("matches") > 0)


CROSS_FEED_OVERLAP_SQL = CLEAN_SQL.replace("resolved AS (", "resolved AS (", 1) + """,
da AS (SELECT * FROM clean WHERE layout = 'a'
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY lat NULLS LAST, lon NULLS LAST, sog NULLS LAST,
     ship_name NULLS LAST, source_file NULLS LAST, cog NULLS LAST, ship_type NULLS LAST, nav_status NULLS LAST) = 1),
db AS (SELECT * FROM clean WHERE layout = 'b'
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY lat NULLS LAST, lon NULLS LAST, sog NULLS LAST,
     ship_name NULLS LAST, source_file NULLS LAST, cog NULLS LAST, ship_type NULLS LAST, nav_status NULLS LAST) = 1),
j AS (SELECT COALESCE(da.mmsi, db.mmsi) AS mmsi, da.lat AS la, da.lon AS oa, db.lat AS lb, db.lon AS ob
      FROM da FULL OUTER JOIN db ON da.mmsi = db.mmsi AND da.ts = db.ts)
SELECT mmsi, count(*) FILTER (WHERE la IS NOT NULL AND lb IS NOT NULL) AS matches,
       count(*) FILTER (WHERE lb IS NULL) AS only_a, count(*) FILTER (WHERE la IS NULL) AS only_b,
       max(""" + haversine_sql("la", "oa", "lb", "ob") + """) AS max_offset_nm
FROM j GROUP BY mmsi HAVING count(*) FILTER (WHERE la IS NOT NULL AND lb IS NOT NULL) > 0"""
CROSS_FEED_OVERLAP_SQL = "WITH " + CROSS_FEED_OVERLAP_SQL


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: rows, distinct seconds, exact repeats and seconds with conflicting values."""
    c = clean(spark, data_dir)
    value_cols = [x for x in TYPED_COLUMNS if x != "source_file"]
    exact = c.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_sec = exact.groupBy("mmsi", "ts").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct(F.struct("lat", "lon", "sog")).alias("_vals"))
    return per_sec.groupBy("mmsi").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("seconds"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("repeat_rows"),
        F.count(F.when(F.col("_vals") > 1, 1)).alias("conflict_seconds"))


DUPLICATE_REPORTS_SQL = "WITH " + CLEAN_SQL + """,
exact AS (SELECT mmsi, ts, lat, lon, sog, count(*) AS n FROM clean
          GROUP BY mmsi, ts, lat, lon, sog, cog, ship_type, ship_name, nav_status),
per_sec AS (SELECT mmsi, ts, sum(n) AS rows_, count(*) AS distinct_rows,
                   count(DISTINCT (lat, lon, sog)) AS vals FROM exact GROUP BY mmsi, ts)
SELECT mmsi, sum(rows_)::BIGINT AS rows, count(*) AS seconds, (sum(rows_) - sum(distinct_rows))::BIGINT AS repeat_rows,
       count(*) FILTER (WHERE vals > 1) AS conflict_seconds
FROM per_sec GROUP BY mmsi"""


def conflicting_positions(spark: SparkSession, data_dir: str, min_separation_nm: float = 1.0) -> DataFrame:
    """Vessel-seconds reported from places more than ``min_separation_nm`` apart.

    Positions are first reduced to distinct values per vessel and second. A cheap bound,
    the distance across the group's latitude/longitude box, clears almost every group;
    only the remaining groups compare their distinct positions with each other.
    """
    c = clean(spark, data_dir).select("mmsi", "ts", "lat", "lon")
    pos = c.groupBy("mmsi", "ts", "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    box = pos.groupBy("mmsi", "ts").agg(
        F.sum("_n").alias("reports"), F.min("lat").alias("_a"), F.max("lat").alias("_b"),
        F.min("lon").alias("_c"), F.max("lon").alias("_d"))
    # Any two points of the box are at most its diagonal apart (longitude span taken at
    # the latitude nearer the equator, where a degree of longitude is longest). A box wider than
    # half the globe has no such bound.
    near_eq = F.when(F.col("_a") * F.col("_b") <= 0, F.lit(0.0)).otherwise(
        F.least(F.abs("_a"), F.abs("_b")))
    diag = haversine_nm(near_eq, F.col("_c"), near_eq, F.col("_d")) + haversine_nm("_a", "_c", "_b", "_c")
    suspects = box.where((diag > min_separation_nm) | (F.col("_d") - F.col("_c") > 180)).select("mmsi", "ts", "reports")
    sp = pos.join(suspects.select("mmsi", "ts"), ["mmsi", "ts"])
    left = sp.select("mmsi", "ts", F.col("lat").alias("la"), F.col("lon").alias("oa"))
    right = sp.select("mmsi", "ts", F.col("lat").alias("lb"), F.col("lon").alias("ob"))
    far = left.join(right, ["mmsi", "ts"]).groupBy("mmsi", "ts").agg(
        F.max(haversine_nm("la", "oa", "lb", "ob")).alias("max_separation_nm"))
    return suspects.join(far, ["mmsi", "ts"]).where(F.col("max_separation_nm") > min_separation_nm)


CONFLICTING_POSITIONS_SQL = "WITH " + CLEAN_SQL + f""",
pairs AS (
  SELECT a.mmsi, a.ts, max({haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS max_separation_nm
  FROM clean a JOIN clean b ON a.mmsi = b.mmsi AND a.ts = b.ts GROUP BY a.mmsi, a.ts
),
counts AS (SELECT mmsi, ts, count(*) AS reports FROM clean GROUP BY mmsi, ts)
SELECT c.mmsi, c.ts, c.reports, p.max_separation_nm FROM counts c JOIN pairs p USING (mmsi, ts)
WHERE p.max_separation_nm > 1"""


def vessel_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel ids broadcasting two or more names after normalising case, padding and spaces."""
    c = clean(spark, data_dir).select("mmsi", normalised_name("ship_name").alias("_n")).where(F.col("_n").isNotNull())
    names = c.groupBy("mmsi", "_n").agg(F.count(F.lit(1)).alias("_c")).groupBy("mmsi").agg(
        F.array_sort(F.collect_list("_n")).alias("names"))
    return names.withColumn("n_names", F.size("names")).where(F.col("n_names") >= 2)


VESSEL_IDENTITY_CONFLICTS_SQL = "WITH " + CLEAN_SQL + r""",
n AS (SELECT DISTINCT mmsi, upper(regexp_replace(regexp_replace(ship_name, '@+$', ''), '^\s+|\s+$', '', 'g')) AS nm
      FROM clean WHERE ship_name IS NOT NULL)
SELECT mmsi, list(nm ORDER BY nm) AS names, CAST(count(*) AS INTEGER) AS n_names FROM n WHERE nm <> ''
GROUP BY mmsi HAVING count(*) >= 2"""


def vessel_static_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per vessel id from the static fields repeated on its reports.

    Each field takes its most frequent value, ties to the smallest. The fields of a report become rows,
    so one aggregate over the feed counts the values of all of them.
    """
    raw = read_table(spark, data_dir, FEED_A)
    static = ("callsign", "imo", "length", "width")
    kept = quality.clean_typed(raw.select(
        "mmsi", F.col("report_time").alias("timestamp"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), "sog", "cog", "ship_type", "ship_name", "nav_status", "source_file",
        *static), passthrough=static)

    def field(name: str, text: Column | None = None, number: Column | None = None, size: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("field"), (F.lit(None) if number is None else number).cast("bigint").alias("number"),
                        (F.lit(None) if size is None else size).cast("double").alias("size"),
                        (F.lit(None) if text is None else text).cast("string").alias("text"))

    def filled(c: str) -> Column:
        return F.when(trimmed(c) != "", trimmed(c))

    imo = F.when(trimmed("imo").rlike(r"^\d+$"), trimmed("imo").try_cast("bigint"))
    rows = kept.select("mmsi", F.inline(F.array(
        field("name", text=normalised_name("ship_name")), field("ship_type", text=filled("ship_type")),
        field("callsign", text=filled("callsign")), field("imo", number=imo), field("length", size=parse_decimal("length")),
        field("width", size=parse_decimal("width")), field("reports"))))
    value = F.struct("number", "size", "text")
    counts = rows.groupBy("mmsi", "field", "number", "size", "text").agg(F.count(F.lit(1)).alias("times"))
    known = F.when(F.coalesce("text", F.col("number").cast("string"), F.col("size").cast("string")).isNotNull(), F.struct(-F.col("times"), value))

    def most(name: str, part: str) -> Column:
        return F.min_by(F.col(part), F.when(F.col("field") == name, known)).alias(name)

    return counts.groupBy("mmsi").agg(
        most("name", "text"), most("ship_type", "text"), most("callsign", "text"), most("imo", "number"), most("length", "size"),
        most("width", "size"), F.max(F.when(F.col("field") == "reports", F.col("times"))).alias("reports"))


_STATIC = {"name": r"nullif(upper(trim(regexp_replace(ship_name, '@+$', ''))), '')", "ship_type": "nullif(trim(ship_type), '')",
           "callsign": "nullif(trim(callsign), '')", "imo": r"CASE WHEN regexp_matches(trim(imo), '^\d+$') THEN trim(imo)::BIGINT END",
           "length": "try_cast(length AS DOUBLE)", "width": "try_cast(width AS DOUBLE)"}
VESSEL_STATIC_PROFILE_SQL = f"""WITH typed AS (
  SELECT {parse_id_sql('mmsi')} AS mmsi, {parse_ts_sql('report_time')} AS ts, {parse_decimal_sql('latitude')} AS lat,
         {parse_decimal_sql('longitude')} AS lon, {parse_decimal_sql('sog')} AS sog,
         {', '.join(f'{value} AS f_{name}' for name, value in _STATIC.items())}
  FROM ais_positions
),
clean AS (SELECT * FROM typed WHERE {CLEAN_CONDITION})
SELECT v.mmsi, {', '.join(f"""(
    SELECT f_{name} FROM clean c WHERE c.mmsi = v.mmsi AND f_{name} IS NOT NULL GROUP BY f_{name} ORDER BY count(*) DESC, f_{name} LIMIT 1
  ) AS {name}""" for name in _STATIC)}, v.reports
FROM (SELECT mmsi, count(*) AS reports FROM clean GROUP BY mmsi) v"""


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arriving feed file: rows, kept, rejected, exact repeats, late rows and time range.

    Repeats are counted by 128-bit digests, so whole rows are never shuffled.
    """
    f = feeds(spark, data_dir)
    parts = []
    for layout, df in f.items():
        # Hashes pass over nulls, so each value is hashed with whether it is one.
        values = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
        digest = [F.xxhash64(F.lit(i), *values).alias(f"_h{i}") for i in (0, 1)]
        repeats = df.select("source_file", *digest).groupBy("source_file", "_h0", "_h1").agg(F.count(F.lit(1)).alias("_n")).groupBy("source_file").agg(
            F.sum(F.col("_n") - 1).alias("repeat_rows"))
        typed = quality.typed_reports(stack_feeds({layout: df}))
        ok = quality.clean_condition()
        file_date = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})\.csv$", 1).try_cast("date")
        per = typed.withColumn("_ok", F.coalesce(ok, F.lit(False))).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_ok"), 1)).alias("kept"),
            F.count(F.when(~F.col("_ok"), 1)).alias("rejected"),
            F.first(file_date).alias("file_date"),
            F.count(F.when(F.col("_ok") & (utc_date("ts") < file_date), 1)).alias("late_rows"),
            F.min(F.when(F.col("_ok"), F.col("ts"))).alias("min_ts"),
            F.max(F.when(F.col("_ok"), F.col("ts"))).alias("max_ts"))
        parts.append(per.join(repeats, "source_file").withColumn("layout", F.lit(layout)))
    out = parts[0].unionByName(parts[1])
    return out.select("source_file", "layout", "rows", "kept", "rejected", "repeat_rows", "file_date",
                      "late_rows", "min_ts", "max_ts")


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports that arrived in a daily file later than their report day."""
    c = clean(spark, data_dir)
    file_date = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})\.csv$", 1).try_cast("date")
    x = c.select("source_file", "mmsi", "ts", file_date.alias("file_date"), utc_date("ts").alias("_d"))
    return x.where(F.col("_d") < F.col("file_date")).select(
        "source_file", "mmsi", "ts", "file_date", F.datediff("file_date", "_d").alias("lateness_days"))


LATE_REPORTS_SQL = "WITH " + CLEAN_SQL + r"""
SELECT source_file, mmsi, ts, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS file_date,
       CAST(date_diff('day', CAST(ts AS DATE), CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE))
            AS INTEGER) AS lateness_days
FROM clean
WHERE CAST(ts AS DATE) < CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE)"""
