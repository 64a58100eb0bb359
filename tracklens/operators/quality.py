"""Typing and validity rules for position reports.

Each function takes and returns a DataFrame and composes with ``DataFrame.transform``.
All predicates are plain column expressions, so Catalyst merges consecutive filters into
one and pushes what it can into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.functions.text import DEFAULT_BLOCKLIST, blocked_name, parse_decimal, parse_id, parse_report_time, trimmed

# Valid nine-digit vessel id range.
MIN_ID = 100_000_000
MAX_ID = 999_999_999
# Highest plausible speed over ground, knots.
MAX_SPEED_KN = 50.0
# Lowest speed counted as transit, knots.
MIN_TRANSIT_KN = 5.0

TYPED_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "ship_type", "ship_name", "nav_status", "source_file")


def cast_columns(resolved: DataFrame) -> DataFrame:
    """Convert id, position and speed text to numbers; bad text becomes NULL, never an error."""
    return resolved.withColumns({
        "mmsi": parse_id("mmsi"),
        "lat": parse_decimal("lat"),
        "lon": parse_decimal("lon"),
        "sog": parse_decimal("sog"),
    })


def parse_timestamps(resolved: DataFrame, text_col: str = "timestamp", out_col: str = "ts") -> DataFrame:
    """Add ``ts`` parsed from report-time text in any accepted layout, NULL otherwise."""
    return resolved.withColumn(out_col, parse_report_time(text_col))


def typed_reports(resolved: DataFrame) -> DataFrame:
    """Resolved text rows with converted id, position, speed and time; nothing is dropped."""
    out = [c for c in TYPED_COLUMNS] + (["layout"] if "layout" in resolved.columns else [])
    return resolved.transform(cast_columns).transform(parse_timestamps).select(*out)


def incomplete(df: DataFrame) -> Column:
    return (F.col("mmsi").isNull() | F.col("ts").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
            | F.isnan("lat") | F.isnan("lon"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows that have an id, a time and a position that is not NaN."""
    return df.where(~incomplete(df))


def valid_id(col: str = "mmsi") -> Column:
    return F.col(col).between(MIN_ID, MAX_ID)


def valid_ids(df: DataFrame) -> DataFrame:
    """Keep nine-digit vessel ids."""
    return df.where(valid_id())


def valid_position() -> Column:
    return F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)


def valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep latitudes in ±90 and longitudes in ±180, bounds inclusive."""
    return df.where(valid_position())


def speed_ok(max_kn: float = MAX_SPEED_KN) -> Column:
    return F.col("sog").isNull() | F.col("sog").between(0.0, max_kn)


def plausible_speed(df: DataFrame, max_kn: float = MAX_SPEED_KN) -> DataFrame:
    """Drop impossible speeds but keep reports without a speed."""
    return df.where(speed_ok(max_kn))


def exclude_names(df: DataFrame, words: tuple[str, ...] | list[str] = DEFAULT_BLOCKLIST,
                  keep_unnamed: bool = False, name_col: str = "ship_name") -> DataFrame:
    """Drop service craft whose upper-cased name contains a blocked word anywhere.

    Reports without a name are dropped too unless ``keep_unnamed``. A feed without a name
    column is returned unchanged.
    """
    if name_col not in df.columns:
        return df
    hit = blocked_name(name_col, words)
    if keep_unnamed:
        return df.where(F.col(name_col).isNull() | ~hit)
    return df.where(F.col(name_col).isNotNull() & ~hit)


def underway_filter(df: DataFrame, min_kn: float = MIN_TRANSIT_KN, max_kn: float = MAX_SPEED_KN) -> DataFrame:
    """Keep reports at transit speed; a report without a speed is dropped."""
    return df.where(F.col("sog").between(min_kn, max_kn))


def reject_reason(max_kn: float = MAX_SPEED_KN) -> Column:
    """First cleaning rule a typed row fails, or NULL when it passes them all."""
    return (F.when(F.col("mmsi").isNull() | F.col("ts").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
                   | F.isnan("lat") | F.isnan("lon"), F.lit("incomplete"))
            .when(~valid_id(), F.lit("invalid_id"))
            .when(~valid_position(), F.lit("invalid_position"))
            .when(~speed_ok(max_kn), F.lit("implausible_speed")))


def clean_typed(resolved: DataFrame, max_kn: float = MAX_SPEED_KN, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows that pass every cleaning rule, converting each text value once per row.

    Texts are trimmed first, and each row's converted values are built once as a struct that
    ``inline`` unpacks into columns. The rules test those columns: Catalyst can't push them below
    ``inline``, where the conversions would run again for every column mention.
    """
    out = [c for c in TYPED_COLUMNS] + (["layout"] if "layout" in resolved.columns else []) + list(passthrough)
    parsers = {"mmsi": parse_id, "ts": parse_report_time, "lat": parse_decimal, "lon": parse_decimal, "sog": parse_decimal}
    texts = resolved.withColumns({f"_text_{c}": trimmed("timestamp" if c == "ts" else c) for c in parsers})
    row = F.struct(*[(parsers[c](f"_text_{c}", trim=False) if c in parsers else F.col(c)).alias(c) for c in out])
    return clean_rows(texts.select(F.inline(F.array(row))), max_kn)


def clean_condition(max_kn: float = MAX_SPEED_KN) -> Column:
    """All cleaning rules as one predicate that names each converted column once.

    Catalyst inlines the conversions into a pushed-down filter, so every mention of a
    column repeats its parsing; ranges already reject NULL and NaN (NaN sorts above
    every number), which lets each column appear exactly once.
    """
    return (F.col("mmsi").between(MIN_ID, MAX_ID)
            & F.col("ts").isNotNull()
            & F.col("lat").between(-90.0, 90.0)
            & F.col("lon").between(-180.0, 180.0)
            & F.coalesce(F.col("sog").between(0.0, max_kn), F.lit(True)))


def clean_rows(typed: DataFrame, max_kn: float = MAX_SPEED_KN) -> DataFrame:
    """Apply every cleaning rule in one filter: complete, valid id, valid position, plausible speed."""
    return typed.where(clean_condition(max_kn))
