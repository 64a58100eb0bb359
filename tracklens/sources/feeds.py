"""Raw position-report feeds: text scan and header resolution.

Feeds arrive as header text files whose column names differ between providers. A feed
is read as text (no inference pass), then each canonical column takes the first of its
aliases present in that feed's header. Layouts are resolved separately and stacked by
name, so one provider's header is never applied to another provider's files. The files of
one folder may differ too: each is read by its own header.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical report columns and their header aliases, first match wins, names matched exactly.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "mmsi": ("MMSI", "mmsi"),
    "timestamp": ("report_time", "# Timestamp", "Timestamp", "timestamp", "BaseDateTime"),
    "lat": ("Latitude", "latitude", "LAT", "lat"),
    "lon": ("Longitude", "longitude", "LON", "lon"),
    "sog": ("SOG", "sog", "Speed"),
    "cog": ("COG", "cog", "Course"),
    "ship_type": ("Ship type", "ship_type", "Type of Ship"),
    "ship_name": ("Name", "name", "ship_name", "ShipName", "VesselName"),
    "nav_status": ("Navigational status", "Status", "nav_status"),
}
REQUIRED_COLUMNS = ("mmsi", "timestamp", "lat", "lon")
CANONICAL_COLUMNS = tuple(COLUMN_ALIASES)


class MissingColumnError(ValueError):
    """A feed lacks every alias of a required canonical column."""


def _read_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header text files with all columns as text, every file read by the header of the first."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", True)
        .option("quote", "\"")
        .option("escape", "\"")
        .csv(path)
    )


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The files under ``path`` (recursively), grouped by their first line that isn't blank.

    The lines are read once as plain text, which costs much less than parsing them, and only one line
    of each file reaches the driver. Empty files are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"))
    first = (lines.where((F.col("start") == 0) & (F.trim("value") != "")).groupBy("file")
             .agg(F.min_by("value", "place").alias("header")))
    groups: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():
        # The metadata gives encoded names, and readers take some characters of a name for a pattern.
        name = re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(row["file"]))
        groups.setdefault(row["header"], []).append(name)
    return groups


def csv_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every header text file under ``path`` (recursively) with all columns as text.

    Files may differ in the names, order and number of their columns: each is read by its own header,
    and a column that a file lacks is NULL there. Short lines are padded with NULLs, extra fields are
    dropped and no line fails the read. White space and case are kept as they are.
    """
    groups = files_by_header(spark, path)
    if len(groups) < 2:
        return _read_csv(spark, path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_read_csv(spark, files) for files in groups.values()])


def resolve_files(spark: SparkSession, path: str | list[str], keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The canonical text columns of all files under ``path``, each mapped by its own header, plus ``keep``.

    Unlike :func:`csv_scan`, different names of one column end in one column. A file that lacks the id,
    time, latitude or longitude raises :class:`MissingColumnError` naming the file and the column.
    """
    resolved = []
    for files in files_by_header(spark, path).values():
        feed = _read_csv(spark, files)
        resolved.append(resolve_columns(feed, files[0], keep).drop("layout"))
    if not resolved:
        raise ValueError(f"no file with a header under {path}")
    return reduce(DataFrame.unionByName, resolved)


def column_mapping(columns: list[str]) -> dict[str, str | None]:
    """Canonical column → source header name (or None) for one feed layout."""
    present = set(columns)
    return {canon: next((a for a in aliases if a in present), None) for canon, aliases in COLUMN_ALIASES.items()}


def resolve_columns(feed: DataFrame, layout: str, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Project one feed onto the canonical text columns, plus ``keep`` columns and ``layout``.

    A canonical column with no alias in the header is NULL text. A feed lacking the id,
    time, latitude or longitude raises :class:`MissingColumnError` naming the column.
    """
    mapping = column_mapping(feed.columns)
    missing = [c for c in REQUIRED_COLUMNS if mapping[c] is None]
    if missing:
        raise MissingColumnError(f"feed layout {layout!r} has no column for: {', '.join(missing)}")
    cols = [
        (F.col(f"`{src}`").cast("string") if src is not None else F.lit(None).cast("string")).alias(canon)
        for canon, src in mapping.items()
    ]
    extra = [F.col(f"`{k}`") if k in feed.columns else F.lit(None).cast("string").alias(k) for k in keep]
    return feed.select(*cols, *extra, F.lit(layout).alias("layout"))


def stack_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Resolve each layout separately, then stack them by column name."""
    resolved = [resolve_columns(df, layout) for layout, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), resolved)
