"""Decode queries over a folder of archive tables.

Each function takes a session and the folder holding ``bulletins.parquet``
and returns one table.  They all start from the same plan: the latest fetch
of every uri (one shuffle on ``uri``, partially aggregated before it), then a
row-local decode.  Nothing after the dedup shuffles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import items as it
from ..operators import tables as tb
from ..operators.decode import decode_messages, usable
from ..session import tables_path
from ..sources.bulletins import read_bulletins, scan_messages


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetch of every bulletin, decoded into one wide row per uri."""
    return decode_messages(scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins"))))


def scan_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean messages: one row per uri, latest fetch, LF line ends, read failures kept."""
    return scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins")))


def message_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.message_times(decoded_messages(spark, tables_dir))


def message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.message_lines(decoded_messages(spark, tables_dir))


def bulletin_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.bulletin_headers(decoded_messages(spark, tables_dir))


def launch_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.launch_positions(decoded_messages(spark, tables_dir))


def sounding_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.sounding_systems(decoded_messages(spark, tables_dir))


def mandatory_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.mandatory_levels(decoded_messages(spark, tables_dir))


def tropopause_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.tropopause_levels(decoded_messages(spark, tables_dir))


def max_wind_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.max_wind_levels(decoded_messages(spark, tables_dir))


def significant_temp_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.significant_temp_levels(decoded_messages(spark, tables_dir))


def significant_wind_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.significant_wind_levels(decoded_messages(spark, tables_dir))


def mission_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.mission_info(decoded_messages(spark, tables_dir))


def remark_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.remark_segments(decoded_messages(spark, tables_dir))


def release_splash_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.release_splash_points(decoded_messages(spark, tables_dir))


def boundary_layer_winds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.boundary_layer_winds(decoded_messages(spark, tables_dir))


def aircraft_eye_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.aircraft_eye_fixes(decoded_messages(spark, tables_dir))


def dlm_winds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.dlm_winds(decoded_messages(spark, tables_dir))


def wind_level_remarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.wind_level_remarks(decoded_messages(spark, tables_dir))


def eyewall_remarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.eyewall_remarks(decoded_messages(spark, tables_dir))


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline columns of the nested reports (the nested table is :func:`reports_table`)."""
    return tb.report_summary(tb.decode_reports(decoded_messages(spark, tables_dir)))


def reports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.decode_reports(decoded_messages(spark, tables_dir))


def decode_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.decode_issues(decoded_messages(spark, tables_dir))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.observations(decoded_messages(spark, tables_dir))


def item_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat item table: one column per item property, plus id and GeoJSON geometry text."""
    return it.item_table(it.build_items(decoded_messages(spark, tables_dir)))


def item_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.item_properties(decoded_messages(spark, tables_dir))


def stac_items(spark: SparkSession, tables_dir: str, collection: str = it.DEFAULT_COLLECTION) -> DataFrame:
    return it.stac_items(decoded_messages(spark, tables_dir), collection)


def missing_sections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sections each usable message lacks (Part A position, Part B, system, mission, remarks)."""
    d = decoded_messages(spark, tables_dir)
    return usable(d).select(
        "uri",
        (F.col("pos_a.latitude").isNotNull() & F.col("pos_a.longitude").isNotNull()).alias("has_position_a"),
        F.col("has_part_b"),
        F.col("system").isNotNull().alias("has_system"),
        F.col("has_mission"),
        F.col("has_remarks"),
    )


# Reference SQL (DuckDB dialect, tables as views of the same names) stating
# what the two scan queries return; the tests compare the Spark jobs with it.

SCAN_MESSAGES_SQL = """
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY uri) AS fetch_count,
         row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, message DESC NULLS LAST) AS rn
  FROM bulletins)
SELECT uri,
       CASE WHEN read_error IS NULL AND coalesce(message, '') <> ''
            THEN replace(replace(message, chr(13) || chr(10), chr(10)), chr(13), chr(10)) END AS message,
       CASE WHEN read_error IS NULL AND coalesce(message, '') = '' THEN 'empty' ELSE read_error END AS read_error,
       fetched_at, fetch_count
FROM ranked WHERE rn = 1
"""

MESSAGE_TIMES_SQL = """
WITH latest AS (SELECT DISTINCT uri FROM bulletins),
named AS (
  SELECT uri, regexp_replace(regexp_replace(uri, '[?#].*$', ''), '^.*/', '') AS filename FROM latest),
pieces AS (SELECT uri, filename, string_split(filename, '.') AS p FROM named)
SELECT uri, filename,
       CASE WHEN len(p) >= 2 AND regexp_full_match(p[len(p) - 1], '[0-9]{12}')
            THEN try_strptime(p[len(p) - 1], '%Y%m%d%H%M') END AS message_date,
       len(p) < 2 AS fatal
FROM pieces
"""
