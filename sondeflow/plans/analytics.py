"""Analytical queries over decoded bulletins: missions, storms, sondes, grids, quality.

All start from the latest fetch of each uri, decoded row-locally, and then
group or window on their own keys.  Aggregations are partial before their
shuffle; the two group-ordered queries use the skew-safe helpers of
:mod:`sondeflow.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.core import tokens
from ..functions.lines import file_time, split_lines
from ..operators import tables as tb
from ..operators.decode import issue_rows, keep_rows, usable
from ..operators.items import build_items
from ..operators.sequence import number_within_groups, top_k_within_groups
from ..session import tables_path
from ..sources.bulletins import read_bulletins
from .decoding import decoded_messages
from .pipelines import run_dir

EARTH_RADIUS_KM = 6371.0088
LATE_FETCH_HOURS = 24
TOP_WIND_DROPS = 10
TOP_STORMS = 20


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable decoded messages with the columns the analytics read."""
    d = usable(decoded_messages(spark, tables_dir))
    return d.select(
        "uri", "message_date",
        F.col("hdr.icao_originator").alias("originator"),
        F.col("mission.aircraft_identifier").alias("aircraft_identifier"),
        F.col("mission.flight_mission_id").alias("flight_mission_id"),
        F.col("mission.storm_name").alias("storm_name"),
        F.col("pos_a.latitude").alias("latitude"),
        F.col("pos_a.longitude").alias("longitude"),
        "max_wind", "mandatory", "remarks",
    )


def originator_of(message: Column) -> Column:
    """Token 1 of line 1 of a message (trimmed, blank lines dropped), NULL when absent."""
    return F.get(tokens(F.coalesce(F.get(split_lines(message), 1), F.lit(""))), 1)


def mission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reports(spark, tables_dir)
    return (
        keep_rows(r, F.col("aircraft_identifier").isNotNull() & F.col("flight_mission_id").isNotNull())
        .groupBy("aircraft_identifier", "flight_mission_id")
        .agg(
            F.count(F.lit(1)).alias("n_drops"),
            F.min("message_date").alias("first_time"),
            F.max("message_date").alias("last_time"),
            F.array_sort(F.collect_set("storm_name")).alias("storm_names"),
            F.avg("latitude").alias("mean_latitude"),
            F.avg("longitude").alias("mean_longitude"),
        )
    )


def storm_drop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reports(spark, tables_dir)
    observed = F.col("max_wind").isNotNull() & ~F.col("max_wind.not_observed")
    mission = F.when(F.col("aircraft_identifier").isNotNull() & F.col("flight_mission_id").isNotNull(),
                     F.struct("aircraft_identifier", "flight_mission_id"))
    r = r.withColumn("year", F.year("message_date"))
    return (
        keep_rows(r, F.col("storm_name").isNotNull() & F.col("year").isNotNull())
        .groupBy("storm_name", "year")
        .agg(
            F.count(F.lit(1)).alias("n_drops"),
            F.count_distinct(mission).alias("n_missions"),
            F.min("message_date").alias("first_time"),
            F.max("message_date").alias("last_time"),
            F.max(F.when(observed, F.col("max_wind.wind_speed_kt"))).alias("max_wind_kt"),
        )
    )


def storm_track_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reports(spark, tables_dir)
    return (
        keep_rows(r, F.col("storm_name").isNotNull() & F.col("message_date").isNotNull()
                  & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("storm_name", F.date_trunc("hour", "message_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_drops"), F.avg("latitude").alias("latitude"),
             F.avg("longitude").alias("longitude"))
    )


def mission_drop_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = keep_rows(
        _reports(spark, tables_dir),
        F.col("message_date").isNotNull() & F.col("aircraft_identifier").isNotNull()
        & F.col("flight_mission_id").isNotNull(),
    ).select("uri", "aircraft_identifier", "flight_mission_id", "message_date")
    seq = number_within_groups(r, ["aircraft_identifier", "flight_mission_id"],
                               ["message_date", "uri"], "message_date")
    gap = F.floor((F.unix_seconds("message_date") - F.unix_seconds("prev_value")) / 60).cast("bigint")
    return seq.select("uri", "aircraft_identifier", "flight_mission_id", "message_date",
                      F.col("row_no").cast("int").alias("drop_no"), gap.alias("gap_minutes"))


def _placed(day: Column, hour: Column, minute: Column, ref: Column) -> Column:
    """A remark day/hour/minute placed in the month of ``ref``, or the month before."""
    month_start = F.trunc(ref, "month")
    start = F.when(day > F.dayofmonth(ref) + 15, F.add_months(month_start, -1)).otherwise(month_start)
    return F.try_make_timestamp(F.year(start), F.month(start), day, hour, minute, F.lit(0))


def sonde_fall_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reports(spark, tables_dir)
    rel, spg = F.col("remarks.rel_parsed"), F.col("remarks.spg_parsed")
    release = _placed(rel["time_day"], rel["time_hour_utc"], rel["time_minute_utc"], F.col("message_date"))
    splash = _placed(spg["time_day"], spg["time_hour_utc"], spg["time_minute_utc"], F.col("message_date"))
    out = r.select("uri", release.alias("release_time"), splash.alias("splash_time"))
    return keep_rows(out, F.col("release_time").isNotNull() & F.col("splash_time").isNotNull()).select(
        "uri", "release_time", "splash_time",
        ((F.unix_seconds("splash_time") - F.unix_seconds("release_time")) / 60).cast("bigint").alias("fall_minutes"),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sonde_drift_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reports(spark, tables_dir)
    rel, spg = F.col("remarks.rel_parsed"), F.col("remarks.spg_parsed")
    out = r.select(
        "uri",
        rel["latitude"].alias("release_latitude"), rel["longitude"].alias("release_longitude"),
        spg["latitude"].alias("splash_latitude"), spg["longitude"].alias("splash_longitude"),
    )
    all_present = F.lit(True)
    for c in out.columns[1:]:
        all_present = all_present & F.col(c).isNotNull()
    out = keep_rows(out, all_present)
    return out.withColumn("drift_km", haversine_km(
        F.col("release_latitude"), F.col("release_longitude"),
        F.col("splash_latitude"), F.col("splash_longitude")))


def top_max_wind_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reports(spark, tables_dir)
    drops = keep_rows(
        r,
        F.col("storm_name").isNotNull() & F.col("max_wind").isNotNull()
        & ~F.col("max_wind.not_observed") & F.col("max_wind.wind_speed_kt").isNotNull(),
    ).select("storm_name", "uri", F.col("max_wind.wind_speed_kt").alias("wind_speed_kt"),
             F.col("max_wind.pressure_mb").alias("pressure_mb"))
    top = top_k_within_groups(drops, ["storm_name"], [F.desc("wind_speed_kt"), F.asc("uri")],
                              TOP_WIND_DROPS, salt_on="uri")
    return top.select("storm_name", F.col("rank").cast("int"), "uri", "wind_speed_kt", "pressure_mb")


def mandatory_level_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = (
        keep_rows(_reports(spark, tables_dir), F.col("message_date").isNotNull())
        .select(F.date_format("message_date", "yyyy-MM").alias("month"), F.inline_outer("mandatory"))
        .filter(F.col("pressure_mb").isNotNull())
    )
    return levels.groupBy("pressure_mb", "month").agg(
        F.count(F.lit(1)).alias("n_levels"),
        F.avg("temperature_c").alias("mean_temperature_c"),
        F.avg("dew_point_depression_c").alias("mean_depression_c"),
        F.avg("wind_speed_kt").alias("mean_wind_speed_kt"),
    )


def launch_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = keep_rows(_reports(spark, tables_dir), F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return r.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"), F.floor("longitude").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("n_drops"), F.count_distinct("storm_name").alias("n_storms"))


def originator_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded_messages(spark, tables_dir)
    with_pos = ~F.col("fatal") & F.col("pos_a.latitude").isNotNull() & F.col("pos_a.longitude").isNotNull()
    return d.select(
        originator_of(F.col("message")).alias("originator"),
        F.to_date("message_date").alias("day"),
        F.col("fatal"), with_pos.alias("with_pos"),
    ).groupBy("originator", "day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("fatal").alias("n_fatal"),
        F.count_if("with_pos").alias("n_with_position"),
    )


def late_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First readable fetch of each uri against its file time, per originator and drop day."""
    b = read_bulletins(spark, tables_path(tables_dir, "bulletins")).filter(F.col("message").isNotNull())
    first = b.groupBy("uri").agg(
        F.min_by(F.struct("fetched_at", "message"), F.struct("fetched_at", "message")).alias("f"))
    t = first.select(
        "uri", F.col("f.fetched_at").alias("fetched_at"),
        originator_of(F.col("f.message")).alias("originator"),
        file_time(F.col("uri"))["message_date"].alias("message_date"),
    ).filter(F.col("message_date").isNotNull())
    delay_s = F.unix_seconds("fetched_at") - F.unix_seconds("message_date")
    return t.groupBy("originator", F.to_date("message_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(delay_s > LATE_FETCH_HOURS * 3600).alias("n_late"),
        F.max(F.floor(delay_s / 60)).cast("bigint").alias("max_delay_minutes"),
    )


def decode_quality_by_originator(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded_messages(spark, tables_dir)
    issues = d.select(
        "uri", originator_of(F.col("message")).alias("originator"),
        F.inline(F.array_distinct(issue_rows())),
    )
    return issues.groupBy("originator", "stage", "severity").agg(
        F.count(F.lit(1)).alias("n_issues"), F.count_distinct("uri").alias("n_messages"))


def quarantine_messages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest fetches that give no report, with the first reason that applies.

    ``messages`` in the run folder holds them with their texts under ``quarantined=true`` and
    all good messages under ``quarantined=false``.
    """
    d = decoded_messages(spark, tables_dir)
    reason = (
        F.when(F.col("read_error") == "empty", F.lit("empty"))
        .when(F.col("read_error").isNotNull(), F.lit("read"))
        .when(F.col("fatal_stage") == "time", F.lit("no_file_time"))
        .when(F.col("fatal_pos_line").isNotNull(), F.lit("short_position"))
        .otherwise(F.lit("bad_coordinate"))
    )
    folder = f"{run_dir(spark, output_dir, 'quarantine')}/messages"
    d.select(
        "uri", "fetched_at", "message", F.when(F.col("fatal"), reason).alias("reason"),
        F.when(F.col("fatal") & (reason == "read"), F.col("read_error")).alias("detail"), F.col("fatal").alias("quarantined"),
    ).write.partitionBy("quarantined").parquet(folder)
    stored = spark.read.schema("uri string, fetched_at timestamp, reason string, detail string, quarantined boolean").parquet(folder)
    return stored.filter("quarantined").drop("quarantined")


def approx_distinct_items_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact uri count and an HLL estimate of distinct item ids per UTC day.

    The sketch (``lgConfigK`` 12, about 1.6% standard error) is mergeable, so
    it is combined before the shuffle; below a few hundred ids it holds the
    hashed ids themselves, so small days are exact.
    """
    items = build_items(decoded_messages(spark, tables_dir))
    return items.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_uris"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", 12)).alias("approx_ids"),
    )


def approx_wind_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = tb.mandatory_levels(decoded_messages(spark, tables_dir)).filter(
        F.col("pressure_mb").isNotNull() & F.col("wind_speed_kt").isNotNull())
    q = F.percentile_approx("wind_speed_kt", [0.5, 0.9], 10000)
    return levels.groupBy("pressure_mb").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "pressure_mb", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_top_storms(spark: SparkSession, tables_dir: str, k: int = TOP_STORMS) -> DataFrame:
    """The k storm names with most drops.

    Counts are combined per partition before the shuffle (one row per storm
    name and partition), and the top k is taken per partition before the
    final merge, so memory is bounded by the number of distinct names, not
    drops.  The counts are exact, which meets any error bound.
    """
    r = keep_rows(_reports(spark, tables_dir), F.col("storm_name").isNotNull())
    counts = r.groupBy("storm_name").agg(F.count(F.lit(1)).alias("approx_drops"))
    return counts.orderBy(F.desc("approx_drops"), F.asc("storm_name")).limit(k)


# Reference SQL (DuckDB dialect, tables as views of the same names) for the
# late-fetch report; the tests compare the Spark job with it.

LATE_FETCH_REPORT_SQL = r"""
WITH first AS (
  SELECT uri, arg_min(message, (fetched_at, message)) AS message, min(fetched_at) AS fetched_at
  FROM bulletins WHERE message IS NOT NULL GROUP BY uri),
named AS (
  SELECT *, string_split(regexp_replace(regexp_replace(uri, '[?#].*$', ''), '^.*/', ''), '.') AS p
  FROM first),
timed AS (
  SELECT *, CASE WHEN len(p) >= 2 AND regexp_full_match(p[len(p) - 1], '[0-9]{12}')
                 THEN try_strptime(p[len(p) - 1], '%Y%m%d%H%M') END AS message_date
  FROM named),
lined AS (
  SELECT *, list_filter(
           list_transform(string_split(replace(replace(message, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10)),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda x: x <> '') AS ls
  FROM timed WHERE message_date IS NOT NULL)
SELECT (regexp_split_to_array(ls[2], '\s+'))[2] AS originator, CAST(message_date AS DATE) AS day,
       count(*) AS n_messages,
       count(*) FILTER (WHERE epoch(fetched_at) - epoch(message_date) > 86400) AS n_late,
       CAST(max(floor((epoch(fetched_at) - epoch(message_date)) / 60)) AS BIGINT) AS max_delay_minutes
FROM lined GROUP BY 1, 2
"""
