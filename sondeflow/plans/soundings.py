"""Comparisons of soundings over a folder of archive tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import normalize_newlines
from ..operators import soundings as so
from ..operators.buddies import check_temperatures
from ..operators.decode import decode_messages, usable
from ..operators.tables import level_rows
from ..session import materialize, tables_path
from ..sources.bulletins import BULLETIN_COLUMNS, read_bulletins
from .decoding import decoded_messages

#: Soundings with a time and a place on earth.
ON_MAP = "message_date IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"


def gridded_profiles(spark: SparkSession, tables_dir: str, grid: tuple[float, ...] = so.GRID) -> DataFrame:
    """Temperature and humidity of every drop on one pressure grid, from mandatory and significant levels."""
    def levels(name: str) -> Column:
        fields = ("pressure_mb", "temperature_c", "dew_point_depression_c")
        return F.transform(name, lambda x: F.struct(*[x[f].alias(f) for f in fields]))

    decoded = usable(decoded_messages(spark, tables_dir))
    return so.grid_profiles(decoded.select("uri", "message_date", F.concat(levels("mandatory"), levels("sig_temp")).alias("levels")), grid)


def storm_radial_winds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind speed of every storm by distance from its eye and by pressure."""
    eye = F.col("remarks.aev_parsed")
    winds = F.transform("mandatory", lambda x: F.struct(x["pressure_mb"].alias("pressure_mb"), x["wind_speed_kt"].alias("wind_speed_kt")))
    stormy = usable(decoded_messages(spark, tables_dir)).select(
        "uri", F.col("mission.storm_name").alias("storm_name"), "message_date", "pos_a.latitude", "pos_a.longitude",
        eye["latitude"].alias("eye_latitude"), eye["longitude"].alias("eye_longitude"), winds.alias("levels"))
    # Stored, as drops and eye fixes both come from it.
    stormy = materialize(stormy, "storm-messages").filter("storm_name IS NOT NULL AND message_date IS NOT NULL")
    drops = stormy.filter("latitude IS NOT NULL AND longitude IS NOT NULL").drop("eye_latitude", "eye_longitude")
    fixes = stormy.filter("eye_latitude IS NOT NULL AND eye_longitude IS NOT NULL").select(
        "uri", "storm_name", "message_date", F.col("eye_latitude").alias("latitude"), F.col("eye_longitude").alias("longitude"))
    return so.radial_winds(drops, fixes)


def temperature_buddy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandatory levels whose temperature can be compared with drops nearby, and those that look wrong."""
    levels = F.transform("mandatory", lambda x: F.struct(x["pressure_mb"].alias("pressure_mb"), x["temperature_c"].alias("temperature_c")))
    found = usable(decoded_messages(spark, tables_dir)).select(
        "uri", "message_date", "pos_a.latitude", "pos_a.longitude", levels.alias("levels"))
    # Stored, as a level and its neighbours both come from it.
    return check_temperatures(materialize(found, "positioned-levels").filter(ON_MAP))


def fetch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable fetches of bulletins and their re-sends: ``uri, fetched_at, message``, one row per uri and time.

    Of two rows of one fetch the re-send counts, and of several of these the greater text.  Line ends become LF.
    """
    resends = spark.read.parquet(tables_path(tables_dir, "resends")).select(*BULLETIN_COLUMNS, F.lit(True).alias("resent"))
    both = read_bulletins(spark, tables_path(tables_dir, "bulletins")).withColumn("resent", F.lit(False)).unionByName(resends)
    fetched = both.groupBy("uri", "fetched_at").agg(F.max(F.struct("resent", "message", "read_error")).alias("w"))
    return fetched.filter("w.read_error IS NULL AND w.message IS NOT NULL").select(
        "uri", "fetched_at", normalize_newlines(F.col("w.message")).alias("message"))


def corrected_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every earlier text of a bulletin that differs from its latest one, with what changed.

    Only texts of corrected bulletins are decoded.  Returns ``uri, fetched_at,
    latest_fetched_at, levels_removed, levels_added, position_changed``.
    """
    history = materialize(fetch_history(spark, tables_dir), "fetch-history")
    latest = history.groupBy("uri").agg(F.max(F.struct("fetched_at", F.sha2("message", 256).alias("digest"))).alias("w"))
    differs = history.select("uri", "fetched_at", F.sha2("message", 256).alias("digest")).join(latest, "uri").filter(
        F.col("digest") != F.col("w.digest")).select("uri", "fetched_at", F.col("w.fetched_at").alias("latest_fetched_at"))
    differs = materialize(differs, "corrected-fetches")
    wanted = differs.select("uri", "fetched_at").unionByName(
        differs.select("uri", F.col("latest_fetched_at").alias("fetched_at")).distinct())
    texts = history.join(wanted, ["uri", "fetched_at"]).withColumn("read_error", F.lit(None).cast("string"))
    good = ~F.col("fatal")
    decoded = materialize(decode_messages(texts, accept_empty=True).select(
        "uri", "fetched_at", F.when(good, level_rows()).alias("levels"), F.when(good, F.struct(
            F.col("pos_a.latitude").alias("latitude"), F.col("pos_a.longitude").alias("longitude"))).alias("position")), "corrected-levels")

    def at(name: str) -> DataFrame:
        return decoded.select("uri", *[F.col(c).alias(f"{name}{c}") for c in ("fetched_at", "levels", "position")])

    moved = [~F.col(f"position.{c}").eqNullSafe(F.col(f"latest_position.{c}")) for c in ("latitude", "longitude")]
    return differs.join(at(""), ["uri", "fetched_at"]).join(at("latest_"), ["uri", "latest_fetched_at"]).select(
        "uri", "fetched_at", "latest_fetched_at", so.missing_levels(F.col("levels"), F.col("latest_levels")).alias("levels_removed"),
        so.missing_levels(F.col("latest_levels"), F.col("levels")).alias("levels_added"), (moved[0] | moved[1]).alias("position_changed"))
