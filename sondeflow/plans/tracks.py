"""Grouping queries: eye-fix tracks, launch-position clusters and the paths of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import proximity_components
from ..operators.decode import keep_rows, usable
from ..operators.flights import flight_paths as paths_of
from ..operators.flights import path_document
from ..session import materialize
from ..sinks.files import write_table
from .decoding import decoded_messages
from .pipelines import run_dir
from .soundings import ON_MAP

TRACK_HOURS = 6
TRACK_DEGREES = 1.0
CLUSTER_DEGREES = 0.5


def eye_fix_track_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eye fixes linked within 6 hours of file time and 1 degree in latitude and longitude.

    One row per fix uri; ``track_id`` is the smallest uri of its connected
    component and ``track_size`` the number of fixes in it.
    """
    d = usable(decoded_messages(spark, tables_dir))
    fixes = keep_rows(
        d.select(
            "uri",
            F.unix_seconds("message_date").cast("double").alias("t"),
            F.col("remarks.aev_parsed.latitude").alias("lat"),
            F.col("remarks.aev_parsed.longitude").alias("lon"),
        ),
        F.col("t").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull(),
    )
    comps = proximity_components(fixes, "uri", ["t", "lat", "lon"],
                                 [TRACK_HOURS * 3600.0, TRACK_DEGREES, TRACK_DEGREES])
    return comps.select("uri", F.col("component").alias("track_id"),
                        F.col("component_size").alias("track_size"))


def launch_position_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch positions grouped for mapping: drops within half a degree in latitude and longitude
    of another drop share a cluster, transitively.

    One row per drop with a Part A position: ``cluster_id`` (smallest uri of
    the cluster), ``cluster_size``, and the cluster's mean position.
    """
    d = usable(decoded_messages(spark, tables_dir))
    drops = keep_rows(
        d.select("uri", F.col("pos_a.latitude").alias("lat"), F.col("pos_a.longitude").alias("lon")),
        F.col("lat").isNotNull() & F.col("lon").isNotNull(),
    )
    joined = proximity_components(drops, "uri", ["lat", "lon"], [CLUSTER_DEGREES, CLUSTER_DEGREES])
    centres = joined.groupBy("component").agg(F.avg("lat").alias("cluster_latitude"),
                                               F.avg("lon").alias("cluster_longitude"))
    return joined.join(centres, "component").select(
        "uri", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"),
        "cluster_latitude", "cluster_longitude")


def flight_paths(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Path of every reconnaissance flight: times, drops, points and length.

    The paths are saved in ``paths`` of the run folder, a GeoJSON feature per line and a
    folder per year, and in ``flights`` as a table with the points as an array.
    """
    run = run_dir(spark, output_dir, "flights")
    drops = usable(decoded_messages(spark, tables_dir)).select(
        "uri", "message_date", "mission.aircraft_identifier", "mission.flight_mission_id", "pos_a.latitude", "pos_a.longitude")
    # Stored first, as a filter would be pushed below the decode and repeat it.
    drops = materialize(drops, "mission-drops").filter(
        f"aircraft_identifier IS NOT NULL AND flight_mission_id IS NOT NULL AND {ON_MAP}")
    write_table(paths_of(drops), f"{run}/flights")
    flights = spark.read.parquet(f"{run}/flights")
    features = flights.select(F.year("start_time").alias("year"), path_document().alias("feature"))
    features.write.partitionBy("year").text(f"{run}/paths")
    return flights.drop("points")
