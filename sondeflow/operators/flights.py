"""Flights of reconnaissance aircraft, put together from the drops they made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .soundings import distance_km

#: A mission whose drops pause for longer than this is another flight.
PAUSE_MINUTES = 360


def flight_paths(drops: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per flight with its path.

    ``drops`` has ``uri`` (distinct), ``aircraft_identifier, flight_mission_id, message_date,
    latitude, longitude``, none of them null.  Missions return in later seasons, so the drops
    of an aircraft and mission are split wherever two successive ones are more than
    ``pause_minutes`` apart.  Of drops in one minute only the greatest uri is a point.

    Returns the two ids, ``start_time, end_time, n_drops, n_points, length_km`` and ``points``,
    an array of ``time, longitude, latitude`` in order of time.  Drops are combined by minute
    first, so what meets in one task grows with a flight's minutes, not with its drops.
    """
    flight = ["aircraft_identifier", "flight_mission_id"]
    minutes = drops.groupBy(*flight, F.date_trunc("minute", "message_date").alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("uri", "longitude", "latitude")).alias("last"))
    # A session ends before a drop that comes exactly at its end, hence the extra second.
    session = F.session_window("time", f"{pause_minutes * 60 + 1} seconds")
    flights = minutes.groupBy(*flight, session).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.sum("n").alias("n_drops"),
        F.array_sort(F.collect_list(F.struct("time", "last.longitude", "last.latitude"))).alias("points"))
    legs = F.zip_with(F.slice("points", 1, F.size("points") - 1), F.slice("points", 2, F.size("points")), lambda a, b: distance_km(
        a["latitude"], a["longitude"], b["latitude"], b["longitude"]))
    return flights.select(
        *flight, "start_time", "end_time", "n_drops", F.size("points").cast("long").alias("n_points"),
        F.aggregate(legs, F.lit(0.0), lambda total, leg: total + leg).alias("length_km"), "points")


def path_document() -> Column:
    """A flight of :func:`flight_paths` as the text of a GeoJSON feature; a single drop is a point."""
    places = F.transform("points", lambda p: F.array(p["longitude"], p["latitude"]))
    times = F.transform("points", lambda p: F.date_format(p["time"], "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    line = F.to_json(F.struct(F.lit("LineString").alias("type"), places.alias("coordinates")))
    point = F.to_json(F.struct(F.lit("Point").alias("type"), F.get(places, 0).alias("coordinates")))
    bbox = F.array(*[bound(f"points.{axis}") for bound in (F.array_min, F.array_max) for axis in ("longitude", "latitude")])
    properties = F.struct("aircraft_identifier", "flight_mission_id", "n_drops", "length_km", times.alias("times"))
    return F.concat(F.lit('{"type":"Feature","bbox":'), F.to_json(bbox), F.lit(',"geometry":'),
                    F.when(F.size("points") > 1, line).otherwise(point), F.lit(',"properties":'), F.to_json(properties), F.lit("}"))
