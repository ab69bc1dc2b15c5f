"""Soundings made comparable: profiles on one pressure grid, winds around a storm's eye, corrected texts.

Each function takes narrow tables cut from decoded messages, so a job decodes once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import let

#: Pressures in mb that profiles are put on, and the pressures that a level may have.
GRID = tuple(range(1000, 99, -50))
LOWEST_MB, HIGHEST_MB = 1, 1100
EARTH_RADIUS_KM = 6371.0088
#: Width of the rings around an eye, and how far apart in time a drop and an eye fix may be.
RING_KM, EYE_MINUTES = 50, 180


def _mean(levels: Column, field: str) -> Column:
    total = F.aggregate(levels, F.lit(0.0), lambda a, x: a + x[field])
    return total / F.size(levels)


def grid_profiles(soundings: DataFrame, grid: tuple[float, ...] = GRID) -> DataFrame:
    """Temperature and depression of every sounding at the pressures of ``grid`` within its range.

    ``soundings`` has ``uri, message_date, levels``, an array of ``pressure_mb, temperature_c,
    dew_point_depression_c`` in any order.  Levels of equal pressure count as one with their
    means.  Between levels values are interpolated, linearly in the logarithm of pressure;
    beyond the outermost levels there are none.  ``is_observed`` marks grid pressures that a
    level has.  Everything is worked out within the row.
    """
    usable = F.filter("levels", lambda x: x["pressure_mb"].between(LOWEST_MB, HIGHEST_MB))

    def merged(levels: Column) -> Column:
        pressures = F.array_sort(F.array_distinct(F.transform(levels, lambda x: x["pressure_mb"])))
        return F.transform(pressures, lambda p: let(F.filter(levels, lambda x: x["pressure_mb"] == p), lambda same: F.struct(
            p.alias("p"), _mean(same, "temperature_c").alias("t"), _mean(same, "dew_point_depression_c").alias("d"))))

    profile = soundings.select("uri", "message_date", let(usable, merged).alias("profile"))
    points = F.transform(F.array(*[F.lit(float(g)) for g in grid]), lambda g: F.struct(
        g.alias("g"),
        F.try_element_at(F.filter("profile", lambda x: x["p"] <= g), F.lit(-1)).alias("above"),
        F.try_element_at(F.filter("profile", lambda x: x["p"] >= g), F.lit(1)).alias("below")))
    within = F.filter(points, lambda x: x["above"].isNotNull() & x["below"].isNotNull())
    # An outer explode, since Spark would test a plain one's input by computing it a second time.
    at = profile.select("uri", "message_date", F.explode_outer(within).alias("x")).filter(F.col("x").isNotNull()).select(
        "uri", "message_date", "x.*")
    exact = F.col("above.p") == F.col("below.p")
    share = F.log(F.col("g") / F.col("above.p")) / F.log(F.col("below.p") / F.col("above.p"))

    def value(field: str) -> Column:
        a, b = F.col(f"above.{field}"), F.col(f"below.{field}")
        return F.when(exact, a).otherwise(a + share * (b - a))

    return at.select("uri", F.col("g").alias("pressure_mb"), "message_date", value("t").alias("temperature_c"),
                     value("d").alias("dew_point_depression_c"), exact.alias("is_observed"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_eyes(times: DataFrame, fixes: DataFrame) -> DataFrame:
    """The eye fix nearest to every ``storm_name, minute`` of ``times``, at most three hours away.

    ``fixes`` has ``storm_name, minute, uri, latitude, longitude``; minutes are whole minutes
    since 1970.  Of two fixes equally near the earlier counts, of one minute's the smallest uri.

    Times and fixes are one row per storm and minute, and storms are cut into days, so a group
    holds a few thousand rows however many drops a storm has.  Fixes close to midnight also
    stand in the next day or the one before.
    """
    day = F.floor(F.col("minute") / 1440)
    best = fixes.groupBy("storm_name", "minute").agg(F.min(F.struct("uri", "latitude", "longitude")).alias("fix"))
    best = best.select("storm_name", "minute", F.struct("minute", "fix.latitude", "fix.longitude").alias("fix"))
    reach = F.array_distinct(F.transform(F.array(*[F.lit(d) for d in (-EYE_MINUTES, 0, EYE_MINUTES)]),
                                         lambda d: F.floor((F.col("minute") + d) / 1440)))
    asked = times.select("storm_name", "minute").distinct().select(
        "storm_name", "minute", F.lit(None).cast(best.schema["fix"].dataType).alias("fix"), day.alias("day"))
    line = asked.unionByName(best.withColumn("day", F.explode(reach)))
    # A fix comes before a time of the same minute, so it counts as the one before it.
    is_time = F.col("fix").isNull()
    storm = Window.partitionBy("storm_name", "day").rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("before", F.last("fix", ignorenulls=True).over(storm.orderBy("minute", is_time)))
    line = line.withColumn("after", F.last("fix", ignorenulls=True).over(storm.orderBy(F.desc("minute"), is_time.desc())))
    gap_before, gap_after = F.col("minute") - F.col("before.minute"), F.col("after.minute") - F.col("minute")
    earlier = F.col("after").isNull() | (gap_before <= gap_after)
    nearest = F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after"))
    return line.filter(is_time).select("storm_name", "minute", nearest.alias("eye")).filter(
        F.abs(F.col("minute") - F.col("eye.minute")) <= EYE_MINUTES)


def radial_winds(drops: DataFrame, fixes: DataFrame) -> DataFrame:
    """Wind speed by storm, year, ring around the eye and pressure.

    ``drops`` has ``uri, storm_name, message_date, latitude, longitude, levels``, an array of
    ``pressure_mb, wind_speed_kt``; ``fixes`` the same columns but ``levels``.  Drops without
    an eye fix of their storm within three hours are left out.
    """
    minute = F.floor(F.unix_seconds("message_date") / 60).alias("minute")
    drops = drops.select("*", minute)
    eyes = nearest_eyes(drops, fixes.select("storm_name", minute, "uri", "latitude", "longitude"))
    ring = F.floor(distance_km(F.col("latitude"), F.col("longitude"), F.col("eye.latitude"), F.col("eye.longitude")) / RING_KM)
    kept = F.filter("levels", lambda x: (x["pressure_mb"] <= HIGHEST_MB) & x["wind_speed_kt"].isNotNull())
    # A drop is counted by the first of its levels of each pressure.
    pressures = F.transform("levels", lambda x: x["pressure_mb"])
    first = F.col("i") + 1 == F.array_position("pressures", F.col("x.pressure_mb"))
    placed = drops.join(eyes, ["storm_name", "minute"]).select(
        "storm_name", F.year("message_date").alias("year"), (ring * RING_KM).cast("int").alias("ring_km"), kept.alias("levels"))
    winds = placed.select("*", pressures.alias("pressures")).select(
        "storm_name", "year", "ring_km", "pressures", F.posexplode("levels").alias("i", "x"))
    return winds.groupBy("storm_name", "year", "ring_km", F.col("x.pressure_mb").alias("pressure_mb")).agg(
        F.count_if(first).alias("n_drops"), F.avg("x.wind_speed_kt").alias("mean_wind_speed_kt"),
        F.max("x.wind_speed_kt").alias("max_wind_speed_kt"))


def missing_levels(levels: Column, others: Column) -> Column:
    """How many of ``levels`` the array ``others`` lacks, repeated ones counted separately; null counts as empty."""
    empty = F.slice(F.coalesce(levels, others), 1, 0)

    def lacking(a: Column, b: Column) -> Column:
        def surplus(level: Column) -> Column:
            n = F.size(F.filter(a, lambda x: x.eqNullSafe(level))) - F.size(F.filter(b, lambda x: x.eqNullSafe(level)))
            return F.greatest(n, F.lit(0))
        return F.aggregate(F.transform(F.array_distinct(a), surplus), F.lit(0), lambda total, n: total + n)

    counted = let(F.coalesce(levels, empty), lambda a: let(F.coalesce(others, empty), lambda b: lacking(a, b)))
    return F.coalesce(counted, F.lit(0)).cast("long")
