"""Temperatures of a sounding compared with those of drops nearby in space and time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .soundings import EARTH_RADIUS_KM, HIGHEST_MB, LOWEST_MB

#: How far apart neighbours may be, how many a level needs, and how far it may be from their mean.
REACH_KM, REACH_MINUTES = 200, 180
FEWEST_NEIGHBOURS = 5
LARGEST_GAP_C = 5
#: Sites are compared within a band of latitude and a day; those within reach of an edge also stand beyond it.
BAND_DEGREES, DAY_MINUTES = 10, 1440
REACH_RADIANS = REACH_KM / EARTH_RADIUS_KM
#: Binary digits of a minute within a day and the reach on both sides of it.
MINUTE_DIGITS = (DAY_MINUTES + 2 * REACH_MINUTES + 1).bit_length()
#: About how many sites one group holds, and how many sites and parallels are looked up together.
SITES_TOGETHER, MOST_AT_ONCE = 1_000_000, 500_000
#: Temperatures are added as whole thousandths of a degree.
TEMPERATURE = "decimal(12,3)"


def neighbour_temperatures(sites: DataFrame) -> DataFrame:
    """Count and sum of the temperatures near every site at its pressure, its own included.

    ``sites`` has ``minute, latitude, longitude, pressure_mb, n, total``, one row per minute,
    place and pressure, with whole numbers in ``n`` and ``total``.  Returns ``minute, latitude,
    longitude, pressure_mb, n_near, total_near``.

    No pairs are formed: the places within reach lie on a stretch of each parallel, and
    running sums give what a stretch holds between two minutes.  Pressures of a crowded day
    are dealt to several groups.
    """
    def around(value: Column, reach: float, width: int) -> Column:
        return F.explode(F.array_distinct(F.array(*[F.floor((value + d) / width) for d in (-reach, reach)])))

    latitude, minute = F.col("latitude"), F.col("minute")
    spread = sites.withColumn("band", around(latitude, math.degrees(REACH_RADIANS) + 1e-6, BAND_DEGREES)).withColumn(
        "day", around(minute, REACH_MINUTES, DAY_MINUTES))
    asked = (F.floor(latitude / BAND_DEGREES) == F.col("band")) & (F.floor(minute / DAY_MINUTES) == F.col("day"))
    groups = spread.groupBy("band", "day").agg(F.ceil(F.count(F.lit(1)) / SITES_TOGETHER).alias("groups"))
    dealt = spread.withColumn("asked", asked).join(F.broadcast(groups), ["band", "day"]).withColumn(
        "part", F.pmod(F.hash("pressure_mb"), F.col("groups"))).drop("groups")
    return dealt.groupBy("band", "day", "part").applyInPandas(
        _near_sums, "minute long, latitude double, longitude double, pressure_mb double, n_near long, total_near long")


def _near_sums(sites: pd.DataFrame) -> pd.DataFrame:
    """:func:`neighbour_temperatures` of the asked sites of one band and day."""
    place = ["pressure_mb", "latitude", "longitude"]
    sites = sites.sort_values(place, ignore_index=True)
    pressure, latitude, longitude = (sites[c].to_numpy() for c in place)
    minute = (sites["minute"] - sites["day"] * DAY_MINUTES + REACH_MINUTES).to_numpy()
    sums = _running_sums(minute, sites[["n", "total"]].to_numpy())
    # A parallel holds the sites of one pressure and latitude, from west to east.
    starts = np.append(True, (np.diff(pressure) != 0) | (np.diff(latitude) != 0))
    parallels = latitude[starts]
    meridians, meridian = np.unique(longitude, return_inverse=True)
    width = len(meridians) + 1
    line = (np.cumsum(starts) - 1) * width + meridian

    asked = np.flatnonzero(sites["asked"])
    # Pressures lie far enough apart here that no site reaches another one's parallels.
    shelf = np.unique(pressure, return_inverse=True)[1] * 1000 + latitude
    reach = math.degrees(REACH_RADIANS) + 1e-6
    south = np.searchsorted(shelf[starts], shelf[asked] - reach)
    count = np.searchsorted(shelf[starts], shelf[asked] + reach, "right") - south
    near = np.zeros((len(asked), 2), dtype="int64")
    for part in np.split(np.arange(len(asked)), np.flatnonzero(np.diff(np.cumsum(count) // MOST_AT_ONCE)) + 1):
        site = np.repeat(part, count[part])
        at = np.arange(len(site)) - np.repeat(np.cumsum(count[part]) - count[part], count[part]) + south[site]
        site, at, west, east = _stretches(site, at, latitude[asked[site]], parallels[at], longitude[asked[site]])
        first = np.searchsorted(line, at * width + np.searchsorted(meridians, west))
        end = np.searchsorted(line, at * width + np.searchsorted(meridians, east, "right"))
        held = first < end
        site, first, end = site[held], first[held], end[held]
        middle = minute[asked[site]]
        found = _sum_before(sums, first, end, middle + REACH_MINUTES + 1) - _sum_before(sums, first, end, middle - REACH_MINUTES)
        for k in (0, 1):
            near[part, k] = np.bincount(site - part[0], found[:, k], len(part)) if len(part) else 0
    result = sites.loc[asked, ["minute", "latitude", "longitude", "pressure_mb"]]
    return result.assign(n_near=near[:, 0], total_near=near[:, 1])


def _stretches(site: np.ndarray, at: np.ndarray, latitude: np.ndarray, parallel: np.ndarray, longitude: np.ndarray) -> tuple:
    """Western and eastern end of what each site reaches of a parallel, in two pieces across the date line."""
    a, b = np.radians(latitude), np.radians(parallel)
    # The haversine formula, solved for the difference in longitude.
    left = math.sin(REACH_RADIANS / 2) ** 2 - np.sin((b - a) / 2) ** 2
    across = np.cos(a) * np.cos(b)
    whole = left >= across
    half = np.degrees(2 * np.arcsin(np.sqrt(np.clip(left / np.where(whole, 1, across), 0, 1))))
    west, east = np.where(whole, -180, longitude - half), np.where(whole, 180, longitude + half)
    reached, over_west, over_east = left >= 0, (left >= 0) & (west < -180), (left >= 0) & (east > 180)
    pieces = [(reached, west, east), (over_west, west + 360, np.full(len(west), 180.0)), (over_east, np.full(len(west), -180.0), east - 360)]
    return tuple(np.concatenate(x) for x in zip(*[(site[k], at[k], w[k], e[k]) for k, w, e in pieces]))


def _running_sums(minute: np.ndarray, amounts: np.ndarray) -> list:
    """Running counts and sums of the rows with a 0 as binary digit of ``minute``, for each digit from the highest.

    After each digit the rows with a 0 are put before those with a 1, otherwise in their order.
    """
    sums = []
    for digit in reversed(range(MINUTE_DIGITS)):
        low = (minute >> digit & 1) == 0
        sums.append((digit, np.append(0, np.cumsum(low)), np.vstack(([[0, 0]], np.cumsum(amounts * low[:, None], axis=0)))))
        order = np.concatenate((np.flatnonzero(low), np.flatnonzero(~low)))
        minute, amounts = minute[order], amounts[order]
    return sums


def _sum_before(sums: list, first: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Sums of the amounts of rows ``first`` to ``end`` (exclusive) whose minute is below ``limit``."""
    found = np.zeros((len(first), 2), dtype="int64")
    for digit, lows, amounts in sums:
        high = (limit >> digit & 1) == 1
        found[high] += amounts[end[high]] - amounts[first[high]]
        first, end = [np.where(high, lows[-1] + x - lows[x], lows[x]) for x in (first, end)]
    return found


def check_temperatures(soundings: DataFrame) -> DataFrame:
    """Levels with at least five neighbours, and whether they differ from these by more than five degrees.

    ``soundings`` is a stored table of ``uri`` (distinct), ``message_date, latitude, longitude,
    levels``, an array of ``pressure_mb, temperature_c``; all but the levels are not null.
    Neighbours of a level are the levels of other soundings at its pressure, at most three
    hours and 200 km away.  Levels without a temperature take no part.  Temperatures are added
    as whole thousandths, so a difference of exactly five degrees is not suspect.

    Returns ``uri, level_pos`` (place in ``levels`` from 0)``, pressure_mb, temperature_c,
    n_neighbours, neighbour_mean_c, is_suspect``.

    Soundings of one minute and place are added up before sites are compared.  A sounding's own
    levels are among what its site has, and are taken off again.
    """
    site = ["minute", "latitude", "longitude"]
    levels = soundings.select("uri", F.floor(F.unix_seconds("message_date") / 60).alias("minute"), "latitude", "longitude",
                              F.posexplode("levels").alias("level_pos", "x")).select(
        "uri", *site, "level_pos", "x.pressure_mb", "x.temperature_c", (F.col("x.temperature_c").cast(TEMPERATURE) * 1000).cast("long").alias("t")).filter(
        F.col("pressure_mb").between(LOWEST_MB, HIGHEST_MB) & F.col("t").isNotNull())
    sites = levels.groupBy(*site, "pressure_mb").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("total"))

    of_sounding = levels.groupBy("uri", *site, "pressure_mb").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("total"), F.collect_list(F.struct("level_pos", "temperature_c", "t")).alias("own"))
    others = of_sounding.join(neighbour_temperatures(sites), [*site, "pressure_mb"]).select(
        "uri", "pressure_mb", (F.col("n_near") - F.col("n")).alias("n_neighbours"),
        (F.col("total_near") - F.col("total")).alias("total"), "own").filter(F.col("n_neighbours") >= FEWEST_NEIGHBOURS)
    gap = F.abs(F.col("x.t") * F.col("n_neighbours") - F.col("total"))
    return others.withColumn("x", F.explode("own")).select(
        "uri", F.col("x.level_pos").cast("int").alias("level_pos"), "pressure_mb", "x.temperature_c", "n_neighbours",
        (F.col("total") / F.lit(1000.0) / F.col("n_neighbours")).alias("neighbour_mean_c"),
        (gap > 1000 * LARGEST_GAP_C * F.col("n_neighbours")).alias("is_suspect"))
