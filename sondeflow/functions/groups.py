"""Five-character group arithmetic of TEMP DROP levels.

A group is tested first and then read as a number, so a bad group can be
dropped (and reported) without losing its neighbours.  Each reader returns
the named columns of its group.

Rules, as the archive tools have always decoded them:

* pressure/height: first digit 0-5 gives pressure ``g / 10`` hPa, 6-8 gives
  height ``g * 10`` m, 9 gives pressure ``(90000 + g) / 10`` hPa.
* temperature/depression: ``g[0:3] / 10`` degrees, positive when ``g[3]`` is
  0, negative when it is 1, invalid otherwise; depression ``g[4] / 10``.
* wind: direction ``g[0:3]`` (999 means not observed, so NULL), speed
  ``g[3:5]`` knots.

A group must be exactly five characters; digits are ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .core import sl


def five_digits(g: Column) -> Column:
    return F.coalesce(g.rlike(r"^[0-9]{5}$"), F.lit(False))


def is_temperature(g: Column) -> Column:
    """Whether a text is a temperature/depression group."""
    return F.coalesce(g.rlike(r"^[0-9]{3}[01][0-9]$"), F.lit(False))


def whole(n: Column, by: int) -> Column:
    """The whole number of times that ``by`` goes into ``n``."""
    return F.call_function("div", n, F.lit(by)).cast("int")


def has_sign(n: Column) -> Column:
    """Whether the number of a temperature/depression group has a 0 or 1 as its fourth digit."""
    return n % 100 < 20


def pressure_height(n: Column) -> list[Column]:
    """``pressure_mb double, height_m double`` of a five-digit number."""
    pressure = F.when(n < 60000, n / F.lit(10.0)).when(n >= 90000, (n + 90000) / F.lit(10.0))
    height = F.when((n >= 60000) & (n < 90000), n * F.lit(10.0))
    return [pressure.alias("pressure_mb"), height.alias("height_m")]


def temp_depression(n: Column) -> list[Column]:
    """``temperature_c double, dew_point_depression_c double`` of a number that :func:`has_sign`."""
    tenths = whole(n, 100)
    temperature = F.when(n % 100 < 10, tenths).otherwise(-tenths) / F.lit(10.0)
    return [temperature.alias("temperature_c"), (n % 10 / F.lit(10.0)).alias("dew_point_depression_c")]


def wind(n: Column) -> list[Column]:
    """``wind_direction_deg int, wind_speed_kt int`` of a five-digit number."""
    return [F.when(n < 99900, whole(n, 100)).alias("wind_direction_deg"), (n % 100).alias("wind_speed_kt")]


def is_level(g: Column) -> Column:
    """Whether a text starts a significant level: two digits, then one to three that end the text or fill five places."""
    return F.coalesce(g.rlike(r"^[0-9]{3}([0-9]{2}|[0-9]?$)"), F.lit(False))


def level_pressure(g: Column) -> list[Column]:
    """Significant-level first group: ``level_number int, pressure_mb double``.

    Level number is ``g[0:2]`` and pressure ``g[2:5]``; the group length is
    not checked and no thousands digit is restored.
    """
    return [sl(g, 0, 2).cast("int").alias("level_number"), sl(g, 2, 5).cast("double").alias("pressure_mb")]
