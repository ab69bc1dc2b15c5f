"""Per-line decoders for the header, system and level sections.

Each takes one routed line (``struct<line_no, line, t, part, kind>``) and
returns a struct describing what the line yields, including whether it is
invalid (a warning) or fatal.  Message-level "last valid line wins" rules are
applied later by the report builder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .core import is_num, let, no_neg_zero, sl, tokens, trim_ws
from .groups import (
    five_digits,
    has_sign,
    is_level,
    is_temperature,
    level_pressure,
    pressure_height,
    temp_depression,
    whole,
    wind,
)

# Code tables of the sounding-system group (31313 section).
SOLAR_IR_CORRECTION = {0: "No correction", 1: "Correction applied"}
SOLAR_IR_DEFAULT = "Unknown or not applicable"
RADIOSONDE_SYSTEM = {96: "Descending radiosonde"}
RADIOSONDE_DEFAULT = "Unknown or not specified"
TRACKING_TECHNIQUE = {
    0: "No tracking",
    1: "Radar",
    2: "Radio direction finding",
    3: "NAVAID (Omega, Loran-C)",
    4: "GPS",
    5: "Other satellite navigation",
    6: "Inertial",
    7: "Differential GPS",
    8: "Automatic satellite navigation",
}
TRACKING_DEFAULT = "Unknown or not specified"


def _lookup(table: dict[int, str], default: str, code: Column) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, code), F.lit(default))


def position(l: Column) -> Column:
    """Launch position of one XXAA/XXBB line.

    Needs five tokens ``t0..t4``.  Steps run in order: hour ``t1[2:4]``,
    indicator ``t1[4]``, latitude ``t2[2:] / 10``, quadrant ``t3[0]``,
    longitude ``t3[1:] / 10``, signs (latitude negative in quadrants 3 and 5,
    longitude in 5 and 7), Marsden square ``t4[0:3]``, ``ula`` ``t4[3]`` and
    ``ulo`` ``t4[4]``.  A non-numeric field stops the sequence and keeps the
    fields before it (a warning); a token too short for ``t1[4]``, ``t4[3]``
    or ``t4[4]`` when that step is reached makes the message fatal.
    """
    t = l["t"]
    t1, t2, t3, t4 = (F.get(t, i) for i in (1, 2, 3, 4))
    pieces = F.struct(
        (F.size(t) >= 5).alias("enough"),
        sl(t1, 2, 4).alias("hour"), sl(t1, 4, 5).alias("ind"), sl(t2, 2).alias("lat"),
        sl(t3, 0, 1).alias("q"), sl(t3, 1).alias("lon"), sl(t4, 0, 3).alias("ms"),
        sl(t4, 3, 4).alias("ula"), sl(t4, 4, 5).alias("ulo"),
        F.length(t1).alias("len1"), F.length(t4).alias("len4"),
    )
    return let(pieces, lambda p: let(_failed_step(l["line"], p), lambda step: _position_fields(l, p, step)))


#: Steps of the position sequence, from 1; those that check a length are fatal when they fail.
_HOUR, _LEN_IND, _IND, _LAT, _QUADRANT, _LON, _SQUARE, _LEN_ULA, _ULA, _LEN_ULO, _ULO, _ALL_DONE = range(1, 13)


#: A position line on which no step can fail: four groups of five digits after the part.
_CLEAN_POSITION = r"^XX(AA|BB)( [0-9]{5}){4}( |$)"


def _failed_step(line: Column, p: Column) -> Column:
    """Number of the first step of the position sequence that fails, ``_ALL_DONE`` if none does."""
    steps = F.array(
        p["enough"] & is_num(p["hour"]), p["len1"] >= 5, is_num(p["ind"]), is_num(p["lat"]), is_num(p["q"]),
        is_num(p["lon"]), is_num(p["ms"]), p["len4"] >= 4, is_num(p["ula"]), p["len4"] >= 5, is_num(p["ulo"]), F.lit(False))
    return F.when(line.rlike(_CLEAN_POSITION), _ALL_DONE).otherwise(F.array_position(steps, False))


def _position_fields(l: Column, p: Column, step: Column) -> Column:
    fatal = step.isin(_LEN_IND, _LEN_ULA, _LEN_ULO)
    quadrant = p["q"].try_cast("int")
    lat = p["lat"].try_cast("double") / F.lit(10.0)
    lon = p["lon"].try_cast("double") / F.lit(10.0)
    lat_signed = F.when((step > _LON) & p["q"].isin("3", "5"), -lat).otherwise(lat)
    lon_signed = F.when(p["q"].isin("5", "7"), -lon).otherwise(lon)
    return F.struct(
        l["line_no"].alias("line_no"),
        F.when(step > _HOUR, p["hour"].try_cast("int")).alias("hour"),
        F.when(step > _IND, p["ind"].try_cast("int")).alias("id_indicator"),
        F.when(step > _LAT, no_neg_zero(lat_signed)).alias("latitude"),
        F.when(step > _QUADRANT, quadrant).alias("quadrant"),
        F.when(step > _LON, no_neg_zero(lon_signed)).alias("longitude"),
        F.when(step > _SQUARE, p["ms"].try_cast("int")).alias("marsden_square"),
        F.when(step > _ULA, p["ula"].try_cast("int")).alias("ula"),
        F.when(step > _ULO, p["ulo"].try_cast("int")).alias("ulo"),
        (p["enough"] & (step <= _ULO) & ~fatal).alias("warn"),
        fatal.alias("fatal"),
    )


#: A group whose first character, next two and next one or two are all digits.
_CODE_GROUP = r"^[0-9]{4}([0-9]|$)"


def sounding_system(l: Column) -> Column:
    """31313 line: all six numeric fields or nothing (``valid``)."""
    t = l["t"]
    t1, t2 = F.get(t, 1), F.get(t, 2)
    valid = (F.size(t) >= 3) & t1.rlike(_CODE_GROUP) & t2.rlike(_CODE_GROUP)
    return let(F.coalesce(valid, F.lit(False)), lambda ok: let(
        F.when(ok, F.struct(*[sl(g, a, b).cast("int").alias(f"{name}{a}") for name, g in (("a", t1), ("b", t2))
                              for a, b in ((0, 1), (1, 3), (3, 5))])),
        lambda code: _system_fields(l, ok, code)))


def _system_fields(l: Column, valid: Column, code: Column) -> Column:
    def described(table: dict[int, str], default: str, name: str) -> Column:
        return F.when(valid, _lookup(table, default, code[name]))

    return F.struct(
        l["line_no"].alias("line_no"),
        valid.alias("valid"),
        ((F.size(l["t"]) >= 3) & ~valid).alias("warn"),
        F.when(valid, F.get(l["t"], 2)).alias("indicator_raw"),
        code["a0"].alias("solar_ir_correction"),
        code["a1"].alias("radiosonde_system_used"),
        code["a3"].alias("tracking_technique_status"),
        code["b0"].alias("launch_time_indicator"),
        code["b1"].alias("launch_hour_utc"),
        code["b3"].alias("launch_minute_utc"),
        described(SOLAR_IR_CORRECTION, SOLAR_IR_DEFAULT, "a0").alias("solar_ir_correction_description"),
        described(RADIOSONDE_SYSTEM, RADIOSONDE_DEFAULT, "a1").alias("radiosonde_system_description"),
        described(TRACKING_TECHNIQUE, TRACKING_DEFAULT, "a3").alias("tracking_technique_description"),
    )


def _level_line(l: Column, groups: Column, width: int, build) -> Column:
    """struct<line_no, levels, bad>: the valid levels of a line, and whether it also has invalid ones.

    ``groups`` is read in runs of ``width``; ``build`` gives a level, or NULL for an invalid one.
    """
    def of_groups(g: Column) -> Column:
        n = F.floor(F.size(g) / width).cast("int")
        starts = F.when(n >= 1, F.sequence(F.lit(0), (n - 1) * width, F.lit(width))).otherwise(F.array().cast("array<int>"))
        levels = F.transform(starts, lambda j: build(*[F.get(g, j + k if k else j) for k in range(width)]))
        return let(levels, lambda all_levels: F.struct(
            l["line_no"].alias("line_no"), F.array_compact(all_levels).alias("levels"),
            F.exists(all_levels, lambda v: v.isNull()).alias("bad")))

    return let(groups, of_groups)


def mandatory_line(l: Column) -> Column:
    """Part A triples: pressure/height, temperature/depression, wind.

    The line is routed here because all its groups are five digits, so they are read as numbers.
    """
    def triple(g0, g1, g2):
        return F.when(has_sign(g1), F.struct(*pressure_height(g0), *temp_depression(g1), *wind(g2)))

    return _level_line(l, l["t"].cast("array<int>"), 3, triple)


def sig_temp_line(l: Column) -> Column:
    """Part B pairs: level number and pressure, temperature/depression; all groups are five digits."""
    def pair(g0, g1):
        return F.when(has_sign(g1), F.struct(
            whole(g0, 1000).alias("level_number"), (g0 % 1000).cast("double").alias("pressure_mb"), *temp_depression(g1)))

    return _level_line(l, l["t"].cast("array<int>"), 2, pair)


def sig_wind_line(l: Column) -> Column:
    """21212 pairs read after the first six characters: level and pressure, wind."""
    def pair(g0, g1):
        return F.when(is_level(g0) & five_digits(g1), F.struct(*level_pressure(g0), *wind(g1.cast("int"))))

    return _level_line(l, tokens(trim_ws(sl(l["line"], 6))), 2, pair)


def tropopause_line(l: Column) -> Column:
    """88 line: ``88999`` is the not-observed marker; else pressure, temperature, wind."""
    t = l["t"]
    t0, t1, t2 = F.get(t, 0), F.get(t, 1), F.get(t, 2)
    marker = t0 == "88999"
    considered = ~marker & (F.size(t) >= 3)

    def fields(ok: Column) -> Column:
        names = ("temperature_c", "dew_point_depression_c", "wind_direction_deg", "wind_speed_kt")
        values = [*temp_depression(t1.cast("int")), *wind(t2.cast("int"))]
        return F.struct(
            l["line_no"].alias("line_no"),
            (marker | ok).alias("kept"),
            (considered & ~ok).alias("warn"),
            marker.alias("not_observed"),
            F.when(ok, sl(t0, 2).try_cast("double")).alias("pressure_mb"),
            *[F.when(ok, value).alias(name) for name, value in zip(names, values)],
        )

    return let(considered & is_num(sl(t0, 2)) & is_temperature(t1) & five_digits(t2), fields)


def max_wind_line(l: Column) -> Column:
    """77/66 line: ``77999`` is the not-observed marker; else pressure, wind, optional shear."""
    t = l["t"]
    t0, t1, t2 = F.get(t, 0), F.get(t, 1), F.get(t, 2)
    marker = t0 == "77999"
    considered = ~marker & (F.size(t) >= 2)
    has_shear = F.coalesce((F.size(t) > 2) & t2.startswith("4"), F.lit(False))
    below, above = sl(t2, 1, 3), sl(t2, 3, 5)
    shear_ok = ~has_shear | (is_num(below) & is_num(above))

    def fields(ok: Column) -> Column:
        direction, speed = wind(t1.cast("int"))
        return F.struct(
            l["line_no"].alias("line_no"),
            (marker | ok).alias("kept"),
            (considered & ~ok).alias("warn"),
            marker.alias("not_observed"),
            F.when(ok, sl(t0, 0, 2)).alias("indicator"),
            F.when(ok, sl(t0, 2).try_cast("double")).alias("pressure_mb"),
            F.when(ok, direction).alias("wind_direction_deg"),
            F.when(ok, speed).alias("wind_speed_kt"),
            F.when(ok & has_shear, below.try_cast("int")).alias("shear_below_kt"),
            F.when(ok & has_shear, above.try_cast("int")).alias("shear_above_kt"),
        )

    return let(considered & is_num(sl(t0, 2)) & five_digits(t1) & shear_ok, fields)
