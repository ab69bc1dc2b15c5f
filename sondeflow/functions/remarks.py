"""Decoders for the 61616 mission line and the 62626 remark lines.

Mission (text after the first six characters, split on whitespace): token 0
is the aircraft, token 1 the mission id.  Among the remaining tokens, the first
one longer than one character that starts with A-Z is the observation period
when it starts with ``IOP`` and a digit, else the storm name (so a bare ``OB``
becomes the storm name when nothing else qualifies); the first ``OB`` after it
is the observation indicator; the first token after that ``OB`` starting with
two digits is the storm number.  Every other token, space-joined, is
additional information.

Remarks: the text after the first six characters is cut at the keywords
below, case-sensitively and without word boundaries.  Leading text is the
initial description; a keyword with no text is dropped; a keyword repeated
in a line is space-joined.  Each segment is then searched with its pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .core import let, no_neg_zero, nullif_empty, sl, to_int, to_long, tokens, trim_ws

# Remark keywords in the order they are tried, and the key each one becomes.
REMARK_KEYWORDS = ["MBL WND", "AEV", "DLM WND", "WL", "REL", "SPG", "EYEWALL"]
REMARK_KEYS = ["mbl_wnd", "aev", "dlm_wnd", "wl", "rel", "spg", "eyewall"]
KEYWORD_PATTERN = "(" + "|".join(REMARK_KEYWORDS) + ")"

# Search patterns of the remark fields ([0-9] keeps digits ASCII).
TIME_DAY_PATTERN = r"([0-9]{2}/[0-9]{4}Z)"
POSITION_PATTERN = r"(?U)([0-9.]+)([NS])\s+([0-9.]+)([EW])"
MBL_WND_PATTERN = r"(?U)([0-9]{4}Z)\s+([0-9]{3})/([0-9]{2,3})\s+KNOTS AT ([0-9]+)\s+FEET"
AEV_PATTERN = r"(?U)([0-9]{4}Z)\s+([0-9.]+)([NS])\s+([0-9.]+)([EW])\s+PSN"
DLM_WND_PATTERN = r"(?U)([0-9]{3})/([0-9]+)\s+at\s+([0-9]+)\s+FT"
WL_PATTERN = r"(?U)([0-9]+)\s+FT\s+([0-9]{3})/([0-9]+)"
EYEWALL_PATTERN = r"(?U)([0-9]{4}Z),\s+([0-9]+)\s+ft"

# A coordinate number: digits with at most one point, at least one digit.
COORDINATE_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

MISSION_FIELDS = [
    "aircraft_identifier",
    "flight_mission_id",
    "storm_name",
    "intensive_observation_period",
    "observation_indicator",
    "storm_number",
    "additional_info",
]


def mission(line: Column) -> Column:
    """struct<mission_info, aircraft_identifier, ..., additional_info> of a 61616 line."""
    return let(trim_ws(sl(line, 6)), lambda text: let(tokens(text), lambda p: _mission(text, p)))


def _mission(text: Column, p: Column) -> Column:
    rest = F.slice(p, 3, 1 << 30)
    name_pos = F.array_position(
        F.transform(rest, lambda x: x.rlike("^[A-Z]") & (F.length(x) > 1)), True)

    def after_name(np: Column) -> Column:
        ob_pos = F.when(
            np > 0,
            F.array_position(F.transform(rest, lambda x, i: (x == "OB") & (i + 1 > np)), True),
        ).otherwise(F.lit(0))
        return let(ob_pos, lambda op: after_ob(np, op))

    def after_ob(np: Column, op: Column) -> Column:
        num_pos = F.when(
            op > 0,
            F.array_position(
                F.transform(rest, lambda x, i: x.rlike("^[0-9]{2}") & (i + 1 > op)), True),
        ).otherwise(F.lit(0))
        return let(num_pos, lambda nump: build(np, op, nump))

    def build(np: Column, op: Column, nump: Column) -> Column:
        name = F.when(np > 0, F.element_at(rest, np.cast("int")))
        is_iop = F.coalesce(name.rlike("^IOP[0-9]"), F.lit(False))
        others = F.filter(rest, lambda x, i: ~(i + 1).isin(np, op, nump))
        return F.struct(
            text.alias("mission_info"),
            F.get(p, 0).alias("aircraft_identifier"),
            F.get(p, 1).alias("flight_mission_id"),
            F.when(~is_iop, name).alias("storm_name"),
            F.when(is_iop, name).alias("intensive_observation_period"),
            F.when(op > 0, F.lit("OB")).alias("observation_indicator"),
            F.when(nump > 0, F.element_at(rest, nump.cast("int"))).alias("storm_number"),
            nullif_empty(F.array_join(others, " ")).alias("additional_info"),
        )

    return let(name_pos, after_name)


def remark_segments(line: Column) -> Column:
    """struct of the merged text per key of one 62626 line (NULL when absent)."""
    return let(trim_ws(sl(line, 6)), _segments)


def _segments(text: Column) -> Column:
    # A line has no newline of its own, so these set the keywords apart in one search of the text.
    marked = F.regexp_replace(text, KEYWORD_PATTERN, "\n$1\n")

    def merged(cut: Column, pieces: Column, keyword: str) -> Column:
        own = F.filter(pieces, lambda s, i: (i % 2 == 0) & (F.get(pieces, i - 1) == keyword))
        texts = F.filter(F.transform(own, trim_ws), lambda s: s != "")
        return F.when(cut.contains(f"\n{keyword}\n"), nullif_empty(F.array_join(texts, " ")))

    return let(marked, lambda cut: let(F.split(cut, "\n"), lambda pieces: F.struct(
        nullif_empty(trim_ws(F.get(pieces, 0))).alias("initial_description"),
        *[merged(cut, pieces, keyword).alias(key) for keyword, key in zip(REMARK_KEYWORDS, REMARK_KEYS)])))


def _groups(full: Column, pattern: str, n: int, build) -> Column:
    """``build`` applied to the ``n`` groups of the match ``full``, which is searched once for all of them."""
    joined = F.regexp_replace(full, pattern, "\n".join(f"${i}" for i in range(1, n + 1)))
    return let(F.split(joined, "\n"), lambda g: build([F.get(g, i) for i in range(n)]))


def _coordinate(value: Column, hemi: Column, negative: str) -> Column:
    v = F.when(value.rlike(COORDINATE_NUMBER), value.try_cast("double"))
    return no_neg_zero(F.when(hemi == negative, -v).otherwise(v))


def _bad_number(c: Column) -> Column:
    return F.coalesce(~c.rlike(COORDINATE_NUMBER), F.lit(False))


def point_remark(seg: Column) -> Column:
    """REL or SPG segment: day/time, signed position and leftover description.

    Every copy of the matched time is removed, then the position is searched
    and every copy of it removed; the trimmed rest is the description.
    ``bad`` is set when the position numbers cannot be read (for example
    ``1.2.3N``), which makes the whole message fatal.
    """
    def with_time(time_s: Column) -> Column:
        after = F.when(time_s.isNotNull(), trim_ws(F.replace(seg, time_s, F.lit("")))).otherwise(seg)
        return let(after, lambda after_time: with_position(time_s, after_time))

    def with_position(time_s: Column, after_time: Column) -> Column:
        return let(_first(after_time, POSITION_PATTERN), lambda full: build(time_s, after_time, full))

    def build(time_s: Column, after_time: Column, full: Column) -> Column:
        return _groups(full, POSITION_PATTERN, 4, lambda g: fields(time_s, after_time, full, g))

    def fields(time_s: Column, after_time: Column, full: Column, g: list[Column]) -> Column:
        rest = F.when(full.isNotNull(), trim_ws(F.replace(after_time, full, F.lit("")))).otherwise(after_time)
        bad = full.isNotNull() & (_bad_number(g[0]) | _bad_number(g[2]))
        return F.struct(
            time_s.alias("time_string"),
            to_int(sl(time_s, 0, 2)).alias("time_day"),
            to_int(sl(time_s, 3, 5)).alias("time_hour_utc"),
            to_int(sl(time_s, 5, 7)).alias("time_minute_utc"),
            F.when(full.isNotNull(), _coordinate(g[0], g[1], "S")).alias("latitude"),
            F.when(full.isNotNull(), _coordinate(g[2], g[3], "W")).alias("longitude"),
            nullif_empty(rest).alias("description"),
            F.coalesce(bad, F.lit(False)).alias("bad"),
        )

    time_first = nullif_empty(F.regexp_extract(seg, TIME_DAY_PATTERN, 1))
    return F.when(seg.isNotNull(), let(time_first, with_time))


def _first(text: Column, pattern: str) -> Column:
    """The first match of a pattern that never matches an empty text, NULL without one."""
    return nullif_empty(F.regexp_extract(text, pattern, 0))


def _matched(seg: Column, pattern: str, n_groups: int, build) -> Column:
    """Apply ``build`` to the capture groups of the first match, NULL without one."""
    def on_match(full: Column) -> Column:
        return F.when(full.isNotNull(), _groups(full, pattern, n_groups, build))

    return F.when(seg.isNotNull(), let(_first(seg, pattern), on_match))


def mbl_wnd(seg: Column) -> Column:
    return _matched(seg, MBL_WND_PATTERN, 4, lambda g: F.struct(
        g[0].alias("time_utc_string"),
        to_int(g[1]).alias("wind_direction_deg"),
        to_int(g[2]).alias("wind_speed_kt"),
        to_long(g[3]).alias("altitude_feet"),
    ))


def aev(seg: Column) -> Column:
    return _matched(seg, AEV_PATTERN, 5, lambda g: F.struct(
        g[0].alias("time_utc_string"),
        _coordinate(g[1], g[2], "S").alias("latitude"),
        _coordinate(g[3], g[4], "W").alias("longitude"),
        (_bad_number(g[1]) | _bad_number(g[3])).alias("bad"),
    ))


def dlm_wnd(seg: Column) -> Column:
    return _matched(seg, DLM_WND_PATTERN, 3, lambda g: F.struct(
        to_int(g[0]).alias("wind_direction_deg"),
        to_long(g[1]).alias("wind_speed_kt"),
        to_long(g[2]).alias("altitude_feet"),
    ))


def wl(seg: Column) -> Column:
    return _matched(seg, WL_PATTERN, 3, lambda g: F.struct(
        to_long(g[0]).alias("altitude_feet"),
        to_int(g[1]).alias("wind_direction_deg"),
        to_long(g[2]).alias("wind_speed_kt"),
    ))


def eyewall(seg: Column) -> Column:
    return _matched(seg, EYEWALL_PATTERN, 2, lambda g: F.struct(
        g[0].alias("time_utc_string"),
        to_long(g[1]).alias("altitude_feet"),
    ))


def remark_line(l: Column) -> Column:
    """Segments and parsed fields of one routed 62626 line."""
    return let(remark_segments(l["line"]), lambda s: _remark_fields(l["line_no"], s))


def _remark_fields(line_no: Column, s: Column) -> Column:
    def build(rel: Column, spg: Column, ae: Column) -> Column:
        bad = (F.coalesce(rel["bad"], F.lit(False)) | F.coalesce(spg["bad"], F.lit(False))
               | F.coalesce(ae["bad"], F.lit(False)))
        return F.struct(
            line_no.alias("line_no"),
            s.alias("seg"),
            rel.alias("rel"),
            spg.alias("spg"),
            mbl_wnd(s["mbl_wnd"]).alias("mbl_wnd"),
            ae.alias("aev"),
            dlm_wnd(s["dlm_wnd"]).alias("dlm_wnd"),
            wl(s["wl"]).alias("wl"),
            eyewall(s["eyewall"]).alias("eyewall"),
            bad.alias("bad"),
        )

    return let(point_remark(s["rel"]), lambda rel: let(
        point_remark(s["spg"]), lambda spg: let(aev(s["aev"]), lambda ae: build(rel, spg, ae))))
