"""Whole-message decoding as a row-local projection.

``decode_messages`` turns a messages table (one row per uri) into one wide
row per message.  Everything happens inside the row with built-in array
expressions: lines are routed once, each concern reads only its own lines,
and "last valid line wins" rules become ``filter`` plus ``try_element_at``.
There is no shuffle and no Python; unused columns are pruned by Catalyst, so
a job that needs only the mission pays only for routing and the fatal checks.

Fatal messages (unreadable, undatable file name, a position token too short,
an unreadable remark coordinate) keep their row with ``fatal = true`` so the
quarantine and issue tables can report them; every report-like job filters
them out with :func:`usable`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.core import built_once, last_non_null, nullif_empty, tokens
from ..functions.lines import file_time, of_kind, routed_lines, split_lines
from ..functions.remarks import REMARK_KEYS, mission, remark_line
from ..functions.sections import (
    max_wind_line,
    mandatory_line,
    position,
    sig_temp_line,
    sig_wind_line,
    sounding_system,
    tropopause_line,
)

POSITION_FIELDS = ["hour", "id_indicator", "latitude", "quadrant", "longitude",
                   "marsden_square", "ula", "ulo"]
SYSTEM_FIELDS = ["indicator_raw", "solar_ir_correction", "radiosonde_system_used",
                 "tracking_technique_status", "launch_time_indicator", "launch_hour_utc",
                 "launch_minute_utc", "solar_ir_correction_description",
                 "radiosonde_system_description", "tracking_technique_description"]


def _field(name: str):
    """One-argument lambda taking field ``name`` of an array element."""
    return lambda x: x[name]


def _readable(message: Column, read_error: Column, accept_empty: bool) -> Column:
    readable = read_error.isNull() & message.isNotNull()
    return readable if accept_empty else readable & (message != "")


def _levels(lines: Column) -> Column:
    """Valid levels of all lines, in line then group order."""
    return F.flatten(F.transform(lines, lambda x: x["levels"]))


def _bad_lines(lines: Column) -> Column:
    return F.transform(F.filter(lines, lambda x: x["bad"]), lambda x: x["line_no"])


def _issue(line_no: Column, stage: str) -> Column:
    return F.struct(line_no.cast("int").alias("line_no"), F.lit(stage).alias("stage"))


def _issues_at(line_nos: Column, stage: str) -> Column:
    return F.transform(line_nos, lambda n: _issue(n, stage))


def _last_kept(lines: Column, fields: list[str]) -> Column:
    last = F.try_element_at(F.filter(lines, lambda x: x["kept"]), F.lit(-1))
    return F.when(last.isNotNull(), F.struct(*[last[f].alias(f) for f in fields]))


TROPOPAUSE_FIELDS = ["not_observed", "pressure_mb", "temperature_c",
                     "dew_point_depression_c", "wind_direction_deg", "wind_speed_kt"]
MAX_WIND_FIELDS = ["not_observed", "indicator", "pressure_mb", "wind_direction_deg",
                   "wind_speed_kt", "shear_below_kt", "shear_above_kt"]
MANDATORY_FIELDS = ["pressure_mb", "height_m", "temperature_c", "dew_point_depression_c",
                    "wind_direction_deg", "wind_speed_kt"]
SIG_TEMP_FIELDS = ["level_number", "pressure_mb", "temperature_c", "dew_point_depression_c"]
SIG_WIND_FIELDS = ["level_number", "pressure_mb", "wind_direction_deg", "wind_speed_kt"]


def decode_messages(messages: DataFrame, fallback_time: str | None = None, accept_empty: bool = False) -> DataFrame:
    """Decode every message of a ``uri, message, read_error`` table.

    Extra input columns (``fetched_at``, ``fetch_count``) are carried along.
    A file name with a dot but no valid time gives a NULL ``message_date``
    (and a warning), or ``fallback_time`` (a UTC timestamp text) when given.
    An empty text counts as a failed read, or with ``accept_empty`` as a report
    without any section.
    """
    extra = [c for c in messages.columns if c not in ("uri", "message", "read_error")]
    lines, routed, sections, report, fatal_columns, fatal = _decode_columns(fallback_time, accept_empty)
    decoded = messages.select("uri", "message", "read_error", *extra, *lines).select("*", *routed).select("*", *sections)
    decoded = decoded.select("uri", "message", "read_error", *extra, "readable", "routed", "rem_lines", *report)
    return decoded.select("*", *fatal_columns).withColumn("fatal", fatal)


@built_once
def _decode_columns(fallback_time: str | None, accept_empty: bool) -> tuple:
    """The columns that each step of :func:`decode_messages` adds."""
    readable = _readable(F.col("message"), F.col("read_error"), accept_empty)
    lines = [
        readable.alias("readable"),
        file_time(F.col("uri")).alias("ft"),
        F.when(readable, split_lines(F.col("message"))).alias("lines0"),
    ]
    routed = [routed_lines(F.col("lines0")).alias("routed")]
    r = F.col("routed")
    pos_lines = of_kind(r, "position")
    sections = [
        F.transform(F.filter(pos_lines, lambda l: l["line"].startswith("XXAA")), position).alias("pos_a_lines"),
        F.transform(F.filter(pos_lines, lambda l: l["line"].startswith("XXBB")), position).alias("pos_b_lines"),
        F.transform(of_kind(r, "system"), sounding_system).alias("sys_lines"),
        F.transform(of_kind(r, "mandatory"), mandatory_line).alias("mand_lines"),
        F.transform(of_kind(r, "tropopause"), tropopause_line).alias("trop_lines"),
        F.transform(of_kind(r, "max_wind"), max_wind_line).alias("maxw_lines"),
        F.transform(of_kind(r, "sig_temp"), sig_temp_line).alias("sigt_lines"),
        F.transform(of_kind(r, "sig_wind"), sig_wind_line).alias("sigw_lines"),
        F.try_element_at(F.transform(of_kind(r, "mission"), lambda l: l["line"]), F.lit(-1)).alias("mission_line"),
        F.transform(of_kind(r, "remarks"), remark_line).alias("rem_lines"),
    ]

    def pos_struct(col: str) -> Column:
        lines = F.col(col)
        return F.struct(*[last_non_null(F.transform(lines, _field(f))).alias(f)
                          for f in POSITION_FIELDS])

    line1 = tokens(F.coalesce(F.get(F.col("lines0"), 1), F.lit("")))
    has_hdr = F.size(line1) >= 3
    last_sys = F.try_element_at(F.filter("sys_lines", lambda s: s["valid"]), F.lit(-1))
    rem = F.col("rem_lines")

    def last_remark(key: str) -> Column:
        return last_non_null(F.transform(rem, _field(key)))

    remarks = F.struct(
        nullif_empty(F.array_join(
            F.transform(rem, lambda x: x["seg"]["initial_description"]), " ")).alias("initial_description"),
        *[last_remark(k).alias(f"{k}_parsed") for k in REMARK_KEYS],
    )
    fatal_pos = F.transform(F.filter("pos_a_lines", lambda p: p["fatal"]), lambda p: p["line_no"])
    fatal_pos_b = F.transform(F.filter("pos_b_lines", lambda p: p["fatal"]), lambda p: p["line_no"])
    fatal_rem = F.transform(F.filter(rem, lambda x: x["bad"]), lambda x: x["line_no"])
    first_pos = F.array_min(F.concat(fatal_pos, fatal_pos_b))
    first_rem = F.array_min(fatal_rem)

    report = [
        F.col("ft.filename").alias("filename"),
        F.col("ft.has_dot").alias("has_dot"),
        (F.coalesce(F.col("ft.message_date"), F.to_timestamp(F.lit(fallback_time)))
         if fallback_time else F.col("ft.message_date")).alias("message_date"),
        F.col("ft.message_date").isNull().alias("undated_name"),
        F.struct(
            F.get(F.col("lines0"), 0).alias("sonde_serial"),
            F.when(has_hdr, F.get(line1, 0)).alias("wmo_header"),
            F.when(has_hdr, F.get(line1, 1)).alias("icao_originator"),
            F.when(has_hdr, F.get(line1, 2)).alias("transmission_date_time_group"),
        ).alias("hdr"),
        pos_struct("pos_a_lines").alias("pos_a"),
        pos_struct("pos_b_lines").alias("pos_b"),
        (F.size("pos_a_lines") > 0).alias("has_part_a"),
        (F.size("pos_b_lines") > 0).alias("has_part_b"),
        F.when(last_sys.isNotNull(), F.struct(*[last_sys[f].alias(f) for f in SYSTEM_FIELDS])).alias("system"),
        _levels(F.col("mand_lines")).alias("mandatory"),
        _last_kept(F.col("trop_lines"), TROPOPAUSE_FIELDS).alias("tropopause"),
        _last_kept(F.col("maxw_lines"), MAX_WIND_FIELDS).alias("max_wind"),
        _levels(F.col("sigt_lines")).alias("sig_temp"),
        _levels(F.col("sigw_lines")).alias("sig_wind"),
        F.when(F.col("mission_line").isNotNull(), mission(F.col("mission_line"))).alias("mission"),
        (F.size(of_kind(r, "mission")) > 0).alias("has_mission"),
        (F.size(rem) > 0).alias("has_remarks"),
        remarks.alias("remarks"),
        F.concat(
            _issues_at(F.transform(F.filter("pos_a_lines", lambda p: p["warn"]), lambda p: p["line_no"]), "position"),
            _issues_at(F.transform(F.filter("pos_b_lines", lambda p: p["warn"]), lambda p: p["line_no"]), "position"),
            _issues_at(F.transform(F.filter("sys_lines", lambda s: s["warn"]), lambda s: s["line_no"]), "system"),
            _issues_at(_bad_lines(F.col("mand_lines")), "mandatory"),
            _issues_at(F.transform(F.filter("trop_lines", lambda s: s["warn"]), lambda s: s["line_no"]), "tropopause"),
            _issues_at(F.transform(F.filter("maxw_lines", lambda s: s["warn"]), lambda s: s["line_no"]), "max_wind"),
            _issues_at(_bad_lines(F.col("sigt_lines")), "sig_temp"),
            _issues_at(_bad_lines(F.col("sigw_lines")), "sig_wind"),
        ).alias("line_warnings"),
        first_pos.alias("fatal_pos_line"),
        first_rem.alias("fatal_rem_line"),
    ]

    fatal_line = F.least("fatal_pos_line", "fatal_rem_line")
    fatal_stage = (
        F.when(~F.col("readable"), F.lit("read"))
        .when(~F.col("has_dot"), F.lit("time"))
        .when(fatal_line.isNull(), F.lit(None).cast("string"))
        .when(fatal_line == F.col("fatal_pos_line"), F.lit("position"))
        .otherwise(F.lit("remarks"))
    )
    fatal_columns = [
        fatal_stage.alias("fatal_stage"),
        F.when(F.col("readable") & F.col("has_dot"), fatal_line).alias("fatal_line"),
    ]
    return lines, routed, sections, report, fatal_columns, F.col("fatal_stage").isNotNull()


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true, evaluated above the decode.

    A plain ``filter`` on a decoded column is pushed below the decode
    projections, and pushing substitutes the column's whole expression into
    the predicate, so the decode would run again for the test.  Exploding a
    zero- or one-element array is a generator that predicates are not pushed
    through, so the decode is evaluated once and the test reads its result.
    """
    flag = F.explode(F.when(F.coalesce(condition, F.lit(False)), F.array(F.lit(True)))
                     .otherwise(F.array().cast("array<boolean>")))
    return df.select("*", flag.alias("_keep")).drop("_keep")


def present(df: DataFrame, struct_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the fields of ``struct_col`` for rows where it is not NULL."""
    return df.select(*keep, F.inline(F.array_compact(F.array(F.col(struct_col)))))


def usable(decoded: DataFrame) -> DataFrame:
    """Messages that yield a report: readable and without a fatal issue."""
    return keep_rows(decoded, ~F.col("fatal"))


@built_once
def issue_rows() -> Column:
    """array<struct<line_no, stage, severity>> of one decoded message.

    A fatal message has exactly one issue, the fatal one.  Otherwise: an
    undatable file time, every invalid position, system or level line, and a
    missing Part A position (no item geometry).
    """
    warn = F.struct(F.lit(None).cast("int").alias("line_no"), F.lit("x").alias("stage"))
    time_w = F.when(F.col("undated_name"),
                    F.array(warn.withField("stage", F.lit("time"))))
    item_w = F.when(F.col("pos_a.latitude").isNull() | F.col("pos_a.longitude").isNull(),
                    F.array(warn.withField("stage", F.lit("item"))))
    empty = F.array().cast("array<struct<line_no:int,stage:string>>")
    warnings = F.concat(F.coalesce(time_w, empty), F.col("line_warnings"), F.coalesce(item_w, empty))
    fatal = F.array(F.struct(F.col("fatal_line").cast("int").alias("line_no"),
                             F.col("fatal_stage").alias("stage")))
    return F.when(F.col("fatal"), _with_severity(fatal, "fatal")).otherwise(
        _with_severity(warnings, "warning"))


def _with_severity(arr: Column, severity: str) -> Column:
    return F.transform(
        arr, lambda x: F.struct(x["line_no"].alias("line_no"), x["stage"].alias("stage"),
                                F.lit(severity).alias("severity")))
