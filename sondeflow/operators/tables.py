"""Single-purpose tables cut from the decoded messages.

Every function here takes the output of
:func:`sondeflow.operators.decode.decode_messages` (one row per uri) and
returns a flat table.  All of them are row-local projections, filters and
``explode``s: none adds a shuffle, so each runs in the same stage as the
scan and decode.  Tables about a report skip unreadable and fatal messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.core import built_once
from ..functions.remarks import REMARK_KEYS
from .decode import MANDATORY_FIELDS, SIG_TEMP_FIELDS, SIG_WIND_FIELDS, issue_rows, present, usable

LEVEL_TYPES = [
    "mandatory_level_A",
    "significant_temp_humidity_B",
    "significant_wind_B",
    "tropopause_A",
    "max_wind_A",
]

OBSERVATION_FIELDS = [
    ("level_number", "int"),
    ("pressure_mb", "double"),
    ("height_m", "double"),
    ("temperature_c", "double"),
    ("dew_point_depression_c", "double"),
    ("wind_direction_deg", "int"),
    ("wind_speed_kt", "int"),
]


def message_times(decoded: DataFrame) -> DataFrame:
    """File name, file time and the no-dot fatal flag of every message, failed reads included."""
    return decoded.select(
        "uri", "filename", "message_date", (~F.col("has_dot")).alias("fatal"))


def message_lines(decoded: DataFrame) -> DataFrame:
    """One row per non-blank line of every readable message, with part and kind."""
    return decoded.filter(F.col("readable")).select(
        "uri", F.inline("routed")
    ).select("uri", F.col("line_no").cast("int"), "part", "kind", "line")


def bulletin_headers(decoded: DataFrame) -> DataFrame:
    return usable(decoded).select(
        "uri", "hdr.sonde_serial", "hdr.wmo_header", "hdr.icao_originator",
        "hdr.transmission_date_time_group")


def launch_positions(decoded: DataFrame) -> DataFrame:
    """One row per message and part (A, B) that has a position line."""
    fields = ["hour", "id_indicator", "latitude", "quadrant", "longitude",
              "marsden_square", "ula", "ulo"]
    parts = F.array(
        F.when(F.col("has_part_a"), F.struct(F.lit("A").alias("part"), *[F.col("pos_a")[f].alias(f) for f in fields])),
        F.when(F.col("has_part_b"), F.struct(F.lit("B").alias("part"), *[F.col("pos_b")[f].alias(f) for f in fields])),
    )
    return (
        usable(decoded)
        .select("uri", F.explode(F.array_compact(parts)).alias("p"))
        .select("uri", "p.*")
    )


def sounding_systems(decoded: DataFrame) -> DataFrame:
    return present(usable(decoded), "system", ["uri"])


def _levels(decoded: DataFrame, col: str, fields: list[str]) -> DataFrame:
    # An outer explode, since Spark would test a plain one's input by decoding the bulletin again.
    return (
        usable(decoded)
        .select("uri", F.posexplode_outer(col).alias("level_pos", "lv"))
        .filter(F.col("lv").isNotNull())
        .select("uri", F.col("level_pos").cast("int"), *[F.col("lv")[f].alias(f) for f in fields])
    )


def mandatory_levels(decoded: DataFrame) -> DataFrame:
    return _levels(decoded, "mandatory", MANDATORY_FIELDS)


def significant_temp_levels(decoded: DataFrame) -> DataFrame:
    return _levels(decoded, "sig_temp", SIG_TEMP_FIELDS)


def significant_wind_levels(decoded: DataFrame) -> DataFrame:
    return _levels(decoded, "sig_wind", SIG_WIND_FIELDS)


def tropopause_levels(decoded: DataFrame) -> DataFrame:
    return present(usable(decoded), "tropopause", ["uri"])


def max_wind_levels(decoded: DataFrame) -> DataFrame:
    return present(usable(decoded), "max_wind", ["uri"])


def mission_info(decoded: DataFrame) -> DataFrame:
    return present(usable(decoded), "mission", ["uri"])


def remark_segments(decoded: DataFrame) -> DataFrame:
    """One row per remarks line and keyword segment (initial text included)."""
    keys = ["initial_description", *REMARK_KEYS]
    segs = F.array_compact(F.array(*[
        F.when(F.col("r.seg")[k].isNotNull(),
               F.struct(F.lit(k).alias("key"), F.col("r.seg")[k].alias("text")))
        for k in keys
    ]))
    return (
        usable(decoded)
        .select("uri", F.explode_outer("rem_lines").alias("r"))
        .filter(F.col("r").isNotNull())
        .select("uri", F.col("r.line_no").cast("int").alias("line_no"), F.explode(segs).alias("s"))
        .select("uri", "line_no", "s.key", "s.text")
    )


def release_splash_points(decoded: DataFrame) -> DataFrame:
    fields = ["time_string", "time_day", "time_hour_utc", "time_minute_utc",
              "latitude", "longitude", "description"]
    kinds = F.array_compact(F.array(*[
        F.when(F.col(f"remarks.{k}_parsed").isNotNull(),
               F.struct(F.lit(k).alias("kind"),
                        *[F.col(f"remarks.{k}_parsed")[f].alias(f) for f in fields]))
        for k in ("rel", "spg")
    ]))
    return usable(decoded).select("uri", F.explode(kinds).alias("k")).select("uri", "k.*")


def _remark(decoded: DataFrame, key: str, fields: list[str]) -> DataFrame:
    col = F.col(f"remarks.{key}_parsed")
    picked = F.when(col.isNotNull(), F.struct(*[col[f].alias(f) for f in fields]))
    return usable(decoded).select("uri", F.inline(F.array_compact(F.array(picked))))


def boundary_layer_winds(decoded: DataFrame) -> DataFrame:
    return _remark(decoded, "mbl_wnd",
                   ["time_utc_string", "wind_direction_deg", "wind_speed_kt", "altitude_feet"])


def aircraft_eye_fixes(decoded: DataFrame) -> DataFrame:
    return _remark(decoded, "aev", ["time_utc_string", "latitude", "longitude"])


def dlm_winds(decoded: DataFrame) -> DataFrame:
    return _remark(decoded, "dlm_wnd", ["wind_direction_deg", "wind_speed_kt", "altitude_feet"])


def wind_level_remarks(decoded: DataFrame) -> DataFrame:
    return _remark(decoded, "wl", ["altitude_feet", "wind_direction_deg", "wind_speed_kt"])


def eyewall_remarks(decoded: DataFrame) -> DataFrame:
    return _remark(decoded, "eyewall", ["time_utc_string", "altitude_feet"])


def decode_reports(decoded: DataFrame) -> DataFrame:
    """The nested report of every usable message (see the README for its layout)."""
    header = F.struct(
        "hdr.*",
        *[F.col("pos_a")[f].alias(f"part_a_{f}") for f in _POS],
        *[F.col("pos_b")[f].alias(f"part_b_{f}") for f in _POS],
    )
    remarks = F.struct(
        F.col("mission.mission_info").alias("mission_info"),
        F.col("mission").dropFields("mission_info").alias("mission_info_parsed"),
        F.col("remarks.initial_description").alias("initial_description"),
        *[_drop_bad(F.col(f"remarks.{k}_parsed"), k).alias(f"{k}_parsed") for k in REMARK_KEYS],
    )
    return usable(decoded).select(
        "uri",
        "message_date",
        header.alias("header"),
        F.col("mandatory").alias("part_a_mandatory_levels"),
        F.col("tropopause").alias("part_a_tropopause"),
        _nested_max_wind(F.col("max_wind")).alias("part_a_max_wind"),
        F.col("system").alias("part_a_sounding_system"),
        F.col("sig_temp").alias("part_b_significant_temp_humidity"),
        F.col("sig_wind").alias("part_b_significant_wind"),
        remarks.alias("remarks"),
    )


_POS = ["hour", "id_indicator", "latitude", "quadrant", "longitude", "marsden_square", "ula", "ulo"]


def _nested_max_wind(mw):
    """Maximum wind with its shear as a nested ``vertical_wind_shear`` struct (NULL without shear)."""
    shear = F.when(mw["shear_below_kt"].isNotNull() | mw["shear_above_kt"].isNotNull(), F.struct(
        mw["shear_below_kt"].alias("below_max_wind_kt"), mw["shear_above_kt"].alias("above_max_wind_kt")))
    return F.when(mw.isNotNull(), F.struct(
        mw["not_observed"].alias("not_observed"), mw["indicator"].alias("indicator"),
        mw["pressure_mb"].alias("pressure_mb"), mw["wind_direction_deg"].alias("wind_direction_deg"),
        mw["wind_speed_kt"].alias("wind_speed_kt"), shear.alias("vertical_wind_shear")))


def _drop_bad(c, key: str):
    return c.dropFields("bad") if key in ("rel", "spg", "aev") else c


def report_summary(reports: DataFrame) -> DataFrame:
    """Flat top-level view of ``decode_reports``: one scalar column per headline field."""
    return reports.select(
        "uri", "message_date", "header.wmo_header", "header.icao_originator",
        F.col("header.part_a_latitude").alias("part_a_latitude"),
        F.col("header.part_a_longitude").alias("part_a_longitude"),
        F.size("part_a_mandatory_levels").alias("n_mandatory"),
        F.size("part_b_significant_temp_humidity").alias("n_sig_temp"),
        F.size("part_b_significant_wind").alias("n_sig_wind"),
        F.col("remarks.mission_info_parsed.storm_name").alias("storm_name"),
        F.col("remarks.initial_description").alias("initial_description"),
    )


def decode_issues(decoded: DataFrame) -> DataFrame:
    """Quarantine table: one row per (uri, line, stage) issue, severity warning or fatal."""
    return (
        decoded.select("uri", F.inline(F.array_distinct(issue_rows())))
        .select("uri", F.col("line_no").cast("int"), "stage", "severity")
    )


@built_once
def level_rows() -> F.Column:
    """All observed levels of a decoded message as one array, in the order of :data:`LEVEL_TYPES`."""
    def as_obs(level_type: str, lv) -> F.Column:
        return F.struct(
            F.lit(level_type).alias("level_type"),
            *[(lv[name] if name in _present(level_type) else F.lit(None)).cast(t).alias(name)
              for name, t in OBSERVATION_FIELDS],
        )

    def single(col: str, level_type: str) -> F.Column:
        """The one observed level of ``col`` as an array, empty for a marker or none."""
        observed = F.col(col).isNotNull() & ~F.col(col)["not_observed"]
        return F.when(observed, F.array(as_obs(level_type, F.col(col)))).otherwise(F.array())

    return F.concat(
        F.transform("mandatory", lambda v: as_obs("mandatory_level_A", v)),
        F.transform("sig_temp", lambda v: as_obs("significant_temp_humidity_B", v)),
        F.transform("sig_wind", lambda v: as_obs("significant_wind_B", v)),
        single("tropopause", "tropopause_A"),
        single("max_wind", "max_wind_A"),
    )


def observations(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per decoded level, in the order mandatory, sig temp, sig wind, tropopause, max wind.

    Not-observed markers are left out.  The five level lists are concatenated
    into one array of a common struct and exploded once, which is the union of
    the five level tables without a second scan.
    """
    keep = ["uri", "message_date", *(extra or [])]
    return (
        usable(decoded)
        .select(*keep, "hdr", "system", "mission", F.posexplode(level_rows()).alias("level_pos", "o"))
        .select(
            *keep,
            F.col("o.level_type"),
            F.col("level_pos").cast("int"),
            *[F.col("o")[name].alias(name) for name, _ in OBSERVATION_FIELDS],
            F.col("hdr.wmo_header").alias("wmo_header"),
            F.col("hdr.icao_originator").alias("icao_originator"),
            F.col("system.radiosonde_system_description").alias("radiosonde_system_description"),
            F.col("mission.storm_name").alias("storm_name"),
        )
    )


def level_count() -> F.Column:
    """How many rows :func:`observations` gives for a decoded message."""
    lists = sum((F.size(c) for c in ("mandatory", "sig_temp", "sig_wind")), F.lit(0))
    single = sum((F.when(F.col(c).isNotNull() & ~F.col(c)["not_observed"], 1).otherwise(0)
                  for c in ("tropopause", "max_wind")), F.lit(0))
    return F.when(F.col("fatal"), 0).otherwise(lists + single).cast("long")


_LEVEL_FIELDS = {
    "mandatory_level_A": set(MANDATORY_FIELDS),
    "significant_temp_humidity_B": set(SIG_TEMP_FIELDS),
    "significant_wind_B": set(SIG_WIND_FIELDS),
    "tropopause_A": {"pressure_mb", "temperature_c", "dew_point_depression_c",
                     "wind_direction_deg", "wind_speed_kt"},
    "max_wind_A": {"pressure_mb", "wind_direction_deg", "wind_speed_kt"},
}


def _present(level_type: str) -> set[str]:
    return _LEVEL_FIELDS[level_type]
