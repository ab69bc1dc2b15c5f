"""Hand-traced bulletins decoded end to end.

Every message here is made up for the test; the expected values are traced
by hand from the decoding rules.
"""

import pytest
from pyspark.sql import functions as F

from sondeflow.operators import items as it
from sondeflow.operators import tables as tb
from sondeflow.operators.decode import decode_messages

G1_URI = "https://archive.example.org/recon/REPNT3-KNHC.202401232347.txt"
G1 = """000
UZNT13 KNHC 232347
XXAA 73231 99263 70899 08169
10000 26405 27015 08500 18203 00000 70000 05212 99925
99012 26456 27015
88150 65112 27045 =
77200 27085 41015=
XXBB 73238 99263 70899 08169
00012 26405 11850 18213
21212 00012 27015 11850 28030
31313 09608 82312
61616 AF305 0303A ALPHA OB 05 CCA
62626 CENTER MBL WND 2312Z 270/15 KNOTS AT 500 FEET AEV 2310Z 26.3N 89.9W PSN DLM WND 265/20 at 5000 FT WL 150 FT 270/14 REL 23/2312Z 26.35N 89.96W SPG 23/2317Z 26.36N 89.94W SPLASH EYEWALL 2315Z, 700 ft"""

G2_URI = "file:///data/REPNT3-KNHC.202405051723.txt"
G2 = """000
UZNT13 KNHC 051723
XXAA 55171 99263 70899 08169 99012 26456 27015 00106 25656 27517
92790 20244 28019 85520 16456 28522 88999 77999
31313 09608 81710
61616 AF305 01WSW OB 05
62626 MBL WND 27015 AEV 33304 DLM WND 26520 012696 WL150 27014 083 REL 2635N08996W 171012 SPG 263
6N08994W 171538 =
XXBB 55178 99263 70899 08169 00012 26456 11850 16456
21212 00012 27015 11850 28522
22700 29010 33650 29525"""


def _decoded(spark, rows):
    df = spark.createDataFrame(rows, "uri string, message string, read_error string")
    return decode_messages(df)


@pytest.fixture(scope="module")
def golden(spark):
    return _decoded(spark, [(G1_URI, G1, None), (G2_URI, G2, None)]).cache()


def _rows(df, *order):
    return [r.asDict(recursive=True) for r in df.orderBy(*order).collect()]


def test_g1_observations(golden):
    obs = tb.observations(golden).filter(F.col("uri") == G1_URI)
    got = [(r["level_type"], r["level_number"], r["pressure_mb"], r["height_m"], r["temperature_c"],
            r["dew_point_depression_c"], r["wind_direction_deg"], r["wind_speed_kt"])
           for r in _rows(obs, "level_pos")]
    assert got == [
        ("mandatory_level_A", None, 1000.0, None, 26.4, 0.5, 270, 15),
        ("mandatory_level_A", None, 850.0, None, 18.2, 0.3, 0, 0),
        ("mandatory_level_A", None, None, 700000.0, -5.2, 0.2, None, 25),
        ("significant_temp_humidity_B", 0, 12.0, None, 26.4, 0.5, None, None),
        ("significant_temp_humidity_B", 11, 850.0, None, -18.2, 0.3, None, None),
        ("significant_wind_B", 0, 12.0, None, None, None, 270, 15),
        ("significant_wind_B", 11, 850.0, None, None, None, 280, 30),
        ("tropopause_A", None, 150.0, None, -65.1, 0.2, 270, 45),
        ("max_wind_A", None, 200.0, None, None, None, 270, 85),
    ]


def test_g1_header_system_mission(golden):
    pos = {r["part"]: r for r in _rows(tb.launch_positions(golden).filter(F.col("uri") == G1_URI), "part")}
    for part, ind in (("A", 1), ("B", 8)):
        p = pos[part]
        assert (p["hour"], p["id_indicator"], p["latitude"], p["quadrant"], p["longitude"],
                p["marsden_square"], p["ula"], p["ulo"]) == (23, ind, 26.3, 7, -89.9, 81, 6, 9)
    sys_ = _rows(tb.sounding_systems(golden).filter(F.col("uri") == G1_URI), "uri")[0]
    assert sys_["solar_ir_correction_description"] == "No correction"
    assert sys_["radiosonde_system_description"] == "Descending radiosonde"
    assert sys_["tracking_technique_description"] == "Automatic satellite navigation"
    assert (sys_["launch_time_indicator"], sys_["launch_hour_utc"], sys_["launch_minute_utc"]) == (8, 23, 12)
    mw = _rows(tb.max_wind_levels(golden).filter(F.col("uri") == G1_URI), "uri")[0]
    assert (mw["indicator"], mw["shear_below_kt"], mw["shear_above_kt"]) == ("77", 10, 15)
    m = _rows(tb.mission_info(golden).filter(F.col("uri") == G1_URI), "uri")[0]
    assert (m["aircraft_identifier"], m["flight_mission_id"], m["storm_name"], m["observation_indicator"],
            m["storm_number"], m["additional_info"]) == ("AF305", "0303A", "ALPHA", "OB", "05", "CCA")


def test_g1_remarks(golden):
    g = golden.filter(F.col("uri") == G1_URI)
    assert _rows(tb.boundary_layer_winds(g), "uri")[0] == {
        "uri": G1_URI, "time_utc_string": "2312Z", "wind_direction_deg": 270, "wind_speed_kt": 15,
        "altitude_feet": 500}
    aev = _rows(tb.aircraft_eye_fixes(g), "uri")[0]
    assert (aev["time_utc_string"], aev["latitude"], aev["longitude"]) == ("2310Z", 26.3, -89.9)
    dlm = _rows(tb.dlm_winds(g), "uri")[0]
    assert (dlm["wind_direction_deg"], dlm["wind_speed_kt"], dlm["altitude_feet"]) == (265, 20, 5000)
    wl = _rows(tb.wind_level_remarks(g), "uri")[0]
    assert (wl["altitude_feet"], wl["wind_direction_deg"], wl["wind_speed_kt"]) == (150, 270, 14)
    pts = {r["kind"]: r for r in _rows(tb.release_splash_points(g), "kind")}
    assert (pts["rel"]["time_day"], pts["rel"]["time_hour_utc"], pts["rel"]["time_minute_utc"],
            pts["rel"]["latitude"], pts["rel"]["longitude"], pts["rel"]["description"]) == (
        23, 23, 12, 26.35, -89.96, None)
    assert (pts["spg"]["time_minute_utc"], pts["spg"]["latitude"], pts["spg"]["longitude"],
            pts["spg"]["description"]) == (17, 26.36, -89.94, "SPLASH")
    ew = _rows(tb.eyewall_remarks(g), "uri")[0]
    assert (ew["time_utc_string"], ew["altitude_feet"]) == ("2315Z", 700)
    rep = _rows(tb.report_summary(tb.decode_reports(g)), "uri")[0]
    assert rep["initial_description"] == "CENTER"


def test_g1_item_and_issues(golden):
    items = _rows(it.stac_items(golden.filter(F.col("uri") == G1_URI)), "uri")
    assert items[0]["id"] == "UZNT13-KNHC-2024-01-23T23-47-00Z-dropsonde"
    assert items[0]["bbox"] == [-89.9, 26.3, -89.9, 26.3]
    issues = _rows(tb.decode_issues(golden.filter(F.col("uri") == G1_URI)), "line_no")
    assert [(r["line_no"], r["stage"], r["severity"]) for r in issues] == [(4, "mandatory", "warning")]


def test_g2_operational_layout(golden):
    g = golden.filter(F.col("uri") == G2_URI)
    pos = _rows(tb.launch_positions(g).filter(F.col("part") == "A"), "uri")[0]
    assert (pos["latitude"], pos["longitude"], pos["hour"]) == (26.3, -89.9, 17)
    assert tb.mandatory_levels(g).count() == 0
    assert tb.tropopause_levels(g).count() == 0
    assert tb.max_wind_levels(g).count() == 0
    wind = [(r["level_number"], r["pressure_mb"], r["wind_direction_deg"], r["wind_speed_kt"])
            for r in _rows(tb.significant_wind_levels(g), "level_pos")]
    assert wind == [(0, 12.0, 270, 15), (11, 850.0, 285, 22)]
    temp = [(r["level_number"], r["pressure_mb"], r["temperature_c"], r["dew_point_depression_c"])
            for r in _rows(tb.significant_temp_levels(g), "level_pos")]
    assert temp == [(22, 700.0, -29.0, 0.0)]
    m = _rows(tb.mission_info(g), "uri")[0]
    assert (m["storm_name"], m["additional_info"], m["observation_indicator"], m["storm_number"]) == (
        "OB", "05", None, None)
    pts = {r["kind"]: r["description"] for r in _rows(tb.release_splash_points(g), "kind")}
    assert pts == {"rel": "2635N08996W 171012", "spg": "263"}
    assert tb.boundary_layer_winds(g).count() == 0
    issues = [(r["line_no"], r["stage"]) for r in _rows(tb.decode_issues(g), "line_no")]
    assert issues == [(10, "sig_temp")]


def _one(spark, message, uri="https://h/r/REPNT3-KNHC.202401010000.txt"):
    return _decoded(spark, [(uri, message, None)])


HEAD = "000\nUZNT13 KNHC 010000\n"


@pytest.mark.parametrize("group,pressure,height", [
    ("59999", 5999.9, None), ("60000", None, 600000.0), ("89999", None, 899990.0), ("99000", 18900.0, None)])
def test_pressure_height_groups(spark, group, pressure, height):
    d = _one(spark, HEAD + f"XXAA 01001 99263 70899 08169\n{group} 00010 27015")
    r = _rows(tb.mandatory_levels(d), "level_pos")[0]
    assert (r["pressure_mb"], r["height_m"], r["temperature_c"]) == (pressure, height, 0.0)


def test_temperature_and_wind_groups(spark):
    d = _one(spark, HEAD + "XXAA 01001 99263 70899 08169\n10000 26420 27015 85000 00010 99910 70000 00000 45010")
    got = [(r["temperature_c"], r["wind_direction_deg"], r["wind_speed_kt"]) for r in _rows(tb.mandatory_levels(d), "level_pos")]
    assert got == [(0.0, None, 10), (0.0, 450, 10)]


@pytest.mark.parametrize("quadrant,lat,lon", [(1, 26.3, 89.9), (3, -26.3, 89.9), (5, -26.3, -89.9), (7, 26.3, -89.9)])
def test_quadrant_signs(spark, quadrant, lat, lon):
    d = _one(spark, HEAD + f"XXAA 01001 99263 {quadrant}0899 08169")
    r = _rows(tb.launch_positions(d), "part")[0]
    assert (r["latitude"], r["longitude"]) == (lat, lon)


def test_partial_and_fatal_positions(spark):
    rows = [
        ("https://h/a/X-K.202401010000.txt", HEAD + "XXAA 7323/ 99263 70899 08169", None),
        ("https://h/b/X-K.202401010000.txt", HEAD + "XXAA 73231 99263 5//// 08169", None),
        ("https://h/c/X-K.202401010000.txt", HEAD + "XXAA 7323 99263 70899 08169", None),
        ("https://h/d/X-K.202401010000.txt", HEAD + "62626 REL 1.2.3N 4.5W", None),
        ("https://h/e/latest", HEAD, None),
        ("https://h/f/latest.txt", HEAD, None),
        ("https://h/g/X-K.202401010000.txt", None, "HTTP 404"),
    ]
    d = _decoded(spark, rows)
    pos = {r["uri"]: r for r in _rows(tb.launch_positions(d), "uri")}
    a = pos["https://h/a/X-K.202401010000.txt"]
    assert a["hour"] == 23 and a["id_indicator"] is None and a["latitude"] is None
    b = pos["https://h/b/X-K.202401010000.txt"]
    assert (b["latitude"], b["quadrant"], b["longitude"], b["marsden_square"]) == (26.3, 5, None, None)
    assert "https://h/c/X-K.202401010000.txt" not in pos
    fatal = {r["uri"]: r["stage"] for r in _rows(tb.decode_issues(d).filter(F.col("severity") == "fatal"), "uri")}
    assert fatal == {
        "https://h/c/X-K.202401010000.txt": "position",
        "https://h/d/X-K.202401010000.txt": "remarks",
        "https://h/e/latest": "time",
        "https://h/g/X-K.202401010000.txt": "read",
    }
    times = {r["uri"]: (r["message_date"], r["fatal"]) for r in _rows(tb.message_times(d), "uri")}
    assert times["https://h/f/latest.txt"] == (None, False)
    assert times["https://h/e/latest"] == (None, True)


def test_routing_edge_cases(spark):
    d = _one(spark, HEAD + "XXAA 01001 99263 70899 08169\n88150 65112 27045\n88999 77999\n66200 27085\n10000 ///// 27015")
    mand = _rows(tb.mandatory_levels(d), "level_pos")
    assert [r["height_m"] for r in mand] == [881500.0]
    trop = _rows(tb.tropopause_levels(d), "uri")
    assert trop[0]["not_observed"] is True
    mw = _rows(tb.max_wind_levels(d), "uri")[0]
    assert (mw["indicator"], mw["pressure_mb"], mw["shear_below_kt"]) == ("66", 200.0, None)


def test_part_b_edge_cases(spark):
    d = _one(spark, HEAD + "XXBB 01008 99263 70899 08169\n21212 00012 27015 11810\n21212 00012 ///// 11850 28030")
    temp = [(r["level_number"], r["pressure_mb"], r["temperature_c"], r["dew_point_depression_c"])
            for r in _rows(tb.significant_temp_levels(d), "level_pos")]
    assert temp == [(21, 212.0, 0.0, 0.2), (27, 15.0, -11.8, 0.0)]
    wind = [(r["level_number"], r["wind_direction_deg"]) for r in _rows(tb.significant_wind_levels(d), "level_pos")]
    assert wind == [(11, 280)]
    assert [r["stage"] for r in _rows(tb.decode_issues(d), "line_no")] == ["item", "sig_wind"]


def test_system_and_mission_edge_cases(spark):
    d = _one(spark, HEAD + "31313 09608 82312\n31313 29904 80105\n61616 NOAA9 01WSW IOP3 ALPHA OB 12")
    s = _rows(tb.sounding_systems(d), "uri")[0]
    assert (s["solar_ir_correction_description"], s["radiosonde_system_description"],
            s["tracking_technique_description"]) == ("Unknown or not applicable", "Unknown or not specified", "GPS")
    m = _rows(tb.mission_info(d), "uri")[0]
    assert (m["intensive_observation_period"], m["storm_number"], m["additional_info"], m["storm_name"]) == (
        "IOP3", "12", "ALPHA", None)


def test_remark_segments(spark):
    d = _one(spark, HEAD + "62626 SONDE RELEASED\n62626 REL A SPG REL B")
    segs = [(r["line_no"], r["key"], r["text"]) for r in _rows(tb.remark_segments(d), "line_no", "key")]
    assert segs == [(2, "initial_description", "SONDE"), (2, "rel", "EASED"), (3, "rel", "A B")]
    pts = {r["kind"]: r["description"] for r in _rows(tb.release_splash_points(d), "kind")}
    assert pts == {"rel": "A B"}
