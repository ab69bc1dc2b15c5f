"""Bulletins written from known values decode back to these values.  All of them are made up for the test."""

import random

import pytest

from sondeflow.operators import tables as tb
from sondeflow.operators.decode import decode_messages


def temperature(rng):
    """``(group, degrees, depression)``."""
    tenths, below, depression = rng.randrange(400), rng.randrange(2), rng.randrange(10)
    return f"{tenths:03}{below}{depression}", (-tenths if below else tenths) / 10, depression / 10


def wind(rng):
    """``(group, direction, speed)``."""
    direction, speed = rng.randrange(360), rng.randrange(100)
    return f"{direction:03}{speed:02}", direction, speed


def bulletin(rng, k):
    """``(uri, text, values)``: one bulletin and what each of its sections says."""
    hour, lat, lon = rng.randrange(24), rng.randrange(100, 400), rng.randrange(500, 950)
    mandatory, temps, winds = [], [], []
    lines = ["000", f"UZNT13 KNHC 23{hour:02}47", f"XXAA 73{hour:02}1 99{lat} 7{lon:04} 08169"]
    for _ in range(rng.randrange(1, 6)):
        pressure = rng.randrange(1, 600)
        t, degrees, depression = temperature(rng)
        w, direction, speed = wind(rng)
        lines.append(f"{pressure * 100:05} {t} {w}")
        mandatory.append((pressure * 10.0, degrees, depression, direction, speed))
    lines.append(f"XXBB 73{hour:02}8 99{lat} 7{lon:04} 08169")
    for _ in range(rng.randrange(1, 4)):
        number, pressure = 11 * rng.randrange(1, 10), rng.randrange(100, 1000)
        t, degrees, depression = temperature(rng)
        lines.append(f"{number:02}{pressure} {t}")
        temps.append((number, float(pressure), degrees, depression))
    groups = []
    for _ in range(rng.randrange(1, 4)):
        number, pressure = 11 * rng.randrange(1, 10), rng.randrange(100, 1000)
        w, direction, speed = wind(rng)
        groups.append(f"{number:02}{pressure} {w}")
        winds.append((number, float(pressure), direction, speed))
    mission = f"AF30{k % 10}", f"{k:02}01A", f"STORM{chr(65 + k % 26)}", f"{k % 30:02}"
    eye = rng.randrange(100, 400) / 10, rng.randrange(500, 950) / 10
    lines += ["21212 " + " ".join(groups), "61616 {} {} {} OB {}".format(*mission),
              f"62626 MBL WND {hour:02}12Z {winds[0][2]:03}/{winds[0][3]:02} KNOTS AT 500 FEET "
              f"AEV {hour:02}10Z {eye[0]}N {eye[1]}W PSN"]
    uri = f"https://h/r/REPNT3-KNHC.20240123{hour:02}47-{k}.txt"
    return uri, "\n".join(lines), {
        "position": (hour, lat / 10, -lon / 10), "mandatory": mandatory, "temps": temps, "winds": winds,
        "mission": mission, "boundary": (winds[0][2], winds[0][3], 500), "eye": (eye[0], -eye[1])}


@pytest.fixture(scope="module")
def written():
    rng = random.Random(11)
    return [bulletin(rng, k) for k in range(60)]


@pytest.fixture(scope="module")
def decoded(spark, written):
    rows = [(uri, text, None) for uri, text, _ in written]
    return decode_messages(spark.createDataFrame(rows, "uri string, message string, read_error string")).cache()


LEVELS = {
    "mandatory": (tb.mandatory_levels, ["pressure_mb", "temperature_c", "dew_point_depression_c", "wind_direction_deg",
                                        "wind_speed_kt"]),
    "temps": (tb.significant_temp_levels, ["level_number", "pressure_mb", "temperature_c", "dew_point_depression_c"]),
    "winds": (tb.significant_wind_levels, ["level_number", "pressure_mb", "wind_direction_deg", "wind_speed_kt"]),
}
SINGLE = {
    "mission": (tb.mission_info, ["aircraft_identifier", "flight_mission_id", "storm_name", "storm_number"]),
    "boundary": (tb.boundary_layer_winds, ["wind_direction_deg", "wind_speed_kt", "altitude_feet"]),
    "eye": (tb.aircraft_eye_fixes, ["latitude", "longitude"]),
}


@pytest.mark.parametrize("section", LEVELS)
def test_levels(decoded, written, section):
    table, columns = LEVELS[section]
    got = {}
    for r in table(decoded).orderBy("uri", "level_pos").collect():
        got.setdefault(r["uri"], []).append(tuple(r[c] for c in columns))
    assert got == {uri: values[section] for uri, _, values in written}


@pytest.mark.parametrize("section", SINGLE)
def test_single_values(decoded, written, section):
    table, columns = SINGLE[section]
    got = {r["uri"]: tuple(r[c] for c in columns) for r in table(decoded).collect()}
    assert got == {uri: values[section] for uri, _, values in written}


def test_positions(decoded, written):
    got = {(r["uri"], r["part"]): (r["hour"], r["latitude"], r["longitude"]) for r in tb.launch_positions(decoded).collect()}
    assert got == {(uri, part): values["position"] for uri, _, values in written for part in "AB"}


def test_short_position_is_the_reason_before_a_bad_coordinate(spark, tmp_path):
    """A made-up bulletin with both faults, the bad coordinate first."""
    from sondeflow.plans.analytics import quarantine_messages

    text = "000\nUZNT13 KNHC 232347\nXXAA 73231 99263 70899 08169\n62626 REL 1.2.3N 89.9W 2312\nXXBB 7323 99263 70899 08169"
    spark.sql("SELECT TIMESTAMP '2024-01-23 23:50:00' AS fetched_at").selectExpr(
        "'https://h/r/REPNT3-KNHC.202401232347.txt' AS uri", f"'{text}' AS message", "CAST(NULL AS string) AS read_error",
        "fetched_at").write.parquet(str(tmp_path / "bulletins.parquet"))
    assert [r["reason"] for r in quarantine_messages(spark, str(tmp_path)).collect()] == ["short_position"]
