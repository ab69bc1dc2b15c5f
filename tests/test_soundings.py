"""Profiles, radial winds and corrections against plain Python on small made-up soundings."""

import collections
import datetime
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sondeflow.operators import soundings as so
from sondeflow.plans.soundings import corrected_resends

UTC = datetime.timezone.utc


def test_profiles_equal_plain_interpolation(spark):
    rng = random.Random(2)
    rows = [(f"u{k}", None, [(rng.choice([float(rng.randint(90, 1105)), 500.0, 850.0, None, 0.5]), rng.randint(-50, 30) / 1.0, rng.randint(0, 9) / 1.0)
                             for _ in range(rng.randint(0, 12))]) for k in range(60)]
    expected = {}
    for uri, _, levels in rows:
        by_pressure = collections.defaultdict(list)
        for p, t, d in levels:
            if p is not None and 1 <= p <= 1100:
                by_pressure[p].append((t, d))
        mean = {p: [sum(v) / len(v) for v in zip(*x)] for p, x in by_pressure.items()}
        for g in so.GRID:
            lower, upper = max((p for p in mean if p <= g), default=None), min((p for p in mean if p >= g), default=None)
            if lower is not None and upper is not None:
                share = 0 if lower == upper else math.log(g / lower) / math.log(upper / lower)
                expected[uri, float(g)] = [a + share * (b - a) for a, b in zip(mean[lower], mean[upper])] + [lower == upper]
    frame = spark.createDataFrame(rows, "uri string, message_date timestamp, "
                                  "levels array<struct<pressure_mb:double,temperature_c:double,dew_point_depression_c:double>>")
    got = so.grid_profiles(frame).collect()
    assert len(got) == len(expected) > 300
    for r in got:
        t, d, exact = expected[r["uri"], r["pressure_mb"]]
        assert (r["temperature_c"], r["dew_point_depression_c"]) == pytest.approx((t, d)) and r["is_observed"] == exact


def test_radial_winds_equal_all_pairs(spark):
    rng = random.Random(6)
    start = datetime.datetime(2023, 12, 31, 18, tzinfo=UTC)

    def message(k, n_minutes):
        return (f"u{k:03d}", rng.choice("AB"), start + datetime.timedelta(minutes=rng.randrange(0, n_minutes, 30)),
                20 + rng.randint(0, 40) / 10, -70 + rng.randint(0, 40) / 10)

    drops = [(*message(k, 3000), [(rng.choice([850.0, 700.0, 1101.0, None]), rng.randint(5, 99)) for _ in range(rng.randint(0, 5))])
             for k in range(150)]
    fixes = [message(k, 3000) for k in range(25)]
    found = collections.defaultdict(list)
    for uri, storm, at, lat, lon, levels in drops:
        near = min(((abs(t - at), t, u, y, x) for u, s, t, y, x in fixes if s == storm and abs(t - at) <= datetime.timedelta(hours=3)), default=None)
        if near is None:
            continue
        p, q = math.radians(lat), math.radians(near[3])
        a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(near[4] - lon) / 2) ** 2
        ring = int(2 * 6371.0088 * math.asin(math.sqrt(a)) // 50 * 50)
        for pressure, speed in levels:
            if pressure is not None and pressure <= 1100:
                found[storm, at.year, ring, pressure].append((uri, speed))
    expected = {k: (len({u for u, _ in v}), pytest.approx(sum(s for _, s in v) / len(v)), max(s for _, s in v)) for k, v in found.items()}
    head = "uri string, storm_name string, message_date timestamp, latitude double, longitude double"
    got = so.radial_winds(spark.createDataFrame(drops, head + ", levels array<struct<pressure_mb:double,wind_speed_kt:int>>"),
                          spark.createDataFrame(fixes, head)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected and len({k[1] for k in expected}) == 2


def test_corrections_count_every_level(spark):
    def at(minute):
        return datetime.datetime(2024, 6, 1, 0, minute, tzinfo=UTC)

    def text(*levels, lat=250, end="\n", head="UZ1 KXX 011200"):
        return end.join(["1", head, f"XXAA 60120 99{lat:03d} 70850 08155", *levels, ""])

    x, y = "99010 15012 09015", "85010 15012 //015"
    x2 = "85010 15012 09015"
    a, b, c, d = (f"https://h/{n}.202406011200.txt" for n in "abcd")
    first = [(a, text(x, x, x2), None, at(1)), (a, text(x, x2, end="\r\n"), None, at(2)), (b, text(x), None, at(1)), (b, text(x), None, at(1)),
             (c, text(x), None, at(1)), (c, None, "timeout", at(9)), (d, text(x, head="UZ1 KXX 011200") + "62626 REL 1.2.3N 70.0W\n", None, at(1))]
    again = [(a, text(x, x2), None, at(5)), (b, text(x, y, lat=260), None, at(3)), (b, text(x2), None, at(1)),
             (c, text(x, head="UZ1 KXX 011200 CCA"), None, at(4)), (d, text(x), None, at(2)), (d, None, None, at(3))]
    folder = tempfile.mkdtemp(prefix="resends-")
    for name, rows in (("bulletins", first), ("resends", again)):
        spark.createDataFrame(rows, "uri string, message string, read_error string, fetched_at timestamp").write.parquet(f"{folder}/{name}.parquet")
    got = {(r["uri"], r["fetched_at"].minute): tuple(r)[3:] for r in corrected_resends(spark, folder).withColumn(
        "latest_fetched_at", F.minute("latest_fetched_at")).collect()}
    assert got == {(a, 1): (1, 0, False), (b, 1): (1, 1, True), (c, 1): (0, 0, False), (d, 1): (0, 1, True)}
