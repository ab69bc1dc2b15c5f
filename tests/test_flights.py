"""Flight paths and temperature checks against plain Python on small made-up drops."""

import collections
import datetime
import decimal
import json
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sondeflow.operators.buddies import check_temperatures
from sondeflow.operators.flights import flight_paths, path_document
from sondeflow.plans import tracks

UTC = datetime.timezone.utc


def kilometres(lat1, lon1, lat2, lon2):
    p, q, turn = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(a))


def test_flights_equal_a_walk_along_the_drops(spark):
    rng = random.Random(4)
    start = datetime.datetime(2023, 12, 30, tzinfo=UTC)
    drops = [(f"u{k:03d}", rng.choice("AB"), rng.choice(["01", "1"]), start + datetime.timedelta(minutes=60 * rng.randrange(120)),
              rng.randint(-900, 900) / 10, rng.randint(-1800, 1800) / 10) for k in range(120)]
    # A pause of exactly six hours, one of a minute more, and two drops in one minute.
    drops += [(f"v{k}", "C", "9", start + datetime.timedelta(minutes=m), 10.0 + k, 179.0) for k, m in enumerate([0, 360, 360, 721])]
    expected = {}
    by_mission = collections.defaultdict(list)
    for uri, craft, mission, at, lat, lon in drops:
        by_mission[craft, mission].append((at, uri, lat, lon))
    for mission, found in by_mission.items():
        flights = []
        for drop in sorted(found):
            if not flights or drop[0] - flights[-1][-1][0] > datetime.timedelta(hours=6):
                flights.append([])
            flights[-1].append(drop)
        for flight in flights:
            points = list({at: (lat, lon) for at, _, lat, lon in flight}.values())
            expected[(*mission, flight[0][0])] = (flight[-1][0], len(flight), len(points), pytest.approx(
                sum(kilometres(*a, *b) for a, b in zip(points, points[1:]))))
    frame = spark.createDataFrame(drops, "uri string, aircraft_identifier string, flight_mission_id string, message_date timestamp, "
                                  "latitude double, longitude double")
    flights = flight_paths(frame)
    got = {(r[0], r[1], r[2].astimezone(UTC)): (r[3].astimezone(UTC), *r[4:7]) for r in flights.collect()}
    assert got == expected and len([k for k in got if k[0] == "C"]) == 2
    features = [json.loads(r[0]) for r in flights.filter("aircraft_identifier = 'C'").select(path_document()).collect()]
    assert sorted((f["geometry"]["type"], f["geometry"]["coordinates"]) for f in features) == [
        ("LineString", [[179.0, 10.0], [179.0, 12.0]]), ("Point", [179.0, 13.0])]


def test_saved_paths_hold_every_point(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="flights-")
    flights = tracks.flight_paths(spark, os.path.join(data_dir, "sf0.001"), folder).agg(F.sum("n_points"), F.count("*")).first()
    saved = [json.loads(r["value"]) for r in spark.read.text(f"{folder}/paths").collect()]
    assert len(saved) == flights[1] > 0 and sum(len(f["properties"]["times"]) for f in saved) == flights[0]


def test_temperatures_equal_all_pairs(spark):
    rng = random.Random(8)
    start = datetime.datetime(2024, 8, 1, tzinfo=UTC)
    # Places around the pole, on both sides of the date line and in a storm; some soundings share place and minute.
    centres = [(89.0, 0.0), (10.0, 179.5), (25.0, -70.0)]
    rows = []
    for k in range(240):
        lat, lon = rng.choice(centres)
        lat, lon = lat + rng.randint(-9, 9) / 10, lon + rng.randint(-9, 9) / 10 * (100 if lat > 80 else 1)
        levels = [(rng.choice([850.0, 700.0, 1101.0, None]), rng.choice([None, *(t / 10 for t in range(100, 180))]))
                  for _ in range(rng.randint(0, 4))]
        rows.append((f"u{k:03d}", start + datetime.timedelta(minutes=60 * rng.randrange(12)), lat, lon - 360 if lon > 180 else lon, levels))
    # Six soundings in one place: the first differs from the others by exactly five degrees, or by a little more.
    for name, odd in (("x", 25.3), ("y", 25.4)):
        rows += [(f"{name}{k}", start, 0.0, 50.0 if name == "x" else 90.0, [(500.0, odd if k == 0 else 20.3)]) for k in range(6)]
    flat = [(uri, at, lat, lon, place, p, decimal.Decimal(str(t))) for uri, at, lat, lon, levels in rows
            for place, (p, t) in enumerate(levels) if p is not None and p <= 1100 and t is not None]
    expected = {}
    for uri, at, lat, lon, place, p, t in flat:
        near = [t2 for uri2, at2, lat2, lon2, _, p2, t2 in flat if uri2 != uri and p2 == p
                and abs(at2 - at) <= datetime.timedelta(hours=3) and kilometres(lat, lon, lat2, lon2) <= 200]
        if len(near) >= 5:
            expected[uri, place] = (p, float(t), len(near), pytest.approx(float(sum(near)) / len(near)), abs(t * len(near) - sum(near)) > 5 * len(near))
    frame = spark.createDataFrame(rows, "uri string, message_date timestamp, latitude double, longitude double, "
                                  "levels array<struct<pressure_mb:double,temperature_c:double>>")
    got = {(r[0], r[1]): tuple(r)[2:] for r in check_temperatures(frame).collect()}
    assert got == expected and len(got) > 100
    assert not got["x0", 0][-1] and got["y0", 0][-1]


def test_drops_nearby_are_not_compared_in_pairs(spark):
    """Two thousand drops of one storm and hour, each with all others as neighbours."""
    drops = spark.range(2000).selectExpr(
        "cast(id AS string) AS uri", "timestamp_seconds(1722470400 + 60 * (id % 60)) AS message_date", "20 + id % 10 / 10D AS latitude",
        "179.5 + id % 7 / 10D - if(id % 7 > 5, 360, 0) AS longitude",
        "array(named_struct('pressure_mb', 850D, 'temperature_c', if(id = 0, 30D, 20D))) AS levels")
    checked = check_temperatures(drops)
    assert "ASIN" not in checked._jdf.queryExecution().optimizedPlan().toString().upper()
    assert checked.groupBy("n_neighbours", "is_suspect").count().sort("count").collect() == [(1999, True, 1), (1999, False, 1999)]
