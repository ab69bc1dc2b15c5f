"""Ingest jobs on small archives made up for the tests, against a run-by-run account in plain Python."""

import datetime
import json
import os
import random
import re
import tempfile

import pytest

from sondeflow.plans import analytics, catalog
from sondeflow.sources.message_files import deal_by_size

BULLETINS = "uri string, message string, read_error string, fetched_at timestamp"
ITEMS = ("collection_id string, id string, datetime timestamp, geometry struct<type:string,coordinates:array<double>>, "
         "bbox array<double>, properties string, asset_href string, registered_at timestamp")
COLLECTIONS = ("id string, title string, description string, license string, bbox array<double>, "
               "start_datetime timestamp, end_datetime timestamp")
UTC = datetime.timezone.utc


def bulletin(header, origin, lat=250, levels=2):
    groups = " ".join("99010 15012 09015" for _ in range(levels))
    return f"1234\n{header} {origin} 101200\nXXAA 60120 99{lat:03d} 70850 08155\n{groups}\n"


def item(header, origin, stamp):
    return f"{header}-{origin}-{datetime.datetime.strptime(stamp, '%Y%m%d%H%M'):%Y-%m-%dT%H-%M-%SZ}-dropsonde"


@pytest.fixture(scope="module")
def archive(spark):
    """Fetches of few files on many days, so ids recur between files, days and the catalog."""
    rng = random.Random(4)
    rows = []
    for _ in range(160):
        stamp = f"2024060{rng.randint(1, 3)}120{rng.randint(0, 2)}"
        name = rng.choice([f"A.{stamp}.txt", f"B.{stamp}.txt", "A.undated.txt", "nodot"])
        day = datetime.datetime(2024, 6, rng.randint(1, 9), rng.randint(0, 23), tzinfo=UTC)
        text = rng.choice([bulletin(rng.choice(["UZ1", "UZ2"]), "KXX"), bulletin("UZ1", "KXX"), "", None])
        rows.append((f"https://h/{rng.randint(1, 3)}/{name}", text, "timeout" if text is None and rng.random() < .5 else None, day))
    folder = tempfile.mkdtemp(prefix="archive-")
    known = item("UZ1", "KXX", "202406011200")
    when = datetime.datetime(2024, 6, 1, tzinfo=UTC)
    spark.createDataFrame(rows, BULLETINS).write.parquet(f"{folder}/bulletins.parquet")
    spark.createDataFrame([("dropsonde", known, when, None, None, "{}", "x", when), ("other", item("UZ2", "KXX", "202406011200"),
                          when, None, None, "{}", "x", when)], ITEMS).write.parquet(f"{folder}/catalog_items.parquet")
    spark.createDataFrame([("Dropsonde", "t", None, None, [0.0], None, None)], COLLECTIONS).write.parquet(
        f"{folder}/catalog_collections.parquet")
    return folder, rows, {known}


def test_files_are_dealt_by_size():
    sizes = [10, 70 << 20, 5, 40 << 20, 30 << 20, 1]
    shares = deal_by_size([(str(i), size, None) for i, size in enumerate(sizes)])
    assert [[int(f[0]) for f in s.files] for s in shares] == [[0], [1], [2, 3], [4, 5]]


def test_rejects_and_quarantine_are_stored_apart(spark, data_dir):
    tables, run = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    told = catalog.valid_items(spark, tables, output_dir=run)
    assert spark.read.parquet(f"{run}/documents/valid=false").count() == told.filter("NOT valid").count() > 0
    assert spark.read.parquet(f"{run}/documents/valid=true").filter("reason IS NOT NULL").isEmpty()
    bad = analytics.quarantine_messages(spark, tables, output_dir=run)
    good = spark.read.parquet(f"{run}/messages/quarantined=false")
    assert bad.count() > 0 and bad.filter("reason IS NULL").isEmpty() and good.filter("message IS NULL").isEmpty()
