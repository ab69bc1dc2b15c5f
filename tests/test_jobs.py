"""Catalog, sink, plan-shape, skew-helper and streaming checks."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sondeflow.operators import catalog as cat
from sondeflow.operators import tables as tb
from sondeflow.operators.decode import decode_messages
from sondeflow.operators.sequence import number_within_groups, top_k_within_groups
from sondeflow.plans import decoding, pipelines
from sondeflow.plans.catalog import batch_items
from sondeflow.sinks.files import read_item_json, write_item_json


def test_register_items_is_idempotent(spark, sf001):
    items = batch_items(spark, sf001).cache()
    catalog = spark.read.parquet(os.path.join(sf001, "catalog_items.parquet"))
    collections = spark.read.parquet(os.path.join(sf001, "catalog_collections.parquet"))
    first = cat.register_items(items, catalog, collections, "dropsonde")
    accepted = first.filter(F.col("outcome") == "accepted").count()
    assert accepted > 0
    assert first.count() == items.count()
    new_catalog = catalog.select(*cat.CATALOG_COLUMNS).unionByName(cat.catalog_rows(first))
    second = cat.register_items(items, new_catalog, collections, "dropsonde")
    assert second.filter(F.col("outcome") == "accepted").count() == 0
    rejected = cat.register_items(items, catalog, collections, "no-such-collection", create=False)
    assert rejected.filter(F.col("outcome") != "rejected").count() == 0


def test_ensure_collections_is_idempotent(spark, sf001):
    catalog = spark.read.parquet(os.path.join(sf001, "catalog_items.parquet"))
    collections = spark.read.parquet(os.path.join(sf001, "catalog_collections.parquet"))
    once = cat.ensure_collections(catalog, collections)
    twice = cat.ensure_collections(catalog, once)
    assert once.count() == twice.count() >= collections.count()


def test_item_json_round_trip(spark, sf001):
    items = batch_items(spark, sf001)
    folder = tempfile.mkdtemp(prefix="items-")
    write_item_json(items, f"{folder}/items")
    back = read_item_json(spark, f"{folder}/items")
    keys = items.select(F.regexp_replace("id", r"(?U)[^\w\-.]", "_").alias("k")).distinct().count()
    assert back.count() == keys == back.select("file_key").distinct().count()
    winners = items.groupBy("id").agg(F.max("uri").alias("uri"))
    assert back.join(winners, ["id", "uri"], "left_anti").count() == 0
    assert back.filter(~F.col("datetime").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$")).count() == 0


def test_observations_count_is_sum_of_parts(spark, sf001):
    d = decoding.decoded_messages(spark, sf001).cache()
    parts = (tb.mandatory_levels(d).count() + tb.significant_temp_levels(d).count()
             + tb.significant_wind_levels(d).count()
             + tb.tropopause_levels(d).filter(~F.col("not_observed")).count()
             + tb.max_wind_levels(d).filter(~F.col("not_observed")).count())
    assert tb.observations(d).count() == parts


def test_decode_plan_has_no_shuffle_or_python(spark):
    msgs = spark.createDataFrame([("u.1.txt", "000", None)], "uri string, message string, read_error string")
    plan = tb.observations(decode_messages(msgs))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_write_observations_empty_writes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="obs-")
    empty = spark.createDataFrame([], "uri string, message_date timestamp")
    from sondeflow.sinks.files import write_by_year
    assert write_by_year(empty, f"{folder}/out", "message_date") is False
    assert not os.path.exists(f"{folder}/out")


def test_number_within_groups_matches_window(spark):
    # made-up rows: one hot key and a few small ones
    rows = [("hot", i, i * 7 % 1000) for i in range(500)] + [(f"k{i % 7}", i, i) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, id int, v int")
    got = number_within_groups(df, ["key"], ["v", "id"], "v", partitions=6)
    w = Window.partitionBy("key").orderBy("v", "id")
    exp = df.select("*", F.row_number().over(w).alias("row_no"), F.lag("v").over(w).alias("prev_value"))
    assert sorted(got.collect()) == sorted(exp.select(*got.columns).collect())


def test_top_k_matches_window(spark):
    rows = [("hot", f"u{i:04d}", i * 13 % 97) for i in range(700)] + [("cold", f"c{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "storm string, uri string, kt int")
    got = top_k_within_groups(df, ["storm"], [F.desc("kt"), F.asc("uri")], 10, salt_on="uri", salts=8)
    w = Window.partitionBy("storm").orderBy(F.desc("kt"), F.asc("uri"))
    exp = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
    assert sorted(got.select("storm", "uri", "kt", "rank").collect()) == sorted(exp.collect())


def _split_by_fetch_time(spark, sf001, folder, parts=4):
    b = spark.read.parquet(os.path.join(sf001, "bulletins.parquet"))
    b = b.withColumn("slot", F.ntile(parts).over(Window.orderBy("fetched_at")))
    for i in range(1, parts + 1):
        b.filter(F.col("slot") == i).drop("slot").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(1, parts + 1)]


def test_convert_messages_to_observations_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="convert-")
    got = pipelines.convert_messages_to_observations(spark, sf001, output_dir=f"{folder}/run")
    expected = tb.observations(decoding.decoded_messages(spark, sf001)).select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert os.path.isdir(f"{folder}/run/issues")


def test_proximity_components_match_brute_force(spark):
    import random

    from sondeflow.operators.components import proximity_components

    rng = random.Random(7)
    # made-up points: dense enough to chain, with ties on cell borders
    pts = [(f"p{i:03d}", float(rng.randint(0, 80)) / 2, rng.uniform(0, 4), rng.uniform(0, 4)) for i in range(250)]
    df = spark.createDataFrame(pts, "id string, t double, y double, x double")
    got = {r["id"]: (r["component"], r["component_size"])
           for r in proximity_components(df, "id", ["t", "y", "x"], [3.0, 0.6, 0.6]).collect()}
    parent = {p[0]: p[0] for p in pts}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if abs(a[1] - b[1]) <= 3.0 and abs(a[2] - b[2]) <= 0.6 and abs(a[3] - b[3]) <= 0.6:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == expected


def test_message_files_round_trip(spark):
    from sondeflow.sources.bulletins import read_message_files

    folder = tempfile.mkdtemp(prefix="files-")
    # made-up bulletin files: one good, one with CRLF endings, one not UTF-8
    with open(f"{folder}/REPNT3-KNHC.202401232347.txt", "w") as fh:
        fh.write("000\nUZNT13 KNHC 232347\nXXAA 73231 99263 70899 08169\n")
    with open(f"{folder}/REPNT3-KWBC.202401232350.txt", "w", newline="") as fh:
        fh.write("001\r\nUZNT13 KWBC 232350\r\n")
    with open(f"{folder}/REPNT3-KBIX.202401232355.txt", "wb") as fh:
        fh.write(b"\xff\xfe\x00")
    rows = {r["uri"].rsplit("/", 1)[1]: r for r in read_message_files(spark, folder, "*.txt").collect()}
    assert all(r["uri"].startswith("file:///") for r in rows.values())
    assert rows["REPNT3-KBIX.202401232355.txt"]["read_error"] == "invalid UTF-8"
    decoded = decode_messages(read_message_files(spark, folder, "*.txt"))
    heads = {r["uri"].rsplit("/", 1)[1]: r["icao_originator"] for r in tb.bulletin_headers(decoded).collect()}
    assert heads == {"REPNT3-KNHC.202401232347.txt": "KNHC", "REPNT3-KWBC.202401232350.txt": "KWBC"}


def test_archive_ingest_publishes_accepted_items(spark, sf001):
    # made-up server: every collection exists, every item is created
    def transport(method, url, body):
        return (200, "OK") if method == "GET" else (201, "Created")

    folder = tempfile.mkdtemp(prefix="ingest-")
    status = pipelines.parse_recon_archive(spark, sf001, output_dir=f"{folder}/run",
                                           api_base_url="https://stac.invalid", transport=transport)
    accepted = status.filter(F.col("outcome") == "accepted").count()
    published = spark.read.parquet(f"{folder}/run/published")
    assert published.count() == accepted > 0
    assert published.filter(F.col("outcome") != "accepted").count() == 0


def test_fallback_time_dates_undated_names(spark):
    rows = [("https://h/a/latest.txt", "000\nUZNT13 KNHC 010000", None)]
    df = spark.createDataFrame(rows, "uri string, message string, read_error string")
    d = decode_messages(df, fallback_time="2024-09-10 12:00:00")
    item = it_items(d)
    assert item == ["UZNT13-KNHC-2024-09-10T12-00-00Z-dropsonde"]
    assert [r["stage"] for r in tb.decode_issues(d).collect()] == ["time", "item"]


def it_items(d):
    from sondeflow.operators.items import stac_items

    return [r["id"] for r in stac_items(d).collect()]


def _python_links(url, html):
    from html.parser import HTMLParser
    from urllib.parse import urljoin

    found = []

    class Anchors(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                for name, value in attrs:
                    if name == "href" and value is not None:
                        found.append(value)

    Anchors(convert_charrefs=False).feed(html)
    return [urljoin(url, h) for h in found if h.endswith(".txt")]


def test_archive_links_match_html_parser(spark, sf001):
    from sondeflow.plans.catalog import archive_links

    pages = spark.read.parquet(os.path.join(sf001, "index_pages.parquet")).collect()
    got = {}
    for r in archive_links(spark, sf001).collect():
        got.setdefault((r["url"], r["fetched_at"]), []).append((r["link_pos"], r["link"]))
    for p in pages:
        links = [link for _, link in sorted(got.get((p["url"], p["fetched_at"]), []))]
        assert links == _python_links(p["url"], p["html"]), p["url"]


def test_item_docs_match_strict_json(spark, sf001):
    import json

    from sondeflow.plans.catalog import scan_item_docs

    def strict(text):
        def reject(constant):
            raise ValueError(constant)
        return json.loads(text, parse_constant=reject)

    got = {r["path"]: r for r in scan_item_docs(spark, sf001).collect()}
    for row in spark.read.parquet(os.path.join(sf001, "item_docs.parquet")).collect():
        try:
            doc, ok = strict(row["content"]), True
        except ValueError:
            doc, ok = None, False
        r = got[row["path"]]
        assert r["parsed"] == ok
        if ok and isinstance(doc, dict):
            assert r["doc_type"] == (doc.get("type") if isinstance(doc.get("type"), str) else None)
            assert r["item_id"] == (doc.get("id") if isinstance(doc.get("id"), str) else None)
            assert r["has_properties"] == ("properties" in doc)
            geometry = doc.get("geometry")
            assert r["has_coordinates"] == (isinstance(geometry, dict) and "coordinates" in geometry)


def test_approximate_queries_within_bounds(spark, sf001):
    from sondeflow.plans import analytics

    items = batch_items(spark, sf001)
    exact = {r["day"]: r["n"] for r in items.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count_distinct("id").alias("n")).collect()}
    for r in analytics.approx_distinct_items_per_day(spark, sf001).collect():
        n = exact[r["day"]]
        if n < 100:
            assert r["approx_ids"] == n
        else:
            assert abs(r["approx_ids"] - n) <= 0.05 * n

    levels = tb.mandatory_levels(decoding.decoded_messages(spark, sf001)).filter(
        F.col("pressure_mb").isNotNull() & F.col("wind_speed_kt").isNotNull())
    speeds = {}
    for r in levels.select("pressure_mb", "wind_speed_kt").collect():
        speeds.setdefault(r["pressure_mb"], []).append(r["wind_speed_kt"])
    for r in analytics.approx_wind_speed_quantiles(spark, sf001).collect():
        values = sorted(speeds[r["pressure_mb"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_proximity_components_2d_match_brute_force(spark):
    import random

    from sondeflow.operators.components import proximity_components

    rng = random.Random(11)
    # made-up positions: clumps and stragglers, some on exact cell borders
    pts = [(f"q{i:03d}", round(rng.uniform(0, 6), 1), round(rng.uniform(0, 6), 1)) for i in range(300)]
    df = spark.createDataFrame(pts, "id string, y double, x double")
    got = {r["id"]: (r["component"], r["component_size"])
           for r in proximity_components(df, "id", ["y", "x"], [0.5, 0.5]).collect()}
    parent = {p[0]: p[0] for p in pts}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if abs(a[1] - b[1]) <= 0.5 and abs(a[2] - b[2]) <= 0.5:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    assert got == {m: (min(g), len(g)) for g in groups.values() for m in g}
