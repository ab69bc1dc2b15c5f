"""Deliveries to a made-up server, with a task that fails halfway and a job that is started again."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sondeflow.sinks.delivery import deliver_items, ensure_collection

STATUSES = {"a": [201], "b": [503, None, 201], "c": [None, 500, 503, 201], "d": [409], "e": [503, 400], "f": []}


def make_items(spark, names):
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("longitude", "double"), ("latitude", "double"), ("bbox", "array<double>"))]
    return spark.createDataFrame([(n, f"u{n}") for n in names], "id string, uri string").select(
        "*", F.lit("dropsonde").alias("collection_id"), F.lit("{}").alias("properties_json"), F.lit("x").alias("asset_href"),
        F.lit("t").alias("asset_type"), *empty)


def test_settled_items_are_not_sent_again(spark):
    seen, log = tempfile.mkdtemp(prefix="seen-"), tempfile.mkdtemp(prefix="log-")

    def send(item, n):
        # The server notes every request as a file; a repeated one fails the test.
        with open(f"{seen}/{item['id']}-{n}", "x"):
            pass
        answers = STATUSES.get(item["id"][0], [])
        return answers[n - 1] if n <= len(answers) else 201

    def breaks_off(item, n):
        if item["id"] == "f30":
            raise RuntimeError("executor lost")
        return send(item, n)

    items = make_items(spark, [*"abcde", *[f"f{k:02d}" for k in range(60)]])
    with pytest.raises(Exception, match="executor lost"):
        deliver_items(items, breaks_off, log, shares=1).collect()
    assert len(os.listdir(seen)) == 5 + 5 + 30
    # Answers since the last written ones are lost with the task.
    written = {(r["id"], r["request"]) for r in spark.read.parquet(log).collect()}
    for name in os.listdir(seen):
        i, n = name.rsplit("-", 1)
        if (i, int(n)) not in written:
            os.rename(f"{seen}/{name}", f"{seen}/lost-{name}")
    assert len(written) >= 20

    result = deliver_items(items, send, log, shares=1)
    for _ in range(2):
        got = {r["id"]: tuple(r)[2:] for r in result.collect()}
    assert {i: got[i] for i in "abcde"} == {
        "a": (1, 201, "accepted"), "b": (3, 201, "accepted"), "c": (3, 503, "failed"), "d": (1, 409, "duplicate"), "e": (2, 400, "rejected")}
    assert len(got) == 65 and spark.read.parquet(log).count() == sum(n for n, *_ in got.values())
    assert deliver_items(items.limit(0), send, log).collect() == []


def test_a_refused_collection_is_an_error():
    calls = []

    def transport(method, url, body):
        calls.append(method)
        return (404, "") if method == "GET" else (403, "Forbidden")

    with pytest.raises(ConnectionError, match="403"):
        ensure_collection("c", "https://stac.invalid", transport)
    assert calls == ["GET", "POST"]
