"""Spark jobs against their DuckDB reference SQL on the sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sondeflow.plans import analytics, catalog, decoding

TABLES = ["bulletins", "index_pages", "item_docs", "catalog_items", "catalog_collections", "upload_log"]

CASES = [
    ("ingest_summary", catalog.ingest_summary, catalog.INGEST_SUMMARY_SQL),
    ("upload_outcomes", catalog.upload_outcomes, catalog.UPLOAD_OUTCOMES_SQL),
    ("retry_failed_uploads", catalog.retry_failed_uploads, catalog.RETRY_FAILED_UPLOADS_SQL),
    ("collection_extents", catalog.collection_extents, catalog.COLLECTION_EXTENTS_SQL),
    ("reconcile_uploads", catalog.reconcile_uploads, catalog.RECONCILE_UPLOADS_SQL),
    ("ensure_collections", catalog.ensure_collections, catalog.ENSURE_COLLECTIONS_SQL),
    ("item_search", catalog.item_search, catalog.ITEM_SEARCH_SQL),
    ("scan_messages", decoding.scan_messages_table, decoding.SCAN_MESSAGES_SQL),
    ("message_times", decoding.message_times, decoding.MESSAGE_TIMES_SQL),
    ("late_fetch_report", analytics.late_fetch_report, analytics.LATE_FETCH_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql):
    got = job(spark, sf001)
    expected = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    rows = [tuple(_norm(v) for v in r) for r in got.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert sorted(rows, key=_key) == sorted(exp, key=_key)
