"""Catalog, upload-log and item-document queries over a folder of archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators.items import DEFAULT_COLLECTION, build_items
from ..session import tables_path, use_utc
from ..sources import index_pages, item_docs
from ..sources.bulletins import latest_fetches, read_bulletins
from .decoding import decoded_messages
from .pipelines import run_dir

# Search window of the catalog search query: a box over the Gulf of Mexico
# and September 2024.
SEARCH_BBOX = (-95.0, 20.0, -80.0, 30.0)
SEARCH_START = "2024-09-01 00:00:00"
SEARCH_END = "2024-10-01 00:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(tables_path(tables_dir, name))


def archive_links(spark: SparkSession, tables_dir: str, suffix: str = ".txt") -> DataFrame:
    return index_pages.archive_links(_read(spark, tables_dir, "index_pages"), suffix)


def fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links listed on index pages with no successful fetch of exactly that uri yet."""
    links = archive_links(spark, tables_dir).groupBy("link").agg(F.min("url").alias("page_url"))
    fetched = (
        read_bulletins(spark, tables_path(tables_dir, "bulletins"))
        .filter(F.col("message").isNotNull() & F.col("read_error").isNull())
        .select(F.col("uri").alias("link"))
    )
    return links.join(fetched, "link", "left_anti")


def scan_item_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_docs.scan_item_docs(_read(spark, tables_dir, "item_docs"))


def valid_items(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every item document with its verdict; ``documents`` in the run folder keeps valid ones and rejects apart."""
    folder = f"{run_dir(spark, output_dir, 'valid-items')}/documents"
    item_docs.valid_items(_read(spark, tables_dir, "item_docs")).write.partitionBy("valid").parquet(folder)
    stored = spark.read.schema("path string, id string, reason string, valid boolean").parquet(folder)
    return stored.select("path", "id", "valid", "reason")


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_docs.map_markers(_read(spark, tables_dir, "item_docs"))


def ensure_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.ensure_collections(_read(spark, tables_dir, "catalog_items"),
                                  _read(spark, tables_dir, "catalog_collections"))


def collection_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.collection_extents(_read(spark, tables_dir, "catalog_items"))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.ingest_summary(_read(spark, tables_dir, "upload_log"))


def upload_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.upload_outcomes(_read(spark, tables_dir, "upload_log")).drop("uri")


def reconcile_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.reconcile_uploads(_read(spark, tables_dir, "upload_log"), _read(spark, tables_dir, "catalog_items"))


def retry_failed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _read(spark, tables_dir, "upload_log")
    bulletins = read_bulletins(spark, tables_path(tables_dir, "bulletins"))
    return cat.retry_failed_uploads(log, latest_fetches(bulletins.join(log.select("uri").distinct(), "uri", "left_semi")))


def batch_items(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Items of the latest, usable, dated bulletins, with serialized properties."""
    return build_items(decoded_messages(spark, tables_dir), collection)


def item_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.item_id_collisions(batch_items(spark, tables_dir))


def catalog_diff(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION) -> DataFrame:
    return cat.catalog_diff(batch_items(spark, tables_dir, collection),
                            _read(spark, tables_dir, "catalog_items"), collection)


def item_search(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION) -> DataFrame:
    return cat.item_search(_read(spark, tables_dir, "catalog_items"), collection,
                           SEARCH_BBOX, SEARCH_START, SEARCH_END)


# Reference SQL (DuckDB dialect, tables as views of the same names) stating
# what each query above returns; the tests compare the Spark jobs with it.

INGEST_SUMMARY_SQL = """
SELECT count(DISTINCT uri) AS attempted,
       count(DISTINCT uri) FILTER (WHERE http_status IN (200, 201)) AS successful,
       count(DISTINCT uri) - count(DISTINCT uri) FILTER (WHERE http_status IN (200, 201)) AS failed
FROM upload_log
"""

UPLOAD_OUTCOMES_SQL = """
WITH log AS (SELECT DISTINCT * FROM upload_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY collection_id, item_id
                               ORDER BY attempted_at DESC, request_id DESC) AS rn
  FROM log),
agg AS (
  SELECT collection_id, item_id, count(DISTINCT request_id) AS attempts,
         bool_or(http_status IN (200, 201)) AS any_ok, bool_or(http_status = 409) AS any_conflict
  FROM log GROUP BY collection_id, item_id)
SELECT a.collection_id, a.item_id, r.http_status AS last_status, r.reason AS last_reason, a.attempts,
       CASE WHEN coalesce(a.any_ok, false) THEN 'accepted'
            WHEN coalesce(a.any_conflict, false) THEN 'duplicate'
            WHEN r.http_status BETWEEN 400 AND 499 THEN 'rejected'
            ELSE 'failed' END AS outcome
FROM agg a JOIN ranked r ON r.collection_id = a.collection_id AND r.item_id = a.item_id AND r.rn = 1
"""

RETRY_FAILED_UPLOADS_SQL = """
WITH log AS (SELECT DISTINCT * FROM upload_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY collection_id, item_id
                               ORDER BY attempted_at DESC, request_id DESC) AS rn
  FROM log),
agg AS (
  SELECT collection_id, item_id, max(uri) AS uri,
         bool_or(http_status IN (200, 201, 409)) AS any_settled
  FROM log GROUP BY collection_id, item_id),
latest AS (
  SELECT uri, arg_max(message IS NOT NULL AND read_error IS NULL, (fetched_at, message)) AS ok
  FROM bulletins GROUP BY uri)
SELECT a.collection_id, a.item_id, a.uri, coalesce(l.ok, false) AS available
FROM agg a JOIN ranked r ON r.collection_id = a.collection_id AND r.item_id = a.item_id AND r.rn = 1
LEFT JOIN latest l ON l.uri = a.uri
WHERE NOT coalesce(a.any_settled, false) AND NOT coalesce(r.http_status BETWEEN 400 AND 499, false)
"""

COLLECTION_EXTENTS_SQL = """
SELECT collection_id,
       min(geometry.coordinates[1]) FILTER (WHERE geometry IS NOT NULL) AS west,
       min(geometry.coordinates[2]) FILTER (WHERE geometry IS NOT NULL) AS south,
       max(geometry.coordinates[1]) FILTER (WHERE geometry IS NOT NULL) AS east,
       max(geometry.coordinates[2]) FILTER (WHERE geometry IS NOT NULL) AS north,
       min(datetime) AS start_datetime, max(datetime) AS end_datetime,
       count(DISTINCT id) AS item_count
FROM catalog_items GROUP BY collection_id
"""

ENSURE_COLLECTIONS_SQL = """
SELECT id, title, description, license, bbox, start_datetime, end_datetime FROM catalog_collections
UNION ALL
SELECT DISTINCT i.collection_id AS id, 'Dropsonde Observations' AS title,
       'Collection of dropsonde observation reports' AS description, 'CC-BY-4.0' AS license,
       [-180.0, -90.0, 180.0, 90.0] AS bbox, NULL AS start_datetime, NULL AS end_datetime
FROM catalog_items i
WHERE i.collection_id NOT IN (SELECT id FROM catalog_collections)
"""

ITEM_SEARCH_SQL = """
WITH latest AS (
  SELECT collection_id, id, arg_max(datetime, (registered_at, datetime)) AS datetime,
         arg_max(geometry, (registered_at, datetime)) AS geometry
  FROM (SELECT DISTINCT * FROM catalog_items WHERE collection_id = 'dropsonde')
  GROUP BY collection_id, id)
SELECT collection_id, id, datetime, geometry.coordinates[1] AS longitude,
       geometry.coordinates[2] AS latitude
FROM latest
WHERE geometry IS NOT NULL
  AND geometry.coordinates[1] BETWEEN -95 AND -80
  AND geometry.coordinates[2] BETWEEN 20 AND 30
  AND datetime >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  AND datetime < TIMESTAMPTZ '2024-10-01 00:00:00+00'
"""

RECONCILE_UPLOADS_SQL = """
WITH log AS (SELECT DISTINCT * FROM upload_log),
told AS (
  SELECT collection_id, item_id,
         CASE WHEN bool_or(coalesce(http_status IN (200, 201), false)) THEN 'accepted'
              WHEN bool_or(coalesce(http_status = 409, false)) THEN 'duplicate'
              WHEN arg_max(coalesce(http_status, 0), (attempted_at, request_id)) BETWEEN 400 AND 499 THEN 'rejected'
              ELSE 'failed' END AS log_outcome
  FROM log GROUP BY collection_id, item_id),
held AS (
  SELECT c.collection_id, c.id AS item_id, bool_or(EXISTS (
           SELECT 1 FROM log l WHERE l.collection_id = c.collection_id AND l.item_id = c.id AND l.uri = c.asset_href)) AS same
  FROM catalog_items c GROUP BY c.collection_id, c.id)
SELECT * FROM (
  SELECT collection_id, item_id, log_outcome,
         CASE WHEN log_outcome IS NULL THEN 'unlogged'
              WHEN log_outcome IN ('accepted', 'duplicate') AND same IS NULL THEN 'lost'
              WHEN log_outcome IN ('rejected', 'failed') AND same IS NOT NULL THEN 'unexpected'
              WHEN log_outcome = 'accepted' AND NOT same THEN 'other_source' END AS finding
  FROM told FULL JOIN held USING (collection_id, item_id))
WHERE finding IS NOT NULL
"""
