"""Catalog bookkeeping as set operations on tables.

The catalog is a table of registered items (``collection_id, id, datetime,
geometry, bbox, properties, asset_href, registered_at``) plus a small table
of collections.  Registering a batch, finding duplicates, extents and
upload states are joins and grouped aggregates; each one shuffles at most on
the key it groups by, and every aggregate here is partial (combined before
the shuffle), so a hot collection or item id never lands whole in one task.
Small tables are left to adaptive execution, which broadcasts a side only
after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEW_COLLECTION_TITLE = "Dropsonde Observations"
NEW_COLLECTION_DESCRIPTION = "Collection of dropsonde observation reports"
NEW_COLLECTION_LICENSE = "CC-BY-4.0"
WORLD_BBOX = [-180.0, -90.0, 180.0, 90.0]
COORDINATE_TOLERANCE = 1e-9

COLLECTION_COLUMNS = ["id", "title", "description", "license", "bbox",
                      "start_datetime", "end_datetime"]
CATALOG_COLUMNS = ["collection_id", "id", "datetime", "geometry", "bbox", "properties",
                   "asset_href", "registered_at"]


def new_collection_rows(ids: DataFrame) -> DataFrame:
    """Collection rows with the default title, description, licence and extent for ``ids(id)``."""
    return ids.select(
        F.col("id"),
        F.lit(NEW_COLLECTION_TITLE).alias("title"),
        F.lit(NEW_COLLECTION_DESCRIPTION).alias("description"),
        F.lit(NEW_COLLECTION_LICENSE).alias("license"),
        F.array(*[F.lit(x) for x in WORLD_BBOX]).alias("bbox"),
        F.lit(None).cast("timestamp").alias("start_datetime"),
        F.lit(None).cast("timestamp").alias("end_datetime"),
    )


def missing_collections(wanted_ids: DataFrame, collections: DataFrame) -> DataFrame:
    """A default row for every wanted id that ``collections`` lacks (exact match)."""
    missing = wanted_ids.select(F.col("collection_id").alias("id")).distinct().join(
        collections.select("id"), "id", "left_anti")
    return new_collection_rows(missing)


def ensure_collections(wanted_ids: DataFrame, collections: DataFrame) -> DataFrame:
    """All of ``collections`` plus the missing ones."""
    return collections.select(*COLLECTION_COLUMNS).unionByName(missing_collections(wanted_ids, collections))


def coordinates(geometry: Column) -> tuple[Column, Column]:
    """(longitude, latitude) of a point geometry struct."""
    coords = geometry["coordinates"]
    return F.get(coords, 0), F.get(coords, 1)


def collection_extents(catalog: DataFrame) -> DataFrame:
    """Bounding box, time range and distinct item count of each collection.

    Repeated rows change neither extremes nor distinct counts, so the table
    is aggregated as it is, without a deduplicating shuffle first.
    """
    lon, lat = coordinates(F.col("geometry"))
    has_geom = F.col("geometry").isNotNull()
    return catalog.groupBy("collection_id").agg(
        F.min(F.when(has_geom, lon)).alias("west"),
        F.min(F.when(has_geom, lat)).alias("south"),
        F.max(F.when(has_geom, lon)).alias("east"),
        F.max(F.when(has_geom, lat)).alias("north"),
        F.min("datetime").alias("start_datetime"),
        F.max("datetime").alias("end_datetime"),
        F.count_distinct("id").alias("item_count"),
    )


def _ok(status: Column) -> Column:
    return status.isin(200, 201)


def ingest_summary(upload_log: DataFrame) -> DataFrame:
    """Bulletins attempted and bulletins with at least one accepted upload."""
    return upload_log.agg(
        F.count_distinct("uri").alias("attempted"),
        F.count_distinct(F.when(_ok(F.col("http_status")), F.col("uri"))).alias("successful"),
    ).select("attempted", "successful", (F.col("attempted") - F.col("successful")).alias("failed"))


def upload_outcomes(upload_log: DataFrame) -> DataFrame:
    """Final state of every (collection, item) upload: last response, attempts, outcome.

    ``accepted`` if any response was 200 or 201, else ``duplicate`` if any was
    409, else ``rejected`` when the last one is a 4xx, else ``failed``.
    Exact repeated log lines do not change any of these.
    """
    status = F.col("http_status")
    last = F.max_by(F.struct(status.alias("s"), F.col("reason").alias("r")),
                    F.struct("attempted_at", "request_id"))
    agg = upload_log.groupBy("collection_id", "item_id").agg(
        last.alias("last"),
        F.count_distinct("request_id").alias("attempts"),
        F.max(F.coalesce(_ok(status), F.lit(False))).alias("any_ok"),
        F.max(F.coalesce(status == 409, F.lit(False))).alias("any_conflict"),
        F.max("uri").alias("uri"),
    )
    outcome = (
        F.when(F.col("any_ok"), F.lit("accepted"))
        .when(F.col("any_conflict"), F.lit("duplicate"))
        .when(F.col("last.s").between(400, 499), F.lit("rejected"))
        .otherwise(F.lit("failed"))
    )
    return agg.select(
        "collection_id", "item_id",
        F.col("last.s").alias("last_status"), F.col("last.r").alias("last_reason"),
        "attempts", outcome.alias("outcome"), "uri",
    )


def retry_failed_uploads(upload_log: DataFrame, latest: DataFrame) -> DataFrame:
    """Items whose uploads all failed, their greatest logged uri, and whether it is readable now.

    ``latest`` is the latest fetch per uri (``uri, message, read_error``).
    """
    failed = upload_outcomes(upload_log).filter(F.col("outcome") == "failed")
    readable = latest.select(
        "uri", (F.col("message").isNotNull() & F.col("read_error").isNull()).alias("ok"))
    return failed.join(readable, "uri", "left").select(
        "collection_id", "item_id", "uri", F.coalesce(F.col("ok"), F.lit(False)).alias("available"))


def reconcile_uploads(upload_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items on which the upload log and the catalog disagree, and how.

    ``lost``: accepted or duplicate by the log, but not in the catalog; ``unlogged``: in the
    catalog only; ``unexpected``: in the catalog though the log has it refused; ``other_source``:
    accepted and in the catalog, but from none of the uris that were logged for it.
    """
    key = ["collection_id", "item_id"]
    held = catalog.select("collection_id", F.col("id").alias("item_id"), F.col("asset_href").alias("uri"))
    same = held.join(upload_log.select(*key, "uri"), [*key, "uri"], "left_semi").select(*key, F.lit(True).alias("same")).distinct()
    told = upload_outcomes(upload_log).select(*key, F.col("outcome").alias("log_outcome"))
    both = told.join(held.select(*key, F.lit(True).alias("held")).distinct(), key, "full").join(same, key, "left")
    outcome, is_held = F.col("log_outcome"), F.col("held").isNotNull()
    finding = (F.when(outcome.isNull(), "unlogged")
               .when(outcome.isin("accepted", "duplicate") & ~is_held, "lost")
               .when(outcome.isin("rejected", "failed") & is_held, "unexpected")
               .when((outcome == "accepted") & F.col("same").isNull(), "other_source"))
    return both.select(*key, "log_outcome", finding.alias("finding")).filter(F.col("finding").isNotNull())


def batch_winners(items: DataFrame) -> DataFrame:
    """One item per id: the one with the greatest uri."""
    cols = [c for c in items.columns if c != "id"]
    best = F.max_by(F.struct(*cols), F.col("uri"))
    return items.groupBy("id").agg(best.alias("w")).select("id", "w.*")


def item_id_collisions(items: DataFrame) -> DataFrame:
    """Ids given by two or more distinct uris, with the winning (greatest) and first uri."""
    return (
        items.groupBy("id")
        .agg(F.count_distinct("uri").alias("n_uris"), F.max("uri").alias("winner_uri"),
             F.min("uri").alias("first_uri"))
        .filter(F.col("n_uris") >= 2)
    )


def registered_ids(catalog: DataFrame, collection: str) -> DataFrame:
    """Distinct ids already registered in ``collection``."""
    return catalog.filter(F.col("collection_id") == collection).select("id").distinct()


def register_items(
    items: DataFrame,
    catalog: DataFrame,
    collections: DataFrame,
    collection: str,
    create: bool = True,
) -> DataFrame:
    """Outcome of registering a batch of items into ``collection``.

    ``rejected`` when ``create`` is false and the collection does not exist;
    else ``duplicate`` when the id is registered in the collection already or
    a greater uri of the batch has the same id; else ``accepted``.  Returns
    ``uri, collection_id, id, outcome`` plus the item columns, so the caller
    can append the accepted rows to the catalog.
    """
    # Only ids and uris are grouped, so the items themselves stay where they are.
    winners = items.groupBy("id").agg(F.max("uri").alias("_winner"))
    known = registered_ids(catalog, collection).withColumn("_registered", F.lit(True))
    joined = items.withColumn("collection_id", F.lit(collection)).join(
        winners.join(known, "id", "left"), "id")
    if create:
        exists: Column = F.lit(True)
    else:
        exists = collections.select(
            F.max(F.col("id") == collection).alias("e")).scalar()
    outcome = (
        F.when(~F.coalesce(exists, F.lit(False)), F.lit("rejected"))
        .when(F.col("_registered").isNotNull() | (F.col("uri") != F.col("_winner")), F.lit("duplicate"))
        .otherwise(F.lit("accepted"))
    )
    return joined.withColumn("outcome", outcome).drop("_winner", "_registered")


def catalog_rows(registered: DataFrame, registered_at: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Catalog rows for accepted items (``status`` rows of :func:`register_items`), with the columns ``keep``."""
    geometry = F.when(
        F.col("longitude").isNotNull(),
        F.struct(F.lit("Point").alias("type"),
                 F.array("longitude", "latitude").alias("coordinates")))
    return registered.filter(F.col("outcome") == "accepted").select(
        "collection_id", "id", "datetime", geometry.alias("geometry"), "bbox",
        F.col("properties_json").alias("properties"), "asset_href",
        (registered_at if registered_at is not None else F.current_timestamp()).alias("registered_at"),
        *(keep or []),
    )


def catalog_diff(items: DataFrame, catalog: DataFrame, collection: str) -> DataFrame:
    """Compare batch items (one per id) with the catalog rows of ``collection``.

    ``new`` when the id is not registered, ``unchanged`` when every distinct
    catalog row of the id has the batch position (within 1e-9, NULL equal to
    NULL), else ``changed``.
    """
    batch = batch_winners(items.select("id", "uri", "longitude", "latitude"))
    rows = catalog.filter(F.col("collection_id") == collection).select(*CATALOG_COLUMNS).distinct()
    lon, lat = coordinates(F.col("geometry"))
    cat = rows.select("id", F.when(F.col("geometry").isNotNull(), lon).alias("c_lon"),
                      F.when(F.col("geometry").isNotNull(), lat).alias("c_lat"),
                      F.lit(1).alias("one"))

    def same(a: Column, b: Column) -> Column:
        return (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) <= COORDINATE_TOLERANCE, F.lit(False))

    joined = batch.join(cat, "id", "left")
    agg = joined.groupBy("id", "uri").agg(
        F.count("one").alias("catalog_rows"),
        F.min(same(F.col("longitude"), F.col("c_lon")) & same(F.col("latitude"), F.col("c_lat"))).alias("all_same"),
    )
    status = (F.when(F.col("catalog_rows") == 0, F.lit("new"))
              .when(F.col("all_same"), F.lit("unchanged")).otherwise(F.lit("changed")))
    return agg.select("id", "uri", status.alias("status"), "catalog_rows")


def item_search(
    catalog: DataFrame,
    collection: str,
    bbox: tuple[float, float, float, float],
    start: str,
    end: str,
) -> DataFrame:
    """Registered items of ``collection`` inside ``bbox`` with ``start <= datetime < end``.

    Each (collection, id) is first reduced to its latest registration (ties:
    greatest datetime); only then are position and time tested.  The
    collection filter reaches the Parquet scan.
    """
    west, south, east, north = bbox
    latest = (
        catalog.filter(F.col("collection_id") == collection)
        .groupBy("collection_id", "id")
        .agg(F.max_by(F.struct("datetime", "geometry"), F.struct("registered_at", "datetime")).alias("w"))
    )
    lon, lat = coordinates(F.col("w.geometry"))
    return latest.select(
        "collection_id", "id", F.col("w.datetime").alias("datetime"),
        lon.alias("longitude"), lat.alias("latitude"), F.col("w.geometry").isNotNull().alias("g"),
    ).filter(
        F.col("g")
        & F.col("longitude").between(west, east) & F.col("latitude").between(south, north)
        & (F.col("datetime") >= F.to_timestamp(F.lit(start)))
        & (F.col("datetime") < F.to_timestamp(F.lit(end)))
    ).drop("g")
