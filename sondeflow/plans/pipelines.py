"""Whole-archive jobs: conversion to observations, catalog ingest, resume, map data.

Each job stages the decoded archive once as Parquet in a run folder under
the shared work folder (``spark.checkpoint.dir``, or a folder the caller
names).  The staged table cuts the lineage, so a lost executor never forces
the whole decode to run again, and every output of the job is read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import tables as tb
from ..operators.decode import decode_messages, issue_rows
from ..operators.items import DEFAULT_COLLECTION, build_items, item_table
from ..session import tables_path, use_utc, work_dir
from ..sinks.catalog_store import CatalogStore
from ..sinks.files import (
    read_item_json,
    write_by_year,
    write_item_json,
    write_item_parquet,
    write_table,
)
from ..sinks.stac_api import publish_items
from ..sources import index_pages, item_docs
from ..sources.bulletins import read_bulletins, scan_messages

OBSERVATION_OUTPUT = [
    "uri", "message_date", "level_type", "level_pos", "level_number", "pressure_mb", "height_m",
    "temperature_c", "dew_point_depression_c", "wind_direction_deg", "wind_speed_kt",
    "icao_originator", "wmo_header",
]
SUCCESS_STATUSES = (200, 409)


def run_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """The folder of one run, by default a new one in the shared work folder."""
    use_utc(spark)
    return output_dir.rstrip("/") if output_dir else work_dir(spark, name)


def stage_decoded(spark: SparkSession, messages: DataFrame, folder: str, accept_empty: bool = False) -> DataFrame:
    """Decode ``messages`` once into ``folder`` and return the staged table."""
    decoded = decode_messages(messages, accept_empty=accept_empty).drop("message", "routed")
    decoded = decoded.withColumn("issues", F.array_distinct(issue_rows()))
    decoded.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def convert_messages_to_observations(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every bulletin and save one observation row per level, by year.

    Writes ``observations`` (nothing when there are no levels) and
    ``issues`` under the run folder and returns the observations read back.
    """
    run = run_dir(spark, output_dir, "observations")
    messages = scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins")))
    decoded = stage_decoded(spark, messages, f"{run}/decoded")
    issues = decoded.select("uri", F.inline("issues")).select(
        "uri", F.col("line_no").cast("int"), "stage", "severity")
    write_table(issues, f"{run}/issues")
    obs = tb.observations(decoded).select(*OBSERVATION_OUTPUT)
    if not write_by_year(obs, f"{run}/observations", "message_date"):
        return obs.limit(0)
    return spark.read.parquet(f"{run}/observations").select(*OBSERVATION_OUTPUT)


def write_observations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the observation table by year and read back the checkable columns."""
    run = run_dir(spark, output_dir, "write-observations")
    messages = scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins")))
    obs = tb.observations(decode_messages(messages))
    cols = ["uri", "level_pos", "level_type", "pressure_mb", "temperature_c", "wind_speed_kt"]
    if not write_by_year(obs.select(*cols, "message_date"), f"{run}/observations", "message_date"):
        return obs.select(*cols, F.lit(None).cast("int").alias("year")).limit(0)
    back = spark.read.parquet(f"{run}/observations")
    return back.select(*cols, F.col("year").cast("int"))


def write_item_json_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save every dated, usable bulletin's item as STAC JSON and read the documents back."""
    run = run_dir(spark, output_dir, "items-json")
    messages = scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins")))
    items = build_items(decode_messages(messages))
    write_item_json(items, f"{run}/items")
    return read_item_json(spark, f"{run}/items")


def _outcomes(decoded: DataFrame, registered: DataFrame, collection: str) -> DataFrame:
    """Outcome per message: failed, rejected (undated), duplicate or accepted.

    ``registered`` holds the ids already in the collection.  Among messages of
    the run sharing an id, the greatest uri wins and the others are duplicates.
    """
    items = build_items(decoded, collection)
    winners = items.groupBy("id").agg(F.max("uri").alias("winner"))
    known = registered.withColumn("registered", F.lit(True))
    scored = items.join(winners, "id").join(known, "id", "left").select(
        "uri", "id",
        F.when(F.col("registered").isNotNull() | (F.col("uri") != F.col("winner")), F.lit("duplicate"))
        .otherwise(F.lit("accepted")).alias("item_outcome"),
    )
    base = decoded.select(
        "uri",
        F.when(F.col("fatal"), F.lit("failed"))
        .when(F.col("message_date").isNull(), F.lit("rejected")).alias("base_outcome"),
    )
    return base.join(scored, "uri", "left").select(
        "uri",
        F.col("id").alias("item_id"),
        F.lit(collection).alias("collection_id"),
        F.coalesce(F.col("base_outcome"), F.col("item_outcome")).alias("outcome"),
    )


def record_run(store: CatalogStore, run: str, collection: str, decoded: DataFrame, settled: DataFrame) -> None:
    """Add a run's accepted items, missing collection and upload log to the catalog.

    ``settled`` has ``uri, collection_id, item_id, outcome``.
    """
    wanted = store.spark.createDataFrame([(collection,)], "collection_id string")
    accepted = settled.filter(F.col("outcome") == "accepted").select("uri", "outcome")
    created = F.col("outcome") == "accepted"
    log = settled.filter(F.col("outcome").isin("accepted", "duplicate")).select(
        F.shiftrightunsigned(F.xxhash64(F.lit(run), "uri"), 1).alias("request_id"),
        F.current_timestamp().alias("attempted_at"), "uri", "collection_id", "item_id",
        F.when(created, 200).otherwise(409).alias("http_status"),
        F.when(created, "OK").otherwise("Conflict").alias("reason"))
    store.add(run, {
        "catalog_collections": cat.missing_collections(wanted, store.read("catalog_collections")),
        "catalog_items": cat.catalog_rows(build_items(decoded, collection).join(accepted, "uri")),
        "upload_log": log,
    })


def ingest_messages(messages: DataFrame, catalog: DataFrame, collection: str, run: str, accept_empty: bool = False,
                    save_items: bool = True) -> DataFrame:
    """Decode ``messages``, decide their outcomes, and save these with the accepted items, issues and counts."""
    spark = messages.sparkSession
    decoded = stage_decoded(spark, messages, f"{run}/decoded", accept_empty)
    outcomes = _outcomes(decoded, cat.registered_ids(catalog, collection), collection)
    write_table(outcomes, f"{run}/status")
    status = spark.read.parquet(f"{run}/status")
    if save_items:
        items = build_items(decoded, collection).join(
            status.filter(F.col("outcome") == "accepted").select("uri"), "uri", "left_semi")
        write_item_json(items, f"{run}/items_json")
        write_item_parquet(item_table(items), f"{run}/items_parquet")
    issues = decoded.select("uri", F.inline("issues"))
    write_table(issues, f"{run}/issues")
    summary = status.agg(F.count(F.lit(1)).alias("attempted"),
                         F.count_if(F.col("outcome") == "accepted").alias("successful"))
    write_table(summary, f"{run}/summary")
    return status


def parse_recon_archive(
    spark: SparkSession,
    tables_dir: str,
    collection: str = DEFAULT_COLLECTION,
    output_dir: str | None = None,
    api_base_url: str | None = None,
    transport=None,
    state_dir: str | None = None,
) -> DataFrame:
    """Whole archive job: index links, latest fetches, decode, items, catalog, saved outputs.

    A bulletin is in scope when an index page links to its uri or it was read
    from a ``file:`` uri.  Returns one outcome row per in-scope uri.  With
    ``api_base_url``, the accepted items are also published to that STAC API
    (through ``transport`` when given) and the answers saved as ``published``;
    only items that the API has taken count as registered.

    ``state_dir`` keeps what runs add to the catalog, the collections and the
    upload log; runs that share it see each other's items.  ``output_dir`` holds
    the files of one run and must be new.
    """
    run = run_dir(spark, output_dir, "parse-recon")
    store = CatalogStore(spark, state_dir or f"{run}/state", tables_dir)
    pages = spark.read.parquet(tables_path(tables_dir, "index_pages"))
    links = index_pages.archive_links(pages).select(
        F.col("link").alias("uri"), F.lit(True).alias("listed")).distinct()
    messages = scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins")))
    in_scope = messages.join(links, "uri", "left").filter(
        F.col("listed").isNotNull() | F.col("uri").startswith("file:")).drop("listed")
    status = ingest_messages(in_scope, store.read("catalog_items"), collection, run)
    settled = status
    if api_base_url:
        decoded = spark.read.parquet(f"{run}/decoded")
        accepted = build_items(decoded, collection).join(
            status.filter(F.col("outcome") == "accepted").select("uri"), "uri", "left_semi")
        answers = (publish_items(accepted, api_base_url, transport) if transport
                   else publish_items(accepted, api_base_url))
        write_table(answers, f"{run}/published")
        refused = spark.read.parquet(f"{run}/published").filter(F.col("outcome").isin("failed", "rejected"))
        settled = status.join(refused.select("uri"), "uri", "left_anti")
    record_run(store, run, collection, spark.read.parquet(f"{run}/decoded"), settled)
    return status.select("uri", "item_id", "collection_id", "outcome")


def ingest_resume_after_stop(
    spark: SparkSession,
    tables_dir: str,
    collection: str = DEFAULT_COLLECTION,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Resume an ingest: only bulletins without a settled upload are handled.

    A uri is settled when the upload log has a 200 or 409 for it in the
    collection, or the catalog already holds an item with it as source
    asset.  The run adds its items and its upload-log rows (200 for accepted,
    409 for duplicate) to ``state_dir``, so a further restart that names the
    same folder skips them too.  ``output_dir`` holds the files of one run and
    must be new.
    """
    run = run_dir(spark, output_dir, "resume")
    store = CatalogStore(spark, state_dir or f"{run}/state", tables_dir)
    log = store.read("upload_log")
    catalog = store.read("catalog_items")
    settled = log.filter(
        (F.col("collection_id") == collection) & F.col("http_status").isin(*SUCCESS_STATUSES)
    ).select("uri").unionByName(catalog.select(F.col("asset_href").alias("uri")))
    messages = scan_messages(read_bulletins(spark, tables_path(tables_dir, "bulletins")))
    pending = messages.join(settled, "uri", "left_anti")
    status = ingest_messages(pending, catalog, collection, run)
    record_run(store, run, collection, spark.read.parquet(f"{run}/decoded"), status)
    return status.select("uri", "item_id", "outcome")


def plot_catalog_markers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Map data of a folder of item files: rejects saved with reasons, one marker per usable item.

    With no valid document the job saves the rejects and returns no markers.
    """
    run = run_dir(spark, output_dir, "markers")
    docs = spark.read.parquet(tables_path(tables_dir, "item_docs"))
    checked = item_docs.valid_items(docs)
    write_table(checked.filter(~F.col("valid")), f"{run}/rejects")
    markers = item_docs.with_centre(item_docs.map_markers(docs))
    return markers.select("path", "id", "latitude", "longitude", "datetime", "originator",
                          "wind_levels", F.col("href").alias("asset_href"), "is_centre")


