"""Publish items to a STAC API server.

For each partition of items: check each collection once (GET
``/collections/{id}``), create it (POST ``/collections``) unless that gave
200, then POST every item to ``/collections/{id}/items``.  One failure does
not stop the rest; each item gives one status row.  A 409 answer means the
id is already there, which is also what a retried POST sees after a lost
task, so it is reported as a duplicate.  The ``transport`` is injectable:
``transport(method, url, json_text) -> (status, reason)``.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.catalog import NEW_COLLECTION_DESCRIPTION, NEW_COLLECTION_LICENSE, NEW_COLLECTION_TITLE, WORLD_BBOX
from ..operators.items import item_document
from ..session import materialize

Transport = Callable[[str, str, str | None], tuple[int, str]]
STATUS_SCHEMA = "uri string, collection_id string, id string, http_status int, reason string, outcome string"
TIMEOUT_S = 30


def http_transport(method: str, url: str, body: str | None) -> tuple[int, str]:
    data = body.encode("utf-8") if body is not None else None
    request = urllib.request.Request(url, data=data, method=method,
                                     headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_S) as response:
            return response.status, response.reason
    except urllib.error.HTTPError as err:
        return err.code, str(err.reason)


def collection_document(collection_id: str) -> str:
    return json.dumps({
        "type": "Collection", "stac_version": "1.0.0", "id": collection_id,
        "title": NEW_COLLECTION_TITLE, "description": NEW_COLLECTION_DESCRIPTION,
        "license": NEW_COLLECTION_LICENSE, "links": [],
        "extent": {"spatial": {"bbox": [WORLD_BBOX]}, "temporal": {"interval": [[None, None]]}},
    })


def outcome_of(status: int | None) -> str:
    """What the answer to a posted item means for it."""
    if status in (200, 201):
        return "accepted"
    if status == 409:
        return "duplicate"
    if status is not None and 400 <= status < 500:
        return "rejected"
    return "failed"


def _publish_partition(api: str, transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for uri, coll, item_id, doc in zip(batch["uri"], batch["collection_id"], batch["id"], batch["document"]):
                status, reason = None, None
                try:
                    if coll not in ready:
                        got, _ = transport("GET", f"{api}/collections/{coll}", None)
                        if got != 200:
                            made, why = transport("POST", f"{api}/collections", collection_document(coll))
                            if made not in (200, 201, 409):
                                raise ConnectionError(f"collection {coll} was refused: {made} {why}")
                        ready[coll] = True
                    status, reason = transport("POST", f"{api}/collections/{coll}/items", doc)
                except Exception as exc:
                    reason = f"{type(exc).__name__}: {exc}"
                rows.append((uri, coll, item_id, status, reason, outcome_of(status)))
            yield pd.DataFrame(rows, columns=["uri", "collection_id", "id", "http_status", "reason", "outcome"])
    return run


def publish_items(items: DataFrame, api_base_url: str, transport: Transport = http_transport) -> DataFrame:
    """POST every item of :func:`sondeflow.operators.items.build_items` output; one status row each.

    The answers are stored at once, so reading the result again sends nothing.
    """
    api = api_base_url.rstrip("/")
    docs = items.select("uri", "collection_id", "id", item_document().alias("document"))
    answers = docs.mapInPandas(_publish_partition(api, transport), STATUS_SCHEMA)
    return materialize(answers.withColumn("http_status", F.col("http_status").cast("int")), "upload-answers")
