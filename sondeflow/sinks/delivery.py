"""Deliver items to a catalog server that sometimes fails, without sending a settled item again.

Items are dealt to shares by their id.  The task of a share writes the answers that it gets
to a log in a shared folder, every few items, and reads that log before it sends anything.
A task that is repeated after a lost executor, or a job that is started again after a stop,
therefore goes on where the log ends and repeats at most the few requests whose answers were
not written yet.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.items import item_document
from ..sources.message_files import open_folder
from .stac_api import Transport, collection_document, http_transport, outcome_of

MAX_REQUESTS = 3
#: Items of one share, and items whose answers are written together.
SHARE_ITEMS, LOG_EVERY = 5_000, 20
RESULT = "id string, uri string, n_requests int, last_status int, outcome string"
LOG = pa.schema([("id", pa.string()), ("uri", pa.string()), ("request", pa.int32()), ("http_status", pa.int32())])

#: ``send(item, n)`` makes the ``n``-th request for a row of items, as a dict, and returns the status, None for a timeout.
Send = Callable[[dict, int], int | None]


def ensure_collection(collection: str, api_base_url: str, transport: Transport = http_transport) -> None:
    """Create the collection on the server unless it is there; an answer that leaves it missing is an error."""
    api = api_base_url.rstrip("/")
    if transport("GET", f"{api}/collections/{collection}", None)[0] == 200:
        return
    status, reason = transport("POST", f"{api}/collections", collection_document(collection))
    if status not in (200, 201, 409):
        raise ConnectionError(f"collection {collection} was refused: {status} {reason}")


def post_item(api_base_url: str, transport: Transport = http_transport) -> Send:
    """A sender that posts an item's document to its collection on a server."""
    api = api_base_url.rstrip("/")

    def send(item: dict, n: int) -> int | None:
        try:
            return transport("POST", f"{api}/collections/{item['collection_id']}/items", item["document"])[0]
        except OSError:
            return None

    return send


def _again(status: int | None) -> bool:
    return status is None or status >= 500


def _deliver(send: Send, log: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answered(store: fs.FileSystem, folder: str) -> dict[str, list]:
        """Statuses by id, in the order of the requests, from what earlier tasks of the share have written."""
        found = defaultdict(dict)
        for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            if info.path.endswith(".parquet"):
                with store.open_input_file(info.path) as file:
                    for row in pq.read_table(file).to_pylist():
                        found[row["id"]][row["request"]] = row["http_status"]
        return {i: [statuses[n] for n in sorted(statuses)] for i, statuses in found.items()}

    def write(store: fs.FileSystem, folder: str, rows: list) -> None:
        if rows:
            store.create_dir(folder, recursive=True)
            name = f"{folder}/{uuid.uuid4().hex}"
            with store.open_output_stream(f"{name}.part") as out:
                pq.write_table(pa.Table.from_pylist(rows, LOG), out)
            store.move(f"{name}.part", f"{name}.parquet")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(log)
        share, known, new = None, {}, []
        for batch in batches:
            out = []
            for k, item in enumerate(batch.to_pylist()):
                if item["share"] != share:
                    write(store, f"{root}/share={share}", new)
                    share, new = item["share"], []
                    known = answered(store, f"{root}/share={share}")
                statuses = known.get(item["id"], [])
                while not statuses or (_again(statuses[-1]) and len(statuses) < MAX_REQUESTS):
                    statuses.append(send(item, len(statuses) + 1))
                    new.append({"id": item["id"], "uri": item["uri"], "request": len(statuses), "http_status": statuses[-1]})
                if len(new) >= LOG_EVERY:
                    write(store, f"{root}/share={share}", new)
                    new = []
                out.append((item["id"], item["uri"], len(statuses), statuses[-1], outcome_of(statuses[-1])))
            # Answers are in the log before their rows leave the task.
            write(store, f"{root}/share={share}", new)
            new = []
            yield pa.RecordBatch.from_pylist([dict(zip(("id", "uri", "n_requests", "last_status", "outcome"), row)) for row in out],
                                             pa.schema([("id", pa.string()), ("uri", pa.string()), ("n_requests", pa.int32()),
                                                        ("last_status", pa.int32()), ("outcome", pa.string())]))

    return run


def deliver_items(items: DataFrame, send: Send, log: str, shares: int | None = None, extra: list[str] | None = None) -> DataFrame:
    """Send every item until it is settled, three times at most; one row per item.

    ``items`` are those of :func:`sondeflow.operators.items.build_items`, one per id; ``extra``
    columns are handed to ``send`` with them.  ``log`` is a folder that all executors reach: it
    keeps every request (``id, uri, request, http_status``), and a later call with the same
    folder sends only items without an outcome.  ``shares`` must not change between such calls.

    Returns ``id, uri, n_requests, last_status, outcome``, evaluated anew whenever it is read,
    which sends nothing more.
    """
    shares = shares or max(1, math.ceil(items.count() / SHARE_ITEMS))
    dealt = items.select("uri", "collection_id", "id", item_document().alias("document"), *(extra or []),
                         F.pmod(F.hash("id"), F.lit(shares)).alias("share"))
    return dealt.repartitionById(shares, F.col("share")).sortWithinPartitions("share", "id").mapInArrow(_deliver(send, log), RESULT)
