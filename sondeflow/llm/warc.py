"""Web archive (WARC) records of pages, and fixity audits of archive replicas by Merkle trees.

A replica is a table of records with their file, byte offset and content.
Every record is hashed, and a file's records are cut into ranges in order of
offset; the hashes of a range are hashed in order, then those of neighbouring
ranges, and so on up to one root per file.  A range ends after a hash that starts
with a zero, so ranges fall back into step after a missing or added record.  Two
replicas are compared root by root, and only ranges that differ are opened, so an
audit of intact copies compares one hash per file, and a damaged record is found
by following one path.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: Bytes of content that one archive file gathers on average.
FILE_BYTES = 32 << 20
#: How a hash starts that ends a range: one in sixteen does.
LAST = "0"
#: Levels of ranges between the records and the root of a file.
LEVELS = 3

END = "\r\n\r\n"


def page_records(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Pages as WARC resource records laid out in files.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``file, offset, length, record_id, record``, ``record`` being the
    text of the record with its final blank lines.  A null url or html is
    written as empty.  Rows that repeat a ``page_id`` are separate records.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit(END), body, F.lit(END))
    rows = pages.select(F.col("page_id").cast("string").alias("record_id"), record.alias("record"))
    rows = rows.withColumn("length", F.octet_length("record").cast("long"))
    files = max(1, round((rows.agg(F.sum("length")).first()[0] or 0) / file_bytes))
    rows = rows.withColumn("file", F.pmod(F.xxhash64("record_id", F.sha2("record", 256)), F.lit(files)).cast("int"))
    # Offsets are running sums over one file, which is bounded by its size.
    before = Window.partitionBy("file").orderBy("record_id", F.sha2("record", 256)).rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length",
                       "record_id", "record")


def write_warc(records: DataFrame, path: str, partitions: int) -> None:
    """Write records as uncompressed WARC files into a new folder."""
    body = F.expr(f"substring(record, 1, length(record) - {len(END)})").alias("value")
    records.repartition(partitions, "file", "offset").select(body).write.option("lineSep", END).text(path)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    length_of = re.compile(rb"\r\nContent-Length: *(\d+)\r\n", re.IGNORECASE)
    id_of = re.compile(rb"\r\nWARC-Record-ID: *([^\r]*)\r\n", re.IGNORECASE)
    start_of = re.compile(rb"WARC/\d\.\d\r\n(?=(?:[^\r\n]+\r\n)*?WARC-Record-ID:)", re.IGNORECASE)
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, rows = content.as_py(), 0, []
            while at < len(data):
                head = data.find(b"\r\n\r\n", at) if start_of.match(data, at) else -1
                header = data[at:head + 2] if head >= 0 else b""
                size = length_of.search(header)
                end = head + 4 + int(size[1]) + 4 if size else 0
                if data[end - 4:end] != b"\r\n\r\n" or not size:
                    # A damaged record hides where it ends: it reaches to the next header.
                    following = start_of.search(data, max(head + 4, at + 1))
                    end = following.start() if following else len(data)
                found = id_of.search(header)
                rows.append((path, at, end - at, found[1].decode("utf-8", "replace") if found else None,
                             data[at:end]))
                at = end
            types = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["file", "offset", "length", "record_id", "record"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, length, record_id, record`` of the uncompressed WARC files of a folder."""
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(name.alias("file"), "content").mapInArrow(
        _split, "file string, offset long, length long, record_id string, record binary")


def _in_ranges(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add the range that each node of a file lies in, numbered in order, and the hash of the node ``before`` it."""
    # Windows run over the hashes of one file, which its size bounds.
    along = Window.partitionBy("file").orderBy(*order)
    ends = F.coalesce(F.col("hash").startswith(LAST), F.lit(False)).cast("int")
    number = F.coalesce(F.sum(ends).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return nodes.select("*", number.alias("range"), F.coalesce(F.lag("hash").over(along), F.lit("")).alias("before"))


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Tables ``file, node, hash, range, before`` from the records (first) up to one root per file (last).

    ``node`` is a node's place in its file and ``range`` the node above it.
    """
    leaves = records.select("file", "offset", "length", "record_id", F.sha2("record", 256).alias("hash"))
    tree = [materialize(_in_ranges(leaves, ["offset", "record_id", "hash"]), "record-hashes")]
    for level in range(LEVELS + 1):
        place = "offset" if level == 0 else "node"
        parent = F.col("range") if level < LEVELS else F.lit(0).cast("long")
        children = F.array_sort(F.collect_list(F.struct(place, *(["record_id"] if level == 0 else []), F.coalesce("hash", F.lit("")).alias("hash"))))
        nodes = tree[-1].groupBy("file", parent.alias("node")).agg(
            F.sha2(F.array_join(F.transform(children, lambda x: x["hash"]), " "), 256).alias("hash"))
        tree.append(materialize(_in_ranges(nodes, ["node"]), "range-hashes"))
    return tree


def _differing(sides: list[DataFrame]) -> list[DataFrame]:
    """Nodes of both sides that the other lacks, or has after another node, as ``file, range`` for the level below."""
    key = ["file", "hash", "before"]
    both = sides[0].select(*key, F.lit(1).alias("n")).unionByName(sides[1].select(*key, F.lit(-1).alias("n")))
    unequal = materialize(both.groupBy(*key).agg(F.sum("n").alias("n")).filter("n <> 0").drop("n"), "open-ranges")
    return [side.join(unequal, key, "left_semi").select("file", F.col("node").alias("range")) for side in sides]


def _out_of_order(rows: pd.DataFrame) -> pd.DataFrame:
    """The fewest records of a file without which the others follow in the same order on both sides."""
    rows = rows.sort_values("a_offset", kind="stable")
    ends, last, link = [], [], []
    for k, offset in enumerate(rows["b_offset"]):
        at = bisect_left(ends, offset)
        link.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [offset], [k]
    in_order, k = set(), last[-1] if last else -1
    while k >= 0:
        in_order.add(k)
        k = link[k]
    return rows[[k not in in_order for k in range(len(rows))]]


def _compared(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """``file, record_id, a, b, moved`` of records that differ; ``a`` and ``b`` are the two sides' offset, length and hash."""
    content = ["file", "record_id", "hash"]
    rows = primary.withColumn("side", F.lit("a")).unionByName(replica.withColumn("side", F.lit("b")))
    rows = rows.withColumn("turn", F.row_number().over(Window.partitionBy("side", *content).orderBy("offset")))
    rows = materialize(rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*content, "turn"))), "opened-records")

    def side_by_side(rows: DataFrame, key: list[str]) -> DataFrame:
        record = F.struct("offset", "length", "hash")
        return rows.groupBy(*key, "turn").agg(*[F.max(F.when(F.col("side") == side, record)).alias(side) for side in "ab"])

    single = rows.filter("n = 1").withColumn("turn", F.row_number().over(
        Window.partitionBy("side", "file", "record_id").orderBy("offset")))
    changed = side_by_side(single, ["file", "record_id"]).select("file", "record_id", "a", "b", F.lit(False).alias("moved"))
    paired = side_by_side(rows.filter("n = 2"), content).select(
        "file", "record_id", F.col("a.offset").alias("a_offset"), F.col("b.offset").alias("b_offset"), "a.length", "a.hash")
    moved = paired.groupBy("file").applyInPandas(_out_of_order, paired.schema)
    return changed.unionByName(moved.select("file", "record_id", *[
        F.struct(F.col(f"{side}_offset").alias("offset"), "length", "hash").alias(side) for side in "ab"], F.lit(True).alias("moved")))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of an archive.

    Both need ``file, offset, length, record_id, record`` as :func:`page_records` and
    :func:`read_warc` return them; other columns are ignored.  Returns ``file,
    offset, record_id, status, primary_length, replica_length, primary_sha256,
    replica_sha256`` with ``status`` ``altered``, ``missing``, ``extra`` or ``moved`` as seen
    from the primary; identical replicas give no row.  A record with null content
    counts as a record without a hash.  Records are matched by id and content
    wherever they lie in their file, repeated ones one by one; ``offset`` is the
    primary's, or the replica's for extra records.  Of records in another order, the
    fewest are reported as moved that explain it.  Where ranges moved as a whole, these
    are records of the first one.  Offsets that only shift are no damage.
    """
    trees = [merkle_tree(records) for records in (primary, replica)]
    sides = [tree[-1] for tree in trees]
    for level in range(LEVELS, -1, -1):
        opened = _differing(sides)
        sides = [tree[level].join(ranges, ["file", "range"] if level < LEVELS else ["file"], "left_semi")
                 for tree, ranges in zip(trees, opened)]
    columns = ["file", "offset", "length", "record_id", "hash"]
    status = F.when(F.col("moved"), "moved").when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("altered")
    return _compared(*[side.select(*columns) for side in sides]).select(
        "file", F.coalesce("a.offset", "b.offset").alias("offset"), "record_id", status.alias("status"),
        F.col("a.length").alias("primary_length"), F.col("b.length").alias("replica_length"),
        F.col("a.hash").alias("primary_sha256"), F.col("b.hash").alias("replica_sha256"))
