"""The bulletin archive table and its clean, one-row-per-uri view.

``bulletins`` holds one row per fetch of one bulletin file
(``uri, message, read_error, fetched_at``).  The same file can be fetched more
than once; decoding always uses the latest fetch of each uri.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import normalize_newlines
from ..session import use_utc

BULLETIN_COLUMNS = ["uri", "message", "read_error", "fetched_at"]


def read_bulletins(spark: SparkSession, path: str) -> DataFrame:
    """The bulletin fetch table at ``path``; the session computes times in UTC."""
    use_utc(spark)
    return spark.read.parquet(path).select(*BULLETIN_COLUMNS)


def latest_fetches(bulletins: DataFrame) -> DataFrame:
    """One row per uri: the fetch with the latest ``fetched_at``.

    Ties go to the greater message, a NULL message last.  Columns: ``uri,
    message, read_error, fetched_at, fetch_count`` where ``fetch_count``
    counts every row of the uri, exact repeats included.  The aggregation is
    partial (map-side) before the shuffle on ``uri``.
    """
    # One struct is both order and result, so the text crosses the shuffle once.
    best = F.max(F.struct("fetched_at", "message", "read_error"))
    return (
        bulletins.groupBy("uri")
        .agg(best.alias("w"), F.count(F.lit(1)).alias("fetch_count"))
        .select("uri", "w.message", "w.read_error", "w.fetched_at", "fetch_count")
    )


def clean_messages(latest: DataFrame) -> DataFrame:
    """Normalise a latest-fetch table into the ``messages`` table.

    Line endings become LF; an empty message counts as a failed read with
    ``read_error = 'empty'``; ``message`` is NULL whenever ``read_error`` is
    set.  Text is otherwise unchanged.
    """
    empty = F.col("read_error").isNull() & (F.coalesce(F.col("message"), F.lit("")) == "")
    read_error = F.when(empty, F.lit("empty")).otherwise(F.col("read_error"))
    message = F.when(read_error.isNull(), normalize_newlines(F.col("message")))
    return latest.select(
        "uri",
        message.alias("message"),
        read_error.alias("read_error"),
        "fetched_at",
        "fetch_count",
    )


def scan_messages(bulletins: DataFrame) -> DataFrame:
    """Validate fetched bulletins into a clean messages table, one row per uri."""
    return clean_messages(latest_fetches(bulletins))


def read_message_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Bulletin files of a folder as fetch rows: ``uri, message, read_error, fetched_at``.

    Each file is read whole as bytes; text that is not valid UTF-8 becomes a
    read error instead of being silently replaced.  ``file:/x`` paths are
    written ``file:///x``; ``fetched_at`` is the file's modification time.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    valid = F.is_valid_utf8(F.col("content"))
    uri = F.regexp_replace(F.col("path"), r"^file:/(?!/)", "file:///")
    return files.select(
        uri.alias("uri"),
        F.when(valid, F.col("content").cast("string")).alias("message"),
        F.when(~valid, F.lit("invalid UTF-8")).alias("read_error"),
        F.col("modificationTime").alias("fetched_at"),
    )
