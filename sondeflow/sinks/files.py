"""File sinks: item JSON documents, flat item Parquet, observations, issues.

Writers take a DataFrame and an output folder and return what they wrote,
read back from that folder, so a caller can check a round trip.  Parquet
outputs are partitioned by year, so a reader that asks for one year touches
one folder.  Empty inputs write nothing at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.items import file_key, item_document

ITEM_JSON_SCHEMA = (
    "type string, stac_version string, id string, "
    "geometry struct<type:string, coordinates:array<double>>, bbox array<double>, "
    "properties struct<datetime:string>, "
    "assets struct<raw_dropsonde_message:struct<href:string, type:string, title:string, roles:array<string>>>"
)


def item_documents(items: DataFrame) -> DataFrame:
    """``file_key, uri, document``: one JSON document per file key, the greatest uri winning."""
    docs = items.select(file_key(F.col("id")).alias("file_key"), "uri",
                        item_document().alias("document"))
    return docs.groupBy("file_key").agg(
        F.max_by(F.struct("uri", "document"), F.col("uri")).alias("w")
    ).select("file_key", "w.uri", "w.document")


def write_item_json(items: DataFrame, path: str) -> None:
    """Save items as STAC JSON, one document per line, one line per file key."""
    item_documents(items).select("document").write.mode("errorifexists").text(path)


def read_item_json(spark: SparkSession, path: str) -> DataFrame:
    """Items read back from :func:`write_item_json` output: ``file_key, id, uri, datetime``."""
    docs = spark.read.text(path).select(F.from_json("value", ITEM_JSON_SCHEMA).alias("d"))
    return docs.select(
        file_key(F.col("d.id")).alias("file_key"),
        F.col("d.id").alias("id"),
        F.col("d.assets.raw_dropsonde_message.href").alias("uri"),
        F.col("d.properties.datetime").alias("datetime"),
    )


def hadoop_fs(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as that store's own object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return fs.exists(hpath)


def write_by_year(df: DataFrame, path: str, time_col: str) -> bool:
    """Write ``df`` as Parquet partitioned by the year of ``time_col``.

    The input is computed once: it is written, and when the write produced
    no partition (no rows), the folder this call just created is removed, so
    nothing is left behind.  Returns whether any rows were written.
    """
    return write_partitioned(df.withColumn("year", F.year(time_col)), path, "year")


def write_partitioned(df: DataFrame, path: str, column: str) -> bool:
    """Write ``df`` as Parquet partitioned by ``column``; write nothing when it has no rows."""
    spark = df.sparkSession
    fs, hpath = hadoop_fs(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    written = any(status.getPath().getName().startswith(f"{column}=") for status in fs.listStatus(hpath))
    if not written:
        fs.delete(hpath, True)
    return written


def write_item_parquet(table: DataFrame, path: str) -> bool:
    """Save the flat item table (``items.item_table``) as Parquet by year; nothing when empty."""
    return write_partitioned(table, path, "year")


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)

