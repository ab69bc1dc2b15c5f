"""Spark data source for a folder tree of bulletin text files, whatever their names.

Spark's own file readers skip names that start with ``_`` or ``.``; bulletin folders have
such files, and each of them must give a row.  This source lists the tree itself and deals
the files to partitions by size, so that neither one folder nor many small files make a
long task.  Empty files are rows too, and a file that cannot be read or is not UTF-8 gives
its reason instead of a text.

Folders are absolute paths or URIs of a store that Arrow reads (``file``, ``hdfs``, ``s3``,
``gs``); every executor must reach them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "file string, uri string, size long, modified timestamp, message string, read_error string"
#: Bytes of files that one partition reads, and bytes that opening a file counts as.
PARTITION_BYTES, OPEN_BYTES = 64 << 20, 64 << 10


@dataclass
class FileShare(InputPartition):
    """Files of one partition: ``(path within the folder, size, time of last change)``."""

    files: list


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path in it."""
    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))
    return store, path.rstrip("/")


def deal_by_size(files: list, limit: int = PARTITION_BYTES) -> list[FileShare]:
    """Shares of at most ``limit`` bytes, or of a single longer file."""
    shares, room = [], 0
    for file in files:
        cost = file[1] + OPEN_BYTES
        if cost > room or not shares:
            shares.append(FileShare([]))
            room = limit
        shares[-1].files.append(file)
        room -= cost
    return shares


class MessageFilesReader(DataSourceReader):
    def __init__(self, folder: str, limit: int):
        self.folder, self.limit = folder, limit

    def partitions(self) -> list[FileShare]:
        store, path = open_folder(self.folder)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        files = [(f.path[len(path) + 1:], f.size or 0, f.mtime) for f in found if f.is_file]
        return deal_by_size(files, self.limit) or [FileShare([])]

    def read(self, partition: FileShare) -> Iterator[tuple]:
        store, path = open_folder(self.folder)
        start = self.folder if "://" in self.folder else f"file://{path}"
        for name, size, modified in partition.files:
            message, error = None, None
            try:
                with store.open_input_stream(f"{path}/{name}") as stream:
                    message = stream.read().decode("utf-8")
            except UnicodeDecodeError:
                error = "invalid UTF-8"
            except OSError as exc:
                error = f"{type(exc).__name__}: {exc}"
            yield name, f"{start.rstrip('/')}/{name}", size, modified, message, error


class MessageFiles(DataSource):
    """``spark.read.format("message_files").load(folder)``; option ``partition_bytes`` sizes the tasks."""

    @classmethod
    def name(cls) -> str:
        return "message_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> MessageFilesReader:
        return MessageFilesReader(self.options["path"], int(self.options.get("partition_bytes", PARTITION_BYTES)))


def read_message_tree(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``: ``file`` (path within it), ``uri, size, modified, message, read_error``."""
    spark.dataSource.register(MessageFiles)
    return spark.read.format("message_files").load(folder)
