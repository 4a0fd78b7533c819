"""A Spark data source for players' history folders.

Spark's own file sources skip names that start with ``.`` or ``_`` and list folders
on the driver.  This one lists them in tasks, each working on a slice of the
accounts, so that the list of files only ever exists as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from runlens.functions.time import RUN_SUFFIX
from runlens.session import ship_package

CONTENT_AT_ONCE = 32_000_000  # bytes of files that a task hands over together


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder, given as a local path or as a URI, and the folder's path in it."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return FileSystem.from_uri(folder)


class HistoryFileSource(DataSource):
    """``*.run`` files in ``<path>/<account>/<profile>/history/``, without their content.

    Options: ``path``, the folder of all accounts, and ``slices``, into how many
    tasks the accounts are dealt out.
    """

    @classmethod
    def name(cls) -> str:
        return "history_files"

    def schema(self) -> str:
        return "account string, profile string, file string, size bigint, modified_at timestamp"

    def reader(self, schema) -> HistoryFileReader:
        return HistoryFileReader(self.options["path"], int(self.options.get("slices", "1")))


class HistoryFileReader(DataSourceReader):
    def __init__(self, root: str, slices: int):
        self.root, self.slices = root, slices

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(number) for number in range(self.slices)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        store, root = open_folder(self.root)

        def below(path: str, kind: FileType) -> list[FileInfo]:
            return [f for f in store.get_file_info(FileSelector(path, allow_not_found=True)) if f.type == kind]

        for account in below(root, FileType.Directory):
            if crc32(account.base_name.encode("utf-8", "surrogateescape")) % self.slices == partition.value:
                for profile in below(account.path, FileType.Directory):
                    for file in below(f"{profile.path}/history", FileType.File):
                        if file.base_name.endswith(RUN_SUFFIX):
                            yield account.base_name, profile.base_name, file.base_name, file.size, file.mtime


def list_history_files(spark: SparkSession, saves_root: str) -> DataFrame:
    """Account, profile, name, size and time of every run file below ``saves_root``."""
    ship_package(spark)
    spark.dataSource.register(HistoryFileSource)
    return (spark.read.format("history_files").option("path", saves_root)
            .option("slices", str(2 * spark.sparkContext.defaultParallelism)).load())


def with_content(listed: DataFrame, saves_root: str) -> DataFrame:
    """Add each file's bytes as ``content``.

    The files are dealt out anew first: an account with very many files is listed by
    one task, but read by all.
    """
    schema = "account string, profile string, file string, size bigint, modified_at timestamp, content binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(saves_root)
        for batch in batches:
            start, contents, size = 0, [], 0
            names = zip(*(batch.column(c).to_pylist() for c in ("account", "profile", "file")))
            for number, (account, profile, file) in enumerate(names, 1):
                with store.open_input_stream(f"{root}/{account}/{profile}/history/{file}") as stream:
                    contents.append(stream.read())
                size += len(contents[-1])
                if size >= CONTENT_AT_ONCE or number == batch.num_rows:
                    part = batch.slice(start, number - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())],
                                                     [*part.schema.names, "content"])
                    start, contents, size = number, [], 0

    tasks = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "account", "profile", "file").mapInArrow(read, schema)
