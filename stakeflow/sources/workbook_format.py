"""Workbooks as a format of ``spark.read``::

    workbook_format.register(spark)
    cells = spark.read.format("workbook").option("sheets", "all").load("/inbox/2024-05")

It gives the cells that ``read_workbook_cells`` gives. Files are dealt to tasks by
their size, so a large one has a task of its own while small ones share. Names
that start with ``_`` or ``.`` are read too.

Folders are opened with Arrow's file systems: local paths, ``hdfs://``, ``s3://``,
``gs://`` and ``abfss://``. For other stores use ``read_workbook_cells``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stakeflow.sources import xlsx
from stakeflow.sources.workbooks import CELL_SCHEMA, WORKBOOK_SUFFIX

#: Bytes of workbooks that one task reads, unless a single file has more.
TASK_BYTES = 32 << 20
#: Opening a file takes about as long as reading this many bytes.
OPEN_BYTES = 1 << 20

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Workbooks(InputPartition):
    """The files that one task reads."""

    paths: list[str]


def open_folder(folder: str):
    """The file system of ``folder`` and its path there."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


def dealt_by_size(files: list[tuple[int, str]], task_bytes: int) -> list[list[str]]:
    """The paths of (size, path) in groups of at most ``task_bytes``, largest first;
    a larger file is alone."""
    groups: list[list[str]] = []
    room = 0
    for size, path in sorted(files, reverse=True):
        if not groups or size + OPEN_BYTES > room:
            groups.append([])
            room = task_bytes
        groups[-1].append(path)
        room -= size + OPEN_BYTES
    return groups


class WorkbookSource(DataSource):
    """Options: ``sheets`` (``first`` or ``all``), ``suffix`` of the files to read,
    and ``taskBytes``."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return CELL_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options)


class WorkbookReader(DataSourceReader):
    def __init__(self, options) -> None:
        if "path" not in options:
            raise ValueError("name the folder of workbooks: load(folder)")
        self.folder = options["path"]
        self.suffix = options.get("suffix", WORKBOOK_SUFFIX)
        self.task_bytes = int(options.get("taskBytes", TASK_BYTES))
        sheets = options.get("sheets", "first")
        if sheets not in ("first", "all"):
            raise ValueError(f"sheets is 'first' or 'all', not {sheets!r}")
        self.first_sheet_only = sheets == "first"

    def partitions(self) -> list[InputPartition]:
        from pyarrow.fs import FileSelector

        store, root = open_folder(self.folder)
        files = [(f.size, f.path) for f in store.get_file_info(FileSelector(root)) if f.is_file and f.base_name.endswith(self.suffix)]
        # Spark takes an empty list as one partition without files.
        return [Workbooks(paths) for paths in dealt_by_size(files, self.task_bytes)] or [Workbooks([])]

    def read(self, partition: Workbooks) -> Iterator[tuple]:
        store, _ = open_folder(self.folder)
        for path in partition.paths:
            with store.open_input_file(path) as f:
                content = f.read()
            name = path.rpartition("/")[2]
            for cell in xlsx.iter_cells(content, self.first_sheet_only):
                yield (name, *cell)


def register(spark: SparkSession) -> None:
    """Make the format known to the session."""
    spark.dataSource.register(WorkbookSource)
