"""A landing folder as a Spark source, for batch reads and for streams.

Register it with ``spark.dataSource.register(LandingFolder)``; then
``spark.read.format("landing_folder").load(path)`` gives one row per file, and
``spark.readStream`` the files as they arrive or change. The folder may lie on any
file system that PyArrow can open.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Files are dealt to tasks in lots of about this size; a larger file is a lot of its own.
LOT_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LandedFile:
    """A file as it was listed; a changed file is a new one."""

    name: str
    size: int
    modified_ns: int


@dataclass
class Lot(InputPartition):
    files: list[LandedFile]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def _listed(path: str) -> list[LandedFile]:
    """All files below ``path`` by name, but for those that start with ``_`` or ``.``, which writers use for files in progress."""
    system, root = _open(path)
    found = system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
    names = [(info.path[len(root):].lstrip("/"), info) for info in found if info.type == fs.FileType.File]
    return sorted((LandedFile(name, info.size, info.mtime_ns) for name, info in names
                   if not any(part[0] in "_." for part in name.split("/"))), key=lambda file: file.name)


def _lots(files: list[LandedFile]) -> list[Lot]:
    lots, size = [], LOT_BYTES
    for file in files:
        if size + file.size > LOT_BYTES:
            lots.append(Lot([]))
            size = 0
        lots[-1].files.append(file)
        size += file.size
    return lots


def _read(path: str, lot: Lot) -> Iterator[pa.RecordBatch]:
    system, root = _open(path)
    for file in lot.files:
        with system.open_input_stream(f"{root.rstrip('/')}/{file.name}") as stream:
            content = stream.read().decode("utf-8", "replace")
        yield pa.RecordBatch.from_arrays([pa.array([file.name]), pa.array([file.size], pa.int64()), pa.array([content])],
                                         ["file_name", "size", "content"])


class LandingFolder(DataSource):
    """Source ``landing_folder``; streams also need the option ``log``, a folder of their own for what they have listed."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return "file_name string, size bigint, content string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return FolderReader(self.options["path"])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FolderStream(self.options["path"], self.options["log"])


class FolderReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Lot]:
        return _lots(_listed(self.path)) or [Lot([])]

    def read(self, partition: Lot) -> Iterator[pa.RecordBatch]:
        return _read(self.path, partition)


class FolderStream(DataSourceStreamReader):
    """Offsets count listings. Each is stored before its number is given out, so a replayed batch reads the same files."""

    def __init__(self, path: str, log: str):
        self.path = path
        self.log = log

    def _listings(self) -> list[list[LandedFile]]:
        system, root = _open(self.log)
        found = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        listings = []
        for info in sorted((info for info in found if info.extension == "json"), key=lambda info: info.base_name):
            with system.open_input_stream(info.path) as stream:
                listings.append([LandedFile(*file) for file in json.loads(stream.read())])
        return listings

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        listings = self._listings()
        known = {file for listing in listings for file in listing}
        new = [[file.name, file.size, file.modified_ns] for file in _listed(self.path) if file not in known]
        if not new:
            return {"listing": len(listings)}
        system, root = _open(self.log)
        system.create_dir(root, recursive=True)
        target = f"{root.rstrip('/')}/{len(listings) + 1:09d}"
        with system.open_output_stream(target + ".part") as stream:
            stream.write(json.dumps(new).encode())
        system.move(target + ".part", target + ".json")
        return {"listing": len(listings) + 1}

    def partitions(self, start: dict, end: dict) -> list[Lot]:
        listed = self._listings()[start["listing"]:end["listing"]]
        # A file that changed between two listings is read once, as it is now.
        return _lots(sorted({file.name: file for listing in listed for file in listing}.values(), key=lambda file: file.name))

    def read(self, partition: Lot) -> Iterator[pa.RecordBatch]:
        return _read(self.path, partition)
