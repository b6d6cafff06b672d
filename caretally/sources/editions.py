"""Versioned snapshots of a set of tables, committed by a manifest file without folder renames.

Data files are written once, to a unique path under ``data``, and never move. A snapshot is
committed once its manifest ``editions/<number>.json`` exists. The manifest lists the folders of
every table, including those carried over from earlier snapshots. Commits are therefore atomic, even
on an object store, and reading a table is a plain scan. A folder supports one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretally.sources.csv_files import read_written_csv, write_csv
from caretally.sources.folders import Folder
from caretally.sources.partitioned import COMPRESSION, write_partitioned

log = logging.getLogger(__name__)

# The string column that a table is partitioned by. Partitions are overwritten as a whole.
PART = "part"

_DEFAULT_PART = "all"


class Snapshot:
    """The tables and ``notes`` of a folder's latest snapshot. Empty before the first commit."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._pointers = folder / "editions"
        manifest_names = self._pointers.names()
        manifest = (
            json.loads((self._pointers / manifest_names[-1]).read_text())
            if manifest_names
            else {}
        )
        self.number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return the folders of a table or of the given partitions. A CSV table has just one."""
        if name not in self:
            raise FileNotFoundError(f"{self.folder.path} holds no published {name}")
        return [
            f"{self.folder.path}/{path}"
            for part, paths in self._tables[name]["parts"].items()
            if parts is None or part in parts
            for path in paths
        ]

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table or the given partitions. Later snapshots do not affect the result."""
        paths = self.paths(name, parts)
        table = self._tables[name]
        spark = self.folder.spark
        schema = StructType.fromJson(json.loads(table["schema"]))
        if table["format"] == "csv":
            return read_written_csv(spark, paths[0], schema)
        return spark.read.schema(schema).parquet(*paths)


class SnapshotDraft(Snapshot):
    """The next snapshot, before it is committed. Unmodified tables carry over."""

    def __init__(self, folder: Folder, workspace: Folder) -> None:
        super().__init__(folder)
        self.number += 1
        self._workspace = workspace

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        target = self._workspace / name
        df.write.parquet(target.path, compression=COMPRESSION)
        self._enter(name, "parquet", df, {_DEFAULT_PART: [self._relative(target.path)]})
        return self.read(name)

    def write_csv(self, name: str, df: DataFrame, *, compressed: bool = False) -> None:
        """Overwrite a table with a folder of CSV part files."""
        target = self._workspace / name
        write_csv(df, target.path, compressed=compressed)
        self._enter(name, "csv", df, {_DEFAULT_PART: [self._relative(target.path)]})

    def write_parts(
        self, name: str, df: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        """Clear the partitions in ``replacing``, then append each row to its ``part`` partition."""
        target = self._workspace / name
        write_partitioned(df.withColumn("of", F.col(PART)), target.path, "of")
        existing_parts = self._tables[name]["parts"] if name in self else {}
        parts = {
            part: paths
            for part, paths in existing_parts.items()
            if part not in replacing
        }
        for partition_dir in target.names():
            path = self._relative(f"{target.path}/{partition_dir}")
            parts.setdefault(partition_dir.removeprefix("of="), []).append(path)
        self._enter(name, "parquet", df, parts)

    def publish(self) -> None:
        """Commit by writing the manifest. Fails if another writer has committed in the meantime."""
        manifest = {"number": self.number, "notes": self.notes, "tables": self._tables}
        self._pointers.put_text(
            f"{self.number:08}.json", json.dumps(manifest, indent=1)
        )
        log.info("Published edition %d of %s", self.number, self.folder.path)

    def _enter(
        self, name: str, file_format: str, df: DataFrame, parts: dict[str, list[str]]
    ) -> None:
        self._tables[name] = {
            "format": file_format,
            "parts": parts,
            "schema": df.schema.json(),
        }

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder.path}/")


@contextmanager
def next_edition(folder: Folder) -> Iterator[SnapshotDraft]:
    """Yield a draft snapshot that is committed if the block succeeds, and otherwise discarded."""
    with (folder / "data").tentative() as workspace:
        draft = SnapshotDraft(folder, workspace)
        yield draft
    draft.publish()
