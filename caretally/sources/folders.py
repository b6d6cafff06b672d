"""Folders on the cluster's shared file system: scratch space and all-or-nothing publishing.

The only folders that are ever deleted are scratch and draft folders that this module created
under a unique name in the same run. Replaced output is archived under ``_superseded``.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import SparkSession

from caretally.options import ReportOptions

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_REPLACED_FILES = "_replaced_files"


class Folder:
    """A folder on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to a path that does not exist yet."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Return the contents of the small file at this path."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def put_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_file = self / f"_{_generate_unique_name()}"
        target = self / name
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(target)

    @contextmanager
    def tentative(self) -> Iterator["Folder"]:
        """Yield a uniquely named subfolder, which is deleted if the block fails."""
        subfolder = self / _generate_unique_name()
        try:
            yield subfolder
        except BaseException:
            subfolder._file_system.delete(subfolder._hadoop_path, True)
            raise

    def pin(self, options: ReportOptions, *option_names: str) -> None:
        """Record the named options for an incremental table, or check that they are unchanged.

        Continuing with different values would silently mix rows computed under different rules.
        """
        options_folder = self / "options"
        current = ",".join(f"{name}={getattr(options, name)}" for name in option_names)
        if conflicts := [
            recorded for recorded in options_folder.names() if recorded != current
        ]:
            raise ValueError(
                f"{self.path} was built with {conflicts[0]}, not {current}"
            )
        (options_folder / current).create()

    @contextmanager
    def publishing(self, only: Collection[str] | None = None) -> Iterator["Folder"]:
        """Yield a draft folder whose entries replace same-named entries here if the block succeeds.

        A completed draft moves to ``_ready``, and from there its entries are swapped in one by one.
        If a rename fails, earlier renames are rolled back. If the job is killed, the rest stays in
        ``_ready`` and ``settle`` completes the swap. So whenever nothing is pending in ``_ready``,
        the entries are all old or all new. This relies on atomic folder renames.

        If ``only`` lists files as ``<entry>/<file>``, just those are replaced, and all others are
        carried over into the new entries.
        """
        self.settle()
        run_id = _generate_unique_name()
        draft = (self / f"_drafts/{run_id}").create()
        try:
            yield draft
            if only is not None:
                draft.put_text(_REPLACED_FILES, "\n".join(only))
            ready = (self / "_ready").create() / run_id
            _move_with_rollback(chain([(draft, ready)], self._swap(run_id)))
            draft = ready
        finally:
            draft._file_system.delete(draft._hadoop_path, True)

    def is_settled(self) -> bool:
        """Return True if no swap is in progress or was left incomplete."""
        return not any(
            (self / f"_ready/{run_id}").names() for run_id in (self / "_ready").names()
        )

    def settle(self) -> "Folder":
        """Complete any swap left unfinished by a killed job."""
        for run_id in (self / "_ready").names():
            for source, target in self._swap(run_id):
                source.move_to(target)
        return self

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folder":
        """Create a temporary folder in the checkpoint directory, deleted on application exit."""
        folder = cls(
            spark, f"{_get_shared_root(spark)}/caretally-{_generate_unique_name()}"
        ).create()
        folder._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the job's output folder, or a scratch folder for a dry run without a path."""
        return cls.scratch(spark) if path is None else cls(spark, path).settle()

    def _swap(self, run_id: str) -> Iterator[tuple["Folder", "Folder"]]:
        """Yield the remaining (source, target) renames needed to publish a ready draft."""
        ready = self / f"_ready/{run_id}"
        manifest = ready / _REPLACED_FILES
        replaced_files = (
            set(manifest.read_text().splitlines()) if manifest.exists() else None
        )
        for name in ready.names():
            entry = self / name
            if replaced_files is not None:
                retained_paths = (
                    path
                    for file in entry.names()
                    if (path := f"{name}/{file}") not in replaced_files
                )
                yield from ((self / path, ready / path) for path in retained_paths)
            if entry.exists():
                yield entry, (self / f"_superseded/{run_id}").create() / name
            yield ready / name, entry
            log.info("Published %s", entry.path)


def _move_with_rollback(moves: Iterable[tuple[Folder, Folder]]) -> None:
    completed_moves = []
    try:
        for source, target in moves:
            source.move_to(target)
            completed_moves.append((source, target))
    except Exception:
        for source, target in reversed(completed_moves):
            target.move_to(source)
        raise


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
    )


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
