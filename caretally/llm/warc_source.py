"""The ``warc`` data source: read and write directories of web archives as tables of records.

Files are accessed through Arrow's file systems, which support local and mounted directories, HDFS,
S3, GCS and Azure. The schema may include any of the ``COLUMNS``. Any other column is read from the
WARC header of the same name, as a string or an integer.
"""

import io
import json
import operator
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from caretally.llm.warc_records import (
    Record,
    WarcError,
    as_member,
    encode,
    scan_records,
)
from caretally.sources.folders import Folder

Getter = Callable[[Record], Any]

MEGABYTE = 1 << 20
# A batch is emitted to Spark once it reaches this many bytes or records.
BATCH_BYTES = 8 * MEGABYTE
BATCH_RECORDS = 4096
READ_BUFFER_BYTES = 1 << 16
# Marker file that exists while a job's output may be only partially committed.
UNFINISHED_MARKER = "_UNFINISHED"


def _header(name: str) -> Getter:
    return lambda record: record.headers.get(name)


def _int_header_getter(name: str) -> Getter:
    return lambda record: int(text) if (text := record.headers.get(name)) else None


def _parse_capture_time(record: Record) -> datetime | None:
    """Return the capture time, or None if it is missing or less precise than a day."""
    try:
        timestamp = datetime.fromisoformat(record.headers.get("WARC-Date") or "")
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Each column's type and getter, ordered by how far into the record the getter has to read.
COLUMNS: dict[str, tuple[str, Getter]] = {
    "file": ("string", operator.attrgetter("file")),
    "offset": ("long", operator.attrgetter("offset")),
    "record_type": ("string", _header("WARC-Type")),
    "record_id": ("string", _header("WARC-Record-ID")),
    "date": ("timestamp", _parse_capture_time),
    "target_uri": ("string", _header("WARC-Target-URI")),
    "content_type": ("string", _header("Content-Type")),
    "content_length": ("long", _int_header_getter("Content-Length")),
    "payload_digest": ("string", _header("WARC-Payload-Digest")),
    "refers_to": ("string", _header("WARC-Refers-To")),
    "headers": ("map<string, string>", lambda record: record.headers.items()),
    "http_status": ("int", operator.attrgetter("http_status")),
    "http_content_type": (
        "string",
        lambda record: record.http_headers.get("Content-Type"),
    ),
    "http_headers": ("map<string, string>", lambda record: record.http_headers.items()),
    "payload": ("binary", operator.attrgetter("payload")),
    "block": ("binary", operator.attrgetter("block")),
}
DEFAULT_COLUMNS = tuple(name for name in COLUMNS if name != "block")

_NON_PUSHDOWN_COLUMNS = ("headers", "http_headers", "payload", "block")
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = DEFAULT_COLUMNS,
    where: Column | str = "true",
    partition_bytes: int = 128 * MEGABYTE,
) -> DataFrame:
    """Read records from one archive, or all ``*.warc`` and ``*.warc.gz`` files under a directory.

    Missing headers are null. A corrupt record fails the job with an error that names its file, as
    does a partially committed directory. A directory with no archives yields no rows.

    Args:
        spark: The session. This enables filter pushdown for Python data sources on it.
        path: A file or a directory.
        columns: Names from ``COLUMNS``, or the quoted name and the type of any other header.
            Unless ``payload`` or ``block`` is selected, only the headers of each record are read.
        where: A predicate on those columns. Comparisons of headers with literals are pushed down
            and evaluated before the payload is read. Filters applied later are evaluated by Spark.
        partition_bytes: Approximate maximum number of stored bytes read per task.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).schema(_build_schema_ddl(columns))
    reader = reader.options(
        partitionBytes=partition_bytes,
        fewestPartitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 reuses the filters last pushed into a Python source for all queries on that table.
    # A nondeterministic predicate blocks further pushdown, so every query pushes the same filters.
    return (
        reader.load(Folder(spark, path).uri)
        .where(where)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(
    records_df: DataFrame,
    path: str,
    *,
    compress: bool = True,
    file_bytes: int = 1024 * MEGABYTE,
    split_bytes: int = MEGABYTE,
) -> None:
    """Write the ``headers`` map and ``block`` columns to a directory with no existing archives.

    No shuffle is needed. Each task rolls over to a new file after ``file_bytes`` and records a
    split point roughly every ``split_bytes``. Files are committed only after all tasks succeed,
    so task retries do not duplicate records. A null block is written as empty.
    """
    records_df.sparkSession.dataSource.register(WarcSource)
    uri = Folder(records_df.sparkSession, path).uri
    writer = (
        records_df.select("headers", "block")
        .write.format(WarcSource.name())
        .mode("append")
    )
    writer.save(uri, compress=compress, fileBytes=file_bytes, splitBytes=split_bytes)


class WarcSource(datasource.DataSource):
    """Spark data source for WARC files. Use it through ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema_ddl(DEFAULT_COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options["partitionBytes"]),
            int(self.options["fewestPartitions"]),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        path = self.options["path"]
        filesystem, folder = _resolve_filesystem(path)
        if filesystem.get_file_info(
            folder
        ).type != fs.FileType.NotFound and _list_archives(path):
            raise FileExistsError(f"{path} already holds archives")
        return WarcWriter(
            path,
            self.options["compress"] == "true",
            int(self.options["fileBytes"]),
            int(self.options["splitBytes"]),
        )


class WarcPartition(NamedTuple):
    """A file split. ``start`` and ``stop`` are rounded up to split points when it is read."""

    file: str
    file_size: int
    start: int
    stop: int


class WarcReader(datasource.DataSourceReader):
    """Plans partitions from a file listing and evaluates pushed filters using only headers."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int = 1,
    ) -> None:
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._getters = {field.name: _make_field_getter(field) for field in schema}
        self._partition_bytes = partition_bytes
        self._fewest_partitions = min_partitions
        self._filters: list[tuple[str, datasource.Filter]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported = []
        for condition in filters:
            inner = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            if (
                len(inner.attribute) == 1
                and inner.attribute[0] not in _NON_PUSHDOWN_COLUMNS
            ):
                self._filters.append((inner.attribute[0], condition))
            else:
                unsupported.append(condition)
        self._filters.sort(key=lambda pushed: pushed[0].startswith("http_"))
        return unsupported

    def partitions(self) -> list[datasource.InputPartition]:
        """Split files that have split points, and bin-pack small files and remainders."""
        archives = _list_archives(self._path)
        bytes_per_core = sum(size for _, size, _ in archives) // self._fewest_partitions
        target_bytes = min(self._partition_bytes, max(bytes_per_core, MEGABYTE))
        groups, group_bytes = [[]], 0
        for file, size, is_splittable in archives:
            step = target_bytes if is_splittable else max(size, 1)
            for start in range(0, size, step):
                stop = min(start + step, size)
                if group_bytes and group_bytes + stop - start > target_bytes:
                    groups.append([])
                    group_bytes = 0
                groups[-1].append(WarcPartition(file, size, start, stop))
                group_bytes += stop - start
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self._path)
        for split in partition.value:
            with filesystem.open_input_file(split.file) as file:
                stream = io.BufferedReader(file, READ_BUFFER_BYTES)
                records = scan_records(
                    stream, split.file, *_align_to_split_points(filesystem, split)
                )
                try:
                    yield from self._batches(filter(self._is_wanted, records))
                except WarcError as error:
                    location = f"{split.file}, near byte {stream.tell()}"
                    raise WarcError(f"{location}: {error}") from error

    def _is_wanted(self, record: Record) -> bool:
        return all(
            _evaluate_filter(cond, self._getters[name](record))
            for name, cond in self._filters
        )

    def _batches(self, records: Iterator[Record]) -> Iterator[pa.RecordBatch]:
        while True:
            rows, size = [], 0
            for record in records:
                rows.append([getter(record) for getter in self._getters.values()])
                size += record.size - record.unread
                if size >= BATCH_BYTES or len(rows) == BATCH_RECORDS:
                    break
            if not rows:
                return
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=self._schema)


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The names of the archives written by one task attempt."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes to a hidden per-job staging directory and moves the files into place on commit."""

    def __init__(
        self, path: str, compress: bool, file_bytes: int, split_bytes: int
    ) -> None:
        self._path = path
        self._compress = compress
        self._file_bytes = file_bytes
        self._split_bytes = split_bytes
        filesystem, self._folder = _resolve_filesystem(path)
        self._pending = f"{self._folder}/_pending-{uuid.uuid4().hex}"
        filesystem.create_dir(self._pending)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, _ = _resolve_filesystem(self._path)
        stem = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
        records, names = self._encode(iterator), []
        for first in records:
            names.append(
                f"{stem}-{len(names):03}.warc{'.gz' if self._compress else ''}"
            )
            self._fill(
                filesystem, f"{self._pending}/{names[-1]}", chain([first], records)
            )
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)

        def commit_file(name: str) -> None:
            staged_path = f"{self._pending}/{name}"
            final_path = f"{self._folder}/{name}"
            filesystem.move(
                _split_points_path(staged_path), _split_points_path(final_path)
            )
            filesystem.move(staged_path, final_path)

        filesystem.open_output_stream(f"{self._folder}/{UNFINISHED_MARKER}").close()
        # Object stores implement a move as a copy, so move the files in parallel.
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    commit_file, chain.from_iterable(msg.names for msg in messages)
                )
            )
        filesystem.delete_dir(self._pending)
        filesystem.move(
            f"{self._folder}/{UNFINISHED_MARKER}", f"{self._folder}/_SUCCESS"
        )

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        filesystem.delete_dir(self._pending)

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            headers = batch["headers"]
            fields = list(
                zip(headers.keys.to_pylist(), headers.items.to_pylist(), strict=True)
            )
            offsets = headers.offsets.to_pylist()
            for i, block in enumerate(batch["block"]):
                record = encode(
                    fields[offsets[i] : offsets[i + 1]], block.as_py() or b""
                )
                yield as_member(record) if self._compress else record

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> None:
        """Write records until the file reaches its size limit, then write its split points."""
        size, split_points = 0, [0]
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=MEGABYTE
        ) as file:
            for record in records:
                if size - split_points[-1] >= self._split_bytes:
                    split_points.append(size)
                size += file.write(record)
                if size >= self._file_bytes:
                    break
        with filesystem.open_output_stream(_split_points_path(path)) as file:
            file.write(json.dumps([*split_points, size]).encode())


def _build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {COLUMNS[name][0]}" if name in COLUMNS else name for name in columns
    )


def _make_field_getter(field: StructField) -> Getter:
    if field.name in COLUMNS:
        return COLUMNS[field.name][1]
    if not isinstance(field.dataType, StringType | IntegralType):
        raise TypeError(
            f"header {field.name} can be read as text or a whole number only"
        )
    return (
        _header(field.name)
        if isinstance(field.dataType, StringType)
        else _int_header_getter(field.name)
    )


def _evaluate_filter(condition: datasource.Filter, value: Any) -> bool | None:
    """Evaluate a filter on a column value using SQL three-valued logic. None means unknown."""
    match condition:
        case datasource.Not(child):
            result = _evaluate_filter(child, value)
            return None if result is None else not result
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case datasource.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
        case _:
            return _COMPARISONS[type(condition)](value, condition.value)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    filesystem, fs_path = fs.FileSystem.from_uri(
        re.sub(r"^file:/+", "/", re.sub(r"^s3a:", "s3:", path))
    )
    return filesystem, fs_path.rstrip("/")


def _list_archives(path: str) -> list[tuple[str, int, bool]]:
    """Return each archive's path, size and whether it has split points, skipping hidden files."""
    filesystem, root = _resolve_filesystem(path)
    root_info, splits_info = filesystem.get_file_info([root, _split_points_path(root)])
    if root_info.is_file:
        return [(root, root_info.size, splits_info.is_file)]
    listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    sizes = {entry.path: entry.size for entry in listing if entry.is_file}

    def is_visible(entry: str) -> bool:
        return not re.search("/[._]", entry[len(root) :])

    for folder, _, name in (file.rpartition("/") for file in sizes):
        if name == UNFINISHED_MARKER and is_visible(folder):
            raise WarcError(
                f"{folder} lacks archives, as the job that writes it has not finished"
            )
    return [
        (file, size, _split_points_path(file) in sizes)
        for file, size in sorted(sizes.items())
        if file.endswith((".warc", ".warc.gz")) and is_visible(file)
    ]


def _split_points_path(file: str) -> str:
    folder, _, name = file.rpartition("/")
    return f"{folder}/.{name}.splits"


def _align_to_split_points(
    filesystem: fs.FileSystem, split: WarcPartition
) -> tuple[int, int]:
    """Align a split to stored split points. Scanning for them could match a nested archive."""
    if (split.start, split.stop) == (0, split.file_size):
        return split.start, split.stop
    with filesystem.open_input_stream(_split_points_path(split.file)) as file:
        offsets = json.loads(file.read())
    if offsets[-1] != split.file_size:
        raise WarcError(f"{split.file} has changed since its split points were written")
    return (
        offsets[bisect_left(offsets, split.start)],
        offsets[bisect_left(offsets, split.stop)],
    )
