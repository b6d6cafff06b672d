"""Write partitioned Parquet without sorting by the partition column.

By default, each task sorts its output so that it can write one file at a time. Rows decoded from
Parquet or exploded to days are many times the size of the task's input, so that sort exhausts task
memory and spills. Keeping one writer open per partition value lets the rows stream instead.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# A task with more partition values than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64
# Each open file buffers one row group.
ROW_GROUP_BYTES = 16 * 2**20
# Codec for stored and staged tables. Spark's default produces much larger files.
COMPRESSION = "zstd"

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


def write_partitioned(
    df: DataFrame, path: str, partition_column: str, mode: str = "error"
) -> None:
    """Write to ``<path>/<partition_column>=<value>``, for a low-cardinality column like month."""
    with _enable_concurrent_writers(df.sparkSession):
        writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.partitionBy(partition_column).parquet(
            path, mode=mode, compression=COMPRESSION
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers until the session's last active write finishes.

    Spark only exposes this as a session-level setting. A value already set by the user is kept.
    """
    with _lock:
        manages_conf = (
            spark in _active_writes
            or spark.conf.get(MAX_OPEN_FILES_CONF_KEY, None) is None
        )
        if manages_conf:
            spark.conf.set(MAX_OPEN_FILES_CONF_KEY, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if manages_conf:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_OPEN_FILES_CONF_KEY)
