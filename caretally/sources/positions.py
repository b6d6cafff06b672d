"""Assign deterministic row sequence numbers to exports that lack them."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import ROW_SEQ

ROWS_PER_FILE = 1 << 36
MAX_BROADCAST_FILES = 100_000

EXPORT_FILE = "export_file"
PLACE_IN_FILE = "place_in_file"
_FILE_RANK = "export_file_rank"


def _with_row_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PLACE_IN_FILE, F.col("_metadata.row_index"))


def with_export_position(
    rows: DataFrame, add_row_index: Callable[[DataFrame], DataFrame] = _with_row_index
) -> DataFrame:
    """Add ``row_seq`` to a file scan, ordered by file path and then by row index within the file.

    The result does not depend on how Spark assigns files to tasks. For formats other than Parquet,
    pass an ``add_row_index`` that adds ``place_in_file`` to a DataFrame that has ``export_file``.
    """
    indexed_df = add_row_index(
        rows.withColumn(EXPORT_FILE, F.col("_metadata.file_path"))
    )
    return assign_row_seq(indexed_df, rows.inputFiles())


def assign_row_seq(indexed_df: DataFrame, files: Iterable[str]) -> DataFrame:
    """Replace ``export_file`` and ``place_in_file`` with a ``row_seq`` across the given files."""
    # Normalize URIs with no host: scans report them with one slash, file listings with three.
    paths = sorted(path.replace(":///", ":/", 1) for path in files)
    file_ranks_df = indexed_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.split(F.lit("\n".join(paths)), "\n")).alias(
            _FILE_RANK, EXPORT_FILE
        )
    )
    join_hint = "broadcast" if len(paths) <= MAX_BROADCAST_FILES else "shuffle_hash"
    file_rank = F.coalesce(
        _FILE_RANK, F.raise_error(F.concat(F.lit("unlisted file "), EXPORT_FILE))
    )
    return (
        indexed_df.join(file_ranks_df.hint(join_hint), EXPORT_FILE, "left")
        .withColumn(ROW_SEQ, file_rank * ROWS_PER_FILE + F.col(PLACE_IN_FILE))
        .drop(EXPORT_FILE, _FILE_RANK, PLACE_IN_FILE)
    )
