"""A merge-on-read Parquet table that supports upserts in numbered batches.

Each batch writes only the keys that it changes, to its own atomically published folder, and a read
takes each key from the latest batch that contains it. Nothing is modified in place, so a job can
safely stop at any point, and replaying an applied batch is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.joins import join_null_safe, union_all
from caretally.sources.folders import Folder
from caretally.sources.parquet import stage

BATCH = "batch"
DELETED = "deleted"


def make_tombstones(keys_df: DataFrame) -> DataFrame:
    """Return tombstone rows that delete the given keys when upserted."""
    return keys_df.withColumn(DELETED, F.lit(True))


class KeyedTable:
    """A stored table in which a batch replaces all rows for each key that it contains.

    Args:
        folder: The table location. It supports one writer at a time.
        keys: The upsert key columns. A key may have many rows, and null is a valid key.
        snapshot_every: After this many batches the table is compacted into a full snapshot, so
            that a read never has to merge more batches than that.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], snapshot_every: int = 20
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._changes = (folder / "changes").settle()
        self._snapshots = folder / "snapshots"

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return max(_list_batch_numbers(self._changes), default=None)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Raises if it would be applied out of order."""
        applied_ids = _list_batch_numbers(self._changes)
        if batch_id not in applied_ids and applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(
                f"batch {batch_id} comes after batch {applied_ids[-1]} in {self.folder.path}"
            )
        return batch_id in applied_ids

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Apply a batch unless already applied. Rows marked ``deleted`` are tombstones."""
        if self.has_applied(batch_id):
            return
        is_deleted = (
            F.col(DELETED).eqNullSafe(True) if DELETED in df.columns else F.lit(False)
        )
        self._publish(df.withColumn(DELETED, is_deleted), self._changes, batch_id)
        if len(self._layers()) > self.snapshot_every:
            self._publish(self._current(), self._snapshots, batch_id)

    def upsert_differences(self, df: DataFrame) -> None:
        """Sync a table with one row per key to match ``df``, writing only the changes."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            self.upsert(0, df)
            return
        df, existing_df = stage(df), self.read()
        deleted_keys_df = join_null_safe(
            existing_df, df, self.keys, "left_anti"
        ).select(*self.keys)
        changes_df = stage(
            union_all([df.subtract(existing_df), make_tombstones(deleted_keys_df)])
        )
        if not changes_df.isEmpty():
            self.upsert(last_batch_id + 1, changes_df)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._current().filter(~F.col(DELETED)).drop(DELETED)

    def _current(self) -> DataFrame:
        batch_paths, reader = self._layers(), self.folder.spark.read
        reader = reader.schema(reader.parquet(batch_paths[max(batch_paths)]).schema)
        df = union_all(
            reader.parquet(path).withColumn(BATCH, F.lit(batch_id))
            for batch_id, path in batch_paths.items()
        )
        if len(batch_paths) == 1:
            return df.drop(BATCH)
        changes_df = df.filter(F.col(BATCH) > min(batch_paths))
        last_batch_df = changes_df.groupBy(*self.keys).agg(
            F.max(BATCH).alias("last_batch")
        )
        versions_df = join_null_safe(df, last_batch_df, self.keys, "left")
        is_latest = F.col(BATCH) == F.coalesce("last_batch", BATCH)
        return versions_df.filter(is_latest).drop(BATCH, "last_batch")

    def _publish(self, df: DataFrame, folder: Folder, batch_id: int) -> None:
        with folder.publishing() as draft:
            df.write.parquet(_path(draft, batch_id))

    def _layers(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and all later changes, keyed by batch ID."""
        batch_ids = _list_batch_numbers(self._changes)
        snapshot_ids = _list_batch_numbers(self._snapshots)
        if not batch_ids:
            raise FileNotFoundError(f"{self.folder.path} holds no finished batch")
        if not snapshot_ids:
            return {batch_id: _path(self._changes, batch_id) for batch_id in batch_ids}
        change_paths = {
            batch_id: _path(self._changes, batch_id)
            for batch_id in batch_ids
            if batch_id > snapshot_ids[-1]
        }
        return {
            snapshot_ids[-1]: _path(self._snapshots, snapshot_ids[-1]),
            **change_paths,
        }


def _path(folder: Folder, batch_id: int) -> str:
    return f"{folder.path}/{BATCH}={batch_id}"


def _list_batch_numbers(folder: Folder) -> list[int]:
    return sorted(int(name.removeprefix(f"{BATCH}=")) for name in folder.names())
