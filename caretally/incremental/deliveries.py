"""Detect file changes in an export's folder and split them into numbered batches (deliveries).

A ledger table records the version of every ingested file. Joining it with the folder listing shows
which versions have arrived and which are withdrawn because their file was replaced or removed.
This comparison is called an intake. Every stored row records its source file version, so it can be
retracted with that file. The ledger stays a DataFrame throughout: no file names are collected.

A later file may correct individual rows of an earlier file that is still present. The ledger marks
both as ``contested``. If a contested file is withdrawn, the others are re-read to restore the rows
that it had superseded.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from caretally.columns import ENTERED_AT, ROW_SEQ
from caretally.operators.partitioning import repartition_evenly
from caretally.sources.editions import SnapshotDraft, Snapshot, next_edition
from caretally.sources.folders import Folder
from caretally.sources.footers import list_files
from caretally.sources.parquet import read_table, table_path
from caretally.sources.schemas import TableSchema

FILE_VERSION = "file_edition"
OUTDATED = "outdated"

# The states that an intake can assign to a file version.
KNOWN = "known"
ARRIVED = "arrived"
WITHDRAWN = "withdrawn"


class Retraction(NamedTuple):
    """Criteria for the stored rows that a delivery replaces or deletes.

    Attributes:
        by_row: Retract rows whose ``row_seq`` is in the delivery. False if it is append-only.
        files: File versions whose rows are retracted, if any.
    """

    by_row: bool = True
    files: DataFrame | None = None

    def mark(self, stored: DataFrame, delivery: DataFrame) -> DataFrame:
        """Add a boolean ``outdated`` column to the stored rows."""
        key_dfs = [delivery.select(ROW_SEQ)] if self.by_row else []
        key_dfs += [] if self.files is None else [self.files]
        flagged = stored.withColumn(OUTDATED, F.lit(False))
        for key_df in key_dfs:
            joined = flagged.join(
                key_df.withColumn("found", F.lit(True)), key_df.columns, "left"
            )
            flagged = joined.select(
                *stored.columns, F.coalesce("found", OUTDATED).alias(OUTDATED)
            )
        return flagged

    def outdated(self, stored: DataFrame, delivery: DataFrame) -> DataFrame:
        """Return only the stored rows that the delivery replaces or deletes."""
        if self.by_row and self.files is None:
            stored = _filter_to_delivery_range(stored, delivery)
        return self.mark(stored, delivery).filter(OUTDATED).drop(OUTDATED)


class Delivery(NamedTuple):
    """A numbered batch of rows to ingest, with the retraction to apply to stored rows."""

    number: int
    rows: DataFrame
    retraction: Retraction


class Revision(NamedTuple):
    """The before and after images of the stored rows affected by a delivery."""

    before: DataFrame
    after: DataFrame


class Intake:
    """An export's ledger, with the ``state`` of each file version. Falsy if no files changed."""

    def __init__(self, ledger: DataFrame, data_dir: str, schema: TableSchema) -> None:
        self._ledger = ledger
        self._data_dir = data_dir
        self._schema = schema
        self._found = _summarize_ledger(ledger)

    @classmethod
    def survey(cls, snapshot: Snapshot, data_dir: str, schema: TableSchema) -> "Intake":
        """Compare an export's current files with the snapshot's ledger, if it has one."""
        path = table_path(data_dir, schema.name)
        name = ledger_name(schema)
        listing = list_files(
            snapshot.folder.spark,
            path,
            _file_version(),
            _file_modified_millis().alias("modified"),
        )
        defaults = {
            "state": F.lit(ARRIVED),
            "intake": F.lit(snapshot.number),
            "contested": F.lit(False),
        }
        if name not in snapshot:
            return cls(listing.withColumns(defaults), data_dir, schema)
        ingested = (
            snapshot.read(name)
            .filter(~_has_state(WITHDRAWN))
            .withColumn("state", F.lit(KNOWN))
        )
        ledger = (
            ingested.join(
                listing.withColumn("is_listed", F.lit(True)), listing.columns, "full"
            )
            .withColumns(
                {
                    column: F.coalesce(column, value)
                    for column, value in defaults.items()
                }
            )
            .withColumn(
                "state", F.when(F.col("is_listed"), F.col("state")).otherwise(WITHDRAWN)
            )
        )
        return cls(ledger.drop("is_listed"), data_dir, schema)

    def __bool__(self) -> bool:
        return bool(self._found[ARRIVED] or self._found[WITHDRAWN])

    def record(self, draft: SnapshotDraft) -> None:
        """Write the ledger to ``draft`` as the baseline for the next intake."""
        name = ledger_name(self._schema)
        if self._found[KNOWN] and self._found[ARRIVED]:
            flagged = self._ledger.join(self._rivals(), FILE_VERSION, "left")
            flagged = flagged.withColumn("contested", F.coalesce("rival", "contested"))
            self._ledger = draft.write(name, flagged.drop("rival"))
            self._found = _summarize_ledger(self._ledger)
        else:
            self._ledger = draft.write(name, self._ledger)

    def rows(self) -> DataFrame:
        """Return the rows to ingest, each with its ``file_edition``."""
        new_rows = self._new_rows()
        if not self._found.uncovers:
            return new_rows
        contested_files = self._ledger.filter(
            _has_state(KNOWN) & F.col("contested")
        ).select(FILE_VERSION, "intake")
        row_versions = self._export.join(contested_files, FILE_VERSION)
        with_last_intake = row_versions.withColumn(
            "last", F.max("intake").over(Window.partitionBy(ROW_SEQ))
        )
        current_rows = with_last_intake.filter("intake = last").join(
            new_rows.select(ROW_SEQ), ROW_SEQ, "left_anti"
        )
        return new_rows.union(current_rows.select(*new_rows.columns))

    def retraction(self) -> Retraction:
        """Return the retraction for this intake. It is empty in the usual append-only case."""
        if self._found[WITHDRAWN]:
            # Unless files are contested, a row's old version is already retracted with its file.
            is_contested = self._found.corrects or self._found.uncovers
            return Retraction(is_contested, self._editions(WITHDRAWN))
        return Retraction(by_row=self._found.corrects)

    @cached_property
    def _export(self) -> DataFrame:
        """The export's rows, opened after ``survey`` so that every file it listed is included."""
        files_to_read = repartition_evenly(
            self._ledger.filter(
                _has_state(ARRIVED) | _has_state(KNOWN) & F.col("contested")
            )
        )
        lineage = {FILE_VERSION: _file_version(), "modified": _file_modified_millis()}
        return read_table(
            files_to_read.sparkSession,
            self._data_dir,
            self._schema,
            files_to_read,
            **lineage,
        )

    def _new_rows(self) -> DataFrame:
        """Return the new files' rows. The modification time filter is pushed down to skip older files."""
        is_recent = F.col("modified").between(
            F.lit(self._found.since), F.lit(self._found.until)
        )
        recent_rows = self._export.filter(is_recent).drop("modified")
        return recent_rows.join(self._editions(ARRIVED), FILE_VERSION, "left_semi")

    def _rivals(self) -> DataFrame:
        """Return the known and new file versions that share a ``row_seq``, reading only that column."""
        new_keys = self._new_rows().select(ROW_SEQ, F.col(FILE_VERSION).alias("later"))
        candidate_keys = _filter_to_delivery_range(
            self._export.select(ROW_SEQ, FILE_VERSION), new_keys
        )
        conflicts = candidate_keys.join(
            self._editions(KNOWN), FILE_VERSION, "left_semi"
        ).join(new_keys, ROW_SEQ)
        both_versions = F.explode(F.array(FILE_VERSION, "later")).alias(FILE_VERSION)
        return conflicts.select(both_versions, F.lit(True).alias("rival")).distinct()

    def _editions(self, state: str) -> DataFrame:
        return self._ledger.filter(_has_state(state)).select(FILE_VERSION)


def ledger_name(schema: TableSchema) -> str:
    """Return the table name of an export's ledger."""
    return f"{schema.name}_files"


def entered_before(day: date) -> Column:
    """Return whether the row was entered before 00:00 UTC on ``day``; false for a null entry time."""
    return F.coalesce(
        F.col(ENTERED_AT) < datetime.combine(day, time.min, UTC), F.lit(False)
    )


def iter_pending_deliveries(
    data_dir: str,
    schema: TableSchema,
    intake_folder: Folder,
    cutoffs: Sequence[date],
    last_completed: int | None,
) -> Iterator[Delivery]:
    """Yield the deliveries after ``last_completed``: the rest of the last intake, then a new intake.

    An intake has one delivery for the rows entered before each cutoff, and a final one for the other
    rows and the withdrawn files. It is checkpointed first, so a restarted run splits it the same way.
    """

    def split_intake(
        intake: Intake, cutoff_dates: Sequence[str], first_number: int
    ) -> list[Delivery]:
        remaining = intake.rows()
        retraction = intake.retraction()
        deliveries = []
        # Replaced files are only withdrawn in the final delivery, so earlier ones retract by row_seq.
        interim_retraction = Retraction(
            retraction.by_row or retraction.files is not None
        )
        for number, cutoff in enumerate(
            map(date.fromisoformat, cutoff_dates), first_number
        ):
            batch_df = remaining.filter(entered_before(cutoff))
            deliveries.append(Delivery(number, batch_df, interim_retraction))
            remaining = remaining.filter(~entered_before(cutoff))
        return [
            *deliveries,
            Delivery(first_number + len(cutoff_dates), remaining, retraction),
        ]

    next_number = 0 if last_completed is None else last_completed + 1
    snapshot = Snapshot(intake_folder)
    if snapshot.notes:
        first_number, cutoff_dates = (
            snapshot.notes["first_delivery"],
            snapshot.notes["cutoffs"],
        )
        if next_number <= first_number + len(cutoff_dates):
            resumed_intake = Intake(
                snapshot.read(ledger_name(schema)), data_dir, schema
            )
            yield from split_intake(resumed_intake, cutoff_dates, first_number)[
                next_number - first_number :
            ]
            next_number = first_number + len(cutoff_dates) + 1

    if intake := Intake.survey(snapshot, data_dir, schema):
        cutoff_dates = [cutoff.isoformat() for cutoff in sorted(set(cutoffs))]
        with next_edition(intake_folder) as draft:
            intake.record(draft)
            draft.notes = {"first_delivery": next_number, "cutoffs": cutoff_dates}
        yield from split_intake(intake, cutoff_dates, next_number)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add a null ``file_edition`` column if it is missing. Such rows are never retracted by file."""
    if FILE_VERSION in df.columns:
        return df
    return df.withColumn(FILE_VERSION, F.lit(None).cast("bigint"))


def _summarize_ledger(ledger: DataFrame) -> Row:
    """Return the new files' time range, the states present, and whether contested files changed."""
    new_file_modified = F.when(_has_state(ARRIVED), F.col("modified"))
    return ledger.agg(
        F.min(new_file_modified).alias("since"),
        F.max(new_file_modified).alias("until"),
        *(
            F.bool_or(_has_state(state)).alias(state)
            for state in (KNOWN, ARRIVED, WITHDRAWN)
        ),
        F.bool_or(_has_state(ARRIVED) & F.col("contested")).alias("corrects"),
        F.bool_or(_has_state(WITHDRAWN) & F.col("contested")).alias("uncovers"),
    ).first()


def _filter_to_delivery_range(existing: DataFrame, delivery: DataFrame) -> DataFrame:
    """Filter to a delivery's ``row_seq`` range. For a pure append, Parquet stats skip all older rows."""
    min_seq, max_seq = delivery.agg(F.min(ROW_SEQ), F.max(ROW_SEQ)).first()
    return existing.filter(F.col(ROW_SEQ).between(F.lit(min_seq), F.lit(max_seq)))


def _has_state(state: str) -> Column:
    return F.col("state") == state


def _file_modified_millis() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _file_version() -> Column:
    """Return the version ID of the row's source file: a hash of its path, size and modification time."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", _file_modified_millis()
    ).alias(FILE_VERSION)
