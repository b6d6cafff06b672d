"""Merge corrected export files into the stored spells and contacts, and record a change log.

The three tables, both exports' file ledgers and the change log are published in one snapshot, so
each run is atomic. A run that finds no changed files writes nothing.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import CENTRE, ENTERED_AT, ROW_SEQ, STATUS_END
from caretally.concurrency import run_concurrently
from caretally.incremental.deliveries import (
    FILE_VERSION,
    OUTDATED,
    Intake,
    Retraction,
    Revision,
)
from caretally.incremental.history import HISTORY, to_spells, merge_statuses
from caretally.operators.joins import union_all
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.plans.prepare import INTERACTIONS, VISITS
from caretally.sources.editions import PART, SnapshotDraft, Snapshot, next_edition
from caretally.sources.folders import Folder
from caretally.sources.schemas import ACTIVITIES, SERVICES
from caretally.tables.contacts import get_completed_contacts, is_registered

CHANGE_LOG = "change_log"

# The source export of each stored table.
SOURCES = {
    HISTORY: SERVICES.name,
    VISITS: ACTIVITIES.name,
    INTERACTIONS: ACTIVITIES.name,
}


class StoredExports:
    """The service history, registered visits and unregistered interactions stored in a folder."""

    def __init__(
        self, folder: Folder, options: ReportOptions = DEFAULT_OPTIONS
    ) -> None:
        self.folder = folder
        self._options = options

    def follow(self, data_dir: str) -> None:
        """Sync the stored tables with the files currently in ``data_dir``.

        The first run is a full load and logs no changes.
        """
        spark = self.folder.spark
        snapshot = Snapshot(self.folder)
        schemas = [schema.requiring(ROW_SEQ) for schema in (SERVICES, ACTIVITIES)]
        all_intakes = run_concurrently(
            spark, partial(Intake.survey, snapshot, data_dir), schemas
        )
        intakes = {
            schema.name: intake
            for schema, intake in zip(schemas, all_intakes, strict=True)
            if intake
        }
        if not intakes:
            return
        with next_edition(self.folder) as draft:
            run_concurrently(
                spark, lambda intake: intake.record(draft), intakes.values()
            )
            incoming_dfs = run_concurrently(spark, Intake.rows, intakes.values())
            incoming_by_source = dict(zip(intakes, incoming_dfs, strict=True))

            def merge_and_diff(name: str) -> DataFrame:
                merge = (
                    merge_statuses
                    if name == HISTORY
                    else partial(_merge_contacts, name)
                )
                source = SOURCES[name]
                before, after = merge(
                    draft, incoming_by_source[source], intakes[source].retraction()
                )
                return _diff_rows(
                    name, self._as_read(name, before), self._as_read(name, after)
                )

            affected_tables = [
                name for name, source in SOURCES.items() if source in incoming_by_source
            ]
            change_log = union_all(
                run_concurrently(spark, merge_and_diff, affected_tables)
            ).filter(F.lit(snapshot.number > 0))
            draft.write_parts(
                CHANGE_LOG, change_log.withColumn(PART, F.lit(str(draft.number)))
            )

    def read(self, name: str) -> DataFrame:
        """Read one of the three tables, with the same columns as the query of that name."""
        return self._as_read(name, Snapshot(self.folder).read(name))

    def changes(self, run: int | None = None) -> DataFrame:
        """Return a run's inserts, updates and deletes. Runs with file changes are numbered from 1."""
        snapshot = Snapshot(self.folder)
        return snapshot.read(CHANGE_LOG, [str(run or snapshot.number)]).drop(PART)

    def _as_read(self, name: str, stored: DataFrame) -> DataFrame:
        if name == HISTORY:
            return to_spells(stored, self._options.open_end)
        return stored.drop(FILE_VERSION, PART)


def _merge_contacts(
    name: str, draft: SnapshotDraft, activities: DataFrame, retraction: Retraction
) -> Revision:
    """Append new contacts by entry month, rewriting only the partitions that contain outdated rows."""
    month = F.coalesce(F.date_format(ENTERED_AT, "yyyy-MM"), F.lit("undated"))
    contacts = get_completed_contacts(activities).filter(
        is_registered() == (name == VISITS)
    )
    new_contacts = contacts.withColumn(PART, month).drop(ENTERED_AT)
    if name not in draft:
        draft.write_parts(name, new_contacts)
        return Revision(new_contacts.limit(0), new_contacts)
    outdated = retraction.outdated(draft.read(name), activities)
    affected_months = [
        partition for (partition,) in outdated.select(PART).distinct().collect()
    ]
    stored = retraction.mark(draft.read(name, affected_months), activities)
    retained = stored.filter(~F.col(OUTDATED)).drop(OUTDATED)
    draft.write_parts(
        name, new_contacts.unionByName(retained), replacing=affected_months
    )
    return Revision(stored.filter(OUTDATED).drop(OUTDATED), new_contacts)


def _diff_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserted, deleted and updated rows, each with its latest centre and end date.

    The other columns are compared by a 128-bit hash to avoid shuffling them.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*after.columns, *map(F.isnull, after.columns)]
    hash_cols = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in (0, 1)
    ]
    logged_cols = [column for column in (CENTRE, STATUS_END) if column in after.columns]
    old_df, new_df = (
        df.select(ROW_SEQ, F.struct(*logged_cols, *hash_cols).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    latest = F.coalesce("new", "old")
    end_date = (
        latest[STATUS_END] if STATUS_END in after.columns else F.lit(None).cast("date")
    )
    return (
        old_df.join(new_df, ROW_SEQ, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            F.lit(name).alias("table_name"),
            ROW_SEQ,
            change_type.otherwise("updated").alias("change"),
            latest[CENTRE].alias(CENTRE),
            end_date.alias(STATUS_END),
        )
    )
