"""Incremental updates of the daily census from one report date to the next.

The census is about a hundred times larger than its source spells, so each snapshot also stores the
spells. A run diffs its spells against the previous snapshot's and rewrites only the changed months
of each spell. The diff does not read the stored daily rows.

Late-arriving rows affect a few spells in nearly every month. Their outdated daily rows are
soft-deleted with tombstones in the ``withdrawn`` table, keyed by the spell's ``row_seq`` and month,
and filtered out on read. A month's partition is compacted once many of its rows are tombstoned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import CENTRE, DATE, DAYS, MONTH, PARTICIPANT, ROW_SEQ, STATUS
from caretally.operators import day_sets
from caretally.operators.joins import join_null_safe, union_all
from caretally.operators.partitioning import repartition_evenly
from caretally.sources.editions import PART, SnapshotDraft, Snapshot, next_edition
from caretally.sources.folders import Folder
from caretally.sources.parquet import stage
from caretally.tables.census import (
    CENSUS_COLUMNS,
    DAYS_IN_STATUS,
    FIRST_DAY,
    LAST_DAY,
    HAS_MULTIPLE_FILES,
    expand_to_days,
    build_monthly_census,
)
from caretally.tables.report_tables import ReportTables

WITHDRAWN = "withdrawn"
VERSION = "edition"
CHANGED_MONTHS = "changed_months"

# A month is compacted once its ratio of tombstoned to valid daily rows exceeds this threshold.
COMPACTION_THRESHOLD = 0.25
# Readers broadcast the tombstone table, so it is capped at this many rows.
MOST_WITHDRAWALS = 1_000_000


class StoredCensus:
    """The daily census stored in a folder, partitioned by month."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def exists(self) -> bool:
        """Return whether a census has been stored."""
        return "days" in Snapshot(self._folder)

    def advance(self, tables: ReportTables) -> None:
        """Update the stored census to match ``tables``. Nothing is written if it is up to date."""
        snapshot = Snapshot(self._folder)
        spells = tables.census_by_file.drop(HAS_MULTIPLE_FILES)
        if WITHDRAWN not in snapshot.notes:
            with next_edition(self._folder) as draft:
                _write_full_census(draft, spells)
            return
        spells = stage(spells)
        changes = stage(_find_changed_months(snapshot.read("spells"), spells))
        if not changes.isEmpty():
            with next_edition(self._folder) as draft:
                _apply_spell_changes(draft, spells, changes)

    def read(self) -> DataFrame:
        """Read the census from the latest snapshot, excluding tombstoned rows."""
        snapshot = Snapshot(self._folder)
        days = snapshot.read("days")
        if snapshot.notes.get(WITHDRAWN):
            withdrawn = snapshot.read(WITHDRAWN)
            is_withdrawn = (
                (days[ROW_SEQ] == withdrawn[ROW_SEQ])
                & days[DATE].between(withdrawn[MONTH], F.last_day(withdrawn[MONTH]))
                & (days[VERSION] < withdrawn[VERSION])
            )
            days = days.join(F.broadcast(withdrawn), is_withdrawn, "left_anti")
        return days.select(*CENSUS_COLUMNS)


def compute_control_totals(census: DataFrame) -> DataFrame:
    """Return the row count, distinct participants and total days in status per date, centre and status.

    Participants are counted from day-set bitmasks to avoid shuffling the census at daily grain.
    """
    keys = [CENTRE, STATUS]
    totals = census.groupBy(DATE, *keys).agg(
        F.count("*").alias("row_count"), F.sum(DAYS_IN_STATUS).alias("duration_total")
    )
    participant_days = day_sets.union_by_key(
        day_sets.from_dates(census, DATE), [*keys, PARTICIPANT]
    )
    headcounts = day_sets.count_per_date(participant_days, keys, individuals=DAYS)
    return join_null_safe(totals, headcounts, [DATE, *keys]).select(
        DATE, *keys, "row_count", "individuals", "duration_total"
    )


def _write_full_census(draft: SnapshotDraft, spells: DataFrame) -> None:
    """Write all daily rows, overwriting any legacy census whose rows lack their spell's ``row_seq``."""
    old_partitions = (
        [path.rpartition("=")[2] for path in draft.paths("days")]
        if "days" in draft
        else []
    )
    days = _expand_spells_to_days(draft.write("spells", spells), draft).drop(MONTH)
    draft.write_parts("days", days, replacing=old_partitions)
    draft.notes[WITHDRAWN] = 0


def _apply_spell_changes(
    draft: SnapshotDraft, spells: DataFrame, changes: DataFrame
) -> None:
    """Tombstone the stored rows of the spells and months in ``changes``, and append the new rows."""
    is_changed = F.array_contains(CHANGED_MONTHS, F.col(MONTH))
    outdated = build_monthly_census(
        join_null_safe(draft.read("spells"), changes, [ROW_SEQ])
    )
    withdrawn = _count_days(outdated.filter(is_changed), ROW_SEQ, MONTH)
    withdrawn = withdrawn.withColumn(VERSION, F.lit(draft.number))
    if WITHDRAWN in draft:
        withdrawn = withdrawn.unionByName(draft.read(WITHDRAWN))
    withdrawn = stage(withdrawn)
    months_to_compact, draft.notes[WITHDRAWN] = _find_months_to_compact(
        withdrawn, spells
    )
    needs_compaction = F.col(MONTH).isin(months_to_compact)

    may_need_compaction = F.col(LAST_DAY) >= F.lit(min(months_to_compact, default=None))
    flagged = join_null_safe(spells, changes, [ROW_SEQ], "left")
    days = _expand_spells_to_days(
        flagged.filter(F.isnotnull(CHANGED_MONTHS) | may_need_compaction),
        draft,
        CHANGED_MONTHS,
    )
    days = days.filter(is_changed | needs_compaction).drop(MONTH, CHANGED_MONTHS)
    draft.write_parts("days", days, replacing=list(map(str, months_to_compact)))
    draft.write(WITHDRAWN, withdrawn.filter(~needs_compaction))
    draft.write("spells", spells)


def _expand_spells_to_days(
    spells: DataFrame, draft: SnapshotDraft, *extra_cols: str
) -> DataFrame:
    """Expand spells to daily rows in the storage schema, plus ``month`` and ``extra_cols``."""
    metadata_cols = {PART: F.col(MONTH).cast("string"), VERSION: F.lit(draft.number)}
    days = expand_to_days(repartition_evenly(spells, ROW_SEQ), **metadata_cols)
    return days.select(*CENSUS_COLUMNS, ROW_SEQ, *metadata_cols, MONTH, *extra_cols)


def _count_days(day_sets_df: DataFrame, *keys: str) -> DataFrame:
    return day_sets_df.groupBy(*keys).agg(F.sum(F.bit_count(DAYS)).alias("day_count"))


def _find_months_to_compact(
    withdrawn: DataFrame, spells: DataFrame
) -> tuple[list[date], int]:
    """Return the months to compact and the remaining tombstone count. Collects only monthly totals."""
    valid_days = dict(_count_days(build_monthly_census(spells), MONTH).collect())
    totals = withdrawn.groupBy(MONTH).agg(F.count("*"), F.sum("day_count")).collect()
    months_to_compact, retained_count = [], 0
    for month, tombstone_count, day_count in sorted(totals):
        if (
            day_count > COMPACTION_THRESHOLD * valid_days.get(month, 0)
            or retained_count + tombstone_count > MOST_WITHDRAWALS
        ):
            months_to_compact.append(month)
        else:
            retained_count += tombstone_count
    return months_to_compact, retained_count


def _find_changed_months(old_spells: DataFrame, new_spells: DataFrame) -> DataFrame:
    """Return the affected months of each changed spell as ``changed_months``."""
    months = day_sets.from_ranges(
        _find_changed_periods(old_spells, new_spells), "since", "until"
    )
    return months.groupBy(ROW_SEQ).agg(F.collect_set(MONTH).alias(CHANGED_MONTHS))


def _find_changed_periods(old_spells: DataFrame, new_spells: DataFrame) -> DataFrame:
    """Return the affected date range (``since`` to ``until``) of each changed spell.

    If only the last day changed, this is the range between the old and new last days. Any other
    change, to the spell or to the participant's client files, affects all of the spell's days.
    """
    versions = union_all(
        [
            old_spells.withColumn("sign", F.lit(-1)),
            new_spells.withColumn("sign", F.lit(1)),
        ]
    )
    since = F.when(F.sum("sign") == 0, F.date_add(F.min(LAST_DAY), 1)).otherwise(
        F.col(FIRST_DAY)
    )
    return (
        versions.groupBy(*new_spells.drop(LAST_DAY).columns)
        .agg(since.alias("since"), F.max(LAST_DAY).alias("until"))
        .filter(F.col("since") <= F.col("until"))
    )
