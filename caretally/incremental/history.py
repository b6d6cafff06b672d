"""Incremental maintenance of the service history, one delivery at a time.

All spells of an enrollment share a partition: the quarter in which it was closed or refused, or
the partition for active enrollments. New statuses affect active or recently closed enrollments,
so a delivery overwrites a few partitions and leaves most of the history untouched.

Rows of refused enrollments are soft-deleted with a flag. Retaining them excludes the enrollment's
later rows too, and allows them to be restored if the refusal is corrected or retracted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import ENROLLMENT, ENTERED_AT
from caretally.incremental.deliveries import (
    FILE_VERSION,
    OUTDATED,
    Retraction,
    Revision,
    with_lineage,
)
from caretally.operators.hot_keys import HotKeys, could_be_hot, find_hot_keys
from caretally.operators.joins import join_null_safe, union_all
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.sources.editions import PART, SnapshotDraft, Snapshot, next_edition
from caretally.sources.folders import Folder
from caretally.sources.parquet import stage
from caretally.tables.history import (
    HISTORY_COLUMNS,
    fill_open_end_dates,
    get_status_changes,
    with_end_dates_and_refusals,
)

HISTORY = "service_history"
RUNNING = "running"


class StoredHistory:
    """Service history spells persisted in a folder, with one snapshot per delivery."""

    def __init__(
        self, folder: Folder, options: ReportOptions = DEFAULT_OPTIONS
    ) -> None:
        self.folder = folder
        self._options = options

    def last_delivery(self) -> int | None:
        """Return the ID of the last committed delivery, or None if there is none."""
        return Snapshot(self.folder).notes.get("delivery")

    def apply(
        self,
        delivery_id: int,
        delivery_df: DataFrame,
        retraction: Retraction = Retraction(),
    ) -> None:
        """Merge the next delivery of status rows, skipping it if it was already applied."""
        last_id = self.last_delivery()
        if last_id is not None and delivery_id > last_id + 1:
            raise ValueError(
                f"delivery {delivery_id} cannot follow {last_id} in {self.folder.path}"
            )
        if last_id is None or delivery_id > last_id:
            with next_edition(self.folder) as draft:
                merge_statuses(draft, delivery_df, retraction)
                draft.notes["delivery"] = delivery_id

    def read(self) -> DataFrame:
        """Return the history as of the latest delivery, using a plain scan."""
        return to_spells(Snapshot(self.folder).read(HISTORY), self._options.open_end)


def to_spells(stored_df: DataFrame, open_end: date) -> DataFrame:
    """Convert stored rows to spells. Open end dates are filled on read so the report date can change."""
    return fill_open_end_dates(
        stored_df.filter("NOT refused").select(*HISTORY_COLUMNS), open_end
    )


def merge_statuses(
    draft: SnapshotDraft, services: DataFrame, retraction: Retraction
) -> Revision:
    """Merge status rows into a draft snapshot's history, replacing outdated stored rows.

    A stored spell is its status row plus an end date, so affected enrollments are rebuilt from
    their stored spells and the new rows without rereading older exports. Only the keys are read
    from unaffected partitions. Affected partitions are shuffled once, because the intermediate
    results shared by the new snapshot and the returned revision are staged.
    """
    changes = with_lineage(get_status_changes(services)).drop(ENTERED_AT)
    if HISTORY not in draft:
        spells = _rebuild_spells(
            changes, find_hot_keys(changes, ENROLLMENT)[ENROLLMENT]
        )
        draft.write_parts(HISTORY, spells)
        return Revision(spells.limit(0), spells)

    outdated_df = retraction.mark(draft.read(HISTORY), services).filter(OUTDATED)
    affected_keys = stage(
        outdated_df.select(ENROLLMENT).union(changes.select(ENROLLMENT)).distinct()
    )
    matched_df = join_null_safe(
        draft.read(HISTORY), affected_keys, [ENROLLMENT], "semi"
    )
    key_counts = union_all([matched_df, changes]).groupBy(PART, ENROLLMENT).count()
    # Safe to collect: one row per quarterly partition. Incoming rows have no partition yet.
    max_counts = dict(key_counts.groupBy(PART).agg(F.max("count")).collect())

    flagged_keys = affected_keys.withColumn("touched", F.lit(True))
    stored_df = stage(
        join_null_safe(
            draft.read(HISTORY, parts=max_counts), flagged_keys, [ENROLLMENT], "left"
        )
    )
    before_df = stored_df.filter("touched").drop("touched")
    unaffected_df = stored_df.filter(F.isnull("touched")).drop("touched")
    valid_df = retraction.mark(before_df, services).filter(~F.col(OUTDATED))
    combined_df = changes.union(valid_df.select(*changes.columns))
    hot_keys = HotKeys(ENROLLMENT)
    if could_be_hot(2 * max(max_counts.values(), default=0)):
        hot_keys = find_hot_keys(combined_df, ENROLLMENT)[ENROLLMENT]
    after_df = stage(_rebuild_spells(combined_df, hot_keys))
    draft.write_parts(
        HISTORY, after_df.unionByName(unaffected_df), replacing=max_counts
    )
    return Revision(before_df, after_df)


def _rebuild_spells(changes: DataFrame, hot_enrollments: HotKeys) -> DataFrame:
    quarter = F.concat(F.year("closed_on"), F.lit("Q"), F.quarter("closed_on"))
    spells = with_end_dates_and_refusals(changes, hot_enrollments).select(
        *HISTORY_COLUMNS,
        FILE_VERSION,
        (F.col("refusals") > 0).alias("refused"),
        F.coalesce(quarter, F.lit(RUNNING)).alias(PART),
    )
    return spells.hint("rebalance", PART)
