"""Incremental maintenance of statistics that count each person or session once per day.

A late-arriving contact can supersede one that was already counted, so these counts are not
additive. Each delivery's candidates are stored partitioned by month, and the affected dates are
recomputed from those partitions. When a row is redelivered, or its file is replaced or removed,
its earlier candidates are retracted first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, CENTRE, DATE, MONTH, ROW_SEQ, SERVICE
from caretally.incremental.deliveries import FILE_VERSION, Retraction, with_lineage
from caretally.operators.grains import CENTRE_AND_SERVICE
from caretally.operators.joins import join_null_safe, union_all
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.sources.folders import Folder
from caretally.sources.keyed_table import KeyedTable, make_tombstones
from caretally.sources.parquet import stage
from caretally.sources.partitioned import write_partitioned
from caretally.statistics.contact_counts import (
    PREFERENCE,
    UNIT,
    book_candidates,
    count_best_candidates,
    get_once_a_day_rules,
)
from caretally.statistics.rules import AMOUNT, RULE
from caretally.tables.contacts import get_completed_contacts, filter_countable_contacts
from caretally.tables.funding import CentreLookup

DELIVERY = "delivery"
INSERTED_IN = "booked_in"
CANDIDATE_COLUMNS = (
    ROW_SEQ,
    FILE_VERSION,
    DATE,
    CENTRE,
    SERVICE,
    RULE,
    UNIT,
    PREFERENCE,
    ACCOUNT,
    AMOUNT,
)


class StoredVisitCounts:
    """Persisted counts of mental health visits, attendance days, group sessions and their staff."""

    def __init__(
        self,
        folder: Folder,
        centres: CentreLookup,
        options: ReportOptions = DEFAULT_OPTIONS,
    ) -> None:
        folder.pin(options, "fc_450_version")
        self.folder = folder
        self._centres = centres
        self._options = options
        self._rules = get_once_a_day_rules()
        self._candidates = folder / "candidates"
        self._counts = KeyedTable(folder / "counts", [DATE])

    def last_delivery(self) -> int | None:
        """Return the ID of the last committed delivery, or None if there is none."""
        return self._counts.last_batch()

    def apply(
        self,
        delivery_id: int,
        delivery_df: DataFrame,
        retraction: Retraction = Retraction(),
    ) -> None:
        """Apply a delivery of activities, skipping it if it was already applied."""
        if self._counts.has_applied(delivery_id):
            return
        stored_df = self._add_candidates(delivery_id, delivery_df, retraction)
        partition_dirs = (self._candidates / f"{DELIVERY}={delivery_id}").names()
        stored_df = stored_df.filter(
            F.col(MONTH).isin([name.partition("=")[2] for name in partition_dirs])
        )
        affected_dates = (
            stored_df.filter(F.col(DELIVERY) == delivery_id).select(DATE).distinct()
        )
        # Safe to broadcast: the number of distinct dates is small regardless of delivery size.
        affected_df = join_null_safe(
            stored_df, F.broadcast(affected_dates), [DATE], "left_semi"
        )
        updated_counts = count_best_candidates(
            _exclude_withdrawn(affected_df), CENTRE_AND_SERVICE
        )
        self._counts.upsert(
            delivery_id, union_all([updated_counts, make_tombstones(affected_dates)])
        )

    def read(self) -> DataFrame:
        """Return the counts as of the latest delivery."""
        return self._counts.read()

    def _add_candidates(
        self, delivery_id: int, activities: DataFrame, retraction: Retraction
    ) -> DataFrame:
        """Write the delivery's candidates and retractions, and return those of all deliveries."""
        contacts = filter_countable_contacts(
            get_completed_contacts(with_lineage(activities)), self._options
        )
        month = F.coalesce(
            F.trunc(DATE, "month").cast("string"), F.lit("undated")
        ).alias(MONTH)
        new_df = book_candidates(contacts, self._rules, self._centres).select(
            *CANDIDATE_COLUMNS, F.lit(None).cast("bigint").alias(INSERTED_IN), month
        )
        reader = activities.sparkSession.read.schema(
            f"{new_df.schema.toDDL()}, {DELIVERY} bigint"
        )
        if self.last_delivery() is not None:
            previous_df = reader.parquet(self._candidates.path).filter(
                F.col(DELIVERY) < delivery_id
            )
            outdated_df = retraction.outdated(previous_df, activities)
            retractions = outdated_df.select(
                ROW_SEQ, DATE, MONTH, F.col(DELIVERY).alias(INSERTED_IN)
            )
            new_df = union_all([new_df, retractions.distinct()])
        with self._candidates.publishing() as draft:
            write_partitioned(new_df, f"{draft.path}/{DELIVERY}={delivery_id}", MONTH)
        return reader.parquet(self._candidates.path)


def _exclude_withdrawn(stored_df: DataFrame) -> DataFrame:
    """Drop retracted candidates, matching on the row and the delivery that inserted it.

    Retractions are usually few. Staging them gives Spark their actual size, so it can avoid
    shuffling the candidates.
    """
    retractions = stored_df.filter(F.isnull(RULE)).select(
        ROW_SEQ, F.col(INSERTED_IN).alias(DELIVERY)
    )
    candidates = stored_df.filter(F.isnotnull(RULE))
    return candidates.join(stage(retractions), [ROW_SEQ, DELIVERY], "left_anti")
