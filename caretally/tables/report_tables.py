"""Lazily initialized input and derived tables for a single provider."""

import logging
from collections.abc import Callable
from copy import copy
from functools import cached_property, partial
from operator import call
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    AGE_CODE,
    CENTRE,
    ENROLLMENT,
    LANGUAGE,
    NEED,
    PARTICIPANT,
    ROW_SEQ,
    SERVICE,
    STATUS,
    STATUS_START,
    WORKER,
)
from caretally.concurrency import run_concurrently
from caretally.operators import day_sets
from caretally.operators.hot_keys import HotKeys, find_hot_keys
from caretally.operators.partitioning import repartition_evenly
from caretally.options import DEFAULT_OPTIONS, ReportOptions
from caretally.sources import schemas
from caretally.sources.parquet import read_table, stage
from caretally.tables.census import (
    FIRST_DAY,
    LAST_DAY,
    get_census_spells,
    daily_census,
    aggregate_to_day_sets,
    build_monthly_census,
    join_client_files,
)
from caretally.tables.contacts import (
    DIRECT_CARE,
    get_completed_contacts,
    is_direct_care,
    is_registered,
)
from caretally.tables.funding import CentreLookup
from caretally.tables.history import (
    DEBUG_SPELL_LIMIT,
    NOT_ADMITTED,
    build_spells,
    fill_open_end_dates,
    get_last_spells,
    get_status_changes,
)
from caretally.tables.people import join_participants
from caretally.tables.service_list import build_service_list

log = logging.getLogger(__name__)


class ReportTables:
    """The input tables in a data directory and the tables derived from them for a set of options.

    Each input is read, and its columns validated, on first access. Pass a DataFrame under a
    property's name to override that table, such as ``services=spark.table(...)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        options: ReportOptions = DEFAULT_OPTIONS,
        **overrides: DataFrame,
    ) -> None:
        if unknown_tables := [
            name for name in overrides if not hasattr(ReportTables, name)
        ]:
            raise TypeError(f"no such tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self._given = overrides
        self._settled = set(overrides)
        self._per_person: list[str] = []
        vars(self).update(overrides)

    @cached_property
    def participants(self) -> DataFrame:
        """The client files."""
        return read_table(self.spark, self.data_dir, schemas.PARTICIPANTS)

    @cached_property
    def services(self) -> DataFrame:
        """The status changes of all enrollments."""
        return read_table(self.spark, self.data_dir, schemas.SERVICES)

    @cached_property
    def activities(self) -> DataFrame:
        """All contact, delivery and group attendance records."""
        return read_table(self.spark, self.data_dir, schemas.ACTIVITIES)

    @cached_property
    def mapping(self) -> DataFrame:
        """The mapping from service to centre and department."""
        return read_table(self.spark, self.data_dir, schemas.CENTRE_MAPPING)

    @cached_property
    def codes(self) -> DataFrame:
        """The accounts that each centre may report."""
        return read_table(self.spark, self.data_dir, schemas.STATISTICAL_CODES)

    @cached_property
    def targets(self) -> DataFrame:
        """The annual volume targets agreed with the funder."""
        return read_table(self.spark, self.data_dir, schemas.FUNDING_TARGETS)

    @cached_property
    def centres(self) -> CentreLookup:
        """A lookup of the centres that report each statistic."""
        return CentreLookup(self.codes)

    @cached_property
    def service_list(self) -> DataFrame:
        """Services joined to their centre's accounts."""
        return build_service_list(self.mapping, self.codes)

    @cached_property
    def hot_keys(self) -> dict[str, HotKeys]:
        """The enrollment and participant IDs with enough spells to cause data skew."""
        spells = self.history if "history" in self._given else self.services
        return find_hot_keys(spells, ENROLLMENT, PARTICIPANT)

    @cached_property
    def history(self) -> DataFrame:
        """The reportable spells."""
        spells = build_spells(
            get_status_changes(self.services), self.hot_keys[ENROLLMENT]
        )
        spells = fill_open_end_dates(spells, self.options.open_end)
        if not self.options.debug:
            return spells
        log.warning(
            "The debug option cuts the history to %d spells: do not submit",
            DEBUG_SPELL_LIMIT,
        )
        return get_last_spells(spells)

    @cached_property
    def census(self) -> DataFrame:
        """The census spells of participants who have a client file."""
        spells = get_census_spells(self.history, self.options).select(
            ROW_SEQ,
            PARTICIPANT,
            CENTRE,
            SERVICE,
            WORKER,
            STATUS,
            STATUS_START,
            FIRST_DAY,
            LAST_DAY,
        )
        return join_participants(
            spells, self.participants, self.hot_keys[PARTICIPANT]
        ).drop(ROW_SEQ)

    @cached_property
    def census_by_file(self) -> DataFrame:
        """One row per census spell and client file, as used by the daily census."""
        spells = get_census_spells(self.history, self.options)
        return join_client_files(spells, self.participants, self.hot_keys[PARTICIPANT])

    @cached_property
    def daily_census(self) -> DataFrame:
        """One row per census spell, client file and day."""
        return daily_census(self.census_by_file)

    @cached_property
    def census_sets(self) -> DataFrame:
        """The census as day sets. Client files are not read if ``daily_census`` is overridden."""
        if "daily_census" in self._given:
            return aggregate_to_day_sets(self.daily_census)
        return build_monthly_census(self.census)

    @cached_property
    def contacts(self) -> DataFrame:
        """Registered visits and unregistered interactions."""
        return get_completed_contacts(self.activities)

    @cached_property
    def visits(self) -> DataFrame:
        """Registered visits of any duration."""
        return self.contacts.filter(is_registered())

    @cached_property
    def visit_days(self) -> DataFrame:
        """Registered visits that can count towards individuals served, as day sets."""
        visits = self.visits.withColumn(DIRECT_CARE, is_direct_care())
        if self.options.served_needs_enrollment:
            visits = visits.filter(F.col(ACTIVITY_DATE) >= self.options.census_start)
        return day_sets.from_dates(visits, ACTIVITY_DATE)

    def undated_history(self) -> DataFrame:
        """Return spells with no start date. They sort last, so dated rows matter only as refusals."""
        if self.options.debug or "history" in self._settled:
            return self.history.filter(F.isnull(STATUS_START))
        undated_or_refused = self.services.filter(
            F.isnull(STATUS_START) | (F.col(STATUS) == NOT_ADMITTED)
        )
        spells = build_spells(
            get_status_changes(undated_or_refused), self.hot_keys[ENROLLMENT]
        )
        return fill_open_end_dates(spells, self.options.open_end)

    def history_by_person(self) -> DataFrame:
        """Return the history for operators that process each participant's spells in order.

        If there are hot participant keys, these operators scan it several times, so it is
        materialized first.
        """
        if self.hot_keys[PARTICIPANT]:
            self._stage("history", self.history)
        return self.history

    def spells_in(self, *statuses: str) -> DataFrame:
        """Return ``history_by_person`` filtered to the given statuses."""
        return self.history_by_person().filter(F.col(STATUS).isin(*statuses))

    def census_days(self, *statuses: str) -> DataFrame:
        """Return the census day sets filtered to the given statuses."""
        return self.census_sets.filter(F.col(STATUS).isin(*statuses))

    def under(self, options: ReportOptions, **overrides: DataFrame) -> "ReportTables":
        """Return a new instance that derives its tables from the same inputs with other options."""
        return ReportTables(
            self.spark, self.data_dir, options, **(self._given | overrides)
        )

    def checked(self) -> Self:
        """Validate all report inputs up front to fail fast on missing columns."""
        input_names = ("participants", "services", "activities", "mapping", "centres")
        run_concurrently(self.spark, partial(getattr, self), input_names)
        return self

    def staged(self, *, history: bool = True, census: bool = True) -> Self:
        """Materialize shared tables once, for jobs that reuse them across many statistics.

        ``history`` is shared by the cumulative statistics. ``census`` covers the tables shared by
        headcounts and individuals served: the census spells and, if required, the visit days.
        """
        census_table = (
            "census_sets"
            if {"daily_census", "census_sets"} & set(self._given)
            else "census"
        )

        def stage_spells() -> None:
            if history:
                self._stage("history", self.history)
            if census:
                self._stage(census_table, getattr(self, census_table))

        def stage_visit_days() -> None:
            keys = [PARTICIPANT, CENTRE, SERVICE]
            if not self.options.served_needs_enrollment:
                # With no census lookup, participant attributes must come from the visit records.
                keys += [AGE_CODE, NEED, LANGUAGE, DIRECT_CARE]
            if census and self.options.served_needs_visit:
                self._stage("visit_days", day_sets.union_by_key(self.visit_days, keys))

        run_concurrently(self.spark, call, [stage_spells, stage_visit_days])
        if census:
            self._per_person = [
                census_table,
                *["visit_days"] * self.options.served_needs_visit,
            ]
        return self

    def by_person(self) -> list[Self]:
        """Split a staged census into disjoint participant subsets to be aggregated sequentially.

        Rows are repartitioned by participant before being exploded by month and grain, so one small
        shuffle serves all downstream aggregations and windows by participant. Hot participant keys
        are split out because their rows must be partially aggregated before any shuffle.
        """
        if not self._per_person:
            return [self]
        hot_participants = self.hot_keys[PARTICIPANT]
        non_hot_tables = self._with_people(
            lambda df: repartition_evenly(
                df.filter(~hot_participants.is_hot()), PARTICIPANT
            )
        )
        if not hot_participants:
            return [non_hot_tables]
        return [
            non_hot_tables,
            self._with_people(lambda df: df.filter(hot_participants.is_hot())),
        ]

    def _with_people(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        subset = copy(self)
        vars(subset).pop("census_sets", None)
        vars(subset).update(
            {name: transform(getattr(self, name)) for name in self._per_person}
        )
        return subset

    def _stage(self, name: str, df: DataFrame) -> None:
        """Replace a table with a materialized copy, unless it is overridden or already staged."""
        if name not in self._settled:
            setattr(self, name, stage(df))
            self._settled.add(name)
