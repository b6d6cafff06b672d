"""Select and combine a report's statistics according to its counting rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.columns import GRAIN
from caretally.operators.grains import BY_CENTRE, BY_ORGANIZATION, Grains
from caretally.operators.joins import union_all
from caretally.statistics import contact_counts, episode_counts, headcounts, individuals
from caretally.tables.report_tables import ReportTables


def served_days(tables: ReportTables, *grains: str) -> DataFrame:
    """Return the day sets of all individuals served, with organization rows at centre grain."""
    served_dfs = (_get_served_days(batch, grains) for batch in tables.by_person())
    return union_all(served_dfs).replace(BY_ORGANIZATION, BY_CENTRE, GRAIN)


def count_first_services(tables: ReportTables, grains: Grains) -> DataFrame:
    """Count first services (506), dated by enrollment or first visit per ``fc_506_version``."""
    count_fn = {
        "verA": headcounts.first_service_by_enrollment,
        "verB": episode_counts.first_service_by_visit,
    }[tables.options.fc_506_version]
    return count_fn(tables, grains)


def cumulative_counts(tables: ReportTables, grains: Grains) -> DataFrame:
    """Compute all statistics that are additive over days, with organization rows at centre grain."""
    options = tables.options
    contact_rules = [
        *contact_counts.get_additive_rules(options),
        *contact_counts.get_once_a_day_rules(),
    ]
    count_dfs = [
        contact_counts.count_contacts(tables, *contact_rules, grains=grains),
        episode_counts.count_episodes(
            tables, *episode_counts.get_episode_rules(), grains=grains
        ),
        count_first_services(tables, grains),
    ]
    if BY_CENTRE in grains:
        for count_fn in (
            episode_counts.organization_admissions,
            episode_counts.files_closed,
        ):
            count_dfs.append(count_fn(tables).withColumn(GRAIN, F.lit(BY_CENTRE)))
    return union_all(count_dfs)


def daily_values(tables: ReportTables, grain: str) -> DataFrame:
    """Compute all statistics reported as daily aggregates rather than person-level rows."""
    headcounts_df = headcounts.compute_daily_headcounts(tables, [grain])
    return cumulative_counts(tables, [grain]).unionByName(headcounts_df)


def _get_served_days(tables: ReportTables, grains: Grains) -> DataFrame:
    served_dfs = [individuals.get_individuals_served(tables, grains)]
    if BY_CENTRE in grains:
        served_dfs.append(individuals.get_organization_individuals_served(tables))
        grains = (*grains, BY_ORGANIZATION)
    served_dfs += [
        individuals.get_french_speakers_served(tables, grains),
        individuals.get_individuals_served_by_need(tables, grains),
    ]
    return union_all(served_dfs)
