"""Cross-centre client analytics: yearly summaries per client and client overlap between centres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    CENTRE,
    DAYS,
    FISCAL_YEAR,
    MINUTES,
    MONTH,
    PARTICIPANT,
)
from caretally.functions.aggregates import total
from caretally.functions.periods import fiscal_year
from caretally.operators import day_sets
from caretally.operators.grains import BY_CENTRE
from caretally.operators.joins import union_all
from caretally.sources.parquet import stage
from caretally.statistics.individuals import get_individuals_served
from caretally.tables.contacts import filter_countable_contacts
from caretally.tables.history import ACTIVE, WAITING_STATUSES
from caretally.tables.report_tables import ReportTables

PERSON_YEAR_KEYS = (FISCAL_YEAR, PARTICIPANT)


def summarize_client_years(tables: ReportTables) -> DataFrame:
    """Summarize active and waiting days, visits, hours, centres and rank per client fiscal year."""
    options = tables.options
    period = options.census_start, options.report_date
    active = day_sets.between(tables.census_days(ACTIVE), *period)
    waiting = day_sets.between(tables.census_days(*WAITING_STATUSES), *period)
    day_counts = day_sets.align_by_key(active, waiting, [PARTICIPANT]).select(
        fiscal_year(MONTH).alias(FISCAL_YEAR),
        PARTICIPANT,
        F.bit_count(DAYS).alias("active_days"),
        F.bit_count(F.expr(f"{day_sets.OTHER_DAYS} & ~{DAYS}")).alias("waiting_days"),
    )
    visits = filter_countable_contacts(tables.visits, options).filter(
        F.col(ACTIVITY_DATE).between(*period)
    )
    year = fiscal_year(F.coalesce(ACTIVITY_DATE, MONTH)).alias(FISCAL_YEAR)
    by_centre = (
        union_all([visits, active.select(PARTICIPANT, CENTRE, MONTH)])
        .groupBy(year, PARTICIPANT, CENTRE)
        .agg(
            F.count(ACTIVITY_DATE).alias("visits"),
            F.sum(F.col(MINUTES) / 60).alias("hours"),
        )
    )
    is_visited = F.isnotnull(CENTRE) & (F.col("visits") > 0)
    centre_sort_key = F.when(is_visited, F.struct(-F.col("visits"), CENTRE))
    count_columns = ("active_days", "waiting_days", "visits")
    client_years = (
        union_all([day_counts, by_centre])
        .groupBy(*PERSON_YEAR_KEYS)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
            total("hours").alias("hours"),
            F.count(CENTRE).alias("centres"),
            F.min_by(CENTRE, centre_sort_key).alias("main_centre"),
        )
    )
    return _rank_by_visits(stage(client_years))


def shared_clients(tables: ReportTables) -> DataFrame:
    """Return client counts, shared clients and Jaccard overlap per fiscal year and centre pair.

    Clients are pre-aggregated by their set of centres, whose size is bounded by the code table,
    so pairs are generated once per distinct set rather than once per client.
    """
    to_date_mask = day_sets.days_through(F.lit(tables.options.report_date))
    pairs = (
        day_sets.restrict_days(
            get_individuals_served(tables, [BY_CENTRE]), to_date_mask
        )
        .groupBy(fiscal_year(MONTH).alias(FISCAL_YEAR), PARTICIPANT)
        .agg(F.sort_array(F.collect_set(CENTRE)).alias("centres"))
        .groupBy(FISCAL_YEAR, "centres")
        .count()
        .withColumn("centre_a", F.explode("centres"))
        .withColumn("centre_b", F.explode("centres"))
        .groupBy(FISCAL_YEAR, "centre_a", "centre_b")
        .agg(F.sum("count").alias("shared"))
    )
    # The row pairing a centre with itself holds that centre's total client count.
    self_pair_count = F.expr("max(IF(centre_a = centre_b, shared, NULL))")
    centre_totals = [
        self_pair_count.over(Window.partitionBy(FISCAL_YEAR, f"centre_{side}")).alias(
            f"individuals_{side}"
        )
        for side in "ab"
    ]
    return (
        pairs.select(FISCAL_YEAR, "centre_a", "centre_b", *centre_totals, "shared")
        .filter("centre_a < centre_b")
        .withColumn(
            "overlap", F.expr("shared / (individuals_a + individuals_b - shared)")
        )
    )


def _rank_by_visits(client_years: DataFrame) -> DataFrame:
    """Rank clients by visits using a histogram, to avoid sorting a whole year in a single task.

    A total of n visits yields at most sqrt(2n) + 1 distinct counts, which bounds the broadcast.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy(FISCAL_YEAR).orderBy(F.desc("visits"))
    )
    ranks = (
        client_years.groupBy(FISCAL_YEAR, "visits")
        .count()
        .withColumn("visit_rank", 1 + cumulative_count - F.col("count"))
    )
    ranked = client_years.join(F.broadcast(ranks), [FISCAL_YEAR, "visits"])
    return ranked.select(*client_years.columns, "visit_rank")
