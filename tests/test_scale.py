"""Tests for physical plan properties that affect performance on a cluster."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from caretally.columns import ACCOUNT, CENTRE, DATE, SERVICE
from caretally.jobs import discover_jobs
from caretally.operators.grains import CENTRE_AND_SERVICE
from caretally.operators.hot_keys import HotKeys
from caretally.plans.submission import compute_submission_figures
from caretally.quality import faults
from caretally.sources.parquet import stage
from caretally.statistics.catalogue import cumulative_counts
from caretally.statistics.contact_counts import count_best_candidates
from caretally.tables.people import join_participants
from caretally.tables.report_tables import ReportTables
from tests.support import day, session_settings, values

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_shuffles(plan):
    return re.findall(r"^\(\d+\) Exchange\n.*\nArguments: (.*)", plan, re.MULTILINE)


def test_filters_are_pushed_down_and_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["meals_delivered"](spark, sample_dir))
    assert "EqualTo(activity_status,Completed)" in plan
    assert "EqualTo(funder_service_code,72 5 82 10)" in plan
    assert "activity_assessment" not in plan
    assert len(find_shuffles(plan)) == 1


@pytest.mark.parametrize(
    "name", ["daily_census", "resident_days", "served_enrolled_and_visited"]
)
def test_census_is_never_shuffled_at_daily_grain(spark, sample_dir, plan_of, name):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(JOBS[name](spark, sample_dir))
    )
    assert shuffle_inputs and not any(
        re.search(r"\bdate#", columns) for columns in shuffle_inputs
    )


def test_statistics_share_scans_and_stay_parallel(spark, sample_dir, plan_of):
    plan = plan_of(
        cumulative_counts(ReportTables(spark, sample_dir), CENTRE_AND_SERVICE)
    )
    assert plan.count("activities.parquet") == 2
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition|collect_list", plan
    )


def test_enrollment_based_counts_do_not_read_activities(spark, sample_dir, plan_of):
    assert "activities.parquet" not in plan_of(
        JOBS["served_enrolled"](spark, sample_dir)
    )


def test_activities_are_never_the_broadcast_side(spark, large_dir, plan_of):
    max_age_df = JOBS["whole_year_ages"](spark, large_dir).agg(F.max("participant_age"))
    max_age_df.collect()
    plan = plan_of(max_age_df)
    assert "LeftOuter" in plan and "BuildLeft" not in plan


def test_known_hot_key_is_spread_across_partitions(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, "0").otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(60_000).select(
        F.col("id").alias("row_seq"), skewed_key.alias("person")
    )
    people_df = spark.range(60_000).selectExpr("string(id) AS person", "id AS found")
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, no_aqe_or_broadcast_conf):
        joined_df = HotKeys("person", ("0",)).join(skewed_df, people_df, "left")
        rows_per_partition = dict(
            values(joined_df.groupBy(F.spark_partition_id()).agg(F.count("found")))
        )
    assert sum(rows_per_partition.values()) == 60_000
    assert max(rows_per_partition.values()) < 6_000


def test_undetected_hot_key_is_split_by_aqe_skew_join(spark, sample_dir, plan_of):
    participants_df = ReportTables(spark, sample_dir).participants
    skewed_key = F.when(F.col("id") % 3 == 0, "WALK-IN").otherwise(
        F.col("id").cast("string")
    )
    skewed_df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("participant_id"), F.uuid()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_participants(
            skewed_df, participants_df, HotKeys("participant_id")
        )
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_one_quarter_scans_only_the_activities_of_its_fiscal_year(
    spark, sample_dir, plan_of
):
    tables = ReportTables(spark, sample_dir).staged()
    plan = plan_of(compute_submission_figures(tables, [day("2025-09-30")]))
    pushed_filters = re.findall(r"activities.parquet\]\nPushedFilters: (.*)", plan)
    bounds = "OrEqual(activity_date,2025-04-01)", "OrEqual(activity_date,2025-09-30)"
    assert pushed_filters and all(
        bound in filters for filters in pushed_filters for bound in bounds
    )


def test_validation_shuffles_assessment_notes_only_for_flagged_rows(
    spark, sample_dir, plan_of, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(faults, "stage", lambda df: staged_dfs.append(df) or stage(df))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        faults.find_invalid_rows(ReportTables(spark, sample_dir))
        plans = [
            plan for plan in map(plan_of, staged_dfs) if "activities.parquet" in plan
        ]
    validation_plan, lookup_plan = plans
    assert not re.search(r"Exchange\nInput.*activity_assessment", validation_plan)
    assert re.search(r"Exchange.*\n.*BroadcastHashJoin LeftSemi", lookup_plan)


def test_episodes_without_lists_skip_collect_list(spark, sample_dir, plan_of):
    episodes_df = JOBS["merged_episodes"](spark, sample_dir, with_lists=False)
    assert "all_starts" not in episodes_df.columns and "collect_list" not in plan_of(
        episodes_df
    )


def test_best_candidates_are_selected_without_sorting_for_any_row_seq(spark, plan_of):
    rng = Random(0)
    row_seqs = [-(2**63), -(2**62), -1, 0, 1, 2**53 + 1, 2**53 + 2, 2**63 - 1]
    accounts = ["450 25 41", "NA 25 NA0", "483 80 🙂3", "483 80 \0" + "1", "451 25 0"]
    rows = [
        (str(unit), (rng.randint(1, 3), row_seq), rng.choice(accounts))
        for unit in range(300)
        for row_seq in rng.sample(row_seqs, rng.randint(1, 8))
    ]
    expected = Counter(
        min(row[1:] for row in rows if row[0] == str(unit))[1] for unit in range(300)
    )
    schema = (
        f"unit string, preference struct<mode: int, row_seq: bigint>, {ACCOUNT} string"
    )
    constant_columns = dict.fromkeys([DATE, CENTRE, SERVICE, "rule"], F.lit("x"))
    candidates_df = spark.createDataFrame(rows, schema).withColumns(
        constant_columns | {"amount": F.lit(1.0)}
    )
    counts_df = count_best_candidates(candidates_df, ["centre"])
    assert "Sort" not in plan_of(counts_df) and "ObjectHash" not in plan_of(counts_df)
    assert dict(values(counts_df, ACCOUNT, "value")) == expected


def test_candidates_are_shuffled_once_for_both_grains(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["attendance_days"](spark, awkward_dir))
    (unit_shuffle_keys,) = (keys for keys in find_shuffles(plan) if "unit#" in keys)
    assert "grain#" not in unit_shuffle_keys
