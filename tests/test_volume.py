"""Tests for the write, sort and shuffle behaviour that determines how well the jobs scale."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from caretally.incremental import queries as incremental
from caretally.quality import faults
from caretally.sources.editions import Snapshot
from caretally.sources.folders import Folder
from caretally.sources.partitioned import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_CONF_KEY,
    write_partitioned,
)
from tests.support import (
    make_input_table,
    make_contact_row,
    record_parquet_writes,
    session_settings,
    values,
    write_tables,
)


def list_part_files(spark, output_dir, table_name):
    (table_dir,) = Snapshot(Folder(spark, output_dir)).paths(table_name)
    return list(Path(table_dir).glob("part-*"))


def test_write_partitioned_keeps_all_rows_when_partitions_exceed_max_open_files(
    spark, tmp_path
):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id", f"int(id % {MAX_OPEN_FILES + 6}) AS key"
    )
    write_partitioned(df, str(tmp_path / "table"), "key")
    assert values(spark.read.parquet(str(tmp_path / "table"))) == values(df)


def test_write_partitioned_respects_session_max_open_files(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    writes = record_parquet_writes(monkeypatch)
    session.conf.set(MAX_OPEN_FILES_CONF_KEY, 3)
    write_partitioned(
        session.range(9).selectExpr("id", "id % 2 AS key"), f"{tmp_path}/t", "key"
    )
    assert (
        writes[0].open_files == 3 and session.conf.get(MAX_OPEN_FILES_CONF_KEY) == "3"
    )


def test_incremental_census_is_written_without_a_sort(spark, awkward_dir, monkeypatch):
    writes = record_parquet_writes(monkeypatch)
    incremental.roll_census_forward(spark, awkward_dir)
    days_writes = [write for write in writes if write.path.endswith("/days")]
    assert [write.open_files for write in days_writes] == [
        MAX_OPEN_FILES,
        MAX_OPEN_FILES,
    ]


def test_replaced_file_is_merged_without_shuffling_full_contact_rows(
    spark, tmp_path, monkeypatch
):
    def make_export_rows(*row_overrides):
        unchanged_row = make_contact_row("2025-01-02", activity_assessment="same")
        return [
            unchanged_row,
            *(
                make_contact_row("2025-01-03", **overrides)
                for overrides in row_overrides
            ),
        ]

    data_dir = write_tables(
        tmp_path / "in", activities=make_export_rows({"activity_group_id": "x"}, {})
    )
    incremental.apply_corrected_exports(spark, data_dir, output_dir=f"{tmp_path}/out")
    corrected_table = make_input_table(
        "activities", make_export_rows({"activity_assessment": "x"})
    )
    pq.write_table(corrected_table, f"{data_dir}/activities.parquet/part-0.parquet")
    writes = record_parquet_writes(monkeypatch)
    changes_df = incremental.apply_corrected_exports(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert values(changes_df, "row_seq", "change") == [(2, "updated"), (3, "deleted")]
    (change_log_plan,) = (
        write.plan for write in writes if write.path.endswith("change_log")
    )
    assert "digest_0" in change_log_plan
    assert not re.search(
        r"\[row_seq#\d+L\], \[row_seq#\d+L\], LeftOuter", change_log_plan
    )


def test_deduplication_drops_only_true_duplicates_on_bitmap_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(faults, "BITMAP_WORDS", 2)
    df = spark.range(300).selectExpr("id AS row_seq", "nullif(id % 290, 0) AS note")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert values(faults.drop_repeated_rows(df), "row_seq") == [
            (row_seq,) for row_seq in range(290)
        ]


def test_upsert_writes_and_anti_joins_candidates_without_a_shuffle(
    spark, awkward_dir, monkeypatch
):
    writes = record_parquet_writes(monkeypatch)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        incremental.upsert_visit_counts(spark, awkward_dir)
    candidate_writes = [write for write in writes if "/delivery=" in write.path]
    count_writes = [write for write in writes if "/batch=" in write.path]
    assert len(candidate_writes) == len(count_writes) == 3
    assert all(
        write.open_files and "REBALANCE" not in write.plan for write in candidate_writes
    )
    assert not any(
        re.search("SortMergeJoin.*LeftAnti", write.plan) for write in count_writes
    )
