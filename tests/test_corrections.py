"""Tests that incrementally applying replaced exports and client corrections matches a rebuild."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from caretally.incremental.deliveries import ledger_name, iter_pending_deliveries
from caretally.incremental.queries import (
    apply_corrected_exports,
    merge_service_history,
    upsert_visit_counts,
)
from caretally.sources.editions import next_edition
from caretally.sources.folders import Folder
from caretally.sources.schemas import SERVICES
from tests.support import (
    make_input_table,
    append_input_file,
    get_physical_plan,
    make_status_row,
    values,
    write_tables,
)


def overwrite_part_file(data_dir, name, part_number, rows):
    pq.write_table(
        make_input_table(name, rows),
        f"{data_dir}/{name}.parquet/part-{part_number}.parquet",
    )


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def test_deleting_correction_file_restores_previous_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", services=[make_status_row("Active", "2025-01-01")]
    )

    def merge_and_get_start_dates():
        history_df = merge_service_history(
            spark, data_dir, output_dir=str(tmp_path), cutoffs=[]
        )
        return [
            str(start) for (start,) in values(history_df, "service_status_start_date")
        ]

    assert merge_and_get_start_dates() == ["2025-01-01"]
    append_input_file(data_dir, "services", [make_status_row("Active", "2025-02-02")])
    assert merge_and_get_start_dates() == ["2025-02-02"]
    append_input_file(
        data_dir,
        "services",
        [make_status_row("Active", "2025-03-03", service_id="S1--99")],
    )
    assert merge_and_get_start_dates() == []
    Path(f"{data_dir}/services.parquet/part-2.parquet").unlink()
    assert merge_and_get_start_dates() == ["2025-02-02"]


def test_large_ledger_is_joined_without_collecting_file_names(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", services=[make_status_row("Active", "2025-01-01")]
    )
    state_folder = Folder(spark, tmp_path / "intakes")
    list(iter_pending_deliveries(data_dir, SERVICES, state_folder, [], None))
    with next_edition(state_folder) as draft:
        old_files_df = spark.range(100_000).selectExpr(
            "concat('past-', id)", "id", "0L", "'known'"
        )
        ledger_df = draft.read(ledger_name(SERVICES))
        draft.write(
            ledger_name(SERVICES),
            ledger_df.union(old_files_df.selectExpr("*", "0", "false")),
        )
    append_input_file(
        data_dir, "services", [make_status_row("Inactive", "2025-02-01", row_seq=2)]
    )

    collected = []
    original_collect = DataFrame.collect

    def record_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr(DataFrame, "collect", record_collect)
        (delivery,) = iter_pending_deliveries(data_dir, SERVICES, state_folder, [], 0)
    assert max(map(len, collected)) == 1
    assert not any(
        isinstance(value, str) for rows in collected for row in rows for value in row
    )
    assert delivery.retraction.files.count() == 100_000
    assert len(get_physical_plan(delivery.rows)) < 10_000

    Path(f"{data_dir}/services.parquet/part-0.parquet").write_text(
        "corrupted on purpose, for the test"
    )
    assert values(delivery.rows, "row_seq") == [(2,)]
