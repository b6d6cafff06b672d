"""Tests for how many times applying a correction shuffles the stored history."""

import pyarrow.parquet as pq

from caretally.incremental import queries as incremental
from tests.support import (
    make_input_table,
    record_parquet_writes,
    make_status_row,
    values,
    write_tables,
)


def test_affected_enrollments_are_recomputed_once_for_table_and_change_log(
    spark, tmp_path, monkeypatch
):
    active_row = make_status_row("Active", "2025-01-01")
    data_dir = write_tables(
        tmp_path / "in",
        services=[active_row, make_status_row("Inactive", "2025-02-01")],
    )
    incremental.apply_corrected_exports(spark, data_dir, output_dir=f"{tmp_path}/out")
    pq.write_table(
        make_input_table("services", [active_row]),
        f"{data_dir}/services.parquet/part-0.parquet",
    )
    writes = record_parquet_writes(monkeypatch)
    changes_df = incremental.apply_corrected_exports(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert values(changes_df, "row_seq", "change") == [(1, "updated"), (2, "deleted")]
    assert sum("lead(" in write.plan for write in writes) == 1
