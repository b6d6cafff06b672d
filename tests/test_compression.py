"""Tests for the compression codec of Parquet output."""

import pyarrow.parquet as pq

from caretally.sources.editions import next_edition
from caretally.sources.folders import Folder
from caretally.sources.parquet import write_table, write_table_by_month


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    df = spark.range(9, numPartitions=1).selectExpr("id", "date'2025-01-01' AS day")
    write_table(df, str(tmp_path), "whole")
    write_table_by_month(df, str(tmp_path), "monthly", "day")
    with next_edition(Folder(spark, tmp_path)) as draft:
        draft.write("edited", df)
    footers = map(pq.read_metadata, tmp_path.glob("**/part-*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 3
