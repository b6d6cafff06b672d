"""Tests for splitting large multiline CSV files. All data, malformed or not, is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from caretally.sources import csv_files, csv_records
from caretally.sources.csv_files import CsvExport, read_csv_table, write_csv
from caretally.sources.parquet import read_table
from caretally.sources.positions import ROWS_PER_FILE
from caretally.sources.schemas import ACTIVITIES
from tests.support import session_settings

CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "#",
    "\\",
    "\0",
    "\n7,whole,row\n",
]


@pytest.fixture
def found(spark, monkeypatch):
    """Force even tiny files to be split into blocks, and record each ``split_records`` result."""
    results = []

    def spy_split_records(*args):
        results.append(csv_records.split_records(*args))
        return results[-1]

    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "split_records", spy_split_records)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield results


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def to_csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("n", "record", "a.b"), *rows]
    )
    return buffer.getvalue()


def test_split_read_matches_whole_file_rows_and_row_numbers(
    spark, tmp_path, monkeypatch, found
):
    rng = random.Random(0)

    def make_random_field():
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) or None

    rows = [(n, make_random_field(), make_random_field()) for n in range(600)]
    rows[100] = (100, "longer than\nseveral blocks\n" * 300, "x" * 5000)
    file_contents = [
        "\ufeff" + to_csv_text(rows[:300]).removesuffix("\n"),
        to_csv_text([]),
        to_csv_text(rows[300:], "\r\n").replace("\r\n400,", "\r\n\r\n400,") + "\r\n",
    ]
    for file_index, text in enumerate(file_contents):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())

    def read_export():
        return CsvExport(spark, str(tmp_path)).read(
            {"n": "int"}, numbered=True, dated=True
        )

    split_rows = collect_sorted(read_export())
    assert found[0] is not None
    assert [row[:3] for row in split_rows[:300]] == rows[:300]
    row_numbers = [
        file_index * ROWS_PER_FILE + offset
        for file_index in (0, 2)
        for offset in range(300)
    ]
    assert [row[-1] for row in split_rows] == row_numbers
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 2**30)
    assert collect_sorted(read_export()) == split_rows
    assert len(found) == 1


def test_export_with_long_notes_round_trips_through_single_file(
    spark, tiny_dir, tmp_path, found
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        original_df = read_table(spark, tiny_dir, ACTIVITIES)
        write_csv(original_df.coalesce(1), f"{tmp_path}/activities.csv")
        loaded_df = read_csv_table(spark, str(tmp_path), ACTIVITIES)
        string_columns = [
            name for name, dtype in original_df.dtypes if dtype == "string"
        ]
        expected_df = original_df.withColumns(
            {name: F.nullif(name, F.lit("")) for name in string_columns}
        )
        assert found[0] is not None
        assert (
            loaded_df.orderBy("row_seq").collect()
            == expected_df.orderBy("row_seq").collect()
        )


@pytest.mark.parametrize("last", ['500,5",x\n501,6",y\n', '500,x,"never closed\n'])
def test_irregular_quotes_fall_back_to_whole_file_read(spark, tmp_path, found, last):
    rows = [(n, "two\nlines", "x") for n in range(200)]
    (tmp_path / "0.csv").write_text(to_csv_text(rows) + last)
    loaded_rows = collect_sorted(CsvExport(spark, str(tmp_path)).read({"n": "int"}))
    assert found == [None]
    assert loaded_rows[:200] == rows
    assert len(loaded_rows) == 200 + last.count("\n")


def test_mismatched_headers_are_rejected(spark, tmp_path, found):
    (tmp_path / "0.csv").write_text(
        to_csv_text((n, "two\nlines", "x") for n in range(200))
    )
    (tmp_path / "1.csv").write_text("n,a.b,record\n1,x,y\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        CsvExport(spark, str(tmp_path)).read({}).collect()
    assert found == [None]


@pytest.mark.parametrize(
    "misfit", [("many", "a\nb", "x"), (1, "a\nb"), (1, "a", "b", "c")]
)
def test_malformed_record_fails_job(spark, tmp_path, found, misfit):
    (tmp_path / "0.csv").write_text(
        to_csv_text([*((n, "two\nlines", "x") for n in range(200)), misfit])
    )
    df = CsvExport(spark, str(tmp_path)).read({"n": "int"})
    assert found[0] is not None
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        df.collect()
