"""Tests for schemas, CSV I/O, publishing and keyed table upserts."""

import tempfile
from itertools import count, product
from pathlib import Path

import pytest

from caretally.sources import schemas
from caretally.sources.csv_files import read_written_csv, write_csv
from caretally.sources.folders import SHARED_FOLDER_CONF_KEY, Folder
from caretally.sources.keyed_table import KeyedTable
from caretally.sources.parquet import read_table, stage
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_input_table,
    assert_same_rows,
    day,
    append_input_file,
    person,
    read_csv_records,
    values,
)

# Synthetic strings chosen to exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    "普通话 🙂",
    *map("".join, product(' \t\r\n",\\#\0a', repeat=3)),
]


def test_conform_casts_to_declared_types_and_adds_optional_columns(spark):
    df = spark.sql(
        "SELECT 'x' AS extra, 7 AS participant_id, 1 AS row_seq,"
        " TIMESTAMP_NTZ '1980-01-02 23:00' AS participant_date_of_birth"
    )
    conformed_df = schemas.PARTICIPANTS.conform(df)
    assert dict(conformed_df.dtypes) == schemas.PARTICIPANTS.types
    assert values(conformed_df) == [(1, "7", day("1980-01-02"), None, None)]


@pytest.mark.parametrize("older_first", [True, False])
@pytest.mark.parametrize("schema", schemas.EXPORTS, ids=lambda schema: schema.name)
def test_optional_columns_are_null_only_in_files_without_them(
    spark, tmp_path, schema, older_first
):
    rows = make_input_table(
        schema.name, generate_edge_case_tables(seed=1)[schema.name]
    ).to_pylist()
    optional_columns = [name for name in schema.optional if name != "row_seq"]
    for file_rows, omitted_columns in [(rows[::2], optional_columns), (rows[1::2], [])][
        :: 1 if older_first else -1
    ]:
        append_input_file(tmp_path, schema.name, file_rows, omitted_columns)
    expected = [row | dict.fromkeys(optional_columns) for row in rows[::2]] + rows[1::2]
    assert_same_rows(
        read_table(spark, str(tmp_path), schema),
        make_input_table(schema.name, expected),
    )


def test_missing_row_seq_is_derived_from_file_order_and_row_index(spark, tmp_path):
    folder = tmp_path / "données 100%"
    for ids in (["c", "a"], ["z"] * 500, ["b"]):
        append_input_file(folder, "participants", map(person, ids), without=["row_seq"])
    rows = values(
        read_table(spark, str(folder), schemas.PARTICIPANTS),
        "row_seq",
        "participant_id",
    )
    assert [participant_id for _, participant_id in rows] == [
        "c",
        "a",
        *["z"] * 500,
        "b",
    ]
    assert len(dict(rows)) == len(rows)


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, n) for n, text in enumerate(EDGE_CASE_STRINGS)], "text string, n int"
    )
    path = str(tmp_path / "out")
    write_csv(df, path)

    assert values(read_written_csv(spark, path, df.schema)) == values(df)
    written = {int(record["n"]): record["text"] for record in read_csv_records(path)}
    assert written == {n: text or "" for n, text in enumerate(EDGE_CASE_STRINGS)}


def publish(folder, text, fail=False):
    with folder.publishing() as draft:
        (Path((draft / "result").create().path) / "part").write_text(text)
        if fail:
            raise RuntimeError("stopped")


def test_publishing_replaces_entry_and_archives_previous_version(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for text in ("first", "second"):
        publish(Folder(spark, tmp_path), text)

    assert (tmp_path / "result/part").read_text() == "second"
    assert [
        path.read_text() for path in tmp_path.glob("_superseded/*/result/part")
    ] == ["first"]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_job_publishes_nothing(spark, tmp_path):
    publish(Folder(spark, tmp_path), "first")
    with pytest.raises(RuntimeError):
        publish(Folder(spark, tmp_path), "second", fail=True)

    assert (tmp_path / "result/part").read_text() == "first"
    assert not list(tmp_path.glob("_drafts/*"))


@pytest.mark.parametrize(
    "failure", [OSError, KeyboardInterrupt], ids=["refused", "killed"]
)
@pytest.mark.parametrize("failing_rename", range(7))
def test_failure_between_renames_recovers_to_consistent_outputs(
    spark, tmp_path, monkeypatch, failing_rename, failure
):
    def publish_outputs(text):
        with Folder(spark, tmp_path).publishing() as draft:
            for name in "abc":
                (Path((draft / name).create().path) / "part").write_text(text)

    publish_outputs("old")
    rename_counter = count()
    original_move = Folder.move_to

    def failing_move(source, target):
        if next(rename_counter) == failing_rename:
            raise failure
        original_move(source, target)

    monkeypatch.setattr(Folder, "move_to", failing_move)
    with pytest.raises(failure):
        publish_outputs("new")
    is_partially_published = failure is KeyboardInterrupt and failing_rename > 0
    assert Folder(spark, tmp_path).is_settled() != is_partially_published
    Folder.for_output(spark, str(tmp_path))
    contents = [(tmp_path / name / "part").read_text() for name in "abc"]
    assert contents == ["new" if is_partially_published else "old"] * 3


def test_staged_tables_are_written_to_the_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, tempfile.gettempdir())
    files = stage(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(Folder(spark, tmp_path), ["key"], snapshot_every)

    def upsert_and_read(batch_id, *rows):
        changes = [(key, n, n is None) for key, n in rows]
        table.upsert(
            batch_id,
            spark.createDataFrame(changes, "key string, n int, deleted boolean"),
        )
        return values(table.read())

    assert upsert_and_read(0, ("a", 1), ("a", 2), (None, 3)) == [
        (None, 3),
        ("a", 1),
        ("a", 2),
    ]
    assert upsert_and_read(1, ("a", 4), ("b", 5)) == [(None, 3), ("a", 4), ("b", 5)]
    assert upsert_and_read(2, ("b", None), (None, 6)) == [(None, 6), ("a", 4)]
    assert upsert_and_read(1, ("a", 99)) == [(None, 6), ("a", 4)]
    assert upsert_and_read(10, ("c", 7)) == [(None, 6), ("a", 4), ("c", 7)]

    assert (tmp_path / "snapshots").exists() == (snapshot_every == 2)
    with pytest.raises(ValueError, match="batch 5"):
        upsert_and_read(5, ("a", 8))
