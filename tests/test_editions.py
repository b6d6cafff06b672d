"""Tests for snapshots: sets of tables committed atomically through a single pointer file."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caretally.sources.editions import Snapshot, next_edition
from caretally.sources.folders import Folder
from tests.support import values


def make_text_df(spark, text, *partitions):
    partition_col = F.explode(F.lit(list(partitions or ["any"]))).alias("part")
    return spark.range(1, numPartitions=1).select(
        partition_col, F.lit(text).alias("text")
    )


def publish(folder, text):
    with next_edition(folder) as draft:
        draft.write("table", make_text_df(folder.spark, text))
        draft.write_csv("file", make_text_df(folder.spark, text))


def texts(snapshot):
    return [snapshot.read(name).first().text for name in ("table", "file")]


def test_commit_renames_only_pointer_and_keeps_old_snapshots_readable(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, tmp_path)
    move_targets = []
    original_move = Folder.move_to
    monkeypatch.setattr(
        Folder,
        "move_to",
        lambda src, dst: original_move(src, dst) or move_targets.append(dst),
    )
    publish(folder, "old")
    old_snapshot = Snapshot(folder)
    publish(folder, "new")

    assert texts(old_snapshot) == ["old"] * 2 and texts(Snapshot(folder)) == ["new"] * 2
    pointers = [tmp_path / f"editions/0000000{version}.json" for version in (1, 2)]
    assert [Path(target.path) for target in move_targets] == pointers and all(
        map(Path.is_file, pointers)
    )


def test_interrupt_before_commit_preserves_previous_snapshot(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    folder = Folder(spark, tmp_path)
    publish(folder, "old")
    with pytest.raises(KeyboardInterrupt), next_edition(folder) as draft:
        raise_interrupt(draft.write("table", make_text_df(spark, "half")))
    assert len(list(tmp_path.glob("data/*"))) == 1
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", raise_interrupt)
        publish(folder, "unpublished")
    assert texts(Snapshot(folder)) == ["old"] * 2
    publish(folder, "new")
    assert texts(Snapshot(folder)) == ["new"] * 2


def test_concurrent_writer_does_not_overwrite_first_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with pytest.raises(FileExistsError), next_edition(folder):
        publish(folder, "first")
    assert texts(Snapshot(folder)) == ["first"] * 2


def test_partitions_are_retained_appended_overwritten_or_cleared(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        Snapshot(folder).read("table")
    for text, partitions, partitions_to_overwrite in [
        ("old", "abcd", ""),
        ("new", "bce", "cd"),
    ]:
        with next_edition(folder) as draft:
            draft.write_parts(
                "table",
                make_text_df(spark, text, *partitions),
                list(partitions_to_overwrite),
            )

    expected = [("a", "old"), ("b", "new"), ("b", "old"), ("c", "new"), ("e", "new")]
    assert values(Snapshot(folder).read("table")) == expected
    assert values(Snapshot(folder).read("table", ["c", "d"])) == [("c", "new")]
    assert values(Snapshot(folder).read("table", ["d"]), "text") == []
