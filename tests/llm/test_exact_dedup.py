from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from caretally.llm import exact_dedup
from caretally.llm.definitions import EXACT_DUPLICATE_GROUPS
from caretally.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from caretally.llm.fuse_filter import FuseFilter
from caretally.llm.queries import exact_duplicate_groups
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows
from tests.support import assert_same_rows, values


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text).digest())
            for doc_id in ids
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    rng = np.random.default_rng(size)
    keys, absent_keys = (rng.integers(-(2**63), 2**63, n) for n in (size, 100_000))
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys]))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() < 0.005
    assert size < 100_000 or fuse_filter.slots.nbytes < 1.2 * size


def test_sample_documents_match_reference_sql(spark, sample_dir, database):
    expected = database.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(exact_duplicate_groups(spark, sample_dir), expected)


def test_handles_edge_cases_and_hot_key_with_many_shards(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 7)
    rows = make_edge_case_rows() + [
        (200, "É"),
        (201, "é"),
        (9000, "ONE ID"),
        (None, "A"),
    ]
    rows += [(1000 + n, "Hot" if n % 3 else f"text {n % 70}") for n in range(900)]
    assert values(find_exact_duplicates(make_docs_df(spark, rows))) == sort_rows(
        reference_exact_dedup(rows)
    )


def test_digest_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda text: text.substr(1, 1).cast("binary")
    )
    rows = list(enumerate(["ab", "ac", "b", "AB", "ad", "c", "B", "ac", "ae"]))
    result_df = find_exact_duplicates(make_docs_df(spark, rows)).drop("digest")
    assert values(result_df) == sort_rows(
        row[:-1] for row in reference_exact_dedup(rows)
    )


def test_snapshot_documents_take_precedence_over_new_batch(spark, tmp_path):
    existing_df = make_docs_df(spark, [(1, "kept"), (2, "other")])
    Snapshot.create(existing_df, match_batch(existing_df), str(tmp_path))
    batch_df = make_docs_df(spark, [(7, "KEPT"), (8, "new"), (9, "New")])
    matched_df = match_batch(batch_df, [Snapshot.open(existing_df, str(tmp_path))])
    assert values(matched_df, "doc_id", "keep_id") == [(7, 1), (8, 9), (9, 9)]


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = make_docs_df(
        spark, [(1, "a"), (2, "A"), (2, "A"), (None, "b"), (3, None), (4, "")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [(None, "b"), (2, "A"), (4, "")]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).count() == 0
