from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from caretally.sources.parquet import stage, write_table
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows, prose
from tests.support import values


def test_each_stage_drops_expected_documents(spark):
    clean_rows = [(n, prose(Random(n), 200), "aa") for n in range(10)]
    dirty_rows = [
        (20, "12 34 !!", "aa"),
        (21, None, None),
        (22, clean_rows[0][1].capitalize(), None),
        (23, clean_rows[1][1] + " the end", "aa"),
        clean_rows[2],
    ]
    docs_df = source_df = make_docs_df(
        spark, clean_rows + dirty_rows + [(None, prose(Random(50), 5000), None)]
    )
    ids_after_stage = []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = stage(run_stage(spark, docs_df, "unused"))
        ids_after_stage.append(
            sorted(row.doc_id for row in docs_df.collect() if row.doc_id is not None)
        )
    assert ids_after_stage == [
        sorted([*range(10), 2, 22, 23]),
        [*range(1, 10), 22, 23],
        [*range(1, 10), 22],
        [*range(1, 10), 22],
    ]
    assert docs_df.filter("doc_id IS NULL").count() > 1


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        # Drops texts with no letters, plus a single capital letter that costs more than eight bits.
        ("language_id", [None, 0, 1, 2, 4, 5]),
        # The row with null text and a null ID is kept along with the other null-ID row.
        ("exact_dedup", [0, 3, 101]),
        ("near_dedup", [4, 101]),
    ],
)
def test_each_filter_drops_expected_edge_case_rows(spark, name, dropped):
    docs_df = make_docs_df(spark, [(*row, "aa") for row in make_edge_case_rows()])
    run_stage = dict(corpus_pipeline.STAGES)[name]
    before = Counter(values(docs_df))
    after = Counter(values(run_stage(spark, docs_df, "unused")))
    assert after <= before
    assert [row[0] for row in sort_rows((before - after).elements())] == dropped


def test_packing_includes_every_edge_case_row(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_docs_df(spark, make_edge_case_rows()), "unused"
    )
    assert values(packed_df.filter("piece = 0"), "doc_id") == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )


def test_language_filter_drops_texts_tied_between_two_languages(spark):
    docs_df = make_docs_df(spark, [(1, "same", "aa"), (2, "same", "bb")])
    assert corpus_pipeline.filter_by_language(spark, docs_df, "unused").count() == 0


def test_language_filter_drops_unlabeled_corpus_with_warning(spark, caplog):
    docs_df = make_docs_df(spark, [(1, "some words", None)])
    assert corpus_pipeline.filter_by_language(spark, docs_df, "unused").count() == 0
    assert "No text has a language label" in caplog.text


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_table(make_docs_df(spark, []), str(tmp_path), "documents")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
