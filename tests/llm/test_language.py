import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm import ppm
from caretally.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from caretally.llm.queries import document_languages
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose
from tests.support import values

ALPHABETS = {"aa": "etaoinsh", "bb": "ketzüöar"}
TRAINING_ROWS = [
    (n, prose(Random(n), 60, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 9)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(50, None, "cc"), (51, "", "cc"), (52, "no label", None)]
    return fit_language_model(
        make_docs_df(spark, TRAINING_ROWS + invalid_rows), order=3
    )


def reference_bit_cost(training_texts, text, order):
    next_byte_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                next_byte_counts[data[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := next_byte_counts.get(data[pos - length : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_code_lengths_match_reference_ppm_coder(model, monkeypatch, window):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", window)
    texts = [prose(Random(99), 30), "", "e", "Zürich 日本 ketz", "ta"]
    expected = [
        [reference_bit_cost(training_texts, text, 3) for text in texts]
        for training_texts in (
            [text for _, text, label in TRAINING_ROWS if label == lang]
            for lang in ALPHABETS
        )
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)).T, expected)


def test_identifies_rare_language_when_another_has_millions_of_ngrams(spark):
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x9FFF)]
    rows = [
        (n, "".join(Random(n).choices(ideographs, k=70_000)) * 2, "zh")
        for n in range(6)
    ]
    german_df = make_docs_df(
        spark, [(9, "Zwölf Boxkämpfer jagen Viktor quer über den Deich.", "de")]
    )
    model = fit_language_model(make_docs_df(spark, rows).union(german_df))
    assert len(model.trees["zh"].grams) > 2_000_000
    assert values(identify_languages(german_df, model), "lang_pred") == [("de",)]
    assert filter_by_language_confidence(german_df, model).count() == 1


def test_fits_languages_dominated_by_empty_texts_or_duplicate_rows(spark):
    empty_text_df = spark.range(100, 400_100).selectExpr(
        "id AS doc_id", "'' AS text", "'aa' AS lang"
    )
    duplicates_df = spark.range(50_000).selectExpr("99", "'zzz'", "'cc'")
    labelled_df = empty_text_df.union(duplicates_df).union(
        make_docs_df(spark, TRAINING_ROWS).select(*empty_text_df.columns)
    )
    assert list(fit_language_model(labelled_df, documents_per_language=5).trees) == [
        "aa",
        "bb",
        "cc",
    ]


@pytest.mark.parametrize(
    "bound", [{"documents_per_language": 2}, {"bytes_per_language": 1}]
)
def test_sample_limit_bounds_model_size_and_probabilities_sum_to_one(spark, bound):
    small_model = fit_language_model(make_docs_df(spark, TRAINING_ROWS), **bound)
    assert list(small_model.trees) == list(ALPHABETS)
    for tree in small_model.trees.values():
        assert len(tree.grams) <= 5 * 2 * max(
            len(text.encode()) for _, text, _ in TRAINING_ROWS
        )
        for context in tree.contexts:
            ngrams = context << ppm.SYMBOL_BITS | np.arange(1, 257)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_language_accuracy_on_held_out_documents(spark, sample_dir, documents):
    labels = dict(zip(documents["doc_id"].to_pylist(), documents["lang"].to_pylist()))
    held_out = document_languages(spark, sample_dir).filter("held_out").collect()
    assert 0.15 < len(held_out) / len(labels) < 0.25
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.99


def test_returns_one_prediction_per_edge_case_row(spark, model):
    predictions = identify_languages(
        make_docs_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert {row.doc_id for row in undetermined} == {0, 1, 2, 5, None}
    assert {(row.score, row.bits_per_byte) for row in undetermined} == {(0, None)}
    assert all(0.5 <= row.score <= 1 for row in predictions if row.lang_pred != "und")


def test_filter_rejects_unknown_scripts_and_keeps_all_columns(spark, model):
    rows = [
        (1, prose(Random(77), 40, ALPHABETS["bb"])),
        (2, "日本語のテキスト"),
        (3, "12"),
        (4, None),
    ]
    docs_df = make_docs_df(spark, rows)
    assert values(filter_by_language_confidence(docs_df, model)) == values(
        docs_df.filter("doc_id = 1")
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_df = make_docs_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    result_df = identify_languages(tied_df, fit_language_model(tied_df))
    assert values(result_df, "lang_pred", "score") == [("yy", 0.5)] * 2


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_docs_df(spark, []))
    assert identify_languages(make_docs_df(spark, []), empty_model).count() == 0
    assert values(identify_languages(make_docs_df(spark, [(1, "a")]), empty_model)) == [
        (1, "und", 0, None)
    ]
