import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretally.llm import lattice, lm_scoring
from caretally.llm.definitions import WORD_COUNT_SCORES
from caretally.llm.lattice import PieceModel
from caretally.llm.lm_scoring import score_documents
from caretally.llm.queries import document_likelihoods
from caretally.llm.tokenization import PIECE_VOCABULARY, get_vocabulary_path
from caretally.sources.parquet import stage
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows
from tests.support import assert_same_rows, values

WEIGHTS = {b" a": 5, b"a": 4, b"b": 3, b"ab": 6, b"aba": 2, b" ": 1, b"z": 0.01}
TOY_MODEL = PieceModel.from_weights(WEIGHTS)
PIECE_PROBABILITIES = dict(zip(TOY_MODEL.pieces, np.exp(TOY_MODEL.log_probs)))


def enumerate_segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PIECE_PROBABILITIES:
            yield from (
                [data[:end], *rest] for rest in enumerate_segmentations(data[end:])
            )


def reference_text_score(words):
    data = b"".join(b" " + word for word in words)
    forward = [0.0]
    for end in range(1, len(data) + 1):
        pieces = [
            data[start:end]
            for start in range(max(end - 3, 0), end)
            if data[start:end] in PIECE_PROBABILITIES
        ]
        path_log_probs = [
            forward[-len(piece)] + math.log(PIECE_PROBABILITIES[piece])
            for piece in pieces
        ]
        forward.append(np.logaddexp.reduce(path_log_probs))
    return (forward[-1] + TOY_MODEL.end_log_prob) / math.log(10)


@pytest.mark.parametrize("window", [1, 2, 4, 1000])
def test_probabilities_and_expected_counts_match_brute_force_enumeration(
    monkeypatch, window
):
    monkeypatch.setattr(lattice, "WINDOW_BYTES", window)
    words = [b"ababaabab", b"a", "é?ab".encode(), b"baab"]
    counts = np.array([2, 1, 1, 5])
    word_probs, piece_counts = [], Counter()
    for word, count in zip(words, counts):
        paths = [
            (p, math.prod(map(PIECE_PROBABILITIES.get, p)))
            for p in enumerate_segmentations(b" " + word)
        ]
        word_probs.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                piece_counts[piece] += count * probability / word_probs[-1]
    np.testing.assert_allclose(
        TOY_MODEL.word_log_probs(pa.array(words)), np.log(word_probs)
    )
    expected_counts = TOY_MODEL.expected_counts(pa.array(words), counts)
    np.testing.assert_allclose(
        expected_counts, [piece_counts[piece] for piece in TOY_MODEL.pieces]
    )
    adapted_model = TOY_MODEL.adapted(expected_counts, ends=3)
    assert np.exp(adapted_model.log_probs).sum() + np.exp(
        adapted_model.end_log_prob
    ) == pytest.approx(1)


def test_edge_case_scores_match_full_text_reference(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 200)
    monkeypatch.setattr(lm_scoring, "COUNTER_WORDS", 10)
    rows = [
        (n, (text or "").encode().lower().split()) for n, text in make_edge_case_rows()
    ]
    counts = Counter(
        token for n, words in rows if n not in (4, 6) for token in [*words, "end"]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            n,
            n in (4, 6),
            len(words) + 1,
            sum(token in counts for token in [*words, "end"]),
            counts.total(),
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in [*words, "end"]
            ),
            reference_text_score(words),
        )
        for n, words in rows
    )
    scored_df = score_documents(
        make_docs_df(spark, make_edge_case_rows()),
        TOY_MODEL,
        F.col("doc_id").isin(4, 6),
        em_steps=0,
    )
    assert values(scored_df) == [pytest.approx(row, abs=1e-4) for row in expected]


def test_sample_documents_match_reference_sql_and_em_improves_likelihood(
    spark, sample_dir, documents, database
):
    held_out = [
        crc32(b"%d" % doc_id) % 7 == 2 for doc_id in documents["doc_id"].to_pylist()
    ]
    database.register(
        "folds", pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
    )
    scored = document_likelihoods(spark, sample_dir).toArrow()
    assert_same_rows(
        scored.drop("score"), database.sql(WORD_COUNT_SCORES).to_arrow_table()
    )

    words = (
        " ".join(documents["text"].filter(held_out).to_pylist())
        .encode()
        .lower()
        .split()
    )
    pretrained_model = PieceModel.from_sentencepiece(
        get_vocabulary_path(PIECE_VOCABULARY)
    )
    baseline_score = pretrained_model.word_log_probs(pa.array(words)).sum() / math.log(
        10
    )
    assert (
        0.7 * baseline_score
        < scored["score"].filter(scored["held_out"]).to_numpy().sum()
        < 0
    )


def test_long_words_get_distinct_bounded_length_keys(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 1)
    staged_dfs = []
    monkeypatch.setattr(
        lm_scoring, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    frequent_word = b"ab" * 200
    rare_word = b"ab" * 199 + b"ba"
    texts = [[frequent_word]] * 20 + [[frequent_word, rare_word, b"a"]]
    docs_df = make_docs_df(
        spark, [(n, b" ".join(words).decode()) for n, words in enumerate(texts)]
    )
    actual = values(score_documents(docs_df, TOY_MODEL, em_steps=0), "doc_id", "score")
    assert actual == [
        pytest.approx((n, reference_text_score(words))) for n, words in enumerate(texts)
    ]
    shuffle_keys = [key for row in staged_dfs[-1].collect() for key in row.rare]
    assert (
        len(shuffle_keys) == 2 and max(map(len, shuffle_keys)) <= lm_scoring.KEY_BYTES
    )


def test_handles_empty_training_set(spark):
    assert score_documents(make_docs_df(spark, []), TOY_MODEL).count() == 0
    scored_df = score_documents(
        make_docs_df(spark, [(1, "ab")]), TOY_MODEL, F.lit(True)
    )
    assert values(scored_df) == [
        pytest.approx((1, True, 2, 0, 0, 0, reference_text_score([b"ab"])))
    ]
