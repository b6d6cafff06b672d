import re
from collections import Counter, defaultdict
from itertools import product
from os.path import commonprefix
from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretally.llm import spelling
from caretally.llm.letter_index import find_one_edit_neighbours
from caretally.llm.queries import spelling_variants
from caretally.llm.spelling import count_words, group_variants, extract_words
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows, prose
from tests.support import session_settings

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def runs_of(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}


def is_within_one_edit(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def expected_groups(counts):
    """Group variants by symmetric deletion: neighbours match after each drops at most one letter."""
    deletion_keys = {
        word: {word[:i] + word[i + 1 :] for i in range(len(word) + 1)}
        for word in counts
    }
    words_by_key = defaultdict(list)
    for word in counts:
        for key in deletion_keys[word]:
            words_by_key[key].append(word)
    neighbours = {
        word: {
            other
            for key in deletion_keys[word]
            for other in words_by_key[key]
            if is_within_one_edit(word, other)
        }
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 2 * counts[word]:
            preferred_forms[word] = best

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sort_rows(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


def collect_variant_groups(spark, rows):
    vocabulary_df = spark.createDataFrame(list(rows), "word string, n long")
    conflicting_columns = dict.fromkeys(
        ["form", "root", "block", "start", "width", "count"], F.lit("extra")
    )
    return sort_rows(
        group_variants(vocabulary_df.withColumns(conflicting_columns)).collect()
    )


@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=4), min_size=1, max_size=108, unique=True
    )
)
def test_index_finds_exactly_the_words_at_edit_distance_one(words):
    is_short = np.array([len(word) == 3 for word in words])
    counts, first_indices = find_one_edit_neighbours(
        words, is_short, np.zeros(len(words), int), width=4
    )
    for word, count, first_index in zip(words, counts, first_indices, strict=True):
        neighbours = [
            other
            for other in words
            if is_within_one_edit(word, other) and len(word + other) > 6
        ]
        assert count == len(neighbours)
        assert not neighbours or words[first_index] == neighbours[0]


def test_preferred_forms_ties_and_roots_match_hand_computed_values(spark):
    counts = {
        "colour": 40,
        "color": 20,
        "colon": 20,
        "colom": 10,
        "calom": 5,
        "calam": 3,
    }
    assert collect_variant_groups(spark, counts.items()) == [
        ("calam", None, "calam", 3, 1, None),
        ("calom", "colom", "colon", 5, 2, 10),
        ("colom", "colon", "colon", 10, 3, 20),
        ("colon", None, "colon", 20, 2, None),
        ("color", "colour", "colour", 20, 3, 40),
        ("colour", None, "colour", 40, 1, None),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_splitting_oversized_blocks_does_not_drop_or_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)
    monkeypatch.setattr(spelling, "INDEX_WORDS", 70)
    rng = Random(0)
    words = [
        "".join(letters)
        for size in range(1, 10)
        for letters in product("a🎉", repeat=size)
    ]
    counts = {word: 2 ** rng.randrange(12) for word in words if rng.random() < 0.8}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert collect_variant_groups(spark, counts.items()) == expected_groups(counts)


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"x" * size: 2**size for size in range(5, 40)}
    assert {row[2] for row in collect_variant_groups(spark, counts.items())} == {
        "x" * 39
    }


def test_sums_duplicate_word_counts_and_drops_incomplete_rows(spark):
    rows = [
        ("apple", 2),
        ("apple", 4),
        ("appla", 3),
        (None, 9),
        ("", 9),
        ("apply", None),
    ]
    assert collect_variant_groups(spark, rows) == expected_groups(
        {"apple": 6, "appla": 3}
    )


def test_edge_case_texts_match_reference(spark):
    long_word = "lo" * 2000
    texts = [
        prose(Random(2), 6000, "abÉé×"),
        f"{long_word}ng {long_word}n {long_word}nG " * 3,
    ]
    rows = [
        *make_edge_case_rows()[:12],
        *make_edge_case_rows()[13:],
        *enumerate(texts, start=500),
    ] * 2
    result_df = group_variants(count_words(extract_words(make_docs_df(spark, rows))))
    counts = count_frequent_words(word for _, text in rows for word in runs_of(text))
    assert sort_rows(result_df.collect()) == expected_groups(counts)


def test_sample_documents_match_reference(spark, sample_dir, documents):
    counts = count_frequent_words(
        word for text in documents["text"].to_pylist() for word in runs_of(text)
    )
    assert sort_rows(spelling_variants(spark, sample_dir).collect()) == expected_groups(
        counts
    )


def test_empty_vocabulary_returns_no_rows(spark):
    vocabulary_df = count_words(extract_words(make_docs_df(spark, [])))
    assert group_variants(vocabulary_df).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_variants(vocabulary_df, dominance=1)
