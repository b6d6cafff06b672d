from itertools import combinations
from random import Random

import numpy as np
import pytest

from caretally.llm import near_dedup
from caretally.llm.components import connected_components
from caretally.llm.definitions import NEAR_DUPLICATE_GROUPS
from caretally.llm.hyperminhash import BUCKETS, Sketches, expected_collisions, sketch
from caretally.llm.near_dedup import find_near_duplicates
from caretally.llm.queries import near_duplicate_groups
from caretally.llm.tiles import SimilarityConfig
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows, prose
from tests.support import assert_same_rows, values


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, shingle_size):
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {b" ".join(words[i : i + shingle_size]) for i in starts})
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    labels = reference_connected_components(
        (m, n)
        for (m, a), (n, b) in combinations(candidates, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    return sort_rows(
        (n, len(shingles), labels.get(n, n), labels.get(n, n) == n)
        for n, shingles in shingle_sets
    )


def random_hashes(rng, size):
    return np.sort(rng.integers(0, 2**64, size, np.uint64))


@pytest.mark.parametrize("size", [10, 300, 20_000])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(100):
        union = rng.permutation(random_hashes(rng, size))
        hash_sets = np.sort(union[size // 10 :]), np.sort(union[: -size // 10])
        sketches = Sketches(
            [sketch(hashes) for hashes in hash_sets],
            [len(hashes) for hashes in hash_sets],
        )
        estimates += list(sketches.jaccard(0, np.array([1])))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert min(estimates) > SimilarityConfig().lowest_estimate


def test_expected_collisions_match_observed_random_collisions():
    rng = np.random.default_rng(0)
    sketches = [sketch(random_hashes(rng, 5000)) for _ in range(200)]
    registers = [
        np.frombuffer(sketch_bytes, "<u2", BUCKETS) for sketch_bytes in sketches
    ]
    observed = np.mean([(a == b).sum() for a, b in combinations(registers, 2)])
    assert expected_collisions(5000, np.array([5000]))[0] == pytest.approx(
        observed, rel=0.15
    )


def test_sample_documents_match_reference_sql(spark, sample_dir, database):
    expected = database.sql(NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_edit_chains_and_templates_in_oversized_buckets_match_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 12 * near_dedup.MIN_TEXT_BYTES)
    rng = Random(3)
    variants = [prose(rng, 100).split()]
    for _ in range(250):
        variant = list(rng.choice(variants[-40:] + variants[:5]))
        for i in rng.sample(range(100), rng.choice([0, 1, 3, 5, 6, 7])):
            variant[i] = prose(rng, 1)
        variants.append(variant)
    template = prose(rng, 80)
    texts = [" ".join(words) for words in variants]
    texts += [f"{template} {prose(rng, rng.randint(8, 40))}" for _ in range(200)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(make_docs_df(spark, rows), SimilarityConfig(2))
    assert values(result_df) == reference_near_dedup(rows, 2)


def test_dissimilar_templated_documents_are_pruned_before_shuffling_text(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4 * near_dedup.MIN_TEXT_BYTES)
    rng = Random(4)
    template = prose(rng, 300).split()
    field_values = [rng.choices(range(20), k=30) for _ in range(300)]
    field_values += [
        field_values[n][: 5 + n] + rng.choices(range(20), k=25 - n) for n in range(20)
    ]
    rows = [
        (
            n,
            " ".join(
                word if i % 10 else f"{i}:{fields[i // 10]}"
                for i, word in enumerate(template)
            ),
        )
        for n, fields in enumerate(field_values)
    ]
    calls, original_by_tile = [], near_dedup._by_tile
    monkeypatch.setattr(
        near_dedup,
        "_by_tile",
        lambda *args: calls.append(args) or original_by_tile(*args),
    )
    actual = values(
        find_near_duplicates(make_docs_df(spark, rows), SimilarityConfig(2))
    )
    assert actual == reference_near_dedup(rows, 2)
    assert 5 < sum(not is_kept for *_, is_kept in actual) < 20
    assert (
        sum(
            assignments_df.count()
            for assignments_df, payload_df in calls
            if "text" in payload_df.columns
        )
        < 100
    )


@pytest.mark.parametrize("size", [5, 300, 20_000])
def test_bitmap_filter_has_no_false_negatives_at_threshold(size):
    rng = np.random.default_rng(size)
    for left_only_count in rng.integers(0, size // 5 + 1, 50):
        union = rng.permutation(random_hashes(rng, size))
        hash_sets = np.sort(union[: left_only_count + size * 4 // 5]), np.sort(
            union[left_only_count:]
        )
        sketches = Sketches(
            [sketch(hashes) for hashes in hash_sets],
            [len(hashes) for hashes in hash_sets],
        )
        assert sketches.could_reach(0, np.array([1]), SimilarityConfig().ratio).all()


def test_edge_case_rows_and_exact_threshold_without_broadcast_joins(
    spark, no_broadcasts
):
    words = prose(Random(5), 104).split()
    rows = make_edge_case_rows() + [
        (200, dict(make_edge_case_rows())[100] + " more"),
        (201, "TWO\ttexts"),
    ]
    rows += [
        (300, " ".join(words)),
        (301, " ".join(words[:84])),
        (302, " ".join(words[21:])),
    ]
    actual = values(find_near_duplicates(make_docs_df(spark, rows)))
    assert actual == reference_near_dedup(rows, 5)
    assert [n for n, _, _, is_kept in actual if not is_kept] == [4, 200, 201, 301]


def test_hash_collisions_are_verified_against_full_shingle_sets(spark, monkeypatch):
    hashes = random_hashes(np.random.default_rng(0), 20)
    monkeypatch.setattr(near_dedup, "shingle_hashes", lambda words, width: hashes)
    rows = list(enumerate(["a b a", "c d", "b a b", "C  D", "e f"]))
    result_df = find_near_duplicates(make_docs_df(spark, rows), SimilarityConfig(2))
    assert values(result_df, "doc_id", "component_id") == list(
        enumerate([0, 1, 0, 1, 4])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((n, 2000) for n in range(1000, 2000)),
        (5000, 5000),
    ]
    expected = sorted(
        (node, label)
        for node, label in reference_connected_components(edges).items()
        if node != label
    )
    assert values(connected_components(spark.createDataFrame(edges))) == expected
