from collections import defaultdict
from functools import cache
from itertools import chain, combinations, permutations
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from caretally.llm.bin_search import best_fit_decreasing, improve_packing
from caretally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    build_packing_plan,
)
from caretally.llm.queries import packed_pieces
from caretally.llm.tokenization import WORD_VOCABULARY, get_vocabulary_path
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows
from tests.support import values


def assert_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@pytest.mark.parametrize(
    ("smallest", "largest"), [(1, 1000), (200, 500), (150, 350), (501, 1000)]
)
def test_local_search_preserves_items_and_never_worsens_packing(smallest, largest):
    rng = Random(smallest)
    sizes = [rng.randint(smallest, largest) for _ in range(3000)]
    initial_bins = best_fit_decreasing(sizes, 1000)
    bins = improve_packing(initial_bins, 1000)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(items) <= 1000 for items in bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
    assert len(bins) <= (0.98 if largest <= 500 else 1) * len(initial_bins)


@cache
def fewest_bins(sizes, capacity, room=0):
    """Return the optimal bin count by trying next-fit packing on every item order."""
    bin_counts = []
    for i, size in enumerate(sizes):
        remaining = room - size if size <= room else capacity - size
        bin_counts.append(
            (size > room) + fewest_bins(sizes[:i] + sizes[i + 1 :], capacity, remaining)
        )
    return min(bin_counts, default=0)


def test_local_search_finds_optimum_more_often_than_best_fit_on_small_inputs():
    rng = Random(0)
    best_fit_gaps = []
    search_gaps = []
    for _ in range(300):
        sizes = tuple(sorted(rng.choices(range(4, 12), k=10)))
        initial_bins = best_fit_decreasing(sizes, 24)
        optimum = fewest_bins(sizes, 24)
        best_fit_gaps.append(len(initial_bins) - optimum)
        search_gaps.append(len(improve_packing(initial_bins, 24)) - optimum)
    assert set(search_gaps) <= {0, 1}
    assert best_fit_gaps.count(0) == 269 and search_gaps.count(0) >= 294


def test_local_search_stops_at_local_optimum():
    sizes = Random(1).choices(range(260, 480), k=400)
    bins = improve_packing(best_fit_decreasing(sizes, 1000), 1000)
    assert len(bins) > -(-sum(sizes) // 1000)
    for target_bin, source_bin in permutations(bins, 2):
        for num_out, num_in in [(0, 1), (1, 1), (2, 1), (1, 2)] * (
            sum(target_bin) > sum(source_bin)
        ):
            for outgoing in combinations(target_bin, num_out):
                gains = (
                    sum(incoming) - sum(outgoing)
                    for incoming in combinations(source_bin, num_in)
                )
                assert not any(0 < gain <= 1000 - sum(target_bin) for gain in gains)


def test_equal_length_pieces_are_ordered_by_id_with_nulls_last(spark):
    pieces_df = spark.sql(
        "SELECT explode(array(7L, NULL, 3L, 5L)) doc_id, 0 piece, 5L length"
    )
    placements = values(pack(pieces_df, 10), "sequence_id", "offset", "doc_id")
    assert placements == [(0, 0, 3), (0, 5, 5), (1, 0, 7), (1, 5, None)]


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    path = get_vocabulary_path(WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    rows = make_edge_case_rows() + [(200, "a " * 63), (201, "a " * 64)]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 64)):
            piece_ids = ids[start : start + 64]
            expected.append((doc_id, piece, start, len(piece_ids), piece_ids.tobytes()))
    packed_df = pack(
        tokenize_and_split(make_docs_df(spark, rows), path, 64, end_id=1),
        64,
        pieces_per_shard=500,
    )
    assert values(packed_df.drop("sequence_id", "offset")) == sort_rows(expected)
    plan_df = build_packing_plan(make_docs_df(spark, rows), path, 64).drop(
        "sequence_id", "offset"
    )
    assert values(plan_df) == sort_rows(
        (*piece, crc32(ids)) for *piece, ids in expected
    )
    sequences = assert_contiguous_sequences(packed_df.collect(), 64)
    assert dict(values(assemble_sequences(packed_df), "sequence_id", "ids")) == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert len(assert_contiguous_sequences(pieces, 4096)) == -(
        -sum(piece.length for piece in pieces) // 4096
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        build_packing_plan(
            make_docs_df(spark, []), get_vocabulary_path(WORD_VOCABULARY)
        ).count()
        == 0
    )
