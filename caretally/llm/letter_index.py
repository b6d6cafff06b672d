"""A bit-sliced index that maps each position and letter to a bitset of matching words.

A bitset has one bit per word, so one machine operation compares a letter against 64 words. All
words are queried at once. Each tracks its own bitsets of candidates: those that match exactly so
far, and those that match with one substitution, insertion or deletion. An insertion or deletion
only shifts the position at which later bitsets are read.
"""

from collections.abc import Sequence

import numpy as np

LANE_BITS = 64


def find_one_edit_neighbours(
    windows: Sequence[str], is_short: np.ndarray, block_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's number of same-block neighbours at edit distance 1, and the first's index.

    Words in a block are identical outside a window of ``width`` letters, or ``width - 1`` for a
    short word. Two short words are not compared. A pair counts only if its first mismatch is
    inside the window, so adjacent windows never report the same pair twice.

    Args:
        windows: Each word's letters within the window, plus the following letter.
        is_short: Boolean mask of the short words.
        block_ids: Each word's zero-based block id.
        width: The window length.
    """
    codes = _encode_letters(windows, width + 1)
    alphabet_size = codes.max() + 1
    exact = _build_bitsets(block_ids, block_ids.max() + 1)[block_ids]
    replaced, inserted, deleted = (np.zeros_like(exact) for _ in range(3))
    prev_sets = curr_sets = _build_bitsets(codes[:, 0], alphabet_size)
    for position in range(width):
        code = codes[:, position]
        next_sets = _build_bitsets(codes[:, position + 1], alphabet_size)
        matches = curr_sets[code]
        first_mismatch = exact & ~matches
        exact &= matches
        replaced = replaced & matches | first_mismatch
        inserted = (inserted | first_mismatch) & next_sets[code]
        deleted = deleted & prev_sets[code] | first_mismatch
        prev_sets, curr_sets = curr_sets, next_sets
    full, short = _build_bitsets(is_short.astype(np.intp), 2)
    neighbours = np.where(
        is_short[:, None], inserted & full, replaced & full | deleted & short
    )
    return np.bitwise_count(neighbours).sum(axis=1, dtype=np.int64), _lowest_set_bits(
        neighbours
    )


def _encode_letters(windows: Sequence[str], length: int) -> np.ndarray:
    """Encode each word as a row of dense integer codes, with a distinct code for padding."""
    code_points = (
        np.array(windows, f"U{length}").view(np.uint32).reshape(len(windows), length)
    )
    lengths = np.fromiter(map(len, windows), np.intp, len(windows))
    code_points += np.arange(length) < lengths[:, None]
    return np.unique(code_points, return_inverse=True)[1].reshape(code_points.shape)


def _build_bitsets(values: np.ndarray, n_values: int) -> np.ndarray:
    """Build a bitset of the words with each value in ``range(n_values)``."""
    lanes, bits = np.divmod(np.arange(len(values)), LANE_BITS)
    bitsets = np.zeros((n_values, lanes[-1] + 1), np.uint64)
    np.bitwise_or.at(bitsets, (values, lanes), np.uint64(1) << bits.astype(np.uint64))
    return bitsets


def _lowest_set_bits(bitsets: np.ndarray) -> np.ndarray:
    """Return the index of each bitset's lowest set bit. Undefined for an empty bitset."""
    lanes = (bitsets != 0).argmax(axis=1)
    bits = bitsets[np.arange(len(bitsets)), lanes]
    return lanes * LANE_BITS + np.bitwise_count(~bits & (bits - np.uint64(1)))
