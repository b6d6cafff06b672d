"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

The top bits of a hash select a bucket. Each bucket's register stores only the leading-zero count
and the next few bits of its minimum hash: 16 bits instead of 64, for sets of any size.

A serialized sketch consists of the registers, an occupancy bitmap with one bit per bucket, and a
parity bitmap. Empty buckets are densified by copying the register of another bucket, chosen in a
fixed random order, so that LSH bands also work for small sets. Each hash flips one bit of the
parity bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
symmetric difference.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from caretally.llm.hashing import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2
PARITY_BITS = 2048

_REMAINDER_BITS = 64 - BUCKET_BITS
_BUCKET_LOWER_BOUNDS = np.arange(BUCKETS, dtype=np.uint64) << _REMAINDER_BITS
_OCTAVES = 0.5 ** np.arange(1, _REMAINDER_BITS + 1)


def _build_densification_order() -> np.ndarray:
    """Build the table that ranks the source buckets each bucket may copy its register from.

    Entry ``[source, bucket]`` packs a priority above the source id. A bucket ranks itself first.
    """
    bucket_ids = np.arange(BUCKETS, dtype=np.uint64)
    priorities = mix64(bucket_ids[:, None] * BUCKETS + bucket_ids) >> 41 | 1
    np.fill_diagonal(priorities, 0)
    return (priorities << BUCKET_BITS | bucket_ids[:, None]).astype(np.uint32)


_DENSIFICATION_ORDER = _build_densification_order()


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the sorted distinct hashes of ``width``-word shingles. Shorter input is one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = mix64(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(mix64(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def sketch(hashes: np.ndarray) -> bytes:
    """Build the serialized sketch of a sorted, non-empty array of hashes."""
    min_hashes = (
        hashes.take(hashes.searchsorted(_BUCKET_LOWER_BOUNDS), mode="clip")
        ^ _BUCKET_LOWER_BOUNDS
    )
    occupied = min_hashes >> _REMAINDER_BITS == 0
    # A register has the same form as a float: an exponent and the bits after the leading one.
    fraction, bit_length = np.frexp(min_hashes | 1)
    mantissas = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) - (
        1 << MANTISSA_BITS
    )
    registers = (_REMAINDER_BITS - bit_length) << MANTISSA_BITS | mantissas
    source_buckets = _DENSIFICATION_ORDER[occupied].min(axis=0) & (BUCKETS - 1)
    flip_counts = np.bincount(
        (hashes % PARITY_BITS).astype(np.intp), minlength=PARITY_BITS
    )
    bitmaps = np.packbits(np.concatenate([occupied, flip_counts.astype(np.uint8) & 1]))
    return registers[source_buckets].astype("<u2").tobytes() + bitmaps.tobytes()


class Sketches:
    """A batch of sketches and their set sizes, for one-to-many comparisons."""

    def __init__(self, serialized: Sequence[bytes], sizes: Sequence[int]) -> None:
        record_dtype = [
            ("registers", "<u2", (BUCKETS,)),
            ("occupied", "u1", (BUCKETS // 8,)),
            ("parities", "<u8", (PARITY_BITS // 64,)),
        ]
        records = np.frombuffer(b"".join(serialized), record_dtype)
        self._registers = records["registers"]
        self._occupied = records["occupied"]
        self._parities = np.ascontiguousarray(records["parities"])
        self._sizes = np.array(sizes)

    def could_reach(
        self, query: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return False where set sizes or parity bitmaps prove similarity is below ``threshold``."""
        hamming_distances = np.bitwise_count(
            self._parities[candidates] ^ self._parities[query]
        ).sum(1, np.int64)
        query_size = self._sizes[query]
        candidate_sizes = self._sizes[candidates]
        max_difference_ratio = (1 - threshold) / (1 + threshold)
        min_difference = np.maximum(
            hamming_distances, np.abs(candidate_sizes - query_size)
        )
        return min_difference <= np.ceil(
            (query_size + candidate_sizes) * float(max_difference_ratio)
        )

    def first_shared_band(
        self, query: int, candidates: np.ndarray, band_width: int
    ) -> np.ndarray:
        """Return the index of the first band each candidate shares with the query, or 0 if none."""
        is_equal = self._registers[candidates] == self._registers[query]
        num_bands = BUCKETS // band_width
        by_band = is_equal[:, : num_bands * band_width].reshape(
            -1, num_bands, band_width
        )
        return by_band.all(axis=2).argmax(axis=1)

    def jaccard(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as (matches - expected collisions) / occupied buckets."""
        equal_bits = np.packbits(
            self._registers[candidates] == self._registers[query], axis=1
        )
        query_occupied = self._occupied[query]
        candidate_occupied = self._occupied[candidates]
        num_matches = np.bitwise_count(
            equal_bits & query_occupied & candidate_occupied
        ).sum(axis=1)
        num_occupied = np.bitwise_count(query_occupied | candidate_occupied).sum(axis=1)
        return (
            np.maximum(
                num_matches
                - expected_collisions(self._sizes[query], self._sizes[candidates]),
                0,
            )
            / num_occupied
        )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets due to compression.

    A bucket's minimum hash is exponentially distributed. Each octave (power-of-two range) of hash
    values is split into equal-width mantissa cells, and two minima collide if they share a cell.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    tail_probs = np.exp(-np.outer(rate + other_rates, _OCTAVES))
    cell_width = (tail_probs - tail_probs**2) @ _OCTAVES / (1 << MANTISSA_BITS)
    return BUCKETS * cell_width * rate * other_rates / (rate + other_rates)
