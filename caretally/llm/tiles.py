"""Compare documents within a tile, a group of bounded size, without materializing all pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from caretally.llm.hyperminhash import BUCKETS, Sketches

# Maximum probability that a pair exactly at the threshold shares no LSH band. Its similarity is
# underestimated by ESTIMATE_DEVIATIONS standard deviations about as rarely.
MISS_PROBABILITY = 1e-5
ESTIMATE_DEVIATIONS = 5
# Smaller sets skip the Jaccard estimate, because a few register collisions can distort it.
MIN_SHINGLES_FOR_ESTIMATE = 16

TILE_KEY = ("bucket", "low_block", "high_block")
TILE_SCHEMA = (
    "bucket long, low_block long, high_block long, band int, block long, doc_id long, "
    "component_id long, n_shingles long, sketch binary"
)
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria, based on the Jaccard similarity of word shingle sets."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold from 0.1 to 1"
            )

    @cached_property
    def band_width(self) -> int:
        """Maximum registers per band that keep false negatives within ``MISS_PROBABILITY``."""
        return max(
            width
            for width in range(1, BUCKETS + 1)
            if (1 - self.threshold**width) ** (BUCKETS // width) <= MISS_PROBABILITY
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a pair to qualify for an exact comparison."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / BUCKETS)
        return self.threshold - ESTIMATE_DEVIATIONS * std_dev - 1 / BUCKETS

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(str(self.threshold))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of all word shingles in a text."""
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        return intersection * self.ratio.denominator >= union * self.ratio.numerator


def screen(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[list]:
    """Keep rows whose sketch has a candidate match in their tile. Input must be sorted by tile."""
    return _to_column_batches(
        _Tile(rows, similarity).promising_rows() for rows in _iter_tiles(batches)
    )


def confirm(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[list]:
    """Return edges connecting all near duplicates. Input must be sorted by tile, with text last."""
    return _to_column_batches(
        _Tile(rows, similarity).spanning_links() for rows in _iter_tiles(batches)
    )


class _Tile:
    """One block of a bucket compared with itself, or two blocks compared with each other."""

    def __init__(self, rows: list[tuple], similarity: SimilarityConfig) -> None:
        _, low_block, high_block, self._band = rows[0][:4]
        blocks, _, components, self._sizes, sketches = list(zip(*rows))[4:9]
        self._rows, self._similarity = rows, similarity
        self._sides = (
            np.arange(len(rows)) if low_block == high_block else np.array(blocks)
        )
        self._components = np.array(components)
        self._sketches = Sketches(sketches, self._sizes)

    def promising_rows(self) -> list[tuple]:
        has_candidate = np.zeros(len(self._rows), bool)
        for i in range(len(self._rows) - 1):
            candidates = self._partners(i)
            has_candidate[candidates] = True
            has_candidate[i] |= len(candidates) > 0
            if has_candidate.all():
                break
        return [self._rows[i] for i in np.flatnonzero(has_candidate)]

    def spanning_links(self) -> list[tuple[int, int]]:
        """Return only edges that merge distinct components, so there are fewer edges than rows."""
        get_shingles = cache(
            lambda index: self._similarity.shingles(self._rows[index][-1])
        )
        components, edges = self._components, []
        for i in range(len(self._rows) - 1):
            for j in self._partners(i).tolist():
                low, high = sorted(components[[i, j]].tolist())
                if low != high and self._similarity.links(
                    get_shingles(i), get_shingles(j)
                ):
                    edges.append((high, low))
                    components[components == high] = low
        return edges

    def _partners(self, index: int) -> np.ndarray:
        is_eligible = (self._components != self._components[index]) & (
            self._sides != self._sides[index]
        )
        candidates = index + 1 + np.flatnonzero(is_eligible[index + 1 :])
        if len(candidates):
            candidates = candidates[
                self._sketches.could_reach(index, candidates, self._similarity.ratio)
            ]
        if len(candidates) and self._sizes[index] >= MIN_SHINGLES_FOR_ESTIMATE:
            candidates = candidates[
                self._sketches.jaccard(index, candidates)
                >= self._similarity.lowest_estimate
            ]
        if len(candidates) and self._band is not None:
            # A pair appears in every band it shares, so compare it only in the first.
            first_band = self._sketches.first_shared_band(
                index, candidates, self._similarity.band_width
            )
            candidates = candidates[first_band == self._band]
        return candidates


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows = chain.from_iterable(
        zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, _ROWS_PER_BATCH).columns
            )
        )
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    tiles = (list(tile) for _, tile in groupby(rows, itemgetter(slice(len(TILE_KEY)))))
    return (tile for tile in tiles if len(tile) > 1)


def _to_column_batches(groups: Iterator[list[tuple]]) -> Iterator[list]:
    rows = []
    for group in groups:
        rows += group
        if len(rows) >= _ROWS_PER_BATCH:
            yield list(zip(*rows))
            rows = []
    if rows:
        yield list(zip(*rows))
