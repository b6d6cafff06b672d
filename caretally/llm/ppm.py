"""Byte-level prediction by partial matching (PPM) with static counts.

An n-gram is a byte plus its preceding bytes, packed into one integer. Each byte is stored in nine
bits as ``byte + 1``, with the most recent in the lowest bits. N-grams of all lengths therefore fit
in one sorted array, a right shift gives an n-gram's context, and the empty context is zero.
"""

from collections.abc import Iterator

import numpy as np

SYMBOL_BITS = 9
MAX_ORDER = 6
WINDOW_BYTES = 1 << 20

_NGRAM_LENGTH_BOUNDS = 1 << (SYMBOL_BITS * np.arange(MAX_ORDER + 1))


def iter_ngram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window, yield the longest n-gram ending at each byte and the relative text offsets."""
    for start in range(0, len(data), WINDOW_BYTES):
        stop = min(start + WINDOW_BYTES, len(data))
        lookback = min(start, order)
        symbols = data[start - lookback : stop].astype(np.int64) + 1
        ngrams = symbols.copy()
        for lag in range(1, order + 1):
            symbols <<= SYMBOL_BITS
            ngrams[lag:] |= symbols[:-lag]
        ngrams = ngrams[lookback:]
        for context_length in range(order):
            positions = offsets[:-1] + context_length
            positions = positions[
                (positions < offsets[1:]) & (start <= positions) & (positions < stop)
            ]
            ngrams[positions - start] &= _NGRAM_LENGTH_BOUNDS[context_length + 1] - 1
        yield ngrams, np.clip(offsets, start, stop) - start


class ContextTree:
    """PPM context model for one language, using escape method C and full exclusion.

    A context seen ``n`` times with ``d`` distinct following bytes escapes to the next shorter
    context with probability ``d / (n + d)``. Those bytes are then excluded from lower orders. Since
    the counts are static, the gain from exclusion is precomputed as part of the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Build the model from sorted n-grams and their counts. Every suffix must be included."""
        self.grams = ngrams
        self.contexts, context_starts, distinct_counts = np.unique(
            ngrams >> SYMBOL_BITS, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, context_starts) + distinct_counts
        self.symbol_bits = np.log2(np.repeat(totals, distinct_counts) / counts)
        lower_order_totals = totals[
            np.searchsorted(self.contexts, _drop_oldest_symbol(self.contexts))
        ]
        excluded_counts = np.add.reduceat(
            counts[np.searchsorted(ngrams, _drop_oldest_symbol(ngrams))], context_starts
        )
        # The empty context backs off to a uniform distribution over all 256 bytes.
        lower_order_totals[0], excluded_counts[0] = 256, distinct_counts[0]
        self.escape_bits = np.log2(totals / distinct_counts) + np.log2(
            1 - excluded_counts / lower_order_totals
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            indices, found = _search_sorted(self.grams, ngrams)
            bits[pending[found]] += self.symbol_bits[indices[found]]
            pending, ngrams = pending[~found], ngrams[~found]
            indices, found = _search_sorted(self.contexts, ngrams >> SYMBOL_BITS)
            bits[pending[found]] += self.escape_bits[indices[found]]
            ngrams = _drop_oldest_symbol(ngrams)
            bits[pending[ngrams == 0]] += 8
            pending = pending[ngrams != 0]
            ngrams = ngrams[ngrams != 0]
        return bits


def _drop_oldest_symbol(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & (
        _NGRAM_LENGTH_BOUNDS[np.searchsorted(_NGRAM_LENGTH_BOUNDS, ngrams, "right") - 1]
        - 1
    )


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
