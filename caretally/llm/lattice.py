"""Word probabilities under a unigram subword model, marginalized over all segmentations."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from caretally.llm.batches import to_byte_buffer

# Longer words are scored one window at a time, which bounds memory and gives the same result.
WINDOW_BYTES = 1 << 16

_NO_PIECE = -1


class PieceTrie:
    """A trie of byte strings with vectorized matching from many start positions."""

    def __init__(self, pieces: list[bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, _NO_PIECE, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and ids of matching pieces for each length, starting at 1.

        ``limits`` gives the maximum match length at each position.
        """
        by_length = []
        starts = np.flatnonzero(limits)
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes << 8 | data[starts + len(by_length)]) + 1
            )
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids != _NO_PIECE)
            by_length.append((starts[matched], piece_ids[matched]))
            active = np.flatnonzero((nodes > 0) & (limits[starts] > len(by_length)))
            starts, nodes = starts[active], nodes[active]
        return by_length


@dataclass(frozen=True)
class PieceModel:
    """A unigram model that emits independent subword pieces until an end-of-text token.

    Each word is prefixed with one space. Every single byte is a piece, so every word has a
    segmentation. No piece crosses a word boundary, so a text's lattice is the concatenation of
    its word lattices and their probabilities multiply.
    """

    pieces: list[bytes]
    trie: PieceTrie
    log_probs: np.ndarray
    end_log_prob: float

    @classmethod
    def from_weights(
        cls, weights: dict[bytes, float], end_prob: float = 1e-3
    ) -> "PieceModel":
        """Build a model from piece weights. Missing single bytes get the minimum weight."""
        weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        byte_fallback = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        )
        weights = byte_fallback | weights
        probs = np.array(list(weights.values())) / sum(weights.values())
        pieces = list(weights)
        return cls(
            pieces, PieceTrie(pieces), np.log(probs * (1 - end_prob)), np.log(end_prob)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load the pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integer merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores % 1 == 0).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls.from_weights(dict(zip(pieces, weights)))

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return the natural log probability of each word."""
        scores = np.zeros(len(words))
        is_long = _is_long(words)
        scores[is_long] = [
            _WindowedLattice(self, word).log_prob for word in words.filter(is_long)
        ]
        if not is_long.all():
            lattice = _Lattice(self, words.filter(~is_long))
            scores[~is_long] = lattice.sweep(forward=True)[lattice.last]
        return scores

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by word counts (E-step)."""
        expected = np.zeros(len(self.pieces))
        is_long = _is_long(words)
        for word, count in zip(words.filter(is_long), counts[is_long], strict=True):
            expected += count * _WindowedLattice(self, word).expected_counts()
        if is_long.all():
            return expected
        lattice = _Lattice(self, words.filter(~is_long))
        counts = counts[~is_long]
        alpha = lattice.sweep(forward=True)
        beta = lattice.sweep(forward=False)
        alpha += (np.log(counts) - alpha[lattice.last]).repeat(
            lattice.last - lattice.first + 1
        )
        for length, (starts, piece_ids) in enumerate(lattice.arcs, start=1):
            arc_counts = np.exp(
                alpha[starts] + self.log_probs[piece_ids] + beta[starts + length]
            )
            expected += np.bincount(piece_ids, arc_counts, len(expected))
        return expected

    def adapted(self, counts: np.ndarray, ends: int) -> "PieceModel":
        """Re-estimate the model from piece counts and the number of end tokens (M-step).

        This model acts as the prior, with a total weight of one pseudo-count per piece.
        """
        prior_weight = len(self.pieces)
        total = counts.sum() + ends + prior_weight
        return replace(
            self,
            log_probs=np.log((counts + prior_weight * np.exp(self.log_probs)) / total),
            end_log_prob=np.log(
                (ends + prior_weight * np.exp(self.end_log_prob)) / total
            ),
        )


class _Lattice:
    """A segmentation lattice for a batch of words: byte boundaries are states, pieces are arcs."""

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data, offsets = to_byte_buffer(words)
        # Give each word a leading space and a trailing padding byte for its final state.
        data = np.insert(data, np.concatenate([offsets[:-1], offsets[1:]]), ord(" "))
        offsets = offsets + 2 * np.arange(len(offsets))
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self._states = len(data)
        self._log_probs = model.log_probs
        remaining_bytes = self.last.repeat(np.diff(offsets)) - np.arange(self._states)
        self.arcs = model.trie.matches(data, remaining_bytes)

    def sweep(self, forward: bool) -> np.ndarray:
        """Run the forward or backward pass.

        Returns each state's total log probability over all paths from the start of its word
        (forward) or to the end of its word (backward).
        """
        weights = np.full((len(self.arcs), self._states), -np.inf)
        for length, (starts, piece_ids) in enumerate(self.arcs, start=1):
            weights[length - 1, starts + length * forward] = self._log_probs[piece_ids]
        direction = 1 if forward else -1
        arc_offsets = direction * np.arange(1, len(self.arcs) + 1)[:, None]
        length_order = np.argsort(self.last - self.first, kind="stable")
        lengths = (self.last - self.first)[length_order]
        origins = (self.first if forward else self.last)[length_order]
        totals = np.zeros(self._states)
        batched_steps = max([len(self.arcs), *lengths[-2:-1]])
        for step in range(1, batched_steps + 1):
            states = origins[lengths.searchsorted(step) :] + direction * step
            scores = totals.take(states - arc_offsets[:step]) + weights[:step].take(
                states, axis=1
            )
            max_scores = scores.max(axis=0)
            totals[states] = max_scores + np.log(
                np.exp(scores - max_scores).sum(axis=0)
            )
        # Only the longest word remains, so finish it with much cheaper unbatched steps.
        max_len = len(self.arcs)
        view = totals[::direction]
        incoming = weights[::-1].T[::direction]
        origin = origins[-1] if forward else self._states - 1 - origins[-1]
        for state in range(origin + batched_steps + 1, origin + lengths[-1] + 1):
            view[state] = np.logaddexp.reduce(
                view[state - max_len : state] + incoming[state]
            )
        return totals


class _WindowedLattice:
    """A single word's lattice, built one window at a time. Only boundary states are stored."""

    def __init__(self, model: PieceModel, word: pa.Scalar) -> None:
        self._model = model
        self._reach = max(map(len, model.pieces))
        self._data = np.insert(np.frombuffer(word.as_buffer(), np.uint8), 0, ord(" "))
        self._entering = {}
        boundary = self._certain()
        for start in range(0, len(self._data), WINDOW_BYTES):
            self._entering[start] = boundary
            boundary = self._forward(start, self._arcs(start)[1])[-self._reach :].copy()
        self.log_prob = boundary[0]

    def expected_counts(self) -> np.ndarray:
        """Return the word's expected piece counts, using a backward pass over the windows."""
        expected = np.zeros(len(self._model.pieces))
        boundary = self._certain()
        max_len = self._reach
        for start in reversed(self._entering):
            piece_ids, weights = self._arcs(start)
            alpha = self._forward(start, weights)
            beta = np.append(np.empty(len(weights)), boundary)
            for pos in reversed(range(len(weights))):
                beta[pos] = np.logaddexp.reduce(
                    weights[pos] + beta[pos + 1 : pos + 1 + max_len]
                )
            pos, offset = np.nonzero(piece_ids != _NO_PIECE)
            probs = np.exp(
                alpha[pos]
                + weights[pos, offset]
                + beta[pos + 1 + offset]
                - self.log_prob
            )
            expected += np.bincount(piece_ids[pos, offset], probs, len(expected))
            boundary = beta[:max_len]
        return expected

    def _certain(self) -> np.ndarray:
        return np.append(0, np.full(self._reach - 1, -np.inf))

    def _arcs(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's piece ids and log probabilities, indexed by position and length - 1."""
        data = self._data[start : start + WINDOW_BYTES + self._reach]
        piece_ids = np.full(
            (min(len(data), WINDOW_BYTES), self._reach), _NO_PIECE, np.int32
        )
        limits = len(data) - np.arange(len(piece_ids))
        for offset, (pos, ids) in enumerate(
            self._model.trie.matches(data, limits)[: self._reach]
        ):
            piece_ids[pos, offset] = ids
        return piece_ids, np.append(self._model.log_probs, -np.inf)[piece_ids]

    def _forward(self, start: int, weights: np.ndarray) -> np.ndarray:
        """Return a window's forward log probabilities, then the carry-over to the next window."""
        alpha = np.append(self._entering[start], np.full(len(weights), -np.inf))
        for pos, arc_weights in enumerate(weights):
            successors = alpha[pos + 1 : pos + 1 + self._reach]
            np.logaddexp(successors, alpha[pos] + arc_weights, out=successors)
        return alpha


def _is_long(words: pa.Array) -> np.ndarray:
    return np.diff(to_byte_buffer(words)[1]) > WINDOW_BYTES
