"""Vectorized byte-level byte-pair encoding (BPE) and decoding."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caretally.llm.batches import lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the remaining
# bytes to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# Added tokens pass through the merges as single-character words, starting at this code point.
_FIRST_PLACEHOLDER = 0x200


class MergeTable:
    """A vocabulary's BPE merge rules, stored as sorted pair keys."""

    def __init__(self, merges: np.ndarray) -> None:
        """Build the table from (left id, right id, merged id) rows in rank order."""
        left, right, self._merged = merges.T
        rank_by_token = np.full(merges.max() + 1, -1)
        rank_by_token[self._merged] = ranks = np.arange(len(merges), dtype=np.int32)
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "a merge must come after the merges that make its two parts"
            )
        keys = left << 32 | right
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        token_lengths: dict[int, int] = {}
        for left_id, right_id, merged_id in merges.tolist():
            token_lengths[merged_id] = token_lengths.get(
                left_id, 1
            ) + token_lengths.get(right_id, 1)
        self._longest_token = max(token_lengths.values())

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a flat array of symbols, given their word IDs in ascending order.

        Each pass merges all occurrences of each word's lowest-ranked pair and removes finished
        words from the working array. Long words merge the lowest-ranked pair per local window.
        """
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(word_starts, append=len(word_ids))
            min_ranks = np.minimum.reduceat(ranks, word_starts).repeat(lengths)
            keep_mask = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~keep_mask)
            done_symbols.append(symbols[done_idx])
            done_word_ids.append(word_ids[done_idx])

            if lengths.max() > 2 * self._longest_token:
                min_ranks = self._lowest_nearby(ranks, word_ids, word_starts)
            merge_idx = np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE))
            # Pairs overlap in a run such as "aaaaa", so merge every other pair, starting with the first.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[
                ((merge_idx - run_start) & 1 == 0)
                & (ranks[run_start - 1] != ranks[merge_idx])
            ]
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            word_ids = word_ids[keep_idx]
            ranks = ranks[keep_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, symbols, word_ids)
        word_ids = np.concatenate(done_word_ids)
        sort_order = np.argsort(word_ids, kind="stable")
        return np.concatenate(done_symbols)[sort_order], word_ids[sort_order]

    def _lowest_nearby(
        self, ranks: np.ndarray, word_ids: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank in a window around each pair, limited to the pair's word.

        The window extends at least the maximum token length each way. Any token that would consume
        one of the pair's symbols first must start as a lower-ranked pair within that distance. If
        there is none, the pair will merge regardless of the rest of the word.
        """
        block_starts = np.union1d(
            word_starts, np.arange(0, len(ranks), self._longest_token)
        )
        block_min = np.minimum.reduceat(ranks, block_starts)
        window_min = block_min.copy()
        same_word = np.diff(word_ids[block_starts]) == 0
        np.minimum(window_min[1:], block_min[:-1], out=window_min[1:], where=same_word)
        np.minimum(window_min[:-1], block_min[1:], out=window_min[:-1], where=same_word)
        return window_min.repeat(np.diff(block_starts, append=len(ranks)))

    def _ranks_at(
        self, idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = symbols[idx].astype(np.int64) << 32 | symbols[next_idx]
        key_idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        is_pair = (
            (self._keys[key_idx] == keys)
            & (word_ids[idx] == word_ids[next_idx])
            & (idx < next_idx)
        )
        return np.where(is_pair, self._ranks[key_idx], _NO_MERGE)


class BytePairCodec:
    """Encodes and decodes text using a byte-level BPE tokenizer's vocabulary and merges.

    Only normalization and pre-tokenization are delegated to the tokenizer, so that they use its
    own Unicode tables.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        spec = json.loads(tokenizer.to_str())
        _check_supported(spec)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        vocab = tokenizer.get_vocab()
        self._merges = MergeTable(
            np.array(
                [
                    [vocab[a], vocab[b], vocab[a + b]]
                    for a, b in spec["model"]["merges"]
                ],
                np.int64,
            )
        )

        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._stand_ins = {
            token: chr(code)
            for code, token in enumerate(added_tokens, _FIRST_PLACEHOLDER)
        }
        # Row 0 holds each character's token id within a word, and row 1 its id at the end of a word.
        self._symbols = np.zeros((2, _FIRST_PLACEHOLDER + len(added_tokens)), np.int32)
        self._symbols[:, _FIRST_PLACEHOLDER:] = [vocab[token] for token in added_tokens]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        for character in _CHAR_TO_BYTE:
            self._symbols[:, ord(character)] = (
                vocab[character],
                vocab[character + word_suffix],
            )

        has_decoder = spec["decoder"] is not None
        self._separator = b"" if has_decoder else b" "
        self._tokens = pa.array(
            (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if has_decoder and token not in added_tokens
                else token.encode()
            )
            for token in map(tokenizer.id_to_token, range(len(vocab)))
        )

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all chunks, and the token count per chunk."""
        chunk_words = [self._words(chunk) for chunk in chunks]
        ids, tokens_per_word = self.encode_words(list(chain.from_iterable(chunk_words)))
        return ids, np.diff(
            lengths_to_offsets(tokens_per_word)[
                lengths_to_offsets(list(map(len, chunk_words)))
            ]
        )

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word token counts for normalized, pre-tokenized words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._symbols[0][code_points]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._symbols[1][code_points[word_ends]]
        word_ids = np.arange(len(words), dtype=np.int32).repeat(lengths)
        ids, word_ids = self._merges.merge(symbols, word_ids)
        return ids, np.bincount(word_ids, minlength=len(words))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_idx = np.flatnonzero((ids >= 0) & (ids < len(self._tokens)))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_bytes = self._tokens.take(ids[valid_idx])
        tokens = pa.ListArray.from_arrays(valid_idx.searchsorted(offsets), token_bytes)
        joined = pc.binary_join(tokens, pa.scalar(self._separator))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _words(self, chunk: str) -> list[str]:
        words = []
        for part in self._added.split(chunk):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_model_options)
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or (decoder and decoder["type"] != "ByteLevel")
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
