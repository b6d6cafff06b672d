"""Vectorized pre-tokenization fast path that splits plain chunks into words using lookup tables.

Normalizing and regex-splitting a chunk costs more than applying its BPE merges. With the common
patterns, however, a word is just a run of letters, digits or symbols. Each character's class and
normalized form are precomputed with the tokenizer, so its own Unicode tables still apply. A chunk
with a context-dependent character is not plain and falls back to the tokenizer.
"""

import json
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from caretally.llm.batches import lengths_to_offsets
from caretally.llm.chunks import EncodeChunks

# Whitespace, Latin, Greek and Cyrillic script, dashes and quotes. None is a combining character.
_PLAIN_CODE_POINTS = [
    *b"\t\n\r",
    *range(0x20, 0x7F),
    *range(0xA1, 0x300),
    *range(0x391, 0x483),
]
_PLAIN_CODE_POINTS += range(0x2010, 0x2028)

# Character classes, and a sample character for each plain class.
_LETTER, _SIGN, _DIGIT, _SPACE, _BREAK, _NOT_PLAIN = range(6)
_SAMPLE_CHARS = "a.1 \n"

# Tokenizer steps under which each word of a plain chunk is a run of a single character class.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]


class PlainWordSplitter:
    """Splits plain chunks using tables of character classes, normalized forms and adjacency rules."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        def forms_one_word(left: str, right: str) -> bool:
            separate_words = pre_tokenize(left) + pre_tokenize(right)
            return len(separate_words) == 2 and pre_tokenize(left + right) == [
                "".join(separate_words)
            ]

        # Exclude characters that may start a contraction (the apostrophe) or an added token.
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        special_start_chars = {"'", *(token.content[0] for token in added_tokens)}

        def classify_char(character: str) -> int:
            if character in special_start_chars or len(pre_tokenize(character)) > 1:
                return _NOT_PLAIN
            if character.isspace():
                return _SPACE if character == " " else _BREAK
            return next(
                (
                    k
                    for k in (_LETTER, _SIGN)
                    if forms_one_word(_SAMPLE_CHARS[k], character)
                ),
                _DIGIT,
            )

        # The last entry is a sentinel for all code points beyond the table.
        self._kinds = np.full(max(_PLAIN_CODE_POINTS) + 2, _NOT_PLAIN, np.uint8)
        self._kinds[_PLAIN_CODE_POINTS] = [
            classify_char(chr(code)) for code in _PLAIN_CODE_POINTS
        ]
        normalized_by_code = {
            code: "".join(pre_tokenize(chr(code))) for code in _PLAIN_CODE_POINTS
        }
        self._spellings = pa.array(
            [normalized_by_code.get(code, "") for code in range(len(self._kinds))]
        )
        self._joins = np.array(
            [
                [forms_one_word(left, right) for right in _SAMPLE_CHARS]
                for left in _SAMPLE_CHARS
            ]
        )

    def split(self, chunks: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Return a mask of plain chunks, their words, and each plain chunk's offset into the words."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        chunk_starts = lengths_to_offsets(lengths)[:-1]
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(code_points, mode="clip")
        # Whitespace is plain only as a chunk's first character.
        needs_fallback = char_classes >= _SPACE
        needs_fallback[chunk_starts] = char_classes[chunk_starts] == _NOT_PLAIN
        is_plain = ~np.logical_or.reduceat(needs_fallback, chunk_starts)

        in_plain_chunk = is_plain.repeat(lengths)
        char_classes = char_classes[in_plain_chunk]
        normalized_chars = self._spellings.take(code_points[in_plain_chunk])
        chunk_offsets = lengths_to_offsets(lengths[is_plain])
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            char_classes[:-1] * len(_SAMPLE_CHARS) + char_classes[1:]
        )
        is_boundary[chunk_offsets] = True

        _, offsets_buffer, data_buffer = normalized_chars.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int32, len(normalized_chars) + 1
        )
        boundaries = byte_offsets[is_boundary]
        # Whitespace dropped by the tokenizer maps to an empty string, so skip zero-length words.
        boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        )
        word_offsets = np.searchsorted(boundaries, byte_offsets[chunk_offsets])
        return is_plain, words.to_numpy(zero_copy_only=False).tolist(), word_offsets


def with_plain_word_fast_path(
    tokenizer: Tokenizer, encode_words: EncodeChunks, encode_chunks: EncodeChunks
) -> EncodeChunks:
    """Return an encoder that uses ``encode_words`` for the words of plain chunks.

    Other chunks fall back to ``encode_chunks``, as do all chunks if the tokenizer has an
    unsupported step. Chunks must be non-empty.
    """
    if not _is_supported_tokenizer(json.loads(tokenizer.to_str())):
        return encode_chunks
    splitter = PlainWordSplitter(tokenizer)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain, words, word_offsets = splitter.split(chunks)
        token_counts = np.empty(len(chunks), np.int64)
        plain_ids, tokens_per_word = encode_words(words)
        token_counts[is_plain] = np.diff(
            lengths_to_offsets(tokens_per_word)[word_offsets]
        )
        fallback_ids, token_counts[~is_plain] = encode_chunks(
            list(compress(chunks, ~is_plain))
        )
        is_plain_token = is_plain.repeat(token_counts)
        ids = np.empty(len(is_plain_token), np.int32)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, fallback_ids
        return ids, token_counts

    return encode


def _is_supported_tokenizer(spec: dict) -> bool:
    steps = chain(_get_steps(spec["normalizer"]), _get_steps(spec["pre_tokenizer"]))
    return (
        any(step["type"] == "ByteLevel" for step in _get_steps(spec["pre_tokenizer"]))
        and all(
            any(step == step | supported for supported in _SUPPORTED_STEPS)
            for step in steps
        )
        and not any(token["normalized"] for token in spec["added_tokens"])
    )


def _get_steps(component: dict | None) -> list[dict]:
    return (
        component.get("normalizers", component.get("pretokenizers", [component]))
        if component
        else []
    )
