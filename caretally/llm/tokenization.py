"""Encode text to token ids and decode it, for tokenizers in the tokenizers library's JSON format."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caretally.llm.batches import derive_columns, lengths_to_offsets, share
from caretally.llm.bpe import BytePairCodec
from caretally.llm.chunks import ChunkEncoder, EncodeChunks
from caretally.llm.expressions import select_corpus
from caretally.llm.plain_words import with_plain_word_fast_path

# File names that jobs expect in the vocabulary directory.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Texts are encoded in slices of this size. Each distinct chunk is looked up once per slice.
ENCODING_SLICE_BYTES = 8 << 20

_CHUNKS_PER_CALL = 250
_PROBE_TEXT = "It's  two\n\nlines:\n\t 12 345 (x) .\r\n  End \n"


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, using batched BPE merges.

    Nothing is added, truncated or padded; a special token in the text is encoded as its id.
    A null or empty text yields no ids. Duplicate rows and null document ids are preserved.
    ``with_decoded`` adds the ``text`` that ``decode`` would return, without a second Python worker.
    """
    tokenizer = _load_tokenizer(tokenizer_path)
    codec = BytePairCodec(tokenizer)
    chunk_encoder = _build_chunk_encoder(
        tokenizer, codec.encode_words, codec.encode_chunks
    )
    shared_codecs = share(docs.sparkSession, (chunk_encoder, codec))

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = shared_codecs.value
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, text string" if with_decoded else "ids array<int>"
    return derive_columns(
        select_corpus(docs), "text", encode_batch, schema, ENCODING_SLICE_BYTES // 2
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` of each row, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. If the tokenizer
    has no decoder, the raw token strings are joined with spaces.
    """
    shared_codec = share(
        encoded_df.sparkSession, BytePairCodec(_load_tokenizer(tokenizer_path))
    )
    return derive_columns(
        encoded_df.select("doc_id", F.col("ids").cast("array<int>")),
        "ids",
        lambda ids: [ids, shared_codec.value.decode(ids)],
        "ids array<int>, text string",
        size=1 << 19,
    )


def build_library_encoder(tokenizer_path: str) -> ChunkEncoder:
    """Build an encoder that delegates each distinct chunk, or its words, to the tokenizers library."""
    tokenizer = _load_tokenizer(tokenizer_path)
    encode_words = partial(_merge_with_library, tokenizer)
    return _build_chunk_encoder(
        tokenizer, encode_words, partial(_encode_with_library, tokenizer)
    )


def flatten_with_end_id(
    ids: pa.ListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each list and return the flat little-endian 32-bit ids and the offsets."""
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    flat_ids = np.insert(ids.flatten().to_numpy().astype("<u4"), offsets[1:], end_id)
    return flat_ids, offsets + np.arange(len(offsets))


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_chunk_encoder(
    tokenizer: Tokenizer, encode_words: EncodeChunks, encode_chunks: EncodeChunks
) -> ChunkEncoder:
    encoder = ChunkEncoder(
        with_plain_word_fast_path(tokenizer, encode_words, encode_chunks)
    )
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE_TEXT]))[0].as_py() != expected_ids:
        raise ValueError(
            "the tokenizer must start a new token at the space before a word"
        )
    return encoder


def _encode_with_library(
    tokenizer: Tokenizer, chunks: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [], [np.zeros(0, np.int64)]
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.array(ids, np.int32), np.concatenate(counts)


def _merge_with_library(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for tokens in map(tokenizer.model.tokenize, words):
        ids += [token.id for token in tokens]
        offsets.append(len(ids))
    return np.array(ids, np.int32), np.diff(offsets)
