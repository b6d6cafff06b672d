"""Tokenizes texts by encoding each distinct chunk (a word with its leading space) only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretally.llm.batches import from_byte_buffer, to_byte_buffer, lengths_to_offsets

REMEMBERED_BYTES = 8 << 20
CHUNKS_AT_ONCE = 20_000

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# The four excluded values are the UTF-8 lead bytes of Unicode whitespace characters.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# Maps a list of chunks to a flat array of token ids and the token count of each chunk.
EncodeChunks = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class ChunkEncoder:
    """Encodes texts in chunks, split before the space preceding each word, which no token spans.

    The first ``REMEMBERED_BYTES`` of chunks encountered, which tend to include the frequent ones,
    are cached across calls.
    """

    def __init__(self, encode_chunks: EncodeChunks) -> None:
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = to_byte_buffer(texts)
        distinct_chunks, chunk_indices, chunk_offsets = _deduplicate_chunks(
            data, text_offsets
        )
        # Release Arrow's freed hash tables, which would add to what later steps allocate elsewhere.
        pa.default_memory_pool().release_unused()
        ids_by_chunk = self._ids_of(distinct_chunks).take(chunk_indices)
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(chunk_offsets), ids_by_chunk.values
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct chunk, encoding only the cache misses.

        Cached chunks are looked up in the input, not the reverse, to build the smaller hash table.
        """
        num_cached = len(self._chunks)
        id_batches = [self._ids]
        positions = pc.index_in(self._chunks, distinct_chunks)
        id_indices = np.full(len(distinct_chunks), -1, np.int32)
        id_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        uncached = distinct_chunks.filter(id_indices < 0)
        id_indices[id_indices < 0] = np.arange(num_cached, num_cached + len(uncached))
        for start in range(0, len(uncached), CHUNKS_AT_ONCE):
            batch = uncached.slice(start, CHUNKS_AT_ONCE).cast(pa.large_string())
            flat_ids, counts = self._encode_chunks(
                batch.to_numpy(zero_copy_only=False).tolist()
            )
            id_batches.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), flat_ids.astype(np.int32)
                )
            )
        ids = pa.concat_arrays(id_batches)
        free_bytes = REMEMBERED_BYTES - self._chunks.total_values_length
        if (
            num_to_cache := np.searchsorted(
                to_byte_buffer(uncached)[1], free_bytes, "right"
            )
            - 1
        ):
            self._chunks = pa.concat_arrays([self._chunks, uncached[:num_to_cache]])
            self._ids = ids[: num_cached + num_to_cache]
        return ids.take(id_indices)


def _deduplicate_chunks(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the distinct chunks, each chunk's index into them, and each text's chunk offset."""
    boundaries = np.flatnonzero(_chunk_boundary_mask(data, text_offsets))
    encoded = from_byte_buffer(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices,
        np.searchsorted(boundaries, text_offsets),
    )


def _chunk_boundary_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= 0x20)
    is_boundary[candidates] = (
        _IS_SPACE[data[candidates]] & _STARTS_WORD[data[1:][candidates]]
    )
    # A text's trailing space must not count as the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return is_boundary
