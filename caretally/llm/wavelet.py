"""A wavelet matrix (Claude and Navarro, 2012): a sequence as bit planes with rank and select."""

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512

# Serialized layout: this header (magic bytes, token count, alphabet size), the alphabet, then each
# plane's bits and rank directory. All numbers are little-endian.
_HEADER_FORMAT = "<4sII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"WMX1"
_BLOCK_BYTES = BLOCK_BITS // 8
_LOOKUP_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into blocks, with the number of set bits before each block."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array. The last block is never full, so rank is defined at the end too."""
        packed = np.packbits(bits, bitorder="little")
        blocks = np.zeros((len(bits) // BLOCK_BITS + 1, _BLOCK_BYTES), np.uint8)
        blocks.ravel()[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    def unpack(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        return np.unpackbits(self.blocks, count=length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.blocks.ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, offsets = np.divmod(positions, BLOCK_BITS)
        masks = (1 << np.clip(offsets[:, None] - 8 * np.arange(_BLOCK_BYTES), 0, 8)) - 1
        popcounts = np.bitwise_count(self.blocks[block_ids] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block_ids] + popcounts

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_ids, inverse = np.unique(
            block_ranks.searchsorted(ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self.blocks[block_ids], bitorder="little") == bit
        )
        match_idx = (
            matches.searchsorted(inverse * BLOCK_BITS)
            + ranks
            - block_ranks[block_ids[inverse]]
        )
        return block_ids[inverse] * BLOCK_BITS + matches[match_idx] % BLOCK_BITS


@dataclass(frozen=True)
class WaveletMatrix:
    """An index of fewer than 2**32 token ids, coded by frequency rank so high planes compress well.

    Each plane holds one bit of every code, most significant first. Between planes the codes are
    stably sorted by that bit, so equal codes end up contiguous and in their original order.
    """

    length: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(token_ids), []
        for shift in reversed(range(_count_levels(len(alphabet)))):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.pack(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(token_ids), alphabet.astype("<u4"), planes)

    def to_bytes(self) -> bytes:
        """Serialize the matrix to bytes."""
        parts = [
            part for plane in self.planes for part in (plane.blocks, plane.ones_before)
        ]
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self.length, len(self.alphabet))
        return b"".join([header, self.alphabet, *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        """Deserialize a matrix without copying the buffer."""
        magic, length, alphabet_size = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        alphabet = np.frombuffer(data, "<u4", alphabet_size, _HEADER_BYTES)
        num_blocks = length // BLOCK_BITS + 1
        layout = np.dtype(
            [
                ("bits", "u1", (num_blocks, _BLOCK_BYTES)),
                ("ranks", "<u4", (num_blocks,)),
            ]
        )
        planes = np.frombuffer(
            data, layout, _count_levels(alphabet_size), _HEADER_BYTES + alphabet.nbytes
        )
        return cls(
            length,
            alphabet,
            [BitPlane(plane["bits"], plane["ranks"]) for plane in planes],
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack(self.length)
            num_zeros = self._zeros(plane)
            unsorted = np.empty_like(codes)
            unsorted[np.flatnonzero(~bits)] = codes[:num_zeros]
            unsorted[np.flatnonzero(bits)] = codes[num_zeros:] | (1 << shift)
            codes = unsorted
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for start in range(0, len(positions), _LOOKUP_BATCH_SIZE):
            batch = slice(start, start + _LOOKUP_BATCH_SIZE)
            plane_positions = positions[batch]
            for plane in self.planes:
                bits = plane.get(plane_positions)
                codes[batch] = codes[batch] << 1 | bits
                plane_positions = self._descend(plane, bits, plane_positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token id in ``[start, stop)``."""
        return len(
            self._sorted_range(token, start, self.length if stop is None else stop)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        token_range = self._sorted_range(token, 0, self.length)
        indices = np.arange(token_range.start, token_range.stop)
        for plane in reversed(self.planes if token_range else []):
            num_zeros = self._zeros(plane)
            indices = (
                plane.select(0, indices)
                if indices[0] < num_zeros
                else plane.select(1, indices - num_zeros)
            )
        return indices

    def _sorted_range(self, token: int, start: int, stop: int) -> range:
        """Map a token's occurrences in ``[start, stop)`` to their range after the final sort."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return range(0)
        bounds = np.clip([start, stop], 0, self.length)
        for level, plane in enumerate(self.planes, start=1):
            bounds = self._descend(
                plane, codes >> (len(self.planes) - level) & 1, bounds
            )
        return range(*bounds)

    def _descend(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.rank(np.array([self.length]))[0])


def _count_levels(alphabet_size: int) -> int:
    return max(alphabet_size - 1, 0).bit_length()
