"""Directly addressable codes: variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores every value's first
chunk, level 1 the second chunk of those that have one, and so on. Each level except the last has a
continuation bitmap. A value's *rank*, the number of set bits before its own, is its position on the
next level, and a directory of cumulative counts gives that rank in constant time. See Brisaboa,
Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

The layout uses little-endian 64-bit words: the number of levels, each level's chunk width and
value count, and then each level's packed chunks, bitmap and rank directory.
"""

from dataclasses import dataclass

import numpy as np

_WORD = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_VALUES_PER_BATCH = 1 << 18


def _split_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_VALUES_PER_BATCH, len(values), _VALUES_PER_BATCH))


def _chunk_word_count(count: int, width: int) -> int:
    """Return the words needed, with one of padding so an 8-byte read of the last chunk is safe."""
    return -(-count * width // 64) + 1


def _block_count(count: int) -> int:
    return count // _BLOCK_BITS + 1


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    count_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, bits)),
    ]
    flag_cost = 1 + 1 / _BLOCK_WORDS
    best = {}
    for low in reversed(range(bits)):
        candidates = [(count_at_bit[low] * (bits - low), (bits - low,))]
        for high in range(low + 1, bits):
            cost, widths = best[high]
            candidates.append(
                (
                    count_at_bit[low] * (high - low + flag_cost) + cost,
                    (high - low, *widths),
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def _pack_chunks(values: np.ndarray, width: int) -> bytes:
    packed = []
    for batch in _split_batches(values):
        as_bytes = batch.view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        packed.append(np.packbits(bits, bitorder="little").tobytes())
    return b"".join(packed).ljust(8 * _chunk_word_count(len(values), width), b"\0")


def _pack_flags(flags: np.ndarray) -> bytes:
    bitmap = np.packbits(flags, bitorder="little").tobytes()
    bitmap = bitmap.ljust(8 * _BLOCK_WORDS * _block_count(len(flags)), b"\0")
    popcounts = (
        np.bitwise_count(np.frombuffer(bitmap, _WORD))
        .reshape(-1, _BLOCK_WORDS)
        .sum(axis=1)
    )
    return bitmap + (np.cumsum(popcounts) - popcounts).astype(_WORD).tobytes()


def encode(values: np.ndarray) -> bytes:
    """Encode a sequence of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level_number, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values, width))
        if level_number < len(widths):
            has_next_chunk = values >= 1 << width
            sections.append(_pack_flags(has_next_chunk))
            values = values[has_next_chunk] >> width
    return b"".join([np.array(header, _WORD).tobytes(), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, positions: np.ndarray) -> np.ndarray:
        word_at_byte = np.ndarray(
            self.packed.nbytes - 7, "<i8", self.packed, strides=(1,)
        )
        bit_offsets = positions * self.width
        return (word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        mask_bits = np.clip(
            offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(_WORD)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] & (
            (np.uint64(1) << mask_bits) - 1
        )
        return (self.directory[blocks] + np.bitwise_count(words).sum(axis=1)).astype(
            np.int64
        )


class AddressableCodes:
    """Random-access reader for the output of `encode` that reads only the words it needs."""

    def __init__(self, buffer):
        words = np.frombuffer(buffer, _WORD)
        level_headers = words[1 : 1 + 2 * int(words[0])].reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        words = words[1 + 2 * len(level_headers) :]
        for level_number, (width, count) in enumerate(level_headers, 1):
            num_blocks = _block_count(count) if level_number < len(level_headers) else 0
            sizes = [
                _chunk_word_count(count, width),
                num_blocks * _BLOCK_WORDS,
                num_blocks,
            ]
            *sections, words = np.split(words, np.cumsum(sizes))
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at arbitrary positions, using one rank lookup per value and level."""
        return self._gather(np.asarray(positions, np.int64), consecutive=False)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read a range. It is contiguous on every level, so only its first rank is looked up."""
        return self._gather(np.arange(start, stop), consecutive=True)

    def _gather(self, positions: np.ndarray, consecutive: bool) -> np.ndarray:
        if len(positions) and not 0 <= positions.min() <= positions.max() < self._count:
            raise IndexError(f"Positions must lie between 0 and {self._count - 1}")
        values = self._levels[0].chunks(positions)
        pending, shift = np.arange(len(positions)), 0
        for level, next_level in zip(self._levels, self._levels[1:]):
            continuing = np.flatnonzero(level.continues(positions))
            pending = pending[continuing]
            shift = shift + level.width
            if consecutive:
                positions = level.rank(positions[:1]).sum() + np.arange(len(continuing))
            else:
                positions = level.rank(positions[continuing])
            values[pending] |= next_level.chunks(positions) << shift
        return values.astype("<u4")
