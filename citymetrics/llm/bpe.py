"""Byte-level byte-pair encoding (BPE) as a tree reduction.

Encodings form a monoid: the encodings of two byte strings determine that of their concatenation.
Each piece of text is therefore split recursively into single bytes, and the halves are joined
bottom-up.

Joining relies on this invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair, encoded on its own, yields the same two tokens. A join re-encodes a window around the
split point. If the window's first and last tokens are unchanged, every adjacent pair in the result
also occurs in a known encoding, so nothing outside the window can change. Otherwise, the window
size doubles.

All joins on one level of the tree are vectorized across a batch of pieces. See `words` for the
packed token ID format.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from citymetrics.llm.batches import (
    iter_array_slices,
    map_batches,
    map_column,
    cache_per_worker,
    valid_utf8,
)
from citymetrics.llm.words import BATCH_BYTES, WordEncoder, split_binary, flatten_binary

# Pre-tokenization pattern used to train the 50k byte-level vocabularies. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 1 << 20

_LEAF_IDS = 256
_BYTES_PER_PASS = 128 << 10
_SHORT_WINDOW = 48
_NO_TOKEN = MAX_VOCABULARY
_INSIDE_TOKEN = -1
_ROUND_TRIP_TYPE = pa.struct({"token_ids": pa.binary(), "decoded": pa.binary()})


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class _Merger:
    """Encodes windows from scratch by merging the lowest-ranked adjacent pair, leftmost first.

    An encoding has one entry per byte: the ID of the token that starts there, or `_INSIDE_TOKEN`.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] * MAX_VOCABULARY + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        merges = np.array([*merges, (MAX_VOCABULARY**2, _NO_TOKEN)])
        self._pairs, self._merged = merges[np.argsort(merges[:, 0])].T.copy()
        self._merged_bytes = self._merge_ids(self.byte_ids[:, None], self.byte_ids)

    def _merge_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * MAX_VOCABULARY + right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_TOKEN)

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode windows of the given ``sizes``, stored contiguously in ``data``."""
        tokens = np.empty(len(data), np.int64)
        is_short = sizes <= _SHORT_WINDOW
        short_mask = np.repeat(is_short, sizes)
        tokens[short_mask] = self._in_step(data[short_mask], sizes[is_short])
        for stop, size in zip(np.cumsum(sizes)[~is_short], sizes[~is_short]):
            tokens[stop - size : stop] = self._by_heap(
                data[stop - size : stop].tobytes()
            )
        return tokens

    def _in_step(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode all windows in vectorized passes, applying one merge per window in each pass."""
        tokens = self.byte_ids[data]
        stops = np.cumsum(sizes)
        starts = stops - sizes
        positions = np.arange(len(data))
        prev_pos, next_pos = positions - 1, positions + 1
        merged = self._merged_bytes[data, np.roll(data, -1)]
        merged[stops - 1] = _NO_TOKEN
        while len(starts):
            candidates = np.append(merged << 32 | positions, 0)
            best = np.minimum.reduceat(
                candidates, np.column_stack([starts, stops]).ravel()
            )[::2]
            active = best >> 32 < _NO_TOKEN
            left = best[active] & 0xFFFFFFFF
            starts = starts[active]
            stops = stops[active]
            right = next_pos[left]
            tokens[left], tokens[right], next_pos[left] = (
                merged[left],
                _INSIDE_TOKEN,
                next_pos[right],
            )
            merged[left] = merged[right] = _NO_TOKEN
            left_with_next = left[next_pos[left] < stops]
            prev_pos[next_pos[left_with_next]] = left_with_next
            changed = np.concatenate([left_with_next, prev_pos[left[left > starts]]])
            merged[changed] = self._merge_ids(
                tokens[changed], tokens[next_pos[changed]]
            )
        return tokens

    def _by_heap(self, window: bytes) -> np.ndarray:
        """Encode one long window with a heap, avoiding the quadratic cost of one pass per merge."""
        size = len(window)
        ends = dict(zip(range(size), range(1, size + 1)))
        starts = dict(zip(range(1, size + 1), range(size)))
        candidates = []

        def push_candidate(start: int, stop: int) -> None:
            if (rank := self._ranks.get(window[start:stop])) is not None:
                heapq.heappush(candidates, (rank, start, stop))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while candidates:
            _, start, stop = heapq.heappop(candidates)
            if ends.get(ends.get(start)) != stop:
                continue
            del ends[ends[start]]
            ends[start], starts[stop] = stop, start
            if start > 0:
                push_candidate(starts[start], stop)
            if stop < size:
                push_candidate(start, ends[stop])
        tokens = np.full(size, _INSIDE_TOKEN)
        tokens[list(ends)] = [
            self._ranks[window[start:stop]] for start, stop in ends.items()
        ]
        return tokens


class TreeEncoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merger = _Merger(ranks)
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._token_ids = split_binary(
            np.array(list(ranks.values()), "<u4"), np.arange(len(ranks) + 1)
        )
        token_lengths = {rank: len(token) for token, rank in ranks.items()}
        self._by_word = WordEncoder(self._encode_strings, token_lengths)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts as packed token IDs."""
        return self._by_word(texts)

    def _encode_strings(self, strings: list[str]) -> np.ndarray:
        pieces = pa.array(
            (piece for text in strings for piece in self._split(text)), pa.binary()
        )
        pieces = pieces.dictionary_encode()
        chunks = iter_array_slices(pieces.dictionary, _BYTES_PER_PASS, _BYTES_PER_PASS)
        # An exact vocabulary match for a piece takes precedence over the result of merging.
        vocab_indices = pc.index_in(pieces.dictionary, self._tokens)
        indices = pc.coalesce(
            vocab_indices, pa.array(np.arange(len(vocab_indices)) + len(self._tokens))
        )
        encodings = pa.concat_arrays(
            [self._token_ids, *map(self.encode_pieces, chunks)]
        )
        return flatten_binary(encodings.take(indices.take(pieces.indices)))[0].view(
            "<u4"
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each byte string as packed token IDs, without pre-tokenization."""
        data, offsets = flatten_binary(pieces)
        tokens = self._merger.byte_ids[data]
        self._reduce(data, tokens, offsets[:-1], offsets[1:])
        starts = np.flatnonzero(tokens != _INSIDE_TOKEN)
        return split_binary(
            tokens[starts].astype("<u4"), np.searchsorted(starts, offsets)
        )

    def _reduce(
        self,
        data: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Encode ranges of ``data`` into ``tokens`` by recursively encoding and joining halves."""
        starts, stops = (bound[stops - starts > 1] for bound in (starts, stops))
        if len(starts):
            nodes = np.column_stack([starts, (starts + stops) // 2, stops])
            self._reduce(data, tokens, nodes[:, :2].ravel(), nodes[:, 1:].ravel())
            self._join(data, tokens, nodes)

    def _join(self, data: np.ndarray, tokens: np.ndarray, nodes: np.ndarray) -> None:
        """Join the encoded halves of ``nodes``, given as (start, midpoint, stop) rows."""
        offsets = np.append(np.flatnonzero(tokens != _INSIDE_TOKEN), len(tokens))
        nodes, radius = np.searchsorted(offsets, nodes), 1
        while len(nodes):
            start, mid, stop = nodes.T
            low = np.maximum(mid - radius, start)
            high = np.minimum(mid + radius, stop)
            sizes = offsets[high] - offsets[low]
            positions = _concat_ranges(offsets[low], sizes)
            reencoded = self._merger.encode(data[positions], sizes)

            unchanged = reencoded == tokens[positions]
            first = np.cumsum(sizes) - sizes
            last = first + offsets[high - 1] - offsets[low]
            stable = ((low == start) | unchanged[first]) & (
                (high == stop) | unchanged[last]
            )
            stable_mask = np.repeat(stable, sizes)
            tokens[positions[stable_mask]] = reencoded[stable_mask]
            nodes, radius = nodes[~stable], 2 * radius


class TreeDecoder:
    """Decodes token IDs to bytes. Here the monoid operation is plain concatenation."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._token = {rank: token for token, rank in ranks.items()}.__getitem__

    def decode(self, token_ids: bytes | None) -> bytes | None:
        try:
            return self._concatenate(np.frombuffer(token_ids or b"", "<u4").tolist())
        except (KeyError, ValueError):
            return None

    def _concatenate(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._token, ids))
        mid = len(ids) // 2
        return self._concatenate(ids[:mid]) + self._concatenate(ids[mid:])


def _validate_ranks(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    """Check that the ranks can encode any text and are small enough to broadcast; return a copy."""
    if len({rank for rank in ranks.values() if 0 <= rank < MAX_VOCABULARY}) < len(
        ranks
    ):
        raise ValueError(
            f"Ranks must be distinct, and from 0 to below {MAX_VOCABULARY}"
        )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for each single byte")
    return dict(ranks)


def _encode_batches(
    get_encoder: Callable[[], TreeEncoder], batches: Iterator
) -> Iterator[pa.Array]:
    for batch in batches:
        yield from map(
            get_encoder().encode, iter_array_slices(batch, BATCH_BYTES, BATCH_BYTES)
        )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``token_ids`` and ``n_tokens`` without a shuffle.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Special-token
    strings are encoded as ordinary text. All rows are kept, including duplicates, and existing
    columns with either output name are overwritten.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, TreeEncoder, _validate_ranks(ranks)
    )
    ids = map_batches(
        valid_utf8("text"), pa.binary(), partial(_encode_batches, get_encoder)
    )
    return _with_token_count(docs.withColumn("token_ids", ids))


def decode_ids(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting it if present.

    Null input decodes to empty bytes. Truncated input or an unknown token ID produces null.
    """
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, TreeDecoder, _validate_ranks(ranks)
    )
    decoded = map_column(col("token_ids"), pa.binary(), lambda: get_decoder().decode)
    return encoded_df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one pass through one Python worker per task."""
    get_encoder = cache_per_worker(
        docs.sparkSession, TreeEncoder, _validate_ranks(ranks)
    )
    get_decoder = cache_per_worker(
        docs.sparkSession, TreeDecoder, _validate_ranks(ranks)
    )

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(get_encoder, batches):
            decoded = pa.array(
                [get_decoder().decode(doc_ids.as_py()) for doc_ids in ids], pa.binary()
            )
            yield pa.StructArray.from_arrays([ids, decoded], type=_ROUND_TRIP_TYPE)

    result_df = docs.withColumn(
        "decoded", map_batches(valid_utf8("text"), _ROUND_TRIP_TYPE, encode_and_decode)
    )
    return _with_token_count(
        result_df.withColumns(
            {name: col("decoded")[name] for name in _ROUND_TRIP_TYPE.names}
        )
    )
