"""Word-level caching for byte-level tokenizers, so each distinct word is encoded once.

The pre-tokenization pattern of these tokenizers has no lookbehind. It always splits at the last
whitespace character before other text, and where punctuation follows a letter or digit. A text's
token IDs are therefore the concatenated IDs of the *words* between those boundaries, and most
words in a corpus are duplicates.

Token IDs are packed into one binary value per text as little-endian unsigned 32-bit integers.
Unpack them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 6 << 20

_WORDS_PER_STRING = 256
_REMEMBERED_BYTES = 48 << 20


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _byte_class(string.whitespace.encode())
_IS_ALPHANUMERIC = _byte_class((string.ascii_letters + string.digits).encode())
_IS_PUNCTUATION = _byte_class(b"!,.:;?")
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = _IS_SPACE | _byte_class(b"\xc2\xe1\xe2\xe3")


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    _, offset_buf, data = values.buffers()
    dtype = np.int64 if values.type == pa.large_binary() else np.int32
    offsets = np.frombuffer(offset_buf, dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype("i8")


def split_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether a word starts at each position, based on that byte and its neighbors."""
    before, current, after = (
        data.take(positions + shift, mode="clip") for shift in (-1, 0, 1)
    )
    is_last_space = _IS_SPACE[current] & ~_MAY_BE_SPACE[after]
    return is_last_space | (_IS_ALPHANUMERIC[before] & _IS_PUNCTUATION[current])


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data <= ord("?"))
    is_boundary[candidates] = _is_word_start(data, candidates)
    # The lookahead from a text's last byte reads into the next text, so ignore its result.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encodes texts word by word, with a size-limited word cache shared across batches.

    ``encode`` returns the token IDs for a list of strings as one flat array. ``token_lengths``
    maps each token ID to its length in bytes.
    """

    def __init__(
        self, encode: Callable[[list[str]], np.ndarray], token_lengths: dict[int, int]
    ):
        self._encode = encode
        self._lengths = np.zeros(max(token_lengths) + 1, np.int64)
        self._lengths[list(token_lengths)] = list(token_lengths.values())
        self._forget()

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for ``texts``, which must be non-null UTF-8."""
        data, text_offsets = flatten_binary(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = split_binary(data, word_offsets).dictionary_encode()
        packed, id_offsets = flatten_binary(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return split_binary(
            packed, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).cast(pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # This argument order builds the hash table from the batch rather than the whole cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them for speed wherever the tokenizer would re-split them."""
        data, offsets = flatten_binary(words)
        is_string_start = np.append(
            ~_is_word_start(data, offsets[:-1]) | (np.diff(offsets) == 1), True
        )
        is_string_start[::_WORDS_PER_STRING] = True
        ids = self._encode(
            split_binary(data, offsets[is_string_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        return split_binary(
            ids, np.searchsorted(np.cumsum(self._lengths[ids]), offsets, side="right")
        )
