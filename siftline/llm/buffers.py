"""Flat NumPy buffers for Arrow string and binary arrays, with vectorized word hashing."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(word_bytes: set[int]) -> bytes:
    return bytes(byte if byte in word_bytes else _SPACE for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
NON_SPACE_TRANSLATION = _build_translation_table(
    set(range(256)) - set(string.whitespace.encode())
)
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    set((string.ascii_letters + string.digits).encode())
)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values` between consecutive offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Word spans and hashes for a batch of texts, each stored newline-terminated in `data`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def word_offsets(self) -> list[int]:
        """The starting word index of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets).tolist()


def tokenize_words(
    texts: pa.Array, translation_table: bytes = NON_SPACE_TRANSLATION
) -> TokenizedTexts:
    """Tokenize non-null texts into words and compute a 64-bit hash of each, ignoring ASCII case."""
    data, offsets = flatten(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    lengths = ends - starts
    uint64_view = np.ndarray(len(data), "<u8", normalized, strides=(1,))

    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64)
    long_word_indices = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, num_extra_chunks)
    chunk_offsets = 8 * (
        1
        + np.arange(len(word_indices))
        - np.repeat(np.cumsum(num_extra_chunks) - num_extra_chunks, num_extra_chunks)
    )
    chunks = uint64_view[starts[word_indices] + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS.take(lengths[word_indices] - chunk_offsets, mode="clip")
    np.add.at(
        hashes, word_indices, mix64(mix64(chunks) + chunk_offsets.astype(np.uint64))
    )
    return TokenizedTexts(data, offsets, starts, ends, hashes)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = mix64(word_hashes[:num_ngrams])
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes + word_hashes[offset : offset + num_ngrams])
    return ngram_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
