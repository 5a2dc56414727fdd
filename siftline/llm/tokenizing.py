"""Tokenization with the `tokenizers` library, using a per-worker cache of encoded words."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siftline.llm.buffers import to_binary_array, flatten
from siftline.llm.corpus import text_or_empty

SLICE_BYTES = 4 << 20
_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 64

# Pre-tokenizer regex that splits text into contractions, letters, digits and other symbols.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose effect on a word does not depend on the surrounding words.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def encodable_text() -> Column:
    """Return the text to tokenize, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents using a broadcast tokenizer definition and an end-of-document token id."""

    definition: Broadcast
    end_id: int
    id_count: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "DocumentEncoder":
        """Load a tokenizer file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(end_id, *ids, *(token["id"] for token in config["added_tokens"]))
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id + 1)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.id_count <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the final end offset.

        Each text is encoded with `add_special_tokens=False` and terminated with `end_id`.
        """
        ids, offsets = _get_cached_tokenizer(
            self.definition.value, self.id_type
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is known to use no context across `_find_word_offsets` splits."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition[component]
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    byte_level_steps = [
        s
        for s in pre_tokenizers
        if s["type"] == "ByteLevel" and not s["add_prefix_space"]
    ]
    word_split_steps = [
        s
        for s in pre_tokenizers
        if s.get("pattern") == {"Regex": _PRETOKENIZER_PATTERN}
    ]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and pre_tokenizers == word_split_steps + byte_level_steps
        and all(
            step["invert"] and step["behavior"] == "Removed"
            for step in word_split_steps
        )
        and any(step.get("use_regex", True) for step in pre_tokenizers)
        and not definition["model"].get("dropout")
        and bool(definition["added_tokens"])
        and all(
            token["content"].startswith("<|")
            and token["content"].strip("<|>").isalpha()
            and not any(
                token[flag]
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in definition["added_tokens"]
        )
    )


_OTHER, _SPACE, _LETTER, _MARK = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if char.isspace()
        else _LETTER if char.isalpha() else _MARK * (char in b".,;:!?*#$%&")
    )
    for char in (bytes([byte]) for byte in range(256))
)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find safe split offsets: before a whitespace run, and between a letter and punctuation."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 4, bool)
    is_boundary[1 : len(data)] = (prev_class != _SPACE) & (next_class == _SPACE)
    is_boundary[1 : len(data)] |= (prev_class == _LETTER) & (next_class == _MARK)
    # These lead bytes can start non-ASCII whitespace, so a split after the character may be mid-run.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _CachedTokenizer:
    """A tokenizer with a size-bounded cache of previously encoded words."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._divider = (
            config["added_tokens"][0] if _supports_word_level_encoding(config) else None
        )
        self._id_type = id_type
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._divider is None:
            encoded = self._encode_each(texts.to_pylist())
            text_boundaries = slice(None)
        else:
            data, text_offsets = flatten(texts)
            word_offsets = _find_word_offsets(data, text_offsets)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            encoded = self._look_up(words.dictionary).take(words.indices)
            text_boundaries = np.searchsorted(word_offsets, text_offsets)
        id_bytes, offsets = flatten(encoded)
        return (
            id_bytes.view(self._id_type),
            offsets[text_boundaries] // self._id_type.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding any cache misses.

        A full cache evicts its newer half, since common words tend to be in the older half.
        """
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encode_words(
            new_words.cast(pa.string()).to_numpy(False).tolist()
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, new_ids]),
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in batches, appending a special token to each word as a separator."""
        separator, flat_ids = self._divider["content"], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            flat_ids += self._ids_of(
                separator.join(words[start : start + _WORDS_PER_CALL]) + separator
            )
        ids = np.array(flat_ids, self._id_type)
        word_ends = np.flatnonzero(ids == self._divider["id"])
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return to_binary_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        id_arrays = (np.array(self._ids_of(text), self._id_type) for text in texts)
        return pa.array([ids.tobytes() for ids in id_arrays], pa.binary())

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str, id_type: np.dtype) -> _CachedTokenizer:
    """Return this Python worker's tokenizer, reused across tasks. Spark handles parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachedTokenizer(definition, id_type)
