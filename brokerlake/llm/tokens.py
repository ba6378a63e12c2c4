"""Encode whole texts as token ids, using a tokenizer file from the `tokenizers` library."""

import json
import os
import struct
from functools import cached_property, lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from brokerlake.llm.batches import to_binary_array, to_bytes_and_offsets
from brokerlake.llm.workers import ship_package

# DataFrames store a token id sequence as a binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer settings that drop whitespace and make a word's ids independent of its neighbours.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic letters that remain a single letter under those settings, regardless of context.
_PLAIN_LETTERS = frozenset(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)

# Together these limits keep each worker's word cache under about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32


class TextEncoder:
    """A tokenizer for use in Spark tasks. The file is read once and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        ship_package(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end token appended to each text, and the per-text offsets.

        Nulls are treated as empty. No other special tokens are added, and nothing is truncated or padded.
        """
        ids, offsets = _get_cached_encoder(self._definition.value).encode(
            *to_bytes_and_offsets(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _PieceEncoder:
    """Splits texts into pieces and encodes each distinct piece only once.

    Pieces are words if the tokenizer is known to encode words independently, which saves most of the work. Otherwise
    they are whole texts. Either way, the ids match the library's output for the whole text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = _tokenizes_words_independently(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, piece_offsets = to_bytes_and_offsets(encoded.take(pieces.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            piece_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, pieces: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            piece = pieces[i]
            ids = self._tokenize(piece.decode())
            encoded[i] = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= _MAX_CACHED_WORD_BYTES:
                self._known[piece] = encoded[i]
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        return encoded

    def _tokenize(self, piece: str) -> list[int]:
        """Tokenize one piece. Words of plain letters go directly to the model, which is several times faster."""
        word = piece.lstrip(" \n")
        if self._by_words and word and _PLAIN_LETTERS.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in _PLAIN_LETTERS
        }


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _PieceEncoder:
    """Return the worker's encoder, which is reused across tasks. It is single-threaded because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _PieceEncoder(definition)


def _tokenizes_words_independently(definition: dict) -> bool:
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not definition["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n.,") or token["normalized"]
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe UTF-8 split points: before a space or newline, or between an ASCII letter and `.` or `,`."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = (data == ord(" ")) | (data == ord("\n"))
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_boundary[1:-1] |= (
        (lowercased >= ord("a"))
        & (lowercased <= ord("z"))
        & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    return is_boundary
