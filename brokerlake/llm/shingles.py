"""Word shingle hashes, MinHash signatures and exact Jaccard similarity for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from brokerlake.llm.batches import lengths_to_offsets, iter_slice_bounds, concat_ranges

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a batch of shingles to stay in the CPU cache while all hash functions are applied.
_SHINGLE_BATCH_SIZE = 1 << 16


class Shingles(NamedTuple):
    """The 64-bit shingle hashes of a batch of texts, in text order and including duplicates, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Texts with the same word sequence have the same digest."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return each text's MinHash signature: the low byte of each of `num_hashes` minima. No text may be empty."""
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(num_hashes)],
            "<u8",
        ).view("<u4")
        min_hashes = np.empty((num_hashes, len(self.offsets) - 1), np.uint32)
        for start, end in iter_slice_bounds(self.offsets, _SHINGLE_BATCH_SIZE):
            values = self.hashes[self.offsets[start] : self.offsets[end]].astype(
                np.uint32
            )
            batch_offsets = self.offsets[start:end] - self.offsets[start]
            permuted = np.empty_like(values)
            for row, (multiplier, mask) in zip(min_hashes, seeds.reshape(-1, 2)):
                np.multiply(
                    np.bitwise_xor(values, mask, out=permuted), multiplier, out=permuted
                )
                np.minimum.reduceat(permuted, batch_offsets, out=row[start:end])
        return np.ascontiguousarray(min_hashes.T, np.uint8)


def hash_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Hash every sequence of `shingle_size` consecutive words, after lowercasing and splitting on whitespace.

    A shorter text produces a single shingle of all its words. A null or blank text produces none.
    """
    # Trim first: Arrow's split reads past the end of a text with trailing whitespace and can return it as a word.
    parts = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts.fill_null("")))
    )
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    text_indices = parts.value_parent_indices().filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded = np.zeros(len(text_indices) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + shingle_size * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes += padded[shift : shift - shingle_size]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return Shingles(
        window_hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts
            )
        ],
        lengths_to_offsets(shingle_counts),
    )


class ShingleSets:
    """The distinct shingles of each text, dictionary-encoded so that sets can be intersected with a boolean mask."""

    def __init__(self, shingles: Shingles) -> None:
        encoded = pa.array(shingles.hashes).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(shingles.offsets) - 1), np.diff(shingles.offsets)
        )
        packed_keys = np.sort(text_indices << 32 | encoded.indices.to_numpy())
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        self._sizes = np.bincount(
            packed_keys >> 32, minlength=len(shingles.offsets) - 1
        )
        self._sets = np.split(
            packed_keys & 0xFFFFFFFF, lengths_to_offsets(self._sizes)[1:-1]
        )
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair of non-empty texts. `left` must be sorted."""
        intersection_sizes = np.empty(len(left), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)).tolist(), len(left)]
        ):
            left_set, right_indices = self._sets[left[start]], right[start:end].tolist()
            self._marked[left_set] = True
            intersection_sizes[start:end] = [
                np.count_nonzero(self._marked[self._sets[i]]) for i in right_indices
            ]
            self._marked[left_set] = False
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )

    def jaccard_with_majority(self, sample_size: int) -> np.ndarray:
        """Return each text's exact Jaccard similarity to the shingles in most of the first `sample_size` texts."""
        in_majority = (
            2
            * np.bincount(
                np.concatenate(self._sets[:sample_size]), minlength=len(self._marked)
            )
            > sample_size
        )
        intersection_sizes = np.array(
            [np.count_nonzero(in_majority[shingle_set]) for shingle_set in self._sets]
        )
        return intersection_sizes / (
            self._sizes + np.count_nonzero(in_majority) - intersection_sizes
        )
