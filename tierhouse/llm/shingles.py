"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierhouse.llm.arrays import splitmix64, lengths_to_offsets, iter_batch_slices


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words has one
    shingle, and a text with no words has none.
    """
    return [
        shingles
        for batch_slice in iter_batch_slices(texts)
        for shingles in _compute_batch_shingle_sets(texts[batch_slice], shingle_size)
    ]


def _compute_batch_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Pad each text with trailing zeros so that a short text still forms one complete shingle.
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_size * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded), np.uint64)
    for shift in range(shingle_size):
        hashes = splitmix64(hashes + np.roll(padded, -shift))

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + shingle_size)[:-1]
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [_sorted_distinct(hashes[start:end]) for start, end in zip(starts, ends)]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
