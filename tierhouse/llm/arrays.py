"""NumPy views of Arrow text, for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UINT64_MASK = 2**64 - 1


def iter_batch_slices(texts: pa.Array, limit: int = 2**20) -> Iterator[slice]:
    """Cut a batch into ranges of about `limit` bytes, which bounds a task's working memory. No text is cut."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    portion = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of valid UTF-8, and the offset of each one's first byte."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return points, np.flatnonzero(data & 0xC0 != 0x80)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of `values`, cut into one binary value between each two `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive ranges of these lengths begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two offsets; 0 for an empty range."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def splitmix64(value: np.ndarray | int) -> np.ndarray | int:
    """Scramble unsigned 64-bit integers with the SplitMix64 finalizer, alike for an array and a Python int."""
    value = value & _UINT64_MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return value ^ value >> 31
