"""NumPy and Arrow array utilities shared by the executor-side code of several operators."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the `length` consecutive hashes at each start index into a single hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(mix64(np.arange(length)) | np.uint64(1)):
        combined += hashes[offset:][starts] * factor
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of small non-negative integers as codes, in order of first occurrence."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of `texts_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a uint64 view of the eight bytes at each offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, f"{byte_order}u8", padded, strides=(1,))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose sizes total at most `max_size`. Oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Slice texts into batches of about `batch_bytes` bytes to bound a task's temporary arrays."""
    return slice_by_size(np.diff(texts_to_bytes(texts)[1]) + 1, batch_bytes)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        data, offsets = texts_to_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        if fold_case:
            data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
        in_word = (data != _SPACE) & (data - np.uint8(ord("\t")) > 4)
        is_boundary = np.diff(in_word, prepend=False)
        starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        data[ends] = _SPACE

        self._data = data[in_word | is_boundary]
        self._offsets = sizes_to_offsets(ends - starts + 1)
        self.firsts = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.firsts)
        self.owners = sizes_to_segment_ids(self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.owners)) - self.firsts[self.owners]

    def sizes(self) -> np.ndarray:
        """Return each word's length in bytes."""
        return np.diff(self._offsets) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        starts, sizes = self._offsets[:-1], self.sizes()
        windows = sliding_uint64_view(self._data)
        first_block = windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        second_block = windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 8)]
        hashes = mix64(
            mix64(mix64(first_block) + sizes.astype(np.uint64)) + second_block
        )
        long_indices = np.flatnonzero(sizes > 16)
        data = memoryview(self._data)
        hashes[long_indices] = [
            xxhash.xxh3_64_intdigest(data[start : start + size])
            for start, size in zip(
                starts[long_indices].tolist(), sizes[long_indices].tolist()
            )
        ]
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as one-based codes, comparable only within this batch."""
        return (
            bytes_to_texts(self._data, self._offsets)
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the text of each word span, with a space after every word."""
        words = bytes_to_texts(self._data, self._offsets).take(ranges(starts, sizes))
        data, offsets = texts_to_bytes(words)
        return bytes_to_texts(data, offsets[sizes_to_offsets(sizes)])

    def cut_at(self, starts: np.ndarray) -> pa.Array:
        """Split the words into contiguous spans at `starts`, formatted as in `phrases`."""
        return bytes_to_texts(
            self._data, self._offsets[np.append(starts, len(self.owners))]
        )
