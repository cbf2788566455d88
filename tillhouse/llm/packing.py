"""Serialize integer and text columns to a compressed payload for shuffle or storage within a job."""

import pickle
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.arrays import texts_to_bytes, sizes_to_offsets, bytes_to_texts

Columns = Sequence[np.ndarray | pa.Array]


def pack(columns: Columns) -> bytes:
    return pickle.dumps(
        [_compress_column(column, [0, len(column)])[0] for column in columns]
    )


def pack_parts(columns: Columns, row_offsets: Sequence[int]) -> list[bytes]:
    """Pack the rows between consecutive offsets. Much cheaper than calling `pack` per part."""
    return list(
        map(
            pickle.dumps,
            zip(*[_compress_column(column, row_offsets) for column in columns]),
        )
    )


def unpack(payloads: Iterable[bytes]) -> list[Columns]:
    decompress = zstandard.ZstdDecompressor().decompress

    def decompress_column(
        dtype: str, metadata: tuple, compressed: bytes
    ) -> np.ndarray | pa.Array:
        data = np.frombuffer(decompress(compressed), np.uint8)
        if dtype == "text":
            return bytes_to_texts(data, sizes_to_offsets(decompress_column(*metadata)))
        planes, base = metadata
        values = np.zeros(len(data) // len(planes), dtype)
        for plane, plane_bytes in zip(planes, data.reshape(len(planes), -1)):
            values.view(np.uint8)[plane :: values.itemsize] = plane_bytes
        return values if base is None else np.cumsum(values, dtype=dtype) + base

    return [
        [decompress_column(*column) for column in pickle.loads(payload)]
        for payload in payloads
    ]


def unpack_and_concat(payloads: Iterable[bytes]) -> tuple[Columns, list[int]]:
    """Return the concatenated columns of all payloads and the row offsets that delimit them."""
    parts = unpack(payloads)
    columns = [
        (
            pa.concat_arrays(chunks)
            if isinstance(chunks[0], pa.Array)
            else np.concatenate(chunks)
        )
        for chunks in zip(*parts)
    ]
    return columns, sizes_to_offsets([len(part[0]) for part in parts]).tolist()


def _compress_column(
    column: np.ndarray | pa.Array, row_offsets: Sequence[int]
) -> list[tuple]:
    """Compress each part. Integers compress well as byte planes, delta-encoded when ascending."""
    row_ranges = list(pairwise(row_offsets))
    if isinstance(column, pa.Array):
        compress, (data, offsets) = zstandard.ZstdCompressor(
            1
        ).compress, texts_to_bytes(column)
        texts = [
            compress(data[offsets[start] : offsets[stop]]) for start, stop in row_ranges
        ]
        return [
            ("text", *part)
            for part in zip(_compress_column(np.diff(offsets), row_offsets), texts)
        ]

    values = np.array(column)
    starts = np.array(row_offsets[:-1], np.int64)
    is_decreasing = column[1:] < column[:-1]
    is_decreasing[starts[1:] - 1] = False
    bases = [None] * len(row_ranges)
    if len(column) and not is_decreasing.any():
        bases = column[starts].tolist()
        values[1:] -= column[:-1]
        values[starts] = 0
    used_bits = np.bitwise_or.reduce(values, keepdims=True).view(np.uint8)
    planes = np.flatnonzero(used_bits).tolist() or [0]
    plane_bytes = np.stack(
        [values.view(np.uint8)[plane :: values.itemsize] for plane in planes]
    )
    # Byte planes benefit from entropy coding but gain little from match finding.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6
    )
    compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress
    return [
        (
            values.dtype.str,
            (planes, base),
            compress(plane_bytes[:, start:stop].tobytes()),
        )
        for base, (start, stop) in zip(bases, row_ranges)
    ]
