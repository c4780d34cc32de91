"""Serialize long integer or word lists as binary, which Spark transfers far faster than arrays."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gaugelake.llm.common import arrays
from gaugelake.llm.common.tasks import Columns
from gaugelake.llm.common.texts import Texts

_HEADER = struct.Struct("<qB")
_LENGTH = struct.Struct("<q")


def pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers, grouping bytes by significance for better compression."""
    width = -(-int(values.max(initial=1)).bit_length() // 8)
    value_bytes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
    )
    body = pa.compress(value_bytes.T[:width].ravel(), "zstd", asbytes=True)
    return _HEADER.pack(len(values), width) + body


def unpack(data: bytes) -> np.ndarray:
    """Deserialize the integers written by ``pack``."""
    length, width = _HEADER.unpack_from(data)
    values = np.zeros(length, np.int64)
    if length:
        body = pa.decompress(data[_HEADER.size :], length * width, "zstd")
        for offset, byte_plane in enumerate(
            np.frombuffer(body, np.uint8).reshape(width, length)
        ):
            values.view(np.uint8)[offset :: values.itemsize] = byte_plane
    return values


def pack_words(words: pa.Array) -> bytes:
    """Serialize an Arrow binary array."""
    texts = Texts.of(words)
    return _pack_pair(np.diff(texts.bounds), texts.data)


def unpack_words(data: bytes) -> pa.Array:
    """Deserialize the words written by ``pack_words``."""
    lengths, word_bytes = _unpack_pair(data)
    return Texts(
        word_bytes.astype(np.uint8), arrays.lengths_to_offsets(lengths)
    ).to_arrow()


def pack_sparse_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts, delta-encoding the keys."""
    return _pack_pair(np.diff(keys, prepend=0), counts)


def unpack_tally(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the keys and counts written by ``pack_sparse_counts``."""
    deltas, counts = _unpack_pair(data)
    return np.cumsum(deltas, out=deltas), counts


def merge_sparse_counts(
    packed_counts: Iterable[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more packed sparse counts into sorted distinct keys and their totals."""
    keys, counts = map(np.concatenate, zip(*map(unpack_tally, packed_counts)))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    counts = counts.take(order)
    starts = np.flatnonzero(arrays.run_start_mask(keys))
    return keys.take(starts), np.add.reduceat(counts, starts)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of equal values as ``(value, slice)`` pairs."""
    starts = np.flatnonzero(arrays.run_start_mask(values)).tolist()
    return zip(values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)]))


def columns(schema: str, **named_columns: pa.Array | np.ndarray | list) -> Columns:
    """Order columns by a flat DDL ``schema``, filling missing columns with nulls."""
    nulls = pa.nulls(len(next(iter(named_columns.values()))))
    return [named_columns.get(field.split()[0], nulls) for field in schema.split(",")]


def records(schema: str, rows: list[dict]) -> Columns:
    """Convert rows to the columns of a flat DDL ``schema``, filling missing fields with nulls."""
    return [[row.get(field.split()[0]) for row in rows] for field in schema.split(",")]


def _pack_pair(first: np.ndarray, second: np.ndarray) -> bytes:
    packed_first = pack(first)
    return _LENGTH.pack(_LENGTH.size + len(packed_first)) + packed_first + pack(second)


def _unpack_pair(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    (second_offset,) = _LENGTH.unpack_from(data)
    return unpack(data[_LENGTH.size : second_offset]), unpack(data[second_offset:])
