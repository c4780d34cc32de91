"""Text batches backed by one byte buffer, so tasks can vectorize instead of looping over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugelake.llm.common import arrays

# Intermediate arrays use tens of bytes per byte of text; this limit keeps them within task memory.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> Texts:
        offsets = self.bounds[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
        """Yield ``(row slice, texts)`` chunks of about ``chunk_bytes``, never splitting a text."""
        return (
            (rows, self[rows])
            for rows in arrays.iter_chunk_slices(self.bounds, chunk_bytes)
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> Texts:
        """Lowercase ASCII letters only."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) * np.uint8(0x20), self.bounds)

    def lower(self) -> Texts:
        """Lowercase all Unicode letters. Requires valid UTF-8."""
        return Texts.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def byte_kinds(self, classify: Callable[[str], int]) -> np.ndarray:
        """Label each byte with the ``classify`` result for its character. Requires valid UTF-8."""
        ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        byte_classes = np.frombuffer(
            bytearray(self.data.data).translate(ascii_table), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        if len(non_ascii):
            encoded = self.data[non_ascii]
            code_points = np.frombuffer(
                encoded.tobytes().decode().encode("utf-32-le"), "<u4"
            )
            distinct, indices = arrays.numbered(code_points)
            char_classes = np.array(
                [classify(chr(code)) for code in distinct.to_pylist()], np.uint8
            )
            byte_classes[non_ascii] = char_classes[indices][
                np.cumsum(encoded >= 0xC0) - 1
            ]
        return byte_classes

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        offsets = self.bounds.tolist()
        counts = [
            np.count_nonzero(mask[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return np.array(counts, np.int64)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(self, starts, np.flatnonzero(mask & ~continues_run[1:]) + 1)

    def visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)

    def words(self) -> Spans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs(self.visible())


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges of ``texts.data``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Span offsets per text: text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return (
            Texts(self.texts.data, offsets)
            .to_arrow()
            .take(np.arange(1, len(offsets), 2))
        )
