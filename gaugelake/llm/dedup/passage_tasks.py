"""Executor-side Arrow batch functions for ``passages``.

A position range within a document is packed into one 64-bit integer as ``start << 32 | end``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import DOCUMENT_KEY
from gaugelake.llm.common.tasks import Columns, iter_text_chunks
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.dedup import phrases
from gaugelake.llm.dedup.run_index import RunLengthIndex

ANCHORS_SCHEMA = "anchor long, rank long, variant long, windows long, certain boolean"
PHRASES_SCHEMA = (
    "anchor long, rank long, variant long, start int, lead int, text binary"
)
WINDOWS_SCHEMA = "rank long, variant long, windows long"
SPANS_SCHEMA = "rank long, variant long, spans array<struct<start: int, end: int>>"

_LOW_32_BITS_MASK = (1 << 32) - 1
_CORPUS_ORDER = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
_RANGES_PER_BATCH = 1 << 18

Batches = Iterator[pa.RecordBatch]


def list_anchors(width: int, batches: Batches) -> Iterator[Columns]:
    """Yield the anchor and window range of each phrase.

    Anchors are deduplicated within a chunk, so even the most frequent yields one row per chunk.
    Windows of a repeated anchor are ``certain`` candidates, emitted under synthetic anchors to
    avoid skew.
    """
    for chunk, texts in iter_text_chunks(batches):
        parsed = phrases.parse_phrases(texts, width)
        _, anchor_ids = arrays.numbered(parsed.anchors)
        first_idx = np.flatnonzero(
            arrays.run_start_mask(np.maximum.accumulate(anchor_ids))
        )
        doc_ranges = _to_document_ranges(
            chunk, texts, parsed.starts[first_idx], parsed.ends[first_idx]
        )
        yield parsed.anchors[first_idx], *doc_ranges, np.zeros(len(first_idx), bool)

        is_repeated = np.bincount(anchor_ids)[anchor_ids] > 1
        repeated_ranges = arrays.merge_intervals(
            parsed.starts[is_repeated], parsed.ends[is_repeated]
        )
        rank, variant, windows = _to_document_ranges(chunk, texts, *repeated_ranges)
        synthetic_anchors = (
            arrays.scrambled(rank.view(np.uint64)).view(np.int64) ^ variant ^ windows
        )
        yield synthetic_anchors, rank, variant, windows, np.ones(len(windows), bool)


def cut_phrases(width: int, batches: Batches) -> Iterator[Columns]:
    """Yield the phrases in ``candidates``, keeping the first occurrence of each per document."""
    for chunk, texts in iter_text_chunks(batches):
        packed_starts, packed_ends = arrays.merge_intervals(
            *_flatten_ranges(chunk["candidates"])
        )
        segment_doc_idx = packed_starts >> 32
        offsets = packed_starts & _LOW_32_BITS_MASK
        starts = texts.bounds[segment_doc_idx] + offsets
        segments = Texts.of(
            _slice_texts(
                texts, starts, starts + packed_ends - packed_starts + width - 1
            )
        )
        parsed = phrases.parse_phrases(segments, width)
        doc_idx = segment_doc_idx[parsed.owners]
        positions = (
            parsed.starts - segments.bounds[parsed.owners] + offsets[parsed.owners]
        )
        ends = parsed.ends + width - 1
        # Extract in slices to bound memory: in a text of one repeated byte, every window is a phrase.
        for part in arrays.iter_chunk_slices(
            arrays.lengths_to_offsets(ends - parsed.starts), 4 << 20
        ):
            content = _slice_texts(segments, parsed.starts[part], ends[part])
            dedup_keys = doc_idx[part] << 32 | arrays.numbered(content)[1]
            first_idx = np.unique(dedup_keys, return_index=True)[1]
            phrase_idx = first_idx + part.start
            doc_keys = _take_document_keys(chunk, doc_idx[phrase_idx])
            yield parsed.anchors[phrase_idx], *doc_keys, positions[
                phrase_idx
            ], parsed.leads[phrase_idx], content.take(first_idx)


def first_occurrences(
    width: int, shard_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Index phrases and yield the windows with no earlier match. Input must be sorted by anchor."""
    for shard in _iter_shards(batches, shard_bytes):
        shard = shard.sort_by(_CORPUS_ORDER)
        texts = Texts.of(shard["text"])
        index = RunLengthIndex(texts)
        window_counts = np.diff(texts.bounds) - width + 1
        windows = arrays.concat_ranges(index.bounds[:-1], window_counts)
        first_windows = windows[~index.repeats(width)[windows]]
        starts, ends = arrays.merge_intervals(first_windows, first_windows + 1)
        phrase_idx = np.searchsorted(index.bounds, starts, "right") - 1
        shift = shard["start"].to_numpy()[phrase_idx] - index.bounds[phrase_idx]
        yield *_take_document_keys(shard, phrase_idx), (
            starts + shift
        ) << 32 | ends + shift


def covered_spans(width: int, batches: Batches) -> Iterator[Columns]:
    """Yield each document's byte spans covered by windows in ``candidates`` but not ``firsts``."""
    for batch in batches:
        for part in arrays.iter_chunk_slices(
            arrays.flatten_list_array(batch["candidates"])[1], _RANGES_PER_BATCH
        ):
            chunk = batch[part]
            starts, ends = arrays.merge_intervals(*_flatten_ranges(chunk["candidates"]))
            gap_starts, gap_ends = arrays.merge_intervals(
                *_flatten_ranges(chunk["firsts"])
            )
            starts, ends = np.sort(np.r_[starts, gap_ends]), np.sort(
                np.r_[ends, gap_starts]
            )
            starts, ends = arrays.merge_intervals(
                starts[starts < ends], ends[starts < ends] + width - 1
            )
            endpoints = [
                (packed & _LOW_32_BITS_MASK).astype(np.int32)
                for packed in (starts, ends)
            ]
            spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
            offsets = np.searchsorted(starts, np.arange(len(chunk) + 1) << 32)
            yield *(chunk[name] for name in DOCUMENT_KEY), arrays.to_list_array(
                spans, offsets
            )


def _iter_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch sorted phrases into shards of about ``shard_bytes``, never splitting an anchor."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(pending["anchor"].to_numpy())),
            len(pending),
        )
        byte_offsets = arrays.lengths_to_offsets(
            pc.binary_length(pending["text"]).to_numpy()
        )
        *complete, last = arrays.iter_chunk_slices(
            byte_offsets[group_offsets], shard_bytes
        )
        yield from (
            pending[group_offsets[part.start] : group_offsets[part.stop]]
            for part in complete
        )
        pending = pending[group_offsets[last.start] :]
    if pending is not None:
        yield pending


def _take_document_keys(batch: pa.RecordBatch, indices: np.ndarray) -> list[np.ndarray]:
    return [batch[name].to_numpy()[indices] for name in DOCUMENT_KEY]


def _to_document_ranges(
    chunk: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert chunk-relative byte ranges to document keys and packed document-relative ranges."""
    doc_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    doc_offsets = texts.bounds[doc_idx]
    return (
        *_take_document_keys(chunk, doc_idx),
        (starts - doc_offsets) << 32 | ends - doc_offsets,
    )


def _flatten_ranges(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each row's ranges into starts and ends, with the row index in the upper 32 bits."""
    packed, offsets = arrays.flatten_list_array(column)
    row_prefixes = arrays.owners(offsets) << 32
    return row_prefixes | packed >> 32, row_prefixes | packed & _LOW_32_BITS_MASK


def _slice_texts(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data = texts.data.data
    slices = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    joined = np.frombuffer(b"".join(slices), np.uint8)
    return Texts(joined, arrays.lengths_to_offsets(ends - starts)).to_arrow()
