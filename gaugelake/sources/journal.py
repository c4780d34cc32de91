"""Commit labeled batches to a stored table exactly once, regardless of retries.

A batch is staged in a hidden directory, published, and then recorded with a commit marker. A retry
that finds staged rows publishes them instead of recomputing the batch, because the table may
already contain some of them. A retry that finds the commit marker is a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from gaugelake.sources.scratch import cached
from gaugelake.sources.storage import Location
from gaugelake.sources.stored_table import JOURNAL, StoredTable

# Takes the existing rows and the changes, and returns the rows that replace the existing ones.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
_PublishFn = Callable[[Location], None]

_STAGED = "_STAGED"


def format_batch_label(query_id: str, batch_number: int) -> str:
    """Build the label of a streaming micro-batch.

    The query ID is stored in the checkpoint, so a new checkpoint never reuses a label.
    """
    return f"{query_id}-{batch_number}"


def parse_batch_number(label: str) -> int:
    """Extract the batch number from a label built by ``format_batch_label``."""
    return int(label.rpartition("-")[2])


class CommitLog:
    """Log of the batches committed to ``table``.

    Concurrent appends are safe, but upserts require a single writer.
    """

    def __init__(self, table: StoredTable) -> None:
        self.table = table
        self._root = table.location / JOURNAL
        self._own_marks: set[str] = set()

    def has_applied(self, batch: str) -> bool:
        """Return whether ``batch`` has been fully committed."""
        return self._mark(batch).exists()

    def held_batches(self) -> list[str]:
        """List the batches known to be committed, including the latest from each stream."""
        sink_batches = [
            int(name.partition(".")[0]) for name in self.table.sink_log.names()
        ]
        owners = (self._root / "owner").names() if sink_batches else []
        return [
            *(self._root / "applied").names(),
            *(format_batch_label(owner, max(sink_batches)) for owner in owners),
        ]

    def name_owner(self, query_id: str) -> None:
        """Record which query owns the table's sink log, since the log does not store its ID."""
        (self._root / "owner" / query_id).touch()

    def note(self, batch: str) -> None:
        """Write the commit marker for a fully published batch."""
        self._mark(batch).touch()
        self._own_marks.add(batch)

    def inherit(self, batches: Iterable[str]) -> None:
        """Write commit markers for the batches of the table this one was copied from."""
        for batch in batches:
            self._mark(batch).touch()

    def append(self, batch: str, df: DataFrame) -> bool:
        """Append ``df``, or return False if an earlier attempt already computed ``batch``."""
        staging_root = self._root / "appends"
        self._resume(staging_root, self._move_in, only=batch)
        if self.has_applied(batch):
            return False
        self._attempt(staging_root, batch, df, self._move_in)
        return True

    def upsert(self, batch: str, changes: DataFrame, merge: MergeFn) -> None:
        """Merge ``changes`` into the affected partitions, unless ``batch`` is already committed."""
        self.finish_upserts()
        if not self.has_applied(batch):
            with cached(changes):
                merged = merge(self.table.read_folders_of(changes), changes)
                self._attempt(self._root / "upserts", batch, merged, self._swap_in)

    def finish_appends(self) -> None:
        """Complete interrupted appends. Their writers must not be running."""
        self._resume(self._root / "appends", self._move_in)

    def finish_upserts(self) -> None:
        """Complete any interrupted upsert. Call this before relying on the stored rows."""
        self._resume(self._root / "upserts", self._swap_in)

    def forget_all_but(self, batch: str) -> None:
        """Delete this instance's commit markers, except the one for ``batch``.

        Batches whose markers are deleted must never be replayed.
        """
        for old_batch in self._own_marks - {batch}:
            self._mark(old_batch).remove()
        self._own_marks &= {batch}

    def _mark(self, batch: str) -> Location:
        return self._root / "applied" / batch

    def _attempt(
        self, staging_root: Location, batch: str, df: DataFrame, publish: _PublishFn
    ) -> None:
        self.table.require_no_sink_log()
        staging_dir = staging_root / f"{batch}.{uuid.uuid4().hex}"
        self.table.at(staging_dir.path).create(df)
        (staging_dir / _STAGED).touch()
        publish(staging_dir)
        self.note(batch)
        staging_dir.remove()

    def _resume(
        self, staging_root: Location, publish: _PublishFn, only: str | None = None
    ) -> None:
        for name in staging_root.names():
            batch = name.rpartition(".")[0]
            is_pending = (
                staging_root / name / _STAGED
            ).exists() and not self.has_applied(batch)
            if is_pending and only in (None, batch):
                publish(staging_root / name)
                self._mark(batch).touch()

    def _move_in(self, staging_dir: Location) -> None:
        staging_dir.merge_into(self.table.location)

    def _swap_in(self, staging_dir: Location) -> None:
        self.table.replace_folders(
            self.table.at(staging_dir.path).read(), arranged=True
        )
