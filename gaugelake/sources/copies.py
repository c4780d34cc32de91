"""Rewrite a zone at a new root path so that its streaming writer can resume on the copy."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gaugelake.sources.journal import CommitLog
from gaugelake.sources.storage import Location
from gaugelake.sources.stored_table import StoredTable

READY_MARKER = "_READY"


@contextmanager
def new_copy(
    zone: StoredTable, new_path: str
) -> Iterator[tuple[DataFrame, StoredTable]]:
    """Yield a snapshot of the zone and a hidden staging table for the caller to create from it.

    The staging table is moved to ``new_path``, with its ``READY_MARKER`` and committed batch names,
    only if the ``with`` block succeeds, so an interrupted run is safe to retry. The source zone
    keeps all its rows. Any stream that shares it must be stopped first.
    """
    target = Location(zone.spark, new_path)
    if target.exists() or not zone.location.exists():
        raise ValueError(
            f"there must be a zone at {zone.path}, and nothing at {new_path}"
        )
    commit_log = CommitLog(zone)
    commit_log.finish_upserts()
    commit_log.finish_appends()
    committed_batches = commit_log.held_batches()
    snapshot_df = zone.read()
    if commit_log.held_batches() != committed_batches:
        raise ValueError(
            f"a stream wrote to {zone.path} while it was listed; stop it or try again"
        )
    parent_dir = posixpath.dirname(new_path.rstrip("/"))
    staging_table = zone.at(posixpath.join(parent_dir, f"_copy-{uuid.uuid4().hex}"))
    try:
        yield snapshot_df, staging_table
        CommitLog(staging_table).inherit(committed_batches)
        (staging_table.location / READY_MARKER).touch()
        staging_table.location.move_to(target)
    finally:
        staging_table.location.remove()


def is_copy_up_to_date(copy: StoredTable, zone: StoredTable) -> bool:
    """Return whether ``copy`` is complete and contains every batch committed to ``zone``."""
    is_ready = (copy.location / READY_MARKER).exists()
    return is_ready and set(CommitLog(zone).held_batches()) <= set(
        CommitLog(copy).held_batches()
    )
