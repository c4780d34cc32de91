"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from gaugelake.streaming.runner import StreamRun


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def delete_last_commit(config: StreamRun) -> None:
    """Delete the latest checkpoint commit, as if the query had crashed after writing that batch."""
    commits_dir = Path(config.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def crash_in(owner: type, method: str, on_call: int = 1) -> Iterator[None]:
    """Patch ``method`` to crash on entering call number ``on_call``; expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def maybe_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) == on_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, maybe_crash)
        yield
