"""Read a streaming query's progress from its checkpoint."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from gaugelake.sources.storage import Location

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class Checkpoint:
    """Read-only view of a streaming query's checkpoint directory."""

    location: Location

    def query_id(self) -> str | None:
        """Return the query ID, which persists across restarts, or None before the first start."""
        metadata = self.location / "metadata"
        return json.loads(metadata.read_text())["id"] if metadata.exists() else None

    def has_state(self) -> bool:
        """Return whether the checkpoint contains a state store directory."""
        return (self.location / "state").exists()

    def last_batch(self) -> int | None:
        """Return the number of the last committed batch, or None if there is none."""
        names = (self.location / "commits").names()
        return max((int(name) for name in names if name.isdigit()), default=None)

    def closed_until(self) -> datetime:
        """Return the last committed batch's watermark; windows up to it are written and final."""
        if (batch := self.last_batch()) is None:
            return _EPOCH
        _, metadata, *_ = (
            (self.location / "offsets" / str(batch)).read_text().splitlines()
        )
        return _EPOCH + timedelta(milliseconds=json.loads(metadata)["batchWatermarkMs"])
