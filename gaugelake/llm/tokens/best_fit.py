"""Online best-fit bin packing in bounded space."""

from __future__ import annotations

from collections import defaultdict


class BestFitPacker:
    """Assigns each item to the fullest open bin with enough free space.

    At most ``max_open`` bins are open. When another is needed, the fullest is closed permanently.
    Bit ``n`` of a bitmask is set if some open bin has exactly ``n`` units free, so both the
    best-fitting and the fullest bin are found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = 0
        self.open_bins = 0
        self.used_bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of size 1 to capacity and return its zero-based bin id and offset."""
        if self._rooms >> size:
            bin_id, free_space = self._take_fullest(size)
        else:
            if size < self._capacity and self.open_bins == self._max_open:
                self._take_fullest(1)
            bin_id = self.used_bins
            free_space = self._capacity
            self.used_bins += 1
        if remaining := free_space - size:
            self._bins_by_room[remaining].append(bin_id)
            self._rooms |= 1 << remaining
            self.open_bins += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_free_space: int) -> tuple[int, int]:
        candidate_mask = self._rooms >> min_free_space
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self.open_bins -= 1
        return bins.pop(), free_space
