"""Bipartite maximum flow where each supplier connects to a few ranges of consumers. Edges are never materialized.

Uses push-relabel with exact distance labels. Each sweep computes every supplier's distance from unmet demand, then
pushes all excess supply along those distances at once. Both phases are vectorized over whole levels.
"""

from collections.abc import Iterator

import numpy as np

_UNASSIGNED = -1


def _expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand ranges into indices, deduplicated per row. Starts and stops must be non-decreasing within each row."""
    lengths = stops - starts
    lengths[..., 1:] = np.minimum(lengths[..., 1:], stops[..., 1:] - stops[..., :-1])
    offsets = (stops.ravel() - lengths.cumsum()).repeat(lengths.ravel())
    return np.arange(offsets.size) + offsets


def _allocate_greedily(
    requested: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each request, in order, the first free units in its range, and return the allocated intervals."""
    # Net of the running total, each end is the previous end, clamped. Clamps compose, so use a doubling prefix scan.
    total = requested.cumsum()
    low = np.minimum(starts + requested, stops) - total
    high = stops - total
    high[0], stride = low[0], 1
    while (low != high).any():
        clamped = [
            np.minimum(np.maximum(bound[:-stride], low[stride:]), high[stride:])
            for bound in (low, high)
        ]
        low[stride:], high[stride:] = clamped
        stride *= 2
    ends = low + total
    return np.maximum(starts, np.concatenate([[0], ends[:-1]])), ends


class _Flow:
    """Demand split into *slots*, sorted by consumer (``takers``). Each slot has at most one supplier (``givers``)."""

    def __init__(
        self, supply: np.ndarray, demand: np.ndarray, ranges: np.ndarray
    ) -> None:
        self.givers = np.full(len(demand), _UNASSIGNED)
        self.takers = np.arange(len(demand))
        self.amounts = demand.copy()
        self._spare, self._reach = supply.copy(), ranges
        self._first_givers, self._giver_stops = (
            np.stack(
                [
                    np.bincount(bound, minlength=len(demand) + 1).cumsum(dtype=np.int32)
                    for bound in ranges[:, end]
                ]
            )
            for end in (1, 0)
        )

    def _levels(self, slots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield BFS levels of slots and adjacent suppliers. The slots assigned to those suppliers form the next level."""
        by_supplier = np.argsort(self.givers, kind="stable")
        slot_offsets = np.bincount(
            self.givers + 1, minlength=len(self._spare) + 1
        ).cumsum()
        unvisited_suppliers = np.ones(len(self._spare), bool)
        unvisited_consumers = np.ones(len(self.takers), bool)
        while len(slots):
            consumers = self.takers[slots]
            suppliers = _expand_ranges(
                self._first_givers.take(consumers, 1),
                self._giver_stops.take(consumers, 1),
            )
            suppliers = np.sort(suppliers[unvisited_suppliers[suppliers]])
            suppliers = _expand_ranges(suppliers, suppliers + 1)
            unvisited_consumers[consumers] = unvisited_suppliers[suppliers] = False
            yield slots, suppliers
            slots = by_supplier[
                _expand_ranges(slot_offsets[suppliers], slot_offsets[suppliers + 1])
            ]
            slots = np.sort(slots[unvisited_consumers[self.takers[slots]]])

    def _take_over(
        self, slots: np.ndarray, suppliers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Greedily reassign ``slots`` to ``suppliers`` and yield the new slots. Displaced supply becomes excess."""
        consumers = self.takers[slots]
        suppliers = suppliers[self._spare[suppliers] > 0]
        offsets = np.zeros(slots.size + 1, np.int64)
        ranges = consumers.searchsorted(self._reach.take(suppliers, 2))
        for bounds in ranges[(ranges[:, 0] < ranges[:, 1]).any(axis=1)]:
            self.amounts[slots].cumsum(out=offsets[1:])
            (starts, stops), excess = offsets[bounds], self._spare[suppliers]
            (active,) = ((starts < stops) & (excess > 0)).nonzero()
            if not active.size:
                continue
            starts, stops = _allocate_greedily(
                excess[active], starts[active], stops[active]
            )
            has_allocation = starts < stops
            allocated = suppliers[active[has_allocation]]
            starts = starts[has_allocation]
            stops = stops[has_allocation]
            self._spare[allocated] -= stops - starts
            first = offsets.searchsorted(starts, "right") - 1
            last = offsets.searchsorted(stops)
            alloc_idx = np.arange(allocated.size).repeat(last - first)
            slot_idx = (
                np.arange(alloc_idx.size) + (last - (last - first).cumsum())[alloc_idx]
            )
            amounts = np.minimum(stops[alloc_idx], offsets[slot_idx + 1]) - np.maximum(
                starts[alloc_idx], offsets[slot_idx]
            )
            np.subtract.at(self.amounts, slots[slot_idx], amounts)
            displaced = self.givers[slots[slot_idx]]
            np.add.at(
                self._spare,
                displaced[displaced != _UNASSIGNED],
                amounts[displaced != _UNASSIGNED],
            )
            yield allocated[alloc_idx], consumers[slot_idx], amounts

    def sweep(self, active_mask: np.ndarray) -> np.ndarray:
        """Push supply towards the consumers in ``active_mask`` and return those whose inflow increased."""
        unmet = np.flatnonzero((self.givers == _UNASSIGNED) & active_mask[self.takers])
        previous_amounts = self.amounts[unmet]
        slot_batches = [(self.givers, self.takers, self.amounts)]
        for slots, suppliers in reversed(list(self._levels(unmet))):
            slot_batches.extend(self._take_over(slots, suppliers))
        augmented_consumers = self.takers[unmet[self.amounts[unmet] < previous_amounts]]
        suppliers, consumers, amounts = map(np.concatenate, zip(*slot_batches))
        pair_keys = consumers * (len(self._spare) + 1) + suppliers + 1
        order = np.argsort(pair_keys, kind="stable")
        order = order[amounts[order] > 0]
        group_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        self.givers, self.takers = (
            suppliers[order[group_starts]],
            consumers[order[group_starts]],
        )
        self.amounts = np.add.reduceat(amounts[order], group_starts)
        return augmented_consumers


def compute_max_flow(
    supply: np.ndarray,
    demand: np.ndarray,
    ranges: np.ndarray,
    component_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the supplier, consumer and amount of each edge in a maximum flow. Supplier-consumer pairs are unique.

    The k-th range of supplier s covers consumers ``ranges[k, 0, s]`` (inclusive) to ``ranges[k, 1, s]`` (exclusive).
    Both bounds must be non-decreasing in s. ``component_ids`` labels the consumers so that no supplier connects to
    two components; solved components are skipped in later sweeps.
    """
    flow = _Flow(supply, demand, ranges)
    active_mask = np.ones(len(demand), bool)
    while active_mask.any():
        active_mask = np.isin(component_ids, component_ids[flow.sweep(active_mask)])
    is_assigned = flow.givers != _UNASSIGNED
    return flow.givers[is_assigned], flow.takers[is_assigned], flow.amounts[is_assigned]
