"""Best-fit-decreasing bin packing, refined by local search. A bin is a list of item sizes."""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
ItemCombo = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        if idx < len(open_bins):
            slack, bin_id = open_bins.pop(idx)
        else:
            slack, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if slack > size:
            insort(open_bins, (slack - size, bin_id))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins to increase the sum of squared loads and eliminate bins.

    A bin receives one item from an emptier bin in exchange for zero, one or two of its own, or two
    items in exchange for one, and always ends up fuller. This concentrates slack in fewer bins. The
    search stops only when no improving swap exists or the bin count reaches its size lower bound.
    """
    lower_bound = -(-sum(map(sum, bins)) // capacity)
    bins = [list(items) for items in bins]
    while len(bins) > lower_bound and _run_improvement_pass(bins, capacity):
        bins = [items for items in bins if items]
    return bins


def _run_improvement_pass(bins: list[Bin], capacity: int) -> bool:
    """Try to fill each underfull bin once, fullest first. Return whether any item moved."""
    slacks = (capacity - sum(items) for items in bins)
    queue = sorted((slack, bin_id) for bin_id, slack in enumerate(slacks) if slack)
    offer_index = _OfferIndex()
    for slack, bin_id in queue:
        offer_index.offer(bin_id, slack, bins[bin_id])
    moved = False
    while queue:
        slack, receiver = heapq.heappop(queue)
        if not offer_index.withdraw(receiver, slack):
            continue
        while slack and (swap := offer_index.best_trade(bins[receiver], slack)):
            gain, outgoing, incoming, donor = swap
            for combo, source, target in (
                (outgoing, receiver, donor),
                (incoming, donor, receiver),
            ):
                for size in combo:
                    bins[source].remove(size)
                    bins[target].append(size)
            slack, moved = slack - gain, True
            donor_slack = capacity - sum(bins[donor])
            offer_index.offer(donor, donor_slack, bins[donor])
            heapq.heappush(queue, (donor_slack, donor))
    return moved


def _item_combos(items: Bin) -> list[ItemCombo]:
    """Return the distinct combinations of one or two item sizes."""
    counts = Counter(items)
    equal_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*zip(counts), *combinations(counts, 2), *equal_pairs]


class _OfferIndex:
    """Item combinations available from donor bins, indexed by item count and total size.

    A donor's slack only grows, so an offer is valid as long as that slack is unchanged.
    """

    def __init__(self) -> None:
        self._gaps: dict[int, int] = {}
        self._offers: dict[tuple[int, int], list[tuple[int, int, ItemCombo]]] = (
            defaultdict(list)
        )
        self._totals: dict[int, list[int]] = {1: [], 2: []}

    def offer(self, donor: int, slack: int, items: Bin) -> None:
        self._gaps[donor] = slack
        for combo in _item_combos(items):
            stack = self._offers[len(combo), sum(combo)]
            if not stack:
                insort(self._totals[len(combo)], sum(combo))
            stack.append((donor, slack, combo))

    def withdraw(self, donor: int, slack: int) -> bool:
        is_current = self._gaps.get(donor) == slack
        if is_current:
            del self._gaps[donor]
        return is_current

    def best_trade(
        self, items: Bin, slack: int
    ) -> tuple[int, ItemCombo, ItemCombo, int] | None:
        """Return (gain, outgoing, incoming, donor) for the swap that fills the most slack, if any."""
        best_swap, best_gain = None, 0
        for outgoing in [(), *_item_combos(items)]:
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                if candidate := self._largest(
                    count, sum(outgoing) + best_gain, sum(outgoing) + slack
                ):
                    donor, _, incoming = candidate
                    best_gain = sum(incoming) - sum(outgoing)
                    best_swap = best_gain, outgoing, incoming, donor
                    if best_gain == slack:
                        return best_swap
        return best_swap

    def _largest(
        self, count: int, min_exclusive: int, max_inclusive: int
    ) -> tuple[int, int, ItemCombo] | None:
        totals = self._totals[count]
        idx = bisect_left(totals, max_inclusive + 1) - 1
        while idx >= 0 and totals[idx] > min_exclusive:
            stack = self._offers[count, totals[idx]]
            while stack:
                donor, slack, _ = stack[-1]
                if self._gaps.get(donor) == slack:
                    return stack[-1]
                stack.pop()
            del totals[idx]
            idx -= 1
        return None
