"""Capped proportional allocation and integer apportionment of a budget across a few groups."""

import heapq

import numpy as np


def allocate_capped_shares(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `budget` by weight, repeatedly redistributing any excess over a cap to uncapped groups."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        rate = (budget - caps[is_capped].sum()) / (weights[~is_capped].sum() or np.inf)
        shares = np.where(is_capped, caps, rate * weights)
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def apportion_sainte_lague(
    weights: np.ndarray, total: int, caps: np.ndarray
) -> np.ndarray:
    """Apportion `total` units with the Sainte-Lague method, without exceeding any group's cap.

    Each unit goes to the group with the highest `weight / (2 * allocated + 1)`; the lowest index wins ties.
    Increasing `total` never reduces a group's allocation, so the difference between the results for two
    totals is a fair allocation of the additional units.
    """
    # Start from each group's guaranteed minimum so that few units remain for the heap, even for large totals.
    lower_bounds = np.floor(
        weights * max(total - len(weights), 0) / (weights.sum() or np.inf)
    )
    allocated = np.minimum(lower_bounds, caps).astype(np.int64)
    heap = [
        (-weights[group] / (2 * allocated[group] + 1), group)
        for group in np.flatnonzero(weights)
    ]
    heapq.heapify(heap)
    remaining = total - allocated.sum()
    while remaining and heap:
        _, group = heapq.heappop(heap)
        if allocated[group] < caps[group]:
            allocated[group] += 1
            remaining -= 1
            heapq.heappush(heap, (-weights[group] / (2 * allocated[group] + 1), group))
    return allocated
