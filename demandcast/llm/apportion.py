"""Apportionment methods: capped proportional allocation and Sainte-Laguë integer allocation."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap by weight."""
    weights, shares = [Fraction(weight) for weight in weights], [Fraction(0)] * len(
        weights
    )
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total -= shares[i]
        remaining_weight -= weights[i]
    return shares


def allocate_sainte_lague(votes: Sequence[float | Fraction], seats: int) -> list[int]:
    """Allocate ``seats`` using the Sainte-Laguë method.

    Each seat goes to the party with the highest quotient ``votes / (2 * allocated + 1)``, with ties broken by
    lowest index. All quotients above a conservative divisor are awarded up front, so the runtime depends only on
    the number of parties. No seats are allocated if all votes are zero.
    """
    votes = [Fraction(count) for count in votes]
    if not any(votes):
        return [0] * len(votes)
    seats_per_vote = max(0, seats - Fraction(len(votes), 2)) / sum(votes)
    allocated = [math.floor(count * seats_per_vote + Fraction(1, 2)) for count in votes]
    quotient_heap = [
        (-count / (2 * allocated[party] + 1), party)
        for party, count in enumerate(votes)
    ]
    heapq.heapify(quotient_heap)
    for _ in range(seats - sum(allocated)):
        party = quotient_heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotient_heap, (-votes[party] / (2 * allocated[party] + 1), party)
        )
    return allocated
