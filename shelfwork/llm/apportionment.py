"""Weighted budget allocation: capped proportional shares and Sainte-Lague integer apportionment."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess until no party exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = (party for party, weight in enumerate(weights) if weight > 0)
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(caps[party], budget * weights[party] / remaining_weight)
        budget -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate each seat to the party with the highest votes / (2 * seats won + 1), breaking ties by lowest index.

    Adding seats never reduces a party's allocation. Guaranteed seats are allocated up front, so the running time
    does not grow with the number of seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    upfront_seats = max(seats - len(votes), 0)
    seats_won = [
        math.floor(Fraction(vote) * upfront_seats / total_votes + Fraction(1, 2))
        for vote in votes
    ]
    quotients = [
        (-Fraction(vote) / (2 * seats_won[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(seats_won)):
        party = quotients[0][1]
        seats_won[party] += 1
        heapq.heapreplace(
            quotients, (-Fraction(votes[party]) / (2 * seats_won[party] + 1), party)
        )
    return seats_won
