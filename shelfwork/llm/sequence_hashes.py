"""Composable sequence fingerprints (polynomial rolling hashes) as column expressions.

A fingerprint is a struct of the sequence length and the sum of item_hash * base**position modulo each of a few
primes (Karp and Rabin, 1987). `concat` is associative, with `empty` as its identity, and every fingerprint has an
`inverse`, so subsequences can be removed or concatenated without rehashing their items.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest primes below 2**31, so that products fit in 64 bits.
PRIMES = (2147483587, 2147483629, 2147483647)


@dataclass(frozen=True)
class SequenceHash:
    """A seeded polynomial hash. Fingerprints are comparable only if they use the same seed and primes."""

    seed: int = 0
    primes: tuple[int, ...] = PRIMES

    def empty(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self.of_sums(F.lit(0), [F.lit(0)] * len(self.primes))

    def terms(self, item: Column, position: Column) -> list[Column]:
        """Return the polynomial terms, one per prime, for an item at a zero-based position."""
        hashes = (
            F.pmod(F.xxhash64(F.lit(self.seed), F.lit(prime), item), F.lit(prime))
            for prime in self.primes
        )
        return [
            item_hash * self._power(prime, position) % prime
            for item_hash, prime in zip(hashes, self.primes)
        ]

    def of_sums(self, length: Column, sums: Iterable[Column]) -> Column:
        """Build a fingerprint from the sums of a sequence's `terms`."""
        residues = (
            F.pmod(total, F.lit(p)).cast("long").alias(_residue_column_name(p))
            for total, p in zip(sums, self.primes)
        )
        return F.struct(length.cast("long").alias("length"), *residues)

    def concat(self, first: Column, second: Column) -> Column:
        """Return the fingerprint of the concatenation of two sequences."""
        sums = (
            first[_residue_column_name(p)]
            + second[_residue_column_name(p)] * self._power(p, first["length"])
            for p in self.primes
        )
        return self.of_sums(first["length"] + second["length"], sums)

    def inverse(self, prefix: Column) -> Column:
        """Return the fingerprint that removes `prefix` when prepended to a sequence starting with it."""
        return self.of_sums(
            -prefix["length"],
            (
                -prefix[_residue_column_name(p)] * self._power(p, -prefix["length"])
                for p in self.primes
            ),
        )

    def _power(self, prime: int, exponent: Column) -> Column:
        """Compute base**exponent modulo `prime` for any integer exponent, using one lookup table per exponent byte."""
        base = random.Random(f"{self.seed} {prime}").randrange(1, prime)
        reduced_exponent = F.pmod(exponent, F.lit(prime - 1))

        def lookup_factor(shift: int) -> Column:
            table_json = json.dumps(
                [pow(base, byte << shift, prime) for byte in range(256)]
            )
            return F.from_json(F.lit(table_json), "array<bigint>")[
                F.shiftright(reduced_exponent, shift).cast("int") % 256
            ]

        return reduce(
            lambda acc, factor: acc * factor % prime,
            map(lookup_factor, range(0, prime.bit_length(), 8)),
        )


def _residue_column_name(prime: int) -> str:
    return f"mod{prime}"
