"""Hash families, MinHash signatures and LSH banding."""

from __future__ import annotations

import random
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

MERSENNE_PRIME_31 = 2**31 - 1


def affine_hash(x: Column, a: int, b: int, modulus: int) -> Column:
    """Return the non-negative (a * x + b) mod `modulus`, reducing `x` first to avoid overflow."""
    return F.pmod(F.pmod(x.cast("long"), modulus) * a + b, modulus)


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and the values of `columns` to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


@dataclass(frozen=True)
class AffineHashes:
    """Affine hashes of the zero-based user index, reproducible in any SQL engine."""

    modulus: int
    coefficients: tuple[tuple[int, int], ...]

    @classmethod
    def seeded(
        cls, size: int, seed: int, modulus: int = MERSENNE_PRIME_31
    ) -> AffineHashes:
        """Generate a reproducible random hash family from `seed`."""
        randrange = random.Random(seed).randrange
        return cls(
            modulus,
            tuple((randrange(1, modulus), randrange(modulus)) for _ in range(size)),
        )

    @property
    def size(self) -> int:
        return len(self.coefficients)

    def hashes(self, user: Column) -> list[Column]:
        user_index = F.pmod(user, self.modulus) - 1
        return [
            affine_hash(user_index, a, b, self.modulus) for a, b in self.coefficients
        ]


@dataclass(frozen=True)
class SeededHashes:
    """Seeded 64-bit hashes that remain independent for any user id cardinality or distribution."""

    size: int
    seed: int
    modulus: ClassVar[int] = 2**64

    def hashes(self, user: Column) -> list[Column]:
        getrandbits = random.Random(self.seed).getrandbits
        return [F.xxhash64(F.lit(getrandbits(63)), user) for _ in range(self.size)]


HashFamily = AffineHashes | SeededHashes


@dataclass(frozen=True)
class Banding:
    """LSH banding that splits the first `bands * rows` signature entries into consecutive bands."""

    family: HashFamily
    bands: int
    rows: int

    def __post_init__(self) -> None:
        if min(self.bands, self.rows) < 1 or self.bands * self.rows > self.family.size:
            raise ValueError(
                f"{self.bands} bands of {self.rows} do not fit {self.family.size} hashes"
            )

    @property
    def buckets_per_band(self) -> int:
        return self.family.modulus**self.rows


def minhash(user: Column, family: HashFamily) -> Column:
    """Aggregate a group's users into a MinHash signature: the minimum value of each hash."""
    return F.array(*[F.min(value) for value in family.hashes(user)])


def _bands(signature: Column, banding: Banding) -> list[Column]:
    rows = banding.rows
    return [F.slice(signature, band * rows + 1, rows) for band in range(banding.bands)]


def band_keys(signature: Column, banding: Banding) -> Column:
    """Return the signature's bands as an array of arrays."""
    return F.array(*_bands(signature, banding))


def first_shared_band(left: Column, right: Column, banding: Banding) -> Column:
    """Return the 1-based index of the first band where two signatures match, or null if none."""
    bands = zip(_bands(left, banding), _bands(right, banding), strict=True)
    return F.coalesce(
        *[F.when(a == b, index) for index, (a, b) in enumerate(bands, start=1)]
    )
