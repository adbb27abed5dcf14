"""Settings for similarity search, neighbourhood prediction and factor models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from tastelink.functions.hashing import AffineHashes, Banding, SeededHashes

Centering = Literal["own", "active"]

# The (multiplier, offset) pairs of the fixed 14-entry MinHash signature, in signature order.
NARROW_HASHES = AffineHashes(
    modulus=671,
    coefficients=(
        (7, 1),
        (3, 1),
        (51, 58),
        (68, 73),
        (85, 95),
        (42, 78),
        (119, 133),
        (136, 152),
        (207, 261),
        (170, 190),
        (187, 209),
        (156, 228),
        (3, 2),
        (5, 5),
    ),
)
WIDE_HASHES = AffineHashes.seeded(size=14, seed=42)

SIMILARITY_THRESHOLD = 0.5
DEFAULT_TOP_N = 10
DEFAULT_SEED = 10


@dataclass(frozen=True)
class Settings:
    """Neighbour search and weighting settings. Customize a preset with `dataclasses.replace`.

    Attributes:
        banding: LSH banding used to select candidate item pairs.
        threshold: Minimum Jaccard similarity between two items' user sets, inclusive.
        centering: `own` centres each side of a correlation on its own mean (Pearson). `active`
            centres both on the mean of the side being predicted, which also down-weights a
            neighbour whose ratings are consistently higher or lower.
        min_overlap: Minimum number of co-ratings required to compute a weight.
        k: Neighbourhood size for item-based prediction.
        target_in_neighbor_mean: Whether a neighbouring user's mean includes the target item.
        unknown_weights_take_places: Whether rated items without a weight count towards the top k,
            ranked as weight 1, so that users with many such items fall back to their mean rating.
        signed_item_weights: Whether negatively correlated items contribute; the prediction is
            then the absolute value of the weighted mean.
        clip: Optional range to clip predictions to.
    """

    banding: Banding = Banding(WIDE_HASHES, bands=7, rows=2)
    threshold: float = SIMILARITY_THRESHOLD
    centering: Centering = "own"
    min_overlap: int = 2
    k: int = 10
    target_in_neighbor_mean: bool = False
    unknown_weights_take_places: bool = False
    signed_item_weights: bool = False
    clip: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must lie in (0, 1], not {self.threshold}")
        if self.centering not in ("own", "active"):
            raise ValueError(
                f"centering must be 'own' or 'active', not {self.centering!r}"
            )
        if self.min_overlap < 2:
            raise ValueError("a correlation needs min_overlap of at least 2")
        if self.k < 1:
            raise ValueError("k must be at least 1")


TEXTBOOK = Settings()
CLASSIC = Settings(
    banding=Banding(NARROW_HASHES, bands=4, rows=2),
    centering="active",
    target_in_neighbor_mean=True,
    unknown_weights_take_places=True,
    signed_item_weights=True,
)
PRESETS = {"classic": CLASSIC, "textbook": TEXTBOOK}


def high_recall_banding(seed: int = DEFAULT_SEED) -> Banding:
    """Return LSH banding with a candidate probability of 96% at Jaccard 0.5 and 2% at 0.1."""
    return Banding(SeededHashes(size=72, seed=seed), bands=24, rows=3)


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for ALS matrix factorization.

    Attributes:
        rank: Number of latent factors per user and item.
        iterations: Number of iterations. Each refits all items and then all users.
        reg: L2 regularization strength, scaled by the rating count of each user or item.
        seed: Random seed for factor initialization.
        implicit: Use implicit feedback: model whether a pair is rated instead of its rating.
        alpha: Extra confidence in a rated pair over an unrated one, for implicit models.
    """

    rank: int = 10
    iterations: int = 7
    reg: float = 0.1
    seed: int = DEFAULT_SEED
    implicit: bool = False
    alpha: float = 20.0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError("rank, iterations and reg must be positive")
