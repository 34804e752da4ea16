"""Column vocabularies and job settings.

The names below are the data model: the eight food categories, the basket
shares, the 51 shopper features in model order and the size classes. Job
settings are frozen dataclasses whose defaults are the standard settings of
the feature, clustering, factor and model jobs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

# The eight food categories of the aisle category map, in column order.
CATEGORIES = ("prepared", "dairy", "gluten", "snack", "meat", "fish", "beverage", "veg")

# Line flags that are averaged into shares: categories first, then the product
# and line flags.  This is the column order of a basket row.
LINE_FLAGS = CATEGORIES + ("reordered", "organic", "popular")

# The same shares in the column order of an order-type profile.
PROFILE_SHARES = ("reordered", "organic", "popular") + CATEGORIES

# Order-type profile columns summarised by their most common value.
PROFILE_MODES = ("order_dow", "order_hour_of_day", "days_since_prior_order", "order_size")

# Size classes of an order's line count: bins closed on the right, (lo, hi].
SIZE_CLASSES = (("small", 0, 5), ("medium", 5, 10), ("large", 10, 20), ("xl", 20, 10000))

# Order columns carried by a basket, after its shares.
ORDER_COLUMNS = (
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)

# Basket columns dropped before clustering.
BASKET_METADATA = (
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "eval_set",
    "order_number",
    "user_id",
    "size_cat",
)

# The twelve clustering inputs of a basket.
CLUSTER_COLUMNS = LINE_FLAGS + ("order_size",)

DOW_COLUMNS = tuple(f"n_dow_{d}" for d in range(7))
HOD_COLUMNS = tuple(f"n_hod_{h}" for h in range(24))
SIZE_STAT_COLUMNS = ("order_size_mean", "order_size_std", "order_size_amax", "order_size_amin")
SIZE_CLASS_COLUMNS = tuple(name for name, _, _ in SIZE_CLASSES)
COMPOSITION_COLUMNS = ("days_since_prior_order", "reordered", "organic", "popular") + CATEGORIES

# The 51 shopper features in model order.
SHOPPER_FEATURES = (
    DOW_COLUMNS + HOD_COLUMNS + SIZE_STAT_COLUMNS + SIZE_CLASS_COLUMNS + COMPOSITION_COLUMNS
)

# Names of the four latent shopper factors, in factor order.
FACTOR_NAMES = ("habit", "frequency", "health", "time")

# English weekday names, order_dow 0 (Sunday) to 6.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Text shown for an order type without a description.
NO_DESCRIPTION = "No description available yet"

# Diet switches of a what-if shopper and the feature shifts they add, in z units.
DIET_SHIFTS = {
    "veg_diet": {"veg": 2.0, "meat": -2.0, "fish": -2.0},
    "gf": {"gluten": -2.0},
    "xlac": {"dairy": -2.0},
    "jon": {"meat": 2.0, "fish": 2.0, "snack": -2.0},
}


@dataclass(frozen=True)
class KMeansConfig:
    k: int = 8
    seed: int = 903
    max_iter: int = 300
    tol: float = 0.0


@dataclass(frozen=True)
class MixtureConfig:
    n_components: int = 6
    covariance_type: str = "full"
    seed: int = 903
    reg_covar: float = 1e-6
    tol: float = 1e-3
    max_iter: int = 100
    init_steps: int = 10


@dataclass(frozen=True)
class FeatureConfig:
    """Settings of the feature job. ``seed`` is that of k-means; the mixture has its own."""

    top_n: int = 7
    size_classes: tuple = SIZE_CLASSES
    categories: tuple = CATEGORIES
    cluster_method: str = "gmm"
    scale_clusters: bool = True
    seed: int = 903
    mixture: MixtureConfig = MixtureConfig()

    @property
    def shopper_features(self) -> tuple:
        """The shopper features in model order, with these size classes."""
        classes = tuple(name for name, _, _ in self.size_classes)
        return DOW_COLUMNS + HOD_COLUMNS + SIZE_STAT_COLUMNS + classes + COMPOSITION_COLUMNS

    @classmethod
    def from_json(cls, text: str) -> "FeatureConfig":
        """Settings by name, as in the fields; ones left out keep their defaults, unknown ones are an error."""
        given = json.loads(text)
        if "size_classes" in given:
            given["size_classes"] = tuple((name, low, high) for name, low, high in given["size_classes"])
        if "categories" in given:
            given["categories"] = tuple(given["categories"])
        return cls(**given | {"mixture": MixtureConfig(**given.get("mixture", {}))})


@dataclass(frozen=True)
class FactorConfig:
    n_factors: int = 4
    names: tuple = FACTOR_NAMES
    seed: int = 903
    tol: float = 0.01
    max_iter: int = 1000


@dataclass(frozen=True)
class ModelConfig:
    model: str = "linear_svc"
    test_size: float = 0.25
    seed: int = 903
    weighted: bool = True
    n_classes: int = 6
    params: dict = field(default_factory=dict)


# Settings of the random forest family.
FOREST_DEFAULTS = {
    "numTrees": 683,
    "maxDepth": 30,
    "featureSubsetStrategy": "sqrt",
    "minInstancesPerNode": 2,
    "bootstrap": False,
}

# Settings of the boosted trees family.
BOOSTING_DEFAULTS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "featureSubsetStrategy": "sqrt"}
