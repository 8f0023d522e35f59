"""Constants and tunable parameters of the shipment domain.

The defaults are the values the cleaning, feature, label and serving
definitions use; each parameter object is frozen so a job cannot change them
by accident.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six fields of a shipment event, in the order of the processed zone.
EVENT_FIELDS = ("order_id", "warehouse", "customer_zip", "weight_kg", "carrier", "event_time")

# Origin warehouses and carriers that the parcel network knows.
KNOWN_WAREHOUSES = ("NEW_YORK", "LOS_ANGELES", "SAN_JOSE", "DALLAS", "MIAMI")
KNOWN_CARRIERS = ("UPS", "FEDEX", "USPS", "DHL")

# The eight model inputs, in the order the models are fitted on, and the target.
MODEL_FEATURES = (
    "weight_kg",
    "distance_proxy",
    "is_heavy",
    "is_east_coast",
    "carrier_encoded",
    "warehouse_encoded",
    "event_hour",
    "event_dayofweek",
)
TARGET = "delivery_days"


@dataclass(frozen=True)
class CleaningDefaults:
    """Values that cleaning writes where a category or ZIP is missing."""

    warehouse: str = "UNKNOWN"
    carrier: str = "UNKNOWN"
    customer_zip: str = "00000"

    def as_dict(self) -> dict[str, str]:
        return {"warehouse": self.warehouse, "customer_zip": self.customer_zip, "carrier": self.carrier}


@dataclass(frozen=True)
class TrainingFeatureParams:
    """Feature definitions used when building the analytics zone."""

    # weight_bucket: below 1 very_light, below 5 light, below 10 medium, else heavy
    bucket_edges: tuple[float, float, float] = (1.0, 5.0, 10.0)
    bucket_names: tuple[str, str, str, str] = ("very_light", "light", "medium", "heavy")
    distance_origin: int = 95000
    heavy_threshold: float = 7.0
    east_coast: tuple[str, ...] = ("NEW_YORK", "MIAMI")


@dataclass(frozen=True)
class ServingFeatureParams:
    """Feature definitions of the request path (serving feature set)."""

    # weight_bucket: [0, 2] light, (2, 5] medium, (5, 10] heavy, otherwise NULL
    bucket_edges: tuple[float, float, float, float] = (0.0, 2.0, 5.0, 10.0)
    bucket_names: tuple[str, str, str] = ("light", "medium", "heavy")
    distance_modulus: int = 100
    heavy_threshold: float = 5.0
    east_coast: tuple[str, ...] = ("NEW_YORK", "MIAMI")
    # Dictionary codes of the request path; any other spelling has no code.
    carrier_codes: tuple[tuple[str, int], ...] = (("UPS", 0), ("FEDEX", 1), ("DHL", 2))
    warehouse_codes: tuple[tuple[str, int], ...] = (
        ("NEW_YORK", 0),
        ("LOS_ANGELES", 1),
        ("MIAMI", 2),
        ("SAN_JOSE", 3),
    )


@dataclass(frozen=True)
class LabelParams:
    """Terms of the synthetic delivery_days label.

    delivery_days = base + weight effect + carrier effect
                    + distance_rate * distance_proxy + weekday effect + noise
    """

    base: float = 1.5
    # weight effect: below 2 -> 0.5, below 5 -> 1.0, below 8 -> 1.5, otherwise 2.0
    weight_edges: tuple[float, float, float] = (2.0, 5.0, 8.0)
    weight_effects: tuple[float, float, float, float] = (0.5, 1.0, 1.5, 2.0)
    # carrier effect by exact carrier name; any other value gets carrier_default
    carrier_effects: tuple[tuple[str, float], ...] = (("FEDEX", 1.0), ("UPS", 1.2), ("DHL", 1.4))
    carrier_default: float = 1.3
    distance_rate: float = 1.3
    # weekday effect: Spark day numbers 5 and 6 (Thursday, Friday) are slow
    slow_days: tuple[int, ...] = (5, 6)
    slow_effect: float = 0.8
    normal_effect: float = 0.4
    noise_scale: float = 0.7
    noise_salt: str = "noise:42"


@dataclass(frozen=True)
class SplitParams:
    """Repeatable holdout split keyed on the event id."""

    test_fraction: float = 0.2
    salt: str = "split:42"


@dataclass(frozen=True)
class ModelParams:
    """Settings of the three candidate regressors, in declaration order."""

    tree_max_depth: int = 6
    forest_trees: int = 200
    forest_max_depth: int = 10
    seed: int = 42
    # Trees bin continuous features; 1024 bins approach exhaustive split search.
    max_bins: int = 1024
    candidates: tuple[str, ...] = field(default=("linear_regression", "decision_tree", "random_forest"))
