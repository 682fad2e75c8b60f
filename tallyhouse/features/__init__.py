"""Declarative feature definitions, keyed feature tables and feature lookups."""

from tallyhouse.features.declare import (
    Feature,
    FeatureGroups,
    FeatureSet,
    compute_features,
)
from tallyhouse.features.lookup import FeatureLookup, TrainingSet
from tallyhouse.features.store import BadKeysError, FeatureStore

__all__ = [
    "BadKeysError",
    "Feature",
    "FeatureGroups",
    "FeatureLookup",
    "FeatureSet",
    "FeatureStore",
    "TrainingSet",
    "compute_features",
]
