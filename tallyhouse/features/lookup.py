"""Feature lookups by key, shared by training and scoring."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tallyhouse.features.store import FeatureStore
from tallyhouse.functions.sql import identifier


@dataclass(frozen=True)
class FeatureLookup:
    """Fetch ``features`` from ``table`` by joining its primary key to the input columns ``keys``."""

    table: str
    features: Sequence[str]
    keys: Sequence[str]


@dataclass(frozen=True)
class TrainingSet:
    """The specification of a model's input, saved with the model so scoring can reproduce it."""

    lookups: Sequence[FeatureLookup]
    label: str
    exclude: Sequence[str] = ()

    def look_up(self, store: FeatureStore, df: DataFrame) -> DataFrame:
        """Left join all features onto ``df``. Null or unmatched keys get null features.

        Lookups with the same table and keys share a join. Feature table keys are unique, so joins
        never fan out, and ``df`` is on the side of the join where Spark can split skewed partitions.
        """
        features_by_join = defaultdict(list)
        for lookup in self.lookups:
            features_by_join[lookup.table, tuple(lookup.keys)].extend(lookup.features)
        columns = [
            *df.columns,
            *(name for names in features_by_join.values() for name in names),
        ]
        if len(set(columns)) < len(columns):
            raise ValueError(f"A feature's name is already taken among {columns}")
        for (table, join_keys), features in features_by_join.items():
            key_pairs = zip(store.keys(table), join_keys, strict=True)
            aliased_keys = [
                f"{identifier(key)} AS {identifier(alias)}" for key, alias in key_pairs
            ]
            features_df = store.read(table).selectExpr(
                *aliased_keys, *map(identifier, features)
            )
            df = df.join(features_df, list(join_keys), "left")
        return df.selectExpr(*map(identifier, columns))

    def load(self, store: FeatureStore, df: DataFrame) -> DataFrame:
        """Join features onto the labeled ``df`` and drop the excluded columns."""
        if self.label not in df.columns:
            raise ValueError(f"The label {self.label} is not among {df.columns}")
        return self.look_up(store, df).drop(*self.exclude)

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, spec: Mapping) -> TrainingSet:
        lookups = [FeatureLookup(**lookup) for lookup in spec["lookups"]]
        return cls(lookups, spec["label"], spec["exclude"])
