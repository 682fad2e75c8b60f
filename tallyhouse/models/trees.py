"""Regression trees over numeric and categorical columns, with support for missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
    RegressionModel,
)
from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import hash_bucket
from tallyhouse.functions.sql import (
    exprs,
    identifier,
    is_finite,
    literal,
    aliased_columns,
)
from tallyhouse.models.boosting import fit_boosted, predict_boosted
from tallyhouse.models.categories import CategoryEncoding, fit_category_encodings
from tallyhouse.models.fitting import dense_vector
from tallyhouse.models.store import ModelStore, SavedModel

# Sentinel for missing numeric values. It is below all real values, so one split isolates them.
MISSING = -1e30
NUMERIC_BINS = 128
MAX_WEIGHTED_GROUPS = 16


@dataclass(frozen=True)
class TreeInputs:
    """The numeric columns and categorical encodings used as model features.

    A numeric column with ``edges`` is encoded as its bin index: the count of edges below the value.
    """

    numbers: Sequence[str]
    categories: Mapping[str, CategoryEncoding]
    edges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def learn(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> TreeInputs:
        return cls(list(numeric_cols), fit_category_encodings(df, categorical_cols))

    def binned(self, df: DataFrame) -> TreeInputs:
        """Return a copy with quantile bin edges from ``df``, at the trees' own bin resolution."""
        columns = map(identifier, self.numbers)
        finite_df = df.selectExpr(
            *(f"if({is_finite(c)}, {c}, NULL) AS {c}" for c in columns)
        )
        probabilities = [i / (self.bins - 1) for i in range(1, self.bins - 1)]
        quantiles = finite_df.approxQuantile(list(self.numbers), probabilities, 1e-4)
        edges = {
            name: sorted(set(values))
            for name, values in zip(self.numbers, quantiles, strict=True)
        }
        return replace(self, edges=edges)

    @property
    def bins(self) -> int:
        """The number of bins, large enough to give every category its own."""
        return max(
            [NUMERIC_BINS, *(encoding.size for encoding in self.categories.values())]
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with nominal metadata so trees use categorical splits."""
        numeric_exprs = [self._value(name) for name in self.numbers]
        sizes = {
            encoding.number(name): max(2, encoding.size)
            for name, encoding in self.categories.items()
        }
        return df.select("*", dense_vector(numeric_exprs, "features", sizes))

    def _value(self, name: str) -> str:
        column = identifier(name)
        value = (
            _bin_index_sql(column, self.edges[name]) if name in self.edges else column
        )
        return f"if({is_finite(column)}, {value}, {literal(MISSING)})"


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble and its feature encoding."""

    inputs: TreeInputs
    trees: RegressionModel

    @classmethod
    def fit(
        cls,
        estimator: GBTRegressor | RandomForestRegressor,
        inputs: TreeInputs,
        encoded_df: DataFrame,
    ) -> TreeModel:
        """Fit on a DataFrame whose ``features`` column was built by ``inputs``."""
        estimator = estimator.copy({estimator.maxBins: inputs.bins})
        if isinstance(estimator, GBTRegressor):
            return cls(inputs, fit_boosted(estimator, encoded_df))
        return cls(inputs, estimator.fit(encoded_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, including for rows with missing values or unseen categories."""
        encoded_df = self.inputs.with_features(df)
        if isinstance(self.trees, GBTRegressionModel):
            return predict_boosted(self.trees, encoded_df).drop("features")
        return self.trees.transform(encoded_df).drop("features")

    def predict_pooled(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but score each distinct feature vector only once."""
        encoded_df = self.inputs.with_features(df)
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        distinct_df = (
            encoded_df.select("features").distinct().repartition(num_partitions)
        )
        return encoded_df.join(self.trees.transform(distinct_df), "features").drop(
            "features"
        )

    def save(self, store: ModelStore, name: str, **details: object) -> None:
        store.save(name, {"trees": self.trees}, {**asdict(self.inputs), **details})

    @classmethod
    def from_saved(cls, saved: SavedModel) -> TreeModel:
        encodings = {
            name: CategoryEncoding(**params)
            for name, params in saved.details["categories"].items()
        }
        inputs = TreeInputs(
            saved.details["numbers"], encodings, saved.details.get("edges", {})
        )
        return cls(inputs, saved.parts["trees"])


def aggregate_to_weighted_rows(
    encoded_df: DataFrame, key: str, rows_per_group: float
) -> DataFrame:
    """Group rows with identical ``features``, with the mean ``label`` and row count as ``weight``.

    Trees cannot distinguish such rows, so under squared error grouping preserves every split's
    gain. Frequent feature vectors are hashed by ``key`` into several groups, so a bootstrap sample
    rarely drops them entirely.
    """
    num_groups = (
        f"ceil(sum(weight) OVER (PARTITION BY features) / {literal(rows_per_group)})"
    )
    return (
        encoded_df.groupBy(
            "features", *aliased_columns(lot=hash_bucket(MAX_WEIGHTED_GROUPS, key))
        )
        .agg(*aliased_columns(total="sum(label)", weight="count(*)"))
        .withColumns(exprs(lot=f"lot % {num_groups}"))
        .groupBy("features", "lot")
        .agg(
            *aliased_columns(
                label="sum(total) / sum(weight)", weight="double(sum(weight))"
            )
        )
    )


def _bin_index_sql(value: str, edges: Sequence[float], offset: int = 0) -> str:
    """Return a SQL expression that finds the bin index by binary search over sorted edges."""
    if not edges:
        return f"{offset}D"
    mid = len(edges) // 2
    low = _bin_index_sql(value, edges[:mid], offset)
    high = _bin_index_sql(value, edges[mid + 1 :], offset + mid + 1)
    return f"if({value} <= {literal(edges[mid])}, {low}, {high})"
