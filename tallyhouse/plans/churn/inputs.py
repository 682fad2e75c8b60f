"""Labeling, train/test splitting and feature encoding for the subscriber table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import exprs, flag, is_finite, literal
from tallyhouse.models.categories import CategoryEncoding, fit_category_encodings
from tallyhouse.models.fitting import with_vector_metadata
from tallyhouse.operators.splits import with_split

KEY_COLUMN = "customer_id"
LABEL_COLUMN = "churn"
NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
CATEGORICAL_COLUMNS = (
    "partner",
    "dependents",
    "phone_service",
    "internet_service",
    "tech_support",
    "streaming_tv",
    "contract_type",
    "paperless_billing",
    "payment_method",
)

SPLIT_FRACTIONS = {"train": 0.9, "test": 0.1}
SEED = 42


def with_label(subscribers: DataFrame) -> DataFrame:
    """Replace ``churn_string`` with ``churn``: 1 for exactly ``Yes``, 0 for anything else."""
    is_churned = flag("churn_string = 'Yes'")
    return subscribers.selectExpr(
        "* EXCEPT (churn_string)", f"{is_churned} AS {LABEL_COLUMN}"
    )


def label_and_split(subscribers: DataFrame, seed: int = SEED) -> DataFrame:
    """Label the subscribers and randomly assign 10% of them to the test split."""
    return with_split(with_label(subscribers), [KEY_COLUMN], SPLIT_FRACTIONS, seed)


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes subscribers as feature vectors usable by every classifier family.

    Missing numeric values are imputed with the column mean. Every category seen in training is
    one-hot encoded, regardless of frequency. A missing category is encoded as all zeros.
    """

    means: Mapping[str, float]
    categories: Mapping[str, CategoryEncoding]

    @classmethod
    def fit(cls, train: DataFrame) -> FeatureEncoder:
        """Compute the column means and category encodings from the training data."""
        mean_exprs = (
            f"avg({name}) FILTER (WHERE {is_finite(name)})" for name in NUMERIC_COLUMNS
        )
        means = train.selectExpr(*mean_exprs).first()
        # Round to remove floating-point differences caused by the summation order across tasks.
        return cls(
            {
                name: round(mean or 0.0, 6)
                for name, mean in zip(NUMERIC_COLUMNS, means, strict=True)
            },
            fit_category_encodings(train, CATEGORICAL_COLUMNS),
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> FeatureEncoder:
        categories = {
            name: CategoryEncoding(**fields)
            for name, fields in data["categories"].items()
        }
        return cls(data["means"], categories)

    def transform(self, subscribers: DataFrame) -> DataFrame:
        """Add the ``features`` vector column.

        One-hot values are built with a higher-order function. Separate expressions would be inlined
        with the model calls into one generated method, too large for the JVM to compile.
        """
        numeric_exprs = [
            f"if({is_finite(name)}, {name}, {literal(mean)})"
            for name, mean in self.means.items()
        ]
        index_exprs = {
            f"_{name}": encoding.number(name)
            for name, encoding in self.categories.items()
        }
        one_hot_exprs = [
            f"transform(sequence(1, {encoding.size - 1}), number -> double(_{name} = number))"
            for name, encoding in self.categories.items()
            if encoding.size > 1
        ]
        values = F.concat(
            *map(F.expr, [f"array({', '.join(numeric_exprs)})", *one_hot_exprs])
        )
        size = len(numeric_exprs) + sum(
            encoding.size - 1 for encoding in self.categories.values()
        )
        features = with_vector_metadata(array_to_vector(values), "features", size)
        return (
            subscribers.withColumns(exprs(**index_exprs))
            .select("*", features)
            .drop(*index_exprs)
        )
