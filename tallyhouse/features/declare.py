"""Declarative features: defined once, expanded over lists of values and computed in one pass.

sales = Feature("sales", "net_paid", filters=["net_paid > 0"], fallback=0, aggregate="sum")
grid = sales.multiply("category", ["Music", "Home"]).multiply("month_id", [200011, 200012])
compute_features(lines, ["customer_id"], grid + grid.stats("sales"))
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import row_max, row_mean, row_min, row_stdev
from tallyhouse.functions.sql import Value, identifier, literal

COUNT_DISTINCT = "count_distinct"
ROW_STATS = {"min": row_min, "max": row_max, "avg": row_mean, "stdev": row_stdev}


@dataclass(frozen=True)
class Feature:
    """The definition of a single feature column.

    A row contributes ``value`` if it passes all ``filters``, else ``fallback``. Values and filters
    are SQL strings or columns, and a value may also be another feature.

    ``aggregate`` combines a group's rows. It is the name of a SQL aggregate, ``count_distinct``, a
    SQL template such as ``"percentile({}, 0.9)"``, or a Python function that aggregates a column.
    The function may be a grouped pandas or Arrow UDF, which loads a whole group into memory.
    Without an aggregate, the feature is derived row by row after the aggregation, and may reference
    previously declared features by name.
    """

    name: str
    value: str | Column | Feature
    filters: Sequence[str | Column] = ()
    fallback: Value = None
    aggregate: str | Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        filters = (
            (self.filters,)
            if isinstance(self.filters, str | Column)
            else tuple(self.filters)
        )
        object.__setattr__(self, "filters", filters)

    def where(self, condition: str | Column, name: str) -> Feature:
        """Return a copy of this feature with an additional filter and a new name."""
        return replace(self, name=name, filters=(*self.filters, condition))

    def multiply(self, column: str, values: Iterable[Value]) -> FeatureSet:
        """Expand into one feature per value, each filtered by null-safe equality on ``column``.

        The value becomes a lowercase name suffix: ``Direct debit`` gives ``<name>_direct_debit``.
        """
        return FeatureSet(
            self.where(
                f"{identifier(column)} <=> {literal(value)}",
                f"{self.name}_{_slug(value)}",
            )
            for value in values
        )

    @property
    def sql(self) -> str:
        """The feature as an embeddable SQL expression. Requires a definition in SQL strings only."""
        if not self._is_text:
            raise TypeError(f"Feature {self.name} is not declared in SQL text alone")
        condition = " AND ".join(f"({predicate})" for predicate in self.filters)
        value = self.value
        if condition and self.aggregate == COUNT_DISTINCT and self.fallback is None:
            # FILTER lets all distinct counts of the same value share one deduplication step.
            return f"count(DISTINCT {value}) FILTER (WHERE {condition})"
        if condition:
            value = f"if({condition}, {value}, {literal(self.fallback)})"
        if self.aggregate is None:
            return f"({value})"
        if self.aggregate == COUNT_DISTINCT:
            return f"count(DISTINCT {value})"
        if "{}" in self.aggregate:
            return self.aggregate.replace("{}", value)
        return f"{self.aggregate}({value})"

    @property
    def expression(self) -> Column:
        """The feature as an unaliased column."""
        if self._is_text:
            return F.expr(self.sql)
        value = _as_column(self.value)
        if self.filters:
            condition = reduce(and_, map(_as_column, self.filters))
            value = F.when(condition, value).otherwise(F.expr(literal(self.fallback)))
        if self.aggregate is None:
            return value
        if callable(self.aggregate):
            return self.aggregate(value)
        if self.aggregate == COUNT_DISTINCT:
            return F.count_distinct(value)
        if "{}" in self.aggregate:
            raise TypeError(
                f"Feature {self.name} has columns, so it needs a function, not a template"
            )
        return F.call_function(self.aggregate, value)

    @property
    def column(self) -> Column:
        """The expression aliased to the feature name."""
        return self.expression.alias(self.name)

    @property
    def aggregates_in_python(self) -> bool:
        return hasattr(self.aggregate, "evalType")

    @property
    def _is_text(self) -> bool:
        return all(
            isinstance(part, str)
            for part in (self.value, *self.filters, self.aggregate or "")
        )


class FeatureSet:
    """An ordered collection of uniquely named features that supports selection by name."""

    def __init__(self, features: Iterable[Feature] = ()) -> None:
        feature_list = list(features)
        name_counts = Counter(feature.name.lower() for feature in feature_list)
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(f"Feature names occur more than once: {duplicates}")
        self._features = {feature.name: feature for feature in feature_list}

    def __iter__(self) -> Iterator[Feature]:
        return iter(self._features.values())

    def __len__(self) -> int:
        return len(self._features)

    def __getitem__(self, name: str) -> Feature:
        return self._features[name]

    def __add__(self, other: Iterable[Feature]) -> FeatureSet:
        return FeatureSet([*self, *other])

    @property
    def names(self) -> list[str]:
        return list(self._features)

    def pick(self, *names: str) -> FeatureSet:
        """Select the named features, in the order given."""
        return FeatureSet(self[name] for name in names)

    def multiply(self, column: str, values: Sequence[Value]) -> FeatureSet:
        """Expand every feature over ``values``, producing their Cartesian product."""
        return FeatureSet(
            variant for base in self for variant in base.multiply(column, values)
        )

    def stats(
        self, prefix: str, stat_names: Iterable[str] = tuple(ROW_STATS)
    ) -> FeatureSet:
        """Derive the row-wise min, max, avg or stdev of these features, ignoring nulls."""
        columns = [identifier(name) for name in self.names]
        return FeatureSet(
            Feature(f"{prefix}_{stat}", ROW_STATS[stat](columns)) for stat in stat_names
        )


@dataclass(frozen=True)
class FeatureGroups:
    """Feature sets keyed by name, such as one set of monthly features per category."""

    groups: Mapping[str, FeatureSet]

    def flatten(self) -> FeatureSet:
        return sum(self.groups.values(), FeatureSet())

    def stats(self, stat_names: Sequence[str] = tuple(ROW_STATS)) -> FeatureGroups:
        """Derive row-wise statistics for each group, prefixed with the group name."""
        return FeatureGroups(
            {name: group.stats(name, stat_names) for name, group in self.groups.items()}
        )


def compute_features(
    df: DataFrame, keys: Sequence[str | Column | Feature], features: FeatureSet
) -> DataFrame:
    """Aggregate by ``keys`` in one pass, then add the derived features.

    Without aggregate features, there is no shuffle and all rows and columns are preserved. A key is
    a column name, a column, or a feature, which groups by an expression under a new name.
    """
    agg_features = [feature for feature in features if feature.aggregate]
    derived_features = [feature for feature in features if not feature.aggregate]
    if agg_features:
        df = _aggregate(df, list(map(_key_column, keys)), agg_features)
    if not derived_features:
        return df
    derived_names = {feature.name for feature in derived_features}
    passthrough_cols = [
        identifier(name) for name in df.columns if name not in derived_names
    ]
    return df.select(
        *passthrough_cols, *(feature.column for feature in derived_features)
    )


def _aggregate(df: DataFrame, keys: list[Column], features: list[Feature]) -> DataFrame:
    udf_aggs = [feature.column for feature in features if feature.aggregates_in_python]
    builtin_aggs = [
        feature.column for feature in features if not feature.aggregates_in_python
    ]
    if not (udf_aggs and builtin_aggs):
        return df.groupBy(*keys).agg(*udf_aggs, *builtin_aggs)
    # Spark cannot mix Python UDFs and built-in aggregates in one aggregation.
    left = df.groupBy(*keys).agg(*builtin_aggs).alias("built_in")
    right = df.groupBy(*keys).agg(*udf_aggs).alias("in_python")
    join_keys = list(map(identifier, left.columns[: len(keys)]))
    join_condition = (
        " AND ".join(f"built_in.{name} <=> in_python.{name}" for name in join_keys)
        or "true"
    )
    return left.join(right, F.expr(join_condition), "left").select(
        *(f"built_in.{name}" for name in join_keys),
        *(identifier(feature.name) for feature in features),
    )


def _key_column(key: str | Column | Feature) -> Column:
    if isinstance(key, Feature):
        return key.column
    return F.col(identifier(key)) if isinstance(key, str) else key


def _as_column(part: str | Column | Feature) -> Column:
    if isinstance(part, Feature):
        return part.expression
    return F.expr(part) if isinstance(part, str) else part


def _slug(value: Value) -> str:
    return re.sub(r"\W+", "_", str(value)).lower()
