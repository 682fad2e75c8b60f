"""An ensemble of classifiers that share a feature encoder, and its voting rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import ClassificationModel
from pyspark.sql import DataFrame

from tallyhouse.functions.voting import VotingRule
from tallyhouse.models.store import ModelStore
from tallyhouse.plans.churn.inputs import FeatureEncoder

BOOSTED_FAMILIES = ("boosted_a", "boosted_b")
TREE_FAMILIES = ("decision_tree", "random_forest", *BOOSTED_FAMILIES)
ALL_FAMILIES = (
    "decision_tree",
    "logistic_regression",
    "random_forest",
    *BOOSTED_FAMILIES,
)

# Ordered from strictest to most lenient: each rule's positives include those of the previous rule.
VOTING_RULES = {
    "ensemble_all": VotingRule(ALL_FAMILIES, needed=4),
    "ensemble_top4": VotingRule(TREE_FAMILIES, needed=3),
    "ensemble_top3": VotingRule(("random_forest", *BOOSTED_FAMILIES), needed=2),
    "ensemble_top2": VotingRule(BOOSTED_FAMILIES, needed=1),
}


def with_ensemble_predictions(
    predictions: DataFrame, rules: Mapping[str, VotingRule]
) -> DataFrame:
    """Add one 0/1 column per voting rule, computed from the member prediction columns."""
    return predictions.selectExpr(
        "*", *(f"{r.outcome} AS {name}" for name, r in rules.items())
    )


@dataclass(frozen=True)
class Ensemble:
    """A feature encoder with named classifiers and voting rules, saved and loaded as a unit."""

    encoder: FeatureEncoder
    members: Mapping[str, ClassificationModel]
    rules: Mapping[str, VotingRule]

    def majority_of(self, names: Sequence[str]) -> Ensemble:
        """Return an ensemble of the named members whose ``prediction`` is a strict majority vote."""
        members = {name: self.members[name] for name in names}
        return Ensemble(
            self.encoder, members, {"prediction": VotingRule.majority(names)}
        )

    def predict(self, subscribers: DataFrame) -> DataFrame:
        """Add a 0/1 column for each member and each rule. Rows are encoded once for all members."""
        df = self.encoder.transform(subscribers)
        for name, model in self.members.items():
            param_map = {
                model.predictionCol: name,
                model.probabilityCol: f"{name}_probability",
                model.rawPredictionCol: f"{name}_raw",
            }
            df = model.transform(df, param_map)
        cast_exprs = (f"int({name}) AS {name}" for name in self.members)
        return with_ensemble_predictions(
            df.selectExpr(*subscribers.columns, *cast_exprs), self.rules
        )

    def save(self, store: ModelStore, name: str) -> None:
        rules = {column: asdict(rule) for column, rule in self.rules.items()}
        store.save(
            name, self.members, {"encoder": asdict(self.encoder), "rules": rules}
        )

    @classmethod
    def load(cls, store: ModelStore, name: str, version: int | None = None) -> Ensemble:
        saved = store.load(name, version)
        rules = {
            column: VotingRule(tuple(rule["voters"]), rule["needed"])
            for column, rule in saved.details["rules"].items()
        }
        return cls(
            FeatureEncoder.from_dict(saved.details["encoder"]), saved.parts, rules
        )
