"""Hyperparameter search over five classifier families, with every trial logged."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.voting import VotingRule
from tallyhouse.models.fitting import (
    with_nominal_metadata,
    positive_probability,
    prepare_training_data,
)
from tallyhouse.models.store import ModelStore
from tallyhouse.models.trials import ParamRange, sample_trials
from tallyhouse.operators.metrics import compute_binary_metrics
from tallyhouse.operators.ranking import first_per_key, top_k_overall
from tallyhouse.operators.splits import SPLIT_COLUMN, with_split
from tallyhouse.plans.churn.ensemble import VOTING_RULES, Ensemble
from tallyhouse.plans.churn.inputs import KEY_COLUMN, LABEL_COLUMN, SEED, FeatureEncoder
from tallyhouse.session import side_by_side
from tallyhouse.sources.tables import small_frame
from tallyhouse.sources.warehouse import Warehouse

RUNS_TABLE = "churn_runs"
BEST_MODELS = "churn_best_models"
METRIC_NAMES = ("f1", "precision", "recall", "accuracy", "roc_auc")
RUN_SCHEMA = "trial_no int, family string, settings string, " + ", ".join(
    f"val_{metric} double" for metric in METRIC_NAMES
)

VALIDATION_FRACTIONS = {"fit": 0.8, "validate": 0.2}

# boosted_a uses deeper trees with feature subsampling; boosted_b uses a higher learning rate and
# shallow trees with row subsampling.
ESTIMATORS = {
    "decision_tree": partial(DecisionTreeClassifier, seed=SEED, minInstancesPerNode=20),
    "logistic_regression": partial(LogisticRegression, family="binomial", maxIter=25),
    "random_forest": partial(RandomForestClassifier, seed=SEED, minInstancesPerNode=10),
    "boosted_a": partial(
        GBTClassifier, seed=SEED, minInstancesPerNode=20, featureSubsetStrategy="0.5"
    ),
    "boosted_b": partial(GBTClassifier, seed=SEED, subsamplingRate=0.8),
}

# ``cutoff`` is the probability threshold for predicting churn. Churners are the minority class,
# so F1 peaks at a threshold below 0.5. All other hyperparameters are passed to the estimator.
THRESHOLD_RANGE = ParamRange(0.3, 0.44)
SEARCH_SPACE = {
    "boosted_a": {
        "maxDepth": ParamRange(3, 5),
        "maxIter": ParamRange(10, 40),
        "stepSize": ParamRange(0.08, 0.4, log=True),
        "cutoff": THRESHOLD_RANGE,
    },
    "boosted_b": {
        "maxDepth": ParamRange(1, 3),
        "maxIter": ParamRange(15, 60),
        "stepSize": ParamRange(0.15, 0.6, log=True),
        "cutoff": THRESHOLD_RANGE,
    },
    "random_forest": {
        "maxDepth": ParamRange(5, 10),
        "numTrees": ParamRange(20, 60),
        "cutoff": THRESHOLD_RANGE,
    },
    "logistic_regression": {
        "regParam": ParamRange(1e-4, 0.1, log=True),
        "elasticNetParam": ParamRange(0.0, 1.0),
        "cutoff": THRESHOLD_RANGE,
    },
    "decision_tree": {"maxDepth": ParamRange(4, 9), "cutoff": THRESHOLD_RANGE},
}
TRIALS_PER_FAMILY = 4
ALLOWED_TRIALS = range(2, 201)
# Each running trial caches its own copy of the training data, at about 500 bytes per row. Data that
# spills to disk is re-read on every iteration.
CACHED_ROWS_PER_CORE = 1_000_000

SearchSpace = Mapping[str, Mapping[str, ParamRange]]


@dataclass(frozen=True)
class Trial:
    """A fitted model with its hyperparameters and validation metrics."""

    family: str
    settings: Mapping[str, float]
    model: ClassificationModel
    scores: Mapping[str, float]


def search_models(
    warehouse: Warehouse,
    train: DataFrame,
    trials_per_family: int = TRIALS_PER_FAMILY,
    search_space: SearchSpace = SEARCH_SPACE,
    parallelism: int = 10,
    seed: int = SEED,
) -> Ensemble:
    """Sample and run trials, log them to ``churn_runs``, and save each family's best model.

    All trials are validated on the same random 20% of ``train``. The returned ensemble has a
    ``best_model`` rule that uses only the best family, plus each standard voting rule whose
    families were all searched. Up to ``parallelism`` trials run concurrently, or fewer if their
    cached data would put too much pressure on executor memory.
    """
    if trials_per_family not in ALLOWED_TRIALS:
        raise ValueError(
            f"A family takes {ALLOWED_TRIALS[0]} to {ALLOWED_TRIALS[-1]} trials"
        )
    candidates = [
        (family, params)
        for family, ranges in search_space.items()
        for params in sample_trials(ranges, trials_per_family, seed)
    ]
    split_df = with_split(
        train.drop(SPLIT_COLUMN), [KEY_COLUMN], VALIDATION_FRACTIONS, seed + 1
    )
    encoder = FeatureEncoder.fit(split_df.where(f"{SPLIT_COLUMN} = 'fit'"))
    trials = _run_trials(split_df, encoder, candidates, parallelism)
    rows = [
        (
            trial_no,
            trial.family,
            json.dumps(trial.settings),
            *map(trial.scores.get, METRIC_NAMES),
        )
        for trial_no, trial in enumerate(trials, start=1)
    ]
    runs = small_frame(warehouse.spark, rows, RUN_SCHEMA).coalesce(1)
    best_runs = select_best_runs(warehouse.replace_table(RUNS_TABLE, runs)).collect()
    members = {run.family: trials[run.trial_no - 1].model for run in best_runs}
    rules = {
        "best_model": VotingRule(
            tuple(run.family for run in best_runs if run.is_best), 1
        )
    }
    rules |= {
        name: rule
        for name, rule in VOTING_RULES.items()
        if members.keys() >= {*rule.voters}
    }
    ensemble = Ensemble(encoder, members, rules)
    ensemble.save(ModelStore(warehouse), BEST_MODELS)
    return ensemble


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest validation F1 per family, and flag the best overall."""
    runs_with_counts = runs.selectExpr(
        "*", "int(count(*) OVER (PARTITION BY family)) AS trial_count"
    )
    best_runs = first_per_key(runs_with_counts, ["family"], ["val_f1 DESC", "trial_no"])
    ranked = top_k_overall(
        best_runs, ["val_f1 DESC", "family"], len(ESTIMATORS), "place"
    )
    return ranked.selectExpr(
        "family",
        "trial_count",
        "* EXCEPT (family, trial_count, place)",
        "place = 1 AS is_best",
    )


def _run_trials(
    split_df: DataFrame,
    encoder: FeatureEncoder,
    candidates: Sequence[tuple[str, Mapping[str, float]]],
    parallelism: int,
) -> list[Trial]:
    def encode(df: DataFrame) -> DataFrame:
        return encoder.transform(df).select(
            with_nominal_metadata(F.col(LABEL_COLUMN), LABEL_COLUMN, 2), "features"
        )

    train_df, validation_df = (
        prepare_training_data(
            split_df.where(f"{SPLIT_COLUMN} = '{split_name}'"), [KEY_COLUMN], encode
        )
        for split_name in VALIDATION_FRACTIONS
    )

    def run_trial(family: str, params: Mapping[str, float]) -> Trial:
        estimator_params = dict(params)
        threshold = estimator_params.pop("cutoff", 0.5)
        estimator = ESTIMATORS[family](
            labelCol=LABEL_COLUMN, **estimator_params
        ).setThresholds([1 - threshold, threshold])
        model = estimator.fit(train_df)
        predictions = model.transform(validation_df).withColumn(
            "probability", positive_probability()
        )
        scores = compute_binary_metrics(
            predictions, LABEL_COLUMN, "prediction", "probability"
        ).first()
        return Trial(family, params, model, scores.asDict())

    trial_fns = [partial(run_trial, family, params) for family, params in candidates]
    spark = split_df.sparkSession
    max_cached_copies = (
        CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // train_df.count()
    )
    # A second concurrent trial keeps the cores busy between iterations of the first.
    return side_by_side(spark, trial_fns, min(parallelism, max(2, max_cached_copies)))
