"""Churn queries over the ``subscribers`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features import Feature, compute_features
from tallyhouse.operators.metrics import classification_report
from tallyhouse.plans.churn import search
from tallyhouse.plans.churn.ensemble import (
    ALL_FAMILIES,
    TREE_FAMILIES,
    VOTING_RULES,
    Ensemble,
)
from tallyhouse.plans.churn.inputs import KEY_COLUMN, LABEL_COLUMN, label_and_split
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.warehouse import Warehouse

PACKAGED_ENSEMBLE = "churn_ensemble"
PAYMENT_METHODS = ("Invoice", "Card", "Direct debit", "Transfer")
PREDICTORS = ("best_model", *VOTING_RULES)


def payment_one_hot(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """One-hot encode each subscriber's payment method, with one column per entry in ``methods``."""
    one_hot_features = Feature("payment", "1", fallback=0).multiply(
        "payment_method", methods
    )
    subscribers = _load_subscribers(spark, data_dir).selectExpr(
        KEY_COLUMN, "payment_method"
    )
    return compute_features(subscribers, [], one_hot_features)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's 0/1 churn label and assignment in a 90/10 train/test split."""
    return label_and_split(_load_subscribers(spark, data_dir)).selectExpr(
        KEY_COLUMN, LABEL_COLUMN, "split_name"
    )


def model_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    trials: int = search.TRIALS_PER_FAMILY,
) -> DataFrame:
    """Tune five classifier families with ``trials`` runs each; save and list the best per family."""
    warehouse = warehouse or Warehouse.scratch(spark, "churn")
    _run_model_search(warehouse, data_dir, trials)
    return search.select_best_runs(warehouse.table(search.RUNS_TABLE)).drop("trial_no")


def _load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "subscribers")


def _run_model_search(warehouse: Warehouse, data_dir: str, trials: int) -> Ensemble:
    subscribers = label_and_split(_load_subscribers(warehouse.spark, data_dir))
    return search.search_models(
        warehouse, subscribers.where("split_name = 'train'"), trials
    )
