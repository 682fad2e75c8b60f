"""Fare models: gradient-boosted trees on stored features and a random forest with date holdout."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from tallyhouse.features import FeatureLookup, FeatureStore, TrainingSet
from tallyhouse.functions.sql import exprs, is_finite, literal
from tallyhouse.functions.time import TimeRange, ceil_epoch
from tallyhouse.models.fitting import MIN_ROWS_PER_TASK, prepare_training_data
from tallyhouse.models.store import ModelStore
from tallyhouse.models.trees import TreeInputs, TreeModel, aggregate_to_weighted_rows
from tallyhouse.operators.metrics import mean_squared_error
from tallyhouse.operators.splits import with_split
from tallyhouse.plans.taxi.tables import DROPOFF_TABLE, PICKUP_TABLE
from tallyhouse.plans.taxi.windows import (
    DROPOFF_STEP_MINUTES,
    DROPOFF_TIME,
    PICKUP_STEP_MINUTES,
    PICKUP_TIME,
)
from tallyhouse.session import checkpoint_dataframe, side_by_side
from tallyhouse.sources.warehouse import Warehouse

BOOSTED_MODEL = "fare_boosted_trees"
FOREST_MODEL = "fare_random_forest"
TRAINING_TABLE = "fare_training_rows"
HOLDOUT_TABLE = "fare_holdout_predictions"

LABEL = "fare_amount"
DISTANCE = "trip_distance"
ZIPS = ("pickup_zip", "dropoff_zip")
TRIP_INPUTS = (DISTANCE, *ZIPS)
LOOKUP_TIME_COLUMNS = ("rounded_pickup_datetime", "rounded_dropoff_datetime")

TRAINING_SET = TrainingSet(
    lookups=(
        FeatureLookup(
            PICKUP_TABLE.name,
            features=(
                "mean_fare_window_1h_pickup_zip",
                "count_trips_window_1h_pickup_zip",
            ),
            keys=("pickup_zip", "rounded_pickup_datetime"),
        ),
        FeatureLookup(
            DROPOFF_TABLE.name,
            features=("count_trips_window_30m_dropoff_zip", "dropoff_is_weekend"),
            keys=("dropoff_zip", "rounded_dropoff_datetime"),
        ),
    ),
    label=LABEL,
    exclude=LOOKUP_TIME_COLUMNS,
)
LOOKUP_FEATURES = tuple(
    name for lookup in TRAINING_SET.lookups for name in lookup.features
)

SPLIT_FRACTIONS = {"train": 0.75, "test": 0.25}
SEED = 123
# A tree of depth 5 has at most 32 leaves.
BOOSTING_PARAMS = {
    "maxIter": 100,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "lossType": "squared",
}
FOREST_PARAMS = {
    "numTrees": 300,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "all",
}
FOREST_DEPTHS = (4, 6, 8, 10)
# Tune depth on smaller forests. A deeper forest must improve the error by this relative tolerance.
TUNING_NUM_TREES = 15
DEPTH_ERROR_TOLERANCE = 0.02
# A forest trains all its trees in the same passes, so far fewer rows saturate a task.
MIN_FOREST_TRIPS_PER_TASK = 2000
# Above this row count, enough trips share binned features to make pre-aggregation worthwhile.
BINNING_ROW_THRESHOLD = 100_000
HEAVY_GROUP_FRACTION = 1e-4


def with_lookup_times(trips: DataFrame) -> DataFrame:
    """Replace pickup and drop-off times with lookup keys rounded up to a feature window end."""
    lookup_time_cols = exprs(
        rounded_pickup_datetime=ceil_epoch(PICKUP_TIME, PICKUP_STEP_MINUTES * 60),
        rounded_dropoff_datetime=ceil_epoch(DROPOFF_TIME, DROPOFF_STEP_MINUTES * 60),
    )
    return trips.withColumns(lookup_time_cols).drop(
        PICKUP_TIME, DROPOFF_TIME, "received_at"
    )


def training_set(store: FeatureStore, trips: DataFrame) -> DataFrame:
    """Join pickup and drop-off features to every trip, with nulls for unmatched lookups."""
    return TRAINING_SET.load(store, with_lookup_times(trips))


def train_boosted_model(
    store: FeatureStore, trips: DataFrame, seed: int = SEED, **params: int | float | str
) -> DataFrame:
    """Train gradient-boosted trees and save the model with its feature lookups.

    Trips with a finite fare are split 75/25 into train and test sets. ``params`` override
    ``BOOSTING_PARAMS``. Returns the split and prediction for each of those trips.
    """
    params = BOOSTING_PARAMS | params
    labeled_df = training_set(store, trips.where(is_finite(LABEL)))
    split_df = store.warehouse.replace_table(
        TRAINING_TABLE, with_split(labeled_df, ["trip_id"], SPLIT_FRACTIONS, seed)
    )
    train_df = split_df.where("split_name = 'train'")
    inputs = TreeInputs.learn(train_df, [DISTANCE, *LOOKUP_FEATURES], ZIPS)
    model = TreeModel.fit(
        GBTRegressor(seed=seed, **params), inputs, _encode_trips(train_df, inputs)
    )
    lookups = TRAINING_SET.to_dict()
    model.save(
        ModelStore(store.warehouse),
        BOOSTED_MODEL,
        settings=params,
        training_set=lookups,
    )
    return model.predict(split_df).select("trip_id", LABEL, "split_name", "prediction")


def score_trips(
    warehouse: Warehouse, trips: DataFrame, version: int | None = None
) -> DataFrame:
    """Predict fares for raw trips, rounded to cents, using the saved model's feature lookups."""
    saved_model = ModelStore(warehouse).load(BOOSTED_MODEL, version)
    lookups = TrainingSet.from_dict(saved_model.details["training_set"])
    features_df = lookups.look_up(FeatureStore(warehouse), with_lookup_times(trips))
    scored_df = TreeModel.from_saved(saved_model).predict(features_df)
    return scored_df.selectExpr(
        *features_df.columns, "round(prediction, 2) AS predicted_fare_amount"
    )


def validate_forest_by_date(
    warehouse: Warehouse,
    trips: DataFrame,
    train_range: TimeRange,
    validation_range: TimeRange,
    depths: Sequence[int] = FOREST_DEPTHS,
    seed: int = SEED,
    binning_threshold: int = BINNING_ROW_THRESHOLD,
    **params: int | float | str,
) -> DataFrame:
    """Train a random forest on one pickup time range and evaluate it on another.

    The maximum depth is tuned over ``depths`` using only ``train_range``. The model is saved with
    its hyperparameters and validation MSE. Returns predictions for the validation trips.

    Above ``binning_threshold`` rows, training trips are aggregated by zip codes and distance bin.
    Every trip still contributes, but the trees sample weighted rows instead of individual trips,
    which bounds the training cost.
    """
    params = FOREST_PARAMS | params
    labeled_df = trips.where(is_finite(LABEL))
    train_df, validation_df = (
        labeled_df.where(period.holds(PICKUP_TIME))
        for period in (train_range, validation_range)
    )
    inputs = TreeInputs.learn(train_df, [DISTANCE], ZIPS)
    train_count = train_df.count()
    if train_count > binning_threshold:
        inputs = inputs.binned(train_df)
    encoded_df = _encode_trips(train_df, inputs, MIN_FOREST_TRIPS_PER_TASK)
    params["maxDepth"] = _choose_depth(
        encoded_df, inputs, depths, {**params, "seed": seed}
    )
    fit_df, fit_params = _prepare_forest_input(encoded_df, inputs, params)
    forest = TreeModel.fit(
        RandomForestRegressor(seed=seed, **fit_params), inputs, fit_df
    )
    predict = forest.predict_pooled if inputs.edges else forest.predict
    predictions_df = warehouse.replace_table(
        HOLDOUT_TABLE, predict(validation_df).select("trip_id", LABEL, "prediction")
    )
    (mse,) = predictions_df.selectExpr(mean_squared_error(LABEL, "prediction")).first()
    forest.save(
        ModelStore(warehouse), FOREST_MODEL, settings=params, validation_mse=mse
    )
    return predictions_df.selectExpr(
        "trip_id",
        LABEL,
        f"bigint({train_count}) AS train_rows",
        "prediction",
        f"double({literal(mse)}) AS validation_mse",
    )


def _encode_trips(
    trips: DataFrame, inputs: TreeInputs, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    def encode(df: DataFrame) -> DataFrame:
        return inputs.with_features(df).selectExpr(
            "trip_id", f"{LABEL} AS label", "features"
        )

    return prepare_training_data(trips, ["trip_id"], encode, min_rows_per_task)


def _prepare_forest_input(
    encoded_df: DataFrame, inputs: TreeInputs, params: dict
) -> tuple[DataFrame, dict]:
    """Aggregate binned trips into weighted rows; return unbinned input unchanged.

    The returned hyperparameters are adjusted so the minimum leaf size is still measured in trips.
    """
    if not inputs.edges:
        return encoded_df, params
    trip_count = encoded_df.count()
    weighted_df = checkpoint_dataframe(
        aggregate_to_weighted_rows(
            encoded_df, "trip_id", HEAVY_GROUP_FRACTION * trip_count
        )
    )
    fit_df = prepare_training_data(
        weighted_df, ["features", "lot"], lambda df: df, MIN_FOREST_TRIPS_PER_TASK
    )
    return fit_df, params | {
        "weightCol": "weight",
        "minInstancesPerNode": 1,
        # Spark requires this fraction to be below 0.5.
        "minWeightFractionPerNode": min(
            (params["minInstancesPerNode"] - 0.5) / trip_count, 0.499
        ),
    }


def _choose_depth(
    encoded_df: DataFrame, inputs: TreeInputs, depths: Sequence[int], params: dict
) -> int:
    """Return the smallest depth whose MSE on a 25% holdout is within tolerance of the best."""
    split_df = with_split(encoded_df, ["trip_id"], SPLIT_FRACTIONS, params["seed"])
    train_df, holdout_df = (
        split_df.where(f"split_name = '{split_name}'") for split_name in SPLIT_FRACTIONS
    )
    if len(depths) == 1 or train_df.isEmpty() or holdout_df.isEmpty():
        return min(depths)
    train_df, params = _prepare_forest_input(train_df, inputs, params)

    def evaluate_depth(depth: int) -> float:
        estimator = RandomForestRegressor(
            **params | {"numTrees": TUNING_NUM_TREES, "maxDepth": depth}
        )
        scored_df = TreeModel.fit(estimator, inputs, train_df).trees.transform(
            holdout_df
        )
        return scored_df.selectExpr(mean_squared_error("label", "prediction")).first()[
            0
        ]

    errors = side_by_side(
        encoded_df.sparkSession, [partial(evaluate_depth, depth) for depth in depths]
    )
    error_threshold = min(errors) * (1 + DEPTH_ERROR_TOLERANCE)
    return min(
        depth
        for depth, error in zip(depths, errors, strict=True)
        if error <= error_threshold
    )
