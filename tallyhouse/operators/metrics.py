"""Evaluation metrics for classifiers, probabilities and rankings, computed as aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    exprs,
    identifier,
    literal,
    aliased_columns,
    ratio_or_zero,
)

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}
ACCURACY = ratio_or_zero("true_negatives + true_positives", " + ".join(CONFUSION_CELLS))
PROBABILITY_EPSILON = 1e-15
ROC_BUCKETS = 10_000


def compute_confusion_matrices(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix of each 0/1 prediction column in a single pass."""

    def build_matrix_expr(prediction_col: str) -> str:
        cells = (
            f"{count} AS {cell}"
            for cell, count in _confusion_count_exprs(label_col, prediction_col).items()
        )
        return f"struct({literal(prediction_col)} AS predictor, {', '.join(cells)})"

    matrices_df = df.select(
        *aliased_columns(
            matrices=f"array({', '.join(map(build_matrix_expr, prediction_cols))})"
        )
    )
    return matrices_df.selectExpr("inline(matrices)")


def classification_report(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Return each predictor's confusion matrix, accuracy, and macro precision, recall and F1.

    Macro scores are unweighted means over both classes. Ratios with a zero denominator are 0.
    """
    negative = _class_metric_exprs(
        "true_negatives", "false_negatives", "false_positives"
    )
    positive = _class_metric_exprs(
        "true_positives", "false_positives", "false_negatives"
    )
    macro_exprs = {
        f"macro_{metric}": f"({negative[metric]} + {positive[metric]}) / 2"
        for metric in positive
    }
    matrices_df = compute_confusion_matrices(df, label_col, prediction_cols)
    return matrices_df.withColumns(exprs(accuracy=ACCURACY, **macro_exprs))


def compute_binary_metrics(
    df: DataFrame, label_col: str, prediction_col: str, probability_col: str
) -> DataFrame:
    """Return one row with positive-class precision, recall and F1, plus accuracy and ROC AUC.

    The AUC is exact. Distinct probabilities are sorted within narrow buckets, and then the buckets
    themselves are sorted, which avoids a global sort of the rows.
    """
    # Each positive outranks all negatives with a lower probability. Ties count as half.
    negatives_in_bucket = (
        "sum(negatives) OVER (PARTITION BY step ORDER BY _probability) - negatives / 2"
    )
    negatives_in_lower_buckets = "sum(negatives) OVER (ORDER BY step) - negatives"
    count_cols = (*CONFUSION_CELLS, "negatives", "positives", "pairs_in_order")
    sums = aliased_columns(**{name: f"sum({name})" for name in count_cols})
    totals_df = (
        df.groupBy(*aliased_columns(_probability=probability_col))
        .agg(*aliased_columns(**_confusion_count_exprs(label_col, prediction_col)))
        .withColumns(
            exprs(
                step=f"int(_probability * {ROC_BUCKETS})",
                negatives="double(true_negatives + false_positives)",
                positives="double(true_positives + false_negatives)",
            )
        )
        .withColumns(exprs(pairs_in_order=f"positives * ({negatives_in_bucket})"))
        .groupBy("step")
        .agg(*sums)
        .withColumns(
            exprs(
                pairs_in_order=f"pairs_in_order + positives * ({negatives_in_lower_buckets})"
            )
        )
        .select(*sums)
    )
    return totals_df.select(
        *aliased_columns(
            **_class_metric_exprs(
                "true_positives", "false_positives", "false_negatives"
            ),
            accuracy=ACCURACY,
            roc_auc="coalesce(try_divide(pairs_in_order, positives * negatives), 0.5D)",
        )
    )


def log_loss(label: str, probability: str) -> str:
    """Return aggregate SQL for mean log loss, clipped to stay finite for confident errors."""
    true_class_probability = f"abs(1 - {label} - {probability})"
    return (
        f"avg(-ln(greatest({true_class_probability}, {literal(PROBABILITY_EPSILON)})))"
    )


def mean_squared_error(actual: str, predicted: str) -> str:
    """Return aggregate SQL for the mean squared error."""
    return f"avg(pow({predicted} - {actual}, 2))"


def compute_average_precision_at_k(
    ranked: DataFrame,
    relevant_df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    rank_col: str,
    k: int,
) -> DataFrame:
    """Compute average precision at ``k`` for each key with at least one relevant item.

    ``ranked`` holds the rankings and ``relevant_df`` the distinct relevant items per key. A key
    with no ranking scores 0. ``single_item_precision`` is the score when only the relevant item
    with the smallest ``item_col`` counts.
    """
    joined_df = relevant_df.join(
        ranked.where(f"{rank_col} <= {k}"), [*keys, item_col], "left"
    )
    # Only items in the top ``k`` have a rank, so ``hits`` has at most ``k`` elements.
    hits_df = joined_df.groupBy(*keys).agg(
        *aliased_columns(
            relevant_items="count(*)",
            hits=f"sort_array(collect_list({rank_col}))",
            rank_of_lowest=f"min_by({rank_col}, {item_col})",
        )
    )
    precision_sum = (
        "aggregate(transform(hits, (at, i) -> (i + 1) / at), 0D, (a, b) -> a + b)"
    )
    return hits_df.select(
        *keys,
        *aliased_columns(
            average_precision=f"{precision_sum} / least(relevant_items, {k})",
            single_item_precision="coalesce(1 / rank_of_lowest, 0D)",
        ),
    )


def _confusion_count_exprs(label_col: str, prediction_col: str) -> dict[str, str]:
    return {
        cell: f"count_if({identifier(label_col)} = {actual} AND {identifier(prediction_col)} = {predicted})"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
