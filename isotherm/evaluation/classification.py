"""Binary classification metrics for wet (``actual`` = 1) versus dry (``actual`` = 0) days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns, stack_cases
from isotherm.functions.weather import null_to_zero
from isotherm.operators.blocks import sum_before

DECISION_THRESHOLD = 0.5

# Probabilities are ranked within buckets to avoid a global sort in a single task.
_PROBABILITY_BUCKETS = 4096


def with_prediction(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``prediction``: 1 if ``probability`` is above the threshold, 0 if not, and null if it is null."""
    return scored.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, ignoring rows without a prediction."""

    def count_cell(actual: int, prediction: int) -> Column:
        in_cell = (F.col("actual") == actual) & (F.col("prediction") == prediction)
        return (
            F.count_if(in_cell)
            if weight is None
            else null_to_zero(F.sum(F.when(in_cell, weight)))
        )

    cells = {
        "tp": count_cell(1, 1),
        "fp": count_cell(0, 1),
        "fn": count_cell(1, 0),
        "tn": count_cell(0, 0),
    }
    return scored.groupBy(*by).agg(*alias_columns(cells))


def precision_recall_f1(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the given confusion matrix columns. Undefined metrics are 0."""
    tp_count = F.col(tp)
    fp_count = F.col(fp)
    fn_count = F.col(fn)
    return {
        "precision_score": _safe_divide(tp_count, tp_count + fp_count),
        "recall_score": _safe_divide(tp_count, tp_count + fn_count),
        "f1_score": _safe_divide(2 * tp_count, 2 * tp_count + fp_count + fn_count),
    }


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix columns, or 0 if all counts are zero."""
    return _safe_divide(F.expr("tp + tn"), F.expr("tp + fp + fn + tn"))


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group: counts and metrics for each class, and their macro and weighted averages."""
    wet_support = F.expr("tp + fn")
    dry_support = F.expr("tn + fp")
    wet_metrics = precision_recall_f1()
    dry_metrics = precision_recall_f1("tn", "fn", "fp")

    def average_metrics(wet_weight: Column, dry_weight: Column) -> dict[str, Column]:
        counts = {"support": wet_support + dry_support} | dict.fromkeys(
            ("tp", "fp", "fn"), F.lit(None).cast("long")
        )
        total = wet_weight + dry_weight
        return counts | {
            name: _safe_divide(
                wet_metrics[name] * wet_weight + dry_metrics[name] * dry_weight, total
            )
            for name in wet_metrics
        }

    report_rows = {
        "wet": {"support": wet_support, "tp": "tp", "fp": "fp", "fn": "fn"}
        | wet_metrics,
        "dry": {"support": dry_support, "tp": "tn", "fp": "fn", "fn": "fp"}
        | dry_metrics,
        "macro": average_metrics(F.lit(1), F.lit(1)),
        "weighted": average_metrics(wet_support, dry_support),
    }
    return confusion_matrix(scored, by).select(
        *by, stack_cases("label", report_rows), accuracy().alias("accuracy")
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_wet``, ``n_dry`` and the exact ROC ``auc`` per group. ``auc`` is null unless both classes occur.

    Uses the Mann-Whitney U statistic, with ties counting as half. A cumulative count of the dry days
    below each distinct probability avoids a pairwise join.
    """
    wet_count, dry_count = F.col("wet"), F.col("dry")
    bucket = F.floor(F.col("probability") * _PROBABILITY_BUCKETS)
    u_statistic = F.sum(wet_count * (F.col("dry_below") + dry_count / 2))
    return (
        scored.filter(F.col("probability").isNotNull())
        .groupBy(*by, "probability")
        .agg(
            F.count_if(F.col("actual") == 1).alias("wet"),
            F.count_if(F.col("actual") == 0).alias("dry"),
        )
        .transform(sum_before, "dry", "dry_below", by, ["probability"], bucket)
        .groupBy(*by)
        .agg(
            F.sum(wet_count).alias("n_wet"),
            F.sum(dry_count).alias("n_dry"),
            F.try_divide(
                u_statistic, F.sum(wet_count).cast("double") * F.sum(dry_count)
            ).alias("auc"),
        )
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix at each threshold from 1% to 99%, predicting wet at or above the threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded 99 times.
    """
    probability = F.col("probability")
    nearest_pct = F.rint(probability * 100)
    max_threshold_pct = F.when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    prediction_counts = (
        scored.filter(probability.isNotNull())
        .groupBy(*by, "actual", max_threshold_pct.alias("passed"))
        .count()
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .withColumn(
            "prediction", (F.col("passed") >= F.col("threshold_pct")).cast("int")
        )
    )
    return confusion_matrix(
        prediction_counts, [*by, "threshold_pct"], weight=F.col("count")
    )


def compare_classifiers(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with ``n_test``, ``n_wet``, accuracy, wet-class precision, recall and F1, and AUC."""
    by = list(by)
    counts = scored.groupBy(*by).agg(
        F.count("*").alias("n_test"), F.count_if(F.col("actual") == 1).alias("n_wet")
    )
    metrics = confusion_matrix(scored, by).select(
        *by, accuracy().alias("accuracy"), *alias_columns(precision_recall_f1())
    )
    return counts.join(metrics, by).join(
        roc_auc(scored, by).select(*by, "auc"), by, "left"
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return null_to_zero(F.try_divide(numerator, denominator))
