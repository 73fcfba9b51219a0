"""Feature importance for fitted models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.evaluation.classification import precision_recall_f1, confusion_matrix
from isotherm.models.base import Model
from isotherm.operators.selection import top_k
from isotherm.schema import SEED, Timeline
from isotherm.session import create_local_dataframe, get_target_partitions


def rank_top_features(
    spark: SparkSession,
    values: Mapping[str, float],
    value_col: str,
    k: int | None = None,
) -> DataFrame:
    """Return the top ``k`` features by absolute value, as ``place``, ``feature`` and a column named by ``value_col``."""
    top_features = sorted(values, key=lambda feature: (-abs(values[feature]), feature))[
        :k
    ]
    rows = [
        (rank, feature, float(values[feature]))
        for rank, feature in enumerate(top_features, start=1)
    ]
    return create_local_dataframe(
        spark, rows, f"place int, feature string, {value_col} double"
    )


def permutation_importance(
    model: Model,
    test: DataFrame,
    timeline: Timeline,
    k: int = 15,
    repeats: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``k`` features that reduce a classifier's F1 the most when permuted within each series.

    All permutations and the unpermuted baseline are scored in one pass. The output has ``place``, ``feature``,
    ``base_f1``, ``shuffled_f1`` (one score per repeat) and ``importance`` (the mean drop in F1).
    """
    features = list(model.features)
    repeated = test.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    )
    repeat_timeline = timeline.per("repeat")
    random_key = F.xxhash64(F.lit(seed), *repeat_timeline.columns)
    original_rows = repeated.withColumn(
        "seat", F.row_number().over(repeat_timeline.ordered)
    )
    permuted_rows = repeated.select(
        *repeat_timeline.keys,
        F.row_number()
        .over(repeat_timeline.whole.orderBy(random_key, repeat_timeline.time))
        .alias("seat"),
        F.struct(*features).alias("donor"),
    )
    permuted_cols = {
        name: F.when(F.col("feature") == name, F.col("donor")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    # Repartition regardless of the current size, because the explode multiplies the rows by the number of features.
    model_input = (
        original_rows.join(permuted_rows, [*repeat_timeline.keys, "seat"])
        .repartition(get_target_partitions(test.sparkSession), *repeat_timeline.columns)
        .withColumn("feature", F.explode(F.lit([None, *features])))
        .withColumns(permuted_cols)
    )
    metrics = confusion_matrix(
        model.predict(model_input), ["feature", "repeat"]
    ).withColumns(precision_recall_f1())
    base_f1 = F.max(F.when(F.col("feature").isNull(), F.col("f1_score"))).over(
        Window.partitionBy("repeat")
    )
    importances = (
        metrics.withColumn("base_f1", base_f1)
        .filter(F.col("feature").isNotNull())
        .groupBy("feature", "base_f1")
        .agg(
            F.sort_array(F.collect_list(F.struct("repeat", "f1_score")))[
                "f1_score"
            ].alias("shuffled_f1"),
            F.avg(F.col("base_f1") - F.col("f1_score")).alias("importance"),
        )
    )
    return top_k(importances, "importance", k, "feature").select(
        "place", *importances.columns
    )
