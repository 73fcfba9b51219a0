"""Holdout evaluation for pooled models: split the data, fit on the training set and predict the test set."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.datasets.targets import TEST_DAYS
from isotherm.evaluation.importance import rank_top_features
from isotherm.functions.times import add_seconds, duration_seconds
from isotherm.models.base import Model
from isotherm.operators.selection import (
    drop_incomplete,
    head_tail,
    union_with_label,
    select_features,
)
from isotherm.operators.splits import (
    is_test,
    split_fraction,
    split_last_period,
    split_last_rows,
)
from isotherm.schema import HOUR, HOURLY, Timeline
from isotherm.sources.outputs import materialize


@dataclass(frozen=True)
class Trial:
    """A fitted model with its training and holdout data."""

    model: Model
    rows: DataFrame
    timeline: Timeline

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(is_test())

    def predictions(self) -> DataFrame:
        """Return the key, ``actual`` value and model output for each test row."""
        scored_df = self.model.predict(self.test)
        return scored_df.select(
            *self.timeline.columns,
            "actual",
            *scored_df.drop(*self.rows.columns).columns,
        )

    def ranking(self, k: int | None = None, name: str = "importance") -> DataFrame:
        """Return the model's top ``k`` features by importance."""
        return rank_top_features(
            self.rows.sparkSession, self.model.importances, name, k
        )


def split_holdout_rows(
    df: DataFrame, label_col: str, timeline: Timeline, n: int = TEST_DAYS
) -> DataFrame:
    """Split and materialise the labelled rows, renaming ``label_col`` to ``actual``.

    The last ``n`` rows of each series form the test set; the rest are used for training or validation.
    """
    return materialize(
        split_last_rows(_get_labelled_rows(df, label_col), n, timeline, validate=True)
    )


def split_holdout_year(df: DataFrame, label_col: str, timeline: Timeline) -> DataFrame:
    """Like :func:`split_holdout_rows`, but use each series' last year as the test set, regardless of row count."""
    return materialize(
        split_fraction(
            split_last_period(_get_labelled_rows(df, label_col), TEST_DAYS, timeline),
            timeline,
        )
    )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the label."""
    return select_features(df, exclude=["actual"]).columns


def forecast_latest(model: Model, hourly_df: DataFrame, horizon: int = 24) -> DataFrame:
    """Forecast from each station's last ``horizon`` rows, timestamped hourly after its final observation."""
    lead_seconds = (horizon + 1 - F.col("place")) * duration_seconds(HOUR)
    forecast_time = add_seconds(
        F.max("obs_time").over(HOURLY.whole), lead_seconds
    ).alias("forecast_time")
    latest_df = head_tail(hourly_df, horizon, from_end=True)
    return model.predict(latest_df).select(*HOURLY.columns, forecast_time, "prediction")


def union_predictions(trials: Mapping[str, Trial], trial_col: str) -> DataFrame:
    """Union the trials' predictions, with the trial name in ``trial_col`` after the key columns."""
    key_cols = next(iter(trials.values())).timeline.columns
    union_df = union_with_label(
        {name: trial.predictions() for name, trial in trials.items()}, trial_col
    )
    return union_df.select(*key_cols, *union_df.drop(*key_cols).columns)


def union_feature_importances(
    trials: Mapping[str, Trial], trial_col: str, k: int | None = None
) -> DataFrame:
    """Union each trial's top ``k`` features, with the trial name in ``trial_col``."""
    return union_with_label(
        {name: trial.ranking(k) for name, trial in trials.items()}, trial_col
    )


def union_split_counts(trials: Mapping[str, Trial], trial_col: str) -> DataFrame:
    """Union the features of several tree models, ranked by ``n_splits``, the number of splits that use them."""
    spark = next(iter(trials.values())).rows.sparkSession
    counts = {
        name: rank_top_features(spark, trial.model.split_counts, "n_splits")
        for name, trial in trials.items()
    }
    return union_with_label(counts, trial_col).withColumn(
        "n_splits", F.col("n_splits").cast("long")
    )


def _get_labelled_rows(df: DataFrame, label_col: str) -> DataFrame:
    return drop_incomplete(df, [label_col]).withColumnRenamed(label_col, "actual")
