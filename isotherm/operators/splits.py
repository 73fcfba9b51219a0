"""Chronological train/test splits. Each series is split independently, and row order is never randomised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns
from isotherm.functions.times import as_timestamp, shift_time
from isotherm.operators.blocks import add_row_numbers
from isotherm.operators.grids import series_extent
from isotherm.schema import DAY, Timeline

FIT_PERCENT = 90


def is_test() -> Column:
    """Return a predicate matching test rows."""
    return F.col("split") == "test"


def is_training() -> Column:
    """Return a predicate matching training rows, including both the fit and validation sets."""
    return ~is_test()


def split_last_rows(
    df: DataFrame, test_rows: int, timeline: Timeline, validate: bool = False
) -> DataFrame:
    """Add ``split``: 'test' for each series' last ``test_rows`` rows (all if it has fewer), otherwise 'train'.

    With ``validate``, also split the training rows as in :func:`split_fraction`, in the same pass.
    """
    return add_row_numbers(df, timeline).select(
        *df.columns, _split_label_by_rows(test_rows, validate).alias("split")
    )


def split_last_period(df: DataFrame, days: int, timeline: Timeline) -> DataFrame:
    """Add ``split``: 'test' for rows less than ``days`` days before the end of their series, otherwise 'train'."""
    return add_row_numbers(df, timeline).select(
        *df.columns, _split_label_by_period(days, timeline).alias("split")
    )


def split_fraction(
    df: DataFrame, timeline: Timeline, fit_percent: int = FIT_PERCENT
) -> DataFrame:
    """Relabel training rows in ``split``: the first ``fit_percent`` percent as 'fit', the rest as 'validate'."""
    numbered_df = add_row_numbers(df, timeline.per("split"))
    split_label = F.when(is_test(), "test").otherwise(
        _fit_or_validate_label(F.col("n_rows"), fit_percent)
    )
    return numbered_df.withColumn("split", split_label).select(*df.columns)


def split_by_rows_and_period(
    df: DataFrame, rows: int, days: int, timeline: Timeline
) -> DataFrame:
    """Add ``row_no`` and split labels by row count (``by_rows``) and by period (``by_period``)."""
    split_labels = {
        "by_rows": _split_label_by_rows(rows, validate=True),
        "by_period": _split_label_by_period(days, timeline),
    }
    return add_row_numbers(df, timeline).select(
        *df.columns, "row_no", *alias_columns(split_labels)
    )


def summarize_splits(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the first time, last time and row count per series and split."""
    return series_extent(df, timeline.per("split"))


def _split_label_by_rows(test_rows: int, validate: bool) -> Column:
    training_rows = F.col("n_rows") - test_rows
    training_label = (
        _fit_or_validate_label(training_rows, FIT_PERCENT) if validate else "train"
    )
    return F.when(F.col("row_no") > training_rows, "test").otherwise(training_label)


def _split_label_by_period(days: int, timeline: Timeline) -> Column:
    return F.when(
        as_timestamp(timeline.time) > shift_time("last_time", -days * DAY), "test"
    ).otherwise("train")


def _fit_or_validate_label(training_rows: Column, fit_percent: int) -> Column:
    """Label a row 'fit' or 'validate', using integer arithmetic so the fit row count rounds down exactly."""
    return F.when(
        F.col("row_no") * 100 <= training_rows * fit_percent, "fit"
    ).otherwise("validate")
