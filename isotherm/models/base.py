"""Common interface for pooled models.

Models are fitted on a DataFrame with feature columns, the label ``actual`` and a ``split`` column.
Rows in the 'test' split are never used for fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.evaluation.classification import with_prediction


class Model(Protocol):
    """A fitted model."""

    features: Sequence[str]
    importances: Mapping[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, preceded by ``probability`` for classifiers."""


@dataclass(frozen=True)
class NullModel:
    """Fallback model that predicts null, used when the training data is empty or has only one class."""

    is_classifier: bool = False
    features: Sequence[str] = ()
    importances: Mapping[str, float] = field(default_factory=dict)
    split_counts: Mapping[str, int] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        null_col = F.lit(None).cast("double")
        if self.is_classifier:
            return with_prediction(df.withColumn("probability", null_col))
        return df.withColumn("prediction", null_col)
