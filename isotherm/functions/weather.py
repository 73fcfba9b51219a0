"""Row-level features derived from weather measurements."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, to_column


def dew_point(temp: ColumnLike, rhum: ColumnLike) -> Column:
    """Approximate the dew point in Celsius, using one degree per five percentage points of relative humidity."""
    return to_column(temp) - (100 - to_column(rhum)) / 5


def encode_wind_direction(degrees: ColumnLike) -> dict[str, Column]:
    """Encode wind direction as ``wdir_sin`` and ``wdir_cos``, so that 359 degrees is close to 1 degree."""
    angle = F.radians(degrees)
    return {"wdir_sin": F.sin(angle), "wdir_cos": F.cos(angle)}


def spatial_gradients(
    neighbors: Sequence[str],
    prefix: str = "grad",
    measures: Sequence[str] = ("temp", "pres"),
) -> dict[str, Column]:
    """Subtract the main station's value from each neighbor's in a panel row, as ``<prefix>_<measure>_<neighbor>``."""
    return {
        f"{prefix}_{measure}_{neighbor}": F.col(f"{measure}_{neighbor}")
        - F.col(measure)
        for neighbor in neighbors
        for measure in measures
    }


def null_to_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_sum(values: Iterable[ColumnLike]) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return sum((null_to_zero(value) for value in values), F.lit(0.0))


def threshold_flag(
    value: ColumnLike, threshold: float = 0.0, inclusive: bool = False
) -> Column:
    """Return 1 if the value exceeds the threshold (or equals it, if ``inclusive``), otherwise 0. Null gives 0."""
    meets_threshold = (
        to_column(value) >= threshold if inclusive else to_column(value) > threshold
    )
    return F.when(meets_threshold, 1).otherwise(0)


def smoothed_ratio(
    numerator: ColumnLike, denominator: ColumnLike, epsilon: float = 1e-5
) -> Column:
    """Add ``epsilon`` to the denominator to avoid dividing by zero. Return null if the ratio is still undefined."""
    return F.try_divide(numerator, to_column(denominator) + epsilon)


def forecast_error(
    actual: ColumnLike = "actual", prediction: ColumnLike = "prediction"
) -> Column:
    """Return actual minus prediction, which is positive when the forecast was too low."""
    return to_column(actual) - to_column(prediction)
