"""Streaming one-step-ahead forecasts using per-series model state."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from isotherm.functions.times import duration_seconds
from isotherm.models.sarimax import Sarimax, step_through, usable
from isotherm.operators.skew import join_dimension
from isotherm.schema import Timeline
from isotherm.session import register_pickle_by_value

_MODEL_COLUMNS = (
    "centres",
    "scales",
    "coefficients",
    "ar",
    "ma",
    "past_errors",
    "past_shocks",
)
_STATE_SCHEMA = "run_starts array<long>, run_ends array<long>, past_errors array<double>, past_shocks array<double>"

register_pickle_by_value(__name__)


def forecast_stream(
    stream_df: DataFrame,
    models: DataFrame,
    spec: Sarimax,
    timeline: Timeline,
    step: timedelta,
) -> DataFrame:
    """Forecast each streamed row, then update the state of its series with the ``actual`` value.

    The state holds the lagged errors and shocks that the model needs, plus the processed timestamps as
    contiguous runs at ``step`` intervals. Batches must arrive in event-time order. Duplicate rows are
    skipped, but a new out-of-order row fails the query, because later forecasts have already been
    emitted. Series without a usable model get null forecasts.
    """
    time_col = timeline.time
    output_cols = [*timeline.columns, "actual"]
    step_seconds = duration_seconds(step)
    output_schema = StructType([*stream_df.select(*output_cols).schema]).add(
        "prediction", "double"
    )

    def forecast_group(key, batches, state):
        series = pd.concat(batches).drop_duplicates(time_col).sort_values(time_col)
        model = series.iloc[0]
        times = series[time_col].to_numpy("datetime64[s]").astype(np.int64)
        starts, ends, *history = (
            state.get
            if state.exists
            else ([], [], model["past_errors"], model["past_shocks"])
        )
        if ends:
            run_idx = np.searchsorted(starts, times, "right") - 1
            seen = (
                (run_idx >= 0)
                & (times <= np.take(ends, run_idx))
                & ((times - np.take(starts, run_idx)) % step_seconds == 0)
            )
            series, times = series[~seen], times[~seen]
            if series.empty:
                return
            if times[0] < ends[-1]:
                raise ValueError(
                    f"{series[time_col].iloc[0]} of series {key} came after later rows had been forecast"
                )
        if model["coefficients"] is None:
            forecasts, history = None, ([], [])
        else:
            forecasts, *history = step_through(series, model, spec, *history)
        for timestamp in times.tolist():
            if ends and timestamp == ends[-1] + step_seconds:
                ends[-1] = timestamp
            else:
                starts = [*starts, timestamp]
                ends = [*ends, timestamp]
        state.update((starts, ends, *[list(map(float, lags)) for lags in history]))
        yield series[output_cols].assign(prediction=forecasts)

    fitted_models = usable(models).select(*timeline.keys, *_MODEL_COLUMNS)
    return (
        join_dimension(
            stream_df, fitted_models, timeline.keys, time_col, "left", bounded=True
        )
        .groupBy(*timeline.keys)
        .applyInPandasWithState(
            forecast_group,
            output_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def store_forecasts(forecasts: DataFrame, path: str, checkpoint_path: str) -> DataFrame:
    """Append all available forecasts to a Parquet table exactly once, and return the table."""
    writer = forecasts.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start(path).awaitTermination()
    return forecasts.sparkSession.read.schema(forecasts.schema).parquet(path)
