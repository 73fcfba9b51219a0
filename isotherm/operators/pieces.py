"""Dictionary encoding of long series to reduce shuffle size.

A shuffle serializes rows individually, at several times their size in Parquet. Here each task packs its rows
of a series into a single row. Each column stores a dictionary of distinct ``values``, plus the ``low`` and
``high`` bytes of every row's dictionary index, split so that they compress well. This costs CPU time
and prevents scan pruning, so it suits jobs that shuffle every column more than once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType

from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of unpacked rows per task after the shuffle, regardless of table size.
_ROWS_PER_TASK = 1_000_000

# Approximate number of rows a map task buffers before packing them.
_BUFFER_ROWS = 250_000

# Columns with fewer rows or more distinct values use plain encoding: ``values`` holds the raw column.
_MIN_ROWS_TO_ENCODE = 512
_MAX_DICTIONARY_SIZE = 32_000

# Timestamps and arrival sequence numbers mostly increase by a fixed ``step``. Subtracting that trend lowers cardinality.
_STEP_TYPES = {pa.int64(): pa.int64(), pa.timestamp("us"): pa.duration("us")}


def repartition_series(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` for windows and sorts, using a packed shuffle. ``n_rows`` is the estimated row count."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_TASK),
    )
    packed_df = pack_series(df, keys)
    value_schema = df.drop(*keys).schema
    encoded_schema = packed_df.select(*value_schema.names).schema
    flattened_cols = [
        packed_df[field.name][subfield].alias(f"_{subfield}_{field.name}")
        for field in encoded_schema
        for subfield in field.dataType.names
    ]
    decoded_rows = F.inline(
        F.arrays_zip(
            *[_decode_column(field.name, field.dataType) for field in value_schema]
        )
    )
    return (
        packed_df.select(*keys, *flattened_cols)
        .repartition(n_partitions, *keys)
        .select(*keys, decoded_rows)
        .select(*df.columns)
    )


def pack_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack rows by ``keys`` without a shuffle. Only non-key columns are encoded, and they must not be nested."""
    schema = df.select(*keys).schema.toNullable()
    for field in df.drop(*keys).schema:
        schema.add(
            field.name,
            from_arrow_type(
                _encoded_type(to_arrow_type(field.dataType)), prefer_timestamp_ntz=True
            ),
        )
    return df.mapInArrow(partial(_pack_batches, list(keys)), schema)


def unpack_column(packed_table: pa.Table, name: str) -> pa.ChunkedArray:
    """Decode one column across all packed rows of an Arrow table, inside a task."""
    return pa.chunked_array(
        map(_decode_array, packed_table[name]),
        packed_table[name].type["values"].type.value_type,
    )


def _encoded_type(value_type: pa.DataType) -> pa.StructType:
    fields = {
        "values": pa.list_(value_type),
        "low": pa.list_(pa.int8()),
        "high": pa.list_(pa.int8()),
    }
    return pa.struct(
        fields
        | ({"step": _STEP_TYPES[value_type]} if value_type in _STEP_TYPES else {})
    )


def _pack_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "list"), ("_row", "count")]
        )
        should_encode = pc.field("_row_count") >= _MIN_ROWS_TO_ENCODE
        for condition, encode in (
            (should_encode, _encode_columns),
            (~should_encode, _encode_plain),
        ):
            for group_batch in filter(len, groups.filter(condition).to_batches()):
                rows = batch.drop_columns(keys).take(group_batch["_row_list"].flatten())
                offsets = np.r_[0, np.cumsum(group_batch["_row_count"])]
                columns = {
                    name: encode(pa.ListArray.from_arrays(offsets, rows[name]))
                    for name in rows.column_names
                }
                yield pa.record_batch(
                    {name: group_batch[name] for name in keys} | columns
                )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _BUFFER_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _encode_plain(columns: pa.ListArray) -> pa.StructArray:
    fields = list(_encoded_type(columns.type.value_type))
    null_arrays = [pa.nulls(len(columns), field.type) for field in fields[1:]]
    return pa.StructArray.from_arrays([columns, *null_arrays], fields=fields)


def _encode_columns(columns: pa.ListArray) -> pa.StructArray:
    return pa.concat_arrays([_encode_column(column.values) for column in columns])


def _encode_column(column: pa.Array) -> pa.StructArray:
    detrended, steps = column, []
    if column.type in _STEP_TYPES:
        steps = [pa.array([_median_delta(column)], _STEP_TYPES[column.type])]
        detrended = pc.subtract(
            column, pc.multiply(steps[0][0], np.arange(len(column)))
        )
    dictionary = detrended.unique()
    if len(dictionary) > min(len(column) // 2, _MAX_DICTIONARY_SIZE):
        return _encode_plain(_wrap_in_list_array(column))
    dictionary = dictionary.sort()
    indices = pc.index_in(detrended, dictionary).to_numpy()
    low_bytes = indices.astype(np.int8)
    field_arrays = [
        dictionary,
        pa.array(low_bytes),
        pa.array(((indices - low_bytes) >> 8).astype(np.int8)),
    ]
    return pa.StructArray.from_arrays(
        [*map(_wrap_in_list_array, field_arrays), *steps],
        fields=list(_encoded_type(column.type)),
    )


def _median_delta(column: pa.Array) -> int:
    """Return the median difference between consecutive rows, or 0 if detrending by it could overflow."""
    int_values = column.cast(pa.int64()).fill_null(0).to_numpy()
    step = int(np.median(np.diff(int_values)))
    return (
        step
        if abs(step) * len(int_values)
        + max(int(int_values.max()), -int(int_values.min()))
        < 1 << 62
        else 0
    )


def _wrap_in_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode_array(coded: pa.StructScalar) -> pa.Array:
    values = coded["values"].values
    if not coded["low"].is_valid:
        return values
    low_bytes, high_bytes = (coded[name].values.to_numpy() for name in ("low", "high"))
    detrended = values.take(low_bytes + 256 * high_bytes.astype(np.int32))
    return (
        pc.add(detrended, pc.multiply(coded["step"], np.arange(len(detrended))))
        if values.type in _STEP_TYPES
        else detrended
    )


def _decode_column(name: str, value_type: DataType) -> Column:
    """Build the Spark expression equivalent of :func:`_decode_array`. Unlike a Python function, it preserves partitioning."""

    def decode_value(low_byte: Column, position: Column) -> Column:
        detrended = F.col(f"_values_{name}")[
            low_byte + F.shiftleft(F.col(f"_high_{name}")[position], 8)
        ]
        return (
            detrended + F.col(f"_step_{name}") * position
            if to_arrow_type(value_type) in _STEP_TYPES
            else detrended
        )

    return F.coalesce(
        F.transform(f"_low_{name}", decode_value), f"_values_{name}"
    ).alias(name)
