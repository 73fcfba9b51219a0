"""Tests that time series are stored compactly and round-trip losslessly through Parquet."""

from __future__ import annotations

import pyarrow.parquet as pq

from isotherm.sources.outputs import write_series
from tests.support import assert_same_rows, make_series


def test_regular_series_compresses_to_under_one_byte_per_row(spark, tmp_path):
    values = [None if i % 7 == 0 else i % 24 / 10 for i in range(20_000)]
    df = make_series(spark, values).coalesce(1).sortWithinPartitions("obs_time")
    write_series(df, tmp_path)
    assert sum(part_file.stat().st_size for part_file in tmp_path.glob("part-*")) < len(
        values
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).toArrow(), df.toArrow(), tolerance=0
    )
    assert_same_rows(pq.read_table(tmp_path), df.toArrow(), tolerance=0)
