"""Tests that streaming jobs match batch results regardless of batching, arrival order or restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from isotherm.operators.selection import slice_time
from isotherm.plans import features, seasonal
from isotherm.sources.outputs import Workspace
from isotherm.sources.tables import stream_table
from isotherm.streaming import jobs
from isotherm.streaming.readings import HalfDayMeans
from isotherm.streaming.views import ViewMaintainer
from isotherm.streaming.walk_forward import store_forecasts
from tests.networks import make_edge_case_network
from tests.support import (
    make_arrow_table,
    assert_matches_statement,
    assert_same_rows,
    make_series,
)


@pytest.fixture
def deliveries(tmp_path):
    """Return an input directory and a function that writes one of three batches of out-of-order readings."""
    network = make_edge_case_network()
    readings_dir = tmp_path / "input" / "hourly_readings.parquet"
    readings_dir.mkdir(parents=True)
    for name in set(network) - {"hourly_readings"}:
        pq.write_table(
            make_arrow_table(name, network[name]),
            readings_dir.parent / f"{name}.parquet",
        )

    def write_batch(batch_index):
        rows = network["hourly_readings"][::-1][batch_index::3]
        pq.write_table(
            make_arrow_table("hourly_readings", rows),
            readings_dir / f"part-{batch_index}.parquet",
        )

    return str(readings_dir.parent), write_batch


@pytest.mark.parametrize(
    "job",
    [jobs.stream_half_day_means, jobs.stream_rolling_stats, jobs.stream_complete_hours],
)
def test_handles_late_and_duplicate_readings_across_restarts(
    spark, deliveries, tmp_path, job
):
    input_dir, write_batch = deliveries
    assert job(spark, input_dir, str(tmp_path)).count() == 0
    write_batch(0)
    assert_matches_statement(
        job(spark, input_dir, str(tmp_path)).toArrow(), job.__name__, input_dir
    )
    write_batch(1)
    write_batch(2)
    result_df = job(spark, input_dir, str(tmp_path), files_per_batch=1)
    assert_matches_statement(result_df.toArrow(), job.__name__, input_dir)


def test_crash_between_arrivals_and_result_commits_loses_no_data(
    spark, deliveries, tmp_path
):
    class FailingView(HalfDayMeans):
        def affected_by(self, times):
            raise RuntimeError("stopped on purpose")

    input_dir, write_batch = deliveries
    write_batch(0)
    write_batch(1)
    maintainer = ViewMaintainer(
        FailingView(), Workspace(spark, "stream_half_day_means", str(tmp_path))
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        maintainer.catch_up(
            stream_table(spark, input_dir, "hourly_readings", files_per_batch=1)
        )
    assert (maintainer.arrivals.next_commit(), maintainer.result.next_commit()) == (
        2,
        1,
    )
    resumed_df = jobs.stream_half_day_means(spark, input_dir, str(tmp_path))
    assert_matches_statement(resumed_df.toArrow(), "stream_half_day_means", input_dir)


def test_rejects_checkpoint_ahead_of_table_commits(spark, tmp_path):
    with pytest.raises(RuntimeError, match="batch 3"):
        ViewMaintainer(HalfDayMeans(), Workspace(spark, "view", str(tmp_path))).apply(
            make_series(spark, [1]), 3
        )


@pytest.fixture(scope="module")
def batch_forecasts(spark, sample):
    return seasonal.sarimax_half_day_forecast(spark, sample).drop("period").toArrow()


def test_walk_forward_resumes_from_checkpoint_without_refitting(
    spark, sample, tmp_path, batch_forecasts, monkeypatch
):
    def count_commits():
        return len(
            list(tmp_path.glob("stream_walk_forward/checkpoint-*/commits/[0-9]*"))
        )

    def fail_after_two_batches(*args):
        if count_commits() == 2:
            raise RuntimeError("stopped on purpose")
        return store_forecasts(*args)

    assert 0 < batch_forecasts["prediction"].null_count < batch_forecasts.num_rows
    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patcher.setattr(jobs, "store_forecasts", fail_after_two_batches)
        jobs.stream_walk_forward(spark, sample, str(tmp_path))
    monkeypatch.delattr(jobs, "sarimax_fit")
    for _ in range(2):
        assert_same_rows(
            jobs.stream_walk_forward(spark, sample, str(tmp_path)).toArrow(),
            batch_forecasts,
        )
    assert count_commits() == 4
