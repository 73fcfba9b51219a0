"""Tests for job side outputs, reports and execution."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm import cli, session
from isotherm.evaluation.regression import regression_metrics
from isotherm.operators.selection import slice_time
from isotherm.plans import features, preparation, seasonal, sites, studies, temperature
from isotherm.schema import HOUR
from isotherm.sources.outputs import Workspace
from isotherm.sources.storage import fingerprint
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    to_sorted_pandas,
    run_statement,
    collect_column,
)


def read_output(spark, *path_parts):
    return spark.read.parquet(str(Path(*path_parts)))


def list_completed_reports(job_dir):
    return {marker.parent.name for marker in (job_dir / "reports").glob("*/_SUCCESS")}


def get_last_rows(df, n, keys, time_col="obs_date"):
    return (
        to_sorted_pandas(df, *keys, time_col)
        .groupby(keys)
        .tail(n)
        .reset_index(drop=True)
    )


def test_combined_panel_writes_rain_table_and_reports(spark, awkward, tmp_path):
    panel_df = preparation.combined_panel(spark, awkward, str(tmp_path))
    job_dir = tmp_path / "combined_panel"
    assert_same_rows(
        read_output(spark, job_dir, "rain").toArrow(),
        slice_time(panel_df, "2022-05-26").toArrow(),
    )
    assert list_completed_reports(job_dir) == {"filling", "nulls_after_aligning"}
    missing_by_stage = dict(
        read_output(spark, job_dir, "reports/filling")
        .groupBy("stage")
        .sum("missing_hours")
        .collect()
    )
    assert missing_by_stage == {
        "before": preparation.filled_hours(spark, awkward)
        .where("not observed")
        .count(),
        "after": 0,
    }


def test_cleaning_jobs_report_missing_data(spark, awkward, tmp_path, caplog):
    preparation.clean_daily_history(spark, awkward, str(tmp_path))
    unrecorded_df = read_output(
        spark, tmp_path, "clean_daily_history/reports/never_recorded"
    ).where("station_id = '000STUCK'")
    assert collect_column(unrecorded_df, "measure", "measure") == [
        "pres",
        "snwd",
        "tsun",
    ]

    panel_df = preparation.clean_panel(spark, awkward, str(tmp_path))
    assert "without readings: 1" in caplog.text
    totals = (
        read_output(spark, tmp_path, "clean_panel/reports/dropped_hours")
        .groupBy()
        .sum("n_hours", "n_dropped")
        .first()
    )
    assert (totals[0], totals[0] - totals[1]) == (
        run_statement("aligned_readings", awkward).num_rows,
        panel_df.count(),
    )


def test_sites_without_coordinates_are_reported(spark, awkward, tmp_path):
    sites.site_history_extract(spark, awkward, str(tmp_path))
    unmatched_df = read_output(
        spark, tmp_path, "site_history_extract/reports/sites_without_station"
    )
    assert collect_column(unmatched_df, "site_id", "site_id") == [5, 6]


def test_exploration_report_tables_match_reference_sql(spark, awkward, tmp_path):
    manifest = studies.exploration_report(spark, awkward, str(tmp_path)).collect()
    assert len(manifest) == 13
    for name, n_rows, n_stations in manifest:
        table = read_output(spark, tmp_path, "exploration_report", name).toArrow()
        assert_matches_statement(table, name, awkward)
        assert (n_rows, n_stations) == (
            table.num_rows,
            len(table["station_id"].unique()),
        )


@pytest.mark.parametrize(
    ("job", "dataset", "keys", "reports"),
    [
        (
            temperature.boosted_next_day_forecast,
            features.evening_features,
            ["period"],
            {"mae_by_month", "importances", "split_counts"},
        ),
        (
            temperature.boosted_daily_mean_forecast,
            features.daily_summary_features,
            [],
            {"importances"},
        ),
        (temperature.ridge_daily_forecast, features.daily_linear_features, [], set()),
        (temperature.linear_daily_forecast, features.daily_lag_features, [], set()),
    ],
)
def test_pooled_forecasts_cover_last_year_per_station(
    spark, sample, tmp_path, job, dataset, keys, reports
):
    keys = ["station_id", *keys]
    options = {"trees": 4} if "importances" in reports else {}
    predictions = to_sorted_pandas(
        job(spark, sample, str(tmp_path), **options), *keys, "obs_date"
    )
    expected = get_last_rows(dataset(spark, sample), 365, keys)
    assert predictions[[*keys, "obs_date"]].equals(expected[[*keys, "obs_date"]])
    np.testing.assert_allclose(predictions.actual, expected.target, atol=1e-9)
    assert list_completed_reports(tmp_path / job.__name__) == {"scores", *reports}


def test_panel_forecast_rejects_stations_with_insufficient_history(
    spark, awkward, tmp_path
):
    assert (
        temperature.boosted_panel_forecast(spark, awkward, str(tmp_path)).count() == 0
    )
    assert (
        read_output(
            spark, tmp_path, "boosted_panel_forecast/reports/refused_stations"
        ).count()
        == 4
    )


def test_24_hour_forecast_starts_after_last_observation(spark, awkward):
    forecasts = to_sorted_pandas(
        temperature.next_24_hours_forecast(spark, awkward, trees=4),
        "station_id",
        "obs_time",
    )
    assert np.isfinite(forecasts.prediction).all()
    station_pdf = forecasts[forecasts.station_id == "0000MAST"]
    assert station_pdf.kind.tolist() == ["test"] * 168 + ["future"] * 24
    assert station_pdf.forecast_time.dropna().tolist() == [
        station_pdf.obs_time.max() + horizon * HOUR for horizon in range(1, 25)
    ]
    assert (station_pdf.actual.isna() == (station_pdf.kind == "future")).all()


def test_fit_summary_reports_all_terms_or_skip_reason(spark, sample):
    summary = to_sorted_pandas(
        seasonal.sarimax_fit_summary(spark, sample, hours=6), "station_id"
    )
    fitted = summary[summary.term.notna()]
    assert set(fitted.groupby("station_id").size()) == {15} and "seasonal_ma_4" in set(
        fitted.term
    )
    fit_stats = fitted[
        ["coefficient", "std_error", "aic", "bic", "ljung_box_p", "jarque_bera_p"]
    ]
    assert np.isfinite(fit_stats).all(axis=None)
    assert set(summary[summary.term.isna()].status) == {"too_few_rows"}


def test_year_ahead_forecast_with_short_history_beats_constant_baseline(spark, sample):
    metrics_df = regression_metrics(
        seasonal.sarimax_cutoff_forecast(spark, sample), ["station_id"]
    ).where("n > 0")
    assert min(collect_column(metrics_df, "r2", "station_id")) > 0.5


def test_temperature_study_resumes_after_failure(spark, sample, tmp_path, monkeypatch):
    def raise_error(*_args):
        raise RuntimeError("stopped on purpose")

    job_dir = tmp_path / "temperature_study_run"
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patched.setattr(studies, "sarimax_fit", raise_error)
        studies.temperature_study_run(spark, sample, str(tmp_path), trees=4)
    completed_files = set(job_dir.rglob("part-*"))
    partial_output_dir = job_dir / "predictions" / "sarimax_half_day"
    partial_output_dir.mkdir()
    (partial_output_dir / "part-00000.parquet").write_text("cut off on purpose")

    comparison = to_sorted_pandas(
        studies.temperature_study_run(spark, sample, str(tmp_path), trees=4),
        "model",
        "period",
    )
    assert completed_files < set(job_dir.rglob("part-*"))
    assert len(comparison) == 14 and (comparison.n_scored > 0).all()
    output_metrics = to_sorted_pandas(
        regression_metrics(read_output(spark, partial_output_dir), ["period"]), "period"
    )
    np.testing.assert_allclose(
        comparison[comparison.model == "sarimax_half_day"].rmse, output_metrics.rmse
    )


def test_stage_is_rebuilt_when_input_changes(spark, tmp_path):
    def stage_and_count(n_rows):
        version = fingerprint(spark, [str(tmp_path / "input")])
        return (
            Workspace(spark, "job", str(tmp_path))
            .stage("table", version, lambda: spark.range(n_rows))
            .count()
        )

    (tmp_path / "input").write_text("one")
    assert (stage_and_count(1), stage_and_count(2)) == (1, 1)
    (tmp_path / "input").write_text("another")
    assert stage_and_count(3) == 3


def test_cli_runs_job_with_parameters(spark, awkward, tmp_path):
    cli.main(
        [
            "resampled_means",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--set",
            "hours=6",
            "--quiet",
        ]
    )
    start_hours_df = (
        read_output(spark, tmp_path, "resampled_means/result")
        .select(F.hour("bucket_start").alias("hour"))
        .distinct()
    )
    assert collect_column(start_hours_df, "hour", "hour") == [0, 6, 12, 18]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [(["gap_list", "--set", "speed=1"], "no parameter speed")],
)
def test_cli_reports_invalid_arguments(spark, tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(
            [*arguments, "--input", str(tmp_path), "--output", str(tmp_path), "--quiet"]
        )
    assert message in capsys.readouterr().err


def test_shared_dir_is_required_outside_local_mode(spark, tmp_path, monkeypatch):
    assert session.get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(session, "SHARED_FOLDER", "spark.isotherm.unset")
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    assert Path(session.get_shared_dir(spark)).parent == tmp_path
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        session.get_shared_dir(spark)
