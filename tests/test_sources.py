from __future__ import annotations

import pandas as pd
import pytest

from isotherm.plans import ingest
from isotherm.schema import HOURLY, HOURLY_MEASURES, READINGS
from isotherm.session import BUCKET_DAYS_KEY, MAX_SERIES_ROWS_KEY
from isotherm.sources import outputs
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.refetches import upsert_refetches, initialize_archive
from isotherm.sources.tables import read_table
from tests.networks import make_edge_case_network
from tests.support import (
    assert_matches_statement,
    get_physical_plan,
    make_series,
    settings,
    collect_column,
    write_inputs,
)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="hourly_readings"):
        read_table(spark, str(tmp_path), "hourly_readings")


def test_write_series_overwrites_table_but_not_unrelated_files(spark, tmp_path):
    outputs.write_series(spark.range(5), tmp_path)
    outputs.write_series(spark.range(2), tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        outputs.write_series(spark.range(1), tmp_path)
    assert (tmp_path / "notes.txt").exists()


def test_export_writes_sorted_csv_with_headers_and_overwrites_previous_export(
    spark, awkward, tmp_path
):
    ingest.export_station_archive(spark, awkward, str(tmp_path))
    with settings(
        spark,
        {
            MAX_SERIES_ROWS_KEY: 800,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        manifest = ingest.export_station_archive(
            spark, awkward, str(tmp_path), start="2024-01-01", end="2024-12-31"
        )
    export_dir = tmp_path / "export_station_archive" / "hourly"
    assert not (export_dir / "station_id=00CLOSED").exists()
    assert (export_dir / "station_id=0000WEST").exists() and (
        export_dir / "station_id=0000EAST"
    ).exists()

    part_files = sorted((export_dir / "station_id=0000MAST").glob("part-*"))
    exported_pdf = pd.concat(pd.read_csv(part_file) for part_file in part_files)
    assert len(part_files) > 1 and list(exported_pdf.columns) == [
        "time",
        *HOURLY_MEASURES,
    ]
    assert (
        exported_pdf.time.is_monotonic_increasing and exported_pdf.time.min() >= "2024"
    )
    assert (
        len(exported_pdf)
        == manifest.where("station_id = '0000MAST' and grain = 'hourly'").first().n_rows
    )
    assert "NaN" not in part_files[0].read_text()


def test_csv_directory_input_matches_table_input(spark, tmp_path):
    network = make_edge_case_network()
    files = [file for file in network["station_files"] if file["file_name"].isascii()]
    input_dir = write_inputs(
        tmp_path / "tables", stations=network["stations"], station_files=files
    )
    csv_dir = tmp_path / "downloads"
    csv_dir.mkdir()
    for file in files:
        (csv_dir / file["file_name"]).write_bytes(file["csv_text"].encode())

    for job in (ingest.load_station_files, ingest.station_file_audit):
        assert_matches_statement(
            job(spark, input_dir, csv_folder=str(csv_dir)).toArrow(),
            job.__name__,
            input_dir,
        )
    with pytest.raises(FileNotFoundError, match="station files"):
        ingest.load_station_files(spark, input_dir, csv_folder=str(tmp_path / "absent"))


def test_rejected_lines_are_reported_with_reason(spark, awkward, tmp_path):
    ingest.load_station_files(spark, awkward, str(tmp_path))
    rejected_df = spark.read.parquet(
        str(tmp_path / "load_station_files/reports/rejected_lines")
    )
    assert {
        (row.file_name[:3], row.line_no): row.problem for row in rejected_df.collect()
    } == {
        **{("mas", line_no): "unreadable time" for line_no in (5, 6, 7, 8)},
        **{("mas", line_no): "wrong number of cells" for line_no in (9, 10, 11)},
        ("one", 2): "no time column",
    }


def test_upsert_refetches_is_independent_of_batching(spark, awkward, tmp_path):
    archive = KeyedTable(spark, str(tmp_path), READINGS)
    refetches_df = read_table(spark, awkward, "hourly_refetches")
    initialize_archive(archive, read_table(spark, awkward, "hourly_readings"))
    for batch_filter in (
        "day(fetched_at) = 2 and refetch_id >= 70",
        "day(fetched_at) = 1",
        "refetch_id < 90",
    ):
        upsert_refetches(archive, refetches_df.where(batch_filter))
    archive_df = archive.read().select(
        *READINGS.columns, "fetched_at", *HOURLY_MEASURES
    )
    assert_matches_statement(archive_df.toArrow(), "merge_refetches", awkward)


def test_incomplete_commit_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), HOURLY)
    table.commit(0, make_series(spark, [1, 2]))
    incomplete_commit_dir = tmp_path / "commit-00000001"
    incomplete_commit_dir.mkdir()
    (incomplete_commit_dir / "part-00000.parquet").write_text("cut off on purpose")
    assert collect_column(table.read(), "x") == [1, 2]
    table.commit(1, make_series(spark, [7]))
    table.commit(1, make_series(spark, [8]))
    assert collect_column(table.read(), "x") == [7, 2]


def test_late_row_rewrites_only_its_bucket_and_read_avoids_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), HOURLY)
    with settings(spark, {BUCKET_DAYS_KEY: 1}):
        table.commit(0, make_series(spark, range(120)))
    table.commit(1, make_series(spark, [-1], hours=[50]))
    assert spark.read.parquet(str(tmp_path / "commit-00000001")).count() == 24
    assert collect_column(table.read(), "x") == [*range(50), -1, *range(51, 120)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in get_physical_plan(
            table.read()
        ) and "Join" not in get_physical_plan(table.read())


def test_later_commits_preserve_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), HOURLY)
    table.commit(0, make_series(spark, [1, 2, 3, 9], hours=[0, 1, 2, 9000]))
    table.commit(
        1,
        make_series(spark, [10]),
        replacing=make_series(spark, [0, 0, 0], hours=[0, 1, 9000]).drop("x"),
    )
    assert table.changed_keys(1).count() == 3
    table.commit(2, make_series(spark, [11, 4], hours=[0, 3]))
    table.commit(3, make_series(spark, []))
    assert collect_column(table.read(), "x") == [11, 3, 4]
    assert table.next_commit() == 4


def test_initial_commit_writes_without_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), HOURLY)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        table.commit(0, make_series(spark, range(5000)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_column(table.read(), "x") == list(range(5000))
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1
