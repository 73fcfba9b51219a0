"""Writers and output locations for a job's tables and reports."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import run_concurrently, get_shared_dir
from isotherm.sources import storage

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

# Parquet v2 delta-encodes timestamps and sequence numbers, which is very compact for time series.
_SERIES_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Entries that Spark creates in a table directory: data files, markers, checksums and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|\w+=")
_MAX_LOGGED_ROWS = 30


def write_series(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet or CSV with a header. Overwrite an existing table, but fail on unrelated files."""
    unexpected_entries = [
        name
        for name in storage.list_dir(df.sparkSession, path)
        if not _TABLE_ENTRY_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not part of a table"
        )
    options = CSV_OPTIONS if file_format == "csv" else _parquet_options(df)
    writer = df.write.mode("overwrite").format(file_format).options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(str(path))


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared directory."""
    return storage.join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so that multiple readers can reuse it with column pruning."""
    return _write_and_read(df, new_temp_path(df.sparkSession, "intermediate"))


class Workspace:
    """A job's output directory, with one Parquet directory per table and reports under ``reports/``.

    If ``output_dir`` is omitted, a new directory under the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            new_temp_path(spark, job)
            if output_dir is None
            else storage.join_path(output_dir, job)
        )
        self.reports: dict[str, DataFrame] = {}
        log.info("%s writes to %s", job, self.folder)

    def path(self, *parts: str) -> str:
        """Return a path under the job's output directory."""
        return storage.join_path(self.folder, *parts)

    def write(self, name: str, df: DataFrame, /, **reports: DataFrame) -> DataFrame:
        """Write or overwrite a table and read it back. ``reports`` are written concurrently."""
        return self.write_all({name: df}, **reports)[name]

    def report(self, **reports: DataFrame) -> None:
        """Write reports, and log the first rows of each if INFO logging is enabled."""
        self.write_all({}, **reports)

    def write_all(
        self, tables: Mapping[str, DataFrame], /, **reports: DataFrame
    ) -> dict[str, DataFrame]:
        """Write tables and reports concurrently, and read the tables back."""
        outputs = {**tables, **{f"reports/{name}": df for name, df in reports.items()}}
        written = run_concurrently(
            self.spark,
            {
                name: partial(_write_and_read, df, self.path(name))
                for name, df in outputs.items()
            },
        )
        for name in reports:
            self.reports[name] = written.pop(f"reports/{name}")
            if log.isEnabledFor(logging.INFO):
                preview = (
                    self.reports[name]
                    .orderBy(self.reports[name].columns)
                    .limit(_MAX_LOGGED_ROWS)
                    .toPandas()
                )
                log.info(
                    "%s\n%s", self.path("reports", name), preview.to_string(index=False)
                )
        return written

    def stage(
        self, name: str, version: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse a table already built from the same input ``version``, or build and write it.

        The completion marker is created last, so a partially written table is never reused.
        """
        marker = self.path(name, f"_FINISHED_{version}")
        if storage.exists(self.spark, marker):
            log.info("reusing %s", self.path(name))
            return self.spark.read.parquet(self.path(name))
        table = self.write(name, build())
        storage.touch(self.spark, marker)
        return table


def _parquet_options(df: DataFrame) -> dict[str, str]:
    """Return compact encoding options if ``df`` has timestamp columns.

    Dictionary encoding is disabled for those columns because it would prevent delta encoding.
    """
    timestamp_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return _SERIES_PARQUET_OPTIONS | timestamp_options if timestamp_options else {}


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_series(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
