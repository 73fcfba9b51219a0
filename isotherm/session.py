"""Spark session setup, library configuration and execution helpers."""

from __future__ import annotations

import sys
import tempfile
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name")
Result = TypeVar("Result")

SHARED_FOLDER = "spark.checkpoint.dir"
BROADCAST_ROWS_KEY = "spark.isotherm.broadcastRows"
BROADCAST_BYTES_KEY = "spark.isotherm.broadcastBytes"
MAX_SERIES_ROWS_KEY = "spark.isotherm.maxSeriesRows"
BUCKET_DAYS_KEY = "spark.isotherm.bucketDays"

DEFAULTS = {
    BROADCAST_ROWS_KEY: 500_000,
    BROADCAST_BYTES_KEY: 48 << 20,
    MAX_SERIES_ROWS_KEY: 500_000,
    BUCKET_DAYS_KEY: 128,
}

# Recording the Python call site of every column expression makes wide plans slow to build.
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TASKS_PER_CORE = 3

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("isotherm").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def get_target_partitions(spark: SparkSession) -> int:
    """Return a partition count for small but compute-heavy data that Spark would otherwise coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, for checkpoints and intermediate tables.

    A cluster must name it in ``spark.checkpoint.dir``. Only a local session that names none gets
    a temporary folder. The folder also becomes the context's checkpoint directory if it has none.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"set {SHARED_FOLDER} to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="isotherm-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, that stays in the JVM and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
