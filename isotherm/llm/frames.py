"""Corpus table loading and DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike
from isotherm.llm.arrays import CHUNK_BYTES
from isotherm.operators.skew import size_aggregates, can_broadcast, join_salted
from isotherm.sources.outputs import materialize
from isotherm.sources.tables import resolve_table_path

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Duplicates of a row are numbered in batches of this size, so that the batches can run in different tasks.
_DUPLICATES_PER_SALT = 1000


def read_corpus(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory, keeping all of its columns."""
    return spark.read.parquet(resolve_table_path(spark, input_dir, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to fit in one chunk, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of text, and both the JVM and the worker hold several
    copies off-heap. The setting is not restored, since Spark reads it only when an action runs.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES // 2))


def whole_text(name: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with an operator's columns."""
    return docs.select(F.col("doc_id").cast("long"), whole_text())


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 digest of a row's text."""
    return F.unhex(F.substring(F.sha2(whole_text(), 256), 1, 32)).alias("digest")


def document_key() -> Column:
    """Build a non-null join key that distinguishes texts sharing an id and avoids skew from duplicate texts."""
    # Cast to the type the key has once materialized. Otherwise a join would add a cast and lose the partitioning.
    return F.struct("doc_id", F.xxhash64(whole_text())).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def store(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``df`` to shared storage. Return the table followed by ``metrics``, by default its row count."""
    observation = Observation()
    table = materialize(df.observe(observation, *(metrics or [F.count("*")])))
    return table, *observation.get.values()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough. Otherwise joins with it shuffle."""
    table, row_count, size_bytes = store(df, *size_aggregates(df))
    return (
        F.broadcast(table)
        if can_broadcast(df.sparkSession, row_count, size_bytes)
        else table
    )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``fact_df``, broadcasting it if small and salting hot keys if not."""
    table, row_count, size_bytes = store(lookup_df, *size_aggregates(lookup_df))
    if can_broadcast(lookup_df.sparkSession, row_count, size_bytes):
        return fact_df.join(F.broadcast(table), list(on), how)
    return join_salted(fact_df, table, on, salt_by, how)


def estimate_partition_count(df: DataFrame, row_size: Column, target_size: int) -> int:
    """Return the number of partitions needed for ``row_size`` to sum to about ``target_size`` in each."""
    (total,) = df.agg(F.sum(row_size)).first()
    return max(1, math.ceil((total or 0) / target_size))


def split_unique_and_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with unique ``keys`` and those with duplicate keys (or ``None``). Nulls compare equal."""
    name = unique_column_name(df, "key")
    counts = df.groupBy(F.struct(*keys).alias(name)).count()
    dup_keys = counts.filter("count > 1").select(name)
    if dup_keys.isEmpty():
        return df, None
    keyed_df = df.withColumn(name, F.struct(*keys))
    dup_keys = materialize_lookup(dup_keys)
    return keyed_df.join(dup_keys, name, "left_anti").drop(name), keyed_df.join(
        dup_keys, name, "left_semi"
    ).drop(name)


def hash_rows(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Return each row as a ``row`` struct with its own seeded ``row_hash``.

    The hash is deterministic, so a retried task distributes rows exactly as its first attempt did. Rows
    with duplicate ``keys`` are hashed by their full content and a copy number, so they are spread evenly too.
    """
    unique_df, duplicates_df = split_unique_and_duplicates(df, keys)
    hashed_df = unique_df.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), *keys).alias("row_hash")
    )
    if duplicates_df is None:
        return hashed_df
    numbered_df = (
        duplicates_df.select(F.struct("*").alias("row"))
        .groupBy(F.sha2(F.to_json("row"), 256).alias("digest"))
        .agg(F.first("row").alias("row"), F.count("*").alias("copies"))
        .withColumn(
            "run", F.expr(f"explode(sequence(1, copies, {_DUPLICATES_PER_SALT}))")
        )
        .repartition("digest", "run")
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(run, least(run + {_DUPLICATES_PER_SALT - 1}, copies)))"
            ),
        )
    )
    return hashed_df.union(
        numbered_df.select("row", F.xxhash64(F.lit(seed), "digest", "copy"))
    )
