"""Sharding with a two-pass external shuffle (Rao 1961, Sandelius 1962).

The first pass hashes rows uniformly into buckets that fit in memory. The second shuffles each bucket.
Concatenating the buckets gives a uniform permutation of the table, which is split into shards of equal
row counts. No global sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.arrays import lengths_to_offsets
from isotherm.llm.frames import estimate_partition_count, hash_rows, whole_text
from isotherm.schema import SEED

BUCKET_BYTES = 16 << 20

# Per-row memory overhead, added to the measured row size.
_ROW_BYTES = 128


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    keys: Sequence[str] = ("doc_id",),
    row_size: Column | None = None,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    The order depends on the rows and the seed, not on input order or partitioning. ``row_size`` is in bytes
    and defaults to the size of the text. Null and duplicate ``keys`` are shuffled like any others, and
    duplicate rows are kept. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    Empty input gives empty output, and some shards are empty if there are fewer rows than shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = (
        F.octet_length(whole_text())
        if row_size is None
        else F.coalesce(row_size, F.lit(0))
    )
    n_buckets = estimate_partition_count(df, row_size + _ROW_BYTES, bucket_bytes)
    bucketed_df = hash_rows(df.drop("shard", "slot"), keys, seed).withColumn(
        "bucket", F.pmod("row_hash", F.lit(n_buckets))
    )

    # Collects only one count per bucket, computed from the key columns alone.
    bucket_counts = bucketed_df.groupBy("bucket").count().toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_offsets = df.sparkSession.sparkContext.broadcast(lengths_to_offsets(counts))
    shard_offsets = np.array(
        [shard * int(counts.sum()) // n_shards for shard in range(n_shards)]
    )

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        order = np.argsort(rows["row_hash"].to_numpy())[
            fisher_yates(len(rows), [seed % 2**64, bucket])
        ]
        positions = bucket_offsets.value[bucket] + np.arange(len(rows))
        shard = (np.searchsorted(shard_offsets, positions, "right") - 1).astype(
            np.int32
        )
        return pa.table(
            {
                "row": rows["row"].take(order),
                "shard": shard,
                "slot": positions - shard_offsets[shard],
            }
        )

    schema = (
        StructType()
        .add("row", bucketed_df.schema["row"].dataType)
        .add("shard", "integer")
        .add("slot", "long")
    )
    return (
        bucketed_df.groupBy("bucket")
        .applyInArrow(shuffle_bucket, schema)
        .select("row.*", "shard", "slot")
    )


def write_shards(shuffled_df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot, and read it back."""
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return shuffled_df.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def fisher_yates(n: int, seed: int | Sequence[int]) -> list[int]:
    """Return a uniform random permutation of ``range(n)`` using the Fisher-Yates shuffle."""
    order = list(range(n))
    swap_indices = np.random.default_rng(seed).integers(np.arange(1, n + 1)).tolist()
    for i in reversed(range(1, n)):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order
