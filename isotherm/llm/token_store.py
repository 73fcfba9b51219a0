"""Storage for a tokenized corpus: one wavelet matrix per shard, each in its own compressed file.

``<folder>/shards`` holds a single-row Zstandard Parquet file per shard, with its bit-planes, alphabet,
and document ids and lengths. Shards are built in parts (range partitions of ``doc_id``) and record their
offset within the part. ``<folder>/parts`` is written last and holds the global offset of each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_chunks,
    pack_binary,
)
from isotherm.llm.encoding import EOS_TOKEN_ID, TOKEN_ID_DTYPE, broadcast_encoder
from isotherm.llm.frames import estimate_partition_count, hash_rows, select_id_and_text
from isotherm.llm.wavelet import WaveletMatrix
from isotherm.operators.skew import can_broadcast
from isotherm.schema import SEED
from isotherm.session import create_local_dataframe
from isotherm.sources import storage

_SHARDS_PER_PART = 8

_SHARD_SCHEMA = "part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, alphabet binary, planes binary"
_PART_SCHEMA = "part int, part_start long"

# Each file holds one row, which gains nothing from dictionary encoding or a higher compression level.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    eos_token_id: int = EOS_TOKEN_ID,
    shard_bytes: int = CHUNK_BYTES,
) -> TokenStore:
    """Tokenize each text, append ``eos_token_id``, and write the token ids in ascending ``doc_id`` order.

    Each shard holds whole documents, about ``shard_bytes`` of text. Null text is treated as empty and yields
    only the EOS token. Null ids sort first. Rows with duplicate ids are all stored, in deterministic order.
    Other columns are ignored, and empty input gives an empty store. ``folder`` must not already hold a store.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    get_encoder = broadcast_encoder(spark, tokenizer)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunk in iter_chunks(batches, limit=shard_bytes):
            encoded = get_encoder().encode(chunk["text"]).ended_by(eos_token_id)
            matrix = WaveletMatrix.build(encoded.ids)
            yield pa.record_batch(
                {
                    "part": chunk["part"][:1],
                    "start": [start],
                    "n_tokens": [matrix.length],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "doc_tokens": [np.diff(encoded.bounds)],
                    "alphabet": [matrix.alphabet.tobytes()],
                    "planes": [matrix.planes.tobytes()],
                }
            )
            start += matrix.length

    n_parts = estimate_partition_count(
        docs, F.octet_length("text") + 1, _SHARDS_PER_PART * shard_bytes
    )
    shards_df = (
        hash_rows(docs, ["doc_id"], SEED)
        .select("row.*", "row_hash")
        .repartitionByRange(n_parts, "doc_id", "row_hash")
        .sortWithinPartitions("doc_id", "row_hash")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    path = storage.join_path(folder, "shards")
    shards_df.write.options(**_WRITE_OPTIONS).parquet(path)

    # Collects only one token count per write task.
    part_sizes = sorted(
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(path)
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_offsets = zip(
        [part for part, _ in part_sizes],
        accumulate([size for _, size in part_sizes], initial=0),
    )
    create_local_dataframe(spark, list(part_offsets), _PART_SCHEMA).coalesce(
        1
    ).write.parquet(storage.join_path(folder, "parts"))
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a stored corpus. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        parts_path = storage.require_path(
            spark, storage.join_path(folder, "parts"), "the part list of a token store"
        )
        parts_df = spark.read.schema(_PART_SCHEMA).parquet(parts_path)
        n_parts = max(parts_df.count(), spark.sparkContext.defaultParallelism)
        shards_df = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(storage.join_path(folder, "shards"))
            .coalesce(n_parts)
        )
        joined_df = shards_df.join(
            F.broadcast(parts_df) if can_broadcast(spark, n_parts) else parts_df, "part"
        )
        self.shards = joined_df.withColumn(
            "start", F.col("part_start") + F.col("start")
        ).drop("part", "part_start")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (four bytes each, little-endian)."""

        def read_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pack_binary(shard.matrix.decode(), shard.bounds),
            }

        return _query_shards(
            self.shards,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, decoding only that range."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            )
            return {
                "position": shard.start + positions,
                "token": shard.matrix.access(positions).astype(np.int64),
            }

        overlapping_df = self.shards.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _query_shards(overlapping_df, read_range, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each given ``token``, using two rank queries per plane in each shard."""
        token_ids = np.array(sorted(set(tokens)), np.int64)

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token": token_ids,
                "count": np.array(
                    [shard.matrix.count(token) for token in token_ids], np.int64
                ),
            }

        return (
            _query_shards(self.shards, count_tokens, "token long, count long")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return _query_shards(
            self.shards, find_occurrences, "position long, doc_id long, offset long"
        )


class _Shard:
    """A shard deserialized from one stored row."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.start = batch["start"][row].as_py()
        self.doc_ids = batch["doc_ids"][row].values
        self.bounds = lengths_to_offsets(batch["doc_tokens"][row].values.to_numpy())
        alphabet = np.frombuffer(batch["alphabet"][row].as_py(), TOKEN_ID_DTYPE)
        planes = np.frombuffer(batch["planes"][row].as_buffer(), np.uint8)
        self.matrix = WaveletMatrix(alphabet, planes, batch["n_tokens"][row].as_py())


def _query_shards(
    shards_df: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(query_fn(_Shard(batch, row)))
            for batch in batches
            for row in range(len(batch))
        )

    return shards_df.mapInArrow(query_partition, schema)
